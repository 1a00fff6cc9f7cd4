"""Reports equal their SQL statements (DuckDB) on the sf0.01 tables."""

import pytest

from claimforge.plans import reports
from tests.oracle import compare

CASES = [
    (reports.daily_claims_summary, reports.DAILY_CLAIMS_SUMMARY_SQL),
    (reports.hourly_throughput, reports.HOURLY_THROUGHPUT_SQL),
    (reports.five_minute_metrics, reports.FIVE_MINUTE_METRICS_SQL),
    (reports.minute_metrics_p95, reports.MINUTE_METRICS_P95_SQL),
    (reports.provider_performance_monthly, reports.PROVIDER_PERFORMANCE_MONTHLY_SQL),
    (reports.diagnosis_analytics, reports.DIAGNOSIS_ANALYTICS_SQL),
    (reports.procedure_payer_performance, reports.PROCEDURE_PAYER_PERFORMANCE_SQL),
    (reports.facility_dashboard_daily, reports.FACILITY_DASHBOARD_DAILY_SQL),
    (reports.facility_comparison, reports.FACILITY_COMPARISON_SQL),
    (reports.batch_performance, reports.BATCH_PERFORMANCE_SQL),
    (reports.status_distribution, reports.STATUS_DISTRIBUTION_SQL),
    (reports.processing_statistics, reports.PROCESSING_STATISTICS_SQL),
    (reports.daily_volume_trend, reports.DAILY_VOLUME_TREND_SQL),
    (reports.top_diagnoses, reports.TOP_DIAGNOSES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql(spark, sf001, fn, sql):
    assert compare(fn(spark, sf001), sql, sf001) == []


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_on_odd_rows(spark, odd, fn, sql):
    assert compare(fn(spark, odd), sql, odd) == []
