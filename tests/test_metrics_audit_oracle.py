"""Metric, audit and scoring queries equal their SQL statements."""

import pytest

from claimforge.plans import alerts, audit, dashboards, metrics, operations, scoring
from tests.oracle import compare

CASES = [
    (metrics.metric_threshold_alerts, metrics.METRIC_THRESHOLD_ALERTS_SQL),
    (metrics.counter_rates, metrics.COUNTER_RATES_SQL),
    (metrics.sla_target_adherence, metrics.SLA_TARGET_ADHERENCE_SQL),
    (metrics.nearest_rank_percentiles, metrics.NEAREST_RANK_PERCENTILES_SQL),
    (metrics.metric_trailing_stats, metrics.METRIC_TRAILING_STATS_SQL),
    (metrics.metric_trend_forecast, metrics.METRIC_TREND_FORECAST_SQL),
    (metrics.throughput_drop_alerts, metrics.THROUGHPUT_DROP_ALERTS_SQL),
    (metrics.metric_zscore_anomalies, metrics.METRIC_ZSCORE_ANOMALIES_SQL),
    (metrics.baseline_anomalies_24h, metrics.BASELINE_ANOMALIES_24H_SQL),
    (metrics.rolling_target_grade, metrics.ROLLING_TARGET_GRADE_SQL),
    (metrics.latency_histogram_quantile, metrics.LATENCY_HISTOGRAM_QUANTILE_SQL),
    (metrics.recording_rules, metrics.RECORDING_RULES_SQL),
    (alerts.hold_time_alerts, alerts.HOLD_TIME_ALERTS_SQL),
    (alerts.alert_rule_episodes, alerts.ALERT_RULE_EPISODES_SQL),
    (operations.stage_time_report, operations.STAGE_TIME_REPORT_SQL),
    (operations.processed_day_summary, operations.PROCESSED_DAY_SUMMARY_SQL),
    (dashboards.claims_dashboard, dashboards.CLAIMS_DASHBOARD_SQL),
    (metrics.seasonal_lag_features, metrics.SEASONAL_LAG_FEATURES_SQL),
    (audit.audit_phi_analytics, audit.AUDIT_PHI_ANALYTICS_SQL),
    (audit.login_lockout, audit.LOGIN_LOCKOUT_SQL),
    (audit.user_sessions, audit.USER_SESSIONS_SQL),
    (audit.request_rate_limit, audit.REQUEST_RATE_LIMIT_SQL),
    (audit.rapid_phi_access, audit.RAPID_PHI_ACCESS_SQL),
    (audit.access_hour_profile, audit.ACCESS_HOUR_PROFILE_SQL),
    (audit.api_endpoint_stats, audit.API_ENDPOINT_STATS_SQL),
    (scoring.rule_scoring, scoring.RULE_SCORING_SQL),
    (scoring.financial_anomaly_score, scoring.FINANCIAL_ANOMALY_SCORE_SQL),
    (scoring.classifier_metrics, scoring.CLASSIFIER_METRICS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert compare(fn(spark, base), sql, base) == []
