"""Dashboard panels against their SQL statements and simple laws."""

import datetime as dt

import pytest

from claimforge.plans import dashboards
from tests.oracle import compare

CASES = [
    (dashboards.metric_summary, dashboards.METRIC_SUMMARY_SQL),
    (dashboards.grouped_claim_analytics, dashboards.GROUPED_CLAIM_ANALYTICS_SQL),
    (dashboards.queue_depth_by_minute, dashboards.QUEUE_DEPTH_BY_MINUTE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert compare(fn(spark, base), sql, base) == []


def test_grouping_dimensions(spark, sf001):
    total = None
    for dim in dashboards.GROUP_DIMENSIONS:
        n = dashboards.grouped_claim_analytics(spark, sf001, group_by=dim).agg({"claims": "sum"}).first()[0]
        total = n if total is None else total
        assert n == total
    with pytest.raises(ValueError):
        dashboards.grouped_claim_analytics(spark, sf001, group_by="patient")


def test_range_metrics_single_row(spark, sf001):
    r = dashboards.processing_metrics_range(spark, sf001).collect()
    assert len(r) == 1 and r[0]["claims"] == sum(r[0]["status_breakdown"].values())
    assert r[0]["peak_per_second"] >= 1


def test_oscillations_end_four_alternating_changes(spark):
    from claimforge.plans.dashboards import oscillations
    minutes = {"a": [(0, "up"), (15, "down"), (20, "up"), (35, "down"), (120, "up")],  # close together, then late
               "b": [(0, "up"), (5, "up"), (20, "down"), (25, "up")]}  # only three alternate
    rows = [(name, "workers", dt.datetime(2024, 3, 1) + dt.timedelta(minutes=m), f"scale_{way}")
            for name, changes in minutes.items() for m, way in changes]
    changes = spark.createDataFrame(rows, "service_name string, resource string, tick timestamp_ntz, action string")
    assert [(r["service_name"], r["detected_at"].minute, r["action"]) for r in oscillations(changes, 60).collect()] == [("a", 35, "scale_down")]
    assert oscillations(changes, 30).count() == 0
