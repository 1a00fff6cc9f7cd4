"""Gold report tables: rebuild in dependency order when due, and log each
refresh.

The registry lists each table, the job that builds it, the tables it
depends on and its refresh interval.  A table is due when it has never
been built or its last refresh plus the interval is at or before
``as_of``; a due table also makes its dependants due.  Tables are written
as new versions (readers never see a half-written table) and every refresh
appends one row to the refresh log.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.plans import events, failures, reports
from claimforge.session import run_dir
from claimforge.sources import writers

# name -> (builder, dependencies, refresh interval in minutes)
GOLD_TABLES = {
    "daily_claims_summary": (reports.daily_claims_summary, [], 60),
    "hourly_throughput": (reports.hourly_throughput, [], 15),
    "five_minute_metrics": (reports.five_minute_metrics, [], 5),
    "failed_claims_analysis": (failures.failed_claims_analysis, [], 60),
    "provider_performance_monthly": (reports.provider_performance_monthly, [], 1440),
    "diagnosis_analytics": (reports.diagnosis_analytics, [], 1440),
    "procedure_payer_performance": (reports.procedure_payer_performance, [], 1440),
    "facility_dashboard_daily": (reports.facility_dashboard_daily, [], 60),
    "batch_performance": (reports.batch_performance, [], 15),
    "daily_processing_summary": (events.daily_processing_summary, [], 60),
    "performance_alert_list": (events.performance_alert_list, ["five_minute_metrics", "daily_claims_summary"], 5),
}


def refresh_order(tables: dict) -> list[str]:
    """Dependencies first (depth-first topological order, stable by name)."""
    done: list[str] = []

    def visit(n, path=()):
        if n in done:
            return
        if n in path:
            raise ValueError(f"dependency cycle at {n}")
        for d in sorted(tables[n][1]):
            if d in tables:
                visit(d, path + (n,))
        done.append(n)

    for n in sorted(tables):
        visit(n)
    return done


def dependency_levels(tables: dict) -> list[list[str]]:
    """Tables grouped by dependency depth (level 0 has no due dependencies)."""
    depth: dict[str, int] = {}
    for n in refresh_order(tables):
        depth[n] = 1 + max([depth[d] for d in tables[n][1] if d in tables] or [-1])
    return [sorted(n for n, d in depth.items() if d == lv) for lv in range(max(depth.values(), default=-1) + 1)]


def gold_tables_refresh(spark: SparkSession, base: str, as_of=None, out_dir: str | None = None,
                        only: list[str] | None = None) -> DataFrame:
    """Refresh the due gold tables under ``out_dir`` and return this run's
    refresh log rows (table, refreshed_at, rows, seconds, version path)."""
    now = dt.datetime.now() if as_of is None else as_of
    out_dir = out_dir or run_dir(spark, "gold")
    log_path = f"{out_dir}/_refresh_log"
    log = writers.read_current(spark, log_path)
    last = {}
    if log is not None:
        for r in log.groupBy("table").agg(F.max("refreshed_at").alias("t")).collect():
            last[r["table"]] = r["t"]
    registry = {k: v for k, v in GOLD_TABLES.items() if only is None or k in only}
    due: set[str] = set()
    for name in refresh_order(registry):
        _, deps, minutes = registry[name]
        stale = name not in last or last[name] + dt.timedelta(minutes=minutes) <= now
        if stale or any(d in due for d in deps):
            due.add(name)

    def refresh(name):
        t0 = dt.datetime.now()
        path = writers.write_version(registry[name][0](spark, base), f"{out_dir}/{name}")
        n = spark.read.parquet(path).count()
        return (name, now, n, (dt.datetime.now() - t0).total_seconds(), path)

    # Tables of one dependency level are independent Spark jobs and are
    # refreshed concurrently; levels run in order.
    rows = []
    for level in dependency_levels({k: v for k, v in registry.items() if k in due}):
        with ThreadPoolExecutor(max_workers=4) as pool:
            rows.extend(pool.map(refresh, level))
    new = spark.createDataFrame(rows, "table string, refreshed_at timestamp_ntz, rows long, seconds double, path string")
    merged = new if log is None else log.unionByName(new)
    writers.write_version(merged, log_path)
    return new
