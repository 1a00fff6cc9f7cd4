"""Dashboard panels: metric summaries, analytics grouped by a chosen
dimension, processing metrics over a range with per-second peaks, the
"today" card, queue depth over time, scaling oscillation, and the whole
claims dashboard in one result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.functions import pct, seconds_between, trunc_ts
from claimforge.operators.dedup import latest_lines, metric_samples
from claimforge.operators.pricing import fee_schedule, price_fast
from claimforge.operators.quantiles import exact_quantiles
from claimforge.plans.params import as_of_ts, between_inclusive, optional_eq, ts_lit
from claimforge.plans.pricing import EFFECTIVE_TOTAL_SQL, FAST_LINE_COLUMNS, LINES_DEDUP_SQL, RVU_NOW_SQL
from claimforge.sources.tables import Tables


def metric_summary(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Mean, max, min and sample count per metric type and name."""
    m = metric_samples(Tables(spark, base).performance_metrics).filter(between_inclusive("recorded_at", start, end))
    v = F.col("metric_value").cast("double")
    return m.groupBy("metric_type", "metric_name").agg(
        F.avg(v).alias("avg_value"), F.max(v).alias("max_value"), F.min(v).alias("min_value"),
        F.count(F.lit(1)).alias("samples"))


# Dimensions a caller may group claims by.
GROUP_DIMENSIONS = {
    "provider": lambda: F.col("billing_provider_npi"),
    "payer": lambda: F.col("insurance_type"),
    "facility": lambda: F.col("facility_id"),
    "day": lambda: F.to_date("created_at"),
}


def grouped_claim_analytics(spark: SparkSession, base: str, group_by: str = "facility", start=None, end=None,
                            facility_id=None) -> DataFrame:
    """Claim volume, charges, outcomes and processing time grouped by one
    dimension from an allow-list (provider, payer, facility, day)."""
    if group_by not in GROUP_DIMENSIONS:
        raise ValueError(f"group_by must be one of {sorted(GROUP_DIMENSIONS)}")
    c = Tables(spark, base).claims.filter(between_inclusive("created_at", start, end)
                                          & optional_eq("facility_id", facility_id))
    g = c.groupBy(GROUP_DIMENSIONS[group_by]().cast("string").alias("group_value")).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("total_charges").cast("decimal(22,2)").alias("charges"),
        F.count_if(F.col("processing_status") == "completed").alias("completed"),
        F.count_if(F.col("processing_status") == "failed").alias("failed"),
        F.avg(seconds_between("created_at", "updated_at")).alias("avg_processing_seconds"))
    return g.select(F.lit(group_by).alias("dimension"), "group_value", "claims", "charges", "completed", "failed",
                    pct("completed", "claims").alias("success_rate"), "avg_processing_seconds")


def processing_metrics_range(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """One row over a time range: claims, average and peak claims per
    second (peak over one-second bins of arrival), success percent,
    processing-time mean / p95 / p99 in ms, and counts by status."""
    c = Tables(spark, base).claims.filter(between_inclusive("created_at", start, end))
    ms = seconds_between("created_at", "updated_at") * 1000.0
    per_sec = c.groupBy(trunc_ts("second", "created_at").alias("s")).agg(F.count(F.lit(1)).alias("n"))
    peak = per_sec.agg(F.max("n").alias("peak_per_second"))
    g = c.agg(F.count(F.lit(1)).alias("claims"), F.min("created_at").alias("_a"), F.max("created_at").alias("_b"),
              F.count_if(F.col("processing_status") == "completed").alias("completed"),
              F.count_if(F.col("processing_status") == "failed").alias("failed"),
              F.avg(ms).alias("avg_ms"))
    slow = exact_quantiles(c.select(ms.alias("ms")), [], "ms", {"p95_ms": 0.95, "p99_ms": 0.99})
    status = c.groupBy("processing_status").count().agg(
        F.map_from_entries(F.collect_list(F.struct(F.coalesce("processing_status", F.lit("null")), "count")))
        .alias("status_breakdown"))
    span = F.greatest(seconds_between("_a", "_b"), F.lit(1.0))
    out = g.select("claims", (F.col("claims") / span).alias("avg_per_second"), "completed", "failed",
                   pct("completed", "claims").alias("success_rate"), "avg_ms")
    # a union of the four one-row results, folded into one row
    return out.unionByName(slow, allowMissingColumns=True).unionByName(peak, allowMissingColumns=True).unionByName(status, allowMissingColumns=True) \
        .agg(*[F.max(c).alias(c) for c in ["claims", "avg_per_second", "completed", "failed", "success_rate",
                                          "avg_ms", "p95_ms", "p99_ms", "peak_per_second"]],
             F.first("status_breakdown", ignorenulls=True).alias("status_breakdown"))


def dashboard_today(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The "today" card for the day of ``as_of``: totals, completed, failed,
    failures by category and a health verdict (failure share)."""
    t = Tables(spark, base)
    now = as_of_ts(as_of, t.claims, "created_at")
    day0 = dt.datetime.combine(now.date(), dt.time())
    c = t.claims.filter((F.col("created_at") >= ts_lit(day0)) & (F.col("created_at") <= ts_lit(now)))
    f = t.failed_claims.filter((F.col("failed_at") >= ts_lit(day0)) & (F.col("failed_at") <= ts_lit(now)))
    cats = f.groupBy("failure_category").count().agg(
        F.map_from_entries(F.collect_list(F.struct("failure_category", "count"))).alias("failures_by_category"))
    g = c.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("processing_status") == "completed").alias("completed"),
              F.count_if(F.col("processing_status") == "failed").alias("failed"))
    u = g.unionByName(cats, allowMissingColumns=True).agg(
        F.max("total").alias("total"), F.max("completed").alias("completed"), F.max("failed").alias("failed"),
        F.first("failures_by_category", ignorenulls=True).alias("failures_by_category"))
    rate = pct("failed", "total", 0)
    return u.select(F.lit(now.date()).alias("day"), "total", "completed", "failed", "failures_by_category",
                    F.when(rate > 10, "critical").when(rate > 5, "degraded").otherwise("healthy").alias("health"))


def queue_depth_by_minute(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Claims waiting at the end of each minute: arrivals (created_at) so far
    minus departures (processed_at) so far, from per-minute counts and a
    running sum over the minute rows (one row per minute, not per claim)."""
    c = Tables(spark, base).claims
    arr = c.groupBy(trunc_ts("minute", "created_at").alias("minute")).agg(F.count(F.lit(1)).alias("arrivals"))
    dep = c.filter(F.col("processed_at").isNotNull()).groupBy(trunc_ts("minute", "processed_at").alias("minute")) \
        .agg(F.count(F.lit(1)).alias("departures"))
    m = arr.join(dep, "minute", "full").fillna(0, ["arrivals", "departures"])
    w = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    out = m.select("minute", "arrivals", "departures",
                   (F.sum("arrivals").over(w) - F.sum("departures").over(w)).alias("queue_depth"))
    return out.filter(between_inclusive("minute", start, end))


def oscillations(changes: DataFrame, window_minutes: int) -> DataFrame:
    """Scaling changes that end a run of four alternating ones within the window."""
    w = Window.partitionBy("service_name", "resource").orderBy("tick")
    a = [F.lag("action", k).over(w) for k in (1, 2, 3)]
    turned = (F.col("action") != a[0]) & (a[0] != a[1]) & (a[1] != a[2])
    near = seconds_between(F.lag("tick", 3).over(w), "tick") <= window_minutes * 60
    x = changes.select("service_name", "resource", F.col("tick").alias("detected_at"), "action", (turned & near).alias("_found"))
    return x.filter("_found").drop("_found")


def scaling_oscillation(spark: SparkSession, base: str, window_minutes: int = 60) -> DataFrame:
    """Resources whose last four scaling recommendations alternate up/down
    within ``window_minutes`` — a sign that thresholds are too tight.

    Rests between changes stretch four of them over 35 minutes at least when
    the last one scales down, so the window has to be longer than that."""
    from claimforge.plans.ml import scaling_recommendations
    return oscillations(scaling_recommendations(spark, base), window_minutes)


# The results stated in SQL (DuckDB) for the default parameters.
METRIC_SUMMARY_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn FROM performance_metrics)
           WHERE rn = 1)
SELECT metric_type, metric_name, avg(CAST(metric_value AS DOUBLE)) AS avg_value, max(CAST(metric_value AS DOUBLE)) AS max_value,
  min(CAST(metric_value AS DOUBLE)) AS min_value, count(*) AS samples
FROM s GROUP BY 1, 2
"""

GROUPED_CLAIM_ANALYTICS_SQL = """
SELECT 'facility' AS dimension, facility_id AS group_value, count(*) AS claims,
  CAST(sum(total_charges) AS DECIMAL(22,2)) AS charges,
  count(*) FILTER (WHERE processing_status = 'completed') AS completed,
  count(*) FILTER (WHERE processing_status = 'failed') AS failed,
  count(*) FILTER (WHERE processing_status = 'completed') * 100.0 / count(*) AS success_rate,
  avg((epoch_us(updated_at) - epoch_us(created_at)) / 1e6) AS avg_processing_seconds
FROM claims GROUP BY 2
"""

QUEUE_DEPTH_BY_MINUTE_SQL = """
WITH a AS (SELECT date_trunc('minute', created_at) AS minute, count(*) AS arrivals FROM claims GROUP BY 1),
d AS (SELECT date_trunc('minute', processed_at) AS minute, count(*) AS departures FROM claims
      WHERE processed_at IS NOT NULL GROUP BY 1),
m AS (SELECT coalesce(a.minute, d.minute) AS minute, coalesce(arrivals, 0) AS arrivals, coalesce(departures, 0) AS departures
      FROM a FULL JOIN d ON a.minute = d.minute)
SELECT minute, arrivals, departures,
  sum(arrivals) OVER (ORDER BY minute ROWS UNBOUNDED PRECEDING) - sum(departures) OVER (ORDER BY minute ROWS UNBOUNDED PRECEDING)
    AS queue_depth
FROM m
"""


# What each panel shows: its measures, as expressions over the sums of its items.
PANELS = {
    "processing": {"total": "claims", "completed": "completed", "failed": "failed",
                   "success_percent": "coalesce(try_divide(completed, claims), 0) * 100"},
    "failures": {"count": "claims", "amount": "charges", "count_percent": "coalesce(try_divide(claims, all_claims), 0) * 100"},
    "throughput": {"claims": "claims"},
    "revenue": {"claims": "claims", "charges": "charges", "expected": "expected",
                "charge_percent": "coalesce(try_divide(charges, all_charges), 0) * 100"},
    "rvu": {"total_rvu": "rvu"},
}
_FACTS = {"claims": "long", "completed": "long", "failed": "long", "charges": "decimal(12,2)", "expected": "decimal(22,2)",
          "rvu": "decimal(24,4)"}


def _fact(panel: str, item, **values) -> Column:
    """What one row adds to an item of a panel."""
    return F.struct(F.lit(panel).alias("panel"), item.cast("string").alias("item"),
                    *[values.get(name, F.lit(0)).cast(kind).alias(name) for name, kind in _FACTS.items()])


def claims_with_lines(t: Tables, claims: DataFrame, day) -> DataFrame:
    """``claims`` with ``expected`` (fast-priced reimbursement) and ``rvus`` (category
    and RVU of each line that the fee schedule knows).  Lines meet their claims once,
    and everything after that stays in the same partitions."""
    lines = t.claim_lines.select(F.col("claim_id").alias("_claim"), "line_number", "updated_at", "charge_amount", *FAST_LINE_COLUMNS)
    both = claims.withColumnRenamed("id", "claim_id").join(lines, F.col("claim_id") == F.col("_claim"), "left").select(
        "claim_id", "line_number", "updated_at", "charge_amount", *FAST_LINE_COLUMNS, *[c for c in claims.columns if c != "id"])
    category = fee_schedule(t.rvu_data, day).select("_code", "_category")
    priced = price_fast(latest_lines(both), t.rvu_data, day).join(category, F.col("procedure_code") == F.col("_code"), "left")
    own = F.col("line_number").isNotNull()
    rvu = F.struct(F.col("_category").alias("category"), (F.col("rvu_total") * F.coalesce("units", F.lit(1))).cast("decimal(24,4)").alias("rvu"))
    return priced.groupBy("claim_id").agg(
        *[F.first(c).alias(c) for c in claims.columns if c != "id"],
        F.coalesce(F.round(F.sum(F.when(own, F.col("line_amount_exact"))), 2), F.lit(0)).alias("expected"),
        F.collect_list(F.when(own & F.col("_code").isNotNull(), rvu)).alias("rvus"))  # a claim has few lines


def claims_dashboard(spark: SparkSession, base: str, as_of=None, days: int = 30, facility_id=None) -> DataFrame:
    """Every panel of the claims dashboard over the last ``days``, one row per measure.

    One pass over claims and lines feeds all panels: each claim adds a row to every
    panel that counts it, and the rows are summed by panel and item."""
    t = Tables(spark, base)
    now = as_of_ts(as_of, t.claims, "created_at")
    start = now - dt.timedelta(days=days)
    here = optional_eq("facility_id", facility_id)
    claims = t.claims.filter(between_inclusive("created_at", start, now) & here).select(
        "id", "created_at", "processing_status", "insurance_type", "total_charges")
    one, status = F.lit(1), F.col("processing_status")
    of_claim = F.array(
        _fact("processing", F.lit("all"), claims=one, completed=F.coalesce(status == "completed", F.lit(False)),
              failed=F.coalesce(status == "failed", F.lit(False))),
        _fact("throughput", F.to_date("created_at"), claims=one),
        _fact("revenue", F.col("insurance_type"), claims=one, charges=F.coalesce("total_charges", F.lit(0)), expected=F.col("expected")))
    of_lines = F.transform("rvus", lambda r: _fact("rvu", r["category"], rvu=r["rvu"]))
    facts = claims_with_lines(t, claims, now.date()).select(F.inline(F.concat(of_claim, of_lines)))
    failures = t.failed_claims.filter(between_inclusive("failed_at", start, now) & here).select(
        F.inline(F.array(_fact("failures", F.col("failure_category"), claims=one, charges=F.coalesce("charge_amount", F.lit(0))))))
    nothing = spark.range(1).select(F.inline(F.array(_fact("processing", F.lit("all")))))  # so that an empty range shows zeros
    items = facts.unionByName(failures).unionByName(nothing).groupBy("panel", "item").agg(*[F.sum(c).cast("double").alias(c) for c in _FACTS])
    panel = Window.partitionBy("panel")  # over its items, not over claims
    items = items.withColumns({f"all_{c}": F.sum(c).over(panel) for c in ("claims", "charges")})
    measures = [F.when(F.col("panel") == name, F.array(*[F.struct(F.lit(m).alias("measure"), F.expr(e).cast("double").alias("value"))
                                                         for m, e in shown.items()])) for name, shown in PANELS.items()]
    return items.select("panel", "item", F.inline(F.coalesce(*measures)))


CLAIMS_DASHBOARD_SQL = f"""
WITH {RVU_NOW_SQL}, {LINES_DEDUP_SQL},
span AS (SELECT max(created_at) AS until, max(created_at) - INTERVAL 30 DAY AS since FROM claims),
c AS (SELECT claims.* FROM claims, span WHERE created_at BETWEEN since AND until),
p AS (SELECT l.claim_id, r.category, CAST(coalesce({EFFECTIVE_TOTAL_SQL}, 0.1) AS DECIMAL(8,4)) * coalesce(l.units, 1) AS rvu
      FROM lines l JOIN c ON c.id = l.claim_id LEFT JOIN rvu_now r ON l.procedure_code = r.procedure_code),
e AS (SELECT claim_id, round(sum(rvu * 38.87), 2) AS expected FROM p GROUP BY 1),
f AS (SELECT failed_claims.* FROM failed_claims, span WHERE failed_at BETWEEN since AND until),
r AS (SELECT insurance_type, count(*) AS claims, sum(total_charges) AS charges, coalesce(sum(expected), 0) AS expected
      FROM c LEFT JOIN e ON e.claim_id = c.id GROUP BY 1),
k AS (SELECT failure_category, count(*) AS n, sum(charge_amount) AS amount FROM f GROUP BY 1),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE processing_status = 'completed') AS completed,
        count(*) FILTER (WHERE processing_status = 'failed') AS failed FROM c)
SELECT 'processing' AS panel, 'all' AS item, 'total' AS measure, CAST(total AS DOUBLE) AS value FROM a
UNION ALL SELECT 'processing', 'all', 'completed', completed FROM a
UNION ALL SELECT 'processing', 'all', 'failed', failed FROM a
UNION ALL SELECT 'processing', 'all', 'success_percent', CASE WHEN total = 0 THEN 0 ELSE completed * 100.0 / total END FROM a
UNION ALL SELECT 'failures', failure_category, 'count', n FROM k
UNION ALL SELECT 'failures', failure_category, 'amount', amount FROM k
UNION ALL SELECT 'failures', failure_category, 'count_percent', n * 100.0 / sum(n) OVER () FROM k
UNION ALL SELECT 'throughput', strftime(created_at, '%Y-%m-%d'), 'claims', count(*) FROM c GROUP BY 2
UNION ALL SELECT 'revenue', insurance_type, 'claims', claims FROM r
UNION ALL SELECT 'revenue', insurance_type, 'charges', charges FROM r
UNION ALL SELECT 'revenue', insurance_type, 'expected', expected FROM r
UNION ALL SELECT 'revenue', insurance_type, 'charge_percent', coalesce(charges * 100.0 / nullif(sum(charges) OVER (), 0), 0) FROM r
UNION ALL SELECT 'rvu', category, 'total_rvu', sum(rvu) FROM p WHERE category IS NOT NULL GROUP BY 2
"""
