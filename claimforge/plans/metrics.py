"""Metric and alert evaluation over the worker metric samples: threshold
and hold-time alerts, hysteresis replay, histogram quantiles, counter rates
and recording rules, SLA adherence, trailing statistics, EMA, anomaly
detection, trend classification, seasonal features and scaling
recommendations.

Resent samples are removed first (earliest received copy per id).
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from claimforge.functions import seconds_between, trunc_ts
from claimforge.operators.dedup import metric_samples
from claimforge.operators.quantiles import exact_quantiles, nearest
from claimforge.operators.series import counter_increase, in_blocks, timed, with_value
from claimforge.operators.timeline import DAY_US, HOUR_US, previous_value, running_max, time_frames
from claimforge.plans.params import as_of_ts, ts_lit
from claimforge.sources.tables import Tables

SLA_THROUGHPUT = 6667.0  # target claims per second
LATENCY_TARGET_MS = 100.0


def samples(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Metric samples with resent copies removed (copies are resolved before
    any filter, so a copy that differs does not leak through a filter)."""
    m = metric_samples(Tables(spark, base).performance_metrics)
    if names:
        m = m.filter(F.col("metric_name").isin(*names))
    return with_value(m)


# ---------------------------------------------------------------------------
# alerts
# ---------------------------------------------------------------------------

def metric_threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One row per (sample, alert) for per-sample resource and target checks."""
    s = samples(spark, base, ["cpu_percent", "memory_percent", "db_pool_usage_percent",
                              "cache_hit_ratio", "throughput_claims_per_sec", "latency_ms"])
    n, v = F.col("metric_name"), F.col("value")
    alerts = F.array_compact(F.array(
        F.when((n == "cpu_percent") & (v > 90), F.lit("high_cpu")),
        F.when((n == "cpu_percent") & (v < 10), F.lit("low_cpu")),
        F.when((n == "memory_percent") & (v > 85), F.lit("high_memory")),
        F.when((n == "db_pool_usage_percent") & (v > 90), F.lit("pool_exhausted")),
        F.when((n == "cache_hit_ratio") & (v < 80), F.lit("low_cache_hit")),
        F.when((n == "throughput_claims_per_sec") & (v > 0) & (v < SLA_THROUGHPUT), F.lit("throughput_below_target")),
        F.when((n == "latency_ms") & (v > LATENCY_TARGET_MS), F.lit("latency_above_target"))))
    return s.select("id", "service_name", "recorded_at", F.explode(alerts).alias("alert"), "value")


# (metric, warning, critical, recovery)
HYSTERESIS = [("cpu_percent", 70.0, 85.0, 60.0), ("memory_percent", 75.0, 90.0, 65.0),
              ("queue_depth", 1000.0, 5000.0, 500.0)]


def alert_hysteresis(spark: SparkSession, base: str) -> DataFrame:
    """Replay warning/critical alerts with recovery thresholds.

    An alert ends only at a recovery, so the samples after one recovery up to
    and including the next can be judged as one group: its first warning sample
    starts a warning unless a critical one came earlier, its first critical
    sample starts a critical alert, and its recovery resolves what is active.
    """
    s = samples(spark, base, [m for m, *_ in HYSTERESIS])
    levels = F.create_map(*[x for m, wv, cv, rv in HYSTERESIS
                            for x in (F.lit(m), F.struct(F.lit(wv).alias("w"), F.lit(cv).alias("c"), F.lit(rv).alias("r")))])
    level, v = F.element_at(levels, F.col("metric_name")), F.col("value")
    kind = F.when(v >= level["c"], "critical").when(v >= level["w"], "warning").when(v <= level["r"], "recovery")
    s = timed(s.withColumn("_kind", kind).filter("_kind is not null"))
    keys = ["service_name", "metric_name"]
    s = s.withColumn("_recovery", F.when(F.col("_kind") == "recovery", F.struct("_us", "_rid")))
    s = previous_value(running_max(s, keys, "_recovery", "_latest"), keys, "_latest", "_since")
    sample = F.struct("recorded_at", "_rid", "value")
    g = s.groupBy(*keys, "_since").agg(*[F.min(F.when(F.col("_kind") == k, sample)).alias(k) for k in ("warning", "critical", "recovery")])
    warned = F.col("warning").isNotNull() & (F.col("critical").isNull() | (F.col("warning") < F.col("critical")))
    superseded = F.col("critical").isNotNull()

    def alert(severity: str, threshold: str, replaced: Column) -> Column:
        return F.struct(F.col(severity)["recorded_at"].alias("triggered_at"), F.lit(severity).alias("severity"),
                        F.col(severity)["value"].alias("value"), level[threshold].alias("threshold"),
                        replaced.alias("superseded"), F.when(~replaced, F.col("recovery")["recorded_at"]).alias("resolved_at"))

    started = F.array_compact(F.array(F.when(warned, alert("warning", "w", superseded)),
                                      F.when(superseded, alert("critical", "c", F.lit(False)))))
    return g.select(*keys, F.inline(started)).withColumn(
        "duration_seconds", F.timestamp_diff("SECOND", F.col("triggered_at"), F.col("resolved_at")))


# ---------------------------------------------------------------------------
# histograms, counters, recording rules, SLA
# ---------------------------------------------------------------------------

def latency_histogram_quantile(spark: SparkSession, base: str, q: float = 0.95) -> DataFrame:
    """Quantile from cumulative 'le' buckets per (service, sample time),
    linear inside the bucket; the bucket list of one sample is small and
    fixed, so it is handled as an array per group."""
    s = samples(spark, base, ["claim_latency_seconds_bucket"])
    le_txt = F.get_json_object("tags", "$.le")
    le = F.when(le_txt == "+Inf", F.lit(float("inf"))).otherwise(le_txt.cast("double"))
    g = s.filter(le.isNotNull()).groupBy("service_name", "recorded_at").agg(
        F.array_sort(F.collect_list(F.struct(le.alias("le"), F.col("value").alias("cnt")))).alias("b"))
    b = F.col("b")
    total = F.try_element_at(F.filter(b, lambda x: x.le == float("inf")), F.lit(1)).cnt
    rank = F.lit(q) * total
    idx = F.array_position(F.transform(b, lambda x: x.cnt >= rank), True)
    cur = F.element_at(b, idx.cast("int"))
    prev = F.when(idx > 1, F.element_at(b, (idx - 1).cast("int")))
    lower = F.coalesce(prev.le, F.lit(0.0))
    below = F.coalesce(prev.cnt, F.lit(0.0))
    finite = F.filter(b, lambda x: x.le != float("inf"))
    largest = F.array_max(F.transform(finite, lambda x: x.le))
    in_bucket = cur.cnt - below
    est = F.when(cur.le == float("inf"), largest) \
        .when(in_bucket > 0, lower + (cur.le - lower) * (rank - below) / in_bucket)
    return g.select("service_name", "recorded_at", total.alias("total"),
                    F.when(total.isNotNull() & (idx > 0), est).alias("p95_seconds"))


COUNTERS = ["claims_processed_total", "claims_failed_total"]


def counter_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per-interval increase and rate of the cumulative counters (restarts
    count the new value) and intervals without progress."""
    s = samples(spark, base, COUNTERS)
    x = counter_increase(s, ["service_name", "metric_name"]).filter(F.col("_prev_ts").isNotNull())
    secs = seconds_between("_prev_ts", "recorded_at")
    return x.select("id", "service_name", "metric_name", "recorded_at", "increase",
                    F.when(secs != 0, F.col("increase") / secs).alias("rate"),
                    (F.col("increase") == 0).alias("no_progress"))


def recording_rules(spark: SparkSession, base: str) -> DataFrame:
    """Precomputed rates at every processed-counter sample: 5-minute
    processed/failed rates and failure percent, 1-hour processed rate and
    1-day processed volume.  Spans are (t - w, t]."""
    x = counter_increase(samples(spark, base, COUNTERS), ["service_name", "metric_name"])
    processed, failed = [F.when(F.col("metric_name") == m, F.col("increase")).cast("decimal(28,6)") for m in COUNTERS]
    minute = 60 * 1_000_000
    x = time_frames(x.select("service_name", "metric_name", "recorded_at", "increase", "_us", "_rid"), ["service_name"], {
        "p5": (processed, 5 * minute), "f5": (failed, 5 * minute), "p1h": (processed, HOUR_US), "p1d": (processed, DAY_US)})
    # samples of one time share their sums: one row each time
    x = x.filter(F.col("metric_name") == COUNTERS[0]).dropDuplicates(["service_name", "recorded_at"])
    p5, f5, p1h, p1d = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("p5", "f5", "p1h", "p1d")]
    return x.select("service_name", F.col("recorded_at").alias("t"),
                    (p5 / 300.0).alias("processed_rate_5m"), (f5 / 300.0).alias("failed_rate_5m"),
                    F.when(p5 + f5 != 0, f5 * 100.0 / (p5 + f5)).alias("failure_percent_5m"),
                    (p1h / 3600.0).alias("processed_rate_1h"), p1d.alias("daily_processed"))


def sla_target_adherence(spark: SparkSession, base: str) -> DataFrame:
    """Hourly throughput adherence per service against 6667 claims/s."""
    s = samples(spark, base, ["throughput_claims_per_sec"])
    g = s.groupBy("service_name", trunc_ts("hour", "recorded_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("value").alias("avg_throughput"),
        F.count_if(F.col("value") >= SLA_THROUGHPUT).alias("_met"))
    return g.select("service_name", "hour", "samples", "avg_throughput",
                    F.least(F.lit(100.0), F.col("avg_throughput") / SLA_THROUGHPUT * 100.0).alias("adherence"),
                    (F.col("_met") * 100.0 / F.col("samples")).alias("met_percent"))


def rolling_target_grade(spark: SparkSession, base: str, as_of=None, minutes: int = 5) -> DataFrame:
    """Throughput and latency over the last N minutes per service, graded by
    how often the throughput target was met."""
    s = samples(spark, base, ["throughput_claims_per_sec", "latency_ms"])
    now = as_of_ts(as_of, s, "recorded_at")
    s = s.filter((F.col("recorded_at") > ts_lit(now - dt.timedelta(minutes=minutes)))
                 & (F.col("recorded_at") <= ts_lit(now)))
    tp = F.col("metric_name") == "throughput_claims_per_sec"
    lat = F.col("metric_name") == "latency_ms"
    g = s.groupBy("service_name").agg(
        F.count_if(tp).alias("samples"), F.avg(F.when(tp, F.col("value"))).alias("avg_throughput"),
        F.max(F.when(tp, F.col("value"))).alias("max_throughput"),
        F.count_if(tp & (F.col("value") >= SLA_THROUGHPUT)).alias("_tm"),
        F.count_if(lat).alias("_ln"), F.count_if(lat & (F.col("value") <= LATENCY_TARGET_MS)).alias("_lm"))
    g = g.filter(F.col("samples") > 0)
    met = F.col("_tm") * 100.0 / F.col("samples")
    return g.select("service_name", "samples", "avg_throughput", "max_throughput",
                    met.alias("throughput_met_percent"),
                    F.when(F.col("_ln") > 0, F.col("_lm") * 100.0 / F.col("_ln")).alias("latency_met_percent"),
                    F.when(met >= 90, "EXCELLENT").when(met >= 70, "GOOD").when(met >= 50, "FAIR")
                    .otherwise("POOR").alias("grade"))


def nearest_rank_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per service and day: mean and nearest-rank p95/p99 of latency."""
    s = samples(spark, base, ["latency_ms"]).withColumn("day", F.to_date("recorded_at"))
    ranks = exact_quantiles(s, ["service_name", "day"], "value", {"p95": 0.95, "p99": 0.99}, nearest)
    return s.groupBy("service_name", "day").agg(F.count("*").alias("n"), F.avg("value").alias("avg")).join(ranks, ["service_name", "day"])


def load_estimates(spark: SparkSession, base: str) -> DataFrame:
    """Closed-form resource estimates from each queue-depth sample: CPU
    (20 + depth/100, extra capped at 80, total at 100), memory (30 +
    depth/200, extra capped at 50, total at 90) and throughput (100 + 0.2 x
    depth below 500, then 200 + 0.05 x (depth - 500))."""
    s = samples(spark, base, ["queue_depth"])
    q = F.col("value")
    cpu = F.least(F.lit(20.0) + F.least(q / 100.0, F.lit(80.0)), F.lit(100.0))
    mem = F.least(F.lit(30.0) + F.least(q / 200.0, F.lit(50.0)), F.lit(90.0))
    thr = F.when(q < 500, F.lit(100.0) + q * 0.2).otherwise(F.lit(200.0) + (q - 500) * 0.05)
    return s.select("id", "service_name", "recorded_at", F.col("value").alias("queue_depth"),
                    cpu.alias("est_cpu_percent"), mem.alias("est_memory_percent"), thr.alias("est_throughput"))


# ---------------------------------------------------------------------------
# trailing statistics, forecasts, anomalies, trends
# ---------------------------------------------------------------------------

def metric_trailing_stats(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 5-sample mean/max/std/change and the value 5 samples later."""
    s, w = in_blocks(samples(spark, base), ["service_name", "metric_name", "tags"], before=4, after=5)
    return trailing_five(s, w).filter("_own").select(
        "id", "service_name", "metric_name", "recorded_at", "value", "mean5", "max5", "std5", "change5", "lead5")


def trailing_five(s: DataFrame, w: WindowSpec) -> DataFrame:
    f = w.rowsBetween(-4, 0)
    return s.withColumns({
        "mean5": F.avg("value").over(f), "max5": F.max("value").over(f), "std5": F.stddev_pop("value").over(f),
        "change5": F.col("value") - F.first("value").over(f), "lead5": F.lead("value", 5).over(w)})


def linear_forecasts(s: DataFrame, horizon: int) -> DataFrame:
    """Samples with the slope of their last ten, the value expected ``horizon``
    samples later (clamped per metric), and the sample found there."""
    x, w = in_blocks(s, ["service_name", "metric_name"], before=9, after=horizon)
    f = w.rowsBetween(-9, 0)
    n = F.count(F.lit(1)).over(f)
    x = x.withColumns({"_n": n, "slope": (F.col("value") - F.first("value").over(f)) / n,
                       "later": F.lead(F.struct("recorded_at", "value"), horizon).over(w)}).filter("_own")
    raw = F.greatest(F.col("value") + F.col("slope") * horizon, F.lit(0.0))
    clamped = F.when(F.col("metric_name") == "queue_depth", raw).otherwise(F.least(raw, F.lit(100.0)))
    return x.withColumn("forecast", F.when(F.col("_n") < 2, F.col("value")).otherwise(clamped))


def metric_trend_forecast(spark: SparkSession, base: str, horizon: int = 5) -> DataFrame:
    """Linear-trend forecast from the last ten samples, clamped per metric."""
    return linear_forecasts(samples(spark, base, ["queue_depth", "cpu_percent", "memory_percent"]), horizon).select(
        "id", "service_name", "metric_name", "recorded_at", "slope", "forecast")


# A sample this many places back weighs 0.9 ** 1000, far below a double's precision.
EMA_REACH = 1000


def _ema_block(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("_at")
    pdf["ema"] = pdf["value"].ewm(alpha=0.1, adjust=False).mean()
    return pdf.loc[pdf["_own"], ["id", "service_name", "metric_name", "recorded_at", "ema"]]


def metric_ema(spark: SparkSession, base: str) -> DataFrame:
    """EMA (alpha 0.1, seeded by the first value) per series.  The recurrence
    is sequential, but forgets: each block of a series starts from the samples
    just before it."""
    keys = ["service_name", "metric_name", "tags"]
    s, _ = in_blocks(samples(spark, base).select("id", *keys, "recorded_at", "value"), keys, before=EMA_REACH)
    return s.select("id", *keys, "recorded_at", "value", "_block", "_at", "_own").groupBy(*keys, "_block").applyInPandas(
        _ema_block, "id long, service_name string, metric_name string, recorded_at timestamp_ntz, ema double")


# metric -> (threshold, history length, minimum history)
ZSCORE = {"cpu_percent": (2.0, 29, 10), "memory_percent": (2.0, 29, 10), "queue_depth": (3.0, 19, 5)}


def metric_zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Samples far from the mean of their recent history (current excluded)."""
    lengths = sorted({hist for _, hist, _ in ZSCORE.values()})
    s, w = in_blocks(samples(spark, base, list(ZSCORE)), ["service_name", "metric_name"], before=max(lengths))
    rules = F.create_map(*[x for m, (thr, hist, need) in ZSCORE.items() for x in (
        F.lit(m), F.struct(F.lit(thr).alias("threshold"), F.lit(hist).alias("hist"), F.lit(need).alias("need")))])
    s = s.withColumn("_rule", F.element_at(rules, F.col("metric_name")))

    def history(measure: Column) -> Column:
        return F.coalesce(*[F.when(F.col("_rule.hist") == n, measure.over(w.rowsBetween(-n, -1))) for n in lengths])

    x = s.withColumns({"mean": history(F.avg("value")), "std": history(F.stddev_pop("value")), "_k": history(F.count("value"))})
    thr = F.col("_rule.threshold")
    x = x.filter(F.col("_own") & (F.col("_k") >= F.col("_rule.need")) & (F.col("std") > 0))
    x = x.withColumn("z", F.abs(F.col("value") - F.col("mean")) / F.col("std")).filter(F.col("z") > thr)
    return x.select("id", "service_name", "metric_name", "recorded_at", "value", "mean", "std", "z", thr.alias("threshold"),
                    F.when(F.col("z") > 1.5 * thr, "high").otherwise("medium").alias("severity"))


BASELINE = {"cpu_percent": 2.5, "memory_percent": 2.0, "queue_depth": 3.0, "latency_ms": 2.0}


def baseline_anomalies_24h(spark: SparkSession, base: str) -> DataFrame:
    """Deviation from a trailing baseline of up to 1440 previous samples."""
    s = samples(spark, base, list(BASELINE))
    thr = F.element_at(F.create_map(*[x for k, v in BASELINE.items() for x in (F.lit(k), F.lit(v))]),
                       F.col("metric_name"))
    s, w = in_blocks(s, ["service_name", "metric_name"], before=1440)
    f = w.rowsBetween(-1440, -1)
    x = s.select("id", "service_name", "metric_name", "value", "_own", thr.alias("thr"),
                 F.avg("value").over(f).alias("mean"), F.stddev_pop("value").over(f).alias("std"),
                 F.count("value").over(f).alias("_k"))
    x = x.filter(F.col("_own") & (F.col("_k") >= 10) & (F.col("std") > 0))
    x = x.withColumn("z", F.abs(F.col("value") - F.col("mean")) / F.col("std")).filter(F.col("z") > F.col("thr"))
    return x.select("id", "metric_name", "service_name", "z",
                    F.when(F.col("z") > 1.5 * F.col("thr"), "critical").otherwise("warning").alias("severity"),
                    F.least(F.lit(0.99), F.col("z") / F.col("thr")).alias("confidence"))


def throughput_drop_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Three consecutive throughput samples where both later ones fall below
    90 % of the first within five minutes."""
    s, w = in_blocks(samples(spark, base, ["throughput_claims_per_sec"]), ["service_name"], before=2)
    x = s.select("id", "service_name", "recorded_at", "_own", F.col("value").alias("v3"),
                 F.lag("value", 1).over(w).alias("v2"), F.lag("value", 2).over(w).alias("v1"),
                 F.lag("recorded_at", 2).over(w).alias("_t1"))
    cond = (F.col("v2") < 0.9 * F.col("v1")) & (F.col("v3") < 0.9 * F.col("v1")) & \
        (seconds_between("_t1", "recorded_at") <= 300)
    return x.filter(F.col("_own") & cond).select("id", "service_name", "recorded_at", "v1", "v2", "v3")


def metric_trend_class(spark: SparkSession, base: str, last: int = 30) -> DataFrame:
    """Least-squares slope, r2 and volatility over the last 30 samples of
    each series, with a trend class."""
    s = samples(spark, base)
    w = Window.partitionBy("service_name", "metric_name").orderBy(F.desc("recorded_at"), F.desc("id"))
    x = s.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= last)
    x = x.withColumn("_x", (F.count(F.lit(1)).over(Window.partitionBy("service_name", "metric_name"))
                            - F.col("_rn")).cast("double"))
    g = x.groupBy("service_name", "metric_name").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("value", "_x").alias("slope"),
        F.regr_r2("value", "_x").alias("r2"), F.stddev_pop("value").alias("_sd"), F.avg("value").alias("_m"))
    sl = F.col("slope")
    trend = (F.when(F.col("n") < 10, "insufficient_data").when(sl > 5, "growing_fast").when(sl > 1, "growing_slow")
             .when(sl < -5, "shrinking_fast").when(sl < -1, "shrinking_slow").otherwise("stable"))
    return g.select("service_name", "metric_name", "n", "slope", "r2",
                    F.when(F.col("_m") != 0, F.col("_sd") / F.col("_m")).alias("volatility"), trend.alias("trend"))


def seasonal_lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Queue-depth samples with values about 1 h and 24 h earlier, a 7-day
    mean (both ends included) and calendar parts."""
    s = timed(samples(spark, base, ["queue_depth"])).select("id", "service_name", "recorded_at", "value", "metric_value", "_us", "_rid")
    week, v = 7 * DAY_US + 1, F.col("metric_value")
    s = time_frames(s, ["service_name"], {"_sum": (v.cast("decimal(28,6)"), week), "_n": (v.isNotNull().cast("long"), week)},
                    {"lag_1h": (F.col("value"), HOUR_US), "lag_24h": (F.col("value"), DAY_US)})
    t = F.col("recorded_at")
    wd = F.weekday(t)
    return s.select(
        "id", "service_name", "recorded_at", "value", "lag_1h", "lag_24h",
        F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n")).alias("mean_7d"),
        F.hour(t).alias("hour"), wd.alias("weekday"), F.month(t).alias("month"),
        ((wd < 5) & (F.hour(t) >= 9) & (F.hour(t) < 17)).alias("business_hours"))


# ---------------------------------------------------------------------------
# The results stated in SQL (DuckDB)
# ---------------------------------------------------------------------------

SAMPLES_SQL = """s AS (SELECT *, CAST(metric_value AS DOUBLE) AS value
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn FROM performance_metrics) WHERE rn = 1)"""

METRIC_THRESHOLD_ALERTS_SQL = f"""
WITH {SAMPLES_SQL}
SELECT id, service_name, recorded_at, 'high_cpu' AS alert, value FROM s WHERE metric_name = 'cpu_percent' AND value > 90
UNION ALL SELECT id, service_name, recorded_at, 'low_cpu', value FROM s WHERE metric_name = 'cpu_percent' AND value < 10
UNION ALL SELECT id, service_name, recorded_at, 'high_memory', value FROM s WHERE metric_name = 'memory_percent' AND value > 85
UNION ALL SELECT id, service_name, recorded_at, 'pool_exhausted', value FROM s
  WHERE metric_name = 'db_pool_usage_percent' AND value > 90
UNION ALL SELECT id, service_name, recorded_at, 'low_cache_hit', value FROM s WHERE metric_name = 'cache_hit_ratio' AND value < 80
UNION ALL SELECT id, service_name, recorded_at, 'throughput_below_target', value FROM s
  WHERE metric_name = 'throughput_claims_per_sec' AND value > 0 AND value < 6667
UNION ALL SELECT id, service_name, recorded_at, 'latency_above_target', value FROM s WHERE metric_name = 'latency_ms' AND value > 100
"""

COUNTER_RATES_SQL = f"""
WITH {SAMPLES_SQL},
x AS (SELECT id, service_name, metric_name, recorded_at, value,
        lag(value) OVER w AS prev, lag(recorded_at) OVER w AS prev_ts
      FROM s WHERE metric_name IN ('claims_processed_total', 'claims_failed_total')
      WINDOW w AS (PARTITION BY service_name, metric_name ORDER BY recorded_at, id))
SELECT id, service_name, metric_name, recorded_at,
  CASE WHEN value < prev THEN value ELSE value - prev END AS increase,
  CASE WHEN epoch_us(recorded_at) <> epoch_us(prev_ts)
       THEN (CASE WHEN value < prev THEN value ELSE value - prev END) / ((epoch_us(recorded_at) - epoch_us(prev_ts)) / 1e6)
  END AS rate,
  (CASE WHEN value < prev THEN value ELSE value - prev END) = 0 AS no_progress
FROM x WHERE prev_ts IS NOT NULL
"""

SLA_TARGET_ADHERENCE_SQL = f"""
WITH {SAMPLES_SQL}
SELECT service_name, date_trunc('hour', recorded_at) AS hour, count(*) AS samples, avg(value) AS avg_throughput,
  least(100.0, avg(value) / 6667.0 * 100.0) AS adherence, count(*) FILTER (WHERE value >= 6667) * 100.0 / count(*) AS met_percent
FROM s WHERE metric_name = 'throughput_claims_per_sec' GROUP BY 1, 2
"""

NEAREST_RANK_PERCENTILES_SQL = f"""
WITH {SAMPLES_SQL}
SELECT service_name, CAST(recorded_at AS DATE) AS day, count(*) AS n, avg(value) AS avg,
  list_sort(list(value))[CAST(least(floor(count(*) * 0.95), count(*) - 1) AS BIGINT) + 1] AS p95,
  list_sort(list(value))[CAST(least(floor(count(*) * 0.99), count(*) - 1) AS BIGINT) + 1] AS p99
FROM s WHERE metric_name = 'latency_ms' GROUP BY 1, 2
"""

METRIC_TRAILING_STATS_SQL = f"""
WITH {SAMPLES_SQL}
SELECT id, service_name, metric_name, recorded_at, value, avg(value) OVER f AS mean5, max(value) OVER f AS max5,
  stddev_pop(value) OVER f AS std5, value - first_value(value) OVER f AS change5, lead(value, 5) OVER w AS lead5
FROM s
WINDOW w AS (PARTITION BY service_name, metric_name, tags ORDER BY recorded_at, id),
       f AS (PARTITION BY service_name, metric_name, tags ORDER BY recorded_at, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

METRIC_TREND_FORECAST_SQL = f"""
WITH {SAMPLES_SQL},
x AS (SELECT id, service_name, metric_name, recorded_at, value, count(*) OVER f AS n,
        (value - first_value(value) OVER f) / count(*) OVER f AS slope
      FROM s WHERE metric_name IN ('queue_depth', 'cpu_percent', 'memory_percent')
      WINDOW f AS (PARTITION BY service_name, metric_name ORDER BY recorded_at, id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT id, service_name, metric_name, recorded_at, slope,
  CASE WHEN n < 2 THEN value WHEN metric_name = 'queue_depth' THEN greatest(value + slope * 5, 0.0)
       ELSE least(greatest(value + slope * 5, 0.0), 100.0) END AS forecast
FROM x
"""

THROUGHPUT_DROP_ALERTS_SQL = f"""
WITH {SAMPLES_SQL},
x AS (SELECT id, service_name, recorded_at, value AS v3, lag(value, 1) OVER w AS v2, lag(value, 2) OVER w AS v1,
        lag(recorded_at, 2) OVER w AS t1
      FROM s WHERE metric_name = 'throughput_claims_per_sec'
      WINDOW w AS (PARTITION BY service_name ORDER BY recorded_at, id))
SELECT id, service_name, recorded_at, v1, v2, v3 FROM x
WHERE v2 < 0.9 * v1 AND v3 < 0.9 * v1 AND (epoch_us(recorded_at) - epoch_us(t1)) / 1e6 <= 300
"""


def _zscore_sql(metric: str, thr: float, hist: int, need: int) -> str:
    return f"""SELECT id, service_name, metric_name, recorded_at, value, m AS mean, sd AS std, abs(value - m) / sd AS z,
  {thr} AS threshold, CASE WHEN abs(value - m) / sd > {1.5 * thr} THEN 'high' ELSE 'medium' END AS severity
FROM (SELECT *, avg(value) OVER f AS m, stddev_pop(value) OVER f AS sd, count(value) OVER f AS k
      FROM s WHERE metric_name = '{metric}'
      WINDOW f AS (PARTITION BY service_name, metric_name ORDER BY recorded_at, id
                   ROWS BETWEEN {hist} PRECEDING AND 1 PRECEDING))
WHERE k >= {need} AND sd > 0 AND abs(value - m) / sd > {thr}"""


METRIC_ZSCORE_ANOMALIES_SQL = f"WITH {SAMPLES_SQL}\n" + "\nUNION ALL\n".join(
    _zscore_sql(m, thr, h, n) for m, (thr, h, n) in ZSCORE.items())

BASELINE_ANOMALIES_24H_SQL = f"""
WITH {SAMPLES_SQL},
t AS (SELECT * FROM (VALUES ('cpu_percent', 2.5), ('memory_percent', 2.0), ('queue_depth', 3.0), ('latency_ms', 2.0))
      v(metric_name, thr)),
x AS (SELECT s.id, s.metric_name, s.service_name, s.value, t.thr,
        avg(value) OVER f AS m, stddev_pop(value) OVER f AS sd, count(value) OVER f AS k
      FROM s JOIN t ON s.metric_name = t.metric_name
      WINDOW f AS (PARTITION BY s.service_name, s.metric_name ORDER BY s.recorded_at, s.id
                   ROWS BETWEEN 1440 PRECEDING AND 1 PRECEDING))
SELECT id, metric_name, service_name, abs(value - m) / sd AS z,
  CASE WHEN abs(value - m) / sd > 1.5 * thr THEN 'critical' ELSE 'warning' END AS severity,
  least(0.99, abs(value - m) / sd / thr) AS confidence
FROM x WHERE k >= 10 AND sd > 0 AND abs(value - m) / sd > thr
"""

ROLLING_TARGET_GRADE_SQL = f"""
WITH {SAMPLES_SQL},
w AS (SELECT * FROM s WHERE metric_name IN ('throughput_claims_per_sec', 'latency_ms')
      AND recorded_at > (SELECT max(recorded_at) FROM s WHERE metric_name IN ('throughput_claims_per_sec', 'latency_ms'))
                         - INTERVAL 5 MINUTE),
g AS (SELECT service_name, count(*) FILTER (WHERE metric_name = 'throughput_claims_per_sec') AS samples,
        avg(value) FILTER (WHERE metric_name = 'throughput_claims_per_sec') AS avg_throughput,
        max(value) FILTER (WHERE metric_name = 'throughput_claims_per_sec') AS max_throughput,
        count(*) FILTER (WHERE metric_name = 'throughput_claims_per_sec' AND value >= 6667) AS tm,
        count(*) FILTER (WHERE metric_name = 'latency_ms') AS ln,
        count(*) FILTER (WHERE metric_name = 'latency_ms' AND value <= 100) AS lm
      FROM w GROUP BY 1)
SELECT service_name, samples, avg_throughput, max_throughput, tm * 100.0 / samples AS throughput_met_percent,
  CASE WHEN ln > 0 THEN lm * 100.0 / ln END AS latency_met_percent,
  CASE WHEN tm * 100.0 / samples >= 90 THEN 'EXCELLENT' WHEN tm * 100.0 / samples >= 70 THEN 'GOOD'
       WHEN tm * 100.0 / samples >= 50 THEN 'FAIR' ELSE 'POOR' END AS grade
FROM g WHERE samples > 0
"""

LATENCY_HISTOGRAM_QUANTILE_SQL = f"""
WITH {SAMPLES_SQL},
b AS (SELECT service_name, recorded_at, value AS cnt,
        CASE WHEN json_extract_string(tags, '$.le') = '+Inf' THEN 'Infinity'::DOUBLE
             ELSE TRY_CAST(json_extract_string(tags, '$.le') AS DOUBLE) END AS le
      FROM s WHERE metric_name = 'claim_latency_seconds_bucket'),
b2 AS (SELECT *, lag(le) OVER w AS prev_le, lag(cnt) OVER w AS prev_cnt,
         max(cnt) FILTER (WHERE le = 'Infinity'::DOUBLE) OVER (PARTITION BY service_name, recorded_at) AS total,
         max(le) FILTER (WHERE le <> 'Infinity'::DOUBLE) OVER (PARTITION BY service_name, recorded_at) AS largest
       FROM b WHERE le IS NOT NULL WINDOW w AS (PARTITION BY service_name, recorded_at ORDER BY le, cnt)),
hit AS (SELECT *, row_number() OVER (PARTITION BY service_name, recorded_at ORDER BY le, cnt) AS k
        FROM b2 WHERE cnt >= 0.95 * total),
g AS (SELECT DISTINCT service_name, recorded_at, total FROM b2)
SELECT g.service_name, g.recorded_at, g.total,
  CASE WHEN h.le = 'Infinity'::DOUBLE THEN h.largest
       WHEN h.cnt - coalesce(h.prev_cnt, 0) > 0
       THEN coalesce(h.prev_le, 0) + (h.le - coalesce(h.prev_le, 0)) * (0.95 * h.total - coalesce(h.prev_cnt, 0))
            / (h.cnt - coalesce(h.prev_cnt, 0)) END AS p95_seconds
FROM g LEFT JOIN hit h ON h.service_name = g.service_name AND h.recorded_at = g.recorded_at AND h.k = 1
"""

RECORDING_RULES_SQL = f"""
WITH {SAMPLES_SQL},
c AS (SELECT service_name, metric_name, recorded_at, id,
        coalesce(CASE WHEN value < lag(value) OVER w THEN value ELSE value - lag(value) OVER w END, 0) AS inc
      FROM s WHERE metric_name IN ('claims_processed_total', 'claims_failed_total')
      WINDOW w AS (PARTITION BY service_name, metric_name ORDER BY recorded_at, id)),
x AS (SELECT service_name, metric_name, recorded_at,
        sum(CASE WHEN metric_name = 'claims_processed_total' THEN inc ELSE 0 END) OVER r5 AS p5,
        sum(CASE WHEN metric_name = 'claims_failed_total' THEN inc ELSE 0 END) OVER r5 AS f5,
        sum(CASE WHEN metric_name = 'claims_processed_total' THEN inc ELSE 0 END) OVER r1h AS p1h,
        sum(CASE WHEN metric_name = 'claims_processed_total' THEN inc ELSE 0 END) OVER r1d AS p1d
      FROM c
      WINDOW r5 AS (PARTITION BY service_name ORDER BY epoch_us(recorded_at) RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW),
             r1h AS (PARTITION BY service_name ORDER BY epoch_us(recorded_at) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
             r1d AS (PARTITION BY service_name ORDER BY epoch_us(recorded_at) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW))
SELECT DISTINCT service_name, recorded_at AS t, p5 / 300.0 AS processed_rate_5m, f5 / 300.0 AS failed_rate_5m,
  CASE WHEN p5 + f5 <> 0 THEN f5 * 100.0 / (p5 + f5) END AS failure_percent_5m, p1h / 3600.0 AS processed_rate_1h,
  p1d AS daily_processed
FROM x WHERE metric_name = 'claims_processed_total'
"""

SEASONAL_LAG_FEATURES_SQL = f"""
WITH {SAMPLES_SQL},
q AS (SELECT id, service_name, recorded_at, value FROM s WHERE metric_name = 'queue_depth')
SELECT q.id, q.service_name, q.recorded_at, q.value,
  (SELECT arg_max(p.value, (p.recorded_at, p.id)) FROM q p WHERE p.service_name = q.service_name
     AND p.recorded_at = (SELECT max(recorded_at) FROM q p2 WHERE p2.service_name = q.service_name
                          AND p2.recorded_at <= q.recorded_at - INTERVAL 1 HOUR)) AS lag_1h,
  (SELECT arg_max(p.value, (p.recorded_at, p.id)) FROM q p WHERE p.service_name = q.service_name
     AND p.recorded_at = (SELECT max(recorded_at) FROM q p2 WHERE p2.service_name = q.service_name
                          AND p2.recorded_at <= q.recorded_at - INTERVAL 24 HOUR)) AS lag_24h,
  (SELECT avg(p.value) FROM q p WHERE p.service_name = q.service_name
     AND p.recorded_at BETWEEN q.recorded_at - INTERVAL 7 DAY AND q.recorded_at) AS mean_7d,
  hour(q.recorded_at) AS hour, isodow(q.recorded_at) - 1 AS weekday, month(q.recorded_at) AS month,
  isodow(q.recorded_at) - 1 < 5 AND hour(q.recorded_at) >= 9 AND hour(q.recorded_at) < 17 AS business_hours
FROM q
"""
