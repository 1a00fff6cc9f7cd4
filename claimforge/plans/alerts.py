"""Alert rules kept as data and the episodes in which they fire.

A rule is a row: the metric it watches, an optional level the metric is taken as a
percentage of, a comparison and its limit, the minutes it must hold, and a severity.
``firing_episodes`` turns any such rows into conditions and finds the episodes of all
rules in one pass, so a further rule is a further row.

A series of samples is cut into buckets of time.  What one bucket hands to the next
(whether the condition held at its end, and since when) is one row per bucket, so a
long series is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.operators.timeline import HOUR_US, previous_value, running_max, with_time
from claimforge.plans.metrics import RECORDING_RULES_SQL, SAMPLES_SQL, SLA_THROUGHPUT, recording_rules, samples
from claimforge.sources.tables import small

RULE_SCHEMA = ("rule string, metric string, percent_of double, comparison string, limit double, hold_minutes double, "
               "severity string")

# The operations rules.  Metrics are those of the samples and of ``recording_rules``.
OPERATIONS_RULES = [
    ("HighCPUUsage", "cpu_percent", None, ">", 85.0, 5.0, "warning"),
    ("CriticalCPUUsage", "cpu_percent", None, ">", 95.0, 2.0, "critical"),
    ("DatabaseConnectionsHigh", "db_pool_usage_percent", None, ">", 80.0, 2.0, "warning"),
    ("QueueDepthHigh", "queue_depth", None, ">", 1000.0, 3.0, "warning"),
    ("CacheHitRateLow", "cache_hit_ratio", None, "<", 70.0, 5.0, "warning"),
    ("SLATargetMissed", "throughput_claims_per_sec", SLA_THROUGHPUT, "<", 90.0, 5.0, "warning"),
    ("SLACriticalMiss", "throughput_claims_per_sec", SLA_THROUGHPUT, "<", 75.0, 2.0, "critical"),
    ("BatchProcessingStalled", "processed_rate_5m", None, "=", 0.0, 5.0, "critical"),
    ("ClaimsFailureRateHigh", "failure_percent_5m", None, ">", 10.0, 3.0, "warning"),
    ("ClaimsFailureRateCritical", "failure_percent_5m", None, ">", 25.0, 1.0, "critical"),
]


def firing_episodes(points: DataFrame, rules: DataFrame, bucket_us: int = 6 * HOUR_US) -> DataFrame:
    """Episodes of ``rules`` over ``points`` (``service_name``, ``metric``, ``at``, ``id``, ``value``).

    An episode is a maximal run of consecutive points, by time and then id, at which
    the condition holds; it fires at the first point that lies the rule's hold time
    after its start.  Null values do not hold.  A rule of an unknown comparison is an error."""
    value = F.when(F.col("percent_of").isNull(), F.col("value")).otherwise(F.col("value") / F.col("percent_of") * 100)
    holds = (F.when(F.col("comparison") == ">", value > F.col("limit")).when(F.col("comparison") == "<", value < F.col("limit"))
             .when(F.col("comparison") == "=", value == F.col("limit"))
             .otherwise(F.raise_error(F.concat(F.lit("unknown comparison in rule "), "rule")).cast("boolean")))
    x = points.join(small(rules), "metric").select(
        "service_name", "rule", "severity", "at", F.col("id").alias("_rid"), F.coalesce(holds, F.lit(False)).alias("_holds"),
        (F.col("hold_minutes") * 60_000_000).cast("long").alias("_hold_us"))
    keys = ["service_name", "rule"]
    x = previous_value(with_time(x, "at", bucket_us), keys, "_holds", "_held")
    begins = F.col("_holds") & ~F.coalesce("_held", F.lit(False))
    x = running_max(x.withColumn("_start", F.when(begins, F.struct("_us", "_rid"))), keys, "_start", "_episode")
    reached = F.col("_us") - F.col("_episode._us") >= F.col("_hold_us")
    return x.filter("_holds").groupBy(*keys, "severity", "_episode").agg(
        F.min("at").alias("started_at"), F.min(F.when(reached, F.col("at"))).alias("fired_at"),
        F.max("at").alias("ended_at"), F.count("*").alias("samples")).filter("fired_at is not null").drop("_episode")


def metric_points(spark: SparkSession, base: str) -> DataFrame:
    """Metric samples and the precomputed rates as one table of points."""
    rates = ["processed_rate_5m", "failed_rate_5m", "failure_percent_5m", "processed_rate_1h"]
    of_rules = recording_rules(spark, base).unpivot(["service_name", "t"], rates, "metric", "value")
    return samples(spark, base).select("service_name", F.col("metric_name").alias("metric"), F.col("recorded_at").alias("at"),
                                       "id", "value").unionByName(
        of_rules.select("service_name", "metric", F.col("t").alias("at"), F.lit(0).cast("long").alias("id"), "value"))


def alert_rule_episodes(spark: SparkSession, base: str, rules: DataFrame | None = None) -> DataFrame:
    """Every firing episode of the operations rules, or of the given ones."""
    if rules is None:
        rules = spark.createDataFrame(OPERATIONS_RULES, RULE_SCHEMA)
    return firing_episodes(metric_points(spark, base), rules).select(
        "service_name", "rule", "started_at", "severity", "fired_at", "ended_at", "samples")


# Throughput rules of the worker dashboard.
HOLD_RULES = [("throughput_low", "throughput_claims_per_sec", None, "<", 5000.0, 2.0, "warning"),
              ("throughput_critical", "throughput_claims_per_sec", None, "<", 3000.0, 1.0, "critical")]


def hold_time_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Firing episodes of throughput rules that must hold for a period."""
    points = samples(spark, base, ["throughput_claims_per_sec"]).select(
        "service_name", F.col("metric_name").alias("metric"), F.col("recorded_at").alias("at"), "id", "value")
    return firing_episodes(points, spark.createDataFrame(HOLD_RULES, RULE_SCHEMA)).select(
        "service_name", "rule", "severity", "started_at", "fired_at", "ended_at", "samples")


# SQL statements of the results

HOLD_TIME_ALERTS_SQL = f"""
WITH {SAMPLES_SQL},
r AS (SELECT * FROM (VALUES ('throughput_low', 5000.0, 120, 'warning'), ('throughput_critical', 3000.0, 60, 'critical'))
      v(rule, th, hold, severity)),
x AS (SELECT s.id, s.service_name, s.recorded_at, s.value, r.*, s.value < r.th AS c
      FROM s, r WHERE s.metric_name = 'throughput_claims_per_sec'),
x2 AS (SELECT *, lag(c) OVER (PARTITION BY service_name, rule ORDER BY recorded_at, id) AS pc FROM x),
y AS (SELECT *, sum(CASE WHEN c IS NOT DISTINCT FROM pc THEN 0 ELSE 1 END)
                  OVER (PARTITION BY service_name, rule ORDER BY recorded_at, id ROWS UNBOUNDED PRECEDING) AS isl FROM x2),
z AS (SELECT *, min(recorded_at) OVER (PARTITION BY service_name, rule, isl) AS st FROM y WHERE c)
SELECT service_name, rule, severity, min(recorded_at) AS started_at,
  min(recorded_at) FILTER (WHERE (epoch_us(recorded_at) - epoch_us(st)) / 1e6 >= hold) AS fired_at,
  max(recorded_at) AS ended_at, count(*) AS samples
FROM z GROUP BY service_name, rule, severity, isl
HAVING min(recorded_at) FILTER (WHERE (epoch_us(recorded_at) - epoch_us(st)) / 1e6 >= hold) IS NOT NULL
"""

ALERT_RULE_EPISODES_SQL = f"""
WITH {SAMPLES_SQL},
rates AS ({RECORDING_RULES_SQL}),
p AS (SELECT service_name, metric_name AS metric, recorded_at AS moment, id, value FROM s
      UNION ALL SELECT service_name, 'processed_rate_5m', t, 0, processed_rate_5m FROM rates
      UNION ALL SELECT service_name, 'failure_percent_5m', t, 0, failure_percent_5m FROM rates),
x AS (
  SELECT 'HighCPUUsage' AS rule, 'warning' AS severity, 5 AS hold, *, value > 85 AS c FROM p WHERE metric = 'cpu_percent'
  UNION ALL SELECT 'CriticalCPUUsage', 'critical', 2, *, value > 95 FROM p WHERE metric = 'cpu_percent'
  UNION ALL SELECT 'DatabaseConnectionsHigh', 'warning', 2, *, value > 80 FROM p WHERE metric = 'db_pool_usage_percent'
  UNION ALL SELECT 'QueueDepthHigh', 'warning', 3, *, value > 1000 FROM p WHERE metric = 'queue_depth'
  UNION ALL SELECT 'CacheHitRateLow', 'warning', 5, *, value < 70 FROM p WHERE metric = 'cache_hit_ratio'
  UNION ALL SELECT 'SLATargetMissed', 'warning', 5, *, value / 6667 * 100 < 90 FROM p WHERE metric = 'throughput_claims_per_sec'
  UNION ALL SELECT 'SLACriticalMiss', 'critical', 2, *, value / 6667 * 100 < 75 FROM p WHERE metric = 'throughput_claims_per_sec'
  UNION ALL SELECT 'BatchProcessingStalled', 'critical', 5, *, value = 0 FROM p WHERE metric = 'processed_rate_5m'
  UNION ALL SELECT 'ClaimsFailureRateHigh', 'warning', 3, *, value > 10 FROM p WHERE metric = 'failure_percent_5m'
  UNION ALL SELECT 'ClaimsFailureRateCritical', 'critical', 1, *, value > 25 FROM p WHERE metric = 'failure_percent_5m'),
y AS (SELECT * REPLACE (coalesce(c, false) AS c),
        row_number() OVER (PARTITION BY service_name, rule ORDER BY moment, id)
        - row_number() OVER (PARTITION BY service_name, rule, coalesce(c, false) ORDER BY moment, id) AS run FROM x),
z AS (SELECT *, min(moment) OVER (PARTITION BY service_name, rule, run) AS st FROM y WHERE c)
SELECT service_name, rule, min(moment) AS started_at, any_value(severity) AS severity,
  min(moment) FILTER (WHERE epoch_us(moment) - epoch_us(st) >= hold * 60000000) AS fired_at, max(moment) AS ended_at, count(*) AS samples
FROM z GROUP BY service_name, rule, run HAVING fired_at IS NOT NULL
"""
