"""Reports on the processing itself: time per stage, log statistics per day, and the
network-wide summary per processing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.functions import pct, ratio, seconds_between
from claimforge.operators.dedup import unique_events
from claimforge.operators.quantiles import exact_quantiles
from claimforge.plans.audit import audit_rows
from claimforge.sources.tables import Tables

TARGET_SECONDS_PER_100K = 15.0


def stage_time_report(spark: SparkSession, base: str) -> DataFrame:
    """Time, share and speed of every processing stage, and how far it is from 100,000
    claims in 15 seconds.  An event's time is that since its claim's previous event."""
    e = unique_events(Tables(spark, base).claim_events).filter("claim_id is not null and stage != 'resolution'")
    before = F.lag("event_ts").over(Window.partitionBy("claim_id").orderBy("event_ts", "event_id"))
    spent = e.select("claim_id", "stage", seconds_between(before, "event_ts").alias("_seconds")).filter("_seconds is not null")
    stages = spent.groupBy("stage").agg(F.countDistinct("claim_id").alias("claims"), F.sum("_seconds").alias("seconds"))
    every = Window.partitionBy(F.lit(1))  # one row per stage
    per_100k = F.col("seconds") * 100_000 / F.col("claims")
    slowest = F.first("stage").over(every.orderBy(F.desc("seconds"), "stage"))
    return stages.select("stage", "claims", "seconds", pct("seconds", F.sum("seconds").over(every), 0).alias("share_percent"),
                         ratio("claims", "seconds").alias("claims_per_second"), per_100k.alias("seconds_per_100k"),
                         (per_100k - TARGET_SECONDS_PER_100K).alias("target_gap_seconds"), (F.col("stage") == slowest).alias("is_slowest"))


def log_statistics_daily(spark: SparkSession, base: str) -> DataFrame:
    """Entries, errors (status 500 and above), warnings (400 to 499) and sessions per day,
    and how often each endpoint failed with which status."""
    context = F.col("additional_context")
    rows = audit_rows(spark, base).select(
        F.to_date("created_at").alias("day"), "session_id", F.get_json_object(context, "$.endpoint").alias("endpoint"),
        F.get_json_object(context, "$.status").try_cast("int").alias("status"))
    days = rows.groupBy("day").agg(
        F.count("*").alias("entries"), F.count_if(F.col("status") >= 500).alias("errors"),
        F.count_if(F.col("status").between(400, 499)).alias("warnings"), F.countDistinct("session_id").alias("active_sessions"))
    counts = rows.filter("status >= 400").groupBy("day", "endpoint", "status").agg(F.count("*").alias("count"))
    # one entry per endpoint and status
    listed = counts.groupBy("day").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("count")).alias("rank"), F.col("endpoint").isNull().alias("last"), "endpoint", "status", "count"))).alias("_top"))
    top = F.transform("_top", lambda x: F.struct(x["endpoint"].alias("endpoint"), x["status"].alias("status"), x["count"].alias("count")))
    return days.join(listed.withColumnRenamed("day", "_day"), F.col("day").eqNullSafe(F.col("_day")), "left").select(
        "day", "entries", "errors", "warnings", "active_sessions",
        F.coalesce(top, F.array().cast("array<struct<endpoint:string,status:int,count:bigint>>")).alias("top_errors"))


def processed_day_summary(spark: SparkSession, base: str) -> DataFrame:
    """Claims, amounts, validation results, processing times and distinct patients,
    providers and payers per day of processing, over the whole network."""
    t = Tables(spark, base)
    checks = unique_events(t.claim_events).filter(F.col("event_type").isin("validation_passed", "validation_failed"))
    last = checks.groupBy(F.col("claim_id").alias("_claim")).agg(F.max_by("event_type", F.struct("event_ts", "event_id")).alias("_check"))
    claims = t.claims.filter("processed_at is not null").withColumns(
        {"processing_date": F.to_date("processed_at"), "_seconds": seconds_between("created_at", "processed_at")})
    joined = claims.join(last, F.col("id") == F.col("_claim"), "left")
    completed = F.col("processing_status") == "completed"
    days = joined.groupBy("processing_date").agg(
        F.count("*").alias("total_claims"), F.count_if(completed).alias("completed"), F.count_if(F.col("processing_status") == "failed").alias("failed"),
        F.count_if(F.col("_check") == "validation_passed").alias("validation_passed"),
        F.count_if(F.col("_check") == "validation_failed").alias("validation_failed"),
        F.sum("total_charges").cast("decimal(22,2)").alias("total_amount"),
        F.coalesce(F.sum(F.when(completed, F.col("total_charges"))), F.lit(0)).cast("decimal(22,2)").alias("completed_amount"),
        F.avg(F.col("total_charges").cast("double")).alias("avg_amount"), F.avg("_seconds").alias("avg_seconds"))
    slow = exact_quantiles(claims, ["processing_date"], "_seconds", {"p95_seconds": 0.95})
    # one distinct count a time: counting them side by side would copy every claim three times
    for name, column in {"unique_patients": "patient_account_number", "unique_providers": "billing_provider_npi",
                         "unique_payers": "financial_class_id"}.items():
        slow = slow.join(claims.groupBy("processing_date").agg(F.countDistinct(column).alias(name)), "processing_date")
    return days.join(slow, "processing_date").select(
        "processing_date", "total_claims", "completed", "failed", "validation_passed", "validation_failed", "total_amount", "completed_amount",
        "avg_amount", "avg_seconds", "p95_seconds", "unique_patients", "unique_providers", "unique_payers")


# SQL statements of the results

_EVENTS = "e AS (SELECT * FROM claim_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1)"

STAGE_TIME_REPORT_SQL = f"""
WITH {_EVENTS},
d AS (SELECT claim_id, stage, (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY claim_id ORDER BY event_ts, event_id))) / 1e6 AS secs
      FROM e WHERE claim_id IS NOT NULL AND stage <> 'resolution'),
g AS (SELECT stage, count(DISTINCT claim_id) AS claims, sum(secs) AS seconds FROM d WHERE secs IS NOT NULL GROUP BY 1)
SELECT *, coalesce(seconds * 100 / nullif(sum(seconds) OVER (), 0), 0) AS share_percent, claims / nullif(seconds, 0) AS claims_per_second,
  seconds * 100000 / claims AS seconds_per_100k, seconds * 100000 / claims - 15 AS target_gap_seconds,
  row_number() OVER (ORDER BY seconds DESC, stage) = 1 AS is_slowest
FROM g
"""

PROCESSED_DAY_SUMMARY_SQL = f"""
WITH {_EVENTS},
v AS (SELECT claim_id, arg_max(event_type, (event_ts, event_id)) AS result FROM e
      WHERE event_type IN ('validation_passed', 'validation_failed') GROUP BY 1),
c AS (SELECT claims.*, (epoch_us(processed_at) - epoch_us(created_at)) / 1e6 AS secs, result
      FROM claims LEFT JOIN v ON v.claim_id = claims.id WHERE processed_at IS NOT NULL)
SELECT CAST(processed_at AS DATE) AS processing_date, count(*) AS total_claims,
  count(*) FILTER (WHERE processing_status = 'completed') AS completed, count(*) FILTER (WHERE processing_status = 'failed') AS failed,
  count(*) FILTER (WHERE result = 'validation_passed') AS validation_passed, count(*) FILTER (WHERE result = 'validation_failed') AS validation_failed,
  sum(total_charges) AS total_amount, coalesce(sum(total_charges) FILTER (WHERE processing_status = 'completed'), 0) AS completed_amount,
  avg(total_charges) AS avg_amount, avg(secs) AS avg_seconds, quantile_cont(secs, 0.95) AS p95_seconds,
  count(DISTINCT patient_account_number) AS unique_patients, count(DISTINCT billing_provider_npi) AS unique_providers,
  count(DISTINCT financial_class_id) AS unique_payers
FROM c GROUP BY 1
"""
