"""Operational reports over claims: daily, hourly, five-minute and minute
summaries, provider / diagnosis / procedure / payer analytics, facility
cards and comparisons, batch figures and status counts.

Every report is one pass of filter -> (pre-aggregate lines) -> join small
dimensions -> ``groupBy().agg()``.  Line items are always summed per claim
*before* they meet claim-level amounts, so charges are never multiplied
by a claim's line count, and share-of-total windows run only over the
already aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.functions import pct, seconds_between, trunc_ts, floor_minutes
from claimforge.operators.pricing import fee_schedule, with_fee_schedule
from claimforge.plans.params import (as_of_date, as_of_ts, between_inclusive, midnight,
                                     minus_months, optional_eq, ts_lit)
from claimforge.sources.tables import Tables, small


def _status(s: str):
    return F.count_if(F.col("processing_status") == s)


def _dec_sum(c, p=22):
    return F.coalesce(F.sum(c), F.lit(0)).cast(f"decimal({p},2)")


def _proc_seconds():
    return F.avg(seconds_between("created_at", "updated_at"))


# --------------------------------------------------------------------------
# daily / hourly / five-minute / minute summaries
# --------------------------------------------------------------------------

def claims_daily_summary(claims: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    since = midnight(as_of - dt.timedelta(days=days))
    c = claims.filter(F.col("created_at") >= ts_lit(since))
    return (c.groupBy(F.to_date("created_at").alias("processing_date"), "facility_id")
            .agg(F.count(F.lit(1)).alias("total_claims"),
                 _status("completed").alias("completed"),
                 _status("failed").alias("failed"),
                 _status("processing").alias("processing"),
                 F.sum("total_charges").cast("decimal(22,2)").alias("total_charges"),
                 F.avg(F.col("total_charges").cast("double")).alias("avg_charges"),
                 F.max("total_charges").alias("max_charges"),
                 F.min("total_charges").alias("min_charges"),
                 F.countDistinct("patient_account_number").alias("unique_patients"),
                 F.countDistinct("billing_provider_npi").alias("unique_providers"),
                 _proc_seconds().alias("avg_processing_seconds")))


def daily_claims_summary(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Per day and facility over the 90 days up to ``as_of``: status counts,
    charge statistics, distinct patients/providers, mean processing time."""
    c = Tables(spark, base).claims
    return claims_daily_summary(c, as_of_date(as_of, c, "created_at"))


def claims_hourly_throughput(claims: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    c = claims.filter(F.col("created_at") >= ts_lit(as_of - dt.timedelta(days=days)))
    g = (c.groupBy(trunc_ts("hour", "created_at").alias("processing_hour"), "facility_id")
         .agg(F.count(F.lit(1)).alias("claims_count"),
              F.sum("total_charges").cast("decimal(22,2)").alias("total_revenue"),
              _status("failed").alias("failed_count")))
    return g.select("processing_hour", "facility_id", "claims_count",
                    (F.col("claims_count") / F.lit(3600.0)).alias("claims_per_second"),
                    "total_revenue", "failed_count",
                    pct("failed_count", "claims_count").alias("failure_rate_percent"))


def hourly_throughput(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Per hour and facility over the last seven days: volume, claims/s,
    revenue, failures and failure percent."""
    c = Tables(spark, base).claims
    return claims_hourly_throughput(c, as_of_ts(as_of, c, "created_at"))


def claims_five_minute_metrics(claims: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    c = claims.filter(F.col("created_at") >= ts_lit(as_of - dt.timedelta(hours=hours)))
    g = (c.groupBy(floor_minutes("created_at", 5).alias("metric_interval"), "facility_id")
         .agg(F.count(F.lit(1)).alias("claims_processed"),
              _status("completed").alias("successful"),
              _status("failed").alias("failed"),
              F.sum("total_charges").cast("decimal(22,2)").alias("total_revenue"),
              _proc_seconds().alias("avg_processing_seconds"),
              F.min("created_at").alias("interval_start"),
              F.max("created_at").alias("interval_end")))
    return g.select("metric_interval", "facility_id", "claims_processed",
                    (F.col("claims_processed") / F.lit(300.0)).alias("claims_per_second"),
                    "successful", "failed", "total_revenue", "avg_processing_seconds",
                    "interval_start", "interval_end")


def five_minute_metrics(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Five-minute bins per facility over the last 24 hours."""
    c = Tables(spark, base).claims
    return claims_five_minute_metrics(c, as_of_ts(as_of, c, "created_at"))


def minute_metrics_p95(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Per minute over 24 hours: status counts, mean and interpolated p95 of
    processing seconds, charges.  ``percentile`` is exact and interpolating;
    its per-group buffer is bounded by the claims of one minute."""
    c = Tables(spark, base).claims
    t = as_of_ts(as_of, c, "created_at")
    c = c.filter(F.col("created_at") >= ts_lit(t - dt.timedelta(hours=24)))
    secs = seconds_between("created_at", "updated_at")
    return (c.groupBy(trunc_ts("minute", "created_at").alias("minute"))
            .agg(F.count(F.lit(1)).alias("total"),
                 _status("completed").alias("completed"),
                 _status("failed").alias("failed"),
                 _status("pending").alias("pending"),
                 F.avg(secs).alias("avg_seconds"),
                 F.percentile(secs, 0.95).alias("p95_seconds"),
                 F.sum("total_charges").cast("decimal(22,2)").alias("total_charges")))


# --------------------------------------------------------------------------
# provider, diagnosis, procedure, payer analytics
# --------------------------------------------------------------------------

def provider_performance_monthly(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Monthly figures per billing provider and facility over 12 months."""
    c = Tables(spark, base).claims
    d = as_of_date(as_of, c, "created_at")
    c = c.filter((F.col("created_at") >= ts_lit(midnight(minus_months(d, 12))))
                 & F.col("billing_provider_npi").isNotNull())
    g = (c.groupBy("billing_provider_npi", "billing_provider_name", "facility_id",
                   F.trunc("created_at", "month").alias("performance_month"))
         .agg(F.count(F.lit(1)).alias("total_claims"),
              _status("completed").alias("successful"),
              _status("failed").alias("failed"),
              F.sum("total_charges").cast("decimal(22,2)").alias("total_charges"),
              F.avg(F.col("total_charges").cast("double")).alias("avg_charges"),
              F.countDistinct("patient_account_number").alias("unique_patients"),
              F.countDistinct("primary_diagnosis_code").alias("unique_diagnoses"),
              _proc_seconds().alias("avg_processing_seconds")))
    return g.select("billing_provider_npi", "billing_provider_name", "facility_id",
                    "performance_month", "total_claims", "successful", "failed",
                    pct("successful", "total_claims").alias("success_rate_percent"),
                    "total_charges", "avg_charges", "unique_patients", "unique_diagnoses",
                    "avg_processing_seconds")


def line_totals_per_claim(lines: DataFrame) -> DataFrame:
    """Every line row summed per claim (aggregation below the claim join)."""
    return (lines.groupBy(F.col("claim_id").alias("_cid"))
            .agg(F.count(F.lit(1)).alias("_line_items"),
                 F.sum(F.coalesce("units", F.lit(0))).cast("bigint").alias("_units"),
                 F.sum(F.coalesce("charge_amount", F.lit(0))).alias("_line_charges")))


def diagnosis_analytics(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Monthly claim, charge, line-item and completion figures per primary
    diagnosis code over 12 months."""
    t = Tables(spark, base)
    c = t.claims
    d = as_of_date(as_of, c, "created_at")
    c = c.filter((F.col("created_at") >= ts_lit(midnight(minus_months(d, 12))))
                 & F.col("primary_diagnosis_code").isNotNull())
    lt = line_totals_per_claim(t.claim_lines)
    j = c.join(lt, c.id == lt._cid, "left")
    g = (j.groupBy("primary_diagnosis_code", F.trunc("created_at", "month").alias("analytics_month"))
         .agg(F.count(F.lit(1)).alias("claim_count"),
              F.sum("total_charges").cast("decimal(22,2)").alias("total_charges"),
              F.avg(F.col("total_charges").cast("double")).alias("avg_charges"),
              F.countDistinct("patient_account_number").alias("unique_patients"),
              F.countDistinct("billing_provider_npi").alias("unique_providers"),
              F.countDistinct("facility_id").alias("unique_facilities"),
              F.coalesce(F.sum("_line_items"), F.lit(0)).cast("bigint").alias("total_line_items"),
              F.avg(F.col("_line_items").cast("double")).alias("avg_line_items"),
              F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("total_units"),
              F.avg(F.col("_units").cast("double")).alias("avg_units"),
              F.coalesce(F.sum("_line_charges"), F.lit(0)).cast("decimal(30,2)").alias("total_line_charges"),
              _status("completed").alias("completed"),
              _status("failed").alias("failed")))
    return g.withColumn("completion_rate_percent", pct("completed", "claim_count"))


def procedure_payer_performance(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Monthly line volume and outcomes per procedure, description and payer."""
    t = Tables(spark, base)
    c = t.claims
    d = as_of_date(as_of, c, "created_at")
    c = c.filter(F.col("created_at") >= ts_lit(midnight(minus_months(d, 12)))).select(
        F.col("id").alias("_cid"), "created_at", "insurance_type", "patient_account_number",
        "billing_provider_npi", "processing_status")
    lines = t.claim_lines.filter(F.col("procedure_code").isNotNull())
    j = lines.join(c, lines.claim_id == c._cid, "inner")
    g = (j.groupBy("procedure_code", "procedure_description",
                   F.col("insurance_type").alias("payer_type"),
                   F.trunc("created_at", "month").alias("performance_month"))
         .agg(F.count(F.lit(1)).alias("procedure_count"),
              F.sum("charge_amount").cast("decimal(20,2)").alias("total_charges"),
              F.avg(F.col("charge_amount").cast("double")).alias("avg_charge"),
              F.sum("units").cast("bigint").alias("total_units"),
              F.avg(F.col("units").cast("double")).alias("avg_units"),
              F.countDistinct("_cid").alias("unique_claims"),
              F.countDistinct("patient_account_number").alias("unique_patients"),
              F.countDistinct("billing_provider_npi").alias("unique_providers"),
              _status("completed").alias("successful"),
              _status("failed").alias("failed")))
    return g.withColumn("success_rate_percent", pct("successful", "procedure_count"))


def rvu_parts_per_claim(lines: DataFrame, rvu: DataFrame, as_of: dt.date) -> DataFrame:
    """Sum of the in-force RVU parts over every line row of each claim
    (unknown codes add 0)."""
    fs = fee_schedule(rvu, as_of)
    j = lines.join(fs, lines.procedure_code == fs._code, "left")
    z = F.lit(0).cast("decimal(8,4)")
    return (j.groupBy(F.col("claim_id").alias("_cid"))
            .agg(F.sum(F.coalesce("_work", z)).alias("_work"),
                 F.sum(F.coalesce("_pe", z)).alias("_pe"),
                 F.sum(F.coalesce("_mp", z)).alias("_mp")))


def provider_performance_daily(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Daily billing-provider figures by specialty; RVU sums come from lines
    aggregated per claim first, so billed amounts count each claim once."""
    t = Tables(spark, base)
    c = t.claims
    d = as_of_date(as_of, c, "created_at")
    phys = small(t.physicians.select("npi", "taxonomy_code", "specialty"))
    cp = c.join(phys, c.billing_provider_npi == phys.npi, "inner")
    parts = rvu_parts_per_claim(t.claim_lines, t.rvu_data, d)
    j = cp.join(parts, cp.id == parts._cid, "left")
    z = F.lit(0).cast("decimal(8,4)")
    g = (j.groupBy(F.to_date("created_at").alias("service_day"), "npi", "taxonomy_code", "specialty")
         .agg(F.countDistinct("id").alias("claims"),
              _status("completed").alias("_completed"),
              F.sum("total_charges").cast("decimal(22,2)").alias("billed"),
              F.sum(F.coalesce("_work", z) + F.coalesce("_pe", z) + F.coalesce("_mp", z))
              .cast("decimal(28,4)").alias("rvu_sum"),
              _status("failed").alias("failures")))
    return g.select("service_day", "npi", "taxonomy_code", "specialty", "claims",
                    F.round(pct("_completed", "claims"), 2).alias("approval_percent"),
                    "billed", F.coalesce("rvu_sum", F.lit(0).cast("decimal(28,4)")).alias("rvu_sum"),
                    "failures")


def revenue_analytics_daily(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Daily revenue per payer: billed/approved/denied, RVU parts of the
    claims' lines, distinct procedures and diagnoses, approval percent."""
    t = Tables(spark, base)
    c = t.claims
    d = as_of_date(as_of, c, "created_at")
    day = F.to_date("created_at")
    g = (c.groupBy(day.alias("revenue_date"), F.col("insurance_type").alias("payer"))
         .agg(F.count(F.lit(1)).alias("claims"),
              F.sum("total_charges").cast("decimal(22,2)").alias("billed"),
              _dec_sum(F.when(F.col("processing_status") == "completed", F.col("total_charges"))).alias("approved"),
              _dec_sum(F.when(F.col("processing_status") == "failed", F.col("total_charges"))).alias("denied"),
              F.countDistinct("primary_diagnosis_code").alias("distinct_diagnoses"),
              _status("completed").alias("_completed")))
    # lines are counted per day, payer and code before they meet the fee schedule
    codes = (t.claim_lines.filter(F.col("procedure_code").isNotNull()).select(F.col("claim_id").alias("_cid"), "procedure_code")
             .join(c.select("id", day.alias("_d"), F.col("insurance_type").alias("_p")), F.col("_cid") == F.col("id"))
             .groupBy("_d", "_p", "procedure_code").agg(F.count(F.lit(1)).cast("decimal(12,0)").alias("_n")))
    per = with_fee_schedule(codes, t.rvu_data, d).groupBy("_d", "_p").agg(
        F.count(F.lit(1)).alias("distinct_procedures"), *[F.sum(F.col(x) * F.col("_n")).alias(x) for x in ("_work", "_pe", "_mp")])
    out = g.join(per, g.revenue_date.eqNullSafe(per._d) & g.payer.eqNullSafe(per._p), "left").withColumns({
        name: F.coalesce(F.col(x), F.lit(0)).cast("decimal(28,4)") for name, x in (("work_rvu", "_work"), ("pe_rvu", "_pe"), ("mp_rvu", "_mp"))})
    return out.select("revenue_date", "payer", "claims", "billed", "approved", "denied",
                      "work_rvu", "pe_rvu", "mp_rvu",
                      F.coalesce("distinct_procedures", F.lit(0)).cast("bigint").alias("distinct_procedures"),
                      "distinct_diagnoses",
                      pct("_completed", "claims").alias("approval_percent"))


# --------------------------------------------------------------------------
# facility cards, comparisons, batches, status
# --------------------------------------------------------------------------

def facility_dashboard_daily(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Daily facility card over 30 days with failed amounts and categories."""
    t = Tables(spark, base)
    c = t.claims
    d = as_of_date(as_of, c, "created_at")
    since = ts_lit(midnight(d - dt.timedelta(days=30)))
    fac = small(t.facilities.select(F.col("facility_id").alias("_fid"), "facility_name"))
    c = c.filter(F.col("created_at") >= since)
    cf = c.join(fac, c.facility_id == fac._fid, "inner")
    g = (cf.groupBy("facility_id", "facility_name", F.to_date("created_at").alias("performance_date"))
         .agg(F.count(F.lit(1)).alias("daily_claims"),
              F.countDistinct("patient_account_number").alias("unique_patients"),
              F.countDistinct("billing_provider_npi").alias("unique_providers"),
              F.sum("total_charges").cast("decimal(22,2)").alias("daily_revenue"),
              F.avg(F.col("total_charges").cast("double")).alias("avg_claim_amount"),
              _status("completed").alias("completed"),
              _status("failed").alias("failed"),
              _status("processing").alias("processing"),
              _proc_seconds().alias("avg_processing_seconds")))
    fails = (t.failed_claims.filter(F.col("failed_at") >= since)
             .groupBy(F.col("facility_id").alias("_ff"), F.to_date("failed_at").alias("_fd"))
             .agg(F.sum("charge_amount").alias("_famt"),
                  F.countDistinct("failure_category").alias("_fcat")))
    j = g.join(fails, (g.facility_id == fails._ff) & (g.performance_date == fails._fd), "left")
    return j.select("facility_id", "facility_name", "performance_date", "daily_claims",
                    "unique_patients", "unique_providers", "daily_revenue", "avg_claim_amount",
                    "completed", "failed", "processing",
                    pct("completed", "daily_claims").alias("completion_rate_percent"),
                    "avg_processing_seconds",
                    F.coalesce("_famt", F.lit(0)).cast("decimal(22,2)").alias("failed_amount"),
                    F.coalesce("_fcat", F.lit(0)).cast("bigint").alias("failure_categories"))


def facility_comparison(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Every facility with its volume, failures, success rate, charges,
    average daily claims and claims per bed (zeros for idle facilities)."""
    t = Tables(spark, base)
    c = t.claims.filter(between_inclusive("created_at", start, end))
    per = (c.groupBy(F.col("facility_id").alias("_fid"))
           .agg(F.count(F.lit(1)).alias("total_claims"),
                _status("failed").alias("total_failed"),
                F.sum("total_charges").alias("_charges"),
                F.countDistinct(F.to_date("created_at")).alias("_days")))
    f = t.facilities.select("facility_id", "facility_name", "beds")
    j = f.join(per, f.facility_id == per._fid, "left")
    tc = F.coalesce("total_claims", F.lit(0)).cast("bigint")
    tf = F.coalesce("total_failed", F.lit(0)).cast("bigint")
    return j.select("facility_id", "facility_name", "beds",
                    tc.alias("total_claims"), tf.alias("total_failed"),
                    F.when(tc > 0, (tc - tf).cast("double") * 100.0 / tc).otherwise(0.0).alias("success_rate"),
                    F.coalesce("_charges", F.lit(0)).cast("decimal(22,2)").alias("total_charges"),
                    F.when(F.col("_days") > 0, tc.cast("double") / F.col("_days")).otherwise(0.0).alias("avg_daily_claims"),
                    F.when(F.col("beds") > 0, tc.cast("double") / F.col("beds")).otherwise(0.0).alias("claims_per_bed"))


def batch_performance(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Completed batches submitted in the seven days up to ``as_of``."""
    t = Tables(spark, base)
    b = t.batches
    now = as_of_ts(as_of, b, "submitted_at")
    b = b.filter((F.col("status") == "completed")
                 & (F.col("submitted_at") >= ts_lit(now - dt.timedelta(days=7))))
    counts = (t.claims.filter(F.col("batch_id").isNotNull())
              .groupBy(F.col("batch_id").alias("_bid"))
              .agg(_status("completed").alias("processed"), _status("failed").alias("failed")))
    j = b.join(counts, b.id == counts._bid, "left")
    secs = seconds_between("started_at", "completed_at")
    processed = F.coalesce("processed", F.lit(0)).cast("bigint")
    return j.select("batch_id", "facility_id", "source_system",
                    trunc_ts("hour", "submitted_at").alias("processing_hour"), "total_claims",
                    processed.alias("processed"),
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
                    pct(processed, "total_claims").alias("success_rate_percent"),
                    secs.alias("seconds"),
                    F.when(secs.isNotNull(), processed / F.greatest(secs, F.lit(1.0))).alias("throughput"),
                    "submitted_by", "priority")


def batch_rollup(batches: DataFrame, claims: DataFrame) -> DataFrame:
    counts = (claims.filter(F.col("batch_id").isNotNull())
              .groupBy(F.col("batch_id").alias("_bid"))
              .agg(F.count(F.lit(1)).alias("total"), _status("completed").alias("processed"),
                   _status("failed").alias("failed"), F.sum("total_charges").alias("_amt")))
    j = batches.join(counts, batches.id == counts._bid, "left")
    secs = seconds_between("started_at", "completed_at")
    processed = F.coalesce("processed", F.lit(0)).cast("bigint")
    return j.select(F.col("id").alias("batch_pk"), "batch_id",
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    processed.alias("processed"),
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
                    F.coalesce("_amt", F.lit(0)).cast("decimal(22,2)").alias("total_amount"),
                    secs.alias("seconds"),
                    F.when(secs.isNotNull(), processed / F.greatest(secs, F.lit(1.0))).alias("throughput"))


def status_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Claims per processing status plus an all-rows total (status null),
    with distinct facilities and creation days in each scope."""
    c = Tables(spark, base).claims
    return (c.rollup("processing_status")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.countDistinct("facility_id").alias("distinct_facilities"),
                 F.countDistinct(F.to_date("created_at")).alias("distinct_days")))


def processing_statistics(spark: SparkSession, base: str, start=None, end=None,
                          facility_id=None) -> DataFrame:
    """One row of status counts and rates for a date range (and facility)."""
    c = Tables(spark, base).claims.filter(
        between_inclusive("created_at", start, end) & optional_eq("facility_id", facility_id))
    g = c.agg(F.count(F.lit(1)).alias("total"), _status("completed").alias("completed"),
              _status("failed").alias("failed"), _status("processing").alias("processing"),
              F.sum("total_charges").alias("_charges"))
    return g.select("total", "completed", "failed", "processing",
                    (F.col("total") - F.col("completed") - F.col("failed") - F.col("processing")).alias("pending"),
                    pct("completed", "total", 0).alias("success_rate"),
                    pct("failed", "total", 0).alias("failure_rate"),
                    F.coalesce("_charges", F.lit(0)).cast("decimal(22,2)").alias("total_charges"))


def daily_volume_trend(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Daily claims per facility with a 7-row trailing mean and peak day.
    Windows run over the (facility, day) aggregate, partitioned by facility."""
    c = Tables(spark, base).claims
    day = F.to_date("created_at")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(str(start)[:10]).cast("date"))
    if end is not None:
        cond = cond & (day <= F.lit(str(end)[:10]).cast("date"))
    g = c.filter(cond).groupBy("facility_id", day.alias("day")).agg(F.count(F.lit(1)).alias("claims"))
    w = Window.partitionBy("facility_id").orderBy("day")
    wall = Window.partitionBy("facility_id")
    rn = F.row_number().over(w)
    peak = F.max_by("day", F.struct("claims", -F.datediff("day", F.lit("1970-01-01").cast("date")))).over(wall)
    return g.select("facility_id", "day", "claims",
                    F.when(rn >= 7, F.avg("claims").over(w.rowsBetween(-6, 0))).alias("moving_avg_7"),
                    (F.col("day") == peak).alias("is_peak"),
                    F.avg("claims").over(wall).alias("mean_per_day"))


def top_diagnoses(spark: SparkSession, base: str, start=None, end=None, facility_id=None,
                  limit: int = 20) -> DataFrame:
    """The most frequent primary diagnosis codes (trimmed, upper case)."""
    c = Tables(spark, base).claims.filter(
        between_inclusive("created_at", start, end) & optional_eq("facility_id", facility_id))
    code = F.upper(F.trim("primary_diagnosis_code"))
    g = (c.filter(code.isNotNull() & (code != ""))
         .groupBy(code.alias("diagnosis_code"))
         .agg(F.count(F.lit(1)).alias("claims"),
              F.sum("total_charges").cast("decimal(22,2)").alias("charges"),
              F.avg(F.col("total_charges").cast("double")).alias("avg_charges")))
    top = g.orderBy(F.desc("claims"), F.asc("diagnosis_code")).limit(limit)
    w = Window.orderBy(F.desc("claims"), F.asc("diagnosis_code"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "diagnosis_code",
                      "claims", "charges", "avg_charges")


# ---------------------------------------------------------------------------
# The results stated in SQL (DuckDB dialect, tables registered as views under their
# names) stating what the reports return with their default parameters.
# ---------------------------------------------------------------------------

_SECS = "((epoch_us(updated_at) - epoch_us(created_at)) / 1e6)"
_AS_OF_DAY = "(SELECT CAST(max(created_at) AS DATE) FROM claims)"
_AS_OF_TS = "(SELECT max(created_at) FROM claims)"

DAILY_CLAIMS_SUMMARY_SQL = f"""
SELECT CAST(created_at AS DATE) AS processing_date, facility_id, count(*) AS total_claims,
  count(*) FILTER (WHERE processing_status = 'completed') AS completed,
  count(*) FILTER (WHERE processing_status = 'failed') AS failed,
  count(*) FILTER (WHERE processing_status = 'processing') AS processing,
  CAST(sum(total_charges) AS DECIMAL(22,2)) AS total_charges, avg(CAST(total_charges AS DOUBLE)) AS avg_charges,
  max(total_charges) AS max_charges, min(total_charges) AS min_charges,
  count(DISTINCT patient_account_number) AS unique_patients, count(DISTINCT billing_provider_npi) AS unique_providers,
  avg({_SECS}) AS avg_processing_seconds
FROM claims WHERE created_at >= CAST({_AS_OF_DAY} - INTERVAL 90 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""

HOURLY_THROUGHPUT_SQL = f"""
SELECT date_trunc('hour', created_at) AS processing_hour, facility_id, count(*) AS claims_count,
  count(*) / 3600.0 AS claims_per_second, CAST(sum(total_charges) AS DECIMAL(22,2)) AS total_revenue,
  count(*) FILTER (WHERE processing_status = 'failed') AS failed_count,
  count(*) FILTER (WHERE processing_status = 'failed') * 100.0 / count(*) AS failure_rate_percent
FROM claims WHERE created_at >= {_AS_OF_TS} - INTERVAL 7 DAY
GROUP BY 1, 2
"""

FIVE_MINUTE_METRICS_SQL = f"""
SELECT date_trunc('hour', created_at) + to_minutes(CAST(floor(minute(created_at) / 5) * 5 AS INTEGER)) AS metric_interval,
  facility_id, count(*) AS claims_processed, count(*) / 300.0 AS claims_per_second,
  count(*) FILTER (WHERE processing_status = 'completed') AS successful,
  count(*) FILTER (WHERE processing_status = 'failed') AS failed,
  CAST(sum(total_charges) AS DECIMAL(22,2)) AS total_revenue, avg({_SECS}) AS avg_processing_seconds,
  min(created_at) AS interval_start, max(created_at) AS interval_end
FROM claims WHERE created_at >= {_AS_OF_TS} - INTERVAL 24 HOUR
GROUP BY 1, 2
"""

MINUTE_METRICS_P95_SQL = f"""
SELECT date_trunc('minute', created_at) AS minute, count(*) AS total,
  count(*) FILTER (WHERE processing_status = 'completed') AS completed,
  count(*) FILTER (WHERE processing_status = 'failed') AS failed,
  count(*) FILTER (WHERE processing_status = 'pending') AS pending,
  avg({_SECS}) AS avg_seconds, quantile_cont({_SECS}, 0.95) AS p95_seconds,
  CAST(sum(total_charges) AS DECIMAL(22,2)) AS total_charges
FROM claims WHERE created_at >= {_AS_OF_TS} - INTERVAL 24 HOUR
GROUP BY 1
"""

PROVIDER_PERFORMANCE_MONTHLY_SQL = f"""
SELECT billing_provider_npi, billing_provider_name, facility_id,
  CAST(date_trunc('month', created_at) AS DATE) AS performance_month, count(*) AS total_claims,
  count(*) FILTER (WHERE processing_status = 'completed') AS successful,
  count(*) FILTER (WHERE processing_status = 'failed') AS failed,
  count(*) FILTER (WHERE processing_status = 'completed') * 100.0 / count(*) AS success_rate_percent,
  CAST(sum(total_charges) AS DECIMAL(22,2)) AS total_charges, avg(CAST(total_charges AS DOUBLE)) AS avg_charges,
  count(DISTINCT patient_account_number) AS unique_patients, count(DISTINCT primary_diagnosis_code) AS unique_diagnoses,
  avg({_SECS}) AS avg_processing_seconds
FROM claims
WHERE created_at >= CAST({_AS_OF_DAY} - INTERVAL 12 MONTH AS TIMESTAMP) AND billing_provider_npi IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

DIAGNOSIS_ANALYTICS_SQL = f"""
WITH lt AS (SELECT claim_id, count(*) AS n, sum(coalesce(units, 0)) AS u, sum(coalesce(charge_amount, 0)) AS ch
            FROM claim_lines GROUP BY claim_id)
SELECT primary_diagnosis_code, CAST(date_trunc('month', created_at) AS DATE) AS analytics_month,
  count(*) AS claim_count, CAST(sum(total_charges) AS DECIMAL(22,2)) AS total_charges,
  avg(CAST(total_charges AS DOUBLE)) AS avg_charges, count(DISTINCT patient_account_number) AS unique_patients,
  count(DISTINCT billing_provider_npi) AS unique_providers, count(DISTINCT facility_id) AS unique_facilities,
  CAST(coalesce(sum(lt.n), 0) AS BIGINT) AS total_line_items, avg(CAST(lt.n AS DOUBLE)) AS avg_line_items,
  CAST(coalesce(sum(lt.u), 0) AS BIGINT) AS total_units, avg(CAST(lt.u AS DOUBLE)) AS avg_units,
  CAST(coalesce(sum(lt.ch), 0) AS DECIMAL(30,2)) AS total_line_charges,
  count(*) FILTER (WHERE processing_status = 'completed') AS completed,
  count(*) FILTER (WHERE processing_status = 'failed') AS failed,
  count(*) FILTER (WHERE processing_status = 'completed') * 100.0 / count(*) AS completion_rate_percent
FROM claims c LEFT JOIN lt ON lt.claim_id = c.id
WHERE created_at >= CAST({_AS_OF_DAY} - INTERVAL 12 MONTH AS TIMESTAMP) AND primary_diagnosis_code IS NOT NULL
GROUP BY 1, 2
"""

PROCEDURE_PAYER_PERFORMANCE_SQL = f"""
SELECT l.procedure_code, l.procedure_description, c.insurance_type AS payer_type,
  CAST(date_trunc('month', c.created_at) AS DATE) AS performance_month, count(*) AS procedure_count,
  CAST(sum(l.charge_amount) AS DECIMAL(20,2)) AS total_charges, avg(CAST(l.charge_amount AS DOUBLE)) AS avg_charge,
  CAST(sum(l.units) AS BIGINT) AS total_units, avg(CAST(l.units AS DOUBLE)) AS avg_units,
  count(DISTINCT c.id) AS unique_claims, count(DISTINCT c.patient_account_number) AS unique_patients,
  count(DISTINCT c.billing_provider_npi) AS unique_providers,
  count(*) FILTER (WHERE c.processing_status = 'completed') AS successful,
  count(*) FILTER (WHERE c.processing_status = 'failed') AS failed,
  count(*) FILTER (WHERE c.processing_status = 'completed') * 100.0 / count(*) AS success_rate_percent
FROM claim_lines l JOIN claims c ON l.claim_id = c.id
WHERE c.created_at >= CAST({_AS_OF_DAY} - INTERVAL 12 MONTH AS TIMESTAMP) AND l.procedure_code IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

FACILITY_DASHBOARD_DAILY_SQL = f"""
WITH f AS (SELECT facility_id AS ff, CAST(failed_at AS DATE) AS fd, sum(charge_amount) AS amt,
                  count(DISTINCT failure_category) AS cats
           FROM failed_claims WHERE failed_at >= CAST({_AS_OF_DAY} - INTERVAL 30 DAY AS TIMESTAMP) GROUP BY 1, 2),
g AS (SELECT c.facility_id, fa.facility_name, CAST(c.created_at AS DATE) AS performance_date, count(*) AS daily_claims,
        count(DISTINCT patient_account_number) AS unique_patients, count(DISTINCT billing_provider_npi) AS unique_providers,
        CAST(sum(total_charges) AS DECIMAL(22,2)) AS daily_revenue, avg(CAST(total_charges AS DOUBLE)) AS avg_claim_amount,
        count(*) FILTER (WHERE processing_status = 'completed') AS completed,
        count(*) FILTER (WHERE processing_status = 'failed') AS failed,
        count(*) FILTER (WHERE processing_status = 'processing') AS processing,
        avg({_SECS}) AS avg_processing_seconds
      FROM claims c JOIN facilities fa ON c.facility_id = fa.facility_id
      WHERE c.created_at >= CAST({_AS_OF_DAY} - INTERVAL 30 DAY AS TIMESTAMP) GROUP BY 1, 2, 3)
SELECT g.facility_id, facility_name, performance_date, daily_claims, unique_patients, unique_providers, daily_revenue,
  avg_claim_amount, completed, failed, processing, completed * 100.0 / daily_claims AS completion_rate_percent,
  avg_processing_seconds, CAST(coalesce(f.amt, 0) AS DECIMAL(22,2)) AS failed_amount,
  CAST(coalesce(f.cats, 0) AS BIGINT) AS failure_categories
FROM g LEFT JOIN f ON g.facility_id = f.ff AND g.performance_date = f.fd
"""

FACILITY_COMPARISON_SQL = """
WITH p AS (SELECT facility_id, count(*) AS n, count(*) FILTER (WHERE processing_status = 'failed') AS nf,
                  sum(total_charges) AS ch, count(DISTINCT CAST(created_at AS DATE)) AS days
           FROM claims GROUP BY 1)
SELECT f.facility_id, f.facility_name, f.beds, coalesce(n, 0) AS total_claims, coalesce(nf, 0) AS total_failed,
  CASE WHEN coalesce(n, 0) > 0 THEN (n - nf) * 100.0 / n ELSE 0.0 END AS success_rate,
  CAST(coalesce(ch, 0) AS DECIMAL(22,2)) AS total_charges,
  CASE WHEN days > 0 THEN n * 1.0 / days ELSE 0.0 END AS avg_daily_claims,
  CASE WHEN f.beds > 0 THEN coalesce(n, 0) * 1.0 / f.beds ELSE 0.0 END AS claims_per_bed
FROM facilities f LEFT JOIN p ON p.facility_id = f.facility_id
"""

BATCH_PERFORMANCE_SQL = """
WITH c AS (SELECT batch_id, count(*) FILTER (WHERE processing_status = 'completed') AS processed,
                  count(*) FILTER (WHERE processing_status = 'failed') AS failed
           FROM claims WHERE batch_id IS NOT NULL GROUP BY 1),
b AS (SELECT b.*, coalesce(c.processed, 0) AS processed, coalesce(c.failed, 0) AS failed,
        (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS seconds
      FROM batches b LEFT JOIN c ON c.batch_id = b.id
      WHERE status = 'completed' AND submitted_at >= (SELECT max(submitted_at) FROM batches) - INTERVAL 7 DAY)
SELECT batch_id, facility_id, source_system, date_trunc('hour', submitted_at) AS processing_hour, total_claims,
  processed, failed, CASE WHEN total_claims <> 0 THEN processed * 100.0 / total_claims END AS success_rate_percent,
  seconds, CASE WHEN seconds IS NOT NULL THEN processed / greatest(seconds, 1.0) END AS throughput, submitted_by, priority
FROM b
"""

STATUS_DISTRIBUTION_SQL = """
SELECT processing_status, count(*) AS count, count(DISTINCT facility_id) AS distinct_facilities,
  count(DISTINCT CAST(created_at AS DATE)) AS distinct_days FROM claims GROUP BY 1
UNION ALL
SELECT NULL, count(*), count(DISTINCT facility_id), count(DISTINCT CAST(created_at AS DATE)) FROM claims
"""

PROCESSING_STATISTICS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE processing_status = 'completed') AS completed,
  count(*) FILTER (WHERE processing_status = 'failed') AS failed,
  count(*) FILTER (WHERE processing_status = 'processing') AS processing,
  count(*) - count(*) FILTER (WHERE processing_status = 'completed') - count(*) FILTER (WHERE processing_status = 'failed')
    - count(*) FILTER (WHERE processing_status = 'processing') AS pending,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE processing_status = 'completed') * 100.0 / count(*) ELSE 0.0 END AS success_rate,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE processing_status = 'failed') * 100.0 / count(*) ELSE 0.0 END AS failure_rate,
  CAST(coalesce(sum(total_charges), 0) AS DECIMAL(22,2)) AS total_charges
FROM claims
"""

DAILY_VOLUME_TREND_SQL = """
WITH d AS (SELECT facility_id, CAST(created_at AS DATE) AS day, count(*) AS claims FROM claims GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY day) AS rn,
        avg(claims) OVER (PARTITION BY facility_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma,
        first_value(day) OVER (PARTITION BY facility_id ORDER BY claims DESC, day) AS peak,
        avg(claims) OVER (PARTITION BY facility_id) AS mean_per_day FROM d)
SELECT facility_id, day, claims, CASE WHEN rn >= 7 THEN ma END AS moving_avg_7, day = peak AS is_peak, mean_per_day FROM r
"""

TOP_DIAGNOSES_SQL = """
WITH g AS (SELECT upper(trim(primary_diagnosis_code)) AS diagnosis_code, count(*) AS claims,
                  CAST(sum(total_charges) AS DECIMAL(22,2)) AS charges, avg(CAST(total_charges AS DOUBLE)) AS avg_charges
           FROM claims WHERE primary_diagnosis_code IS NOT NULL AND trim(primary_diagnosis_code) <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY claims DESC, diagnosis_code) AS INTEGER) AS rank, diagnosis_code, claims,
  charges, avg_charges FROM g ORDER BY claims DESC, diagnosis_code LIMIT 20
"""

BATCH_FINALIZE_SQL = """
WITH c AS (SELECT batch_id, count(*) AS total, count(*) FILTER (WHERE processing_status = 'completed') AS processed,
                  count(*) FILTER (WHERE processing_status = 'failed') AS failed, sum(total_charges) AS amt
           FROM claims WHERE batch_id IS NOT NULL GROUP BY 1)
SELECT b.id AS batch_pk, b.batch_id, coalesce(total, 0) AS total, coalesce(processed, 0) AS processed,
  coalesce(failed, 0) AS failed, CAST(coalesce(amt, 0) AS DECIMAL(22,2)) AS total_amount,
  (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS seconds,
  CASE WHEN completed_at IS NOT NULL AND started_at IS NOT NULL THEN
    coalesce(processed, 0) / greatest((epoch_us(completed_at) - epoch_us(started_at)) / 1e6, 1.0) END AS throughput
FROM batches b LEFT JOIN c ON c.batch_id = b.id
"""
