"""End-to-end claim jobs and table maintenance.

* ``process_claims``  — pending claims: fast validation, rule scoring, fast
  RVU pricing, upsert of good claims and lines, failure sink, batch roll-up
  and metric rows.
* ``process_batch``   — one submitted batch with the standard rule set and
  full RVU pricing.
* ``reprocess_failed_claims`` — retry eligible failures through the claims job.
* upserts, pending-work fetch, analytics projection, status reset, monthly
  layout, batch finalisation, duplicate-submission guard, retention.

A job's outcome frame is computed once, persisted, and fanned out to its
sinks; each sink is a folder under the job's output root.  Merged claims and
lines are kept by month (see ``sources.monthly``), smaller targets as numbered
versions, so a rerun after a stop converges to the same tables.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.functions import (age_days365, blank, class_code, clean_name, diagnosis_pointers,
                                  gender_code, priority_rank, seconds_between)
from claimforge.operators.dedup import latest_lines, latest_per_key
from claimforge.operators.pricing import price_fast
from claimforge.operators.rules import claims_with_line_facts, evaluate, standard_rules
from claimforge.operators.upsert import drop_orphans, insert_missing, merge_newest
from claimforge.plans.params import as_of_date, as_of_ts, ts_lit
from claimforge.plans.reports import batch_rollup
from claimforge.session import finished, names_in, run_dir
from claimforge.sources import writers
from claimforge.sources.monthly import merge_months
from claimforge.sources.schemas import CLAIMS
from claimforge.sources.tables import Tables, small

# Score above which the scoring stage rejects a claim, and its age bounds.
HIGH_CHARGES = 50000
MAX_AGE = 120


# ---------------------------------------------------------------------------
# the claims job
# ---------------------------------------------------------------------------

# Line columns the claims job reads and writes (also the tie-break order).
JOB_LINE_COLUMNS = ["procedure_code", "units", "service_date", "rendering_provider_npi"]


def priced_claim_lines(claims: DataFrame, lines: DataFrame, rvu: DataFrame, as_of) -> DataFrame:
    """Newest version of each line of the selected claims, fast-priced.

    Lines are restricted to the selected claims first (semi join against the
    claim ids), so only the relevant part of the largest table is shuffled."""
    ids = claims.select(F.col("id").alias("_sel"))
    l = latest_lines(lines.join(ids, lines.claim_id == ids._sel, "left_semi"), JOB_LINE_COLUMNS)
    return price_fast(l, rvu, as_of)


def claim_outcomes(claims: DataFrame, lines: DataFrame, rvu: DataFrame, as_of,
                   priced: DataFrame | None = None) -> DataFrame:
    """Outcome of the claims job per claim row of ``claims``.

    Lines (deduplicated, fast-priced) are rolled up per claim *before* they
    meet the claim rows.  Adds: outcome, failure_category, failure_reason,
    expected_reimbursement, line_count.
    """
    if priced is None:
        priced = priced_claim_lines(claims, lines, rvu, as_of)
    per = priced.groupBy(F.col("claim_id").alias("_lc")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.when(blank("procedure_code"), F.col("line_number")))).alias("_blank"),
        F.round(F.sum("line_amount_exact"), 2).alias("_expected"))
    j = claims.join(per, claims.id == per._lc, "left")
    c = F.col
    n = F.coalesce(c("_n"), F.lit(0))
    errors = F.concat(
        F.array_compact(F.array(
            F.when(blank("claim_id"), F.lit("Missing claim ID")),
            F.when(blank("facility_id"), F.lit("Missing facility ID")),
            F.when(blank("patient_account_number"), F.lit("Missing patient account number")),
            F.when(c("service_from_date") > c("service_to_date"), F.lit("Service from date after service to date")),
            F.when(F.coalesce(c("total_charges") <= 0, F.lit(True)), F.lit("Total charges must be greater than zero")),
            F.when(n == 0, F.lit("No line items found")))),
        F.transform(F.coalesce(c("_blank"), F.array().cast("array<int>")),
                    lambda x: F.concat(F.lit("Missing procedure code in line "), x.cast("string"))))
    age = age_days365("patient_date_of_birth", F.lit(as_of).cast("date"))
    ml_reason = (F.when(c("total_charges") > HIGH_CHARGES, F.lit("high_charges"))
                 .when((age < 0) | (age > MAX_AGE), F.lit("invalid_age")))
    ml_conf = F.when(ml_reason == "high_charges", F.lit("0.90")).otherwise(F.lit("0.80"))
    valid = F.size(errors) == 0
    category = F.when(~valid, F.lit("validation_error")).when(ml_reason.isNotNull(), F.lit("ml_rejection"))
    reason = (F.when(~valid, F.array_join(errors, "; "))
              .when(ml_reason.isNotNull(), F.concat(F.lit("ML rejection: "), ml_reason,
                                                    F.lit(" (confidence: "), ml_conf, F.lit(")"))))
    outcome = F.when(category.isNull(), F.lit("completed")).otherwise(F.lit("failed"))
    return j.select(*[c(x) for x in claims.columns],
                    outcome.alias("outcome"), category.alias("failure_category"),
                    reason.alias("failure_reason"),
                    F.when(category.isNull(), F.coalesce(c("_expected"), F.lit(0)))
                    .cast("decimal(12,2)").alias("expected_reimbursement"),
                    n.cast("int").alias("line_count"))


FAILURE_KEY = ["original_claim_id", "failure_category", "failure_reason"]


def _digest(out: DataFrame) -> str:
    """A name for the content of an outcome frame, whatever the order of its rows."""
    n, total = out.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*out.columns).cast("decimal(38,0)"))).first()
    return f"{n}-{int(total or 0) % (1 << 64):016x}"


def _write_claims_job_sinks(spark: SparkSession, out: DataFrame, priced: DataFrame,
                            out_dir: str, run_ts: dt.datetime, run_key: str, batch_id=None,
                            retries: bool = False) -> None:
    """Fan the persisted outcome frame out to the job's five sinks.  The
    writes are independent Spark jobs and are submitted concurrently.
    Roll-up and metrics go to a folder named by ``run_key`` unless that run
    already wrote it.  Failures are added unless the same failure of the claim
    is there, or, for ``retries``, once per run, as each attempt counts."""
    now = ts_lit(run_ts)
    done = out.filter(F.col("outcome") == "completed")

    def production_claims():
        # upsert completed claims on (claim_id, facility_id), stamped
        prod = done.select(*[F.col(c) for c in CLAIMS.fieldNames() if c not in
                             ("processing_status", "updated_at", "processed_at")],
                           F.lit("completed").alias("processing_status"),
                           now.alias("updated_at"), now.alias("processed_at"),
                           F.col("expected_reimbursement"))
        merge_months(prod, f"{out_dir}/claims", ["claim_id", "facility_id"], ["created_at", "id", "updated_at"], "created_at")

    def priced_lines():
        # priced lines of completed claims: upsert on (claim_id, line_number)
        ids = done.select(F.col("id").alias("_done"))
        pl = priced.join(ids, priced.claim_id == ids._done, "left_semi")
        pl = pl.select("claim_id", "line_number", "service_date", "procedure_code", "units", "charge_amount",
                       "rendering_provider_npi", "rvu_total",
                       F.col("line_reimbursement").alias("expected_reimbursement"), "updated_at")
        merge_months(pl, f"{out_dir}/claim_lines", ["claim_id", "line_number"], ["updated_at"], "service_date")

    def failures():
        # add failures with category, reason and the original claim as JSON
        failed = out.filter(F.col("outcome") == "failed").select(
            F.col("id").alias("original_claim_id"), F.col("claim_id").alias("claim_reference"), "facility_id",
            "failure_category", "failure_reason",
            F.to_json(F.struct(F.col("failure_reason").alias("reason"), F.col("line_count"))).alias("failure_details"),
            F.to_json(F.struct(*[F.col(c) for c in CLAIMS.fieldNames()])).alias("claim_data"),
            F.col("total_charges").alias("charge_amount"), now.alias("failed_at"))
        folder = f"{out_dir}/failed_claims"
        if retries:
            writers.write_once(failed, f"{folder}/run={run_key}")
            return
        if names_in(folder):
            known = spark.read.schema(failed.select(*FAILURE_KEY).schema).parquet(folder)
            failed = insert_missing(known, failed, FAILURE_KEY)
        writers.append(failed, f"{folder}/run={run_key}")

    def rollup_and_metrics():
        roll = out.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(F.col("outcome") == "completed").alias("processed"),
                       F.count_if(F.col("outcome") == "failed").alias("failed"),
                       F.coalesce(F.sum("expected_reimbursement"), F.lit(0)).cast("decimal(22,2)").alias("reimbursement"))
        roll = roll.select(F.lit(str(batch_id) if batch_id is not None else "all").alias("batch"),
                           now.alias("run_at"), "*").persist()
        writers.write_once(roll, f"{out_dir}/batch_rollup/run={run_key}")
        metrics = roll.select("batch", "run_at", F.expr(
            "stack(3, 'claims_processed', cast(processed as double), 'claims_failed', cast(failed as double), "
            "'success_rate', case when total > 0 then processed * 100.0D / total end) as (metric_name, metric_value)"))
        writers.write_once(metrics, f"{out_dir}/metrics/run={run_key}")
        roll.unpersist()

    with ThreadPoolExecutor(max_workers=4) as pool:
        for f in [pool.submit(w) for w in (production_claims, priced_lines, failures, rollup_and_metrics)]:
            f.result()


PROCESS_COLUMNS = ["id", "claim_id", "facility_id", "outcome", "failure_category",
                   "expected_reimbursement", "line_count"]


def run_claims_job(spark: SparkSession, claims: DataFrame, lines: DataFrame, rvu: DataFrame, as_of,
                   out_dir: str | None, batch_id=None, write: bool = True, run_key: str | None = None) -> DataFrame:
    priced = priced_claim_lines(claims, lines, rvu, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    out = claim_outcomes(claims, lines, rvu, as_of, priced).persist(StorageLevel.MEMORY_AND_DISK)
    if write:
        out_dir = out_dir or run_dir(spark, "process_claims")
        run_key = run_key or f"{as_of}-{batch_id or 'all'}-{_digest(out)}"
        _write_claims_job_sinks(spark, out, priced, out_dir, dt.datetime.now(), run_key, batch_id)
    priced.unpersist()
    return out


def process_claims(spark: SparkSession, base: str, as_of=None, batch_id=None,
                   out_dir: str | None = None, write: bool = True, run_id: str | None = None) -> DataFrame:
    """Run the claims job over every pending claim (of one batch if given)
    and return one outcome row per claim.

    A run whose ``run_id`` is already in ``out_dir`` is a rerun and adds no
    roll-up or metrics.  By default, runs with equal outcomes share an id."""
    t = Tables(spark, base)
    d = as_of_date(as_of, t.claims, "created_at")
    cond = F.col("processing_status") == "pending"
    if batch_id is not None:
        cond = cond & (F.col("batch_id") == F.lit(batch_id))
    out = run_claims_job(spark, t.claims.filter(cond), t.claim_lines, t.rvu_data, d, out_dir, batch_id, write, run_id)
    return out.select(*PROCESS_COLUMNS)


def failure_records(spark: SparkSession, failures: DataFrame, out_dir: str) -> DataFrame:
    """``failures`` with what earlier retries under ``out_dir`` left: the higher retry
    count, the time of the last retry, and whether a retry since completed the claim."""
    kinds = {"reprocess_count": "int", "last_reprocessed_at": "timestamp_ntz", "completed_on_retry": "boolean"}
    earlier = writers.read_current(spark, f"{out_dir}/failures")
    if earlier is None:
        return failures.select("*", *[F.lit(None).cast(kinds[c]).alias(c) for c in kinds if c not in failures.columns])
    known = earlier.select(F.col("id").alias("_known"), *[F.col(c).alias(f"_{c}") for c in kinds])
    return failures.join(known, F.col("id") == F.col("_known"), "left").select(
        *[c for c in failures.columns if c not in kinds], F.greatest("reprocess_count", "_reprocess_count").alias("reprocess_count"),
        F.col("_last_reprocessed_at").alias("last_reprocessed_at"), F.col("_completed_on_retry").alias("completed_on_retry"))


def eligible_failures(records: DataFrame, max_attempts: int = 5) -> DataFrame:
    """The newest failure of each claim that may be retried: ``_oc`` (the claim),
    ``failed_id`` and its retry count ``_rc``."""
    f = records.filter(
        F.col("can_reprocess") & (F.col("reprocess_count") < max_attempts)
        & ~F.coalesce(F.lower(F.trim("resolution_status")).isin("resolved", "rejected"), F.lit(False))
        & ~F.coalesce("completed_on_retry", F.lit(False)) & F.col("original_claim_id").isNotNull())
    return latest_per_key(
        f.select(F.col("original_claim_id").alias("_oc"), "failed_at", F.col("id").alias("failed_id"),
                 F.col("reprocess_count").alias("_rc")),
        ["_oc"], ["failed_at", "failed_id"])


def with_corrections(claims: DataFrame, corrections: DataFrame) -> DataFrame:
    """``claims`` with the values that ``corrections`` (``claim_pk``, ``correction``) give them.

    A correction is a JSON object of claim columns and their new values, null included;
    columns that it does not name stay.  ``corrected_fields`` lists the named columns.
    Other names, the row key ``id`` and text that is no JSON object change nothing; a
    value that does not fit its column's type becomes null, which validation reports."""
    fields = [T.StructField(f.name, T.DecimalType(22, 2) if f.name == "total_charges" else f.dataType)
              for f in CLAIMS.fields if f.name in claims.columns and f.name != "id"]
    names = F.array_intersect(F.json_object_keys("correction"), F.array(*[F.lit(f.name) for f in fields]))
    patch = corrections.select(F.col("claim_pk").alias("_patched"), F.from_json("correction", T.StructType(fields)).alias("_new"),
                               F.array_sort(names).alias("_names"))
    joined = claims.join(patch, F.col("id") == F.col("_patched"), "left").withColumn(
        "corrected_fields", F.coalesce("_names", F.array().cast("array<string>")))
    new = {f.name: F.when(F.array_contains("corrected_fields", f.name), F.col(f"_new.{f.name}")).otherwise(F.col(f.name).cast(f.dataType))
           for f in fields}
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in claims.columns], "corrected_fields")


def retry_claims(spark: SparkSession, base: str, as_of, out_dir: str, write: bool, max_attempts: int,
                 corrections: DataFrame | None = None) -> DataFrame:
    """Send the claims of all eligible failures through the claims job again."""
    t = Tables(spark, base)
    d = as_of_date(as_of, t.claims, "created_at")
    # attempts add up: later runs start from the counts of the earlier ones
    records = failure_records(spark, t.failed_claims, out_dir)
    chosen = eligible_failures(records, max_attempts)
    claims = t.claims.join(chosen.select(F.col("_oc").alias("_sel")), F.col("id") == F.col("_sel"), "left_semi")
    if corrections is None:
        corrections = spark.createDataFrame([], "claim_pk long, correction string")
    corrected = with_corrections(claims, corrections)
    priced = priced_claim_lines(claims, t.claim_lines, t.rvu_data, d).persist(StorageLevel.MEMORY_AND_DISK)
    out = claim_outcomes(corrected, t.claim_lines, t.rvu_data, d, priced)
    res = out.join(chosen, F.col("id") == F.col("_oc"), "inner").select(
        F.col("id").alias("claim_pk"), "failed_id", "corrected_fields", "total_charges", (F.col("_rc") + 1).cast("int").alias("new_reprocess_count"),
        "outcome", "failure_category", "expected_reimbursement")
    res = res.persist(StorageLevel.MEMORY_AND_DISK)
    if write:
        now = dt.datetime.now()
        upd = records.join(res.select("claim_pk", F.col("failed_id").alias("_fid"), "new_reprocess_count", "outcome"),
                           F.col("original_claim_id") == F.col("claim_pk"), "left")
        tried = F.col("id") == F.col("_fid")
        upd = upd.select(*[F.col(c) for c in t.failed_claims.columns if c != "reprocess_count"],
                         F.when(tried, F.col("new_reprocess_count")).otherwise(F.col("reprocess_count")).alias("reprocess_count"),
                         F.when(tried, ts_lit(now)).otherwise(F.col("last_reprocessed_at")).alias("last_reprocessed_at"),
                         F.when(F.col("outcome") == "completed", True).otherwise(F.col("completed_on_retry")).alias("completed_on_retry"))
        version = writers.write_version(upd, f"{out_dir}/failures")
        _write_claims_job_sinks(spark, out, priced, out_dir, now, version.rsplit("/", 1)[1], retries=True)
    return res


def reprocess_failed_claims(spark: SparkSession, base: str, as_of=None, out_dir: str | None = None,
                            write: bool = True, max_attempts: int = 5) -> DataFrame:
    """Retry failed claims that may be retried: pick the newest eligible
    failure per claim, run the claims rules on the claim, count the retry.

    A claim that a retry completed is left alone until it fails anew."""
    return retry_claims(spark, base, as_of, out_dir or run_dir(spark, "reprocess_failed_claims"), write, max_attempts).select(
        "failed_id", "claim_pk", "new_reprocess_count", "outcome", "failure_category", "expected_reimbursement")


def retry_corrected_claims(spark: SparkSession, base: str, corrections: DataFrame, as_of=None, out_dir: str | None = None,
                           write: bool = True, max_attempts: int = 5) -> DataFrame:
    """``reprocess_failed_claims`` after correcting the claims: see ``with_corrections``.
    Completed claims reach the production table with their corrected values."""
    return retry_claims(spark, base, as_of, out_dir or run_dir(spark, "retry_corrected_claims"), write, max_attempts, corrections)


# ---------------------------------------------------------------------------
# batch job with the standard rules and full pricing
# ---------------------------------------------------------------------------

def process_batch(spark: SparkSession, base: str, batch_pk=None, as_of=None,
                  out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Process one submitted batch (default: the earliest submitted) with the
    standard rule set and full RVU pricing; writes per-claim results, priced
    lines and per-batch metric rows (throughput, latency, success rate)."""
    from claimforge.operators.pricing import price_full
    t = Tables(spark, base)
    d = as_of_date(as_of, t.claims, "created_at")
    b = t.batches
    if batch_pk is None:
        first = b.orderBy("submitted_at", "id").select("id").first()
        batch_pk = first[0] if first else None
    claims = t.claims.filter(F.col("batch_id") == F.lit(batch_pk))
    lines = t.claim_lines.join(claims.select(F.col("id").alias("_s")), F.col("claim_id") == F.col("_s"), "left_semi")
    ev = evaluate(claims_with_line_facts(claims, latest_lines(lines)), standard_rules(d), ["id", "claim_id", "facility_id", "insurance_type"])
    dl = latest_lines(lines, ["procedure_code", "units", "modifier_codes"]).join(
        claims.select(F.col("id").alias("_cid"), F.col("insurance_type").alias("_ins"),
                                                F.col("facility_id").alias("_facility")), F.col("claim_id") == F.col("_cid"))
    priced = price_full(dl, t.rvu_data, t.facilities, d, insurance_col="_ins", facility_col="_facility")
    per = priced.groupBy(F.col("claim_id").alias("_pc")).agg(
        F.sum("total_rvu").cast("decimal(22,4)").alias("total_rvu"),
        F.sum("reimbursement").cast("decimal(22,2)").alias("expected_reimbursement"))
    res = ev.join(per, ev.id == per._pc, "left").select(
        "id", "claim_id", "facility_id", F.lit(batch_pk).cast("bigint").alias("batch_pk"), "is_valid",
        "error_count", "warning_count",
        F.coalesce("total_rvu", F.lit(0).cast("decimal(22,4)")).alias("total_rvu"),
        F.when(F.col("is_valid"), F.coalesce("expected_reimbursement", F.lit(0).cast("decimal(22,2)")))
        .alias("expected_reimbursement"),
        F.when(F.col("is_valid"), F.lit("completed")).otherwise(F.lit("failed")).alias("outcome"))
    res = res.persist(StorageLevel.MEMORY_AND_DISK)
    if write:
        out_dir = out_dir or run_dir(spark, "process_batch")
        res.write.mode("overwrite").parquet(f"{out_dir}/results")
        priced.select("claim_id", "line_number", "procedure_code", "work_rvu", "pe_rvu", "mp_rvu", "total_rvu",
                      "conversion_factor", "reimbursement").write.mode("overwrite").parquet(f"{out_dir}/priced_lines")
        # one batch row: its elapsed time is a scalar of the run
        row = b.filter(F.col("id") == F.lit(batch_pk)).select(
            seconds_between("started_at", "completed_at").alias("secs")).first()
        secs = F.lit(row["secs"] if row else None).cast("double")
        m = res.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_valid").alias("ok")).withColumn("secs", secs)
        m.select(F.lit(batch_pk).alias("batch_pk"), F.expr(
            "stack(3, 'throughput_claims_per_sec', ok / greatest(coalesce(secs, 1.0D), 1.0D), "
            "'latency_ms_per_claim', case when n > 0 then coalesce(secs, 0) * 1000.0D / n end, "
            "'success_rate_percent', case when n > 0 then ok * 100.0D / n end) as (metric_name, metric_value)")
                 ).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return res


# ---------------------------------------------------------------------------
# upserts and table maintenance
# ---------------------------------------------------------------------------

def merged_claims(claims: DataFrame) -> DataFrame:
    """One row per (claim_id, facility_id): the newest version (created_at,
    then id) with the number of versions seen."""
    key = Window.partitionBy("claim_id", "facility_id")
    x = claims.select("claim_id", "facility_id", "id", "total_charges", "processing_status", "created_at",
                      F.row_number().over(key.orderBy(F.desc("created_at"), F.desc("id"))).alias("_rn"),
                      F.count(F.lit(1)).over(key).cast("int").alias("versions"))
    return x.filter(F.col("_rn") == 1).drop("_rn")


def upsert_claims(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge the claims table into a production table keyed by (claim_id,
    facility_id), newest version wins; the target is kept by creation month
    and ``updated_at`` is stamped on every row merged in."""
    c = Tables(spark, base).claims
    out_dir = out_dir or run_dir(spark, "upsert_claims")
    merge_months(c.withColumn("updated_at", ts_lit(dt.datetime.now())), f"{out_dir}/claims", ["claim_id", "facility_id"],
                 ["created_at", "id", "updated_at"], "created_at")
    return merged_claims(c)


def merged_lines(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Lines of known claims, newest version per (claim_id, line_number)
    (ties: larger charge), defaults filled and pointers normalised."""
    known = claims.select(F.col("id").alias("_cid"), F.col("service_from_date").alias("_from"))
    l = latest_lines(drop_orphans(lines, claims), ["procedure_code", "units", "service_date", "diagnosis_pointers"])
    j = l.join(known, l.claim_id == known._cid, "inner")
    return j.select("claim_id", "line_number", "procedure_code",
                    F.coalesce("units", F.lit(1)).cast("int").alias("units"),
                    F.coalesce("charge_amount", F.lit(0)).cast("decimal(10,2)").alias("charge_amount"),
                    F.coalesce("service_date", "_from").alias("service_date"),
                    diagnosis_pointers("diagnosis_pointers").alias("diagnosis_pointers"),
                    "updated_at")


def upsert_claim_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge resent line items into a line table keyed by (claim_id,
    line_number) and kept by service month; a rerun rewrites the same
    rows."""
    t = Tables(spark, base)
    m = merged_lines(t.claim_lines, t.claims)
    out_dir = out_dir or run_dir(spark, "upsert_claim_lines")
    merge_months(m, f"{out_dir}/claim_lines", ["claim_id", "line_number"], ["updated_at", "charge_amount"], "service_date")
    return m


def pending_work(claims: DataFrame, lines: DataFrame, n: int = 50000, batch_id=None) -> DataFrame:
    cond = F.col("processing_status") == "pending"
    if batch_id is not None:
        cond = cond & (F.col("batch_id") == F.lit(batch_id))
    pr = priority_rank("priority")
    picked = (claims.filter(cond).select("id", "claim_id", "priority", "created_at", pr.alias("_pr"))
              .orderBy(F.desc("_pr"), F.asc("created_at"), F.asc("id")).limit(n))
    w = Window.orderBy(F.desc("_pr"), F.asc("created_at"), F.asc("id"))
    ranked = picked.withColumn("rank", F.row_number().over(w).cast("bigint"))
    # at most n claims are picked: the id list has a known bound
    ids = ranked.select(F.col("id").alias("_pid"))
    ids = F.broadcast(ids) if n <= 1_000_000 else ids
    l = lines.join(ids, lines.claim_id == ids._pid, "left_semi")
    nested = l.groupBy(F.col("claim_id").alias("_lc")).agg(F.array_sort(F.collect_list(F.struct(
        "line_number", "charge_amount", "procedure_code", "units"))).alias("_l"))
    j = ranked.join(nested, ranked.id == nested._lc, "left")
    lines_arr = F.transform(F.coalesce("_l", F.array()), lambda x: F.struct(
        x.line_number.alias("line_number"), x.procedure_code.alias("procedure_code"),
        x.units.alias("units"), x.charge_amount.alias("charge_amount")))
    return j.select("rank", "id", "claim_id", "priority", "created_at", lines_arr.alias("lines"))


def fetch_pending_claims(spark: SparkSession, base: str, n: int = 50000, batch_id=None) -> DataFrame:
    """The next ``n`` pending claims in priority order with their line items
    nested and ordered.  The pick is a bounded top-n; only the picked
    claims' lines are read into the nesting."""
    t = Tables(spark, base)
    return pending_work(t.claims, t.claim_lines, n, batch_id)


def analytics_projection(claims: DataFrame) -> DataFrame:
    return claims.select(
        "id", "claim_id", "facility_id",
        clean_name("patient_first_name", "patient_middle_name", "patient_last_name").alias("patient_name"),
        gender_code("gender").alias("gender"), class_code("financial_class_id").alias("class_code"),
        "total_charges", "created_at")


def claims_analytics_projection(spark: SparkSession, base: str) -> DataFrame:
    """Each claim in the analytics row shape: cleaned patient name, gender
    default 'U', mapped financial class code."""
    return analytics_projection(Tables(spark, base).claims)


def reset_completed(claims: DataFrame) -> DataFrame:
    done = F.col("processing_status") == "completed"
    return claims.select(*[
        (F.when(done, F.lit("pending")).otherwise(F.col(c)).alias(c) if c == "processing_status"
         else F.when(done, F.lit(None)).otherwise(F.col(c)).alias(c) if c == "processed_at"
         else F.col(c)) for c in claims.columns])


def reset_completed_claims(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Set completed claims back to pending (processed_at cleared), write the
    rewritten table, and report status counts before and after."""
    c = Tables(spark, base).claims
    out_dir = out_dir or run_dir(spark, "reset_completed_claims")
    after = reset_completed(c)
    writers.write_version(after, f"{out_dir}/claims")
    b = c.groupBy("processing_status").agg(F.count(F.lit(1)).alias("before"))
    a = after.groupBy(F.col("processing_status").alias("_s")).agg(F.count(F.lit(1)).alias("after"))
    j = b.join(a, b.processing_status.eqNullSafe(a._s), "full")
    return j.select(F.coalesce("processing_status", "_s").alias("processing_status"),
                    F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
                    F.coalesce("after", F.lit(0)).cast("bigint").alias("after"))


def monthly_partitioned_claims(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write claims partitioned by creation month (yyyy-MM) and report rows
    and charges per month from the written table; a filter on year_month
    reads only that partition."""
    c = Tables(spark, base).claims
    out_dir = out_dir or run_dir(spark, "monthly_partitioned_claims")
    path = f"{out_dir}/claims"
    c.withColumn("year_month", writers.year_month("created_at")).write.mode("overwrite") \
        .partitionBy("year_month").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"),
                                          F.sum("total_charges").cast("decimal(22,2)").alias("charges"))


def batch_finalize(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Roll claims up per batch (counts, amount, elapsed seconds, throughput),
    upsert the batch records and emit throughput/latency/success metric rows."""
    t = Tables(spark, base)
    r = batch_rollup(t.batches, t.claims).persist(StorageLevel.MEMORY_AND_DISK)
    out_dir = out_dir or run_dir(spark, "batch_finalize")
    bdir = f"{out_dir}/batches"
    writers.write_version(merge_newest(writers.read_current(spark, bdir), r, ["batch_pk"], ["total"]), bdir)
    r.select("batch_pk", "batch_id", F.expr(
        "stack(3, 'throughput_claims_per_sec', throughput, "
        "'latency_ms_per_claim', case when total > 0 then seconds * 1000.0D / total end, "
        "'success_rate_percent', case when total > 0 then processed * 100.0D / total end) "
        "as (metric_name, metric_value)")).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return r


def first_per_correlation(claims: DataFrame) -> DataFrame:
    has = ~blank("correlation_id")
    keyed = claims.filter(has).groupBy("correlation_id").agg(
        F.min(F.struct("created_at", "id", "claim_id")).alias("_f"))
    kept = keyed.select(F.col("_f.id").alias("id"), F.col("_f.claim_id").alias("claim_id"),
                        "correlation_id", F.col("_f.created_at").alias("created_at"))
    free = claims.filter(~has).select("id", "claim_id", "correlation_id", "created_at")
    return kept.unionByName(free)


def duplicate_submission_guard(spark: SparkSession, base: str) -> DataFrame:
    """Keep the first claim per correlation id (created_at, then id); claims
    without one are always kept.  Pre-aggregated per id, so a hot
    correlation id is reduced map-side."""
    return first_per_correlation(Tables(spark, base).claims)


def retention_archive(spark: SparkSession, base: str, as_of=None, retention_days: int = 2555,
                      out_dir: str | None = None) -> DataFrame:
    """Route audit rows older than the retention period to an archive and
    rewrite the live table with the rest."""
    a = Tables(spark, base).audit_logs
    now = as_of_ts(as_of, a, "created_at")
    cutoff = ts_lit(now - dt.timedelta(days=retention_days))
    routed = a.withColumn("target", F.when(F.col("created_at") < cutoff, F.lit("archive")).otherwise(F.lit("keep")))
    out_dir = out_dir or run_dir(spark, "retention_archive")
    old = routed.filter(F.col("target") == "archive").drop("target").withColumn(
        "year_month", writers.year_month("created_at"))
    archive = f"{out_dir}/audit_archive"
    if finished(archive):  # a rerun adds only what is not archived yet
        old = insert_missing(spark.read.parquet(archive), old, ["id"])
    old.write.mode("append").partitionBy("year_month").parquet(archive)
    writers.write_version(routed.filter(F.col("target") == "keep").drop("target"), f"{out_dir}/audit_logs")
    return routed.select("id", "created_at", "target")


# ---------------------------------------------------------------------------
# The results stated in SQL (DuckDB)
# ---------------------------------------------------------------------------

UPSERT_CLAIMS_SQL = """
SELECT claim_id, facility_id, arg_max(id, (created_at, id)) AS id, arg_max(total_charges, (created_at, id)) AS total_charges,
  arg_max(processing_status, (created_at, id)) AS processing_status, max(created_at) AS created_at,
  CAST(count(*) AS INTEGER) AS versions
FROM claims GROUP BY 1, 2
"""

CLAIMS_ANALYTICS_PROJECTION_SQL = """
SELECT id, claim_id, facility_id,
  trim(regexp_replace(concat_ws(' ', patient_first_name, patient_middle_name, patient_last_name), '\\s+', ' ', 'g'))
    AS patient_name,
  CASE WHEN upper(trim(gender)) IN ('M', 'F', 'U') THEN upper(trim(gender)) ELSE 'U' END AS gender,
  financial_class_id AS class_code, total_charges, created_at
FROM claims
"""

RESET_COMPLETED_CLAIMS_SQL = """
WITH b AS (SELECT processing_status, count(*) AS n FROM claims GROUP BY 1),
a AS (SELECT CASE WHEN processing_status = 'completed' THEN 'pending' ELSE processing_status END AS processing_status,
        count(*) AS n FROM claims GROUP BY 1)
SELECT coalesce(b.processing_status, a.processing_status) AS processing_status, coalesce(b.n, 0) AS before,
  coalesce(a.n, 0) AS after
FROM b FULL JOIN a ON b.processing_status IS NOT DISTINCT FROM a.processing_status
"""

MONTHLY_PARTITIONED_CLAIMS_SQL = """
SELECT strftime(created_at, '%Y-%m') AS year_month, count(*) AS rows, CAST(sum(total_charges) AS DECIMAL(22,2)) AS charges
FROM claims GROUP BY 1
"""

DUPLICATE_SUBMISSION_GUARD_SQL = """
SELECT id, claim_id, correlation_id, created_at FROM claims
WHERE correlation_id IS NULL OR trim(correlation_id) = ''
UNION ALL
SELECT arg_min(id, (created_at, id)), arg_min(claim_id, (created_at, id)), correlation_id, min(created_at)
FROM claims WHERE NOT (correlation_id IS NULL OR trim(correlation_id) = '') GROUP BY correlation_id
"""

RETENTION_ARCHIVE_SQL = """
SELECT id, created_at,
  CASE WHEN created_at < (SELECT max(created_at) FROM audit_logs) - INTERVAL 2555 DAY THEN 'archive' ELSE 'keep' END AS target
FROM audit_logs
"""

FETCH_PENDING_CLAIMS_SQL = """
WITH p AS (SELECT id, claim_id, priority, created_at,
             row_number() OVER (ORDER BY CASE priority WHEN 'critical' THEN 3 WHEN 'high' THEN 2 WHEN 'medium' THEN 1
                                                        WHEN 'low' THEN 0 ELSE -1 END DESC, created_at, id) AS rank
           FROM claims WHERE processing_status = 'pending'),
l AS (SELECT claim_id, list({'line_number': line_number, 'procedure_code': procedure_code, 'units': units,
                             'charge_amount': charge_amount}
                            ORDER BY line_number NULLS FIRST, charge_amount NULLS FIRST, procedure_code NULLS FIRST,
                                     units NULLS FIRST) AS lines
      FROM claim_lines GROUP BY 1)
SELECT rank, p.id, p.claim_id, priority, created_at, coalesce(l.lines, []) AS lines
FROM p LEFT JOIN l ON l.claim_id = p.id WHERE rank <= 50000
"""

PROCESS_CLAIMS_SQL = """
WITH rvu_now AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY procedure_code ORDER BY effective_date DESC, total_rvu DESC) AS rn
                 FROM rvu_data WHERE end_date IS NULL OR end_date >= (SELECT CAST(max(created_at) AS DATE) FROM claims))
  WHERE rn = 1),
pc AS (SELECT * FROM claims WHERE processing_status = 'pending'),
dl AS (SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY l.claim_id, l.line_number
                                                      ORDER BY l.updated_at DESC, l.charge_amount DESC NULLS LAST, l.procedure_code DESC NULLS LAST, l.units DESC NULLS LAST, l.service_date DESC NULLS LAST, l.rendering_provider_npi DESC NULLS LAST) AS rn
                      FROM claim_lines l WHERE l.claim_id IN (SELECT id FROM pc)) WHERE rn = 1),
per AS (SELECT dl.claim_id, count(*) AS n,
          count(*) FILTER (WHERE dl.procedure_code IS NULL OR trim(dl.procedure_code) = '') AS blank,
          round(sum(CAST(coalesce(coalesce(r.total_rvu, r.work_rvu + r.practice_expense_rvu + r.malpractice_rvu), 0.1)
                         AS DECIMAL(8,4)) * coalesce(dl.units, 1) * 38.87), 2) AS expected
        FROM dl LEFT JOIN rvu_now r ON r.procedure_code = dl.procedure_code GROUP BY 1),
o AS (SELECT c.id, c.claim_id, c.facility_id, coalesce(p.n, 0) AS n, p.expected,
        (c.claim_id IS NULL OR trim(c.claim_id) = '') OR (c.facility_id IS NULL OR trim(c.facility_id) = '')
          OR (c.patient_account_number IS NULL OR trim(c.patient_account_number) = '')
          OR coalesce(c.service_from_date > c.service_to_date, false) OR coalesce(c.total_charges <= 0, true)
          OR coalesce(p.n, 0) = 0 OR coalesce(p.blank, 0) > 0 AS invalid,
        c.total_charges > 50000
          OR floor(date_diff('day', c.patient_date_of_birth, (SELECT CAST(max(created_at) AS DATE) FROM claims)) / 365) < 0
          OR floor(date_diff('day', c.patient_date_of_birth, (SELECT CAST(max(created_at) AS DATE) FROM claims)) / 365) > 120
          AS rejected
      FROM pc c LEFT JOIN per p ON p.claim_id = c.id)
SELECT id, claim_id, facility_id,
  CASE WHEN invalid OR coalesce(rejected, false) THEN 'failed' ELSE 'completed' END AS outcome,
  CASE WHEN invalid THEN 'validation_error' WHEN coalesce(rejected, false) THEN 'ml_rejection' END AS failure_category,
  CASE WHEN invalid OR coalesce(rejected, false) THEN NULL ELSE CAST(coalesce(expected, 0) AS DECIMAL(12,2)) END
    AS expected_reimbursement,
  CAST(n AS INTEGER) AS line_count
FROM o
"""
