"""Reports for the people who run facilities and intake: claim browsing,
diagnosis mix, network roll-up, batch reconciliation, denial trends and the
history of resubmitted claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.operators.dedup import latest_lines
from claimforge.plans.params import between_inclusive, optional_eq
from claimforge.sources.tables import Tables, small

MONEY = "decimal(22,2)"


def _share(part: str, whole: Column) -> Column:
    """Percent of a total; null where the total is 0."""
    return F.when(whole != 0, F.col(part).cast("double") * 100 / whole.cast("double"))


def _percent(part: str, whole: Column) -> Column:
    """Percent of a total; 0 where the total is 0."""
    return F.coalesce(_share(part, whole), F.lit(0.0))


def claims_browse(spark: SparkSession, base: str, page: int = 1, page_size: int = 50, sort_by: str = "created_at",
                  direction: str = "desc", processing_status: str | None = None, billing_provider_npi: str | None = None,
                  financial_class_id: str | None = None, start=None, end=None) -> DataFrame:
    """One page of the claims list with its place in the whole list.

    Only the rows up to the end of the page are sorted and kept (top-k)."""
    if sort_by not in ("created_at", "total_charges", "processing_status") or direction not in ("asc", "desc"):
        raise ValueError(f"cannot order by {sort_by} {direction}")
    if page < 1 or not 1 <= page_size <= 100:
        raise ValueError("pages count from 1 and hold 1 to 100 rows")
    matching = Tables(spark, base).claims.filter(
        optional_eq("processing_status", processing_status) & optional_eq("billing_provider_npi", billing_provider_npi)
        & optional_eq("financial_class_id", financial_class_id) & between_inclusive("created_at", start, end))
    total = matching.count()
    order = [getattr(F, direction)(c) for c in (sort_by, "id")]
    first = (page - 1) * page_size
    rows = matching.select("id", "claim_id", "facility_id", "created_at", "total_charges", "processing_status")
    shown = rows.orderBy(*order).limit(first + page_size).offset(first)
    place = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)) + F.lit(first)
    return shown.select("id", place.cast("long").alias("position"), "claim_id", "facility_id", "created_at",
                        "total_charges", "processing_status", F.lit(total).cast("long").alias("total_items"),
                        F.lit(-(-total // page_size)).cast("long").alias("total_pages"),
                        F.lit(total > page * page_size).alias("has_next"))


def claim_resubmission_chain(spark: SparkSession, base: str) -> DataFrame:
    """Every resubmitted claim with its previous version and what changed.

    Lines are folded into one map per claim version, so two versions are
    compared inside a row instead of by joining lines with lines.  Lines without
    a number cannot be matched and are left out."""
    t = Tables(spark, base)
    key = ["claim_id", "facility_id"]
    chain = Window.partitionBy(*key).orderBy("created_at", "id")
    before = {c: F.lag(c).over(chain) for c in ("id", "created_at", "total_charges", "processing_status")}
    versions = t.claims.select("id", *key, "created_at", "total_charges", "processing_status").select(
        "*", F.row_number().over(chain).alias("version"), *(c.alias(f"previous_{n}") for n, c in before.items())
    ).filter("version > 1")
    compared = versions.select("id").union(versions.select("previous_id")).distinct()
    lines = latest_lines(t.claim_lines.filter("line_number is not null"), keep=["procedure_code", "units"]).join(
        compared, F.col("claim_id") == F.col("id"), "left_semi")
    held = lines.groupBy(F.col("claim_id").alias("of")).agg(F.map_from_entries(F.collect_list(F.struct(
        "line_number", F.struct("procedure_code", "units", "charge_amount")))).alias("lines"))
    both = versions.join(held.select(F.col("of").alias("id"), F.col("lines").alias("own")), "id", "left").join(
        held.select(F.col("of").alias("previous_id"), F.col("lines").alias("old")), "previous_id", "left")
    none = F.array().cast("array<int>")
    own, old = (F.coalesce(F.map_keys(c), none) for c in ("own", "old"))
    changed = F.filter(F.array_intersect(own, old), lambda n: ~F.col("own")[n].eqNullSafe(F.col("old")[n]))
    seconds = (F.col("created_at").cast("timestamp").cast("double")
               - F.col("previous_created_at").cast("timestamp").cast("double"))
    return both.select(
        "id", "previous_id", *key, "version", (seconds / 3600).alias("hours_since_previous"),
        (F.col("total_charges") - F.col("previous_total_charges")).cast("decimal(13,2)").alias("charge_change"),
        F.col("previous_processing_status").alias("previous_status"), F.col("processing_status").alias("status"),
        F.size(F.array_except(own, old)).cast("long").alias("lines_added"),
        F.size(F.array_except(old, own)).cast("long").alias("lines_removed"),
        F.size(changed).cast("long").alias("lines_changed"))


def denial_reason_trend(spark: SparkSession, base: str) -> DataFrame:
    """Weekly failures per category and reason, compared with the week before.
    Reasons that differ only in case or spacing are one."""
    reason = F.trim(F.regexp_replace(F.lower("failure_reason"), r"[\s\x0B]+", " "))
    failed = Tables(spark, base).failed_claims
    earliest = F.lit(failed.agg(F.to_date(F.date_trunc("week", F.min("failed_at")))).first()[0]).cast("date")
    weekly = failed.groupBy(
        F.to_date(F.date_trunc("week", "failed_at")).alias("week"), "failure_category", reason.alias("reason")).agg(
        F.count("*").alias("failures"), F.coalesce(F.sum("charge_amount"), F.lit(0)).cast(MONEY).alias("amount"))
    series = Window.partitionBy("failure_category", "reason").orderBy("week")
    adjacent = F.lag("week").over(series) == F.date_sub("week", 7)
    known = weekly.withColumn("previous", F.when(adjacent, F.lag("failures").over(series)).otherwise(0)).withColumn(
        "previous_failures", F.when(F.col("week") > earliest, F.col("previous")))
    change = F.col("failures") - F.col("previous_failures")
    return known.select("week", "failure_category", "reason", "failures", "amount", "previous_failures",
                        F.when(change > 0, "rising").when(change < 0, "falling").when(change == 0, "steady").alias("trend"))


# Groups and scores by how a diagnosis code begins; the first match counts.
RISK_GROUPS = [("cancer", "C|D[0-4]"), ("cardiac", "I[0-5]"), ("trauma", "S[0-4]|T[0-2]"), ("chronic", "N18|E11|J44|F03")]
RISK_SCORES = [(0.9, "C"), (0.7, "N18|E11|I50|J44|F03"), (0.6, "I[0-5]"), (0.5, "S[0-4]|T[0-2]")]


def _first_match(code: Column, table: list[tuple], otherwise) -> Column:
    return F.coalesce(*(F.when(code.rlike(f"^(?:{begin})"), F.lit(value)) for value, begin in table), F.lit(otherwise))


def diagnosis_risk_mix(spark: SparkSession, base: str) -> DataFrame:
    """Monthly case mix of each facility by diagnosis risk group."""
    code = F.upper("primary_diagnosis_code")
    return Tables(spark, base).claims.groupBy(
        "facility_id", F.trunc("created_at", "month").alias("month"), _first_match(code, RISK_GROUPS, "other").alias("risk_group")
    ).agg(F.count("*").alias("claims"), F.coalesce(F.sum("total_charges"), F.lit(0)).cast(MONEY).alias("charges"),
          F.count_if(F.col("processing_status") == "failed").alias("failed"),
          F.count_distinct("patient_account_number").alias("patients"),
          F.avg(_first_match(code, RISK_SCORES, 0.1)).alias("mean_risk_score"))


def organization_rollup(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Claims, outcomes and charges of every facility, organisation and region,
    and of the network.  Claims are summed per facility once; all levels are
    built from those sums."""
    t = Tables(spark, base)
    sums = t.claims.filter(between_inclusive("created_at", start, end)).groupBy("facility_id").agg(
        F.count("*").alias("claims"), F.count_if(F.col("processing_status") == "completed").alias("completed"),
        F.count_if(F.col("processing_status") == "failed").alias("failed"), F.sum("total_charges").alias("charges"))
    units = t.facilities.withColumn("known", F.lit(1)).join(sums, "facility_id", "full")
    level = F.inline(F.array(*(F.struct(F.lit(name).alias("level"), unit.cast("string").alias("unit_id"),
                                        title.alias("unit_name")) for name, unit, title in [
        ("facility", F.col("facility_id"), F.col("facility_name")),
        ("organization", F.col("organization_id"), F.col("organization_name")),
        ("region", F.col("region_id"), F.col("region_name")), ("network", F.lit("all"), F.lit("all"))])))
    figures = ["known", "beds", "claims", "completed", "failed", "charges"]
    totals = units.select(level, *figures).filter("level = 'network' or (known = 1 and unit_id is not null)").groupBy(
        "level", "unit_id").agg(F.min("unit_name").alias("unit_name"),
                                *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures))
    network = F.max(F.when(F.col("level") == "network", F.col("charges"))).over(Window.partitionBy(F.lit(1)))
    return totals.select(
        "level", "unit_id", "unit_name", F.col("known").cast("long").alias("facilities"), F.col("beds").cast("long").alias("beds"),
        "claims", "completed", "failed", F.col("charges").cast(MONEY).alias("charges"),
        _percent("completed", F.col("claims")).alias("success_percent"), _percent("charges", network).alias("charge_share"))


def batch_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Claims received for each batch against the number it declared; claims of
    no known batch are reported in a row of their own."""
    t = Tables(spark, base)
    batches = t.batches.select(F.col("id").alias("batch_pk"), F.col("batch_id").alias("name"),
                               F.col("total_claims").alias("declared"))
    with_lines = t.claim_lines.select(F.col("claim_id").alias("id")).distinct().withColumn("has_lines", F.lit(True))
    claims = t.claims.select("id", "claim_id", "facility_id", "processing_status", "total_charges", "batch_id").join(
        with_lines, "id", "left").join(small(batches.select(F.col("batch_pk").alias("batch_id"), "batch_pk").distinct()), "batch_id", "left")
    # Copies are counted per claim first, so a batch of any size is summed in parts.
    per_claim = claims.groupBy("batch_pk", "claim_id", "facility_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("has_lines").isNull()).alias("bare"),
        F.count_if(~F.coalesce(F.col("processing_status").isin("completed", "failed"), F.lit(False))).alias("open"),
        F.sum("total_charges").alias("charges"))
    received = per_claim.groupBy("batch_pk").agg(
        F.sum("n").alias("received"), (F.sum("n") - F.count("*")).alias("repeated"), F.sum("bare").alias("without_lines"),
        F.sum("open").alias("unfinished"), F.sum("charges").alias("charges"))
    known = batches.join(received, "batch_pk", "left")
    unknown = received.filter("batch_pk is null").select(
        "batch_pk", F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("declared"),
        "received", "repeated", "without_lines", "unfinished", "charges")
    n = F.coalesce("received", F.lit(0)).cast("long")
    gap = F.when(F.col("batch_pk").isNotNull(), n - F.col("declared"))
    return known.unionByName(unknown).select(
        "batch_pk", F.col("name").alias("batch_id"), "declared", n.alias("received"), gap.alias("difference"),
        F.when(gap < 0, "missing").when(gap > 0, "surplus").when(F.col("batch_pk").isNotNull(), "matched").alias("result"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("repeated", "without_lines", "unfinished")),
        F.coalesce("charges", F.lit(0)).cast(MONEY).alias("charges"),
        F.when(n < 100, "small").when(n < 1000, "medium").when(n < 10000, "large").otherwise("xlarge").alias("size_band"))
