"""JSON batch submissions -> staging claims and lines, with a quarantine.

Submissions are read with a declared schema; a record that is not valid
JSON, or lacks a non-blank claim_id or facility_id, goes to quarantine
with the raw text.  Values are taken as written (no trimming or case
changes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.functions import blank
from claimforge.session import run_dir
from claimforge.sources.schemas import CLAIM_LINES, CLAIMS

LINE_ITEM = T.StructType([f for f in CLAIM_LINES.fields if f.name != "claim_id"])
SUBMISSION = T.StructType(list(CLAIMS.fields) + [T.StructField("line_items", T.ArrayType(LINE_ITEM), True),
                                                 T.StructField("_corrupt_record", T.StringType(), True)])


def parse_submissions(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per submission text: the parsed record ``r`` (null fields when
    it does not parse), ``parsed`` and the raw text."""
    r = F.from_json(F.col(text_col), SUBMISSION,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    x = texts.select(F.col(text_col).alias("raw"), r.alias("r"))
    ok = (x.r.isNotNull() & x.r["_corrupt_record"].isNull()
          & ~blank(x.r["claim_id"]) & ~blank(x.r["facility_id"]))
    return x.withColumn("parsed", F.coalesce(ok, F.lit(False)))


def submission_outcomes(parsed: DataFrame) -> DataFrame:
    """Per submission: id, claim_id, facility_id, line items and status
    ('parsed' or 'quarantined'; ids of unparsable texts recovered when the
    text still starts with the id field)."""
    rid = F.regexp_extract("raw", r'^\s*\{\s*"id"\s*:\s*(\d+)', 1)
    good = parsed.filter("parsed").select(
        F.col("r.id").alias("id"), F.col("r.claim_id").alias("claim_id"), F.col("r.facility_id").alias("facility_id"),
        F.coalesce(F.size("r.line_items"), F.lit(0)).cast("int").alias("line_items"), F.lit("parsed").alias("status"))
    bad = parsed.filter(~F.col("parsed")).select(
        F.when(rid != "", rid.cast("bigint")).alias("id"), F.lit(None).cast("string").alias("claim_id"),
        F.lit(None).cast("string").alias("facility_id"), F.lit(None).cast("int").alias("line_items"),
        F.lit("quarantined").alias("status"))
    return good.unionByName(bad)


def stage_submissions(parsed: DataFrame, out_dir: str) -> None:
    """Write parsed claims and lines to staging and the rest to quarantine."""
    good = parsed.filter("parsed")
    good.select(*[F.col(f"r.{c}").alias(c) for c in CLAIMS.fieldNames()]) \
        .write.mode("overwrite").parquet(f"{out_dir}/staging/claims")
    good.select(F.col("r.id").alias("claim_id"), F.explode("r.line_items").alias("l")) \
        .select("claim_id", *[F.col(f"l.{c}").alias(c) for c in LINE_ITEM.fieldNames()]) \
        .write.mode("overwrite").parquet(f"{out_dir}/staging/claim_lines")
    parsed.filter(~F.col("parsed")).select("raw").write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def stored(parsed: DataFrame) -> DataFrame:
    """``parsed`` as a table in the shared folder, so that several outputs read it
    without fetching and parsing the texts again.  A parsed record is kept without
    its text, and a text that does not parse without its record."""
    path = run_dir(parsed.sparkSession, "parsed_submissions")
    rows = parsed.select(F.when(~F.col("parsed"), F.col("raw")).alias("raw"), F.when(F.col("parsed"), F.col("r")).alias("r"), "parsed")
    rows.write.parquet(path)
    return parsed.sparkSession.read.schema(rows.schema).parquet(path)


def ingest_submissions(texts: DataFrame, out_dir: str, text_col: str = "text") -> DataFrame:
    p = stored(parse_submissions(texts, text_col))
    stage_submissions(p, out_dir)
    return submission_outcomes(p)
