"""Merged tables kept by month: a merge rewrites only the months it touches.

    <table>/rows/run=<name>/month=<yyyy-MM>/   files, written once
    <table>/months/v<number>/                  which run holds each month

A merge writes the months it touches under a new run and then the next version
of the list, which is what makes them visible.  Files of other months stay where
they are, and a merge that stops half-way changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.operators.upsert import merge_newest
from claimforge.session import names_in
from claimforge.sources import writers

UNDATED = "undated"


def month_runs(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The run that holds each month: one short row a month."""
    held = writers.read_current(spark, f"{table_dir}/months", "month string, run string")
    return {} if held is None else {r["month"]: r["run"] for r in held.collect()}


def _read(spark: SparkSession, table_dir: str, runs: dict[str, str]) -> DataFrame | None:
    """Rows of the given months with their ``_month``; none for no months."""
    if not runs:
        return None
    paths = [f"{table_dir}/rows/run={run}/month={month}" for month, run in sorted(runs.items())]
    stored = spark.read.option("basePath", f"{table_dir}/rows").option("mergeSchema", "true").parquet(*paths)
    month = F.regexp_extract(F.col("_metadata.file_path"), "/month=([^/]+)/", 1)
    return stored.withColumn("_month", month).drop("run", "month")


def read_months(spark: SparkSession, table_dir: str, months: Sequence[str] | None = None) -> DataFrame | None:
    """The table, or only the given months of it; None if it has none of them."""
    runs = month_runs(spark, table_dir)
    found = _read(spark, table_dir, {m: r for m, r in runs.items() if months is None or m in months})
    return None if found is None else found.drop("_month")


def merge_months(source: DataFrame, table_dir: str, keys: Sequence[str], order: Sequence[str], dated_by: str) -> list[str]:
    """Merge ``source`` into the table, one row per key with the largest ``order``,
    and return the months written.  Rows lie in the month of ``dated_by``; those
    without a date have a place of their own.

    A key may have moved to another month since.  To find such rows, the key columns
    of the months that ``source`` does not name are read, and nothing else of them."""
    spark, keys = source.sparkSession, list(keys)
    source = source.withColumn("_month", F.coalesce(writers.year_month(dated_by), F.lit(UNDATED)))
    runs = month_runs(spark, table_dir)
    touched = {r["_month"] for r in source.select("_month").distinct().collect()} if runs else set()
    others = _read(spark, table_dir, {m: r for m, r in runs.items() if m not in touched}) if touched else None
    if others is not None:
        moved = others.select(*keys, "_month").join(source.select(*keys), keys, "left_semi").select("_month").distinct()
        touched |= {r["_month"] for r in moved.collect()}
    merged = merge_newest(_read(spark, table_dir, {m: r for m, r in runs.items() if m in touched}), source, keys, order)
    run = uuid.uuid4().hex
    rows = f"{table_dir}/rows/run={run}"
    # one month's rows together, a large month in several files
    merged.withColumnRenamed("_month", "month").hint("rebalance", "month").write.partitionBy("month").parquet(rows)
    written = [n.removeprefix("month=") for n in names_in(rows) if n.startswith("month=")]
    kept = {m: r for m, r in runs.items() if m not in touched} | dict.fromkeys(written, run)
    writers.write_version(spark.createDataFrame(sorted(kept.items()), "month string, run string").coalesce(1), f"{table_dir}/months")
    return written
