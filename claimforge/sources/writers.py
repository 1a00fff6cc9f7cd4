"""Writers for job outputs.

Targets are folders of Parquet files under an output root.  A target that
is merged into (upsert) is written as a new numbered version next to the
old one and never overwritten while it is being read; readers take the
newest version that finished (has ``_SUCCESS``).  What a stopped job left
unfinished is passed over, so reruns converge to the same target.  Folders are
listed through Hadoop's file system: any store that Spark reads will do.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.session import finished, names_in

_V = re.compile(r"^v(\d{6})$")


def _versions(table_dir: str) -> list[int]:
    """Numbers of all versions, finished or not, newest first."""
    return sorted((int(m.group(1)) for m in map(_V.match, names_in(table_dir)) if m), reverse=True)


def current_version(table_dir: str) -> str | None:
    paths = (f"{table_dir}/v{v:06d}" for v in _versions(table_dir))
    return next((p for p in paths if finished(p)), None)


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    path = current_version(table_dir)
    if path is None:
        return None
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of ``table_dir`` and return its path."""
    path = f"{table_dir}/v{max(_versions(table_dir), default=0) + 1:06d}"
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_once(df: DataFrame, path: str) -> None:
    """Write one run's rows to a folder of its own; a rerun finds them there."""
    if not finished(path):
        df.write.mode("append").parquet(path)


def year_month(c: str):
    return F.date_format(c, "yyyy-MM")
