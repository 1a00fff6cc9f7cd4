"""Readers for the claims tables.

Every table lives as ``<base>/<name>.parquet`` (a file or a folder of
files).  Reads use the declared schemas so that filters and column pruning
reach the Parquet scan and types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.sources.schemas import SCHEMAS

# Row bound under which a reference table is shipped whole to every task.
# Reference tables (fee schedule, facilities, payers, registry) are fixed
# size; the check guards against a deployment where one of them is not.
BROADCAST_ROW_LIMIT = 2_000_000


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = self._frames.get(name)
        if df is None:
            df = read_table(self.spark, self.base, name)
            self._frames[name] = df
        return df


_COUNTS: dict = {}


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hint ``df`` only when its row count is proven under ``limit``.

    The count runs once per distinct plan of the (already filtered)
    dimension and is remembered for the session; above the limit the join
    is left to the planner (sort-merge, with AQE able to switch strategy at
    runtime).
    """
    key = (id(df.sparkSession), df.semanticHash())
    n = _COUNTS.get(key)
    if n is None:
        n = df.count()
        _COUNTS[key] = n
    return F.broadcast(df) if n <= limit else df
