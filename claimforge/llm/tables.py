"""Reading inputs and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from claimforge.session import run_dir


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    Later steps start from the table, so a lost executor costs only the tasks
    it ran and no costly step runs twice."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    while name in df.columns:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts or lists in ``column`` have
    about ``most`` bytes or entries together, so that work on one needs little memory."""
    for batch in batches:
        own = batch.column(column)
        sizes = pc.list_value_length(own) if pa.types.is_list(own.type) else pc.binary_length(own)
        place = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False).astype("i8")) // most
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(batch)]):
            yield batch.slice(start, end - start)
