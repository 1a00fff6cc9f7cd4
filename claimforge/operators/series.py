"""Time-series building blocks over metric samples.

A series is a set of samples sharing a key (service, metric, ...); it is
ordered by (recorded_at, id).  A long series is worked on by many tasks; see
``timeline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from claimforge.operators.timeline import DAY_US, previous_value, row_blocks, with_time


def with_value(samples: DataFrame) -> DataFrame:
    return samples.withColumn("value", F.col("metric_value").cast("double"))


def timed(samples: DataFrame) -> DataFrame:
    return with_time(samples.withColumn("_rid", F.col("id")), "recorded_at", DAY_US)


def in_blocks(samples: DataFrame, keys: list[str], before: int = 0, after: int = 0) -> tuple[DataFrame, WindowSpec]:
    """Samples in blocks and the window for frames of up to ``before`` samples
    back and ``after`` ahead; keep only ``_own`` rows after the window."""
    return row_blocks(timed(samples), keys, before, after)


def counter_increase(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Per-sample increase of a cumulative counter: value minus previous,
    or the value itself after a restart (drop); null for the first sample."""
    last = previous_value(timed(samples).withColumn("_now", F.struct("value", "recorded_at")), keys, "_now", "_last")
    prev = F.col("_last.value")
    inc = F.when(prev.isNull(), F.lit(None).cast("double")) \
        .when(F.col("value") < prev, F.col("value")).otherwise(F.col("value") - prev)
    return last.withColumns({"increase": inc, "_prev_ts": F.col("_last.recorded_at")}).drop("_now", "_last", "_b")
