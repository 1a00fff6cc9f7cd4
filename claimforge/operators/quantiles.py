"""Exact quantiles of groups of any size.

Sorting a group, or collecting its values, puts it into one task.  Here a sketch per
group first gives two values that surely enclose each quantile.  Values below them are
only counted; only the few between them are ranked, equal ones as one row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A sketch's rank is off by at most 1 / ACCURACY of the rows.  Groups of up to
# SMALL rows are ranked whole, where a quantile lies between its neighbours.
ACCURACY = 10_000
SMALL = 10 * ACCURACY


def linear(n: Column, q: float) -> Column:
    """Between the two nearest ranks."""
    return (n - 1) * F.lit(q)


def nearest(n: Column, q: float) -> Column:
    """The value at the next whole rank."""
    return F.least(F.floor(n * F.lit(q)), n - 1).cast("double")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float],
                    place: Callable[[Column, float], Column] = linear) -> DataFrame:
    """``keys`` and one column for each name in ``quantiles``; ``place`` gives a quantile's
    place, from 0, among n values.

    Null values do not count; a group of nothing else has null quantiles.  Null keys
    are a group.  Without keys the result is one row, or none for an empty table."""
    keys, v, slack = [*keys, "_whole"], F.col("_v"), 2 / ACCURACY
    rows = df.withColumn("_whole", F.lit(0)).select(*keys, F.col(value).cast("double").alias("_v"))
    ends = [min(max(q + side, 0.0), 1.0) for q in quantiles.values() for side in (-slack, slack)]
    about = rows.groupBy(*keys).agg(F.count("_v").alias("_n"), F.percentile_approx("_v", ends, ACCURACY).alias("_ends"))
    spans = F.array(*[F.struct(F.lit(name).alias("_name"), place(F.col("_n"), q).alias("_place"),
                               F.when(F.col("_n") > SMALL, F.col("_ends")[2 * i]).alias("_low"),
                               F.when(F.col("_n") > SMALL, F.col("_ends")[2 * i + 1]).alias("_high"))
                      for i, (name, q) in enumerate(quantiles.items())])
    bounds = about.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], spans.alias("_spans"))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    near = rows.join(bounds, same).select(*keys, "_v", F.inline("_spans")).filter(F.col("_high").isNull() | v.isNull() | (v <= F.col("_high")))
    # values below the span become one row, which sorts first
    counted = near.select(*keys, "_name", "_place", F.when(v < F.col("_low"), F.lit(float("-inf"))).otherwise(v).alias("_v")).groupBy(
        *keys, "_name", "_place", "_v").agg(F.count("_v").alias("_count"))
    upto = F.sum("_count").over(Window.partitionBy(*keys, "_name").orderBy(F.asc_nulls_first("_v")))
    ranked = counted.withColumn("_upto", upto)
    below = F.min(F.when(F.col("_upto") > F.floor("_place"), v))
    above = F.min(F.when(F.col("_upto") > F.ceil("_place"), v))
    share = F.first("_place") - F.floor(F.first("_place"))
    found = ranked.groupBy(*keys, "_name").agg((below + (above - below) * share).alias("_value"))
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("_name") == n, F.col("_value"))).alias(n) for n in quantiles]).drop("_whole")
