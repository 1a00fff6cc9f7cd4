"""Keep-one-row-per-key operators.

The version groups these operators see are small (a claim resent a few
times, a line corrected twice, a sample delivered again), so one row per
key is picked with ``row_number`` over a window partitioned by the key:
one shuffle on the key and one sort, with every remaining column as a
tie-breaker so the pick is deterministic.  (A grouped ``max`` over a struct
of all columns would fall back to sort-based aggregation for string and
array fields and sort twice.)  Keys that can be hot — e.g. a shared
correlation id — use grouped aggregates with map-side partial aggregation
instead (see ``plans.jobs.first_per_correlation``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(df: DataFrame, c: str) -> bool:
    t = df.schema[c].dataType
    return not isinstance(t, (T.MapType, T.BinaryType))


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order and _orderable(df, c)]
    cols = list(order) + rest
    ords = [F.col(c).desc_nulls_last() if latest else F.col(c).asc_nulls_first() for c in cols]
    w = Window.partitionBy(*keys).orderBy(*ords)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one with the largest ``order`` tuple."""
    return _pick(df, list(keys), list(order), latest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order`` tuple."""
    return _pick(df, list(keys), list(order), latest=False)


LINE_KEY = ["claim_id", "line_number"]
LINE_ORDER = ["updated_at", "charge_amount"]


def latest_lines(lines: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Line items resent as copies or corrections: keep the newest version of
    each (claim_id, line_number), ties to the larger charge, then to the
    ``keep`` columns in order.

    Callers name the columns they need in ``keep`` so that only those are
    read from the (largest) line table and moved through the shuffle; the
    default keeps every column.  The pick is a window partitioned by claim
    only (first row of each line number within the claim), so it reuses a
    claim partitioning the input already has (e.g. from a sort-merge join on
    claim_id) and the per-claim aggregates and claim joins that follow reuse
    it in turn: the line table is shuffled once.  A claim's lines are few, so
    the key cannot be hot."""
    if keep is not None:
        cols = LINE_KEY + LINE_ORDER + [c for c in keep if c not in LINE_KEY + LINE_ORDER]
        lines = lines.select(*cols)
    rest = [c for c in lines.columns if c not in LINE_KEY + LINE_ORDER and _orderable(lines, c)]
    w = Window.partitionBy("claim_id").orderBy(
        F.col("line_number").asc(), *[F.col(c).desc_nulls_last() for c in LINE_ORDER + rest])
    prev = F.lag("line_number").over(w)
    x = lines.withColumn("_prev_line", prev)
    return x.filter(F.col("_prev_line").isNull() | (F.col("_prev_line") != F.col("line_number"))).drop("_prev_line")


def first_delivery(df: DataFrame, key: str, arrival: str) -> DataFrame:
    """Rows delivered more than once under the same ``key``: keep the
    earliest arrival."""
    return earliest_per_key(df, [key], [arrival])


def metric_samples(metrics: DataFrame) -> DataFrame:
    """Metric samples with resent copies removed (earliest received copy)."""
    return first_delivery(metrics, "id", "received_at")


def unique_events(events: DataFrame) -> DataFrame:
    """Claim events with redeliveries removed (earliest ingested copy)."""
    return first_delivery(events, "event_id", "ingested_at")


def unique_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose copies are identical: one per ``key``."""
    return df.dropDuplicates([key])
