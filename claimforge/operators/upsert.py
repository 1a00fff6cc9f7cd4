"""Key-based merge (upsert) of a source into a target table.

The merge is union + newest-wins per key, computed as a grouped ``max``
over a struct led by the ordering columns, so a key with many versions is
pre-reduced before the shuffle.  Merging the same source twice gives the
same table (the law the claims job relies on for reruns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.operators.dedup import latest_per_key


def merge_newest(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Rows of ``target`` and ``source`` merged: one row per key, the one
    with the largest ``order`` tuple (exact copies collapse)."""
    both = source if target is None else target.unionByName(source, allowMissingColumns=True)
    return latest_per_key(both, list(keys), list(order))


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not in the target yet (insert-if-absent)."""
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti")


def drop_orphans(lines: DataFrame, claims: DataFrame, line_key: str = "claim_id",
                 claim_key: str = "id") -> DataFrame:
    """Lines whose claim is unknown are dropped (left semi join)."""
    ids = claims.select(F.col(claim_key).alias("_known"))
    return lines.join(ids, lines[line_key] == ids._known, "left_semi")
