"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of
    ``links`` (two columns of longs).

    Alternates two steps that point nodes at their smallest neighbour until all
    components are stars.  Every step is a grouped minimum and a join, so a node
    with very many links is aggregated before it is shuffled."""
    a, b = links.columns
    pairs = written(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        both = pairs.union(pairs.select("low", "high")).toDF("node", "near").filter("node != near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        # every larger neighbour now points at the smallest node around
        large = both.join(least, "node").filter("near > node").select(F.col("near").alias("node"), "least")
        lower = large.groupBy("node").agg(F.min("least").alias("root"))
        small = large.join(lower, "node").select(F.explode(F.array(
            F.struct("node", "root"), F.struct(F.col("least").alias("node"), "root"))).alias("p")).select("p.*")
        after = written(small.filter("node != root").distinct().toDF("high", "low"), "links")
        seen = after.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        pairs, state = after, seen
    roots = after.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return after.toDF("node", "component").union(roots)
