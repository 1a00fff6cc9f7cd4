"""Writing documents into shards that stay put when shards are appended.

A row's shard follows from its key and the number of shards alone (jump
consistent hashing): a random sequence seeded by the key names the shard counts
at which the key moves, and always to the newest shard.  There is no table of
shards to keep, and going from n to n + 1 shards moves one row in n + 1.

Shards are folders ``shard=<number>`` of Parquet files.  A row's slot is its
place in its shard: the rows of the files before its own, then its row in the
file.  Slots are counted from blocks of bounded size, so neither a large shard
nor a key that very many rows share is ever in one task.

Rows with a null key share one shard; so do rows of one key.  Repeated rows stay
separate, with a slot each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.session import run_dir

# A key moves about log(n) times on its way to n shards; few need more steps.
USUAL_STEPS = 48
BLOCK_ROWS = 1 << 18


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of each key."""
    def steps(first: int, last: int, start: Column) -> Column:
        def jump(at: Column, step: Column) -> Column:
            # evenly spread over (0, 1]
            random = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) * F.lit(2.0 ** -53)
            moved = F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) / random).alias("next"))
            return F.when(at["next"] < shards, moved).otherwise(at)

        return F.reduce(F.sequence(F.lit(first), F.lit(last)), start, jump)

    begin = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    place = steps(1, min(shards, USUAL_STEPS), begin)
    if shards > USUAL_STEPS:
        place = F.when(place["next"] >= shards, place).otherwise(steps(USUAL_STEPS + 1, shards, place))
    return place["shard"].cast("int")


def write_shards(rows: DataFrame, path: str, shards: int, key: str = "doc_id") -> DataFrame:
    """``rows`` written to ``path`` with a new column ``shard``, and read back.

    A column of that name in ``rows`` is replaced."""
    placed = rows.withColumn("shard", shard_of(F.col(key), shards))
    # files of even size, however large a shard is
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def with_slots(table: DataFrame) -> DataFrame:
    """The columns of a table that ``write_shards`` returned and ``slot``, gapless from 0 in each shard."""
    block = ["shard", "_file", "_block"]
    rows = table.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")).withColumn(
        "_block", F.floor(F.col("_row") / BLOCK_ROWS))
    # one row per block
    earlier = Window.partitionBy("shard").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*block).agg(F.count("*").alias("_n"), F.min("_row").alias("_first")).select(
        *block, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_before"))
    return rows.join(before, block).select(*table.columns, (F.col("_row") + F.col("_before")).alias("slot"))


def shard_places(documents: DataFrame, shards: int) -> DataFrame:
    """Where every document lies, and where it would with one more shard.

    ``size`` is the text's length in bytes and 1 for its end; a null text has no bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                            shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    placed = with_slots(write_shards(rows, run_dir(documents.sparkSession, "shards"), shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
