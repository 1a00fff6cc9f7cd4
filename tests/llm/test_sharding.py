"""Shards of built rows: appended shards, gapless slots, repeated and null keys."""

import zlib

import pytest
from pyspark.sql import functions as F

from claimforge.llm import sharding

TEXTS = [None, "", "é", "a" * 1000, "same", "same"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, TEXTS[i % 6], 0) for i in range(2000)] + [(7, "same", 0)] * 600 + [(None, "x", 0)] * 50
    return spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5)


@pytest.mark.parametrize("block", [1 << 18, 10])
def test_places(documents, monkeypatch, block):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block)
    out = sharding.shard_places(documents, 8).collect()
    assert len(out) == 2650
    slots = {}
    for r in out:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
        if r["doc_id"] not in (None, 7):
            text = (TEXTS[r["doc_id"] % 6] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in out if r["doc_id"] == 7}) == len({r["shard"] for r in out if r["doc_id"] is None}) == 1


def test_only_the_newest_shard_takes_rows(spark):
    counts = [1, 2, 3, 10, 47, 48, 49, 50, 1000]
    keys = spark.range(20_000).select(*(sharding.shard_of(F.col("id"), n).alias(str(n)) for n in counts)).toPandas()
    for few, more in zip(counts, counts[1:]):
        moved = keys[keys[str(few)] != keys[str(more)]]
        assert (moved[str(more)] >= few).all()
        assert len(moved) == pytest.approx(20_000 * (1 - few / more), rel=0.1, abs=100)
    assert keys["10"].value_counts().between(1800, 2200).all() and (keys["1"] == 0).all() and keys["1000"].max() < 1000


def test_shards_keep_all_columns(spark, documents, tmp_path):
    table = sharding.write_shards(documents, f"{tmp_path}/shards", 3)
    assert table.columns == documents.columns and table.count() == documents.count()
    assert table.filter(F.col("shard") != sharding.shard_of(F.col("doc_id"), 3)).count() == 0
    assert sharding.shard_places(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0
