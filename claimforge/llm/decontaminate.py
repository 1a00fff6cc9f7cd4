"""Finding short test items inside documents of any length.

An item is contained in a document when at least ``THRESHOLD`` of its distinct
five-word shingles stand there.  Items are partitioned by size, and each item is
indexed by the shingles that its MinHash signature picks.  A document looks its
own shingles up in the partitions whose items could fit in it; an item that
shares at least one picked shingle is a candidate.  Because only the item is
sketched, the length of the document does not weaken the search: an item at the
threshold is missed with probability (1 - THRESHOLD) ** HASHES, about 1e-14.
Candidates are verified by counting all shingles of the item in the document.

Documents stay where they are.  Items go to the executors in blocks of bounded
size, one pass over the documents per block.

Words are runs of letters and digits in lower case.  Null texts and items of
fewer than five words never match.  Repeated rows give repeated results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.shingles import SIGNS, mix, windows, word_hashes
from claimforge.llm.tables import slices

SHINGLE, THRESHOLD, HASHES = 5, 0.8, 20
BLOCK_ITEMS, BLOCK_BYTES = 50_000, 16 << 20
SEEDS = np.random.default_rng(5).integers(1, 1 << 63, HASHES, dtype="u8")


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return np.unique(windows(word_hashes((text or "").lower().encode(), SIGNS), SHINGLE))


@dataclass(frozen=True)
class Partition:
    """Items of similar size: their shingles and the index of picked ones."""
    least: int  # shingles that a document needs to contain the smallest item
    items: list[tuple[int, np.ndarray]]
    picked: np.ndarray  # ascending
    owner: np.ndarray  # the item of each picked shingle


def partitions(items: list[tuple[int, str | None]]) -> list[Partition]:
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item_id, text in items:
        own = shingles(text)
        if len(own):
            by_size.setdefault(len(own).bit_length(), []).append((item_id, own))
    out = []
    for _, same in sorted(by_size.items()):
        picks = [np.unique([own[mix(own ^ seed).argmin()] for seed in SEEDS]) for _, own in same]
        picked, owner = np.concatenate(picks), np.repeat(np.arange(len(same)), [len(p) for p in picks])
        order = np.argsort(picked, kind="stable")
        out.append(Partition(math.ceil(THRESHOLD * min(len(own) for _, own in same)), same, picked[order], owner[order]))
    return out


def contained(document: np.ndarray, index: list[Partition]) -> Iterator[tuple[int, float]]:
    """(item, containment) for the items that the document's shingles hold."""
    for part in index:
        if len(document) < part.least:
            return
        at = np.searchsorted(document, part.picked)
        shared = document[np.minimum(at, len(document) - 1)] == part.picked
        for candidate in np.unique(part.owner[shared]):
            item_id, own = part.items[candidate]
            at = np.minimum(np.searchsorted(document, own), len(document) - 1)
            containment = np.count_nonzero(document[at] == own) / len(own)
            if containment >= THRESHOLD:
                yield item_id, containment


def blocks(benchmark: DataFrame) -> Iterator[list[Partition]]:
    """The index of all items, in blocks of bounded size."""
    items = benchmark.select("item_id", "text")
    size = items.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    n = max(1, math.ceil(size["n"] / BLOCK_ITEMS), math.ceil(size["bytes"] / BLOCK_BYTES))
    for i in range(n):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i)
        yield partitions([tuple(r) for r in rows.collect()])


def find(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every item found in a document."""
    def against(index: list[Partition]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = [(doc, *hit) for doc, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")),
                                                          strict=True)
                         for hit in contained(shingles(text), index)]
                docs, ids, parts = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(ids, pa.int64()),
                                                  pa.array(parts, pa.float64())], names=["doc_id", "item_id", "containment"])

        return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, containment double")

    return reduce(DataFrame.unionAll, map(against, blocks(benchmark)))


def without_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    text = documents.columns.index("text")

    def against(rest: DataFrame, index: list[Partition]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                yield batch.filter(pa.array([next(contained(shingles(t), index), None) is None
                                             for t in batch.column(text).to_pylist()], pa.bool_()))

        return rest.mapInArrow(run, documents.schema)

    return reduce(against, blocks(benchmark), documents)
