"""Removing passages that an earlier document already holds.

A window is 50 consecutive words.  Every word covered by a window that also
stands in a document with a smaller id is removed.

Documents are parsed into factors relative to all earlier documents, as in
relative Lempel-Ziv parsing:

1.  Each text is cut into reference blocks: runs of windows that share the same
    smallest hash of ten consecutive words.  The cuts follow from the words, so a
    shared passage is cut alike wherever it stands, and a block with its anchor
    (that smallest hash) is a key under which Spark finds its first document.
2.  A block first seen in an earlier document is a factor; neighbours join into
    longer ones.
3.  At factor boundaries blocks differ although they share an anchor.  Only the
    first document of each such block looks up its single windows.

A window has its anchor wherever it stands, so either its whole block is found
in step 2 or the window itself in step 3: no shared window is lost.  Copies of a
block count once, so large groups of copies add no work to step 3.

Null, empty and short texts stay as they are.  Rows with a null id are neither
searched nor removed from; rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.llm.shingles import runs, windows, word_hashes
from claimforge.llm.tables import free_name, slices, written

WINDOW, ANCHOR = 50, 10


def blocks(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash, first window and end of every reference block."""
    n = len(words) - WINDOW + 1
    if n < 1:
        return (np.zeros(0, "i8"),) * 4
    least, width, span = windows(words, ANCHOR), 1, WINDOW - ANCHOR + 1
    while 2 * width <= span:  # the minimum over 2, 4, 8 ... places
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[span - width:span - width + n])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    end = np.r_[first[1:], n]
    return least[first].view("i8"), runs(words, first, end + WINDOW - 1).view("i8"), first, end


def _mapped(df: DataFrame, schema: str, rows) -> DataFrame:
    """``rows`` gives the columns after doc_id for one document, as int64 arrays."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, others = batch.column("doc_id").to_pylist(), [batch.column(c) for c in batch.schema.names if c != "doc_id"]
            found = [rows(*(o[i] for o in others)) for i in range(len(ids))]
            columns = [np.concatenate([f[k] for f in found]) if found else np.zeros(0, "i8") for k in range(len(names) - 1)]
            doc = np.repeat(np.array(ids, "i8"), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(doc), *map(pa.array, columns)], names=names)

    return df.mapInArrow(run, schema)


def _words(text: pa.Scalar) -> np.ndarray:
    return word_hashes((text.as_py() or "").encode())


def _block_keys(text: pa.Scalar) -> list[np.ndarray]:
    anchor, block, _, _ = blocks(_words(text))
    return list(np.unique(np.stack([anchor, block]), axis=1)) if len(anchor) else [anchor, block]


def _window_keys(text: pa.Scalar, wanted: pa.Scalar) -> list[np.ndarray]:
    words = _words(text)
    anchor, block, first, end = blocks(words)
    chosen = np.isin(block, np.array(wanted.as_py(), "i8"))
    sizes = (end - first)[chosen]
    at = np.repeat(first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    keys = np.stack([np.repeat(anchor[chosen], sizes), runs(words, at, at + WINDOW).view("i8")])
    return list(np.unique(keys, axis=1)) if len(at) else [anchor[:0], anchor[:0]]


def _seen_earlier(keys: DataFrame, name: str) -> DataFrame:
    """The rows (doc_id, key) whose key a smaller document id also has."""
    shared = keys.groupBy("anchor", name).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = shared.filter("first < last").drop("last")
    return keys.join(shared, ["anchor", name]).filter("doc_id > first").select("doc_id", name)


def _lists(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list(name).alias(name))


def duplicate_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` with the hashes of its blocks and single windows that earlier
    documents hold; ids without any are left out."""
    texts = documents.select("doc_id", "text").filter("doc_id is not null and text is not null")
    keys = written(_mapped(texts, "doc_id long, anchor long, block long", _block_keys), "reference_blocks")
    firsts = keys.groupBy("anchor", "block").agg(F.min("doc_id").alias("doc_id"))
    # Anchors with several different blocks are where factors can end.
    edges = firsts.groupBy("anchor").agg(F.min("block").alias("a"), F.max("block").alias("b")).filter("a < b")
    boundary = _lists(firsts.join(edges.select("anchor"), "anchor", "left_semi"), "block")
    singles = written(_mapped(texts.join(boundary, "doc_id"), "doc_id long, anchor long, window long", _window_keys),
                      "boundary_windows")
    return _lists(_seen_earlier(keys, "block"), "block").join(
        _lists(_seen_earlier(singles, "window"), "window"), "doc_id", "full")


def _covered(text: str, found: list[int] | None, single: list[int] | None) -> np.ndarray:
    """Whether each word lies in a window that an earlier document holds."""
    words = word_hashes(text.encode())
    step = np.zeros(len(words) + 1, "i8")
    _, block, first, end = blocks(words)
    copied = np.isin(block, np.array(found or [], "i8"))
    np.add.at(step, first[copied], 1)
    np.add.at(step, end[copied] + WINDOW - 1, -1)
    if single:
        at = np.flatnonzero(np.isin(windows(words, WINDOW).view("i8"), np.array(single, "i8")))
        np.add.at(step, at, 1)
        np.add.at(step, at + WINDOW, -1)
    return np.cumsum(step[:-1]) > 0


def remove_duplicates(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with duplicate passages taken out of ``text`` and the columns
    ``n_words`` and ``n_removed``.  Where words went, the kept ones are joined by
    single spaces; other texts keep their spacing."""
    key, found_in, single_in = (free_name(documents, c) for c in ("key", "block", "window"))
    spans = duplicate_spans(documents.select("doc_id", F.col(text).alias("text"))).toDF(key, found_in, single_in)
    joined = documents.join(spans, F.col("doc_id") == F.col(key), "left").drop(key)
    rest = [f for f in documents.schema.fields if f.name not in ("n_words", "n_removed")]
    counted = [T.StructField(c, T.LongType()) for c in ("n_words", "n_removed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            kept, counts, removed = [], [], []
            for own, found, single in zip(*(batch.column(c).to_pylist() for c in (text, found_in, single_in)), strict=True):
                words, gone = (own or "").encode().split(), np.zeros(0, bool)
                if found or single:
                    gone = _covered(own or "", found, single)
                    own = b" ".join([w for w, g in zip(words, gone, strict=True) if not g]).decode() if gone.any() else own
                kept.append(own)
                counts.append(len(words))
                removed.append(int(gone.sum()))
            columns = [pa.array(kept, pa.string()) if f.name == text else batch.column(f.name) for f in rest]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                             names=[*(f.name for f in rest), "n_words", "n_removed"])

    return joined.mapInArrow(run, T.StructType([*rest, *counted]))


def kept_words_digest(text: str) -> Column:
    """SHA-256 of a text's words joined by one space."""
    words = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    return F.sha2(F.trim(words).cast("binary"), 256)
