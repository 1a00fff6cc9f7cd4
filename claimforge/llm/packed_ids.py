"""Token ids as bit-packed binary blocks.

Each id takes the fewest bits that hold the largest id of the vocabulary, and
ids lie back to back, lowest bit first.  The files are a Parquet table with one
row per block:

* ``part``, ``block``: blocks in this order hold the documents by ascending id;
* ``start``: ids of the same part before this block;
* ``bits``, ``n_ids``, ``ids``: width, count and the packed bytes;
* ``doc_ids``, ``doc_ends``: the documents of the block and where each ends,
  counted in ids from the start of the block.

``unpack`` reads any range of a block without touching the rest.  Spark's
committer publishes a part only when it is complete, so lost or repeated tasks
leave no half-written or double parts.

Null and empty texts hold the end id alone.  Rows that share a document id stay
separate documents, in a fixed order; a null id comes first.
"""

from __future__ import annotations

import string
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from claimforge.llm.runs import RunMemo, task_tokenizer
from claimforge.llm.tables import slices, written
from claimforge.session import run_dir

BLOCK_IDS = 1 << 20
# Larger slices repeat more of their words, but take more memory.
SLICE_BYTES = 1 << 23


def width(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):  # whole little-endian bytes are the same layout
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype("<u4")[:, None] >> np.arange(bits, dtype="u4")) & 1
    return np.packbits(spread.astype("u1").ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count, start * bits // 8).astype("<u4")
    first = start * bits
    data = np.frombuffer(packed, "u1")[first // 8:(first + count * bits + 7) // 8]
    spread = np.unpackbits(data, bitorder="little")[first % 8:][:count * bits].reshape(count, bits)
    return (spread.astype("<u4") << np.arange(bits, dtype="<u4")).sum(axis=1, dtype="<u4")


def word_parts(words: pa.LargeStringArray) -> pa.LargeStringArray:
    """Two values for each word: its letters and the signs that follow them,
    which the tokenizer splits anyway.  Other words stay whole, with nothing after them."""
    letters = pc.utf8_rtrim(words, characters=string.punctuation)
    # A last letter that the tokenizer turns into a letter and a mark is not cut from signs, which it joins to the mark.
    last = pc.utf8_slice_codeunits(letters, -1).dictionary_encode()
    stays = pa.array([unicodedata.normalize("NFC", c).lower().isalpha() for c in last.dictionary.to_pylist()], pa.bool_())
    plain = pc.and_(pc.utf8_is_alpha(letters), stays.take(last.indices))
    words = pc.if_else(pc.and_(plain, pc.string_is_ascii(words)), pc.ascii_lower(words), words)
    starts = value_bounds(words)
    cuts = np.empty(2 * len(words) + 1, "<i8")
    cuts[::2] = starts
    cuts[1::2] = starts[:-1] + pc.binary_length(pc.if_else(plain, letters, words)).to_numpy()
    return cut_at(words, cuts)


def value_bounds(values: pa.Array) -> np.ndarray:
    """Where each value of a large string or binary array begins in its bytes, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], "<i8", len(values) + 1, 8 * values.offset)


def cut_at(values: pa.Array, cuts: np.ndarray) -> pa.Array:
    """The bytes of all ``values``, not copied but cut at other places."""
    return pa.Array.from_buffers(values.type, len(cuts) - 1, [None, pa.py_buffer(cuts), values.buffers()[2]])


def text_ids(texts: pa.Array, parts: RunMemo) -> list[bytes]:
    """The packed ids of every text, null read as empty.

    Arrow numbers the different words, so only these are looked up one by one."""
    if not len(texts):
        return []
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    places = words.flatten().dictionary_encode()
    halves = word_parts(places.dictionary).dictionary_encode()
    ids = pa.array(parts.of_runs(halves.dictionary.to_pylist()), pa.large_binary()).take(halves.indices)
    ids = cut_at(ids, value_bounds(ids)[::2].copy()).take(places.indices)
    return cut_at(ids, value_bounds(ids)[words.offsets.to_numpy()]).to_pylist()


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> RunMemo:
    """Ids by part of a word for a lower-casing tokenizer that drops white space and marks word ends."""
    model = task_tokenizer(tokenizer)
    ends = np.zeros(model.get_vocab_size(), bool)
    ends[[i for token, i in model.get_vocab().items() if token.endswith("</w>")]] = True

    def each(words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<i4").tobytes() for e in model.encode_batch_fast(words, add_special_tokens=False)]

    def together(words: list[str], by: Tokenizer) -> list[bytes]:
        """One call for many words of letters, cut at the word ends."""
        ids = np.array(by.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<i4")
        cuts = 4 * (np.flatnonzero(ends[ids]) + 1)
        if len(cuts) != len(words):  # the tokenizer's idea of a letter differs
            return each(words)
        packed, cuts = ids.tobytes(), cuts.tolist()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    # Lower-case ASCII letters need neither normalising nor a split pattern, which take half of the time.
    bare = Tokenizer(model.model)
    bare.pre_tokenizer = WhitespaceSplit()

    def encode_many(words: list[str]) -> list[bytes]:
        letters = [w for w in words if w.isalpha()]
        other = [w for w in words if not w.isalpha()]
        known = dict(zip(other, each(other), strict=True))
        for some, by in (([w for w in letters if w.isascii()], bare), ([w for w in letters if not w.isascii()], model)):
            for i in range(0, len(some), 100):
                known.update(zip(some[i:i + 100], together(some[i:i + 100], by), strict=True))
        return [known[w] for w in words]

    return RunMemo(encode_many)


def encode(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_ids``, ``crc32`` and packed ``ids`` of every document, the end id last.

    ``tokenizer`` is the JSON text of a tokenizer without special handling of
    white space."""
    bits = width(Tokenizer.from_str(tokenizer).get_vocab_size())
    end = np.array([end_id], "<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            each = [ids + end for ids in text_ids(batch.column("text"), _encoder(tokenizer))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) // 4 for i in each], pa.int64()),
                 pa.array([zlib.crc32(i) for i in each], pa.int64()),
                 pa.array([pack(np.frombuffer(i, "<u4"), bits) for i in each], pa.binary())],
                names=["doc_id", "n_ids", "crc32", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_ids long, crc32 long, ids binary")


def write(encoded: DataFrame, path: str, bits: int) -> None:
    """Write encoded documents as blocks in ascending order of document id."""
    # The encoded documents are a table first: sampling the ranges reads them once more.
    table = written(encoded, "encoded_ids")
    key = ["doc_id", "n_ids", "crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        docs, held, size = [], [], 0
        for batch in batches:
            for doc, n, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_ids", "ids")), strict=True):
                if docs and size + n > BLOCK_IDS:
                    yield _block(part, block, start, bits, docs, held)
                    block, start, docs, held, size = block + 1, start + size, [], [], 0
                docs.append(doc)
                held.append(unpack(packed, bits, 0, n))
                size += n
        if docs:
            yield _block(part, block, start, bits, docs, held)

    ordered = table.repartitionByRange(*key).sortWithinPartitions(*key)
    ordered.mapInArrow(run, "part int, block int, start long, bits int, n_ids long, doc_ids array<long>, "
                            "doc_ends array<long>, ids binary").write.parquet(path)


def _block(part: int, block: int, start: int, bits: int, docs: list, held: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(held)
    row = {"part": part, "block": block, "start": start, "bits": bits, "n_ids": len(ids), "doc_ids": docs,
           "doc_ends": np.cumsum([len(h) for h in held]).tolist(), "ids": pack(ids, bits)}
    return pa.RecordBatch.from_pylist([row], schema=pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("bits", pa.int32()),
        ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
        ("ids", pa.binary())]))


def read(blocks: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` of its unpacked ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = unpack(b["ids"], b["bits"], 0, b["n_ids"])
                begins = [0, *b["doc_ends"][:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b["part"]] * len(begins), pa.int32()), pa.array(b["doc_ids"], pa.int64()),
                     pa.array([b["start"] + a for a in begins], pa.int64()),
                     pa.array([e - a for a, e in zip(begins, b["doc_ends"], strict=True)], pa.int64()),
                     pa.array([zlib.crc32(ids[a:e].tobytes()) for a, e in zip(begins, b["doc_ends"], strict=True)],
                              pa.int64())],
                    names=["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    documents = blocks.mapInArrow(run, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # One row per written part: its place among all ids.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return documents.join(offsets, "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def write_and_read(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode, write the blocks to a new table and return what they hold."""
    spark = documents.sparkSession
    path = run_dir(spark, "packed_ids")
    write(encode(documents, tokenizer, end_id), path, width(Tokenizer.from_str(tokenizer).get_vocab_size()))
    return read(spark.read.parquet(path))
