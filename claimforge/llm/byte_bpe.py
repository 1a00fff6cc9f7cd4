"""Byte-level BPE encoding and decoding through a sentencepiece model that is
written directly from a rank vocabulary.

No model is trained.  Every byte of a token becomes one character, every token
one piece whose score is its negative rank, and normalisation is the identity.
Merging the best-scored pair first is then the same as merging the pair of
lowest rank first, so sentencepiece gives the ids of the rank vocabulary.
Decoding maps ids back to the bytes of their tokens.

Null and empty texts encode to no ids and decode to empty bytes.  Repeated
rows give repeated results; further columns pass through unchanged.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.llm.runs import RunMemo, int_lists
from claimforge.llm.tables import slices

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the character U+0100 + b: letters without a meaning of
# their own in sentencepiece.
BYTE_TO_CHAR = {b: chr(0x100 + b) for b in range(256)}


def read_ranks(data: bytes) -> list[bytes]:
    """Token bytes by rank from lines of base64 token and rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, data.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: a varint, a 32-bit float or length-delimited bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece i is token i.

    The unknown piece that sentencepiece demands comes last; no text reaches
    it, as all 256 bytes are pieces."""
    as_text = [t.decode("latin-1").translate(BYTE_TO_CHAR).encode() for t in tokens]
    pieces = [_field(1, _field(1, p) + _field(2, float(-rank))) for rank, p in enumerate(as_text)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    trainer = _field(2, _field(3, 2) + _field(4, len(tokens) + 1))
    identity = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + trainer + identity


def _as_characters(parts: list[str]) -> list[str]:
    """Each part with its UTF-8 bytes written as characters."""
    if any("\0" in p for p in parts):
        return [p.encode().decode("latin-1").translate(BYTE_TO_CHAR) for p in parts]
    joined = "\0".join(parts).encode().decode("latin-1").translate(BYTE_TO_CHAR)
    return joined.split(BYTE_TO_CHAR[0]) if parts else []


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> RunMemo:
    model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(read_ranks(rank_file)))
    split = regex.compile(PATTERN).findall

    def encode_many(runs: list[str]) -> list[bytes]:
        # a space and letters only is the common case, and one match
        parts = [[run] if run[0] == " " and run[1:].isalpha() else split(run) for run in runs]
        ids = iter(model.encode(_as_characters(list(chain.from_iterable(parts))), num_threads=1))
        return [array("i", chain.from_iterable(islice(ids, len(own)))).tobytes() for own in parts]

    return RunMemo(encode_many, 250_000)


IDS = T.ArrayType(T.IntegerType())


def _ids(texts: pa.Array, rank_file: bytes) -> pa.Array:
    return int_lists(_encoder(rank_file).of_texts(texts.to_pylist()))


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> list[bytes]:
    return read_ranks(rank_file)


def _decoded(lists: pa.ListArray, rank_file: bytes) -> pa.Array:
    table = _tokens(rank_file)
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    return pa.array([b"".join(map(table.__getitem__, values[a:b].tolist()))
                     for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())


def encode(df: DataFrame, rank_file: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by ``ids``: the token ids of the whole text."""
    return _mapped(df, text, {ids: IDS}, lambda column: [_ids(column, rank_file)], lambda: _encoder(rank_file).forget())


def decode(df: DataFrame, rank_file: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Replace column ``ids`` by the decoded bytes."""
    return _mapped(df, ids, {out: T.BinaryType()}, lambda column: [_decoded(column, rank_file)])


def round_trip(df: DataFrame, rank_file: bytes, text: str = "text", ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``encode`` and ``decode`` in one step: both columns in place of ``text``."""
    def both(column: pa.Array) -> list[pa.Array]:
        lists = _ids(column, rank_file)
        return [lists, _decoded(lists, rank_file)]

    return _mapped(df, text, {ids: IDS, out: T.BinaryType()}, both, lambda: _encoder(rank_file).forget())


def _mapped(df: DataFrame, source: str, targets: dict[str, T.DataType], columns, finish=lambda: None) -> DataFrame:
    rest = [f for f in df.schema.fields if f.name != source and f.name not in targets]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, source):
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), *columns(batch.column(source))],
                                             names=[*(f.name for f in rest), *targets])
        # the worker process goes on to other tasks, which need the memory
        finish()

    return df.mapInArrow(run, T.StructType([*rest, *(T.StructField(*t) for t in targets.items())]))


def round_trip_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    both = round_trip(documents.select("doc_id", "text"), rank_file)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
