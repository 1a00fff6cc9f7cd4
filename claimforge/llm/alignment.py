"""Aligning the tokens of two tokenizers by the bytes they cover.

Both tokenizers cut the same bytes, a space and the text, so every token is an
interval.  All intervals of A and B are sorted by start; a group begins where a
start reaches the furthest end so far, which is where tokens of both end.  Within
a group every A token is linked with the B tokens that it overlaps.

How strong a link is follows from the corpus: the number of documents in which
its two ids are linked.

Null and empty texts have no tokens.  Neither have texts that a tokenizer does not
give back byte for byte.  Repeated rows are separate documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm.runs import WHITE_SPACE, RunMemo, int_lists, task_tokenizer
from claimforge.llm.tables import slices, written

SPACE = "▁"
# Links are sent to the tasks in tables of at most this many pairs of ids (12 bytes each).
TABLE = 4_000_000

# Marks a run of which a tokenizer does not give the bytes back.
LOST = np.int32(-1 << 31)

# A run goes on until a space follows another sign than white space.  No token of
# either tokenizer crosses such a place.
_other = WHITE_SPACE.replace(" ", "")
split_at_spaces = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+(?:[{_other}][{WHITE_SPACE}]*(?:[^{WHITE_SPACE}]+|\\Z))*"
                             f"|[{WHITE_SPACE}]+").findall


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible
    Latin-1 characters for themselves, the other bytes for U+0100 and on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}


class Vocabulary:
    """The bytes of each id, and ``ends``: the id written for the digest, followed by a
    comma or by ``last`` at its group's end, and padded with zero bytes."""

    def __init__(self, tokens: list[bytes], last: str):
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens])
        ends = np.array([f"{i}{sign}".encode() for i in range(len(tokens)) for sign in (",", last)])
        self.ends = ends.view("u1").reshape(len(ends), -1)

    def bytes_of(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class Tokenizers:
    """A byte-level BPE (A, given as JSON text) and a sentencepiece BPE with byte pieces (B)."""

    def __init__(self, tokenizer: str, model_file: bytes):
        self.model_a, byte = task_tokenizer(tokenizer), byte_of_character()
        self.model_a.encode_special_tokens = True  # special strings in a text are plain text
        words = map(self.model_a.id_to_token, range(self.model_a.get_vocab_size()))
        self.a = Vocabulary([bytes(byte.get(c, 0) for c in w) for w in words], "|")
        self.model_b = b = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        names = map(b.id_to_piece, range(b.get_piece_size()))
        self.b = Vocabulary([bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace(SPACE, " ").encode()
                             for i, name in enumerate(names)], ";")
        self.memo = RunMemo(self.encode_runs, 250_000, split_at_spaces)

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        """A's ids of each run, then B's, written as -1 - id."""
        sizes = np.array([len(r.encode()) for r in runs], "i8")
        # A takes many runs side by side, which is faster; white space at the end of one must not meet the next.
        ends = [i for i, r in enumerate(runs, 1) if i % 500 == 0 or i == len(runs) or r[-1].isspace()]
        joined = ["".join(runs[start:end]) for start, end in pairwise([0, *ends])]
        a = np.array([i for e in self.model_a.encode_batch_fast(joined, add_special_tokens=False) for i in e.ids], "i4")
        n_a = np.diff(np.searchsorted(np.cumsum(self.a.lengths[a]), np.cumsum([0, *sizes]), "right"))
        # B adds the first space itself, and nothing is left of a single one.
        space = [self.model_b.piece_to_id(SPACE)]
        of_b = [ids or space for ids in self.model_b.encode([r[1:] for r in runs], num_threads=1)]
        b, n_b = np.array(list(chain.from_iterable(of_b)), "i4"), np.array([len(ids) for ids in of_b], "i8")
        starts = np.cumsum(n_a + n_b) - n_a - n_b
        out = np.empty(len(a) + len(b), "i4")
        out[np.arange(len(a)) + np.repeat(starts - np.cumsum(n_a) + n_a, n_a)] = a
        out[np.arange(len(b)) + np.repeat(starts + n_a - np.cumsum(n_b) + n_b, n_b)] = -1 - b
        packed, cuts = out.tobytes(), (4 * np.append(starts, len(out))).tolist()
        found = [packed[start:end] for start, end in pairwise(cuts)]
        if any(v.bytes_of(ids) != "".join(runs).encode() for v, ids in ((self.a, a), (self.b, b))):
            for i, run in enumerate(runs):
                own = np.frombuffer(found[i], "i4")
                if not self.a.bytes_of(own[own >= 0]) == self.b.bytes_of(-1 - own[own < 0]) == run.encode():
                    found[i] = LOST.tobytes()
        return found

    def ids(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of A and of B for each text, none if any byte is lost."""
        for packed in self.memo.of_texts(texts):
            both = np.frombuffer(packed, "i4")
            in_b = both < 0
            yield (both[:0], both[:0]) if (both == LOST).any() else (both[~in_b], -1 - both[in_b])


@lru_cache(maxsize=1)
def tokenizers(tokenizer: str, model_file: bytes) -> Tokenizers:
    return Tokenizers(tokenizer, model_file)


def groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A and of every B token, from their lengths in bytes."""
    ends = np.concatenate([np.cumsum(a), np.cumsum(b)])
    starts = ends - np.concatenate([a, b])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), "i8")
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reached[:-1]]))
    return group[:len(a)], group[len(a):]


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in A and in B of all pairs of tokens that share a byte."""
    end_a, end_b = np.cumsum(a), np.cumsum(b)
    first = np.searchsorted(end_b, end_a - a, "right")
    counts = np.searchsorted(end_b - b, end_a, "left") - first
    skipped = np.cumsum(counts) - counts
    return np.repeat(np.arange(len(a)), counts), np.arange(counts.sum()) + np.repeat(first - skipped, counts)


def written_groups(ids: tuple[np.ndarray, np.ndarray], group: tuple[np.ndarray, np.ndarray], both: Tokenizers) -> bytes:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group in order."""
    (a, b), (in_a, in_b) = ids, group
    out = np.zeros((len(a) + len(b), max(both.a.ends.shape[1], both.b.ends.shape[1])), "u1")
    for own, at, side, before in ((a, in_a, both.a, np.searchsorted(in_b, in_a, "left")),
                                  (b, in_b, both.b, np.searchsorted(in_a, in_b, "right"))):
        last = np.concatenate([at[1:] != at[:-1], [True]])
        out[np.arange(len(own)) + before, :side.ends.shape[1]] = side.ends[2 * own + last]
    return out[out > 0].tobytes()[:-1]


def align(documents: DataFrame, tokenizer: str, model_file: bytes) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links``: A id
    times the size of B's vocabulary plus B id for every linked pair of tokens."""
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]

    def one(a: np.ndarray, b: np.ndarray, both: Tokenizers) -> tuple[int, int, int, str, bytes]:
        if not len(a):
            return 0, 0, 0, "", b""
        lengths = both.a.lengths[a], both.b.lengths[b]
        group, (left, right) = groups(*lengths), overlaps(*lengths)
        digest = hashlib.sha256(written_groups((a, b), group, both)).hexdigest()
        return len(a), len(b), int(group[0][-1]) + 1, digest, (a[left] * len(both.b.tokens) + b[right]).astype("i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(tokenizer, model_file)
        for batch in slices(batches, "text"):
            rows = [one(a, b, both) for a, b in both.ids([" " + t if t else "" for t in batch.column("text").to_pylist()])]
            *counts, digests, links = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(n, pa.int64()) for n in counts),
                                              pa.array(digests, pa.string()), int_lists(links)], names=names)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>")


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``link``, ``documents`` that hold it, and whether no link of the same A id is in more (``best``)."""
    counts = aligned.select(F.explode(F.array_distinct("links")).alias("link")).groupBy("link").agg(F.count("*").alias("documents"))
    # at most one row for each id of B
    same = Window.partitionBy(F.floor(F.col("link") / size_b))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(same))


def weighed(aligned: DataFrame, counts: DataFrame, size_a: int, size_b: int) -> DataFrame:
    """``aligned`` without its links, but with ``n_links``, ``n_best`` and ``count_sum``.

    ``counts`` goes to the tasks in tables of bounded size, by ranges of links."""
    spans = counts.groupBy(F.floor(F.col("link") / size_b).alias("a")).count().orderBy("a").collect()  # one row per id of A
    cuts, held = [0], 0
    for a, n in spans:
        if held + n > TABLE:
            cuts, held = [*cuts, a * size_b], 0
        held += n
    out = aligned.select("*", F.size("links").cast("long").alias("n_links"), F.lit(0).cast("long").alias("n_best"),
                         F.lit(0).cast("long").alias("count_sum"))
    for low, high in zip(cuts, [*cuts[1:], size_a * size_b], strict=True):
        table = counts.filter((F.col("link") >= low) & (F.col("link") < high)).toArrow().sort_by("link")
        out = out.mapInArrow(_adding(*(table.column(c).to_numpy() for c in ("link", "documents", "best"))), out.schema)
    return out.drop("links")


def _adding(links: np.ndarray, documents: np.ndarray, best: np.ndarray):
    links = np.concatenate([links, [np.iinfo("i8").max]])
    weights = {"n_best": np.concatenate([best, [0]]).astype("i8"), "count_sum": np.concatenate([documents, [0]]).astype("i8")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "links"):
            own = batch.column("links")
            values, ends = own.flatten().to_numpy(), own.offsets.to_numpy() - own.offsets[0].as_py()
            at = np.searchsorted(links, values)
            at[links[at] != values] = len(links) - 1
            added = {name: batch.column(name).to_numpy() + np.diff(np.concatenate([[0], np.cumsum(weight[at])])[ends])
                     for name, weight in weights.items()}
            yield pa.RecordBatch.from_arrays([pa.array(added[n]) if n in added else batch.column(n) for n in batch.schema.names],
                                             names=batch.schema.names)

    return run


def alignment_table(documents: DataFrame, tokenizer: str, model_file: bytes) -> DataFrame:
    """How the two tokenizers' tokens meet in every document, and how usual its links are."""
    both = tokenizers(tokenizer, model_file)
    size_a, size_b = len(both.a.tokens), len(both.b.tokens)
    if size_a * size_b >= 1 << 31:
        raise ValueError("a pair of ids must fit 31 bits")
    aligned = written(align(documents, tokenizer, model_file), "alignment")
    counts = written(link_counts(aligned, size_b), "alignment_links")
    return weighed(aligned, counts, size_a, size_b).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
