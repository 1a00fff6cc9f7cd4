"""Linking documents whose sets of word shingles are nearly equal.

Two documents link when their sets of shingles (runs of ``length`` words) have a
Jaccard similarity of at least ``percent`` / 100.  Equal sets are one class, known by a hash of the set.

Candidates pass a prefix filter.  All shingles are put in one order, which places
those that are frequent in the corpus last and goes by hash within equal frequency.
Two similar sets share a shingle among the first few of each (the prefix).  A single
one is shared by ever more unrelated texts as a corpus grows, so a longer prefix is
taken, in which similar sets share two shingles with no other of either set between them:

1.  Documents that share such a pair of prefix shingles link.  Where more than
    ``GROUP`` documents share one, each points at the first instead of at all.
2.  These links join documents into neighbourhoods.  Any two similar documents are
    in the same one.
3.  Neighbourhoods can grow with the corpus.  Within each, all sets are compared by
    a few bits that bound how much two sets differ.  Sets that may be similar
    join into groups.
4.  Within a group all sets are compared exactly.

Steps 3 and 4 compare blocks of bounded size, and every block returns a spanning
forest of its links, not all pairs.  Whole sets are sent only to others of their group.

Nothing is capped: the order decides only where work is done.  Frequencies come
from a hashed table of fixed size filled from all documents; its collisions can
change the order, which stays the same for all documents, but no result.

Texts without words, and null texts, have the empty set and link with nothing.
With fewer words than a shingle the whole sequence is the only shingle.  Rows that
share an id are judged by their own texts; rows with a null id link with nothing
and have a null component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.characters import summed
from claimforge.llm.components import components
from claimforge.llm.shingles import mix, windows, word_hashes
from claimforge.llm.tables import free_name, slices, written

COUNTERS = 1 << 22
SEED = np.uint64(0x9E3779B97F4A7C15)
GROUP, BLOCK, WIDE_BLOCK = 32, 256, 1024
MARKS = (1 << 21) - 9
FEWEST_BITS, MOST_BITS = 64, 1 << 15

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    words = word_hashes((text or "").encode().translate(LOWER))
    return np.unique(windows(words, min(length, len(words)))) if len(words) else words


def frequencies(documents: DataFrame, length: int) -> np.ndarray:
    """How many documents hold a shingle of each hashed counter."""
    def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(COUNTERS, "i4")
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                np.add.at(total, shingle_set(text, length) % COUNTERS, 1)
        return total

    return summed(documents.select("text"), partial, COUNTERS)


def bands_of(counts: np.ndarray) -> np.ndarray:
    """Half powers of two by which each counter exceeds the middle one."""
    bands = counts / np.float32(max(float(np.median(counts)), 1.0))
    np.log2(np.maximum(bands, 1, out=bands), out=bands)
    return np.minimum(2 * bands, 63).astype("u1")


def prefix(own: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of every two neighbours among the first shingles of a set; two different
    sets that are similar share one.

    Say the sets differ in u shingles of this one and v of the other.  These cut the
    shared ones into at most u + v + 1 runs, and while all runs are single the first
    longer one ends by place 2u + v + 2, which is within the prefix.  Up to two thirds of
    similarity all runs can be single; there the prefix shingles stand alone."""
    if 100 * len(own) < percent * (len(own) + 1):  # one shingle more or less is too much
        return own[:0]
    run = 2 if 3 * percent > 200 else 1
    size = min(run * (100 - percent) * len(own) // 100 + run, len(own))
    place = bands[own % COUNTERS].astype("u8") << np.uint64(58) | mix(own ^ SEED) >> np.uint64(6)
    first = np.argpartition(place, size - 1)[:size]
    return windows(own[first[np.argsort(place[first])]], run)


def key_of(own: np.ndarray) -> int | None:
    """A hash that identifies a set; none for the empty one."""
    return int(mix(own ^ SEED).sum(dtype="u8").view("i8")) if len(own) else None


def parities(own: np.ndarray) -> bytes | None:
    """Whether an odd number of a set's shingles falls on each of its bits, about as many
    bits as shingles.  Two sets differ in at least as many shingles as bits."""
    if not len(own):
        return None
    bits = min(max(1 << (len(own) - 1).bit_length(), FEWEST_BITS), MOST_BITS)
    return np.packbits(np.bincount((own % np.uint64(bits)).view("i8"), minlength=bits) & 1 > 0).tobytes()


def describe(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``key`` and ``parities`` of every document's set, and a ``digest`` of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingle_set(t, length) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(key_of, sets), pa.int64()),
                 pa.array(map(parities, sets), pa.binary()), batch.column("digest")],
                names=["doc_id", "n_shingles", "key", "parities", "digest"])

    return documents.select("doc_id", "text", F.xxhash64("text").alias("digest")).mapInArrow(
        run, "doc_id long, n_shingles long, key long, parities binary, digest long")


def prefix_rows(documents: DataFrame, bands: np.ndarray, length: int, percent: int) -> DataFrame:
    """``shared`` (a hash of prefix shingles), ``n_shingles`` and ``key`` for all that
    similar sets may share; a task leaves out sets that it has met before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in slices(batches, "text"):
            found = []
            for text in batch.column("text").to_pylist():
                own = shingle_set(text, length)
                key = key_of(own)
                if key is not None and key not in met:
                    met.add(key)
                    found.append((prefix(own, bands, percent), len(own), key))
            if found:
                shared, sizes, keys = zip(*found, strict=True)
                counts = [len(s) for s in shared]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shared).view("i8")), pa.array(np.repeat(np.array(sizes, "i4"), counts)),
                     pa.array(np.repeat(np.array(keys, "i8"), counts))], names=["shared", "n_shingles", "key"])

    return documents.select("text").mapInArrow(run, "shared long, n_shingles int, key long")


def similar_sizes(small: int, large: int, percent: int) -> bool:
    return 100 * small >= percent * large


def _streamed(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Groups of equal keys in sorted rows, without holding a group."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(rows, key=itemgetter(slice(len(keys))))


def neighbours(rows: DataFrame, percent: int) -> DataFrame:
    """Candidate links ``a``, ``b`` between sets from their prefix rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, same in _streamed(batches, "shared"):
            held, first, last = [], None, None
            for _, size, key in same:
                if key == last:  # a copy from another task
                    continue
                last = key
                if first is not None:  # a large group: all point at its first set
                    found.append((first, key))
                elif len(held) == GROUP:
                    first = held[0][1]
                    found += [(first, k) for _, k in [*held[1:], (size, key)]]
                else:
                    held.append((size, key))
                if len(found) > 50_000:
                    yield _links(found)
                    found = []
            if first is None:
                found += [(a, b) for i, (m, a) in enumerate(held) for n, b in held[i + 1:] if similar_sizes(m, n, percent)]
        yield _links(found)

    ordered = rows.repartition("shared").sortWithinPartitions("shared", "n_shingles", "key")
    return ordered.mapInArrow(run, "a long, b long")


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*set(found), strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def forest(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents whose sets are similar, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    values, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[at]
    shared, width = np.zeros((len(sets), len(sets)), "i8"), 4096
    for start in range(0, int((counts > 1).sum()), width):
        inside = (column >= start) & (column < start + width)
        held = np.zeros((len(sets), width), "f4")
        held[rows[inside], column[inside] - start] = 1
        shared += (held @ held.T).astype("i8")
    return spanning(ids, 100 * shared >= percent * (sizes[:, None] + sizes - shared))


def spanning(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """A link from the first of each group that a symmetric matrix of links joins to every other."""
    np.fill_diagonal(linked, True)
    label, before = np.arange(len(ids)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label, len(ids)).min(axis=1)
    return [(int(ids[root]), int(ids[i])) for i, root in enumerate(label) if root != i]


def possible(ids: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets whose sizes and parities allow them to be similar."""
    widths, linked = np.array([len(b) for b in bits]), np.zeros((len(ids), len(ids)), bool)
    rows = {w: np.flatnonzero(widths == w) for w in np.unique(widths)}
    packed = {w: np.frombuffer(b"".join(bits[i] for i in at), "u1").reshape(len(at), w) for w, at in rows.items()}
    for few, a in rows.items():
        for many, b in rows.items():
            if many < few or not similar_sizes(sizes[a].max(), sizes[b].min(), percent):
                continue
            # bits that are equal modulo the smaller width fall together
            folded = np.bitwise_xor.reduce(packed[many].reshape(len(b), many // few, few), axis=1)
            apart = np.zeros((len(a), len(b)), "f4")
            for start in range(0, few, 1024):
                x, y = (np.unpackbits(p[:, start:start + 1024], axis=1).astype("f4") for p in (packed[few], folded))
                apart += x.sum(axis=1)[:, None] + y.sum(axis=1) - 2 * (x @ y.T)
            m, n = sizes[a][:, None], sizes[b]
            near = (apart * (100 + percent) <= (m + n) * (100 - percent)) & similar_sizes(np.minimum(m, n), np.maximum(m, n), percent)
            linked[np.ix_(a, b)] = near
            linked[np.ix_(b, a)] = near.T
    return spanning(ids, linked)


def _marks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    total = np.zeros(MARKS, "i4")
    for batch in batches:
        total += np.bincount(batch.column(0).to_numpy() % MARKS, minlength=MARKS)
    return total


def placed(members: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """``key`` and ``first`` document of every member, its ``component`` and which of its
    ``blocks`` of about ``size`` sets it is in.

    ``members`` holds ``node`` (a set's key) and ``component``, ``classes`` the
    ``first`` document of each key."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    return members.join(sizes, "component").join(classes, F.col("node") == F.col("key")).select(
        "component", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"), "blocks", "key", "first")


def compared(sets: DataFrame, columns: list[str], links: Callable[..., list[tuple[int, int]]]) -> DataFrame:
    """Links ``a``, ``b`` that ``links`` finds among the sets of every two blocks of a
    component, given their keys and ``columns``."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    meet = sets.select("component", "block", other, "key", *columns).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "key", *columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _streamed(batches, "component", "i", "j"):
            _, _, _, ids, *values = zip(*rows, strict=True)
            found = links(np.array(ids), *values) if len(ids) > 1 else []
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    key = ["component", "i", "j"]
    return meet.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long")


def candidates(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the sets of each neighbourhood that may be similar."""
    found = sets.select("key", F.col("doc_id").alias("first"), "n_shingles", "parities").join(
        placed(members, classes, WIDE_BLOCK), ["first", "key"])
    return compared(found, ["n_shingles", "parities"], lambda ids, sizes, bits: possible(ids, np.array(sizes), bits, percent))


def verified(members: DataFrame, classes: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the sets of each group that are similar."""
    of_group = placed(members, classes, BLOCK)
    # Marks for the documents to compare; another document can share a mark, which the join below sorts out.
    marked = summed(of_group.select("first"), _marks, MARKS) > 0

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.filter(pa.array(marked[batch.column("doc_id").to_numpy(zero_copy_only=False) % MARKS]))
            own = [shingle_set(t, length) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(key_of, own), pa.int64()),
                                              pa.array([s.tobytes() for s in own], pa.binary())],
                                             names=["first", "key", "shingles"])

    found = documents.select("doc_id", "text").filter("doc_id is not null").mapInArrow(
        sets, "first long, key long, shingles binary").join(of_group, ["first", "key"])
    return compared(found, ["shingles"], lambda ids, own: forest(ids, [np.frombuffer(s, "u8") for s in own], percent))


def _grouped(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """The columns of ``near_duplicates``, the ``digest`` of each text and the ``component`` of its set.

    Groups can have the same smallest id if rows share it; their components differ."""
    bands = bands_of(frequencies(documents, length))
    sets = written(describe(documents, length), "shingle_sets")
    classes = sets.filter("doc_id is not null and key is not null").groupBy("key").agg(F.min("doc_id").alias("first"))
    rows = prefix_rows(documents.filter("doc_id is not null"), bands, length, percent)
    groups = components(candidates(components(neighbours(rows, percent)), classes, sets, percent))
    linked = components(verified(groups, classes, documents, length, percent))
    joined = classes.join(linked, F.col("key") == F.col("node"), "left").select(
        "key", "first", F.coalesce("component", "key").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    of_set = joined.join(smallest, "component").select("key", "component", "component_id")
    return sets.join(of_set, "key", "left").select(
        "doc_id", "n_shingles", "digest", "component", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def near_duplicates(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) of every document."""
    return _grouped(documents, length, percent).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """One document of each group, that of the smallest id, with all columns; rows without an id stay.

    Rows that share an id but not their text are told apart by the text's digest."""
    digest = free_name(documents, "digest")
    first = _grouped(documents, length, percent).filter("doc_id = component_id").groupBy("component", "doc_id").agg(
        F.min("digest").alias(digest)).select("doc_id", digest).distinct()
    kept = documents.filter("doc_id is not null").withColumn(digest, F.xxhash64("text")).join(
        first, ["doc_id", digest], "left_semi").dropDuplicates(["doc_id", digest])
    return kept.select(documents.columns).unionByName(documents.filter("doc_id is null"))
