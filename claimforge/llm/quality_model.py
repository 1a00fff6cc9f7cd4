"""A learned quality score for documents.

Word vectors come from random indexing: each word owns a few fixed random signs,
and its vector sums the signs of its neighbours over the whole corpus.  Words
share a fixed number of hashed rows, so the table does not grow with the corpus.
A document is the mean of its words' vectors; a network of two layers turns that
into the log-odds of good quality, and a temperature fitted on rows kept apart
turns those into probabilities.

Counting runs over all documents.  The network learns from at most
``MAX_LABELLED`` labelled documents, picked by a hash of their ids.

Null, empty and blank texts have the zero vector and the score that goes with
it.  Without labels of both kinds every score is the share of label 1, or 0.5.
Repeated rows get the same score; the network learns from one row of each id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.llm.characters import codes, groups, letters, summed
from claimforge.llm.language_id import remainder
from claimforge.llm.tables import slices

ROWS, SIZE, SIGNS = 1 << 14, 32, 4
PRIOR_WORDS = 5
MAX_LABELLED = 20_000
GROUP = 1 << 18  # characters worked on at once, each taking some 70 bytes
HIDDEN, STEPS, RATE, DECAY = 24, 400, 0.02, 1e-4


def word_rows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed row of each word and the place of its first character.  A word
    is a run of letters and digits or a run of other signs, case kept.  Row 0 is
    kept for words that repeat the word before them."""
    points = codes(text)
    kind = np.where(letters()[points] | (points >= 48) & (points < 58), 1, 2)
    kind[(points <= 32) | (points == 0xA0)] = 0
    change = np.flatnonzero(np.diff(kind, prepend=-1))
    at = change[kind[change] > 0]
    if not len(at):
        return np.zeros(0, "i8"), at
    inside = np.arange(len(points)) - np.repeat(change, np.diff([*change, len(points)]))
    mixed = (points.astype("u8") + 1) * (inside.astype("u8") * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15))
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    sums = np.add.reduceat(mixed, change)[kind[change] > 0]
    rows = ((sums ^ sums >> np.uint64(32)) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)).astype("i8") % (ROWS - 1) + 1
    return np.where(np.r_[False, sums[1:] == sums[:-1]], 0, rows), at


def _random_signs() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    return random.integers(0, SIZE, (SIGNS, ROWS)), random.choice([-1.0, 1.0], (SIGNS, ROWS))


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit vectors by hashed word row, from the neighbours of all words, less
    their mean over the corpus."""
    place, sign = _random_signs()

    def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total, seen = np.zeros(ROWS * SIZE), np.zeros(ROWS)
        for batch in slices(batches, "text"):
            for text, row_of in groups(batch.column("text").to_pylist(), GROUP):
                words, at = word_rows(text)
                seen += np.bincount(words, minlength=ROWS)
                together = np.flatnonzero(row_of[at[1:]] == row_of[at[:-1]])
                for word, near in ((words[together], words[together + 1]), (words[together + 1], words[together])):
                    for p, s in zip(place, sign, strict=True):
                        total += np.bincount(word * SIZE + p[near], s[near], ROWS * SIZE)
        return np.concatenate([total, seen])

    sums = summed(documents.select("text"), partial, ROWS * (SIZE + 1))
    table, seen = sums[:ROWS * SIZE].reshape(ROWS, SIZE), sums[ROWS * SIZE:]
    unit = table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    return unit - seen @ unit / max(seen.sum(), 1)


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text, drawn towards the corpus mean (zero) as
    if ``PRIOR_WORDS`` average words stood in it."""
    total, count = np.zeros((len(texts), SIZE)), np.zeros(len(texts))
    for text, row_of in groups(texts, GROUP):
        words, at = word_rows(text)
        if len(at):
            rows = row_of[at]
            begins = np.r_[0, np.flatnonzero(np.diff(rows)) + 1]
            total[rows[begins]] += np.add.reduceat(vectors[words], begins, axis=0)
            count += np.bincount(rows, minlength=len(texts))
    return total / (count + PRIOR_WORDS)[:, None]


@dataclass(frozen=True)
class Network:
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((x - self.mean) / self.scale @ w + b) @ v + c

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit on four fifths of the rows and the temperature on the rest."""
    if len(set(y.tolist())) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6)
        return Network(np.zeros(SIZE), np.ones(SIZE),
                       (np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))))
    apart = np.arange(len(y)) % 5 == 4
    own, target = x[~apart], y[~apart]
    mean, scale = own.mean(axis=0), own.std(axis=0) + 1e-6
    random, z = np.random.default_rng(11), (own - mean) / scale
    layers = [random.normal(0, SIZE ** -0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN ** -0.5, HIDDEN),
              np.zeros(())]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, STEPS + 1):
        w, b, v, c = layers
        hidden = np.tanh(z @ w + b)
        error = (1 / (1 + np.exp(-np.clip(hidden @ v + c, -30, 30))) - target) / len(target)
        behind = error[:, None] * v * (1 - hidden ** 2)
        slopes = [z.T @ behind + DECAY * w, behind.sum(axis=0), hidden.T @ error + DECAY * v, error.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - RATE * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    network = Network(mean, scale, tuple(layers))
    odds, truth = (network.log_odds(x[apart]), y[apart]) if apart.any() else (network.log_odds(x), y)

    def loss(temperature: float) -> float:
        return float(np.logaddexp(0, np.where(truth == 1, -odds, odds) / temperature).mean())

    return Network(mean, scale, tuple(layers), min(np.geomspace(0.25, 8, 61), key=loss))


def fit(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network]:
    """Word vectors of the documents and a network fitted to ``labels``
    (``doc_id``, ``quality`` 0 or 1; other rows are left out)."""
    vectors = word_vectors(documents)
    wanted = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    # The ids are picked first and go to where the texts lie.
    picked = wanted.join(documents.select("doc_id"), "doc_id", "left_semi").withColumn("pick", F.xxhash64("doc_id")).orderBy(
        "pick", "doc_id").limit(MAX_LABELLED)
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("pick"), batch.column("quality"),
                 pa.array(pooled(batch.column("text").to_pylist(), vectors).tolist(), pa.list_(pa.float64()))],
                names=["pick", "quality", "vector"])

    rows = sample.select("pick", F.col("quality").cast("int").alias("quality"), "text").mapInArrow(
        run, "pick long, quality int, vector array<double>").groupBy("pick", "quality").agg(
        F.min("vector").alias("vector")).toPandas().sort_values("pick", ignore_index=True)
    x = np.array(rows["vector"].tolist(), "f8").reshape(len(rows), SIZE)
    return vectors, train(x, rows["quality"].to_numpy("f8"))


def score(documents: DataFrame, model: tuple[np.ndarray, Network], out: str = "score") -> DataFrame:
    """Every column but ``text``, and the probability of good quality."""
    vectors, network = model
    rest = [f for f in documents.schema.fields if f.name not in ("text", out)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = network.score(pooled(batch.column("text").to_pylist(), vectors))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(scores, pa.float64())],
                                             names=[*(f.name for f in rest), out])

    return documents.mapInArrow(run, T.StructType([*rest, T.StructField(out, T.DoubleType())]))


def accepted(documents: DataFrame, model: tuple[np.ndarray, Network], threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    vectors, network = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(network.score(pooled(batch.column("text").to_pylist(), vectors)) >= threshold))

    return documents.mapInArrow(run, documents.schema)


def held_out_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Learn from four fifths of the labelled documents and score every document."""
    held_out = remainder(5) == 0
    model = fit(documents, labels.filter(~held_out))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
