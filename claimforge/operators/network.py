"""A feed-forward classifier whose training is matrix products inside Spark tasks.

Each training step needs the loss and its gradient over all examples.  Every task
sums both over its own examples in numpy, Spark adds the sums up, and only the
weights live on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 1024  # examples in one matrix product

LossAndGradient = Callable[[np.ndarray], tuple[float, np.ndarray]]


class NetworkClassifier(MultilayerPerceptronClassifier):
    """Spark's multilayer perceptron with a faster training.

    It takes the same parameters, starts from the same weights and follows the same
    method (L-BFGS over all examples); the fitted model is Spark's own.  Every example
    counts the same, however the rows are spread."""

    def _fit(self, dataset: DataFrame) -> MultilayerPerceptronClassificationModel:
        layers = self.getLayers()
        spark = dataset.sparkSession
        row = spark.createDataFrame([(Vectors.dense([0.0] * layers[0]), 0.0)], [self.getFeaturesCol(), self.getLabelCol()])

        def without_steps(**weights) -> MultilayerPerceptronClassificationModel:
            fixed = self.copy()._set(maxIter=0, **weights)
            return super(NetworkClassifier, fixed)._fit(row)

        tasks = 2 * spark.sparkContext.defaultParallelism
        examples = dataset.select(vector_to_array(self.getFeaturesCol(), "float64").alias("x"),
                                  F.col(self.getLabelCol()).cast("int").alias("y"))
        blocks = examples.repartition(tasks).mapInArrow(_packed, "x binary, y binary").rdd.map(tuple)
        blocks.persist(StorageLevel.MEMORY_AND_DISK)

        def mean_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sent = spark.sparkContext.broadcast(weights)
            n, loss, gradient = blocks.mapPartitions(lambda own: [sums(own, layers, sent.value)]).treeReduce(
                lambda a, b: tuple(x + y for x, y in zip(a, b, strict=True)))
            sent.unpersist()
            return loss / n, gradient / n

        try:
            found = minimise(mean_loss, without_steps().weights.toArray(), self.getMaxIter(), self.getTol())
        finally:
            blocks.unpersist()
        return without_steps(initialWeights=Vectors.dense(found))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every batch as one row: the bytes of its features and of its labels."""
    for batch in batches:
        x, y = batch.column("x").flatten().to_numpy(), batch.column("y").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()), pa.array([y.tobytes()], pa.binary())], names=["x", "y"])


def sums(blocks: Iterable[tuple[bytes, bytes]], layers: list[int], weights: np.ndarray) -> tuple[int, float, np.ndarray]:
    """Number of examples, summed cross-entropy and its summed gradient.

    ``weights`` holds a matrix (inputs by outputs) and the biases for each layer;
    hidden layers are sigmoid, the last one is softmax."""
    def views(flat: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        out, at = [], 0
        for a, b in pairwise(layers):
            out.append((flat[at:at + a * b].reshape(a, b), flat[at + a * b:at + a * b + b]))
            at += (a + 1) * b
        return out

    gradient = np.empty_like(weights)
    parameters, slopes, last = views(weights), views(gradient), len(layers) - 2
    # Reused for every product: fresh arrays of this size cost more than the arithmetic on them.
    ahead, back = ([np.empty((ROWS, k), "f8") for k in layers] for _ in range(2))
    n, loss, total = 0, 0.0, np.zeros(len(weights))
    for features, classes in blocks:
        examples, labels = np.frombuffer(features, "f8").reshape(-1, layers[0]), np.frombuffer(classes, "i4")
        for i in range(0, len(labels), ROWS):
            y = labels[i:i + ROWS]
            values = [examples[i:i + ROWS], *(a[:len(y)] for a in ahead[1:])]
            for k, (w, b) in enumerate(parameters):
                z = np.matmul(values[k], w, out=values[k + 1])
                z += b
                if k < last:
                    with np.errstate(over="ignore"):
                        np.exp(np.negative(z, out=z), out=z)
                    z += 1
                    np.reciprocal(z, out=z)
            z -= z.max(axis=1, keepdims=True)
            own = z[np.arange(len(y)), y]
            np.exp(z, out=z)
            whole = z.sum(axis=1, keepdims=True)
            loss += float((np.log(whole[:, 0]) - own).sum())
            z /= whole
            z[np.arange(len(y)), y] -= 1
            for k in range(last, -1, -1):
                np.matmul(values[k].T, z, out=slopes[k][0])
                z.sum(axis=0, out=slopes[k][1])
                if k:
                    z = np.matmul(z, parameters[k][0].T, out=back[k][:len(y)])
                    z *= values[k]
                    z *= np.subtract(1, values[k], out=values[k])
            total += gradient
            n += len(y)
    return n, loss, total


def minimise(f: LossAndGradient, x: np.ndarray, steps: int, tolerance: float, memory: int = 10) -> np.ndarray:
    """Up to ``steps`` L-BFGS steps from ``x``; fewer once loss or gradient hardly change."""
    value, slope = f(x)
    first, recent, pairs = value, [value], []
    for step in range(steps):
        if np.linalg.norm(slope) <= max(tolerance * value, 1e-8):
            break
        way, parts = -slope, []
        for s, y in reversed(pairs):
            parts.append((s @ way) / (s @ y))
            way = way - parts[-1] * y
        if pairs:
            s, y = pairs[-1]
            way = way * ((s @ y) / (y @ y))
        for (s, y), part in zip(pairs, reversed(parts), strict=True):
            way = way + (part - (y @ way) / (s @ y)) * s
        found = line_search(f, x, way, value, slope, 1.0 if step else 1 / np.linalg.norm(way))
        if found is None:
            if not pairs:
                break
            pairs = []  # start again along the gradient
            continue
        length, value, ahead = found
        pairs = [*pairs, (length * way, ahead - slope)][-memory:]
        x, slope = x + length * way, ahead
        recent = [*recent, value][-20:]
        if abs(value - max(recent)) <= tolerance * first:
            break
    return x


def line_search(f: LossAndGradient, x: np.ndarray, way: np.ndarray, value: float, slope: np.ndarray,
                length: float) -> tuple[float, float, np.ndarray] | None:
    """A step length along ``way`` that meets the strong Wolfe conditions, with loss and
    gradient there; none if 10 trials and 10 interpolations find none."""
    fall = slope @ way

    def at(t: float) -> tuple[float, float, float, np.ndarray]:
        v, g = f(x + t * way)
        return t, v, g @ way, g

    def too_high(p: tuple) -> bool:
        return p[1] > value + 1e-4 * p[0] * fall

    low, high = (0.0, value, fall, slope), None
    for trial in range(10):
        p = at(length)
        if not np.isfinite(p[1]):
            length /= 2
            continue
        if too_high(p) or (trial and p[1] >= low[1]):
            high = p
            break
        if abs(p[2]) <= -0.9 * fall:
            return p[0], p[1], p[3]
        if p[2] >= 0:
            low, high = p, low
            break
        low, length = p, length * 1.5
    for _ in range(10 if high else 0):
        (a, va, da, _g), (b, vb, db, _h) = sorted((low, high), key=lambda p: p[0])
        # the minimum of the cubic through both ends, kept off them
        d = da + db - 3 * (va - vb) / (a - b)
        root = np.sqrt(max(d * d - da * db, 0.0))
        bend = db - da + 2 * root
        t = b - (b - a) * (db + root - d) / bend if bend else (a + b) / 2
        p = at(min(max(t, a + 0.1 * (b - a)), a + 0.9 * (b - a)))
        if too_high(p) or p[1] >= low[1]:
            high = p
            continue
        if abs(p[2]) <= -0.9 * fall:
            return p[0], p[1], p[3]
        if p[2] * (high[0] - low[0]) >= 0:
            high = low
        low = p
    return None
