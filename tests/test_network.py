"""The network's own training finds what Spark's finds, in sums over blocks of examples."""

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from claimforge.operators.network import NetworkClassifier, minimise, sums


def test_gradient_is_the_slope_of_the_loss():
    rng, layers = np.random.default_rng(1), [3, 5, 4, 2]
    x, y = rng.normal(size=(1500, 3)), rng.integers(0, 2, 1500).astype("i4")
    weights = rng.normal(size=4 * 5 + 6 * 4 + 5 * 2)
    blocks = [(x[:1100].tobytes(), y[:1100].tobytes()), (x[1100:].tobytes(), y[1100:].tobytes())]
    n, _loss, gradient = sums(blocks, layers, weights)
    assert n == 1500
    for i in range(len(weights)):
        step = np.zeros_like(weights)
        step[i] = 1e-5
        slope = (sums(blocks, layers, weights + step)[1] - sums(blocks, layers, weights - step)[1]) / 2e-5
        assert abs(slope - gradient[i]) < 1e-3


def test_minimum_of_a_curved_valley():
    def valley(p):
        a, b = p
        return (1 - a) ** 2 + 100 * (b - a * a) ** 2, np.array([2 * (a - 1) - 400 * a * (b - a * a), 200 * (b - a * a)])

    assert np.abs(minimise(valley, np.array([-1.2, 1.0]), 100, 1e-12) - 1).max() < 1e-4


def test_same_model_as_sparks_training_from_few_partitions(spark):
    rows = spark.range(2048, numPartitions=1).select(*[F.randn(i).alias(f"c{i}") for i in range(3)])
    rows = rows.select(array_to_vector(F.array("c0", "c1", "c2")).alias("features"), (F.col("c0") * F.col("c1") > 0.2).cast("int").alias("label"))
    settings = {"layers": [3, 8, 4, 2], "maxIter": 6, "blockSize": 256, "seed": 42}
    own, sparks = (kind(**settings).fit(rows) for kind in (NetworkClassifier, MultilayerPerceptronClassifier))
    assert type(own) is type(sparks)
    assert np.abs(own.weights.toArray() - sparks.weights.toArray()).max() < 1e-6
