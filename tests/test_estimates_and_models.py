"""Approximate dashboards stay within their stated error; models meet their
quality bounds on held-out claims."""

import math

import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from claimforge.operators.scoring import SCORING_FEATURES
from claimforge.plans import ml
from claimforge.sources.models import saved_versions


def _bound(df, slack):
    p = df.toPandas()
    acc = (p.prediction == p.label).mean()
    majority = max(p.label.mean(), 1 - p.label.mean())
    assert acc >= majority - slack, (acc, majority)
    assert p.probability.between(0, 1).all()


@pytest.mark.parametrize("train,slack", [(ml.train_forest_classifier, 0.01), (ml.train_boosted_classifier, 0.01)])
def test_tree_classifiers_meet_bound(spark, sf001, tmp_path, train, slack):
    _bound(train(spark, sf001, out_dir=str(tmp_path / "m")), slack)


def test_neural_classifier_meets_bound(spark, sf001, tmp_path):
    _bound(ml.train_neural_classifier(spark, sf001, out_dir=str(tmp_path / "n")), 0.02)


def test_load_forecast_accuracy(spark, sf001, tmp_path):
    p = ml.load_forecast_model(spark, sf001, out_dir=str(tmp_path / "f")).toPandas()
    acc = max(0.0, 1 - (p.actual - p.predicted).abs().mean() / p.actual.mean())
    assert acc >= 0.5, acc


def test_pending_claims_are_scored_with_the_saved_model(spark, sf001, tmp_path, monkeypatch):
    store = str(tmp_path / "boosted")
    ml.train_boosted_classifier(spark, sf001, out_dir=store)
    monkeypatch.setattr(ml, "train_boosted_classifier", None)  # from here on no model may be trained
    first, second = (ml.score_pending_claims(spark, sf001, store=store, out_dir=str(tmp_path / o)).toPandas().sort_values("id", ignore_index=True)
                     for o in "ab")
    claims = pd.read_parquet(f"{sf001}/claims.parquet")
    assert set(first.id) == set(claims[claims.processing_status == "pending"].id) and first.equals(second)
    assert first.probability.between(0, 1).all() and (first.should_process == (first.probability > 0.85)).all()
    assert set(first.model) == {"boosted/v000001"}
    # an unfinished version is passed over
    (tmp_path / "boosted" / "v000002").mkdir()
    assert saved_versions(store) == ["v000001"]


def test_equal_claims_are_scored_once(spark):
    class Model:
        rows = spark.sparkContext.accumulator(0)

        def transform(self, features):
            self.rows += features.count()
            return features.select("*", array_to_vector(F.array(1 / (1 + F.col("total_charges")), F.col("total_charges"))).alias("probability"))

    features = spark.range(90).select("id", *[(F.col("id") % 3).cast("double").alias(c) for c in SCORING_FEATURES])
    model = Model()
    out = ml.score_distinct(model, features).collect()
    assert model.rows.value == 3 and sorted((r["id"], r["probability"]) for r in out) == [(i, i % 3) for i in range(90)]
