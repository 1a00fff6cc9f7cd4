"""A store of fitted Spark ML pipelines: one folder per model, one version per training.

A version holds ``model`` and, written last, ``metrics``; it counts as saved once
its metrics are complete.  Versions are never changed, so a caller can pin one, and
going back to an earlier one means naming it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from claimforge.session import finished, names_in, shared_dir


def store_of(spark: SparkSession, name: str) -> str:
    """The default folder of a model's versions, shared by all jobs of the cluster."""
    return f"{shared_dir(spark)}/claimforge/models/{name}"


def save_model(model: PipelineModel, metrics: DataFrame, store: str) -> str:
    """Save a new version and return its name."""
    taken = [int(n[1:]) for n in names_in(store) if n[:1] == "v" and n[1:].isdigit()]
    version = f"v{max(taken, default=0) + 1:06d}"
    model.save(f"{store}/{version}/model")
    metrics.write.parquet(f"{store}/{version}/metrics")
    return version


def saved_versions(store: str) -> list[str]:
    """Names of all complete versions, oldest first."""
    return [n for n in names_in(store) if finished(f"{store}/{n}/metrics")]


def load_model(store: str, version: str) -> PipelineModel:
    return PipelineModel.load(f"{store}/{version}/model")
