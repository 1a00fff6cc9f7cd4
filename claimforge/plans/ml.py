"""Model training and forecasting on Spark ML: claim outcome classifiers
(boosted trees, random forest, feed-forward network), the queue-depth load
forecaster, forecast-accuracy tracking, and scaling recommendations.

Training data are built with DataFrame operations; fitting uses Spark ML
estimators, so both scale with the cluster.  Every training of a classifier
saves a new version of it with its test metrics (see ``sources.models``);
``score_pending_claims`` scores with a saved one.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.operators.network import NetworkClassifier
from claimforge.operators.quantiles import exact_quantiles
from claimforge.operators.scoring import SCORING_FEATURES, scoring_features
from claimforge.operators.series import in_blocks
from claimforge.operators.timeline import running_max
from claimforge.plans.metrics import linear_forecasts, samples, trailing_five
from claimforge.plans.params import as_of_date, as_of_ts, ts_lit
from claimforge.session import run_dir
from claimforge.sources.models import load_model, save_model, saved_versions, store_of
from claimforge.sources.tables import Tables


SPLIT_SEED = 42


def outcome_examples(t: Tables, as_of) -> DataFrame:
    """Completed (label 1) and failed (label 0) claims with the scoring
    features (nulls as 0)."""
    c = t.claims.filter(F.col("processing_status").isin("completed", "failed"))
    f = scoring_features(c, t.claim_lines, as_of)
    lab = c.select(F.col("id").alias("_id"), F.when(F.col("processing_status") == "completed", 1).otherwise(0)
                   .alias("label"))
    j = f.join(lab, f.id == lab._id)
    return j.select("id", F.col("label").cast("int"), *model_inputs())


def model_inputs() -> list[Column]:
    """The scoring features as a model takes them: doubles, nulls as 0."""
    return [F.coalesce(F.col(x).cast("double"), F.lit(0.0)).alias(x) for x in SCORING_FEATURES]


def _fit_and_score(spark: SparkSession, t: Tables, estimator, name: str, as_of, out_dir) -> DataFrame:
    d = as_of_date(as_of, t.claims, "created_at")
    ex = outcome_examples(t, d)
    # Seeded hash of the claim id: the same 80/20 split on any cluster size
    # or partitioning (randomSplit depends on partition layout).
    bucket = F.pmod(F.xxhash64(F.col("id"), F.lit(SPLIT_SEED)), F.lit(100))
    train, test = ex.filter(bucket < 80), ex.filter(bucket >= 80)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=SCORING_FEATURES, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            estimator])
    model = pipe.fit(train)
    scored = model.transform(test)
    p1 = vector_to_array("probability")[1]
    out = scored.select("id", "label", p1.alias("probability"))
    out = out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    metrics = out.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("test_rows"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                      F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_share"))
    save_model(model, metrics, out_dir or store_of(spark, name))
    return out


def train_boosted_classifier(spark: SparkSession, base: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Boosted trees (100 rounds, depth 6, step 0.1) predicting whether a
    processed claim completes; one row per held-out claim.  Splits need at
    least 50 claims per child and a minimal gain, which keeps 100 deep
    rounds from fitting noise on small, imbalanced training sets."""
    est = GBTClassifier(featuresCol="features", labelCol="label", maxIter=100, maxDepth=6, stepSize=0.1, seed=42,
                        minInstancesPerNode=50, minInfoGain=0.001)
    return _fit_and_score(spark, Tables(spark, base), est, "boosted_classifier", as_of, out_dir)


def train_forest_classifier(spark: SparkSession, base: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Random-forest claim outcome classifier behind a feature scaler
    (leaves of at least 20 claims, so small training sets are not fitted
    to noise)."""
    est = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=8, seed=42,
                                 minInstancesPerNode=20)
    return _fit_and_score(spark, Tables(spark, base), est, "forest_classifier", as_of, out_dir)


def train_neural_classifier(spark: SparkSession, base: str, as_of=None, out_dir: str | None = None,
                            max_iter: int = 40) -> DataFrame:
    """Feed-forward network 10-512-256-128-64-2 (softmax output), trained
    with L-BFGS for ``max_iter`` iterations (more iterations overfit the
    small, imbalanced training sets)."""
    est = NetworkClassifier(featuresCol="features", labelCol="label", layers=[len(SCORING_FEATURES), 512, 256, 128, 64, 2],
                            maxIter=max_iter, seed=42)
    return _fit_and_score(spark, Tables(spark, base), est, "neural_classifier", as_of, out_dir)


# Probability of completion above which a claim is processed without a person looking at it.
PROCESS_ABOVE = 0.85


def score_distinct(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``id`` and ``probability`` for every row of ``features``.

    The model sees each distinct feature row once; claims that are equal in all
    features share its answer."""
    keys = F.xxhash64(*SCORING_FEATURES)
    distinct = features.select(*SCORING_FEATURES).distinct()
    scored = model.transform(distinct).select(
        keys.alias("_digest"), *[F.col(x).alias(f"_{x}") for x in SCORING_FEATURES], vector_to_array("probability")[1].alias("probability"))
    # the digest finds the row, the features decide
    same = [F.col(x) == F.col(f"_{x}") for x in SCORING_FEATURES]
    return features.withColumn("_key", keys).join(scored, [F.col("_key") == F.col("_digest"), *same], "left").select("id", "probability")


def score_pending_claims(spark: SparkSession, base: str, as_of=None, store: str | None = None, version: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Score every pending claim with the saved boosted-tree model and decide which to process.

    ``version`` pins a saved version; by default the newest one is used.  A model
    is trained only if none is saved.  The scores are written as a table, which
    the result reads."""
    t = Tables(spark, base)
    d = as_of_date(as_of, t.claims, "created_at")
    store = store or store_of(spark, "boosted_classifier")
    if version is None:
        if not saved_versions(store):
            train_boosted_classifier(spark, base, as_of, store)
        version = saved_versions(store)[-1]
    pending = t.claims.filter(F.col("processing_status") == "pending")
    features = scoring_features(pending, t.claim_lines, d).select("id", *model_inputs())
    scores = score_distinct(load_model(store, version), features)
    out = pending.select("id", "claim_id", "facility_id").join(scores, "id").select(
        "id", "claim_id", "facility_id", "probability", (F.col("probability") > PROCESS_ABOVE).alias("should_process"),
        F.lit(f"{store.rsplit('/', 1)[1]}/{version}").alias("model"))
    path = f"{out_dir or run_dir(spark, 'score_pending_claims')}/scores"
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


LOAD_FEATURES = ["hour", "weekday", "minute", "q_mean5", "q_max5", "q_std5", "cpu_mean5", "mem_mean5",
                 "thr_mean5", "q_change5"]


def load_examples(spark: SparkSession, base: str) -> DataFrame:
    """Per queue-depth sample: calendar parts, trailing queue statistics,
    trailing means of cpu, memory and throughput as of the sample, and the
    queue value five samples later.  Other metrics are attached by an as-of
    lookup on one merged, time-ordered timeline per service."""
    names = {"queue_depth": "q", "cpu_percent": "cpu", "memory_percent": "mem", "throughput_claims_per_sec": "thr"}
    s = samples(spark, base, list(names))
    s, w = in_blocks(s, ["service_name", "metric_name"], before=4, after=5)
    s = trailing_five(s, w).filter("_own").select(
        "id", "service_name", "metric_name", "recorded_at", "_us", "_b", F.col("mean5").alias("m5"), F.col("max5").alias("x5"),
        F.col("std5").alias("s5"), F.col("change5").alias("c5"), F.col("lead5").alias("target"))
    is_m = {k: F.col("metric_name") == k for k in names}
    # queue samples see the other metrics of their own moment
    s = s.withColumn("_rid", F.struct(is_m["queue_depth"].alias("q"), "id"))
    for k, v in names.items():
        if v != "q":
            known = F.when(is_m[k] & F.col("m5").isNotNull(), F.struct("_us", "_rid", "m5"))
            s = running_max(s.withColumn("_known", known), ["service_name"], "_known", f"_{v}")
    s = s.withColumns({f"{v}_mean5": F.col(f"_{v}.m5") for v in names.values() if v != "q"})
    q = s.filter(is_m["queue_depth"] & F.col("target").isNotNull())
    t = F.col("recorded_at")
    return q.select("service_name", "recorded_at", F.hour(t).cast("double").alias("hour"),
                    F.weekday(t).cast("double").alias("weekday"), F.minute(t).cast("double").alias("minute"),
                    F.col("m5").alias("q_mean5"), F.col("x5").alias("q_max5"), F.col("s5").alias("q_std5"),
                    *[F.coalesce(f"{v}_mean5", F.lit(0.0)).alias(f"{v}_mean5") for v in ("cpu", "mem", "thr")],
                    F.col("c5").alias("q_change5"), F.col("target"))


def load_forecast_model(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Forecast queue depth five samples ahead with a random forest (50
    trees, depth 10) trained on the earliest 80 % of samples by time and
    evaluated on the latest 20 %."""
    ex = load_examples(spark, base).withColumn("_us", F.unix_micros(F.col("recorded_at").cast("timestamp")))
    cut = (exact_quantiles(ex, [], "_us", {"cut": 0.8}).first() or [None])[0]
    train, test = ex.filter(F.col("_us") <= cut), ex.filter(F.col("_us") > cut)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=LOAD_FEATURES, outputCol="features"),
                            RandomForestRegressor(featuresCol="features", labelCol="target", numTrees=50,
                                                  maxDepth=10, seed=42)])
    model = pipe.fit(train)
    out = model.transform(test).select("service_name", "recorded_at", F.col("target").alias("actual"),
                                       F.col("prediction").alias("predicted"))
    out_dir = out_dir or run_dir(spark, "load_forecast_model")
    model.write().overwrite().save(f"{out_dir}/model")
    out.agg(F.greatest(F.lit(0.0), 1 - F.avg(F.abs(F.col("actual") - F.col("predicted"))) / F.avg("actual"))
            .alias("accuracy")).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return out


def forecast_accuracy_retrain(spark: SparkSession, base: str, as_of=None, horizon: int = 5,
                              threshold: float = 0.8, train_days: int = 30) -> DataFrame:
    """Accuracy of the linear-trend forecasts over the last day per series
    (1 - MAE / mean actual, floored at 0), with a retrain flag below
    ``threshold`` and the training window of the last ``train_days``."""
    s = samples(spark, base, ["queue_depth", "cpu_percent", "memory_percent"])
    now = as_of_ts(as_of, s, "recorded_at")
    x = linear_forecasts(s, horizon).select("service_name", "metric_name", "forecast", F.col("later.value").alias("actual"),
                                            F.col("later.recorded_at").alias("_at"))
    day = x.filter(F.col("actual").isNotNull() & (F.col("_at") > ts_lit(now - dt.timedelta(days=1)))
                   & (F.col("_at") <= ts_lit(now)))
    g = day.groupBy("service_name", "metric_name").agg(
        F.count(F.lit(1)).alias("samples"), F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mae"),
        F.avg("actual").alias("_mean"))
    acc = F.when(F.col("_mean") != 0, F.greatest(F.lit(0.0), 1 - F.col("mae") / F.col("_mean")))
    tr = s.filter(F.col("recorded_at") > ts_lit(now - dt.timedelta(days=train_days))) \
        .groupBy(F.col("service_name").alias("_s"), F.col("metric_name").alias("_m")).agg(F.count(F.lit(1)).alias("train_rows"))
    j = g.join(tr, (g.service_name == tr._s) & (g.metric_name == tr._m), "left")
    return j.select("service_name", "metric_name", "samples", "mae", acc.alias("accuracy"),
                    F.coalesce(acc < threshold, F.lit(True)).alias("retrain"),
                    ts_lit(now - dt.timedelta(days=train_days)).alias("train_from"), ts_lit(now).alias("train_to"),
                    F.coalesce("train_rows", F.lit(0)).alias("train_rows"))


# What each resource follows: the metric, the level one instance should run at,
# and the least and most instances.  Levels leave a third of a percentage metric
# free; queued claims per instance are what it clears in about a minute.
SCALING_TARGETS = {
    "worker_processes": ("cpu_percent", 65.0, 2, 20),
    "api_instances": ("db_pool_usage_percent", 65.0, 2, 10),
    "batch_processors": ("queue_depth", 1000.0, 1, 8),
}
TOLERANCE = 0.2  # no action while the load is this close to its level
COOLDOWN_MINUTES = {"scale_up": 5, "scale_down": 15}
SCALING_SCHEMA = ("service_name string, resource string, tick timestamp_ntz, metric string, action string, "
                  "load double, current_instances int, target_instances int")


def _follow_load(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry each resource's instance count through its samples in time order."""
    key = count = last = None
    for pdf in frames:
        out = []
        for r in pdf.itertuples(index=False):
            metric, level, least, most = SCALING_TARGETS[r.resource]
            if key != (r.service_name, r.resource):
                key, count, last = (r.service_name, r.resource), least, None
            # a queue is shared by all instances, a percentage holds for each
            load = r.value / level / (count if metric == "queue_depth" else 1)
            ahead = r.forecast / level / (count if metric == "queue_depth" else 1)
            action = "scale_up" if min(load, ahead) > 1 + TOLERANCE else "scale_down" if max(load, ahead) < 1 - TOLERANCE else None
            target = min(max(math.ceil(count * load), least), most)
            rested = last is None or action is None or (r.tick - last).total_seconds() >= 60 * COOLDOWN_MINUTES[action]
            if action and rested and target != count:
                out.append((r.service_name, r.resource, r.tick, metric, action, load, count, target))
                count, last = target, r.tick
        yield pd.DataFrame(out, columns=[c.split()[0] for c in SCALING_SCHEMA.split(", ")])


def scaling_recommendations(spark: SparkSession, base: str, horizon: int = 5) -> DataFrame:
    """Changes of instance counts that keep each resource at its load level.

    The wanted count is proportional to the load.  It changes only when both the
    latest sample and a linear forecast ``horizon`` samples ahead are off the
    level in the same direction, and after a rest since the last change.  The
    count depends on all earlier changes, so a task streams through the samples
    of a resource in time order, holding one count at a time."""
    of = {metric: resource for resource, (metric, *_) in SCALING_TARGETS.items()}
    s = samples(spark, base, list(of))
    last = Window.partitionBy("service_name", "metric_name").orderBy("recorded_at", "id").rowsBetween(-9, 0)
    slope = (F.col("value") - F.first("value").over(last)) / F.count(F.lit(1)).over(last)
    resource = F.element_at(F.create_map(*[F.lit(x) for pair in of.items() for x in pair]), F.col("metric_name"))
    ticks = s.select("service_name", resource.alias("resource"), F.col("recorded_at").alias("tick"), "id", "value",
                     F.greatest(F.col("value") + slope * horizon, F.lit(0.0)).alias("forecast"))
    ordered = ticks.repartition("service_name", "resource").sortWithinPartitions("service_name", "resource", "tick", "id")
    return ordered.mapInPandas(_follow_load, SCALING_SCHEMA)
