"""Churn propensity: learn from one cutoff who returns within the horizon, score a later one.

Features come from ``churn_training_set`` (activity before the cutoff only); the label is
whether the visitor returned within the horizon.  The model is a Spark ML pipeline -
assembled, standardised features and a logistic regression - trained and applied on the
executors, and saved with Spark ML's own writer so another job can load it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sources.storage import ensure_checkpoint_dir
from eventlens.plans.churn import churn_training_set

# Cutoffs of the training rows and of the rows to score.
TRAIN_CUTOFF = dt.datetime(2023, 11, 15, tzinfo=dt.timezone.utc)
SCORE_CUTOFF = dt.datetime(2023, 12, 15, tzinfo=dt.timezone.utc)

FEATURES = [
    "log_events", "active_days_90d", "log_days_since_last", "recent", "log_pages", "registered_f",
    "events_per_day", "channel_known",
]


def model_features(rows: DataFrame) -> DataFrame:
    """Numeric features of a churn row (all computed with built-in expressions)."""
    return (
        rows.withColumn("log_events", F.log1p("events_90d"))
        .withColumn("log_days_since_last", F.log1p("days_since_last"))
        .withColumn("recent", (F.col("days_since_last") <= 7).cast("double"))
        .withColumn("log_pages", F.log1p("distinct_pages"))
        .withColumn("registered_f", F.col("registered").cast("double"))
        .withColumn("events_per_day", F.col("events_90d") / F.greatest(F.col("active_days_90d"), F.lit(1)))
        .withColumn("channel_known", (F.col("last_channel") != "unknown").cast("double"))
        .withColumn("label", F.col("returned").cast("double"))
    )


def train_propensity(training_rows: DataFrame) -> PipelineModel:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    return pipeline.fit(model_features(training_rows))


def score_propensity(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(model_features(rows))
    return scored.select("ecid", vector_to_array("probability").getItem(1).alias("return_probability"))


def churn_propensity(
    events: DataFrame,
    model_path: str,
    scores_path: str,
    *,
    train_cutoff=TRAIN_CUTOFF,
    score_cutoff=SCORE_CUTOFF,
) -> DataFrame:
    """Train on the visitors of ``train_cutoff``, save the model, score the visitors of
    ``score_cutoff`` and write the scores.  Returns the written scores."""
    # Training passes over its rows many times; written once, the events are read once.
    ensure_checkpoint_dir(events.sparkSession)
    train_rows = churn_training_set(events, train_cutoff).checkpoint()
    model = train_propensity(train_rows)
    model.write().overwrite().save(model_path)
    scores = score_propensity(PipelineModel.load(model_path), churn_training_set(events, score_cutoff))
    scores.write.mode("overwrite").parquet(scores_path)
    return events.sparkSession.read.parquet(scores_path)
