"""Scores new visits as they arrive with a click model that another job fitted and stored."""

from __future__ import annotations

import functools
import operator

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.models.common import positive_probability
from tabulon.operators.versions import earliest_by
from tabulon.plans.visits import CLICK_FEATURES, click_pipeline, examples_from, with_hour
from tabulon.streaming.common import run_available
from tabulon.streaming.visits import ingested_stream

#: Of deliveries that arrived at the same time, the one with the earliest event counts.
TIES = ["ts", "visitor_id", "clicked_on_ad"]
SCORES = T.StructType([
    T.StructField("visit_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.IntegerType()),
])


def arrived_before(cutoff: str) -> F.Column:
    return F.col("logged_at") < F.lit(cutoff).cast("timestamp_ntz")


def store_click_model(visits: DataFrame, cutoff: str, model_dir: str) -> None:
    """Fit the click model on visits first delivered before ``cutoff`` and write it to ``model_dir``."""
    known = earliest_by(visits.where(arrived_before(cutoff)), "visit_id", "logged_at", TIES)
    train = examples_from(known).persist()
    try:
        click_pipeline().fit(train).write().overwrite().save(model_dir)
    finally:
        train.unpersist()


def click_scores(model: PipelineModel, visits: DataFrame) -> DataFrame:
    """Chance of a click for each visit, and 1 where it is over one half; null where a feature is missing."""
    complete = functools.reduce(operator.and_, [F.col(c).isNotNull() for c in CLICK_FEATURES])
    filled = with_hour(visits).withColumn("complete", complete).select(
        "visit_id", "ts", "complete", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in CLICK_FEATURES]
    )
    probability = F.when(F.col("complete"), positive_probability())
    return model.transform(filled).select(
        "visit_id", "ts", probability.alias("probability"), (probability > 0.5).cast("int").alias("prediction")
    )


def score_new_visits(
    spark: SparkSession, visits_dir: str, model_dir: str, target_dir: str, checkpoint_dir: str, cutoff: str
) -> None:
    """Score the visits that were ingested since the last run and first delivered at or after ``cutoff``.

    Reads the table of :func:`tabulon.streaming.visits.ingest_visits`, which holds each
    visit once, however often it is delivered. The file sink writes each batch
    exactly once, also when a stopped job runs again. The stored model is only
    loaded, never fitted, and recorded clicks are not read.
    """
    model = PipelineModel.load(model_dir)
    fresh = ingested_stream(spark, visits_dir).where(~arrived_before(cutoff))
    run_available(
        click_scores(model, fresh).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint_dir).option("path", target_dir)
    )


def read_scores(spark: SparkSession, target_dir: str) -> DataFrame:
    """All scores written so far."""
    return spark.read.schema(SCORES).parquet(target_dir)
