"""Scores of prediction tables: confusion counts, accuracy, error rate, RMSE.

They take any DataFrame with a label and a prediction column, so a model's
output and a fixed rule are scored the same way, in one aggregation each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def confusion_counts(
    spark: SparkSession,
    df: DataFrame,
    classes: Sequence[int],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """One row per (label, prediction) pair of ``classes``, zero counts included.

    Every pair that occurs is kept as well, so the counts add up to the rows.
    """
    counts = df.groupBy(
        F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame(
        [(a, b) for a in classes for b in classes], "label int, prediction int"
    )
    full = grid.join(counts, ["label", "prediction"], "full_outer")
    return full.select("label", "prediction", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def accuracy_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n``, ``accuracy`` and ``error_rate`` of the predictions."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).select(
        "n", "accuracy", (1 - F.col("accuracy")).alias("error_rate")
    )


def rmse(label: str = "label", prediction: str = "prediction") -> F.Column:
    """Root mean squared error as an aggregate expression."""
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))
