"""Shared pieces of the model jobs: input checks, feature vectors, probability columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: About so many values at most are in one partition of the rows that a fit reads.
PARTITION_VALUES = 20_000_000


def fit_partitions(spark: SparkSession, rows: int, width: int) -> int:
    """Number of partitions for ``rows`` of ``width`` values that a fit reads again and again.

    Every partition sends a result to the driver in every pass, so there are two
    for each core, and more only where they would get too large.
    """
    return max(2 * spark.sparkContext.defaultParallelism, math.ceil(rows * width / PARTITION_VALUES))


def assembler(features: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack numeric columns, in order, into one vector; a null is an error."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def positive_probability(probability: str = "probability") -> Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(F.col(probability))[1]


def require_two_classes(df: DataFrame, label: str = "label") -> None:
    """Fail when the training rows do not hold both label values 0 and 1.

    Reads one tiny aggregate; a model trained on a single class would report
    meaningless accuracy.
    """
    row = df.agg(
        F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")
    ).first()
    if not row or not row["neg"] or not row["pos"]:
        raise ValueError(f"training rows must hold both classes of {label}; got {row}")


def coefficient_rows(
    spark: SparkSession, names: Sequence[str], coefficients, intercept: float | None
) -> DataFrame:
    """A fitted linear model as ``(term, estimate)`` rows, the intercept last when there is one."""
    rows = [(n, float(v)) for n, v in zip(names, coefficients)]
    if intercept is not None:
        rows.append(("intercept", float(intercept)))
    return spark.createDataFrame(rows, "term string, estimate double")
