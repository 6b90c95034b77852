"""Inspection reports: schema listing, per-group column summaries, one record as pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.text import decimal_text


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name as stored, SQL type name, nullability.

    Built from the schema alone; no data is read.
    """
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def describe_by_group(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Count, mean, sample deviation, min and max of each value column, per group.

    All columns are summed up in one aggregation with a map-side partial step;
    only its one row per group is turned into a row per column.  The output is
    typed (doubles) rather than the strings of ``DataFrame.describe``.
    A column with no values gives ``n = 0`` and nulls.
    """
    def summary(name: str) -> F.Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("stddev"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )

    summed = df.groupBy(*group_cols).agg(F.array(*map(summary, value_cols)).alias("_summaries"))
    return summed.select(*group_cols, F.inline("_summaries"))


def value_text(field: T.StructField) -> F.Column:
    """A column's values as display text: shortest numbers, plain timestamps, text unchanged."""
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return decimal_text(c)
    return c.cast("string")


def record_pairs(df: DataFrame) -> DataFrame:
    """Every column of a one-row DataFrame as ``(position, column_name, value)`` text rows."""
    pairs = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            value_text(f).alias("value"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return df.select(F.inline(pairs))
