"""Writing tables: balanced, partitioned, idempotent Parquet output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write ``df`` as Parquet under ``path``, optionally partitioned into folders.

    With partition columns the rows are first rebalanced on them: adaptive
    execution splits a partition value that holds much of the data over several
    tasks and merges small ones, so a hot value neither lands in one task nor
    makes every task write a file for every value.  ``overwrite`` makes a rerun
    replace its earlier output instead of adding to it.
    """
    out = df
    if partition_by:
        out = df.hint("rebalance", *partition_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_table` back with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
