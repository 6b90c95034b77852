"""Numbering and joining rows when one group may hold a large part of all rows.

A plain window or join gathers a group in one task. These operators split large
groups: rows are numbered over sorted ranges with an offset for each range, and
values of very large groups are sent to the rows instead of the other way round.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import run_path

#: A group with more than this share of all rows is large; so there are fewer than 1 / LARGE_SHARE.
LARGE_SHARE = 0.0005


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table below the shared checkpoint folder, so that nothing before it runs twice."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], place: str = "place") -> DataFrame:
    """Adds ``place``, the row's number within its group from 0, and ``in_group``, the group's rows.

    Sorts by ranges of all rows, so a group of any size is spread over as many
    tasks as it needs; within a range rows are numbered as they lie, and each range
    adds the rows that its groups have in earlier ranges. Equal rows are numbered
    in any order. Nulls form a group; without ``groups`` all rows do.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups]
    fixed = written(rows.withColumn("_tie", F.monotonically_increasing_id()), "rows")
    by = [*keys, *order, F.col("_tie")]
    lined = fixed.repartitionByRange(*by).sortWithinPartitions(*by).drop("_tie")
    lined = written(lined.withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_at", 33)), "sorted")
    starts = lined.groupBy(*groups, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*groups)
    earlier = F.coalesce(F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = starts.select(
        F.col("_range").alias("_r"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        (earlier - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("in_group"),
    )
    same = [F.col("_range") == F.col("_r"), *[F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]]
    return lined.join(starts, functools.reduce(operator.and_, same)).select(
        *rows.columns, (F.col("_at") + F.col("_shift")).alias(place), "in_group"
    )


def join_group_values(rows: DataFrame, values: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Left join of ``rows`` with one row of ``values`` per ``key``, without gathering large groups.

    ``count`` is a column of ``values`` with the rows of the group, out of ``total``.
    Fewer than 1 / LARGE_SHARE groups are large, so their values can be broadcast;
    all other rows are shuffled by the key. ``rows`` is read twice. Rows without a
    match, or without a key, have null values.
    """
    large = values.where(F.col(count) > total * LARGE_SHARE)
    small = values.where(F.col(count) <= total * LARGE_SHARE)
    in_large = rows.join(F.broadcast(large), key)
    others = rows.where(F.col(key).isNotNull()).join(F.broadcast(large.select(key)), key, "left_anti").join(small, key, "left")
    empty = rows.where(F.col(key).isNull())
    return in_large.unionByName(others).unionByName(empty, allowMissingColumns=True)
