"""Operators over the ordered rows of each group: prefix balance, head/tail windows, gaps.

Each works with windows partitioned by the group.  They are meant for groups
whose size is bounded by a calendar (one row per ticker and trading day), not
by the size of the data; the head/tail window additionally limits every task
to a few rows per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.ranking import top_per_group


def balance_point(df: DataFrame, group: str, order_col: str, value_col: str) -> DataFrame:
    """Per group: can its values, in order, be cut into a non-empty prefix and a rest of equal sum?

    The rest may be empty, so a zero total balances.  Null values are skipped;
    a group with only nulls gives ``False`` with ``days = 0``.
    """
    ordered = Window.partitionBy(group).orderBy(order_col)
    running = F.sum(value_col).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(value_col).over(Window.partitionBy(group))
    marked = df.select(
        group,
        F.col(value_col),
        (F.col(value_col).isNotNull() & (2 * running == total)).alias("_cut"),
    )
    return marked.groupBy(group).agg(
        F.count(value_col).alias("days"),
        F.coalesce(F.bool_or("_cut"), F.lit(False)).alias("balanced"),
    )


def head_tail_window(
    df: DataFrame,
    group: str,
    order_col: str,
    value_col: str,
    head: int,
    tail: int,
    start: int,
    end: int,
    out_col: str = "window",
) -> DataFrame:
    """Per group: the first ``head`` values followed by the last ``tail`` values, sliced.

    Values are in ``order_col`` order within each part; the two parts may
    overlap.  The slice keeps 0-based positions ``start`` to ``end`` (excluded),
    as many as exist.
    """
    first = top_per_group(df, [group], [F.col(order_col).asc()], head, "_pos").select(
        group, F.lit(0).alias("_part"), F.col(order_col).alias("_order"), F.col(value_col).alias("_value")
    )
    last = top_per_group(df, [group], [F.col(order_col).desc()], tail, "_pos").select(
        group, F.lit(1).alias("_part"), F.col(order_col).alias("_order"), F.col(value_col).alias("_value")
    )
    joined = first.unionByName(last).groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct("_part", "_order", "_value"))).alias("_items")
    )
    values = F.transform(F.col("_items"), lambda e: e["_value"])
    return joined.select(group, F.slice(values, start + 1, end - start).alias(out_col))


def missing_weekdays(df: DataFrame, group: str, date_col: str, out_col: str = "missing_date") -> DataFrame:
    """Per group: every Monday-to-Friday date between its first and last date with no row."""
    spans = df.groupBy(group).agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
    days = spans.select(
        group, F.explode(F.sequence("_first", "_last", F.expr("interval 1 day"))).alias(out_col)
    ).where(F.dayofweek(out_col).between(2, 6))
    present = df.select(F.col(group).alias("_g"), F.col(date_col).alias("_d"))
    return days.join(
        present, (days[group] == present["_g"]) & (days[out_col] == present["_d"]), "left_anti"
    )
