"""Split rules of fitted decision trees as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def tree_rule_rows(spark: SparkSession, debug_string: str) -> DataFrame:
    """One row per node line of a tree's debug text: ``line_no``, ``depth``, ``rule``.

    The first line names the model instance (a random id) and is left out.
    Spark indents the root's lines by two spaces and each level below by one
    more, so ``depth`` is the indentation minus two (0 for the root).
    """
    lines = [ln for ln in debug_string.splitlines()[1:] if ln.strip()]
    rows = []
    for i, ln in enumerate(lines):
        stripped = ln.lstrip(" ")
        rows.append((i + 1, len(ln) - len(stripped) - 2, stripped))
    return spark.createDataFrame(rows, "line_no int, depth int, rule string")
