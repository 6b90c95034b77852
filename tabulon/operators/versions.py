"""Pick one version of each keyed record.

Raw loads repeat rows (redeliveries, exact copies) and correct earlier rows with
later ones.  These operators reduce such input to one row per key in a single
shuffle on the key, so they hold up when one key is repeated many times: the
aggregation variants combine map-side before the shuffle, and the window variant
is planned with Spark's partial group limit, which also keeps one row per key
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version_col``.

    Every other column is taken with ``max_by`` against the version, so nulls in
    the newest version are kept and never filled from an older one.  Rows that tie
    on the version must be copies of each other.  With fixed-width value columns
    this plans as a hash aggregate with a partial (map-side) step.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys and c != version_col]
    out = df.groupBy(*keys).agg(
        *[F.max_by(c, version_col).alias(c) for c in values],
        F.max(version_col).alias(version_col),
    )
    return out.select(*df.columns)


def earliest_by(
    df: DataFrame, key: str, version_col: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """One row per ``key``: the row with the smallest ``version_col``.

    Rows of a key are not promised to be copies, so the remaining columns are
    taken from one whole row.  ``tie_breakers`` settle equal versions
    deterministically.
    """
    order = [F.col(version_col).asc_nulls_last()] + [F.col(c) for c in tie_breakers]
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def one_per_key(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` where rows sharing a key are promised to be exact copies.

    Under that promise, ``distinct`` over the key and just the ``columns`` a
    report needs gives one row per key.  It plans as a hash aggregate whose
    partial step drops copies inside each task before the shuffle, and the scan
    reads only those columns.  (``dropDuplicates([key])`` needs a sort-based
    aggregate for text columns; whole-row ``distinct`` reads every column.)
    """
    if key not in df.columns:
        raise ValueError(f"no column {key}")
    wanted = [key] + [c for c in (columns or df.columns) if c != key]
    return df.select(*wanted).distinct()
