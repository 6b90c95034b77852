"""Every loaded version of each daily price, and prices as they were known at any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.plans.prices import invalid_reason, raw_quotes
from tabulon.session import run_path
from tabulon.sources.sinks import read_written, write_table
from tabulon.sources.tables import QUOTES

HISTORY = T.StructType([
    QUOTES["ticker"], QUOTES["trade_date"], T.StructField("version", T.IntegerType()),
    *[QUOTES[c] for c in ("open", "high", "low", "close", "volume")],
    T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("is_valid", T.BooleanType()),
])


def versions(quotes: DataFrame) -> DataFrame:
    """Each distinct load of a ticker and day, numbered by load time, with the span in which it was current.

    A version ends when the next one is loaded, also if that one is invalid.
    Repeated rows are dropped in every task before anything is shuffled.
    """
    loads = Window.partitionBy("ticker", "trade_date").orderBy("loaded_at")
    return quotes.distinct().select(
        "ticker", "trade_date", F.row_number().over(loads).alias("version"), "open", "high", "low", "close", "volume",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(loads).alias("valid_to"),
        invalid_reason(quotes).isNull().alias("is_valid"),
    )


def write_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all versions of the raw prices to ``out_dir``, partitioned by ticker, and return them as read back."""
    out_dir = out_dir or run_path(spark, "quotes_history")
    write_table(versions(raw_quotes(spark, data_dir)), out_dir, ["ticker"])
    return read_written(spark, out_dir, HISTORY)


def quotes_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded version of each price row with its validity span."""
    return write_history(spark, data_dir)


def prices_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The valid current prices as they were known at ``moment``, with the columns of the price table."""
    at = F.lit(moment).cast("timestamp_ntz")
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(F.col("is_valid") & known).withColumnRenamed("valid_from", "loaded_at").select(*QUOTES.fieldNames())


# Equivalent SQL (DuckDB).
QUOTES_HISTORY_SQL = """
SELECT ticker, trade_date, (row_number() OVER w)::INTEGER AS version, open, high, low, close, volume,
  loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
  coalesce(high >= low AND low > 0 AND (open IS NULL OR open BETWEEN low AND high)
    AND close BETWEEN low AND high AND (volume IS NULL OR volume >= 0), false) AS is_valid
FROM (SELECT DISTINCT * FROM quotes)
WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY loaded_at)
"""
