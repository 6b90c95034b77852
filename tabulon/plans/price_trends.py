"""Falls from a peak, and trades that follow the trend, per ticker.

All windows run over one ticker's trading days, which the calendar bounds, and
share one shuffle by ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.plans.prices import QUOTES_LOAD_SQL, current_quotes, split_valid

SHORT_ROWS, LONG_ROWS = 50, 200


def valid_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_valid(current_quotes(spark, data_dir))[0].select("ticker", "trade_date", "close")


def drawdowns(closes: DataFrame) -> DataFrame:
    """Per ticker the deepest fall of the close below its highest so far, with its peak, trough and recovery.

    A day whose close equals the highest so far begins a spell that lasts until the
    next such day, which is also when its fall has been made good.
    """
    days = Window.partitionBy("ticker").orderBy("trade_date")
    peaks = closes.withColumn("peak", F.max("close").over(days))
    spells = (
        peaks.withColumn("spell", F.count_if(F.col("close") == F.col("peak")).over(days))
        .withColumn("fall", F.round(F.col("close") / F.col("peak") - 1, 9))
        .groupBy("ticker", "spell")
        .agg(F.min("trade_date").alias("peak_date"), F.min(F.struct("fall", "trade_date")).alias("trough"))
    )
    later = Window.partitionBy("ticker").orderBy("spell")
    deepest = (
        spells.withColumn("recovery_date", F.lead("peak_date").over(later))
        .groupBy("ticker")
        .agg(F.min(F.struct("trough", "peak_date", "recovery_date")).alias("worst"))
    )
    fell = F.col("worst.trough.fall") < 0
    return deepest.select(
        "ticker", F.when(fell, F.col("worst.peak_date")).alias("peak_date"),
        F.when(fell, F.col("worst.trough.trade_date")).alias("trough_date"),
        F.when(fell, F.col("worst.recovery_date")).alias("recovery_date"), F.col("worst.trough.fall").alias("depth"),
    )


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the deepest fall of the close from an earlier peak, and when it was made good."""
    return drawdowns(valid_closes(spark, data_dir))


def trend_trades(closes: DataFrame, short: int = SHORT_ROWS, long: int = LONG_ROWS) -> DataFrame:
    """One trade for each unbroken run of days on which the short mean close is above the long one.

    A run is known at the close of its first day, so the trade begins a day later
    and ends two days after the run's last; until then it is open, at the latest close.
    """
    days = Window.partitionBy("ticker").orderBy("trade_date")

    def mean(rows: int) -> F.Column:
        return F.round(F.avg("close").over(days.rowsBetween(1 - rows, 0)), 6)

    sale = F.struct("trade_date", "close")
    rows = closes.select(
        "ticker", "trade_date", F.row_number().over(days).alias("row"), (mean(short) > mean(long)).alias("above"),
        F.lead(sale, 1).over(days).alias("entry"), F.lead(sale, 2).over(days).alias("exit"),
        F.max(sale).over(Window.partitionBy("ticker")).alias("last"),
    ).withColumn("up", F.col("above") & (F.col("row") >= long))
    begins = F.col("up") & ~F.lag("up", 1, False).over(days)
    runs = rows.withColumn("begins", begins).withColumn("run", F.count_if("begins").over(days)).where("up")
    trades = runs.groupBy("ticker", "run").agg(
        F.min_by("entry", "row").alias("entry"), F.max_by("exit", "row").alias("sold"), F.max("last").alias("last")
    ).where(F.col("entry").isNotNull())
    exit = F.coalesce("sold", "last")
    return trades.select(
        "ticker", F.col("entry.trade_date").alias("entry_date"), F.col("entry.close").alias("entry_close"),
        exit["trade_date"].alias("exit_date"), exit["close"].alias("exit_close"),
        (exit["close"] / F.col("entry.close") - 1).alias("trade_return"), F.col("sold").isNull().alias("is_open"),
    )


def price_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of holding a ticker only while its price trend is up."""
    return trend_trades(valid_closes(spark, data_dir))


def price_trend_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the compounded return of its trend trades next to that of holding it throughout."""
    closes = valid_closes(spark, data_dir)
    held = closes.groupBy("ticker").agg((F.max_by("close", "trade_date") / F.min_by("close", "trade_date") - 1).alias("holding_return"))
    traded = trend_trades(closes).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trades"), (F.product(F.col("trade_return") + 1) - 1).alias("trend_return")
    )
    return held.join(traded, "ticker", "left").select(
        "ticker", F.coalesce("trades", F.lit(0)).alias("trades"), F.coalesce("trend_return", F.lit(0.0)).alias("trend_return"), "holding_return"
    )


# Equivalent SQL (DuckDB).
PRICE_DRAWDOWNS_SQL = f"""
WITH q AS ({QUOTES_LOAD_SQL}),
p AS (SELECT ticker, trade_date, close, max(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak FROM q),
f AS (SELECT *, round(close / peak - 1, 9) AS fall FROM p),
t AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall, trade_date) = 1)
SELECT ticker,
  CASE WHEN fall < 0 THEN (SELECT max(q.trade_date) FROM q
    WHERE q.ticker = t.ticker AND q.trade_date <= t.trade_date AND q.close = t.peak) END AS peak_date,
  CASE WHEN fall < 0 THEN trade_date END AS trough_date,
  CASE WHEN fall < 0 THEN (SELECT min(q.trade_date) FROM q
    WHERE q.ticker = t.ticker AND q.trade_date > t.trade_date AND q.close >= t.peak) END AS recovery_date,
  fall AS depth
FROM t
"""

PRICE_TREND_BACKTEST_SQL = f"""
WITH q AS ({QUOTES_LOAD_SQL}),
m AS (SELECT ticker, trade_date, close, row_number() OVER w AS n,
        round(avg(close) OVER (w ROWS {SHORT_ROWS - 1} PRECEDING), 6) AS short_mean,
        round(avg(close) OVER (w ROWS {LONG_ROWS - 1} PRECEDING), 6) AS long_mean
      FROM q WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
u AS (SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS run FROM m
      WHERE n >= {LONG_ROWS} AND short_mean > long_mean),
r AS (SELECT ticker, min(n) AS first, max(n) AS last FROM u GROUP BY ticker, run),
e AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY n DESC) = 1)
SELECT r.ticker, a.trade_date AS entry_date, a.close AS entry_close,
  coalesce(b.trade_date, e.trade_date) AS exit_date, coalesce(b.close, e.close) AS exit_close,
  coalesce(b.close, e.close) / a.close - 1 AS trade_return, b.n IS NULL AS is_open
FROM r JOIN m a ON a.ticker = r.ticker AND a.n = r.first + 1
LEFT JOIN m b ON b.ticker = r.ticker AND b.n = r.last + 2
JOIN e ON e.ticker = r.ticker
"""

PRICE_TREND_RETURNS_SQL = f"""
WITH q AS ({QUOTES_LOAD_SQL}), t AS ({PRICE_TREND_BACKTEST_SQL}),
h AS (SELECT ticker, arg_max(close, trade_date) / arg_min(close, trade_date) - 1 AS holding_return FROM q GROUP BY ticker),
c AS (SELECT ticker, count(*) AS trades, product(trade_return + 1) - 1 AS trend_return FROM t GROUP BY ticker)
SELECT ticker, coalesce(trades, 0) AS trades, coalesce(trend_return, 0.0) AS trend_return, holding_return
FROM h LEFT JOIN c USING (ticker)
"""
