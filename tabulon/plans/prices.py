"""Daily price reports per ticker.

Raw price rows repeat (exact copies) and are corrected by later loads, so every
report starts from the *current* rows: per ticker and trading day, the row
loaded last.  That reduction is one hash aggregation on (ticker, trade_date)
with a map-side partial step; grouping by ticker afterwards is another, so a
ticker with a long history never needs to fit in one task except where a report
is inherently per-ticker ordered (balance point, head/tail windows), and there a
ticker holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.text import decimal_text, text_or_null
from tabulon.operators.evaluation import rmse
from tabulon.operators.profiling import describe_by_group
from tabulon.operators.ranking import top_per_group
from tabulon.operators.sequences import balance_point, head_tail_window, missing_weekdays
from tabulon.operators.versions import latest_by
from tabulon.session import run_path
from tabulon.sources.sinks import read_written, write_table
from tabulon.sources.tables import QUOTES, read_table

PRICE_COLUMNS = ["open", "high", "low", "close"]

# Thresholds of the threshold reports: an exact or lower daily volume, and an opening price.
VOLUME_THRESHOLD = 1399500
OPEN_THRESHOLD = 515.3
# Thresholds of the stock report: closes below 600 and highs above 500.
CLOSE_LIMIT = 600.0
HIGH_LIMIT = 500.0
# Local currency units per price unit.
LOCAL_RATE = 18.40


def raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def current_rows(quotes: DataFrame) -> DataFrame:
    """Per (ticker, trade_date) the row with the greatest ``loaded_at``."""
    return latest_by(quotes, ["ticker", "trade_date"], "loaded_at")


def current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(raw_quotes(spark, data_dir))


def invalid_reason(df: DataFrame) -> F.Column:
    """Why a price row is unusable, or null when it is valid."""
    o, h, lo, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    return (
        F.when(h.isNull() | lo.isNull() | c.isNull(), F.lit("missing price"))
        .when(h < lo, F.lit("high below low"))
        .when(lo <= 0, F.lit("low not positive"))
        .when(o.isNotNull() & ((o < lo) | (o > h)), F.lit("open outside low-high"))
        .when((c < lo) | (c > h), F.lit("close outside low-high"))
        .when(v.isNotNull() & (v < 0), F.lit("negative volume"))
    )


def split_valid(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current rows split into (valid rows, invalid rows with a ``reason``)."""
    marked = current.withColumn("reason", invalid_reason(current))
    clean = marked.where(F.col("reason").isNull()).drop("reason")
    quarantine = marked.where(F.col("reason").isNotNull())
    return clean, quarantine


def load_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw prices into a clean table: one current, valid row per ticker and day.

    Writes ``<out_dir>/clean`` partitioned by ticker and ``<out_dir>/quarantine``
    (invalid current rows with a reason), replacing any earlier run, and returns
    the clean table as read back.  Older versions never replace a newer one,
    even when the newer one is invalid.
    """
    out_dir = out_dir or run_path(spark, "quotes_load")
    current = current_quotes(spark, data_dir).persist()  # both tables come from one pass over the versions
    try:
        clean, quarantine = split_valid(current)
        write_table(clean, f"{out_dir}/clean", ["ticker"])
        write_table(quarantine, f"{out_dir}/quarantine")
    finally:
        current.unpersist()
    return read_written(spark, f"{out_dir}/clean", QUOTES)


def quotes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_quotes(spark, data_dir)


def quotes_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current price rows that fail validation, with the reason."""
    return split_valid(current_quotes(spark, data_dir))[1]


def price_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Math and calendar columns of every current row."""
    q = current_quotes(spark, data_dir)
    vol = F.col("volume")
    return q.select(
        "ticker",
        "trade_date",
        F.expm1(vol).alias("expm1_volume"),
        F.when(vol.between(0, 20), F.factorial(vol.cast("int"))).alias("factorial_volume"),
        F.floor("open").alias("floor_open"),
        F.hypot("high", "low").alias("hypot_high_low"),
        F.cbrt(vol).alias("cbrt_volume"),
        F.cbrt("high").alias("cbrt_high"),
        F.cbrt("low").alias("cbrt_low"),
        F.abs("open").alias("abs_open"),
        F.year("trade_date").alias("year"),
        F.month("trade_date").alias("month"),
        F.last_day("trade_date").alias("month_end"),
        F.bround("open", 0).alias("bround_open"),
        F.bround("close", 0).alias("bround_close"),
        F.sqrt(vol).alias("sqrt_volume"),
        F.greatest("open", "close", "high", "low").alias("greatest_price"),
    )


def price_threshold_counts(
    spark: SparkSession, data_dir: str, volume: int = VOLUME_THRESHOLD, open_above: float = OPEN_THRESHOLD
) -> DataFrame:
    """Per ticker: days with exactly ``volume`` and a high open, and days with less and a high open."""
    q = current_quotes(spark, data_dir)
    high_open = F.col("open") > open_above
    return q.groupBy("ticker").agg(
        F.count_if((F.col("volume") == volume) & high_open).alias("equal_count"),
        F.count_if((F.col("volume") < volume) & high_open).alias("below_count"),
    )


def price_matches(
    spark: SparkSession, data_dir: str, volume: int = VOLUME_THRESHOLD, open_above: float = OPEN_THRESHOLD
) -> DataFrame:
    """Every current row with a volume below ``volume`` and an open above ``open_above``."""
    q = current_quotes(spark, data_dir)
    return q.where((F.col("volume") < volume) & (F.col("open") > open_above))


def price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker stock report, every figure from one aggregation over the current rows."""
    q = current_quotes(spark, data_dir)
    both = F.col("volume").isNotNull()
    high_v = F.when(both, F.col("high"))
    vol_h = F.when(F.col("high").isNotNull(), F.col("volume"))
    peak_order = F.struct((-F.col("high")).alias("h"), F.col("trade_date").alias("d"))
    agg = q.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("trade_date", peak_order).alias("peak_date"),
        F.max("high").alias("peak_high"),
        F.max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
        F.count_if(F.col("close") < CLOSE_LIMIT).alias("close_below_600"),
        F.count_if(F.col("high") > HIGH_LIMIT).alias("high_above_500"),
        F.covar_samp(high_v, vol_h).alias("_cov"),
        F.stddev_samp(high_v).alias("_sh"),
        F.stddev_samp(vol_h).alias("_sv"),
    )
    share = F.try_divide(100.0 * F.col("high_above_500"), F.col("days"))
    return agg.select(
        "ticker", "days", "peak_date", "peak_high", "max_volume", "min_volume",
        "close_below_600", "high_above_500",
        share.alias("high_share_pct"),
        share.cast("bigint").alias("high_share_trunc"),
        F.try_divide(F.col("_cov"), F.col("_sh") * F.col("_sv")).alias("corr_high_volume"),
    )


def price_top_days(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per ticker, the ``k`` days with the highest high (earlier date first on ties)."""
    q = current_quotes(spark, data_dir)
    top = top_per_group(q, ["ticker"], [F.col("high").desc(), F.col("trade_date").asc()], k)
    return top.select("ticker", "rank", "trade_date", "high", "close", "volume")


def yearly_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest daily high per ticker and calendar year."""
    q = current_quotes(spark, data_dir)
    return q.groupBy("ticker", F.year("trade_date").alias("year")).agg(F.max("high").alias("max_high"))


def monthly_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close per ticker and month of the year, all years pooled."""
    q = current_quotes(spark, data_dir)
    return q.groupBy("ticker", F.month("trade_date").alias("month")).agg(F.avg("close").alias("mean_close"))


def volume_per_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume divided by the daily high; null on a zero high instead of an error."""
    q = current_quotes(spark, data_dir)
    return q.select(
        "ticker", "trade_date",
        F.try_divide(F.col("volume").cast("double"), F.col("high")).alias("volume_per_high"),
    )


def price_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and price column: count, mean, sample deviation, min, max."""
    q = current_quotes(spark, data_dir)
    return describe_by_group(q, ["ticker"], PRICE_COLUMNS + ["volume"])


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, approximate quartiles of the close (rank error about 1e-4 of n)."""
    q = current_quotes(spark, data_dir)
    qs = q.groupBy("ticker").agg(F.percentile_approx("close", [0.25, 0.5, 0.75], 10000).alias("_q"))
    return qs.select("ticker", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def quote_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, weekdays between its first and last trading day that have no row at all."""
    q = raw_quotes(spark, data_dir).select("ticker", "trade_date")
    return missing_weekdays(q, "ticker", "trade_date")


def volume_balance_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, whether its daily volumes in date order balance at some cut."""
    q = current_quotes(spark, data_dir)
    return balance_point(q, "ticker", "trade_date", "volume").select("ticker", "days", "balanced")


def quotes_local_currency(spark: SparkSession, data_dir: str, rate: float = LOCAL_RATE) -> DataFrame:
    """The four prices of every current row in local currency."""
    q = current_quotes(spark, data_dir)
    return q.select(
        "ticker", "trade_date", *[(F.col(c) * F.lit(rate)).alias(f"{c}_local") for c in PRICE_COLUMNS]
    )


def close_window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: first three closes then last five, positions 3 to 5 of that list."""
    q = current_quotes(spark, data_dir)
    return head_tail_window(q, "ticker", "trade_date", "close", head=3, tail=5, start=3, end=6)


def eval_close_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, RMSE of the open as a prediction of the close."""
    q = current_quotes(spark, data_dir).where(F.col("open").isNotNull())
    return q.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), rmse(label="close", prediction="open").alias("rmse")
    )


def quote_greeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-line text per current row from a template with ticker, date and close."""
    q = current_quotes(spark, data_dir)
    line = F.concat(
        F.lit("Ticker "), text_or_null(F.col("ticker")),
        F.lit(" closed at "), text_or_null(decimal_text("close")),
        F.lit(" on "), text_or_null(F.date_format("trade_date", "yyyy-MM-dd")),
    )
    return q.select("ticker", "trade_date", line.alias("line"))


def price_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and day: the close, the previous trading day's close and the return between them.

    The first day of a ticker, and a previous close of zero, give a null return.
    """
    q = current_quotes(spark, data_dir)
    w = Window.partitionBy("ticker").orderBy("trade_date")
    prev = F.lag("close").over(w)
    return q.select(
        "ticker", "trade_date", "close", prev.alias("prev_close"),
        (F.try_divide(F.col("close"), prev) - F.lit(1.0)).alias("daily_return"),
    )


def price_monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and calendar month: trading days with a return, and the sample deviation of daily returns."""
    r = price_daily_returns(spark, data_dir).where(F.col("daily_return").isNotNull())
    return r.groupBy(
        "ticker", F.year("trade_date").alias("year"), F.month("trade_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("days"), F.stddev_samp("daily_return").alias("volatility"))


def price_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and calendar year: first and last close, the year's return, range and mean volume."""
    q = current_quotes(spark, data_dir)
    agg = q.groupBy("ticker", F.year("trade_date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.avg("volume").alias("mean_volume"),
    )
    return agg.withColumn("yearly_return", F.try_divide(F.col("last_close"), F.col("first_close")) - F.lit(1.0))


# Equivalent SQL (DuckDB, tables as views under their names), used by the tests to check the reports above.
CURRENT_QUOTES_SQL = """
    SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC) = 1
"""

QUOTES_LOAD_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT ticker, trade_date, open, high, low, close, volume, loaded_at FROM cur
WHERE high >= low AND low > 0 AND (open IS NULL OR open BETWEEN low AND high)
  AND close BETWEEN low AND high AND (volume IS NULL OR volume >= 0)
"""

QUOTES_QUARANTINE_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT *, CASE
    WHEN high IS NULL OR low IS NULL OR close IS NULL THEN 'missing price'
    WHEN high < low THEN 'high below low'
    WHEN low <= 0 THEN 'low not positive'
    WHEN open IS NOT NULL AND (open < low OR open > high) THEN 'open outside low-high'
    WHEN close < low OR close > high THEN 'close outside low-high'
    WHEN volume IS NOT NULL AND volume < 0 THEN 'negative volume' END AS reason
FROM cur
WHERE NOT (high >= low AND low > 0 AND (open IS NULL OR open BETWEEN low AND high)
  AND close BETWEEN low AND high AND (volume IS NULL OR volume >= 0))
   OR high IS NULL OR low IS NULL OR close IS NULL
"""

PRICE_FUNCTIONS_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT ticker, trade_date,
  CASE WHEN volume > 709 THEN 'Infinity'::DOUBLE ELSE exp(volume) - 1 END AS expm1_volume,
  CASE WHEN volume BETWEEN 0 AND 20 THEN factorial(volume::INTEGER)::BIGINT END AS factorial_volume,
  floor(open)::BIGINT AS floor_open,
  sqrt(high * high + low * low) AS hypot_high_low,
  cbrt(volume) AS cbrt_volume, cbrt(high) AS cbrt_high, cbrt(low) AS cbrt_low,
  abs(open) AS abs_open,
  year(trade_date)::INTEGER AS year, month(trade_date)::INTEGER AS month,
  last_day(trade_date) AS month_end,
  round_even(open, 0) AS bround_open, round_even(close, 0) AS bround_close,
  sqrt(volume) AS sqrt_volume,
  greatest(open, close, high, low) AS greatest_price
FROM cur
"""

PRICE_THRESHOLD_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT ticker,
  count(*) FILTER (WHERE volume = {VOLUME_THRESHOLD} AND open > {OPEN_THRESHOLD}) AS equal_count,
  count(*) FILTER (WHERE volume < {VOLUME_THRESHOLD} AND open > {OPEN_THRESHOLD}) AS below_count
FROM cur GROUP BY ticker
"""

PRICE_MATCHES_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT ticker, trade_date, open, high, low, close, volume, loaded_at FROM cur
WHERE volume < {VOLUME_THRESHOLD} AND open > {OPEN_THRESHOLD}
"""

PRICE_REPORT_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL}),
agg AS (
  SELECT ticker, count(*) AS days,
    arg_min(trade_date, (-high, trade_date)) AS peak_date,
    max(high) AS peak_high, max(volume) AS max_volume, min(volume) AS min_volume,
    count(*) FILTER (WHERE close < 600) AS close_below_600,
    count(*) FILTER (WHERE high > 500) AS high_above_500,
    count(*) FILTER (WHERE high IS NOT NULL AND volume IS NOT NULL) AS pairs,
    stddev_samp(high) FILTER (WHERE volume IS NOT NULL) AS sh,
    stddev_samp(volume) FILTER (WHERE high IS NOT NULL) AS sv,
    corr(high, volume) AS r
  FROM cur GROUP BY ticker)
SELECT ticker, days, peak_date, peak_high, max_volume, min_volume, close_below_600, high_above_500,
  100.0 * high_above_500 / days AS high_share_pct,
  trunc(100.0 * high_above_500 / days)::BIGINT AS high_share_trunc,
  CASE WHEN pairs < 2 OR sh = 0 OR sv = 0 THEN NULL ELSE r END AS corr_high_volume
FROM agg
"""

PRICE_TOP_DAYS_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL}),
r AS (SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY high DESC, trade_date)::INTEGER AS rank,
             trade_date, high, close, volume FROM cur)
SELECT * FROM r WHERE rank <= 20
"""

YEARLY_HIGH_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT ticker, year(trade_date)::INTEGER AS year, max(high) AS max_high FROM cur GROUP BY 1, 2
"""

MONTHLY_MEAN_CLOSE_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT ticker, month(trade_date)::INTEGER AS month, avg(close) AS mean_close FROM cur GROUP BY 1, 2
"""

VOLUME_PER_HIGH_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT ticker, trade_date, CASE WHEN high = 0 THEN NULL ELSE volume / high END AS volume_per_high FROM cur
"""

PRICE_DESCRIBE_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL}),
s AS (
  SELECT ticker, 'open' AS column_name, open::DOUBLE AS v FROM cur
  UNION ALL SELECT ticker, 'high', high::DOUBLE FROM cur
  UNION ALL SELECT ticker, 'low', low::DOUBLE FROM cur
  UNION ALL SELECT ticker, 'close', close::DOUBLE FROM cur
  UNION ALL SELECT ticker, 'volume', volume::DOUBLE FROM cur)
SELECT ticker, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM s GROUP BY 1, 2
"""

QUOTE_MISSING_DAYS_SQL = """
WITH spans AS (SELECT ticker, min(trade_date) AS f, max(trade_date) AS l FROM quotes GROUP BY 1),
days AS (SELECT ticker, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS missing_date FROM spans)
SELECT ticker, missing_date FROM days
WHERE isodow(missing_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM quotes q WHERE q.ticker = days.ticker AND q.trade_date = days.missing_date)
"""

VOLUME_BALANCE_POINT_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL}),
r AS (SELECT ticker, volume,
        sum(volume) OVER (PARTITION BY ticker ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS run,
        sum(volume) OVER (PARTITION BY ticker) AS total
      FROM cur)
SELECT ticker, count(volume) AS days,
       coalesce(bool_or(volume IS NOT NULL AND 2 * run = total), false) AS balanced
FROM r GROUP BY ticker
"""

QUOTES_LOCAL_CURRENCY_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT ticker, trade_date, open * 18.40 AS open_local, high * 18.40 AS high_local,
       low * 18.40 AS low_local, close * 18.40 AS close_local FROM cur
"""

CLOSE_WINDOW_SLICE_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL}),
r AS (SELECT ticker, trade_date, close,
        row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS a,
        row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS b FROM cur),
parts AS (
  SELECT ticker, 0 AS part, trade_date, close FROM r WHERE a <= 3
  UNION ALL SELECT ticker, 1 AS part, trade_date, close FROM r WHERE b <= 5)
SELECT ticker, list_slice(list(close ORDER BY part, trade_date), 4, 6) AS "window"
FROM parts GROUP BY ticker
"""

EVAL_CLOSE_RMSE_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT ticker, count(*) AS n, sqrt(avg((close - open) * (close - open))) AS rmse
FROM cur WHERE open IS NOT NULL GROUP BY ticker
"""

QUOTE_GREETING_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT ticker, trade_date,
  'Ticker ' || coalesce(ticker, 'null') || ' closed at ' || coalesce(close::VARCHAR, 'null')
  || ' on ' || coalesce(strftime(trade_date, '%Y-%m-%d'), 'null') AS line
FROM cur
"""

PRICE_DAILY_RETURNS_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL}),
r AS (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
      FROM cur)
SELECT ticker, trade_date, close, prev_close,
       CASE WHEN prev_close = 0 THEN NULL ELSE close / prev_close - 1.0 END AS daily_return
FROM r
"""

PRICE_YEARLY_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT ticker, year(trade_date)::INTEGER AS year, count(*) AS days,
       arg_min(close, trade_date) AS first_close, arg_max(close, trade_date) AS last_close,
       max(high) AS max_high, min(low) AS min_low, avg(volume) AS mean_volume,
       CASE WHEN arg_min(close, trade_date) = 0 THEN NULL
            ELSE arg_max(close, trade_date) / arg_min(close, trade_date) - 1.0 END AS yearly_return
FROM cur GROUP BY 1, 2
"""

PRICE_MONTHLY_VOLATILITY_SQL = f"""
WITH r AS ({PRICE_DAILY_RETURNS_SQL})
SELECT ticker, year(trade_date)::INTEGER AS year, month(trade_date)::INTEGER AS month, count(*) AS days,
       stddev_samp(daily_return) AS volatility
FROM r WHERE daily_return IS NOT NULL GROUP BY 1, 2, 3
"""
