import datetime as dt
import random

import duckdb
import pytest

from tabulon.plans import price_history as H
from tabulon.plans import price_trends as T
from tabulon.plans.prices import QUOTES_LOAD_SQL
from tests.helpers import assert_same_rows, normalized

CASES = [
    (H.quotes_history, H.QUOTES_HISTORY_SQL),
    (T.price_drawdowns, T.PRICE_DRAWDOWNS_SQL),
    (T.price_trend_backtest, T.PRICE_TREND_BACKTEST_SQL),
    (T.price_trend_returns, T.PRICE_TREND_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, job, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same_rows(job(spark, folder), sql, folder)


def test_prices_as_of_equal_a_load_at_that_moment(spark, sf001):
    history = H.quotes_history(spark, sf001).persist()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW loaded AS SELECT * FROM read_parquet('{sf001}/quotes.parquet')")
    moments = con.execute("SELECT unnest(quantile_disc(loaded_at, [0.0, 0.2, 0.5, 0.9, 1.0])) FROM loaded").fetchall()
    for (moment,) in moments:
        con.execute(f"CREATE OR REPLACE VIEW quotes AS SELECT * FROM loaded WHERE loaded_at <= '{moment}'")
        want = con.execute(f"SELECT ticker, trade_date, open, high, low, close, volume, loaded_at FROM ({QUOTES_LOAD_SQL})").fetchall()
        assert normalized(H.prices_as_of(history, str(moment)).collect()) == normalized(want)
    history.unpersist()


def day(i: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(i)


def closes(spark, tickers: dict[str, list[float]]):
    return spark.createDataFrame([(t, day(i), float(c)) for t, prices in tickers.items() for i, c in enumerate(prices)], "ticker string, trade_date date, close double")


def test_drawdowns_with_equal_peaks_no_recovery_and_no_fall(spark):
    tickers = {"equal": [5, 10, 8, 10, 5, 9, 10, 4.9, 11], "lost": [3, 9, 2, 8], "never": [1, 2, 2, 3], "twice": [10, 5, 10, 5, 10], "one": [7]}
    rng = random.Random(3)
    tickers |= {f"r{k}": [rng.randint(1, 12) for _ in range(40)] for k in range(20)}
    got = {r.ticker: (r.peak_date, r.trough_date, r.recovery_date, r.depth) for r in T.drawdowns(closes(spark, tickers)).collect()}
    for ticker, prices in tickers.items():
        falls = [round(c / max(prices[: i + 1]) - 1, 9) for i, c in enumerate(prices)]
        low = falls.index(min(falls))
        top = max(prices[: low + 1])
        peak = max(i for i in range(low + 1) if prices[i] == top)
        back = next((day(i) for i in range(low + 1, len(prices)) if prices[i] >= top), None)
        assert got[ticker] == ((day(peak), day(low), back, falls[low]) if falls[low] < 0 else (None, None, None, 0))


def test_later_prices_never_change_an_entry(spark):
    rng = random.Random(4)
    prices = [50.0]
    for _ in range(299):
        prices.append(max(1.0, prices[-1] + rng.choice([-1, -0.5, 0.5, 1])))
    parts = {str(n): prices[:n] for n in range(20, 301, 7)}
    trades = T.trend_trades(closes(spark, parts), short=3, long=10).collect()
    entries = {n: sorted((r.entry_date, r.entry_close) for r in trades if r.ticker == n) for n in parts}
    longest = entries[max(parts, key=int)]
    assert len(longest) > 5
    for n, known in entries.items():
        assert known == [e for e in longest if e[0] < day(int(n))]
    for n in parts:
        own = sorted((r.entry_date, r.exit_date) for r in trades if r.ticker == n)
        assert all(a[1] < b[0] for a, b in zip(own, own[1:], strict=False))
        assert sum(r.is_open for r in trades if r.ticker == n) <= 1
