import pytest

from tabulon.plans import prices as P
from tests.helpers import assert_same_rows

CASES = [
    (P.quotes_load, P.QUOTES_LOAD_SQL),
    (P.price_functions, P.PRICE_FUNCTIONS_SQL),
    (P.price_threshold_counts, P.PRICE_THRESHOLD_COUNTS_SQL),
    (P.price_matches, P.PRICE_MATCHES_SQL),
    (P.price_report, P.PRICE_REPORT_SQL),
    (P.price_top_days, P.PRICE_TOP_DAYS_SQL),
    (P.yearly_high, P.YEARLY_HIGH_SQL),
    (P.monthly_mean_close, P.MONTHLY_MEAN_CLOSE_SQL),
    (P.volume_per_high, P.VOLUME_PER_HIGH_SQL),
    (P.price_describe, P.PRICE_DESCRIBE_SQL),
    (P.quote_missing_days, P.QUOTE_MISSING_DAYS_SQL),
    (P.volume_balance_point, P.VOLUME_BALANCE_POINT_SQL),
    (P.quotes_local_currency, P.QUOTES_LOCAL_CURRENCY_SQL),
    (P.close_window_slice, P.CLOSE_WINDOW_SLICE_SQL),
    (P.eval_close_rmse, P.EVAL_CLOSE_RMSE_SQL),
    (P.quote_greeting, P.QUOTE_GREETING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, job, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same_rows(job(spark, folder), sql, folder)


def test_quartiles_are_within_their_rank_error(spark, sf001):
    closes = P.current_quotes(spark, sf001).select("ticker", "close").dropna().toPandas().groupby("ticker")["close"]
    got = {r.ticker: r for r in P.price_quantiles(spark, sf001).collect()}
    assert set(got) == set(closes.groups)
    for ticker, values in closes:
        for share, value in ((0.25, got[ticker].q25), (0.5, got[ticker].q50), (0.75, got[ticker].q75)):
            assert (values == value).any()
            below, upto = (values < value).sum(), (values <= value).sum()
            assert below - 1 <= share * len(values) + 1e-4 * len(values) and upto + 1 >= share * len(values) - 1e-4 * len(values)
