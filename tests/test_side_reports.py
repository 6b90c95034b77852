import pytest

from tabulon.plans import contacts, flowers, prices, staff, visits
from tests.helpers import assert_same_rows

CASES = [
    (prices.quotes_quarantine, prices.QUOTES_QUARANTINE_SQL),
    (visits.visits_late, visits.VISITS_LATE_SQL),
    (contacts.contacts_quarantine, contacts.CONTACTS_QUARANTINE_SQL),
    (staff.reps_mean_sales, staff.REPS_MEAN_SALES_SQL),
    (flowers.flowers_quarantine, flowers.FLOWERS_QUARANTINE_SQL),
    (prices.price_daily_returns, prices.PRICE_DAILY_RETURNS_SQL),
    (prices.price_yearly_summary, prices.PRICE_YEARLY_SUMMARY_SQL),
    (prices.price_monthly_volatility, prices.PRICE_MONTHLY_VOLATILITY_SQL),
    (contacts.contacts_monthly_outcomes, contacts.CONTACTS_MONTHLY_OUTCOMES_SQL),
    (contacts.contacts_previous_outcome, contacts.CONTACTS_PREVIOUS_OUTCOME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, job, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same_rows(job(spark, folder), sql, folder)
