import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.functions.splits import hash_fraction
from tabulon.plans import visits as V
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (V.visits_load, V.VISITS_LOAD_SQL),
    (V.visits_preview, V.VISITS_PREVIEW_SQL),
    (V.schema_report, V.SCHEMA_REPORT_SQL),
    (V.topic_palindromes, V.TOPIC_PALINDROMES_SQL),
    (V.topic_slice, V.TOPIC_SLICE_SQL),
    (V.click_rate_by_hour, V.CLICK_RATE_BY_HOUR_SQL),
    (V.click_rule_confusion, V.CLICK_RULE_CONFUSION_SQL),
    (V.click_rule_accuracy, V.CLICK_RULE_ACCURACY_SQL),
    (V.top_visitors, V.TOP_VISITORS_SQL),
    (V.visitor_countries, V.VISITOR_COUNTRIES_SQL),
    (V.visits_sessions, V.VISITS_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, job, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same_rows(job(spark, folder), sql, folder)


def test_topic_lines_are_dropped_before_visits_are_sorted(spark, tmp_path):
    at = lambda h: dt.datetime(2025, 3, 1, h)
    # Made-up deliveries: visits 1 and 2 come twice with other lines, and only the earlier one counts.
    rows = [
        (1, at(1), "level  kayak\tlevel Level"), (1, at(2), "rotor"), (2, at(3), "noon"), (2, at(2), "nothing here"),
        (3, at(1), " kayak aa "), (4, at(1), None), (5, at(1), ""), (None, at(2), "rotor"), (None, at(1), "noon"),
        (6, None, "rotor"), (6, at(5), "noon"),
    ]
    table = spark.createDataFrame(rows, "visit_id long, logged_at timestamp_ntz, ad_topic_line string")
    table.write.parquet(f"{tmp_path}/site_visits.parquet")
    found = V.topic_palindromes(spark, str(tmp_path))
    assert {r.word: r.visits for r in found.collect()} == {"level": 1, "kayak": 2, "noon": 2}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("ad_topic_line") > plan.rindex("Window")


def test_approx_daily_visitors_error(spark, sf001):
    got = {(r.country, r.visit_date): r.visitors for r in V.approx_daily_visitors(spark, sf001).collect()}
    exact = {
        (c, d): n
        for c, d, n in duck_rows(
            "SELECT country, ts::DATE, count(DISTINCT visitor_id) FROM site_visits GROUP BY 1, 2", sf001
        )
    }
    assert set(got) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(got[k] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert min(got.values()) >= 1


def test_record_view_lists_every_column(spark, sf001):
    rows = V.visit_record_view(spark, sf001).orderBy("position").collect()
    assert [r.column_name for r in rows] == V.VISIT_COLUMNS
    first = duck_rows(
        "SELECT visit_id, age, ts FROM site_visits ORDER BY visit_id, logged_at LIMIT 1", sf001
    )[0]
    values = {r.column_name: r.value for r in rows}
    assert values["visit_id"] == str(first[0])
    assert values["age"] == (None if first[1] is None else str(first[1]))
    assert values["ts"].startswith(first[2].strftime("%Y-%m-%d %H:%M:%S"))
    assert not values["ts"].endswith("0") or "." not in values["ts"]


def _newton_logistic(x, y, iters=50):
    """Unpenalised logistic regression by Newton's method: the exact fit to compare with."""
    mu, sd = x.mean(0), x.std(0)
    z = np.c_[np.ones(len(x)), (x - mu) / sd]
    w = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ w))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z, z.T @ (y - p))
    return lambda q: (np.c_[np.ones(len(q)), (q - mu) / sd] @ w > 0).astype(float)


def test_click_model_matches_exact_fit(spark, sf001):
    acc = V.click_model_accuracy(spark, sf001).first()
    pred = V.click_model(spark, sf001)
    majority = pred.groupBy("label").count().agg(F.max("count")).first()[0] / pred.count()
    assert acc["accuracy"] > majority
    conf = V.click_model_confusion(spark, sf001).collect()
    assert len(conf) == 4 and sum(r.rows for r in conf) == acc["n"]

    rows = V.click_examples(spark, sf001).select(
        "visit_id", *V.CLICK_FEATURES, "label",
        hash_fraction(V.CLICK_SPLIT_SEED, "visit_id").alias("f"),
    ).toPandas()
    train = rows[rows.f < V.CLICK_TRAIN_RATIO]
    test = rows[rows.f >= V.CLICK_TRAIN_RATIO]
    exact = _newton_logistic(train[V.CLICK_FEATURES].to_numpy(float), train.label.to_numpy())
    exact_acc = (exact(test[V.CLICK_FEATURES].to_numpy(float)) == test.label.to_numpy()).mean()
    assert len(test) == acc["n"]
    assert abs(acc["accuracy"] - exact_acc) < 0.005


def test_schema_report_shows_what_is_stored(spark, tmp_path):
    spark.range(1).selectExpr("id AS age", "'x' AS added").write.parquet(f"{tmp_path}/site_visits.parquet")
    assert [(r.column_name, r.data_type) for r in V.schema_report(spark, str(tmp_path)).collect()] == [("age", "bigint"), ("added", "string")]


def test_sessions_match_a_plain_loop(spark):
    start = dt.datetime(2025, 3, 1, 23, 0)
    rng = random.Random(5)
    rows = [(v, start + dt.timedelta(minutes=m), rng.randint(0, 1)) for v in (1, 2, 3) for m in rng.choices(range(0, 900, 15), k=25)]
    rows += [(4, start, 0), (4, start + dt.timedelta(minutes=30), 1), (4, start + dt.timedelta(minutes=60, microseconds=1), 1)]
    want = []
    for visitor, ts, click in sorted(rows):
        if not want or want[-1][0] != visitor or ts - want[-1][2] > dt.timedelta(minutes=30):
            want.append([visitor, ts, ts, 0, 0])
        want[-1][2:] = [ts, want[-1][3] + 1, want[-1][4] + click]
    table = spark.createDataFrame(rows, "visitor_id long, ts timestamp_ntz, clicked_on_ad int")
    got = V.sessions(table).collect()
    assert sorted([r.visitor_id, r.session_start, r.session_end, r.visits, r.clicks] for r in got) == want
    assert all(r.duration_seconds == (r.session_end - r.session_start).total_seconds() for r in got)
    assert V.sessions(table.limit(0)).count() == 0
