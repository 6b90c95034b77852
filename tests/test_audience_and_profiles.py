import datetime as dt

import duckdb
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabulon.plans import audience as A
from tabulon.plans import call_list as C
from tabulon.plans import table_profiles as P
from tabulon.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, data_dir

CASES = [
    (A.visitor_retention, A.VISITOR_RETENTION_SQL),
    (A.topic_word_clicks, A.TOPIC_WORD_CLICKS_SQL),
    (A.visits_crawlers, A.VISITS_CRAWLERS_SQL),
    (A.click_rate_without_crawlers, A.CLICK_RATE_WITHOUT_CRAWLERS_SQL),
    (C.contacts_call_payoff, C.CONTACTS_CALL_PAYOFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, job, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same_rows(job(spark, folder), sql, folder)


def test_cohorts_add_up_to_all_visitors(spark, sf001):
    rows = A.visitor_retention(spark, sf001).collect()
    visitors = A.raw_visits(spark, sf001).select("visitor_id").distinct().count()
    assert sum(r.visitors for r in rows if r.weeks_since == 0) == visitors
    assert all(r.share == 1 for r in rows if r.weeks_since == 0)


def test_weeks_without_visits_are_filled_in(spark):
    day = lambda d: dt.datetime(2025, 1, 6 + d)  # a Monday
    rows = spark.createDataFrame([(1, day(0)), (1, day(6)), (2, day(1)), (1, day(21)), (3, day(22))], "visitor_id long, ts timestamp_ntz")
    got = [tuple(r) for r in A.retention(rows).orderBy("cohort_week", "weeks_since").collect()]
    assert got == [
        (dt.date(2025, 1, 6), 0, 2, 2, 1.0), (dt.date(2025, 1, 6), 1, 2, 0, 0.0), (dt.date(2025, 1, 6), 2, 2, 0, 0.0),
        (dt.date(2025, 1, 6), 3, 2, 1, 0.5), (dt.date(2025, 1, 27), 0, 1, 1, 1.0),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_match_plain_counts(spark, scale):
    folder = data_dir(scale)
    got = {(r.table_name, r.column_name): r for r in P.tables_profile(spark, folder).collect()}
    con, close, seen = duckdb.connect(), 0, 0
    for table in SCHEMAS:
        source = f"read_parquet('{folder}/{table}.parquet')"
        columns = con.execute(f"DESCRIBE SELECT * FROM {source}").fetchall()
        for position, (name, kind, *_) in enumerate(columns, 1):
            r, seen = got[table, name], seen + 1
            text, time, number = kind == "VARCHAR", kind in ("DATE", "TIMESTAMP"), kind in ("BIGINT", "INTEGER", "DOUBLE")
            plain = f'"{name}"'
            rows, nulls, distinct, stray = con.execute(
                f"SELECT count(*), count(*) - count({plain}), count(DISTINCT {plain}), "
                + (f"count(*) FILTER (WHERE regexp_matches({plain}, '^[ \\t\\r\\n]|[ \\t\\r\\n]$'))" if text else "NULL") + f" FROM {source}"
            ).fetchone()
            assert (r.position, r.rows, r.nulls, r.untrimmed) == (position, rows, nulls, stray), name
            close += abs(r.distinct_values - distinct) <= 0.05 * distinct
            assert (r.distinct_values == 0) == (distinct == 0)
            low, high = con.execute(f"SELECT min({plain}), max({plain}) FROM {source}").fetchone() if number or time else (None, None)
            if time:
                low, high = (None if v is None else dt.datetime(*v.timetuple()[:6], getattr(v, "microsecond", 0)) for v in (low, high))
            assert (r.min_number, r.max_number) == ((low, high) if number else (None, None))
            assert (r.first_time, r.last_time) == ((low, high) if time else (None, None))
    assert len(got) == seen and close >= 0.95 * seen


def test_profile_of_an_unknown_schema(spark):
    df = spark.createDataFrame([(1.5, {"a": 1}, [1], True, " x"), (float("nan"), None, [1], None, "x\n"), (None, {"a": 1}, [2], True, "x")], "n double, `m.x` map<string,int>, l array<int>, b boolean, t string")
    got = {r.column_name: r for r in P.profile(df, "made_up").collect()}
    assert (got["n"].min_number, got["n"].max_number, got["n"].nulls, got["n"].distinct_values) == (1.5, 1.5, 1, 2)
    assert [got[c].distinct_values for c in ("m.x", "l", "b", "t")] == [1, 2, 1, 3] and got["t"].untrimmed == 2
    assert P.profile(df.where("false"), "none").select("rows", "distinct_values").distinct().collect() == [(0, 0)]


def test_call_list(spark):
    folder = data_dir("sf0.1")
    rows = C.contacts_call_list(spark, folder).orderBy("call_rank").collect()
    n, yes = len(rows), sum(r.label for r in rows)
    assert [r.call_rank for r in rows] == list(range(1, n + 1)) and {r.tenth for r in rows} == set(range(1, 11))
    assert [(-r.probability, r.contact_id) for r in rows] == sorted((-r.probability, r.contact_id) for r in rows)
    area = 1 - (sum(r.call_rank for r in rows if r.label) - yes * (yes + 1) / 2) / (yes * (n - yes))
    assert area >= (0.6 if n >= 10_000 else 0.54), area
    tenths = C.call_list_tenths(spark, folder).collect()
    assert sum(r.yes for r in tenths) == yes and abs(sum(r.share_of_yes for r in tenths) - 1) < 1e-9
    model = PipelineModel.load(f"{C.kept_call_model(spark, folder)}/model")
    new = C.valid_contacts(spark, folder).limit(1).withColumn("job", F.lit("astronaut"))
    assert 0 <= new.transform(model.transform).select(C.positive_probability()).first()[0] <= 1
