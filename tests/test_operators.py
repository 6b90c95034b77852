import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulon.functions.splits import hash_fraction
from tabulon.operators.sequences import balance_point, head_tail_window, missing_weekdays
from tabulon.plans import visits as V
from tests.helpers import assert_same_rows


def _balanced(values):
    """Brute force: does a non-empty prefix sum to the same as the rest?"""
    return any(2 * sum(values[: i + 1]) == sum(values) for i in range(len(values)))


def _frame(spark, groups):
    rows = [(g, i, v) for g, vals in groups.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "g string, pos int, v long")


def test_balance_point_small_cases(spark):
    groups = {"a": [3, 2, 1], "b": [2, 3, 3, 2], "c": [10, 30, 90], "d": [2, -2], "e": [0, 0]}
    df = _frame(spark, groups).unionByName(
        spark.createDataFrame([("f", 0, None)], "g string, pos int, v long")
    )
    got = {r.g: (r.days, r.balanced) for r in balance_point(df, "g", "pos", "v").collect()}
    assert got == {"a": (3, True), "b": (4, True), "c": (3, False), "d": (2, True), "e": (2, True), "f": (0, False)}


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.sampled_from("pqrs"), st.lists(st.integers(-5, 5), min_size=1, max_size=7), min_size=1))
def test_balance_point_matches_brute_force(spark, groups):
    got = {r.g: r.balanced for r in balance_point(_frame(spark, groups), "g", "pos", "v").collect()}
    assert got == {g: _balanced(v) for g, v in groups.items()}


def test_head_tail_window(spark):
    groups = {"long": list(range(1, 11)), "short": [1, 2, 3], "mid": [1, 2, 3, 4, 5]}
    got = {r.g: r.window for r in head_tail_window(_frame(spark, groups), "g", "pos", "v", 3, 5, 3, 6).collect()}
    # first three then last five: long -> [1,2,3,6,7,8,9,10]; short -> [1,2,3,1,2,3]; mid -> [1,2,3,1,2,3,4,5]
    assert got == {"long": [6, 7, 8], "short": [1, 2, 3], "mid": [1, 2, 3]}


def test_missing_weekdays(spark):
    d = dt.date
    df = spark.createDataFrame(
        [("x", d(2024, 1, 5)), ("x", d(2024, 1, 10)), ("x", d(2024, 1, 10)), ("y", d(2024, 1, 8))],
        "t string, day date",
    )
    got = sorted((r.t, r.missing_date) for r in missing_weekdays(df, "t", "day").collect())
    assert got == [("x", d(2024, 1, 8)), ("x", d(2024, 1, 9))]


def test_hash_split_matches_md5(spark):
    keys = [0, 1, 42, 123456789, -7]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.f for r in df.select("k", hash_fraction(12345, "k").alias("f")).collect()}
    for k in keys:
        want = int(hashlib.md5(f"12345:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert got[k] == want


def test_visit_reports_ignore_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(V.click_rate_by_hour(spark, sf001), V.CLICK_RATE_BY_HOUR_SQL, sf001)
        assert_same_rows(V.visits_late(spark, sf001), V.VISITS_LATE_SQL, sf001)
        n = V.visits_load(spark, sf001).where(F.col("hour") != F.hour("ts")).count()
        assert n == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_empty_and_all_null_inputs(spark):
    from tabulon.operators.evaluation import accuracy_report, confusion_counts
    from tabulon.operators.profiling import describe_by_group
    from tabulon.operators.versions import latest_by, one_per_key

    empty = spark.createDataFrame([], "label int, prediction int")
    conf = sorted(tuple(r) for r in confusion_counts(spark, empty, [0, 1]).collect())
    assert conf == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
    acc = accuracy_report(empty).first()
    assert acc.n == 0 and acc.accuracy is None

    nulls = spark.createDataFrame([("a", None), ("a", None), ("b", 2.0)], "g string, v double")
    got = {r.g: (r.n, r.mean, r.stddev, r.min, r.max) for r in describe_by_group(nulls, ["g"], ["v"]).collect()}
    assert got == {"a": (0, None, None, None, None), "b": (1, 2.0, None, 2.0, 2.0)}

    versions = spark.createDataFrame(
        [("k", 1, 5.0), ("k", 2, None), ("j", 1, 1.0)], "key string, version int, value double"
    )
    newest = {r.key: r.value for r in latest_by(versions, ["key"], "version").collect()}
    assert newest == {"k": None, "j": 1.0}

    copies = spark.createDataFrame([(1, "x", 3), (1, "x", 3), (2, "y", 4)], "id int, a string, b int")
    assert sorted(tuple(r) for r in one_per_key(copies, "id", ["a"]).collect()) == [(1, "x"), (2, "y")]


def test_command_line_lists_every_report():
    from tabulon.__main__ import reports

    names = reports()
    for name in ["price_report", "visits_load", "campaign_study", "libsvm_load", "reps_fill_subsets", "cell_reduce"]:
        assert name in names
    assert all(not n.startswith("_") for n in names)
