import math

import pytest
from pyspark.sql import functions as F

from tabulon.functions.nested import map_of_present, map_upsert
from tabulon.functions.text import decimal_text
from tabulon.plans import staff as S
from tests.helpers import assert_same_rows

CASES = [
    (S.reps_dropna_any, S.REPS_DROPNA_ANY_SQL),
    (S.reps_dropna_threshold, S.REPS_DROPNA_THRESHOLD_SQL),
    (S.reps_fill_numeric, S.REPS_FILL_NUMERIC_SQL),
    (S.reps_fill_string, S.REPS_FILL_STRING_SQL),
    (S.reps_fill_subsets, S.REPS_FILL_SUBSETS_SQL),
    (S.reps_null_cleanup, S.REPS_NULL_CLEANUP_SQL),
    (S.reps_attribute_map, S.REPS_ATTRIBUTE_MAP_SQL),
    (S.reps_nested_item, S.REPS_NESTED_ITEM_SQL),
    (S.reps_sales_line, S.REPS_SALES_LINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, job, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same_rows(job(spark, folder), sql, folder)


def _staff(spark):
    # Made-up staff: one complete row, and rows with one, two and five gaps.
    rows = [
        ("emp71", "Oluwaseun", 120.0, "Fitter", "Drill", 5550171),
        ("emp72", "Marit", 80.5, "Planner", "Ladder", None),
        ("emp73", None, None, "Driver", "Van", 5550173),
        ("emp74", None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, S.SALES_REPS)


def test_small_cases(spark):
    df = _staff(spark)
    assert [r.rep_id for r in df.dropna(how="any").collect()] == ["emp71"]
    assert sorted(r.rep_id for r in df.dropna(thresh=4).collect()) == ["emp71", "emp72", "emp73"]
    filled = {r.rep_id: r for r in df.fillna(0).collect()}
    assert filled["emp73"].sales == 0.0 and filled["emp72"].phone == 0 and filled["emp73"].name is None
    cleaned = S.clean_reps(spark, df)
    assert cleaned.mean_sales == 100.25
    assert {r.rep_id: r.sales for r in cleaned.table.collect()}["emp74"] == 100.25


def test_map_upsert_replaces(spark):
    df = spark.createDataFrame([("a", "b", 5)], "post string, item string, phone long")
    m = map_of_present({"post": F.col("post"), "phone": F.lit("old")})
    out = df.select(map_upsert(m, "phone", F.col("phone")).alias("m")).first().m
    assert out == {"post": "a", "phone": "5"}


def test_decimal_text_plain_digits(spark):
    values = [300.0, 12.5, 1.0e7, 12345678.25, 0.0001, -2.5e-5, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(decimal_text("x").alias("t")).collect()]
    assert got == ["300.0", "12.5", "10000000.0", "12345678.25", "0.0001", "-0.000025", "0.0", None]


def test_inferred_csv_round_trip(spark, sf001):
    import tempfile

    from tabulon.sources.text import read_delimited

    reps = S.raw_reps(spark, sf001)
    folder = tempfile.mkdtemp(prefix="reps-csv-")
    reps.coalesce(1).write.mode("overwrite").option("header", True).csv(folder)
    back = read_delimited(spark, folder)
    types = dict(back.dtypes)
    assert types["sales"] == "double" and types["phone"] in ("bigint", "int") and types["name"] == "string"
    key = lambda r: r.rep_id
    want = sorted(reps.collect(), key=key)
    got = sorted(back.collect(), key=key)
    assert [(r.rep_id, r.sales, r.phone) for r in got] == [(r.rep_id, r.sales, r.phone) for r in want]


def test_subset_fill_keeps_nan(spark):
    rows = spark.createDataFrame([(float("nan"), None), (None, "x")], "sales double, item string")
    got = S.fill_nulls(rows, {"sales": 0, "item": "none"}).collect()
    assert math.isnan(got[0].sales) and got[0].item == "none" and tuple(got[1]) == (0.0, "x")
