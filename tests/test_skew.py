from collections import defaultdict

from pyspark.sql import functions as F

from tabulon.operators.skew import join_group_values, number_rows


def test_numbers_rows_of_a_dominant_group(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.lit("most")).when(F.col("id") % 7 > 0, F.concat(F.lit("g"), F.col("id") % 11)).alias("g"),
        F.pmod(F.xxhash64("id"), F.lit(500)).alias("v"),
    )
    groups = defaultdict(list)
    for r in number_rows(rows, ["g"], [F.desc("v")]).collect():
        groups[r.g].append((r.place, r.v, r.in_group))
    want = defaultdict(list)
    for r in rows.collect():
        want[r.g].append(r.v)
    assert set(groups) == set(want) and None in groups
    for g, got in groups.items():
        assert [(i, v, len(want[g])) for i, v in enumerate(sorted(want[g], reverse=True))] == sorted(got)


def test_numbers_all_rows_and_none(spark):
    rows = spark.createDataFrame([(3,), (None,), (1,), (3,)], "v int")
    got = number_rows(rows, [], [F.col("v").asc_nulls_last()]).orderBy("place").collect()
    assert [(r.v, r.place, r.in_group) for r in got] == [(1, 0, 4), (3, 1, 4), (3, 2, 4), (None, 3, 4)]
    assert number_rows(rows.where("v > 5"), [], [F.col("v")]).count() == 0


def test_joins_values_of_large_and_small_groups(spark):
    rows = spark.range(20000).select("id", F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 > 0, F.col("id")).alias("k"))
    values = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("k % 5 < 4")
    got = {(r.id, r.k, r.least) for r in join_group_values(rows, values, "k", "n", 20000).collect()}
    want = {(r.id, r.k, r.least) for r in rows.join(values, "k", "left").collect()}
    assert got == want and len(got) == 20000
