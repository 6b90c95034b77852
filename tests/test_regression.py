import tempfile

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabulon.plans import regression as R
from tabulon.sources.libsvm import parse_lines, read_libsvm, write_examples
from tabulon.sources.tables import LIBSVM_LINES
from tests.helpers import assert_same_rows, data_dir


def test_parse_matches_equivalent_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(R.libsvm_load(spark, folder), R.LIBSVM_LOAD_SQL, folder)


def test_parse_reasons(spark):
    # Invented lines covering each kind of malformed input.
    lines = [
        (1, "f", 1, "  1.5 1:2 3:4.5  "),
        (2, "f", 2, ""),
        (3, "f", 3, "# comment"),
        (4, "f", 4, "x 1:2"),
        (5, "f", 5, "1 0:2"),
        (6, "f", 6, "1 3:2 2:1"),
        (7, "f", 7, "1 2:abc"),
        (8, "f", 8, "-2e1\t"),
        (9, "f", 9, "1 2:1 2:1"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string")
    ex, bad = parse_lines(df)
    got = {r.line_id: (r.label, r.size, r.indices, r.values) for r in ex.collect()}
    assert got == {1: (1.5, 3, [0, 2], [2.0, 4.5]), 8: (-20.0, 3, [], [])}
    reasons = {r.line_id: r.reason for r in bad.collect()}
    assert reasons == {
        4: "label is not a number", 5: "index is not a positive integer",
        6: "indices are not increasing", 7: "token is not index:value", 9: "indices are not increasing",
    }


def test_libsvm_file_round_trip(spark, sf001):
    ex, _ = R.parsed_examples(spark, sf001)
    ex = ex.where(F.col("file_name").startswith("binary"))
    folder = tempfile.mkdtemp(prefix="libsvm-")
    pair = lambda e: F.concat((e["indices"] + 1).cast("string"), F.lit(":"), e["values"].cast("string"))
    pairs = F.concat_ws(" ", F.transform(F.arrays_zip("indices", "values"), pair))
    text = ex.select(F.concat_ws(" ", F.col("label").cast("string"), pairs).alias("value"))
    text.write.mode("overwrite").text(folder)
    size = ex.agg(F.max("size")).first()[0]
    back = read_libsvm(spark, folder, size).collect()
    want = sorted((r.label, tuple(r.indices)) for r in ex.collect())
    got = sorted((r.label, tuple(int(i) for i in r.features.indices)) for r in back)
    assert got == want


def _design(spark, folder):
    ex = R.examples_of(spark, folder, R.LINEAR_FILES)
    pdf = ex.rows.toPandas()
    x = np.array([v.toArray() for v in pdf.features])
    return x, pdf.label.to_numpy(), ex


def _elastic_net(x, y, lam, alpha, iters=20000):
    """Coordinate descent on the objective in population-scaled units: the exact fit to compare with."""
    sx, sy = x.std(axis=0), y.std()
    u = (x - x.mean(0)) / np.where(sx > 0, sx, 1)
    yc = y - y.mean()
    n, p = u.shape
    c = np.zeros(p)
    l2 = lam * (1 - alpha) / sy
    for _ in range(iters):
        old = c.copy()
        for j in range(p):
            r = yc - u @ c + u[:, j] * c[j]
            z = u[:, j] @ r / n
            c[j] = np.sign(z) * max(abs(z) - lam * alpha, 0) / ((u[:, j] @ u[:, j]) / n + l2)
        if np.max(np.abs(c - old)) < 1e-13:
            break
    beta = np.where(sx > 0, c / np.where(sx > 0, sx, 1), 0)
    return beta, y.mean() - beta @ x.mean(0)


def test_linreg_matches_coordinate_descent(spark, sf001):
    x, y, ex = _design(spark, sf001)
    beta, b0 = _elastic_net(x, y, R.REG_PARAM, R.ELASTIC_NET)
    got = {r.term: r.estimate for r in R.linreg_coefficients(spark, sf001).collect()}
    assert np.allclose([got[n] for n in ex.names()], beta, atol=1e-4)
    assert abs(got["intercept"] - b0) < 1e-4
    m = R.linreg_metrics(spark, sf001).first()
    pred = x @ beta + b0
    assert m.n == len(y)
    assert abs(m.rmse - np.sqrt(np.mean((y - pred) ** 2))) < 1e-4
    assert abs(m.r2 - (1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum())) < 1e-4
    res = R.linreg_residuals(spark, sf001).collect()
    assert len(res) == len(y) and all(abs(r.label - r.prediction - r.residual) < 1e-12 for r in res)
    hist = [r.objective for r in R.linreg_history(spark, sf001).orderBy("iteration").collect()]
    assert all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))


def test_glm_matches_closed_form(spark, sf001):
    x, y, ex = _design(spark, sf001)
    cov = np.cov(x, rowvar=False, bias=True)
    cxy = ((x - x.mean(0)) * (y - y.mean())[:, None]).mean(0)
    beta = np.linalg.solve(cov + (R.REG_PARAM / y.std()) * np.diag(np.diag(cov)), cxy)
    b0 = y.mean() - beta @ x.mean(0)
    got = {r.term: r.estimate for r in R.glm_fit(spark, sf001).collect()}
    assert np.allclose([got[n] for n in ex.names()], beta, atol=1e-4)
    assert abs(got["intercept"] - b0) < 1e-4
    st = R.glm_fit_stats(spark, sf001).first()
    n, p = len(y), len(beta) + 1
    dev = ((y - x @ beta - b0) ** 2).sum()
    assert abs(st.deviance - dev) <= 1e-6 * dev
    assert abs(st.null_deviance - ((y - y.mean()) ** 2).sum()) <= 1e-6 * st.null_deviance
    assert st.dof_null == n - 1 and st.dof == n - p
    assert abs(st.dispersion - dev / (n - p)) <= 1e-6 * st.dispersion
    assert abs(st.aic - (n * (np.log(2 * np.pi * dev / n) + 1) + 2 + 2 * p)) < 1e-4
    inf = R.glm_inference(spark, sf001).collect()
    assert [r.term for r in inf] == [*ex.names(), "intercept"]
    inverse = np.linalg.inv(cov + (R.REG_PARAM / y.std()) * np.diag(np.diag(cov)))
    variances = np.append(np.diag(inverse), 1 + x.mean(0) @ inverse @ x.mean(0)) * dev / (n - p) / n
    assert np.allclose([r.std_error for r in inf], np.sqrt(variances), rtol=1e-4)
    assert np.allclose([r.t_value * r.std_error for r in inf], [*beta, b0], atol=1e-4)
    assert all(0 <= r.p_value <= 1 for r in inf)
    residuals = [r.residual for r in R.glm_residuals(spark, sf001).collect()]
    assert np.allclose(np.sort(residuals), np.sort(y - x @ beta - b0), atol=1e-3)


def test_tree_regression_beats_constant(spark):
    # 200 binary examples at the smallest scales carry too little signal for any tree;
    # the quality bar is checked where the files hold enough lines.
    fit = R.fit_tree(spark, data_dir("sf0.1"))
    rows = fit.predictions.collect()
    labels = np.array([r.label for r in rows])
    assert fit.test_rmse < labels.std()


def test_tree_rmse_report_follows_from_the_predictions(spark, sf001):
    rows = R.tree_regression(spark, sf001).collect()
    labels, predicted = np.array([r.label for r in rows]), np.array([r.prediction for r in rows])
    report = R.tree_regression_rmse(spark, sf001).first()
    assert report.test_rows == len(rows) > 0
    assert abs(report.rmse - np.sqrt(np.mean((labels - predicted) ** 2))) < 1e-9
    assert abs(report.label_stddev - labels.std()) < 1e-9


def test_long_lines_become_sparse_vectors(spark):
    long = "1 " + " ".join(f"{i}:{i}.5" for i in range(1, 50_001))
    df = spark.createDataFrame([(1, "binary_a", 1, long), (2, "binary_a", 2, "0 3:2"), (3, "binary_b", 1, "1")], LIBSVM_LINES)
    rows, width = write_examples(parse_lines(df)[0], tempfile.mkdtemp(prefix="examples-"))
    got = {r.line_id: r.features for r in rows.collect()}
    assert width == 50_000 and {type(v).__name__ for v in got.values()} == {"SparseVector"}
    assert got[1].numNonzeros() == 50_000 and got[2] == Vectors.sparse(50_000, [2], [2.0]) and got[3].numNonzeros() == 0


def test_tree_reads_lines_from_many_partitions(spark, sf001, monkeypatch):
    seen = []

    class Tree(R.DecisionTreeRegressor):
        def _fit(self, rows):
            seen.extend(n for n in rows.rdd.glom().map(len).collect())
            return super()._fit(rows)

    monkeypatch.setattr(R, "DecisionTreeRegressor", Tree)
    R.fit_tree(spark, sf001)
    assert sum(seen) > 50 and max(seen) < sum(seen) / 4


def test_lines_of_one_file_stay_in_many_partitions(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = spark.range(400, numPartitions=8).selectExpr("id line_id", "'binary_a' file_name", "id line_no", "concat('1 ', id + 1, ':2') line")
        examples = parse_lines(lines)[0]
        sizes = examples.rdd.glom().map(len).collect()
        assert sum(sizes) == 400 and max(sizes) <= 100
        assert {r["size"] for r in examples.select("size").distinct().collect()} == {400}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
