import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.plans import call_list as L
from tabulon.plans import contacts as C
from tabulon.sources.tables import BANK_CONTACTS
from tabulon.sources.text import read_delimited
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (C.contacts_load, C.CONTACTS_LOAD_SQL),
    (C.outcome_recode, C.OUTCOME_RECODE_SQL),
    (C.contacts_group_count, C.CONTACTS_GROUP_COUNT_SQL),
    (C.contacts_first_by_age, C.CONTACTS_FIRST_BY_AGE_SQL),
    (C.campaign_parity, C.CAMPAIGN_PARITY_SQL),
    (C.lucky_campaign_sum, C.LUCKY_CAMPAIGN_SUM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, job, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same_rows(job(spark, folder), sql, folder)


def test_load_reads_semicolon_text(spark, odd):
    raw = C.raw_contacts(spark, odd)
    folder = tempfile.mkdtemp(prefix="contacts-text-")
    raw.write.mode("overwrite").option("sep", ";").option("header", True).csv(folder)
    text = read_delimited(spark, folder, BANK_CONTACTS, sep=";")
    out = C.load_contacts(spark, text, tempfile.mkdtemp(prefix="contacts-out-"))
    assert_same_rows(out, C.CONTACTS_LOAD_SQL, odd)


def test_lucky_sum_small_case(spark, tmp_path):
    rows = [(1, 1, 1), (2, 1, 7), (3, 1, 7), (3, 1, 7), (4, 2, None), (5, 3, 8)]
    contacts = spark.createDataFrame(rows, "contact_id long, client_id long, campaign int")
    contacts.write.parquet(f"{tmp_path}/bank_contacts.parquet")
    got = {r.client_id: (r.contacts, r.weighted_sum) for r in C.lucky_campaign_sum(spark, str(tmp_path)).collect()}
    assert got == {1: (3, 29), 2: (1, None), 3: (1, 8)}


def test_duration_quantiles_rank_error(spark, sf001):
    got = {r.job: (r.p50, r.p90) for r in C.duration_quantiles(spark, sf001).collect()}
    rows = duck_rows(
        "SELECT job, list(duration ORDER BY duration) FROM (SELECT * FROM bank_contacts "
        "QUALIFY row_number() OVER (PARTITION BY contact_id) = 1) GROUP BY job", sf001
    )
    for job, durations in rows:
        n = len(durations)
        for value, q in zip(got[job], (0.5, 0.9)):
            ranks = [i + 1 for i, d in enumerate(durations) if d == value]
            assert ranks, (job, value)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
        assert got[job][0] <= got[job][1]


def test_kmeans_profile_laws(spark, sf001):
    prof = C.kmeans_profile(spark, sf001)
    fit = prof.fit
    rows = prof.profile.collect()
    used = C.distinct_contacts(spark, sf001).where(F.col("balance").isNotNull()).count()
    assert sum(r.rows for r in rows) == used
    assert {r.cluster for r in rows} <= set(range(7))
    sums = {}
    for r in rows:
        d2 = [(r.age - c[0]) ** 2 + (r.balance - c[1]) ** 2 for c in fit.centres]
        assert d2[r.cluster] == min(d2)
        s = sums.setdefault(r.cluster, [0.0, 0.0, 0])
        s[0] += r.age * r.rows
        s[1] += r.balance * r.rows
        s[2] += r.rows
    for k, (a, b, n) in sums.items():
        assert math.isclose(a / n, fit.centres[k][0], rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(b / n, fit.centres[k][1], rel_tol=1e-6, abs_tol=1e-6)
    assert fit.centres == sorted(fit.centres) and fit.cost > 0


def test_linear_svc_quality(spark, sf001):
    coef = {r.term: r.estimate for r in C.contacts_linear_svc(spark, sf001).collect()}
    assert set(coef) == {"age", "balance", "intercept"}
    d = C.valid_contacts(spark, sf001)
    score = F.col("age") * coef["age"] + F.col("balance") * coef["balance"] + coef["intercept"]
    acc = d.agg(F.avg(((score > 0).cast("int") == F.col("label")).cast("double"))).first()[0]
    majority = max(d.agg(F.avg("label")).first()[0], 1 - d.agg(F.avg("label")).first()[0])
    assert acc >= majority - 0.01


def test_svm_sgd_is_at_least_as_good_as_plain_descent(spark, sf001):
    rows = C.contacts_svm_sgd(spark, sf001).collect()
    assert [r.term for r in rows] == C.STUDY_FEATURES
    data = C.valid_contacts(spark, sf001).select(*C.STUDY_FEATURES, "label").toPandas().to_numpy(float)
    x, y = data[:, :-1], 2 * data[:, -1] - 1

    def objective(w):
        return np.maximum(0, 1 - y * (x @ w)).mean() + 0.005 * w @ w

    w = np.zeros(x.shape[1])
    tried = [objective(w)]
    for step in range(1, 101):
        wrong = y * (x @ w) < 1
        w = w - (0.01 * w - (y * wrong) @ x / len(y)) / np.sqrt(step)
        tried.append(objective(w))
    assert objective(np.array([r.estimate for r in rows])) <= min(tried)


def test_logistic_confusion(spark, sf001):
    rows = C.contacts_logistic(spark, sf001).collect()
    assert len(rows) == 4
    test = C.valid_contacts(spark, sf001).where(
        ~C.in_training(C.SPLIT_SEED, "contact_id", C.TRAIN_RATIO)
    )
    n = test.count()
    assert sum(r.rows for r in rows) == n
    yes = test.where("label = 1").count()
    acc = sum(r.rows for r in rows if r.label == r.prediction) / n
    assert acc >= max(yes, n - yes) / n


def test_tree_error_and_rules(spark, sf001):
    pred = C.contacts_tree(spark, sf001)
    rows = pred.collect()
    assert {r.predicted_y for r in rows} <= {"yes", "no"}
    n = len(rows)
    err = sum(r.y != r.predicted_y for r in rows) / n
    minority = min(sum(r.y == "yes" for r in rows), sum(r.y == "no" for r in rows)) / n
    assert err <= minority + 0.01
    rules = C.contacts_tree_rules(spark, sf001).collect()
    assert rules and all(r.rule for r in rules)
    assert any(r.rule.startswith("If") for r in rules) or len(rules) == 1


def test_network_accuracy(spark, sf001):
    rows = C.contacts_network(spark, sf001).collect()
    n = len(rows)
    acc = sum(r.label == r.prediction for r in rows) / n
    yes = sum(r.label == 1 for r in rows)
    assert acc >= max(yes, n - yes) / n - 0.02


def test_multiclass_logistic(spark, sf001):
    rows = C.contacts_multiclass_logistic(spark, sf001).collect()
    train = C.distinct_contacts(spark, sf001).where(F.col("balance").isNotNull()).where(
        C.in_training(C.SPLIT_SEED, "contact_id", C.TRAIN_RATIO)
    )
    seen = {r.campaign for r in train.select("campaign").distinct().collect()}
    top = train.groupBy("campaign").count().orderBy(F.desc("count")).first()["campaign"]
    assert {r.predicted_campaign for r in rows} <= seen
    n = len(rows)
    acc = sum(r.campaign == r.predicted_campaign for r in rows) / n
    assert acc >= sum(r.campaign == top for r in rows) / n - 0.02


def test_tuning_picks_lowest(spark, sf001):
    rows = C.contacts_tuning(spark, sf001).collect()
    assert len(rows) == 12 and sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    assert best.validation_rmse == min(r.validation_rmse for r in rows)
    assert all(0 <= r.validation_rmse <= 1.5 for r in rows)


def test_campaign_study_bars(spark, sf001):
    got = {(r.model, r.metric): r.value for r in C.campaign_study(spark, sf001).collect()}
    test = C.valid_contacts(spark, sf001).where(~C.in_training(C.SPLIT_SEED, "contact_id", C.TRAIN_RATIO))
    share = test.agg(F.avg("label")).first()[0]
    majority = max(share, 1 - share)
    for key in [("linear_svc", "accuracy"), ("network", "accuracy"), ("logistic", "accuracy")]:
        assert got[key] >= majority - 0.02, key
    assert got[("decision_tree", "error_rate")] <= 0.12
    assert got[("linear_tuned", "rmse")] <= 0.35
    assert got[("kmeans", "training_cost")] > 0


def test_tree_rule_depths(spark):
    from tabulon.models.rules import tree_rule_rows

    # A made-up debug text in the layout Spark prints for a depth-1 tree.
    text = "\n".join([
        "DecisionTreeClassificationModel: uid=tree_0, depth=1, numNodes=3, numClasses=2, numFeatures=1",
        "  If (feature 0 <= 30.5)",
        "   Predict: 0.0",
        "  Else (feature 0 > 30.5)",
        "   Predict: 1.0",
    ])
    rows = tree_rule_rows(spark, text).collect()
    assert [(r.line_no, r.depth) for r in rows] == [(1, 0), (2, 1), (3, 0), (4, 1)]
    assert rows[0].rule == "If (feature 0 <= 30.5)"


@pytest.fixture
def many_partitions(spark):
    """Shuffles make 64 partitions for a core, as they do on large tables."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(64 * spark.sparkContext.defaultParallelism))
    yield 2 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_models_read_contacts_from_few_partitions(spark, sf001, many_partitions, monkeypatch):
    seen = []

    def split(contacts, *args):
        seen.append(contacts.persist().rdd.getNumPartitions())
        contacts.unpersist()
        raise InterruptedError

    monkeypatch.setattr(L, "split_contacts", split)
    monkeypatch.setattr(L, "kept", lambda name, source, settings, fit: fit(""))
    with pytest.raises(InterruptedError):
        L.kept_call_model(spark, sf001)
    assert seen and max(seen) <= many_partitions
    assert C.contacts_to_fit(spark, sf001).count() == C.valid_contacts(spark, sf001).count()


def test_clusters_read_contacts_from_few_partitions(spark, sf001, many_partitions, monkeypatch):
    seen = []

    def fit(contacts, *args, **settings):
        seen.append(contacts.persist().rdd.getNumPartitions())
        contacts.unpersist()
        raise InterruptedError

    monkeypatch.setattr(C, "fit_kmeans", fit)
    monkeypatch.setattr(C, "kept", lambda name, source, settings, fit: fit(""))
    with pytest.raises(InterruptedError):
        C.kmeans_profile(spark, sf001)
    assert seen and max(seen) <= many_partitions
