"""Bank campaign study: loading, profiling and models of the call outcome.

Contacts that share a ``contact_id`` are exact copies, so a contact is reduced
to one row by a hash-aggregated ``distinct`` over the key and just the columns
a report uses.  Models train on a repeatable hash split of the contact key; their inputs are persisted while an optimiser makes
repeated passes and released afterwards.  Only model-sized values (coefficients,
centres, labels, metrics) come back to the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.splits import in_training
from tabulon.models.clustering import KMeansFit, fit_kmeans, load_kmeans
from tabulon.models.common import assembler, coefficient_rows, fit_partitions, require_two_classes
from tabulon.models.kept import kept
from tabulon.models.rules import tree_rule_rows
from tabulon.models.tuning import HoldoutResult, tune_holdout
from tabulon.operators.evaluation import accuracy_report, confusion_counts, rmse
from tabulon.operators.ranking import first_rows
from tabulon.operators.versions import one_per_key
from tabulon.session import run_path
from tabulon.sources.sinks import read_written, write_table
from tabulon.sources.tables import BANK_CONTACTS, read_table

# Numeric contact features used by the outcome models, in vector order.
STUDY_FEATURES = ["age", "balance", "day", "duration", "pdays", "previous"]
TUNING_FEATURES = ["balance", "day", "duration", "pdays", "previous"]
PROFILE_FEATURES = ["age", "balance"]
SPLIT_SEED = 12345
NETWORK_SEED = 1234
TRAIN_RATIO = 0.7
NETWORK_TRAIN_RATIO = 0.6
# Month abbreviations accepted in ``month``.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

CLEAN_CONTACTS = T.StructType(BANK_CONTACTS.fields + [T.StructField("label", T.IntegerType(), True)])


def raw_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_contacts")


def distinct_contacts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per contact (rows sharing a contact id are copies), with ``columns`` besides the id."""
    return one_per_key(raw_contacts(spark, data_dir), "contact_id", columns)


def outcome_label(y: str = "y") -> F.Column:
    """1 for ``'yes'``, 0 for ``'no'``, null for anything else; compared exactly."""
    return F.when(F.col(y) == "yes", F.lit(1)).when(F.col(y) == "no", F.lit(0))


def invalid_reason() -> F.Column:
    """Why a contact row is unusable, or null when it is valid."""
    c = F.col
    any_null = F.lit(False)
    for name in BANK_CONTACTS.fieldNames():
        any_null = any_null | c(name).isNull()
    return (
        F.when(any_null, F.lit("missing value"))
        .when(~c("y").isin("yes", "no"), F.lit("outcome not yes/no"))
        .when(~c("day").between(1, 31), F.lit("day outside 1-31"))
        .when(~c("month").isin(*MONTHS), F.lit("unknown month"))
        .when(c("duration") < 0, F.lit("negative duration"))
        .when(c("campaign") < 1, F.lit("campaign below 1"))
        .when((c("pdays") != -1) & (c("pdays") < 1), F.lit("pdays neither -1 nor positive"))
    )


def split_valid(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct contacts split into (valid rows with ``label``, invalid rows with ``reason``)."""
    marked = distinct.withColumn("reason", invalid_reason())
    clean = marked.where(F.col("reason").isNull()).drop("reason").withColumn("label", outcome_label())
    return clean, marked.where(F.col("reason").isNotNull())


def valid_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_valid(distinct_contacts(spark, data_dir))[0]


def gathered(spark: SparkSession, data_dir: str, contacts: DataFrame) -> DataFrame:
    """``contacts`` in as few partitions as suit a fit, which reads them again and again.

    The shuffle that drops copies leaves many small ones. The table's rows, which
    its files state, are as many as there can be contacts.
    """
    most = raw_contacts(spark, data_dir).count()
    return contacts.coalesce(fit_partitions(spark, most, len(contacts.columns)))


def contacts_to_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid contacts, gathered for fitting models on them."""
    return gathered(spark, data_dir, valid_contacts(spark, data_dir))


def load_contacts(spark: SparkSession, contacts: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean contacts table and its quarantine below ``out_dir``; return the clean table.

    ``contacts`` may come from Parquet or from :func:`tabulon.sources.text.read_delimited`
    with any separator.  Output replaces an earlier run.
    """
    distinct = one_per_key(contacts, "contact_id").persist()  # both tables come from one deduplication
    try:
        clean, quarantine = split_valid(distinct)
        write_table(clean, f"{out_dir}/clean")
        write_table(quarantine, f"{out_dir}/quarantine")
    finally:
        distinct.unpersist()
    return read_written(spark, f"{out_dir}/clean", CLEAN_CONTACTS)


def contacts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_contacts(spark, raw_contacts(spark, data_dir), run_path(spark, "contacts_load"))


def contacts_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contacts that fail validation, with the reason."""
    return split_valid(distinct_contacts(spark, data_dir))[1]


# --- profiles -------------------------------------------------------------------------------


def outcome_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric outcome label per contact, in one expression."""
    return distinct_contacts(spark, data_dir, ["y"]).select("contact_id", "y", outcome_label().alias("label"))


def contacts_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts with a known balance per job, marital status and education."""
    d = distinct_contacts(spark, data_dir, ["job", "marital", "education", "balance"])
    return d.groupBy("job", "marital", "education").agg(F.count("balance").alias("with_balance"))


def contacts_first_by_age(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` contacts by age, then balance (nulls first), then id."""
    d = distinct_contacts(spark, data_dir, ["age", "balance", "y"])
    order = [F.col("age").asc_nulls_first(), F.col("balance").asc_nulls_first(), F.col("contact_id")]
    return first_rows(d, order, n)


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of call duration per job."""
    d = distinct_contacts(spark, data_dir, ["job", "duration"])
    q = d.groupBy("job").agg(F.percentile_approx("duration", [0.5, 0.9], 10000).alias("_q"))
    return q.select("job", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def campaign_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact's number of campaign calls tagged even or odd."""
    d = distinct_contacts(spark, data_dir, ["campaign"])
    even = F.col("campaign") % 2 == 0
    return d.select(
        "contact_id", "campaign", even.alias("is_even"),
        F.when(even, F.lit("even")).when(~even, F.lit("odd")).alias("parity"),
    )


def lucky_campaign_sum(spark: SparkSession, data_dir: str, lucky: int = 7) -> DataFrame:
    """Per client: contacts, and the sum of campaign calls where a value of ``lucky`` counts twice."""
    d = distinct_contacts(spark, data_dir, ["client_id", "campaign"])
    weighted = F.when(F.col("campaign") == lucky, 2 * F.col("campaign")).otherwise(F.col("campaign"))
    return d.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.sum(weighted.cast("bigint")).alias("weighted_sum")
    )


def contacts_monthly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of contact: contacts, yes outcomes, their share and the mean call duration."""
    d = distinct_contacts(spark, data_dir, ["month", "y", "duration"])
    agg = d.groupBy("month").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("y") == "yes").alias("yes"),
        F.avg("duration").alias("mean_duration"),
    )
    return agg.select("month", "contacts", "yes", (F.col("yes") / F.col("contacts")).alias("yes_share"),
                      "mean_duration")


def contacts_previous_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome of the previous campaign: contacts, yes outcomes now and their share."""
    d = distinct_contacts(spark, data_dir, ["poutcome", "y"])
    agg = d.groupBy("poutcome").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("y") == "yes").alias("yes")
    )
    return agg.withColumn("yes_share", F.col("yes") / F.col("contacts"))


# --- models ---------------------------------------------------------------------------------


@dataclass
class ContactSplit:
    """Contacts split once on the contact key; the input is persisted once until released."""

    train: DataFrame
    test: DataFrame
    source: DataFrame | None = None

    def release(self) -> None:
        if self.source is not None:
            self.source.unpersist()


def split_contacts(
    contacts: DataFrame, seed: int = SPLIT_SEED, ratio: float = TRAIN_RATIO, persist: bool = True
) -> ContactSplit:
    """Training and test sides of a hash split on ``contact_id``.

    The input is persisted once with its side marked, so both sides and every
    model fitted on them read the same cached rows instead of recomputing the
    deduplication and validation.
    """
    marked = contacts.withColumn("_train", in_training(seed, "contact_id", ratio))
    cached = None
    if persist:
        marked = cached = marked.persist()
    train = marked.where(F.col("_train")).drop("_train")
    test = marked.where(~F.col("_train")).drop("_train")
    return ContactSplit(train, test, cached)


def _double_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("label").cast("double"))


def logistic_pipeline(features: list[str], family: str = "binomial", label: str = "label") -> Pipeline:
    return Pipeline(stages=[
        assembler(features),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=0.0, threshold=0.5, family=family),
    ])


def network_pipeline(features: list[str], hidden: tuple[int, ...] = (5, 4), classes: int = 2,
                     seed: int = NETWORK_SEED) -> Pipeline:
    """Standardise the features, then a sigmoid network with a softmax output, trained by L-BFGS."""
    return Pipeline(stages=[
        assembler(features, "raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(
            featuresCol="features", labelCol="label", layers=[len(features), *hidden, classes],
            blockSize=128, seed=seed, maxIter=100,
        ),
    ])


def svc_pipeline(features: list[str], max_iter: int = 10, reg: float = 0.1,
                 intercept: bool = True, standardize: bool = True) -> Pipeline:
    return Pipeline(stages=[
        assembler(features),
        LinearSVC(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                  fitIntercept=intercept, standardization=standardize),
    ])


def tree_pipeline(train: DataFrame, features: list[str], label: str = "y") -> Pipeline:
    """Index the text label (fitted on training rows), mark slots of at most 4 values
    categorical, grow a Gini tree of depth 5 with 32 bins, and decode predictions to text."""
    labels = StringIndexer(inputCol=label, outputCol="label_index").fit(train)
    return Pipeline(stages=[
        labels,
        assembler(features, "raw_features"),
        VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=4, handleInvalid="keep"),
        DecisionTreeClassifier(featuresCol="features", labelCol="label_index", impurity="gini",
                               maxDepth=5, maxBins=32, seed=SPLIT_SEED),
        IndexToString(inputCol="prediction", outputCol=f"predicted_{label}", labels=labels.labels),
    ])


def linear_grid(lr: LinearRegression) -> list:
    return (
        ParamGridBuilder()
        .addGrid(lr.regParam, [0.1, 0.01])
        .addGrid(lr.fitIntercept, [True, False])
        .addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0])
        .build()
    )


@dataclass
class TunedLinear:
    result: HoldoutResult
    test_rmse: float
    scores: DataFrame


def tune_linear(spark: SparkSession, split: ContactSplit, features: list[str]) -> TunedLinear:
    """Hold-out tuning of least squares over twelve settings; refit the best, score the test rows."""
    assemble = assembler(features)
    train = assemble.transform(_double_label(split.train))
    lr = LinearRegression(featuresCol="features", labelCol="label", maxIter=10)
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="label", predictionCol="prediction")
    result = tune_holdout(lr, linear_grid(lr), evaluator, train, train_ratio=0.8, seed=SPLIT_SEED)
    scored = result.best_model.transform(assemble.transform(_double_label(split.test)))
    test_rmse = scored.agg(rmse()).first()[0]
    scores = result.score_rows(
        spark,
        [("regParam", "double"), ("fitIntercept", "boolean"), ("elasticNetParam", "double")],
        "validation_rmse",
    ).toDF("reg_param", "fit_intercept", "elastic_net_param", "validation_rmse", "is_best")
    return TunedLinear(result, float(test_rmse) if test_rmse is not None else float("nan"), scores)


def kept_tuned_linear(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tuned linear model (``model``), every candidate's score and the best one's test error."""

    def fit(path: str) -> None:
        split = split_contacts(contacts_to_fit(spark, data_dir))
        try:
            tuned = tune_linear(spark, split, TUNING_FEATURES)
        finally:
            split.release()
        best = tuned.result.scores[tuned.result.best_index][0]
        row = (float(best["regParam"]), bool(best["fitIntercept"]), float(best["elasticNetParam"]), tuned.test_rmse)
        test = spark.createDataFrame([row], "reg_param double, fit_intercept boolean, elastic_net_param double, test_rmse double")
        tuned.result.best_model.write().save(f"{path}/model")
        tuned.scores.coalesce(1).write.parquet(f"{path}/scores")
        test.coalesce(1).write.parquet(f"{path}/test")

    return kept("contacts-linear", raw_contacts(spark, data_dir), (TUNING_FEATURES, SPLIT_SEED, TRAIN_RATIO), fit)


def contacts_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of each of twelve least-squares settings, the lowest marked best."""
    return spark.read.parquet(f"{kept_tuned_linear(spark, data_dir)}/scores")


def contacts_tuning_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best tuning candidate refitted on all training contacts, scored on the test contacts."""
    return spark.read.parquet(f"{kept_tuned_linear(spark, data_dir)}/test")


@dataclass
class KMeansProfile:
    fit: KMeansFit
    profile: DataFrame


def kmeans_profile(spark: SparkSession, data_dir: str, k: int = 7) -> KMeansProfile:
    """Cluster contacts by age and balance; count contacts per (age, balance, cluster)."""
    d = distinct_contacts(spark, data_dir, PROFILE_FEATURES).where(F.col("balance").isNotNull())

    def fit_clusters(path: str) -> None:
        fit_kmeans(gathered(spark, data_dir, d), PROFILE_FEATURES, k=k, seed=1).save(path)

    path = kept("contacts-clusters", raw_contacts(spark, data_dir), k, fit_clusters)
    fit = load_kmeans(spark, path)
    profile = d.groupBy("age", "balance", fit.cluster().alias("cluster")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return KMeansProfile(fit, profile)


def contacts_kmeans_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_profile(spark, data_dir).profile


def contacts_kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the seven contact clusters, with the within-cluster sum of squares and iterations."""
    fit = kmeans_profile(spark, data_dir).fit
    rows = [
        (i, float(c[0]), float(c[1]), fit.cost, fit.iterations) for i, c in enumerate(fit.centres)
    ]
    return spark.createDataFrame(
        rows, "cluster int, age double, balance double, within_ss double, iterations int"
    )


def contacts_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM of the outcome on age and balance: coefficients and intercept."""
    train = cached = _double_label(contacts_to_fit(spark, data_dir)).persist()
    try:
        require_two_classes(train)
        model = svc_pipeline(PROFILE_FEATURES).fit(train).stages[-1]
    finally:
        cached.unpersist()
    return coefficient_rows(spark, PROFILE_FEATURES, model.coefficients, model.intercept)


def contacts_svm_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM without intercept: hinge loss with an L2 penalty of 0.01, one hundred full-batch steps.

    Spark's LinearSVC minimises the same objective as a plain full-batch
    subgradient descent, with a quasi-Newton optimiser, on DataFrames.
    """
    train = cached = _double_label(contacts_to_fit(spark, data_dir)).persist()
    try:
        require_two_classes(train)
        model = svc_pipeline(STUDY_FEATURES, max_iter=100, reg=0.01, intercept=False,
                             standardize=False).fit(train).stages[-1]
    finally:
        cached.unpersist()
    return coefficient_rows(spark, STUDY_FEATURES, model.coefficients, None)


@dataclass
class TreeResult:
    model: PipelineModel
    predictions: DataFrame
    error_rate: float
    rules: DataFrame = field(default=None)


def fit_contact_tree(spark: SparkSession, split: ContactSplit, features: list[str]) -> TreeResult:
    """Fit the outcome tree on the training side; report test predictions, error rate and rules."""
    train = split.train
    require_two_classes(train)
    model = tree_pipeline(train, features).fit(train)
    scored = model.transform(split.test).select("contact_id", "y", "predicted_y")
    err = scored.agg(F.avg((F.col("y") != F.col("predicted_y")).cast("double"))).first()[0]
    rules = tree_rule_rows(spark, model.stages[3].toDebugString)
    return TreeResult(model, scored, float(err) if err is not None else float("nan"), rules)


def kept_contact_tree(spark: SparkSession, data_dir: str) -> str:
    """Folder of the fitted tree stages (``model``), their held-out predictions and the tree's rules."""

    def fit(path: str) -> None:
        split = split_contacts(contacts_to_fit(spark, data_dir))
        try:
            result = fit_contact_tree(spark, split, PROFILE_FEATURES)
            result.predictions.write.parquet(f"{path}/predictions")
        finally:
            split.release()
        result.model.write().save(f"{path}/model")
        result.rules.coalesce(1).write.parquet(f"{path}/rules")

    return kept("contacts-tree", raw_contacts(spark, data_dir), (PROFILE_FEATURES, SPLIT_SEED, TRAIN_RATIO), fit)


def contacts_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out tree predictions of the outcome from age and balance, decoded to yes/no."""
    return spark.read.parquet(f"{kept_contact_tree(spark, data_dir)}/predictions")


def contacts_tree_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error rate of the contact tree, with the number of test contacts."""
    wrong = F.avg((F.col("y") != F.col("predicted_y")).cast("double"))
    return contacts_tree(spark, data_dir).agg(
        F.count(F.lit(1)).alias("test_rows"), F.coalesce(wrong, F.lit(float("nan"))).alias("error_rate")
    )


def contacts_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rules of the contact tree, one line per node."""
    return spark.read.parquet(f"{kept_contact_tree(spark, data_dir)}/rules")


def contacts_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a 6-5-4-2 network of the outcome."""

    def fit(path: str) -> None:
        split = split_contacts(_double_label(contacts_to_fit(spark, data_dir)), NETWORK_SEED, NETWORK_TRAIN_RATIO)
        try:
            require_two_classes(split.train)
            model = network_pipeline(STUDY_FEATURES).fit(split.train)
            model.transform(split.test).select(
                "contact_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
            ).write.parquet(f"{path}/predictions")
        finally:
            split.release()
        model.write().save(f"{path}/model")

    path = kept("contacts-network", raw_contacts(spark, data_dir), (STUDY_FEATURES, NETWORK_SEED, NETWORK_TRAIN_RATIO), fit)
    return spark.read.parquet(f"{path}/predictions")


def fit_contact_logistic(split: ContactSplit) -> tuple[PipelineModel, DataFrame]:
    """The logistic outcome model of the training side, and its predictions on the test side."""
    train = _double_label(split.train)
    require_two_classes(train)
    model = logistic_pipeline(STUDY_FEATURES).fit(train)
    scored = model.transform(_double_label(split.test)).select(
        "contact_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )
    return model, scored


def kept_contact_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the logistic outcome model, which is kept next to them."""

    def fit(path: str) -> None:
        split = split_contacts(contacts_to_fit(spark, data_dir))
        try:
            model, predictions = fit_contact_logistic(split)
            predictions.write.parquet(f"{path}/predictions")
        finally:
            split.release()
        model.write().save(f"{path}/model")

    path = kept("contacts-logistic", raw_contacts(spark, data_dir), (STUDY_FEATURES, SPLIT_SEED, TRAIN_RATIO), fit)
    return spark.read.parquet(f"{path}/predictions")


def contacts_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the logistic outcome model on held-out contacts."""
    return confusion_counts(spark, kept_contact_logistic(spark, data_dir), [0, 1])


def contacts_logistic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and error rate of the logistic outcome model."""
    return accuracy_report(kept_contact_logistic(spark, data_dir))


def contacts_multiclass_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic model of the number of campaign calls; held-out predictions."""
    d = distinct_contacts(spark, data_dir, ["campaign"] + STUDY_FEATURES).where(F.col("balance").isNotNull())

    def fit(path: str) -> None:
        split = split_contacts(gathered(spark, data_dir, d))
        try:
            classes = StringIndexer(inputCol="campaign", outputCol="label").fit(split.train)
            model = Pipeline(stages=[
                classes,
                assembler(STUDY_FEATURES),
                LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, family="multinomial"),
                IndexToString(inputCol="prediction", outputCol="predicted_text", labels=classes.labels),
            ]).fit(split.train)
            model.transform(split.test).select(
                "contact_id", "campaign", F.col("predicted_text").cast("int").alias("predicted_campaign")
            ).write.parquet(f"{path}/predictions")
        finally:
            split.release()
        model.write().save(f"{path}/model")

    path = kept("contacts-calls", raw_contacts(spark, data_dir), (STUDY_FEATURES, SPLIT_SEED, TRAIN_RATIO), fit)
    return spark.read.parquet(f"{path}/predictions")


def campaign_study(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Every model of the study on one persisted split, one metric each.

    Classifier metrics are on the test rows; k-means reports its training cost.
    The models are independent, so up to ``parallelism`` of them are fitted at
    once from separate threads, sharing the cached split (Spark runs their jobs
    concurrently, as hold-out tuning does for its candidates).
    """
    split = split_contacts(_double_label(contacts_to_fit(spark, data_dir)))

    def test_accuracy(model: PipelineModel) -> float:
        scored = model.transform(split.test)
        return float(scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0])

    jobs = {
        ("linear_tuned", "rmse"): lambda: tune_linear(spark, split, STUDY_FEATURES).test_rmse,
        ("kmeans", "training_cost"): lambda: fit_kmeans(split.train, STUDY_FEATURES, k=7, seed=1).cost,
        ("linear_svc", "accuracy"): lambda: test_accuracy(svc_pipeline(STUDY_FEATURES).fit(split.train)),
        ("decision_tree", "error_rate"): lambda: fit_contact_tree(spark, split, STUDY_FEATURES).error_rate,
        ("network", "accuracy"): lambda: test_accuracy(network_pipeline(STUDY_FEATURES).fit(split.train)),
        ("logistic", "accuracy"): lambda: test_accuracy(logistic_pipeline(STUDY_FEATURES).fit(split.train)),
    }
    try:
        require_two_classes(split.train)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = {key: pool.submit(job) for key, job in jobs.items()}
            rows = [(model, metric, float(f.result())) for (model, metric), f in futures.items()]
    finally:
        split.release()
    return spark.createDataFrame(rows, "model string, metric string, value double")


# Equivalent SQL (DuckDB) for the exact reports above.
DISTINCT_CONTACTS_SQL = """
    SELECT * FROM bank_contacts QUALIFY row_number() OVER (PARTITION BY contact_id) = 1
"""

CONTACTS_LOAD_SQL = f"""
WITH d AS ({DISTINCT_CONTACTS_SQL})
SELECT *, CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label FROM d
WHERE contact_id IS NOT NULL AND client_id IS NOT NULL AND age IS NOT NULL AND job IS NOT NULL
  AND marital IS NOT NULL AND education IS NOT NULL AND credit_default IS NOT NULL
  AND balance IS NOT NULL AND housing IS NOT NULL AND loan IS NOT NULL AND contact IS NOT NULL
  AND day IS NOT NULL AND month IS NOT NULL AND duration IS NOT NULL AND campaign IS NOT NULL
  AND pdays IS NOT NULL AND previous IS NOT NULL AND poutcome IS NOT NULL AND y IS NOT NULL
  AND y IN ('yes', 'no') AND day BETWEEN 1 AND 31
  AND month IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')
  AND duration >= 0 AND campaign >= 1 AND (pdays = -1 OR pdays >= 1)
"""

OUTCOME_RECODE_SQL = f"""
SELECT contact_id, y, CASE WHEN y = 'yes' THEN 1 WHEN y = 'no' THEN 0 END AS label
FROM ({DISTINCT_CONTACTS_SQL})
"""

CONTACTS_GROUP_COUNT_SQL = f"""
SELECT job, marital, education, count(balance) AS with_balance
FROM ({DISTINCT_CONTACTS_SQL}) GROUP BY 1, 2, 3
"""

CONTACTS_FIRST_BY_AGE_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY age NULLS FIRST, balance NULLS FIRST, contact_id)::INTEGER AS rank,
         contact_id, age, balance, y
  FROM ({DISTINCT_CONTACTS_SQL})) WHERE rank <= 5
"""

CAMPAIGN_PARITY_SQL = f"""
SELECT contact_id, campaign, campaign % 2 = 0 AS is_even,
       CASE WHEN campaign % 2 = 0 THEN 'even' WHEN campaign IS NOT NULL THEN 'odd' END AS parity
FROM ({DISTINCT_CONTACTS_SQL})
"""

LUCKY_CAMPAIGN_SUM_SQL = f"""
SELECT client_id, count(*) AS contacts,
       sum(CASE WHEN campaign = 7 THEN 14 ELSE campaign END)::BIGINT AS weighted_sum
FROM ({DISTINCT_CONTACTS_SQL}) GROUP BY 1
"""

CONTACTS_QUARANTINE_SQL = f"""
WITH d AS ({DISTINCT_CONTACTS_SQL})
SELECT * FROM (
  SELECT *, CASE
    WHEN contact_id IS NULL OR client_id IS NULL OR age IS NULL OR job IS NULL OR marital IS NULL
      OR education IS NULL OR credit_default IS NULL OR balance IS NULL OR housing IS NULL OR loan IS NULL
      OR contact IS NULL OR day IS NULL OR month IS NULL OR duration IS NULL OR campaign IS NULL
      OR pdays IS NULL OR previous IS NULL OR poutcome IS NULL OR y IS NULL THEN 'missing value'
    WHEN y NOT IN ('yes', 'no') THEN 'outcome not yes/no'
    WHEN NOT day BETWEEN 1 AND 31 THEN 'day outside 1-31'
    WHEN month NOT IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec') THEN 'unknown month'
    WHEN duration < 0 THEN 'negative duration'
    WHEN campaign < 1 THEN 'campaign below 1'
    WHEN pdays <> -1 AND pdays < 1 THEN 'pdays neither -1 nor positive' END AS reason
  FROM d) WHERE reason IS NOT NULL
"""

CONTACTS_MONTHLY_OUTCOMES_SQL = f"""
SELECT month, count(*) AS contacts, count(*) FILTER (WHERE y = 'yes') AS yes,
       (count(*) FILTER (WHERE y = 'yes')) / count(*) AS yes_share, avg(duration) AS mean_duration
FROM ({DISTINCT_CONTACTS_SQL}) GROUP BY month
"""

CONTACTS_PREVIOUS_OUTCOME_SQL = f"""
SELECT poutcome, count(*) AS contacts, count(*) FILTER (WHERE y = 'yes') AS yes,
       (count(*) FILTER (WHERE y = 'yes')) / count(*) AS yes_share
FROM ({DISTINCT_CONTACTS_SQL}) GROUP BY poutcome
"""
