"""Whom to call first: bank contacts ranked by their chance of a yes, from what is known before the call."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.models.common import assembler, positive_probability, require_two_classes
from tabulon.models.kept import kept
from tabulon.operators.skew import number_rows
from tabulon.plans.contacts import CONTACTS_LOAD_SQL, SPLIT_SEED, TRAIN_RATIO, contacts_to_fit, raw_contacts, split_contacts, valid_contacts

CATEGORIES = ["job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome"]
NUMBERS = ["age", "balance", "day", "campaign", "pdays", "previous"]
PENALTIES = [0.001, 0.01, 0.1]
FOLDS = 3


def call_pipeline() -> tuple[Pipeline, LogisticRegression]:
    """Categories as indicators, where one not seen in training has an indicator of its own, and a logistic model."""
    indexed, encoded = [f"{c}_index" for c in CATEGORIES], [f"{c}_is" for c in CATEGORIES]
    model = LogisticRegression(featuresCol="features", labelCol="label", standardization=True)
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False),
        assembler([*NUMBERS, *encoded]),
        model,
    ]
    return Pipeline(stages=stages), model


def kept_call_model(spark: SparkSession, data_dir: str) -> str:
    """Folder of the fitted stages (``model``), every penalty's cross-validated score, and the scored test contacts."""

    def fit(path: str) -> None:
        split = split_contacts(contacts_to_fit(spark, data_dir))
        try:
            require_two_classes(split.train)
            pipeline, logistic = call_pipeline()
            grid = ParamGridBuilder().addGrid(logistic.regParam, PENALTIES).build()
            search = CrossValidator(
                estimator=pipeline, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(labelCol="label"),
                numFolds=FOLDS, seed=SPLIT_SEED, parallelism=4,
            ).fit(split.train)
            scored = search.bestModel.transform(split.test).select("contact_id", F.col("label").cast("int").alias("label"), positive_probability().alias("probability"))
            scored.write.parquet(f"{path}/scores")
        finally:
            split.release()
        search.bestModel.write().save(f"{path}/model")
        rows = [(p, float(m)) for p, m in zip(PENALTIES, search.avgMetrics, strict=True)]
        spark.createDataFrame(rows, "penalty double, roc_area double").coalesce(1).write.parquet(f"{path}/tuning")

    return kept("call-list", raw_contacts(spark, data_dir), (CATEGORIES, NUMBERS, PENALTIES, FOLDS, SPLIT_SEED, TRAIN_RATIO), fit)


def rank_calls(scores: DataFrame) -> DataFrame:
    """The contacts numbered by falling probability, with the tenth of the list that each is in."""
    numbered = number_rows(scores, [], [F.desc("probability"), F.asc("contact_id")])
    rank = F.col("place") + 1
    return numbered.select(
        "contact_id", "label", "probability", rank.alias("call_rank"), F.ceil(rank * 10 / F.col("in_group")).cast("int").alias("tenth")
    )


def contacts_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test contacts in the order in which to call them."""
    return rank_calls(spark.read.parquet(f"{kept_call_model(spark, data_dir)}/scores"))


def call_list_tenths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenth of the call list: contacts, yes outcomes, and their share of all yes outcomes."""
    tenths = contacts_call_list(spark, data_dir).groupBy("tenth").agg(F.count(F.lit(1)).alias("contacts"), F.sum("label").alias("yes"))
    every = tenths.agg(F.sum("yes")).first()[0]
    return tenths.withColumn("share_of_yes", F.try_divide("yes", F.lit(every)))


def contacts_call_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call number: contacts called that often, yes outcomes of that very call, and what stopping there would cost and keep.

    Contacts are counted by their number of calls first; what is summed up in order
    afterwards is one row for each number that occurs.
    """
    counts = valid_contacts(spark, data_dir).groupBy(F.col("campaign").alias("call_no")).agg(F.count(F.lit(1)).alias("contacts"), F.sum("label").alias("yes"))
    upto = Window.orderBy("call_no").rowsBetween(Window.unboundedPreceding, 0)
    beyond = Window.orderBy("call_no").rowsBetween(1, Window.unboundedFollowing)
    later = F.coalesce(F.sum("contacts").over(beyond), F.lit(0))
    calls = F.col("contacts") + later
    every = F.sum("yes").over(Window.partitionBy())
    return counts.select(
        "call_no", calls.alias("calls"), "yes", (F.col("yes") / calls).alias("yes_rate"),
        (F.sum(F.col("call_no") * F.col("contacts")).over(upto) + F.col("call_no") * later).alias("total_calls"),
        F.try_divide(F.sum("yes").over(upto), every).alias("yes_share"),
    )


# Equivalent SQL (DuckDB).
CONTACTS_CALL_PAYOFF_SQL = f"""
WITH c AS ({CONTACTS_LOAD_SQL}), n AS (SELECT DISTINCT campaign AS call_no FROM c)
SELECT call_no, count(*) FILTER (WHERE campaign >= call_no) AS calls,
  count(*) FILTER (WHERE campaign = call_no AND y = 'yes') AS yes,
  count(*) FILTER (WHERE campaign = call_no AND y = 'yes') / count(*) FILTER (WHERE campaign >= call_no) AS yes_rate,
  sum(least(campaign, call_no))::BIGINT AS total_calls,
  count(*) FILTER (WHERE campaign <= call_no AND y = 'yes') / nullif(count(*) FILTER (WHERE y = 'yes'), 0) AS yes_share
FROM n, c GROUP BY call_no
"""
