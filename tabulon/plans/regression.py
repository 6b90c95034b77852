"""Regression on parsed sparse examples: elastic net, Gaussian GLM and a regression tree.

The examples come from the raw ``libsvm_lines`` table through the line parser;
only coefficients, fit statistics and the iteration history reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.splits import in_training
from tabulon.models.common import coefficient_rows, fit_partitions
from tabulon.models.kept import kept
from tabulon.operators.evaluation import rmse
from tabulon.session import run_path
from tabulon.sources.libsvm import parse_lines, read_examples, write_examples
from tabulon.sources.sinks import write_table
from tabulon.sources.tables import read_table

LINEAR_FILES = "linear_regression"
BINARY_FILES = "binary"
REG_PARAM = 0.3
ELASTIC_NET = 0.8
TREE_SPLIT_SEED = 42
TREE_TRAIN_RATIO = 0.7


def parsed_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_lines(read_table(spark, data_dir, "libsvm_lines"))


def libsvm_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw lines; write examples and quarantined lines below ``out_dir``; return the examples."""
    out_dir = out_dir or run_path(spark, "libsvm_load")
    examples, quarantine = parsed_examples(spark, data_dir)
    write_table(examples, f"{out_dir}/examples")
    write_table(quarantine, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/examples").select(
        "line_id", "file_name", "label", "size", "indices", "values"
    )


def libsvm_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed sparse lines with file, line number and reason."""
    return parsed_examples(spark, data_dir)[1]


@dataclass
class Examples:
    rows: DataFrame        # line_id, label, features
    num_features: int

    def names(self) -> list[str]:
        return [f"x{i + 1}" for i in range(self.num_features)]


def examples_of(spark: SparkSession, data_dir: str, prefix: str) -> Examples:
    """Valid examples of files whose name starts with ``prefix``, as feature vectors.

    They are parsed and written once for an input; all models read them from there.
    """
    lines = read_table(spark, data_dir, "libsvm_lines")
    parsed = parse_lines(lines)[0].where(F.col("file_name").startswith(prefix))
    path = kept("examples", lines, prefix, lambda path: write_examples(parsed, path))
    rows = read_examples(spark, path)
    first = rows.first()
    return Examples(rows, first["features"].size if first else 0)


@dataclass
class LinearFit:
    examples: Examples
    model: LinearRegressionModel


def fit_linear(spark: SparkSession, data_dir: str, solver: str = "normal") -> LinearFit:
    """Elastic-net least squares (lambda 0.3, alpha 0.8) on standardised features, run to convergence.

    The ``normal`` solver reads the data once to build the Gram matrix and
    minimises the elastic-net objective on it at the driver, so its cost does
    not grow with the number of optimiser iterations; ``l-bfgs`` makes one pass
    per iteration and records the objective history.
    """
    ex = examples_of(spark, data_dir, LINEAR_FILES)
    rows = cached = ex.rows.persist()
    try:
        model = LinearRegression(
            featuresCol="features", labelCol="label", regParam=REG_PARAM, elasticNetParam=ELASTIC_NET,
            maxIter=500, tol=1e-12, standardization=True, solver=solver,
        ).fit(rows)
    finally:
        cached.unpersist()
    return LinearFit(ex, model)


def kept_linear(spark: SparkSession, data_dir: str) -> str:
    """Folder of the elastic-net model (``model``), its coefficients and its metrics."""

    def fit(path: str) -> None:
        fitted = fit_linear(spark, data_dir)
        s = fitted.model.summary
        metrics = [(int(s.numInstances), float(s.rootMeanSquaredError), float(s.r2))]
        fitted.model.write().save(f"{path}/model")
        coefficient_rows(spark, fitted.examples.names(), fitted.model.coefficients, fitted.model.intercept).coalesce(1).write.parquet(f"{path}/coefficients")
        spark.createDataFrame(metrics, "n bigint, rmse double, r2 double").coalesce(1).write.parquet(f"{path}/metrics")

    return kept("linear", read_table(spark, data_dir, "libsvm_lines"), (LINEAR_FILES, REG_PARAM, ELASTIC_NET), fit)


def linreg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{kept_linear(spark, data_dir)}/coefficients")


def linreg_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, RMSE and R-squared of the elastic-net fit."""
    return spark.read.parquet(f"{kept_linear(spark, data_dir)}/metrics")


def linreg_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training line: label, prediction and residual of the elastic-net fit."""
    model = LinearRegressionModel.load(f"{kept_linear(spark, data_dir)}/model")
    scored = model.transform(examples_of(spark, data_dir, LINEAR_FILES).rows)
    return scored.select("line_id", "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual"))


def linreg_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective value per optimiser iteration (the first entry is the starting point)."""
    s = fit_linear(spark, data_dir, solver="l-bfgs").model.summary
    rows = [(i, float(v), int(s.totalIterations)) for i, v in enumerate(s.objectiveHistory)]
    return spark.createDataFrame(rows, "iteration int, objective double, total_iterations int")


@dataclass
class GlmFit:
    examples: Examples
    model: GeneralizedLinearRegressionModel

    def release(self) -> None:
        self.examples.rows.unpersist()


def fit_glm(spark: SparkSession, data_dir: str) -> GlmFit:
    """Gaussian, identity-link linear model with an L2 penalty of 0.3 (solved by weighted least squares).

    The examples stay persisted with the model: its summary statistics are
    computed lazily, one pass each.  Call :meth:`GlmFit.release` when done.
    """
    ex = examples_of(spark, data_dir, LINEAR_FILES)
    rows = ex.rows.persist()
    model = GeneralizedLinearRegression(
        featuresCol="features", labelCol="label", family="gaussian", link="identity",
        maxIter=10, regParam=REG_PARAM,
    ).fit(rows)
    return GlmFit(Examples(rows, ex.num_features), model)


def kept_glm(spark: SparkSession, data_dir: str) -> str:
    """Folder of the Gaussian model (``model``), its coefficients, fit statistics and inference per term."""

    def fit(path: str) -> None:
        fitted = fit_glm(spark, data_dir)
        s = fitted.model.summary
        names = fitted.examples.names()
        stats = (
            float(s.dispersion), float(s.nullDeviance), int(s.residualDegreeOfFreedomNull),
            float(s.deviance), int(s.residualDegreeOfFreedom), float(s.aic),
        )
        terms = [
            (n, float(se), float(t), float(p))
            for n, se, t, p in zip([*names, "intercept"], s.coefficientStandardErrors, s.tValues, s.pValues)
        ]
        fitted.release()
        tables = {
            "coefficients": coefficient_rows(spark, names, fitted.model.coefficients, fitted.model.intercept),
            "stats": spark.createDataFrame(
                [stats], "dispersion double, null_deviance double, dof_null bigint, deviance double, dof bigint, aic double"
            ),
            "inference": spark.createDataFrame(terms, "term string, std_error double, t_value double, p_value double"),
        }
        fitted.model.write().save(f"{path}/model")
        for name, table in tables.items():
            table.coalesce(1).write.parquet(f"{path}/{name}")

    return kept("gaussian", read_table(spark, data_dir, "libsvm_lines"), (LINEAR_FILES, REG_PARAM), fit)


def glm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{kept_glm(spark, data_dir)}/coefficients")


def glm_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispersion, deviances, residual degrees of freedom and AIC of the Gaussian model."""
    return spark.read.parquet(f"{kept_glm(spark, data_dir)}/stats")


def glm_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard error, t value and p value per term, intercept last."""
    return spark.read.parquet(f"{kept_glm(spark, data_dir)}/inference")


def glm_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training line, the deviance residual (label minus prediction for this family and link)."""
    model = GeneralizedLinearRegressionModel.load(f"{kept_glm(spark, data_dir)}/model")
    scored = model.transform(examples_of(spark, data_dir, LINEAR_FILES).rows)
    return scored.select("line_id", (F.col("label") - F.col("prediction")).alias("residual"))


@dataclass
class TreeFit:
    model: PipelineModel
    predictions: DataFrame
    test_rmse: float


def fit_tree(spark: SparkSession, data_dir: str) -> TreeFit:
    """Regression tree on indexed features of the binary files, on a seeded hash split of the lines.

    Slots with at most 4 distinct training values are treated as categorical;
    variance impurity, depth 5, 32 bins. The tree keeps a number for every slot of
    a line, so the lines of a small file can be large then: they are spread first.
    """
    ex = examples_of(spark, data_dir, BINARY_FILES)
    spread = ex.rows.repartition(fit_partitions(spark, ex.rows.count(), ex.num_features))
    is_train = in_training(TREE_SPLIT_SEED, "line_id", TREE_TRAIN_RATIO)
    rows = cached = spread.persist()
    train = rows.where(is_train)
    model = Pipeline(stages=[
        VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=4, handleInvalid="keep"),
        DecisionTreeRegressor(featuresCol="indexed", labelCol="label", impurity="variance",
                              maxDepth=5, maxBins=32, seed=TREE_SPLIT_SEED),
    ]).fit(train)
    scored = model.transform(rows.where(~is_train)).select("line_id", "label", "prediction")
    err = scored.agg(rmse()).first()[0]
    cached.unpersist()
    return TreeFit(model, scored, float(err) if err is not None else float("nan"))


def kept_tree(spark: SparkSession, data_dir: str) -> str:
    """Folder of the regression tree (``model``) and its held-out predictions."""

    def fit(path: str) -> None:
        fitted = fit_tree(spark, data_dir)
        fitted.model.write().save(f"{path}/model")
        fitted.predictions.write.parquet(f"{path}/predictions")

    return kept("regression-tree", read_table(spark, data_dir, "libsvm_lines"), (BINARY_FILES, TREE_SPLIT_SEED, TREE_TRAIN_RATIO), fit)


def tree_regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the regression tree next to the deviation of the test labels."""
    return tree_regression(spark, data_dir).agg(
        F.count(F.lit(1)).alias("test_rows"), F.coalesce(rmse(), F.lit(float("nan"))).alias("rmse"),
        F.coalesce(F.stddev_pop("label"), F.lit(0.0)).alias("label_stddev"),
    )


def tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the regression tree."""
    return spark.read.parquet(f"{kept_tree(spark, data_dir)}/predictions")


# Equivalent SQL (DuckDB): the parsed examples.
LIBSVM_LOAD_SQL = r"""
WITH t AS (
  SELECT line_id, file_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM libsvm_lines),
k AS (
  SELECT line_id, file_name, string_split_regex(s, ' +') AS tok FROM t
  WHERE s <> '' AND NOT starts_with(s, '#')),
p AS (
  SELECT line_id, file_name, tok[1] AS lab, tok[2:] AS pairs FROM k),
q AS (
  SELECT *, list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
         list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
  FROM p),
v AS (
  SELECT * FROM q
  WHERE regexp_full_match(lab, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
    AND len(list_filter(pairs, lambda x: NOT regexp_full_match(x, '\d+:[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'))) = 0
    AND len(list_filter(idx, lambda i: i IS NULL OR i < 1)) = 0
    AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx))
SELECT line_id, file_name, lab::DOUBLE AS label,
       coalesce(max(idx[-1]) OVER (PARTITION BY file_name), 0)::INTEGER AS size,
       list_transform(idx, lambda i: i - 1) AS indices, vals AS "values"
FROM v
"""
