"""Hold-out tuning of an estimator over a grid, reported one row per candidate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession


@dataclass
class HoldoutResult:
    best_model: Model          # the best candidate refitted on all rows given
    scores: list[tuple[dict[str, object], float]]
    best_index: int

    def score_rows(self, spark: SparkSession, columns: list[tuple[str, str]], metric: str) -> DataFrame:
        """One row per candidate: its settings (``columns`` maps param name to SQL type), the metric, ``is_best``."""
        schema = ", ".join([f"{n} {t}" for n, t in columns] + [f"{metric} double", "is_best boolean"])
        rows = [
            tuple(settings[n] for n, _ in columns) + (float(score), i == self.best_index)
            for i, (settings, score) in enumerate(self.scores)
        ]
        return spark.createDataFrame(rows, schema)


def tune_holdout(
    estimator: Estimator,
    grid: list[dict[Param, object]],
    evaluator: Evaluator,
    train: DataFrame,
    train_ratio: float = 0.8,
    seed: int = 7,
    parallelism: int = 4,
) -> HoldoutResult:
    """Fit every candidate on ``train_ratio`` of ``train``, score it on the rest, refit the best.

    Candidates are fitted ``parallelism`` at a time.  Lower is better when the
    evaluator says so (RMSE), higher otherwise.
    """
    tvs = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        trainRatio=train_ratio,
        seed=seed,
        parallelism=parallelism,
    )
    fitted = tvs.fit(train)
    metrics = list(fitted.validationMetrics)
    larger = evaluator.isLargerBetter()
    best = max(range(len(metrics)), key=lambda i: metrics[i]) if larger else min(
        range(len(metrics)), key=lambda i: metrics[i]
    )
    scores = [({p.name: v for p, v in pm.items()}, m) for pm, m in zip(grid, metrics)]
    return HoldoutResult(best_model=fitted.bestModel, scores=scores, best_index=best)
