import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F
from tabulon.models.kept import kept
from tabulon.plans import contacts, regression, visits


def test_fits_once_until_the_input_changes(spark, tmp_path):
    fits = []
    source = f"{tmp_path}/rows"

    def fit(path):
        fits.append(path)
        spark.range(1).write.parquet(f"{path}/model")

    def folder(settings=1):
        return kept("test", spark.read.parquet(source), settings, fit, f"{tmp_path}/models")

    spark.range(3).write.parquet(source)
    first = folder()
    assert folder() == first and len(fits) == 1
    assert folder(2) != first and len(fits) == 2
    spark.range(2).write.mode("append").parquet(source)
    assert folder() != first and len(fits) == 3


def test_an_unfinished_fit_is_not_used(spark, tmp_path):
    source = f"{tmp_path}/rows"
    spark.range(3).write.parquet(source)

    def stops(path):
        spark.range(1).write.parquet(f"{path}/model")
        raise RuntimeError("executor lost")

    with pytest.raises(RuntimeError):
        kept("test", spark.read.parquet(source), 1, stops, f"{tmp_path}/models")
    done = []
    kept("test", spark.read.parquet(source), 1, done.append, f"{tmp_path}/models")
    assert len(done) == 1


def test_reports_of_a_model_share_its_fit(spark, sf001, monkeypatch):
    regression.linreg_metrics(spark, sf001)
    regression.glm_fit(spark, sf001)

    def again(*_, **__):
        raise AssertionError("fitted again")

    monkeypatch.setattr(regression, "fit_linear", again)
    monkeypatch.setattr(regression, "fit_glm", again)
    model = LinearRegressionModel.load(f"{regression.kept_linear(spark, sf001)}/model")
    n = regression.linreg_metrics(spark, sf001).first().n
    residuals = regression.linreg_residuals(spark, sf001)
    assert residuals.count() == n and residuals.agg(F.max(F.abs(F.col("label") - F.col("prediction") - F.col("residual")))).first()[0] == 0
    assert regression.linreg_coefficients(spark, sf001).count() == model.numFeatures + 1
    assert regression.glm_inference(spark, sf001).count() == regression.glm_fit(spark, sf001).count()
    assert regression.glm_residuals(spark, sf001).count() == n and regression.glm_fit_stats(spark, sf001).count() == 1
