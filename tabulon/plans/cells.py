"""Cell nucleus scans: scaling by standard deviation and principal components.

Both jobs need only model-sized statistics (30 deviations, a 30 x 30 covariance
matrix, 30 x 4 loadings), computed on the executors in one or two passes; the
per-row results are then plain column expressions, so scoring stays inside
generated code with no vector conversion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import PCA, PCAModel, StandardScaler, StandardScalerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.models.common import assembler
from tabulon.models.kept import kept
from tabulon.operators.neighbours import nearest_rows
from tabulon.sources.tables import CELL_FEATURES, CELL_SCANS, read_table
from tabulon.sources.text import check_header_width, read_delimited

COMPONENTS = 4


def scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_scans")


def read_scans_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited scans with a header, after checking the header is as wide as the first record.

    Files whose header leaves out a leading row-number field would otherwise be
    read with every measurement under the wrong name.
    """
    check_header_width(spark, path, sep)
    return read_delimited(spark, path, CELL_SCANS, sep=sep, header=True)


def sample_deviations(df: DataFrame, features: list[str] = CELL_FEATURES) -> list[float]:
    """Sample standard deviation of each feature, from one aggregation."""
    row = df.agg(*[F.stddev_samp(c).alias(c) for c in features]).first()
    return [float(row[c]) if row[c] is not None else 0.0 for c in features]


def scaled_columns(deviations: list[float], features: list[str] = CELL_FEATURES) -> list[F.Column]:
    """Each feature divided by its deviation; 0 where the deviation is 0."""
    return [
        (F.col(c) / F.lit(s)) if s != 0 else F.lit(0.0)
        for c, s in zip(features, deviations)
    ]


def cell_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement divided by its sample deviation, one row per (row_no, feature)."""
    df = scans(spark, data_dir)
    devs = sample_deviations(df)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("feature"), v.cast("double").alias("scaled"))
        for c, v in zip(CELL_FEATURES, scaled_columns(devs))
    ])
    return df.select("row_no", F.inline(pairs))


@dataclass
class Reduction:
    scaler: StandardScalerModel
    pca: PCAModel
    loadings: list[list[float]]        # COMPONENTS vectors of len(CELL_FEATURES), sign-normalised
    explained_variance: list[float]
    projected: DataFrame

    def explained_rows(self, spark: SparkSession) -> DataFrame:
        rows = [(f"pc{i + 1}", float(v)) for i, v in enumerate(self.explained_variance)]
        return spark.createDataFrame(rows, "component string, explained_variance double")


def normalise_sign(vec: list[float], eps: float = 1e-12) -> list[float]:
    """Flip a vector so that its first non-zero entry is positive."""
    for v in vec:
        if abs(v) > eps:
            return vec if v > 0 else [-x for x in vec]
    return vec


def reduce_scans(df: DataFrame, k: int = COMPONENTS) -> Reduction:
    """Scale by sample deviation (no centring), then project on the top ``k`` principal components.

    Loadings are the unit eigenvectors of the sample covariance of the scaled
    features, each signed so its first non-zero entry is positive; the
    projection is not centred.
    """
    vectors = assembler(CELL_FEATURES, "raw").transform(df.select(*CELL_FEATURES))
    scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=False, withStd=True).fit(vectors)
    pca = PCA(k=k, inputCol="scaled", outputCol="pcs").fit(scaler.transform(vectors))
    return project_scans(df, scaler, pca)


def project_scans(df: DataFrame, scaler: StandardScalerModel, pca: PCAModel) -> Reduction:
    """The components of a fitted reduction, and any scans projected on them."""
    k = pca.pc.numCols
    matrix = pca.pc.toArray()  # features x k
    loadings = [normalise_sign([float(x) for x in matrix[:, j]]) for j in range(k)]
    devs = [float(s) for s in scaler.std]
    weights = [[(l[i] / devs[i]) if devs[i] != 0 else 0.0 for i in range(len(CELL_FEATURES))] for l in loadings]
    pcs = [
        sum(F.col(c) * F.lit(w[i]) for i, c in enumerate(CELL_FEATURES)).alias(f"pc{j + 1}")
        for j, w in enumerate(weights)
    ]
    projected = df.select("row_no", *pcs)
    return Reduction(scaler, pca, loadings, [float(v) for v in pca.explainedVariance], projected)


def kept_reduction(spark: SparkSession, data_dir: str) -> Reduction:
    """The reduction of all scans, fitted once for an input."""
    df = scans(spark, data_dir)

    def fit(path: str) -> None:
        fitted = reduce_scans(df)
        fitted.scaler.write().save(f"{path}/scaler")
        fitted.pca.write().save(f"{path}/components")

    path = kept("scan-components", df, COMPONENTS, fit)
    return project_scans(df, StandardScalerModel.load(f"{path}/scaler"), PCAModel.load(f"{path}/components"))


def cell_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scan projected on the top four principal components of its scaled measurements."""
    return kept_reduction(spark, data_dir).projected


def cell_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the scaled measurements' variance explained by each of the top four components."""
    return kept_reduction(spark, data_dir).explained_rows(spark)


def cell_similar_scans(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each scan, the ``k`` other scans nearest to it in the reduced measurements."""
    pcs = [f"pc{i + 1}" for i in range(COMPONENTS)]
    return nearest_rows(cell_reduce(spark, data_dir), "row_no", pcs, k).withColumnRenamed("neighbour", "neighbour_no")


def _stddev_list() -> str:
    return ", ".join(f"stddev_samp({c}) AS {c}" for c in CELL_FEATURES)


# Equivalent SQL (DuckDB): the long table of scaled measurements.
CELL_SCALE_SQL = f"""
WITH s AS (SELECT {_stddev_list()} FROM cell_scans)
SELECT row_no, feature, scaled FROM (
  {" UNION ALL ".join(
      f"SELECT c.row_no, '{f}' AS feature, CASE WHEN s.{f} = 0 THEN 0.0 ELSE c.{f} / s.{f} END AS scaled "
      f"FROM cell_scans c, s" for f in CELL_FEATURES)}
)
"""
