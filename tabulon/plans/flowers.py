"""Flower measurements: loading, species label indexing and a species network."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.models.common import assembler
from tabulon.models.kept import kept
from tabulon.session import run_path
from tabulon.sources.sinks import read_written, write_table
from tabulon.sources.tables import FLOWERS, read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
NETWORK_SEED = 1234


def raw_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flowers")


def normalize_species(c: F.Column) -> F.Column:
    """Species text trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def split_flowers(flowers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(complete rows with normalised species, rows set aside with a ``reason``).

    Identical rows are real repeated measurements and all stay.  When the input
    came from text, records with the wrong number of fields carry their raw
    text in ``_corrupt_record`` and are set aside too.
    """
    missing = F.lit(False)
    for m in MEASURES:
        missing = missing | F.col(m).isNull()
    reason = F.when(missing, F.lit("missing measurement"))
    if "_corrupt_record" in flowers.columns:
        reason = F.when(F.col("_corrupt_record").isNotNull(), F.lit("not five fields")).otherwise(reason)
    marked = flowers.withColumn("reason", reason)
    clean = marked.where(F.col("reason").isNull()).select(
        *MEASURES, normalize_species(F.col("species")).alias("species")
    )
    return clean, marked.where(F.col("reason").isNotNull())


def read_flowers_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless delimited flower records, read by position with the declared schema.

    A record with more or fewer than five fields keeps its text in ``_corrupt_record``.
    """
    schema = T.StructType(FLOWERS.fields + [T.StructField("_corrupt_record", T.StringType(), True)])
    return (
        spark.read.schema(schema).option("sep", sep).option("header", False)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record").csv(path)
    )


def load_flowers(spark: SparkSession, flowers: DataFrame, out_dir: str) -> DataFrame:
    """Write complete rows and the set-aside rows below ``out_dir``; return the complete rows."""
    clean, quarantine = split_flowers(flowers)
    write_table(clean, f"{out_dir}/clean")
    write_table(quarantine, f"{out_dir}/quarantine")
    return read_written(spark, f"{out_dir}/clean", FLOWERS)


def flowers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_flowers(spark, raw_flowers(spark, data_dir), run_path(spark, "flowers_load"))


def flowers_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flower rows set aside by the load, with the reason."""
    return split_flowers(raw_flowers(spark, data_dir))[1]


def complete_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_flowers(raw_flowers(spark, data_dir))[0]


def species_indexer(df: DataFrame, column: str = "species", output: str = "label") -> StringIndexerModel:
    """Labels indexed most frequent first, ties in label order."""
    return StringIndexer(inputCol=column, outputCol=output, stringOrderType="frequencyDesc").fit(df)


def species_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each species label exactly as stored, its row count and its index."""
    flowers = raw_flowers(spark, data_dir)
    indexer = species_indexer(flowers, output="species_index")
    counts = flowers.groupBy("species").agg(F.count(F.lit(1)).alias("rows"))
    return indexer.transform(counts).select("species", "rows", "species_index")


def species_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stand-in predictions ``(index + 1) mod k`` back to species labels."""
    flowers = complete_flowers(spark, data_dir)
    indexer = species_indexer(flowers)
    k = len(indexer.labels)
    predicted = indexer.transform(flowers).withColumn("predicted_index", (F.col("label") + 1) % k)
    decoder = IndexToString(inputCol="predicted_index", outputCol="predicted_species", labels=indexer.labels)
    grouped = predicted.groupBy("species", "predicted_index").agg(F.count(F.lit(1)).alias("rows"))
    return decoder.transform(grouped).select("species", "predicted_index", "predicted_species", "rows")


@dataclass
class SpeciesNetwork:
    model: PipelineModel   # indexer, assembler, network and decoder: scores new flowers
    test_rows: int
    accuracy: float


def fit_species_network(spark: SparkSession, data_dir: str) -> SpeciesNetwork:
    """A 4-5-4-k network on a seeded random 60/40 split; accuracy on the 40%."""
    flowers = complete_flowers(spark, data_dir)
    train, test = flowers.randomSplit([0.6, 0.4], seed=NETWORK_SEED)
    train = cached = train.persist()
    try:
        labels = species_indexer(train)
        model = Pipeline(stages=[
            labels,
            assembler(MEASURES),
            MultilayerPerceptronClassifier(
                featuresCol="features", labelCol="label", layers=[4, 5, 4, len(labels.labels)],
                blockSize=128, seed=NETWORK_SEED, maxIter=100,
            ),
            IndexToString(inputCol="prediction", outputCol="predicted_species", labels=labels.labels),
        ]).fit(train)
    finally:
        cached.unpersist()
    scored = model.transform(test.where(F.col("species").isin(labels.labels)))
    row = test.agg(F.count(F.lit(1)).alias("n")).first()
    hits = scored.agg(F.count_if(F.col("species") == F.col("predicted_species"))).first()[0]
    n = int(row["n"])
    return SpeciesNetwork(model, n, (hits / n) if n else float("nan"))


def kept_species_network(spark: SparkSession, data_dir: str) -> str:
    """Folder of the fitted stages (``model``), which score new flowers, and their accuracy."""

    def fit(path: str) -> None:
        fitted = fit_species_network(spark, data_dir)
        fitted.model.write().save(f"{path}/model")
        report = spark.createDataFrame([(fitted.test_rows, float(fitted.accuracy))], "test_rows bigint, accuracy double")
        report.coalesce(1).write.parquet(f"{path}/accuracy")

    return kept("species", raw_flowers(spark, data_dir), NETWORK_SEED, fit)


def species_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows and accuracy of the species network."""
    return spark.read.parquet(f"{kept_species_network(spark, data_dir)}/accuracy")


# Equivalent SQL (DuckDB).
FLOWERS_LOAD_SQL = """
SELECT sepal_length, sepal_width, petal_length, petal_width, lower(trim(species, E' \\t\\n\\r')) AS species
FROM flowers
WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
  AND petal_width IS NOT NULL
"""

SPECIES_INDEX_SQL = """
SELECT species, rows,
       (row_number() OVER (ORDER BY rows DESC, species) - 1)::DOUBLE AS species_index
FROM (SELECT species, count(*) AS rows FROM flowers GROUP BY species)
"""

SPECIES_DECODE_SQL = f"""
WITH f AS ({FLOWERS_LOAD_SQL}),
labels AS (SELECT species, row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS idx
           FROM f GROUP BY species),
k AS (SELECT count(*) AS k FROM labels),
p AS (SELECT f.species, ((l.idx + 1) % k.k)::DOUBLE AS predicted_index FROM f JOIN labels l USING (species), k)
SELECT p.species, p.predicted_index, l2.species AS predicted_species, count(*) AS rows
FROM p JOIN labels l2 ON l2.idx = p.predicted_index
GROUP BY 1, 2, 3
"""

FLOWERS_QUARANTINE_SQL = """
SELECT *, 'missing measurement' AS reason FROM flowers
WHERE sepal_length IS NULL OR sepal_width IS NULL OR petal_length IS NULL OR petal_width IS NULL
"""
