"""Streaming upsert of price rows: a target table of the latest valid version per ticker and day.

Every batch adds the versions it brought as a folder of its own, and the target
and the quarantine are read from all folders. Nothing is changed in place, so a
stop at any point loses nothing, and a batch that is run again replaces only its
own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.operators.versions import latest_by
from tabulon.plans.prices import invalid_reason
from tabulon.sources.tables import QUOTES
from tabulon.session import path_exists
from tabulon.streaming.common import run_available

_VERSION = T.StructType(QUOTES.fields + [T.StructField("reason", T.StringType(), True)])


def write_batch(batch: DataFrame, batch_id: int, versions_dir: str) -> None:
    """Write the distinct versions of one micro-batch, each with the reason why it is invalid, if it is."""
    versions = batch.withColumn("reason", invalid_reason(batch)).distinct()
    versions.write.mode("overwrite").parquet(f"{versions_dir}/batch={batch_id}")


def upsert_quotes(spark: SparkSession, landing_dir: str, versions_dir: str, checkpoint_dir: str) -> None:
    """Add every price file that has landed since the last call to ``versions_dir``."""
    writer = (
        spark.readStream.schema(QUOTES).parquet(landing_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, versions_dir))
    )
    run_available(writer)


def read_versions(spark: SparkSession, versions_dir: str) -> DataFrame:
    """All versions seen, valid or not; none before the first batch."""
    if not path_exists(spark, versions_dir):
        return spark.createDataFrame([], _VERSION)
    return spark.read.schema(_VERSION).parquet(f"{versions_dir}/batch=*")


def read_target(spark: SparkSession, versions_dir: str) -> DataFrame:
    """The latest version of every ticker and day, if it is valid."""
    latest = latest_by(read_versions(spark, versions_dir), ["ticker", "trade_date"], "loaded_at")
    return latest.where(F.col("reason").isNull()).select(*QUOTES.fieldNames())


def read_quarantine(spark: SparkSession, versions_dir: str) -> DataFrame:
    """Every invalid version seen, once, with the reason."""
    return read_versions(spark, versions_dir).where(F.col("reason").isNotNull()).distinct()
