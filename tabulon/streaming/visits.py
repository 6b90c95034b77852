"""Streaming visit jobs: exactly-once ingest, and hourly click windows with late events set aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.dates import hour_start, wall_instant, wall_micros
from tabulon.operators.versions import earliest_by
from tabulon.sources.tables import SITE_VISITS
from tabulon.session import path_exists
from tabulon.streaming.common import run_available

_PAYLOAD = [c for c in SITE_VISITS.fieldNames() if c not in ("visit_id", "logged_at")]
LATE_AFTER = "6 hours"
LATE_AFTER_SECONDS = 6 * 3600


def visit_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visit rows from Parquet files landing in ``landing_dir``, in landing order, with the declared schema."""
    reader = spark.readStream.schema(SITE_VISITS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def append_new_visits(spark: SparkSession, batch: DataFrame, target_dir: str, ties: Sequence[str] = _PAYLOAD) -> None:
    """Append the visits of one micro-batch that the target does not hold yet.

    Within the batch each visit keeps its earliest delivery; ``ties`` order deliveries
    that arrived at the same time.  Visits already in
    the target are removed with an anti-join on ``visit_id``; the lookup reads
    only the ``visit_id`` column, limited to the batch's id range so Parquet
    statistics skip unrelated row groups.  Replaying a batch after a failure
    therefore appends nothing twice.
    """
    first = earliest_by(batch.where(F.col("visit_id").isNotNull()), "visit_id", "logged_at", ties).persist()
    try:
        bounds = first.agg(F.min("visit_id").alias("lo"), F.max("visit_id").alias("hi")).first()
        if bounds["lo"] is None:
            return
        fresh = first
        if path_exists(spark, target_dir):
            seen = spark.read.schema(T.StructType([T.StructField("visit_id", T.LongType())])).parquet(
                target_dir
            ).where(F.col("visit_id").between(bounds["lo"], bounds["hi"]))
            fresh = first.join(seen, "visit_id", "left_anti")
        out = fresh.select(*SITE_VISITS.fieldNames()).withColumn("visit_date", F.to_date("ts"))
        out.hint("rebalance", "visit_date").write.mode("append").partitionBy("visit_date").parquet(target_dir)
    finally:
        first.unpersist()


def ingest_visits(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, ties: Sequence[str] = _PAYLOAD,
) -> None:
    """Process every visit file landed so far into ``target_dir``, each visit exactly once."""
    stream = visit_stream(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, _batch_id: append_new_visits(spark, batch, target_dir, ties)
    )
    run_available(writer)


def read_ingested(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ingested visit table, in the raw column order."""
    return spark.read.schema(SITE_VISITS).parquet(target_dir).select(*SITE_VISITS.fieldNames())


def is_late(delay_seconds: int = LATE_AFTER_SECONDS) -> F.Column:
    """A delivery is late when it arrived more than ``delay_seconds`` after its event time."""
    return (wall_micros("logged_at") - wall_micros("ts")) > F.lit(delay_seconds * 1_000_000)


INGESTED_SCHEMA = T.StructType(SITE_VISITS.fields + [T.StructField("visit_date", T.DateType(), True)])


def ingested_stream(spark: SparkSession, visits_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ingested visit table (one row per visit, its earliest delivery) read as a stream."""
    reader = spark.readStream.schema(INGESTED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(visits_dir)


def _window_counts(visits: DataFrame) -> DataFrame:
    return visits.agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("clicked_on_ad") == 1).alias("clicks")
    )


def hourly_click_windows(visits: DataFrame) -> DataFrame:
    """Hourly event-time windows of on-time visits from a stream of distinct visits.

    Each visit arrives once, as its earliest delivery (see :func:`ingest_visits`),
    so nothing is deduplicated here.  The watermark trails the largest event
    time by the lateness bound; a counted visit arrives at most that long after
    its event, so none is ever behind the watermark, and each window is emitted
    once, when the watermark passes its end.  Event time is the wall-clock
    ``ts`` taken as an instant in UTC, so windows are whole wall-clock hours
    under any session time zone.
    """
    on_time = (
        visits.withColumn("_event", wall_instant("ts"))
        .withWatermark("_event", LATE_AFTER)
        .where(~is_late())
    )
    counts = on_time.groupBy(F.window("_event", "1 hour").alias("w")).agg(
        F.min(hour_start("ts")).alias("window_start"),
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("clicked_on_ad") == 1).alias("clicks"),
    )
    return counts.select(
        "window_start", "visits", "clicks", (F.col("clicks") / F.col("visits")).alias("click_rate")
    )


def stream_hourly_clicks(
    spark: SparkSession, visits_dir: str, target_dir: str, late_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process newly ingested visits: closed hourly windows to ``target_dir``, late visits to ``late_dir``.

    Two queries share the source, so that its date folders are listed once to
    define it; each has its own checkpoint below ``checkpoint_dir`` and an
    exactly-once file sink.
    """
    visits = ingested_stream(spark, visits_dir, max_files_per_trigger)
    windows = hourly_click_windows(visits)
    run_available(
        windows.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/windows")
        .foreachBatch(lambda batch, _batch_id: append_new_windows(spark, batch, target_dir))
    )
    late = visits.where(is_late()).drop("visit_date")
    run_available(
        late.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/late").option("path", late_dir)
    )


def append_new_windows(spark: SparkSession, windows: DataFrame, target_dir: str) -> None:
    """Append closed windows the target does not hold yet, so a replayed batch adds nothing twice."""
    fresh = windows
    if path_exists(spark, target_dir):
        fresh = windows.join(read_hourly(spark, target_dir).select("window_start"), "window_start", "left_anti")
    fresh.select(*HOURLY_SCHEMA.fieldNames()).write.mode("append").parquet(target_dir)


def close_open_windows(spark: SparkSession, visits_dir: str, target_dir: str) -> None:
    """At the end of the input, append the windows the stream has not closed yet.

    A streaming window closes only when later events move the watermark past
    it, so the last windows of a finished input stay open.  This appends every
    on-time window that starts after the last emitted one, computed in batch
    from the ingested visits of that day and later ones; running it again
    appends nothing.
    """
    last = read_hourly(spark, target_dir).agg(F.max("window_start")).first()[0] if path_exists(
        spark, target_dir
    ) else None
    visits = spark.read.schema(INGESTED_SCHEMA).parquet(visits_dir).where(~is_late())
    pending = visits.withColumn("window_start", hour_start("ts"))
    if last is not None:
        pending = pending.where(
            (F.col("visit_date") >= F.lit(last.date()))
            & (F.col("window_start") > F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz"))
        )
    counts = _window_counts(pending.groupBy("window_start"))
    append_new_windows(
        spark,
        counts.select("window_start", "visits", "clicks", (F.col("clicks") / F.col("visits")).alias("click_rate")),
        target_dir,
    )


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("visits", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("click_rate", T.DoubleType()),
])


def read_hourly(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(target_dir)
