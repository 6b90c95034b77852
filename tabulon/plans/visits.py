"""Reports on ad impressions of a web site.

Visits arrive in arrival order and can be delivered more than once, so most
reports first keep each visit's earliest delivery: one shuffle on ``visit_id``,
with Spark's partial group limit keeping one row per visit in every task before
the shuffle.  Reports that group by visitor afterwards rely on map-side partial
aggregation, so the crawler-like visitor holding a large share of all rows is
combined in every task before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.dates import wall_micros
from tabulon.functions.splits import in_training
from tabulon.functions.text import is_palindrome, slice_text, words
from tabulon.models.common import assembler, positive_probability
from tabulon.models.kept import kept
from tabulon.operators.evaluation import accuracy_report, confusion_counts
from tabulon.operators.profiling import record_pairs, schema_report as schema_rows
from tabulon.operators.ranking import first_rows
from tabulon.operators.versions import earliest_by
from tabulon.session import run_path
from tabulon.sources.sinks import read_written, write_table
from tabulon.sources.tables import SITE_VISITS, read_table, table_path

VISIT_COLUMNS = SITE_VISITS.fieldNames()
_PAYLOAD = [c for c in VISIT_COLUMNS if c not in ("visit_id", "logged_at")]

# Features of the click model, in vector order; ``hour`` is derived from ``ts``.
CLICK_FEATURES = ["daily_time_spent", "age", "area_income", "daily_internet_usage", "male", "hour"]
CLICK_SPLIT_SEED = 12345
CLICK_TRAIN_RATIO = 0.7


def raw_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_visits")


def first_deliveries(visits: DataFrame) -> DataFrame:
    """One row per visit: its earliest delivery.

    Ordering by arrival time alone lets each report read only the columns it
    uses (a tie-breaker would have to read them all); two deliveries of a visit
    that arrive at the same instant are treated as the same delivery.
    """
    return earliest_by(visits, "visit_id", "logged_at")


def distinct_visits(spark: SparkSession, data_dir: str, *columns: Column | str) -> DataFrame:
    """One row per visit: its earliest delivery, with all columns or only ``columns``.

    ``columns`` must include ``visit_id`` and ``logged_at``.  They are worked out of
    every delivery before the earliest is chosen, so a long text of which a report
    needs little is neither sorted nor shuffled.
    """
    visits = raw_visits(spark, data_dir)
    return first_deliveries(visits.select(*columns) if columns else visits)


def with_hour(df: DataFrame) -> DataFrame:
    """Adds ``hour``, 0-23, of the event time as stored (no time-zone shift)."""
    return df.withColumn("hour", F.hour("ts"))


VISITS_LOAD_SCHEMA = T.StructType(SITE_VISITS.fields + [T.StructField("hour", T.IntegerType(), True)])


def load_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct visits with their hour, written partitioned by visit date.

    Writes ``<out_dir>`` (replacing an earlier run, so a rerun never duplicates a
    visit) and returns the table as read back.
    """
    out_dir = out_dir or run_path(spark, "visits_load")
    table = with_hour(distinct_visits(spark, data_dir)).withColumn("visit_date", F.to_date("ts"))
    write_table(table, out_dir, ["visit_date"])
    return read_written(spark, out_dir, VISITS_LOAD_SCHEMA)


def visits_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_visits(spark, data_dir)


def visits_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw rows by visit id, then arrival time."""
    order = [F.col("visit_id"), F.col("logged_at")] + [F.col(c) for c in _PAYLOAD]
    return first_rows(raw_visits(spark, data_dir), order, n)


def visit_record_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first visit record (smallest id, earliest delivery) as name and value pairs."""
    order = [F.col("visit_id"), F.col("logged_at")] + [F.col(c) for c in _PAYLOAD]
    first = raw_visits(spark, data_dir).orderBy(*order).limit(1)
    return record_pairs(first)


def schema_report(spark: SparkSession, data_dir: str, table: str = "site_visits") -> DataFrame:
    """Columns of a raw table as stored: position, name, SQL type, nullability."""
    return schema_rows(spark, spark.read.parquet(table_path(data_dir, table)))


def topic_palindromes(spark: SparkSession, data_dir: str, min_length: int = 3) -> DataFrame:
    """Words of ad topic lines that read the same backwards, with how many visits carry them."""
    found = F.filter(F.array_distinct(words("ad_topic_line")), lambda word: is_palindrome(word, min_length))
    v = distinct_visits(spark, data_dir, "visit_id", "logged_at", found.alias("_words"))
    return v.select(F.explode("_words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("visits"))


def topic_slice(spark: SparkSession, data_dir: str, start: int = 2, end: int = 6) -> DataFrame:
    """Characters ``start`` to ``end`` (excluded) of each visit's ad topic line."""
    v = distinct_visits(spark, data_dir)
    return v.select("visit_id", slice_text("ad_topic_line", start, end).alias("slice"))


def click_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, clicks and click rate per hour of the day."""
    v = with_hour(distinct_visits(spark, data_dir))
    agg = v.groupBy("hour").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("clicked_on_ad") == 1).alias("clicks")
    )
    return agg.withColumn("click_rate", F.col("clicks") / F.col("visits"))


def click_rule(df: DataFrame) -> DataFrame:
    """A fixed rule: predict a click for short, light visits; a null measure predicts no click."""
    rule = (F.col("daily_time_spent") < 60) & (F.col("daily_internet_usage") < 180)
    return df.select(
        F.col("clicked_on_ad").alias("label"),
        F.when(rule, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def click_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the fixed click rule against recorded clicks."""
    return confusion_counts(spark, click_rule(distinct_visits(spark, data_dir)), [0, 1])


def click_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error rate of the fixed click rule over all distinct visits."""
    return accuracy_report(click_rule(distinct_visits(spark, data_dir)))


def approx_daily_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct visitors per country and day (HyperLogLog++, relative error ``rsd``).

    Repeated deliveries cannot change a distinct count, so raw rows are used
    and the sketch is merged map-side before the shuffle.
    """
    v = raw_visits(spark, data_dir)
    return v.groupBy("country", F.to_date("ts").alias("visit_date")).agg(
        F.approx_count_distinct("visitor_id", rsd).alias("visitors")
    )


def top_visitors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` visitors with the most distinct visits, with their clicks."""
    per_visitor = distinct_visits(spark, data_dir).groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("clicked_on_ad") == 1).alias("clicks")
    )
    return first_rows(per_visitor, [F.col("visits").desc(), F.col("visitor_id").asc()], k)


def visitor_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor, its distinct countries in order of first visit (ties by smaller visit id)."""
    v = distinct_visits(spark, data_dir)
    firsts = v.groupBy("visitor_id", "country").agg(
        F.min(F.struct("ts", "visit_id")).alias("_first")
    )
    per_visitor = firsts.groupBy("visitor_id").agg(
        F.array_sort(F.collect_list(F.struct("_first", "country"))).alias("_c")
    )
    return per_visitor.select("visitor_id", F.transform("_c", lambda e: e["country"]).alias("countries"))


# --- click model ---------------------------------------------------------------------------


def click_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits with the hour feature, rows with a null feature or label dropped."""
    return examples_from(distinct_visits(spark, data_dir))


def examples_from(visits: DataFrame) -> DataFrame:
    v = with_hour(visits)
    cols = ["visit_id"] + CLICK_FEATURES + ["clicked_on_ad"]
    return v.select(*cols).dropna(how="any", subset=cols).withColumn(
        "label", F.col("clicked_on_ad").cast("double")
    )


@dataclass
class ClickModel:
    model: PipelineModel
    predictions: DataFrame


def click_pipeline() -> Pipeline:
    return Pipeline(stages=[
        assembler(CLICK_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, threshold=0.5),
    ])


def fit_click_model(spark: SparkSession, data_dir: str) -> ClickModel:
    """Logistic model of clicks, trained on a seeded hash split of the visits.

    The fitted pipeline scores any table with the feature columns.  Training
    rows are persisted for the optimiser's passes and released afterwards.
    """
    examples = click_examples(spark, data_dir)
    is_train = in_training(CLICK_SPLIT_SEED, "visit_id", CLICK_TRAIN_RATIO)
    train = cached = examples.where(is_train).persist()
    test = examples.where(~is_train)
    try:
        model = click_pipeline().fit(train)
    finally:
        cached.unpersist()
    scored = model.transform(test).select(
        "visit_id",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        positive_probability().alias("probability"),
    )
    return ClickModel(model, scored)


def kept_click_model(spark: SparkSession, data_dir: str) -> str:
    """Folder of the fitted click model (``model``), which scores other visits, and its held-out predictions."""

    def fit(path: str) -> None:
        fitted = fit_click_model(spark, data_dir)
        fitted.model.write().save(f"{path}/model")
        fitted.predictions.write.parquet(f"{path}/predictions")

    return kept("clicks", raw_visits(spark, data_dir), (CLICK_FEATURES, CLICK_SPLIT_SEED, CLICK_TRAIN_RATIO), fit)


def click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out click predictions of the logistic click model."""
    return spark.read.parquet(f"{kept_click_model(spark, data_dir)}/predictions")


def click_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the logistic click model on the held-out visits."""
    return confusion_counts(spark, click_model(spark, data_dir), [0, 1])


def click_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and error rate of the logistic click model."""
    return accuracy_report(click_model(spark, data_dir))


LATE_AFTER_SECONDS = 6 * 3600


def visits_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose earliest delivery arrived more than six hours after the event, with the delay."""
    v = distinct_visits(spark, data_dir)
    delay = wall_micros("logged_at") - wall_micros("ts")
    return v.where(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)).select(
        "visit_id", "visitor_id", "ts", "logged_at", (delay / F.lit(1_000_000.0)).alias("delay_seconds")
    )


SESSION_GAP_SECONDS = 30 * 60


def sessions(visits: DataFrame) -> DataFrame:
    """Each visitor's distinct visits, cut where more than half an hour passes between two of them.

    Visits in the same half hour of the clock always share a session, so they are
    combined first, in every task; what is put in order per visitor afterwards is
    48 rows a day at most, however often the visitor comes. Visits without a time
    make one session without times per visitor.
    """
    gap = F.lit(SESSION_GAP_SECONDS * 1_000_000)
    half_hours = visits.groupBy("visitor_id", F.floor(wall_micros("ts") / gap).alias("half_hour")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"),
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("clicked_on_ad") == 1).alias("clicks"),
    )
    by_time = Window.partitionBy("visitor_id").orderBy("half_hour")
    pause = wall_micros("first") - F.lag(wall_micros("last")).over(by_time)
    begins = F.coalesce(pause > gap, F.lit(True))
    numbered = half_hours.withColumn("begins", begins).withColumn("session", F.count_if("begins").over(by_time))
    return (
        numbered.groupBy("visitor_id", "session")
        .agg(
            F.min("first").alias("session_start"), F.max("last").alias("session_end"),
            F.sum("visits").alias("visits"), F.sum("clicks").alias("clicks"),
        )
        .select(
            "visitor_id", "session_start", "session_end",
            ((wall_micros("session_end") - wall_micros("session_start")) / F.lit(1_000_000.0)).alias("duration_seconds"),
            "visits", "clicks",
        )
    )


def visits_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each visitor with their duration, visits and clicks."""
    visits = earliest_by(raw_visits(spark, data_dir), "visit_id", "logged_at", ["ts", "visitor_id", "clicked_on_ad"])
    return sessions(visits)


# Equivalent SQL (DuckDB) for the exact reports above.
DISTINCT_VISITS_SQL = """
    SELECT * FROM site_visits
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY logged_at, visitor_id, ts,
        daily_time_spent, age, area_income, daily_internet_usage, ad_topic_line, city, country,
        male, clicked_on_ad) = 1
"""

VISITS_LOAD_SQL = f"""
WITH v AS ({DISTINCT_VISITS_SQL})
SELECT *, hour(ts)::INTEGER AS hour FROM v
"""

VISITS_PREVIEW_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY visit_id, logged_at, visitor_id, ts, daily_time_spent, age,
      area_income, daily_internet_usage, ad_topic_line, city, country, male, clicked_on_ad)::INTEGER
      AS rank, *
  FROM site_visits) WHERE rank <= 20
"""

SCHEMA_REPORT_SQL = """
SELECT (row_number() OVER ())::INTEGER AS position, column_name,
  CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END
    AS data_type,
  true AS nullable
FROM (DESCRIBE site_visits)
"""

TOPIC_PALINDROMES_SQL = f"""
WITH v AS ({DISTINCT_VISITS_SQL}),
w AS (SELECT DISTINCT visit_id, unnest(regexp_split_to_array(ad_topic_line, '\\s+')) AS word FROM v)
SELECT word, count(*) AS visits FROM w
WHERE length(word) >= 3 AND word = reverse(word) GROUP BY word
"""

TOPIC_SLICE_SQL = f"""
WITH v AS ({DISTINCT_VISITS_SQL})
SELECT visit_id, substring(ad_topic_line, 3, 4) AS slice FROM v
"""

CLICK_RATE_BY_HOUR_SQL = f"""
WITH v AS ({DISTINCT_VISITS_SQL})
SELECT hour(ts)::INTEGER AS hour, count(*) AS visits,
       count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
       (count(*) FILTER (WHERE clicked_on_ad = 1)) / count(*) AS click_rate
FROM v GROUP BY 1
"""

_RULE_SQL = f"""
    SELECT clicked_on_ad AS label,
      CASE WHEN daily_time_spent < 60 AND daily_internet_usage < 180 THEN 1 ELSE 0 END AS prediction
    FROM ({DISTINCT_VISITS_SQL})
"""

CLICK_RULE_CONFUSION_SQL = f"""
WITH p AS ({_RULE_SQL}),
g AS (SELECT a.l AS label, b.p AS prediction FROM (VALUES (0), (1)) a(l), (VALUES (0), (1)) b(p))
SELECT coalesce(g.label, c.label)::INTEGER AS label, coalesce(g.prediction, c.prediction)::INTEGER AS prediction,
       coalesce(c.rows, 0) AS rows
FROM g FULL JOIN (SELECT label, prediction, count(*) AS rows FROM p GROUP BY 1, 2) c
  ON g.label = c.label AND g.prediction = c.prediction
"""

CLICK_RULE_ACCURACY_SQL = f"""
WITH p AS ({_RULE_SQL})
SELECT count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS error_rate
FROM p
"""

TOP_VISITORS_SQL = f"""
WITH v AS ({DISTINCT_VISITS_SQL}),
c AS (SELECT visitor_id, count(*) AS visits, count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks
      FROM v GROUP BY 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY visits DESC, visitor_id)::INTEGER AS rank, visitor_id, visits, clicks
  FROM c) WHERE rank <= 20
"""

VISITOR_COUNTRIES_SQL = f"""
WITH v AS ({DISTINCT_VISITS_SQL}),
f AS (SELECT visitor_id, country, min((ts, visit_id)) AS first FROM v GROUP BY 1, 2)
SELECT visitor_id, list(country ORDER BY first) AS countries FROM f GROUP BY 1
"""

VISITS_LATE_SQL = f"""
WITH v AS ({DISTINCT_VISITS_SQL})
SELECT visit_id, visitor_id, ts, logged_at, (epoch_us(logged_at) - epoch_us(ts)) / 1000000.0 AS delay_seconds
FROM v WHERE epoch_us(logged_at) - epoch_us(ts) > 21600000000
"""

VISITS_SESSIONS_SQL = """
WITH v AS (
  SELECT * FROM site_visits
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY logged_at,
      ts NULLS FIRST, visitor_id NULLS FIRST, clicked_on_ad NULLS FIRST) = 1),
b AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS begins FROM v
      WINDOW w AS (PARTITION BY visitor_id ORDER BY ts)),
s AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY visitor_id ORDER BY ts) AS session FROM b)
SELECT visitor_id, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS duration_seconds,
       count(*) AS visits, count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks
FROM s GROUP BY visitor_id, session
"""
