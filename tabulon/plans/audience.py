"""Who comes back to the site, and which ad words go with clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.text import words
from tabulon.operators.skew import written
from tabulon.operators.versions import earliest_by
from tabulon.plans.visits import raw_visits


def retention(visits: DataFrame) -> DataFrame:
    """For each week of first visit, how many of its visitors came in each week since, empty weeks included.

    A visitor is one row with its distinct weeks before anything else happens, which
    every task begins on its own, so it doesn't matter how often a visitor comes.
    Weeks begin on Monday.
    """
    week = F.to_date(F.date_trunc("week", "ts"))
    visitors = visits.groupBy("visitor_id").agg(F.collect_set(week).alias("weeks"))
    came = visitors.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    active = came.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct(F.datediff("week", "cohort_week") / 7, "active"))).alias("active"), F.max("week").alias("last")
    )
    last = cohorts.agg(F.max("last")).first()[0]
    since = F.sequence(F.lit(0), F.floor(F.datediff(F.lit(last), "cohort_week") / 7).cast("int"))
    grid = cohorts.select("cohort_week", "active", F.explode(since).alias("weeks_since"))
    size, count = F.element_at("active", F.lit(0.0)), F.coalesce(F.try_element_at("active", F.col("weeks_since").cast("double")), F.lit(0))
    return grid.select("cohort_week", "weeks_since", size.alias("visitors"), count.alias("active"), (count / size).alias("share"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of first visit, the visitors who come back in each later week."""
    return retention(earliest_by(raw_visits(spark, data_dir), "visit_id", "logged_at", ["ts", "visitor_id"]))


def topic_word_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, clicks and click rate per word of the ad topic lines, next to the rate of all visits.

    Words are compared in lower case and count once per visit.
    """
    visits = earliest_by(raw_visits(spark, data_dir), "visit_id", "logged_at", ["ts", "ad_topic_line", "clicked_on_ad"])
    clicked = (F.col("clicked_on_ad") == 1).cast("int")
    usual = visits.agg(F.avg(F.coalesce(clicked, F.lit(0)))).first()[0]
    said = visits.select(clicked.alias("clicked"), F.explode(F.array_distinct(words(F.lower("ad_topic_line")))).alias("word"))
    counts = said.groupBy("word").agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("clicked") == 1).alias("clicks"))
    rate = F.col("clicks") / F.col("visits")
    return counts.select("word", "visits", "clicks", rate.alias("click_rate"), F.try_divide(rate, F.lit(usual)).alias("lift"))


#: Deviations below the expected clicks from which a visitor is taken for a crawler.
CRAWLER_SCORE = -5


def visitor_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor its distinct visits and clicks, with the clicks expected at everyone's rate and the deviation from them."""
    visits = earliest_by(raw_visits(spark, data_dir), "visit_id", "logged_at", ["ts", "visitor_id", "clicked_on_ad"])
    counts = visits.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("clicked_on_ad") == 1).alias("clicks"))
    counts = written(counts, "visitors")
    rate = counts.agg(F.try_divide(F.sum("clicks"), F.sum("visits"))).first()[0]
    expected = F.col("visits") * F.lit(rate)
    deviation = F.try_divide(F.col("clicks") - expected, F.sqrt(expected * (1 - F.lit(rate))))
    return counts.withColumns({"expected_clicks": expected, "score": F.round(deviation, 6)})


def visits_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors that click far too rarely for their number of visits to be people."""
    return visitor_clicks(spark, data_dir).where(F.col("score") < CRAWLER_SCORE)


def click_rate_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, clicks and click rate of all visitors and of those that aren't taken for crawlers."""
    visitors = visitor_clicks(spark, data_dir).withColumn("listed", F.coalesce(F.col("score") < CRAWLER_SCORE, F.lit(False)))
    whose = F.when(F.col("listed"), F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), F.lit("people")))
    rates = visitors.select("visits", "clicks", F.explode(whose).alias("visitors")).groupBy("visitors").agg(F.sum("visits").alias("visits"), F.sum("clicks").alias("clicks"))
    return rates.withColumn("click_rate", F.col("clicks") / F.col("visits"))


# Equivalent SQL (DuckDB).
VISITOR_CLICKS_SQL = """
WITH v AS (SELECT * FROM site_visits
           QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY logged_at, ts, visitor_id, clicked_on_ad) = 1),
p AS (SELECT avg(CASE WHEN clicked_on_ad = 1 THEN 1.0 ELSE 0.0 END) AS p FROM v),
c AS (SELECT visitor_id, count(*) AS visits, count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks FROM v GROUP BY 1)
SELECT visitor_id, visits, clicks, visits * p AS expected_clicks,
  CASE WHEN p > 0 AND p < 1 THEN round((clicks - visits * p) / sqrt(visits * p * (1 - p)), 6) END AS score
FROM c, p
"""

VISITS_CRAWLERS_SQL = f"SELECT * FROM ({VISITOR_CLICKS_SQL}) WHERE score < {CRAWLER_SCORE}"

CLICK_RATE_WITHOUT_CRAWLERS_SQL = f"""
WITH s AS ({VISITOR_CLICKS_SQL})
SELECT 'all' AS visitors, sum(visits)::BIGINT AS visits, sum(clicks)::BIGINT AS clicks, sum(clicks) / sum(visits) AS click_rate FROM s
UNION ALL
SELECT 'people', sum(visits)::BIGINT, sum(clicks)::BIGINT, sum(clicks) / sum(visits) FROM s WHERE NOT coalesce(score < {CRAWLER_SCORE}, false)
"""

VISITOR_RETENTION_SQL = """
WITH v AS (SELECT * FROM site_visits
           QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY logged_at, ts, visitor_id) = 1),
w AS (SELECT DISTINCT visitor_id, date_trunc('week', ts)::DATE AS week FROM v),
c AS (SELECT *, min(week) OVER (PARTITION BY visitor_id) AS cohort_week FROM w),
s AS (SELECT cohort_week, count(DISTINCT visitor_id) AS visitors FROM c GROUP BY 1),
g AS (SELECT cohort_week, visitors, unnest(range(0, (((SELECT max(week) FROM w) - cohort_week) // 7 + 1)::BIGINT)) AS weeks_since FROM s),
a AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since, count(*) AS active FROM c GROUP BY 1, 2)
SELECT cohort_week, weeks_since::INTEGER AS weeks_since, visitors, coalesce(active, 0) AS active,
       coalesce(active, 0) / visitors AS share
FROM g LEFT JOIN a USING (cohort_week, weeks_since)
"""

TOPIC_WORD_CLICKS_SQL = r"""
WITH v AS (SELECT * FROM site_visits
           QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY logged_at, ts, ad_topic_line, clicked_on_ad) = 1),
u AS (SELECT avg(CASE WHEN clicked_on_ad = 1 THEN 1.0 ELSE 0.0 END) AS usual FROM v),
w AS (SELECT clicked_on_ad, unnest(list_distinct(regexp_split_to_array(lower(ad_topic_line), '\s+'))) AS word FROM v)
SELECT word, count(*) AS visits, count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
  (count(*) FILTER (WHERE clicked_on_ad = 1)) / count(*) AS click_rate,
  (count(*) FILTER (WHERE clicked_on_ad = 1)) / count(*) / nullif((SELECT usual FROM u), 0) AS lift
FROM w WHERE word <> '' GROUP BY word
"""
