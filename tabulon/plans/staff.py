"""Cleaning the sales staff table: missing values, maps, nested records and text lines.

Every job here is a single projection or filter over the table (the mean fill
adds one small aggregate), so each runs as one scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.nested import map_of_present, map_upsert
from tabulon.functions.text import decimal_text, text_or_null
from tabulon.session import run_path
from tabulon.sources.sinks import read_written, write_table
from tabulon.sources.tables import SALES_REPS, read_table

# Fill values of the reports below.
MISSING_TEXT = "Missing Data"
MISSING_NAME = "Missing name"
SUBSET_FILLS = {"name": "Empty", "sales": 100.0, "post": "Caja", "item": "Nada", "phone": 0}


def raw_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_reps")


def reps_dropna_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no missing value in any column (a NaN counts as missing)."""
    return raw_reps(spark, data_dir).dropna(how="any")


def reps_dropna_threshold(spark: SparkSession, data_dir: str, threshold: int = 4) -> DataFrame:
    """Rows with at least ``threshold`` non-missing values."""
    return raw_reps(spark, data_dir).dropna(thresh=threshold)


def reps_fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing number filled with zero; text columns untouched."""
    return raw_reps(spark, data_dir).fillna(0)


def reps_fill_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing text value filled with a marker; numbers untouched."""
    return raw_reps(spark, data_dir).fillna(MISSING_TEXT)


def reps_fill_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each named column filled with its own value, cast to the column's type."""
    return fill_nulls(raw_reps(spark, data_dir), SUBSET_FILLS)


def fill_nulls(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Nulls of each named column replaced by its value; other values stay, NaN included."""
    return df.withColumns({c: F.coalesce(c, F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()})


@dataclass
class Cleanup:
    table: DataFrame
    mean_sales: float | None


def clean_reps(spark: SparkSession, reps: DataFrame) -> Cleanup:
    """Missing sales become the mean sale (taken before filling), missing names a fixed text."""
    mean = reps.agg(F.avg("sales")).first()[0]
    fills: dict[str, object] = {"name": MISSING_NAME}
    if mean is not None:
        fills["sales"] = float(mean)
    return Cleanup(reps.fillna(fills), mean)


def reps_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean sale used to fill missing sales, and how many sales were missing."""
    r = raw_reps(spark, data_dir)
    return r.agg(F.avg("sales").alias("mean_sales"), F.count_if(F.col("sales").isNull()).alias("filled"))


def reps_null_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned staff table, written to ``out_dir`` (replacing an earlier run) and read back."""
    out_dir = out_dir or run_path(spark, "reps_null_cleanup")
    cleaned = clean_reps(spark, raw_reps(spark, data_dir))
    write_table(cleaned.table, out_dir)
    return read_written(spark, out_dir, SALES_REPS)


def reps_attribute_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A map of post and item per member, then the phone entry added or replaced."""
    r = raw_reps(spark, data_dir)
    base = map_of_present({"post": F.col("post"), "item": F.col("item")})
    return r.select("rep_id", map_upsert(base, "phone", F.col("phone")).alias("attributes"))


def reps_nested_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """A three-level record per member, and its item read back from the innermost level."""
    r = raw_reps(spark, data_dir)
    record = F.struct(
        F.col("rep_id"),
        F.struct(F.col("name"), F.struct("post", "item").alias("job")).alias("person"),
    )
    nested = r.select("rep_id", record.alias("record"))
    return nested.select("rep_id", "record", F.col("record.person.job.item").alias("item_from_record"))


def reps_sales_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """A text line per member from a template with name, sales and item."""
    r = raw_reps(spark, data_dir)
    line = F.concat(
        text_or_null(F.col("name")), F.lit(" sold "), text_or_null(decimal_text("sales")),
        F.lit(" of "), text_or_null(F.col("item")),
    )
    return r.select("rep_id", line.alias("line"))


# Equivalent SQL (DuckDB).
REPS_DROPNA_ANY_SQL = """
SELECT * FROM sales_reps
WHERE rep_id IS NOT NULL AND name IS NOT NULL AND sales IS NOT NULL AND NOT isnan(sales)
  AND post IS NOT NULL AND item IS NOT NULL AND phone IS NOT NULL
"""

REPS_DROPNA_THRESHOLD_SQL = """
SELECT * FROM sales_reps
WHERE (rep_id IS NOT NULL)::INT + (name IS NOT NULL)::INT
  + (sales IS NOT NULL AND NOT isnan(sales))::INT + (post IS NOT NULL)::INT
  + (item IS NOT NULL)::INT + (phone IS NOT NULL)::INT >= 4
"""

REPS_FILL_NUMERIC_SQL = """
SELECT rep_id, name, CASE WHEN sales IS NULL OR isnan(sales) THEN 0.0 ELSE sales END AS sales,
       post, item, coalesce(phone, 0) AS phone FROM sales_reps
"""

REPS_FILL_STRING_SQL = """
SELECT coalesce(rep_id, 'Missing Data') AS rep_id, coalesce(name, 'Missing Data') AS name, sales,
       coalesce(post, 'Missing Data') AS post, coalesce(item, 'Missing Data') AS item, phone
FROM sales_reps
"""

REPS_FILL_SUBSETS_SQL = """
SELECT rep_id, coalesce(name, 'Empty') AS name,
       coalesce(sales, 100.0) AS sales,
       coalesce(post, 'Caja') AS post, coalesce(item, 'Nada') AS item, coalesce(phone, 0) AS phone
FROM sales_reps
"""

REPS_NULL_CLEANUP_SQL = """
SELECT rep_id, coalesce(name, 'Missing name') AS name,
       coalesce(sales, (SELECT avg(sales) FROM sales_reps)) AS sales, post, item, phone
FROM sales_reps
"""

REPS_ATTRIBUTE_MAP_SQL = """
SELECT rep_id, map_from_entries(list_filter(
    [{'key': 'post', 'value': post}, {'key': 'item', 'value': item},
     {'key': 'phone', 'value': phone::VARCHAR}], lambda e: e.value IS NOT NULL)) AS attributes
FROM sales_reps
"""

REPS_NESTED_ITEM_SQL = """
SELECT rep_id,
       {'rep_id': rep_id, 'person': {'name': name, 'job': {'post': post, 'item': item}}} AS record,
       item AS item_from_record
FROM sales_reps
"""

REPS_SALES_LINE_SQL = """
SELECT rep_id, coalesce(name, 'null') || ' sold ' || coalesce(sales::VARCHAR, 'null') || ' of '
       || coalesce(item, 'null') AS line
FROM sales_reps
"""

REPS_MEAN_SALES_SQL = """
SELECT avg(sales) AS mean_sales, count(*) FILTER (WHERE sales IS NULL) AS filled FROM sales_reps
"""
