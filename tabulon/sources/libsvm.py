"""Sparse ``label index:value`` text: parsing lines held in a table, and reading files.

Lines are checked and parsed with Spark's own string, regex and higher-order
array functions, so parsing is distributed and stays inside generated code.
Malformed lines are kept aside with their file, line number and a reason.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number with optional sign, fraction and exponent.
NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
# A whole example: a label, then index:value tokens separated by runs of spaces.
# The tokens are matched possessively, so a line may have any number of them.
EXAMPLE = rf"^{NUMBER}(?: +\d+:{NUMBER})*+$"


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(line_id, file_name, line_no, line)`` rows into examples and quarantined lines.

    Examples: ``line_id, file_name, label, size, indices (0-based), values``;
    ``size`` is the largest index over the valid lines of the same file.
    Empty lines and ``#`` comments are skipped.  Quarantine:
    ``line_id, file_name, line_no, line, reason``.

    Each line is checked by one regular expression for its whole shape; indices
    and values are then pulled out with ``regexp_extract_all``, so the work per
    line is a few regex passes inside generated code.
    """
    t = _trimmed(F.col("line"))
    staged = lines.select("line_id", "file_name", "line_no", "line", t.alias("_t")).where(
        (F.col("_t") != "") & ~F.col("_t").startswith("#")
    )
    shaped = F.col("_t").rlike(EXAMPLE)
    idx = F.regexp_extract_all(F.col("_t"), F.lit(r" (\d+):"), 1).try_cast("array<int>")
    staged = staged.select(
        "line_id", "file_name", "line_no", "line", "_t",
        shaped.alias("_shaped"),
        F.when(shaped, idx).alias("_idx"),
    )
    n = F.size("_idx")
    reason = (
        F.when(~F.col("_t").rlike(rf"^{NUMBER}(?: |$)"), F.lit("label is not a number"))
        .when(~F.col("_shaped"), F.lit("token is not index:value"))
        .when(F.col("_idx").isNull() | (F.array_min("_idx") < 1) | (F.size(F.array_compact("_idx")) != n),
              F.lit("index is not a positive integer"))
        .when((F.sort_array("_idx") != F.col("_idx")) | (F.size(F.array_distinct("_idx")) != n),
              F.lit("indices are not increasing"))
    )
    marked = staged.withColumn("reason", reason)
    valid = marked.where(F.col("reason").isNull()).select(
        "line_id", "file_name",
        F.regexp_extract(F.col("_t"), rf"^({NUMBER})", 1).cast("double").alias("label"),
        F.transform("_idx", lambda i: i - 1).alias("indices"),
        F.regexp_extract_all(F.col("_t"), F.lit(rf":({NUMBER})"), 1).cast("array<double>").alias("values"),
        F.array_max("_idx").alias("_last"),
    )
    sizes = valid.groupBy("file_name").agg(F.coalesce(F.max("_last"), F.lit(0)).alias("size"))
    # One row a file is sent to the lines: gathered by file, all lines of a large one would meet in one task.
    examples = valid.join(F.broadcast(sizes), "file_name").select(
        "line_id", "file_name", "label", F.col("size").cast("int").alias("size"), "indices", "values"
    )
    quarantine = marked.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason"
    )
    return examples, quarantine


def write_examples(examples: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write parsed examples below ``path``; return ``line_id, label, features`` and the width.

    All vectors are sparse and as wide as the widest file needs.  Spark SQL has no
    function that makes a sparse vector, but a vector column is stored as a struct,
    so the struct is written and read back as a vector.
    """
    width = examples.agg(F.max("size")).first()[0] or 0
    stored = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(width).alias("size"), F.col("indices"), F.col("values")
    )
    examples.select("line_id", "label", stored.alias("features")).write.parquet(f"{path}/vectors")
    return read_examples(examples.sparkSession, path), width


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Examples written by :func:`write_examples`."""
    schema = T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT()),
    ])
    return spark.read.schema(schema).parquet(f"{path}/vectors")


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LIBSVM files with Spark's reader: ``label`` and a sparse ``features`` vector.

    Passing ``num_features`` skips the extra pass that finds the largest index.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)
