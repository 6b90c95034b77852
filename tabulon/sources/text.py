"""Delimited text readers: header-checked CSV with a declared or inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read delimited text with separator ``sep``.

    With a ``schema`` no inference pass runs; a header, when present, must name
    the schema's columns in order (checked by Spark).  Without one, types are
    inferred from the data, and empty fields become null either way.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", not header)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def field_counts(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Number of fields of every line of a delimited text (no quoting), as ``(line, fields)``."""
    lines = spark.read.text(path)
    return lines.select(
        F.col("value").alias("line"), F.size(F.split("value", _regex_literal(sep), -1)).alias("fields")
    )


def check_header_width(spark: SparkSession, path: str, sep: str = ",") -> int:
    """Fail when the header names fewer or more columns than the first record has fields.

    Spark silently drops trailing fields of such files, which shifts every
    column under the wrong name.  Reads only the first two lines; returns the width.
    """
    first = field_counts(spark, path, sep).limit(2).collect()
    if len(first) < 2:
        return first[0]["fields"] if first else 0
    header, record = first[0]["fields"], first[1]["fields"]
    if header != record:
        raise ValueError(f"header has {header} fields but the first record has {record}: {path}")
    return header


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)
