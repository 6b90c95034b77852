"""What is in each loaded table, column by column, from one pass over each."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.sources.tables import SCHEMAS, table_path

#: Base-2 logarithm of the sketch's size; the estimate is within 1.2 per cent about two times in three.
SKETCH_SIZE = 13


def profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of a table with any schema: missing and distinct values, range, stray white space.

    All columns are summed up in a single aggregation. Distinct values are estimated
    by a sketch of fixed size, which tasks fill on their own and which can be merged.
    """

    def summary(position: int, field: T.StructField) -> F.Column:
        value = F.col(f"`{field.name}`")
        kind = field.dataType
        number = value.cast("double") if isinstance(kind, T.NumericType) else F.lit(None).cast("double")
        number = F.when(~F.isnan(number), number)
        time = value.cast("timestamp_ntz") if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)) else F.lit(None).cast("timestamp_ntz")
        plain = F.to_json(F.struct(value)) if isinstance(kind, (T.MapType, T.ArrayType, T.StructType, T.VariantType)) else value
        hashed = F.when(value.isNotNull(), F.xxhash64(plain))
        stray = F.count_if(value.rlike(r"^[ \t\r\n]|[ \t\r\n]\z")) if isinstance(kind, T.StringType) else F.lit(None).cast("long")
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(position).alias("position"), F.lit(field.name).alias("column_name"),
            F.lit(kind.simpleString()).alias("data_type"), F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_SIZE)), F.lit(0)).alias("distinct_values"),
            F.min(number).alias("min_number"), F.max(number).alias("max_number"), F.min(time).alias("first_time"), F.max(time).alias("last_time"),
            stray.alias("untrimmed"),
        )

    columns = [summary(i + 1, field) for i, field in enumerate(df.schema.fields)]
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def tables_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of every raw table as stored, over all its rows."""
    profiles = [profile(spark.read.parquet(table_path(data_dir, name)), name) for name in SCHEMAS]
    return functools.reduce(DataFrame.unionAll, profiles)
