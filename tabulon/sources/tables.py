"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema skips schema inference, fixes column types
regardless of what a file happens to contain, and lets Parquet prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Ad impressions on a web site, in arrival order; a visit can be delivered again.
SITE_VISITS = _schema(
    ("visit_id", _L), ("visitor_id", _L), ("ts", _TS), ("logged_at", _TS),
    ("daily_time_spent", _D), ("age", _I), ("area_income", _D),
    ("daily_internet_usage", _D), ("ad_topic_line", _S), ("city", _S),
    ("country", _S), ("male", _I), ("clicked_on_ad", _I),
)

# Phone-campaign contacts of bank clients with the outcome ``y``.
BANK_CONTACTS = _schema(
    ("contact_id", _L), ("client_id", _L), ("age", _I), ("job", _S), ("marital", _S),
    ("education", _S), ("credit_default", _S), ("balance", _I), ("housing", _S),
    ("loan", _S), ("contact", _S), ("day", _I), ("month", _S), ("duration", _I),
    ("campaign", _I), ("pdays", _I), ("previous", _I), ("poutcome", _S), ("y", _S),
)

# Daily prices per ticker as loaded; later loads may correct a day.
QUOTES = _schema(
    ("ticker", _S), ("trade_date", _DATE), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("volume", _L), ("loaded_at", _TS),
)

# Sales staff with many missing values.
SALES_REPS = _schema(
    ("rep_id", _S), ("name", _S), ("sales", _D), ("post", _S), ("item", _S), ("phone", _L),
)

# Flower measurements with a species label; identical rows are real repeats.
FLOWERS = _schema(
    ("sepal_length", _D), ("sepal_width", _D), ("petal_length", _D),
    ("petal_width", _D), ("species", _S),
)

SPEND_COLUMNS = ["fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen"]

# Yearly spending of wholesale accounts by product group.
WHOLESALE_SPEND = _schema(
    ("account_id", _L), ("channel", _I), ("region", _I), *[(c, _I) for c in SPEND_COLUMNS]
)

# The ten nucleus measures, each recorded as mean, standard error and worst value.
CELL_MEASURES = [
    "radius", "texture", "perimeter", "area", "smoothness", "compactness",
    "concavity", "concave_points", "symmetry", "fractal_dimension",
]
CELL_FEATURES = (
    [f"mean_{m}" for m in CELL_MEASURES]
    + [f"{m}_error" for m in CELL_MEASURES]
    + [f"worst_{m}" for m in CELL_MEASURES]
)
CELL_SCANS = _schema(("row_no", _L), *[(c, _D) for c in CELL_FEATURES])

# Raw lines of sparse ``label index:value`` text files.
LIBSVM_LINES = _schema(("line_id", _L), ("file_name", _S), ("line_no", _L), ("line", _S))

SCHEMAS: dict[str, T.StructType] = {
    "site_visits": SITE_VISITS,
    "bank_contacts": BANK_CONTACTS,
    "quotes": QUOTES,
    "sales_reps": SALES_REPS,
    "flowers": FLOWERS,
    "wholesale_spend": WHOLESALE_SPEND,
    "cell_scans": CELL_SCANS,
    "libsvm_lines": LIBSVM_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
