"""Wall-clock (``timestamp_ntz``) arithmetic that never depends on the session time zone.

Several Spark functions silently convert a ``timestamp_ntz`` through the
session time zone, which shifts results around daylight-saving changes.  These
helpers rebuild values from their calendar fields, which are zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_instant(c: Column | str) -> Column:
    """The instant whose UTC wall clock equals the ``timestamp_ntz`` value."""
    col = _col(c)
    return F.make_timestamp_ltz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
        F.date_part(F.lit("SECOND"), col), F.lit("UTC"),
    )


def wall_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` value, free of any time zone."""
    return F.unix_micros(wall_instant(c))


def hour_start(c: Column | str) -> Column:
    """The ``timestamp_ntz`` at the start of the value's hour."""
    col = _col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))
