"""Map and struct expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_of_present(pairs: dict[str, Column]) -> Column:
    """A string map built from ``pairs``, leaving out keys whose value is null."""
    entries = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").alias("value"))
                        for k, v in pairs.items()])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def map_upsert(m: Column, key: str, value: Column) -> Column:
    """Add ``key -> value`` to map ``m``, replacing an existing entry; a null value adds nothing.

    The key is removed before the new entry is concatenated, so the map never
    holds a key twice (``map_concat`` refuses duplicate keys under ANSI mode).
    """
    replaced = F.map_concat(
        F.map_filter(m, lambda k, _v: k != F.lit(key)),
        F.create_map(F.lit(key), value.cast("string")),
    )
    return F.when(value.isNull(), m).otherwise(replaced)
