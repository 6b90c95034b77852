"""Marked stretches of text: kind, start and end in code points, end exclusive."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def free_of(spans: list[Span], start: int, end: int) -> bool:
    """Whether no span overlaps start to end."""
    return all(end <= s.start or s.end <= start for s in spans)


def spans_text(spans: Column) -> Column:
    """`kind:start:end` of each span in order, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
