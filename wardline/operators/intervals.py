"""Joins of time intervals that overlap.

A join on "starts before the other ends" alone compares all rows of a key. Here every
interval is dealt to the spans of days it touches, and only rows of one key and span meet. A
busy key is thus cut up by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def span_of(time: Column, days: int) -> Column:
    """The number of the span of ``days`` days that ``time`` falls in."""
    return F.floor(F.datediff(time, F.lit("1970-01-01").cast("date")) / days)


def over_spans(rows: DataFrame, start: Column, end: Column, days: int) -> DataFrame:
    """``rows`` once for each ``_span`` that they touch between two times, in either order."""
    first, last = span_of(start, days), span_of(end, days)
    return rows.withColumn("_span", F.explode(F.sequence(F.least(first, last), F.greatest(first, last))))


def overlaps(left: DataFrame, right: DataFrame, on: str, days: int = 7) -> DataFrame:
    """Pairs with the same ``on`` whose intervals share some time, as ``shared_from`` and ``shared_until``.

    Both sides have ``on``, ``start`` and ``end``, and no other column in common. Each pair comes once, from the
    span in which the later of the two starts lies."""
    one = over_spans(left.filter("start < end").withColumnsRenamed({"start": "_start", "end": "_end"}), F.col("_start"), F.col("_end"), days)
    other = over_spans(right.filter("start < end"), F.col("start"), F.col("end"), days)
    later, earlier = F.greatest("_start", "start"), F.least("_end", "end")
    return (one.join(other, [on, "_span"]).filter((later < earlier) & (span_of(later, days) == F.col("_span")))
            .withColumns({"shared_from": later, "shared_until": earlier}).drop("_start", "_end", "start", "end", "_span"))
