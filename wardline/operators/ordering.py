"""Ordered numbering (``pos``), top-k, pages and per-group positions.

A window ``row_number()`` with no partition runs in one task, so whole-table
numbering instead sorts with Spark's range-partitioned sort, pins the result
with a checkpoint, and adds per-partition offsets taken from a table of
partition counts (one row per partition, so its broadcast is bounded by the
partition count, not the data). Per-group numbering reuses the global
numbering, so a group holding a third of all rows is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.lineage import cut

_LOW_BITS = (1 << 33) - 1
FRONT = 100_000  # rows that one task may sort for a page


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key).
    """
    return _numbered(df, order, name).drop("_part")


def _numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its positions and, as ``_part``, the sort partition of each row."""
    ranked = cut(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), 33)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = ranked.join(F.broadcast(offsets), part == offsets["_part"])
    pos = out["_off"] + out["_rid"].bitwiseAND(F.lit(_LOW_BITS)) + 1
    return out.withColumn(name, pos.cast("bigint")).drop("_rid", "_off")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "pos") -> DataFrame:
    """The first ``k`` rows of ``order`` with their positions (at most ``k`` rows reach one task)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def page(df: DataFrame, order: list[Column], page_no: int = 1, limit: int = 20, name: str = "pos") -> DataFrame:
    """Rows ``(page-1)*limit < pos <= page*limit`` of ``order``.

    Pages near the front come from the first rows alone, deeper ones from a numbering of the whole table."""
    if page_no < 1 or limit < 1:
        return top_k(df, order, 0, name).limit(0)
    last = page_no * limit
    head = top_k(df, order, last, name) if last <= FRONT else with_position(df, order, name).filter(F.col(name) <= last)
    return head.filter(F.col(name) > (page_no - 1) * limit)


def position_within(df: DataFrame, group: list[str], order: list[Column], name: str = "pos") -> DataFrame:
    """1-based position of each row inside its group, in ``order``.

    Numbered through one global order on (group, order) so that a hot group is
    spread over many range partitions. The group's first position is joined on
    sort partition and group, so that the group's rows stay spread.
    """
    g = _numbered(df, [F.col(c).asc_nulls_first() for c in group] + list(order), "_gpos")
    keys = ["_part", *group]
    starts = g.groupBy(*keys).agg(F.min("_gpos").alias("_start"))
    starts = starts.withColumn("_start", F.min("_start").over(Window.partitionBy(*group)))
    out = g.join(starts, [g[c].eqNullSafe(starts[c]) for c in keys]).drop(*[starts[c] for c in keys])
    out = out.withColumn(name, (F.col("_gpos") - F.col("_start") + 1).cast("bigint"))
    return out.select(*df.columns, name)


def top_k_within(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "pos") -> DataFrame:
    """First ``k`` rows per group. Spark plans a partial per-group limit before
    the shuffle, so at most ``k`` rows per group and map task are moved."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).filter(F.col(name) <= k)
