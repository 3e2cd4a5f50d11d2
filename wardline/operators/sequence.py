"""Operators over arrival order: running maxima and consecutive numbering.

A window ordered over a whole table runs in one task. Both operators instead
cut the sequence into contiguous ranges (buckets of ``request_seq``), solve
each range in its own task, and stitch ranges together with a tiny table of
per-bucket figures whose size is the bucket count, not the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucketing(df: DataFrame, seq: str, buckets: int | None, bounds: tuple[int, int] | None = None) -> Column:
    """Contiguous ranges of ``seq``; ``bounds`` (lowest, highest) saves the action that finds them."""
    spark = df.sparkSession
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")) * 2)
    if bounds is None:
        row = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi")).first()
        bounds = (row["lo"], row["hi"])
    lo = bounds[0] if bounds[0] is not None else 0
    hi = bounds[1] if bounds[1] is not None else 0
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    return F.floor((F.col(seq) - F.lit(lo)) / F.lit(width)).cast("bigint")


def running_max_before(df: DataFrame, seq: str, value: str, name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows with a smaller ``seq`` (NULL for the first).

    ``seq`` must be unique.
    """
    b = _bucketing(df, seq, buckets)
    keyed = df.withColumn("_bucket", b)
    per_bucket = keyed.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_bucket").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    out = keyed.withColumn("_inside", F.max(value).over(inside)).join(F.broadcast(carry), "_bucket", "left")
    return out.withColumn(name, F.greatest("_inside", "_carry")).drop("_bucket", "_inside", "_carry")


def number_in_order(df: DataFrame, seq: str, name: str, start: Column | int = 1,
                    buckets: int | None = None, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Add ``name`` = start + (rank of ``seq`` among the rows) - 1, consecutive and gap-free.

    Rows are ranked inside contiguous ``seq`` buckets and shifted by the
    running count of earlier buckets.
    """
    b = _bucketing(df, seq, buckets, bounds)
    keyed = df.withColumn("_bucket", b)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_bucket").orderBy(seq)
    out = keyed.withColumn("_rank", F.row_number().over(inside)).join(F.broadcast(offsets), "_bucket")
    first = start if isinstance(start, Column) else F.lit(start)
    return out.withColumn(name, (first + F.col("_off") + F.col("_rank") - 1).cast("bigint")).drop(
        "_bucket", "_rank", "_off")


def running_sums_before(df: DataFrame, seq: str, values: dict[str, str], buckets: int | None = None,
                        bounds: tuple[int, int] | None = None) -> DataFrame:
    """For each ``value -> name``, add ``name``: the sum of ``value`` over rows with a smaller ``seq``.

    ``seq`` must be unique.
    """
    b = _bucketing(df, seq, buckets, bounds)
    keyed = df.withColumn("_bucket", b)
    per_bucket = keyed.groupBy("_bucket").agg(*[F.sum(v).alias(f"_b_{n}") for v, n in values.items()])
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", *[F.coalesce(F.sum(f"_b_{n}").over(earlier), F.lit(0)).alias(f"_c_{n}")
                                           for n in values.values()])
    inside = Window.partitionBy("_bucket").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    out = keyed
    for v, n in values.items():
        out = out.withColumn(f"_i_{n}", F.coalesce(F.sum(v).over(inside), F.lit(0)))
    out = out.join(F.broadcast(carry), "_bucket", "left")
    for n in values.values():
        out = out.withColumn(n, (F.col(f"_i_{n}") + F.coalesce(F.col(f"_c_{n}"), F.lit(0))).cast("bigint"))
    return out.drop("_bucket", *[f"_i_{n}" for n in values.values()], *[f"_c_{n}" for n in values.values()])
