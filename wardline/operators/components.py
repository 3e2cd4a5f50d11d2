"""Connected components of links between ids, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.lineage import save


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable by ``links`` (longs ``a``, ``b``).

    A component's smallest id itself is not returned. Each round hangs every id's larger neighbours
    on its smallest one, then its smaller neighbours likewise, until each component is a star;
    rounds grow with the logarithm of the longest path. A much linked id is one side of a plain
    join, which Spark can split.
    """
    edges = save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = save(_hang(both, "b > a"))
        edges = _hang(edges, "b < a").union(edges.groupBy("a").agg(F.min("b").alias("b")))
        edges = save(edges.distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every id either hangs on exactly one other and holds none, or hangs on none."""
    ends = (edges.select(F.col("a").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
            .union(edges.select("b", F.lit(0), F.lit(1)))
            .groupBy("id").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")))
    return ends.where("hangs + holds > 1").count() == 0


def _hang(edges: DataFrame, which: str) -> DataFrame:
    """Link the neighbours ``which`` names of each ``a`` to the smallest of ``a`` and its neighbours."""
    least = save(edges.groupBy(F.col("a").alias("own")).agg(F.min("b").alias("least"))
                 .withColumn("least", F.least("own", "least")))
    moved = edges.join(least, F.col("a") == F.col("own")).where(which).where("b <> least")
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
