"""Rows of a vector table that similarity operators can compare."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def usable(vector: str) -> Column:
    """Neither null nor zero, without null, NaN or infinite components."""
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(plain & F.exists(vector, lambda x: x != 0), F.lit(False))


def comparable(table: DataFrame, vector: str, *also: str, any_length: bool = False) -> DataFrame:
    """One row per ``vec_id`` with a usable vector, as doubles, and the columns ``also``.

    Rows without an id are left out; of rows that share one, the smallest counts. Vectors whose
    length is not the table's commonest are left out too, unless ``any_length`` is set.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), *also, F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(usable("vector") & F.col("vec_id").isNotNull())
    if not any_length:
        rows = _of_commonest_length(rows)
    one = rows.groupBy("vec_id").agg(F.min(F.struct(*also, "vector")).alias("row"))
    return one.select("vec_id", *[f"row.{c}" for c in also], "row.vector")


def _of_commonest_length(rows: DataFrame) -> DataFrame:
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)
