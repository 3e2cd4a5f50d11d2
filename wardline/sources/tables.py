"""Typed scans of the hospital tables.

Each table lives at ``<root>/<name>.parquet`` and is read with its declared
schema, so Parquet column pruning and filter pushdown apply to every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.schemas import TABLES

# Tables whose exported copies may hold exact repeated rows, with the key
# that identifies a copy.
COPY_KEYS = {"lab_reports": "report_id", "change_requests": "request_seq"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, distinct: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``distinct`` the exact repeated copies of ``lab_reports`` and
    ``change_requests`` count once; copies share their key, so deduplication
    shuffles on that key alone rather than on every column.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    if distinct and name in COPY_KEYS:
        df = df.dropDuplicates([COPY_KEYS[name]])
    return df


def read_tables(spark: SparkSession, root: str, names: list[str], distinct: bool = False) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n, distinct) for n in names}


def register_views(spark: SparkSession, tables: dict[str, DataFrame], views: dict[str, DataFrame] | None = None) -> None:
    """Expose tables (and optional report views) to ``spark.sql`` as temp views."""
    for name, df in {**tables, **(views or {})}.items():
        df.createOrReplaceTempView(name)
