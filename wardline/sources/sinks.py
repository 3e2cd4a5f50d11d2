"""Writers for clean tables, job outputs and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, append: bool = False) -> None:
    """Write a table as Parquet to a new folder, or add its rows to one; what is there is never replaced."""
    df.write.mode("append" if append else "errorifexists").parquet(path)


def export_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines to a new folder, keeping NULL fields and empty arrays visible."""
    df.write.option("ignoreNullFields", "false").json(path)
