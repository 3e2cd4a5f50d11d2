"""Shared table access and parameter handling for the plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.tables import read_table

DEFAULT_AS_OF = "2025-12-31 23:59:59"


class Hospital:
    """Lazily read, typed hospital tables under one root folder.

    ``h.patients`` is the table as stored; ``h.lab_reports`` and
    ``h.change_requests`` count exact repeated copies once.
    """

    _deduplicated = {"lab_reports", "change_requests"}

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        """``tables`` stand in for stored ones of the same name."""
        self.spark = spark
        self.root = root
        self._cache = {f"{name}:{distinct}": df for name, df in (tables or {}).items() for distinct in (True, False)}

    def table(self, name: str, distinct: bool | None = None) -> DataFrame:
        if distinct is None:
            distinct = name in self._deduplicated
        key = f"{name}:{distinct}"
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.root, name, distinct)
        return self._cache[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @property
    def active_admissions(self) -> DataFrame:
        """Admissions whose status is exactly 'admitted', whatever their discharge date."""
        return self.admissions.filter(F.col("status") == "admitted")


def as_timestamp(value: str | dt.datetime | None) -> dt.datetime:
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value


def day_bounds(as_of) -> tuple[Column, Column, dt.date]:
    """Wall-clock midnight starting the date of ``as_of`` and the next one, as timestamp_ntz."""
    day = as_timestamp(as_of).date()
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"), day


def on_day(col: str, as_of) -> Column:
    """``col`` falls on the date of ``as_of`` (a range predicate Parquet can push down)."""
    start, end, _ = day_bounds(as_of)
    return (F.col(col) >= start) & (F.col(col) < end)


def id_frame(spark: SparkSession, ids, name: str) -> DataFrame | None:
    """Turn an id parameter (None, a list, or a DataFrame with one column) into a one-column DataFrame."""
    if ids is None:
        return None
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("bigint").alias(name)).dropDuplicates()
    return spark.createDataFrame([(int(i),) for i in set(ids)], f"{name} bigint")


def restrict(df: DataFrame, ids: DataFrame | None, name: str) -> DataFrame:
    return df if ids is None else df.join(ids, name, "left_semi")


def empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")
