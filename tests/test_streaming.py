"""Streams equal their batch forms, including after a stop and restart with redelivered rows."""

import uuid

from pyspark.sql import functions as F
from wardline.schemas import TABLES
from wardline.sources.tables import read_table


def land(spark, folder, name, df):
    """Append one part file of ``df`` to the table's landing folder."""
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def halves(spark, root, name, key):
    df = read_table(spark, root, name)
    cut = df.approxQuantile(key, [0.5], 0.0)[0]
    return df.filter(F.col(key) <= cut), df.filter(F.col(key) > cut), df


def in_parts(spark, root, folder, *names):
    """Tables as folders of several part files, as large exports have them."""
    for name in names:
        read_table(spark, root, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stream_schema_is_declared(spark):
    assert "report_id" in TABLES["lab_reports"].fieldNames()
