"""Parsing the change-request log.

Bodies are parsed once with a declared schema whose fields are all text, so
a malformed value rejects one request later instead of failing the job, and
a body that is not a JSON object stays visible as a flagged row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from wardline.schemas import BODY_FIELDS, REQUEST_ITEM
from wardline.sources.tables import read_table

_MEMBERS = StructType([StructField(f, StringType(), True) for f in [*BODY_FIELDS, "items"]])
_OTHER = r'[^"0-9\-]*+'
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = rf"\G({_OTHER}(?:{_STRING}{_OTHER})*+)(-?[0-9][0-9.eE+\-]*+)"


def is_object(body: Column) -> Column:
    """The body is one well-formed JSON object (not an array, scalar, null, truncated or trailing text)."""
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    return F.coalesce((F.json_array_length(wrapped) == 1)
                      & F.schema_of_variant(F.try_parse_json(wrapped)).startswith("ARRAY<OBJECT"), F.lit(False))


def parsed_body(body: Column) -> Column:
    """Every member of a JSON object as text; numbers keep their spelling, because they are quoted first."""
    return F.from_json(F.regexp_replace(body, _NUMBER, '$1"$2"'), _MEMBERS)


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_seq with every body member as text and a ``corrupt`` flag.

    ``items`` is NULL when the member is no list of objects."""
    distinct = requests.dropDuplicates(["request_seq"])
    staged = distinct.select("request_seq", "request_ts", "kind", "target_id", is_object(F.col("body")).alias("_ok"), "body")
    staged = staged.withColumn("_j", F.when(F.col("_ok"), parsed_body(F.col("body"))))
    fields = [F.col("_j")[f].alias(f) for f in BODY_FIELDS]
    items = F.from_json(F.col("_j")["items"], ArrayType(REQUEST_ITEM)).alias("items")
    return staged.select("request_seq", "request_ts", "kind", "target_id", (~F.col("_ok")).alias("corrupt"), *fields, items)


def parse_change_requests(spark: SparkSession, root: str) -> DataFrame:
    """Raw request bodies as typed-as-text rows; malformed bodies are flagged, not dropped."""
    return parse_requests(read_table(spark, root, "change_requests"))


__all__ = ["parse_requests", "parse_change_requests", "is_object", "parsed_body"]
