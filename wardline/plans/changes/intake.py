"""Field-level validation of every request, and insert defaults of creation requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.validation import (
    first_reason,
    in_domain,
    is_date,
    is_datetime,
    is_integer,
    is_number,
    is_phone,
    is_positive_whole,
    present,
    too_long,
)
from wardline.plans.changes.common import ChangeResult, finish, requests_of
from wardline.plans.common import Hospital
from wardline.schemas import KINDS, REQUIRED_FIELDS
from wardline.sources.requests import parse_requests
from wardline.sources.tables import read_table

SEQ = "request_seq"
# Kinds whose status fields are judged by their own jobs rather than here.
OWN_STATUS_CHECK = {"set_appointment_status", "set_doctor_status", "record_payment"}
ID_FIELDS = ["patient_id", "doctor_id", "admission_id", "bed_id", "test_id", "dept_id"]
DATE_FIELDS = ["dob", "joined_date", "expiry_date"]
LIMITS = {"full_name": 100, "emergency_name": 100, "email": 100, "emp_code": 10, "med_code": 10,
          "med_name": 150, "diagnosis": 255}
DOMAIN_FIELDS = {"gender": "gender", "blood_group": "blood_group", "appt_type": "appt_type",
                 "result_status": "result_status"}


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def _given(name: str) -> Column:
    return present(F.col(name))


def field_reason() -> Column:
    """First failing field-level reason of a parsed request (NULL when valid)."""
    kind = F.col("kind")
    missing = _any([(kind == k) & _any([~_given(f) for f in fields])
                    for k, fields in REQUIRED_FIELDS.items() if k not in OWN_STATUS_CHECK and fields])
    bad_phone = (kind == "register_patient") & _given("phone") & ~is_phone(F.col("phone"))
    bad_qty = (kind == "restock_medicine") & ~is_positive_whole(F.col("qty"))
    item_bad = F.coalesce(F.exists(F.col("items"), lambda x: (present(x["item_type"]) & ~in_domain(x["item_type"], "item_type"))
                                   | (present(x["unit_price"]) & ~is_number(x["unit_price"]))), F.lit(False))
    bad_value = _any(
        [_given(f) & ~is_integer(F.col(f)) for f in ID_FIELDS + ["stock_qty", "experience_yrs"]]
        + [_given(f) & ~is_date(F.col(f)) for f in DATE_FIELDS]
        + [_given("appt_datetime") & ~is_datetime(F.col("appt_datetime")),
           _given("unit_price") & ~is_number(F.col("unit_price")), item_bad]
        + [_given(f) & ~in_domain(F.col(f), d) for f, d in DOMAIN_FIELDS.items()])
    long = _any([too_long(F.col(f), n) for f, n in LIMITS.items()])
    unknown = ~F.coalesce(kind.isin(*KINDS), F.lit(False))
    return first_reason([("bad_request", F.col("corrupt") | unknown), ("missing_field", missing),
                         ("bad_phone", bad_phone), ("bad_quantity", bad_qty), ("bad_value", bad_value),
                         ("too_long", long)])


def validate_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Field-level validation of every request before any table lookup, with the first failing reason.

    Rejected requests are written with their reasons under ``out`` or a folder of this run."""
    parsed = parse_requests(read_table(spark, root, "change_requests"))
    rows = parsed.select(SEQ, "kind", field_reason().alias("reason"))
    rows = rows.select(SEQ, "kind", F.col("reason").isNull().alias("accepted"), "reason")
    return finish(ChangeResult(rows), out).withColumnRenamed("accepted", "valid")


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Defaults that the database and handlers fill into creation requests, as text.

    ``create_bill`` deductions and mode default only when the member is
    absent, so member presence is read from the body's key list.
    """
    h = Hospital(spark, root)
    r = requests_of(h, "add_medicine", "add_doctor", "add_lab_report", "create_bill").filter(~F.col("corrupt"))
    raw = (h.table("change_requests", distinct=False)
           .filter(F.col("kind") == "create_bill").dropDuplicates([SEQ]).select(SEQ, "body"))
    r = r.join(raw, SEQ, "left").withColumn("_keys", F.json_object_keys(F.col("body")))

    def absent(name):
        return ~F.coalesce(F.array_contains(F.col("_keys"), name), F.lit(False))

    def row(field: str, value: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), value.cast("string").alias("value"))

    kind = F.col("kind")
    entries = F.when(kind == "add_medicine", F.array(
        row("reorder_level", F.when(_given("reorder_level"), F.col("reorder_level")).otherwise(F.lit("20"))))) \
        .when(kind == "add_doctor", F.array(
            row("experience_yrs", F.when(_given("experience_yrs"), F.col("experience_yrs")).otherwise(F.lit("0"))),
            row("status", F.lit("on-duty")))) \
        .when(kind == "add_lab_report", F.array(
            row("result_status", F.when(_given("result_status"), F.col("result_status")).otherwise(F.lit("pending"))))) \
        .when(kind == "create_bill", F.array(
            row("discount", F.when(absent("discount"), F.lit("0")).otherwise(F.col("discount"))),
            row("insurance_cover", F.when(absent("insurance_cover"), F.lit("0")).otherwise(F.col("insurance_cover"))),
            row("payment_mode", F.when(absent("payment_mode"), F.lit("Pending")).otherwise(F.col("payment_mode"))),
            row("payment_status", F.lit("pending"))))
    return r.select(SEQ, F.inline(entries))
