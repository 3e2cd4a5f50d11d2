"""Medicine additions, restocks and deletions, and lab report entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import ci
from wardline.functions.validation import (
    as_date,
    as_long,
    canonical,
    first_reason,
    in_domain,
    is_date,
    is_integer,
    is_money,
    is_positive_whole,
    present,
    too_long,
)
from wardline.operators.conflicts import first_accepted, first_come
from wardline.operators.lineage import cut
from wardline.plans.changes.common import ChangeResult, assign_ids, finish, max_id, null_if_empty, requests_of
from wardline.plans.changes.scheduling import missing
from wardline.plans.common import Hospital

SEQ = "request_seq"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def add_medicines_job(h: Hospital) -> ChangeResult:
    """Add medicines; codes and names must be new, ignoring case, accents and trailing spaces."""
    stored = h.medicines
    r = requests_of(h, "add_medicine")
    r = r.withColumn("_code", F.when(present(F.col("med_code")), ci("med_code"))) \
        .withColumn("_name", F.when(present(F.col("med_name")), ci("med_name")))
    codes = stored.filter(F.col("med_code").isNotNull()).select(ci("med_code").alias("_code")).distinct() \
        .withColumn("_stored_code", F.lit(True))
    names = stored.filter(F.col("med_name").isNotNull()).select(ci("med_name").alias("_name")).distinct() \
        .withColumn("_stored_name", F.lit(True))
    r = r.join(codes, "_code", "left").join(names, "_name", "left")
    miss = missing("add_medicine")
    given_level = present(F.col("reorder_level"))
    bad_value = (~is_money(F.col("unit_price")) | ~is_integer(F.col("stock_qty"), INT_MIN, INT_MAX)
                 | (given_level & ~is_integer(F.col("reorder_level"), INT_MIN, INT_MAX))
                 | (present(F.col("expiry_date")) & ~is_date(F.col("expiry_date"))))
    long = too_long(F.col("med_code"), 10) | too_long(F.col("med_name"), 150) | too_long(F.col("category"), 80)
    r = cut(r.withColumn("_static_ok", ~(F.col("corrupt") | miss | bad_value | long)))
    cands = r.filter(F.col("_static_ok") & F.col("_stored_code").isNull() & F.col("_stored_name").isNull())
    accepted_seqs = first_come(cands.select(SEQ, "_code", "_name"), SEQ, ["_code", "_name"])
    accepted = cands.join(accepted_seqs, SEQ, "left_semi").select(SEQ, "_code", "_name")
    numbered = cut(assign_ids(accepted, SEQ, "med_id", max_id(stored, "med_id")))
    judged = (r.join(first_accepted(numbered, SEQ, "_code", "_fc"), "_code", "left")
              .join(first_accepted(numbered, SEQ, "_name", "_fn"), "_name", "left"))
    reason = first_reason([
        ("bad_request", F.col("corrupt")), ("missing_field", miss),
        ("duplicate_code", F.col("_stored_code").isNotNull() | (F.col("_fc") < F.col(SEQ))),
        ("duplicate_name", F.col("_stored_name").isNotNull() | (F.col("_fn") < F.col(SEQ))),
        ("bad_value", bad_value), ("too_long", long)])
    judged = cut(judged.withColumn("reason", reason).join(numbered.select(SEQ, "med_id"), SEQ, "left"))
    ok = F.col("reason").isNull()
    level = F.when(ok, F.when(given_level, F.col("reorder_level").try_cast("int")).otherwise(F.lit(20)))
    outcomes = judged.select(SEQ, ok.alias("accepted"), "reason", "med_id", level.alias("reorder_level"))
    created = judged.filter(ok).select(
        "med_id", "med_code", "med_name", null_if_empty(F.col("generic_name")).alias("generic_name"), "category",
        null_if_empty(F.col("manufacturer")).alias("manufacturer"),
        F.col("unit_price").try_cast("decimal(10,2)").alias("unit_price"),
        F.col("stock_qty").try_cast("int").alias("stock_qty"), level.alias("reorder_level"),
        as_date(F.col("expiry_date")).alias("expiry_date"), F.col("request_ts").cast("timestamp").alias("created_at"),
        F.col("request_ts").cast("timestamp").alias("updated_at"))
    return ChangeResult(outcomes, {"medicines": stored.unionByName(created)})


def add_medicines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add medicines, refusing repeated codes or names, with the reorder-level default and new ids."""
    return finish(add_medicines_job(Hospital(spark, root)), out)


def restock_job(h: Hospital) -> ChangeResult:
    """Add positive whole quantities to stock; repeats accumulate (a partial sum per medicine).

    The new table keeps stock as a 64-bit number, because sums can outgrow a smaller one."""
    r = requests_of(h, "restock_medicine")
    # A quantity that no stock column holds is refused, so that it cannot stop the other requests.
    good = is_positive_whole(F.col("qty")) & F.col("qty").try_cast("decimal(38,10)").try_cast("int").isNotNull()
    r = cut(r.withColumn("reason", F.when(~good, F.lit("bad_quantity"))))
    added = (r.filter(F.col("reason").isNull())
             .select(F.col("target_id").alias("med_id"), F.col("qty").try_cast("decimal(38,0)").alias("_q"))
             .groupBy("med_id").agg(F.count(F.lit(1)).alias("requests"), F.sum("_q").cast("bigint").alias("added_qty")))
    meds = h.medicines
    per_med = added.join(meds.select("med_id", "stock_qty"), "med_id").select(
        "med_id", "requests", "added_qty", (F.col("stock_qty").cast("bigint") + F.col("added_qty")).alias("stock_qty"))
    outcomes = r.select(SEQ, F.col("target_id").alias("med_id"), F.col("reason").isNull().alias("accepted"), "reason")
    table = (meds.join(added.select("med_id", "added_qty"), "med_id", "left")
             .withColumn("stock_qty", F.col("stock_qty").cast("bigint") + F.coalesce(F.col("added_qty"), F.lit(0)))
             .select(*meds.columns))
    return ChangeResult(per_med, {"medicines": table}, outcomes)


def restock_medicines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add restocked quantities to stock; non-positive or fractional quantities are refused."""
    return finish(restock_job(Hospital(spark, root)), out)


def delete_medicines_job(h: Hospital) -> ChangeResult:
    """Delete every stored medicine named by a request, unconditionally."""
    requests = requests_of(h, "delete_medicine").select(SEQ, F.col("target_id").alias("med_id"))
    deleted = h.medicines.join(requests, "med_id", "left_semi").select("med_id", "med_code")
    return ChangeResult(deleted, {"medicines": h.medicines.join(requests, "med_id", "left_anti")}, requests)


def delete_medicines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete medicines on request; the deleted rows."""
    return finish(delete_medicines_job(Hospital(spark, root)), out)


def add_lab_reports_job(h: Hospital) -> ChangeResult:
    """Append lab reports with a default pending status; identical requests are all accepted."""
    r = requests_of(h, "add_lab_report")
    r = (r.withColumn("_p", as_long(F.col("patient_id"))).withColumn("_d", as_long(F.col("doctor_id")))
         .withColumn("_t", as_long(F.col("test_id"))))
    patients = h.patients.select(F.col("patient_id").alias("_p")).distinct().withColumn("_p_ok", F.lit(True))
    doctors = h.doctors.select(F.col("doctor_id").alias("_d")).distinct().withColumn("_d_ok", F.lit(True))
    tests = h.lab_tests.select(F.col("test_id").alias("_t")).distinct().withColumn("_t_ok", F.lit(True))
    r = r.join(patients, "_p", "left").join(doctors, "_d", "left").join(tests, "_t", "left")
    miss = missing("add_lab_report")
    given_status = present(F.col("result_status"))
    bad_value = (~is_integer(F.col("patient_id")) | ~is_integer(F.col("doctor_id")) | ~is_integer(F.col("test_id"))
                 | (given_status & ~in_domain(F.col("result_status"), "result_status")))
    orphan = F.col("_p_ok").isNull() | F.col("_d_ok").isNull() | F.col("_t_ok").isNull()
    reason = first_reason([("bad_request", F.col("corrupt")), ("missing_field", miss), ("bad_value", bad_value),
                           ("missing_parent", orphan)])
    r = cut(r.withColumn("reason", reason))
    numbered = cut(assign_ids(r.filter(F.col("reason").isNull()).select(SEQ), SEQ, "report_id",
                              max_id(h.table("lab_reports", distinct=False), "report_id")))
    judged = r.join(numbered, SEQ, "left")
    ok = F.col("reason").isNull()
    status = F.when(ok, F.when(given_status, canonical(F.col("result_status"), "result_status"))
                    .otherwise(F.lit("pending")))
    outcomes = judged.select(SEQ, ok.alias("accepted"), "reason", "report_id", status.alias("result_status"))
    created = judged.filter(ok).select(
        "report_id", F.col("_p").alias("patient_id"), F.col("_d").alias("doctor_id"), F.col("_t").alias("test_id"),
        F.col("request_ts").alias("sample_date"), null_if_empty(F.col("result_value")).alias("result_value"),
        status.alias("result_status"), null_if_empty(F.col("remarks")).alias("remarks"),
        null_if_empty(F.col("reported_by")).alias("reported_by"), F.col("request_ts").cast("timestamp").alias("created_at"))
    return ChangeResult(outcomes, {"lab_reports": h.lab_reports.unionByName(created)})


def add_lab_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append lab reports from requests with a default pending status and new ids."""
    return finish(add_lab_reports_job(Hospital(spark, root)), out)

