"""Bill creation with line items, bill numbering, and payment updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.money import net_payable
from wardline.functions.validation import as_long, canonical, first_reason, in_domain, is_number, present
from wardline.operators.conflicts import first_accepted, first_come
from wardline.operators.lineage import cut
from wardline.operators.sequence import running_sums_before
from wardline.plans.changes.common import ChangeResult, assign_ids, finish, max_id, requests_of
from wardline.plans.changes.scheduling import missing
from wardline.plans.common import Hospital
from wardline.schemas import MONEY

SEQ = "request_seq"


class MalformedBillNumber(ValueError):
    pass


def last_sequence(bills: DataFrame) -> int:
    """The integer in the third '-' field of the bill number with the highest bill id (0 when empty)."""
    row = bills.agg(F.max_by("bill_number", "bill_id").alias("n"), F.count(F.lit(1)).alias("c")).first()
    if row["c"] == 0:
        return 0
    parts = (row["n"] or "").split("-")
    field = parts[2] if len(parts) > 2 else ""
    if not field.isdigit():
        raise MalformedBillNumber(f"cannot continue the bill sequence from {row['n']!r}")
    return int(field)


def _bad_item():
    def bad(x):
        qty_ok = ~present(x["qty"]) | F.coalesce(x["qty"].rlike(r"\A0*[1-9][0-9]*\z"), F.lit(False))
        fits = (~present(x["qty"]) | x["qty"].try_cast("int").isNotNull()) & _price(x["unit_price"]).isNotNull()
        return (~fits | ~present(x["description"]) | ~present(x["item_type"]) | ~present(x["unit_price"])
                | ~in_domain(x["item_type"], "item_type") | ~is_number(x["unit_price"]) | ~qty_ok)
    return F.coalesce(F.exists(F.col("items"), bad), F.lit(False)) | (F.col("items").isNotNull() & _total(F.col("items")).isNull())


def _price(text: Column) -> Column:
    """A unit price rounded to cents; NULL when it does not fit the column."""
    return F.round(text.try_cast("decimal(38,10)"), 2).try_cast("decimal(10,2)")


def _total(items: Column) -> Column:
    """Sum of the requested items; NULL when it does not fit the bill's column."""
    amounts = F.transform(items, lambda x: F.coalesce(x["qty"].try_cast("int"), F.lit(1)).cast("decimal(10,0)")
                          * F.coalesce(_price(x["unit_price"]), F.lit(0)))
    return F.aggregate(amounts, F.lit(0).cast("decimal(38,2)"), lambda sum_, x: (sum_ + x).cast("decimal(38,2)")).try_cast(MONEY)


def create_bills_job(h: Hospital) -> ChangeResult:
    """Create bills with items; one live (not waived) bill per admission, numbered in arrival order."""
    stored = h.bills
    r = requests_of(h, "create_bill")
    keys = F.json_object_keys(F.col("_body"))
    raw = h.table("change_requests", distinct=False).filter(F.col("kind") == "create_bill") \
        .dropDuplicates(["request_seq"]).select(SEQ, F.col("body").alias("_body"))
    r = r.join(raw, SEQ).withColumn("_keys", F.when(~F.col("corrupt"), keys))
    r = (r.withColumn("_p", as_long(F.col("patient_id")))
         .withColumn("_adm", F.when(present(F.col("admission_id")), as_long(F.col("admission_id")))))
    live = stored.filter(F.col("admission_id").isNotNull()
                         & ~F.coalesce(F.col("payment_status") == "waived", F.lit(False))) \
        .select(F.col("admission_id").alias("_adm")).distinct().withColumn("_live", F.lit(True))
    patients = h.patients.select(F.col("patient_id").alias("_p")).distinct().withColumn("_p_ok", F.lit(True))
    r = r.join(live, "_adm", "left").join(patients, "_p", "left")
    miss = missing("create_bill")
    bad_item = _bad_item()
    orphan = F.col("_p_ok").isNull()
    r = cut(r.withColumn("_static_ok", ~(F.col("corrupt") | miss | bad_item | orphan)))
    cands = r.filter(F.col("_static_ok") & F.col("_live").isNull())
    accepted_seqs = first_come(cands.select(SEQ, "_adm"), SEQ, ["_adm"])
    accepted = cands.join(accepted_seqs, SEQ, "left_semi").select(SEQ, "_adm", "request_ts")
    seq0, last_id = last_sequence(stored), max_id(stored, "bill_id")
    numbered = assign_ids(accepted, SEQ, "bill_id", last_id)
    n = F.col("bill_id") - F.lit(last_id)
    numbered = cut(numbered.withColumn("bill_number", F.concat(
        F.lit("BL-"), F.year("request_ts").cast("string"), F.lit("-"), F.format_string("%03d", n + F.lit(seq0)))))
    judged = r.join(first_accepted(numbered, SEQ, "_adm", "_fa"), "_adm", "left")
    reason = first_reason([("bad_request", F.col("corrupt")), ("missing_field", miss),
                           ("duplicate_bill", F.col("_live").isNotNull() | (F.col("_fa") < F.col(SEQ))),
                           ("bad_item", bad_item), ("missing_parent", orphan)])
    judged = cut(judged.withColumn("reason", reason).join(numbered.select(SEQ, "bill_id", "bill_number"), SEQ, "left"))
    ok = F.col("reason").isNull()

    def deduction(name):
        given = F.array_contains(F.col("_keys"), name)
        return F.when(given, F.col(name).try_cast("decimal(38,10)")).otherwise(F.lit(0)).try_cast(MONEY)

    priced = F.transform(F.coalesce(F.col("items"), F.array().cast(
        "array<struct<description:string,item_type:string,qty:string,unit_price:string>>")), lambda x: F.struct(
        x["description"].alias("description"), canonical(x["item_type"], "item_type").alias("item_type"),
        F.coalesce(x["qty"].try_cast("int"), F.lit(1)).alias("qty"),
        _price(x["unit_price"]).alias("unit_price")))
    total = F.coalesce(_total(F.col("items")), F.lit(0))
    headers = judged.filter(ok).select(
        SEQ, "bill_id", "bill_number", F.col("_p").alias("patient_id"), F.col("_adm").alias("admission_id"),
        F.col("request_ts").alias("bill_date"), total.cast(MONEY).alias("total_amount"),
        deduction("discount").alias("discount"), deduction("insurance_cover").alias("insurance_cover"),
        F.when(F.array_contains(F.col("_keys"), "payment_mode"), canonical(F.col("payment_mode"), "payment_mode"))
        .otherwise(F.lit("Pending")).alias("payment_mode"),
        F.lit("pending").alias("payment_status"), F.col("request_ts").cast("timestamp").alias("created_at"),
        priced.alias("_items"))
    headers = cut(headers)
    # Item ids continue from the largest stored item id, in (bill, position) order.
    item_base = stored.select(F.explode("items").alias("_i")).agg(F.max("_i.item_id")).first()[0] or 0
    created = running_sums_before(headers.withColumn("_n", F.size("_items")), "bill_id", {"_n": "_before"})
    created = created.withColumn("items", F.transform("_items", lambda x, i: F.struct(
        (F.lit(int(item_base) + 1) + F.col("_before") + i).cast("bigint").alias("item_id"),
        x["description"].alias("description"), x["item_type"].alias("item_type"), x["qty"].alias("qty"),
        x["unit_price"].alias("unit_price"))))
    outcomes = judged.join(headers.select(SEQ, "total_amount", F.col("discount").alias("_disc"),
                                          F.col("insurance_cover").alias("_cover")), SEQ, "left").select(
        SEQ, ok.alias("accepted"), "reason", "bill_id", "bill_number", "total_amount",
        net_payable("total_amount", "_disc", "_cover").alias("net_payable"),
        F.when(ok, F.coalesce(F.size("items"), F.lit(0)).cast("int")).alias("item_count"))
    new_bills = stored.unionByName(created.select(*stored.columns))
    return ChangeResult(outcomes, {"bills": new_bills})


def create_bills(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create bills with their items, refusing a second live bill for one admission."""
    return finish(create_bills_job(Hospital(spark, root)), out)


def assign_bill_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of the bills creation accepts, continuing the stored sequence."""
    outcomes = create_bills_job(Hospital(spark, root)).outcomes
    return outcomes.filter("accepted").select(SEQ, "bill_id", "bill_number")


def payments_job(h: Hospital) -> ChangeResult:
    r = requests_of(h, "record_payment")
    known = h.bills.select(F.col("bill_id").alias("target_id"), F.col("payment_status").alias("_s"),
                           F.col("payment_mode").alias("_m")).dropDuplicates(["target_id"]).withColumn("_k", F.lit(True))
    r = r.join(known, "target_id", "left")
    bad = ~in_domain(F.col("payment_status"), "payment_status") | ~in_domain(F.col("payment_mode"), "payment_mode")
    r = cut(r.withColumn("reason", F.when(bad, F.lit("bad_value"))).withColumn("matched", F.col("_k").isNotNull()))
    last = (r.filter(F.col("reason").isNull() & F.col("matched")).groupBy("target_id").agg(
        F.max_by(F.struct(canonical(F.col("payment_status"), "payment_status").alias("s"),
                          canonical(F.col("payment_mode"), "payment_mode").alias("m")), SEQ).alias("_last")))
    r = r.join(last, "target_id", "left")
    outcomes = r.select(SEQ, F.col("target_id").alias("bill_id"), F.col("reason").isNull().alias("accepted"),
                        "matched", "reason",
                        F.when(F.col("matched"), F.coalesce(F.col("_last.s"), F.col("_s"))).alias("final_status"),
                        F.when(F.col("matched"), F.coalesce(F.col("_last.m"), F.col("_m"))).alias("final_mode"))
    bills = (h.bills.join(last.select(F.col("target_id").alias("bill_id"), "_last"), "bill_id", "left")
             .withColumn("payment_status", F.coalesce(F.col("_last.s"), F.col("payment_status")))
             .withColumn("payment_mode", F.coalesce(F.col("_last.m"), F.col("payment_mode")))
             .select(*h.bills.columns))
    return ChangeResult(outcomes, {"bills": bills})


def record_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Record payment status and mode; the last accepted request per bill wins."""
    return finish(payments_job(Hospital(spark, root)), out)
