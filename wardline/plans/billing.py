"""Bills: lists, detail with items, totals, revenue and what is still owed.

Line items are stored inside each bill row, so per-bill item work uses
higher-order array functions (``transform``, ``aggregate``, ``array_sort``)
and needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.money import line_total, net_payable
from wardline.operators.ordering import top_k, with_position
from wardline.plans.common import Hospital, empty_array, id_frame, on_day, restrict

SUM = "decimal(22,2)"
ITEM_OUT = "struct<item_id:bigint,description:string,item_type:string,qty:int,unit_price:decimal(10,2),total:decimal(10,2)>"


def _latest_bill():
    return [F.col("bill_date").desc_nulls_last(), F.col("bill_id")]


def bill_list_rows(h: Hospital, status: str | None = None) -> DataFrame:
    bills = h.bills
    if status is not None:
        bills = bills.filter(F.lower(F.col("payment_status")) == status.lower())
    patients = h.patients.select("patient_id", F.col("full_name").alias("patient_name"), "phone")
    return bills.join(patients, "patient_id").withColumn("net_payable", net_payable())


def bill_list(spark: SparkSession, root: str, status: str | None = None) -> DataFrame:
    """Bills with patient name and phone, optionally by payment status (ignoring case), latest first."""
    rows = bill_list_rows(Hospital(spark, root), status).select(
        "bill_id", "bill_number", "patient_id", "bill_date", "total_amount", "discount", "insurance_cover",
        "net_payable", "payment_mode", "payment_status", "patient_name", "phone")
    return with_position(rows, _latest_bill())


def outstanding_bills(spark: SparkSession, root: str) -> DataFrame:
    """Bills pending or partly paid, with patient name and net payable."""
    h = Hospital(spark, root)
    bills = h.bills.filter(F.col("payment_status").isin("pending", "partial"))
    patients = h.patients.select("patient_id", F.col("full_name").alias("patient_name"))
    return bills.join(patients, "patient_id").select(
        "bill_number", "patient_name", "total_amount", "insurance_cover",
        net_payable().alias("net_payable"), "payment_status", "bill_date")


def sorted_items(items: str = "items"):
    """Items in ascending item id, each with its exact line total."""
    ordered = F.array_sort(F.col(items), lambda a, b: F.when(a["item_id"] < b["item_id"], -1)
                           .when(a["item_id"] > b["item_id"], 1).otherwise(0))
    return F.transform(ordered, lambda x: F.struct(
        x["item_id"].alias("item_id"), x["description"].alias("description"), x["item_type"].alias("item_type"),
        x["qty"].alias("qty"), x["unit_price"].alias("unit_price"),
        line_total(x["qty"], x["unit_price"]).alias("total")))


def bill_detail(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Bills with patient name and their line items (with line totals) in item order."""
    h = Hospital(spark, root)
    bills = restrict(h.bills, id_frame(spark, ids, "bill_id"), "bill_id")
    patients = h.patients.select("patient_id", F.col("full_name").alias("patient_name"))
    return bills.join(patients, "patient_id").select(
        "bill_id", "bill_number", "patient_id", "patient_name", "bill_date", "total_amount",
        net_payable().alias("net_payable"), "payment_status",
        F.coalesce(sorted_items(), empty_array(ITEM_OUT)).alias("items"))


def summary_row(h: Hospital, as_of=None) -> DataFrame:
    net = net_payable()
    paid_today = (F.col("payment_status") == "paid") & on_day("bill_date", as_of)
    return h.bills.agg(
        F.coalesce(F.sum(F.when(paid_today, net)), F.lit(0)).cast(SUM).alias("todayRevenue"),
        F.coalesce(F.sum(F.when(F.col("payment_status") == "pending", net)), F.lit(0)).cast(SUM).alias("pendingAmount"),
    )


def billing_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Revenue collected on the day of ``as_of`` and the net still pending, in one scan."""
    return summary_row(Hospital(spark, root), as_of)


def items_total():
    """Exact decimal sum of qty * unit_price over the bill's items; NULL parts add nothing."""
    zero = F.lit(0).cast(SUM)
    summed = F.aggregate(
        F.col("items"), zero,
        lambda acc, x: (acc + F.coalesce(x["qty"].cast("decimal(10,0)") * x["unit_price"], F.lit(0))).cast(SUM))
    return F.coalesce(summed, zero)


def bill_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the items of every bill beside its stored total; stored totals are never corrected."""
    rows = Hospital(spark, root).bills.select("bill_id", items_total().alias("items_total"), "total_amount")
    return rows.withColumn("matches", F.col("items_total") == F.col("total_amount"))


def bill_net_payable(spark: SparkSession, root: str) -> DataFrame:
    """Net payable of every bill: total less discount less insurance cover, negatives kept."""
    return Hospital(spark, root).bills.select("bill_id", net_payable().alias("net_payable"))


def bill_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored line item with its exact line total."""
    items = Hospital(spark, root).bills.select("bill_id", F.inline("items"))
    return items.select("bill_id", "item_id", "item_type", "qty", "unit_price",
                        line_total(F.col("qty"), F.col("unit_price")).alias("total"))


def latest_bills(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` most recent raw bills by bill date."""
    rows = Hospital(spark, root).bills.select(
        "bill_id", "bill_number", "patient_id", "admission_id", "bill_date", "total_amount",
        "payment_mode", "payment_status")
    return top_k(rows, _latest_bill(), k)


def billing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lost and wrong billing: one row per record and issue, with the amount in question.

    Stays never billed or billed twice, bills on an unknown stay or another patient's, totals that differ
    from their items, and negative net amounts."""
    h = Hospital(spark, root)
    bills = h.bills.select("bill_id", "patient_id", "admission_id", "payment_status", "total_amount",
                           items_total().alias("items_total"), net_payable().alias("net"))
    stays = h.admissions.select("admission_id", F.col("patient_id").alias("_stay_patient"), "status")
    named = bills.filter(F.col("admission_id").isNotNull())
    unbilled = stays.filter(F.col("status") == "discharged").join(named, "admission_id", "left_anti").select(
        F.lit("unbilled_stay").alias("issue"), F.col("admission_id").alias("record_id"), F.lit(None).cast(SUM).alias("amount"))
    twice = (named.filter(F.col("payment_status") != "waived").groupBy("admission_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").cast(SUM).alias("amount")).filter("n > 1")
             .select(F.lit("billed_twice"), "admission_id", "amount"))
    on_stays = bills.join(stays.withColumn("_known", F.lit(True)), "admission_id", "left")
    issues = {"unknown_admission": (F.col("admission_id").isNotNull() & F.col("_known").isNull(), F.lit(None)),
              "other_patient": (F.col("_stay_patient") != F.col("patient_id"), F.lit(None)),
              "wrong_total": (F.col("total_amount") != F.col("items_total"), F.col("total_amount") - F.col("items_total")),
              "negative_net": (F.col("net") < 0, F.col("net"))}
    found = F.array_compact(F.array(*[
        F.when(wrong, F.struct(F.lit(issue).alias("issue"), F.col("bill_id").alias("record_id"), amount.cast(SUM).alias("amount")))
        for issue, (wrong, amount) in issues.items()]))
    return unbilled.union(twice).union(on_stays.select(F.inline(found)))


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly billing: bills, billed, net, collected and outstanding net."""
    bills = Hospital(spark, root).bills.filter(F.col("bill_date").isNotNull())
    net = net_payable()
    zero = F.lit(0)
    return bills.groupBy(F.trunc(F.col("bill_date").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.coalesce(F.sum("total_amount"), zero).cast(SUM).alias("billed"),
        F.coalesce(F.sum(net), zero).cast(SUM).alias("net"),
        F.coalesce(F.sum(F.when(F.col("payment_status") == "paid", net)), zero).cast(SUM).alias("paid_net"),
        F.coalesce(F.sum(F.when(F.col("payment_status").isin("pending", "partial"), net)), zero)
        .cast(SUM).alias("outstanding_net"),
    )


# Equivalent SQL (DuckDB dialect) stating what each report returns; the tests compare the reports with it.
BILL_LIST_SQL = """
SELECT b.bill_id, b.bill_number, b.patient_id, b.bill_date, b.total_amount, b.discount, b.insurance_cover,
       CAST(b.total_amount - b.discount - b.insurance_cover AS DECIMAL(12,2)) AS net_payable,
       b.payment_mode, b.payment_status, p.full_name AS patient_name, p.phone,
       row_number() OVER (ORDER BY b.bill_date DESC NULLS LAST, b.bill_id) AS pos
FROM bills b JOIN patients p ON p.patient_id = b.patient_id
"""

BILLING_SUMMARY_SQL = """
SELECT CAST(coalesce(sum(total_amount - discount - insurance_cover)
              FILTER (WHERE payment_status = 'paid' AND CAST(bill_date AS DATE) = DATE '2025-12-31'), 0)
            AS DECIMAL(22,2)) AS todayRevenue,
       CAST(coalesce(sum(total_amount - discount - insurance_cover) FILTER (WHERE payment_status = 'pending'), 0)
            AS DECIMAL(22,2)) AS pendingAmount
FROM bills
"""

BILL_NET_PAYABLE_SQL = """
SELECT bill_id, CAST(total_amount - discount - insurance_cover AS DECIMAL(12,2)) AS net_payable FROM bills
"""

BILL_LINE_TOTALS_SQL = """
SELECT bill_id, i.item_id, i.item_type, i.qty, i.unit_price, CAST(i.qty * i.unit_price AS DECIMAL(10,2)) AS total
FROM (SELECT bill_id, unnest(items) AS i FROM bills)
"""

BILL_TOTALS_SQL = """
SELECT b.bill_id, CAST(coalesce(t.s, 0) AS DECIMAL(22,2)) AS items_total, b.total_amount,
       coalesce(t.s, 0) = b.total_amount AS matches
FROM bills b LEFT JOIN (
  SELECT bill_id, sum(CAST(i.qty AS DECIMAL(10,0)) * i.unit_price) AS s
  FROM (SELECT bill_id, unnest(items) AS i FROM bills) GROUP BY bill_id) t ON t.bill_id = b.bill_id
"""

LATEST_BILLS_SQL = """
SELECT bill_id, bill_number, patient_id, admission_id, bill_date, total_amount, payment_mode, payment_status,
       row_number() OVER (ORDER BY bill_date DESC NULLS LAST, bill_id) AS pos
FROM bills ORDER BY pos LIMIT 50
"""

REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', bill_date) AS DATE) AS month, count(*) AS bills,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS billed,
       CAST(coalesce(sum(total_amount - discount - insurance_cover), 0) AS DECIMAL(22,2)) AS net,
       CAST(coalesce(sum(total_amount - discount - insurance_cover) FILTER (WHERE payment_status = 'paid'), 0)
            AS DECIMAL(22,2)) AS paid_net,
       CAST(coalesce(sum(total_amount - discount - insurance_cover)
                     FILTER (WHERE payment_status IN ('pending', 'partial')), 0) AS DECIMAL(22,2)) AS outstanding_net
FROM bills WHERE bill_date IS NOT NULL GROUP BY 1
"""

BILLING_AUDIT_SQL = """
WITH b AS (
  SELECT *, coalesce((SELECT sum(i.qty * i.unit_price) FROM (SELECT unnest(bills.items) AS i)), 0) AS items_total,
         total_amount - discount - insurance_cover AS net FROM bills)
SELECT 'unbilled_stay' AS issue, admission_id AS record_id, NULL AS amount FROM admissions
 WHERE status = 'discharged' AND admission_id NOT IN (SELECT admission_id FROM b WHERE admission_id IS NOT NULL)
UNION ALL SELECT 'billed_twice', admission_id, sum(total_amount) FROM b
 WHERE admission_id IS NOT NULL AND payment_status <> 'waived' GROUP BY admission_id HAVING count(*) > 1
UNION ALL SELECT 'unknown_admission', bill_id, NULL FROM b
 WHERE admission_id IS NOT NULL AND admission_id NOT IN (SELECT admission_id FROM admissions)
UNION ALL SELECT 'other_patient', bill_id, NULL FROM b JOIN admissions a ON a.admission_id = b.admission_id
 WHERE a.patient_id <> b.patient_id
UNION ALL SELECT 'wrong_total', bill_id, total_amount - items_total FROM b WHERE total_amount <> items_total
UNION ALL SELECT 'negative_net', bill_id, net FROM b WHERE net < 0
"""
