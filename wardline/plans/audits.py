"""Data-quality audits and the quarantining ingest of the exported tables.

Parquet enforces no constraints, so the database's keys, domains and
references become jobs that report offending rows with a reason instead of
failing the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardline.functions.text import ci
from wardline.operators.lineage import run_folder, save
from wardline.operators.sequence import running_max_before
from wardline.plans import appointments, billing, census, pharmacy
from wardline.plans.common import Hospital
from wardline.schemas import DOMAINS, ENUM_COLUMNS, EXPORTED, PRIMARY_KEY, REFERENCES, REQUIRED, TABLES, UNIQUE_KEYS
from wardline.sources.requests import is_object
from wardline.sources.sinks import write_table
from wardline.sources.tables import read_table, register_views


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(col: str, dtype) -> Column:
    if dtype.simpleString().startswith("timestamp"):
        return F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss")
    return F.col(col).cast("string")


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values of declared unique keys held by more than one stored row.

    Text parts are grouped under the case-, accent- and trailing-space-
    insensitive collation; rows with a NULL part never clash.
    """
    h = Hospital(spark, root)
    frames = []
    for table, cols in UNIQUE_KEYS:
        df = h.table(table, distinct=False)
        pk = PRIMARY_KEY[table]
        types = {f.name: f.dataType for f in TABLES[table].fields}
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        groups = [ci(c).alias(f"_k{i}") if isinstance(types[c], StringType) else F.col(c).alias(f"_k{i}")
                  for i, c in enumerate(cols)]
        text = F.concat_ws("|", *[_as_text(c, types[c]) for c in cols])
        agg = df.filter(present).groupBy(*groups).agg(
            F.count(F.lit(1)).alias("holders"), F.min(pk).alias("first_id"),
            F.min_by(text, F.col(pk)).alias("key_value"))
        frames.append(agg.filter(F.col("holders") > 1).select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
            F.col("key_value").cast("string").alias("key_value"), "holders", "first_id"))
    return _union(frames)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose non-NULL foreign key names no parent row (one anti join per reference)."""
    h = Hospital(spark, root)
    frames = []
    for child, col, parent in REFERENCES:
        pk = PRIMARY_KEY[parent]
        parents = h.table(parent, distinct=False).select(F.col(pk).alias(col))
        rows = h.table(child).filter(F.col(col).isNotNull()).join(parents, col, "left_anti")
        frames.append(rows.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                  F.col(PRIMARY_KEY[child]).alias("record_id"), F.col(col).alias("missing_value")))
    return _union(frames).dropDuplicates(["table_name", "column_name", "record_id", "missing_value"])


def bed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Beds whose stored status disagrees with active admissions, and active stays in unknown beds."""
    h = Hospital(spark, root)
    active = h.active_admissions.groupBy("bed_id").agg(F.count(F.lit(1)).alias("n"))
    beds = h.beds.select("bed_id", "bed_number", "status").join(active, "bed_id", "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint"))
    issues = F.filter(F.array(
        F.when((F.col("status") == "occupied") & (F.col("n") == 0), F.lit("occupied_without_admission")),
        F.when((F.col("n") >= 1) & ~F.coalesce(F.col("status") == "occupied", F.lit(False)),
               F.lit("admitted_not_occupied")),
        F.when(F.col("n") >= 2, F.lit("multiple_active"))), lambda x: x.isNotNull())
    known = beds.select("bed_id", "bed_number", "status", F.col("n").alias("active_admissions"),
                        F.explode(issues).alias("issue"))
    unknown = active.filter(F.col("bed_id").isNotNull()).join(h.beds.select("bed_id"), "bed_id", "left_anti").select(
        "bed_id", F.lit(None).cast("string").alias("bed_number"), F.lit(None).cast("string").alias("status"),
        F.col("n").cast("bigint").alias("active_admissions"), F.lit("unknown_bed").alias("issue"))
    return known.unionByName(unknown)


def request_log_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per request kind: volume, redeliveries, corrupt bodies and out-of-order arrivals.

    "Out of order" compares each request with the latest request time of all
    earlier arrivals, a running maximum computed range by range of
    ``request_seq`` rather than in one task.
    """
    raw = read_table(spark, root, "change_requests")
    copies = raw.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))
    distinct = raw.dropDuplicates(["request_seq"])
    flagged = distinct.select("request_seq", "request_ts", "kind",
                              (~is_object(F.col("body"))).alias("corrupt"))
    flagged = running_max_before(flagged, "request_seq", "request_ts", "prev_max")
    late = F.col("request_ts") < F.col("prev_max") - F.expr("INTERVAL 1 HOUR")
    per_kind = flagged.groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("corrupt")).alias("corrupt"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("out_of_order"))
    rows = per_kind.join(copies, per_kind["kind"].eqNullSafe(copies["kind"])).drop(copies["kind"])
    return rows.select("kind", "requests", (F.col("rows") - F.col("requests")).alias("redelivered"), "corrupt",
                       "out_of_order")


def next_actions(spark: SparkSession, root: str) -> DataFrame:
    """Worklist of the actions currently offered for each appointment, bill, bed and doctor."""
    h = Hospital(spark, root)

    def offered(df: DataFrame, kind: str, key: str, actions: list[tuple[str, Column]]) -> DataFrame:
        arr = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in actions]), lambda x: x.isNotNull())
        return df.select(F.lit(kind).alias("record_kind"), F.col(key).alias("record_id"),
                         F.explode(arr).alias("action"))

    status = F.col("status")
    appts = offered(h.appointments, "appointment", "appt_id", [
        ("confirm", status == "scheduled"), ("cancel", status.isin("scheduled", "confirmed")),
        ("complete", status == "confirmed")])
    bills = offered(h.bills, "bill", "bill_id", [("pay", ~F.coalesce(F.col("payment_status") == "paid", F.lit(False)))])
    occupied = h.beds.filter(status == "occupied").join(h.active_admissions.select("bed_id"), "bed_id", "left_semi")
    beds = occupied.select(F.lit("bed").alias("record_kind"), F.col("bed_id").alias("record_id"),
                           F.lit("discharge").alias("action"))
    doctors = offered(h.doctors, "doctor", "doctor_id", [
        ("set_on_duty", ~F.coalesce(status == "on-duty", F.lit(False))),
        ("set_leave", ~F.coalesce(status == "leave", F.lit(False)))])
    return _union([appts, bills, beds, doctors])


def _missing_parents(tables: dict[str, DataFrame]) -> DataFrame:
    """The ids that name no row of their parent, by child table and column; few in tables that are nearly clean."""
    frames = []
    for child, col, parent in REFERENCES:
        ids = tables[child].filter(F.col(col).isNotNull()).select(F.col(col).alias("_id")).dropDuplicates()
        parents = tables[parent].select(F.col(PRIMARY_KEY[parent]).alias("_id"))
        frames.append(ids.join(parents, "_id", "left_anti").select(F.lit(child).alias("_child"), F.lit(col).alias("_col"), "_id"))
    return save(_union(frames))


def _distinct_rows(df: DataFrame, pk: str) -> DataFrame:
    """The distinct rows with ``_clash``: whether another, different row has the same key.

    Only rows whose key stands more than once are compared whole."""
    repeated = save(df.groupBy(F.col(pk).alias("_pk")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_pk"))
    known = df[pk].eqNullSafe(repeated["_pk"])
    clash = F.col(pk).isNotNull() & (F.count(F.lit(1)).over(Window.partitionBy(pk)) > 1)
    several = save(df.join(repeated, known, "left_semi").dropDuplicates().withColumn("_clash", clash))
    return df.join(repeated, known, "left_anti").withColumn("_clash", F.lit(False)).unionByName(several)


def _quarantine_reasons(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's distinct rows with ``_reason``: the first rule the row breaks, or NULL."""
    out = {}
    missing = _missing_parents(tables)
    for name, df in tables.items():
        rows = _distinct_rows(df, PRIMARY_KEY[name])
        rules = []
        required = REQUIRED.get(name, [])
        if required:
            rules.append(("missing_field", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])))
        enums = ENUM_COLUMNS.get(name, {})
        if enums:
            rules.append(("bad_enum", reduce(lambda a, b: a | b, [
                F.col(c).isNotNull() & ~F.col(c).isin(*DOMAINS[d]) for c, d in enums.items()])))
        rules.append(("duplicate_key", F.col("_clash")))
        flags = []
        for i, (child, col, _) in enumerate(r for r in REFERENCES if r[0] == name):
            flag = f"_missing{i}"
            ids = missing.filter((F.col("_child") == child) & (F.col("_col") == col))
            rows = rows.join(ids.select(F.col("_id").alias(col), F.lit(True).alias(flag)), col, "left")
            flags.append(F.col(flag).isNotNull())
        if flags:
            rules.append(("missing_parent", reduce(lambda a, b: a | b, flags)))
        reason = None
        for label, cond in reversed(rules):
            reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) if reason is None else \
                F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(reason)
        columns = [f.name for f in TABLES[name].fields]
        out[name] = rows.select(*columns, reason.alias("_reason"))
    return out


def ingest_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the exported tables with their declared schemas and quarantine rule-breaking rows.

    Returns one row per (table, key, reason). Writes each clean table to ``clean/<table>`` and
    the quarantined rows with their reason to ``quarantine/<table>``, under ``out`` or a folder of
    this run. Registers the clean tables, and the reports that SQL users ask for most, as temp views.
    """
    out = out or run_folder(spark, "ingest")
    tables = {name: read_table(spark, root, name) for name in EXPORTED}
    checked = _quarantine_reasons(tables)
    reports = []
    for name, rows in checked.items():
        write_table(rows.filter(F.col("_reason").isNull()).drop("_reason"), f"{out}/clean/{name}")
        write_table(rows.filter(F.col("_reason").isNotNull()), f"{out}/quarantine/{name}")
        bad = spark.read.schema(rows.schema).parquet(f"{out}/quarantine/{name}")
        reports.append(bad.select(F.lit(name).alias("table_name"),
                                  F.col(PRIMARY_KEY[name]).cast("string").alias("record_key"),
                                  F.col("_reason").alias("reason")))
    register_views(spark, {name: spark.read.schema(TABLES[name]).parquet(f"{out}/clean/{name}") for name in checked}, {
        "admitted_census": census.admitted_census(spark, root),
        "todays_appointments": appointments.todays_appointments(spark, root),
        "low_stock": pharmacy.low_stock(spark, root),
        "outstanding_bills": billing.outstanding_bills(spark, root)})
    return _union(reports).dropDuplicates()


def report_views(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Offer the four standing reports as views for ``spark.sql``; their names and row counts.

    The views last as long as the session and read the tables under ``root`` each time."""
    views = {
        "vw_admitted_patients": census.admitted_census(spark, root),
        "vw_today_appointments": appointments.todays_schedule(Hospital(spark, root), as_of),
        "vw_low_stock": pharmacy.low_stock(spark, root),
        "vw_pending_bills": billing.outstanding_bills(spark, root)}
    register_views(spark, {}, views)
    return _union([spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
                   for name in views])


# Equivalent SQL (DuckDB dialect) stating what each audit returns; the tests compare the audits with it.
DANGLING_REFERENCES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'wards' AS table_name, 'dept_id' AS column_name, ward_id AS record_id, dept_id AS missing_value FROM wards
   WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)
  UNION ALL SELECT 'doctors', 'dept_id', doctor_id, dept_id FROM doctors
   WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)
  UNION ALL SELECT 'lab_tests', 'dept_id', test_id, dept_id FROM lab_tests
   WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)
  UNION ALL SELECT 'beds', 'ward_id', bed_id, ward_id FROM beds
   WHERE ward_id IS NOT NULL AND ward_id NOT IN (SELECT ward_id FROM wards WHERE ward_id IS NOT NULL)
  UNION ALL SELECT 'admissions', 'patient_id', admission_id, patient_id FROM admissions
   WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
  UNION ALL SELECT 'appointments', 'patient_id', appt_id, patient_id FROM appointments
   WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
  UNION ALL SELECT 'lab_reports', 'patient_id', report_id, patient_id FROM lab_reports
   WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
  UNION ALL SELECT 'bills', 'patient_id', bill_id, patient_id FROM bills
   WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
  UNION ALL SELECT 'admissions', 'doctor_id', admission_id, doctor_id FROM admissions
   WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)
  UNION ALL SELECT 'appointments', 'doctor_id', appt_id, doctor_id FROM appointments
   WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)
  UNION ALL SELECT 'lab_reports', 'doctor_id', report_id, doctor_id FROM lab_reports
   WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)
  UNION ALL SELECT 'admissions', 'bed_id', admission_id, bed_id FROM admissions
   WHERE bed_id IS NOT NULL AND bed_id NOT IN (SELECT bed_id FROM beds WHERE bed_id IS NOT NULL)
  UNION ALL SELECT 'lab_reports', 'test_id', report_id, test_id FROM lab_reports
   WHERE test_id IS NOT NULL AND test_id NOT IN (SELECT test_id FROM lab_tests WHERE test_id IS NOT NULL))
"""

BED_RECONCILIATION_SQL = """
WITH n AS (SELECT bed_id, count(*) AS n FROM admissions WHERE status = 'admitted' GROUP BY bed_id),
b AS (SELECT b.bed_id, b.bed_number, b.status, coalesce(n.n, 0) AS n FROM beds b LEFT JOIN n ON n.bed_id = b.bed_id)
SELECT bed_id, bed_number, status, n AS active_admissions, 'occupied_without_admission' AS issue FROM b
 WHERE status = 'occupied' AND n = 0
UNION ALL SELECT bed_id, bed_number, status, n, 'admitted_not_occupied' FROM b
 WHERE n >= 1 AND status IS DISTINCT FROM 'occupied'
UNION ALL SELECT bed_id, bed_number, status, n, 'multiple_active' FROM b WHERE n >= 2
UNION ALL SELECT n.bed_id, NULL, NULL, n.n, 'unknown_bed' FROM n
 WHERE n.bed_id IS NOT NULL AND n.bed_id NOT IN (SELECT bed_id FROM beds WHERE bed_id IS NOT NULL)
"""

NEXT_ACTIONS_SQL = """
SELECT 'appointment' AS record_kind, appt_id AS record_id, 'confirm' AS action FROM appointments
 WHERE status = 'scheduled'
UNION ALL SELECT 'appointment', appt_id, 'cancel' FROM appointments WHERE status IN ('scheduled', 'confirmed')
UNION ALL SELECT 'appointment', appt_id, 'complete' FROM appointments WHERE status = 'confirmed'
UNION ALL SELECT 'bill', bill_id, 'pay' FROM bills WHERE payment_status IS DISTINCT FROM 'paid'
UNION ALL SELECT 'bed', bed_id, 'discharge' FROM beds b WHERE status = 'occupied'
 AND EXISTS (SELECT 1 FROM admissions a WHERE a.bed_id = b.bed_id AND a.status = 'admitted')
UNION ALL SELECT 'doctor', doctor_id, 'set_on_duty' FROM doctors WHERE status IS DISTINCT FROM 'on-duty'
UNION ALL SELECT 'doctor', doctor_id, 'set_leave' FROM doctors WHERE status IS DISTINCT FROM 'leave'
"""

REQUEST_LOG_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT ON (request_seq) * FROM change_requests ORDER BY request_seq),
m AS (SELECT *, max(request_ts) OVER (ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM d),
obj AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok FROM m)
SELECT kind, count(*) AS requests,
       (SELECT count(*) FROM change_requests c WHERE c.kind IS NOT DISTINCT FROM obj.kind) - count(*) AS redelivered,
       count(*) FILTER (WHERE NOT ok) AS corrupt,
       count(*) FILTER (WHERE request_ts < prev - INTERVAL 1 HOUR) AS out_of_order
FROM obj GROUP BY kind
"""
