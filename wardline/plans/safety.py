"""Patient safety: who shared a ward with an infectious patient, and who was not seen after a critical result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import ci
from wardline.operators.intervals import over_spans, overlaps
from wardline.plans.common import Hospital, as_timestamp


def trace_ward_contacts(spark: SparkSession, root: str, diagnosis: str = "Viral Fever", as_of=None) -> DataFrame:
    """Every other patient's stay that shared a ward with a case of ``diagnosis`` at the same time, for the staff to call.

    A stay without discharge lasts until ``as_of``. Stays that only touch do not count."""
    h = Hospital(spark, root)
    now = F.lit(as_timestamp(as_of)).cast("timestamp_ntz")
    stays = (h.admissions.join(h.beds.select("bed_id", "ward_id"), "bed_id")
             .select("ward_id", F.col("admission_date").alias("start"), F.coalesce("discharge_date", now).alias("end"),
                     "admission_id", "patient_id", "diagnosis"))
    cases = stays.filter(ci("diagnosis") == ci(F.lit(diagnosis))).select(
        "ward_id", "start", "end", F.col("admission_id").alias("case_admission_id"), F.col("patient_id").alias("_case_patient"))
    contacts = overlaps(cases, stays.drop("diagnosis"), "ward_id").filter(F.col("patient_id") != F.col("_case_patient"))
    return contacts.join(h.patients.select("patient_id", "full_name", "phone"), "patient_id", "left").select(
        "case_admission_id", F.col("admission_id").alias("contact_admission_id"), "patient_id", "full_name", "phone",
        "shared_from", "shared_until")


def missed_critical_results(spark: SparkSession, root: str, days: int = 14, as_of=None) -> DataFrame:
    """Critical lab results after which the patient was neither seen nor in hospital for ``days`` days.

    Only results whose time is up by ``as_of`` are listed, and those without a sample date. Visits and stays meet
    results by patient and fortnight, and a result needs no more than one of them."""
    h = Hospital(spark, root)
    now = F.lit(as_timestamp(as_of)).cast("timestamp_ntz")
    critical = (h.lab_reports.filter(F.col("result_status") == "critical")
                .withColumn("_until", F.col("sample_date") + F.make_dt_interval(F.lit(days)))
                .filter(F.col("_until").isNull() | (F.col("_until") <= now)))
    windows = over_spans(critical.select("report_id", "patient_id", "sample_date", "_until"), F.col("sample_date"), F.col("_until"), days)
    visits = h.appointments.filter((F.col("status") == "completed") & F.col("appt_datetime").isNotNull()).select(
        "patient_id", F.col("appt_datetime").alias("_from"), F.col("appt_datetime").alias("_to"))
    stays = h.admissions.select("patient_id", F.col("admission_date").alias("_from"), F.col("discharge_date").alias("_to"))
    seen = over_spans(visits.union(stays), F.col("_from"), F.coalesce("_to", F.greatest("_from", now)), days)
    windows, seen = windows.alias("w"), seen.alias("s")
    followed = windows.join(seen, (F.col("w.patient_id") == F.col("s.patient_id")) & (F.col("w._span") == F.col("s._span"))
                            & (F.col("_from") <= F.col("_until")) & (F.col("_to").isNull() | (F.col("_to") > F.col("sample_date"))), "left_semi")
    return (critical.join(followed.select("report_id"), "report_id", "left_anti")
            .join(h.patients.select("patient_id", F.col("full_name").alias("patient_name"), "phone"), "patient_id", "left")
            .join(h.lab_tests.select("test_id", "test_name"), "test_id", "left")
            .select("report_id", "patient_id", "patient_name", "phone", "test_name", "sample_date"))


# Equivalent SQL (DuckDB dialect) stating what each report returns; the tests compare the reports with it.
TRACE_WARD_CONTACTS_SQL = """
WITH stays AS (
  SELECT a.*, b.ward_id, coalesce(discharge_date, TIMESTAMP '2025-12-31 23:59:59') AS until
  FROM admissions a JOIN beds b ON b.bed_id = a.bed_id)
SELECT c.admission_id AS case_admission_id, o.admission_id AS contact_admission_id, o.patient_id, p.full_name, p.phone,
       greatest(c.admission_date, o.admission_date) AS shared_from, least(c.until, o.until) AS shared_until
FROM stays c JOIN stays o ON o.ward_id = c.ward_id AND o.patient_id <> c.patient_id
LEFT JOIN patients p ON p.patient_id = o.patient_id
WHERE lower(strip_accents(rtrim(c.diagnosis, ' '))) = 'viral fever'
  AND greatest(c.admission_date, o.admission_date) < least(c.until, o.until)
"""

MISSED_CRITICAL_RESULTS_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM lab_reports WHERE result_status = 'critical' ORDER BY report_id)
SELECT r.report_id, r.patient_id, p.full_name AS patient_name, p.phone, t.test_name, r.sample_date
FROM r LEFT JOIN patients p ON p.patient_id = r.patient_id LEFT JOIN lab_tests t ON t.test_id = r.test_id
WHERE r.sample_date IS NULL OR (
  r.sample_date + INTERVAL 336 HOUR <= TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM appointments a WHERE a.patient_id = r.patient_id AND a.status = 'completed'
    AND a.appt_datetime > r.sample_date AND a.appt_datetime <= r.sample_date + INTERVAL 336 HOUR)
  AND NOT EXISTS (SELECT 1 FROM admissions a WHERE a.patient_id = r.patient_id
    AND a.admission_date <= r.sample_date + INTERVAL 336 HOUR
    AND (a.discharge_date IS NULL OR a.discharge_date > r.sample_date)))
"""
