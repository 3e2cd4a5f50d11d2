"""Appointment lists, the day's schedule and per-doctor appointment figures.

One walk-in doctor holds a large share of all appointments; every per-doctor
figure here is a plain or approximate aggregate, which Spark combines inside
each map task before the shuffle, so that doctor costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.lineage import save
from wardline.operators.ordering import top_k, with_position
from wardline.plans.common import Hospital, on_day


def _doctors(h: Hospital) -> DataFrame:
    return h.doctors.select("doctor_id", F.col("full_name").alias("doctor_name"), "specialization",
                            F.col("dept_id").alias("doctor_dept_id"))


def _departments(h: Hospital) -> DataFrame:
    return h.departments.select(F.col("dept_id").alias("doctor_dept_id"), "dept_name")


def _detailed(h: Hospital, appts: DataFrame, staff: DataFrame | None = None) -> DataFrame:
    """``appts`` with the details of their patients, and of their doctors unless ``staff`` has something else to add for these."""
    patients = h.patients.select("patient_id", F.col("full_name").alias("patient_name"),
                                 F.col("phone").alias("patient_phone"))
    rows = appts.join(patients, "patient_id")
    if staff is not None:
        return rows.join(staff, "doctor_id")
    return rows.join(_doctors(h), "doctor_id").join(_departments(h), "doctor_dept_id")


def todays_rows(h: Hospital, as_of=None) -> DataFrame:
    return _detailed(h, h.appointments.filter(on_day("appt_datetime", as_of)))


def todays_schedule(h: Hospital, as_of=None) -> DataFrame:
    """The day's appointments, cancelled included, in no order."""
    return todays_rows(h, as_of).select(
        "appt_id", "patient_name", F.col("patient_phone").alias("phone"), "doctor_name", "dept_name",
        "appt_datetime", "appt_type", "status")


def todays_appointments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The day's appointments, cancelled included, earliest first."""
    return with_position(todays_schedule(Hospital(spark, root), as_of), [F.col("appt_datetime").asc_nulls_last(), F.col("appt_id")])


def appointment_list(spark: SparkSession, root: str, date: str | dt.date | None = None,
                     status: str | None = None, doctor_id: int | None = None) -> DataFrame:
    """Appointments with patient, doctor and department, filtered and latest first.

    Rows are sorted with a number in place of their doctor's details, which take more room and are added afterwards."""
    h = Hospital(spark, root)
    appts = h.appointments
    if date is not None:
        appts = appts.filter(on_day("appt_datetime", str(date) + " 00:00:00" if len(str(date)) == 10 else date))
    if status is not None:
        appts = appts.filter(F.lower(F.col("status")) == status.lower())
    if doctor_id is not None:
        appts = appts.filter(F.col("doctor_id") == int(doctor_id))
    staff = save(_doctors(h).join(_departments(h), "doctor_dept_id").withColumn("_staff", F.monotonically_increasing_id()))
    rows = _detailed(h, appts, staff.select("doctor_id", "_staff")).select(
        "appt_id", "patient_id", "appt_datetime", "appt_type", "status", "notes", "patient_name", "patient_phone", "_staff")
    rows = with_position(rows, [F.col("appt_datetime").desc_nulls_last(), F.col("appt_id")])
    return rows.join(staff, "_staff").select(
        "appt_id", "patient_id", "doctor_id", "appt_datetime", "appt_type", "status", "notes",
        "patient_name", "patient_phone", "doctor_name", "specialization", "dept_name", "pos")


def latest_appointments(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` most recent raw appointments by appointment time."""
    rows = Hospital(spark, root).appointments.select(
        "appt_id", "patient_id", "doctor_id", "appt_datetime", "appt_type", "status", "notes")
    return top_k(rows, [F.col("appt_datetime").desc_nulls_last(), F.col("appt_id")], k)


def appointment_outcomes_by_doctor(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor: appointments booked, completed, cancelled and the cancellation rate."""
    rows = Hospital(spark, root).appointments.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"))
    return rows.withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("total"))


def approx_distinct_patients_per_doctor(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per doctor.

    With a 1% relative standard deviation an estimate outside 5% is a
    five-sigma event; the sketch is merged map-side, so the walk-in doctor's
    rows never meet in one task.
    """
    return Hospital(spark, root).appointments.groupBy("doctor_id").agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_estimate"))


def doctor_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor and day: booked (not cancelled) appointments and first and last times."""
    appts = Hospital(spark, root).appointments.filter(F.col("status") != "cancelled")
    return appts.groupBy("doctor_id", F.to_date("appt_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.min("appt_datetime").alias("first_time"), F.max("appt_datetime").alias("last_time"))


def record_codes(spark: SparkSession, root: str) -> DataFrame:
    """Display codes: 'APT-' and 'LR-' with the id padded to at least three digits."""
    h = Hospital(spark, root)
    appts = h.appointments.select(F.lit("appointment").alias("kind"), F.col("appt_id").alias("id"))
    labs = h.lab_reports.select(F.lit("lab_report").alias("kind"), F.col("report_id").alias("id"))
    rows = appts.unionByName(labs)
    prefix = F.when(F.col("kind") == "appointment", F.lit("APT-")).otherwise(F.lit("LR-"))
    return rows.select("kind", "id", F.concat(prefix, F.format_string("%03d", F.col("id"))).alias("code"))


# Equivalent SQL (DuckDB dialect) stating what each report returns; the tests compare the reports with it.
LATEST_APPOINTMENTS_SQL = """
SELECT appt_id, patient_id, doctor_id, appt_datetime, appt_type, status, notes,
       row_number() OVER (ORDER BY appt_datetime DESC NULLS LAST, appt_id) AS pos
FROM appointments ORDER BY pos LIMIT 50
"""

APPOINTMENT_OUTCOMES_BY_DOCTOR_SQL = """
SELECT doctor_id, count(*) AS total, count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) / count(*) AS cancel_rate
FROM appointments GROUP BY doctor_id
"""

DOCTOR_DAILY_LOAD_SQL = """
SELECT doctor_id, CAST(appt_datetime AS DATE) AS day, count(*) AS appointments,
       min(appt_datetime) AS first_time, max(appt_datetime) AS last_time
FROM appointments WHERE status <> 'cancelled' GROUP BY 1, 2
"""

RECORD_CODES_SQL = """
SELECT 'appointment' AS kind, appt_id AS id, 'APT-' || printf('%03d', appt_id) AS code FROM appointments
UNION ALL
SELECT DISTINCT 'lab_report', report_id, 'LR-' || printf('%03d', report_id) FROM lab_reports
"""
