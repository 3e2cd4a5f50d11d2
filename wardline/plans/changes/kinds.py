"""The job of each kind of request, and the column of its outcomes that names what the request is about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.plans.changes import invoices, patients, scheduling, stays, stock
from wardline.plans.changes.common import ChangeResult

JOBS = {
    "register_patient": (patients.register_job, "patient_id"),
    "update_patient": (patients.update_job, "patient_id"),
    "delete_patient": (patients.delete_job, "patient_id"),
    "book_appointment": (scheduling.book_job, "appt_id"),
    "set_appointment_status": (scheduling.appointment_status_job, "appt_id"),
    "cancel_appointment": (scheduling.cancel_job, "appt_id"),
    "add_doctor": (scheduling.add_doctors_job, "doctor_id"),
    "set_doctor_status": (scheduling.doctor_status_job, "doctor_id"),
    "admit_patient": (stays.admit_job, "admission_id"),
    "discharge_patient": (stays.discharge_job, "admission_id"),
    "add_medicine": (stock.add_medicines_job, "med_id"),
    "restock_medicine": (stock.restock_job, "med_id"),
    "delete_medicine": (stock.delete_medicines_job, "med_id"),
    "create_bill": (invoices.create_bills_job, "bill_id"),
    "record_payment": (invoices.payments_job, "bill_id"),
    "add_lab_report": (stock.add_lab_reports_job, "report_id"),
}


def decisions(kind: str, result: ChangeResult) -> DataFrame:
    """One row per request, in the same shape for every kind; jobs that refuse nothing accept all."""
    rows = result.outcomes if result.requests is None else result.requests
    judged = "reason" in rows.columns
    return rows.select(
        "request_seq", F.lit(kind).alias("kind"), (F.col("accepted") if judged else F.lit(True)).alias("accepted"),
        (F.col("reason") if judged else F.lit(None)).cast("string").alias("reason"), F.col(JOBS[kind][1]).alias("entity_id"))
