"""Doctors, their workload and the pick-list catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import ci
from wardline.operators.ordering import position_within, with_position
from wardline.plans.common import Hospital


def workload_rows(h: Hospital) -> DataFrame:
    """Doctors with department and the number of active admissions naming them (0 if none).

    The correlated count becomes a grouped count joined back to the doctors.
    """
    active = h.active_admissions.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n"))
    rows = (h.doctors.join(h.departments.select("dept_id", "dept_name"), "dept_id")
            .join(active, "doctor_id", "left"))
    return rows.select("doctor_id", "emp_code", "full_name", "specialization", "dept_id", "dept_name", "status",
                       F.coalesce("n", F.lit(0)).cast("bigint").alias("current_patients"))


def _by_name():
    return [ci("full_name"), F.col("doctor_id")]


def doctor_workload(spark: SparkSession, root: str) -> DataFrame:
    """All doctors with department and current patient count, in name order."""
    return with_position(workload_rows(Hospital(spark, root)), _by_name())


def doctors_by_status(spark: SparkSession, root: str, status: str = "on-duty") -> DataFrame:
    """The roster of doctors with one duty status, in name order."""
    rows = workload_rows(Hospital(spark, root)).filter(F.col("status") == status)
    return with_position(rows, _by_name()).select(
        "doctor_id", "emp_code", "full_name", "specialization", "dept_name", "status", "current_patients", "pos")


def sorted_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Departments, lab tests, doctors, beds and medicines for pick lists, each in name order."""
    h = Hospital(spark, root)
    parts = [
        ("departments", h.departments, "dept_id", "dept_name"),
        ("lab_tests", h.lab_tests, "test_id", "test_name"),
        ("doctors", h.doctors, "doctor_id", "full_name"),
        ("beds", h.beds, "bed_id", "bed_number"),
        ("medicines", h.medicines, "med_id", "med_name"),
    ]
    rows = None
    for name, df, key, label in parts:
        part = df.select(F.lit(name).alias("catalog"), F.col(key).alias("id"), F.col(label).alias("label"))
        rows = part if rows is None else rows.unionByName(part)
    return position_within(rows, ["catalog"], [ci("label"), F.col("id")])
