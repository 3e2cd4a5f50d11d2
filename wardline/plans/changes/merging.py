"""Merging the records of people who were registered more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import ci
from wardline.operators.lineage import cut, save
from wardline.plans.changes.common import ChangeResult, finish
from wardline.plans.common import Hospital
from wardline.schemas import PRIMARY_KEY

HISTORY = ["admissions", "appointments", "lab_reports", "bills"]


def merge_job(h: Hospital) -> ChangeResult:
    """Merge patients who agree in name, birth date, gender and blood group into the one with the smallest id.

    Beside the new tables, ``removed_patients`` keeps the records as they were and ``moved_rows`` says which
    history row named which of them, so that a merge can be undone."""
    same = ["_name", "dob", "gender", "blood_group"]
    people = h.patients.withColumn("_name", ci(F.regexp_replace(F.trim("full_name"), " +", " ")))
    groups = people.groupBy(*same).agg(F.min("patient_id").alias("survivor_id"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    removed = people.join(groups.drop("_n"), same).filter(F.col("patient_id") != F.col("survivor_id"))
    removed = save(removed.select(*h.patients.columns, "survivor_id"))
    merged = removed.select("patient_id", "survivor_id")

    def first_filled(name):
        return F.min_by(name, F.when(F.trim(name) != "", F.col("patient_id"))).alias(f"_{name}")

    fills = removed.groupBy(F.col("survivor_id").alias("patient_id")).agg(first_filled("email"), first_filled("address"))
    patients = h.patients.join(merged.select("patient_id"), "patient_id", "left_anti").join(fills, "patient_id", "left")
    for name in ("email", "address"):
        blank = F.coalesce(F.trim(name) == "", F.lit(True))
        patients = patients.withColumn(name, F.when(blank & F.col(f"_{name}").isNotNull(), F.col(f"_{name}")).otherwise(F.col(name)))

    moved = reduce(DataFrame.union, [
        h.table(name).select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEY[name]).alias("row_id"), "patient_id") for name in HISTORY])
    moved = cut(moved.join(merged, "patient_id").select("table_name", "row_id", "patient_id", "survivor_id"))
    counts = moved.groupBy("patient_id").agg(F.count(F.lit(1)).alias("moved"))
    outcomes = merged.join(counts, "patient_id", "left").fillna(0, "moved")
    tables = {"patients": patients.select(*h.patients.columns), "removed_patients": removed.drop("survivor_id"), "moved_rows": moved}
    for name in HISTORY:
        rows = h.table(name, distinct=False)
        tables[name] = rows.join(merged, "patient_id", "left").withColumn(
            "patient_id", F.coalesce("survivor_id", "patient_id")).select(*rows.columns)
    return ChangeResult(outcomes, tables)


def merge_patients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the records of one person into the oldest, moving the whole history along."""
    return finish(merge_job(Hospital(spark, root)), out)
