"""Admissions and discharges, and the bed status that follows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.validation import as_long, first_reason, is_integer, too_long
from wardline.operators.conflicts import first_accepted, first_come
from wardline.operators.lineage import cut
from wardline.plans.changes.common import ChangeResult, assign_ids, finish, max_id, null_if_empty, requests_of
from wardline.plans.changes.scheduling import missing
from wardline.plans.common import Hospital

SEQ = "request_seq"


def admit_job(h: Hospital) -> ChangeResult:
    """Admit patients to available beds; one active stay per patient and per bed.

    Stored active admissions and stored bed status are the starting state;
    each accepted admission makes its patient admitted and its bed occupied
    for every later request, resolved first-come on (patient, bed).
    """
    r = requests_of(h, "admit_patient")
    r = (r.withColumn("_p", as_long(F.col("patient_id"))).withColumn("_d", as_long(F.col("doctor_id")))
         .withColumn("_b", as_long(F.col("bed_id"))))
    active = h.active_admissions.select(F.col("patient_id").alias("_p")).distinct().withColumn("_active", F.lit(True))
    beds = h.beds.groupBy(F.col("bed_id").alias("_b")).agg(F.max_by("status", "bed_id").alias("_bed_status"))
    beds = beds.withColumn("_bed_found", F.lit(True))
    patients = h.patients.select(F.col("patient_id").alias("_p")).distinct().withColumn("_p_ok", F.lit(True))
    doctors = h.doctors.select(F.col("doctor_id").alias("_d")).distinct().withColumn("_d_ok", F.lit(True))
    r = (r.join(active, "_p", "left").join(beds, "_b", "left").join(patients, "_p", "left")
         .join(doctors, "_d", "left"))
    miss = missing("admit_patient")
    bad_value = ~is_integer(F.col("patient_id")) | ~is_integer(F.col("doctor_id")) | ~is_integer(F.col("bed_id"))
    not_found = F.col("_bed_found").isNull()
    unavailable_stored = ~F.coalesce(F.col("_bed_status") == "available", F.lit(False))
    orphan = F.col("_p_ok").isNull() | F.col("_d_ok").isNull()
    long = too_long(F.col("diagnosis"), 255)
    r = cut(r.withColumn("_static_ok", ~(F.col("corrupt") | miss | bad_value | not_found | orphan | long)))
    cands = r.filter(F.col("_static_ok") & F.col("_active").isNull() & ~unavailable_stored)
    accepted_seqs = first_come(cands.select(SEQ, "_p", "_b"), SEQ, ["_p", "_b"])
    accepted = cands.join(accepted_seqs, SEQ, "left_semi").select(SEQ, "_p", "_b")
    numbered = cut(assign_ids(accepted, SEQ, "admission_id", max_id(h.admissions, "admission_id")))
    judged = (r.join(first_accepted(numbered, SEQ, "_p", "_fp"), "_p", "left")
              .join(first_accepted(numbered, SEQ, "_b", "_fb"), "_b", "left"))
    reason = first_reason([
        ("bad_request", F.col("corrupt")), ("missing_field", miss), ("bad_value", bad_value),
        ("already_admitted", F.col("_active").isNotNull() | (F.col("_fp") < F.col(SEQ))),
        ("bed_not_found", not_found),
        ("bed_unavailable", unavailable_stored | (F.col("_fb") < F.col(SEQ))),
        ("missing_parent", orphan), ("too_long", long)])
    judged = cut(judged.withColumn("reason", reason).drop("admission_id").join(
        numbered.select(SEQ, "admission_id"), SEQ, "left"))
    ok = F.col("reason").isNull()
    outcomes = judged.select(SEQ, ok.alias("accepted"), "reason", "admission_id",
                             F.when(ok, F.col("_b")).alias("bed_id"))
    created = judged.filter(ok).select(
        "admission_id", F.col("_p").alias("patient_id"), F.col("_d").alias("doctor_id"), F.col("_b").alias("bed_id"),
        F.col("request_ts").alias("admission_date"), F.lit(None).cast("timestamp_ntz").alias("discharge_date"),
        "diagnosis", F.lit("admitted").alias("status"), null_if_empty(F.col("notes")).alias("notes"),
        F.col("request_ts").cast("timestamp").alias("created_at"),
        F.col("request_ts").cast("timestamp").alias("updated_at"))
    occupied = created.select("bed_id").distinct().withColumn("_occ", F.lit(True))
    beds_table = (h.beds.join(occupied, "bed_id", "left")
                  .withColumn("status", F.when(F.col("_occ"), F.lit("occupied")).otherwise(F.col("status")))
                  .select(*h.beds.columns))
    return ChangeResult(outcomes, {"admissions": h.admissions.unionByName(created), "beds": beds_table})


def admit_patients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Admit patients to beds, refusing patients already admitted and beds not available."""
    return finish(admit_job(Hospital(spark, root)), out)


def discharge_job(h: Hospital) -> ChangeResult:
    """Discharge admissions; the latest request stamps the time, the first frees a bed once."""
    r = requests_of(h, "discharge_patient")
    stored = h.admissions.groupBy(F.col("admission_id").alias("target_id")).agg(
        F.max_by(F.struct("status", "bed_id"), "admission_id").alias("_a"))
    r = cut(r.join(stored, "target_id", "left").withColumn("matched", F.col("_a").isNotNull()))
    per = r.filter("matched").groupBy("target_id").agg(
        F.max_by("request_ts", SEQ).alias("_stamp"), F.min(SEQ).alias("_first"))
    r = r.join(per, "target_id", "left")
    frees = F.col("matched") & (F.col("_a.status") == "admitted") & (F.col("_first") == F.col(SEQ))
    outcomes = r.select(SEQ, F.col("target_id").alias("admission_id"), "matched",
                        F.when(F.col("matched"), F.col("_stamp")).alias("discharge_date"),
                        F.when(frees, F.col("_a.bed_id")).alias("freed_bed_id"))
    stamps = per.select(F.col("target_id").alias("admission_id"), "_stamp")
    admissions = (h.admissions.join(stamps, "admission_id", "left")
                  .withColumn("status", F.when(F.col("_stamp").isNotNull(), F.lit("discharged")).otherwise(F.col("status")))
                  .withColumn("discharge_date", F.coalesce(F.col("_stamp"), F.col("discharge_date")))
                  .select(*h.admissions.columns))
    freed = outcomes.filter(F.col("freed_bed_id").isNotNull()).select(F.col("freed_bed_id").alias("bed_id")).distinct() \
        .withColumn("_free", F.lit(True))
    beds = (h.beds.join(freed, "bed_id", "left")
            .withColumn("status", F.when(F.col("_free"), F.lit("available")).otherwise(F.col("status")))
            .select(*h.beds.columns))
    return ChangeResult(outcomes, {"admissions": admissions, "beds": beds})


def discharge_patients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Discharge admissions, stamping the time and freeing the bed on the first discharge only."""
    return finish(discharge_job(Hospital(spark, root)), out)


def occupy_beds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every bed holding an active admission is occupied; other beds keep their stored status."""
    h = Hospital(spark, root)
    held = h.active_admissions.select("bed_id").distinct().withColumn("_held", F.lit(True))
    beds = h.beds.join(held, "bed_id", "left").withColumn(
        "status", F.when(F.col("_held"), F.lit("occupied")).otherwise(F.col("status")))
    return finish(ChangeResult(beds.select("bed_id", "status"), {"beds": beds.select(*h.beds.columns)}), out)


def release_beds(spark: SparkSession, root: str) -> DataFrame:
    """Bed status after the requested discharges: beds of stays moving from admitted become available."""
    h = Hospital(spark, root)
    targets = requests_of(h, "discharge_patient").select(F.col("target_id").alias("admission_id")).distinct()
    freed = (h.active_admissions.join(targets, "admission_id", "left_semi").select("bed_id").distinct()
             .withColumn("_free", F.lit(True)))
    beds = h.beds.join(freed, "bed_id", "left")
    return beds.select("bed_id", F.when(F.col("_free"), F.lit("available")).otherwise(F.col("status")).alias("status"))
