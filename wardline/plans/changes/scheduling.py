"""Appointment bookings and status changes, doctor additions and duty changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import ci
from wardline.functions.validation import (
    as_date,
    as_datetime,
    as_long,
    canonical,
    first_reason,
    in_domain,
    is_date,
    is_datetime,
    is_integer,
    present,
    too_long,
)
from wardline.operators.conflicts import first_accepted, first_come
from wardline.operators.lineage import cut
from wardline.operators.ordering import position_within
from wardline.plans.changes.common import ChangeResult, assign_ids, finish, max_id, null_if_empty, requests_of
from wardline.plans.common import Hospital, as_timestamp
from wardline.schemas import DOMAINS, REQUIRED_FIELDS

SEQ = "request_seq"


def missing(kind: str) -> Column:
    cond = F.lit(False)
    for f in REQUIRED_FIELDS[kind]:
        cond = cond | ~present(F.col(f))
    return cond


def book_job(h: Hospital) -> ChangeResult:
    """Book appointments: one live booking per doctor and time, one open visit per patient, doctor and day.

    Stored appointments and earlier accepted bookings are both "held"; an
    accepted booking is 'scheduled', so it blocks its slot and its
    patient-doctor day for later requests.
    """
    r = requests_of(h, "book_appointment")
    r = r.withColumn("_p", as_long(F.col("patient_id"))).withColumn("_d", as_long(F.col("doctor_id"))) \
        .withColumn("_t", as_datetime(F.col("appt_datetime")))
    r = r.withColumn("_day", F.to_date("_t"))
    slot, visit = ["_d", "_t"], ["_p", "_d", "_day"]
    appts = h.appointments
    # Only stored appointments of the doctors and days asked for are looked at further.
    asked = r.filter(F.col("_d").isNotNull() & F.col("_day").isNotNull()).select("_d", "_day").distinct()
    stored = cut(appts.select(F.col("patient_id").alias("_p"), F.col("doctor_id").alias("_d"), F.col("appt_datetime").alias("_t"),
                              F.to_date("appt_datetime").alias("_day"), "status").join(asked, ["_d", "_day"], "left_semi"))
    slots = stored.groupBy(*slot).agg(F.max(F.when(F.col("status") != "cancelled", True)).alias("_live"),
                                      F.max(F.when(F.col("status") == "cancelled", True)).alias("_cancelled"))
    open_visits = stored.filter(~F.col("status").isin("cancelled", "completed")).select(*visit).distinct().withColumn("_open", F.lit(True))
    patients = h.patients.select(F.col("patient_id").alias("_p"), F.col("full_name").alias("patient_name")) \
        .dropDuplicates(["_p"])
    doctors = h.doctors.select(F.col("doctor_id").alias("_d"), F.col("full_name").alias("doctor_name")) \
        .dropDuplicates(["_d"])
    r = (r.join(slots, slot, "left").join(open_visits, visit, "left")
         .join(patients, "_p", "left").join(doctors, "_d", "left"))
    miss = missing("book_appointment")
    bad_value = (~is_integer(F.col("patient_id")) | ~is_integer(F.col("doctor_id"))
                 | ~is_datetime(F.col("appt_datetime")) | ~in_domain(F.col("appt_type"), "appt_type"))
    orphan = F.col("patient_name").isNull() | F.col("doctor_name").isNull()
    r = r.withColumn("_slot", F.when(F.col("_day").isNotNull(), F.concat(F.col("_d").cast("string"), F.lit("|"), F.col("_t").cast("string"))))
    r = r.withColumn("_visit", F.concat(*[part for c in visit for part in (F.col(c).cast("string"), F.lit("|"))]))
    r = cut(r.withColumn("_static_ok", ~(F.col("corrupt") | miss | bad_value)))
    cands = r.filter(F.col("_static_ok") & F.col("_live").isNull() & F.col("_open").isNull()
                     & F.col("_cancelled").isNull() & ~orphan)
    accepted_seqs = first_come(cands.select(SEQ, "_slot", "_visit"), SEQ, ["_slot", "_visit"])
    accepted = cands.join(accepted_seqs, SEQ, "left_semi").select(SEQ, "_slot", "_visit")
    numbered = cut(assign_ids(accepted, SEQ, "appt_id", max_id(appts, "appt_id")))
    judged = (r.join(first_accepted(numbered, SEQ, "_slot", "_fs"), "_slot", "left")
              .join(first_accepted(numbered, SEQ, "_visit", "_fv"), "_visit", "left"))
    reason = first_reason([
        ("bad_request", F.col("corrupt")), ("missing_field", miss), ("bad_value", bad_value),
        ("slot_taken", F.col("_live").isNotNull() | (F.col("_fs") < F.col(SEQ))),
        ("same_day", F.col("_open").isNotNull() | (F.col("_fv") < F.col(SEQ))),
        ("duplicate_slot", F.col("_cancelled").isNotNull()),
        ("missing_parent", orphan)])
    judged = cut(judged.withColumn("reason", reason).join(numbered.select(SEQ, "appt_id"), SEQ, "left"))
    ok = F.col("reason").isNull()
    outcomes = judged.select(SEQ, ok.alias("accepted"), "reason", "appt_id",
                             F.when(ok, F.col("patient_name")).alias("patient_name"),
                             F.when(ok, F.col("doctor_name")).alias("doctor_name"))
    created = judged.filter(ok).select(
        "appt_id", F.col("_p").alias("patient_id"), F.col("_d").alias("doctor_id"), F.col("_t").alias("appt_datetime"),
        canonical(F.col("appt_type"), "appt_type").alias("appt_type"), F.lit("scheduled").alias("status"),
        null_if_empty(F.col("notes")).alias("notes"), F.col("request_ts").cast("timestamp").alias("created_at"),
        F.col("request_ts").cast("timestamp").alias("updated_at"))
    return ChangeResult(outcomes, {"appointments": appts.unionByName(created)})


def book_appointments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Book appointments, refusing taken slots and same-day repeat visits, and assign ids."""
    return finish(book_job(Hospital(spark, root)), out)


def _status_job(requests: DataFrame, table: DataFrame, key: str, status_col: str, domain: str,
                field: str = "status") -> tuple[DataFrame, DataFrame]:
    """Last accepted status per row wins; exact spelling required; unknown targets match nothing."""
    known = table.select(F.col(key).alias("target_id"), F.col(status_col).alias("_stored")).dropDuplicates(["target_id"])
    r = requests.join(known.withColumn("_known", F.lit(True)), "target_id", "left")
    bad = ~F.coalesce(F.col(field).isin(*DOMAINS[domain]), F.lit(False))
    r = cut(r.withColumn("reason", F.when(bad, F.lit("bad_status"))).withColumn(
        "matched", F.col("_known").isNotNull()))
    last = (r.filter(F.col("reason").isNull() & F.col("matched")).groupBy("target_id")
            .agg(F.max_by(F.col(field), F.col(SEQ)).alias("_last")))
    r = r.join(last, "target_id", "left")
    final = F.when(F.col("matched"), F.coalesce(F.col("_last"), F.col("_stored")))
    outcomes = r.select(SEQ, F.col("target_id").alias(key), F.col("reason").isNull().alias("accepted"), "matched",
                        "reason", final.alias("final_status"))
    new_table = (table.join(last.select(F.col("target_id").alias(key), "_last"), key, "left")
                 .withColumn(status_col, F.coalesce(F.col("_last"), F.col(status_col))).drop("_last"))
    return outcomes, new_table.select(*table.columns)


def appointment_status_job(h: Hospital) -> ChangeResult:
    outcomes, table = _status_job(requests_of(h, "set_appointment_status"), h.appointments, "appt_id", "status",
                                  "appt_status")
    return ChangeResult(outcomes, {"appointments": table})


def set_appointment_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Change appointment statuses; the last accepted request per appointment wins."""
    return finish(appointment_status_job(Hospital(spark, root)), out)


def cancel_job(h: Hospital) -> ChangeResult:
    r = requests_of(h, "cancel_appointment")
    known = h.appointments.select(F.col("appt_id").alias("target_id")).distinct().withColumn("_k", F.lit(True))
    outcomes = cut(r.join(known, "target_id", "left").select(
        SEQ, F.col("target_id").alias("appt_id"), F.col("_k").isNotNull().alias("matched")))
    targets = outcomes.filter("matched").select("appt_id").distinct().withColumn("_c", F.lit(True))
    table = (h.appointments.join(targets, "appt_id", "left")
             .withColumn("status", F.when(F.col("_c"), F.lit("cancelled")).otherwise(F.col("status"))).drop("_c"))
    return ChangeResult(outcomes, {"appointments": table.select(*h.appointments.columns)})


def cancel_appointments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cancel appointments by marking them cancelled; the rows stay."""
    return finish(cancel_job(Hospital(spark, root)), out)


def add_doctors_job(h: Hospital) -> ChangeResult:
    """Add doctors; employee codes and non-empty emails must be new, ignoring case and accents."""
    stored = h.doctors
    r = requests_of(h, "add_doctor")
    r = r.withColumn("_code", F.when(present(F.col("emp_code")), ci("emp_code"))) \
        .withColumn("_email", F.when(present(F.col("email")), ci("email")))
    codes = stored.filter(F.col("emp_code").isNotNull()).select(ci("emp_code").alias("_code")).distinct() \
        .withColumn("_stored_code", F.lit(True))
    emails = stored.filter(present(F.col("email"))).select(ci("email").alias("_email")).distinct() \
        .withColumn("_stored_email", F.lit(True))
    depts = h.departments.select(F.col("dept_id").alias("_dept")).distinct().withColumn("_dept_ok", F.lit(True))
    r = (r.withColumn("_dept", as_long(F.col("dept_id"))).join(codes, "_code", "left").join(emails, "_email", "left")
         .join(depts, "_dept", "left"))
    miss = missing("add_doctor")
    given_exp = present(F.col("experience_yrs"))
    bad_value = (~is_integer(F.col("dept_id")) | (given_exp & ~is_integer(F.col("experience_yrs"), 0, 127))
                 | (present(F.col("joined_date")) & ~is_date(F.col("joined_date"))))
    long = too_long(F.col("emp_code"), 10) | too_long(F.col("full_name"), 100) | too_long(F.col("email"), 100)
    orphan = F.col("_dept_ok").isNull()
    stored_dup = F.col("_stored_code").isNotNull() | F.col("_stored_email").isNotNull()
    r = cut(r.withColumn("_static_ok", ~(F.col("corrupt") | miss | bad_value | long | orphan)))
    cands = r.filter(F.col("_static_ok") & ~stored_dup)
    accepted_seqs = first_come(cands.select(SEQ, "_code", "_email"), SEQ, ["_code", "_email"])
    accepted = cands.join(accepted_seqs, SEQ, "left_semi").select(SEQ, "_code", "_email")
    numbered = cut(assign_ids(accepted, SEQ, "doctor_id", max_id(stored, "doctor_id")))
    judged = (r.join(first_accepted(numbered, SEQ, "_code", "_fc"), "_code", "left")
              .join(first_accepted(numbered, SEQ, "_email", "_fe"), "_email", "left"))
    dup = stored_dup | (F.col("_fc") < F.col(SEQ)) | (F.col("_fe") < F.col(SEQ))
    reason = first_reason([("bad_request", F.col("corrupt")), ("missing_field", miss),
                           ("duplicate_code_or_email", dup), ("bad_value", bad_value), ("too_long", long),
                           ("missing_parent", orphan)])
    judged = cut(judged.withColumn("reason", reason).drop("doctor_id").join(numbered.select(SEQ, "doctor_id"), SEQ, "left"))
    ok = F.col("reason").isNull()
    exp = F.when(ok, F.when(given_exp, F.col("experience_yrs").try_cast("tinyint")).otherwise(F.lit(0).cast("tinyint")))
    outcomes = judged.select(SEQ, ok.alias("accepted"), "reason", "doctor_id", exp.alias("experience_yrs"),
                             F.when(ok, F.lit("on-duty")).alias("status"))
    created = judged.filter(ok).select(
        "doctor_id", "emp_code", "full_name", "specialization", F.col("_dept").alias("dept_id"),
        null_if_empty(F.col("qualification")).alias("qualification"), exp.alias("experience_yrs"),
        null_if_empty(F.col("phone")).alias("phone"), null_if_empty(F.col("email")).alias("email"),
        F.lit("on-duty").alias("status"), as_date(F.col("joined_date")).alias("joined_date"),
        F.col("request_ts").cast("timestamp").alias("created_at"),
        F.col("request_ts").cast("timestamp").alias("updated_at"))
    return ChangeResult(outcomes, {"doctors": stored.unionByName(created)})


def add_doctors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add doctors, refusing a repeated employee code or email, with defaults and new ids."""
    return finish(add_doctors_job(Hospital(spark, root)), out)


def doctor_status_job(h: Hospital) -> ChangeResult:
    outcomes, table = _status_job(requests_of(h, "set_doctor_status"), h.doctors, "doctor_id", "status",
                                  "doctor_status")
    return ChangeResult(outcomes, {"doctors": table})


def set_doctor_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Change doctors' duty status; the last accepted request per doctor wins."""
    return finish(doctor_status_job(Hospital(spark, root)), out)


def cover_job(h: Hospital, as_of=None) -> ChangeResult:
    """Hand open appointments of doctors on leave to colleagues on duty who have none at that time.

    The n-th appointment of a department and time goes to its n-th free colleague. That one is found by counting
    past the busy colleagues, so free ones are never listed for each time."""
    later = h.appointments.filter(F.col("appt_datetime") > F.lit(as_timestamp(as_of)).cast("timestamp_ntz"))
    away = h.doctors.filter(F.col("status") == "leave").select("doctor_id", "dept_id")
    affected = later.filter(F.col("status").isin("scheduled", "confirmed", "waiting")).join(away, "doctor_id").select(
        "appt_id", "patient_id", "appt_datetime", "doctor_id", "dept_id")
    place = ["dept_id", "appt_datetime"]
    affected = cut(position_within(affected, place, [F.col("appt_id")], "_nth"))
    on_duty = position_within(h.doctors.filter(F.col("status") == "on-duty").select("doctor_id", "dept_id"), ["dept_id"], [F.col("doctor_id")], "_place")
    on_duty = cut(on_duty)
    busy = (later.select("doctor_id", "appt_datetime").join(affected.select("appt_datetime").distinct(), "appt_datetime", "left_semi")
            .join(on_duty, "doctor_id").groupBy(*place).agg(F.array_sort(F.collect_set("_place")).alias("_busy")))
    # So many colleagues are free before each busy one.
    free_before = F.transform("_busy", lambda p, i: p - i - 1)
    rows = affected.join(busy.select(*place, free_before.alias("_free")), place, "left")
    passed = F.when(F.col("_free").isNull(), 0).otherwise(F.size(F.filter("_free", lambda n: n < F.col("_nth"))))
    colleagues = on_duty.select("dept_id", "_place", F.col("doctor_id").alias("new_doctor_id"))
    rows = rows.withColumn("_place", F.col("_nth") + passed).join(colleagues, ["dept_id", "_place"], "left")
    outcomes = cut(rows.select("appt_id", "patient_id", "appt_datetime", "doctor_id", F.col("new_doctor_id").isNotNull().alias("covered"), "new_doctor_id"))
    moved = outcomes.filter("covered").select("appt_id", "new_doctor_id")
    appts = h.appointments.join(moved, "appt_id", "left").withColumn("doctor_id", F.coalesce("new_doctor_id", "doctor_id"))
    return ChangeResult(outcomes, {"appointments": appts.select(*h.appointments.columns)})


def cover_leave(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Open appointments of doctors on leave, each with the colleague who takes it, or none if all are busy."""
    return finish(cover_job(Hospital(spark, root), as_of), out)
