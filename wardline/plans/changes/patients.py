"""Patient registration, update and deletion requests, and the first-row-wins bulk load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.codes import padded
from wardline.functions.text import ci
from wardline.functions.validation import (
    as_date,
    canonical,
    first_reason,
    in_domain,
    is_date,
    is_phone,
    present,
    too_long,
)
from wardline.operators.conflicts import first_accepted, first_come
from wardline.operators.lineage import cut, save
from wardline.operators.ordering import position_within, top_k_within, with_position
from wardline.plans.changes.common import ChangeResult, assign_ids, finish, max_id, null_if_empty, requests_of
from wardline.plans.common import Hospital
from wardline.schemas import PATIENT_FIELDS, REQUIRED_FIELDS

SEQ = "request_seq"


def _missing(kind: str):
    cond = F.lit(False)
    for f in REQUIRED_FIELDS[kind]:
        cond = cond | ~present(F.col(f))
    return cond


def _bad_patient_values():
    return ~is_date(F.col("dob")) | ~in_domain(F.col("gender"), "gender") | ~in_domain(F.col("blood_group"), "blood_group")


def register_job(h: Hospital) -> ChangeResult:
    """Register patients; phones must be new (exactly), emails new ignoring case and accents."""
    stored = h.patients
    r = requests_of(h, "register_patient").withColumn(
        "_email", F.when(present(F.col("email")), ci("email")))
    holders = (stored.filter(F.col("phone").isNotNull()).groupBy("phone")
               .agg(F.min_by("patient_code", "patient_id").alias("_stored_holder")))
    emails = stored.filter(present(F.col("email"))).select(ci("email").alias("_email")).distinct() \
        .withColumn("_stored_email", F.lit(True))
    r = r.join(holders, "phone", "left").join(emails, "_email", "left")
    missing = _missing("register_patient")
    bad_phone = ~is_phone(F.col("phone"))
    bad_value = _bad_patient_values()
    long = too_long(F.col("full_name"), 100) | too_long(F.col("email"), 100) | too_long(F.col("emergency_name"), 100)
    r = cut(r.withColumn("_static_ok", ~(F.col("corrupt") | missing | bad_phone | bad_value | long)))
    cands = r.filter(F.col("_static_ok") & F.col("_stored_holder").isNull() & F.col("_stored_email").isNull())
    accepted_seqs = first_come(cands.select(SEQ, "phone", "_email"), SEQ, ["phone", "_email"])
    accepted = cands.join(accepted_seqs, SEQ, "left_semi")
    numbered = assign_ids(accepted.select(SEQ, "phone", "_email"), SEQ, "patient_id", max_id(stored, "patient_id"))
    numbered = cut(numbered.withColumn("patient_code", padded("P", F.col("patient_id"), 4)))
    first_phone = numbered.groupBy("phone").agg(
        F.min_by(F.struct(F.col(SEQ).alias("_s"), F.col("patient_code").alias("_c")), SEQ).alias("_fp"))
    first_email = first_accepted(numbered, SEQ, "_email", "_fe")
    judged = r.join(first_phone, "phone", "left").join(first_email, "_email", "left")
    phone_taken = F.col("_stored_holder").isNotNull() | (F.col("_fp._s") < F.col(SEQ))
    email_taken = F.col("_email").isNotNull() & (F.col("_stored_email").isNotNull() | (F.col("_fe") < F.col(SEQ)))
    reason = first_reason([
        ("bad_request", F.col("corrupt")), ("missing_field", missing), ("bad_phone", bad_phone),
        ("duplicate_phone", phone_taken), ("duplicate_email", email_taken), ("bad_value", bad_value),
        ("too_long", long)])
    judged = judged.withColumn("reason", reason).drop("patient_id").join(
        numbered.select(SEQ, "patient_id", "patient_code"), SEQ, "left")
    holder = F.when(F.col("reason") == "duplicate_phone", F.coalesce(F.col("_stored_holder"), F.col("_fp._c")))
    outcomes = judged.select(SEQ, F.col("reason").isNull().alias("accepted"), "reason", "patient_id",
                             "patient_code", holder.alias("holder_code"))
    created = judged.filter(F.col("reason").isNull()).select(
        "patient_id", "patient_code", "full_name", as_date(F.col("dob")).alias("dob"),
        canonical(F.col("gender"), "gender").alias("gender"),
        canonical(F.col("blood_group"), "blood_group").alias("blood_group"), "phone",
        null_if_empty(F.col("email")).alias("email"), null_if_empty(F.col("address")).alias("address"),
        null_if_empty(F.col("emergency_name")).alias("emergency_name"),
        null_if_empty(F.col("emergency_phone")).alias("emergency_phone"),
        F.col("request_ts").cast("timestamp").alias("created_at"),
        F.col("request_ts").cast("timestamp").alias("updated_at"))
    return ChangeResult(outcomes, {"patients": stored.unionByName(created)})


def register_patients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Register new patients, refusing bad fields and duplicate phones or emails; assign ids and codes."""
    return finish(register_job(Hospital(spark, root)), out)


def assign_patient_codes(spark: SparkSession, root: str) -> DataFrame:
    """Ids and codes of the patients registration accepts, in arrival order."""
    outcomes = register_job(Hospital(spark, root)).outcomes
    return outcomes.filter("accepted").select(SEQ, "patient_id", "patient_code")


def _taken_phones(stored: DataFrame, asked: DataFrame) -> DataFrame:
    """Of ``asked`` (``request_seq``, patient ``t``, ``phone``, ``writes``), the requests whose phone another
    patient holds at that moment.

    A phone that one patient alone holds or asks for is never taken. The others are settled in rounds. Each
    patient's known changes show who holds a phone from when to when, and for how long that is sure,
    which is until the patient's next open request. A request within a sure time of another patient is
    refused. It is free if no other holds the phone and none asked for it earlier and is still open. The
    earliest open request is always one or the other.
    """
    holders = stored.select("phone", F.col("patient_id").alias("q"))
    people = (asked.select("phone", F.coalesce("t", F.lit(-1)).alias("q"))
              .union(holders.join(asked, "phone", "left_semi")).distinct())
    people = save(people)
    contested = save(people.groupBy("phone").agg(F.count(F.lit(1)).alias("people")).filter("people > 1"))
    open_ = save(asked.join(contested, "phone", "left_semi"))
    involved = people.join(contested, "phone", "left_semi").select("q").distinct()
    changes = (asked.filter("writes").join(contested, "phone", "left_anti").select(F.col("t").alias("q"), SEQ, "phone")
               .unionByName(holders.withColumn(SEQ, F.lit(-(1 << 62)))))
    known = save(changes.join(involved, "q", "left_semi"))
    later = Window.partitionBy("q").orderBy(F.desc(SEQ))
    taken = asked.select(SEQ).limit(0)
    while not open_.isEmpty():
        moves = known.withColumn("known", F.lit(True)).unionByName(
            open_.filter("writes").select(F.col("t").alias("q"), SEQ, "phone", F.lit(False).alias("known")))
        held = (moves.withColumn("sure_until", F.lag(SEQ).over(later))
                .withColumn("until", F.min(F.when(F.col("known"), F.col(SEQ))).over(later.rowsBetween(Window.unboundedPreceding, -1)))
                .filter("known").withColumnRenamed(SEQ, "since").drop("known"))
        at = F.col(SEQ)
        clashes = (open_.join(held, "phone").filter(~F.col("q").eqNullSafe(F.col("t")) & (F.col("since") < at))
                   .filter(F.col("until").isNull() | (F.col("until") > at))
                   .groupBy(SEQ).agg(F.max(F.col("sure_until").isNull() | (F.col("sure_until") > at)).alias("taken")))
        asking = open_.filter("writes").groupBy("phone", "t").agg(F.min(SEQ).alias("first"))
        asking = (top_k_within(asking, ["phone"], [F.col("first")], 2, "n").groupBy("phone")
                  .agg(*[F.max(F.when(F.col("n") == n, F.struct("t", "first"))).alias(f"ask{n}") for n in (1, 2)]))
        other = F.when(F.col("ask1.t").eqNullSafe(F.col("t")), F.col("ask2.first")).otherwise(F.col("ask1.first"))
        judged = save(open_.join(clashes, SEQ, "left").join(asking, "phone", "left").select(
            *open_.columns, F.when(F.col("taken"), "taken").when(F.col("taken").isNull() & F.coalesce(other > at, F.lit(True)), "free").alias("found")))
        taken = taken.union(judged.filter("found = 'taken'").select(SEQ))
        known = save(known.unionByName(judged.filter("found = 'free' and writes").select(F.col("t").alias("q"), SEQ, "phone")))
        open_ = judged.filter("found is null").drop("found")
    return taken


def judged_updates(h: Hospital) -> DataFrame:
    """Update requests with ``t``, the patient, ``matched``, if stored, and ``reason``, NULL if accepted."""
    r = requests_of(h, "update_patient").withColumn("t", F.col("target_id"))
    missing, bad_value = _missing("update_patient"), _bad_patient_values()
    known = h.patients.select(F.col("patient_id").alias("t")).distinct().withColumn("_known", F.lit(True))
    r = save(r.join(known, "t", "left").withColumn("matched", F.coalesce("_known", F.lit(False))).drop("_known"))
    asked = r.filter(~(F.col("corrupt") | missing)).select(SEQ, "t", "phone", (F.col("matched") & ~bad_value).alias("writes"))
    taken = _taken_phones(h.patients, asked).withColumn("_taken", F.lit(True))
    reason = first_reason([("bad_request", F.col("corrupt")), ("missing_field", missing),
                           ("duplicate_phone", F.col("_taken")), ("bad_value", bad_value)])
    return save(r.join(taken, SEQ, "left").withColumn("reason", reason).drop("_taken"))


def _new_details(judged: DataFrame) -> DataFrame:
    """The details that each accepted update of a stored patient sets, with its ``request_seq`` and ``request_ts``."""
    typed = {"dob": as_date(F.col("dob"))} | {c: canonical(F.col(c), c) for c in ("gender", "blood_group")}
    return judged.filter(F.col("reason").isNull() & F.col("matched")).select(
        F.col("t").alias("patient_id"), SEQ, "request_ts", *[typed.get(c, F.col(c)).alias(c) for c in PATIENT_FIELDS])


def update_job(h: Hospital) -> ChangeResult:
    """Overwrite patient details; the last accepted update of a patient stands."""
    stored, judged = h.patients, judged_updates(h)
    outcomes = judged.select(SEQ, F.col("t").alias("patient_id"), F.col("reason").isNull().alias("accepted"),
                             "matched", "reason")
    last = _new_details(judged).groupBy("patient_id").agg(
        F.max_by(F.struct(*PATIENT_FIELDS, F.col("request_ts").cast("timestamp").alias("updated_at")), SEQ).alias("u"))
    updated = F.col("u").isNotNull()
    table = stored.join(last, "patient_id", "left").select(*[
        F.when(updated, F.col("u")[c]).otherwise(F.col(c)).alias(c) if c in (*PATIENT_FIELDS, "updated_at") else c for c in stored.columns])
    return ChangeResult(outcomes, {"patients": table})


def update_patients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overwrite patient details, refusing a phone that another patient holds at that moment."""
    return finish(update_job(Hospital(spark, root)), out)


def patient_detail_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each patient's details: the stored row, then one for each accepted update.

    Versions are numbered in one order over all patients, so that one who changes very often does
    not burden a single task."""
    h = Hospital(spark, root)
    updates = position_within(_new_details(judged_updates(h)), ["patient_id"], [F.col(SEQ)], "_n")
    updates = save(updates.withColumn("version", F.col("_n") + 1).drop("_n")).withColumnsRenamed({SEQ: "from_seq", "request_ts": "changed_at"})
    stored = h.patients.select("patient_id", F.lit(1).cast("bigint").alias("version"), F.lit(None).cast("bigint").alias("from_seq"),
                               F.lit(None).cast("timestamp_ntz").alias("changed_at"), *PATIENT_FIELDS)
    following = updates.select("patient_id", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq"))
    return stored.unionByName(updates).join(following, ["patient_id", "version"], "left").select(
        "patient_id", "version", "from_seq", "to_seq", "changed_at", *PATIENT_FIELDS)


def delete_job(h: Hospital) -> ChangeResult:
    """Delete patients unless admitted or referenced; later requests for a deleted patient match nothing."""
    r = requests_of(h, "delete_patient").withColumn("t", F.col("target_id"))
    stored = h.patients.select(F.col("patient_id").alias("t")).distinct().withColumn("_stored", F.lit(True))
    active = h.active_admissions.select(F.col("patient_id").alias("t")).distinct().withColumn("_active", F.lit(True))
    refs = (h.admissions.select(F.col("patient_id").alias("t"))
            .unionByName(h.appointments.select(F.col("patient_id").alias("t")))
            .unionByName(h.table("lab_reports", distinct=False).select(F.col("patient_id").alias("t")))
            .unionByName(h.bills.select(F.col("patient_id").alias("t")))
            .join(r.select("t").distinct(), "t", "left_semi").distinct().withColumn("_ref", F.lit(True)))
    r = cut(r.join(stored, "t", "left").join(active, "t", "left").join(refs, "t", "left"))
    deletable = F.col("_stored").isNotNull() & F.col("_active").isNull() & F.col("_ref").isNull()
    first = r.filter(deletable).groupBy("t").agg(F.min(SEQ).alias("_first"))
    r = r.join(first, "t", "left")
    reason = first_reason([("active_admission", F.col("_stored").isNotNull() & F.col("_active").isNotNull()),
                           ("referenced", F.col("_stored").isNotNull() & F.col("_ref").isNotNull())])
    outcomes = r.select(SEQ, F.col("t").alias("patient_id"), reason.isNull().alias("accepted"),
                        F.when(reason.isNotNull(), F.lit(True))
                        .otherwise(F.coalesce(F.col("_first") == F.col(SEQ), F.lit(False))).alias("matched"),
                        reason.alias("reason"))
    table = h.patients.join(first.select(F.col("t").alias("patient_id")), "patient_id", "left_anti")
    return ChangeResult(outcomes, {"patients": table})


def delete_patients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete patients on request unless they are admitted or still referenced by any history."""
    return finish(delete_job(Hospital(spark, root)), out)


def load_ignore(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bulk-load patients in id order into a new table, skipping rows that repeat a unique key.

    The first row wins and a skipped row claims nothing, which is exactly the
    first-come resolution over the keys id, code and phone (text keys
    compared ignoring case, accents and trailing spaces).
    """
    rows = Hospital(spark, root).patients
    order = [F.col("patient_id").asc_nulls_last(), F.col("patient_code"), F.col("phone"), F.col("full_name"),
             F.col("created_at"), F.col("email"), F.col("dob")]
    numbered = cut(with_position(rows, order, "_seq").withColumn("_code", ci("patient_code"))
                   .withColumn("_phone", ci("phone")))
    loaded_seqs = first_come(numbered.select("_seq", "patient_id", "_code", "_phone"), "_seq",
                             ["patient_id", "_code", "_phone"])
    loaded = numbered.join(loaded_seqs, "_seq", "left_semi")
    return finish(ChangeResult(loaded.select("patient_id", "patient_code", "phone"), {"patients": loaded.select(*rows.columns)}), out)
