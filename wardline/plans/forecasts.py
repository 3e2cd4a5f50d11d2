"""Estimates about appointments to come."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.lineage import save
from wardline.plans.common import Hospital, as_timestamp
from wardline.schemas import DOMAINS

PRIOR = 2.0  # outcomes at the overall rate that every patient and doctor starts with


def _record(past: DataFrame, who: str) -> DataFrame:
    """Outcomes and cancellations of each ``who``, apart for the two halves of the past."""
    return past.filter(F.col(who).isNotNull()).groupBy(who).agg(
        *[F.count_if(F.col("half") == i).alias(f"_{who}_n{i}") for i in (0, 1)],
        *[F.count_if((F.col("half") == i) & (F.col("label") == 1)).alias(f"_{who}_c{i}") for i in (0, 1)])


def _log_odds(who: str, rate: float) -> Column:
    """Log-odds of cancelling by the record of ``who``: an outcome is never judged by its own half of the past."""
    def total(kind):
        return reduce(add, [F.when(F.col("half") == i, 0).otherwise(F.coalesce(f"_{who}_{kind}{i}", F.lit(0))) for i in (0, 1)])

    share = (total("c") + PRIOR * rate) / (total("n") + PRIOR)
    return F.ln(share / (1 - share))


def predict_cancellations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How likely each appointment after ``as_of`` is to be cancelled, for the staff to call the patient.

    A logistic regression learns from all outcomes up to ``as_of``: the kind of appointment, how long ahead it was
    booked, and how often its patient and doctor had others cancelled. Outcomes are split in halves by appointment
    id, each judged by the records of the other, so that chance alone teaches nothing. If the past holds
    only one outcome or none, all risks are the share of cancellations with one outcome of each kind added."""
    now = F.lit(as_timestamp(as_of)).cast("timestamp_ntz")
    known = (F.col("appt_datetime") <= now) & F.col("status").isin("completed", "cancelled")
    open_ = (F.col("appt_datetime") > now) & F.col("status").isin("scheduled", "confirmed", "waiting")
    ahead = F.timestamp_diff("MINUTE", F.col("created_at").cast("timestamp_ntz"), F.col("appt_datetime")) / 1440
    rows = Hospital(spark, root).appointments.filter(known | open_).select(
        "appt_id", "patient_id", "doctor_id", "appt_datetime", "appt_type",
        F.ln(1 + F.greatest(F.coalesce(ahead, F.lit(0)), F.lit(0))).alias("ahead"),
        F.when(known, (F.col("status") == "cancelled").cast("double")).alias("label"),
        F.when(known, F.pmod(F.xxhash64("appt_id"), F.lit(2))).otherwise(-1).alias("half"))
    past = rows.filter(F.col("label").isNotNull())
    outcomes, cancelled = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    rate = (cancelled + 1) / (outcomes + 2)
    result = ["appt_id", "patient_id", "appt_datetime"]
    if cancelled in (0, outcomes):
        return rows.filter(F.col("label").isNull()).select(*result, F.lit(rate).alias("risk"))
    for who in ("patient_id", "doctor_id"):
        rows = rows.join(_record(past, who), who, "left")
    kinds = [F.coalesce((F.col("appt_type") == kind).cast("double"), F.lit(0.0)).alias(f"kind{i}") for i, kind in enumerate(DOMAINS["appt_type"])]
    inputs = [*kinds, F.col("ahead"), _log_odds("patient_id", rate).alias("patient"), _log_odds("doctor_id", rate).alias("doctor")]
    rows = save(rows.select(*result, "label", *inputs))
    names = [c for c in rows.columns if c not in (*result, "label")]
    past = VectorAssembler(inputCols=names, outputCol="features").transform(rows.filter(F.col("label").isNotNull()))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(past.select("features", "label"))
    score = reduce(add, [F.col(c) * float(w) for c, w in zip(names, model.coefficients)], F.lit(float(model.intercept)))
    return rows.filter(F.col("label").isNull()).select(*result, (1 / (1 + F.exp(-score))).alias("risk"))
