"""What the estimated risk of a cancellation must reflect. The appointments are made up."""

import datetime as dt
import random
import uuid
from statistics import mean

import pytest

from wardline.plans import forecasts
from wardline.schemas import DOMAINS, TABLES

NOW = dt.datetime(2025, 12, 31, 23, 59, 59)
KINDS = DOMAINS["appt_type"]


def risks(spark, scratch, cancels, past=25_000, shuffle=None):
    """Risks by appointment id, if past ones were cancelled with the chance ``cancels(kind, patient)``."""
    pick, rows = random.Random(8), []
    for i in range(past + 2000):
        patient, time = pick.randrange(3000), dt.timedelta(hours=pick.randrange(1, 9000))
        when, booked = (NOW - time if i < past else NOW + time / 10), dt.timedelta(hours=pick.randrange(400))
        status = ("cancelled" if pick.random() < cancels(i % 5, patient) else "completed") if i < past else "waiting"
        rows.append({"appt_id": i, "patient_id": patient, "doctor_id": pick.randrange(40), "appt_datetime": when,
                     "appt_type": KINDS[i % 5], "status": status, "created_at": when - booked})
    if shuffle:
        shuffle.shuffle(rows)
    root = f"{scratch}/forecast-{uuid.uuid4().hex}"
    table = spark.createDataFrame([tuple(r.get(c) for c in TABLES["appointments"].names) for r in rows], TABLES["appointments"])
    table.write.parquet(f"{root}/appointments.parquet")
    found = forecasts.predict_cancellations(spark, root).collect()
    assert sorted(r.appt_id for r in found) == list(range(past, past + 2000)) and all(0 <= r.risk <= 1 for r in found)
    return {r.appt_id: r for r in found}


def test_kind_alone(spark, scratch):
    rates = [0.02, 0.2, 0.5, 0.7, 0.95]
    found = risks(spark, scratch, lambda kind, patient: rates[kind])
    for kind, rate in enumerate(rates):
        assert mean(r.risk for i, r in found.items() if i % 5 == kind) == pytest.approx(rate, abs=0.05)


def test_pure_chance_in_any_order(spark, scratch):
    found = risks(spark, scratch, lambda kind, patient: 0.3)
    assert mean(abs(r.risk - 0.3) < 0.1 for r in found.values()) >= 0.95
    again = risks(spark, scratch, lambda kind, patient: 0.3, shuffle=random.Random(1))
    assert max(abs(again[i].risk - r.risk) for i, r in found.items()) < 0.01


def test_patients_who_always_cancel(spark, scratch):
    found = risks(spark, scratch, lambda kind, patient: patient % 2).values()
    assert mean(r.risk for r in found if r.patient_id % 2) - mean(r.risk for r in found if r.patient_id % 2 == 0) > 0.5


@pytest.mark.parametrize("past", [0, 10])
def test_one_outcome_only(spark, scratch, past):
    assert {r.risk for r in risks(spark, scratch, lambda kind, patient: 0, past).values()} == {1 / (past + 2)}
