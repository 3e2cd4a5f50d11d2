"""Phones that move between patients, and the versions that updates leave behind."""

import datetime as dt
import json
import random

from wardline.plans.changes import patients
from wardline.plans.common import Hospital
from wardline.schemas import PATIENT_FIELDS, TABLES

NOON = dt.datetime(2026, 1, 5, 12)


def made_up_hospital(spark, root, phones, updates):
    """``phones`` by patient, and updates as (patient, phone, whether the gender is given right)."""
    person = {"gender": "Other", "blood_group": "O+", "full_name": "Made Up", "dob": dt.date(1990, 5, 17)}
    stored = [tuple({**person, "patient_id": i, "phone": phone}.get(c) for c in TABLES["patients"].fieldNames()) for i, phone in phones.items()]
    body = {**person, "dob": "1990-05-17"}
    requests = [(seq, NOON, "update_patient", t, json.dumps({**body, "phone": phone, **({} if good else {"gender": "?"})}))
                for seq, (t, phone, good) in enumerate(updates)]
    return Hospital(spark, root, {"patients": spark.createDataFrame(stored, TABLES["patients"]),
                                  "change_requests": spark.createDataFrame(requests, TABLES["change_requests"])})


def test_phones_change_hands(spark, sf0001):
    """Many small families that swap phones, against one update after another."""
    pick = random.Random(3)
    phones, updates = {}, []
    for family in range(120):
        members = [family * 10 + i for i in range(pick.randrange(1, 5))]
        numbers = [f"{family:03}555000{i}" for i in range(pick.randrange(1, 6))]
        phones |= {m: pick.choice([*numbers, f"{family:03}777{m:04}"]) for m in members}
        updates += [(pick.choice([*members, family * 10 + 9, None]), pick.choice(numbers), pick.random() < 0.9) for _ in range(pick.randrange(14))]
    pick.shuffle(updates)
    held, expected = dict(phones), {}
    for seq, (t, phone, good) in enumerate(updates):
        expected[seq] = "duplicate_phone" if any(p == phone and q != t for q, p in held.items()) else None if good else "bad_value"
        if expected[seq] is None and t in held:
            held[t] = phone
    result = patients.update_job(made_up_hospital(spark, sf0001, phones, updates))
    assert {r.request_seq: r.reason for r in result.outcomes.collect()} == expected
    assert {r.patient_id: r.phone for r in result.tables["patients"].collect()} == held


def test_history_ends_in_the_updated_table(spark, sf001, scratch):
    history = patients.patient_detail_history(spark, sf001).cache()
    outcomes = patients.update_patients(spark, sf001, f"{scratch}/updated").filter("accepted and matched")
    table = spark.read.parquet(f"{scratch}/updated/patients").select("patient_id", *PATIENT_FIELDS)
    latest = history.filter("to_seq is null").select("patient_id", *PATIENT_FIELDS)
    assert latest.count() == table.count() and latest.exceptAll(table).isEmpty()
    versions = {}
    for r in history.collect():
        versions.setdefault(r.patient_id, []).append(r)
    for rows in versions.values():
        rows.sort(key=lambda r: r.version)
        assert [r.version for r in rows] == list(range(1, len(rows) + 1))
        assert [r.to_seq for r in rows] == [*[r.from_seq for r in rows[1:]], None]
        assert rows[0].from_seq is None and rows[0].changed_at is None
    assert sorted(r.from_seq for rows in versions.values() for r in rows[1:]) == sorted(r.request_seq for r in outcomes.collect())
    assert max(map(len, versions.values())) > 2
