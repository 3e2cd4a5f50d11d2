"""People registered more than once become one record. The people are made up."""

import datetime as dt
import uuid

from wardline.plans.changes import merging
from wardline.schemas import EXPORTED, TABLES

BORN = dt.date(1980, 1, 2)
ANA = {"full_name": "José  Roy", "dob": BORN, "gender": "Male", "blood_group": "A+"}
PEOPLE = [
    {**ANA, "patient_id": 3, "email": " ", "phone": "3"}, {**ANA, "patient_id": 5, "full_name": " jose roy ", "email": None, "address": "Hill 5"},
    {**ANA, "patient_id": 9, "email": "j@x.org", "address": "Hill 9"}, {**ANA, "patient_id": 1, "blood_group": "B+"},
    {**ANA, "patient_id": 2, "dob": dt.date(1980, 1, 3)}, {**ANA, "patient_id": 4, "full_name": "José Ray", "email": "ray@x.org"}]


def rows(spark, path):
    return [r.asDict() for r in spark.read.parquet(path).collect()]


def test_merge_keeps_the_history(spark, scratch):
    root, out = f"{scratch}/merge-{uuid.uuid4().hex}", f"{scratch}/merged-{uuid.uuid4().hex}"
    report = {"report_id": 1, "patient_id": 9, "remarks": "first"}
    given = {"patients": PEOPLE, "admissions": [{"admission_id": 1, "patient_id": 5}, {"admission_id": 2, "patient_id": 77}],
             "appointments": [{"appt_id": i, "patient_id": 9} for i in range(4)] + [{"appt_id": 9, "patient_id": 3}],
             "lab_reports": [report, report], "bills": [{"bill_id": 1, "patient_id": 4, "items": []}]}
    for name in EXPORTED:
        table = [tuple(r.get(c) for c in TABLES[name].names) for r in given.get(name, [])]
        spark.createDataFrame(table, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    got = merging.merge_patients(spark, root, out=out)
    assert sorted(map(tuple, got.collect())) == [(5, 3, 1), (9, 3, 5)]
    patients = {r["patient_id"]: r for r in rows(spark, f"{out}/patients")}
    assert patients.keys() == {1, 2, 3, 4}
    assert (patients[3]["email"], patients[3]["address"], patients[3]["phone"]) == ("j@x.org", "Hill 5", "3")
    before = {r["patient_id"]: r for r in rows(spark, f"{root}/patients.parquet")}
    assert all(patients[i] == before[i] for i in (1, 2, 4))
    assert {r["patient_id"]: r for r in rows(spark, f"{out}/removed_patients")} == {i: before[i] for i in (5, 9)}
    assert {r["admission_id"]: r["patient_id"] for r in rows(spark, f"{out}/admissions")} == {1: 3, 2: 77}
    assert {r["patient_id"] for r in rows(spark, f"{out}/appointments")} == {3}
    assert {(r["patient_id"], r["remarks"]) for r in rows(spark, f"{out}/lab_reports")} == {(3, "first")}
    assert {(r["table_name"], r["row_id"]): r["patient_id"] for r in rows(spark, f"{out}/moved_rows")} == {
        ("admissions", 1): 5, ("lab_reports", 1): 9, **{("appointments", i): 9 for i in range(4)}}
