"""Patient records that belong together, and groups of patients too small to publish. The people are made up."""

import datetime as dt
import uuid
from collections import Counter

from wardline.plans import records
from wardline.schemas import TABLES

BORN = dt.date(1980, 1, 2)


def hospital(scratch, **tables):
    root = f"{scratch}/records-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def rows_of(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in TABLES[name].fieldNames()) for r in rows], TABLES[name])


def test_matches_chain(spark, scratch):
    people = [
        {"patient_id": 1, "phone": "+91 98765-43210", "full_name": "Ana"}, {"patient_id": 2, "phone": "9876543210", "email": " Shared@x.org"},
        {"patient_id": 3, "email": "shared@X.org ", "full_name": "José  Roy", "dob": BORN}, {"patient_id": 4, "full_name": " jose roy", "dob": BORN},
        {"patient_id": 5, "full_name": "Jose Roy", "dob": dt.date(1980, 1, 3)}, {"patient_id": 6, "phone": "43210", "email": " "},
        {"patient_id": 7, "phone": "43210", "email": " "}, {"patient_id": 8, "full_name": "Ana"}]
    # A chain in which each record shares something with the next one only, and one email that very many have.
    people += [{"patient_id": 100 + i, "phone": f"70000{i // 2:05}", "email": f"chain{(i + 1) // 2}@x.org"} for i in range(150)]
    people += [{"patient_id": 1000 + i, "email": "front.desk@x.org"} for i in range(3000)]
    found = records.duplicate_patients(spark, hospital(scratch, patients=rows_of(spark, "patients", people))).collect()
    groups = {r.patient_id: (r.group_id, r.group_size) for r in found}
    assert len(groups) == len(found) and {groups.pop(i) for i in (1, 2, 3, 4)} == {(1, 4)}
    assert {groups.pop(100 + i) for i in range(150)} == {(100, 150)}
    assert Counter(groups.values()) == {(1000, 3000): 3000}


def test_small_groups_are_hidden(spark, sf001, scratch):
    got = records.research_extract(spark, sf001, k=7, out=f"{scratch}/extract")
    assert got.columns == ["year", "gender", "age_band", "diagnosis", "days"] == spark.read.parquet(f"{scratch}/extract").columns
    stays = spark.read.parquet(f"{sf001}/admissions.parquet").join(spark.read.parquet(f"{sf001}/patients.parquet"), "patient_id").collect()
    patients, named = {}, {}
    for s in stays:
        day = s.admission_date.date()
        age = day.year - s.dob.year - ((day.month, day.day) < (s.dob.month, s.dob.day))
        if s.status == "discharged":
            patients.setdefault((day.year, s.gender, min(90, age // 10 * 10)), set()).add(s.patient_id)
            named.setdefault(s.diagnosis.strip(" ").lower(), set()).add(s.patient_id)
    rows = got.collect()
    assert rows and all(len(patients[r.year, r.gender, r.age_band]) >= 7 for r in rows)
    assert all(len(named[r.diagnosis]) >= 7 for r in rows if r.diagnosis)
