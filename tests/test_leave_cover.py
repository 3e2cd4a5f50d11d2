"""Colleagues take over from doctors on leave. The small hospital is made up."""

import random
import uuid
from collections import Counter, defaultdict
import datetime as dt

from wardline.plans.changes import scheduling
from wardline.schemas import TABLES

NOW = dt.datetime(2025, 12, 31, 23, 59, 59)


def test_as_many_as_possible_are_covered(spark, scratch):
    pick = random.Random(5)
    doctors = [{"doctor_id": i, "dept_id": i % 4, "status": pick.choice(["on-duty", "on-duty", "leave", "off-duty"])} for i in range(60)]
    appts = [{"appt_id": i, "patient_id": i % 50, "doctor_id": pick.randrange(62), "appt_datetime": NOW + dt.timedelta(hours=pick.randrange(-2, 12)),
              "status": pick.choice(["scheduled", "confirmed", "waiting", "completed", "cancelled"]), "notes": "x"} for i in range(900)]
    root, out = f"{scratch}/leave-{uuid.uuid4().hex}", f"{scratch}/covered-{uuid.uuid4().hex}"
    for name, rows in (("doctors", doctors), ("appointments", appts)):
        table = spark.createDataFrame([tuple(r.get(c) for c in TABLES[name].names) for r in rows], TABLES[name])
        table.write.parquet(f"{root}/{name}.parquet")

    by_id = {d["doctor_id"]: d for d in doctors}
    busy = {(a["doctor_id"], a["appt_datetime"]) for a in appts}
    waiting = defaultdict(list)
    for a in appts:
        doctor = by_id.get(a["doctor_id"], {})
        if a["appt_datetime"] > NOW and a["status"] in ("scheduled", "confirmed", "waiting") and doctor.get("status") == "leave":
            waiting[doctor["dept_id"], a["appt_datetime"]].append(a["appt_id"])
    expected = {}
    for (dept, time), ids in waiting.items():
        free = sum(d["dept_id"] == dept and d["status"] == "on-duty" and (d["doctor_id"], time) not in busy for d in doctors)
        expected |= {appt: n < free for n, appt in enumerate(sorted(ids))}

    found = scheduling.cover_leave(spark, root, out=out).collect()
    assert {r.appt_id: r.covered for r in found} == expected and len(found) == len(expected)
    assert 0 < sum(expected.values()) < len(expected)
    taken = [r for r in found if r.covered]
    assert max(Counter((r.new_doctor_id, r.appt_datetime) for r in taken).values()) == 1
    for r in taken:
        new = by_id[r.new_doctor_id]
        assert new["status"] == "on-duty" and new["dept_id"] == by_id[r.doctor_id]["dept_id"] and (r.new_doctor_id, r.appt_datetime) not in busy
    written = {r.appt_id: r for r in spark.read.parquet(f"{out}/appointments").collect()}
    assert {i: r.doctor_id for i, r in written.items()} == {
        **{a["appt_id"]: a["doctor_id"] for a in appts}, **{r.appt_id: r.new_doctor_id for r in taken}}
    assert {r.notes for r in written.values()} == {"x"}
