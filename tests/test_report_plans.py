"""Reports that move rows between tasks take along only what they need, also for repeated and incomplete rows.

All rows are made up for these tests."""

import datetime as dt
import uuid
from decimal import Decimal

from wardline.plans import analytics, appointments
from wardline.schemas import EXPORTED, TABLES


def hospital(spark, scratch, **tables):
    root = f"{scratch}/plans-{uuid.uuid4().hex}"
    for name in EXPORTED:
        rows = [tuple(row.get(c) for c in TABLES[name].names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def steps(df, operator):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if operator in line]


def day(n):
    return dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=n)


def test_episodes_read_events_once(spark, scratch):
    visits = [(1, 0), (1, 10), (1, 50), (1, 50), (None, 0), (None, 100)]
    bills = [(1, -1, 1), (1, 0, 2), (1, 49, 4), (1, 50, 8), (1, 300, 16), (1, 300, None), (None, 1, 32), (None, 200, 64), (2, 0, 128)]
    root = hospital(
        spark, scratch,
        appointments=[{"appt_id": i, "patient_id": p, "appt_datetime": day(n), "status": "completed"} for i, (p, n) in enumerate(visits)],
        bills=[{"bill_id": i, "patient_id": p, "bill_date": day(n), "total_amount": a and Decimal(a)} for i, (p, n, a) in enumerate(bills)])
    episodes = analytics.care_episodes(spark, root)
    assert sorted((tuple(r) for r in episodes.select("patient_id", "episode", "started", "ended", "visits", "billed").collect()), key=str) == [
        (1, 1, day(0), day(10), 2, 6), (1, 2, day(50), day(50), 2, 24), (None, 1, day(0), day(0), 1, 0), (None, 2, day(100), day(100), 1, 64)]
    assert len([scan for scan in steps(episodes, "FileScan") if "appt_datetime" in scan]) <= 1


def test_appointments_are_sorted_without_their_doctors_details(spark, scratch):
    doctor = {"doctor_id": 1, "full_name": "Zoe", "specialization": "Surgery", "dept_id": 1}
    root = hospital(
        spark, scratch, departments=[{"dept_id": 1, "dept_name": "Surgery"}], patients=[{"patient_id": 1, "full_name": "Ana"}],
        doctors=[doctor, doctor, {**doctor, "doctor_id": 2, "full_name": None}, {**doctor, "doctor_id": 3, "dept_id": 9}],
        appointments=[{"appt_id": i, "patient_id": p, "doctor_id": d, "appt_datetime": t} for i, p, d, t in [
            (1, 1, 1, day(0)), (2, 1, 2, day(1)), (3, 1, 3, day(2)), (4, None, 1, day(3)), (5, 1, None, day(4)), (6, 1, 2, None)]])
    listed = appointments.appointment_list(spark, root)
    assert [tuple(r) for r in listed.select("pos", "appt_id", "doctor_id", "doctor_name").collect()] == [
        (1, 2, 2, None), (2, 1, 1, "Zoe"), (3, 1, 1, "Zoe"), (4, 6, 2, None)]
    assert not [rows for rows in steps(listed, "ExistingRDD") if "doctor_name" in rows]
