"""Reports over a small hospital made up for these tests, with each expected row written out."""

import datetime as dt
import glob
from decimal import Decimal

import pytest

from wardline.operators.lineage import ensure_checkpoint_dir
from wardline.plans import appointments, billing, staff
from wardline.plans.changes import  stock
from wardline.plans.common import Hospital
from wardline.schemas import EXPORTED, TABLES

DAY = dt.datetime(2025, 12, 31, 9)
ITEM = {"item_id": 2, "description": "Bed", "item_type": "ward", "qty": 3, "unit_price": Decimal("10.50")}
ROWS = {
    "departments": [{"dept_id": 1, "dept_name": "Surgery"}, {"dept_id": 2, "dept_name": "cardiology"}],
    "lab_tests": [{"test_id": 5, "test_name": "Iron"}],
    "wards": [{"ward_id": 1, "ward_name": "North", "ward_type": "ICU", "dept_id": 2}],
    "beds": [{"bed_id": 1, "bed_number": "B2", "ward_id": 1, "status": "available"},
             {"bed_id": 2, "bed_number": "b1", "ward_id": 1, "status": "maintenance"}],
    "doctors": [{"doctor_id": 1, "full_name": "Zoe", "dept_id": 1, "status": "on-duty"},
                {"doctor_id": 2, "full_name": "adam", "dept_id": 2, "status": "leave"}],
    "patients": [{"patient_id": 1, "patient_code": "P1", "full_name": "Ana", "phone": "1"},
                 {"patient_id": 2, "patient_code": "p1 ", "full_name": "Bo", "phone": "2"},
                 {"patient_id": 3, "patient_code": "P3", "full_name": "Cy", "phone": "2"}],
    "admissions": [{"admission_id": 7, "patient_id": 1, "doctor_id": 1, "bed_id": 1, "status": "admitted", "admission_date": DAY},
                   {"admission_id": 8, "patient_id": 2, "doctor_id": 1, "bed_id": 2, "status": "discharged", "admission_date": DAY}],
    "appointments": [{"appt_id": 1, "patient_id": 1, "doctor_id": 2, "appt_datetime": DAY, "status": "cancelled"},
                     {"appt_id": 2, "patient_id": 2, "doctor_id": 1, "appt_datetime": DAY - dt.timedelta(hours=1), "status": "waiting"},
                     {"appt_id": 3, "patient_id": 2, "doctor_id": 1, "appt_datetime": DAY + dt.timedelta(days=1), "status": "waiting"}],
    "medicines": [{"med_id": 1, "med_code": "M1", "med_name": "Zinc", "stock_qty": 5, "reorder_level": 5},
                  {"med_id": 2, "med_code": "M2", "med_name": "aspirin", "generic_name": "zincless", "stock_qty": 9, "reorder_level": 5}],
    "bills": [{"bill_id": 1, "bill_number": "BL-1", "patient_id": 1, "total_amount": Decimal(50), "discount": Decimal(5),
               "insurance_cover": Decimal(60), "payment_status": "partial", "bill_date": DAY, "items": [ITEM, {**ITEM, "item_id": 1, "qty": 1}]},
              {"bill_id": 2, "bill_number": "BL-2", "patient_id": 2, "total_amount": Decimal(1), "payment_status": "paid", "items": []}],
    "change_requests": [{"request_seq": 1, "kind": "discharge_patient", "target_id": 7, "body": "{}", "request_ts": DAY}],
}


@pytest.fixture(scope="module")
def root(spark, scratch):
    for name in EXPORTED:
        rows = [tuple(row.get(c) for c in TABLES[name].names) for row in ROWS.get(name, [])]
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{scratch}/hospital/{name}.parquet")
    return f"{scratch}/hospital"


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_doctors_and_catalogues(spark, root):
    assert values(staff.doctor_workload(spark, root), "pos", "full_name", "dept_name", "current_patients") == [
        (1, "adam", "cardiology", 0), (2, "Zoe", "Surgery", 1)]
    assert values(staff.doctors_by_status(spark, root, "leave"), "pos", "doctor_id") == [(1, 2)]
    assert values(staff.sorted_catalog(spark, root), "catalog", "pos", "id") == [
        ("beds", 1, 2), ("beds", 2, 1), ("departments", 1, 2), ("departments", 2, 1), ("doctors", 1, 2), ("doctors", 2, 1),
        ("lab_tests", 1, 5), ("medicines", 1, 2), ("medicines", 2, 1)]


def test_bills_and_appointments(spark, root):
    assert values(billing.outstanding_bills(spark, root), "bill_number", "patient_name", "net_payable") == [("BL-1", "Ana", Decimal(-15))]
    assert values(billing.bill_detail(spark, root), "bill_id", "items.item_id", "items.total") == [
        (1, [1, 2], [Decimal("10.50"), Decimal("31.50")]), (2, [], [])]
    assert values(appointments.todays_appointments(spark, root, DAY), "pos", "appt_id", "doctor_name", "dept_name") == [
        (1, 2, "Zoe", "Surgery"), (2, 1, "adam", "cardiology")]


def test_results_are_written_unasked(spark, root):
    """Two restocks that no 32-bit number holds together."""
    requests = [(i, DAY, "restock_medicine", 1, '{"qty": ' + qty + "}") for i, qty in enumerate(["2000000000", "2000000000", "-1"])]
    h = Hospital(spark, root, {"change_requests": spark.createDataFrame(requests, TABLES["change_requests"])})
    folders = lambda: set(glob.glob(f"{ensure_checkpoint_dir(spark).removeprefix('file:')}/runs/changes-*"))
    before = folders()
    assert values(stock.finish(stock.restock_job(h), None), "med_id", "requests", "stock_qty") == [(1, 2, 4_000_000_005)]
    written, = folders() - before
    assert values(spark.read.parquet(f"{written}/medicines"), "med_id", "stock_qty") == [(1, 4_000_000_005), (2, 9)]
    assert values(spark.read.parquet(f"{written}/rejected"), "request_seq", "reason") == [(2, "bad_quantity")]
