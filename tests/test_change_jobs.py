"""Each set-based change job equals a one-request-at-a-time replay of its requests."""

import pytest

from replay_model import replay
from wardline.plans.changes import invoices, patients, scheduling, stays, stock
from wardline.plans.changes.kinds import JOBS
from wardline.plans.common import Hospital

ROOTS = ["sf0.01", "odd"]


def spark_rows(df, key="request_seq"):
    return {r[key]: r.asDict() for r in df.collect()}


def model(data_dir, root, kind):
    out, _ = replay(f"{data_dir}/{root}", kinds={kind})
    return out


def check(got, want, fields, outcome=True):
    assert set(got) == set(want), sorted(set(got) ^ set(want))[:10]
    bad = []
    for seq, (kind, accepted, reason, entity, extras) in want.items():
        g = got[seq]
        expected = {"accepted": accepted, "reason": reason} if outcome else {}
        expected.update(fields(entity, extras, accepted))
        for k, v in expected.items():
            if g[k] != v:
                bad.append((seq, k, g[k], v))
    assert not bad, bad[:10]


@pytest.mark.parametrize("root", ROOTS)
def test_register_patients(spark, data_dir, root):
    got = spark_rows(patients.register_patients(spark, f"{data_dir}/{root}"))
    want = model(data_dir, root, "register_patient")
    check(got, want, lambda e, x, ok: {"patient_id": e, "patient_code": x.get("patient_code"),
                                       "holder_code": x.get("holder_code")})


@pytest.mark.parametrize("root", ROOTS)
def test_update_patients(spark, data_dir, root):
    got = spark_rows(patients.update_patients(spark, f"{data_dir}/{root}"))
    want = model(data_dir, root, "update_patient")
    check(got, {k: v for k, v in want.items()}, lambda e, x, ok: {"patient_id": e, **(
        {"matched": x["matched"]} if ok else {})})


@pytest.mark.parametrize("root", ROOTS)
def test_delete_patients(spark, data_dir, root):
    got = spark_rows(patients.delete_patients(spark, f"{data_dir}/{root}"))
    want = model(data_dir, root, "delete_patient")
    check(got, want, lambda e, x, ok: {"patient_id": e, "matched": x["matched"]})


@pytest.mark.parametrize("root", ROOTS)
def test_book_appointments(spark, data_dir, root):
    got = spark_rows(scheduling.book_appointments(spark, f"{data_dir}/{root}"))
    want = model(data_dir, root, "book_appointment")
    check(got, want, lambda e, x, ok: {"appt_id": e})


@pytest.mark.parametrize("root", ROOTS)
def test_add_doctors(spark, data_dir, root):
    got = spark_rows(scheduling.add_doctors(spark, f"{data_dir}/{root}"))
    want = model(data_dir, root, "add_doctor")
    check(got, want, lambda e, x, ok: {"doctor_id": e, "experience_yrs": x.get("experience_yrs"),
                                       "status": "on-duty" if ok else None})


@pytest.mark.parametrize("root", ROOTS)
def test_admit_patients(spark, data_dir, root):
    got = spark_rows(stays.admit_patients(spark, f"{data_dir}/{root}"))
    want = model(data_dir, root, "admit_patient")
    check(got, want, lambda e, x, ok: {"admission_id": e, "bed_id": x.get("bed_id")})


@pytest.mark.parametrize("root", ROOTS)
def test_add_medicines(spark, data_dir, root):
    got = spark_rows(stock.add_medicines(spark, f"{data_dir}/{root}"))
    want = model(data_dir, root, "add_medicine")
    check(got, want, lambda e, x, ok: {"med_id": e, "reorder_level": x.get("reorder_level")})


@pytest.mark.parametrize("root", ROOTS)
def test_add_lab_reports(spark, data_dir, root):
    got = spark_rows(stock.add_lab_reports(spark, f"{data_dir}/{root}"))
    want = model(data_dir, root, "add_lab_report")
    check(got, want, lambda e, x, ok: {"report_id": e, "result_status": x.get("result_status")})


@pytest.mark.parametrize("root", ROOTS)
def test_create_bills(spark, data_dir, root):
    got = spark_rows(invoices.create_bills(spark, f"{data_dir}/{root}"))
    want = model(data_dir, root, "create_bill")
    check(got, want, lambda e, x, ok: {"bill_id": e, "bill_number": x.get("bill_number"),
                                       "total_amount": x.get("total_amount"), "net_payable": x.get("net_payable"),
                                       "item_count": x.get("item_count")})


@pytest.mark.parametrize("root", ROOTS)
def test_set_appointment_status(spark, data_dir, root):
    got = spark_rows(scheduling.set_appointment_status(spark, f"{data_dir}/{root}"))
    want, state = replay(f"{data_dir}/{root}", kinds={"set_appointment_status"})
    final = {k: v["status"] for k, v in state.h.appointments.items()}
    check(got, want, lambda e, x, ok: {"appt_id": e, "matched": x["matched"], "final_status": final.get(e)})


@pytest.mark.parametrize("root", ROOTS)
def test_set_doctor_status(spark, data_dir, root):
    got = spark_rows(scheduling.set_doctor_status(spark, f"{data_dir}/{root}"))
    want, state = replay(f"{data_dir}/{root}", kinds={"set_doctor_status"})
    final = {k: v["status"] for k, v in state.h.doctors.items()}
    check(got, want, lambda e, x, ok: {"doctor_id": e, "matched": x["matched"], "final_status": final.get(e)})


@pytest.mark.parametrize("root", ROOTS)
def test_record_payments(spark, data_dir, root):
    got = spark_rows(invoices.record_payments(spark, f"{data_dir}/{root}"))
    want, state = replay(f"{data_dir}/{root}", kinds={"record_payment"})
    final = {k: (v["payment_status"], v["payment_mode"]) for k, v in state.h.bills.items()}
    check(got, want, lambda e, x, ok: {"bill_id": e, "matched": x["matched"],
                                       "final_status": final.get(e, (None, None))[0],
                                       "final_mode": final.get(e, (None, None))[1]})


@pytest.mark.parametrize("root", ROOTS)
def test_discharge_patients(spark, data_dir, root):
    got = spark_rows(stays.discharge_patients(spark, f"{data_dir}/{root}"))
    want = model(data_dir, root, "discharge_patient")
    check(got, want, lambda e, x, ok: {"admission_id": e, "matched": x["matched"],
                                       "freed_bed_id": x.get("freed_bed_id")}, outcome=False)


@pytest.mark.parametrize("root", ROOTS)
def test_cancel_appointments(spark, data_dir, root):
    got = spark_rows(scheduling.cancel_appointments(spark, f"{data_dir}/{root}"))
    want = model(data_dir, root, "cancel_appointment")
    check(got, want, lambda e, x, ok: {"appt_id": e, "matched": x["matched"]}, outcome=False)


@pytest.mark.parametrize("root", ROOTS)
def test_restock_medicines(spark, data_dir, root):
    got = {r["med_id"]: r.asDict() for r in stock.restock_medicines(spark, f"{data_dir}/{root}").collect()}
    want, state = replay(f"{data_dir}/{root}", kinds={"restock_medicine"})
    per = {}
    for kind, accepted, reason, entity, extras in want.values():
        if accepted and extras.get("matched"):
            n, q = per.get(entity, (0, 0))
            per[entity] = (n + 1, q + extras["qty"])
    assert set(got) == set(per)
    for med, (n, q) in per.items():
        assert (got[med]["requests"], got[med]["added_qty"], got[med]["stock_qty"]) == (
            n, q, state.h.medicines[med]["stock_qty"])


@pytest.mark.parametrize("root", ROOTS)
def test_delete_medicines(spark, data_dir, root):
    got = {r["med_id"]: r["med_code"] for r in stock.delete_medicines(spark, f"{data_dir}/{root}").collect()}
    want, _ = replay(f"{data_dir}/{root}", kinds={"delete_medicine"})
    deleted = {e: x["med_code"] for _, ok, _, e, x in want.values() if x.get("matched")}
    assert got == deleted


@pytest.mark.parametrize("root", ROOTS)
def test_generated_codes_and_numbers(spark, data_dir, root):
    codes = {tuple(r) for r in patients.assign_patient_codes(spark, f"{data_dir}/{root}").collect()}
    assert codes == {(seq, e, x["patient_code"]) for seq, (_, ok, _, e, x) in model(data_dir, root, "register_patient").items() if ok}
    numbers = {tuple(r) for r in invoices.assign_bill_numbers(spark, f"{data_dir}/{root}").collect()}
    assert numbers == {(seq, e, x["bill_number"]) for seq, (_, ok, _, e, x) in model(data_dir, root, "create_bill").items() if ok}


@pytest.mark.parametrize("kind, name", [
    ("delete_patient", "patients"), ("update_patient", "patients"), ("set_appointment_status", "appointments"),
    ("cancel_appointment", "appointments"), ("discharge_patient", "admissions"), ("record_payment", "bills")])
def test_changed_tables_read_the_stored_one_once(spark, sf0001, kind, name):
    """What the requests ask for is known by then, and not looked up in the stored tables again."""
    table = JOBS[kind][0](Hospital(spark, sf0001)).tables[name]
    plan = table._jdf.queryExecution().executedPlan().toString().splitlines()
    assert len([line for line in plan if "FileScan" in line and sf0001 in line]) == 1
