"""Request parsing and insert defaults agree with plain Python JSON parsing of every body."""

import pytest

from replay_model import (
    KINDS,
    REQUIRED,
    as_text,
    in_domain,
    is_date,
    is_datetime,
    is_int,
    is_number,
    is_phone,
    is_positive_whole,
    load_requests,
    parse_body,
    present,
    too_long,
)
from wardline.plans.changes import intake
from wardline.schemas import BODY_FIELDS, ITEM_FIELDS
from wardline.sources.requests import parse_change_requests


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_parse_matches_python_json(spark, data_dir, root):
    path = f"{data_dir}/{root}"
    got = {r["request_seq"]: r for r in parse_change_requests(spark, path).collect()}
    reqs = load_requests(path)
    assert set(got) == {r["request_seq"] for r in reqs}
    bad = []
    for req in reqs:
        row, obj = got[req["request_seq"]], parse_body(req["body"])
        if row["corrupt"] != (obj is None):
            bad.append((req["request_seq"], "corrupt"))
            continue
        if obj is None:
            continue
        for f in BODY_FIELDS:
            if row[f] != as_text(obj.get(f)):
                bad.append((req["request_seq"], f, row[f], obj.get(f)))
        items = obj.get("items")
        if isinstance(items, list) and all(isinstance(i, dict) for i in items):
            want = [[as_text(i.get(f)) for f in ITEM_FIELDS] for i in items]
            have = [[it[f] for f in ITEM_FIELDS] for it in (row["items"] or [])]
            if want != have:
                bad.append((req["request_seq"], "items"))
    assert not bad, bad[:10]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_insert_defaults(spark, data_dir, root):
    path = f"{data_dir}/{root}"
    got = {(r["request_seq"], r["field"]): r["value"] for r in intake.apply_defaults(spark, path).collect()}
    want = {}
    for req in load_requests(path):
        obj = parse_body(req["body"])
        if obj is None:
            continue
        t = {k: as_text(v) for k, v in obj.items()}
        s, kind = req["request_seq"], req["kind"]

        def given(f):
            return t.get(f) not in (None, "")

        if kind == "add_medicine":
            want[(s, "reorder_level")] = t["reorder_level"] if given("reorder_level") else "20"
        elif kind == "add_doctor":
            want[(s, "experience_yrs")] = t["experience_yrs"] if given("experience_yrs") else "0"
            want[(s, "status")] = "on-duty"
        elif kind == "add_lab_report":
            want[(s, "result_status")] = t["result_status"] if given("result_status") else "pending"
        elif kind == "create_bill":
            for f, d in [("discount", "0"), ("insurance_cover", "0"), ("payment_mode", "Pending")]:
                want[(s, f)] = t.get(f) if f in obj else d
            want[(s, "payment_status")] = "pending"
    assert got == want, [k for k in set(got) ^ set(want)][:10] or [
        (k, got[k], want[k]) for k in got if got[k] != want[k]][:10]


def python_reason(req, obj):
    kind = req["kind"]
    if obj is None or kind not in KINDS:
        return "bad_request"
    t = {k: as_text(v) for k, v in obj.items()}
    if any(not present(t.get(f)) for f in REQUIRED.get(kind, [])):
        return "missing_field"
    if kind == "register_patient" and present(t.get("phone")) and not is_phone(t["phone"]):
        return "bad_phone"
    if kind == "restock_medicine" and not is_positive_whole(t.get("qty")):
        return "bad_quantity"
    bad = any(present(t.get(f)) and not is_int(t[f]) for f in
              ["patient_id", "doctor_id", "admission_id", "bed_id", "test_id", "dept_id", "stock_qty", "experience_yrs"])
    bad |= any(present(t.get(f)) and not is_date(t[f]) for f in ["dob", "joined_date", "expiry_date"])
    bad |= present(t.get("appt_datetime")) and not is_datetime(t["appt_datetime"])
    bad |= present(t.get("unit_price")) and not is_number(t["unit_price"])
    bad |= any(present(t.get(f)) and not in_domain(t[f], d) for f, d in
               [("gender", "gender"), ("blood_group", "blood_group"), ("appt_type", "appt_type"),
                ("result_status", "result_status")])
    items = obj.get("items")
    if isinstance(items, list):
        for it in items:
            if isinstance(it, dict):
                it = {k: as_text(v) for k, v in it.items()}
                bad |= present(it.get("item_type")) and not in_domain(it["item_type"], "item_type")
                bad |= present(it.get("unit_price")) and not is_number(it["unit_price"])
    if bad:
        return "bad_value"
    limits = {"full_name": 100, "emergency_name": 100, "email": 100, "emp_code": 10, "med_code": 10,
              "med_name": 150, "diagnosis": 255}
    if any(too_long(t.get(f), n) for f, n in limits.items()):
        return "too_long"
    return None


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_field_validation(spark, data_dir, root):
    path = f"{data_dir}/{root}"
    got = {r["request_seq"]: r["reason"] for r in intake.validate_rows(spark, path).collect()}
    want = {req["request_seq"]: python_reason(req, parse_body(req["body"])) for req in load_requests(path)}
    assert got == want, [(k, got.get(k), want.get(k)) for k in want if got.get(k) != want.get(k)][:10]
