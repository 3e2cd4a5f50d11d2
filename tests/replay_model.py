"""A one-request-at-a-time replay of the change-request log, in plain Python.

This is the brute-force model the set-based Spark jobs are compared
with: it walks the requests in ascending request_seq and keeps every table's
state in dictionaries. It is only meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

DOMAINS = {
    "doctor_status": ["on-duty", "off-duty", "leave"],
    "gender": ["Male", "Female", "Other"],
    "blood_group": ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"],
    "appt_type": ["Consultation", "Follow-up", "Review", "Pre-op", "Emergency"],
    "appt_status": ["scheduled", "confirmed", "waiting", "completed", "cancelled"],
    "result_status": ["normal", "abnormal", "critical", "pending"],
    "payment_mode": ["Cash", "Card", "UPI", "Insurance", "Pending"],
    "payment_status": ["paid", "pending", "partial", "waived"],
    "item_type": ["consultation", "procedure", "medicine", "lab", "ward", "other"],
}
REQUIRED = {
    "register_patient": ["full_name", "dob", "gender", "blood_group", "phone"],
    "update_patient": ["full_name", "dob", "gender", "blood_group", "phone"],
    "book_appointment": ["patient_id", "doctor_id", "appt_datetime", "appt_type"],
    "add_doctor": ["emp_code", "full_name", "specialization", "dept_id"],
    "admit_patient": ["patient_id", "doctor_id", "bed_id", "diagnosis"],
    "add_medicine": ["med_code", "med_name", "category", "unit_price", "stock_qty"],
    "create_bill": ["patient_id"],
    "add_lab_report": ["patient_id", "doctor_id", "test_id"],
}
KINDS = ["register_patient", "update_patient", "delete_patient", "book_appointment", "set_appointment_status",
         "cancel_appointment", "add_doctor", "set_doctor_status", "admit_patient", "discharge_patient",
         "add_medicine", "restock_medicine", "delete_medicine", "create_bill", "record_payment", "add_lab_report"]


def fold(s):
    """Case-, accent- and trailing-space-insensitive form of a text key."""
    if s is None:
        return None
    s = unicodedata.normalize("NFKD", s)
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    return s.casefold().rstrip(" ")


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def parse_body(body):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def present(v):
    return v is not None and v != ""


def is_int(v, lo=None, hi=None):
    if v is None or not re.fullmatch(r"-?[0-9]+", v):
        return False
    n = int(v)
    if not (-(2 ** 63) <= n < 2 ** 63):
        return False
    return (lo is None or n >= lo) and (hi is None or n <= hi)


def is_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def is_datetime(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        return False
    try:
        dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def in_domain(v, domain):
    return v is not None and v.lower() in [d.lower() for d in DOMAINS[domain]]


def canonical(v, domain):
    for d in DOMAINS[domain]:
        if v is not None and v.lower() == d.lower():
            return d
    return None


def is_phone(v):
    return v is not None and re.fullmatch(r"[0-9]{10}", v) is not None and "\n" not in v


def is_money(v):
    if v is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", v):
        return False
    return abs(Decimal(v)) < Decimal("100000000")


def is_number(v):
    return v is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) is not None


def is_positive_whole(v):
    return v is not None and re.fullmatch(r"0*[1-9][0-9]*(\.0+)?", v) is not None


def too_long(v, n):
    return v is not None and len(v) > n


def rows(path):
    return pq.read_table(path).to_pylist()


class Hospital:
    """Mutable in-memory state of the tables the requests read and change."""

    def __init__(self, root):
        self.patients = {}
        self.phone_holders = defaultdict(set)
        self.email_holders = defaultdict(set)
        for p in rows(f"{root}/patients.parquet"):
            self.patients[p["patient_id"]] = dict(p)
            if p["phone"] is not None:
                self.phone_holders[p["phone"]].add(p["patient_id"])
            if present(p["email"]):
                self.email_holders[fold(p["email"])].add(p["patient_id"])
        self.patient_max = max(self.patients, default=0)
        self.departments = {d["dept_id"] for d in rows(f"{root}/departments.parquet")}
        self.doctors = {}
        self.doctor_codes = set()
        self.doctor_emails = set()
        for d in rows(f"{root}/doctors.parquet"):
            self.doctors[d["doctor_id"]] = dict(d)
            if d["emp_code"] is not None:
                self.doctor_codes.add(fold(d["emp_code"]))
            if present(d["email"]):
                self.doctor_emails.add(fold(d["email"]))
        self.doctor_max = max(self.doctors, default=0)
        self.beds = {b["bed_id"]: dict(b) for b in rows(f"{root}/beds.parquet")}
        self.admissions = {}
        self.active = defaultdict(int)
        self.refs = defaultdict(int)
        for a in rows(f"{root}/admissions.parquet"):
            self.admissions[a["admission_id"]] = dict(a)
            if a["status"] == "admitted":
                self.active[a["patient_id"]] += 1
            self.refs[a["patient_id"]] += 1
        self.admission_max = max(self.admissions, default=0)
        self.appointments = {}
        self.slots = defaultdict(list)
        self.visits = defaultdict(list)
        for a in rows(f"{root}/appointments.parquet"):
            self._add_appt(a)
            self.refs[a["patient_id"]] += 1
        self.appt_max = max(self.appointments, default=0)
        self.medicines = {}
        self.med_codes = defaultdict(set)
        self.med_names = defaultdict(set)
        for m in rows(f"{root}/medicines.parquet"):
            self._add_med(m)
        self.med_max = max(self.medicines, default=0)
        self.tests = {t["test_id"] for t in rows(f"{root}/lab_tests.parquet")}
        reports = {r["report_id"]: r for r in rows(f"{root}/lab_reports.parquet")}
        for r in reports.values():
            self.refs[r["patient_id"]] += 1
        self.report_max = max(reports, default=0)
        self.bills = {}
        self.live_bills = defaultdict(int)
        bill_rows = rows(f"{root}/bills.parquet")
        for b in bill_rows:
            self.bills[b["bill_id"]] = {"admission_id": b["admission_id"], "payment_status": b["payment_status"],
                                        "payment_mode": b["payment_mode"]}
            if b["admission_id"] is not None and b["payment_status"] != "waived":
                self.live_bills[b["admission_id"]] += 1
            self.refs[b["patient_id"]] += 1
        self.bill_max = max(self.bills, default=0)
        if bill_rows:
            last = max(bill_rows, key=lambda b: b["bill_id"])["bill_number"]
            self.bill_seq = int(last.split("-")[2])
        else:
            self.bill_seq = 0

    def _add_appt(self, a):
        self.appointments[a["appt_id"]] = {"patient_id": a["patient_id"], "doctor_id": a["doctor_id"],
                                           "appt_datetime": a["appt_datetime"], "status": a["status"]}
        self.slots[(a["doctor_id"], a["appt_datetime"])].append(a["appt_id"])
        day = a["appt_datetime"].date() if a["appt_datetime"] is not None else None
        self.visits[(a["patient_id"], a["doctor_id"], day)].append(a["appt_id"])

    def _add_med(self, m):
        self.medicines[m["med_id"]] = {"med_code": m["med_code"], "med_name": m["med_name"],
                                       "stock_qty": m["stock_qty"]}
        if m["med_code"] is not None:
            self.med_codes[fold(m["med_code"])].add(m["med_id"])
        if m["med_name"] is not None:
            self.med_names[fold(m["med_name"])].add(m["med_id"])


def load_requests(root):
    seen = {}
    for r in rows(f"{root}/change_requests.parquet"):
        seen.setdefault(r["request_seq"], r)
    return [seen[k] for k in sorted(seen)]


def missing(kind, b):
    return any(not present(b.get(f)) for f in REQUIRED.get(kind, []))


class Replay:
    """Applies requests one at a time; ``apply`` returns (accepted, reason, entity_id, extras)."""

    def __init__(self, root, strict_body=False):
        self.h = Hospital(root)
        self.strict_body = strict_body

    def apply(self, req):
        kind = req["kind"]
        obj = parse_body(req["body"])
        if kind not in KINDS:
            return False, "bad_request", None, {}
        if obj is None and self.strict_body:
            creates = kind in ("register_patient", "book_appointment", "add_doctor", "admit_patient",
                               "add_medicine", "create_bill", "add_lab_report")
            return False, "bad_request", None if creates else req["target_id"], {}
        body = None if obj is None else {k: as_text(v) for k, v in obj.items()}
        raw = obj
        return getattr(self, kind)(req, body, raw)

    # patients -----------------------------------------------------------
    def register_patient(self, req, b, raw):
        h = self.h
        if b is None:
            return False, "bad_request", None, {}
        if missing("register_patient", b):
            return False, "missing_field", None, {}
        if not is_phone(b["phone"]):
            return False, "bad_phone", None, {}
        if h.phone_holders.get(b["phone"]):
            holder = min(h.phone_holders[b["phone"]])
            return False, "duplicate_phone", None, {"holder_code": h.patients[holder]["patient_code"]}
        email = b.get("email")
        if present(email) and h.email_holders.get(fold(email)):
            return False, "duplicate_email", None, {}
        if not is_date(b["dob"]) or not in_domain(b["gender"], "gender") or not in_domain(b["blood_group"],
                                                                                          "blood_group"):
            return False, "bad_value", None, {}
        if too_long(b["full_name"], 100) or too_long(email, 100) or too_long(b.get("emergency_name"), 100):
            return False, "too_long", None, {}
        h.patient_max += 1
        pid = h.patient_max
        code = "P%04d" % pid
        h.patients[pid] = {"patient_id": pid, "patient_code": code, "phone": b["phone"],
                           "email": email if present(email) else None}
        h.phone_holders[b["phone"]].add(pid)
        if present(email):
            h.email_holders[fold(email)].add(pid)
        return True, None, pid, {"patient_code": code}

    def update_patient(self, req, b, raw):
        h = self.h
        t = req["target_id"]
        if b is None:
            return False, "bad_request", t, {}
        if missing("update_patient", b):
            return False, "missing_field", t, {}
        if any(q != t for q in h.phone_holders.get(b["phone"], ())):
            return False, "duplicate_phone", t, {}
        if not is_date(b["dob"]) or not in_domain(b["gender"], "gender") or not in_domain(b["blood_group"],
                                                                                          "blood_group"):
            return False, "bad_value", t, {}
        matched = t in h.patients
        if matched:
            p = h.patients[t]
            if p["phone"] is not None:
                h.phone_holders[p["phone"]].discard(t)
            if present(p.get("email")):
                h.email_holders[fold(p["email"])].discard(t)
            p["phone"] = b["phone"]
            p["email"] = b.get("email")
            h.phone_holders[b["phone"]].add(t)
            if present(p["email"]):
                h.email_holders[fold(p["email"])].add(t)
        return True, None, t, {"matched": matched}

    def delete_patient(self, req, b, raw):
        h = self.h
        t = req["target_id"]
        if t not in h.patients:
            return True, None, t, {"matched": False}
        if h.active.get(t, 0) > 0:
            return False, "active_admission", t, {"matched": True}
        if h.refs.get(t, 0) > 0:
            return False, "referenced", t, {"matched": True}
        p = h.patients.pop(t)
        if p["phone"] is not None:
            h.phone_holders[p["phone"]].discard(t)
        if present(p.get("email")):
            h.email_holders[fold(p["email"])].discard(t)
        return True, None, t, {"matched": True}

    # appointments -------------------------------------------------------
    def book_appointment(self, req, b, raw):
        h = self.h
        if b is None:
            return False, "bad_request", None, {}
        if missing("book_appointment", b):
            return False, "missing_field", None, {}
        if not (is_int(b["patient_id"]) and is_int(b["doctor_id"]) and is_datetime(b["appt_datetime"])
                and in_domain(b["appt_type"], "appt_type")):
            return False, "bad_value", None, {}
        p, d = int(b["patient_id"]), int(b["doctor_id"])
        t = dt.datetime.strptime(b["appt_datetime"], "%Y-%m-%d %H:%M:%S")
        held = [h.appointments[a] for a in h.slots.get((d, t), [])]
        if any(a["status"] != "cancelled" for a in held):
            return False, "slot_taken", None, {}
        visits = [h.appointments[a] for a in h.visits.get((p, d, t.date()), [])]
        if any(a["status"] not in ("cancelled", "completed") for a in visits):
            return False, "same_day", None, {}
        if held:
            return False, "duplicate_slot", None, {}
        if p not in h.patients or d not in h.doctors:
            return False, "missing_parent", None, {}
        h.appt_max += 1
        h._add_appt({"appt_id": h.appt_max, "patient_id": p, "doctor_id": d, "appt_datetime": t,
                     "status": "scheduled"})
        h.refs[p] += 1
        return True, None, h.appt_max, {}

    def _set_status(self, table, t, value, domain):
        if value is None or value not in DOMAINS[domain]:
            return False, "bad_status", t, {"matched": t in table}
        if t in table:
            table[t]["status"] = value
            return True, None, t, {"matched": True}
        return True, None, t, {"matched": False}

    def set_appointment_status(self, req, b, raw):
        status = None if b is None else b.get("status")
        return self._set_status(self.h.appointments, req["target_id"], status, "appt_status")

    def cancel_appointment(self, req, b, raw):
        t = req["target_id"]
        if t in self.h.appointments:
            self.h.appointments[t]["status"] = "cancelled"
            return True, None, t, {"matched": True}
        return True, None, t, {"matched": False}

    # doctors -----------------------------------------------------------
    def add_doctor(self, req, b, raw):
        h = self.h
        if b is None:
            return False, "bad_request", None, {}
        if missing("add_doctor", b):
            return False, "missing_field", None, {}
        email = b.get("email")
        if fold(b["emp_code"]) in h.doctor_codes or (present(email) and fold(email) in h.doctor_emails):
            return False, "duplicate_code_or_email", None, {}
        exp = b.get("experience_yrs")
        if (not is_int(b["dept_id"]) or (present(exp) and not is_int(exp, 0, 127))
                or (present(b.get("joined_date")) and not is_date(b["joined_date"]))):
            return False, "bad_value", None, {}
        if too_long(b["emp_code"], 10) or too_long(b["full_name"], 100) or too_long(email, 100):
            return False, "too_long", None, {}
        if int(b["dept_id"]) not in h.departments:
            return False, "missing_parent", None, {}
        h.doctor_max += 1
        h.doctors[h.doctor_max] = {"status": "on-duty"}
        h.doctor_codes.add(fold(b["emp_code"]))
        if present(email):
            h.doctor_emails.add(fold(email))
        return True, None, h.doctor_max, {"experience_yrs": int(exp) if present(exp) else 0}

    def set_doctor_status(self, req, b, raw):
        status = None if b is None else b.get("status")
        return self._set_status(self.h.doctors, req["target_id"], status, "doctor_status")

    # admissions ----------------------------------------------------------
    def admit_patient(self, req, b, raw):
        h = self.h
        if b is None:
            return False, "bad_request", None, {}
        if missing("admit_patient", b):
            return False, "missing_field", None, {}
        if not (is_int(b["patient_id"]) and is_int(b["doctor_id"]) and is_int(b["bed_id"])):
            return False, "bad_value", None, {}
        p, d, bed = int(b["patient_id"]), int(b["doctor_id"]), int(b["bed_id"])
        if h.active.get(p, 0) > 0:
            return False, "already_admitted", None, {}
        if bed not in h.beds:
            return False, "bed_not_found", None, {}
        if h.beds[bed]["status"] != "available":
            return False, "bed_unavailable", None, {}
        if p not in h.patients or d not in h.doctors:
            return False, "missing_parent", None, {}
        if too_long(b["diagnosis"], 255):
            return False, "too_long", None, {}
        h.admission_max += 1
        h.admissions[h.admission_max] = {"patient_id": p, "bed_id": bed, "status": "admitted"}
        h.active[p] += 1
        h.refs[p] += 1
        h.beds[bed]["status"] = "occupied"
        return True, None, h.admission_max, {"bed_id": bed}

    def discharge_patient(self, req, b, raw):
        h = self.h
        t = req["target_id"]
        a = h.admissions.get(t)
        if a is None:
            return True, None, t, {"matched": False}
        freed = None
        if a["status"] == "admitted":
            h.active[a["patient_id"]] -= 1
            if a["bed_id"] in h.beds:
                h.beds[a["bed_id"]]["status"] = "available"
            freed = a["bed_id"]
        a["status"] = "discharged"
        a["discharge_date"] = req["request_ts"]
        return True, None, t, {"matched": True, "freed_bed_id": freed}

    # medicines -----------------------------------------------------------
    def add_medicine(self, req, b, raw):
        h = self.h
        if b is None:
            return False, "bad_request", None, {}
        if missing("add_medicine", b):
            return False, "missing_field", None, {}
        if h.med_codes.get(fold(b["med_code"])):
            return False, "duplicate_code", None, {}
        if h.med_names.get(fold(b["med_name"])):
            return False, "duplicate_name", None, {}
        lvl = b.get("reorder_level")
        if (not is_money(b["unit_price"]) or not is_int(b["stock_qty"], -(2 ** 31), 2 ** 31 - 1)
                or (present(lvl) and not is_int(lvl, -(2 ** 31), 2 ** 31 - 1))
                or (present(b.get("expiry_date")) and not is_date(b["expiry_date"]))):
            return False, "bad_value", None, {}
        if too_long(b["med_code"], 10) or too_long(b["med_name"], 150) or too_long(b["category"], 80):
            return False, "too_long", None, {}
        h.med_max += 1
        h._add_med({"med_id": h.med_max, "med_code": b["med_code"], "med_name": b["med_name"],
                    "stock_qty": int(b["stock_qty"])})
        return True, None, h.med_max, {"reorder_level": int(lvl) if present(lvl) else 20}

    def restock_medicine(self, req, b, raw):
        h = self.h
        t = req["target_id"]
        qty = None if b is None else b.get("qty")
        if not is_positive_whole(qty):
            return False, "bad_quantity", t, {}
        if t in h.medicines:
            h.medicines[t]["stock_qty"] += int(Decimal(qty))
            return True, None, t, {"matched": True, "qty": int(Decimal(qty))}
        return True, None, t, {"matched": False}

    def delete_medicine(self, req, b, raw):
        h = self.h
        t = req["target_id"]
        m = h.medicines.pop(t, None)
        if m is None:
            return True, None, t, {"matched": False}
        if m["med_code"] is not None:
            h.med_codes[fold(m["med_code"])].discard(t)
        if m["med_name"] is not None:
            h.med_names[fold(m["med_name"])].discard(t)
        return True, None, t, {"matched": True, "med_code": m["med_code"]}

    # bills ----------------------------------------------------------------
    def create_bill(self, req, b, raw):
        h = self.h
        if b is None:
            return False, "bad_request", None, {}
        if missing("create_bill", b):
            return False, "missing_field", None, {}
        adm = b.get("admission_id")
        adm = int(adm) if present(adm) and is_int(adm) else None
        if adm is not None and h.live_bills.get(adm, 0) > 0:
            return False, "duplicate_bill", None, {}
        items = raw.get("items") or []
        total = Decimal("0.00")
        for it in items if isinstance(items, list) else []:
            if not isinstance(it, dict):
                return False, "bad_item", None, {}
            it = {k: as_text(v) for k, v in it.items()}
            qty = it.get("qty")
            if (not present(it.get("description")) or not present(it.get("item_type"))
                    or not present(it.get("unit_price")) or not in_domain(it["item_type"], "item_type")
                    or not is_number(it["unit_price"])
                    or (present(qty) and not re.fullmatch(r"0*[1-9][0-9]*", qty))):
                return False, "bad_item", None, {}
            price = Decimal(it["unit_price"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            total += (int(qty) if present(qty) else 1) * price
        p = int(b["patient_id"]) if is_int(b["patient_id"]) else None
        if p not in h.patients:
            return False, "missing_parent", None, {}
        h.bill_max += 1
        h.bill_seq += 1
        number = "BL-%d-%03d" % (req["request_ts"].year, h.bill_seq)
        h.bills[h.bill_max] = {"admission_id": adm, "payment_status": "pending", "payment_mode": None}
        if adm is not None:
            h.live_bills[adm] += 1
        h.refs[p] += 1

        def deduction(name):
            if name not in raw:
                return Decimal("0")
            v = b.get(name)
            try:
                return None if v is None else Decimal(v)
            except InvalidOperation:
                return None

        disc, cover = deduction("discount"), deduction("insurance_cover")
        net = None if disc is None or cover is None else (total - disc - cover).quantize(Decimal("0.01"))
        return True, None, h.bill_max, {"bill_number": number, "total_amount": total, "net_payable": net,
                                        "item_count": len(items) if isinstance(items, list) else 0}

    def record_payment(self, req, b, raw):
        h = self.h
        t = req["target_id"]
        st = None if b is None else b.get("payment_status")
        mode = None if b is None else b.get("payment_mode")
        if not in_domain(st, "payment_status") or not in_domain(mode, "payment_mode"):
            return False, "bad_value", t, {"matched": t in h.bills}
        bill = h.bills.get(t)
        if bill is None:
            return True, None, t, {"matched": False}
        was_live = bill["admission_id"] is not None and bill["payment_status"] != "waived"
        bill["payment_status"] = canonical(st, "payment_status")
        bill["payment_mode"] = canonical(mode, "payment_mode")
        live = bill["admission_id"] is not None and bill["payment_status"] != "waived"
        if was_live != live:
            h.live_bills[bill["admission_id"]] += 1 if live else -1
        return True, None, t, {"matched": True}

    # lab reports ------------------------------------------------------------
    def add_lab_report(self, req, b, raw):
        h = self.h
        if b is None:
            return False, "bad_request", None, {}
        if missing("add_lab_report", b):
            return False, "missing_field", None, {}
        st = b.get("result_status")
        if (not (is_int(b["patient_id"]) and is_int(b["doctor_id"]) and is_int(b["test_id"]))
                or (present(st) and not in_domain(st, "result_status"))):
            return False, "bad_value", None, {}
        p, d, t = int(b["patient_id"]), int(b["doctor_id"]), int(b["test_id"])
        if p not in h.patients or d not in h.doctors or t not in h.tests:
            return False, "missing_parent", None, {}
        h.report_max += 1
        h.refs[p] += 1
        return True, None, h.report_max, {"result_status": canonical(st, "result_status") if present(st) else "pending"}


def replay(root, kinds=None, strict_body=False):
    """Outcomes keyed by request_seq: (kind, accepted, reason, entity_id, extras).

    With ``strict_body`` every kind rejects a body that is not a JSON object,
    as the whole-log job does.
    """
    model = Replay(root, strict_body)
    out = {}
    for req in load_requests(root):
        if kinds is not None and req["kind"] not in kinds:
            continue
        accepted, reason, entity, extras = model.apply(req)
        out[req["request_seq"]] = (req["kind"], accepted, reason, entity, extras)
    return out, model

