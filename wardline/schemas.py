"""Declared table schemas, keys, references and value domains of the hospital tables.

Every table is read with one of these explicit ``StructType``s so a file whose
physical schema drifts fails loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
PRICE = DecimalType(10, 2)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ITEM = _s(
    ("item_id", LongType()),
    ("description", StringType()),
    ("item_type", StringType()),
    ("qty", IntegerType()),
    ("unit_price", PRICE),
)

TABLES: dict[str, StructType] = {
    "departments": _s(
        ("dept_id", LongType()),
        ("dept_name", StringType()),
        ("dept_head", StringType()),
        ("floor_no", ByteType()),
        ("phone_ext", StringType()),
        ("created_at", TimestampType()),
    ),
    "lab_tests": _s(
        ("test_id", LongType()),
        ("test_code", StringType()),
        ("test_name", StringType()),
        ("dept_id", LongType()),
        ("normal_range", StringType()),
        ("unit_price", PRICE),
    ),
    "wards": _s(
        ("ward_id", LongType()),
        ("ward_name", StringType()),
        ("dept_id", LongType()),
        ("ward_type", StringType()),
        ("total_beds", ByteType()),
        ("created_at", TimestampType()),
    ),
    "beds": _s(
        ("bed_id", LongType()),
        ("bed_number", StringType()),
        ("ward_id", LongType()),
        ("status", StringType()),
        ("created_at", TimestampType()),
    ),
    "doctors": _s(
        ("doctor_id", LongType()),
        ("emp_code", StringType()),
        ("full_name", StringType()),
        ("specialization", StringType()),
        ("dept_id", LongType()),
        ("qualification", StringType()),
        ("experience_yrs", ByteType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("status", StringType()),
        ("joined_date", DateType()),
        ("created_at", TimestampType()),
        ("updated_at", TimestampType()),
    ),
    "patients": _s(
        ("patient_id", LongType()),
        ("patient_code", StringType()),
        ("full_name", StringType()),
        ("dob", DateType()),
        ("gender", StringType()),
        ("blood_group", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("address", StringType()),
        ("emergency_name", StringType()),
        ("emergency_phone", StringType()),
        ("created_at", TimestampType()),
        ("updated_at", TimestampType()),
    ),
    "admissions": _s(
        ("admission_id", LongType()),
        ("patient_id", LongType()),
        ("doctor_id", LongType()),
        ("bed_id", LongType()),
        ("admission_date", TimestampNTZType()),
        ("discharge_date", TimestampNTZType()),
        ("diagnosis", StringType()),
        ("status", StringType()),
        ("notes", StringType()),
        ("created_at", TimestampType()),
        ("updated_at", TimestampType()),
    ),
    "appointments": _s(
        ("appt_id", LongType()),
        ("patient_id", LongType()),
        ("doctor_id", LongType()),
        ("appt_datetime", TimestampNTZType()),
        ("appt_type", StringType()),
        ("status", StringType()),
        ("notes", StringType()),
        ("created_at", TimestampType()),
        ("updated_at", TimestampType()),
    ),
    "medicines": _s(
        ("med_id", LongType()),
        ("med_code", StringType()),
        ("med_name", StringType()),
        ("generic_name", StringType()),
        ("category", StringType()),
        ("manufacturer", StringType()),
        ("unit_price", PRICE),
        ("stock_qty", IntegerType()),
        ("reorder_level", IntegerType()),
        ("expiry_date", DateType()),
        ("created_at", TimestampType()),
        ("updated_at", TimestampType()),
    ),
    "lab_reports": _s(
        ("report_id", LongType()),
        ("patient_id", LongType()),
        ("doctor_id", LongType()),
        ("test_id", LongType()),
        ("sample_date", TimestampNTZType()),
        ("result_value", StringType()),
        ("result_status", StringType()),
        ("remarks", StringType()),
        ("reported_by", StringType()),
        ("created_at", TimestampType()),
    ),
    "bills": _s(
        ("bill_id", LongType()),
        ("bill_number", StringType()),
        ("patient_id", LongType()),
        ("admission_id", LongType()),
        ("bill_date", TimestampNTZType()),
        ("total_amount", MONEY),
        ("discount", MONEY),
        ("insurance_cover", MONEY),
        ("payment_mode", StringType()),
        ("payment_status", StringType()),
        ("created_at", TimestampType()),
        ("items", ArrayType(ITEM)),
    ),
    "change_requests": _s(
        ("request_seq", LongType()),
        ("request_ts", TimestampNTZType()),
        ("kind", StringType()),
        ("target_id", LongType()),
        ("body", StringType()),
    ),
    "users": _s(
        ("user_id", LongType()),
        ("username", StringType()),
        ("password_hash", StringType()),
        ("full_name", StringType()),
        ("role", StringType()),
        ("email", StringType()),
        ("is_active", BooleanType()),
        ("last_login", TimestampNTZType()),
        ("created_at", TimestampType()),
    ),
}

# The twelve tables exported from the hospital database (users are not exported).
EXPORTED = [
    "departments", "lab_tests", "wards", "beds", "doctors", "patients",
    "admissions", "appointments", "medicines", "lab_reports", "bills", "change_requests",
]

PRIMARY_KEY = {name: schema.fields[0].name for name, schema in TABLES.items()}

# Columns that must never be NULL in a clean table.
REQUIRED: dict[str, list[str]] = {
    "departments": ["created_at", "dept_id", "dept_name"],
    "lab_tests": ["test_code", "test_id", "test_name"],
    "wards": ["created_at", "dept_id", "total_beds", "ward_id", "ward_name", "ward_type"],
    "beds": ["bed_id", "bed_number", "created_at", "status", "ward_id"],
    "doctors": ["created_at", "dept_id", "doctor_id", "emp_code", "experience_yrs",
                "full_name", "specialization", "status", "updated_at"],
    "patients": ["blood_group", "created_at", "dob", "full_name", "gender",
                 "patient_code", "patient_id", "phone", "updated_at"],
    "admissions": ["admission_date", "admission_id", "bed_id", "created_at", "diagnosis",
                   "doctor_id", "patient_id", "status", "updated_at"],
    "appointments": ["appt_datetime", "appt_id", "appt_type", "created_at", "doctor_id",
                     "patient_id", "status", "updated_at"],
    "medicines": ["category", "created_at", "med_code", "med_id", "med_name",
                  "reorder_level", "stock_qty", "unit_price", "updated_at"],
    "lab_reports": ["doctor_id", "patient_id", "report_id", "test_id"],
    "bills": ["bill_id", "bill_number", "items", "patient_id", "total_amount"],
    "change_requests": ["body", "kind", "request_seq", "request_ts"],
}

# Enumerated domains, in declared order.
DOMAINS: dict[str, list[str]] = {
    "doctor_status": ["on-duty", "off-duty", "leave"],
    "gender": ["Male", "Female", "Other"],
    "blood_group": ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"],
    "ward_type": ["General", "ICU", "Private", "Semi-Private", "NICU"],
    "bed_status": ["available", "occupied", "maintenance"],
    "admission_status": ["admitted", "discharged", "transferred"],
    "appt_type": ["Consultation", "Follow-up", "Review", "Pre-op", "Emergency"],
    "appt_status": ["scheduled", "confirmed", "waiting", "completed", "cancelled"],
    "result_status": ["normal", "abnormal", "critical", "pending"],
    "payment_mode": ["Cash", "Card", "UPI", "Insurance", "Pending"],
    "payment_status": ["paid", "pending", "partial", "waived"],
    "item_type": ["consultation", "procedure", "medicine", "lab", "ward", "other"],
    "role": ["admin", "doctor", "nurse", "receptionist", "pharmacist", "lab_tech"],
}

# Which enum domain each enumerated column of a stored table uses.
ENUM_COLUMNS: dict[str, dict[str, str]] = {
    "doctors": {"status": "doctor_status"},
    "patients": {"gender": "gender", "blood_group": "blood_group"},
    "wards": {"ward_type": "ward_type"},
    "beds": {"status": "bed_status"},
    "admissions": {"status": "admission_status"},
    "appointments": {"appt_type": "appt_type", "status": "appt_status"},
    "lab_reports": {"result_status": "result_status"},
    "bills": {"payment_mode": "payment_mode", "payment_status": "payment_status"},
    "users": {"role": "role"},
}

# Foreign keys of stored tables: (child table, column, parent table).
REFERENCES: list[tuple[str, str, str]] = [
    ("wards", "dept_id", "departments"),
    ("doctors", "dept_id", "departments"),
    ("lab_tests", "dept_id", "departments"),
    ("beds", "ward_id", "wards"),
    ("admissions", "patient_id", "patients"),
    ("admissions", "doctor_id", "doctors"),
    ("admissions", "bed_id", "beds"),
    ("appointments", "patient_id", "patients"),
    ("appointments", "doctor_id", "doctors"),
    ("lab_reports", "patient_id", "patients"),
    ("lab_reports", "doctor_id", "doctors"),
    ("lab_reports", "test_id", "lab_tests"),
    ("bills", "patient_id", "patients"),
]

# Declared unique keys besides the primary keys; text parts compare under the
# case-, accent- and trailing-space-insensitive collation.
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("departments", ["dept_name"]),
    ("lab_tests", ["test_code"]),
    ("lab_tests", ["test_name"]),
    ("doctors", ["emp_code"]),
    ("doctors", ["email"]),
    ("patients", ["patient_code"]),
    ("patients", ["phone"]),
    ("beds", ["bed_number"]),
    ("medicines", ["med_code"]),
    ("medicines", ["med_name"]),
    ("bills", ["bill_number"]),
    ("appointments", ["doctor_id", "appt_datetime"]),
]

# Top-level members of a change-request body, all read as text.
BODY_FIELDS = [
    "full_name", "dob", "gender", "blood_group", "phone", "email", "address",
    "emergency_name", "emergency_phone", "patient_id", "doctor_id", "appt_datetime",
    "appt_type", "notes", "status", "emp_code", "specialization", "dept_id",
    "qualification", "experience_yrs", "joined_date", "bed_id", "diagnosis", "med_code",
    "med_name", "generic_name", "category", "manufacturer", "unit_price", "stock_qty",
    "reorder_level", "expiry_date", "qty", "admission_id", "discount", "insurance_cover",
    "payment_mode", "payment_status", "test_id", "result_value", "result_status",
    "remarks", "reported_by",
]
ITEM_FIELDS = ["description", "item_type", "qty", "unit_price"]

REQUEST_ITEM = StructType([StructField(f, StringType(), True) for f in ITEM_FIELDS])

BODY_SCHEMA = StructType(
    [StructField(f, StringType(), True) for f in BODY_FIELDS]
    + [StructField("items", ArrayType(REQUEST_ITEM), True)]
)

# Request kinds and the fields each must carry (optional fields are not listed).
REQUIRED_FIELDS: dict[str, list[str]] = {
    "register_patient": ["full_name", "dob", "gender", "blood_group", "phone"],
    "update_patient": ["full_name", "dob", "gender", "blood_group", "phone"],
    "delete_patient": [],
    "book_appointment": ["patient_id", "doctor_id", "appt_datetime", "appt_type"],
    "set_appointment_status": ["status"],
    "cancel_appointment": [],
    "add_doctor": ["emp_code", "full_name", "specialization", "dept_id"],
    "set_doctor_status": ["status"],
    "admit_patient": ["patient_id", "doctor_id", "bed_id", "diagnosis"],
    "discharge_patient": [],
    "add_medicine": ["med_code", "med_name", "category", "unit_price", "stock_qty"],
    "restock_medicine": ["qty"],
    "delete_medicine": [],
    "create_bill": ["patient_id"],
    "record_payment": ["payment_status", "payment_mode"],
    "add_lab_report": ["patient_id", "doctor_id", "test_id"],
}
KINDS = list(REQUIRED_FIELDS)

# Fields of the patient rows an update overwrites.
PATIENT_FIELDS = ["full_name", "dob", "gender", "blood_group", "phone", "email",
                  "address", "emergency_name", "emergency_phone"]
