"""Key audits on hand-built clashes: collation-insensitive text keys and composite keys."""

import uuid

from pyspark.sql import functions as F

from wardline.plans import audits
from wardline.schemas import EXPORTED
from wardline.sources.tables import read_table


def test_unique_key_violations_find_collated_and_composite_clashes(spark, sf0001, scratch):
    root = f"{scratch}/keys-{uuid.uuid4().hex}"
    patients = read_table(spark, sf0001, "patients").orderBy("patient_id")
    p0 = patients.first()
    doctors = read_table(spark, sf0001, "doctors").filter(F.col("email").isNotNull()).orderBy("doctor_id")
    d0 = doctors.first()
    appts = read_table(spark, sf0001, "appointments").orderBy("appt_id")
    a0 = appts.first()
    for name in EXPORTED:
        df = read_table(spark, sf0001, name)
        # Rows made up for the test: keys equal to stored ones up to case and trailing spaces.
        if name == "patients":
            df = df.unionByName(patients.limit(1).withColumn("patient_id", F.lit(900001))
                                .withColumn("patient_code", F.concat(F.lower("patient_code"), F.lit("  ")))
                                .withColumn("phone", F.lit("0000000001")))
        if name == "doctors":
            df = df.unionByName(doctors.limit(1).withColumn("doctor_id", F.lit(900002))
                                .withColumn("emp_code", F.lit("EMPX"))
                                .withColumn("email", F.upper("email")))
        if name == "appointments":
            df = df.unionByName(appts.limit(1).withColumn("appt_id", F.lit(900003)))
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    got = {(r["table_name"], r["key_name"]): (r["key_value"], r["holders"], r["first_id"])
           for r in audits.unique_key_violations(spark, root).collect()}
    assert got[("patients", "patient_code")] == (p0["patient_code"], 2, p0["patient_id"])
    assert got[("doctors", "email")] == (d0["email"], 2, d0["doctor_id"])
    slot = f"{a0['doctor_id']}|{a0['appt_datetime'].strftime('%Y-%m-%d %H:%M:%S')}"
    assert got[("appointments", "doctor_id,appt_datetime")] == (slot, 2, a0["appt_id"])
    assert ("patients", "phone") not in got
