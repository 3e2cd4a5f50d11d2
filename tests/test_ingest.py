"""The quarantining ingest flags each rule with its first failing reason and keeps exact copies once."""

import uuid

from pyspark.sql import functions as F

from wardline.plans import audits
from wardline.schemas import EXPORTED
from wardline.sources.tables import read_table


def test_ingest_quarantines_rule_breaking_rows(spark, sf0001, scratch):
    root = f"{scratch}/ingest-{uuid.uuid4().hex}"
    for name in EXPORTED:
        df = read_table(spark, sf0001, name)
        if name == "patients":
            first = df.orderBy("patient_id").limit(1)
            # Rows made up for the test: a conflicting duplicate id, a missing name,
            # a gender in the wrong case, and an exact copy of a stored row.
            clash = first.withColumn("full_name", F.lit("Someone Else"))
            nameless = first.withColumn("patient_id", F.lit(900001)).withColumn("full_name", F.lit(None))
            lower = first.withColumn("patient_id", F.lit(900002)).withColumn("gender", F.lit("male"))
            df = df.unionByName(clash).unionByName(nameless).unionByName(lower).unionByName(first)
        if name == "admissions":
            orphan = df.orderBy("admission_id").limit(1).withColumn("admission_id", F.lit(900003)) \
                .withColumn("patient_id", F.lit(999999))
            df = df.unionByName(orphan)
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    first_id = str(read_table(spark, sf0001, "patients").agg(F.min("patient_id")).first()[0])
    out = f"{root}/out"
    got = {(r["table_name"], r["record_key"], r["reason"]) for r in audits.ingest_tables(spark, root, out).collect()}
    assert got == {("patients", first_id, "duplicate_key"), ("patients", "900001", "missing_field"),
                   ("patients", "900002", "bad_enum"), ("admissions", "900003", "missing_parent")}
    clean = spark.read.parquet(f"{out}/clean/patients")
    stored = read_table(spark, sf0001, "patients")
    assert clean.count() == stored.count() - 1
    assert spark.read.parquet(f"{out}/quarantine/patients").count() == 4


def test_rows_with_keys_of_their_own_are_not_shuffled(spark, sf0001):
    checked = audits._quarantine_reasons({name: read_table(spark, sf0001, name) for name in EXPORTED})
    plan = checked["admissions"]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan


def test_copies_clashes_and_missing_parents(spark, sf0001, scratch):
    """Rows made up for the test: copies with and without a key, two rows of one key, one of them copied."""
    tables = {name: read_table(spark, sf0001, name) for name in EXPORTED}
    row = tables["departments"].orderBy("dept_id").limit(1)
    named = [row.withColumn("dept_id", F.lit(key).cast("long")).withColumn("dept_name", F.lit(name))
             for key, name in [(7, "A"), (7, "A"), (7, "B"), (8, "C"), (8, "C"), (None, "D"), (None, "D"), (None, "E")]]
    first, *rest = [df.select(*tables["departments"].columns) for df in named]
    for df in rest:
        first = first.unionByName(df)
    tables["departments"] = spark.createDataFrame(first.collect(), tables["departments"].schema)
    checked = audits._quarantine_reasons(tables)
    got = sorted((r["dept_name"], r["_reason"]) for r in checked["departments"].collect())
    assert got == [("A", "duplicate_key"), ("B", "duplicate_key"), ("C", None), ("D", "missing_field"), ("E", "missing_field")]
    wards = checked["wards"].collect()
    assert len(wards) == tables["wards"].count()
    assert all((r["_reason"] == "missing_parent") == (r["dept_id"] not in (7, 8)) for r in wards)
