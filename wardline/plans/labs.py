"""Lab report lists and turnaround."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.ordering import with_position
from wardline.plans.common import Hospital

EPOCH_NTZ = "1970-01-01 00:00:00"
_NUMBER = r"(\d+(?:\.\d+)?|\.\d+)"
_UNIT = r"\s*(?:[\p{L}%]\S*)?\s*$"
BETWEEN = rf"^\s*(\p{{L}}.*?)?\s*{_NUMBER}\s*-\s*{_NUMBER}{_UNIT}"  # '70-100 mg/dL'
BEYOND = rf"^\s*(\p{{L}}[^<>]*)?([<>])\s*{_NUMBER}{_UNIT}"  # 'LDL < 100 mg/dL'
MEASURED = rf"^\s*(?:(\p{{L}}[^:]*):)?\s*{_NUMBER}{_UNIT}"  # 'LDL: 142 mg/dL'


def lab_report_list(spark: SparkSession, root: str, result_status: str | None = None) -> DataFrame:
    """Lab reports with patient, doctor and test names, latest sample first."""
    h = Hospital(spark, root)
    labs = h.lab_reports
    if result_status is not None:
        labs = labs.filter(F.col("result_status") == result_status)
    rows = (labs.join(h.patients.select("patient_id", F.col("full_name").alias("patient_name")), "patient_id")
            .join(h.doctors.select("doctor_id", F.col("full_name").alias("doctor_name")), "doctor_id")
            .join(h.lab_tests.select("test_id", "test_name"), "test_id"))
    rows = rows.select("report_id", "patient_id", "patient_name", "doctor_name", "test_name", "sample_date",
                       "result_value", "result_status", "remarks")
    return with_position(rows, [F.col("sample_date").desc_nulls_last(), F.col("report_id")])


def lab_turnaround(spark: SparkSession, root: str, late_hours: float = 48.0) -> DataFrame:
    """Per test: reports, mean hours from sampling to entry, and the share entered late.

    ``sample_date`` is wall-clock time read as UTC; ``created_at`` is an instant.
    Both become epoch microseconds without depending on the session time zone.
    """
    h = Hospital(spark, root)
    sampled_us = F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), F.col("sample_date"))
    hours = (F.unix_micros("created_at") - sampled_us) / F.lit(3.6e9)
    labs = (h.lab_reports.filter(F.col("created_at").isNotNull() & F.col("sample_date").isNotNull())
            .select("test_id", hours.alias("hours")))
    per_test = labs.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("reports"), F.avg("hours").alias("avg_hours"),
        (F.count_if(F.col("hours") > late_hours) / F.count(F.lit(1))).alias("late_share"))
    return per_test.join(h.lab_tests.select("test_id", "test_name"), "test_id", "left").select(
        "test_id", "test_name", "reports", "avg_hours", "late_share")


def _normal_ranges(tests: DataFrame) -> DataFrame:
    """Tests whose normal range can be read: what it is a range of ('' if unnamed), and its bounds.

    A range of one bound has ``low`` or ``high`` alone, and the bound itself lies outside."""
    text = F.col("normal_range")

    def part(pattern, group):
        return F.regexp_extract(text, pattern, group)

    two, side, bound = text.rlike(BETWEEN), part(BEYOND, 2), part(BEYOND, 3).try_cast("double")
    return tests.filter(two | text.rlike(BEYOND)).select(
        "test_id", F.lower(F.trim(F.when(two, part(BETWEEN, 1)).otherwise(part(BEYOND, 1)))).alias("of"), two.alias("closed"),
        F.when(two, part(BETWEEN, 2).try_cast("double")).when(side == ">", bound).alias("low"),
        F.when(two, part(BETWEEN, 3).try_cast("double")).when(side == "<", bound).alias("high"))


def check_lab_labels(spark: SparkSession, root: str) -> DataFrame:
    """Reports whose status contradicts the measured value: ``missed`` if filed as normal though outside the
    test's normal range, ``false_alarm`` if filed as abnormal or critical though inside.

    Of several measured values, the one with the range's name counts. Reports are left out where the range or the
    result is no plain number, or where it is open which value the range is about."""
    h = Hospital(spark, root)
    reports = h.lab_reports.filter(F.col("result_status").isin("normal", "abnormal", "critical"))
    rows = reports.join(_normal_ranges(h.lab_tests), "test_id").withColumn("_parts", F.split("result_value", ","))
    rows = rows.filter(F.forall("_parts", lambda p: p.rlike(MEASURED))).withColumn("_parts", F.transform("_parts", lambda p: F.struct(
        F.lower(F.trim(F.regexp_extract(p, MEASURED, 1))).alias("of"), F.regexp_extract(p, MEASURED, 2).try_cast("double").alias("value"))))
    named = F.filter("_parts", lambda p: (F.col("of") != "") & (p["of"] == F.col("of")))
    only = F.col("_parts")[0]
    value = (F.when(F.size(named) == 1, F.get(named, F.lit(0))["value"])
             .when((F.size("_parts") == 1) & ((F.col("of") == "") | (only["of"] == "")), only["value"]))
    rows = rows.withColumn("value", value).filter(F.col("value").isNotNull())
    inside = (F.when(F.col("closed"), F.col("value").between(F.col("low"), F.col("high")))
              .otherwise(F.coalesce(F.col("value") > F.col("low"), F.col("value") < F.col("high"))))
    issue = F.when((F.col("result_status") == "normal") & ~inside, "missed").when((F.col("result_status") != "normal") & inside, "false_alarm")
    return rows.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "report_id", "patient_id", "test_id", "result_status", "value", "issue")


# Equivalent SQL (DuckDB dialect) stating what each report returns; the tests compare the reports with it.
LAB_REPORT_LIST_SQL = """
SELECT r.report_id, r.patient_id, p.full_name AS patient_name, d.full_name AS doctor_name, t.test_name,
       r.sample_date, r.result_value, r.result_status, r.remarks,
       row_number() OVER (ORDER BY r.sample_date DESC NULLS LAST, r.report_id) AS pos
FROM (SELECT DISTINCT * FROM lab_reports) r JOIN patients p ON p.patient_id = r.patient_id
JOIN doctors d ON d.doctor_id = r.doctor_id JOIN lab_tests t ON t.test_id = r.test_id
"""

LAB_TURNAROUND_SQL = """
WITH r AS (
  SELECT test_id, (epoch_us(created_at) - epoch_us(sample_date)) / 3.6e9 AS hours
  FROM (SELECT DISTINCT * FROM lab_reports) WHERE created_at IS NOT NULL AND sample_date IS NOT NULL)
SELECT r.test_id, t.test_name, count(*) AS reports, avg(hours) AS avg_hours,
       count(*) FILTER (WHERE hours > 48) / count(*) AS late_share
FROM r LEFT JOIN lab_tests t ON t.test_id = r.test_id GROUP BY r.test_id, t.test_name
"""
