"""Patient records beyond care: people registered more than once, and stays for research without names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import ci
from wardline.operators.components import components
from wardline.operators.lineage import run_folder, save
from wardline.plans.common import Hospital
from wardline.sources.sinks import write_table


def duplicate_patients(spark: SparkSession, root: str) -> DataFrame:
    """Groups of patient records that may belong to one person, for staff to review.

    Records match by the last ten digits of the phone, by email, or by name and birth date, and matches
    chain. All records with one value are linked to the first of them, so a value that very many share costs
    as many links as records."""
    people = Hospital(spark, root).patients.filter(F.col("patient_id").isNotNull())
    digits, email = F.regexp_replace("phone", "[^0-9]", ""), F.trim("email")
    name = F.regexp_replace(F.trim("full_name"), " +", " ")
    values = {"phone": (F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))), F.lit(None).cast("date")),
              "email": (F.when(email != "", email), F.lit(None).cast("date")),
              "name": (F.when(F.col("dob").isNotNull(), name), F.col("dob"))}
    keys = people.select("patient_id", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), value.alias("value"), dob.alias("dob")) for kind, (value, dob) in values.items()])))
    keys = save(keys.filter(F.col("value").isNotNull())).withColumn("value", ci("value")).withColumn("dob", F.coalesce("dob", F.lit("1900-01-01").cast("date")))
    firsts = keys.groupBy("kind", "value", "dob").agg(F.min("patient_id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    groups = save(components(keys.join(firsts, ["kind", "value", "dob"]).select(F.col("patient_id").alias("a"), "b")))
    members = groups.union(groups.select("component_id", "component_id").distinct()).toDF("patient_id", "group_id")
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select("patient_id", "group_id", "group_size")


def research_extract(spark: SparkSession, root: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Completed stays without anything that identifies a patient, written to ``out`` or a folder of this run.

    Stays of a year, gender and age band with fewer than ``k`` patients are left out. Among the rest, diagnoses
    that fewer than ``k`` patients have are blanked."""
    h = Hospital(spark, root)
    people = h.patients.select("patient_id", "dob", "gender")
    day, born = F.to_date("admission_date"), F.col("dob")
    had_birthday = F.month(day) * 100 + F.dayofmonth(day) >= F.month(born) * 100 + F.dayofmonth(born)
    age = F.year(day) - F.year(born) - F.when(had_birthday, 0).otherwise(1)
    group = ["year", "gender", "age_band"]
    stays = save(h.admissions.filter((F.col("status") == "discharged") & (F.col("discharge_date") >= F.col("admission_date")))
                 .join(people, "patient_id").filter(born <= day)
                 .select("patient_id", F.year(day).alias("year"), "gender",
                         F.least(F.lit(90), F.floor(age / 10) * 10).cast("int").alias("age_band"),
                         F.lower(F.trim("diagnosis")).alias("diagnosis"),
                         F.timestamp_diff("DAY", F.col("admission_date"), F.col("discharge_date")).cast("int").alias("days")))
    patients = F.count_distinct("patient_id").alias("_patients")
    large = stays.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(patients).filter(F.col("_patients") >= k)
    kept = stays.join(large, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group], "left_semi")
    common = kept.groupBy(F.col("diagnosis").alias("_diagnosis")).agg(patients).filter(F.col("_patients") >= k)
    extract = kept.join(common, F.col("diagnosis") == F.col("_diagnosis"), "left").select(
        *group, F.col("_diagnosis").alias("diagnosis"), "days")
    folder = out or run_folder(spark, "research-extract")
    write_table(extract, folder)
    return spark.read.schema(extract.schema).parquet(folder)


# Equivalent SQL (DuckDB dialect) stating what the extract holds; the tests compare it with this.
RESEARCH_EXTRACT_SQL = """
WITH s AS (
  SELECT a.patient_id, year(a.admission_date) AS year, p.gender,
         CAST(least(90, date_sub('year', p.dob, CAST(a.admission_date AS DATE)) // 10 * 10) AS INT) AS age_band,
         lower(trim(a.diagnosis, ' ')) AS diagnosis, CAST(date_sub('day', a.admission_date, a.discharge_date) AS INT) AS days
  FROM admissions a JOIN patients p ON p.patient_id = a.patient_id
  WHERE a.status = 'discharged' AND a.discharge_date >= a.admission_date AND p.dob <= CAST(a.admission_date AS DATE)),
k AS (SELECT * FROM s WHERE (year, gender, age_band) IN (
  SELECT (year, gender, age_band) FROM s GROUP BY year, gender, age_band HAVING count(DISTINCT patient_id) >= 5))
SELECT year, gender, age_band,
       CASE WHEN diagnosis IN (SELECT diagnosis FROM k GROUP BY diagnosis HAVING count(DISTINCT patient_id) >= 5)
            THEN diagnosis END AS diagnosis, days
FROM k
"""
