"""Operational analytics: occupancy, midnight census, length of stay, readmissions, activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.lineage import save
from wardline.operators.ordering import top_k_within
from wardline.plans.common import Hospital, as_timestamp

EPOCH_NTZ = "1970-01-01 00:00:00"


def _micros(col: str):
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), F.col(col))


def ward_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per ward: beds by stored status, active admissions and the occupancy rate."""
    h = Hospital(spark, root)
    beds = h.beds.groupBy("ward_id").agg(
        F.count(F.lit(1)).alias("beds"),
        F.count_if(F.col("status") == "occupied").alias("occupied"),
        F.count_if(F.col("status") == "available").alias("available"),
        F.count_if(F.col("status") == "maintenance").alias("maintenance"))
    active = (h.active_admissions.select("bed_id").join(h.beds.select("bed_id", "ward_id"), "bed_id")
              .groupBy("ward_id").agg(F.count(F.lit(1)).alias("active_admissions")))
    rows = h.wards.select("ward_id", "ward_name", "ward_type", "total_beds").join(beds, "ward_id", "left") \
        .join(active, "ward_id", "left")
    zero = F.lit(0).cast("bigint")
    n = F.coalesce("beds", zero)
    return rows.select(
        "ward_id", "ward_name", "ward_type", "total_beds", n.alias("beds"),
        F.coalesce("occupied", zero).alias("occupied"), F.coalesce("available", zero).alias("available"),
        F.coalesce("maintenance", zero).alias("maintenance"),
        F.coalesce("active_admissions", zero).alias("active_admissions"),
        F.when(n > 0, F.lit(100.0) * F.coalesce("occupied", zero) / n).alias("occupancy_pct"))


def daily_midnight_census(spark: SparkSession, root: str, from_date: str = "2024-01-01",
                          to_date: str = "2025-12-31") -> DataFrame:
    """Stays in house at the end of each day of the range.

    A stay counts on every day from the date of its admission up to the day
    before the date of its discharge. Each stay becomes a +1 and a -1 event,
    events are summed per day (one row per date), and a running sum over the
    bounded calendar gives the census; no stay is ever expanded day by day.
    """
    h = Hospital(spark, root)
    first = dt.date.fromisoformat(str(from_date))
    last = dt.date.fromisoformat(str(to_date))
    adm = h.admissions.filter(F.col("admission_date").isNotNull()).select(
        F.to_date("admission_date").alias("a"), F.to_date("discharge_date").alias("d"))
    adm = adm.filter(F.col("d").isNull() | (F.col("d") > F.col("a")))
    events = adm.select(F.col("a").alias("day"), F.lit(1).alias("delta")).unionByName(
        adm.filter(F.col("d").isNotNull()).select(F.col("d").alias("day"), F.lit(-1).alias("delta")))
    events = events.filter(F.col("day") <= F.lit(last))
    before = events.filter(F.col("day") < F.lit(first)).agg(
        F.coalesce(F.sum("delta"), F.lit(0)).cast("bigint").alias("base"))
    per_day = events.filter(F.col("day") >= F.lit(first)).groupBy("day").agg(F.sum("delta").alias("delta"))
    calendar = h.spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = calendar.join(per_day, "day", "left").crossJoin(before)
    return rows.select("day", (F.col("base") + F.sum(F.coalesce("delta", F.lit(0))).over(running))
                       .cast("bigint").alias("in_house"))


def _stays(h: Hospital) -> DataFrame:
    stays = h.admissions.filter((F.col("status") == "discharged") & F.col("discharge_date").isNotNull()
                                & (F.col("discharge_date") >= F.col("admission_date")))
    seconds = F.timestamp_diff("MICROSECOND", F.col("admission_date"), F.col("discharge_date")) / F.lit(1e6)
    return (stays.select("doctor_id", seconds.alias("seconds"))
            .join(h.doctors.select("doctor_id", "dept_id"), "doctor_id")
            .join(h.departments.select("dept_id", "dept_name"), "dept_id"))


def length_of_stay_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Completed stays per treating doctor's department, with mean and longest stay in days."""
    days = F.col("seconds") / F.lit(86400.0)
    return _stays(Hospital(spark, root)).groupBy("dept_id", "dept_name").agg(
        F.count(F.lit(1)).alias("stays"), F.avg(days).alias("avg_los_days"), F.max(days).alias("max_los_days")
    ).drop("dept_id")


def approx_length_of_stay_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile stay in hours per department.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error under
    n/10,000, well inside one percentile; its summaries merge map-side.
    """
    hours = F.col("seconds") / F.lit(3600.0)
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    rows = _stays(Hospital(spark, root)).groupBy("dept_id", "dept_name").agg(
        F.count(F.lit(1)).alias("stays"), q.alias("q"))
    return rows.select("dept_name", "stays", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def readmissions_30d(spark: SparkSession, root: str, window_days: int = 30) -> DataFrame:
    """Monthly share of discharges followed by another admission of the patient within 30 days.

    Time is cut into bins as long as the window, so that a window touches the discharge's own bin and the next
    one. In its own bin it reaches to the end, in the next it begins at the start: the two latest and two earliest
    admissions of each patient and bin tell whether one lies inside, one of them besides the stay itself.
    """
    h = Hospital(spark, root)
    length = window_days * 86400 * 1_000_000
    stays = h.admissions.select("admission_id", "patient_id", _micros("admission_date").alias("t")).filter(
        F.col("t").isNotNull()).withColumn("bin", F.floor(F.col("t") / length))
    by_bin = ["patient_id", "bin"]
    edges = top_k_within(stays, by_bin, [F.col("t"), F.col("admission_id")], 2).union(
        top_k_within(stays, by_bin, [F.col("t").desc(), F.col("admission_id")], 2))
    edges = edges.groupBy(*by_bin).agg(F.collect_list(F.struct("t", "admission_id")).alias("edges"))

    left = h.admissions.filter(F.col("discharge_date").isNotNull()).select(
        "admission_id", "patient_id", F.trunc(F.to_date("discharge_date"), "month").alias("month"), _micros("discharge_date").alias("out"))
    own = F.floor(F.col("out") / length)
    probes = left.withColumn("bin", F.explode(F.array(own, own + 1))).join(edges, by_bin, "left")
    back = F.exists("edges", lambda e: (e["admission_id"] != F.col("admission_id")) & (e["t"] > F.col("out"))
                    & (e["t"] <= F.col("out") + length))
    per_stay = probes.groupBy("admission_id", "month").agg(F.max(F.coalesce(back, F.lit(False))).alias("back"))
    rows = per_stay.groupBy("month").agg(F.count(F.lit(1)).alias("discharges"), F.count_if("back").alias("readmitted"))
    return rows.withColumn("rate", F.col("readmitted").cast("double") / F.col("discharges"))


def care_episodes(spark: SparkSession, root: str, gap_days: int = 30, as_of=None) -> DataFrame:
    """Each patient's visits, stays and lab work, grouped into episodes of care.

    An event more than ``gap_days`` after the end of all before it opens the next episode; a stay without discharge
    lasts until ``as_of``. Bills count for the episode last begun, those before the first for none.

    Events that start within one gap of each other always belong together, so they are first added up per
    patient and stretch of that length. However often somebody comes, few rows remain to be put in order."""
    h = Hospital(spark, root)
    gap = gap_days * 86400 * 1_000_000
    stretch = max(gap, 1)

    def events(table, start, end, kind):
        return table.filter(start.isNotNull()).select("patient_id", start.alias("started"), F.greatest(start, end).alias("ended"), *[
            F.lit(int(kind == k)).alias(k) for k in ("visits", "stays", "lab_reports")])

    visit, admitted, sampled = F.col("appt_datetime"), F.col("admission_date"), F.col("sample_date")
    until = F.coalesce("discharge_date", F.lit(as_timestamp(as_of)).cast("timestamp_ntz"))
    care = (events(h.appointments.filter(F.col("status") == "completed"), visit, visit, "visits")
            .union(events(h.admissions, admitted, until, "stays")).union(events(h.lab_reports, sampled, sampled, "lab_reports")))
    sums = [F.sum(c).alias(c) for c in ("visits", "stays", "lab_reports")]
    span = [F.min("started").alias("started"), F.max("ended").alias("ended")]
    care = save(care.groupBy("patient_id", F.floor(_micros("started") / stretch).alias("bin")).agg(*span, *sums))

    # An episode can only begin with the first event of a stretch. Bills are added up per stretch, apart before and after that event.
    starts = care.select("patient_id", "bin", F.col("started").alias("_start"))
    bills = (h.bills.filter(F.col("bill_date").isNotNull()).select("patient_id", "bill_date", "total_amount")
             .withColumn("bin", F.floor(_micros("bill_date") / stretch)).join(starts, ["patient_id", "bin"], "left")
             .groupBy("patient_id", "bin", F.coalesce(F.col("bill_date") >= F.col("_start"), F.lit(False)).alias("after"))
             .agg(F.sum("total_amount").alias("billed")))
    rows = care.withColumn("after", F.lit(True)).unionByName(bills, allowMissingColumns=True)
    in_time = Window.partitionBy("patient_id").orderBy("bin", "after")
    before = F.max("ended").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("started").isNotNull() & (before.isNull() | (F.timestamp_diff("MICROSECOND", before, F.col("started")) > gap))
    rows = rows.withColumn("_opens", opens).withColumn("episode", F.count_if("_opens").over(in_time))
    return (rows.filter(F.col("episode") > 0).groupBy("patient_id", "episode")
            .agg(*span, *sums, F.coalesce(F.sum("billed"), F.lit(0)).cast("decimal(22,2)").alias("billed")))


def doctor_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly appointments (not cancelled), completions, admissions and lab orders per doctor id."""
    h = Hospital(spark, root)
    def month(c):
        return F.trunc(F.col(c).cast("date"), "month")

    zero = F.lit(0)
    appts = h.appointments.filter(F.col("appt_datetime").isNotNull() & (F.col("status") != "cancelled")).select(
        "doctor_id", month("appt_datetime").alias("month"), F.lit(1).alias("a"),
        (F.col("status") == "completed").cast("int").alias("c"), zero.alias("ad"), zero.alias("l"))
    adms = h.admissions.filter(F.col("admission_date").isNotNull()).select(
        "doctor_id", month("admission_date").alias("month"), zero.alias("a"), zero.alias("c"),
        F.lit(1).alias("ad"), zero.alias("l"))
    labs = h.lab_reports.filter(F.col("sample_date").isNotNull()).select(
        "doctor_id", month("sample_date").alias("month"), zero.alias("a"), zero.alias("c"), zero.alias("ad"),
        F.lit(1).alias("l"))
    rows = appts.unionByName(adms).unionByName(labs)
    return rows.groupBy("doctor_id", "month").agg(
        F.sum("a").cast("bigint").alias("appointments"), F.sum("c").cast("bigint").alias("completed"),
        F.sum("ad").cast("bigint").alias("admissions"), F.sum("l").cast("bigint").alias("lab_orders"))


# Equivalent SQL (DuckDB dialect) stating what each report returns; the tests compare the reports with it.
WARD_OCCUPANCY_SQL = """
SELECT w.ward_id, w.ward_name, w.ward_type, w.total_beds, coalesce(b.n, 0) AS beds,
       coalesce(b.occupied, 0) AS occupied, coalesce(b.available, 0) AS available,
       coalesce(b.maintenance, 0) AS maintenance, coalesce(a.n, 0) AS active_admissions,
       CASE WHEN coalesce(b.n, 0) > 0 THEN 100.0 * b.occupied / b.n END AS occupancy_pct
FROM wards w
LEFT JOIN (SELECT ward_id, count(*) AS n, count(*) FILTER (WHERE status = 'occupied') AS occupied,
                  count(*) FILTER (WHERE status = 'available') AS available,
                  count(*) FILTER (WHERE status = 'maintenance') AS maintenance FROM beds GROUP BY 1) b
       ON b.ward_id = w.ward_id
LEFT JOIN (SELECT b.ward_id, count(*) AS n FROM admissions a JOIN beds b ON b.bed_id = a.bed_id
           WHERE a.status = 'admitted' GROUP BY 1) a ON a.ward_id = w.ward_id
"""

DAILY_MIDNIGHT_CENSUS_SQL = """
SELECT CAST(d AS DATE) AS day,
       (SELECT count(*) FROM admissions a
        WHERE a.admission_date < CAST(d AS DATE) + INTERVAL 1 DAY
          AND (a.discharge_date IS NULL OR a.discharge_date >= CAST(d AS DATE) + INTERVAL 1 DAY)) AS in_house
FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
"""

LENGTH_OF_STAY_BY_DEPARTMENT_SQL = """
SELECT dep.dept_name, count(*) AS stays,
       avg(date_diff('microsecond', a.admission_date, a.discharge_date) / 1e6 / 86400.0) AS avg_los_days,
       max(date_diff('microsecond', a.admission_date, a.discharge_date) / 1e6 / 86400.0) AS max_los_days
FROM admissions a JOIN doctors d ON d.doctor_id = a.doctor_id JOIN departments dep ON dep.dept_id = d.dept_id
WHERE a.status = 'discharged' AND a.discharge_date IS NOT NULL AND a.discharge_date >= a.admission_date
GROUP BY dep.dept_id, dep.dept_name
"""

READMISSIONS_30D_SQL = """
WITH d AS (
  SELECT a.admission_id, CAST(date_trunc('month', a.discharge_date) AS DATE) AS month,
         EXISTS (SELECT 1 FROM admissions b WHERE b.patient_id = a.patient_id AND b.admission_id <> a.admission_id
                 AND b.admission_date > a.discharge_date
                 AND b.admission_date <= a.discharge_date + INTERVAL 30 DAY) AS hit
  FROM admissions a WHERE a.discharge_date IS NOT NULL)
SELECT month, count(*) AS discharges, count(*) FILTER (WHERE hit) AS readmitted,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS rate
FROM d GROUP BY month
"""

DOCTOR_MONTHLY_ACTIVITY_SQL = """
WITH u AS (
  SELECT doctor_id, CAST(date_trunc('month', appt_datetime) AS DATE) AS month, 1 AS a,
         CASE WHEN status = 'completed' THEN 1 ELSE 0 END AS c, 0 AS ad, 0 AS l
  FROM appointments WHERE appt_datetime IS NOT NULL AND status <> 'cancelled'
  UNION ALL
  SELECT doctor_id, CAST(date_trunc('month', admission_date) AS DATE), 0, 0, 1, 0
  FROM admissions WHERE admission_date IS NOT NULL
  UNION ALL
  SELECT doctor_id, CAST(date_trunc('month', sample_date) AS DATE), 0, 0, 0, 1
  FROM (SELECT DISTINCT * FROM lab_reports) WHERE sample_date IS NOT NULL)
SELECT doctor_id, month, CAST(sum(a) AS BIGINT) AS appointments, CAST(sum(c) AS BIGINT) AS completed,
       CAST(sum(ad) AS BIGINT) AS admissions, CAST(sum(l) AS BIGINT) AS lab_orders
FROM u GROUP BY doctor_id, month
"""

CARE_EPISODES_SQL = """
WITH e AS (
  SELECT patient_id, appt_datetime AS s, appt_datetime AS f, 1 AS v, 0 AS a, 0 AS l
  FROM appointments WHERE status = 'completed' AND appt_datetime IS NOT NULL
  UNION ALL SELECT patient_id, admission_date, greatest(admission_date, coalesce(discharge_date, TIMESTAMP '2025-12-31 23:59:59')), 0, 1, 0
  FROM admissions WHERE admission_date IS NOT NULL
  UNION ALL SELECT patient_id, sample_date, sample_date, 0, 0, 1 FROM (SELECT DISTINCT * FROM lab_reports) WHERE sample_date IS NOT NULL),
gaps AS (
  SELECT *, max(f) OVER (PARTITION BY patient_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM e),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR s > before + INTERVAL 720 HOUR) OVER (PARTITION BY patient_id ORDER BY s) AS episode
  FROM gaps),
episodes AS (
  SELECT patient_id, episode, min(s) AS started, max(f) AS ended, sum(v) AS visits, sum(a) AS stays, sum(l) AS lab_reports
  FROM numbered GROUP BY patient_id, episode),
spans AS (SELECT *, lead(started) OVER (PARTITION BY patient_id ORDER BY episode) AS next FROM episodes)
SELECT s.patient_id, s.episode, s.started, s.ended, s.visits, s.stays, s.lab_reports, coalesce(sum(b.total_amount), 0) AS billed
FROM spans s LEFT JOIN bills b ON b.patient_id = s.patient_id AND b.bill_date >= s.started AND (s.next IS NULL OR b.bill_date < s.next)
GROUP BY ALL
"""
