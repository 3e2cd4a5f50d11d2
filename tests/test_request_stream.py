"""Requests applied as a stream get the decisions of a one-at-a-time replay of each kind."""

import random
import uuid

import pytest
from pyspark.sql.functions import input_file_name, lit

from replay_model import KINDS, replay
from wardline.plans.changes import patients, scheduling
from wardline.sources.tables import read_table
from wardline.streaming.requests import RequestApplier, apply_requests, current_decisions, current_table, stream_requests


def replayed(root, kinds):
    creations = {"register_patient", "book_appointment", "add_doctor", "admit_patient", "add_medicine", "create_bill", "add_lab_report"}
    expected = {}
    for kind in kinds:
        for seq, (_, accepted, reason, entity, _) in replay(root, kinds={kind})[0].items():
            expected[seq] = (kind, accepted, reason, entity if accepted or kind not in creations else None)
    return expected


def decided(rows):
    found = {r.request_seq: (r.kind, r.accepted, r.reason, r.entity_id) for r in rows.collect()}
    assert len(found) == rows.count()
    return found


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_all_kinds_at_once(spark, data_dir, root):
    assert decided(stream_requests(spark, f"{data_dir}/{root}")) == replayed(f"{data_dir}/{root}", KINDS)


def test_late_and_repeated_requests_correct_earlier_decisions(spark, sf001, scratch):
    """Deliveries in any order, with a stop after each."""
    kinds = ["register_patient", "book_appointment", "update_patient"]
    run = f"{scratch}/requests-{uuid.uuid4().hex}"
    rows = read_table(spark, sf001, "change_requests").filter(f"kind in {tuple(kinds)}").orderBy("request_seq").collect()
    pick = random.Random(8)
    late = set(pick.sample(range(len(rows) // 2), 40))
    first = [i for i in range(len(rows) // 2) if i not in late]
    deliveries = [first, [*range(len(rows) // 2, len(rows) * 3 // 4), *first[:50]], [*late, *range(len(rows) * 3 // 4, len(rows))]]
    seen = []
    for wanted in deliveries:
        pick.shuffle(wanted)
        spark.createDataFrame([rows[i] for i in wanted], read_table(spark, sf001, "change_requests").schema).coalesce(1) \
            .write.mode("append").parquet(f"{run}/in")
        apply_requests(spark, f"{run}/in", sf001, f"{run}/out", f"{run}/ck", layout="parts").awaitTermination()
        seen.append(decided(current_decisions(spark, f"{run}/out")))
    assert seen[-1] == replayed(sf001, kinds)
    assert any(seen[0][seq] != seen[-1][seq] for seq in seen[0])
    for kind, name, job, key in [("register_patient", "patients", patients.register_patients, "patient_id"),
                                 ("book_appointment", "appointments", scheduling.book_appointments, "appt_id"),
                                 ("update_patient", "patients", patients.update_patients, "patient_id")]:
        folder = f"{run}/batch-{kind}"
        job(spark, sf001, folder)
        whole, streamed = spark.read.parquet(f"{folder}/{name}"), current_table(spark, f"{run}/out", kind, name)
        assert streamed.count() == whole.count()
        assert streamed.select(*whole.columns).exceptAll(whole).isEmpty()


def test_each_kind_reads_only_its_own_requests(spark, sf0001, scratch):
    """Also where an earlier version of the stream left requests of all kinds in one folder."""
    kinds = ["add_doctor", "restock_medicine"]
    out = f"{scratch}/requests-{uuid.uuid4().hex}"
    log = read_table(spark, sf0001, "change_requests", distinct=True).filter(f"kind in {tuple(kinds)}")
    half = log.selectExpr("median(request_seq)").first()[0]
    log.filter(f"request_seq <= {half}").withColumn("batch", lit(0).cast("long")).write.parquet(f"{out}/log")
    RequestApplier(spark, sf0001, out)(log, 1)
    assert decided(current_decisions(spark, out)) == replayed(sf0001, kinds)
    for kind in kinds:
        stored = spark.read.schema(log.schema).parquet(f"{out}/requests").filter(f"kind = '{kind}'")
        assert stored.count() == log.filter(f"kind = '{kind}' and request_seq > {half}").count() > 0
        assert all(f"/kind={kind}/" in r[0] for r in stored.select(input_file_name()).distinct().collect())


def test_nothing_arrived(spark, scratch):
    assert current_decisions(spark, f"{scratch}/none-{uuid.uuid4().hex}").count() == 0
