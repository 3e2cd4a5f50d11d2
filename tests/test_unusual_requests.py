"""Requests with unusual values, made up for the tests, fail alone and leave the others as they are."""

import json

import pytest
from wardline.plans.changes import invoices, patients as patient_changes, stock
from wardline.schemas import EXPORTED, TABLES
from wardline.sources.requests import parse_requests


@pytest.fixture(scope="module")
def tables(spark, scratch, data_dir):
    """The smallest tables with a request log of our own; each call starts a new folder."""
    def build(requests):
        root = f"{scratch}/unusual-{abs(hash(str(requests)))}"
        for name in EXPORTED:
            rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
            if name == "change_requests":
                rows = log(spark, requests)
            rows.write.parquet(f"{root}/{name}.parquet")
        return root
    return build


def log(spark, requests):
    rows = [(i, kind, target, body if isinstance(body, str) else json.dumps(body)) for i, (kind, target, body) in enumerate(requests)]
    return spark.createDataFrame(rows, "request_seq long, kind string, target_id long, body string").selectExpr(
        "request_seq", "timestamp_ntz'2026-01-02 03:04:05' AS request_ts", "kind", "target_id", "body").to(TABLES["change_requests"])


def test_bodies_keep_their_spelling(spark):
    bodies = ['{"qty": 1.50, "notes": "a 1.0 \\" 2"}', '{"qty":12345678901234567.89}', '{"patient_id":1,"items":"none"}', "{}",
              "{'qty':5}", '{"qty":1}}', '{"qty":1} {"qty":2}', "[1]", "null", '{"qty"', '{"items":[{"qty":-2e3}]}']
    got = parse_requests(log(spark, [("restock_medicine", 1, b) for b in bodies])).orderBy("request_seq").collect()
    assert [r.corrupt for r in got] == [False] * 4 + [True] * 6 + [False]
    assert (got[0].qty, got[0].notes, got[1].qty) == ("1.50", 'a 1.0 " 2', "12345678901234567.89")
    assert got[2]["items"] is None and got[10]["items"][0].qty == "-2e3"


def test_large_amounts_are_refused_alone(spark, tables, data_dir):
    one = spark.read.parquet(f"{data_dir}/sf0.001/patients.parquet").first().patient_id
    item = lambda **other: {"description": "x", "item_type": "other", "qty": 2, "unit_price": 3, **other}
    bill = lambda *items, **other: ("create_bill", None, {"patient_id": one, "items": list(items), **other})
    root = tables([bill(item(), item()), bill(item(qty=3_000_000_000)), bill(item(unit_price=100_000_000)),
                   bill(item(qty=2_000_000_000, unit_price=99_999_999)), bill(item(), discount=99_999_999_999)])
    got = {r.request_seq: r for r in invoices.create_bills(spark, root).collect()}
    assert [got[i].reason for i in range(5)] == [None, "bad_item", "bad_item", "bad_item", None]
    assert got[0].total_amount == 12 and got[0].item_count == 2 and got[4].net_payable is None


def test_large_restocks_are_refused_alone(spark, tables, data_dir):
    med = spark.read.parquet(f"{data_dir}/sf0.001/medicines.parquet").first()
    root = tables([("restock_medicine", med.med_id, {"qty": q}) for q in (5, 99999999999999999999, 3_000_000_000)])
    assert [tuple(r) for r in stock.restock_medicines(spark, root).collect()] == [(med.med_id, 1, 5, med.stock_qty + 5)]


def test_a_log_without_updates(spark, tables):
    assert patient_changes.update_patients(spark, tables([("delete_patient", 1, {})])).count() == 0
