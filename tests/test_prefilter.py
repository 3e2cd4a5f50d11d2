import pytest

from wardline.operators import prefilter


@pytest.mark.parametrize("slots", [1 << 25, 64])
def test_rows_with_and_without_a_key(spark, monkeypatch, slots):
    """With few slots most rows seem to match; the result must stay exact."""
    monkeypatch.setattr(prefilter, "SLOTS", slots)
    ids = [*range(-50, 500), 7, 7, 8, None, None]
    rows = spark.createDataFrame([(i, f"text {n}", n) for n, i in enumerate(ids)], "id long, bits string, number int")
    keys = spark.createDataFrame([(i,) for i in (*range(-50, 500, 9), 7, 7, 9999)], "id long")
    wanted = {i for i, in keys.collect()}
    out = prefilter.without(rows, "id", keys)
    assert out.columns == rows.columns
    assert sorted(r.number for r in out.collect()) == [n for n, i in enumerate(ids) if i not in wanted]
    found = [r.number for r in prefilter.may_match(rows, "id", keys).collect()]
    assert len(found) == len(set(found)) and {n for n, i in enumerate(ids) if i in wanted} <= set(found)
    assert slots == 64 or len(found) < 80


def test_no_keys(spark):
    rows = spark.range(5)
    assert prefilter.without(rows, "id", rows.where("id > 9")).count() == 5
    assert prefilter.may_match(rows, "id", rows.where("id > 9")).count() == 0
