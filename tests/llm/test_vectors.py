import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import embedding_dedup
from wardline.operators.components import components
from wardline.llm.embedding_dedup import near_vectors
from wardline.llm.nearest_vectors import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def odd_rows(n=900, size=16):
    """Made-up vectors with near copies, and rows that no operator can compare."""
    pick = np.random.default_rng(2)
    base = pick.standard_normal((n // 3, size))
    near = base[pick.integers(0, 40, n - len(base))] + 0.12 * pick.standard_normal((n - len(base), size))
    rows = [(int(i), v.astype("float32").tolist(), int(i % 3 > 0), "x") for i, v in enumerate(np.concatenate([base, near]))]
    nan, inf = float("nan"), float("inf")
    return rows + [rows[5], (None, rows[6][1], 1, None), (2000, None, 1, "x"), (2001, [0.0] * size, 1, "x"), (2002, [nan] * size, 1, "x"),
                   (2003, [inf] + [1.0] * (size - 1), 0, "x"), (2004, [None] + [1.0] * (size - 1), 0, "x"), (2005, [1.0], 0, "x"),
                   (2006, rows[6][1], None, "x"), (2100, rows[0][1], 0, "x")]


def good(rows):
    ids = {i: (np.array(v, "float32").astype(float), l) for i, v, l, _ in rows
           if i is not None and v and len(v) > 1 and None not in v and np.isfinite(v).all() and any(v)}
    return sorted(ids), ids


@pytest.mark.parametrize("cell", [4096, 32])
def test_links_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(embedding_dedup, "CELL", cell)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 100)
    rows = odd_rows()
    ids, known = good(rows)
    unit = np.array([known[i][0] / np.linalg.norm(known[i][0]) for i in ids])
    labels = np.array([-1 if known[i][1] is None else known[i][1] for i in ids])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    group = {i: i for i in ids}
    for _ in ids:
        new = {i: min([group[i], *(group[ids[j]] for j in np.flatnonzero(linked[k]))]) for k, i in enumerate(ids)}
        if new == group:
            break
        group = new
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    expected = {i: (int(linked[k].sum()), group[i], group[i] == i) for k, i in enumerate(ids)}
    wrong = [r for r in got if tuple(r)[1:] != expected.get(r.vec_id, (0, r.vec_id, True))]
    assert linked.sum() > 2000 and len(wrong) <= (0 if cell > 1000 else 0.02 * len(rows))


def test_links_within_each_length(spark):
    rows = [(i, [1.0, float(i % 2)] if i < 4 else [1.0, 2.0, 3.0], 1, None) for i in range(7)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: (1, 0), 1: (1, 1), 2: (1, 0), 3: (1, 1), 4: (2, 4), 5: (2, 4), 6: (2, 4)}


def test_nearest_neighbours(spark):
    rows = odd_rows()
    ids, known = good(rows)
    points = np.array([known[i][0] for i in ids])
    got = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    assert set(got) == {i for i in ids if i % 20 == 0}
    hits = 0
    for query, found in got.items():
        far = np.sqrt(((points - known[query][0]) ** 2).sum(1))
        true = sorted((float(d), i) for d, i in zip(far, ids) if i != query)[:10]
        assert found == sorted(found) and all(abs(s - np.linalg.norm(known[i][0] - known[query][0])) < 1e-12 for s, i in found)
        hits += len({i for _, i in true} & {i for _, i in found})
    assert hits >= 9 * len(got)


def test_few_or_no_vectors(spark):
    rows = [(i, [1.0, float(i)], 1, None) for i in range(0, 300, 100)]
    assert nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).count() == 6
    none = spark.createDataFrame([], SCHEMA)
    assert nearest(none, F.col("vec_id") % 100 == 0).count() == 0 and near_vectors(none).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (259, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 3 for i in range(200, 260)}, 7: 3}
