"""Operators on small hand-built rows, checked against brute force."""

import random

from pyspark.sql import functions as F

from wardline.functions.text import search_match
from wardline.operators.conflicts import first_come
from wardline.operators.ordering import page, position_within, top_k, with_position
from wardline.operators.sequence import number_in_order, running_max_before, running_sums_before


def test_with_position_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 20), rng.choice(["a", "b", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int, g string").repartition(7)
    got = {r["id"]: r["pos"] for r in with_position(df, [F.col("v").desc(), F.col("id")]).collect()}
    want = {rid: i + 1 for i, (rid, _, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_position_within_groups_including_null_group(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 5), rng.choice(["a", "b", "c", None])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, v int, g string").repartition(5)
    got = {r["id"]: r["pos"] for r in position_within(df, ["g"], [F.col("v"), F.col("id")]).collect()}
    want = {}
    for g in {r[2] for r in rows}:
        members = sorted([r for r in rows if r[2] == g], key=lambda r: (r[1], r[0]))
        want.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert got == want


def test_top_k_and_pages(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(50)], "id long, v int")
    order = [F.col("v"), F.col("id").desc()]
    assert [r["id"] for r in top_k(df, order, 4).orderBy("pos").collect()] == [48, 45, 42, 39]
    assert [r["pos"] for r in page(df, order, 2, 20).orderBy("pos").collect()] == list(range(21, 41))
    assert page(df, order, 4, 20).count() == 0


def test_search_ignores_case_and_accents_and_honours_wildcards(spark):
    # Names made up for the test, with accents, case and trailing spaces.
    names = ["José Ávila", "JOSE AVILA ", "Zoë", "Ana_Maria", "Ana Maria", "50% Off", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id long, name string")

    def hits(term):
        return sorted(r["id"] for r in df.filter(search_match(["name"], term)).collect())

    assert hits("") == list(range(len(names)))
    assert hits("jose avila") == [0, 1]
    assert hits("zoe") == [2]
    assert hits("Ana_Maria") == [3, 4]
    assert hits("Ana\\_Maria") == [3]
    assert hits("50\\%") == [5]
    assert hits("%avila") == [1]


def test_first_come_resolves_chains(spark):
    # (patient, bed) admissions: the second loses to the first, so the third wins.
    rows = [(1, "p1", "A"), (2, "p2", "A"), (3, "p2", "B"), (4, "p3", None), (5, None, "B")]
    df = spark.createDataFrame(rows, "seq long, p string, b string")
    got = sorted(r["seq"] for r in first_come(df, "seq", ["p", "b"]).collect())
    assert got == [1, 3, 4]


def brute_first_come(rows):
    held, out = {}, []
    for seq, *keys in sorted(rows):
        ks = [(i, k) for i, k in enumerate(keys) if k is not None]
        if not any(key in held for key in ks):
            out.append(seq)
            held.update({key: seq for key in ks})
    return out


def test_first_come_equals_sequential_replay_on_random_batches(spark):
    rng = random.Random(11)
    rows = [(s, rng.choice(["x", "y", "z", "w", None]), rng.choice(["1", "2", "3", None])) for s in range(60)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "seq long, a string, b string")
    got = sorted(r["seq"] for r in first_come(df, "seq", ["a", "b"]).collect())
    assert got == brute_first_come(rows)


def test_sequence_operators(spark):
    rng = random.Random(5)
    seqs = rng.sample(range(10_000), 300)
    rows = [(s, rng.randint(-50, 50)) for s in seqs]
    df = spark.createDataFrame(rows, "seq long, v long")
    ordered = sorted(rows)
    numbered = {r["seq"]: r["n"] for r in number_in_order(df, "seq", "n", start=101, buckets=9).collect()}
    assert numbered == {s: 101 + i for i, (s, _) in enumerate(ordered)}
    best, running = {}, None
    for s, v in ordered:
        best[s] = running
        running = v if running is None else max(running, v)
    assert {r["seq"]: r["m"] for r in running_max_before(df, "seq", "v", "m", buckets=9).collect()} == best
    total, sums = 0, {}
    for s, v in ordered:
        sums[s] = total
        total += v
    got = {r["seq"]: r["s"] for r in running_sums_before(df, "seq", {"v": "s"}, buckets=9).collect()}
    assert got == sums
