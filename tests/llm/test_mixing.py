import random
from collections import Counter, defaultdict

import pytest

from wardline.llm.mixing import leaf_budgets, mix

SCHEMA = "doc_id long, text string, domain string, lang string, source string, mix_epoch string, budget long"


def fill(budget, nodes):
    """Raise the share per weight until the budget is spent; ``nodes`` maps names to (weight, supply)."""
    given, open_ = dict.fromkeys(nodes, 0.0), set(nodes)
    while open_ and budget > 1e-9:
        share = budget / sum(nodes[n][0] for n in open_)
        full = {n for n in open_ if nodes[n][1] - given[n] <= share * nodes[n][0] + 1e-9}
        for n in full or open_:
            more = nodes[n][1] - given[n] if full else share * nodes[n][0]
            given[n], budget = given[n] + more, budget - more
        open_ = open_ - full if full else set()
    return given


@pytest.mark.parametrize("budget", [0, 7, 100, 333, 10_000])
def test_budgets_flow_down_the_tree(spark, budget):
    pick = random.Random(budget)
    leaves = [(d, l, s, float(pick.randrange(1, 5)), float(pick.randrange(60)))
              for d in "AB" for l in ("en", None) for s in "xyz"]
    got = {tuple(r)[:3]: r.budget for r in leaf_budgets(
        spark.createDataFrame(leaves, "domain string, lang string, source string, weight double, supply double"), budget).collect()}
    total = lambda own: (sum(r[3] for r in own), sum(r[4] for r in own))
    domains = fill(budget, {d: total([r for r in leaves if r[0] == d]) for d in "AB"})
    for d in "AB":
        langs = fill(domains[d], {l: total([r for r in leaves if r[:2] == (d, l)]) for l in ("en", None)})
        for l in langs:
            for s, b in fill(langs[l], {r[2]: r[3:] for r in leaves if r[:2] == (d, l)}).items():
                assert got[d, l, s] == pytest.approx(b, abs=1e-6)


def test_leaves_take_epochs_and_a_prefix(spark):
    pick = random.Random(5)
    rows = [(i, "w " * pick.randrange(12), pick.choice(["a", "b"]), pick.choice(["en", None]), pick.choice(["s", "hot", "hot"]), "x", 1)
            for i in range(600)] + [(None, None, "a", "en", "s", None, None), (7, "seven eight", "a", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("a", "en", "s", 6.0), ("b", "en", "s", 0.0)], "domain string, lang string, source string, weight double")
    got = mix(docs, weights, budget=5000, max_epochs=3, seed=1).collect()
    assert {r.asDict().keys() == {"doc_id", "text", "domain", "lang", "source", "mix_epoch", "budget", "mix_tokens"} for r in got} == {True}
    assert sorted(map(str, got)) == sorted(map(str, mix(docs, weights, budget=5000, max_epochs=3, seed=1).collect()))
    tokens, copies, have = Counter(), defaultdict(Counter), Counter()
    for r in got:
        tokens[r.domain, r.lang, r.source] += r.mix_tokens
        copies[r.domain, r.lang, r.source][r.doc_id] += 1
    for doc_id, text, *leaf, _, _ in rows:
        have[tuple(leaf)] += len((text or "").split())
    assert ("b", "en", "s") not in copies and set(copies) == set(have) - {("b", "en", "s")}
    supply = [(*leaf, {("a", "en", "s"): 6.0}.get(leaf, 1.0), 3.0 * n) for leaf, n in have.items() if leaf != ("b", "en", "s")]
    budgets = leaf_budgets(spark.createDataFrame(supply, "domain string, lang string, source string, weight double, supply double"), 5000)
    for r in budgets.collect():
        leaf = (r.domain, r.lang, r.source)
        assert r.budget - 12 <= tokens[leaf] <= r.budget + 1e-3
        assert max(copies[leaf].values()) - min(copies[leaf].values()) <= 1 and max(copies[leaf].values()) <= 3


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_columns_named_like_those_of_the_plan(spark):
    names = ["end", "epochs", "buckets", "rest", "copies", "cut_bucket", "leaf_lang", "row", "weight"]
    rows = [(i, "some words here", "d", "en", "s", *[f"{n} {i}" for n in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "domain", "lang", "source", *names])
    got = mix(docs, budget=90, max_epochs=3)
    assert got.columns == [*docs.columns, "mix_tokens", "mix_epoch"]
    taken = got.collect()
    assert len(taken) == 30 and {tuple(r)[:-2] for r in taken} == set(rows)
