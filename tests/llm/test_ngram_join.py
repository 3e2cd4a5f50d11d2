import random

import numpy as np
import pytest

from wardline.llm import ngram_join
from wardline.llm.ngram_join import near_documents, tree_pairs

SCHEMA = "doc_id long, text string, cell string"


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def plain(rows, size, share):
    sets = [(i, shingles(t, size)) for i, t, _ in rows]
    group = {i: i for i, _ in sets}
    links = [(i, j) for i, s in sets for j, t in sets if i is not None and j is not None and s and t and 100 * len(s & t) >= share * len(s | t)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return sorted(((i, len(s), group[i]) for i, s in sets), key=str)


@pytest.mark.parametrize("family, block", [(8, 2048), (1000, 7), (2, 7)])
def test_groups_equal_all_pairs(spark, monkeypatch, odd_texts, family, block):
    monkeypatch.setattr(ngram_join, "FAMILY", family)
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    pick = random.Random(family)
    words = lambda n: [pick.choice(["The", "the", "mill", "über", "x", "runs", "by", "old", "river"]) for _ in range(n)]
    common = words(60)
    rows = [(1000 + i, t, "c") for i, t in enumerate(odd_texts)] + [(None, "a b c d e f", None), (None, None, None)]
    for family_size in (1, 1, 1, 1, 2, 3, 5, 30, 40):
        base = words(pick.randrange(20, 150)) + common * (family_size > 3)
        for _ in range(family_size):
            own = list(base)
            for _ in range(pick.randrange(5)):
                own[pick.randrange(len(own))] = pick.choice(["new", "words"])
            rows.append((pick.randrange(10_000), pick.choice([" ", "\n"]).join(own), "c"))
    rows += rows[-4:] + [(rows[-1][0], "another text under a known id", None)]
    got = sorted(map(tuple, near_documents(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == plain(rows, 5, 75)


def test_tree_keeps_every_pair_that_can_link():
    pick = np.random.default_rng(3)
    sets = [np.unique(pick.choice(4000, pick.integers(1, 400))) for _ in range(60)]
    sets += [np.unique(np.append(s[pick.random(len(s)) > 0.08], pick.choice(4000, 3))) for s in sets for _ in range(5)]
    bits = np.zeros((len(sets), ngram_join.BITS), bool)
    for row, own in zip(bits, sets):
        row[own[:ngram_join.SIGNED] % ngram_join.BITS] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    a, b = tree_pairs(np.array([len(s) for s in sets]), bitmaps, np.arange(len(sets)), 0.75)
    kept = {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    linked = {frozenset((i, j)) for i in range(len(sets)) for j in range(i)
              if len(np.intersect1d(sets[i], sets[j])) >= 0.75 * len(np.union1d(sets[i], sets[j]))}
    assert linked <= kept and len(kept) < len(sets) ** 2 / 8


def test_empty_table(spark):
    assert near_documents(spark.createDataFrame([], SCHEMA)).count() == 0
