import hashlib
import random

import numpy as np
import pytest

from wardline.llm.periodic_runs import find_runs, periodic_runs, summarize_runs

SCHEMA = "doc_id long, text string, runs string, start long"


def all_runs(words, shortest=24):
    """Every run, by comparing the text with itself at each distance."""
    found, taken = [], set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            # A run's multiples of its period give the same stretch again.
            if length >= max(shortest, 3 * period) and (start, length) not in taken:
                found.append((start, length, period))
                taken.add((start, length))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(pick):
    words = []
    while len(words) < pick.randrange(1, 900):
        kind = pick.randrange(4)
        unit = [pick.choice("abc") if kind else str(pick.randrange(400)) for _ in range(pick.randrange(1, 10 ** pick.randrange(1, 3) + 60 * (kind == 0)))]
        words += (unit * 12)[:int(len(unit) * pick.uniform(0.5, 8))]
        if pick.random() < 0.3:
            words[-1] = "x"
    return words


def test_finds_every_run():
    pick = random.Random(9)
    texts = [made_up_text(pick) for _ in range(150)]
    texts += [[], ["a"], ["a"] * 23, ["a"] * 24, ["a", "b"] * 12, texts[0], texts[0]]
    numbers = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    values = np.array([numbers[w] for t in texts for w in t], np.uint64)
    got = find_runs(values, np.cumsum([0, *map(len, texts)]))
    expected = [(i, *run) for i, t in enumerate(texts) for run in all_runs(t)]
    assert len(expected) > 200 and max(e[3] for e in expected) > 60
    assert got.tolist() == [list(e) for e in expected]


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_texts_without_their_repeats(spark, odd_texts):
    pick = random.Random(2)
    texts = [*odd_texts, *[pick.choice([" ", "\n", " \t"]).join(made_up_text(pick)) for _ in range(40)], "so it goes\x0b" * 9]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, "na " * 40, None, None), (1, "na " * 40, None, None)]
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA))
    split = lambda t: [w.decode() for w in (t or "").encode().split()]
    expected = [(i, (runs := all_runs(split(t))), collapsed(split(t), runs)) for i, t, *_ in rows]
    key = lambda r: (str(r[0]), r[2])
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=key) == sorted(expected, key=key)

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    summary = []
    for i, runs, kept in expected:
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        summary.append((i, len(runs), *most, most[0] if most[0] is None else 1000 * most[1] // most[2],
                        digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)), digest(kept)))
    key = lambda r: (str(r[0]), r[7])
    assert sorted(map(tuple, summarize_runs(found).collect()), key=key) == sorted(summary, key=key)


@pytest.mark.parametrize("text", [None, "", " \n "])
def test_nothing_to_repeat(spark, text):
    row = summarize_runs(periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert tuple(row)[1:6] == (0, None, None, None, None)


def test_empty_table(spark):
    assert summarize_runs(periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0
