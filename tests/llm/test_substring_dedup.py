import random

import pytest

from wardline.llm.substring_dedup import substring_dedup

SCHEMA = "doc_id long, text string, hash string"


def plain(rows, window):
    """The same rule, one window at a time."""
    docs = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    least = {}
    for i, words in docs:
        if i is not None:
            for at in range(len(words) - window + 1):
                key = tuple(words[at:at + window])
                least[key] = min(i, least.get(key, i))
    out = []
    for i, words in docs:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and least[tuple(words[at:at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [3, 12, 50])
def test_removes_what_an_earlier_document_holds(spark, window):
    pick = random.Random(window)
    word = lambda: pick.choice(["a", "b", "the", "été", "x y", "Zu", "q" * 40])
    passage = [[word() for _ in range(window + k)] for k in range(4)]
    rows = [(None, " ".join(passage[0]), "h"), (5, None, "h"), (6, "", None), (7, " \t\n", "h"), (8, "one", "h")]
    for i in range(60):
        parts = [word() for _ in range(pick.randrange(30))] + pick.choice(passage) + [word() for _ in range(pick.randrange(9))]
        rows.append((pick.randrange(40), pick.choice([" ", "\n", " \t "]).join(parts), "h"))
    rows += rows[-3:] + [(99, " ".join([" ".join(passage[1])] * 300), "h")]
    got = sorted(map(tuple, substring_dedup(spark.createDataFrame(rows, SCHEMA), window).collect()), key=str)
    assert got == plain(rows, window)


def test_empty_table(spark):
    assert substring_dedup(spark.createDataFrame([], SCHEMA)).count() == 0
