import random
import re

import numpy as np
import pytest

from wardline.llm.fill_in_middle import fill_in_middle, rearranged_documents, restore, rotate

SCHEMA = "doc_id long, text string, output string, form string"
UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_rotation_exchanges_blocks():
    for by in range(6):
        block = np.arange(5)
        rotate(block, by)
        assert block.tolist() == [*range(by, 5), *range(by)]


def docs(spark, odd_texts):
    pick = random.Random(6)
    texts = [*odd_texts, "half <P> done", "<S><M>", "a <", "P>M> <S"]
    texts += ["".join(pick.choice("ab é中\n\t😀<>PSM ") for _ in range(pick.randrange(60))) for _ in range(300)]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, "without an id", None, None), (3, "a second row", None, None)]
    return spark.createDataFrame(rows, SCHEMA), rows


@pytest.mark.parametrize("rate, spm_rate", [(100, 0), (100, 100), (100, 50), (50, 80), (0, 80)])
def test_texts_come_back(spark, odd_texts, rate, spm_rate):
    frame, rows = docs(spark, odd_texts)
    got = restore(fill_in_middle(frame, rate=rate, spm_rate=spm_rate)).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, r.text) for r in got), key=key) == sorted(((i, t or "") for i, t, *_ in rows), key=key)
    for r in got:
        units = UNITS.findall(r.text)
        assert r.units == len(units)
        if r.form == "plain":
            assert r.output == r.text and r.prefix_chars is None and r.middle_chars is None
            continue
        assert r.form == ("spm" if spm_rate == 100 else "psm") or spm_rate not in (0, 100)
        first, second = r.prefix_chars, r.prefix_chars + r.middle_chars
        ends = np.cumsum([0, *map(len, units)])
        assert first in ends and second in ends
        prefix, middle, suffix = r.text[:first], r.text[first:second], r.text[second:]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    forms = {r.form for r in got if r.text and not re.search("<[PSM]>", r.text)}
    assert forms == {(100, 0): {"psm"}, (100, 100): {"spm"}, (0, 80): {"plain"}, (100, 50): {"psm", "spm"}}.get((rate, spm_rate), {"plain", "psm", "spm"})


def test_empty_table(spark):
    assert restore(fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0


def test_documents_are_restored(spark, sf0001):
    got = rearranged_documents(spark, sf0001)
    assert [(n, t) for n, t in got.dtypes] == [
        ("doc_id", "bigint"), ("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"), ("middle_chars", "bigint"),
        ("output_sha256", "string"), ("restored_sha256", "string")]
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as own")
    assert got.join(texts, "doc_id").where("own = restored_sha256").count() == texts.count()
