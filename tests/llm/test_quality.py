import random

import numpy as np
from pyspark.sql import functions as F

from wardline.llm import quality

DOCS = "doc_id long, text string, score string"


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    got = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    right, wrong_clean, n = got.agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")),
        F.sum(((F.col("predicted") == 0) & (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert n > 50 and right >= 0.95 and wrong_clean <= 0.03 * n


def test_odd_rows_and_learning(spark, odd_texts):
    """Made-up good and bad lines; junk marks give the bad ones away."""
    pick = random.Random(3)
    word = lambda: pick.choice("a river runs by old stone mills and quiet fields".split())
    rows = [(i, " ".join(word() + ("%%%" if i % 2 else "") for _ in range(pick.randrange(3, 40))), "x") for i in range(200)]
    docs = spark.createDataFrame(rows + [(None, t, "x") for t in odd_texts], DOCS)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)] + [(None, 1), (5000, 0), (3, None), (3, 0)], "doc_id long, label int")
    got = quality.score(docs, quality.fit(docs, labels)).collect()
    assert len(got) == len(rows) + len(odd_texts)
    assert all(0 <= r.score <= 1 for r in got)
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in got if r.doc_id is not None)


def test_without_two_classes(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, None)], DOCS)
    none = spark.createDataFrame([], "doc_id long, label int")
    assert quality.fit(docs, none) == 0.5
    assert quality.fit(docs, spark.createDataFrame([(1, 1)], "doc_id long, label int")) == 1.0
    assert [r.score for r in quality.score(docs, 0.5).collect()] == [0.5, 0.5]
    assert quality.score(docs.where("false"), quality.Model(np.zeros(quality.FEATURES), np.zeros(quality.FEATURES), 0.0)).count() == 0
