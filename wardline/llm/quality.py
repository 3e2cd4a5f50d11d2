"""Quality classifier: naive Bayes support vectors over n-gram indicators.

A text's features are the three-byte runs it holds, folded to 16 bits, and how often a word
repeats the one before it, in eighths. Each feature is scaled by the log ratio of its shares in
good and bad texts, and a linear hinge-loss model is fitted on the scaled indicators by dual
coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wardline.llm import words as W

GRAMS = 1 << 16
FEATURES = GRAMS + 16  # a multiple of 8, so that indicators fit whole bytes
FEATURE_SCHEMA = "label int, features binary"


class Model(NamedTuple):
    """Margin of a text: the sum of ``weights`` over its features plus ``bias``, over its length in ``lengths``."""

    weights: np.ndarray
    lengths: np.ndarray
    bias: float


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted numbers of the features of each text."""
    seen = np.zeros(GRAMS, bool)
    for row, end, data, offsets in W.slices(texts):
        codes = data.astype(np.uint32)
        codes[:-2] = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
        codes = (codes * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64)
        found = W.find_words(data, offsets)
        hashes = W.word_hashes(found)
        repeats = np.concatenate([[0], np.cumsum(np.append(hashes[1:] == hashes[:-1], False))])
        for i in range(end - row):
            seen[codes[offsets[i]:max(offsets[i], offsets[i + 1] - 2)]] = True
            grams = np.flatnonzero(seen)
            seen[grams] = False
            a, b = found.first[i], found.first[i + 1]
            share = (repeats[b - 1] - repeats[a]) / (b - a - 1) if b - a > 1 else 0.0
            yield np.append(grams, GRAMS + np.arange(int(np.ceil(8 * share)) + 1))


def _indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for own in _features(batch.column("text")):
            bits = np.zeros(FEATURES, bool)
            bits[own] = True
            rows.append(np.packbits(bits).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "features"])


def _descend(texts: list[np.ndarray], sides: np.ndarray, scale: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of the linear hinge-loss model; one dual variable per text, both classes weighing alike."""
    weights, duals = np.zeros(len(scale)), np.zeros(len(texts))
    lengths = np.array([np.sqrt((scale[own] ** 2).sum()) for own in texts])
    most = np.where(sides > 0, 1.0, (sides > 0).sum() / (sides < 0).sum()) * cost
    pick = np.random.default_rng(9)
    for _ in range(rounds):
        for i in pick.permutation(len(texts)):
            own = texts[i]
            unit = scale[own] / lengths[i]
            dual = min(max(duals[i] - (sides[i] * float(weights[own] @ unit) - 1), 0.0), most[i])
            if dual != duals[i]:
                weights[own] += (dual - duals[i]) * sides[i] * unit
                duals[i] = dual
    return weights


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 4000, cost: float = 1.0, rounds: int = 15) -> Model | float:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) and the ``text`` of ``docs``.

    At most ``per_class`` documents of each class are learnt from, those with the smallest hashes
    of ``doc_id``; they are all that reaches the driver. Labels that are null or belong to no
    document teach nothing. With one class or none there is no model: the result is the share of
    label 1, or 0.5 without labels.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
    known = known.where("doc_id is not null and label in (0, 1)").distinct()
    take = lambda label: known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    sample = take(0).unionByName(take(1))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = (texts.join(F.broadcast(sample), "doc_id").select("label", "text")  # two times per_class ids
            .mapInArrow(_indicators, FEATURE_SCHEMA).toArrow())
    sides = np.where(rows["label"].to_numpy() > 0, 1, -1)
    if len(set(sides.tolist())) < 2:
        return float((sides > 0).mean()) if len(sides) else 0.5
    own = [np.flatnonzero(np.unpackbits(np.frombuffer(bits.as_py(), np.uint8))) for bits in rows["features"]]
    order = sorted(range(len(own)), key=lambda i: own[i].tobytes())  # rows arrive in any order
    own, sides = [np.append(own[i], FEATURES) for i in order], sides[order]
    counts = {side: np.ones(FEATURES + 1) for side in (1, -1)}
    for features, side in zip(own, sides):
        counts[side][features] += 1
    scale = np.log(counts[1] / counts[1][:-1].sum()) - np.log(counts[-1] / counts[-1][:-1].sum())
    scale[FEATURES] = 1.0  # the bias, a feature of every text
    weights = _descend(own, sides, scale, cost, rounds)
    return Model(weights[:-1] * scale[:-1], scale[:-1] ** 2, float(weights[-1]))


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([(model.weights[own].sum() + model.bias) / np.sqrt(model.lengths[own].sum() + 1)
                                for own in _features(batch.column("text"))])
            columns = [batch.column(name) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(1 / (1 + np.exp(-4 * margins)))],
                                             [*batch.schema.names, "score"])
    return run


def score(docs: DataFrame, model: Model | float) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher for texts more like those of label 1.

    Null and empty texts are scored by the bias alone. An input column named ``score`` is replaced.
    """
    docs = docs.drop("score").withColumn("text", F.col("text").cast("string"))
    if not isinstance(model, Model):
        return docs.withColumn("score", F.lit(model))
    return docs.mapInArrow(_score(model), StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for testing: a third of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_tables(spark: SparkSession, root: str) -> Model | float:
    """A model from the documents and quality labels under ``root``, without the held-out third."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return fit(spark.read.parquet(f"{root}/documents.parquet"), labels.where(~held_out()))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and predicted label of each document under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return score(docs, fit_tables(spark, root)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
