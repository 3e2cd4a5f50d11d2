"""Substring dedup: remove passages of many words that an earlier document holds already.

Every window of ``window`` consecutive words gets a Rabin-Karp fingerprint, and Spark
counts in which documents each one starts. A word goes when a window covering it also
starts in a document with a smaller id; overlapping windows so merge into maximal
removal intervals.

Two equal windows hold the same words, so they also agree on their *anchor*, the
smallest fingerprint among the short runs of words inside them. Neighbouring windows
mostly share an anchor, which makes anchors some twenty times fewer than windows. Only
windows whose anchor occurs in two documents are shuffled; no other window can repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wardline.llm import words as W
from wardline.operators.lineage import save

ANCHOR_WORDS = 10


def _lists(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of a column of long lists; a null list is empty."""
    lists = batch.column(column)
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return np.concatenate([[0], np.cumsum(sizes)]), lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _member(values: np.ndarray, first: np.ndarray, offsets: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """Whether each value stands in the list of its own text."""
    out = np.zeros(len(values), bool)
    for i in np.flatnonzero(np.diff(offsets)):
        own = slice(first[i], first[i + 1])
        out[own] = np.isin(values[own], lists[offsets[i]:offsets[i + 1]])
    return out


def _windows(data: np.ndarray, offsets: np.ndarray, window: int, anchor: int):
    """Words, each word's window and anchor fingerprint, and the mask of windows within one text."""
    found = W.find_words(data, offsets)
    hashes = W.word_hashes(found)
    inside = np.zeros(len(hashes), bool)
    full, least = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), np.uint64)
    if len(hashes) >= window:
        inside[:len(hashes) - window + 1] = W.window_starts(found.first, window)
        full[:len(hashes) - window + 1] = W.window_hashes(hashes, window)
        least[:len(hashes) - window + 1] = W.sliding_min(W.window_hashes(hashes, anchor), window - anchor + 1)
    return found, full, least, inside


def _pairs(doc_ids: np.ndarray, rows: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(doc_ids[rows])], ["hash", "doc_id"])


def _anchors(window: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, end, data, offsets in W.slices(batch.column("text")):
                found, _, least, inside = _windows(data, offsets, window, anchor)
                rows = np.repeat(np.arange(row, end), np.diff(found.first))
                change = inside.copy()
                change[1:] &= (least[1:] != least[:-1]) | ~inside[:-1] | (rows[1:] != rows[:-1])
                yield _pairs(ids, rows[change], least[change])
    return run


def _shared_windows(window: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            at, lists = _lists(batch, "hashes")
            for row, end, data, offsets in W.slices(batch.column("text")):
                found, full, least, inside = _windows(data, offsets, window, anchor)
                hit = inside & _member(least, found.first, at[row:end + 1], lists)
                rows = np.repeat(np.arange(row, end), np.diff(found.first))
                yield _pairs(ids, rows[hit], full[hit])
    return run


def _cut(window: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, lists = _lists(batch, "hashes")
            kept, n_words, n_removed = [], [], []
            for row, end, data, offsets in W.slices(batch.column("text")):
                found, full, _, inside = _windows(data, offsets, window, anchor)
                hit = np.flatnonzero(inside & _member(full, found.first, at[row:end + 1], lists))
                cover = np.zeros(len(full) + 1, np.int64)
                cover[hit] += 1
                cover[hit + window] -= 1
                gone = np.cumsum(cover[:-1]) > 0
                raw = data.tobytes()
                for i in range(end - row):
                    a, b = found.first[i], found.first[i + 1]
                    n_words.append(b - a)
                    n_removed.append(int(gone[a:b].sum()))
                    if n_removed[-1]:
                        spans = zip(found.starts[a:b][~gone[a:b]].tolist(), found.ends[a:b][~gone[a:b]].tolist())
                        kept.append(b" ".join([raw[s:e] for s, e in spans]))
                    else:
                        kept.append(b" ".join(raw[offsets[i]:offsets[i + 1]].split()))
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                       pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def substring_dedup(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every passage of ``window`` or more words that also stands in a document with a smaller id.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept
    words joined by one space. Windows are judged on the input, not on what is left.

    A null or empty text has no words. A row without ``doc_id`` keeps all its words and removes
    none elsewhere. Rows sharing a ``doc_id`` count as one document: they never remove each
    other's words. Fingerprints are 64 bits wide; two different windows agree by chance once in
    10**19 pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    anchor = min(ANCHOR_WORDS, window)
    pair = "hash long, doc_id long"
    known = docs.where("doc_id is not null")
    by_doc = _repeats(known.mapInArrow(_anchors(window, anchor), pair), "first_doc < last_doc")
    windows = save(docs.join(by_doc, "doc_id").mapInArrow(_shared_windows(window, anchor), pair))
    gone = _repeats(windows, "first_doc < doc_id")
    return docs.join(gone, "doc_id", "left").mapInArrow(
        _cut(window, anchor), "doc_id long, n_words long, n_removed long, kept_text string")


def _repeats(pairs: DataFrame, condition: str) -> DataFrame:
    """Per document, the fingerprints it shares with others as ``condition`` asks."""
    spread = save(pairs.groupBy("hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                  .where("first_doc < last_doc"))  # saved, so that Spark may split a common passage's side of the join
    return (pairs.join(spread, "hash").where(condition)
            .groupBy("doc_id").agg(F.collect_set("hash").alias("hashes")))


def removed_passages(spark: SparkSession, root: str) -> DataFrame:
    """What substring dedup keeps of each document under ``root``, as word counts and a digest."""
    return substring_dedup(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
