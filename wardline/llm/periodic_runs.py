"""Find stretches of a text that repeat with a period, and keep one period of each.

A run is a stretch of words that repeats with a period at least three times over and cannot grow on
either side. Short periods are found by comparing the words with themselves, shifted by each of them.
For longer ones there is a scale for each range of periods, with fingerprints of as many words as
the longest of the range. Within a run such a fingerprint comes back after exactly one period.
Only the least fingerprint of each window is kept, and windows are narrow enough for two of them, one
period apart, to fit into the run. So equal minima that follow each other at a distance within the range
give every run away; comparing the words around them finds where it starts and ends.

Words are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wardline.llm import words as W

REPEATS = 3
RUN = "struct<start: bigint, length: bigint, period: bigint>"


@cache
def _prime_factors(n: int) -> tuple[int, ...]:
    found, factor = [], 2
    while factor * factor <= n:
        if n % factor == 0:
            found.append(factor)
            while n % factor == 0:
                n //= factor
        factor += 1
    return (*found, n) if n > 1 else tuple(found)


def _smallest(values: np.ndarray, start: int, period: int) -> bool:
    """Whether the run from ``start`` on, of two periods at least, has no smaller one."""
    return not any(np.array_equal(values[start:start + period], values[start + period // f:start + period // f + period])
                   for f in _prime_factors(period))


def _equal_ahead(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading values are the same."""
    at, step, size = 0, 64, min(len(one), len(other))
    while at < size:
        differ = np.flatnonzero(one[at:min(at + step, size)] != other[at:min(at + step, size)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return size


def _short_periods(values: np.ndarray, period: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    same = np.zeros(max(0, len(values) - period) + 2, np.int8)
    same[1:-1] = values[period:] == values[:-period]
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2] + period
    for i in np.flatnonzero(sizes >= shortest).tolist():
        yield int(starts[i]), int(sizes[i]), period


def _seeds(values: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal window minima that follow each other ``low`` to ``high`` words apart."""
    places = np.arange(len(values) - high + 1)
    grams = W.span_hash(W.running_hash(values), places, places + high)
    width = 2 * low - high + 1
    minima = W.sliding_min(grams, width)
    edge = np.full(width - 1, ~np.uint64(0))
    kept = np.flatnonzero(grams == ~W.sliding_min(np.concatenate([edge, ~minima, edge]), width))
    kept = kept[np.argsort(grams[kept], kind="stable")]
    apart = np.diff(kept)
    found = (apart >= low) & (apart <= high) & (grams[kept[1:]] == grams[kept[:-1]])
    return kept[:-1][found], apart[found]


def _long_periods(values: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    places, periods = _seeds(values, low, high)
    order = np.lexsort((places, periods))
    last, end = 0, 0
    for place, period in zip(places[order].tolist(), periods[order].tolist()):
        if period == last and place < end:
            continue  # in the run found last
        start = place - _equal_ahead(values[:place][::-1], values[:place + period][::-1])
        last, end = period, place + _equal_ahead(values[place:], values[place + period:])
        yield start, end - start + period, period


def find_runs(values: np.ndarray, first: np.ndarray, shortest: int = 24) -> np.ndarray:
    """Runs of texts whose words are ``values[first[i]:first[i + 1]]``: rows of text, start, length and period.

    They are ordered by text, start and period; starts count from the text's first word."""
    sizes = np.diff(first)
    # A value of its own after each text keeps runs within it.
    own = W.mix(np.arange(len(sizes), dtype=np.uint64) + np.uint64(1 << 62))
    values, begins = np.insert(values, first[1:], own), first[:-1] + np.arange(len(sizes))
    found = [run for period in range(1, shortest // REPEATS + 1) if period < len(values)
             for run in _short_periods(values, period, max(shortest, REPEATS * period)) if _smallest(values, run[0], period)]
    places, low = np.arange(len(values)), shortest // REPEATS + 1
    while len(values) and REPEATS * low <= sizes.max():
        enough = np.repeat(sizes >= REPEATS * low, sizes + 1)
        if enough.sum() < len(values):  # shorter texts have no such run
            values, places, sizes = values[enough], places[enough], sizes[sizes >= REPEATS * low]
        high = low * 3 // 2
        found += [(int(places[start]), length, period) for start, length, period in _long_periods(values, low, high)
                  if length >= REPEATS * period and _smallest(values, start, period)]
        low = high + 1
    runs = np.array(sorted(set(found)), np.int64).reshape(-1, 3)
    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    return np.column_stack([text, runs[:, 0] - begins[text], runs[:, 1:]])


def _run(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for row, end, data, offsets in W.slices(batch.column("text")):
                words = W.find_words(data, offsets)
                runs = find_runs(W.word_hashes(words), words.first, shortest)
                ends, whole = np.searchsorted(runs[:, 0], np.arange(end - row + 1)), data.tobytes()
                kept_texts = []
                for i in range(end - row):
                    own = whole[offsets[i]:offsets[i + 1]].split()
                    if ends[i] < ends[i + 1]:
                        repeats = np.zeros(len(own) + 1, np.int64)
                        _, start, length, period = runs[ends[i]:ends[i + 1]].T
                        np.add.at(repeats, start + period, 1)
                        np.add.at(repeats, start + length, -1)
                        own = compress(own, np.cumsum(repeats) == 0)
                    kept_texts.append(b" ".join(own))
                structs = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(row, end - row), pa.ListArray.from_arrays(ends.astype(np.int32), structs),
                     pa.array(kept_texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """The periodic runs of each text, and the text with one period of each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Words are what stands between
    blanks. A run has ``shortest`` words at least and three times its period. Returns one row per input row:
    ``doc_id``, ``runs`` (``start``, ``length`` and smallest ``period`` in words, ordered by start and period)
    and ``collapsed``, the words that stand in no run after its first period, with single spaces.

    A null or blank text has no runs and collapses to an empty one. Rows are judged alone, so repeated
    rows and rows without id do not matter.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_run(shortest), f"doc_id bigint, runs array<{RUN}>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """For each text the number of runs, the one that repeats most often, and digests of all runs and what is left."""
    most = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
