"""Pack documents into training sequences of one length, in their order, with little padding and few cuts.

The tokens of a partition are one stream. Sequences may end after a document, at some price after a
sentence, and at a higher one within a very long sentence. The least sum of padding and prices up to each such
place follows from the least sums of the places up to one sequence before it. For a full sequence's
padding these differ by nothing but their distance, so a queue in rising order has the best one at its head.
Sequences whose length is a power of two need no padding; the places just that far back are tried one by one.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from wardline.llm.pieces import text_runs, worker_table
from wardline.llm.token_files import BYTE_LEVEL, byte_encoder

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Prices in tokens of padding.
NEW_SEQUENCE, SENTENCE, WITHIN = 32, 8, 32
STRETCH = 64  # tokens of a sentence after which it may be cut too
PIECES = 1_000_000  # pieces of text whose ids each Python worker remembers, in some 200 MB


def choose_cuts(places: np.ndarray, prices: np.ndarray, window: int) -> list[int]:
    """Numbers of the ``places`` where sequences end, at the least sum of padding and prices.

    ``places`` rise from 0, where the first sequence starts, by steps of ``window`` at most; the last one is always an end."""
    number = np.full(int(places[-1]) + 1, -1)
    number[places] = np.arange(len(places))
    pairs = []
    for size in (1 << k for k in range(window.bit_length())):
        after = np.arange(np.searchsorted(places, size), len(places))
        before = number[places[after] - size]
        pairs.append(np.column_stack([after, before])[before >= 0])
    pairs = np.concatenate(pairs)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    unpadded = zip(pairs[:, 0].tolist(), pairs[:, 1].tolist())
    after, before = next(unpadded, (0, 0))  # the next two places a power of two apart

    costs, origins, places = [0], [0], places.tolist()
    queue, values = deque([0]), deque([0])  # numbers of places, and their costs plus places
    for i, price in enumerate(prices[1:].tolist(), 1):
        place = places[i]
        while places[queue[0]] < place - window:
            queue.popleft()
            values.popleft()
        least, origin = values[0] + window - place, queue[0]
        while after == i:
            if costs[before] < least:
                least, origin = costs[before], before
            after, before = next(unpadded, (0, 0))
        least += price
        costs.append(least)
        origins.append(origin)
        least += place
        while values and values[-1] >= least:
            queue.pop()
            values.pop()
        queue.append(i)
        values.append(least)
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(i)
        i = origins[i]
    return cuts[::-1]


class Sentences:
    """Finds the tokens after which a sentence ends."""

    def __init__(self, tokenizer: Tokenizer):
        labels = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
        ends = [2 if "\n" in t or t.endswith(("。", "！", "？")) else t.rstrip("\"')”’»").endswith((".", "!", "?", "…")) for t in labels]
        #: 2 for tokens that end a sentence, 1 for those that do so before a blank; 4 more for tokens that start with one.
        self.kinds = np.array(ends, np.uint8) + np.array([4 * t[:1].isspace() for t in labels], np.uint8)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        kinds = self.kinds[ids]
        return np.flatnonzero((kinds[:-1] & 3) + (kinds[1:] >> 2) >= 2) + 1


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentences: Sentences, stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """Places from 0 on where the ids may be cut, and the price of each."""
    prices = np.zeros(len(ids) + 1, np.int64)
    prices[sentences.ends(ids)] = NEW_SEQUENCE + SENTENCE
    prices[0] = prices[doc_ends] = NEW_SEQUENCE
    ends = np.flatnonzero(prices)
    extra = np.maximum(np.diff(ends) - 1, 0) // stretch
    number = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    prices[np.repeat(ends[:-1], extra) + number * stretch] = NEW_SEQUENCE + WITHIN
    places = np.flatnonzero(prices)
    return places, prices[places]


class Stream:
    """Tokens that wait for a sequence, with their documents: id, ids already packed, and ids in all."""

    def __init__(self, sentences: Sentences, window: int, first_sequence: int):
        self.sentences, self.window, self.sequence = sentences, window, first_sequence
        self.ids, self.doc_ids = np.zeros(0, np.uint32), pa.array([], pa.int64())
        self.packed = self.totals = np.zeros(0, np.int64)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.doc_ids = np.concatenate([self.ids, ids]), pa.concat_arrays([self.doc_ids, doc_ids])
        self.packed = np.concatenate([self.packed, np.zeros(len(sizes), np.int64)])
        self.totals = np.concatenate([self.totals, sizes])

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pieces of the sequences that are sure; the final one waits for more tokens unless this is the ``last`` call."""
        doc_ends = np.cumsum(self.totals - self.packed)
        places, prices = possible_cuts(self.ids, doc_ends, self.sentences, min(STRETCH, self.window))
        cuts = places[choose_cuts(places, prices, self.window)]
        if not last:
            cuts = cuts[:-1]
        end = int(cuts[-1]) if len(cuts) else 0
        begins = np.concatenate([[0], cuts[:-1]]).astype(np.int64) if end else np.zeros(0, np.int64)
        doc_begins = doc_ends - (self.totals - self.packed)
        starts = np.union1d(begins, doc_begins[doc_begins < end])
        doc, sequence = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(begins, starts, "right") - 1
        lengths = np.diff(np.append(starts, end))
        data = pa.py_buffer(self.ids[:end].astype("<u4").tobytes())
        offsets = pa.py_buffer((np.append(starts, end) * 4).astype(np.int32))
        pieces = pa.RecordBatch.from_arrays(
            [self.doc_ids.take(pa.array(doc)), pa.array(self.packed[doc] + starts - doc_begins[doc]), pa.array(lengths),
             pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, data]), pa.array(self.totals[doc]),
             pa.array(self.sequence + sequence), pa.array(starts - begins[sequence])], [c.split()[0] for c in SCHEMA.split(", ")])
        self.sequence += len(begins)
        rest = int(np.searchsorted(doc_ends, end, "right"))
        self.packed = np.maximum(self.packed, self.packed + end - doc_begins)[rest:]
        self.ids, self.doc_ids, self.totals = self.ids[end:], self.doc_ids[rest:], self.totals[rest:]
        return pieces


def _pack(definition: str, window: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with (worker_table(("packing", hash(definition)), lambda: byte_encoder(definition, PIECES)) as (split, ids_of),
              worker_table(("sentences", hash(definition)), lambda: Sentences(Tokenizer.from_str(definition))) as sentences):
            stream = Stream(sentences, window, TaskContext.get().partitionId() << 32)
            for batch in batches:
                for row, texts in text_runs(batch.column("text")):
                    ids, starts = ids_of([split(t) for t in texts])
                    ids = np.insert(ids, starts[1:], end_id)
                    stream.add(batch.column("doc_id").slice(row, len(texts)), ids, np.diff(starts) + 1)
                    yield stream.pack(last=False)
            if len(stream.ids):
                yield stream.pack(last=True)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` and deal their tokens to sequences of ``window`` tokens at most.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. ``tokenizer`` is the text of a
    byte-level BPE tokenizer's JSON file. Each document ends with ``end_id``. Documents stay in the
    order of their rows within a partition, and no sequence holds tokens of two partitions.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids`` as little-endian 32-bit numbers, ``doc_tokens`` (ids of the whole document),
    ``sequence_id``, and ``offset``, its place in the sequence. A null or empty text is one end id.
    Rows that share an id, or have none, are documents of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_pack(tokenizer, window, end_id), SCHEMA)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the documents under ``root``; returns places and checksums of their pieces.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
