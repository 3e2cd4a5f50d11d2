"""BPE as an automaton: encode words by walking states, decode by writing out token labels.

States stand for the token read last; an arc carries the next token. Before any merge, every
symbol may follow every symbol. Each merge (a, b) then adds a gadget for the joined token c:
arcs into c start wherever arcs into a do, arcs out of c go wherever those out of b do, and the
arc from a to b goes. After all merges the automaton accepts one token sequence for each word,
the one that BPE makes.

A word is read from its start, longest token first, over arcs that are there. As only one sequence leads
to each place in a word, a place from which no way leads on is passed once and left out from then on.

Copied arcs are shared with the state they come from: a gadget only notes its merge and the two
tokens joined. From there the right edge of a state (for arcs out) and its left edge (for arcs in)
can be followed down; the arc between two states is gone if a merge joins an exposed pair of their edges.
Whether an arc is there is worked out when a word first needs it, since most are never needed.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from wardline.llm.pieces import PieceIds, Splitter, in_symbols, text_runs, worker_table

#: How the tokenizer cuts normalized text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BLANKS = regex.compile(r"[^\S ]\s*| \s+")  # all but single spaces
NEVER = 1 << 60
MOST_ARCS = 150_000  # kept in a table, which then starts anew


class Automaton:
    """Compiled from a BPE model's ``vocab`` (token: id) and ``merges`` (pairs, first merged first)."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.labels = {i: t for t, i in vocab.items()}
        #: The merge that joins each pair of tokens, and the one that made each token, from which two.
        self.joined: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        self.arcs: dict[int, bool] = {}
        for rank, (a, b) in enumerate(merges):
            first, second, whole = vocab[a], vocab[b], vocab[a + b]
            if whole not in self.made and self._arc(first, second):
                self.made[whole] = rank, first, second
            self.joined.setdefault((first, second), rank)
        #: Tokens that the automaton has, by their symbols; a blank, which is no symbol, stands for the end of a word.
        self.end = " " if word_end else ""
        self.tokens: dict[str, int] = {}
        for label, token in vocab.items():
            symbols = label.removesuffix(word_end)
            if len(symbols) == 1 or token in self.made:
                self.tokens[symbols if symbols == label else symbols + self.end] = token
        self.longest = max(map(len, self.tokens))

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int, int]]:
        """Tokens along the left (1) or right (2) edge of ``token``, with the merges since which each shows and that buries it."""
        until = NEVER
        while token in self.made:
            rank = self.made[token][0]
            yield token, rank, until
            token, until = self.made[token][side], rank
        yield token, -1, until

    def _arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``: no merge has joined their facing edges."""
        facing = list(self._edge(token, 1))
        for a, since_a, until_a in self._edge(state, 2):
            for b, since_b, until_b in facing:
                rank = self.joined.get((a, b))
                # In a run of equal symbols the leftmost pair merges first, so ties bury the left side only.
                if rank is not None and since_a < rank < until_a and since_b < rank <= until_b:
                    return False
        return True

    def _open(self, state: int, token: int) -> bool:
        """As ``_arc``, written to the table."""
        if len(self.arcs) > MOST_ARCS:
            self.arcs.clear()
        found = self.arcs[state << 32 | token] = self._arc(state, token)
        return found

    def encode(self, word: str) -> list[int]:
        """Ids of a word given in byte symbols."""
        word += self.end
        tokens, arcs, size = self.tokens, self.arcs, len(word)
        ids, places, closed = [], [0], set()
        start, end = 0, self.longest
        while start < size:
            for end in range(min(end, size), start, -1):
                token = tokens.get(word[start:end])
                if token is None or end in closed:
                    continue
                if ids:
                    found = arcs.get(ids[-1] << 32 | token)
                    if not (self._open(ids[-1], token) if found is None else found):
                        continue
                ids.append(token)
                places.append(end)
                start, end = end, end + self.longest
                break
            else:
                closed.add(places.pop())
                ids.pop()
                start, end = places[-1], start - 1
        return ids


class WordCodec:
    """Encodes and decodes whole texts of a word-level BPE tokenizer, given as the text of its JSON file."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], pairs, model["end_of_word_suffix"] or "")
        tokenizer = Tokenizer.from_str(definition)
        self.split = Splitter(tokenizer, WORD_PATTERN, self._normalize)
        labels = {**self.automaton.labels, **{i: t for t, i in self.split.added.items()}}
        self.labels = pa.array([labels.get(i) for i in range(max(labels) + 1)], pa.string())
        self.ids_of = PieceIds(lambda words: [self._encode(w) for w in words])

    @staticmethod
    def _normalize(text: str) -> str:
        """Compose, make each blank one space, lower each character on its own."""
        return _BLANKS.sub(" ", unicodedata.normalize("NFC", text)).replace("Σ", "σ").lower()

    def _encode(self, word: str) -> list[int]:
        if word in self.split.added:
            return [self.split.added[word]]
        return self.automaton.encode(in_symbols(word))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset at which each starts."""
        return self.ids_of([self.split(t) for t in texts])

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The texts that ``encode`` gave these ids for, as the tokenizer writes them."""
        return pc.binary_join(pa.ListArray.from_arrays(starts.astype("int32"), self.labels.take(pa.array(ids))), " ")


def _run(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with worker_table((WORD_PATTERN, hash(definition)), lambda: WordCodec(definition)) as codec:
            for batch in batches:
                doc_ids = batch.column("doc_id")
                for row, texts in text_runs(batch.column("text"), 1 << 18):
                    ids, starts = codec.encode(texts)
                    packed = pa.LargeListArray.from_arrays(starts, ids.astype("int64")).cast(pa.list_(pa.int64()))
                    own = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.slice(row, len(texts)), packed,
                         pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in own]),
                         codec.decode(ids, starts)],
                        ["doc_id", "ids", "ids_sha256", "decoded"])
    return run


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of each text and the text decoded from them.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the text of the tokenizer's JSON file.
    Returns one row per input row: ``doc_id``, ``ids``, ``ids_sha256`` (of the ids as little-endian
    32-bit numbers) and ``decoded``. A null or empty text has no ids and decodes to an empty text.
    Special tokens written out in a text become their ids.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_run(tokenizer), "doc_id long, ids array<long>, ids_sha256 string, decoded string")


def read_tokenizer(path: str | None = None) -> str:
    """The text of a word-level BPE tokenizer's JSON file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode the documents under ``root``; returns counts and digests."""
    done = encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"), read_tokenizer(tokenizer))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256",
                       F.sha2("decoded", 256).alias("decoded_sha256"))
