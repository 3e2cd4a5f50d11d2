"""Split texts into the pieces that byte-level BPE encodes one by one, and keep each piece's ids.

Natural text repeats its words, so a task encodes every distinct piece once and looks the
rest up. Tables live in the Python worker and serve its later tasks too, until these stay away.
"""

from __future__ import annotations

import ctypes
import gc
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

#: Characters on which this process's Unicode tables and those of the tokenizers library agree.
AGREED = "\\u0000-\\u0557\\u058d-\\u088e\\u0900-\\u0c5b\\u0d00-\\u1c88\\u1e00-\\u208e\\u20a0-\\ua7ca\\uac00-\\ud7a3\\uf900-\\ufffd\\U0001f300-\\U0001f9ff"
_OTHER = regex.compile(f"[^{AGREED}]")
IDLE = 10.0  # seconds
_workers = {}


@contextmanager
def worker_table(key: object, make: Callable[[], object]) -> Iterator[object]:
    """The value under ``key`` in this Python worker; made on first use.

    It goes once no task has used it for ``IDLE`` seconds: Spark gives the worker to other stages and jobs, which need the memory.
    What these left unused goes before a value is made, and what making it took goes after."""
    value, timer = _workers.pop(key, None) or (_made(make), None)
    if timer:
        timer.cancel()
    try:
        yield value
    finally:
        timer = Timer(IDLE, _let_go, [key])
        timer.daemon = True
        _workers[key] = value, timer
        timer.start()


def _made(make: Callable[[], object]) -> object:
    _hand_back()
    value = make()
    _hand_back()
    return value


def _let_go(key: object) -> None:
    _workers.pop(key, None)
    _hand_back()


def _hand_back() -> None:
    """Give memory that is free in this process back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):  # not every C library can hand freed memory back
        ctypes.CDLL(None).malloc_trim(0)


#: Letters, numbers and blanks among the characters up to U+017F, for the faster of two pattern engines.
_LATIN = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ſ", r"\p{N}": "0-9²³¹¼-¾", r"\s": "\t-\r \x85\xa0"}
_BEYOND_LATIN = re.compile("[^\0-\u012f\u0131-\u017f]")  # without U+0130, whose small form is two characters


class Splitter:
    """Pieces of a text, as the tokenizer's normalizer and pre-tokenizer cut it.

    ``pattern`` is the tokenizer's own split pattern, with its classes in brackets; ``normalize``
    does what its normalizer does. Texts with characters outside ``AGREED`` go through the
    tokenizer itself. Added tokens found in a text stay whole.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str, normalize: Callable[[str], str] = str):
        self.pattern, self.normalize = regex.compile(pattern), normalize
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer  # the vocabulary is not needed here
        for name, characters in _LATIN.items():
            pattern = pattern.replace(name, characters)
        self.latin = re.compile(pattern)
        self.added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")

    def __call__(self, text: str) -> list[str]:
        if "<|" not in text:
            return self._split(text)
        found = []
        for part in self.cut.split(text):
            found += [part] if part in self.added else self._split(part)
        return found

    def _split(self, text: str) -> list[str]:
        if _BEYOND_LATIN.search(text) is None:
            return self.latin.findall(self.normalize(text))
        if _OTHER.search(text) is None:
            return self.pattern.findall(self.normalize(text))
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.pre_tokenizer.pre_tokenize_str(text)]


class _Numbers(dict):
    """Numbers keys as they are first looked up, and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number


class PieceIds:
    """Token ids of pieces; ``encode`` gets the distinct pieces not met before."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = 250_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.number = _Numbers()
        self.ids, self.starts, self.used = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64), 0

    def _learn(self) -> None:
        lists = self.encode(self.number.new)
        have, count, end = len(self.number) - len(lists), len(self.number), self.used + sum(map(len, lists))
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(end, np.uint32)])
        if count + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(count + 1, np.int64)])
        self.ids[self.used:end] = np.fromiter(chain.from_iterable(lists), np.uint32, end - self.used)
        self.starts[have + 1:count + 1] = self.used + np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))
        self.used, self.number.new = end, []

    def __call__(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset at which each text starts."""
        if len(self.number) > self.most:
            self._clear()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        at = np.fromiter(map(self.number.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        if self.number.new:
            self._learn()
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], sizes)]
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]


def text_runs(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """First row and texts of consecutive runs of about ``most`` characters; null texts are empty."""
    row, run, size = 0, [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= most:
            yield row, run
            row, run, size = row + len(run), [], 0
    if run:
        yield row, run


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    itself, or the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


_SYMBOLS = dict(enumerate(byte_symbols()))


def in_symbols(piece: str) -> str:
    """A piece's bytes, written as a byte-level vocabulary writes them."""
    return piece.encode().decode("latin-1").translate(_SYMBOLS)
