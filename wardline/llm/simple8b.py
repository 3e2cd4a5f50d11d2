"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word, its selector, say how many numbers of how many bits fill the
other sixty, lowest first. Selector 0 is the escape: such a word holds no number, its payload
is the top four bits of the next one, so numbers of up to 64 bits can be written. Numbers come
in blocks of ``BLOCK``; the word at which each block starts is kept beside the words, so blocks
are packed and unpacked side by side, and one can be read without those before it.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: Numbers in a word, and bits of each, by selector.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_ESCAPE, _WHOLE = 0, len(COUNTS) - 1


def _too_narrow(values: np.ndarray) -> np.ndarray:
    """The widest entry of ``BITS`` that is too narrow for each value."""
    found = np.zeros(values.shape, np.uint8)
    for bits in BITS[1:]:
        found[values >= np.uint64(1 << int(bits))] = bits
    return found


_SHORT = _too_narrow(np.arange(1 << 16, dtype=np.uint64))  # the same for all values of 16 bits


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and the offset of each block's first word."""
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.zeros((blocks, BLOCK + 60), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:n] = values
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    need = _SHORT[padded] if n and int(values.max()) < len(_SHORT) else _too_narrow(padded)
    choice = np.full((blocks, BLOCK), _ESCAPE, np.uint8)
    widest, have = need, 1
    for selector in range(_WHOLE, 0, -1):  # the fullest word that fits wins
        more = COUNTS[selector] - have  # ``widest`` spans so many numbers from each one on
        if more:
            widest, have = np.maximum(widest[:, :-more], widest[:, more:]), COUNTS[selector]
        choice[widest[:, :BLOCK] < BITS[selector]] = selector
    lengths = np.full(blocks, BLOCK)
    lengths[-1:] = n - BLOCK * (blocks - 1)
    at, live, escaped = np.zeros(blocks, np.int64), np.arange(blocks), np.zeros(blocks, bool)
    steps = []
    while len(live):
        selector = choice[live, at[live]]
        selector = np.where(escaped[live], _WHOLE, selector)
        steps.append((live, at[live], selector))
        escaped[live] = selector == _ESCAPE
        at[live] += COUNTS[selector]
        live = live[at[live] < lengths[live]]
    if not steps:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    block, start, selector = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(block, kind="stable")
    block, start, selector = block[order], start[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    for kind in np.unique(selector):
        own = np.flatnonzero(selector == kind)
        if kind == _ESCAPE:
            words[own] |= padded[block[own], start[own]] >> np.uint64(60)
            continue
        for k in range(COUNTS[kind]):
            value = padded[block[own], start[own] + k] & np.uint64((1 << 60) - 1)
            words[own] |= value << np.uint64(k * BITS[kind])
    return words, np.searchsorted(block, np.arange(blocks)).astype(np.int32)


def unpack(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers of ``words``; ``starts`` holds each block's first word."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selector]
    before = np.cumsum(count) - count
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
    at = before - before[starts][block] if len(words) else before  # place within the block
    out = np.zeros(len(starts) * BLOCK + 60, np.uint64)
    for kind in np.unique(selector[selector != _ESCAPE]):
        own = np.flatnonzero(selector == kind)
        mask = np.uint64((1 << int(BITS[kind])) - 1)
        for k in range(COUNTS[kind]):
            place = at[own] + k
            inside = place < BLOCK  # a block's last word may have room to spare
            out[(block[own] * BLOCK + place)[inside]] = (words[own][inside] >> np.uint64(k * BITS[kind])) & mask
    high = np.flatnonzero(selector == _ESCAPE)
    out[block[high] * BLOCK + at[high]] |= words[high] << np.uint64(60)
    return out[:n]
