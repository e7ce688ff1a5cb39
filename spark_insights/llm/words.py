"""Word hashes of whole Arrow text columns, without a Python object per word.

A word is a maximal run of bytes other than the ASCII blanks 0x09-0x0D and 0x20. In UTF-8
no other character holds those bytes, so bytes and code points give the same words. Every
hash here is a pure function of the text: all executors agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the scratch memory, not the length of a text.
PIECE = 1 << 18

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_WRAP = 1 << 64


class Words(NamedTuple):
    """Words of several texts, in order."""

    hashes: np.ndarray  # uint64, one per word
    starts: np.ndarray  # byte where each word starts in ``data``
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    data: np.ndarray  # the texts' bytes


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the whole output."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts in them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a text column with their first row's index.

    A slice holds at most ``size`` bytes or a single text, so that the scratch arrays of a
    batch do not grow with its number of rows.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield at, texts.slice(at, to - at)
        at = to


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(PIECE, _BASE, np.uint64), np.full(PIECE, pow(_BASE, -1, _WRAP), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache(maxsize=2)
def _letters(lower: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        table[65:91] = table[97:123]
    return table


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split and hash every word of ``texts``; ``lower`` makes A-Z equal a-z."""
    data, offsets = text_bytes(texts)
    word = ~BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a text's end also ends its last word
    before, after = np.concatenate([[False], word[:-1]]), np.concatenate([word[1:], [False]])
    starts = np.flatnonzero(word & (~before | edge[:-1])) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1 if len(data) else starts
    # A word's hash is a polynomial of its bytes: a difference of two running sums over all
    # bytes, moved back to the word's own start.
    up, down = _powers()
    table, total = _letters(lower), np.uint64(0)
    at_start, at_end = np.empty(len(starts), np.uint64), np.empty(len(ends), np.uint64)
    shift = np.empty(len(starts), np.uint64)
    for at in range(0, len(data), PIECE):
        piece = data[at : at + PIECE]
        scale, back = np.uint64(pow(_BASE, at, _WRAP)), np.uint64(pow(_BASE, -at, _WRAP))
        sums = np.empty(len(piece) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(table[piece] * up[: len(piece)], out=sums[1:])
        sums = sums * scale + total
        a, b = np.searchsorted(starts, (at, at + len(piece)))
        at_start[a:b] = sums[starts[a:b] - at]
        shift[a:b] = down[starts[a:b] - at] * back
        a, b = np.searchsorted(ends, (at + 1, at + len(piece) + 1))
        at_end[a:b] = sums[ends[a:b] - at]
        total = sums[-1]
    return Words(mix((at_end - at_start) * shift), starts, ends, np.searchsorted(starts, offsets), data)


def hash_windows(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; none if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    keyed = mix(hashes + np.uint64(seed)) if seed else hashes
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total *= np.uint64(_BASE)
        total += keyed[i : i + count]
    return mix(total)
