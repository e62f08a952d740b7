"""Vectorised word tables: every whole text of an Arrow batch as flat arrays.

A word is a maximal run of characters other than space and the control
characters 0x09-0x0D. Words are represented by 64-bit hashes; two different
words of one comparison collide with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BREAKS = b" \t\n\v\f\r"
#: The same words for Spark's regular expressions.
BREAK_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(BREAKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """``text`` is all texts' bytes; word k is ``text[start[k]:end[k]]`` with
    hash ``code[k]``; row r holds words ``first[r]`` up to ``first[r + 1]``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def mixed(a: np.ndarray, b: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    """One hash of two arrays of hashes, dependent on their order."""
    x = (a * _K1) ^ b
    x ^= x >> np.uint64(32)
    x *= _K2
    return x ^ (x >> np.uint64(29))


def pieces(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` text bytes (or one row),
    so that a task's memory does not depend on how long its texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (a null is empty) and each row's offset."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hashed(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.zeros(len(text) + 8, np.uint8)
    padded[:len(text)] = text
    eight = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    length = end - start
    code = mixed(length.astype(np.uint64), eight[start] & _FIRST_BYTES[np.minimum(length, 8)])
    left, at = np.flatnonzero(length > 8), 8
    while len(left):
        rest = np.minimum(length[left] - at, 8)
        code[left] = mixed(code[left], eight[start[left] + at] & _FIRST_BYTES[rest])
        at += 8
        left = left[length[left] > at]
    return code


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text; ``lower`` turns A-Z into a-z first."""
    text, offsets = text_bytes(texts)
    if lower:
        text = _LOWER[text]
    inside = ~_IS_BREAK[text]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(text))]  # a word ends with its text
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(text, start, end, hashed(text, start, end), np.searchsorted(start, offsets))


def grams(code: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive words (n a sum of powers of two), from
    each position that has n words ahead of it in the flat array."""
    out, width, power, span = None, 0, code, 1
    while n:
        if n & 1:
            out = power if out is None else mixed(out[:max(0, len(power) - width)],
                                                  power[width:])
            width += span
        n >>= 1
        if n:
            power = mixed(power[:max(0, len(power) - span)], power[span:])
            span *= 2
    return out


def row_of(words: Words) -> np.ndarray:
    """The row that each word belongs to."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
