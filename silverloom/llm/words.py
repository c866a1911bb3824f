"""Vectorised words over whole Arrow text columns.

A slice of a string column is one UTF-8 buffer with row offsets. Words, their
64-bit hashes and runs of words are computed on that buffer with numpy, for many
documents at once; a slice holds about a megabyte of text, or one longer document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


class Alphabet:
    """Which bytes belong to words, and a value for each; separators have 0."""

    def __init__(self, word_bytes: np.ndarray, fold_case: bool = True):
        values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
        if fold_case:
            values[65:91] = values[97:123]
        self.is_word = word_bytes
        self.values = np.where(word_bytes, values, np.uint64(0))


def _all_but(*separators: int) -> np.ndarray:
    mask = np.ones(256, dtype=bool)
    mask[list(separators)] = False
    return mask


#: Everything but ASCII white space.
SPACED = Alphabet(_all_but(0x20, *range(0x09, 0x0E)))
#: The same, with case kept.
EXACT = Alphabet(SPACED.is_word, fold_case=False)
#: Whole lines.
LINES = Alphabet(_all_but(0x0A), fold_case=False)
#: Signs: what is neither white space nor in ALPHANUMERIC.
_ALNUM = _all_but(*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))
SIGNS = Alphabet(SPACED.is_word & ~_ALNUM, fold_case=False)
#: ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = Alphabet(_ALNUM)
ALPHANUMERIC_EXACT = Alphabet(_ALNUM, fold_case=False)


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their UTF-8 bytes and row offsets.
    A null text has no bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, for ``n`` positions."""
    if len(_powers[0]) >= n:
        return _powers
    tables = []
    for base in (_BASE, _INVERSE):
        table = np.full(max(n, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    if n <= 4 * SLICE_BYTES:
        _powers[:] = tables
    return tables


class Words(NamedTuple):
    """Words of a slice in order. Row ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(text: TextSlice, alphabet: Alphabet = SPACED, cuts: np.ndarray | None = None) -> Words:
    """The words of every row, by hash and byte position; ``cuts`` are positions at which
    a new word begins in any case. A long document is worked through in stretches that end
    between words, so that memory follows its words."""
    size = len(text.data)
    row_start = np.zeros(size + 1, bool)
    row_start[text.offsets] = True
    if cuts is not None:
        row_start[cuts] = True
    parts, first = [], 0
    while first < size:
        last = _stretch_end(text.data, first, alphabet.is_word)
        found = _words_between(text.data[first:last], row_start[first : last + 1], alphabet)
        parts.append((found[0], found[1] + first, found[2] + first))
        first = last
    if not parts:
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    hashes, starts, ends = parts[0] if len(parts) == 1 else (np.concatenate(c) for c in zip(*parts, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, text.offsets))


def _stretch_end(data: np.ndarray, first: int, is_word: np.ndarray) -> int:
    """Where a stretch of about SLICE_BYTES can end without cutting a word."""
    last = first + SLICE_BYTES
    if last >= len(data):
        return len(data)
    between = np.flatnonzero(~is_word[data[first:last]])
    if len(between):
        return first + int(between[-1]) + 1
    while last < len(data) and is_word[data[last]]:
        last += 1
    return last


def _words_between(data: np.ndarray, row_start: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = alphabet.is_word[data]
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | row_start[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | row_start[1:])) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    powers, inverses = _power_tables(len(data))
    hashes = np.add.reduceat(alphabet.values[data] * powers[: len(data)], starts) * inverses[starts]
    return mix(hashes), starts, ends


def run_starts(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word of every ``length`` consecutive words of a row, and
    where each row's runs begin: row ``i`` has runs ``bounds[i]`` to ``bounds[i + 1]``."""
    per_row = np.maximum(np.diff(words.bounds) - length + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(per_row)))
    return np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], per_row), bounds


def hash_runs(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words that begin at ``starts``."""
    hashes = np.full(len(starts), np.uint64(length))
    for k in range(length):
        hashes = hashes * _STEP + words.hashes[starts + k]
    return mix(hashes)
