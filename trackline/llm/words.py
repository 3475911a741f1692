"""Word hashing over Arrow text columns, for tasks that look at every word of a corpus.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z read as a-z. Words are hashed straight from the column's byte
buffer with array operations, so no string object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
# Bytes of text hashed at once, which bounds the arrays a task holds; a longer text is cut between words.
CHUNK_BYTES = 1 << 18

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    values = np.arange(256, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    word = np.ones(256, dtype=bool)
    word[list(SEPARATORS)] = False
    return mix(values + np.uint64(0x5851F42D4C957F2D)), word


_CODES, _IN_WORD = _byte_codes()

# Byte classes for terms: letters, digits and all of U+0080 and above, without punctuation.
TERM_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)

    def powers(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(_BASE), powers(inverse)


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes``: (first row, end row, bytes, row offsets).

    NULL texts read as empty. A single text longer than ``max_bytes`` is a run of its own.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, raw[ends[first] : ends[end]], ends[first : end + 1] - ends[first]
        first = end
    pa.default_memory_pool().release_unused()  # a worker process outlives its tasks


def text_pieces(raw: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a run of ``text_chunks`` that is one long text into pieces (bytes, offsets) between words.

    Other runs are handed on whole. Only a word longer than a piece makes a piece longer.
    """
    first = 0
    while len(offsets) == 2 and len(raw) - first > 2 * CHUNK_BYTES:
        end = first + CHUNK_BYTES
        while end < len(raw) and in_word[raw[end : end + CHUNK_BYTES]].all():
            end += CHUNK_BYTES
        end = min(len(raw), end + int(np.argmin(in_word[raw[end : end + CHUNK_BYTES]]))) if end < len(raw) else len(raw)
        yield raw[first:end], np.array([0, end - first])
        first = end
    yield (raw[first:], np.array([0, len(raw) - first])) if first else (raw, offsets)


def join_pieces(bounds: list[np.ndarray]) -> np.ndarray:
    """Row bounds of a run from those of its pieces."""
    return bounds[0] if len(bounds) == 1 else np.array([0, sum(int(b[-1]) for b in bounds)])


def word_spans(
    raw: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD, cuts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of the first word of every row (plus the total).

    ``in_word`` tells which byte values belong to words; ``cuts`` lists further bytes that begin a word.
    """
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = in_word[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)  # a row's first byte begins a word even right after another word
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every span, with A-Z read as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(max(CHUNK_BYTES * 2, 1 << int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_CODES[raw] * power[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def hash_words(raw: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a chunk, and the index of the first word of every row (plus the total)."""
    hashes, bounds = [], []
    for piece, edges in text_pieces(raw, offsets, in_word):
        starts, ends, rows = word_spans(piece, edges, in_word)
        hashes.append(hash_spans(piece, starts, ends))
        bounds.append(rows)
    return np.concatenate(hashes), join_pieces(bounds)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words; empty when there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, np.uint64(size), dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[k : k + n]
    return mix(total)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For every row, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text without words
    has none.
    """
    for first, end, raw, offsets in text_chunks(column):
        words, rows = hash_words(raw, offsets)
        runs = hash_runs(words, size)
        for k in range(end - first):
            a, b = rows[k], rows[k + 1]
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            else:
                yield hash_runs(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)
