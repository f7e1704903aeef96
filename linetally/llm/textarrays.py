"""Whole batches of text as numpy arrays: spans, hashes and word windows without a Python loop per word.

A task receives texts as Arrow batches. The helpers here look at all texts of a
slice at once, as one byte array with an offset per text, so a word costs a few
array operations instead of Python objects.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; temporary arrays take about forty times as much.
SLICE_BYTES = 2_000_000

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[list(WORD_SEPARATORS)] = True


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of whole rows with at most ``limit`` bytes of text each (a longer text stands alone)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_pieces(texts: pa.Array, limit: int) -> tuple[pa.Array, np.ndarray]:
    """``(pieces, owner)``: texts over ``limit`` bytes cut about every ``limit`` bytes, and the text each piece belongs to.

    Cuts lie before a single space between two ASCII characters, where tokenizers that
    split at white space, or give a word the space before it, always start a new
    token. A stretch without such a place stays whole. No text is copied.
    """
    data, offsets = text_bytes(texts)
    bounds = [np.zeros(0, dtype=np.int64)]
    for i in np.flatnonzero(np.diff(offsets) > limit):
        at, view = int(offsets[i]) + limit, memoryview(data)
        while at < offsets[i + 1] and (found := _BETWEEN_WORDS.search(view, at, int(offsets[i + 1]))):
            bounds.append(np.array([found.start() + 1]))
            at = found.start() + 1 + limit
    cuts = np.concatenate(bounds)
    all_offsets = np.insert(offsets, np.searchsorted(offsets, cuts, side="right"), cuts) if len(cuts) else offsets
    pieces = pa.LargeStringArray.from_buffers(len(all_offsets) - 1, pa.py_buffer(np.ascontiguousarray(all_offsets)), pa.py_buffer(data))
    sizes = np.bincount(np.searchsorted(offsets, cuts, side="right") - 1, minlength=len(texts)) + 1
    return pieces, np.repeat(np.arange(len(texts)), sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)``: the UTF-8 bytes of all texts, text ``i`` at ``offsets[i]:offsets[i + 1]``; null counts as empty."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    _, raw_offsets, data = filled.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on every input bit."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BETWEEN_WORDS = re.compile(rb"[!-~] (?=[!-~])")

# Bytes from which a span is hashed by itself.
LONG_SPAN = 64

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for ``i`` below ``count``, kept for later slices of similar size."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(1 << count.bit_length(), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if count <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes wherever they stand.

    Sums of powers tell short spans apart in bulk. Long ones could be made to collide
    that way, so they are hashed one by one.
    """
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data))[: len(data)], out=total[1:])
    values = (total[ends] - total[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    hashes = mix(values + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG_SPAN):
        hashes[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return hashes


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte spans of the words; text ``i`` holds words ``first[i]:first[i + 1]``."""
    inside = ~_SEPARATOR[data]
    texts = offsets[:-1][offsets[:-1] < offsets[1:]]
    after_gap = np.ones(len(data), dtype=bool)
    after_gap[1:] = ~inside[:-1]
    after_gap[texts] = True
    before_gap = np.ones(len(data), dtype=bool)
    before_gap[:-1] = after_gap[1:] | ~inside[1:]
    starts = np.flatnonzero(inside & after_gap)
    ends = np.flatnonzero(inside & before_gap) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, first: np.ndarray, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, hashes)`` of every run of ``size`` consecutive words that lies within one text."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) + np.uint64(1000 * (seed + 1))) | np.uint64(1)
    values = words[:count] * factors[0]
    for i in range(1, size):
        values += words[i : i + count] * factors[i]
    whole = np.ones(count, dtype=bool)
    crossing = first[1:-1]
    for i in range(1, size):
        at = crossing - i
        whole[at[(at >= 0) & (at < count)]] = False
    starts = np.flatnonzero(whole)
    return starts, mix(values[starts])


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` of every span, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
