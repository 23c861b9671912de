"""NumPy helpers that work on Arrow string columns without making Python
strings: chunks of whole texts, word boundaries and 64-bit word hashes.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Hashes are
taken over the word's UTF-8 bytes with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection with good high and low bits)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPACE_BYTES = [0x20, *range(0x09, 0x0E)]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[SPACE_BYTES] = True
_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BYTE_CODES[SPACE_BYTES] = 0
_BASE = np.uint64(0x2545F4914F6CDD1D)
_powers = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2^64."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), _BASE, dtype=np.uint64)
        grown[0] = 1
        _powers = np.cumprod(grown, dtype=np.uint64)
    return _powers


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, bytes, bounds): text ``i`` of the run is
    ``bytes[bounds[i]:bounds[i + 1]]``.  Nulls count as empty texts.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, raw_offsets, raw_data = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw_data, dtype=np.uint8) if raw_data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield (first, data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of a run of texts: where each starts, how many bytes it has,
    its hash, and ``bounds``: text ``i`` has words bounds[i] to bounds[i+1]."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find and hash the words of a run of texts, about CHUNK_BYTES at a time
    so that working memory stays small."""
    if len(data) > 2 * CHUNK_BYTES and len(bounds) > 2:
        cut = min(max(1, int(np.searchsorted(bounds, len(data) // 2))), len(bounds) - 2)
        left = words_of(data[:bounds[cut]], bounds[:cut + 1])
        right = words_of(data[bounds[cut]:], bounds[cut:] - bounds[cut])
        return Words(np.concatenate([left.starts, right.starts + bounds[cut]]),
                     np.concatenate([left.lengths, right.lengths]),
                     np.concatenate([left.hashes, right.hashes]),
                     np.concatenate([left.bounds, right.bounds[1:] + left.bounds[-1]]))
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][np.diff(bounds) > 0]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), np.int64))
    data, inside = data[starts[0]:], inside[starts[0]:]
    at = starts - starts[0]
    spans = np.diff(at, append=len(data))
    within = np.arange(len(data)) - np.repeat(at, spans)
    terms = _BYTE_CODES[data] * powers(int(spans.max()))[within]
    return Words(starts, np.add.reduceat(inside, at, dtype=np.int64),
                 mix64(np.add.reduceat(terms, at)), np.searchsorted(starts, bounds))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending; sorts, which beats NumPy's hashing here."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def gather_spans(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions covered by the spans, one after another, and where each
    span begins among them."""
    ends = np.cumsum(lengths)
    offsets = ends - lengths
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - offsets, lengths), offsets


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` over rows bounds[i]:bounds[i + 1]; empty segments are 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=values.dtype)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return out
