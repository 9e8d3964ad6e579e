"""Words of Arrow text columns as 64-bit hashes, computed a block at a time.

Tasks receive text as Arrow record batches.  The helpers here work on the
batch's own UTF-8 buffer with numpy, so no Python string is made per word.
Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled alone.
BLOCK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: The white space of the word pattern ``[^\x20\x09-\x0D]+``.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and ASCII punctuation: words compared without their punctuation.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_EXACT_VALUES = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts, in order; text ``i`` has ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        _, offsets = utf8_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and where each begins; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, breaks: np.ndarray = WHITE_SPACE) -> Words:
    """Words between the bytes marked in ``breaks``; A-Z count as a-z."""
    data, offsets = utf8_buffer(column)
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(breaks[data], out=inside[:-1])
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    begins[edges] = inside[edges]
    closes = inside[:-1] & ~inside[1:]
    inner = edges[edges > 0] - 1
    closes[inner] = inside[inner]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = False) -> np.ndarray:
    """A hash of each span ``data[start:end]``; spans are ordered and don't overlap.

    A-Z count as a-z unless ``exact``.  Each hash is a polynomial of the
    span's bytes, taken as a difference of running sums.
    """
    values = _EXACT_VALUES if exact else _VALUES
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        end = max(int(np.searchsorted(ends, low + BLOCK_BYTES, "right")), at + 1)
        high = ends[end - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * _power_table(_BASE, high - low)[:high - low], out=sums[1:])
        a, b = starts[at:end] - low, ends[at:end] - low
        hashes[at:end] = (sums[b] - sums[a]) * _power_table(_INVERSE, high - low)[a]
        at = end
    return mix(hashes + (ends - starts).astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring words (also across texts)."""
    count = max(len(hashes) - length + 1, 0)
    total = np.full(count, length, np.uint64)
    for offset in range(length):
        total = total * np.uint64(_BASE) + hashes[offset:offset + count]
    return mix(total)


class Runs:
    """Karp-Rabin hashes of all runs of words of any one length, from one set of running sums."""

    def __init__(self, hashes: np.ndarray):
        self.inverse = _power_table(_INVERSE, len(hashes) + 1)
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _power_table(_BASE, len(hashes) + 1)[:len(hashes)], out=self.sums[1:])

    def hashes(self, length: int) -> np.ndarray:
        count = max(len(self.sums) - length, 0)
        return (self.sums[length:] - self.sums[:count]) * self.inverse[:count]


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``length``-word shingles, sorted, one text after another, and where each begins.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    grams = ngram_hashes(words.hashes, length)
    counts = np.diff(words.first)
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    shingles = np.empty(first[-1], np.uint64)
    for begin, count, at, end in zip(words.first.tolist(), counts.tolist(), first.tolist(), first[1:].tolist()):
        if count >= length:
            shingles[at:end] = grams[begin:begin + end - at]
            shingles[at:end].sort()
        elif count:
            shingles[at:end] = ngram_hashes(words.hashes[begin:begin + count], count)
    distinct = np.ones(len(shingles), bool)
    distinct[1:] = shingles[1:] != shingles[:-1]
    distinct[first[:-1][sizes > 0]] = True
    return shingles[distinct], np.concatenate([[0], np.cumsum(distinct)])[first]


def _power_table(base: int, length: int) -> np.ndarray:
    """Powers of ``base`` from the 0th; kept between calls up to the usual block."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps)
        if length <= BLOCK_BYTES:
            _powers[base] = table
    return table
