"""Pieces of text that repeat, each handed to a tokenizer only once per worker.

A tokenizer never joins text across some places, such as the start of a word.
Cut there, a corpus falls into short pieces of which most repeat, so their
tokens can be remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from tillwise.llm.words import hash_spans

#: Pieces that a worker remembers.  With a few tokens each they take some 30 bytes.
KNOWN_SPANS = 2_000_000
#: Pieces that a tokenizer gets at once, which bounds the memory of its answers.
SPANS_AT_ONCE = 20_000


def cut_spans(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts at the marked bytes: ``starts, ends, first`` with text i's spans at first[i]:first[i+1]."""
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[:-1] = cuts
    begins[offsets] = True
    edges = np.flatnonzero(begins)
    return edges[:-1], edges[1:], np.searchsorted(edges, offsets)


class KnownSpans:
    """Spans met so far with a few numbers each, all held in flat arrays.

    ``make`` gets the texts and marks of new spans and returns the numbers of
    each.  Numbers of the span with the i-th smallest hash are
    ``pool[begins[i]:begins[i] + sizes[i]]``.
    """

    def __init__(self, make: Callable[[list[tuple[str, bool]]], Sequence[Sequence[int]]]):
        self.make = make
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins, self.sizes, self.pool = (np.zeros(0, np.int32) for _ in range(3))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Where each span stands in ``begins`` and ``sizes``, until the next call.

        Spans of equal bytes are one only if their ``marks`` are equal too.
        """
        wanted, at, place = np.unique(hash_spans(data, starts, ends, exact=True) ^ marks.astype(np.uint64),
                                      return_index=True, return_inverse=True)
        new = ~self._holds(wanted)
        if len(self.hashes) + np.count_nonzero(new) > KNOWN_SPANS:
            self._forget()
            new[:] = True
        if new.any():
            self._add(wanted[new], data, starts[at[new]], ends[at[new]], marks[at[new]])
        return np.searchsorted(self.hashes, wanted)[place]

    def _holds(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=bool)
        places = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[places] == hashes

    def _add(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, marks: np.ndarray) -> None:
        raw, sizes, pool = data.tobytes(), [], [self.pool]
        for low in range(0, len(hashes), SPANS_AT_ONCE):
            part = slice(low, low + SPANS_AT_ONCE)
            spans = zip(starts[part].tolist(), ends[part].tolist(), marks[part].tolist())
            made = self.make([(raw[start:end].decode(), mark) for start, end, mark in spans])
            sizes.append(np.fromiter(map(len, made), np.int32, len(made)))
            pool.append(np.fromiter(chain.from_iterable(made), np.int32))
        sizes = np.concatenate(sizes)
        begins = (len(self.pool) + np.cumsum(sizes) - sizes).astype(np.int32)
        places = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.begins, self.sizes = np.insert(self.begins, places, begins), np.insert(self.sizes, places, sizes)
        self.pool = np.concatenate(pool)
