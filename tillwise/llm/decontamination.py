"""Benchmark passages inside documents, found by greedy string tiling.

A document and a benchmark item that share a run of words are compared by
tiling: the longest common run that no earlier tile covers becomes the next
tile, until none of the minimal length is left.  Tiles may lie in any order, so
a passage whose sentences were moved is still found.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import NOT_ALPHANUMERIC, Runs, Words, split_words, text_blocks

#: Characters of benchmark text that one pass over the documents compares with.
BLOCK_CHARS = 4 << 20
_TILE = ("doc_start", "item_start", "words")
_MATCHES = "doc_id long, item_id long, coverage double, tiles array<struct<doc_start:int,item_start:int,words:int>>"
_MATCH = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                    ("tiles", pa.list_(pa.struct([(name, pa.int32()) for name in _TILE])))])


class Items(NamedTuple):
    """A block of benchmark items: their words, and where each run of words stands."""

    ids: tuple[int, ...]
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_items: np.ndarray


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_tile: int = 5,
                      min_coverage: float = 0.5) -> DataFrame:
    """Return ``doc_id, item_id, coverage, tiles`` for each document that holds a benchmark item.

    ``coverage`` is the part of the item's words that lie in tiles of at least
    ``min_tile`` words, and pairs with less than ``min_coverage`` are left out.
    Words are compared without case and ASCII punctuation.  Items of fewer than
    ``min_tile`` words must occur whole.  Null or empty texts match nothing.
    Repeated rows of either table give repeated results.  The benchmark is sent
    to the workers in blocks of bounded size, with one pass over the documents
    for each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def report(block):
        def matches(batches):
            items = _items(block.value, min_tile)
            for part in text_blocks(batches, "text"):
                ids = part.column("doc_id")
                rows = [{"doc_id": ids[text].as_py(), "item_id": items.ids[item], "coverage": coverage,
                         "tiles": [dict(zip(_TILE, tile)) for tile in tiles]}
                        for text, item, coverage, tiles in _matches(part, items, min_tile, min_coverage)]
                yield pa.RecordBatch.from_pylist(rows, _MATCH)
        return matches

    found = [docs.mapInArrow(report(block), _MATCHES) for block in _blocks(benchmark)]
    return functools.reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], _MATCHES)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_tile: int = 5,
                      min_coverage: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item."""
    def clean(block):
        def keep(batches):
            items = _items(block.value, min_tile)
            for part in text_blocks(batches, "text"):
                stays = np.ones(part.num_rows, dtype=bool)
                stays[[text for text, *_ in _matches(part, items, min_tile, min_coverage)]] = False
                yield part.filter(pa.array(stays))
        return keep

    for block in _blocks(benchmark):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's rows in broadcast blocks, fetched one partition at a time."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    block, size = [], 0
    for row in rows.toLocalIterator():
        if block and size + len(row.text) > BLOCK_CHARS:
            yield benchmark.sparkSession.sparkContext.broadcast(block)
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    if block:
        yield benchmark.sparkSession.sparkContext.broadcast(block)


def _items(block: list[tuple[int, str]], min_tile: int) -> Items:
    ids, texts = zip(*block)
    words = split_words(pa.array(texts), NOT_ALPHANUMERIC)
    lists = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    seeds = [Runs(one).hashes(min(min_tile, len(one))) if len(one) else one for one in lists]
    owners = np.repeat(np.arange(len(lists)), [len(one) for one in seeds])
    seeds = np.concatenate(seeds)
    order = np.argsort(seeds, kind="stable")
    return Items(ids, lists, seeds[order], owners[order])


def _matches(part: pa.RecordBatch, items: Items, min_tile: int,
             min_coverage: float) -> Iterator[tuple[int, int, float, list[tuple[int, int, int]]]]:
    """Text, item, coverage and tiles of the pairs with enough coverage."""
    words = split_words(part.column("text"), NOT_ALPHANUMERIC)
    for text, item in _candidates(words, items, min_tile):
        wanted = items.words[item]
        tiles = greedy_tiles(words.hashes[words.first[text]:words.first[text + 1]], wanted, min(min_tile, len(wanted)))
        coverage = sum(length for *_, length in tiles) / len(wanted)
        if coverage >= min_coverage:
            yield text, item, coverage, tiles


def _candidates(words: Words, items: Items, min_tile: int) -> list[tuple[int, int]]:
    """Pairs of text and item that share a run of words."""
    pairs = set()
    for length in {min(len(one), min_tile) for one in items.words if len(one)}:
        for text, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:])):
            grams = Runs(words.hashes[begin:end]).hashes(length)
            low = np.searchsorted(items.seeds, grams)
            hits = items.seeds[np.minimum(low, len(items.seeds) - 1)] == grams
            for gram in np.unique(grams[hits]):
                same = slice(*np.searchsorted(items.seeds, [gram, gram + np.uint64(1)]))
                pairs.update((text, item) for item in items.seed_items[same].tolist())
    return sorted(pairs)


def greedy_tiles(document: np.ndarray, item: np.ndarray, min_tile: int) -> list[tuple[int, int, int]]:
    """Tiles ``(document position, item position, words)``, the longest first.

    Both texts are given as hashes of their words.  Each round finds the
    length of the longest common run outside earlier tiles by binary search,
    and makes all such runs tiles that don't overlap.
    """
    document_runs, item_runs = Runs(document), Runs(item)
    taken_document, taken_item = np.zeros(len(document), bool), np.zeros(len(item), bool)

    def common(length: int) -> tuple[np.ndarray, ...]:
        at, grams = _free_runs(document_runs, taken_document, length)
        item_at, item_grams = _free_runs(item_runs, taken_item, length)
        return at, grams, item_at, np.isin(item_grams, grams), item_grams

    tiles, longest = [], min(len(document), len(item))
    while longest >= min_tile:
        low, high = min_tile - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle)[3].any() else (low, middle - 1)
        longest = low
        if longest < min_tile:
            break
        at, grams, item_at, shared, item_grams = common(longest)
        for begin, gram in zip(item_at[shared].tolist(), item_grams[shared]):
            if taken_item[begin:begin + longest].any():
                continue
            for place in at[grams == gram].tolist():
                if not taken_document[place:place + longest].any():
                    taken_document[place:place + longest] = taken_item[begin:begin + longest] = True
                    tiles.append((place, begin, longest))
                    break
    return tiles


def _free_runs(runs: Runs, taken: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that touch no tile."""
    covered = np.concatenate([[0], np.cumsum(taken)])
    free = np.flatnonzero(covered[length:] == covered[:max(len(covered) - length, 0)])
    return free, runs.hashes(length)[free]
