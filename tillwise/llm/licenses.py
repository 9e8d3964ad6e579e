"""Licence statements inside documents.

Templates are reduced to winnowed fingerprints: of the hashes of three
neighbouring words, the smallest in each window of four.  A document that holds
a fingerprint is aligned with its template around that place, within a band
that leaves room for added, missing and changed words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.license_templates import LICENSE_TEMPLATES
from tillwise.llm.words import NOT_ALPHANUMERIC, Words, ngram_hashes, split_words, text_blocks

GRAM, WINDOW, BAND = 3, 4, 8
_FOUND = "doc_id long, license string, coverage double, start long, end long"


class Index(NamedTuple):
    """Templates as word hashes, and their fingerprints with template and position, sorted."""

    templates: list[np.ndarray]
    fingerprints: np.ndarray
    places: np.ndarray


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
                  min_coverage: float = 0.8) -> DataFrame:
    """Return ``doc_id, license, coverage, start, end`` for each licence statement in ``docs``.

    ``coverage`` is the part of a template's words found in order, and
    ``start`` and ``end`` bound them in the text's UTF-8 bytes.  Statements
    that overlap are reported once, as the template with the most matched
    words, and then the best coverage.  A template needs three words at least.
    Null and empty texts hold nothing; repeated rows are reported each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(list(templates))

    def find(batches):
        names, texts = zip(*sent.value)
        index = _index(split_words(pa.array(texts), NOT_ALPHANUMERIC))
        for block in text_blocks(batches, "text"):
            words = split_words(block.column("text"), NOT_ALPHANUMERIC)
            begins = np.concatenate([[0], np.cumsum(block.column("size").to_numpy())])
            rows = [(block.column("doc_id")[text].as_py(), names[template], coverage,
                     int(words.starts[first] - begins[text]), int(words.ends[last] - begins[text]))
                    for text, template, coverage, first, last in _statements(words, index, min_coverage)]
            yield pa.RecordBatch.from_pylist([dict(zip(_ROW.names, row)) for row in rows], _ROW)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).mapInArrow(find, _FOUND)


_ROW = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                  ("start", pa.int64()), ("end", pa.int64())])


def _index(words: Words) -> Index:
    templates = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    entries = set()
    for number, template in enumerate(templates):
        grams = ngram_hashes(template, GRAM)
        for start in range(max(len(grams) - WINDOW + 1, min(len(grams), 1))):
            at = start + int(np.argmin(grams[start:start + WINDOW]))
            entries.add((int(grams[at]), number, at))
    ordered = sorted(entries)
    return Index(templates, np.array([entry[0] for entry in ordered], np.uint64),
                 np.array([entry[1:] for entry in ordered], np.int64).reshape(-1, 2))


def _statements(words: Words, index: Index, min_coverage: float) -> Iterator[tuple[int, int, float, int, int]]:
    """Text, template, coverage, first and last word of each statement, without overlaps."""
    grams = ngram_hashes(words.hashes, GRAM)
    at = np.flatnonzero(np.isin(grams, index.fingerprints))
    texts = np.searchsorted(words.first, at, "right") - 1
    candidates: dict[int, set[tuple[int, int]]] = {}
    for place, text in zip(at.tolist(), texts.tolist()):
        same = slice(np.searchsorted(index.fingerprints, grams[place]),
                     np.searchsorted(index.fingerprints, grams[place], "right"))
        candidates.setdefault(text, set()).update(
            (template, place - position) for template, position in index.places[same].tolist())
    for text, starts in candidates.items():
        low, high = int(words.first[text]), int(words.first[text + 1])
        found, before = [], (-1, 0)
        for template, start in sorted(starts):
            # the band around one start covers its near neighbours
            if template == before[0] and start - before[1] <= BAND // 2:
                continue
            before = template, start
            aligned = align(index.templates[template], words.hashes[low:high], start - low)
            coverage = len(aligned) / len(index.templates[template])
            if coverage >= min_coverage:
                found.append((len(aligned), coverage, template, low + aligned[0], low + aligned[-1]))
        taken: list[tuple[int, int]] = []
        for _, coverage, template, first, last in sorted(found, reverse=True):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                yield text, template, coverage, first, last


def align(template: np.ndarray, document: np.ndarray, start: int) -> list[int]:
    """Positions in ``document`` of the most template words that occur in order near ``start``.

    Template word i may stand up to ``BAND`` words before or behind
    ``start + i``.
    """
    width = 2 * BAND + 1
    columns = start - BAND + np.arange(width)
    best = np.zeros((len(template) + 1, width), np.int32)
    equal = np.zeros((len(template), width), bool)
    for i, word in enumerate(template):
        inside = (columns + i >= 0) & (columns + i < len(document))
        equal[i, inside] = document[(columns + i)[inside]] == word
        # the same column one word on is the next document word; the column behind it leaves the template word out
        row = best[i] + equal[i]
        row[:-1] = np.maximum(row[:-1], best[i, 1:])
        best[i + 1] = np.maximum.accumulate(row)
    found, i, column = [], len(template), width - 1
    while i and best[i, column]:
        if column and best[i, column] == best[i, column - 1]:
            column -= 1
        elif column < width - 1 and best[i, column] == best[i - 1, column + 1]:
            i, column = i - 1, column + 1
        else:
            if equal[i - 1, column]:
                found.append(int(columns[column]) + i - 1)
            i -= 1
    return found[::-1]
