"""Documents packed into training sequences of a fixed length, with few gaps.

Each document goes to the fullest sequence that has room for it and holds no
document of its source or of its duplicate cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.sinks import stored

#: Documents that are packed together by one task.
GROUP_ROWS = 8192
_PLACED = "doc_id long, doc_start long, size long, bin_id long, bin_start long"


def pack_documents(docs: DataFrame, capacity: int = 8192, cluster: str | None = None) -> DataFrame:
    """Return ``doc_id, doc_start, size, bin_id, bin_start`` for every piece of ``docs``.

    ``docs`` has ``doc_id, source, text``.  A text takes its UTF-8 bytes plus
    one to end it, and a bin holds ``capacity``.  A longer document fills bins
    of its own, and only its rest is packed with others.  ``doc_start`` and
    ``bin_start`` say where a piece begins in its document and in its bin.  No
    bin holds two documents of one source, or with texts equal but for case
    and white space; a null source and a text without words conflict with
    nothing.  ``cluster`` names a column whose equal values are kept apart too,
    such as groups of near duplicates.  A null text takes one byte.  Repeated rows are packed each.
    Documents are packed in groups of about 8,192, dealt by a hash.  ``docs``
    may also come from ``measured``, without texts.
    """
    sizes = stored((measured(docs) if "text" in docs.columns else docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("_words").alias("words"),
        (F.col(cluster) if cluster else F.lit(None)).cast("string").alias("cluster"),
        F.col("_size").alias("size"), F.col("_deal").alias("deal")), "document_sizes")
    groups = sizes.count() // GROUP_ROWS + 1

    def pack(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending"), ("deal", "ascending")])
        equal, near = _bits(rows["words"]), _bits(rows["cluster"])
        shift = max(equal).bit_length()
        copies = [a | b << shift for a, b in zip(equal, near)]
        placed = _best_fit(rows["size"].to_pylist(), _bits(rows["source"]), copies, capacity)
        row, doc_start, size, bins, bin_start = np.array(placed, np.int64).reshape(-1, 5).T
        return pa.table({"doc_id": rows["doc_id"].take(pa.array(row)), "doc_start": doc_start, "size": size,
                         "bin_id": (key[0].as_py() << 32) + bins, "bin_start": bin_start})

    return (sizes.withColumn("group", F.pmod("deal", F.lit(groups))).groupBy("group")
            .applyInArrow(pack, _PLACED))


def measured(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with what packing needs to know of their texts, in place of the texts."""
    text = F.coalesce("text", F.lit(""))
    words = F.xxhash64(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))))
    return docs.withColumns({
        # compared as a hash, so that the words are made out once
        "_words": F.nullif(words, F.xxhash64(F.lit(""))),
        "_size": (F.octet_length(text) + 1).cast("long"),
        "_deal": F.xxhash64("doc_id", "text"),
    }).drop("text")


def _bits(column: pa.ChunkedArray) -> list[int]:
    """One bit for each value that repeats, and 0 for a null or single value."""
    values = column.to_pylist()
    counts: dict = {}
    for value in values:
        counts[value] = counts.get(value, 0) + 1
    repeated = (value for value, count in counts.items() if count > 1 and value is not None)
    bits = {value: 1 << place for place, value in enumerate(repeated)}
    return [bits.get(value, 0) for value in values]


def _best_fit(sizes: list[int], sources: list[int], clusters: list[int],
              capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place rows in the given order: ``(row, start in it, size, bin, start in the bin)`` for each piece."""
    placed = []
    bins = 0
    open_bins: dict[int, list[list[int]]] = {}  # by room left: [bin, its sources, its clusters]
    rooms: list[int] = []  # the same keys in ascending order
    for row, (size, source, cluster) in enumerate(zip(sizes, sources, clusters)):
        rest = size % capacity
        for start in range(0, size - rest, capacity):
            placed.append((row, start, capacity, bins, 0))
            bins += 1
        if not rest:
            continue
        found = None
        for at in range(bisect_left(rooms, rest), len(rooms)):
            room = rooms[at]
            found = next((one for one in open_bins[room] if not (one[1] & source or one[2] & cluster)), None)
            if found:
                open_bins[room].remove(found)
                if not open_bins[room]:
                    del open_bins[room], rooms[at]
                break
        if not found:
            room, found = capacity, [bins, 0, 0]
            bins += 1
        placed.append((row, size - rest, rest, found[0], capacity - room))
        if room > rest:
            if room - rest not in open_bins:
                open_bins[room - rest] = []
                insort(rooms, room - rest)
            open_bins[room - rest].append([found[0], found[1] | source, found[2] | cluster])
    return placed
