"""What each quality filter removes, for every order in which the filters can run.

Each filter keeps a sorted posting list of the ids that fail it.  How many
documents survive a set of filters is the size of the union of their lists,
and the sizes for all sets answer every question about orders, overlaps and
lost good documents.  Ids are dealt to tasks in ranges, and the sizes of all
ranges are added up.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import fresh_path

#: Marks behind those of the filters: the first document of its text, a good one, a toxic one.
FIRST, GOOD, TOXIC = 1 << 28, 1 << 29, 1 << 30
_SIZES_SCHEMA = "part string, filters int, documents long, good long, toxic long"


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], repeats: str) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, zeros included.

    ``failures`` gives each filter, named by one letter, the condition under
    which a row of ``docs`` fails it; a null condition passes.  The filter
    ``repeats`` fails documents whose text a smaller ``doc_id`` has too,
    whatever its part.  ``part`` is the source, or an empty string without
    one.  Documents per row:

    - ``kept`` after this step and ``removed`` by it;
    - ``redundant``: fail this filter, but an earlier one removed them;
    - ``unique_fails``: fail this filter only;
    - ``good_lost``, ``toxic_lost``: removed by this step though labelled
      good (``quality`` 1), or because they are toxic (``toxic`` 1);
    - ``shapley``: removed by this filter, added up over all orders.

    A null text counts as empty.  Rows that repeat an id within a part count
    as one document, which fails what any of its rows fails, and which repeats
    others if all of its texts do.  Rows without an id are left out.  Further
    columns change nothing, and an empty table gives no rows.
    """
    letters, own_number = [*failures, repeats], len(failures)
    text = F.coalesce("text", F.lit(""))
    marks = sum((F.when(F.coalesce(failed, F.lit(False)), 1 << i).otherwise(0)
                 for i, failed in enumerate(failures.values())), F.lit(0))
    path = fresh_path(docs.sparkSession, "filter_audit")
    (docs.where("doc_id is not null")
     .select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
             marks.cast("int").alias("marks"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
     .write.parquet(path))
    rows = docs.sparkSession.read.parquet(path)

    nowhere = F.lit(None).cast("string").alias("part")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", nowhere, F.lit(FIRST).alias("marks"))
    marked = (F.when(F.col("quality") == 1, GOOD).otherwise(0) + F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).cast("int")
    labelled = labels.where("doc_id is not null").select(F.col("doc_id").cast("long"), nowhere, marked.alias("marks"))
    postings = (rows.select("doc_id", "part", "marks").union(firsts).union(labelled.where("marks > 0"))
                .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))

    def count(batches):
        for ids, parts, bits in _id_ranges(batches):
            yield _survivors(ids, parts, bits, own_number)

    sizes = postings.mapInArrow(count, _SIZES_SCHEMA).groupBy("part", "filters").agg(
        *(F.sum(name).alias(name) for name in ("documents", "good", "toxic")))
    return _steps(sizes, letters)


def union(lists: list[list[int]]) -> list[int]:
    """Merge sorted lists without repeats into one.

    The list with the smallest head gives its whole run below the next head of
    another list, found by galloping.
    """
    heads = [(ids[0], number) for number, ids in enumerate(lists) if ids]
    heapify(heads)
    places, merged = [0] * len(lists), []
    while heads:
        head, number = heads[0]
        ids, at = lists[number], places[number]
        if len(heads) == 1:
            merged += ids[at:]
            break
        limit = min(heads[1:3])[0]
        to = at + 1  # an id that another list has too is left to that list
        if head < limit:
            to = gallop(ids, limit, at)
            merged += ids[at:to]
        places[number] = to
        if to < len(ids):
            heapreplace(heads, (ids[to], number))
        else:
            heappop(heads)
    return merged


def shared(some: list[int], others: list[int]) -> list[int]:
    """The ids of one sorted list that the other has too, galloping through both in turn."""
    found, at, to = [], 0, 0
    while at < len(some):
        to = gallop(others, some[at], to)
        if to == len(others):
            break
        if others[to] == some[at]:
            found.append(some[at])
            at += 1
        else:
            at = gallop(some, others[to], at)
    return found


def without(some: list[int], others: list[int]) -> list[int]:
    """The ids of one sorted list that the other lacks."""
    left, at = [], 0
    for one in shared(some, others):
        to = gallop(some, one, at)
        left += some[at:to]
        at = to + 1
    return left + some[at:]


def gallop(ids: list[int], value: int, at: int) -> int:
    """The first place from ``at`` on whose id isn't below ``value``, in steps that double."""
    step = 1
    while at + step < len(ids) and ids[at + step] < value:
        step *= 2
    return bisect_left(ids, value, at + step // 2, min(at + step, len(ids)))


def _id_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Sorted rows in ranges that hold all rows of their ids."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        ids = table.column("doc_id").to_numpy()
        cut = int(np.searchsorted(ids, ids[-1])) if len(ids) else 0
        held = table.slice(cut)
        if cut:
            yield _columns(table.slice(0, cut))
    if held is not None and held.num_rows:
        yield _columns(held)


def _columns(table: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    return table.column("doc_id").to_numpy(), table.column("part").combine_chunks(), table.column("marks").to_numpy()


def _survivors(ids: np.ndarray, parts: pa.Array, marks: np.ndarray, repeats: int) -> pa.RecordBatch:
    """Documents of an id range that pass each set of filters, by part; ``repeats`` is that filter's number."""
    def posting(chosen: np.ndarray) -> list[int]:
        return np.unique(ids[chosen]).tolist()

    firsts, good, toxic = (posting(marks & mark > 0) for mark in (FIRST, GOOD, TOXIC))
    encoded = parts.dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy()
    rows = []
    for code, part in enumerate(encoded.dictionary.to_pylist()):
        inside = codes == code
        everything = posting(inside)
        failing = [posting(inside & (marks >> number & 1 > 0)) for number in range(repeats)]
        failing.append(without(everything, firsts))
        families = [(everything, failing)]
        for marked in (good, toxic):
            families.append((shared(everything, marked), [shared(one, marked) for one in failing]))
        for chosen in range(1 << len(failing)):
            rows.append((part, chosen, *(
                len(those) - len(union([one for number, one in enumerate(lists) if chosen >> number & 1]))
                for those, lists in families)))
    columns = list(zip(*rows)) or [[]] * 5
    types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)],
                                      ["part", "filters", "documents", "good", "toxic"])


def _steps(sizes: DataFrame, letters: list[str]) -> DataFrame:
    """Read all orders and steps off the numbers of documents that pass each set of filters."""
    def number(chosen: Column) -> Column:
        return sum((F.when(F.contains(chosen, F.lit(letter)), 1 << i).otherwise(0) for i, letter in enumerate(letters)), F.lit(0))

    def passing(chosen: Column, what: str = "documents") -> Column:
        return F.element_at("sizes", (chosen + 1).cast("int"))[what]

    orders = F.array(*(F.lit("".join(order)) for order in permutations(letters)))
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(letters))))
    # one entry for each set of filters, in order
    by_part = sizes.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("filters", "documents", "good", "toxic"))).alias("sizes"))
    each = by_part.select("*", F.explode(orders).alias("filter_order")).select("*", steps.alias("step"))
    one = F.substring("filter_order", F.col("step"), F.lit(1))
    each = each.select("*", one.alias("letter"), number(F.substring("filter_order", F.lit(1), F.col("step") - 1)).alias("before"),
                       number(F.substring("filter_order", F.lit(1), F.col("step"))).alias("after"), number(one).alias("own"))
    every = F.lit((1 << len(letters)) - 1)
    removed = passing(F.col("before")) - passing(F.col("after"))
    return each.select(
        "part", "filter_order", "step", passing(F.col("after")).alias("kept"), removed.alias("removed"),
        (passing(F.lit(0)) - passing(F.col("own")) - removed).alias("redundant"),
        (passing(every - F.col("own")) - passing(every)).alias("unique_fails"),
        (passing(F.col("before"), "good") - passing(F.col("after"), "good")).alias("good_lost"),
        (passing(F.col("before"), "toxic") - passing(F.col("after"), "toxic")).alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "letter")).alias("shapley"))
