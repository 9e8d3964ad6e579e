"""Near-duplicate documents by b-bit MinHash.

Every document is reduced to the minima of 160 hash functions over its word
shingles.  Documents that agree on all five minima of one of 32 bands are
candidates.  A second set of minima, one for each 256th of the hash range,
keeps four low bits of each.  Counting equal bits of two packed signatures
estimates the similarity of a candidate pair; what passes is confirmed on the
full shingle sets.  A pair at the similarity of 0.8 shares no band with a
chance of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.words import mix, shingle_sets, split_words, text_blocks
from tillwise.session import fresh_path

HASHES, BANDS = 160, 32
#: Parts of the hash range with a minimum each, and the low bits kept of it.
BINS, BITS = 256, 4
#: Shingles and texts that are hashed at once.
PART_SHINGLES, PART_TEXTS = 1 << 14, 1 << 10
#: Standard deviations by which an estimate may fall short before its pair is confirmed.
SLACK = 4.5
_MULTIPLIERS = np.random.default_rng(3).integers(1, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(4).integers(0, 1 << 32, HASHES, dtype=np.uint32)
_SKETCH = "doc_id long, text_key long, n_shingles long, id long, bands array<long>, signature array<long>"


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored.  Two
    documents are linked when the intersection of their shingle sets has at
    least ``percent`` percent of the union's size.  ``component_id`` is the
    smallest doc_id reachable over links and ``kept`` marks the row that has
    it.  Texts that are null or hold no word are linked with nothing and kept.
    Repeated rows come back as often as they occur.  A row without doc_id
    takes part like any other, and is kept only if its whole group has no id.
    """
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return _grouped(docs, shingle_words, percent).select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group stays.

    It is the row with the group's smallest doc_id, with all its columns; of
    rows that repeat both doc_id and text, one stays.  Texts that are null or
    hold no word stay as they are.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("text_key"))
    first = (_grouped(docs, shingle_words, percent).where("n_shingles > 0").groupBy("component")
             .agg(F.min(order).alias("_row")).select("_row.doc_id", "_row.text_key")
             .toDF("_doc_id", "_text_key"))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.where(has_words).withColumn("_key", _text_key())
    same_row = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_key") == F.col("_text_key"))
    stays = keyed.join(first, same_row, "left_semi").dropDuplicates(["doc_id", "_key"]).drop("_key")
    return stays.union(docs.where(~has_words))


def with_clusters(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                  prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The rows of ``docs`` with a column ``cluster`` that near duplicates share; null for texts without words.

    ``prepare`` changes the rows before they get their cluster.  It can replace
    the texts by what is needed of them, so that they don't have to be moved;
    it keeps ``doc_id`` and columns that it doesn't know.
    """
    found = (_grouped(docs, shingle_words, percent).where("n_shingles > 0")
             .select("doc_id", "text_key", "component").distinct().toDF("_doc_id", "_text_key", "cluster"))
    same_row = F.col("doc_id").cast("long").eqNullSafe(F.col("_doc_id")) & (F.col("_key") == F.col("_text_key"))
    rows = docs.withColumn("_key", _text_key())
    rows = prepare(rows) if prepare else rows
    return rows.join(found, same_row, "left").drop("_key", "_doc_id", "_text_key")


def _text_key() -> Column:
    return F.xxhash64("text")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, component, component_id`` of every row."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"), "text")
    sketches = _stored(docs.mapInArrow(_sketcher(shingle_words), _SKETCH))
    # equal shingle sets are one class, so large groups of copies cost one row from here on
    classes = _stored(
        sketches.where("n_shingles > 0").groupBy("id")
        .agg(F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "text_key")).alias("row"),
             F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands"),
             F.any_value("signature").alias("signature")))
    rows = classes.select("id", "row.doc_id", "row.text_key")
    members = _stored(_shared_buckets(classes))
    pivots = members.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    sets = _full_sets(docs, rows.join(members.select("id").distinct(), "id"), shingle_words)
    signatures = classes.select("id", "n", "signature")
    pairs = _with_signatures(pivots, signatures).where(_may_reach(percent)).select("a", "b")
    links = _confirmed(sets, pairs, percent)
    rest = _pairs_across_components(members, connected_components(links), sets, signatures, percent)
    links = links.union(_confirmed(sets, rest, percent))
    placed = (classes.select("id", "first_doc").join(connected_components(links), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    lowest = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    placed = placed.select("id", "component").join(lowest, "component")
    no_words = F.col("n_shingles") == 0
    return (sketches.select("doc_id", "text_key", "n_shingles", "id").join(placed, "id", "left")
            .withColumn("component_id", F.when(no_words, F.col("doc_id")).otherwise(F.col("component_id"))))


def _sketcher(shingle_words: int):
    def sketch(batches):
        for block in text_blocks(batches, "text"):
            shingles, first = shingle_sets(split_words(block.column("text")), shingle_words)
            bands, signatures = [], []
            for begin, end in _parts(first):
                part, starts = shingles[first[begin]:first[end]], first[begin:end + 1] - first[begin]
                bands.append(_band_keys(_minima(part, starts)))
                signatures.append(_packed(part, starts))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("text_key"), pa.array(np.diff(first), pa.int64()),
                 _set_ids(shingles, first), _rows(bands), _rows(signatures)],
                ["doc_id", "text_key", "n_shingles", "id", "bands", "signature"])
    return sketch


def _parts(first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts whose shingles fit a processor's cache; a longer text is a run of its own."""
    at = 0
    while at < len(first) - 1:
        end = int(np.searchsorted(first, first[at] + PART_SHINGLES, "right")) - 1
        end = min(max(end, at + 1), at + PART_TEXTS, len(first) - 1)
        yield at, end
        at = end


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> pa.Array:
    """A 64-bit hash of each set of shingles; an empty set has none."""
    filled = np.diff(first) > 0
    ids = np.zeros(len(filled), np.uint64)
    if len(shingles):
        ids[filled] = np.add.reduceat(mix(shingles), first[:-1][filled])
    return pa.array(ids.view(np.int64), mask=~filled)


def _minima(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set the smallest value of each hash function; zeros for an empty set."""
    filled = np.diff(first) > 0
    minima = np.zeros((HASHES, len(filled)), np.uint32)
    if len(shingles):
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        hashed, starts = np.empty_like(values), first[:-1][filled]
        for row, multiplier, shift in zip(minima, _MULTIPLIERS, _SHIFTS):
            np.multiply(values, multiplier, out=hashed)
            np.add(hashed, shift, out=hashed)
            row[filled] = np.minimum.reduceat(hashed, starts)
    return minima.T


def _band_keys(minima: np.ndarray) -> np.ndarray:
    """One key per set and band, from all bits of its minima."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(minima), 1))
    banded = minima.reshape(len(minima), BANDS, -1)
    for place in range(banded.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, place])
    return keys.view(np.int64)


def _packed(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set which bins hold a shingle, then each low bit of the bins' minima, as longs of 64 bins."""
    sets = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    lowest = np.ones(len(shingles), bool)
    lowest[1:] = (bins[1:] != bins[:-1]) | (sets[1:] != sets[:-1])
    sets, bins, shingles = sets[lowest], bins[lowest], shingles[lowest]
    bits = np.zeros((len(first) - 1, BITS + 1, BINS), np.uint8)
    bits[sets, 0, bins] = 1
    for bit in range(BITS):
        bits[sets, bit + 1, bins] = shingles >> np.uint64(bit) & np.uint64(1)
    return np.packbits(bits.reshape(len(bits), -1), axis=1, bitorder="little").view(np.int64)


def _rows(parts: list[np.ndarray]) -> pa.Array:
    """The rows of two-dimensional arrays as lists."""
    rows = np.concatenate(parts)
    return _lists(rows.reshape(-1), np.arange(len(rows) + 1) * rows.shape[1])


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(first.astype(np.int32), values.view(np.int64))


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """Rows ``band, id, pivot`` of the bands that two or more classes share.

    The pivot is the class with the first document, which the others were
    most likely copied from.
    """
    banded = classes.select("id", "first_doc", F.explode("bands").alias("band"))
    first = F.min(F.struct("first_doc", "id")).getField("id")
    pivots = banded.groupBy("band").agg(first.alias("pivot"), F.count("*").alias("n")).where("n > 1")
    return banded.select("id", "band").join(pivots.drop("n"), "band")


def _pairs_across_components(members: DataFrame, components: DataFrame, sets: DataFrame, signatures: DataFrame,
                             percent: int) -> DataFrame:
    """Candidate pairs that the comparison with each bucket's pivot left open.

    Members that reached their pivot's component need no more comparison with
    each other, since another link would join nothing new.  The others are
    not compared with their whole bucket either, which may hold thousands of
    copies, but only where they share one of their rarest shingles.  Two
    similar sets always do: what they share is so much that it can't all lie
    behind the rarest shingles of either.
    """
    components = components.withColumnRenamed("component", "c")
    placed = (members.join(components, "id", "left").withColumn("c", F.coalesce("c", "id"))
              .join(components.select(F.col("id").alias("pivot"), F.col("c").alias("pivot_c")), "pivot", "left")
              .withColumn("outside", F.col("c") != F.coalesce("pivot_c", "pivot")))
    mixed = placed.where("outside").select("band").distinct()
    open_members = placed.join(mixed, "band", "left_semi").join(signatures.select("id", "n"), "id")
    smallest = open_members.groupBy("band").agg(F.min("n").alias("smallest"))
    open_classes = _stored(open_members.join(smallest, "band").groupBy("id", "c", "n").agg(
        F.max("outside").alias("outside"), F.min("smallest").alias("smallest")))

    shingles = open_classes.join(sets, "id").select("id", "c", "n", "outside", "smallest", F.explode("shingles").alias("shingle"))
    # shingles with the same owners, such as those around one changed word, are compared as one
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("id")).alias("owners"))
    # similar sets share at least so many shingles, whichever partner of its buckets a set has
    partner = F.greatest(F.col("smallest"), F.col("n") * percent / 100)
    shared = F.ceil((F.col("n") + partner) * percent / (100 + percent) - 1e-6)
    rarest = Window.partitionBy("id").orderBy("count", "owners", "shingle")
    # a set with too many shingles of its own is similar to no other
    found_twice = F.count_if(F.col("count") > 1).over(Window.partitionBy("id"))
    rare = _stored(shingles.join(counts, "shingle").select("*", F.row_number().over(rarest).alias("place"), found_twice.alias("twice"))
                   .where((F.col("twice") >= shared) & (F.col("place") <= F.col("n") - shared + 1))
                   .select("id", "c", "outside", "owners").distinct().join(signatures, "id"))
    x, y = (rare.select("owners", *(F.col(name).alias(f"{side}_{name}") for name in ("id", "c", "outside", "n", "signature")))
            for side in "ab")
    once = ~F.col("b_outside") | (F.col("a_id") < F.col("b_id"))
    pairs = x.where("a_outside").join(y, "owners").where((F.col("a_c") != F.col("b_c")) & once & _may_reach(percent))
    return pairs.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()


def _with_signatures(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    a = signatures.toDF("a", "a_n", "a_signature")
    b = signatures.toDF("b", "b_n", "b_signature")
    return pairs.join(a, "a").join(b, "b")


def _may_reach(percent: int) -> Column:
    """Whether sizes and packed signatures leave room for the similarity.

    Different minima agree in their low bits by chance, with probability
    ``2**-BITS``; the estimate is corrected for that.  Bins that neither
    document fills say nothing and aren't counted.
    """
    a, b = "a_", "b_"
    longs = BINS // 64
    filled, differing = F.lit(0), F.lit(0)
    for i in range(longs):
        x, y = ([F.get(f"{side}signature", F.lit(i + bit * longs)) for bit in range(BITS + 1)] for side in (a, b))
        filled = filled + F.bit_count(x[0].bitwiseOR(y[0]))
        differing = differing + F.bit_count(reduce(Column.bitwiseOR, (p.bitwiseXOR(q) for p, q in zip(x[1:], y[1:]))))
    chance, wanted = 2.0 ** -BITS, percent / 100
    # the more shingles of the union have a bin of their own, the less the estimate varies
    union = (F.col(f"{a}n") + F.col(f"{b}n")) / (1 + wanted)
    expected = BINS * (1 - F.exp(-union / BINS))
    variance = (1 - wanted) * expected * (wanted * (1 - expected / union) + chance / (1 - chance))
    sizes = F.least(f"{a}n", f"{b}n") * 100 >= F.greatest(f"{a}n", f"{b}n") * percent
    return sizes & (differing / (1 - chance) - (1 - wanted) * filled <= SLACK * F.sqrt(variance))


def _full_sets(docs: DataFrame, rows: DataFrame, shingle_words: int) -> DataFrame:
    """``id, shingles`` of the documents named by ``rows``."""
    def full_sets(batches):
        for block in text_blocks(batches, "text"):
            shingles, first = shingle_sets(split_words(block.column("text")), shingle_words)
            yield pa.RecordBatch.from_arrays([_set_ids(shingles, first), _lists(shingles, first)], ["id", "shingles"])

    # the named rows grow with the corpus, so they are never broadcast
    wanted = rows.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).hint("shuffle_hash")
    same_row = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key"))
    texts = docs.join(wanted, same_row, "left_semi").select("text")
    return _stored(texts.mapInArrow(full_sets, "id long, shingles array<long>"))


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return _stored(both.where(shared * 100 >= union * percent).select("a", "b").distinct())


def _stored(table: DataFrame) -> DataFrame:
    """Write a table to the shared folder once, and read it from there."""
    spark: SparkSession = table.sparkSession
    path = fresh_path(spark, "near_duplicates")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
