"""A training mix whose sources have given weights, with DataFrame functions only.

The mix consists of blocks of equally many words.  Sainte-Laguë's rule awards
them one by one, always to the source with the highest quotient of its target
and an odd number that grows with its awards.  Each shard is the next stretch
of these awards, so every shard, and all shards up to it, hold the sources in
nearly the right proportions.  A source fills its blocks from its documents in
an order drawn by the seed, and begins again when all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import fresh_path

#: Documents of a source are ordered and added up in so many parts.
BUCKETS = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def mix_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_passes: int = 2,
                  shards: int = 8, block_words: int = 32, seed: int = 1) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken, pieces`` for every row of ``docs``.

    ``weights`` has one row of ``source, weight`` per source (null is a source
    too); a source without a weight gets no words.  Together the sources get
    ``share`` times the words of ``docs``, divided by weight.  No source gets
    more than ``max_passes`` times its own words; what is left over goes to
    the others by weight.  ``target`` is a source's share in words, and what
    its documents give comes within about a block of it.

    ``taken`` counts the words that the mix takes from a document, repeats
    included, at most ``max_passes`` times its ``size``.  ``pieces`` lists them
    as ``shard, first_word, words``; only documents at the border of two shards
    are cut.  A null or empty text has no words.  Repeated rows are documents
    of their own, and further columns change nothing.
    """
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE), ""))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    path = fresh_path(docs.sparkSession, "source_mixing")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", _named("source"), words.cast("long").alias("size"),
                 order.alias("order"), F.shiftrightunsigned(order, 52).alias("bucket")).write.parquet(path))
    rows = docs.sparkSession.read.parquet(path)

    # at most BUCKETS rows per source, whatever the number of documents
    buckets = rows.groupBy("name", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("name").orderBy("bucket")
    buckets = buckets.select("name", "bucket", (F.sum("words").over(before) - F.col("words")).alias("words_before"))
    sources = source_targets(rows.groupBy("name").agg(F.sum("size").alias("source_size")),
                             weights.select(_named("source"), "weight"), share, max_passes)
    plans = sources.join(shard_quotas(sources, shards, block_words), "name", "left")

    within = Window.partitionBy("name", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("until", F.sum("size").over(within)).join(buckets.join(plans, "name"), ["name", "bucket"])
              .withColumn("start", F.col("words_before") + F.col("until") - F.col("size")))
    pieces = F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda number: F.transform(
        F.coalesce("quotas", F.array().cast("array<struct<shard:int,low:long,high:long>>")),
        lambda quota: _overlap(quota, number * F.col("source_size") + F.col("start"), block_words)))), lambda piece: piece.words > 0)
    return placed.withColumn("pieces", pieces).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece.words).alias("taken"), "pieces")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Return ``name, source_size, target``: words for each source, in proportion to its weight.

    Sources that reach their limit first, by limit over weight, are settled
    first, and the others share what is left.
    """
    # one row per source
    everything = Window.partitionBy()
    rest = Window.orderBy((F.col("limit") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), "name").rowsBetween(
        0, Window.unboundedFollowing)
    settled = Window.orderBy((F.col("limit") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), "name").rowsBetween(
        Window.unboundedPreceding, -1)
    sources = sizes.join(weights, "name", "left").select(
        "name", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
        (F.col("source_size") * max_passes).cast("double").alias("limit"),
        (F.sum("source_size").over(everything) * share).alias("budget"))
    left = F.col("budget") - F.coalesce(F.sum("limit").over(settled), F.lit(0.0))
    full = (F.col("weight") > 0) & (F.col("weight") * left >= F.col("limit") * F.sum("weight").over(rest))
    sources = sources.withColumn("full", full)
    open_budget = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    fair = F.coalesce(F.try_divide(F.col("weight") * open_budget, open_weight), F.lit(0.0))
    return sources.select("name", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(fair).alias("target"))


def shard_quotas(sources: DataFrame, shards: int, block_words: int) -> DataFrame:
    """Return ``name, quotas``: for each shard, the source's blocks from ``low`` up to ``high``.

    For each number of blocks, a source surely has those that a slightly
    larger divisor gives it.  The few still open go to the highest quotients.
    """
    everything, of_shard = Window.partitionBy(), Window.partitionBy("shard")
    seats = F.round(F.sum("target").over(everything) / block_words).cast("long")
    wanted = sources.where("target > 0").select(
        "name", "target", F.sum("target").over(everything).alias("all_targets"), seats.alias("seats"),
        F.count("*").over(everything).alias("n")
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("shard"))
    blocks = F.floor(F.col("seats") * F.col("shard") / shards)

    def awards(total: Column) -> Column:
        return F.floor(F.greatest(F.col("target") * total / F.col("all_targets") + 0.5, F.lit(0))).cast("long")

    bounds = wanted.withColumn("blocks", blocks).select(
        "name", "shard", "target", "blocks", awards(F.col("blocks") - F.col("n") / 2).alias("sure"),
        (awards(F.col("blocks") + F.col("n") / 2) + 1).alias("most"))
    bounds = bounds.withColumn("open", F.col("blocks") - F.sum("sure").over(of_shard))
    bids = bounds.select("*", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))).alias("award"))
    quotient = F.col("target") / (2 * F.col("award") - 1)
    ranked = bids.withColumn("place", F.row_number().over(of_shard.orderBy(quotient.desc(), "name")))
    until = ranked.groupBy("name", "shard").agg(
        (F.first("sure") + F.count_if(F.col("place") <= F.col("open"))).alias("high"))
    low = F.lag("high", 1, 0).over(Window.partitionBy("name").orderBy("shard"))
    return until.withColumn("low", low).groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct((F.col("shard") - 1).cast("int").alias("shard"), "low", "high"))).alias("quotas"))


def _named(source: str) -> Column:
    """A source's name that is never null, and sorts null last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("name")


def _overlap(quota: Column, begin: Column, block_words: int) -> Column:
    """The part of a document beginning at word ``begin`` that lies in a shard's blocks."""
    low = F.greatest(quota.low * block_words, begin)
    high = F.least(quota.high * block_words, begin + F.col("size"))
    return F.struct(quota.shard.alias("shard"), (low - begin).alias("first_word"), (high - low).alias("words"))
