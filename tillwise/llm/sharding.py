"""Shards of nearly equal size that keep equal texts together, with DataFrame functions only.

Groups of equal texts stand in a fixed order and are cut into contiguous
shards so that the largest shard is as small as possible.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.session import fresh_path

#: Cuts fall on multiples of this part of all bytes, or behind the group that spans one.
STEPS = 65_536


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Return ``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 1, and shards have nearly
    equal sums of it.  Rows of equal texts share a shard, so a text that holds
    more than a shard's share makes its shard as large as itself.  The largest
    shard exceeds the smallest possible by less than one 65,536th of all bytes.  ``slot``
    numbers the rows of a shard from 0.  A null text has size 1 and is grouped
    with empty texts.  Repeated rows each get a slot.  ``grown_shard`` is null:
    another number of shards deals all rows anew.
    """
    text = F.coalesce("text", F.lit(""))
    rows = _stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("text_md5")))
    placed = _stored(_with_positions(rows))
    groups = placed.groupBy("text_md5").agg(F.min("start").alias("start"), F.sum("size").alias("size"))
    total = placed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    step = max(total // STEPS, 1)
    atoms = groups.groupBy(F.expr(f"start div {step}")).agg(F.min("start").alias("start"), F.sum("size").alias("size"))
    # at most STEPS + 1 rows, whatever the number of documents
    starts = [row.start for row in atoms.select("start").orderBy("start").collect()]
    cuts = contiguous_cuts([*starts, total], shards)
    shard = sum((F.when(F.col("start") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    placed = placed.withColumn("shard", shard.cast("int"))
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("position") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def contiguous_cuts(edges: list[int], shards: int) -> list[int]:
    """Where to cut groups lying between ascending ``edges`` so that the largest shard is smallest.

    Binary search finds the smallest capacity with which filling shards one
    after the other needs at most ``shards`` of them.
    """
    def fill(capacity: int) -> list[int] | None:
        cuts, at = [], 0
        while edges[at] < edges[-1]:
            reach = bisect_right(edges, edges[at] + capacity) - 1
            if reach == at or len(cuts) == shards:
                return None
            at = reach
            cuts.append(edges[at])
        return cuts[:-1]

    low, high = 0, edges[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(middle) is not None else (middle + 1, high)
    return fill(low)


def _with_positions(rows: DataFrame) -> DataFrame:
    """Order rows by their text's digest, and number them and their bytes from the start.

    Ordering by ``doc_id`` too spreads a text with very many copies over
    several partitions.
    """
    order = ["text_md5", "doc_id"]
    parted = _stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    sizes = parted.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    # one row per partition
    before = Window.orderBy("part")
    offsets = sizes.select("part", (F.sum("n").over(before) - F.col("n")).alias("rows_before"),
                           (F.sum("bytes").over(before) - F.col("bytes")).alias("bytes_before"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (parted.withColumn("row", F.count("*").over(within)).withColumn("bytes", F.sum("size").over(within))
            .join(F.broadcast(offsets), "part")
            .withColumn("position", F.col("rows_before") + F.col("row") - 1)
            .withColumn("start", F.col("bytes_before") + F.col("bytes") - F.col("size"))
            .drop("part", "row", "bytes", "rows_before", "bytes_before"))


def _stored(table: DataFrame) -> DataFrame:
    """Write a table to the shared folder once, and read it from there."""
    spark: SparkSession = table.sparkSession
    path = fresh_path(spark, "sharding")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
