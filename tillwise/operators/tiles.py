"""Exact equal-count tiles (SQL ``NTILE``) without a single-partition window.

``F.ntile(k).over(Window.orderBy(...))`` sends every row to one task.  Here
the rows are sorted with a range-partitioned ``orderBy`` (split points are
sampled, so a heavily repeated value is spread over several partitions by
the tie-breaking key), the sorted result is checkpointed so its partitions
are fixed, and each row's global position is the number of rows in earlier
partitions plus its index inside its own partition.  Only one count per
partition travels back to the rows, as a broadcast of at most
``spark.sql.shuffle.partitions`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ntile_from_position(pos: Column, n: Column, k: int) -> Column:
    """Tile number (1..k) of 1-based position ``pos`` among ``n`` rows.

    Equal-count tiles; when ``n`` is not a multiple of ``k`` the earlier
    tiles hold one row more, as SQL ``NTILE`` does.
    """
    a = F.floor(n / k)
    m = n - a * k
    big = m * (a + 1)
    first = F.floor((pos - 1) / (a + 1)) + 1
    rest = m + F.floor((pos - 1 - big) / a) + 1
    return F.when(pos <= big, first).otherwise(rest).cast("int")


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "_pos") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    positions do not depend on how the rows happen to be split.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    indexed = ordered.withColumn("_mid", mid).select(
        "*",
        F.shiftright(F.col("_mid"), _INDEX_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)).alias("_idx"),
    )
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    placed = indexed.join(F.broadcast(offsets), "_part")
    return placed.withColumn(name, F.col("_offset") + F.col("_idx") + 1).drop("_mid", "_part", "_idx", "_offset")


def add_tiles(df: DataFrame, order: Sequence[Column], k: int, name: str) -> DataFrame:
    """Add column ``name`` = ``NTILE(k)`` over the total order ``order``."""
    positioned = global_positions(df, order, "_pos")
    n = positioned.agg(F.count(F.lit(1))).scalar()
    return positioned.withColumn(name, ntile_from_position(F.col("_pos"), n, k)).drop("_pos")
