"""Market-basket analysis: products bought together on one receipt.

A receipt is one ``transaction_id``; its items are the distinct non-NULL
products on its lines.  Pairs are counted with a self-join of receipt items
on the receipt number, restricted to products that can still qualify; the
full frequent-set search goes level by level, from single products to ever
larger sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stored


def receipt_items(sales: DataFrame) -> DataFrame:
    """Distinct (transaction_id, product_id) pairs with a non-NULL product."""
    return sales.select("transaction_id", "product_id").where(F.col("product_id").isNotNull()).distinct()


def product_co_purchase_pairs(sales: DataFrame, min_receipts: int = 2) -> DataFrame:
    """Unordered product pairs held together by at least ``min_receipts`` receipts.

    A product on fewer receipts cannot be in a qualifying pair, so such
    products are removed before the self-join.
    """
    items = receipt_items(sales)
    frequent = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") >= min_receipts
    )
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("transaction_id", F.col("product_id").alias("product_a"))
    b = kept.select("transaction_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "transaction_id").filter(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts"))
    return counted.filter(F.col("receipts") >= min_receipts)


def frequent_product_sets(sales: DataFrame, min_support: int = 5) -> DataFrame:
    """All sets of two or more products found together on ``min_support`` receipts.

    Each level adds one product to the sets of the level before.  A receipt
    offers a set only the products that follow it in ascending order, so every
    set is formed once per receipt, and sets on too few receipts are dropped
    before they grow.  Receipts with the same products are counted together.
    A task holds only its share of the receipts or sets.
    """
    lines = sales.select("transaction_id", "product_id").where(F.col("product_id").isNotNull())
    baskets = lines.repartition("transaction_id").groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("following")
    )
    held = stored(
        baskets.filter(F.size("following") >= 2).groupBy("following").agg(F.count(F.lit(1)).alias("receipts"))
        .withColumn("items", F.array().cast("array<bigint>")),
        "product_sets",
    )
    found = sales.sparkSession.createDataFrame([], "items array<bigint>, receipts bigint")
    while not held.isEmpty():
        grown = held.select("items", "following", "receipts", F.posexplode("following").alias("at", "product_id")).select(
            F.array_append("items", F.col("product_id")).alias("items"),
            F.slice("following", F.col("at") + 2, F.size("following")).alias("following"),
            "receipts",
        )
        counted = grown.groupBy("items").agg(F.sum("receipts").alias("receipts"))
        frequent = stored(counted.filter(F.col("receipts") >= min_support), "product_sets")
        found = found.unionByName(frequent)
        held = stored(grown.filter(F.size("following") > 0).join(frequent.select("items"), "items", "left_semi"), "product_sets")
    return found.filter(F.size("items") >= 2).select("items", F.size("items").alias("size"), "receipts")
