"""Campaigns to win back buyers who have stopped buying."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rfm import rfm_segments
from .tiles import global_positions

# Segments of buyers who used to buy more, or more often, than they do now.
LAPSING = ("At Risk", "Can Not Lose Them", "Lost")

# One buyer in each run of this many is left alone, to measure the campaign against.
RUN_LENGTH = 10


def favourite_categories(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per buyer the category that brought the most revenue; ties go to the first in code point order.

    Lines without a date don't count, as in the RFM measures.
    """
    known = sales.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    per_product = known.groupBy("customer_id", "product_id").agg(F.sum("revenue").alias("revenue"))
    listed = products.filter(F.col("category").isNotNull()).select("product_id", "category")
    per_category = per_product.join(listed, "product_id").groupBy("customer_id", "category").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    first = F.min(F.struct((-F.col("revenue")).alias("revenue"), "category"))
    return per_category.groupBy("customer_id").agg(first["category"].alias("favourite_category"))


def winback_campaign(sales: DataFrame, customers: DataFrame, products: DataFrame, seed: int = 1) -> DataFrame:
    """Lapsing buyers in the customer register, their favourite category, and whom to leave as a control.

    Buyers are sorted by segment, revenue and id and cut into runs of ten, so
    that the control group resembles the rest.  ``seed`` draws one of each
    full run as ``control``; everyone else is ``contact``.  The draw depends
    on the seed and the run alone, not on how the rows are spread.
    """
    lapsing = rfm_segments(sales).filter(F.col("segment").isin(*LAPSING)).select("customer_id", "segment", "monetary")
    targets = lapsing.join(customers.select("customer_id"), "customer_id", "left_semi").join(
        favourite_categories(sales, products), "customer_id", "left"
    )
    placed = global_positions(targets, [F.col("segment").asc(), F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()], "position")
    total = placed.agg(F.count(F.lit(1))).scalar()
    run = F.floor((F.col("position") - 1) / RUN_LENGTH)
    drawn = F.pmod(F.xxhash64(F.lit(seed).cast("long"), run), F.lit(RUN_LENGTH))
    is_control = ((F.col("position") - 1) % RUN_LENGTH == drawn) & ((run + 1) * RUN_LENGTH <= total)
    return placed.select(
        "customer_id", "segment", "monetary", "favourite_category",
        F.when(is_control, "control").otherwise("contact").alias("campaign_group"),
    )
