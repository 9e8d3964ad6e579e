"""Products that a buyer hasn't bought yet, ranked by what all buyers bought.

A product's appeal is the number of its buyers within its category.  How much a
category matters to a buyer is learnt from all others: the categories that
buyers of this buyer's categories buy too, and the buyer's own purchases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A buyer's own lines count as much as the general pattern once there are this many.
OWN_LINES = 20


def product_recommendations(products: DataFrame, sales: DataFrame, cutoff: str = "2024-09-30", n: int = 5) -> DataFrame:
    """Return ``customer_id, product_id, rank, score``: the ``n`` best new products of each buyer.

    Only sale lines dated up to ``cutoff`` count, and only catalogue products.
    A buyer who has bought all but a few products gets those few.  Equal
    scores are ranked by ``product_id``.

    Candidates are the best sellers of each category, as many as the buyer has
    bought there plus ``n``.  Their number therefore grows with the purchases,
    not with buyers times products.
    """
    known = F.col("customer_id").isNotNull() & (F.col("transaction_date") <= F.lit(dt.date.fromisoformat(cutoff)))
    # '0' keeps products without a category apart from those whose category is empty
    category = F.coalesce(F.concat(F.lit("1"), "category"), F.lit("0"))
    bought = (sales.filter(known).groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))
              .join(products.select("product_id", category.alias("category")), "product_id"))

    sellers = bought.groupBy("category", "product_id").agg(F.count(F.lit(1)).alias("buyers"))
    best_first = Window.partitionBy("category").orderBy(F.col("buyers").desc(), "product_id")
    appeal = F.col("buyers") / F.sum("buyers").over(Window.partitionBy("category"))
    ranked = sellers.select("category", "product_id", appeal.alias("appeal"), F.row_number().over(best_first).alias("place"))

    own = bought.groupBy("customer_id", "category").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("had"))
    interest = _category_interest(own)
    reach = F.coalesce(F.col("had"), F.lit(0)) + n
    open_places = interest.join(own.select("customer_id", "category", "had"), ["customer_id", "category"], "left").select(
        "customer_id", "category", "interest", F.explode(F.sequence(F.lit(1), reach.cast("int"))).alias("place"))
    offers = (open_places.join(ranked, ["category", "place"])
              .join(bought.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti"))
    scored = offers.select("customer_id", "product_id", (F.col("interest") * F.col("appeal")).alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n).select(
        "customer_id", "product_id", "rank", "score")


def _category_interest(own: DataFrame) -> DataFrame:
    """For each buyer and every category, the share of the next purchases to expect there.

    A buyer's categories each point to the categories that their buyers buy,
    and the buyer's own shares join in with their weight.
    """
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("customer_id"))
    total = F.sum("lines").over(Window.partitionBy("customer_id"))
    shares = own.select("customer_id", "category", share.alias("share"), total.alias("total"))
    # one row per pair of categories, however many buyers there are
    followers = (shares.select("customer_id", F.col("category").alias("from_category"), F.col("share").alias("weight"))
                 .join(shares, "customer_id").groupBy("from_category", "category")
                 .agg(F.sum(F.col("weight") * F.col("share")).alias("pull")))
    pull = F.col("pull") / F.sum("pull").over(Window.partitionBy("from_category"))
    followers = followers.select("from_category", F.col("category").alias("to_category"), pull.alias("pull"))
    general = (shares.join(followers, F.col("category") == F.col("from_category"))
               .groupBy("customer_id", F.col("to_category").alias("category"))
               .agg(F.sum(F.col("share") * F.col("pull")).alias("general"), F.first("total").alias("total")))
    own_weight = F.col("total") / (F.col("total") + OWN_LINES)
    return general.join(shares.select("customer_id", "category", "share"), ["customer_id", "category"], "left").select(
        "customer_id", "category",
        (own_weight * F.coalesce(F.col("share"), F.lit(0.0)) + (1 - own_weight) * F.col("general")).alias("interest"))
