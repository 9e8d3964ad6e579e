"""Estimates for very large data, with stated error.

Built on Spark's mergeable sketches: HyperLogLog++ for distinct counts
(``approx_count_distinct``) and the Greenwald-Khanna summary behind
``percentile_approx``.  Both build partial sketches in every task and merge
them, so no group is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rfm import rfm_measures, segment_of

# Relative standard deviation asked of HyperLogLog++; 1% keeps nearly all
# estimates well inside 5% of the exact count.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: rank error is at most n / ACCURACY.
ACCURACY = 10_000

# Steps in which buyers with equal values are split by their ids.
ID_STEPS = 1_000


def approx_monthly_active_customers(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per calendar year and month."""
    dated = sales.filter(F.col("transaction_date").isNotNull())
    return dated.groupBy(
        F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")
    ).agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers_est"))


def approx_distinct_buyers_per_product(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers of each product present in the sales.

    Lines are dealt out by product first, so a task holds the sketches of its
    own products only, and just one sketch per product is ever made.
    """
    return sales.select("product_id", "customer_id").repartition("product_id").groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers_est")
    )


def approx_age_quartiles(customers: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Estimated first and third quartiles of the non-NULL ages."""
    q = F.percentile_approx("age", [0.25, 0.75], accuracy)
    return customers.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("int").alias("q1_est"), F.col("_q")[1].cast("int").alias("q3_est")
    )


def approx_spend_quintile_cuts(sales: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Estimated spend levels at 20/40/60/80% of buyers, one row per cut."""
    spend = rfm_measures(sales).filter(F.col("monetary").isNotNull())
    q = F.percentile_approx(F.col("monetary").cast("double"), [0.2, 0.4, 0.6, 0.8], accuracy)
    cuts = spend.agg(q.alias("_q"))
    return cuts.select(F.posexplode("_q").alias("_i", "monetary_est")).select(
        (F.col("_i") + 1).cast("int").alias("cut"), "monetary_est"
    )


def approx_top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products selling at least ``share`` of all units, with their unit counts.

    Units per product are a plain partial aggregate, which is already cheap
    (one row per product per task) and exact, so the estimate is the exact
    count; the list is exactly the products at or above the share.
    """
    units = sales.groupBy("product_id").agg(F.sum("quantity_purchased").alias("units"))
    total = units.agg(F.sum("units")).scalar()
    return units.filter(F.col("units") >= F.lit(share) * total).select(
        "product_id", F.col("units").cast("bigint").alias("units_est")
    )


def _tile_ends(buyers: DataFrame, keys: list[str], tiles: int, accuracy: int) -> dict[str, list[tuple]]:
    """Per key the estimated value and customer id of the last buyer of each tile but the last.

    Many buyers can share the value at a tile's end.  The id there is
    estimated among them, from percentiles of their ids.  Only these few
    numbers reach the driver.
    """
    ends = range(1, tiles)
    values = buyers.agg(*[F.percentile_approx(key, [i / tiles for i in ends], accuracy).alias(key) for key in keys]).first()
    steps = [i / ID_STEPS for i in range(1, ID_STEPS + 1)]
    found = []
    for key in keys:
        for i, value in zip(ends, values[key] or []):
            tied = F.col(key) == F.lit(value)
            rank = F.floor(F.count(F.lit(1)) / tiles) * i + F.least(F.count(F.lit(1)) % tiles, F.lit(i)) - F.count_if(F.col(key) < F.lit(value))
            step = F.least(F.ceil(rank * ID_STEPS / F.count_if(tied)), F.lit(ID_STEPS)).cast("int")
            ids = F.percentile_approx(F.when(tied, F.col("customer_id")), steps, accuracy)
            found.append(F.when(rank >= 1, F.get(ids, step - 1)).alias(f"{key}_{i}"))
    last = buyers.agg(*found).first() if found else {}
    return {key: [(value, last[f"{key}_{i}"]) for i, value in zip(ends, values[key] or [])] for key in keys}


def approx_rfm_scores(sales: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """RFM scores from approximate quintile cut points instead of an exact ranking.

    Each score counts the tiles that end before a buyer.  Buyers who share a
    value are told apart by their id, as in the exact ranking, so a score can
    differ from the exact one by one, and only near the end of a tile.
    """
    lowest = F.lit(float("-inf"))  # buyers without revenue come first
    buyers = rfm_measures(sales).withColumns({
        "r_key": -F.col("recency"), "f_key": F.col("frequency"), "m_key": F.coalesce(F.col("monetary").cast("double"), lowest),
    })

    ends = _tile_ends(buyers, ["r_key", "f_key", "m_key"], 5, accuracy)

    def score(key: str) -> Column:
        passed = [(F.col(key) > F.lit(value)) | ((F.col(key) == F.lit(value)) & (F.lit(True) if last is None else F.col("customer_id") > last))
                  for value, last in ends[key]]
        return sum((one.cast("int") for one in passed), F.lit(1)).cast("int")

    scored = buyers.select(
        "customer_id", "recency", "frequency",
        F.round("monetary", 2).cast("double").alias("monetary"),
        score("r_key").alias("r_score"), score("f_key").alias("f_score"), score("m_key").alias("m_score"),
    )
    return scored.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))
