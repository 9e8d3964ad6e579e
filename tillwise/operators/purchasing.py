"""What to order from suppliers, judged by the busiest stretch of the past year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first
from .feed import deduplicate_sales_feed
from .margins import cost_periods


def reorder_plan(
    products: DataFrame,
    feed: DataFrame,
    costs: DataFrame,
    as_of: dt.date | str = "2024-12-31",
    cover_days: int = 30,
    period_days: int = 365,
) -> DataFrame:
    """Products whose stock would not last through their busiest ``cover_days``, and what to order.

    ``peak_units`` is the most a product sold on ``cover_days`` consecutive
    days within the ``period_days`` days that end with ``as_of``.  The order
    fills the stock up to that peak, at the unit cost valid on ``as_of``.  An
    unknown stock leaves the order empty, and so does an unknown cost its
    price.  Prices of the sales play no part, so mistyped ones don't matter.
    """
    if not 1 <= cover_days <= period_days:
        raise ValueError("cover_days must lie between 1 and period_days")
    end = F.lit(as_of).cast("date")
    day = parse_day_first("transaction_date")
    recent = feed.filter((F.col("quantity_purchased") >= 1) & (day > F.date_sub(end, period_days)) & (day <= end))
    # at most one row per product and day reaches the window
    daily = deduplicate_sales_feed(recent).groupBy("product_id", F.unix_date(day).alias("day")).agg(
        F.sum("quantity_purchased").alias("units")
    )
    # a stretch that starts before the period holds nothing that a later one within it lacks
    stretch = Window.partitionBy("product_id").orderBy("day").rangeBetween(1 - cover_days, 0)
    peaks = daily.withColumn("stretch_units", F.sum("units").over(stretch)).groupBy("product_id").agg(
        F.max("stretch_units").alias("peak_units")
    )
    valid = (F.col("valid_from") <= end) & (F.col("valid_until").isNull() | (F.col("valid_until") > end))
    current_costs = cost_periods(costs).filter(valid).select("product_id", "unit_cost")
    short = products.join(peaks, "product_id").filter(
        F.col("stock_level").isNull() | (F.col("stock_level") < F.col("peak_units"))
    )
    order_units = F.col("peak_units") - F.col("stock_level")
    return short.join(current_costs, "product_id", "left").select(
        "product_id", "category", "stock_level", "peak_units", order_units.alias("order_units"), "unit_cost",
        (order_units.cast("decimal(19,0)") * F.col("unit_cost")).cast("decimal(38,2)").alias("order_cost"),
    )


# DuckDB SQL over the raw tables: every possible last day of a stretch is tried.
def _sql():
    from ..functions.dates import parse_day_first_sql

    return {"reorder_plan": f"""WITH lines AS (
  SELECT DISTINCT transaction_id, customer_id, product_id, quantity_purchased, transaction_date, price FROM shop_sales_feed),
dated AS (
  SELECT product_id, quantity_purchased AS q, {parse_day_first_sql('transaction_date')} AS day FROM lines
  WHERE quantity_purchased >= 1),
recent AS (SELECT * FROM dated WHERE day BETWEEN DATE '2024-12-31' - 364 AND DATE '2024-12-31'),
last_days AS (SELECT DATE '2024-12-31' - i::INT AS last_day FROM range(336) t(i)),
stretches AS (
  SELECT product_id, last_day, sum(q) AS units FROM recent JOIN last_days ON day BETWEEN last_day - 29 AND last_day GROUP BY ALL),
peaks AS (SELECT product_id, max(units)::BIGINT AS peak_units FROM stretches GROUP BY ALL),
short AS (
  SELECT p.product_id, p.category, p.stock_level, k.peak_units, k.peak_units - p.stock_level AS order_units,
    (SELECT c.unit_cost FROM shop_costs c
     WHERE c.product_id = p.product_id AND c.unit_cost IS NOT NULL AND c.valid_from <= DATE '2024-12-31'
     ORDER BY c.valid_from DESC, c.cost_id DESC LIMIT 1) AS unit_cost
  FROM shop_products p JOIN peaks k USING (product_id)
  WHERE p.stock_level IS NULL OR p.stock_level < k.peak_units)
SELECT *, order_units * unit_cost AS order_cost FROM short"""}


DUCKDB_SQL = _sql()
