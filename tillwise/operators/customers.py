"""Customer reports.

Sales are reduced to one row per customer (or customer and month) with a
map-side partial aggregate before they meet the customer table.  The house
account, which buys about a tenth of all lines, therefore never sends its
lines to a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_name
from ..functions.numbers import money
from ..functions.text import label_blank


def customers_by_location(customers: DataFrame) -> DataFrame:
    """Customers per location; ``''`` is labelled, NULL is its own group."""
    return customers.groupBy(label_blank("location").alias("location")).agg(
        F.count(F.lit(1)).alias("total_customer")
    )


def customer_acquisition(customers: DataFrame, exclude_years: Iterable[int] = (2023,)) -> DataFrame:
    """New customers per join year, leaving out ``exclude_years`` and NULL dates."""
    year = F.year("join_date")
    kept = customers.filter(F.col("join_date").isNotNull())
    years = list(exclude_years)
    if years:
        kept = kept.filter(~year.isin(years))
    return kept.groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("number_of_customers"))


def customer_transaction_counts(sales: DataFrame) -> DataFrame:
    """Sale lines per customer id (NULL is one group); lines, not receipts, are counted."""
    return sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("transaction_count"))


def top_customers_by_month(sales: DataFrame, n: int = 2) -> DataFrame:
    """Highest spenders of each calendar month of each year, ties kept (``rank``)."""
    dated = sales.filter(F.col("transaction_date").isNotNull())
    spend = dated.groupBy(
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("_month"),
        "customer_id",
    ).agg(F.sum("revenue").alias("spend"))
    w = Window.partitionBy("year", "_month").orderBy(F.col("spend").desc_nulls_last())
    ranked = spend.withColumn("month_rank", F.rank().over(w)).filter(F.col("month_rank") <= n)
    return ranked.select(
        month_name(F.make_date("year", "_month", F.lit(1))).alias("month_name"),
        "year", "customer_id", money("spend").alias("revenue"), "month_rank",
    )


def top_customers_by_location(sales: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """Customers at the top ``n`` revenue levels of each location (``dense_rank``)."""
    spend = sales.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    located = spend.join(
        customers.select("customer_id", label_blank("location").alias("location")), "customer_id"
    )
    w = Window.partitionBy("location").orderBy(F.col("revenue").desc_nulls_last())
    ranked = located.withColumn("top_customer", F.dense_rank().over(w)).filter(F.col("top_customer") <= n)
    return ranked.select("location", "customer_id", money("revenue").alias("revenue"), "top_customer")


def buyers_and_receipts(lines: DataFrame, *groups: str) -> DataFrame:
    """Each line once for its buyer and once for its receipt: ``is_buyer, id, revenue`` and the ``groups``.

    Both kinds of ids can then be counted in one pass.  Revenue stands on the
    buyers' rows only, so it adds up to that of the lines.
    """
    nothing = F.lit(None).cast(lines.schema["revenue"].dataType)
    counted = F.explode(F.array(
        F.struct(F.lit(True).alias("is_buyer"), F.col("customer_id").alias("id"), F.col("revenue")),
        F.struct(F.lit(False).alias("is_buyer"), F.col("transaction_id").alias("id"), nothing.alias("revenue")),
    ))
    return lines.select(counted.alias("counted"), *groups).select("counted.*", *groups)


def location_gender_breakdown(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buyers and distinct receipts per location and gender (buyers only).

    Rows are dealt out by what is counted before repeats are removed, so a
    task remembers only its share of the ids.
    """
    joined = sales.join(
        customers.select("customer_id", label_blank("location").alias("location"), "gender"),
        "customer_id",
    )
    key = ["is_buyer", "id", "location", "gender"]
    counted = buyers_and_receipts(joined, "location", "gender").select(*key).repartition(*key).distinct()
    known = F.col("id").isNotNull()
    return counted.groupBy("location", "gender").agg(
        F.count_if(F.col("is_buyer") & known).alias("total_customers"),
        F.count_if(~F.col("is_buyer") & known).alias("total_transaction"),
    )


def customer_spend_summary(sales: DataFrame) -> DataFrame:
    """One row per buyer: first and last purchase, lines, receipts, units, revenue."""
    known = sales.filter(F.col("customer_id").isNotNull())
    agg = known.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("receipts"),
        F.sum("quantity_purchased").cast("bigint").alias("units"),
        F.sum("revenue").alias("_rev"),
    )
    return agg.select(
        "customer_id", "first_purchase", "last_purchase", "lines", "receipts", "units",
        money("_rev").alias("revenue"),
    )


def location_revenue_by_month(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers and revenue per customer location for each calendar year and month."""
    dated = sales.filter(F.col("transaction_date").isNotNull())
    per_customer = dated.groupBy(
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
        "customer_id",
    ).agg(F.sum("revenue").alias("revenue"))
    joined = per_customer.join(
        customers.select("customer_id", label_blank("location").alias("location")), "customer_id"
    )
    agg = joined.groupBy("year", "month", "location").agg(
        F.count("customer_id").alias("buyers"), F.sum("revenue").alias("_rev")
    )
    return agg.select("year", "month", "location", "buyers", money("_rev").alias("revenue"))


def join_to_first_purchase(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Days from each customer's join date to their first dated purchase."""
    first = (
        sales.filter(F.col("transaction_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("transaction_date").alias("first_purchase"))
    )
    joined = customers.select("customer_id", "join_date").join(first, "customer_id")
    return joined.select(
        "customer_id", "join_date", "first_purchase",
        F.datediff("first_purchase", "join_date").alias("days_to_first_purchase"),
    )


def customers_without_purchases(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers whose id appears on no sale line."""
    buyers = sales.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(buyers, "customer_id", "left_anti").select("customer_id", "location", "join_date")


def receipt_totals(sales: DataFrame) -> DataFrame:
    """Lines, products, units and amount per receipt number.

    ``customer_id`` is the receipt's customer when every line carries the
    same non-NULL id, else NULL; ``sale_date`` is the earliest line date.
    """
    agg = sales.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("customer_id").alias("_with_id"),
        F.min("customer_id").alias("_cmin"),
        F.max("customer_id").alias("_cmax"),
        F.min("transaction_date").alias("sale_date"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity_purchased").cast("bigint").alias("units"),
        F.sum("revenue").alias("_amount"),
    )
    one_customer = (F.col("_with_id") == F.col("lines")) & (F.col("_cmin") == F.col("_cmax"))
    return agg.select(
        "transaction_id",
        F.when(one_customer, F.col("_cmin")).alias("customer_id"),
        "sale_date", "lines", "products", "units",
        money("_amount").alias("amount"),
    )


# DuckDB SQL for the customer reports, over the clean tables.
def _sql():
    from .cleaning import CLEAN_CTES_SQL as C

    loc = "CASE WHEN c.location = '' THEN 'Not Available' ELSE c.location END"
    months = "(['January','February','March','April','May','June','July','August','September','October','November','December'])"
    return {
        "customers_by_location": f"""WITH {C}
SELECT CASE WHEN location = '' THEN 'Not Available' ELSE location END AS location, count(*) AS total_customer
FROM clean_customers GROUP BY 1""",
        "customer_acquisition": f"""WITH {C}
SELECT year(join_date)::INT AS year, count(*) AS number_of_customers FROM clean_customers
WHERE join_date IS NOT NULL AND year(join_date) <> 2023 GROUP BY 1""",
        "customer_transaction_counts": f"""WITH {C}
SELECT customer_id, count(*) AS transaction_count FROM clean_sales GROUP BY customer_id""",
        "top_customers_by_month": f"""WITH {C},
g AS (SELECT year(transaction_date)::INT AS year, month(transaction_date) AS m, customer_id, sum(revenue) AS spend
      FROM clean_sales WHERE transaction_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY year, m ORDER BY spend DESC NULLS LAST) AS month_rank FROM g)
SELECT {months}[m] AS month_name, year, customer_id, spend::DOUBLE AS revenue, month_rank::INT AS month_rank
FROM r WHERE month_rank <= 2""",
        "top_customers_by_location": f"""WITH {C},
g AS (SELECT {loc} AS location, s.customer_id, sum(s.revenue) AS revenue
      FROM clean_sales s JOIN clean_customers c USING (customer_id) GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY location ORDER BY revenue DESC NULLS LAST) AS top_customer FROM g)
SELECT location, customer_id, revenue::DOUBLE AS revenue, top_customer::INT AS top_customer
FROM r WHERE top_customer <= 5""",
        "location_gender_breakdown": f"""WITH {C}
SELECT {loc} AS location, c.gender, count(DISTINCT s.customer_id) AS total_customers,
       count(DISTINCT s.transaction_id) AS total_transaction
FROM clean_sales s JOIN clean_customers c USING (customer_id) GROUP BY ALL""",
        "customer_spend_summary": f"""WITH {C}
SELECT customer_id, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       count(*) AS lines, count(DISTINCT transaction_id) AS receipts,
       sum(quantity_purchased)::BIGINT AS units, sum(revenue)::DOUBLE AS revenue
FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY customer_id""",
        "location_revenue_by_month": f"""WITH {C}
SELECT year(s.transaction_date)::INT AS year, month(s.transaction_date)::INT AS month, {loc} AS location,
       count(DISTINCT s.customer_id) AS buyers, sum(s.revenue)::DOUBLE AS revenue
FROM clean_sales s JOIN clean_customers c USING (customer_id)
WHERE s.transaction_date IS NOT NULL GROUP BY ALL""",
        "join_to_first_purchase": f"""WITH {C},
f AS (SELECT customer_id, min(transaction_date) AS first_purchase FROM clean_sales
      WHERE transaction_date IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.join_date, f.first_purchase,
       datediff('day', c.join_date, f.first_purchase)::INT AS days_to_first_purchase
FROM clean_customers c JOIN f USING (customer_id)""",
        "customers_without_purchases": f"""WITH {C}
SELECT customer_id, location, join_date FROM clean_customers c
WHERE NOT EXISTS (SELECT 1 FROM clean_sales s WHERE s.customer_id = c.customer_id)""",
        "receipt_totals": f"""WITH {C}
SELECT transaction_id,
       CASE WHEN count(customer_id) = count(*) AND min(customer_id) = max(customer_id) THEN min(customer_id) END AS customer_id,
       min(transaction_date) AS sale_date, count(*) AS lines, count(DISTINCT product_id) AS products,
       sum(quantity_purchased)::BIGINT AS units, sum(revenue)::DOUBLE AS amount
FROM clean_sales GROUP BY transaction_id""",
    }


DUCKDB_SQL = _sql()
