"""Sales feed housekeeping: repeated deliveries, defects, late lines.

The feed delivers some sale lines twice: exact copies, or again later with a
newer ``loaded_at``.  A sale line is identified by its six non-time columns
(``SALE_LINE_KEY``), NULLs equal to each other, which is exactly how
``groupBy`` groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first, utc_date
from ..functions.numbers import round_money
from ..sources.tables import SALE_LINE_KEY
from .cleaning import find_sigma_outliers, sigma_outlier_flag


def deduplicate_sales_feed(feed: DataFrame) -> DataFrame:
    """One row per sale line, with its earliest ``loaded_at`` and number of copies."""
    return feed.groupBy(*SALE_LINE_KEY).agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def feed_lines(feed: DataFrame) -> DataFrame:
    """Distinct sale lines with a parseable date, at their earliest landing time.

    Adds ``sale_date`` (parsed) and ``amount = quantity * price`` (exact).
    """
    lines = deduplicate_sales_feed(feed)
    return lines.select(
        *SALE_LINE_KEY,
        "loaded_at",
        parse_day_first("transaction_date").alias("sale_date"),
        (F.col("quantity_purchased").cast("decimal(10,0)") * F.col("price"))
        .cast("decimal(23,2)").alias("amount"),
    ).filter(F.col("sale_date").isNotNull())


def late_arrivals(feed: DataFrame, max_days: int = 2) -> DataFrame:
    """Feed lines that landed more than ``max_days`` UTC days after the sale day.

    Every delivery is checked, repeats included; lines without a parseable
    date are not returned.
    """
    sale_date = parse_day_first("transaction_date")
    lagged = feed.select(
        "transaction_id", "customer_id", "product_id",
        sale_date.alias("sale_date"), "loaded_at",
        F.datediff(utc_date("loaded_at"), sale_date).alias("lag_days"),
    )
    return lagged.filter(F.col("sale_date").isNotNull() & (F.col("lag_days") > max_days))


def quarantine_reason(feed: DataFrame) -> DataFrame:
    """The feed with ``reason``: the first failed check, or NULL for a valid line.

    Checks in order: a date that does not parse, a quantity that is NULL or
    below 1, a missing price, a missing customer.
    """
    reason = (
        F.when(parse_day_first("transaction_date").isNull(), "bad_date")
        .when(F.coalesce(F.col("quantity_purchased") < 1, F.lit(True)), "bad_quantity")
        .when(F.col("price").isNull(), "missing_price")
        .when(F.col("customer_id").isNull(), "missing_customer")
    )
    return feed.withColumn("reason", reason)


def unmatched_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean sale lines whose customer or product has no row in its table.

    Only the key columns of the dimensions are read; Spark broadcasts them
    when their measured size allows and shuffles otherwise.
    """
    cust = customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    prod = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    joined = sales.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    flagged = joined.select(
        *sales.columns,
        F.col("_c").isNull().alias("missing_customer"),
        F.col("_p").isNull().alias("missing_product"),
    )
    return flagged.filter(F.col("missing_customer") | F.col("missing_product"))


def sales_feed_quality_report(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row counting the feed's defects; a line may count under several headings."""
    cust = customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    prod = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    outlier = sigma_outlier_flag(feed)
    flagged = feed.join(cust, "customer_id", "left").join(prod, "product_id", "left")

    def count_if(cond):
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")

    totals = flagged.agg(
        F.count(F.lit(1)).alias("total_lines"),
        count_if(F.col("customer_id").isNull()).alias("null_customer"),
        count_if(F.col("customer_id").isNotNull() & F.col("_c").isNull()).alias("unknown_customer"),
        count_if(F.col("_p").isNull()).alias("unknown_product"),
        count_if(F.col("quantity_purchased").isNull() | (F.col("quantity_purchased") < 1)).alias("bad_quantity"),
        count_if(F.col("price").isNull()).alias("null_price"),
        count_if(outlier).alias("price_outlier_lines"),
        count_if(parse_day_first("transaction_date").isNull()).alias("unparsed_date"),
    )
    distinct_rows = feed.distinct().agg(F.count(F.lit(1))).scalar()
    return totals.select(
        "total_lines",
        (F.col("total_lines") - distinct_rows).alias("repeated_lines"),
        "null_customer", "unknown_customer", "unknown_product",
        "bad_quantity", "null_price", "price_outlier_lines", "unparsed_date",
    )


def month_close_restatement(feed: DataFrame, grace_days: int = 3) -> DataFrame:
    """Revenue per sale month as known at month close against its final value.

    A month closes at the end of the UTC day ``grace_days`` after its last
    day.  Repeated deliveries count once, at their earliest landing time.
    """
    lines = feed_lines(feed)
    close_day = F.date_add(F.last_day("sale_date"), grace_days)
    on_time = utc_date("loaded_at") <= close_day
    amount = F.col("amount")
    monthly = lines.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(
        F.coalesce(F.sum(F.when(on_time, amount)), F.lit(0)).alias("_at_close"),
        F.coalesce(F.sum(amount), F.lit(0)).alias("_final"),
        F.count_if(~on_time).cast("bigint").alias("late_lines"),
    )
    return monthly.select(
        "year", "month",
        round_money("_at_close").alias("revenue_at_close"),
        round_money("_final").alias("final_revenue"),
        round_money(F.col("_final") - F.col("_at_close")).alias("restated_revenue"),
        "late_lines",
    )


def on_time_daily_revenue(feed: DataFrame, max_days: int = 3) -> DataFrame:
    """Daily revenue of lines that landed within ``max_days`` of the sale day.

    Each sale line counts once, judged by its earliest delivery.  Batch form
    of the streaming job in ``tillwise.streaming``.
    """
    lines = feed_lines(feed)
    on_time = F.datediff(utc_date("loaded_at"), F.col("sale_date")) <= max_days
    daily = lines.groupBy("sale_date").agg(
        F.count_if(on_time).cast("bigint").alias("on_time_lines"),
        F.coalesce(F.sum(F.when(on_time, F.col("amount"))), F.lit(0)).alias("_rev"),
        F.count_if(~on_time).cast("bigint").alias("late_lines"),
    )
    return daily.select("sale_date", "on_time_lines", round_money("_rev").alias("on_time_revenue"), "late_lines")


__all__ = [
    "deduplicate_sales_feed", "feed_lines", "late_arrivals", "quarantine_reason",
    "unmatched_sales", "sales_feed_quality_report", "month_close_restatement",
    "on_time_daily_revenue", "find_sigma_outliers",
]


# DuckDB SQL for the feed housekeeping jobs, over the raw tables.
def _sql():
    from ..functions.dates import parse_day_first_sql
    from .cleaning import CLEAN_CTES_SQL as C

    key = "transaction_id, customer_id, product_id, quantity_purchased, transaction_date, price"
    sale = parse_day_first_sql("transaction_date")
    utc_day = "(to_timestamp(epoch_us(loaded_at) // 86400000000 * 86400)::DATE)"
    lines = f"""l AS (SELECT {key}, min(loaded_at) AS loaded_at FROM shop_sales_feed GROUP BY ALL),
d AS (SELECT *, {sale} AS sale_date, (quantity_purchased * price)::DECIMAL(23,2) AS amount,
        to_timestamp(epoch_us(loaded_at) // 86400000000 * 86400)::DATE AS load_day FROM l)"""
    return {
        "deduplicate_sales_feed": f"""
SELECT {key}, min(loaded_at) AS loaded_at, count(*) AS copies FROM shop_sales_feed GROUP BY ALL""",
        "late_arrivals": f"""
SELECT * FROM (SELECT transaction_id, customer_id, product_id, {sale} AS sale_date, loaded_at,
         datediff('day', {sale}, {utc_day})::INT AS lag_days FROM shop_sales_feed)
WHERE sale_date IS NOT NULL AND lag_days > 2""",
        "quarantine_invalid_sales": f"""
SELECT * FROM (SELECT *, CASE WHEN {sale} IS NULL THEN 'bad_date'
    WHEN quantity_purchased IS NULL OR quantity_purchased < 1 THEN 'bad_quantity'
    WHEN price IS NULL THEN 'missing_price'
    WHEN customer_id IS NULL THEN 'missing_customer' END AS reason FROM shop_sales_feed)
WHERE reason IS NOT NULL""",
        "unmatched_sales": f"""WITH {C}
SELECT s.*, s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customer_id FROM shop_customers) AS missing_customer,
       s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM shop_products) AS missing_product
FROM clean_sales s
WHERE s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customer_id FROM shop_customers)
   OR s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM shop_products)""",
        "sales_feed_quality_report": f"""WITH {C}
SELECT count(*) AS total_lines,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_sales_feed)) AS repeated_lines,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
  count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)) AS unknown_customer,
  count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products)) AS unknown_product,
  count(*) FILTER (WHERE quantity_purchased IS NULL OR quantity_purchased < 1) AS bad_quantity,
  count(*) FILTER (WHERE price IS NULL) AS null_price,
  count(*) FILTER (WHERE price::DOUBLE < (SELECT m - 3 * sd FROM price_stats)
                      OR price::DOUBLE > (SELECT m + 3 * sd FROM price_stats)) AS price_outlier_lines,
  count(*) FILTER (WHERE {sale} IS NULL) AS unparsed_date
FROM shop_sales_feed""",
        "month_close_restatement": f"""WITH {lines}
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
  coalesce(sum(amount) FILTER (WHERE load_day <= last_day(sale_date) + 3), 0)::DOUBLE AS revenue_at_close,
  coalesce(sum(amount), 0)::DOUBLE AS final_revenue,
  (coalesce(sum(amount), 0) - coalesce(sum(amount) FILTER (WHERE load_day <= last_day(sale_date) + 3), 0))::DOUBLE AS restated_revenue,
  count(*) FILTER (WHERE load_day > last_day(sale_date) + 3) AS late_lines
FROM d WHERE sale_date IS NOT NULL GROUP BY ALL""",
        "on_time_daily_revenue": f"""WITH {lines}
SELECT sale_date, count(*) FILTER (WHERE load_day <= sale_date + 3) AS on_time_lines,
  coalesce(sum(amount) FILTER (WHERE load_day <= sale_date + 3), 0)::DOUBLE AS on_time_revenue,
  count(*) FILTER (WHERE load_day > sale_date + 3) AS late_lines
FROM d WHERE sale_date IS NOT NULL GROUP BY ALL""",
        "merge_feed_by_load_day": f"""
SELECT {key}, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT loaded_at) AS deliveries
FROM shop_sales_feed GROUP BY ALL""",
    }


DUCKDB_SQL = _sql()


def _stream_sql():
    from ..functions.dates import parse_day_first_sql

    key = "transaction_id, customer_id, product_id, quantity_purchased, transaction_date, price"
    sale = parse_day_first_sql("transaction_date")
    return {
        "stream_ingest_sales": f"""
SELECT transaction_id, customer_id, product_id, quantity_purchased, {sale} AS sale_date, price,
       (quantity_purchased * price)::DECIMAL(23,2) AS revenue, min(loaded_at) AS loaded_at
FROM shop_sales_feed GROUP BY {key}""",
        "stream_monthly_revenue": f"""
WITH l AS (SELECT DISTINCT {key}, {sale} AS sale_date FROM shop_sales_feed)
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, count(*) AS lines,
       count(DISTINCT customer_id) AS buyers, sum(quantity_purchased * price)::DOUBLE AS revenue
FROM l WHERE sale_date IS NOT NULL GROUP BY ALL""",
        "stream_customer_transaction_counts": f"""
SELECT customer_id, count(DISTINCT ({key})) AS transaction_count, max(loaded_at) AS last_loaded_at
FROM shop_sales_feed GROUP BY customer_id""",
    }


DUCKDB_SQL.update(_stream_sql())
DUCKDB_SQL["stream_on_time_daily_revenue"] = DUCKDB_SQL["on_time_daily_revenue"]
