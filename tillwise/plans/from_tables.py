"""Entry points that start from a folder of raw tables.

Each function takes a session and the folder holding ``shop_customers``,
``shop_products`` and ``shop_sales_feed`` and returns the job's result as a
DataFrame.  Reports read the raw tables and clean them on the fly; jobs
that keep tables write them below the cluster's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, baskets, cleaning, cohorts, dashboard, feed as feedops, models
from ..operators import customers as cust, products as prod, revenue, rfm
from ..operators import campaigns, drivers, margins, marts, purchasing, recommendations, returns as returns_desk
from ..session import work_path
from ..sources.sinks import write_and_read
from ..sources.tables import read_costs, read_customers, read_products, read_returns, read_sales_feed
from ..functions.dates import parse_day_first
from ..streaming import feed as stream_jobs
from ..streaming.feed import FeedSource
from ..streaming.refresh import refresh_sales
from . import jobs


def _source_dir(spark: SparkSession, d: str, *job: str) -> str:
    """Working folder of an incremental job, one per source folder.

    Incremental jobs remember how far they got; keying their folder by the
    source keeps the progress of two different feeds apart.
    """
    tag = hashlib.sha1(d.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, *job, tag)


def _clean(spark: SparkSession, tables_dir: str):
    customers = cleaning.clean_customers(read_customers(spark, tables_dir))
    products = read_products(spark, tables_dir)
    sales = cleaning.clean_sales(read_sales_feed(spark, tables_dir))
    return customers, products, sales


def _sales(spark, d):
    return cleaning.clean_sales(read_sales_feed(spark, d))


def _customers(spark, d):
    return cleaning.clean_customers(read_customers(spark, d))


# --- raw tables and table changes -------------------------------------------

def scan_sales_feed(spark: SparkSession, d: str) -> DataFrame:
    return read_sales_feed(spark, d)


def delete_where_condition(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.delete_where(read_sales_feed(spark, d), F.col("quantity_purchased") < 1)


def add_typed_column(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.add_column(_customers(spark, d), "join_date_new", "date")


def drop_table_column(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.drop_column(_customers(spark, d), "join_date")


def parse_date_text(spark: SparkSession, d: str) -> DataFrame:
    texts = (
        read_customers(spark, d).select(F.col("join_date").alias("raw_text"))
        .unionByName(read_sales_feed(spark, d).select(F.col("transaction_date").alias("raw_text")))
        .where(F.col("raw_text").isNotNull())
        .distinct()
    )
    return texts.select("raw_text", parse_day_first("raw_text").alias("parsed"))


def label_blank_locations(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.label_blank_locations(read_customers(spark, d))


# --- cleaning ---------------------------------------------------------------

def age_quartile_bounds(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.quartile_bounds(read_customers(spark, d), "age")


def price_outliers(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.find_sigma_outliers(read_sales_feed(spark, d), "price", 3.0)


def clean_customers(spark: SparkSession, d: str) -> DataFrame:
    return jobs.clean_customers_table(read_customers(spark, d), work_path(spark, "clean_customers"))


def clean_sales(spark: SparkSession, d: str) -> DataFrame:
    return jobs.clean_sales_table(read_sales_feed(spark, d), work_path(spark, "clean_sales"))


def clean_retail_tables(spark: SparkSession, d: str) -> DataFrame:
    return jobs.clean_retail_tables(
        spark, read_customers(spark, d), read_products(spark, d), read_sales_feed(spark, d),
        work_path(spark, "clean"),
    )


def purge_inactive_customers(spark: SparkSession, d: str) -> DataFrame:
    return jobs.purge_inactive_customers(read_customers(spark, d), read_sales_feed(spark, d), work_path(spark, "retained"))


def retail_report_run(spark: SparkSession, d: str) -> DataFrame:
    clean_dir = work_path(spark, "clean")
    jobs.clean_retail_tables(
        spark, read_customers(spark, d), read_products(spark, d), read_sales_feed(spark, d), clean_dir
    )
    return jobs.retail_report_run(spark, clean_dir, work_path(spark, "reports"))


def write_sales_partitioned(spark: SparkSession, d: str) -> DataFrame:
    return jobs.write_sales_partitioned(_sales(spark, d), work_path(spark, "sales_by_month"))


def deduplicate_sales_feed(spark: SparkSession, d: str) -> DataFrame:
    return jobs.deduplicated_feed_table(read_sales_feed(spark, d), work_path(spark, "sales_lines"))


def unmatched_sales(spark: SparkSession, d: str) -> DataFrame:
    return jobs.unmatched_sales_table(
        _sales(spark, d), read_customers(spark, d), read_products(spark, d),
        work_path(spark, "unmatched_sales"),
    )


def quarantine_invalid_sales(spark: SparkSession, d: str) -> DataFrame:
    return jobs.quarantine_invalid_sales(
        read_sales_feed(spark, d), work_path(spark, "quarantine"), work_path(spark, "valid_sales")
    )


def merge_feed_by_load_day(spark: SparkSession, d: str) -> DataFrame:
    target = _source_dir(spark, d, "merged_sale_lines")
    return jobs.merge_feed_by_load_day(spark, read_sales_feed(spark, d), target)


def sales_feed_quality_report(spark: SparkSession, d: str) -> DataFrame:
    return feedops.sales_feed_quality_report(read_sales_feed(spark, d), read_customers(spark, d), read_products(spark, d))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return feedops.late_arrivals(read_sales_feed(spark, d))


def month_close_restatement(spark: SparkSession, d: str) -> DataFrame:
    return feedops.month_close_restatement(read_sales_feed(spark, d))


def on_time_daily_revenue(spark: SparkSession, d: str) -> DataFrame:
    return feedops.on_time_daily_revenue(read_sales_feed(spark, d))


# --- product reports --------------------------------------------------------

def sold_product_catalog(spark: SparkSession, d: str) -> DataFrame:
    return prod.sold_product_catalog(read_products(spark, d), _sales(spark, d))


def category_performance(spark: SparkSession, d: str) -> DataFrame:
    return prod.category_performance(read_products(spark, d), _sales(spark, d))


def category_average_price(spark: SparkSession, d: str) -> DataFrame:
    return prod.category_average_price(read_products(spark, d))


def low_stock_products(spark: SparkSession, d: str) -> DataFrame:
    return prod.low_stock_products(read_products(spark, d))


def product_revenue(spark: SparkSession, d: str) -> DataFrame:
    return prod.product_revenue(_sales(spark, d))


def inventory_risk(spark: SparkSession, d: str) -> DataFrame:
    return prod.inventory_risk(read_products(spark, d), _sales(spark, d))


def product_stock_cover(spark: SparkSession, d: str) -> DataFrame:
    return prod.product_stock_cover(read_products(spark, d), _sales(spark, d))


def product_contribution(spark: SparkSession, d: str) -> DataFrame:
    return prod.product_contribution(read_products(spark, d), _sales(spark, d))


def top_products_per_category(spark: SparkSession, d: str) -> DataFrame:
    return prod.top_products_per_category(read_products(spark, d), _sales(spark, d))


def category_revenue_by_month(spark: SparkSession, d: str) -> DataFrame:
    return prod.category_revenue_by_month(read_products(spark, d), _sales(spark, d))


def product_margin(spark: SparkSession, d: str) -> DataFrame:
    return margins.product_margin(read_products(spark, d), _sales(spark, d), read_costs(spark, d))


def product_recommendations(spark: SparkSession, d: str) -> DataFrame:
    return recommendations.product_recommendations(read_products(spark, d), _sales(spark, d))


def reorder_plan(spark: SparkSession, d: str) -> DataFrame:
    return purchasing.reorder_plan(read_products(spark, d), read_sales_feed(spark, d), read_costs(spark, d))


# --- tables for analysts ------------------------------------------------------

def sales_mart(spark: SparkSession, d: str) -> DataFrame:
    mart = marts.sales_mart(
        read_sales_feed(spark, d), read_products(spark, d), _customers(spark, d), read_costs(spark, d), read_returns(spark, d)
    )
    return write_and_read(mart, work_path(spark, "sales_mart"))


def sales_cube(spark: SparkSession, d: str) -> DataFrame:
    customers, products, sales = _clean(spark, d)
    return write_and_read(marts.sales_cube(sales, customers, products), work_path(spark, "sales_cube"))


# --- returns ----------------------------------------------------------------

def reconcile_returns(spark: SparkSession, d: str) -> DataFrame:
    return jobs.reconcile_returns(read_returns(spark, d), read_sales_feed(spark, d), work_path(spark, "returns"))


def product_return_rates(spark: SparkSession, d: str) -> DataFrame:
    return returns_desk.product_return_rates(read_products(spark, d), read_returns(spark, d), read_sales_feed(spark, d))


def net_revenue_by_month(spark: SparkSession, d: str) -> DataFrame:
    return returns_desk.net_revenue_by_month(_sales(spark, d), read_returns(spark, d))


# --- customer reports -------------------------------------------------------

def customers_by_location(spark: SparkSession, d: str) -> DataFrame:
    return cust.customers_by_location(_customers(spark, d))


def customer_acquisition(spark: SparkSession, d: str) -> DataFrame:
    return cust.customer_acquisition(_customers(spark, d))


def customer_transaction_counts(spark: SparkSession, d: str) -> DataFrame:
    return cust.customer_transaction_counts(_sales(spark, d))


def top_customers_by_month(spark: SparkSession, d: str) -> DataFrame:
    return cust.top_customers_by_month(_sales(spark, d))


def top_customers_by_location(spark: SparkSession, d: str) -> DataFrame:
    return cust.top_customers_by_location(_sales(spark, d), _customers(spark, d))


def location_gender_breakdown(spark: SparkSession, d: str) -> DataFrame:
    return cust.location_gender_breakdown(_sales(spark, d), _customers(spark, d))


def customer_spend_summary(spark: SparkSession, d: str) -> DataFrame:
    return cust.customer_spend_summary(_sales(spark, d))


def location_revenue_by_month(spark: SparkSession, d: str) -> DataFrame:
    return cust.location_revenue_by_month(_sales(spark, d), _customers(spark, d))


def join_to_first_purchase(spark: SparkSession, d: str) -> DataFrame:
    return cust.join_to_first_purchase(_customers(spark, d), _sales(spark, d))


def customers_without_purchases(spark: SparkSession, d: str) -> DataFrame:
    return cust.customers_without_purchases(_customers(spark, d), _sales(spark, d))


def receipt_totals(spark: SparkSession, d: str) -> DataFrame:
    return cust.receipt_totals(_sales(spark, d))


# --- revenue over time ------------------------------------------------------

def monthly_revenue_growth(spark: SparkSession, d: str) -> DataFrame:
    return revenue.monthly_revenue_growth(_sales(spark, d))


def monthly_revenue_growth_by_year(spark: SparkSession, d: str) -> DataFrame:
    return revenue.monthly_revenue_growth(_sales(spark, d), by_year=True)


def yearly_revenue(spark: SparkSession, d: str) -> DataFrame:
    return revenue.yearly_revenue(_sales(spark, d))


def monthly_active_customers(spark: SparkSession, d: str) -> DataFrame:
    return revenue.monthly_active_customers(_sales(spark, d))


def new_vs_returning_revenue(spark: SparkSession, d: str) -> DataFrame:
    return revenue.new_vs_returning_revenue(_sales(spark, d))


def cohort_retention(spark: SparkSession, d: str) -> DataFrame:
    return cohorts.cohort_retention(_sales(spark, d))


def cohort_revenue(spark: SparkSession, d: str) -> DataFrame:
    return cohorts.cohort_revenue(_sales(spark, d))


def revenue_change_drivers(spark: SparkSession, d: str) -> DataFrame:
    return drivers.revenue_change_drivers(read_products(spark, d), _sales(spark, d))


# --- RFM ----------------------------------------------------------------------

def rfm_segments(spark: SparkSession, d: str) -> DataFrame:
    return rfm.rfm_segments(_sales(spark, d))


def rfm_segment_summary(spark: SparkSession, d: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm.rfm_segments(_sales(spark, d)))


def rfm_score_codes(spark: SparkSession, d: str) -> DataFrame:
    return rfm.rfm_score_codes(rfm.rfm_segments(_sales(spark, d)))


def rfm_segment_migration(spark: SparkSession, d: str) -> DataFrame:
    return rfm.rfm_segment_migration(_sales(spark, d))


def winback_campaign(spark: SparkSession, d: str) -> DataFrame:
    customers, products, sales = _clean(spark, d)
    return campaigns.winback_campaign(sales, customers, products)


# --- headline figures -------------------------------------------------------

def repeat_purchase_rate(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.repeat_purchase_rate(_sales(spark, d))


def executive_dashboard(spark: SparkSession, d: str) -> DataFrame:
    customers, products, sales = _clean(spark, d)
    return dashboard.executive_dashboard(sales, customers, products)


# --- baskets, estimates and models ------------------------------------------

def product_co_purchase_pairs(spark: SparkSession, d: str) -> DataFrame:
    return baskets.product_co_purchase_pairs(_sales(spark, d))


def frequent_product_sets(spark: SparkSession, d: str) -> DataFrame:
    return baskets.frequent_product_sets(_sales(spark, d))


def approx_monthly_active_customers(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_monthly_active_customers(_sales(spark, d))


def approx_distinct_buyers_per_product(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_distinct_buyers_per_product(_sales(spark, d))


def approx_age_quartiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_age_quartiles(read_customers(spark, d))


def approx_spend_quintile_cuts(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_spend_quintile_cuts(_sales(spark, d))


def approx_top_products(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_top_products(_sales(spark, d))


def approx_rfm_scores(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_rfm_scores(_sales(spark, d))


def customer_rfm_clusters(spark: SparkSession, d: str) -> DataFrame:
    return models.customer_rfm_clusters(_sales(spark, d))


def repeat_purchase_propensity(spark: SparkSession, d: str) -> DataFrame:
    return models.repeat_purchase_propensity(_sales(spark, d), _customers(spark, d))


def category_revenue_forecast(spark: SparkSession, d: str) -> DataFrame:
    return models.category_revenue_forecast(read_products(spark, d), _sales(spark, d))


# --- streams ------------------------------------------------------------------

def _stream_dir(spark: SparkSession, d: str, job: str) -> str:
    return _source_dir(spark, d, "streams", job)


def _feed_source(d: str) -> FeedSource:
    """The feed as one file or as a folder of part files; a pattern matches either."""
    return FeedSource(folder=f"{d}/shop_sales_feed.parque[t]")


def stream_ingest_sales(spark: SparkSession, d: str) -> DataFrame:
    return stream_jobs.stream_ingest_sales(spark, _feed_source(d), _stream_dir(spark, d, "ingest"))


def stream_monthly_revenue(spark: SparkSession, d: str) -> DataFrame:
    return stream_jobs.stream_monthly_revenue(spark, _feed_source(d), _stream_dir(spark, d, "monthly"))


def stream_customer_transaction_counts(spark: SparkSession, d: str) -> DataFrame:
    return stream_jobs.stream_customer_transaction_counts(spark, _feed_source(d), _stream_dir(spark, d, "customers"))


def stream_on_time_daily_revenue(spark: SparkSession, d: str) -> DataFrame:
    return stream_jobs.stream_on_time_daily_revenue(spark, _feed_source(d), _stream_dir(spark, d, "on_time"))


def daily_sales_refresh(spark: SparkSession, d: str) -> DataFrame:
    return refresh_sales(spark, _feed_source(d), read_products(spark, d), _stream_dir(spark, d, "daily_refresh"))
