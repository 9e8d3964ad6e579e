"""Whole jobs that read raw tables and keep their results as tables.

Every table is written with ``sources.sinks.write_table``: a new complete
version is committed only after all its files are written, so a job stopped
part-way leaves the previous version current and a rerun commits the same
rows again.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ..functions.dates import utc_date
from ..operators import cleaning, customers as cust, dashboard, feed as feedops
from ..operators import products as prod, revenue, rfm, cohorts, returns as returns_desk
from ..session import fresh_path, shared_dir
from ..sources.sinks import OwnTable, read_table, stored, write_and_read, write_table
from ..sources.tables import SALE_LINE_KEY


def clean_customers_table(customers: DataFrame, out_path: str) -> DataFrame:
    """Clean the customer register and keep it as a table; returns the table."""
    return write_and_read(cleaning.clean_customers(customers), out_path)


def clean_sales_table(feed: DataFrame, out_path: str) -> DataFrame:
    """Clean the sales feed and keep it as a table; returns the table."""
    return write_and_read(cleaning.clean_sales(feed), out_path)


def deduplicated_feed_table(feed: DataFrame, out_path: str) -> DataFrame:
    """Collapse repeated deliveries and keep the result as a table."""
    return write_and_read(feedops.deduplicate_sales_feed(feed), out_path)


def write_sales_partitioned(sales: DataFrame, out_path: str) -> DataFrame:
    """Keep clean sales partitioned by sale year and month; returns the table read back.

    Readers that filter on ``sale_year``/``sale_month`` list only the matching
    folders.  Lines without a date land in the NULL partition.  Large months
    are split over several tasks and files.
    """
    laid_out = sales.withColumns({
        "sale_year": F.year("transaction_date"),
        "sale_month": F.month("transaction_date"),
    }).hint("rebalance", "sale_year", "sale_month")
    return write_and_read(laid_out, out_path, partition_by=("sale_year", "sale_month"))


def unmatched_sales_table(sales: DataFrame, customers: DataFrame, products: DataFrame, out_path: str) -> DataFrame:
    """Set aside the clean lines that no report join can match, as a quarantine table."""
    return write_and_read(feedops.unmatched_sales(sales, customers, products), out_path)


def quarantine_invalid_sales(feed: DataFrame, quarantine_path: str, valid_path: str) -> DataFrame:
    """Split the feed into unusable lines (with a reason) and valid lines.

    Both parts are written; the quarantined lines are returned.  Valid plus
    quarantined lines equal the feed.
    """
    checked = feedops.quarantine_reason(feed)
    write_table(checked.filter(F.col("reason").isNull()).drop("reason"), valid_path)
    return write_and_read(checked.filter(F.col("reason").isNotNull()), quarantine_path)


def reconcile_returns(returns: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Match every logged return to its sale; returns one row per return with its status.

    ``out_dir`` gets two tables: ``matched``, which refunds are reported from,
    and ``set_aside`` with the other returns and the reason for each.
    """
    path = fresh_path(returns.sparkSession, "reconciled_returns")
    returns_desk.reconcile_returns(returns, feed).write.parquet(path)
    checked = returns.sparkSession.read.parquet(path)
    matched = F.col("status") == returns_desk.MATCHED
    write_table(checked.filter(matched), posixpath.join(out_dir, "matched"))
    write_table(checked.filter(~matched), posixpath.join(out_dir, "set_aside"))
    return checked


def purge_inactive_customers(customers: DataFrame, feed: DataFrame, out_dir: str,
                             as_of: str = "2024-12-31", keep_days: int = 730) -> DataFrame:
    """Keep clean ``customers`` and ``sales`` tables without customers who were inactive for ``keep_days``.

    A customer is active who joined or bought on or after the day ``keep_days``
    before ``as_of``; missing dates show no activity.  The others lose their
    row in ``customers``, and their sale lines stay without a customer.  Both
    tables are first written in full and then replaced; the files that held
    erased ids are removed.  Returns per table the rows before and after, and
    the rows removed or changed.
    """
    spark = customers.sparkSession
    tables = [OwnTable(spark, posixpath.join(out_dir, name)) for name in ("customers", "sales")]
    register = tables[0].write(cleaning.clean_customers(customers))
    sales = tables[1].write(cleaning.clean_sales(feed))
    limit = F.lit(dt.date.fromisoformat(as_of) - dt.timedelta(days=keep_days))
    seen = register.select("customer_id", F.col("join_date").alias("day")).unionByName(
        sales.select("customer_id", F.col("transaction_date").alias("day")))
    path = fresh_path(spark, "active_customers")
    seen.filter(F.col("day") >= limit).select("customer_id").distinct().write.parquet(path)
    active = spark.read.parquet(path)

    def counts(df: DataFrame) -> tuple[int, int]:
        return tuple(df.agg(F.count(F.lit(1)), F.count("customer_id")).first())

    before = [counts(register), counts(sales)]
    known = active.withColumn("active", F.lit(True))
    unlinked = sales.join(known, "customer_id", "left").withColumn("customer_id", F.when(F.col("active"), F.col("customer_id")))
    after = [counts(tables[0].write(register.join(active, "customer_id", "left_semi").select(register.columns))),
             counts(tables[1].write(unlinked.select(sales.columns)))]
    return spark.createDataFrame(
        [(name, rows, ids - ids_left, rows_left)
         for name, (rows, ids), (rows_left, ids_left) in zip(("customers", "sales"), before, after)],
        "table_name string, rows_before bigint, rows_changed bigint, rows_after bigint",
    )


def clean_retail_tables(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    feed: DataFrame,
    out_dir: str,
) -> DataFrame:
    """The cleaning job: write clean ``customers``, ``products`` and ``sales`` tables.

    Returns one row per table with rows read, written and removed.
    """
    jobs = (
        ("customers", customers, cleaning.clean_customers(customers)),
        ("products", products, products),
        ("sales", feed, cleaning.clean_sales(feed)),
    )
    rows = []
    for name, source, cleaned in jobs:
        written = write_and_read(cleaned, posixpath.join(out_dir, name))
        rows.append((name, source.count(), written.count()))
    counts = spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")
    return counts.withColumn("rows_removed", F.col("rows_read") - F.col("rows_written"))


def read_clean_tables(spark: SparkSession, clean_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The clean customer, product and sales tables written by ``clean_retail_tables``."""
    return tuple(read_table(spark, posixpath.join(clean_dir, n)) for n in ("customers", "products", "sales"))


def standard_reports(customers: DataFrame, products: DataFrame, sales: DataFrame) -> dict[str, DataFrame]:
    """The eighteen standard reports over clean tables, with default parameters."""
    return {
        "sold_product_catalog": prod.sold_product_catalog(products, sales),
        "customers_by_location": cust.customers_by_location(customers),
        "category_performance": prod.category_performance(products, sales),
        "customer_acquisition": cust.customer_acquisition(customers),
        "category_average_price": prod.category_average_price(products),
        "low_stock_products": prod.low_stock_products(products),
        "customer_transaction_counts": cust.customer_transaction_counts(sales),
        "product_revenue": prod.product_revenue(sales),
        "top_customers_by_month": cust.top_customers_by_month(sales),
        "inventory_risk": prod.inventory_risk(products, sales),
        "monthly_revenue_growth": revenue.monthly_revenue_growth(sales),
        "top_customers_by_location": cust.top_customers_by_location(sales, customers),
        "location_gender_breakdown": cust.location_gender_breakdown(sales, customers),
        "product_contribution": prod.product_contribution(products, sales),
        "rfm_segments": rfm.rfm_segments(sales),
        "cohort_retention": cohorts.cohort_retention(sales),
        "repeat_purchase_rate": dashboard.repeat_purchase_rate(sales),
        "executive_dashboard": dashboard.executive_dashboard(sales, customers, products),
    }


def retail_report_run(spark: SparkSession, clean_dir: str, out_dir: str) -> DataFrame:
    """The reporting job: run every standard report and write each to its own folder.

    Returns one row per report with the number of rows written.
    """
    customers, products, sales = read_clean_tables(spark, clean_dir)
    rows = []
    for name, report in standard_reports(customers, products, sales).items():
        written = write_and_read(report, posixpath.join(out_dir, name))
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "report string, rows bigint")


def merge_feed_by_load_day(
    spark: SparkSession,
    feed: DataFrame,
    target_path: str,
    max_days: int | None = None,
    days_per_commit: int = 90,
) -> DataFrame:
    """Merge the feed into a sale-line table, one UTC load day after another.

    Returns one row per sale line with its first and last landing time and
    the number of distinct deliveries.  ``target_path`` holds one folder of
    deliveries per load day, and a merge only adds what a day still lacks.  So
    merging again changes nothing, lines that land later on a merged day are
    added, and a rerun after a stop goes on with the oldest unmerged day.  A
    first load commits ``days_per_commit`` days at a time.  ``max_days``
    limits how many days one call merges (all by default).

    New deliveries are laid out by load day once, which brings repeats
    together and lets every commit write its days without another exchange.
    """
    shared_dir(spark)
    landed = feed.select(*SALE_LINE_KEY, "loaded_at", utc_date("loaded_at").alias("load_day"))
    deliveries = landed.repartitionByRange("load_day", "loaded_at", *SALE_LINE_KEY).distinct()
    merged = _merged_deliveries(spark, target_path, deliveries.schema)
    if merged is not None:
        same = [deliveries[c].eqNullSafe(merged[c]) for c in deliveries.columns]
        deliveries = deliveries.join(merged, same, "left_anti")
    deliveries = stored(deliveries, "deliveries")
    days = [row.load_day for row in deliveries.select("load_day").distinct().orderBy("load_day").collect()][:max_days]
    for at in range(0, len(days), days_per_commit):
        batch = deliveries.filter(F.col("load_day").between(days[at], days[at:at + days_per_commit][-1]))
        batch.write.partitionBy("load_day").mode("append").parquet(target_path)
    merged = _merged_deliveries(spark, target_path, deliveries.schema)
    return (deliveries if merged is None else merged).repartition(*SALE_LINE_KEY).groupBy(*SALE_LINE_KEY).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct("loaded_at").alias("deliveries"),
    )


def _merged_deliveries(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """What earlier merges wrote, or None before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None
