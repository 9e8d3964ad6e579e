"""The daily job that keeps the sales table and monthly revenue current.

Feed files land in a folder in any order.  Each run takes in the files it
hasn't seen, merges their lines into the months they touch, and recounts the
revenue of those months only.  The other months are neither read nor written.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first, utc_date
from ..functions.numbers import round_money
from ..sources.parts import commit_parts, read_parts, stage_parts
from ..sources.tables import SALE_LINE_KEY, SALES_FEED_SCHEMA
from .feed import FeedSource

#: The part of sale lines whose date can't be read.
UNDATED = "undated"

SALES_SCHEMA = ("transaction_id bigint, customer_id bigint, product_id bigint, quantity_purchased int, transaction_date string, "
                "price decimal(12,2), sale_date date, revenue decimal(23,2), loaded_at timestamp, sale_month string")
REVENUE_SCHEMA = "sale_month string, category string, revenue decimal(38,2)"
CHANGES_SCHEMA = "sale_month string, load_date date, delivered_lines bigint, new_lines bigint, revenue decimal(38,2)"
FILES_SCHEMA = "file string, content string, batch string"


def refresh_sales(spark: SparkSession, source: FeedSource, products: DataFrame, out_dir: str) -> DataFrame:
    """Take in what has landed, and return the log with one row per UTC load day.

    A sale line belongs to the load day of its earliest delivery.  Per load
    day the log has the lines delivered, the lines that were new, how many
    earlier months they restate, and the revenue they added, also as a running
    total.  Lines that land late for a day already taken in change its row.

    A run that was stopped goes on where it stopped.  A file whose rows are
    those of an earlier file is taken for a repeated one and skipped, whatever
    its name.  ``sales_table`` and ``monthly_category_revenue`` read the
    tables that the job keeps in ``out_dir``.
    """
    stream = source.read(spark).select("*", F.col("_metadata.file_path").alias("file"))
    query = (
        stream.writeStream.foreachBatch(lambda batch, number: _take_in(batch, number, products, out_dir))
        .option("checkpointLocation", posixpath.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _log(read_parts(spark, out_dir, "changes", CHANGES_SCHEMA))


def sales_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per sale line, with its sale month and earliest landing time."""
    return read_parts(spark, out_dir, "sales", SALES_SCHEMA)


def monthly_category_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Revenue per sale month and product category; products outside the catalogue have none."""
    return read_parts(spark, out_dir, "revenue", REVENUE_SCHEMA)


def _take_in(batch: DataFrame, number: int, products: DataFrame, out_dir: str) -> None:
    """Merge one batch of files; repeating it after a stop gives the same tables."""
    spark = batch.sparkSession
    files = stage_parts(_new_files(batch, read_parts(spark, out_dir, "files", FILES_SCHEMA, before=number), number), out_dir, "batch")
    taken = spark.read.schema(FILES_SCHEMA).parquet(files)
    sale_date = parse_day_first("transaction_date")
    lines = batch.join(taken.select("file"), "file", "left_semi").select(
        *SALE_LINE_KEY, sale_date.alias("sale_date"),
        (F.col("quantity_purchased").cast("decimal(10,0)") * F.col("price")).cast("decimal(23,2)").alias("revenue"),
        "loaded_at", F.coalesce(F.date_format(sale_date, "yyyy-MM"), F.lit(UNDATED)).alias("sale_month"),
    )
    months = [row.sale_month for row in lines.select("sale_month").distinct().collect()]
    if not months:
        return  # all files are repeated ones

    known = read_parts(spark, out_dir, "sales", SALES_SCHEMA, months, before=number)
    # the other columns follow from the key
    merged = known.unionByName(lines).groupBy(*SALE_LINE_KEY).agg(
        *(F.first(name).alias(name) for name in ("sale_date", "revenue")), F.min("loaded_at").alias("loaded_at"),
        F.first("sale_month").alias("sale_month"),
    )
    sales = stage_parts(merged, out_dir, "sale_month")
    current = spark.read.schema(SALES_SCHEMA).parquet(*(f"{sales}/_part={month}" for month in months))

    revenue = (
        current.filter(F.col("sale_date").isNotNull()).groupBy("sale_month", "product_id").agg(F.sum("revenue").alias("revenue"))
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("sale_month", "category").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    )
    dated = [month for month in months if month != UNDATED]

    day = utc_date("loaded_at").alias("load_date")
    before = read_parts(spark, out_dir, "changes", CHANGES_SCHEMA, months, before=number)
    delivered = (
        before.select("sale_month", "load_date", "delivered_lines")
        .unionByName(lines.groupBy("sale_month", day).agg(F.count(F.lit(1)).alias("delivered_lines")))
        .select("*", F.lit(0).cast("bigint").alias("new_lines"), F.lit(None).cast("decimal(38,2)").alias("revenue"))
    )
    added = current.groupBy("sale_month", day).agg(
        F.count(F.lit(1)).alias("new_lines"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    ).withColumn("delivered_lines", F.lit(0).cast("bigint"))
    changes = delivered.unionByName(added).groupBy("sale_month", "load_date").agg(
        F.sum("delivered_lines").alias("delivered_lines"), F.sum("new_lines").alias("new_lines"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    commit_parts(spark, out_dir, number, {
        "files": (files, [str(number)]),
        "sales": (sales, months),
        "revenue": (stage_parts(revenue, out_dir, "sale_month"), dated),
        "changes": (stage_parts(changes, out_dir, "sale_month"), months),
    })


def _new_files(batch: DataFrame, taken: DataFrame, number: int) -> DataFrame:
    """The files of a batch whose rows no earlier file has, by a checksum of the rows in any order."""
    columns = [field.name for field in SALES_FEED_SCHEMA.fields]
    missing = F.concat(*(F.col(name).isNull().cast("string") for name in columns))
    row = F.xxhash64(*columns, missing)
    contents = batch.groupBy("file").agg(
        F.concat_ws("/", F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).alias("content")
    )
    return (contents.groupBy("content").agg(F.min("file").alias("file"))
            .join(taken.select("content"), "content", "left_anti")
            .select("file", "content", F.lit(str(number)).alias("batch")))


def _log(changes: DataFrame) -> DataFrame:
    """One row per load day, from one row per load day and sale month."""
    restated = (F.col("new_lines") > 0) & (F.col("sale_month") != UNDATED) & (
        F.col("sale_month") < F.date_format("load_date", "yyyy-MM"))
    days = changes.groupBy("load_date").agg(
        F.sum("delivered_lines").alias("delivered_lines"), F.sum("new_lines").alias("new_lines"),
        F.count_if(restated).alias("restated_months"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("_added"),
    )
    to_date = F.sum("_added").over(Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select(
        "load_date", "delivered_lines", "new_lines", "restated_months",
        round_money("_added").alias("revenue_added"), round_money(to_date).alias("revenue_to_date"),
    )


# DuckDB SQL over the raw feed: the log as one recount of everything.
def _sql():
    from ..functions.dates import parse_day_first_sql

    key = "transaction_id, customer_id, product_id, quantity_purchased, transaction_date, price"
    day = "to_timestamp(epoch_us({}) // 86400000000 * 86400)::DATE"
    return {"daily_sales_refresh": f"""
WITH l AS (SELECT {key}, min(loaded_at) AS loaded_at, {parse_day_first_sql('transaction_date')} AS sale_date FROM shop_sales_feed GROUP BY ALL),
d AS (SELECT {day.format('loaded_at')} AS load_date, count(*) AS delivered_lines FROM shop_sales_feed GROUP BY ALL),
n AS (
  SELECT {day.format('loaded_at')} AS load_date, count(*) AS new_lines, coalesce(sum(quantity_purchased * price), 0) AS added,
    count(DISTINCT date_trunc('month', sale_date)) FILTER (date_trunc('month', sale_date) < date_trunc('month', {day.format('loaded_at')})) AS restated
  FROM l GROUP BY 1)
SELECT load_date, delivered_lines, coalesce(new_lines, 0) AS new_lines, coalesce(restated, 0) AS restated_months,
  coalesce(added, 0)::DOUBLE AS revenue_added, (sum(coalesce(added, 0)) OVER (ORDER BY load_date))::DOUBLE AS revenue_to_date
FROM d LEFT JOIN n USING (load_date)"""}


DUCKDB_SQL = _sql()
