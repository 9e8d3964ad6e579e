"""Streams restarted part-way give the same tables as one batch pass."""

import os

import pytest
from pyspark.sql import functions as F

from tillwise.functions.dates import utc_date
from tillwise.operators import feed as feedops
from tillwise.plans import from_tables, jobs
from tillwise.sources.tables import SALE_LINE_KEY, read_sales_feed
from tillwise.streaming import feed as streams


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return read_sales_feed(spark, os.path.join(data_root, "sf0.001"))


def _land(feed, folder, months):
    """Write the feed lines that landed in the given months as one file per month."""
    month = F.date_format(utc_date("loaded_at"), "yyyy-MM")
    for m in months:
        feed.filter(month == m).coalesce(1).write.mode("append").parquet(folder)


def _months(feed):
    month = F.date_format(utc_date("loaded_at"), "yyyy-MM")
    return sorted(r[0] for r in feed.select(month).distinct().collect())


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ingest_survives_restart(spark, feed, scratch):
    landing = os.path.join(scratch, "landing")
    months = _months(feed)
    half = len(months) // 2
    source = streams.FeedSource(landing, files_per_batch=2)
    _land(feed, landing, months[:half])
    streams.stream_ingest_sales(spark, source, os.path.join(scratch, "out"))
    _land(feed, landing, months[half:])
    final = streams.stream_ingest_sales(spark, source, os.path.join(scratch, "out"))
    want = feedops.feed_lines(feed).select(
        "transaction_id", "customer_id", "product_id", "quantity_purchased", "sale_date", "price",
        F.col("amount").alias("revenue"), "loaded_at",
    )
    all_lines = feedops.deduplicate_sales_feed(feed)
    assert final.count() == all_lines.count()
    assert _sorted(final.filter(F.col("sale_date").isNotNull())) == _sorted(want)


def test_running_counts_survive_restart(spark, feed, scratch):
    landing = os.path.join(scratch, "landing")
    months = _months(feed)
    source = streams.FeedSource(landing, files_per_batch=3)
    _land(feed, landing, months[:5])
    streams.stream_customer_transaction_counts(spark, source, os.path.join(scratch, "out"))
    _land(feed, landing, months[5:])
    got = streams.stream_customer_transaction_counts(spark, source, os.path.join(scratch, "out"))
    want = feed.groupBy("customer_id").agg(
        F.count_distinct(F.struct(*SALE_LINE_KEY)).alias("transaction_count"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    assert _sorted(got) == _sorted(want)


def test_monthly_revenue_stream_matches_batch(spark, feed, scratch):
    landing = os.path.join(scratch, "landing")
    _land(feed, landing, _months(feed))
    source = streams.FeedSource(landing, files_per_batch=4)
    got = streams.stream_monthly_revenue(spark, source, os.path.join(scratch, "out"))
    lines = feedops.feed_lines(feed)
    want = lines.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("buyers"),
        F.round(F.sum("amount"), 2).cast("double").alias("revenue"),
    )
    assert _sorted(got) == _sorted(want)


def test_on_time_stream_matches_batch(spark, feed, scratch):
    landing = os.path.join(scratch, "landing")
    _land(feed, landing, _months(feed))
    source = streams.FeedSource(landing, files_per_batch=4)
    got = streams.stream_on_time_daily_revenue(spark, source, os.path.join(scratch, "out"))
    assert _sorted(got) == _sorted(feedops.on_time_daily_revenue(feed))


def test_merge_by_load_day_resumes_and_is_idempotent(spark, feed, scratch):
    target = os.path.join(scratch, "merged")
    jobs.merge_feed_by_load_day(spark, feed, target, max_days=3)
    jobs.merge_feed_by_load_day(spark, feed, target, max_days=40)
    final = jobs.merge_feed_by_load_day(spark, feed, target)
    again = jobs.merge_feed_by_load_day(spark, feed, target)
    want = feed.groupBy(*SALE_LINE_KEY).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct("loaded_at").alias("deliveries"),
    )
    assert _sorted(final) == _sorted(want)
    assert _sorted(again) == _sorted(want)


def test_merge_takes_lines_that_land_later_on_a_merged_day(spark, feed, scratch):
    target = os.path.join(scratch, "merged")
    hours = feed.filter(F.hour("loaded_at") < 12)
    jobs.merge_feed_by_load_day(spark, hours, target)
    got = jobs.merge_feed_by_load_day(spark, feed, target)
    whole = jobs.merge_feed_by_load_day(spark, feed, os.path.join(scratch, "whole"))
    assert hours.count() < feed.count()
    assert _sorted(got) == _sorted(whole)


def test_on_time_stream_keeps_lines_behind_a_future_date(spark, feed, scratch):
    """The first line, dated far ahead, is made up; files then land newest month first."""
    landing = os.path.join(scratch, "landing")
    ahead = feed.limit(1).withColumn("transaction_date", F.lit("01/01/60"))
    ahead.coalesce(1).write.mode("append").parquet(landing)
    _land(feed, landing, _months(feed)[::-1])
    source = streams.FeedSource(landing, files_per_batch=4)
    got = streams.stream_on_time_daily_revenue(spark, source, os.path.join(scratch, "out"))
    assert _sorted(got) == _sorted(feedops.on_time_daily_revenue(feed.union(ahead)))


def test_streams_read_a_file_and_a_folder_alike(spark, feed, data_root, scratch):
    folder = os.path.join(scratch, "tables")
    feed.repartition(3).write.parquet(os.path.join(folder, "shop_sales_feed.parquet"))
    results = []
    for tables in (os.path.join(data_root, "sf0.001"), folder):
        source = from_tables._feed_source(tables)
        out = os.path.join(scratch, "ingest", str(len(results)))
        results.append(_sorted(streams.stream_ingest_sales(spark, source, out)))
    assert results[0] == results[1] and results[0]


def test_a_large_month_is_written_by_several_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        month = spark.range(200_000).select("id", F.rand(1).alias("x"), F.to_date(F.lit("2024-05-01")).alias("transaction_date"))
        table = jobs.write_sales_partitioned(month, os.path.join(scratch, "sales"))
        assert len(table.inputFiles()) > 1 and table.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
