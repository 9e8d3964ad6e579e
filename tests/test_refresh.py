"""The daily refresh over files that land late, twice, or after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from tillwise.functions.dates import utc_date
from tillwise.operators import feed as feedops
from tillwise.plans import from_tables
from tillwise.sources.tables import read_products, read_sales_feed
from tillwise.streaming import refresh
from tillwise.streaming.feed import FeedSource


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.fixture(scope="module")
def shop(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return read_sales_feed(spark, folder), read_products(spark, folder), rows(from_tables.daily_sales_refresh(spark, folder))


def check_tables(spark, feed, products, out):
    """Both tables equal a recount of the whole feed."""
    lines = feedops.feed_lines(feed)
    month = F.date_format("sale_date", "yyyy-MM")
    want = lines.join(products, "product_id", "left").groupBy(month, "category").agg(F.coalesce(F.sum("amount"), F.lit(0)))
    assert rows(refresh.monthly_category_revenue(spark, out)) == rows(want)
    key = [*feedops.SALE_LINE_KEY, "loaded_at"]
    assert rows(refresh.sales_table(spark, out).select(key)) == rows(feedops.deduplicate_sales_feed(feed).select(key))


def test_files_in_any_order_give_one_log(spark, shop, scratch):
    feed, products, want = shop
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    year = F.year(utc_date("loaded_at"))
    run = lambda: refresh.refresh_sales(spark, FeedSource(landing, files_per_batch=2), products, out)
    feed.filter(year == 2024).repartition(3).write.mode("append").parquet(landing)
    run()
    # earlier load days land after later ones
    feed.filter(year != 2024).repartition(2).write.mode("append").parquet(landing)
    assert rows(run()) == want
    check_tables(spark, feed, products, out)
    # the same rows land again under other names
    for file in spark.read.parquet(landing).inputFiles()[:2]:
        spark.read.parquet(file).coalesce(1).write.mode("append").parquet(landing)
    assert rows(run()) == want
    check_tables(spark, feed, products, out)


def test_a_stopped_batch_is_repeated_without_doubles(spark, shop, scratch, monkeypatch):
    feed, products, want = shop
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    feed.repartition(4).write.parquet(landing)
    commit, calls = refresh.commit_parts, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 3:
            commit(*args)
        if len(calls) in (2, 3):
            raise RuntimeError("stopped before or behind the commit")
        commit(*args)

    monkeypatch.setattr(refresh, "commit_parts", stop)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            refresh.refresh_sales(spark, FeedSource(landing, files_per_batch=1), products, out)
    assert rows(refresh.refresh_sales(spark, FeedSource(landing, files_per_batch=1), products, out)) == want
    check_tables(spark, feed, products, out)
