"""Orders, campaigns and analysts' tables, worked out by hand on made-up shops."""

import collections
import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwise.operators import campaigns, purchasing
from tillwise.operators.cleaning import clean_customers, clean_sales
from tillwise.plans import from_tables
from tillwise.sources.tables import COSTS_SCHEMA, PRODUCT_SCHEMA, SALES_FEED_SCHEMA

LOADED = dt.datetime(2024, 1, 1)


def money(text):
    return None if text is None else Decimal(text)


def feed_of(spark, lines):
    """Lines of receipt, customer, product, quantity, date and price."""
    return spark.createDataFrame([(*line[:5], money(line[5]), LOADED) for line in lines], SALES_FEED_SCHEMA)


def products_of(spark, stock):
    return spark.createDataFrame([(i, f"Product {i}", "Home", level, money("9.00")) for i, level in stock.items()], PRODUCT_SCHEMA)


def test_orders_fill_up_to_the_busiest_stretch(spark):
    feed = feed_of(spark, [
        (1, 1, 1, 4, "01/06/24", "1.00"), (2, 1, 1, 3, "30/06/24", "900.00"), (3, 1, 1, 5, "01/07/24", None),  # 30 days hold 4 + 3, then 3 + 5
        (3, 1, 1, 5, "01/07/24", None), (4, 1, 1, 90, "01/01/24", "1.00"), (5, 1, 1, 90, "01/01/25", "1.00"), (6, 1, 1, -9, "01/07/24", "1.00"),
        (7, 1, 2, 2, "02/01/24", "1.00"), (8, 1, 3, 2, "31/12/24", "1.00"), (9, 1, 4, 2, "31/12/24", "1.00"), (10, 1, 5, 2, "??", "1.00")])
    costs = spark.createDataFrame([
        (1, 1, dt.date(2024, 1, 1), money("2.50")), (2, 1, dt.date(2025, 1, 1), money("9.00")), (3, 3, dt.date(2020, 1, 1), money("1.00"))], COSTS_SCHEMA)
    plan = purchasing.reorder_plan(products_of(spark, {1: 1, 2: 0, 3: None, 4: 2, 5: 0}), feed, costs)
    assert sorted(tuple(row) for row in plan.collect()) == [
        (1, "Home", 1, 8, 7, money("2.50"), money("17.50")), (2, "Home", 0, 2, 2, None, None), (3, "Home", None, 2, None, money("1.00"), None)]
    with pytest.raises(ValueError):
        purchasing.reorder_plan(products_of(spark, {1: 1}), feed, costs, cover_days=400)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mart_agrees_with_the_reports_it_replaces(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    mart = from_tables.sales_mart(spark, path)
    lines = from_tables.deduplicate_sales_feed(spark, path)
    key = ["transaction_id", "customer_id", "product_id", "quantity_purchased", "price"]
    assert mart.count() == lines.count() and not mart.select(key).exceptAll(lines.select(key)).head(1)
    outliers = from_tables.price_outliers(spark, path).select(*key, "transaction_date").distinct()
    assert mart.filter("price_outlier").count() == outliers.count()
    assert mart.filter("returned_units > greatest(coalesce(quantity_purchased, 0), 0) OR returned_units < 0 OR (returned_units = 0 AND refund != 0)").count() == 0
    per_product = mart.groupBy("product_id").agg(F.sum("returned_units").alias("units"), F.sum("refund").alias("refunds"))
    got = {row.product_id: (row.units, row.refunds) for row in per_product.collect()}
    for row in from_tables.product_return_rates(spark, path).collect():
        assert got[row.product_id] == (row.units_returned, row.refunds)


def test_cube_of_locations_is_the_location_report(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    cube = from_tables.sales_cube(spark, path)
    part = cube.filter("grouped_by = 'location,gender'").select("location", "gender", "buyers", "receipts")
    assert sorted(map(str, part.collect())) == sorted(
        str(row) for row in from_tables.location_gender_breakdown(spark, path).toDF(*part.columns).collect())
    assert {row[0] for row in cube.groupBy("grouped_by").agg(F.sum("revenue").alias("r")).select("r").distinct().collect()} == {
        cube.filter("grouped_by = ''").first().revenue}


def test_each_full_run_of_a_campaign_has_one_control(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    feed, register, products = (spark.read.parquet(os.path.join(path, f"{name}.parquet")) for name in ("shop_sales_feed", "shop_customers", "shop_products"))
    sales, customers = clean_sales(feed), clean_customers(register)
    campaign = campaigns.winback_campaign(sales, customers, products, seed=5).collect()
    segments = {row.customer_id: row for row in from_tables.rfm_segments(spark, path).collect() if row.segment in campaigns.LAPSING}
    registered = {row.customer_id for row in customers.collect()}
    assert {row.customer_id for row in campaign} == set(segments) & registered and len(campaign) > 300
    ordered = sorted(campaign, key=lambda row: (row.segment, row.monetary is None, -(row.monetary or 0), row.customer_id))
    places = []
    for at in range(0, len(ordered), 10):
        run = [row.campaign_group for row in ordered[at:at + 10]]
        assert run.count("control") == (len(run) == 10)
        places += [run.index("control")] if len(run) == 10 else []
    assert len(set(places)) == 10 and max(collections.Counter(places).values()) < len(places) / 3

    def controls(seed, rows):
        return {row.customer_id for row in campaigns.winback_campaign(rows, customers, products, seed=seed).collect() if row.campaign_group == "control"}

    mine = {row.customer_id for row in campaign if row.campaign_group == "control"}
    assert controls(5, sales.repartition(7, "price")) == mine != controls(6, sales)


def test_the_favourite_category_brought_the_most_revenue(spark):
    products = spark.createDataFrame([(1, "a", "Home", 1, None), (2, "b", "Beauty", 1, None), (3, "c", None, 1, None), (4, "d", "Home", 1, None)], PRODUCT_SCHEMA)
    sales = clean_sales(feed_of(spark, [
        (1, 1, 1, 1, "01/01/24", "3.00"), (2, 1, 4, 1, "01/01/24", "3.00"), (3, 1, 2, 1, "01/01/24", "5.00"), (4, 1, 3, 9, "01/01/24", "9.00"),
        (5, 2, 1, 1, "01/01/24", "5.00"), (6, 2, 2, 1, "01/01/24", "5.00"), (7, 3, 2, 1, "01/01/24", None), (8, 4, 3, 1, "01/01/24", "5.00"),
        (9, 2, 1, 1, "bad", "5.00")]))
    got = {row.customer_id: row.favourite_category for row in campaigns.favourite_categories(sales, products).collect()}
    assert got == {1: "Home", 2: "Beauty", 3: "Beauty"}
