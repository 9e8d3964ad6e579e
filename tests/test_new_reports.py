"""Margins, returns, revenue drivers and recommendations, worked out by hand on made-up shops."""

import collections
import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from tillwise.operators import drivers, recommendations
from tillwise.operators.cleaning import CLEAN_CTES_SQL, clean_sales
from tillwise.plans import from_tables, jobs
from tillwise.sources.sinks import read_table
from tillwise.sources.tables import PRODUCT_SCHEMA, RETURNS_SCHEMA, SALES_FEED_SCHEMA, read_products, read_sales_feed

LOADED = dt.datetime(2024, 1, 1)


def money(text):
    return None if text is None else Decimal(text)


def feed_of(spark, lines):
    """Lines of receipt, customer, product, quantity, date and price."""
    return spark.createDataFrame([(*line[:5], money(line[5]), LOADED) for line in lines], SALES_FEED_SCHEMA)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(
        [(1, "Kettle", "Home", 5, money("10.00")), (2, "Lamp", "Home", 5, money("20.00")), (3, "Comb", None, 5, money("2.00")),
         (4, "Soap", "Beauty", 5, money("3.00"))], PRODUCT_SCHEMA)


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.fixture(scope="module")
def returned(spark):
    feed = feed_of(spark, [(10, 1, 1, 2, "10/01/23", "10.00"), (10, 1, 1, 2, "10/01/23", "10.00"), (10, 1, 2, None, "10/01/23", "20.00"),
                           (11, 2, 1, 5, "01/03/23", "10.00"), (12, 2, 4, 3, "bad", "3.00")])
    log = [(1, None, 1, 1, "12/01/23", "10.00", "Broken"), (2, 99, 1, 1, "12/01/23", "10.00", "Broken"),
           (3, 10, 4, 1, "12/01/23", "3.00", ""), (4, 10, None, 1, "12/01/23", "3.00", None), (5, 11, 1, 0, "02/03/23", "0.00", "x"),
           (6, 10, 1, 1, "12/01/23", "10.00", "Broken"), (7, 10, 1, 2, "12/01/23", "20.00", "Broken"), (8, 10, 2, 1, "12/01/23", "20.00", "x"),
           (9, 11, 1, 1, "28/02/23", "10.00", "x"), (10, 11, 1, 1, "03/03/23", "10.00", " Too BIG "), (11, 11, 1, 1, "04/03/23", None, "too big"),
           (12, 11, 1, 1, "", "1.50", "broken"), (13, 12, 4, 3, "05/04/23", "9.00", " ")]
    return spark.createDataFrame([(*row[:5], money(row[5]), row[6]) for row in log], RETURNS_SCHEMA), feed


def test_each_return_gets_its_first_failed_check(returned, scratch, spark):
    result = jobs.reconcile_returns(*returned, scratch)
    assert {row.return_id: row.status for row in result.collect()} == {
        1: "no_receipt", 2: "unknown_receipt", 3: "wrong_product", 4: "wrong_product", 5: "bad_quantity", 6: "too_many",
        7: "too_many", 8: "too_many", 9: "before_sale", 10: "matched", 11: "matched", 12: "matched", 13: "matched"}
    kept = [read_table(spark, os.path.join(scratch, name)) for name in ("matched", "set_aside")]
    assert rows(kept[0].union(kept[1])) == rows(result)
    assert {row.status for row in kept[0].collect()} == {"matched"}


def test_drivers_add_up_to_the_change(spark, products):
    sales = clean_sales(feed_of(spark, [
        (1, 1, 1, 2, "05/01/23", "10.00"), (2, 1, 1, 3, "05/07/23", "12.00"), (3, 1, 2, 1, "05/01/23", "20.00"),
        (4, 1, 4, 2, "05/07/23", "3.00"), (5, 1, 3, 1, "05/01/23", "2.00"), (6, 1, 3, 1, "05/07/23", "1.00"), (7, 1, 1, 9, "05/06/23", "10.00")]))
    assert rows(drivers.revenue_change_drivers(products, sales)) == [
        ("Beauty", 0.0, 6.0, 0.0, 0.0, 6.0, 0.0), ("Home", 40.0, 36.0, 10.0, 6.0, 0.0, -20.0), (None, 2.0, 1.0, 0.0, -1.0, 0.0, 0.0)]


def test_drivers_match_sql(spark, data_root):
    """The same effects, product by product in DuckDB."""
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for name in ("shop_customers", "shop_products", "shop_sales_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = con.execute(f"""WITH {CLEAN_CTES_SQL},
      l AS (SELECT p.category, p.product_id, month(transaction_date) AS m, quantity_purchased AS q, revenue::DOUBLE AS r
            FROM clean_sales JOIN shop_products p USING (product_id)
            WHERE strftime(transaction_date, '%Y-%m') IN ('2023-01', '2023-07') AND quantity_purchased >= 1 AND clean_sales.price IS NOT NULL),
      t AS (SELECT category, product_id, sum(q) FILTER (m = 1) AS ua, sum(q) FILTER (m = 7) AS ub, coalesce(sum(r) FILTER (m = 1), 0) AS ra,
                   coalesce(sum(r) FILTER (m = 7), 0) AS rb FROM l GROUP BY ALL)
      SELECT category, sum(ra), sum(rb), sum((ub - ua) * ra / ua), sum(rb - ub * ra / ua), sum(rb) FILTER (ua IS NULL), -sum(ra) FILTER (ub IS NULL)
      FROM t GROUP BY category""").fetchall()
    got = {row[0]: row[1:] for row in from_tables.revenue_change_drivers(spark, folder).collect()}
    assert len(got) == len(want) > 3
    for category, *values in want:
        assert got[category] == pytest.approx([value or 0.0 for value in values], abs=0.011)


def test_recommendations_are_new_and_complete(spark, products):
    sales = clean_sales(feed_of(spark, [(i, i % 7, product, 1, "05/01/23", "5.00") for i in range(40) for product in (1, 2, 4) if i % product == 0]
                                + [(90, 50, 1, 1, "05/01/23", "5.00"), (91, 51, 1, 1, "05/01/25", "5.00"), (92, None, 1, 1, "05/01/23", "5.00")]))
    got = recommendations.product_recommendations(products, sales, n=2).collect()
    mine = sorted((row["rank"], row.product_id) for row in got if row.customer_id == 50)
    assert [rank for rank, _ in mine] == [1, 2] and {product for _, product in mine} == {2, 4}
    assert not [row for row in got if row.customer_id in (51, None)]


def test_recommendations_are_bought_about_as_often_as_best_sellers(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sales = clean_sales(read_sales_feed(spark, folder)).select("customer_id", "product_id", "transaction_date").collect()
    listed = {row.product_id for row in read_products(spark, folder).collect()}
    cutoff, end = dt.date(2024, 9, 30), dt.date(2024, 12, 29)
    before, after, buyers = collections.defaultdict(set), collections.defaultdict(set), collections.defaultdict(set)
    for customer, product, day in sales:
        if customer is not None and day is not None and product in listed and day <= end:
            (before if day <= cutoff else after)[customer].add(product)
            if day <= cutoff:
                buyers[product].add(customer)
    popular = sorted(buyers, key=lambda product: (-len(buyers[product]), product))
    baseline = sum(len(set([p for p in popular if p not in before[c]][:5]) & after[c]) for c in before)
    got = collections.defaultdict(dict)
    for customer, product, rank, score in from_tables.product_recommendations(spark, folder).collect():
        got[customer][rank] = (product, score)
    # the walk-in account has bought everything
    assert set(got) == {customer for customer in before if len(before[customer]) < len(popular)}
    for customer, ranked in got.items():
        assert sorted(ranked) == list(range(1, len(ranked) + 1)) and len(ranked) >= min(5, len(popular) - len(before[customer]))
        assert not {product for product, _ in ranked.values()} & before[customer]
        scores = [ranked[rank][1] for rank in sorted(ranked)]
        assert scores == sorted(scores, reverse=True)
    hits = sum(len({product for product, _ in ranked.values()} & after[customer]) for customer, ranked in got.items())
    assert hits >= 0.9 * baseline > 0, (hits, baseline)
