"""Large jobs deal their rows out before they remember any, so that a task holds only its share."""

import os

import pytest

from tillwise.operators.baskets import frequent_product_sets
from tillwise.plans import from_tables
from tillwise.streaming import feed


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_product_sets_are_kept_in_tables(spark):
    # made-up receipts: five with the same three products
    sales = spark.createDataFrame([(t, p) for t in range(5) for p in (1, 2, 3)], "transaction_id long, product_id long")
    sets = frequent_product_sets(sales, 5)
    assert sets.inputFiles()
    assert sorted(map(tuple, (r["items"] for r in sets.collect()))) == [(1, 2), (1, 2, 3), (1, 3), (2, 3)]


def test_cube_forms_its_subsets_from_sets_of_cells(spark, data_root, monkeypatch):
    monkeypatch.setattr(from_tables, "write_and_read", lambda df, path: df)
    assert "Aggregate [cells" in _plan(from_tables.sales_cube(spark, os.path.join(data_root, "sf0.001")))


@pytest.mark.parametrize("name", [
    "approx_distinct_buyers_per_product", "location_gender_breakdown", "stream_ingest_sales",
    "monthly_active_customers", "merge_feed_by_load_day",
])
def test_lines_are_dealt_out_before_they_are_grouped(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(feed, "write_and_read", lambda df, path: df)
    report = getattr(from_tables, name)(spark, os.path.join(data_root, "sf0.001"))
    assert "RepartitionByExpression" in _plan(report)


@pytest.mark.parametrize("name", ["customer_rfm_clusters", "repeat_purchase_propensity"])
def test_models_sum_up_the_sales_once(spark, data_root, name):
    scores = getattr(from_tables, name)(spark, os.path.join(data_root, "sf0.001"))
    assert not [path for path in scores.inputFiles() if "shop_sales_feed" in path]
