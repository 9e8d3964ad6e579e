"""A five-customer, four-product, six-sale shop worked out by hand.

The rows are made up for the test.  Customer 3's location is blank and
customer 5's age (131) lies above the upper quartile fence.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tillwise.operators import cleaning, cohorts, customers as cust, dashboard, revenue, rfm


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame(
        [
            (1, 30, "Female", "East", "05/01/20"),
            (2, 35, "Male", "West", "29/02/20"),
            (3, 40, "Other", "", "13/06/21"),
            (4, 45, "Male", "East", "01/01/23"),
            (5, 131, "Male", "West", "01/01/22"),
        ],
        "customer_id long, age int, gender string, location string, join_date string",
    )
    products = spark.createDataFrame(
        [
            (1, "Kettle", "Home", 0, Decimal("10.00")),
            (2, "Lamp", "Home", 1, Decimal("20.00")),
            (3, "Soap", "Beauty", 50, Decimal("5.00")),
            (4, "Comb", "Beauty", 49, Decimal("2.50")),
        ],
        "product_id long, product_name string, category string, stock_level int, price decimal(12,2)",
    )
    loaded = dt.datetime(2023, 6, 1)
    feed = spark.createDataFrame(
        [
            (1, 1, 1, 2, "10/01/23", Decimal("10.00"), loaded),
            (2, 2, 2, 1, "15/01/23", Decimal("20.00"), loaded),
            (3, 3, 3, 2, "31/01/23", Decimal("5.00"), loaded),
            (4, 1, 2, 4, "01/02/23", Decimal("20.00"), loaded),
            (5, 5, 3, 4, "20/02/23", Decimal("5.00"), loaded),
            (6, 2, 1, 3, "05/04/23", Decimal("10.00"), loaded),
        ],
        "transaction_id long, customer_id long, product_id long, quantity_purchased int, "
        "transaction_date string, price decimal(12,2), loaded_at timestamp",
    )
    return cleaning.clean_customers(customers), products, cleaning.clean_sales(feed)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cleaning_drops_only_the_old_customer(shop):
    customers, _, sales = shop
    assert sorted(r.customer_id for r in customers.collect()) == [1, 2, 3, 4]
    assert sales.count() == 6


def test_customer_reports(shop):
    customers, products, sales = shop
    assert rows(cust.customers_by_location(customers)) == [("East", 2), ("Not Available", 1), ("West", 1)]
    assert rows(cust.customer_acquisition(customers)) == [(2020, 2), (2021, 1)]
    assert rows(cust.customer_transaction_counts(sales)) == [(1, 2), (2, 2), (3, 1), (5, 1)]
    assert rows(cust.top_customers_by_month(sales)) == sorted(
        [
            ("January", 2023, 1, 20.0, 1),
            ("January", 2023, 2, 20.0, 1),
            ("February", 2023, 1, 80.0, 1),
            ("February", 2023, 5, 20.0, 2),
            ("April", 2023, 2, 30.0, 1),
        ]
    )
    assert rows(cust.top_customers_by_location(sales, customers)) == [
        ("East", 1, 100.0, 1), ("Not Available", 3, 10.0, 1), ("West", 2, 50.0, 1)
    ]
    assert rows(cust.location_gender_breakdown(sales, customers)) == [
        ("East", "Female", 1, 2), ("Not Available", "Other", 1, 1), ("West", "Male", 1, 2)
    ]


def test_growth(shop):
    _, _, sales = shop
    assert sorted(rows(revenue.monthly_revenue_growth(sales)), key=lambda r: r[1]) == [
        ("January", 1, 50.0, 0.0, 0.0, 0.0),
        ("February", 2, 100.0, 50.0, 50.0, 100.0),
        ("April", 4, 30.0, -70.0, 100.0, -70.0),
    ]
    by_year = sorted(rows(revenue.monthly_revenue_growth(sales, by_year=True)), key=lambda r: r[2])
    assert [r[0] for r in by_year] == [2023, 2023, 2023]


def test_rfm_segments(shop):
    _, _, sales = shop
    assert rows(rfm.rfm_segments(sales)) == [
        (1, 63, 2, 100.0, 2, 3, 4, "Potential Loyalist", 100.0),
        (2, 0, 2, 50.0, 4, 4, 3, "Loyal Customer", 50.0),
        (3, 64, 1, 10.0, 1, 1, 1, "Lost", 10.0),
        (5, 44, 1, 20.0, 3, 2, 2, "Needs Attention", 20.0),
    ]


def test_cohorts_and_headlines(shop):
    customers, products, sales = shop
    assert rows(cohorts.cohort_retention(sales)) == [
        ("2023-01-01", 0, 3, 3, 100.0),
        ("2023-01-01", 1, 1, 3, 33.33),
        ("2023-01-01", 3, 1, 3, 33.33),
        ("2023-02-01", 0, 1, 1, 100.0),
    ]
    assert rows(dashboard.repeat_purchase_rate(sales)) == [(2, 4, 50.0)]
    assert rows(dashboard.executive_dashboard(sales, customers, products)) == [
        (4, 180.0, "Home", 150.0, "East", "Soap", 2, 4, 50.0)
    ]


def test_empty_sales(shop, spark):
    customers, products, sales = shop
    none = sales.limit(0)
    assert rows(dashboard.repeat_purchase_rate(none)) == [(0, 0, None)]
    assert dashboard.executive_dashboard(none, customers, products).count() == 0
