"""Erasing inactive customers, on made-up rows."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.dataset as ds
import pyarrow.compute as pc

from tillwise.plans import jobs
from tillwise.sources.sinks import read_table
from tillwise.sources.tables import CUSTOMER_SCHEMA, SALES_FEED_SCHEMA

CUSTOMERS = [(1, 30, "Male", "East", "01/01/23"), (2, 31, "Male", "East", "31/12/22"), (3, 32, "Male", "East", "05/05/20"),
             (4, 33, "Male", "East", None), (5, 34, "Male", "East", "??")]
LINES = [(1, 3, "02/02/24"), (2, 3, "02/02/20"), (3, 2, "31/12/22"), (4, 9, "01/03/21"), (5, 8, "01/01/23"), (6, None, "01/01/20"), (7, 4, None)]


def test_no_file_keeps_an_erased_id(spark, scratch):
    customers = spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)
    feed = spark.createDataFrame([(receipt, customer, 1, 2, day, Decimal("3.00"), dt.datetime(2024, 1, 1)) for receipt, customer, day in LINES],
                                 SALES_FEED_SCHEMA)
    for _ in range(2):
        result = jobs.purge_inactive_customers(customers, feed, scratch)
        assert sorted(map(tuple, result.collect())) == [("customers", 5, 3, 2), ("sales", 7, 3, 7)]
        assert sorted(row.customer_id for row in read_table(spark, os.path.join(scratch, "customers")).collect()) == [1, 3]
        sales = {row.transaction_id: row for row in read_table(spark, os.path.join(scratch, "sales")).collect()}
        assert {receipt: row.customer_id for receipt, row in sales.items()} == {1: 3, 2: 3, 3: None, 4: None, 5: 8, 6: None, 7: None}
        assert all(row.revenue == 6 for row in sales.values())
        for name in ("customers", "sales"):
            files = ds.dataset(os.path.join(scratch, name, "data"), format="parquet").to_table(columns=["customer_id"])
            assert set(pc.unique(files.column("customer_id")).to_pylist()) <= {1, 3, 8, None}
