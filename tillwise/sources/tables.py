"""Raw shop tables: schemas and readers.

The raw tables are a customer register, a product catalogue with a stock
snapshot, the sales feed as it lands, the returns desk's log and the history
of unit costs.  Readers select the declared
columns by name, so a Parquet scan reads only what the job asks for and
pushes filters into the files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
SALES_FEED = "shop_sales_feed"
RETURNS = "shop_returns"
COSTS = "shop_costs"

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("join_date", T.StringType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("stock_level", T.IntegerType()),
    T.StructField("price", T.DecimalType(12, 2)),
])

SALES_FEED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity_purchased", T.IntegerType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("loaded_at", T.TimestampType()),
])

RETURNS_SCHEMA = T.StructType([
    T.StructField("return_id", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity_returned", T.IntegerType()),
    T.StructField("return_date", T.StringType()),
    T.StructField("refund_amount", T.DecimalType(12, 2)),
    T.StructField("reason", T.StringType()),
])

COSTS_SCHEMA = T.StructType([
    T.StructField("cost_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("unit_cost", T.DecimalType(12, 2)),
])

# The columns that identify one sale line; repeated deliveries agree on all six.
SALE_LINE_KEY = (
    "transaction_id", "customer_id", "product_id",
    "quantity_purchased", "transaction_date", "price",
)

SCHEMAS = {
    CUSTOMERS: CUSTOMER_SCHEMA, PRODUCTS: PRODUCT_SCHEMA, SALES_FEED: SALES_FEED_SCHEMA,
    RETURNS: RETURNS_SCHEMA, COSTS: COSTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) in ``tables_dir``."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every row of a raw table, with the declared column names and types."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, CUSTOMERS)


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, PRODUCTS)


def read_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, SALES_FEED)


def read_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, RETURNS)


def read_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, COSTS)
