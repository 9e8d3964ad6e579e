"""Why revenue changed between two months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def revenue_change_drivers(products: DataFrame, sales: DataFrame, month_a: str = "2023-01", month_b: str = "2023-07") -> DataFrame:
    """Split each category's revenue change from ``month_a`` to ``month_b`` (``yyyy-MM``) into four effects.

    Products sold in both months change by volume (other units at the old mean
    price) and by price (the new units at the changed mean price).  The others
    are new or dropped.  The effects add up to the change but for rounding.
    Lines without a price, or with a quantity below 1, are left out; products
    without a category form one of their own.
    """
    starts = [dt.date.fromisoformat(f"{month}-01") for month in (month_a, month_b)]
    in_a, in_b = (F.trunc("transaction_date", "month") == F.lit(start) for start in starts)
    lines = sales.filter((in_a | in_b) & (F.col("quantity_purchased") >= 1) & F.col("price").isNotNull())

    def total(month, column, kind):
        return F.coalesce(F.sum(F.when(month, F.col(column))), F.lit(0)).cast(kind)

    per_product = lines.groupBy("product_id").agg(
        total(in_a, "quantity_purchased", "double").alias("ua"), total(in_b, "quantity_purchased", "double").alias("ub"),
        total(in_a, "revenue", "decimal(38,2)").alias("ra"), total(in_b, "revenue", "decimal(38,2)").alias("rb"),
    )
    a, b = F.col("ra").cast("double"), F.col("rb").cast("double")
    both = (F.col("ua") > 0) & (F.col("ub") > 0)
    at_old_price = F.col("ub") * a / F.nullif("ua", F.lit(0.0))

    def effect(condition, value):
        return F.round(F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0)), 2)

    return products.select("product_id", "category").join(per_product, "product_id").groupBy("category").agg(
        F.sum("ra").cast("double").alias("revenue_a"),
        F.sum("rb").cast("double").alias("revenue_b"),
        effect(both, at_old_price - a).alias("volume_effect"),
        effect(both, b - at_old_price).alias("price_effect"),
        effect(F.col("ua") == 0, b).alias("new_products"),
        effect(F.col("ub") == 0, -a).alias("dropped_products"),
    )
