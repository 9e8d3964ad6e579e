"""Headline figures: repeat purchase rate and the one-row executive dashboard.

Every figure comes from a per-customer or per-product aggregate of the
sales, so the sale lines are scanned and shuffled once per aggregate and
the joins to the dimension tables see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import money, round_ratio


def repeat_purchase_rate(sales: DataFrame) -> DataFrame:
    """One row: buyers with more than one sale line, all buyers, and the share."""
    per = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    agg = per.agg(
        F.count_if(F.col("_lines") > 1).cast("bigint").alias("repeat_customer_count"),
        F.count(F.lit(1)).alias("buying_customers"),
    )
    return agg.select(
        "repeat_customer_count", "buying_customers",
        round_ratio("repeat_customer_count", "buying_customers", times=100).alias("repeat_customer_pct"),
    )


def _top_one(df: DataFrame, key: str, measure: str) -> DataFrame:
    """The group with the highest measure; ties go to the smallest key."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_first()).limit(1)


def executive_dashboard(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row of headline figures; no row if any top pick has no candidate.

    The top location is by revenue over buyers found in ``customers`` and is
    not relabelled; the best seller is by units, products of one name merged.
    """
    totals = sales.agg(
        F.count_distinct("customer_id").alias("total_customer"),
        money(F.sum("revenue")).alias("total_sales"),
    )
    per_product = sales.groupBy("product_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity_purchased").alias("units")
    )
    with_product = per_product.join(
        products.select("product_id", "category", "product_name"), "product_id"
    )
    by_category = with_product.groupBy("category").agg(F.sum("revenue").alias("revenue"))
    top_category = _top_one(by_category, "category", "revenue").select(
        "category", money("revenue").alias("top_category_revenue")
    )
    by_name = with_product.groupBy("product_name").agg(F.sum("units").alias("units"))
    best_seller = _top_one(by_name, "product_name", "units").select(
        F.col("product_name").alias("best_selling_product")
    )
    per_customer = sales.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    by_location = (
        per_customer.join(customers.select("customer_id", "location"), "customer_id")
        .groupBy("location")
        .agg(F.sum("revenue").alias("revenue"))
    )
    top_location = _top_one(by_location, "location", "revenue").select("location")
    repeat = repeat_purchase_rate(sales)
    row = totals.select(
        "total_customer", "total_sales",
        top_category.select("category").scalar().alias("category"),
        top_category.select("top_category_revenue").scalar().alias("top_category_revenue"),
        top_location.select("location").scalar().alias("location"),
        best_seller.select("best_selling_product").scalar().alias("best_selling_product"),
        *[repeat.select(c).scalar().alias(c)
          for c in ("repeat_customer_count", "buying_customers", "repeat_customer_pct")],
    )
    return row.where(top_category.exists() & top_location.exists() & best_seller.exists())


# DuckDB SQL for the headline figures, over the clean tables.
def _sql():
    from ..functions.numbers import ratio_sql
    from .cleaning import CLEAN_CTES_SQL as C

    repeat = f"""rp AS (SELECT count(*) FILTER (WHERE n > 1) AS repeat_customer_count, count(*) AS buying_customers
      FROM (SELECT customer_id, count(*) AS n FROM clean_sales WHERE customer_id IS NOT NULL GROUP BY 1)),
rr AS (SELECT repeat_customer_count, buying_customers,
         {ratio_sql('repeat_customer_count', 'buying_customers', times=100)} AS repeat_customer_pct FROM rp)"""
    return {
        "repeat_purchase_rate": f"WITH {C}, {repeat} SELECT * FROM rr",
        "executive_dashboard": f"""WITH {C}, {repeat},
t AS (SELECT count(DISTINCT customer_id) AS total_customer, sum(revenue)::DOUBLE AS total_sales FROM clean_sales),
tc AS (SELECT p.category, sum(s.revenue) AS r FROM clean_sales s JOIN shop_products p USING (product_id)
       GROUP BY 1 ORDER BY r DESC NULLS LAST, p.category ASC NULLS FIRST LIMIT 1),
tl AS (SELECT c.location, sum(s.revenue) AS r FROM clean_sales s JOIN clean_customers c USING (customer_id)
       GROUP BY 1 ORDER BY r DESC NULLS LAST, c.location ASC NULLS FIRST LIMIT 1),
tp AS (SELECT p.product_name, sum(s.quantity_purchased) AS u FROM clean_sales s JOIN shop_products p USING (product_id)
       GROUP BY 1 ORDER BY u DESC NULLS LAST, p.product_name ASC NULLS FIRST LIMIT 1)
SELECT t.total_customer, t.total_sales, tc.category, tc.r::DOUBLE AS top_category_revenue, tl.location,
       tp.product_name AS best_selling_product, rr.*
FROM t, tc, tl, tp, rr""",
    }


DUCKDB_SQL = _sql()
