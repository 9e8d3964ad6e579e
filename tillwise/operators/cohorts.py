"""First-purchase cohorts.

A customer's cohort is the calendar month of their first purchase.  Work
starts from one row per customer and purchase month (``customer_months``),
so every later step is bounded by customers x months, not by sale lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start_text, months_between_starts
from ..functions.numbers import money, round_ratio
from .revenue import customer_months


def _cohort_cells(sales: DataFrame) -> DataFrame:
    cm = customer_months(sales)
    return cm.select(
        "customer_id", "revenue",
        F.col("first_month").alias("cohort"),
        months_between_starts(F.col("first_month"), F.col("month")).alias("month_number"),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each cohort buying again ``month_number`` calendar months later."""
    cells = _cohort_cells(sales).groupBy("cohort", "month_number").agg(
        F.count(F.lit(1)).alias("active_customer")
    )
    sizes = cells.filter(F.col("month_number") == 0).select(
        "cohort", F.col("active_customer").alias("cohort_size")
    )
    joined = cells.join(sizes, "cohort")
    return joined.select(
        month_start_text("cohort").alias("cohort_month"),
        "month_number", "active_customer", "cohort_size",
        round_ratio("active_customer", "cohort_size", times=100).alias("retention_pct"),
    )


def cohort_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and buyers of each cohort in each later calendar month."""
    agg = _cohort_cells(sales).groupBy("cohort", "month_number").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("_rev")
    )
    return agg.select(
        month_start_text("cohort").alias("cohort_month"), "month_number", "buyers",
        money("_rev").alias("revenue"),
    )


# DuckDB SQL for the cohort reports, over the clean tables.
def _sql():
    from ..functions.numbers import ratio_sql
    from .cleaning import CLEAN_CTES_SQL as C

    cells = f"""WITH {C},
k AS (SELECT customer_id, date_trunc('month', transaction_date) AS mon, revenue FROM clean_sales
      WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
f AS (SELECT customer_id, min(mon) AS cohort FROM k GROUP BY customer_id),
j AS (SELECT k.*, f.cohort,
        ((year(mon) - year(cohort)) * 12 + month(mon) - month(cohort))::INT AS month_number
      FROM k JOIN f USING (customer_id))"""
    return {
        "cohort_retention": f"""{cells},
a AS (SELECT cohort, month_number, count(DISTINCT customer_id) AS active_customer FROM j GROUP BY ALL),
z AS (SELECT cohort, active_customer AS cohort_size FROM a WHERE month_number = 0)
SELECT strftime(cohort, '%Y-%m-01') AS cohort_month, month_number, active_customer, cohort_size,
       {ratio_sql('active_customer', 'cohort_size', times=100)} AS retention_pct
FROM a JOIN z USING (cohort)""",
        "cohort_revenue": f"""{cells}
SELECT strftime(cohort, '%Y-%m-01') AS cohort_month, month_number,
       count(DISTINCT customer_id) AS buyers, sum(revenue)::DOUBLE AS revenue
FROM j GROUP BY ALL""",
    }


DUCKDB_SQL = _sql()
