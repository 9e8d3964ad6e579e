"""Revenue over time: month-over-month and year-over-year growth, activity.

Growth tables have one row per calendar month or year, so the ``lag`` that
finds the previous period runs over a few dozen aggregated rows, never over
sale lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import MONTH_NAMES
from ..functions.numbers import money, round_ratio
from .customers import buyers_and_receipts


def _month_name_of(num: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), num)


def _with_growth(periods: DataFrame, order: list[str]) -> DataFrame:
    """Add previous, change and growth over the previous period present.

    On the first period all three are 0, and growth is 0 when the previous
    revenue is 0.
    """
    w = Window.orderBy(*order)
    cur = F.col("current")
    prev = F.lag(cur).over(w)
    with_prev = periods.withColumn("_prev", prev)
    first = F.col("_prev").isNull()
    change = F.when(first, F.lit(0)).otherwise(cur - F.col("_prev"))
    growth = F.coalesce(
        round_ratio(cur - F.col("_prev"), F.col("_prev"), num_scale=2, den_scale=2, times=100),
        F.lit(0.0),
    )
    return with_prev.select(
        *order,
        money(cur).alias("current_revenue"),
        money(change).alias("revenue_change"),
        money(F.coalesce(F.col("_prev"), F.lit(0))).alias("previous_revenue"),
        growth.alias("pct_growth"),
    )


def monthly_revenue_growth(sales: DataFrame, by_year: bool = False) -> DataFrame:
    """Revenue per calendar month with change and growth over the previous month present.

    By default the same month of different years is merged into one row;
    ``by_year=True`` keeps years apart and December precedes January.
    """
    dated = sales.filter(F.col("transaction_date").isNotNull())
    keys = [F.month("transaction_date").alias("month_num")]
    order = ["month_num"]
    if by_year:
        keys.insert(0, F.year("transaction_date").alias("year"))
        order = ["year", "month_num"]
    monthly = dated.groupBy(*keys).agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("current"))
    grown = _with_growth(monthly, order)
    lead = ["year"] if by_year else []
    return grown.select(
        *lead, _month_name_of(F.col("month_num")).alias("month_name"), "month_num",
        "current_revenue", "revenue_change", "previous_revenue", "pct_growth",
    )


def yearly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar year with change and growth over the previous year present."""
    dated = sales.filter(F.col("transaction_date").isNotNull())
    yearly = dated.groupBy(F.year("transaction_date").alias("year")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("current")
    )
    grown = _with_growth(yearly, ["year"])
    return grown.select(
        "year",
        F.col("current_revenue").alias("revenue"),
        "previous_revenue", "revenue_change", "pct_growth",
    )


def monthly_active_customers(sales: DataFrame) -> DataFrame:
    """Distinct buyers, distinct receipts and revenue per calendar year and month.

    Rows are dealt out by what is counted before they are summed up, so a task
    remembers only its share of the ids.
    """
    dated = sales.filter(F.col("transaction_date").isNotNull()).withColumns({
        "year": F.year("transaction_date"), "month": F.month("transaction_date"),
    })
    key = ["is_buyer", "id", "year", "month"]
    counted = buyers_and_receipts(dated, "year", "month").repartition(*key).groupBy(*key).agg(F.sum("revenue").alias("revenue"))
    known = F.col("id").isNotNull()
    return counted.groupBy("year", "month").agg(
        F.count_if(F.col("is_buyer") & known).alias("active_customers"),
        F.count_if(~F.col("is_buyer") & known).alias("receipts"),
        F.sum("revenue").alias("_rev"),
    ).select("year", "month", "active_customers", "receipts", money("_rev").alias("revenue"))


def customer_months(sales: DataFrame) -> DataFrame:
    """One row per buyer and purchase month with revenue and the buyer's first month.

    Sales are first reduced to (customer, month) rows, so the window that
    finds each customer's first month holds at most one row per month even
    for the busiest customer.
    """
    known = sales.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    months = known.groupBy(
        "customer_id", F.trunc("transaction_date", "month").alias("month")
    ).agg(F.sum("revenue").alias("revenue"))
    w = Window.partitionBy("customer_id")
    return months.withColumn("first_month", F.min("month").over(w))


def new_vs_returning_revenue(sales: DataFrame) -> DataFrame:
    """Each month's buyers and revenue split into first-month and returning customers."""
    cm = customer_months(sales)
    is_new = F.col("month") == F.col("first_month")
    agg = cm.groupBy(F.year("month").alias("year"), F.month("month").alias("month")).agg(
        F.count_if(is_new).cast("bigint").alias("new_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), F.lit(0)).alias("_new"),
        F.count_if(~is_new).cast("bigint").alias("returning_customers"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), F.lit(0)).alias("_ret"),
    )
    return agg.select(
        "year", "month", "new_customers", money("_new").alias("new_revenue"),
        "returning_customers", money("_ret").alias("returning_revenue"),
    )


# DuckDB SQL for revenue over time, over the clean tables.
def _sql():
    from ..functions.numbers import ratio_sql
    from .cleaning import CLEAN_CTES_SQL as C

    names = "(['January','February','March','April','May','June','July','August','September','October','November','December'])"

    def growth(keys: str, order: str) -> str:
        prev = f"lag(cur) OVER (ORDER BY {order})"
        return f"""g AS (SELECT {keys}, coalesce(sum(revenue), 0) AS cur FROM clean_sales
      WHERE transaction_date IS NOT NULL GROUP BY ALL),
l AS (SELECT *, {prev} AS prev FROM g)"""

    def cols(cur: str) -> str:
        return f"""{cur}::DOUBLE AS current_revenue,
       coalesce(cur - prev, 0)::DOUBLE AS revenue_change,
       coalesce(prev, 0)::DOUBLE AS previous_revenue,
       coalesce({ratio_sql('cur - prev', 'prev', num_scale=2, den_scale=2, times=100)}, 0) AS pct_growth"""

    return {
        "monthly_revenue_growth": f"""WITH {C},
{growth('month(transaction_date)::INT AS month_num', 'month_num')}
SELECT {names}[month_num] AS month_name, month_num, {cols('cur')} FROM l""",
        "monthly_revenue_growth_by_year": f"""WITH {C},
{growth('year(transaction_date)::INT AS year, month(transaction_date)::INT AS month_num', 'year, month_num')}
SELECT year, {names}[month_num] AS month_name, month_num, {cols('cur')} FROM l""",
        "yearly_revenue": f"""WITH {C},
{growth('year(transaction_date)::INT AS year', 'year')}
SELECT year, cur::DOUBLE AS revenue, coalesce(prev, 0)::DOUBLE AS previous_revenue,
       coalesce(cur - prev, 0)::DOUBLE AS revenue_change,
       coalesce({ratio_sql('cur - prev', 'prev', num_scale=2, den_scale=2, times=100)}, 0) AS pct_growth
FROM l""",
        "monthly_active_customers": f"""WITH {C}
SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT transaction_id) AS receipts,
       sum(revenue)::DOUBLE AS revenue
FROM clean_sales WHERE transaction_date IS NOT NULL GROUP BY ALL""",
        "new_vs_returning_revenue": f"""WITH {C},
k AS (SELECT * FROM clean_sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
f AS (SELECT customer_id, date_trunc('month', min(transaction_date)) AS first_month FROM k GROUP BY customer_id),
j AS (SELECT k.*, date_trunc('month', transaction_date) AS mon, f.first_month FROM k JOIN f USING (customer_id))
SELECT year(mon)::INT AS year, month(mon)::INT AS month,
       count(DISTINCT CASE WHEN mon = first_month THEN customer_id END) AS new_customers,
       coalesce(sum(CASE WHEN mon = first_month THEN revenue END), 0)::DOUBLE AS new_revenue,
       count(DISTINCT CASE WHEN mon > first_month THEN customer_id END) AS returning_customers,
       coalesce(sum(CASE WHEN mon > first_month THEN revenue END), 0)::DOUBLE AS returning_revenue
FROM j GROUP BY ALL""",
    }


DUCKDB_SQL = _sql()
