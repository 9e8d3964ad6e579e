"""Cleaning the raw customer register and sales feed.

* Customers: ages above the upper quartile fence are removed (upper fence
  only, strict), join dates are parsed.
* Sales: lines whose price lies more than k population standard deviations
  from the mean are removed in one pass, sale dates are parsed and line
  revenue is added.

Statistics are global one-row aggregates used as scalar subqueries: Spark
computes each once and hands the value to every task that filters rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first
from ..functions.text import NOT_AVAILABLE, label_blank


def quartile_bounds(df: DataFrame, col: str = "age") -> DataFrame:
    """One row ``q1, q3``: the last values of tiles 1 and 3 of four equal-count tiles.

    Rows are ordered by ``col`` ascending with NULLs first.  With ``n`` rows,
    ``a = n div 4`` and ``m = n mod 4``, q1 is the value at position
    ``a + min(m, 1)`` and q3 at ``3a + m`` (tile 3 exists only from three
    rows on).  No interpolation: both are values of the column, NULL if a
    NULL holds the position.

    Only counts per distinct value travel: the running position is taken over
    the distinct values, never over the rows.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    by_value = Window.orderBy(F.col(col).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranged = counts.withColumn("_hi", F.sum("_cnt").over(by_value)).withColumn(
        "_lo", F.col("_hi") - F.col("_cnt")
    )
    n = counts.agg(F.sum("_cnt")).scalar()
    na, nm = F.floor(n / 4), n % 4
    pos1 = na + F.least(nm, F.lit(1))
    pos3 = 3 * na + nm
    in1 = (F.col("_lo") < pos1) & (pos1 <= F.col("_hi")) & (n >= 1)
    in3 = (F.col("_lo") < pos3) & (pos3 <= F.col("_hi")) & (n >= 3)
    return ranged.agg(
        F.max(F.when(in1, F.col(col))).alias("q1"),
        F.max(F.when(in3, F.col(col))).alias("q3"),
    )


def upper_fence(bounds: DataFrame, k: float = 1.5) -> Column:
    """``q3 + k (q3 - q1)`` as a scalar subquery, exact (k is taken as a decimal)."""
    kk = F.lit(Decimal(str(k)))
    return bounds.select((F.col("q3") + kk * (F.col("q3") - F.col("q1"))).alias("fence")).scalar()


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop the rows where ``cond`` is true; rows where it is false or NULL stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def remove_iqr_outliers(df: DataFrame, col: str = "age", k: float = 1.5) -> DataFrame:
    """Drop rows with ``col`` strictly above ``q3 + k (q3 - q1)``.

    Upper fence only: low values and NULLs stay, and nothing goes when a
    quartile is NULL.  Quartiles are those of ``quartile_bounds`` over all
    rows of ``df``.
    """
    fence = upper_fence(quartile_bounds(df, col), k)
    return delete_where(df, F.col(col) > fence)


def price_bounds(df: DataFrame, col: str = "price", k: float = 3.0) -> DataFrame:
    """One row ``lower, upper`` = mean -/+ k population standard deviations of ``col``.

    Every non-NULL value counts, repeats included, to four decimal places.
    The mean is exact and the deviation comes from Spark's merged moments,
    which keep their digits for nearly equal high values.  Bounds are decimals
    rounded to six places, so the order in which rows are added up doesn't
    show, and a value exactly on a bound is seen as such.
    """
    x = F.col(col).cast("decimal(14,4)")
    moments = df.agg(F.avg(x).cast("decimal(20,6)").alias("_mean"),
                     (F.stddev_pop(x.cast("double")) * float(k)).cast("decimal(20,6)").alias("_reach"))
    return moments.select((F.col("_mean") - F.col("_reach")).alias("lower"), (F.col("_mean") + F.col("_reach")).alias("upper"))


def sigma_outlier_flag(df: DataFrame, col: str = "price", k: float = 3.0) -> Column:
    """True where ``col`` lies strictly outside the bounds of ``price_bounds(df)``.

    The bounds are scalar subqueries: Spark computes them once, before the
    rows are filtered.  NULL where ``col`` is NULL.
    """
    bounds = price_bounds(df, col, k)
    x = F.col(col).cast("decimal(14,4)")
    return (x < bounds.select("lower").scalar()) | (x > bounds.select("upper").scalar())


def find_sigma_outliers(df: DataFrame, col: str = "price", k: float = 3.0) -> DataFrame:
    """Rows whose ``col`` lies strictly outside mean +/- k population deviations."""
    return df.filter(F.coalesce(sigma_outlier_flag(df, col, k), F.lit(False)))


def remove_sigma_outliers(df: DataFrame, col: str = "price", k: float = 3.0) -> DataFrame:
    """Drop exactly the rows ``find_sigma_outliers`` returns, in one pass.

    The bounds are computed once over all rows, outliers included; rows with
    a NULL value stay.
    """
    return delete_where(df, sigma_outlier_flag(df, col, k))


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add ``revenue = quantity_purchased * price`` as an exact decimal(23,2)."""
    rev = (F.col("quantity_purchased").cast("decimal(10,0)") * F.col("price")).cast("decimal(23,2)")
    return sales.withColumn("revenue", rev)


def clean_customers(customers: DataFrame, k: float = 1.5) -> DataFrame:
    """Customers without the high-age outliers, with ``join_date`` as a DATE.

    Other columns pass through unchanged; an empty location stays empty.
    """
    kept = remove_iqr_outliers(customers, "age", k)
    return kept.select(
        "customer_id", "age", "gender", "location",
        parse_day_first("join_date").alias("join_date"),
    )


def clean_sales(feed: DataFrame, k: float = 3.0) -> DataFrame:
    """Sale lines without price outliers, with a parsed date and line revenue.

    Repeated lines stay (no deduplication); ``loaded_at`` is not carried.
    """
    kept = remove_sigma_outliers(feed, "price", k)
    typed = kept.select(
        "transaction_id", "customer_id", "product_id", "quantity_purchased",
        parse_day_first("transaction_date").alias("transaction_date"),
        "price",
    )
    return with_revenue(typed)


def label_blank_locations(customers: DataFrame, label: str = NOT_AVAILABLE) -> DataFrame:
    """Relabel exactly the empty location ``''``; NULL and other text stay."""
    return update_column(customers, "location", label_blank("location", label))


def add_column(df: DataFrame, name: str, dtype: str = "date") -> DataFrame:
    """Append a typed column that is NULL on every row; an existing name is an error."""
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(dtype))


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Remove a column; a name that does not exist leaves the table as it is."""
    return df.drop(name)


def update_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Rewrite an existing column on every row; a name that does not exist is an error."""
    if name not in df.columns:
        raise ValueError(f"no column {name!r} to update")
    return df.withColumn(name, expr)


# DuckDB SQL over views shop_customers, shop_products and
# shop_sales_feed: the clean tables as common table expressions, used as the
# prefix of every report query in DuckDB form.
def _clean_ctes() -> str:
    from ..functions.dates import parse_day_first_sql

    return f"""
age_order AS (
  SELECT age, row_number() OVER (ORDER BY age NULLS FIRST) AS rn, count(*) OVER () AS n
  FROM shop_customers),
age_bounds AS (
  SELECT max(CASE WHEN n >= 1 AND rn = n // 4 + least(n % 4, 1) THEN age END) AS q1,
         max(CASE WHEN n >= 3 AND rn = 3 * (n // 4) + n % 4 THEN age END) AS q3
  FROM age_order),
clean_customers AS (
  SELECT customer_id, age, gender, location, {parse_day_first_sql('join_date')} AS join_date
  FROM shop_customers
  WHERE NOT coalesce(age > (SELECT q3 + 1.5 * (q3 - q1) FROM age_bounds), false)),
price_stats AS (
  SELECT avg(price::DOUBLE) AS m, stddev_pop(price::DOUBLE) AS sd FROM shop_sales_feed),
clean_sales AS (
  SELECT transaction_id, customer_id, product_id, quantity_purchased,
         {parse_day_first_sql('transaction_date')} AS transaction_date, price,
         (quantity_purchased * price)::DECIMAL(23,2) AS revenue
  FROM shop_sales_feed
  WHERE NOT coalesce(price::DOUBLE < (SELECT m - 3 * sd FROM price_stats)
                  OR price::DOUBLE > (SELECT m + 3 * sd FROM price_stats), false))"""


CLEAN_CTES_SQL = _clean_ctes()

AGE_QUARTILE_BOUNDS_SQL = f"WITH {CLEAN_CTES_SQL} SELECT q1, q3 FROM age_bounds"

CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CTES_SQL} SELECT * FROM clean_customers"

CLEAN_SALES_SQL = f"WITH {CLEAN_CTES_SQL} SELECT * FROM clean_sales"

PRICE_OUTLIERS_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT f.* FROM shop_sales_feed f
WHERE price::DOUBLE < (SELECT m - 3 * sd FROM price_stats)
   OR price::DOUBLE > (SELECT m + 3 * sd FROM price_stats)"""

LABEL_BLANK_LOCATIONS_SQL = """
SELECT customer_id, age, gender,
       CASE WHEN location = '' THEN 'Not Available' ELSE location END AS location, join_date
FROM shop_customers"""
