"""Each query against its DuckDB SQL over the same Parquet tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from tillwise.operators import cleaning, cohorts, customers, dashboard, feed, purchasing, revenue, rfm
from tillwise.plans import from_tables
from tillwise.streaming import refresh

SQL = {
    "age_quartile_bounds": cleaning.AGE_QUARTILE_BOUNDS_SQL,
    "clean_customers": cleaning.CLEAN_CUSTOMERS_SQL,
    "clean_sales": cleaning.CLEAN_SALES_SQL,
    "price_outliers": cleaning.PRICE_OUTLIERS_SQL,
    "label_blank_locations": cleaning.LABEL_BLANK_LOCATIONS_SQL,
}
for _m in (customers, revenue, cohorts, dashboard, feed, rfm, purchasing, refresh):
    SQL.update(_m.DUCKDB_SQL)

STREAMS = {n for n in SQL if n.startswith("stream_")}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("shop_customers", "shop_products", "shop_sales_feed", "shop_returns", "shop_costs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(set(SQL) - STREAMS))
def test_matches_duckdb_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    expected = _rows(_duck(path).execute(SQL[name]).fetchall())
    got = _rows(getattr(from_tables, name)(spark, path).collect())
    assert got == expected


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_duckdb_sql(spark, data_root, name):
    path = os.path.join(data_root, "sf0.001")
    expected = _rows(_duck(path).execute(SQL[name]).fetchall())
    got = _rows(getattr(from_tables, name)(spark, path).collect())
    assert got == expected
