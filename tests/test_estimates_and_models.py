"""Estimates within their stated error, and models checked on held-out outcomes."""

import os

import pytest
from pyspark.sql import functions as F

from tillwise.operators import approx, cleaning, models, rfm
from tillwise.sources.tables import read_customers, read_products, read_sales_feed


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    customers = read_customers(spark, d)
    sales = cleaning.clean_sales(read_sales_feed(spark, d))
    return customers, read_products(spark, d), sales


def test_distinct_estimates(tables):
    _, _, sales = tables
    exact = {
        (r.year, r.month): r.n
        for r in sales.filter(F.col("transaction_date").isNotNull())
        .groupBy(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    est = {(r.year, r.month): r.active_customers_est for r in approx.approx_monthly_active_customers(sales).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    per_product = {
        r.product_id: r.n for r in sales.groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    est_p = {r.product_id: r.buyers_est for r in approx.approx_distinct_buyers_per_product(sales).collect()}
    assert est_p.keys() == per_product.keys()
    for k, n in per_product.items():
        assert abs(est_p[k] - n) <= max(1, 0.15 * n)


def _rank_ok(values, est, position, tol):
    lo = sum(v < est for v in values) + 1
    hi = sum(v <= est for v in values)
    return lo - tol <= position <= hi + tol


def test_quantile_estimates_within_rank_error(tables):
    customers, _, sales = tables
    ages = [r.age for r in customers.collect() if r.age is not None]
    q = approx.approx_age_quartiles(customers).first()
    n = len(ages)
    assert _rank_ok(ages, q.q1_est, 0.25 * n, 0.01 * n + 1)
    assert _rank_ok(ages, q.q3_est, 0.75 * n, 0.01 * n + 1)
    spend = [float(r.monetary) for r in rfm.rfm_measures(sales).collect() if r.monetary is not None]
    cuts = sorted((r.cut, r.monetary_est) for r in approx.approx_spend_quintile_cuts(sales).collect())
    assert [c for c, _ in cuts] == [1, 2, 3, 4]
    assert [m for _, m in cuts] == sorted(m for _, m in cuts)
    for cut, est in cuts:
        assert _rank_ok(spend, est, cut * 0.2 * len(spend), 0.01 * len(spend) + 1)


def test_top_products_cover_the_share(tables):
    _, _, sales = tables
    units = {r.product_id: r.u for r in sales.groupBy("product_id").agg(F.sum("quantity_purchased").alias("u")).collect()}
    total = sum(u for u in units.values() if u)
    got = {r.product_id for r in approx.approx_top_products(sales, 0.01).collect()}
    assert {p for p, u in units.items() if u and u >= 0.011 * total} <= got
    assert not {p for p in got if units[p] < 0.009 * total}


def test_approximate_scores_stay_near_exact(tables):
    _, _, sales = tables
    exact = {r.customer_id: r for r in rfm.rfm_segments(sales).collect()}
    est = {r.customer_id: r for r in approx.approx_rfm_scores(sales).collect()}
    assert est.keys() == exact.keys()
    for cid, e in est.items():
        for s in ("r_score", "f_score", "m_score"):
            assert abs(e[s] - exact[cid][s]) <= 1


def test_propensity_beats_chance_on_held_out_outcomes(tables):
    customers, _, sales = tables
    scored = models.repeat_purchase_propensity(sales, customers).collect()
    pos = [r.propensity for r in scored if r.bought_again]
    neg = [r.propensity for r in scored if not r.bought_again]
    assert pos and neg
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.6
    assert all(0.0 <= r.propensity <= 1.0 for r in scored)


def test_clusters_cover_every_buyer(tables):
    _, _, sales = tables
    out = models.customer_rfm_clusters(sales, k=4)
    buyers = rfm.rfm_measures(sales).count()
    assert out.count() == buyers
    assert {r.cluster for r in out.select("cluster").distinct().collect()} == {0, 1, 2, 3}


def test_forecast_one_row_per_category(tables):
    _, products, sales = tables
    rows = models.category_revenue_forecast(products, sales).collect()
    cats = {r.category for r in products.select("category").distinct().collect()}
    assert {r.category for r in rows} <= cats and len(rows) == len({r.category for r in rows})
    assert all(r.forecast_revenue is not None and r.forecast_revenue >= 0 for r in rows)


def test_tied_buyers_are_scored_like_the_exact_ranking(spark):
    """Of 2,000 made-up buyers, nine in ten bought once, for the same price on the same day."""
    sales = spark.range(2000).selectExpr(
        "id AS customer_id", "explode(sequence(1, IF(id % 10 = 3, 3, 1))) AS line", "IF(id % 40 = 1, NULL, 5.00BD) AS revenue"
    ).selectExpr("customer_id", "revenue", "DATE'2024-01-01' + IF(line = 1, 0, CAST(customer_id % 50 AS INT)) AS transaction_date")
    scores = ["r_score", "f_score", "m_score"]
    exact = {row.customer_id: row for row in rfm.rfm_scores(rfm.rfm_measures(sales)).collect()}
    got = {row.customer_id: row for row in approx.approx_rfm_scores(sales).collect()}
    assert got.keys() == exact.keys()
    for name in scores:
        gaps = [abs(got[i][name] - exact[i][name]) for i in exact]
        assert max(gaps) <= 1 and sum(gaps) <= 4 * 0.01 * len(exact)
