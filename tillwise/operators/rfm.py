"""Recency, frequency and monetary (RFM) segmentation.

Per buyer: recency = days from the last purchase to the latest sale date
(or ``as_of``), frequency = sale lines, monetary = revenue.  Each measure is
cut into five equal-count tiles, 5 always best: recency descending,
frequency and monetary ascending (NULL monetary first), ties by ascending
customer id.  The three scores then name one of eight segments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import money
from .tiles import add_tiles

# Segment names, in the order their rules are tried.
SEGMENTS = (
    "Good Customer", "Loyal Customer", "New Customer", "At Risk",
    "Potential Loyalist", "Can Not Lose Them", "Lost", "Needs Attention",
)


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Segment for scores r, f, m (1..5); the first matching rule wins."""
    return (
        F.when((r == 5) & (f == 5) & (m == 5), "Good Customer")
        .when((r >= 4) & (f >= 4), "Loyal Customer")
        .when((r >= 4) & (f <= 2), "New Customer")
        .when((r <= 2) & (f >= 4), "At Risk")
        .when((r <= 3) & (f >= 3) & (m >= 3), "Potential Loyalist")
        .when((r <= 2) & (m >= 4), "Can Not Lose Them")
        .when((r <= 2) & (f <= 2) & (m <= 2), "Lost")
        .otherwise("Needs Attention")
    )


def rfm_measures(sales: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per buyer: ``customer_id, recency, frequency, monetary`` (monetary exact)."""
    known = sales.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    per = known.groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )
    if as_of is None:
        anchor = per.agg(F.max("_last")).scalar()
    else:
        anchor = F.lit(as_of).cast("date")
    return per.select(
        "customer_id",
        F.datediff(anchor, "_last").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_scores(measures: DataFrame) -> DataFrame:
    """Add exact quintile scores ``r_score, f_score, m_score`` and the segment."""
    key = F.col("customer_id").asc()
    t = add_tiles(measures, [F.col("recency").desc(), key], 5, "r_score")
    t = add_tiles(t, [F.col("frequency").asc(), key], 5, "f_score")
    t = add_tiles(t, [F.col("monetary").asc_nulls_first(), key], 5, "m_score")
    return t.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def rfm_segments(sales: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """RFM measures, scores, segment and the segment's total monetary per buyer."""
    scored = rfm_scores(rfm_measures(sales, as_of))
    totals = scored.groupBy("segment").agg(F.sum("monetary").alias("_total"))
    # at most eight segments, so the totals are safe to broadcast
    joined = scored.join(F.broadcast(totals), "segment")
    return joined.select(
        "customer_id", "recency", "frequency", money("monetary").alias("monetary"),
        "r_score", "f_score", "m_score", "segment", money("_total").alias("total_revenue"),
    )


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Per segment: buyers, revenue and mean recency, frequency and monetary."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money(F.sum(F.col("monetary").cast("decimal(23,2)"))).alias("total_revenue"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
    )


def rfm_score_codes(segments: DataFrame) -> DataFrame:
    """Three-digit score codes (``'543'``) with their segment and number of buyers."""
    code = F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
    )
    return segments.groupBy(code.alias("rfm_code"), "segment").agg(F.count(F.lit(1)).alias("customers"))


def rfm_segment_migration(
    sales: DataFrame,
    d1: dt.date | str = "2023-12-31",
    d2: dt.date | str = "2024-12-31",
) -> DataFrame:
    """How buyers moved between segments from reference date ``d1`` to ``d2``.

    Each side is ``rfm_segments`` over the lines dated on or before that
    date, with ``as_of`` = the date.  Buyers without a line by ``d1`` come
    from ``'None'``.
    """
    def at(d):
        upto = sales.filter(F.col("transaction_date") <= F.lit(d).cast("date"))
        return rfm_scores(rfm_measures(upto, d)).select("customer_id", "segment")

    before = at(d1).withColumnRenamed("segment", "segment_before")
    after = at(d2).withColumnRenamed("segment", "segment_after")
    moved = after.join(before, "customer_id", "left")
    return moved.groupBy(
        F.coalesce("segment_before", F.lit("None")).alias("segment_before"), "segment_after"
    ).agg(F.count(F.lit(1)).alias("customers"))


# DuckDB SQL for RFM, over the clean tables: exact NTILE windows.
def _sql():
    from .cleaning import CLEAN_CTES_SQL as C

    segments = """CASE WHEN r_score = 5 AND f_score = 5 AND m_score = 5 THEN 'Good Customer'
      WHEN r_score >= 4 AND f_score >= 4 THEN 'Loyal Customer'
      WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customer'
      WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
      WHEN r_score <= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Potential Loyalist'
      WHEN r_score <= 2 AND m_score >= 4 THEN 'Can Not Lose Them'
      WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
      ELSE 'Needs Attention' END"""
    scored = f"""WITH {C},
m AS (SELECT customer_id, max(transaction_date) AS last, count(*) AS frequency, sum(revenue) AS monetary
      FROM clean_sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1),
r AS (SELECT customer_id, datediff('day', last, (SELECT max(last) FROM m))::INT AS recency, frequency, monetary FROM m),
s AS (SELECT *, ntile(5) OVER (ORDER BY recency DESC, customer_id)::INT AS r_score,
        ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f_score,
        ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_id)::INT AS m_score FROM r),
g AS (SELECT *, {segments} AS segment FROM s),
seg AS (SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary, r_score, f_score, m_score, segment,
          (sum(monetary) OVER (PARTITION BY segment))::DOUBLE AS total_revenue FROM g)"""
    return {
        "rfm_segments": f"{scored} SELECT * FROM seg",
        "rfm_segment_summary": f"""{scored}
SELECT segment, count(*) AS customers, sum(monetary)::DECIMAL(23,2)::DOUBLE AS total_revenue,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary
FROM seg GROUP BY segment""",
        "rfm_score_codes": f"""{scored}
SELECT concat(r_score, f_score, m_score) AS rfm_code, segment, count(*) AS customers FROM seg GROUP BY ALL""",
    }


DUCKDB_SQL = _sql()
