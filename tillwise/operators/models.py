"""Models over buyer and category histories: clusters, repeat propensity, forecasts.

All three fit with Spark ML or built-in aggregates, so training data stays
distributed; only model coefficients (a few numbers) live on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import money
from ..sources.sinks import stored
from .rfm import rfm_measures

RFM_FEATURES = ("recency", "frequency", "monetary_d")


def customer_rfm_clusters(sales: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Group buyers into ``k`` clusters on standardised recency, frequency and monetary.

    K-means (k-means|| start, Lloyd passes) refines the centres over repeated
    distributed passes.  ``distance`` is the distance to the buyer's centre in
    standardised units.  The measures are stored first, so that scaling,
    fitting and scoring don't each sum up the sales again.
    """
    measures = rfm_measures(sales).withColumn("monetary_d", F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)))
    m = stored(measures, "rfm_measures")
    assembler = VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(m)
    scored = model.transform(m)
    centres = model.stages[-1].clusterCenters()
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    feats = vector_to_array("_features")
    own = F.element_at(centre_arr, F.col("cluster") + 1)
    dist = F.sqrt(F.aggregate(
        F.arrays_zip(feats.alias("x"), own.alias("c")),
        F.lit(0.0),
        lambda acc, z: acc + (z["x"] - z["c"]) * (z["x"] - z["c"]),
    ))
    return scored.select(
        "customer_id", "recency", "frequency", money("monetary").alias("monetary"),
        F.col("cluster").cast("int"), dist.alias("distance"),
    )


def _histories(sales: DataFrame, cutoffs: dict[str, Column], horizon_days: int) -> DataFrame:
    """One row per buyer with a struct per cutoff: their history up to it, and whether they bought in the days after.

    One pass over the sales serves all cutoffs.  Lines are first reduced to
    receipts, whose number is then a plain count.
    """
    day = F.col("transaction_date")
    of_receipt, of_buyer = [], []
    for name, cutoff in cutoffs.items():
        past = day <= cutoff
        of_receipt.append(F.struct(
            F.max(F.when(past, day)).alias("last"),
            F.min(F.when(past, day)).alias("first"),
            F.count_if(past).alias("lines"),
            F.sum(F.when(past, F.col("revenue"))).alias("spend"),
            F.count_if(past & (day > F.date_sub(cutoff, 90))).alias("lines_90d"),
            F.max((day > cutoff) & (day <= F.date_add(cutoff, horizon_days))).alias("bought_next"),
        ).alias(name))
        of_buyer.append(F.struct(
            cutoff.alias("cutoff"),
            F.datediff(cutoff, F.max(f"{name}.last")).alias("recency"),
            F.datediff(cutoff, F.min(f"{name}.first")).alias("tenure"),
            F.sum(f"{name}.lines").alias("lines"),
            F.count_if((F.col(f"{name}.lines") > 0) & F.col("transaction_id").isNotNull()).alias("receipts"),
            F.coalesce(F.sum(f"{name}.spend").cast("double"), F.lit(0.0)).alias("spend"),
            F.sum(f"{name}.lines_90d").alias("lines_90d"),
            F.max(f"{name}.bought_next").alias("bought_next"),
        ).alias(name))
    key = ["customer_id", "transaction_id"]
    receipts = sales.filter(F.col("customer_id").isNotNull()).repartition(*key).groupBy(*key).agg(*of_receipt)
    return receipts.groupBy("customer_id").agg(*of_buyer)


def _history_features(histories: DataFrame, customers: DataFrame, name: str) -> DataFrame:
    """Features of the buyers with a line on or before the cutoff ``name``."""
    per = histories.select("customer_id", f"{name}.*").filter(F.col("lines") > 0)
    ages = customers.select("customer_id", F.col("age").cast("double").alias("age"))
    joined = per.join(ages, "customer_id", "left")
    return joined.withColumns({
        "age_known": F.col("age").isNotNull().cast("double"),
        "age": F.coalesce("age", F.lit(0.0)),
        "log_spend": F.log1p(F.greatest(F.col("spend"), F.lit(0.0))),
    })


PROPENSITY_FEATURES = ("recency", "tenure", "lines", "receipts", "log_spend", "lines_90d", "age", "age_known")


def repeat_purchase_propensity(
    sales: DataFrame,
    customers: DataFrame,
    cutoff: dt.date | str | None = None,
    horizon_days: int = 90,
) -> DataFrame:
    """Chance that each buyer buys again within ``horizon_days`` after ``cutoff``.

    A logistic regression is trained on the same features taken one horizon
    earlier (history up to ``cutoff - horizon``, label = bought in the next
    horizon), then applied to the history up to ``cutoff``.  The default
    cutoff is one horizon before the last sale date, so outcomes after it
    are known and can be compared with the scores.
    """
    dated = sales.filter(F.col("transaction_date").isNotNull())
    if cutoff is None:
        cut = F.date_sub(dated.agg(F.max("transaction_date")).scalar(), horizon_days)
    else:
        cut = F.lit(cutoff).cast("date")
    cutoffs = {"training": F.date_sub(cut, horizon_days), "current": cut}
    histories = stored(_histories(dated, cutoffs, horizon_days), "purchase_histories")
    train = _history_features(histories, customers, "training").withColumn("label", F.col("bought_next").cast("double"))
    assembler = VectorAssembler(inputCols=list(PROPENSITY_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(_history_features(histories, customers, "current"))
    return scored.select(
        "customer_id", "cutoff",
        vector_to_array("probability")[1].alias("propensity"),
        F.col("bought_next").alias("bought_again"),
    )


def category_revenue_forecast(products: DataFrame, sales: DataFrame, history_months: int | None = None) -> DataFrame:
    """Next month's revenue per category from a trend and seasonal fit.

    Per category, monthly revenue (all of it, or the last ``history_months``
    months) is fitted with a least-squares line (``regr_slope``/``regr_intercept``); the
    forecast is the line's value next month scaled by that calendar month's
    average ratio of actual to fitted revenue in earlier years, when known.
    """
    dated = sales.filter(F.col("transaction_date").isNotNull())
    per_product = dated.groupBy(F.trunc("transaction_date", "month").alias("month"), "product_id").agg(
        F.sum("revenue").alias("revenue")
    )
    monthly = per_product.join(products.select("product_id", "category"), "product_id").groupBy(
        "category", "month"
    ).agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))
    last = monthly.agg(F.max("month")).scalar()
    idx = (F.year("month") - F.year(last)) * 12 + (F.month("month") - F.month(last))
    recent = monthly.withColumn("t", idx.cast("double"))
    if history_months is not None:
        recent = recent.filter(F.col("t") > -history_months)
    fit = recent.groupBy("category").agg(
        F.regr_slope("revenue", "t").alias("slope"),
        F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean_revenue"),
        F.count(F.lit(1)).alias("months_used"),
    )
    fitted = recent.join(fit, "category").withColumn(
        "ratio", F.try_divide(F.col("revenue"), F.col("intercept") + F.col("slope") * F.col("t"))
    )
    next_month = F.add_months(last, 1)
    season = fitted.filter(F.month("month") == F.month(next_month)).groupBy("category").agg(
        F.avg("ratio").alias("season")
    )
    trend = F.coalesce(F.col("intercept") + F.col("slope"), F.col("mean_revenue"))
    seasonal = F.when(F.col("season") > 0, F.col("season")).otherwise(F.lit(1.0))
    out = fit.join(season, "category", "left")
    return out.select(
        "category",
        next_month.alias("forecast_month"),
        F.round(F.greatest(trend * seasonal, F.lit(0.0)), 2).alias("forecast_revenue"),
        F.round("slope", 2).alias("monthly_trend"),
        "months_used",
    )
