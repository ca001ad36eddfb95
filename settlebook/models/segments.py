"""Cluster listings by sales volume and by refunds, fees and discounts as shares of sales."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, log, stddev_pop, when

from settlebook.distributed.concurrent import run_concurrently
from settlebook.functions.money import safe_ratio, total
from settlebook.functions.rows import (
    is_booked,
    is_order,
    is_principal,
    is_refund,
    has_amount_type,
)
from settlebook.models.features import with_features
from settlebook.profiles import ITEM_FEES, PROMOTION
from settlebook.storage.scratch import materialize

FEATURES = ("log_sales", "refund_share", "fee_share", "discount_share")


def sku_segments(
    postings: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return the `FEATURES` and zero-based k-means `segment` of each country's SKUs with positive sales.

    Features are scaled to unit variance so that none dominates the distance through scale alone. K-means can
    converge to a poor local optimum, so the lowest-cost model of `num_runs` initializations is used.
    """
    listings = materialize(_build_sku_features(postings), "listings")
    stddevs = listings.agg(*map(stddev_pop, FEATURES)).first()
    if not any(stddevs):
        return listings.withColumn("segment", lit(0))

    scaled_columns = {
        f"scaled_{name}": col(name) / (stddev or 1.0)
        for name, stddev in zip(FEATURES, stddevs, strict=True)
    }
    features_df = with_features(
        listings.withColumns(scaled_columns), list(scaled_columns)
    )
    # The default solver fails when there are fewer distinct points than clusters.
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01, solver="row")
        for seed in range(num_runs)
    )
    fit_tasks = [partial(estimator.fit, features_df) for estimator in estimators]
    best_model = min(
        run_concurrently(listings.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).select(
        *listings.columns, col("prediction").alias("segment")
    )


def _build_sku_features(postings: DataFrame) -> DataFrame:
    sales = total(where=is_order() & is_principal())

    def share_of_sales(condition: Column) -> Column:
        return least(
            greatest(safe_ratio(-total(where=condition), sales), lit(0.0)), lit(1.0)
        )

    return (
        postings.filter(
            (is_order() | is_refund()) & col("sku").isNotNull() & is_booked()
        )
        .groupBy("country", "sku")
        .agg(
            when(sales > 0, log(sales)).alias("log_sales"),
            share_of_sales(is_refund() & is_principal()).alias("refund_share"),
            share_of_sales(has_amount_type(ITEM_FEES)).alias("fee_share"),
            share_of_sales(has_amount_type(PROMOTION)).alias("discount_share"),
        )
        .filter(col("log_sales").isNotNull())
    )
