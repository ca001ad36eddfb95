"""Predict the probability that a new purchase will be refunded.

A logistic regression is fitted on product group, price, discount and fulfillment method. Each product's
odds are then adjusted by the smoothed ratio of its observed refunds to those the model expected.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    signum,
    unix_date,
    when,
)

from settlebook.analytics.refunds import PURCHASE_KEY
from settlebook.distributed.joins import lookup_join
from settlebook.functions.money import total_units
from settlebook.functions.rows import (
    has_purchase_key,
    is_booked,
    is_order,
    is_principal,
    is_refund,
    has_amount_type,
)
from settlebook.models.features import with_features, with_product
from settlebook.profiles import PROMOTION
from settlebook.storage.scratch import materialize

_NUMERIC_FEATURES = ["price_level", "is_discounted", "is_seller_shipped"]
_CATEGORICAL_FEATURES = ["product_group"]

# Number of expected refunds at which a product's history has the same weight as the model.
_HISTORY_PRIOR_STRENGTH = 4.0


def refund_risk(
    postings: DataFrame, listings: DataFrame, cutoff: date, horizon_days: int = 60
) -> DataFrame:
    """Score the purchases first sold on or after `cutoff`, training only on rows posted before it.

    `risk` is the predicted probability of a refund within `horizon_days` of `sale_day`, and `refunded` is the
    outcome observed in the ledger so far. `listings` is the output of `features.build_listings`.
    """
    purchases = materialize(
        with_product(_build_purchases(postings, horizon_days), listings, postings),
        "purchases",
    )
    # Labels are only known for purchases whose full horizon ends before the cutoff.
    train_df = purchases.filter(
        col("sale_day") < lit(cutoff - timedelta(days=horizon_days))
    )
    model = _fit_model(train_df)

    odds_factor = (count_if("refunded") + _HISTORY_PRIOR_STRENGTH) / (
        F.sum("base_risk") + _HISTORY_PRIOR_STRENGTH
    )
    product_factors = (
        _with_base_risk(train_df, model)
        .groupBy("product")
        .agg(odds_factor.alias("odds_factor"))
    )
    recent_purchases = _with_base_risk(
        purchases.filter(col("sale_day") >= lit(cutoff)), model
    )
    base_risk = col("base_risk")
    scaled_risk = base_risk * coalesce("odds_factor", lit(1.0))
    return lookup_join(
        recent_purchases, product_factors, ["product"], keys_from=purchases
    ).select(
        *PURCHASE_KEY,
        "sale_day",
        "refunded",
        (scaled_risk / (scaled_risk + 1 - base_risk)).alias("risk")
    )


def _build_purchases(postings: DataFrame, horizon_days: int) -> DataFrame:
    """Return one row per purchase, with features taken only from order rows posted on the day of its first sale."""
    is_sale = is_order() & is_principal()
    is_discount = (
        is_order()
        & has_amount_type(PROMOTION)
        & (col("amount_description") == "Principal")
    )
    daily_totals = (
        postings.filter(
            (is_sale | is_discount | (is_refund() & is_principal()))
            & has_purchase_key()
            & is_booked()
        )
        .groupBy(*PURCHASE_KEY, "posting_day")
        .agg(
            count_if(is_sale).alias("sales"),
            count_if(is_refund()).alias("refunds"),
            F.sum(when(is_sale, col("amount").cast("double"))).alias("paid"),
            total_units(where=is_sale).alias("units"),
            signum(count_if(is_discount)).alias("is_discounted"),
            signum(count_if(is_sale & (col("fulfillment_id") == "SELLER"))).alias(
                "is_seller_shipped"
            ),
        )
    )
    purchase_window = Window.partitionBy(*PURCHASE_KEY).orderBy(
        unix_date("posting_day")
    )
    unit_price = col("paid") / greatest("units", lit(1))
    return (
        daily_totals.withColumns(
            {
                "sale_day": F.min(when(col("sales") > 0, col("posting_day"))).over(
                    purchase_window
                ),
                "refunded": F.sum("refunds").over(
                    purchase_window.rangeBetween(0, horizon_days)
                )
                > 0,
                "price_level": F.round(log(greatest(unit_price, lit(1.0))), 1),
            }
        )
        .filter(col("posting_day") == col("sale_day"))
        .select(*PURCHASE_KEY, "sale_day", "refunded", *_NUMERIC_FEATURES)
    )


def _fit_model(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit on one weighted row per distinct feature and label combination, so iteration cost does not grow with the ledger."""
    samples = train_df.groupBy(
        *_NUMERIC_FEATURES,
        *_CATEGORICAL_FEATURES,
        col("refunded").cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    # A pseudo-count of 0.5 per class keeps the fit well defined when the ledger lacks one of the classes.
    labels = train_df.sparkSession.range(2, numPartitions=1)
    prior = labels.select(
        col("id").cast("double").alias("label"), lit(0.5).alias("weight")
    )
    samples = samples.unionByName(prior, allowMissingColumns=True).fillna(
        0.0, _NUMERIC_FEATURES
    )
    return LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4).fit(
        with_features(samples, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)
    )


def _with_base_risk(purchases: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    predictions = model.transform(
        with_features(purchases, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)
    )
    return predictions.select(
        *purchases.columns, vector_to_array("probability")[1].alias("base_risk")
    )
