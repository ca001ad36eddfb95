"""Impute missing unit costs for sold products.

Sellers apply similar markups to similar products, so a linear regression predicts the log cost-to-price
ratio from the product group and log price.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, least, lit, log, when

from settlebook.functions.rows import is_sale
from settlebook.models.features import product_group, with_features
from settlebook.operators.lookups import filter_product_mappings
from settlebook.operators.sales import roll_up_to_master
from settlebook.storage.scratch import materialize

# Clipping bound that keeps estimates positive and finite for extreme prices; exp(20) is about 500 million.
_MAX_LOG_RATIO = 20.0


def estimate_costs(
    postings: DataFrame,
    sku_map: DataFrame,
    costs: DataFrame,
    categories: DataFrame,
    holdout_interval: int = 5,
) -> DataFrame:
    """Return the `known_cost`, `estimated_cost` and `subset` of each sold product.

    Products without a positive cost are labeled `missing`. Those on every `holdout_interval`-th row of the
    cost sheet are held out as `test` to evaluate the estimates. The rest are `train`.
    If the training set is empty, the estimate falls back to the selling price.
    """
    amount = col("amount")
    quantity = col("quantity_purchased")
    sku_totals = (
        postings.filter(is_sale() & (amount > 0) & (quantity > 0))
        .groupBy("sku")
        .agg(
            F.sum(log(amount) - log(quantity)).alias("log_prices"),
            count("*").alias("lines"),
        )
    )
    known_cost = when(col("product_cost") > 0, col("product_cost"))
    subset = (
        when(known_cost.isNull(), "missing")
        .when(col("row_seq") % holdout_interval == 0, "test")
        .otherwise("train")
    )
    products = (
        roll_up_to_master(sku_totals, filter_product_mappings(sku_map), by=[])
        .join(costs, "master_sku", "left")
        .join(categories, "master_sku", "left")
        .select(
            "master_sku",
            subset.alias("subset"),
            known_cost.alias("known_cost"),
            (col("log_prices") / col("lines")).alias("log_price"),
            product_group("master_sku").alias("product_group"),
        )
    )
    products = with_features(
        materialize(products, "products"), ["log_price"], ["product_group"]
    )

    train_df = products.filter(col("subset") == "train").withColumn(
        "label", log("known_cost") - col("log_price")
    )
    if train_df.isEmpty():
        predictions = products.withColumn("prediction", lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=0.005)
            .fit(train_df)
            .transform(products)
        )
    log_ratio = greatest(least("prediction", lit(_MAX_LOG_RATIO)), lit(-_MAX_LOG_RATIO))
    estimate = exp(col("log_price") + log_ratio)
    return predictions.select(
        "master_sku", "subset", "known_cost", estimate.alias("estimated_cost")
    )
