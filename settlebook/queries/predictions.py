"""Queries that train models on the ledger. Each returns actual outcomes alongside predictions for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from settlebook.models import (
    anomalies,
    costs,
    demand,
    features,
    fees,
    refunds,
    segments,
)
from settlebook.queries.inputs import QueryInputs

TRAINING_CUTOFF = date(2025, 1, 1)
FORECAST_MONTH = date(2025, 4, 1)


def refund_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a refund within 60 days for each purchase on or after the cutoff."""
    inputs = QueryInputs(spark, data_dir)
    return refunds.refund_risk(inputs.postings, _load_listings(inputs), cutoff)


def sku_demand_forecast(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Forecast a month's units per master SKU, alongside actual units for that month and the previous one."""
    inputs = QueryInputs(spark, data_dir)
    return demand.forecast_demand(inputs.postings, inputs.sku_map, month)


def expected_item_fees(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compare actual and predicted fees for each order item on or after the cutoff."""
    inputs = QueryInputs(spark, data_dir)
    return fees.expected_fees(inputs.postings, _load_listings(inputs), cutoff)


def missing_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit cost of every sold master SKU, training on those with a known cost."""
    inputs = QueryInputs(spark, data_dir)
    return costs.estimate_costs(
        inputs.postings, inputs.sku_map, inputs.costs, _load_categories(inputs)
    )


def sku_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SKUs into five segments by sales, refunds, fees and discounts to compare listing profitability."""
    return segments.sku_segments(QueryInputs(spark, data_dir).postings)


def unusual_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank settlements by how far their mix of sales, refunds, fees and tax deviates from the store's history."""
    return anomalies.rank_settlement_anomalies(QueryInputs(spark, data_dir).postings)


def _load_categories(inputs: QueryInputs) -> DataFrame:
    return features.product_categories(inputs.landed_costs, inputs.fallback_costs)


def _load_listings(inputs: QueryInputs) -> DataFrame:
    return features.build_listings(inputs.sku_map, _load_categories(inputs))
