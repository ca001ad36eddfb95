"""Accounting and business analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from settlebook.analytics import accounts, products, refunds, sketches
from settlebook.queries.inputs import QueryInputs


def monthly_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly marketplace fees and other charges, with year-to-date totals and share of sales."""
    return accounts.compute_monthly_expenses(QueryInputs(spark, data_dir).postings)


def overhead_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each store's monthly account-level charges to its SKUs pro rata by sales, exact to the cent."""
    return accounts.allocate_overhead(QueryInputs(spark, data_dir).postings)


def tax_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Canadian tax collected, refunded, withheld and payable by month and tax code."""
    inputs = QueryInputs(spark, data_dir)
    return accounts.compute_tax_liability(inputs.ledger, inputs.tax_locations)


def month_end_receivable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's month-end balance receivable from the marketplace."""
    return accounts.compute_month_end_receivable(QueryInputs(spark, data_dir).ledger)


def sku_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly profit per master SKU after discounts, refunds, fees and product cost."""
    inputs = QueryInputs(spark, data_dir)
    return products.compute_sku_profitability(
        inputs.postings, inputs.sku_map, inputs.costs
    )


def price_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each master SKU's month-over-month sales change into volume and price effects."""
    inputs = QueryInputs(spark, data_dir)
    return products.compute_price_volume_variance(inputs.postings, inputs.sku_map)


def sku_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all master SKUs by sales within each country and assign an ABC class."""
    inputs = QueryInputs(spark, data_dir)
    return products.rank_skus_by_revenue(inputs.postings, inputs.sku_map)


def promotion_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion's discount cost with the sales of the orders that used it."""
    return products.compute_promotion_costs(QueryInputs(spark, data_dir).postings)


def refund_sale_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original sale, keeping unmatched refunds."""
    return refunds.match_refunds_to_sales(QueryInputs(spark, data_dir).postings)


def refund_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refunds over time for each monthly sales cohort, as the basis for a refund reserve."""
    return refunds.compute_refund_cohorts(QueryInputs(spark, data_dir).postings)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and SKUs sold per month and country, with rollup totals."""
    return sketches.estimate_distinct_orders(QueryInputs(spark, data_dir).postings)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and country."""
    return sketches.compute_order_value_quantiles(QueryInputs(spark, data_dir).postings)


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that account for at least 0.5% of a country's sale lines."""
    return sketches.find_frequent_skus(QueryInputs(spark, data_dir).postings)
