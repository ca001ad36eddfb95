"""Aggregate sales per product as input to the product checks, analyses and forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from settlebook.functions.money import sum_non_key_columns, total, total_units
from settlebook.functions.rows import is_sale


def aggregate_master_sku_sales(
    postings: DataFrame,
    sku_map: DataFrame,
    by: Sequence[str] = ("country", "month_key"),
) -> DataFrame:
    """Aggregate sale rows into `units` and `sales` per `master_sku` and the `by` columns. Unmapped SKUs are excluded."""
    sku_totals = (
        postings.filter(is_sale())
        .groupBy(*by, "sku")
        .agg(total_units().alias("units"), total().alias("sales"))
    )
    return roll_up_to_master(sku_totals, sku_map, by)


def roll_up_to_master(
    sku_totals: DataFrame, sku_map: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Roll up totals from channel `sku` to `master_sku` within each `by` group, preserving column types.

    Joining pre-aggregated totals instead of ledger rows prevents high-volume SKUs from skewing the join.
    """
    agg_exprs = sum_non_key_columns(sku_totals, [*by, "sku"])
    return (
        sku_totals.join(sku_map.select("sku", "master_sku"), "sku")
        .groupBy(*by, "master_sku")
        .agg(*agg_exprs)
    )
