"""Aggregate component-level postings to one row per item, where an item is an order's SKU in one shipment.

Rows with an incomplete item key or component cannot be booked and are filtered out;
`controls.diagnostics` reports the excluded amount. The month is an ordinary grouping column, and
components are pivoted with conditional sums, so each table needs one shuffle regardless of the number of months.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from settlebook.functions.money import format_percent, total, total_units
from settlebook.functions.rows import (
    has_item_key,
    is_home_order_principal,
    is_refund,
    is_posted_in,
)
from settlebook.functions.text import quoted_col
from settlebook.periods import ALL_TIME, Period
from settlebook.profiles import MEASURE_NAMES, Measures
from settlebook.schemas import ITEM_KEY, TOTAL_TYPE

MONTH_ITEM_KEY = ("country", "month_key", *ITEM_KEY)

AMOUNT_COLUMNS = (
    "product_amount",
    "product_tax",
    "tax_rate",
    "shipping",
    "shipping_tax",
    "total_shipping",
    "giftwrap",
    "giftwrap_tax",
    "total_amount",
)

# Output columns mapped to the measures they sum: either one column per measure, or only the two booked totals.
MEASURE_COLUMNS = {name: (name,) for name in MEASURE_NAMES}
BOOKED_TOTALS = {
    "total_amount": ("product_amount", "product_tax", "giftwrap", "giftwrap_tax"),
    "total_shipping": ("shipping", "shipping_tax"),
}

# Columns of the supporting workpaper for Canadian order amounts, mapped to the components they sum.
COMPONENT_COLUMNS = {
    "principal": ("Principal:ItemPrice",),
    "principal_promotion": ("Principal:Promotion",),
    "tax": ("Tax:ItemPrice",),
    "shipping": ("Shipping:ItemPrice",),
    "shipping_promotion": ("Shipping:Promotion",),
    "shipping_tax": ("ShippingTax:ItemPrice", "Shipping:Tax"),
    "giftwrap": ("GiftWrap:ItemPrice",),
    "giftwrap_promotion": ("GiftWrap:Promotion",),
    "giftwrap_tax": ("GiftWrapTax:ItemPrice",),
    "withheld_tax": ("MarketplaceFacilitatorTax-Principal:ItemWithheldTax",),
    "withheld_vat": ("MarketplaceFacilitatorVAT-Principal:ItemWithheldTax",),
    "withheld_low_value": ("LowValueGoodsTax-Principal:ItemWithheldTax",),
    "withheld_shipping": ("MarketplaceFacilitatorTax-Shipping:ItemWithheldTax",),
    "withheld_other": ("MarketplaceFacilitatorTax-Other:ItemWithheldTax",),
}


def is_item_amount() -> Column:
    """Match order rows with an item key and a component. If dated, they put the item on the order report."""
    return (
        col("is_order_amount") & has_item_key() & col("amount_description").isNotNull()
    )


def is_shipping_amount() -> Column:
    """Match rows whose component is booked on a shipping line."""
    return col("measure").isin(*BOOKED_TOTALS["total_shipping"])


def measure_totals(
    columns: Mapping[str, Sequence[str]] = MEASURE_COLUMNS,
) -> list[Column]:
    """Return one aggregate expression per entry of `columns`, summing the postings of its measures."""
    return [
        total(where=col("measure").isin(*measures)).alias(name)
        for name, measures in columns.items()
    ]


def with_amount_columns(
    measures: DataFrame, key: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Derive the `AMOUNT_COLUMNS` from the six measures. `total_amount` excludes shipping, which is booked separately."""
    derived_cols = {
        name: reduce(add, map(col, terms)).cast(TOTAL_TYPE)
        for name, terms in BOOKED_TOTALS.items()
    }
    derived_cols["tax_rate"] = format_percent(col("product_tax"), col("product_amount"))
    return measures.withColumns(derived_cols).select(*key, *AMOUNT_COLUMNS, *extra_cols)


def aggregate_item_quantities(
    postings: DataFrame, period: Period = ALL_TIME, key: Sequence[str] = MONTH_ITEM_KEY
) -> DataFrame:
    """Sum `quantity_purchased` per `key`. Reports repeat it on every component, so only principal rows are counted."""
    sales = postings.filter(
        is_home_order_principal() & has_item_key() & is_posted_in(period)
    )
    return sales.groupBy(*key).agg(total_units().alias("quantity_purchased"))


def aggregate_order_amounts(
    postings: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Compute the `AMOUNT_COLUMNS` per month and order item. Items with only unmapped components get zeros."""
    order_rows = postings.filter(is_item_amount() & is_posted_in(period))
    return with_amount_columns(
        order_rows.groupBy(*MONTH_ITEM_KEY).agg(*measure_totals()), MONTH_ITEM_KEY
    )


def aggregate_refund_amounts(
    postings: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Compute the `AMOUNT_COLUMNS` per month and refunded item, using rows of all amount types.

    Shipping tax is always 0 for refunds, regardless of the components the profile defines for orders.
    """
    refunds = postings.filter(
        is_refund()
        & col("is_home")
        & has_item_key()
        & col("component").isNotNull()
        & is_posted_in(period)
    )
    measures = (
        refunds.groupBy(*MONTH_ITEM_KEY)
        .agg(*measure_totals())
        .withColumn("shipping_tax", lit(0).cast(TOTAL_TYPE))
    )
    return with_amount_columns(measures, MONTH_ITEM_KEY)


def pivot_item_components(
    postings: DataFrame,
    columns: Mapping[str, Sequence[str]] = COMPONENT_COLUMNS,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Pivot the items of `aggregate_order_amounts` to one column per entry of `columns`. Missing components are 0."""
    agg_exprs = [
        total(where=col("component").isin(*components)).alias(name)
        for name, components in columns.items()
    ]
    return (
        postings.filter(is_item_amount() & is_posted_in(period))
        .groupBy(*MONTH_ITEM_KEY)
        .agg(*agg_exprs)
    )


def measures_from_columns(
    wide_items: DataFrame, measures: Measures, key: Sequence[str] = ITEM_KEY
) -> DataFrame:
    """Compute the six measures from a wide item table with one column per component, named `description:type`.

    Missing columns and nulls are treated as 0.
    """
    input_cols = set(wide_items.columns)

    def sum_components(components: Sequence[str]) -> Column:
        terms = [
            coalesce(quoted_col(name).cast(TOTAL_TYPE), lit(0))
            for name in components
            if name in input_cols
        ]
        return reduce(add, terms, lit(0)).cast(TOTAL_TYPE)

    return wide_items.select(
        *key,
        *(sum_components(cols).alias(name) for name, cols in measures.by_name().items())
    )
