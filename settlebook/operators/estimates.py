"""Order tax reports that ignore posting dates: flat-rate estimates and net item amounts."""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from settlebook.functions.money import safe_ratio
from settlebook.operators.items import (
    is_item_amount,
    measure_totals,
    measures_from_columns,
    with_amount_columns,
)
from settlebook.operators.postings import postings_of
from settlebook.profiles import NET_SHIPPING_TAX, US, Measures, Profile
from settlebook.schemas import ITEM_KEY
from settlebook.validation import require_columns

_NET_MEASURES = Measures(shipping_tax=NET_SHIPPING_TAX)


def estimate_flat_rate_tax(
    postings: DataFrame,
    product_rate: Decimal = Decimal("0.10"),
    shipping_rate: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Estimate the tax and total of each order row at both the flat product rate and the flat shipping rate.

    Results are not rounded: the decimal scale is 4, or higher if the rates require it.
    """
    scale = 2 + max(
        2, *(-rate.as_tuple().exponent for rate in (product_rate, shipping_rate))
    )
    amount = coalesce("amount", lit(0))
    factors = {
        "product_amount": Decimal(1),
        "product_tax": product_rate,
        "total_amount": 1 + product_rate,
        "shipping": Decimal(1),
        "shipping_tax": shipping_rate,
        "total_shipping": 1 + shipping_rate,
    }
    return postings.filter("is_order_amount").select(
        "file_id",
        "line_no",
        *ITEM_KEY,
        "component",
        *(
            (amount * lit(factor)).cast(f"decimal({18 + scale},{scale})").alias(name)
            for name, factor in factors.items()
        ),
        when(amount != 0, float(product_rate)).alias("tax_rate"),
    )


def compute_net_item_amounts(
    items: DataFrame, profile: Profile = US, key: Sequence[str] = ITEM_KEY
) -> DataFrame:
    """Compute all-time amounts per order item, with shipping tax net of all withholding and an unrounded tax rate.

    `items` is either a ledger or, if it has no `amount` column, a wide table with one row per item and one
    column per component, named `description:type`.
    """
    require_columns(items, key, "the item table")
    if "amount" in items.columns:
        item_postings = postings_of(
            items, replace(profile, measures=_NET_MEASURES)
        ).filter(is_item_amount())
        measures = item_postings.groupBy(*key).agg(*measure_totals())
    else:
        measures = measures_from_columns(items, _NET_MEASURES, key)
    amounts = with_amount_columns(measures, key)
    return amounts.withColumn(
        "tax_rate", safe_ratio(col("product_tax"), col("product_amount"))
    )
