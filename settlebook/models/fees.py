"""Estimate the expected marketplace fees per order item to detect overcharges.

Each fee type is a rate times a base: the discounted price for commission, the shipping paid for chargebacks,
and units for all other fees. Rates are estimated separately for each fulfillment method. They start at the
overall median and are clipped to the interquartile range of the product group, then of the product. This
keeps past overcharges from becoming the expected rate.
"""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from settlebook.distributed.joins import lookup_join
from settlebook.functions.money import safe_ratio, total
from settlebook.functions.rows import (
    has_item_key,
    is_booked,
    is_order,
    is_principal,
    has_amount_type,
)
from settlebook.models.features import with_product
from settlebook.operators.details import COUNTRY_ITEM_KEY
from settlebook.profiles import ITEM_FEES, PROMOTION
from settlebook.storage.scratch import materialize

_COMMISSION, _CHARGEBACK, _HANDLING = _KINDS = ("commission", "chargeback", "handling")
_HIERARCHY_LEVELS = ("is_seller_shipped", "product_group", "product")
_QUARTILE_ACCURACY = 200


def expected_fees(postings: DataFrame, listings: DataFrame, cutoff: date) -> DataFrame:
    """Return `fees` and `expected_fees` for items with positive `sales` that were first sold on or after `cutoff`.

    Rates are estimated from rows posted before `cutoff`. An item's own fee rows are excluded from its fee bases.
    `listings` is the output of `features.build_listings`.
    """
    order_rows = postings.filter(is_order() & has_item_key() & is_booked())
    split_totals = _aggregate_items(
        order_rows.withColumn("is_past", col("posting_day") < lit(cutoff))
    )
    split_totals = materialize(with_product(split_totals, listings, postings), "fees")
    train_df = _with_handling_base(
        split_totals.filter(col("is_past") & (col("sales") > 0))
    )
    quartiles = materialize(_compute_rate_quartiles(train_df), "fee-rates")

    items = split_totals.groupBy(*COUNTRY_ITEM_KEY, "product_group", "product").agg(
        F.min("sale_day").alias("sale_day"),
        total("sales").alias("sales"),
        total("fees").alias("fees"),
        F.max("is_seller_shipped").alias("is_seller_shipped"),
        F.max("quantity").alias("quantity"),
        *(
            F.sum(name).alias(name)
            for name in (f"{_COMMISSION}_base", f"{_CHARGEBACK}_base", "sold_units")
        ),
    )
    items = _with_handling_base(
        items.filter((col("sales") > 0) & (col("sale_day") >= lit(cutoff)))
    )
    for depth in range(1, len(_HIERARCHY_LEVELS) + 1):
        items = _apply_level(items, quartiles, depth, keys_from=split_totals)
    expected = reduce(
        add, (col(f"{fee_type}_rate") * col(f"{fee_type}_base") for fee_type in _KINDS)
    )
    return items.select(
        *COUNTRY_ITEM_KEY, "sale_day", "sales", "fees", expected.alias("expected_fees")
    )


def _aggregate_items(order_rows: DataFrame) -> DataFrame:
    """Aggregate sales, total fees, fees by type and fee base inputs per item and `is_past` flag."""
    description = col("amount_description")
    is_fee = has_amount_type(ITEM_FEES)
    fee_type = when(description == "Commission", _COMMISSION).when(
        description == "ShippingChargeback", _CHARGEBACK
    )
    fee_type = when(is_fee, fee_type.otherwise(_HANDLING))

    def sum_amount(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("amount").cast("double"))), lit(0.0))

    # Correct for duplicates: a sale line loaded twice is still one sale and incurs its fees only once.
    sale_line_key = when(is_principal(), struct("file_id", "line_no"))
    dedup_factor = coalesce(
        try_divide(count_distinct(sale_line_key), count(sale_line_key)), lit(1)
    )
    net_price = sum_amount(is_principal()) * dedup_factor + sum_amount(
        has_amount_type(PROMOTION) & (description == "Principal")
    )
    quantity = when(
        ~is_fee & (col("quantity_purchased") > 0), col("quantity_purchased")
    )

    return order_rows.groupBy(*COUNTRY_ITEM_KEY, "is_past").agg(
        F.min(when(is_principal(), col("posting_day"))).alias("sale_day"),
        total(where=is_principal()).alias("sales"),
        (-total(where=is_fee)).alias("fees"),
        (count_if(~is_fee & (col("fulfillment_id") == "SELLER")) > 0).alias(
            "is_seller_shipped"
        ),
        *((-sum_amount(fee_type == name)).alias(f"{name}_fee") for name in _KINDS),
        greatest(net_price, lit(0.0)).alias(f"{_COMMISSION}_base"),
        greatest(sum_amount(col("measure") == "shipping"), lit(0.0)).alias(
            f"{_CHARGEBACK}_base"
        ),
        (F.sum(when(is_principal(), quantity)) * dedup_factor).alias("sold_units"),
        F.max(quantity).alias("quantity"),
    )


def _with_handling_base(items: DataFrame) -> DataFrame:
    """Add units as the handling fee base. Reports repeat the quantity on every component, so any row is a fallback."""
    return items.withColumn(
        f"{_HANDLING}_base", coalesce("sold_units", "quantity", lit(1))
    )


def _compute_rate_quartiles(train_df: DataFrame) -> DataFrame:
    """Compute rate quartiles per fee type and group at each rollup `depth`; null with fewer than two observations."""

    def rate_quartiles(fee_type: str) -> Column:
        rate = safe_ratio(col(f"{fee_type}_fee"), F.round(f"{fee_type}_base", 2))
        return when(
            count(rate) > 1,
            percentile_approx(rate, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY),
        )

    depth = len(_HIERARCHY_LEVELS) - bit_count(grouping_id())
    return train_df.rollup(*_HIERARCHY_LEVELS).agg(
        depth.alias("depth"),
        *(rate_quartiles(fee_type).alias(fee_type) for fee_type in _KINDS),
    )


def _apply_level(
    items: DataFrame, quartiles: DataFrame, depth: int, keys_from: DataFrame
) -> DataFrame:
    def adjusted_rate(fee_type: str) -> Column:
        lower, median, upper = (col(fee_type)[index] for index in range(3))
        if depth == 1:
            return coalesce(median, lit(0.0))
        return least(greatest(f"{fee_type}_rate", lower), upper)

    join_key = _HIERARCHY_LEVELS[:depth]
    level_quartiles = quartiles.filter(col("depth") == depth).select(*join_key, *_KINDS)
    joined = lookup_join(items, level_quartiles, join_key, keys_from=keys_from)
    return joined.withColumns(
        {f"{fee_type}_rate": adjusted_rate(fee_type) for fee_type in _KINDS}
    ).drop(*_KINDS)
