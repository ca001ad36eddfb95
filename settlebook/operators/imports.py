"""Build the accounting import: monthly lines per master SKU and tax code, plus shipping lines.

Unmapped SKUs get no product line, but their shipping is still booked. Countries without tax codes use ''
as the code. Shipping lines are never merged with a product whose master SKU happens to be `Shipping`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, grouping, lit, when

from settlebook.distributed.joins import KeySample
from settlebook.distributed.sizing import materialize_for_size_stats
from settlebook.functions.dates import clip_month_to_period, month_start
from settlebook.functions.money import divide_half_even, total, total_units
from settlebook.functions.rows import is_refund
from settlebook.functions.rules import SHIPPING_SKU, by_country, is_shipping_sku
from settlebook.functions.text import null_to_empty
from settlebook.operators.details import (
    sample_item_keys,
    item_totals,
    resolve_order_units,
    with_tax_code,
)
from settlebook.operators.items import (
    BOOKED_TOTALS,
    is_shipping_amount,
    aggregate_order_amounts,
    aggregate_refund_amounts,
)
from settlebook.operators.lookups import Lookups
from settlebook.operators.postings import postings_of
from settlebook.periods import ALL_TIME, Period
from settlebook.profiles import CA, PROFILES, Profile
from settlebook.schemas import TOTAL_TYPE, TOTAL_COST_TYPE, UNIT_COST_TYPE

LINE_KEY = ("country", "month_key", "master_sku", "tax_code", "is_shipping_line")

_TAX_GROUP_KEY = ("country", "month_key", "tax_code")


def order_import(
    ledger: DataFrame,
    lookups: Lookups,
    profiles: Sequence[Profile] = PROFILES,
    period: Period = ALL_TIME,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build priced import lines for the profiles' countries, separately for each group of the `scope` columns."""
    postings = postings_of(ledger, *profiles)
    items = resolve_order_units(
        item_totals(postings, period, scope, BOOKED_TOTALS), scope
    )
    return build_import_from_items(
        items, lookups, profiles, scope, sample_item_keys(postings, period)
    )


def build_import_from_items(
    items: DataFrame,
    lookups: Lookups,
    profiles: Sequence[Profile],
    scope: Sequence[str] = (),
    keys_from: KeySample | None = None,
) -> DataFrame:
    """Build priced import lines from items that have units and booked totals but are not yet joined to lookups."""
    enriched = with_tax_code(items, lookups.tax_locations, profiles, keys_from)
    return build_import_from_details(
        aggregate_sku_totals(enriched, lookups.sku_map, scope),
        lookups.costs,
        profiles,
        scope,
    )


def build_import_from_details(
    details: DataFrame,
    costs: DataFrame,
    profiles: Sequence[Profile] = PROFILES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build priced import lines from order details."""
    return price_lines(
        aggregate_line_totals(details, scope).filter(~is_empty_shipping_line()),
        costs,
        profiles,
    )


def build_refund_import(
    ledger: DataFrame,
    sku_map: DataFrame,
    tax_locations: DataFrame | None = None,
    profiles: Sequence[Profile] = PROFILES,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Build refund credit lines to book alongside the order import. Refunds have no units and therefore no cost."""
    postings = postings_of(ledger, *profiles)
    refunds = with_tax_code(
        aggregate_refund_amounts(postings, period),
        tax_locations,
        profiles,
        postings.filter(is_refund()),
    )
    lines = aggregate_line_totals(
        aggregate_sku_totals(refunds.withColumn("qty", lit(0)), sku_map)
    )
    return lines.filter(~is_empty_shipping_line()).drop("total_qty")


def aggregate_shipping_by_tax_code(
    ledger: DataFrame, tax_locations: DataFrame | None, profile: Profile = CA
) -> DataFrame:
    """Break down the import's shipping lines into fees and tax, and count the items charged for shipping."""
    postings = postings_of(ledger, profile)
    shipping_rows = postings.filter(is_shipping_amount())
    items = with_tax_code(
        aggregate_order_amounts(shipping_rows),
        tax_locations,
        [profile],
        keys_from=shipping_rows,
    )
    totals = items.groupBy("month_key", "tax_code").agg(
        count_if(col("total_shipping") != 0).alias("charged_items"),
        *(
            total(name).alias(name)
            for name in ("shipping", "shipping_tax", "total_shipping")
        ),
    )
    return totals.filter(col("total_shipping") != 0)


def aggregate_sku_totals(
    items: DataFrame, sku_map: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate items per channel SKU before joining `master_sku`, so high-volume SKUs do not skew the join."""
    sku_totals = (
        _with_default_tax_code(items)
        .groupBy(*scope, *_TAX_GROUP_KEY, "sku")
        .agg(*_total_aggregates())
    )
    return sku_totals.join(
        materialize_for_size_stats(sku_map.select("sku", "master_sku")), "sku", "left"
    )


def aggregate_line_totals(details: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum `total_qty` and `total_amount` per product and shipping line in one aggregation. Shipping may total 0."""
    group_cols = [*scope, *_TAX_GROUP_KEY]
    is_shipping = col("is_shipping_line")
    totals = (
        _with_default_tax_code(details)
        .groupingSets(
            [[*group_cols, "master_sku"], group_cols], *group_cols, "master_sku"
        )
        .agg(
            *_total_aggregates(),
            (grouping("master_sku") == 1).alias("is_shipping_line"),
        )
        .filter(is_shipping | col("master_sku").isNotNull())
    )
    lines = totals.withColumns(
        {
            "master_sku": when(is_shipping, SHIPPING_SKU).otherwise(col("master_sku")),
            "total_qty": when(is_shipping, 0).otherwise(col("qty")),
            "total_amount": when(is_shipping, col("total_shipping")).otherwise(
                col("total_amount")
            ),
        }
    )
    return lines.select(*scope, *LINE_KEY, "total_qty", "total_amount")


def is_empty_shipping_line() -> Column:
    """Match shipping lines that net to 0 and are therefore not booked."""
    return col("is_shipping_line") & (col("total_amount") == 0)


def price_lines(
    lines: DataFrame, costs: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Add `product_rate`, `product_cost` and `total_cost` to aggregated lines. Shipping is booked as one unit."""
    quantity = col("total_qty")
    default_cost = by_country(
        profiles, lambda profile: lit(profile.default_cost).cast(UNIT_COST_TYPE)
    )
    unit_cost = booked_cost(default_cost)
    unit_price = when(
        quantity > 0, divide_half_even(col("total_amount"), quantity)
    ).otherwise(0)
    return (
        lines.withColumn(
            "total_qty", when(col("is_shipping_line"), 1).otherwise(quantity)
        )
        .join(
            materialize_for_size_stats(costs.select("master_sku", "product_cost")),
            "master_sku",
            "left",
        )
        .select(
            *lines.columns,
            unit_price.cast(TOTAL_TYPE).alias("product_rate"),
            unit_cost.alias("product_cost"),
            (unit_cost * quantity).cast(TOTAL_COST_TYPE).alias("total_cost"),
        )
    )


def booked_cost(default_cost: Column) -> Column:
    """Return the unit cost to book for rows joined to the output of `resolve_unit_costs`.

    The shipping SKU costs 0 even if it is missing from both cost sheets.
    """
    cost = when(is_shipping_sku("master_sku"), 0).otherwise(
        coalesce("product_cost", default_cost)
    )
    return cost.cast(UNIT_COST_TYPE)


def with_period_bounds(lines: DataFrame, period: Period) -> DataFrame:
    """Insert `period_start` and `period_end` after `month_key`, holding the month's bounds clipped to `period`."""
    first_day, last_day = (lit(day).cast("date") for day in (period.start, period.end))
    bounds = clip_month_to_period(month_start("month_key"), first_day, last_day)
    insert_index = lines.columns.index("month_key") + 1
    return lines.withColumns(bounds).select(
        *lines.columns[:insert_index], *bounds, *lines.columns[insert_index:]
    )


def _with_default_tax_code(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "tax_code", null_to_empty("tax_code") if "tax_code" in df.columns else lit("")
    )


def _total_aggregates() -> list[Column]:
    return [
        total_units("qty").alias("qty"),
        *(total(name).alias(name) for name in BOOKED_TOTALS),
    ]
