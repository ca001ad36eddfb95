"""Build order details: each month's items with their amounts, units, master SKU and tax code.

An item's units come from that month's principal rows. If its price was posted in another month or is
missing, the units are recovered from the item's withheld-tax order rows, regardless of marketplace or date
and including undated rows. These rows are not deduplicated, so two of them double the units.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from settlebook.distributed.joins import KeySample, lookup_join
from settlebook.functions.money import sum_non_key_columns, total_units
from settlebook.functions.rows import (
    has_item_key,
    is_order,
    is_principal,
    has_amount_type,
    is_posted_in,
)
from settlebook.functions.rules import by_country, tax_code
from settlebook.functions.text import null_to_empty
from settlebook.operators.items import (
    MEASURE_COLUMNS,
    MONTH_ITEM_KEY,
    is_item_amount,
    measure_totals,
    with_amount_columns,
)
from settlebook.operators.postings import postings_of
from settlebook.periods import ALL_TIME, Period
from settlebook.profiles import PROFILES, WITHHELD_TAX, Profile
from settlebook.schemas import ITEM_KEY
from settlebook.validation import require_columns

COUNTRY_ITEM_KEY = ("country", *ITEM_KEY)


def order_details(
    ledger: DataFrame,
    sku_map: DataFrame,
    profiles: Sequence[Profile] = PROFILES,
    tax_locations: DataFrame | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Return order amounts for the profiles' countries with `qty`, `master_sku` and any applicable tax columns."""
    postings = postings_of(ledger, *profiles)
    items = build_order_items(postings, period).drop("is_recovered")
    return with_lookups(
        items, sample_item_keys(postings, period), sku_map, profiles, tax_locations
    )


def sample_item_keys(postings: DataFrame, period: Period = ALL_TIME) -> KeySample:
    """Sample the SKUs and order ids of the period's items so that lookup joins can detect hot keys."""
    item_rows = postings.filter(is_item_amount())
    return KeySample(
        item_rows if period == ALL_TIME else item_rows.filter(is_posted_in(period)),
        "sku",
        "order_id",
    )


def build_order_items(postings: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return order amounts with `qty`, setting `is_recovered` where it does not come from a principal row."""
    return with_amount_columns(
        resolve_order_units(item_totals(postings, period)),
        MONTH_ITEM_KEY,
        "qty",
        "is_recovered",
    )


def is_withheld_tax() -> Column:
    """Match withheld-tax order rows from which an item's units can be recovered."""
    return is_order() & has_amount_type(WITHHELD_TAX) & has_item_key()


def item_totals(
    postings: DataFrame,
    period: Period = ALL_TIME,
    partition_cols: Sequence[str] = (),
    money: Mapping[str, Sequence[str]] = MEASURE_COLUMNS,
) -> DataFrame:
    """Aggregate the ledger totals needed for order details per item and month, in a single pass.

    Returns the `money` columns plus `principal_units` (null without a principal row), `withheld_units`
    and `withheld_rows`. Withheld-tax rows that are not on the order report are grouped under a null `month_key`.
    All aggregates are sums, so partial results can be combined with `merge_totals`.
    `partition_cols`, such as `file_id`, split the ledger into groups that are aggregated independently.
    """
    is_withheld = has_amount_type(WITHHELD_TAX)
    report_month = when(is_item_amount() & is_posted_in(period), col("month_key"))
    return (
        postings.filter(is_item_amount() | is_withheld_tax())
        .filter(is_posted_in(period) | is_withheld)
        .withColumn("month_key", report_month)
        .groupBy(*partition_cols, *MONTH_ITEM_KEY)
        .agg(
            *measure_totals(money),
            F.sum(when(is_principal(), coalesce("quantity_purchased", lit(0)))).alias(
                "principal_units"
            ),
            total_units(where=is_withheld).alias("withheld_units"),
            count_if(is_withheld).alias("withheld_rows"),
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum partial results of `item_totals`, such as those from separate batches."""
    return totals.groupBy(*MONTH_ITEM_KEY).agg(
        *sum_non_key_columns(totals, MONTH_ITEM_KEY)
    )


def resolve_order_units(
    totals: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply `with_units` to the item totals and keep the rows that are on the order report."""
    return with_units(totals, partition_cols).filter(col("month_key").isNotNull())


def with_units(totals: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add `qty` and `is_recovered` to the item totals, and replace the withheld totals with sums across all months.

    Each window partition holds one row per month of an item, regardless of how many ledger rows the item has.
    """
    item_window = Window.partitionBy(*partition_cols, *COUNTRY_ITEM_KEY)
    principal_units = col("principal_units")
    summed = totals.withColumns(
        {
            name: F.sum(name).over(item_window)
            for name in ("withheld_units", "withheld_rows")
        }
    )
    return summed.withColumns(
        {
            "qty": coalesce(principal_units, "withheld_units"),
            "is_recovered": principal_units.isNull(),
        }
    )


def recover_quantities(postings: DataFrame) -> DataFrame:
    """Return order items without a principal row in their month, with the recovered `qty` and `withheld_rows` count."""
    return (
        resolve_order_units(item_totals(postings))
        .filter("is_recovered")
        .select(*MONTH_ITEM_KEY, "withheld_rows", "qty")
    )


def join_quantities(amounts: DataFrame, quantities: DataFrame) -> DataFrame:
    """Left join `qty` from the matching quantity report onto a stored order report; null for unmatched rows."""
    join_key = [
        name for name in ("country", "month_key") if name in amounts.columns
    ] + list(ITEM_KEY)
    require_columns(amounts, join_key, "the order report")
    require_columns(
        quantities, [*join_key, "quantity_purchased"], "the quantity report"
    )
    return amounts.join(
        quantities.select(*join_key, col("quantity_purchased").alias("qty")),
        join_key,
        "left",
    )


def fill_missing_quantities(items: DataFrame, postings: DataFrame) -> DataFrame:
    """Replace each null `qty` with the units recovered from `postings`, defaulting to 0.

    Few items are missing units, so the postings are filtered to those items before any shuffle. `items` is
    read twice.
    """
    missing_qty_keys = (
        items.filter(col("qty").isNull()).select(*COUNTRY_ITEM_KEY).distinct()
    )
    withheld_postings = lookup_join(
        postings.filter(is_withheld_tax()), missing_qty_keys, COUNTRY_ITEM_KEY, "inner"
    )
    recovered_units = withheld_postings.groupBy(*COUNTRY_ITEM_KEY).agg(
        total_units().alias("recovered_units")
    )
    joined = items.join(recovered_units, list(COUNTRY_ITEM_KEY), "left")
    return joined.withColumn("qty", coalesce("qty", "recovered_units", lit(0))).select(
        items.columns
    )


def with_lookups(
    items: DataFrame,
    keys_from: DataFrame | KeySample,
    sku_map: DataFrame,
    profiles: Sequence[Profile],
    tax_locations: DataFrame | None = None,
) -> DataFrame:
    """Add `master_sku`, and the tax columns if any profile has tax codes. See `lookup_join` for `keys_from`."""
    details = with_master_sku(items, sku_map, keys_from)
    if any(profile.tax_codes for profile in profiles):
        details = with_tax_code(details, tax_locations, profiles, keys_from)
    return details


def with_master_sku(
    df: DataFrame, sku_map: DataFrame, keys_from: DataFrame | KeySample | None = None
) -> DataFrame:
    """Add `master_sku` by joining on the exact, untrimmed `sku`; null if it is unmapped."""
    return lookup_join(
        df, sku_map.select("sku", "master_sku"), ["sku"], keys_from=keys_from
    )


def with_tax_code(
    df: DataFrame,
    tax_locations: DataFrame | None,
    profiles: Sequence[Profile] = PROFILES,
    keys_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Add the order's `tax_location` and `tax_code`: '' if unknown, null in a country without tax codes."""
    taxed_profiles = [profile for profile in profiles if profile.tax_codes]
    if not taxed_profiles:
        return df.withColumns(
            dict.fromkeys(("tax_location", "tax_code"), lit(None).cast("string"))
        )
    if tax_locations is None:
        with_location = df.withColumn("tax_location", lit(""))
    else:
        with_location = lookup_join(
            df,
            tax_locations.select("order_id", "tax_location"),
            ["order_id"],
            keys_from=keys_from,
        )
    location = null_to_empty("tax_location")
    return with_location.select(
        *df.columns,
        by_country(taxed_profiles, lambda _: location).alias("tax_location"),
        by_country(
            taxed_profiles, lambda profile: tax_code(location, profile.tax_codes)
        ).alias("tax_code"),
    )
