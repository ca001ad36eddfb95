"""General ledger reports: expenses, overhead allocation, tax liability and receivables."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    desc,
    explode,
    last_day,
    lit,
    substring,
    when,
)

from settlebook.distributed.joins import lookup_join
from settlebook.distributed.running import with_running_totals
from settlebook.functions.dates import month_starts
from settlebook.functions.money import safe_ratio, total
from settlebook.functions.rows import (
    is_booked,
    has_posting_date,
    is_home_order_principal,
    is_order,
    is_refund,
    is_summary,
    has_amount_type,
)
from settlebook.functions.rules import parse_leading_date
from settlebook.functions.text import null_to_empty
from settlebook.operators.details import with_tax_code
from settlebook.operators.postings import postings_of, with_posting_day
from settlebook.profiles import (
    BUYER_AMOUNT_TYPES,
    CA,
    COLLECTED_TAX,
    ITEM_PRICE,
    PROFILES,
    PROMOTION,
    WITHHELD_TAX,
    Profile,
)
from settlebook.schemas import TOTAL_TYPE
from settlebook.storage.scratch import materialize

_CENT = Decimal("0.01")


def compute_monthly_expenses(postings: DataFrame) -> DataFrame:
    """Aggregate fees and other charges by country, month and category, with `year_to_date` and `share_of_sales`.

    Sales are aggregated in the same pass as an extra category, so the windows run over one row per category and month.
    """
    is_expense = ~has_amount_type(*BUYER_AMOUNT_TYPES)
    category_cols = ["amount_type", "amount_description"]
    monthly_totals = (
        postings.filter((is_expense | is_home_order_principal()) & has_posting_date())
        .withColumn("amount_description", null_to_empty("amount_description"))
        .groupBy("country", "month_key", *category_cols)
        .agg(total().alias("amount"))
    )
    sales = F.sum(when(~is_expense, col("amount"))).over(
        Window.partitionBy("country", "month_key")
    )
    ytd_window = Window.partitionBy(
        "country", *category_cols, substring("month_key", 1, 4)
    ).orderBy("month_key")
    return monthly_totals.withColumns(
        {
            "year_to_date": F.sum("amount").over(ytd_window).cast(TOTAL_TYPE),
            "share_of_sales": safe_ratio(col("amount"), sales),
        }
    ).filter(is_expense)


def allocate_overhead(postings: DataFrame) -> DataFrame:
    """Allocate each store's monthly account-level charges to its SKUs in proportion to sales, exact to the cent.

    Uses the largest remainder method: each share is rounded down, and leftover cents go to the largest
    remainders, with ties broken by ascending SKU. The allocations therefore always sum to the overhead.
    """
    store_month_keys = ["store_code", "month_key"]
    has_sku = col("sku").isNotNull()
    is_overhead = ~has_sku & col("order_id").isNull()
    sales_and_overhead = postings.filter(
        ((has_sku & is_home_order_principal()) | is_overhead) & has_posting_date()
    )
    sku_totals = (
        sales_and_overhead.groupBy(*store_month_keys, "sku")
        .agg(total().alias("amount"))
        .filter(~has_sku | (col("amount") > 0))
    )
    sku_totals = materialize(sku_totals, "sales")
    store_totals = sku_totals.groupBy(store_month_keys).agg(
        total(where=~has_sku).alias("overhead"), total(where=has_sku).alias("all_sales")
    )

    numerator = _to_cents(F.abs("overhead")) * _to_cents(col("amount"))
    store_sales_cents = _to_cents(col("all_sales"))
    shares = lookup_join(
        sku_totals.filter(has_sku), store_totals, store_month_keys
    ).withColumn("remainder", numerator % store_sales_cents)
    ranked = with_running_totals(
        shares,
        store_month_keys,
        [desc("remainder"), "sku"],
        {"rank": lit(1), "remainder": col("remainder")},
    )
    floor_cents = ((numerator - col("remainder")) / store_sales_cents).cast(
        "decimal(28,0)"
    )
    # The remainders sum to `store_sales_cents` times the number of leftover cents.
    gets_extra_cent = col("running_rank") * store_sales_cents <= col("group_remainder")
    abs_allocated = (floor_cents + gets_extra_cent.cast("int")) * lit(_CENT)
    allocated = (
        when(col("overhead") < 0, -abs_allocated)
        .otherwise(abs_allocated)
        .cast(TOTAL_TYPE)
    )
    return ranked.select(
        *store_month_keys,
        "sku",
        col("amount").alias("sales"),
        allocated.alias("allocated")
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(28,0)")


def compute_tax_liability(
    ledger: DataFrame, tax_locations: DataFrame | None, profile: Profile = CA
) -> DataFrame:
    """Return net revenue and the tax collected, refunded, withheld and `payable` per month and tax code."""
    is_tax = col("component").isin(*COLLECTED_TAX)
    is_revenue = col("amount_description").isin("Principal", "Shipping", "GiftWrap")
    metric_filters = {
        "net_revenue": is_revenue & has_amount_type(ITEM_PRICE, PROMOTION),
        "collected": is_tax & is_order(),
        "refunded": is_tax & is_refund(),
        "withheld": has_amount_type(WITHHELD_TAX),
    }
    postings = postings_of(ledger, profile).filter(
        (is_order() | is_refund()) & is_booked()
    )
    order_totals = postings.groupBy("country", "month_key", "order_id").agg(
        *(
            total(where=condition).alias(name)
            for name, condition in metric_filters.items()
        )
    )
    return (
        with_tax_code(order_totals, tax_locations, [profile], keys_from=postings)
        .groupBy("month_key", "tax_code")
        .agg(*(total(name).alias(name) for name in metric_filters))
        .withColumn(
            "payable",
            (col("collected") + col("refunded") + col("withheld")).cast(TOTAL_TYPE),
        )
    )


def compute_month_end_receivable(
    ledger: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Return each store's posted but undeposited balance at each month end. Files without a deposit date are ignored."""
    deposit_day = F.max(parse_leading_date("deposit_date", profiles))
    deposits = (
        ledger.filter(is_summary())
        .groupBy("file_id")
        .agg(deposit_day.alias("deposit_day"))
    )
    monthly_file_totals = (
        with_posting_day(ledger, profiles)
        .filter(has_posting_date())
        .groupBy("file_id", "store_code", "month_key")
        .agg(total().alias("amount"), F.min("posting_day").alias("oldest_day"))
    )
    # The balance is settled by the end of the deposit month, so the previous month is the last open one.
    open_months = month_starts("oldest_day", add_months("deposit_day", -1))
    return (
        monthly_file_totals.join(deposits, "file_id")
        .withColumn("open_month", explode(open_months))
        .groupBy("store_code", last_day("open_month").alias("month_end"))
        .agg(
            total().alias("receivable"),
            count_distinct("file_id").alias("open_files"),
            F.min("oldest_day").alias("oldest_day"),
        )
    )
