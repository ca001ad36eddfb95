"""Diagnostics on the ledger rows and amounts that a close reads, excludes and repairs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from settlebook.functions.dates import date_range_aggregates
from settlebook.functions.money import total, total_units
from settlebook.functions.rows import (
    has_item_key,
    is_booked,
    is_categorised,
    has_posting_date,
    is_order,
    is_refund,
    is_summary,
    has_amount_type,
)
from settlebook.operators import lookups
from settlebook.operators.details import item_totals
from settlebook.operators.items import is_item_amount, is_shipping_amount
from settlebook.profiles import BUYER_AMOUNT_TYPES
from settlebook.schemas import TOTAL_TYPE


def run_diagnostics(
    postings: DataFrame,
    tax_report: DataFrame,
    sku_mapping: DataFrame,
    landed_costs: DataFrame,
    fallback_costs: DataFrame,
) -> DataFrame:
    """Return one row per `check_name` with its `row_count` and, for checks that count ledger rows, their `amount`."""
    items = item_totals(postings.filter(is_item_amount()))
    is_missing_units = col("month_key").isNotNull() & col("principal_units").isNull()
    costs = lookups.resolve_unit_costs(landed_costs, fallback_costs)
    counts = [
        _aggregate_counts(items, items_needing_quantity=count_if(is_missing_units)),
        _aggregate_counts(
            tax_report,
            tax_rows=F.count("*"),
            tax_state_rows=count_if(lookups.is_state_row()),
        ),
        _aggregate_counts(
            lookups.resolve_order_locations(lookups.state_rows(tax_report)),
            tax_orders=F.count("*"),
        ),
        _aggregate_counts(
            lookups.clean_sku_mapping(sku_mapping), mapped_skus=F.count("*")
        ),
        _aggregate_counts(
            costs,
            landed_skus=F.count("landed_cost"),
            fallback_skus=F.count("fallback_cost"),
        ),
    ]
    return reduce(DataFrame.unionByName, counts, _run_ledger_checks(postings))


def _run_ledger_checks(postings: DataFrame) -> DataFrame:
    """Run all ledger checks in one scan, aggregating by file and flag combination first and then by check."""
    is_dropped = is_booked() & ~_is_complete()
    conditions = {
        "ledger_rows": lit(True),
        "summary_rows": is_summary(),
        "undated_rows": ~is_summary() & ~has_posting_date(),
        "null_amount_rows": ~is_summary() & col("amount").isNull(),
        "uncategorised_rows": has_posting_date() & ~is_categorised(),
        "order_rows_lost": is_order() & is_dropped,
        "refund_rows_lost": is_refund() & is_dropped,
    }
    flags = [condition.alias(name) for name, condition in conditions.items()]
    flag_totals = postings.groupBy("file_id", *flags).agg(
        F.count("*").alias("rows"),
        F.count("posting_day").alias("dated_rows"),
        total().alias("amount"),
    )
    file_totals = flag_totals.groupBy("file_id").agg(
        F.sum("dated_rows").alias("dated_rows"),
        *(total_units("rows", col(name)).alias(name) for name in conditions),
        *(total(where=col(name)).alias(f"{name}_amount") for name in conditions),
    )
    checks = {name: (total_units(name), total(f"{name}_amount")) for name in conditions}
    return _aggregate_checks(
        file_totals,
        {**checks, "files_without_dates": (count_if(col("dated_rows") == 0), None)},
    )


def _aggregate_counts(df: DataFrame, **counts: Column) -> DataFrame:
    return _aggregate_checks(
        df, {name: (count, None) for name, count in counts.items()}
    )


def _aggregate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column | None]]
) -> DataFrame:
    """Aggregate `df` once and unpivot the result into one row per check, with its count and amount."""
    results = [
        struct(
            lit(name).alias("check_name"),
            count.alias("row_count"),
            lit(amount).cast(TOTAL_TYPE).alias("amount"),
        )
        for name, (count, amount) in checks.items()
    ]
    return df.agg(array(*results).alias("checks")).select(inline("checks"))


def _is_complete() -> Column:
    return (
        has_item_key()
        & col("amount_type").isNotNull()
        & col("amount_description").isNotNull()
    )


def classify_before_mapping() -> Column:
    """Return a posting's bucket for `build_ledger_to_import_bridge`.

    The bucket is null for product amounts, which are imported only if their SKU is mapped.
    """
    return (
        when(~has_posting_date(), "undated")
        .when(~is_order().eqNullSafe(True), "not_order")
        .when(~col("is_home").eqNullSafe(True), "other_marketplace")
        .when(~_is_complete(), "missing_key")
        .when(col("measure").isNull(), "unused_component")
        .when(is_shipping_amount(), "imported_shipping")
    )


def build_ledger_to_import_bridge(postings: DataFrame, sku_map: DataFrame) -> DataFrame:
    """Aggregate ledger rows by `bucket`: the first reason a row is excluded from the import, or its import category.

    All buckets sum to the control total, and the two imported buckets sum to the import total.
    """
    sku_totals = (
        postings.withColumn("bucket", classify_before_mapping())
        .groupBy(
            "country",
            "month_key",
            "bucket",
            when(col("bucket").isNull(), col("sku")).alias("sku"),
        )
        .agg(F.count("*").alias("row_count"), total().alias("amount"))
    )
    product_bucket = when(col("master_sku").isNull(), "unmapped_sku").otherwise(
        "imported_product"
    )
    return (
        sku_totals.join(sku_map, "sku", "left")
        .fillna("", ["month_key"])
        .groupBy(
            "country", "month_key", coalesce("bucket", product_bucket).alias("bucket")
        )
        .agg(F.sum("row_count").alias("row_count"), total().alias("amount"))
    )


def find_ignored_components(postings: DataFrame) -> DataFrame:
    """Summarise the order items' price, tax and promotion components that map to no measure in their country."""
    ignored_rows = postings.filter(
        is_order()
        & has_amount_type(*BUYER_AMOUNT_TYPES)
        & _is_complete()
        & col("measure").isNull()
        & is_booked()
    )
    return ignored_rows.groupBy("country", "component").agg(
        F.count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        total().alias("amount"),
        *date_range_aggregates(),
    )
