"""Report queries, one for each table of a monthly close."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from settlebook.operators import (
    deliveries,
    details,
    imports,
    items,
    layout,
    lookups,
    summary,
)
from settlebook.operators.postings import REQUIRED_COLUMNS
from settlebook.profiles import CA, NET_SHIPPING_TAX, US, Measures
from settlebook.queries.inputs import QueryInputs

# An additional marketplace reported in the US settlements. Supporting it only requires configuration.
MEXICO = replace(
    US,
    marketplace="Market-MX",
    measures=Measures(shipping_tax=NET_SHIPPING_TAX),
    default_cost=Decimal(0),
)

SUMMARY_COLUMNS = {
    "Order": "order_amount",
    "Refund": "refund_amount",
    "ServiceFee": "service_fee_amount",
    "other-transaction": "other_transaction_amount",
}


def clean_sku_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the mapping sheet to one master SKU per channel SKU, keeping the last entry."""
    return QueryInputs(spark, data_dir).sku_map


def unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unit cost per master SKU, preferring the landed cost over the fallback cost."""
    inputs = QueryInputs(spark, data_dir)
    lookups.validate_cost_sheets(inputs.landed_costs, inputs.fallback_costs)
    return inputs.costs.drop("row_seq")


def tax_report_state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province-level rows of the tax report, unchanged."""
    return lookups.state_rows(QueryInputs(spark, data_dir).tax_report)


def order_tax_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the province and tax code for each Canadian order."""
    return lookups.resolve_order_tax_codes(QueryInputs(spark, data_dir).tax_report)


def monthly_summary_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly summary to the fixed `SUMMARY_COLUMNS`, for consumers that need a stable schema."""
    return summary.pivot_summary(
        summary.aggregate_summary_cells(QueryInputs(spark, data_dir).ledger),
        SUMMARY_COLUMNS,
    )


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the calendar months in each store's posting date range, including months with no activity."""
    return summary.build_month_calendar(QueryInputs(spark, data_dir).postings)


def item_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold by month and order item for both countries."""
    return items.aggregate_item_quantities(QueryInputs(spark, data_dir).postings)


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakdown of the Canadian order amounts, pivoted to one column per component."""
    return items.pivot_item_components(
        QueryInputs(spark, data_dir).postings_of(CA)
    ).drop("country")


def order_amounts_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product, tax, shipping and gift-wrap amounts by month and US order item."""
    return items.aggregate_order_amounts(
        QueryInputs(spark, data_dir).postings_of(US)
    ).drop("country")


def order_amounts_ca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts, including shipping tax, by month and Canadian order item."""
    return items.aggregate_order_amounts(
        QueryInputs(spark, data_dir).postings_of(CA)
    ).drop("country")


def order_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each month's sorted US order report."""
    return layout.preview(order_amounts_us(spark, data_dir))


def order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order amounts to item quantities for both countries; `qty` is null where it has yet to be recovered."""
    postings = QueryInputs(spark, data_dir).postings
    return details.join_quantities(
        items.aggregate_order_amounts(postings),
        items.aggregate_item_quantities(postings),
    )


def recovered_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quantities from withheld tax for order items with no principal row in their month."""
    return details.recover_quantities(QueryInputs(spark, data_dir).postings)


def order_details_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly US order items with their amounts, quantity and master SKU."""
    inputs = QueryInputs(spark, data_dir)
    return layout.drop_unused_profile_columns(
        details.order_details(inputs.ledger, inputs.sku_map, [US]), US
    )


def order_details_ca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly Canadian order items with their amounts, quantity, master SKU, tax location and tax code."""
    inputs = QueryInputs(spark, data_dir)
    return layout.drop_unused_profile_columns(
        details.order_details(
            inputs.ledger, inputs.sku_map, [CA], inputs.tax_locations
        ),
        CA,
    )


def refund_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refunds by month and item for both countries, using the same measures as orders."""
    return items.aggregate_refund_amounts(QueryInputs(spark, data_dir).postings)


def order_import_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly US accounting import, with one line per master SKU and one for shipping."""
    inputs = QueryInputs(spark, data_dir)
    return layout.drop_unused_profile_columns(
        imports.order_import(inputs.ledger, inputs.lookups(), [US]), US
    )


def order_import_ca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly Canadian accounting import: one line per master SKU and tax code, plus shipping per tax code."""
    inputs = QueryInputs(spark, data_dir)
    return layout.drop_unused_profile_columns(
        imports.order_import(inputs.ledger, inputs.lookups(with_tax_report=True), [CA]),
        CA,
    )


def custom_marketplace_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the accounting import using the `MEXICO` profile."""
    inputs = QueryInputs(spark, data_dir)
    return layout.drop_unused_profile_columns(
        imports.order_import(inputs.ledger, inputs.lookups(), [MEXICO]), MEXICO
    )


def deduplicated_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both countries' import from each settlement's latest delivery, deduplicating lines to avoid double counting."""
    inputs = QueryInputs(spark, data_dir)
    ledger = inputs.ledger.select(
        *deliveries.DELIVERY_KEY, "line_no", *REQUIRED_COLUMNS
    )
    deduplicated_ledger = deliveries.deduplicate_latest_deliveries(ledger)
    return imports.order_import(
        deduplicated_ledger, inputs.lookups(with_tax_report=True)
    )


def refund_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly refund credit lines per master SKU and tax code for both countries."""
    inputs = QueryInputs(spark, data_dir)
    return imports.build_refund_import(
        inputs.ledger, inputs.sku_map, inputs.tax_locations
    )


def shipping_by_tax_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Canadian shipping fees and shipping tax by month and tax code."""
    inputs = QueryInputs(spark, data_dir)
    return imports.aggregate_shipping_by_tax_code(inputs.ledger, inputs.tax_locations)
