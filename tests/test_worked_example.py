"""End-to-end tests of a small settlement against hand-calculated reports for the US and CA profiles."""

from datetime import date
from decimal import Decimal as D

import pytest

from settlebook import CA, US
from settlebook.controls.settlements import check_settlement_totals
from settlebook.operators import details, imports, items, summary
from settlebook.operators.lookups import Lookups
from settlebook.operators.postings import classify
from tests import builders
from tests.comparison import collect_sorted_rows

WITHHELD_TAX_COMPONENT = "MarketplaceFacilitatorTax-Principal:ItemWithheldTax"


def make_settlement_df(spark, country):
    def make_row(order_number, sku, component, amount, posted_date, units, **overrides):
        fields = {
            "order_id": f"O{order_number}",
            "shipment_id": f"S{order_number}",
            "sku": sku,
            **overrides,
        }
        return builders.make_posting(
            component, amount, posted_date, country=country, units=units, **fields
        )

    return builders.ledger(
        spark,
        builders.make_summary_row("157.65", country=country),
        make_row(1, "A", "Principal:ItemPrice", "100.00", "2025-01-30", 2),
        make_row(1, "A", "Principal:Promotion", "-20.00", "2025-01-30", None),
        make_row(1, "A", "Tax:ItemPrice", "10.00", "2025-01-30", 2),
        make_row(1, "A", "Shipping:ItemPrice", "5.00", "2025-01-30", 2),
        make_row(1, "A", "ShippingTax:ItemPrice", "0.65", "2025-01-30", 2),
        make_row(1, "A", "Commission:ItemFees", "-12.00", "2025-01-30", 2),
        make_row(2, "B", WITHHELD_TAX_COMPONENT, "-3.00", "2025-01-31", 3),
        make_row(3, "X", "Principal:ItemPrice", "30.00", "2025-01-31", 1),
        make_row(3, "X", "Shipping:ItemPrice", "4.00", "2025-01-31", 1),
        make_row(4, "C", "Principal:ItemPrice", "50.00", "2025-02-01", 3),
        make_row(
            5, "A", "Principal:ItemPrice", "7.00", "2025-02-01", 1, shipment_id=None
        ),
        make_row(
            6,
            "A",
            "Principal:ItemPrice",
            "9.00",
            "2025-02-01",
            1,
            marketplace_name="Other",
        ),
        make_row(
            1,
            "A",
            "Principal:ItemPrice",
            "-40.00",
            "2025-02-02",
            None,
            transaction_type="Refund",
        ),
        make_row(
            1,
            "A",
            "Tax:ItemPrice",
            "-4.00",
            "2025-02-02",
            None,
            transaction_type="Refund",
        ),
        make_row(7, "A", "Principal:ItemPrice", "1.00", "bad", 1),
        make_row(8, "D", "Principal:ItemPrice", "20.00", "2025-02-02", 2),
    )


@pytest.fixture(scope="module")
def lookups(spark):
    return Lookups.from_sheets(
        builders.make_mapping_df(
            spark,
            ("A", "OLD"),
            (" A ", "MA"),
            ("B", "MB"),
            ("C", "MC"),
            ("D", "MD"),
            ("", "ZZ"),
        ),
        builders.make_cost_sheet_df(spark, ("MA", "10.5"), ("MB", "n/a")),
        builders.make_cost_sheet_df(spark, ("MA", "99"), ("MB", "4"), ("MD", "6")),
        builders.tax_report(
            spark,
            ("O1", "State", "Quebec"),
            ("O1", "State", "Ontario"),
            ("O2", "Country", "Canada"),
            ("O3", "State", "Alberta"),
            ("O4", "State", "Yukon"),
            ("O8", "State", "nova scotia"),
        ),
    )


@pytest.mark.parametrize("country", ["US", "CA"])
def test_settlement_totals_reconcile(spark, country):
    assert collect_sorted_rows(
        check_settlement_totals(make_settlement_df(spark, country))
    ) == [
        (
            1,
            1,
            17,
            D("157.65"),
            D("157.65"),
            0,
            True,
            date(2025, 1, 30),
            date(2025, 2, 2),
        )
    ]


def test_summary_totals_by_month_and_amount_type(spark):
    summary_df = summary.pivot_summary(
        summary.aggregate_summary_cells(make_settlement_df(spark, "US"))
    )
    assert collect_sorted_rows(
        summary_df, "month_key", "amount_type", "Order", "Refund", "grand_total"
    ) == [
        ("202501", "Grand Total", D("114.65"), 0, D("114.65")),
        ("202501", "ItemFees", -12, 0, -12),
        ("202501", "ItemPrice", D("149.65"), 0, D("149.65")),
        ("202501", "ItemWithheldTax", -3, 0, -3),
        ("202501", "Promotion", -20, 0, -20),
        ("202502", "Grand Total", 86, -44, 42),
        ("202502", "ItemPrice", 86, -44, 42),
    ]


def test_canadian_order_details(spark, lookups):
    details_df = details.order_details(
        make_settlement_df(spark, "CA"), lookups.sku_map, [CA], lookups.tax_locations
    )
    value_columns = [
        "product_amount",
        "product_tax",
        "tax_rate",
        "total_shipping",
        "total_amount",
        "qty",
        "master_sku",
        "tax_code",
    ]
    assert collect_sorted_rows(details_df, "month_key", "order_id", *value_columns) == [
        ("202501", "O1", 80, 10, "12%", D("5.65"), 90, 2, "MA", "HST ON"),
        ("202501", "O2", 0, -3, "0%", 0, -3, 3, "MB", ""),
        ("202501", "O3", 30, 0, "0%", 4, 30, 1, None, "GST"),
        ("202502", "O4", 50, 0, "0%", 0, 50, 3, "MC", ""),
        ("202502", "O8", 20, 0, "0%", 0, 20, 2, "MD", "HST NS 2025"),
    ]


def test_aggregates_refund_amounts(spark):
    refunds_df = items.aggregate_refund_amounts(
        classify(make_settlement_df(spark, "CA"))
    )
    assert collect_sorted_rows(
        refunds_df,
        "month_key",
        "order_id",
        "product_amount",
        "product_tax",
        "tax_rate",
        "total_amount",
    ) == [("202502", "O1", -40, -4, "10%", -44)]


def test_canadian_order_import(spark, lookups):
    assert collect_sorted_rows(
        imports.order_import(make_settlement_df(spark, "CA"), lookups, [CA]).drop(
            "country"
        )
    ) == [
        ("202501", "MA", "HST ON", False, 2, 90, 45, D("10.5"), 21),
        ("202501", "MB", "", False, 3, -3, -1, 0, 0),
        ("202501", "Shipping", "GST", True, 1, 4, 4, 0, 0),
        ("202501", "Shipping", "HST ON", True, 1, D("5.65"), D("5.65"), 0, 0),
        ("202502", "MC", "", False, 3, 50, D("16.67"), 0, 0),
        ("202502", "MD", "HST NS 2025", False, 2, 20, 10, 6, 12),
    ]


def test_us_order_import_excludes_shipping_tax_and_leaves_missing_costs_null(
    spark, lookups
):
    assert collect_sorted_rows(
        imports.order_import(make_settlement_df(spark, "US"), lookups, [US]).drop(
            "country", "tax_code"
        )
    ) == [
        ("202501", "MA", False, 2, 90, 45, D("10.5"), 21),
        ("202501", "MB", False, 3, -3, -1, 0, 0),
        ("202501", "Shipping", True, 1, 9, 9, 0, 0),
        ("202502", "MC", False, 3, 50, D("16.67"), None, None),
        ("202502", "MD", False, 2, 20, 10, 6, 12),
    ]
