"""Tests for edge cases in the accounting close rules and for invariants across reports."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from settlebook import CA, US, DateForm, InputError, Measures, Period
from settlebook.controls.diagnostics import build_ledger_to_import_bridge
from settlebook.operators import details, estimates, imports, items, summary
from settlebook.operators.lookups import Lookups, clean_sku_mapping, resolve_unit_costs
from settlebook.operators.postings import classify, postings_of
from settlebook.queries import jobs, sql
from settlebook.queries.inputs import QueryInputs
from tests.builders import (
    make_cost_sheet_df,
    make_df,
    ledger,
    make_mapping_df,
    make_posting,
    make_simple_lookups,
    tax_report,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows

WITHHELD_TAX_COMPONENT = "MarketplaceFacilitatorTax-Principal:ItemWithheldTax"


@pytest.fixture(scope="module")
def lookups(spark):
    return make_simple_lookups(spark)


def collect_units_by_month(ledger_df, lookups, **options):
    return collect_sorted_rows(
        details.order_details(ledger_df, lookups.sku_map, [US], **options),
        "month_key",
        "qty",
    )


def test_missing_quantity_is_filled_from_withheld_tax_rows_of_any_date_or_marketplace(
    spark, lookups
):
    ledger_df = ledger(
        spark,
        make_posting(day="2025-01-31", units=7),
        make_posting("Shipping:ItemPrice", day="2025-02-01"),
        make_posting(WITHHELD_TAX_COMPONENT, day="2025-01-31", units=1),
        make_posting(WITHHELD_TAX_COMPONENT, day=None, units=10),
        make_posting("Anything:ItemWithheldTax", marketplace_name="Other", units=100),
        make_posting(WITHHELD_TAX_COMPONENT, transaction_type="Refund", units=1000),
        make_posting(WITHHELD_TAX_COMPONENT, country="CA", units=1000),
    )
    assert collect_units_by_month(ledger_df, lookups) == [
        ("202501", 7),
        ("202502", 111),
    ]


def test_principal_row_with_null_quantity_prevents_quantity_fallback(spark, lookups):
    assert collect_units_by_month(
        ledger(
            spark,
            make_posting(units=None),
            make_posting(WITHHELD_TAX_COMPONENT, units=3),
        ),
        lookups,
    ) == [("202501", 0)]


def test_partial_month_period_filters_amounts_and_quantities(spark, lookups):
    ledger_df = ledger(
        spark, *(make_posting(day=f"2025-01-{day}") for day in (9, 10, 20, 21))
    )
    period = Period(date(2025, 1, 10), date(2025, 1, 20))
    import_df = imports.with_period_bounds(
        imports.order_import(ledger_df, lookups, [US], period), period
    )
    assert collect_sorted_rows(
        import_df, "period_start", "period_end", "total_qty", "total_amount"
    ) == [(period.start, period.end, 2, 20)]


def test_shipping_line_is_added_only_for_months_with_nonzero_net_shipping(
    spark, lookups
):
    ledger_df = ledger(
        spark,
        make_posting("Shipping:ItemPrice", "5", "2025-01-05"),
        make_posting(day="2025-02-05"),
        make_posting("Shipping:ItemPrice", "5", "2025-04-05"),
        make_posting("Shipping:Promotion", "-5", "2025-04-05"),
    )
    shipping_df = imports.order_import(ledger_df, lookups, [US]).filter(
        "is_shipping_line"
    )
    assert collect_sorted_rows(shipping_df, "month_key", "total_amount") == [
        ("202501", 5)
    ]


def test_product_named_shipping_has_zero_cost_and_is_separate_from_shipping_line(spark):
    custom_lookups = Lookups.from_sheets(
        make_mapping_df(spark, ("A", "Shipping")),
        *[make_cost_sheet_df(spark, ("Shipping", "9"))] * 2,
    )
    import_df = imports.order_import(
        ledger(spark, make_posting(units=2), make_posting("Shipping:ItemPrice", "5")),
        custom_lookups,
        [US],
    )
    assert collect_sorted_rows(
        import_df, "is_shipping_line", "total_qty", "total_amount", "total_cost"
    ) == [
        (False, 2, 10, 0),
        (True, 1, 5, 0),
    ]


def test_negative_quantity_has_cost_but_zero_unit_rate(spark, lookups):
    import_df = imports.order_import(
        ledger(spark, make_posting(amount="-10", units=-1)), lookups, [US]
    )
    assert collect_sorted_rows(
        import_df, "total_qty", "product_rate", "total_cost"
    ) == [(-1, 0, -2)]


def test_sums_exceeding_amount_precision_do_not_overflow(spark, lookups):
    max_amount = D("9999999999999999.99")
    import_df = imports.order_import(
        ledger(
            spark,
            *[make_posting(amount=max_amount, units=0)] * 99,
            make_posting(amount=max_amount),
        ),
        lookups,
        [US],
    )
    assert collect_sorted_rows(import_df, "total_amount", "product_rate") == [
        (max_amount * 100, max_amount * 100)
    ]


def test_refund_of_only_fees_or_shipping_tax_has_zero_amounts(spark):
    refund_fields = {"country": "CA", "transaction_type": "Refund"}
    ledger_df = ledger(
        spark,
        make_posting("Commission:ItemFees", **refund_fields),
        make_posting("ShippingTax:ItemPrice", **refund_fields),
    )
    assert collect_sorted_rows(
        items.aggregate_refund_amounts(classify(ledger_df)), *items.AMOUNT_COLUMNS
    ) == [(0, 0, "0%", 0, 0, 0, 0, 0, 0)]


def test_pivot_disambiguates_colliding_column_names(spark):
    transaction_types = ["Order", "order", "", "a.b `c`", "month_key"]
    ledger_df = ledger(
        spark,
        *(
            make_posting(amount=str(2**i), transaction_type=txn_type)
            for i, txn_type in enumerate(transaction_types)
        ),
    )
    total_row = (
        summary.pivot_summary(summary.aggregate_summary_cells(ledger_df))
        .filter("is_total")
        .first()
        .asDict()
    )
    assert (
        total_row.items()
        >= {
            "Order": 1,
            "order_": 2,
            "_": 4,
            "a.b `c`": 8,
            "month_key_": 16,
            "grand_total": 31,
        }.items()
    )


def test_written_pivot_table_has_all_transaction_types_and_row_and_column_totals(
    spark, tmp_path
):
    rows = [
        make_posting(amount="10"),
        make_posting(amount="-4", transaction_type="Refund"),
        make_posting("Commission:ItemFees", "-1.50"),
        make_posting(amount="7", day="2025-02-01", country="CA"),
    ]
    ledger(spark, *rows).write.parquet(str(tmp_path / "settlement_ledger.parquet"))
    pivot_df = jobs.monthly_summary_cross_table(spark, str(tmp_path))
    assert pivot_df.columns == [
        "country",
        "month_key",
        "amount_type",
        "is_total",
        "Order",
        "Refund",
        "grand_total",
    ]
    assert collect_sorted_rows(pivot_df) == [
        ("CA", "202502", "Grand Total", True, 7, 0, 7),
        ("CA", "202502", "ItemPrice", False, 7, 0, 7),
        ("US", "202501", "Grand Total", True, 8.5, -4, 4.5),
        ("US", "202501", "ItemFees", False, -1.5, 0, -1.5),
        ("US", "202501", "ItemPrice", False, 10, -4, 6),
    ]


def test_computes_net_item_amounts_from_wide_format(spark):
    components = {
        "Principal:ItemPrice": [80.0, None],
        "Tax:ItemPrice": [10.0, 1.0],
        "ShippingTax:ItemPrice": [0.65, None],
        "LowValueGoodsTax-Shipping:ItemWithheldTax": [-0.15, None],
    }
    wide_df = make_df(
        spark,
        order_id=["O1", "O2"],
        shipment_id=["S1", "S2"],
        sku=["A", "A"],
        **components,
    )
    amounts_df = estimates.compute_net_item_amounts(wide_df)
    assert collect_sorted_rows(
        amounts_df, "order_id", "tax_rate", "total_shipping", "giftwrap", "total_amount"
    ) == [
        ("O1", 0.125, D("0.50"), 0, 90),
        ("O2", None, 0, 0, 1),
    ]


def test_high_precision_flat_rate_is_not_rounded(spark):
    estimate_df = estimates.estimate_flat_rate_tax(
        classify(ledger(spark, make_posting(amount="0.01"))), D("0.14975")
    )
    assert collect_sorted_rows(estimate_df, "product_tax", "total_shipping") == [
        (D("0.0014975"), D("0.0105"))
    ]


def test_stepwise_joins_match_order_details_sql(spark, awkward_dir):
    inputs = QueryInputs(spark, awkward_dir)
    postings_df = inputs.postings_of(US)
    joined_df = details.join_quantities(
        items.aggregate_order_amounts(postings_df),
        items.aggregate_item_quantities(postings_df),
    )
    details_df = details.with_master_sku(
        details.fill_missing_quantities(joined_df, postings_df), inputs.sku_map
    )
    assert_matches_sql(
        details_df.drop("country"), sql.load_definition("order_details_us"), awkward_dir
    )


def test_order_details_for_whole_month_period_match_full_close(spark, awkward_dir):
    inputs = QueryInputs(spark, awkward_dir)
    period = Period(date(2024, 12, 1), date(2025, 1, 31))
    details_df = details.order_details(
        inputs.ledger, inputs.sku_map, [US, CA], inputs.tax_locations, period
    )
    expected_sql = f"SELECT * FROM ({sql.load_definition('order_details_export')}) WHERE month_key IN ('202412', '202501')"
    assert_matches_sql(details_df, expected_sql, awkward_dir)


def test_bridge_reconciles_with_ledger_and_import_totals(spark, awkward_dir):
    inputs = QueryInputs(spark, awkward_dir)
    bridge_df = build_ledger_to_import_bridge(inputs.postings, inputs.sku_map)
    assert collect_sorted_rows(
        bridge_df.agg(F.sum("row_count"), F.sum("amount"))
    ) == collect_sorted_rows(inputs.ledger.agg(count("*"), F.sum("amount")))

    imported_totals_df = (
        bridge_df.filter(col("bucket").startswith("imported"))
        .groupBy("country", "month_key")
        .sum("amount")
    )
    import_df = imports.order_import(
        inputs.ledger, inputs.lookups(with_tax_report=True)
    )
    assert collect_sorted_rows(imported_totals_df) == collect_sorted_rows(
        import_df.groupBy("country", "month_key").sum("total_amount")
    )


class TestSheets:
    def test_mapping_normalizes_headers_and_preserves_leading_zeros_in_skus(
        self, spark
    ):
        mapping_df = make_mapping_df(spark, ("00123", "007"), ("123", None)).toDF(
            "row_seq", " Channel_SKU", "SKU_BACKUP\t", "channel_sku"
        )
        assert collect_sorted_rows(
            clean_sku_mapping(mapping_df), "sku", "master_sku"
        ) == [("00123", "007"), ("123", "")]

    def test_error_names_missing_mapping_column(self, spark):
        with pytest.raises(
            InputError, match="SKU mapping lacks required columns: sku_backup"
        ):
            clean_sku_mapping(make_mapping_df(spark).drop("sku_backup"))

    def test_costs_are_read_by_position_and_invalid_landed_cost_overrides_fallback(
        self, spark
    ):
        landed_df = make_cost_sheet_df(spark, ("MA", "1"), ("MA", "n/a")).toDF(
            *["same.title"] * 11, "row_seq"
        )
        costs_df = resolve_unit_costs(
            landed_df, make_cost_sheet_df(spark, ("MA", "4"), ("MB", "6"))
        )
        assert collect_sorted_rows(
            costs_df, "master_sku", "product_cost", "cost_source"
        ) == [
            ("MA", 0, "landed"),
            ("MB", 6, "fallback"),
        ]

    def test_rejects_cost_sheet_with_too_few_columns_or_no_skus(self, spark):
        valid_df = make_cost_sheet_df(spark, ("MA", "1"))
        with pytest.raises(InputError, match="landed cost sheet has 10 columns"):
            Lookups.from_sheets(
                make_mapping_df(spark), valid_df.drop("category"), valid_df
            )
        with pytest.raises(InputError, match="fallback cost sheet lists no SKU"):
            Lookups.from_sheets(
                make_mapping_df(spark),
                valid_df,
                make_cost_sheet_df(spark, (" ", "1"), (None, "2")),
            )

    def test_null_jurisdiction_does_not_overwrite_existing_value(self, spark):
        tax_report_df = tax_report(
            spark,
            (" O1", "State", "Ontario "),
            ("O1", "State", None),
            ("O1", "state", "Alberta"),
        )
        assert collect_sorted_rows(
            make_simple_lookups(spark, tax_report_df).tax_locations
        ) == [("O1", "Ontario")]

    def test_tax_report_without_order_id_is_skipped_with_warning(self, spark, caplog):
        assert (
            make_simple_lookups(spark, tax_report(spark).drop("order_id")).tax_locations
            is None
        )
        assert "lacks required columns: order_id" in caplog.text


class TestSettings:
    def test_new_marketplace_requires_only_configuration(self, spark):
        profile = US.with_settings(
            {
                "country": "UK",
                "marketplace": "Market-UK",
                "date_form": {"order": "dmy", "separator": "/"},
                "measures": {"product_tax": ["VAT:ItemPrice"]},
                "default_cost": 1.5,
                "tax_codes": {"Wales": "VAT 20"},
            }
        )
        ledger_df = ledger(
            spark,
            *(
                make_posting(component, day="2/3/2025", country="UK")
                for component in ("Principal:ItemPrice", "VAT:ItemPrice")
            ),
        )
        costs_df = make_cost_sheet_df(spark, ("other", "9"))
        custom_lookups = Lookups.from_sheets(
            make_mapping_df(spark, ("A", "MA")),
            costs_df,
            costs_df,
            tax_report(spark, ("O1", "State", "wales")),
        )
        assert collect_sorted_rows(
            imports.order_import(ledger_df, custom_lookups, [profile])
        ) == [("UK", "202503", "MA", "VAT 20", False, 1, 20, 20, D("1.5"), D("1.5"))]

    @pytest.mark.parametrize(
        "make",
        [
            lambda: US.with_settings({"currency": "USD"}),
            lambda: US.with_settings({"measures": {"tips": []}}),
            lambda: US.with_settings({"order_amount_types": "ItemPrice"}),
            lambda: US.with_settings({"default_cost": "free"}),
            lambda: Measures(shipping_tax=("Tax:ItemPrice",)),
            lambda: DateForm("yyd", "-"),
            lambda: Period(date(2025, 2, 1), date(2025, 1, 1)),
        ],
    )
    def test_rejects_invalid_settings(self, make):
        with pytest.raises(InputError):
            make()

    def test_rejects_duplicate_country_profiles(self, spark):
        with pytest.raises(InputError, match="one profile per country"):
            classify(ledger(spark), [US, CA, US])

    def test_error_lists_all_missing_ledger_columns(self, spark):
        with pytest.raises(InputError, match="posted_date, amount_type, sku"):
            postings_of(ledger(spark).drop("sku", "posted_date", "amount_type"), US)
