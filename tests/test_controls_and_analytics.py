"""Tests for controls and analytics, using small inputs with hand-computed expected results."""

from datetime import UTC, date, datetime
from decimal import Decimal as D

from settlebook.analytics import accounts, products, refunds
from settlebook.controls import audit, catalog, settlements
from settlebook.operators import summary
from settlebook.operators.lookups import clean_sku_mapping
from settlebook.operators.postings import classify
from tests.builders import make_summary_row, ledger, make_mapping_df, make_posting
from tests.comparison import collect_sorted_rows


def postings(spark, *rows):
    return classify(ledger(spark, *rows))


def make_refund(amount, day, **overrides):
    return make_posting(
        amount=amount, day=day, transaction_type="Refund", shipment_id=None, **overrides
    )


def make_identity_sku_mapping(spark, skus):
    return clean_sku_mapping(make_mapping_df(spark, *((sku, sku) for sku in skus)))


def test_redelivery_is_diffed_against_previous_file_as_multiset(spark):
    first_rows = [make_posting(file_id=1)] * 3 + [
        make_posting(file_id=1, promotion_id=None, sku="B")
    ]
    second_rows = [
        make_posting(file_id=2, promotion_id="", sku="B"),
        make_posting(file_id=2),
    ]
    reloaded_rows = [make_posting(file_id=3, line_no=9)] * 2 + [
        make_posting(file_id=3, line_no=10, promotion_id="", sku="B")
    ]
    assert collect_sorted_rows(
        settlements.diff_redeliveries(
            ledger(spark, *first_rows, *second_rows, *reloaded_rows)
        )
    ) == [
        (1, 2, 1, 1, 3, -20, False),
        (1, 3, 2, 0, 0, 0, True),
    ]


def test_nested_settlement_period_does_not_cause_false_gap(spark):
    periods = [(1, 20), (5, 10), (20, 25), (28, 30)]
    rows = [
        make_summary_row(
            "0",
            settlement_id=start,
            settlement_start_date=f"2025-1-{start}",
            settlement_end_date=f"2025-1-{end}",
        )
        for start, end in periods
    ]
    gaps_df = settlements.find_period_gaps(ledger(spark, *rows))
    assert collect_sorted_rows(gaps_df, "settlement_id", "finding", "day_count") == [
        (5, "overlap", 15),
        (28, "gap", 3),
    ]


def test_late_arrival_cutoff_is_start_of_closing_day(spark):
    postings_df = postings(
        spark,
        make_posting(
            amount="1", received_at=datetime(2025, 2, 20, 23, 59, 59, tzinfo=UTC)
        ),
        make_posting(amount="2", received_at=datetime(2025, 2, 21, tzinfo=UTC)),
    )
    assert collect_sorted_rows(
        settlements.find_late_restatements(postings_df), "closed_amount", "late_amount"
    ) == [(1, 2)]
    assert settlements.find_late_restatements(postings_df, closing_day=22).isEmpty()


def test_month_calendar_includes_leap_year_february_with_no_postings(spark):
    calendar_df = summary.build_month_calendar(
        postings(spark, make_posting(day="2024-01-30"), make_posting(day="2024-03-02"))
    )
    assert collect_sorted_rows(
        calendar_df, "period_start", "period_end", "row_count"
    ) == [
        (date(2024, 1, 30), date(2024, 1, 31), 1),
        (date(2024, 2, 1), date(2024, 2, 29), 0),
        (date(2024, 3, 1), date(2024, 3, 2), 1),
    ]


def test_monetary_unit_sample_uses_inclusive_upper_bounds(spark):
    ledger_df = ledger(
        spark,
        *(make_posting(amount=amount) for amount in ("10", "0", "-5", "45", "20")),
    )
    sample_df = audit.draw_monetary_unit_sample(ledger_df, sample_size=4, block_bits=1)
    assert collect_sorted_rows(sample_df, "running_total", "amount", "hits") == [
        (10, 10, 1),
        (60, 45, 2),
        (80, 20, 1),
    ]


def test_price_outliers_differ_from_lower_median_by_more_than_factor_of_three(spark):
    postings_df = postings(
        spark,
        *(
            make_posting(amount=price)
            for price in ("2.99", "3", "9", "10", "27", "27.01")
        ),
    )
    assert collect_sorted_rows(
        audit.find_unit_price_outliers(postings_df), "unit_price", "median_price"
    ) == [(D("2.99"), 9), (D("27.01"), 9)]


def test_mapping_suggestions_rank_by_edit_distance_then_sku(spark):
    ledger_df = ledger(
        spark,
        *(make_posting(sku=sku) for sku in ("MUG-1", " mug-2", "MUG-3", "KETTLE")),
    )
    assert collect_sorted_rows(
        catalog.suggest_mappings(
            ledger_df, make_identity_sku_mapping(spark, ["MUG-2", "MUG-1"])
        )
    ) == [
        (" mug-2", "MUG-2", "MUG-2", 0),
        ("KETTLE", None, None, None),
        ("MUG-3", "MUG-1", "MUG-1", 1),
    ]


def test_overhead_allocation_assigns_leftover_cents_by_largest_remainder_then_sku(
    spark,
):
    overhead_row = make_posting(
        "Storage:other-transaction", "-1.00", order_id=None, sku=None
    )
    sale_rows = [
        make_posting(amount=amount, sku=sku)
        for sku, amount in {"A": "1", "B": "1", "C": "1", "D": "3"}.items()
    ]
    assert collect_sorted_rows(
        accounts.allocate_overhead(postings(spark, overhead_row, *sale_rows)),
        "sku",
        "allocated",
    ) == [
        ("A", D("-0.17")),
        ("B", D("-0.17")),
        ("C", D("-0.16")),
        ("D", D("-0.50")),
    ]


def test_amount_is_receivable_at_each_month_end_before_deposit_date(spark):
    ledger_df = ledger(
        spark,
        make_summary_row("20", deposit_date="2025-03-31 10:00:00 UTC"),
        make_posting(),
        make_posting(day="2025-02-28"),
    )
    assert collect_sorted_rows(
        accounts.compute_month_end_receivable(ledger_df), "month_end", "receivable"
    ) == [
        (date(2025, 1, 31), 10),
        (date(2025, 2, 28), 20),
    ]


def test_price_volume_variance_requires_consecutive_months(spark):
    monthly_sales = [
        ("2024-12-05", "100", 3),
        ("2025-01-05", "150", 4),
        ("2025-03-05", "10", 1),
    ]
    postings_df = postings(
        spark,
        *(
            make_posting(amount=amount, day=day, units=units)
            for day, amount, units in monthly_sales
        ),
    )
    variance_df = products.compute_price_volume_variance(
        postings_df, make_identity_sku_mapping(spark, ["A"])
    )
    assert collect_sorted_rows(
        variance_df, "month_key", "volume_effect", "price_effect"
    ) == [("202501", D("33.33"), D("16.67"))]


def test_abc_class_changes_when_preceding_revenue_share_reaches_threshold(spark):
    sales_by_sku = {"W": "80", "X": "15", "Y": "2.50", "Z": "2.50"}
    postings_df = postings(
        spark,
        *(make_posting(amount=amount, sku=sku) for sku, amount in sales_by_sku.items()),
    )
    ranking_df = products.rank_skus_by_revenue(
        postings_df, make_identity_sku_mapping(spark, sales_by_sku)
    )
    assert collect_sorted_rows(ranking_df, "sales_rank", "master_sku", "abc_class") == [
        (1, "W", "A"),
        (2, "X", "B"),
        (3, "Y", "C"),
        (4, "Z", "C"),
    ]


def test_refund_matches_latest_sale_as_of_refund_date(spark):
    sale_rows = [
        make_posting(amount="10", day="2025-01-10"),
        make_posting(amount="20", day="2025-01-20"),
    ]
    postings_df = postings(
        spark,
        *sale_rows,
        *(make_refund("-1", day) for day in ("2025-01-09", "2025-01-10", "2025-02-01")),
    )
    assert collect_sorted_rows(
        refunds.match_refunds_to_sales(postings_df),
        "sale_amount",
        "days_since_sale",
        "crosses_month",
    ) == [
        (None, None, None),
        (10, 0, False),
        (20, 12, True),
    ]


def test_refund_cohort_fills_month_gaps_and_counts_early_refunds_in_first_month(spark):
    refund_rows = [
        make_refund("-5", "2024-12-01"),
        make_refund("-20", "2025-03-01"),
        make_refund("-9", "2025-04-01", order_id="unsold"),
    ]
    cohorts_df = refunds.compute_refund_cohorts(
        postings(spark, make_posting(amount="100", day="2025-01-31"), *refund_rows)
    )
    assert collect_sorted_rows(
        cohorts_df, "months_after", "refunded", "cumulative_rate"
    ) == [
        (0, 5, 0.05),
        (1, 0, 0.05),
        (2, 20, 0.25),
    ]
