"""Tests for deposit reconciliation and payout journals, using hand-computed cases and synthetic bank entries."""

from datetime import date, timedelta
from decimal import Decimal

from settlebook.controls import payouts
from tests.builders import (
    make_summary_row,
    ledger,
    make_posting,
    make_simple_lookups,
    table,
)
from tests.comparison import collect_sorted_rows

DUE_DATE = date(2025, 1, 10)


def make_payout(settlement_id, total, days_later=0, **overrides):
    deposit_date = f"{DUE_DATE + timedelta(days_later)} 10:00:00 UTC"
    fields = {"settlement_id": settlement_id, "file_id": settlement_id, **overrides}
    return make_summary_row(total, deposit_date=deposit_date, **fields)


def make_bank_statement_df(spark, *entries):
    """Build a bank statement from (store code, days after `DUE_DATE`, amount) tuples.

    Each entry is duplicated to simulate a repeated download.
    """
    rows = [
        {
            "entry_id": 100 + index,
            "store_code": store_code,
            "booked_on": DUE_DATE + timedelta(offset_days),
            "amount": Decimal(amount),
            "counterparty": " Market PAYMENTS",
        }
        for index, (store_code, offset_days, amount) in enumerate(entries)
    ]
    return table(spark, "bank_statement", rows * 2)


def test_matching_prefers_exact_amount_over_closer_date_and_allows_late_deposits(spark):
    ledger_df = ledger(
        spark,
        make_payout(1, "50"),
        make_payout(2, "80", days_later=28),
        make_payout(3, "80", days_later=28),
        make_payout(4, "9", store_code="south"),
        make_payout(4, "5", store_code="south", file_id=40),
        make_posting(settlement_id=5, file_id=5),
    )
    statement_df = make_bank_statement_df(
        spark,
        ("north", 30, "50"),
        ("north", 35, "70"),
        ("north", 36, "70"),
        ("south", 0, "9"),
    )
    assert collect_sorted_rows(
        payouts.reconcile_bank_deposits(ledger_df, statement_df),
        "record_id",
        "received",
        "status",
    ) == [
        (1, 50, "matched"),
        (2, 70, "short"),
        (3, 0, "missing"),
        (4, 9, "over"),
        (5, 0, "no_total"),
        (102, 70, "unexpected"),
    ]


def test_journal_entry_balances_despite_unbalanced_file_and_short_deposit(spark):
    sale = make_posting(amount="100", line_no=9)
    refund = make_posting(amount="-20", transaction_type="Refund")
    other_postings = [
        make_posting(amount="30", sku="new"),
        make_posting("Tax:ItemPrice", "8"),
        make_posting("Commission:ItemFees", "-15"),
    ]
    ledger_df = ledger(
        spark, make_payout(1, "100"), sale, sale, refund, *other_postings
    )
    reconciliation_df = payouts.reconcile_bank_deposits(
        ledger_df, make_bank_statement_df(spark, ("north", 2, "90"))
    )
    journal_df = payouts.payout_journal(
        ledger_df, reconciliation_df, make_simple_lookups(spark).sku_map
    )
    assert collect_sorted_rows(
        journal_df, "account", "debit", "credit", "imported"
    ) == [
        ("bank", 90, 0, 0),
        ("fees", 15, 0, 0),
        ("receivable", 10, 0, 0),
        ("refunds", 20, 0, 0),
        ("sales", 0, 130, 100),
        ("suspense", 3, 0, 0),
        ("tax", 0, 8, 8),
    ]
