"""Reconcile declared payouts with bank deposits and build their journal entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    lit,
    lower,
    stack,
    struct,
    when,
)

from settlebook.controls.diagnostics import classify_before_mapping
from settlebook.distributed.joins import lookup_join
from settlebook.functions.files import get_source_file_columns
from settlebook.functions.money import total
from settlebook.functions.rows import is_order, is_refund, is_summary, has_amount_type
from settlebook.functions.rules import parse_leading_date
from settlebook.functions.text import strip
from settlebook.operators.deliveries import (
    DELIVERY_KEY,
    get_latest_delivery,
    deduplicate_latest_deliveries,
)
from settlebook.operators.details import with_master_sku
from settlebook.operators.postings import CLASSIFICATION_COLUMNS, classify
from settlebook.profiles import (
    COLLECTED_TAX,
    ITEM_PRICE,
    PROFILES,
    PROMOTION,
    TAX,
    WITHHELD_TAX,
    Profile,
)
from settlebook.schemas import ITEM_KEY, TOTAL_TYPE
from settlebook.storage.scratch import materialize
from settlebook.validation import require_columns

MARKETPLACE_PAYER = "market payments"

_DEPOSIT_COLUMNS = ("entry_id", "store_code", "booked_on", "amount")


def reconcile_bank_deposits(
    ledger: DataFrame,
    bank_statement: DataFrame,
    profiles: Sequence[Profile] = PROFILES,
    *,
    usual_days: int = 7,
    exact_days: int = 30,
    payer: str = MARKETPLACE_PAYER,
) -> DataFrame:
    """Return one row per payout, with its `received` amount and `status`, plus one row per unmatched deposit.

    A payout is the latest delivery of a settlement, and a deposit is a bank entry from `payer`. Bank entries have
    no settlement ID, so a deposit is matched to a payout of the same store due at most `usual_days` earlier, or
    `exact_days` if the amounts are equal. Candidates are ranked by equal amount, then latest date, then lowest ID.
    """
    payouts = materialize(_extract_payouts(ledger, profiles), "payouts")
    deposits = _extract_deposits(bank_statement, payer)
    exact_matches = _select_best_payouts(
        payouts, max(exact_days, usual_days), col("declared_total").alias("amount")
    )
    deposits = lookup_join(
        deposits,
        exact_matches.withColumnRenamed("best", "exact"),
        ["store_code", "booked_on", "amount"],
    )
    deposits = lookup_join(
        deposits, _select_best_payouts(payouts, usual_days), ["store_code", "booked_on"]
    )
    deposits = materialize(
        deposits.withColumn("settlement_id", coalesce("exact", "best")), "deposits"
    )

    is_matched = col("settlement_id").isNotNull()
    paid_totals = (
        deposits.filter(is_matched).groupBy("settlement_id").agg(total().alias("paid"))
    )
    declared = col("declared_total")
    received = coalesce("paid", lit(0)).cast(TOTAL_TYPE)
    status = (
        when(declared.isNull(), "no_total")
        .when(received == declared, "matched")
        .when(col("paid").isNull(), "missing")
        .when(received < declared, "short")
        .otherwise("over")
    )
    reconciled_payouts = payouts.join(paid_totals, "settlement_id", "left").select(
        lit("payout").alias("record_type"),
        col("settlement_id").alias("record_id"),
        "store_code",
        "deposit_day",
        declared,
        received.alias("received"),
        status.alias("status"),
    )
    unmatched_deposits = deposits.filter(~is_matched).select(
        lit("deposit"),
        "entry_id",
        "store_code",
        "booked_on",
        lit(None),
        "amount",
        lit("unexpected"),
    )
    return reconciled_payouts.union(unmatched_deposits)


def payout_journal(
    ledger: DataFrame,
    reconciliation: DataFrame,
    sku_map: DataFrame,
    profiles: Sequence[Profile] = PROFILES,
) -> DataFrame:
    """Build a balanced journal entry per payout from `reconcile_bank_deposits`, with a `debit` or `credit` per account.

    The deduplicated settlement lines are credited to sales, refunds, tax, fees or other. Bank is debited with the
    amount received, receivable with the rest of the declared payout, and suspense with any difference between the
    lines and the declared payout. `imported` is the part of an account already booked by the accounting import.
    """
    payouts = reconciliation.filter(col("record_type") == "payout").withColumnRenamed(
        "record_id", "settlement_id"
    )
    declared = coalesce("declared_total", lit(0)).cast(TOTAL_TYPE)
    received = col("received")
    payout_lines = payouts.select(
        "settlement_id",
        _explode_journal_lines(
            bank=-received, receivable=received - declared, suspense=declared
        ),
        lit(0),
    )
    # Offset each line against suspense, where their sum is then netted against the declared payout.
    account_totals = _aggregate_account_totals(ledger, sku_map, profiles)
    double_entry = stack(
        lit(2), "account", "amount", "imported", lit("suspense"), -col("amount")
    )
    account_lines = account_totals.select(
        "settlement_id", double_entry.alias("account", "amount", "imported")
    )

    net, imported = col("net"), col("imported")
    entries = account_lines.union(payout_lines).groupBy("settlement_id", "account")
    entries = entries.agg(
        total().alias("net"), total("imported").alias("imported")
    ).filter((net != 0) | (imported != 0))
    amounts_by_side = {"debit": -net, "credit": net}
    return entries.join(payouts, "settlement_id").select(
        *("settlement_id", "store_code", "deposit_day", "account"),
        *(
            greatest(amount, lit(0)).cast(TOTAL_TYPE).alias(side)
            for side, amount in amounts_by_side.items()
        ),
        imported,
    )


def _extract_payouts(ledger: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    deliveries = (
        ledger.filter(col("settlement_id").isNotNull())
        .groupBy(*DELIVERY_KEY, *get_source_file_columns(ledger))
        .agg(
            F.min("store_code").alias("store_code"),
            F.max(
                when(is_summary(), parse_leading_date("deposit_date", profiles))
            ).alias("deposit_day"),
            F.max(when(is_summary(), col("total_amount"))).alias("declared_total"),
        )
    )
    return get_latest_delivery(deliveries)


def _extract_deposits(bank_statement: DataFrame, payer: str) -> DataFrame:
    require_columns(
        bank_statement, [*_DEPOSIT_COLUMNS, "counterparty"], "the bank statement"
    )
    is_deposit = (lower(strip("counterparty")) == payer.lower()) & col(
        "amount"
    ).isNotNull()
    return bank_statement.filter(is_deposit).select(*_DEPOSIT_COLUMNS).distinct()


def _select_best_payouts(
    payouts: DataFrame, days: int, *extra_keys: Column
) -> DataFrame:
    """Select the `best` payout per store and booking date, so deposits need a lookup instead of a many-to-many join."""
    candidates = payouts.dropna(subset=["deposit_day"]).withColumn(
        "delay", explode(lit(list(range(days + 1))))
    )
    best_id = F.min(struct("delay", "settlement_id"))["settlement_id"]
    booked_on = date_add("deposit_day", "delay").alias("booked_on")
    return candidates.groupBy("store_code", booked_on, *extra_keys).agg(
        best_id.alias("best")
    )


def _aggregate_account_totals(
    ledger: DataFrame, sku_map: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Return partial sums of `amount` and `imported` per settlement and account.

    Only product amounts are looked up in the SKU mapping.
    """
    is_price = has_amount_type(ITEM_PRICE, PROMOTION)
    account = (
        when(
            has_amount_type(TAX, WITHHELD_TAX) | col("component").isin(*COLLECTED_TAX),
            "tax",
        )
        .when(is_order() & is_price, "sales")
        .when(is_refund() & is_price, "refunds")
        .when(is_price | col("amount_type").isNull(), "other")
        .otherwise("fees")
    )
    columns = [
        *DELIVERY_KEY,
        *get_source_file_columns(ledger),
        "line_no",
        *CLASSIFICATION_COLUMNS,
        *ITEM_KEY,
    ]
    lines = classify(
        deduplicate_latest_deliveries(
            ledger.filter(col("settlement_id").isNotNull()).select(columns)
        ),
        profiles,
    )
    bucket = col("bucket")
    sku_totals = (
        lines.withColumns({"account": account, "bucket": classify_before_mapping()})
        .groupBy(
            "settlement_id",
            "account",
            "bucket",
            when(bucket.isNull(), col("sku")).alias("sku"),
        )
        .agg(total().alias("amount"))
    )
    is_imported = (bucket == "imported_shipping") | col("master_sku").isNotNull()
    mapped_totals = with_master_sku(materialize(sku_totals, "accounts"), sku_map)
    return mapped_totals.withColumn("imported", when(is_imported, col("amount")))


def _explode_journal_lines(**credits: Column) -> Column:
    """Generate one row per named account, with the amount credited to it."""
    values = [
        value
        for account, amount in credits.items()
        for value in (lit(account), amount.cast(TOTAL_TYPE))
    ]
    return stack(lit(len(credits)), *values).alias("account", "amount")
