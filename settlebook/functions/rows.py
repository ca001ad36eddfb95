"""Predicates on ledger rows. String comparisons are exact, including case and whitespace.

`has_posting_date` and the predicates after it require columns added by `operators.postings.classify`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

from settlebook.periods import ALL_TIME, Period
from settlebook.profiles import ITEM_PRICE


def is_summary() -> Column:
    """Match the summary row that holds a settlement's payout, regardless of its position in the file."""
    return col("total_amount").isNotNull() & col("transaction_type").isNull()


def is_order() -> Column:
    """Match order rows."""
    return col("transaction_type") == "Order"


def is_refund() -> Column:
    """Match refund rows."""
    return col("transaction_type") == "Refund"


def has_amount_type(*amount_types: str) -> Column:
    """Match rows with any of the given amount types."""
    return col("amount_type").isin(*amount_types)


def is_principal() -> Column:
    """The price of the goods themselves: component `Principal:ItemPrice`."""
    return (col("amount_description") == "Principal") & has_amount_type(ITEM_PRICE)


def has_item_key() -> Column:
    """Match rows with a non-null order ID, shipment ID and SKU."""
    return has_purchase_key() & col("shipment_id").isNotNull()


def has_purchase_key() -> Column:
    """Match rows with a non-null order ID and SKU. Refunds often have no shipment ID."""
    return col("order_id").isNotNull() & col("sku").isNotNull()


def is_categorised() -> Column:
    """Match rows with both a transaction type and an amount type."""
    return col("transaction_type").isNotNull() & col("amount_type").isNotNull()


def has_posting_date() -> Column:
    """Match rows whose posting date is valid in their country's date format."""
    return col("posting_day").isNotNull()


def is_posted_in(period: Period) -> Column:
    """Match rows posted in `period`. The `month_key` filter enables pruning on ledgers partitioned by month."""
    in_period = period.contains(col("posting_day"))
    return (
        in_period
        if period == ALL_TIME
        else in_period & col("month_key").between(*period.month_range())
    )


def is_booked() -> Column:
    """Match rows included in monthly accounting: those from the country's home marketplace with a posting date."""
    return col("is_home") & has_posting_date()


def is_home_order_principal() -> Column:
    """Match order principal rows from the home marketplace, with or without a posting date."""
    return is_order() & is_principal() & col("is_home")


def is_sale() -> Column:
    """Match order principal rows from the home marketplace that have a posting date."""
    return is_home_order_principal() & has_posting_date()
