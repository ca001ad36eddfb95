"""Build postings: ledger rows classified by their country's profile. They are the input to most other operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit

from settlebook.functions.dates import month_key
from settlebook.functions.rows import is_order, has_amount_type
from settlebook.functions.rules import (
    by_country,
    parse_country_date,
    country_predicate,
    measure_name,
)
from settlebook.profiles import PROFILES, Profile
from settlebook.schemas import ITEM_KEY
from settlebook.validation import require_columns

DATE_COLUMNS = ("country", "posted_date")
CLASSIFICATION_COLUMNS = (
    *DATE_COLUMNS,
    "transaction_type",
    "marketplace_name",
    "amount_type",
    "amount_description",
    "amount",
)
REQUIRED_COLUMNS = (*CLASSIFICATION_COLUMNS, *ITEM_KEY, "quantity_purchased")


def with_posting_day(
    ledger: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Add `posting_day` and `month_key`, both null for undated rows.

    A ledger that already has both columns is returned unchanged, which avoids re-parsing dates and preserves
    partition pruning for month filters.
    """
    if {"posting_day", "month_key"} <= set(ledger.columns):
        return ledger
    require_columns(ledger, DATE_COLUMNS, "the ledger")
    # Spark inlines a plain expression into every filter on it. Exploding a one-element array parses each date only once.
    posting_day = explode(array(parse_country_date(col("posted_date"), profiles)))
    return ledger.withColumn("posting_day", posting_day).withColumn(
        "month_key", month_key("posting_day")
    )


def classify(ledger: DataFrame, profiles: Sequence[Profile] = PROFILES) -> DataFrame:
    """Add classification columns to the ledger without dropping any rows.

    Adds the columns from `with_posting_day`, plus:

    - `is_home`: whether the row belongs to its country's home marketplace.
    - `is_order_amount`: whether it is a home marketplace order row with an amount type included in the order report.
    - `component`: `description:type`, or null if either part is null.
    - `measure`: the measure that the component maps to in the row's country, if any.
    """
    require_columns(ledger, CLASSIFICATION_COLUMNS, "the ledger")
    is_home = country_predicate(
        profiles, lambda profile: col("marketplace_name") == profile.marketplace
    )
    has_order_amount_type = country_predicate(
        profiles, lambda profile: has_amount_type(*profile.order_amount_types)
    )
    classified = with_posting_day(ledger, profiles).withColumns(
        {
            "is_home": is_home,
            "is_order_amount": is_order() & is_home & has_order_amount_type,
            "component": concat("amount_description", lit(":"), "amount_type"),
        }
    )
    measure = by_country(
        profiles, lambda profile: measure_name(col("component"), profile.measures)
    )
    return classified.withColumn("measure", measure)


def postings_of(ledger: DataFrame, *profiles: Profile) -> DataFrame:
    """Validate the columns required for a close, then classify the ledger and filter it to the profiles' countries."""
    require_columns(ledger, REQUIRED_COLUMNS, "the ledger")
    return classify(ledger, profiles).filter(
        col("country").isin([profile.country for profile in profiles])
    )
