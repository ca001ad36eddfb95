"""Build the monthly summary: totals by amount type and transaction type across all marketplaces of a country."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    grouping,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
)

from settlebook.functions.dates import clip_month_to_period, month_key, month_starts
from settlebook.functions.money import total
from settlebook.functions.rows import is_categorised, has_posting_date, is_posted_in
from settlebook.functions.text import make_unique_column_names
from settlebook.operators.postings import DATE_COLUMNS, with_posting_day
from settlebook.periods import ALL_TIME, Period
from settlebook.profiles import PROFILES, Profile
from settlebook.schemas import TOTAL_TYPE
from settlebook.validation import require_columns

GRAND_TOTAL = "Grand Total"
SUMMARY_INPUT_COLUMNS = (*DATE_COLUMNS, "transaction_type", "amount_type", "amount")
CELL_KEY = ("country", "month_key", "amount_type", "transaction_type")

_MONTH_KEY = ["country", "month_key"]
_FIXED_COLUMNS = (*_MONTH_KEY, "amount_type", "is_total", "grand_total", "write_id")


def aggregate_summary_cells(
    ledger: DataFrame, profiles: Sequence[Profile] = PROFILES, period: Period = ALL_TIME
) -> DataFrame:
    """Compute `row_count` and `amount` for each `CELL_KEY` in the ledger. Also supports streaming DataFrames.

    This is the only summary step that scans the ledger; the layouts below are built from its small output.
    """
    require_columns(ledger, SUMMARY_INPUT_COLUMNS, "the ledger")
    categorised = with_posting_day(ledger, profiles).filter(
        is_categorised() & is_posted_in(period)
    )
    return categorised.groupBy(*CELL_KEY).agg(
        count("*").alias("row_count"), total().alias("amount")
    )


def build_summary_with_margins(cells: DataFrame) -> DataFrame:
    """Build the long-format summary. `cell_kind` distinguishes cells, row totals, column totals and the overall total.

    Every combination of a month's amount types and transaction types gets a cell, filled with 0 if it has no rows.
    """
    amount_types = cells.select(*_MONTH_KEY, "amount_type").distinct()
    transaction_types = cells.select(*_MONTH_KEY, "transaction_type").distinct()
    dense_cells = amount_types.join(transaction_types, _MONTH_KEY).unionByName(
        cells, allowMissingColumns=True
    )

    cell_kinds = lit(["cell", "row_total", "column_total", "overall"])
    cell_kind = cell_kinds[grouping("amount_type") * 2 + grouping("transaction_type")]
    grouping_sets = [
        list(CELL_KEY),
        [*_MONTH_KEY, "amount_type"],
        [*_MONTH_KEY, "transaction_type"],
        _MONTH_KEY,
    ]
    totals = dense_cells.groupingSets(grouping_sets, *CELL_KEY).agg(
        cell_kind.alias("cell_kind"), total().alias("amount")
    )
    return totals.fillna(GRAND_TOTAL, ["amount_type", "transaction_type"]).select(
        *_MONTH_KEY, "cell_kind", "amount_type", "transaction_type", "amount"
    )


def pivot_summary(
    cells: DataFrame, type_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Pivot the summary to one row per amount type and one column per transaction type, with grand totals for both.

    Args:
        cells: Output of `aggregate_summary_cells`.
        type_columns: Output column name for each transaction type to include. `grand_total` also covers
            omitted types. Defaults to all distinct types, which requires an extra pass over `cells`.
    """
    if type_columns is None:
        type_rows = cells.select("transaction_type").distinct().collect()
        type_columns = make_unique_column_names(
            sorted(row.transaction_type for row in type_rows), taken=_FIXED_COLUMNS
        )
    row_key = [*_MONTH_KEY, "amount_type", "is_total"]
    totals = cells.groupingSets(
        [list(CELL_KEY), [*_MONTH_KEY, "transaction_type"]], *CELL_KEY
    ).agg((grouping("amount_type") == 1).alias("is_total"), total().alias("amount"))
    # Build one map per row instead of one aggregate per type, so the pivot scales to thousands of types.
    amounts_by_type = map_from_entries(
        collect_list(struct("transaction_type", "amount"))
    )
    summary_rows = totals.groupBy(row_key).agg(
        amounts_by_type.alias("by_type"), total().alias("grand_total")
    )
    zero = lit(0).cast(TOTAL_TYPE)
    pivot_cols = [
        coalesce(col("by_type")[txn_type], zero).alias(name)
        for txn_type, name in type_columns.items()
    ]
    return summary_rows.fillna(GRAND_TOTAL, ["amount_type"]).select(
        *row_key, *pivot_cols, "grand_total"
    )


def build_month_calendar(postings: DataFrame) -> DataFrame:
    """Split each store's posting date range into calendar months, with `row_count` and `amount` (0 for empty months)."""
    monthly_stats = (
        postings.filter(has_posting_date())
        .groupBy("store_code", "month_key")
        .agg(
            F.min("posting_day").alias("first_day"),
            F.max("posting_day").alias("last_day"),
            struct(count("*").alias("row_count"), total().alias("amount")).alias(
                "activity"
            ),
        )
    )
    # The map size is bounded by the number of calendar months, regardless of the store's row count.
    store_stats = monthly_stats.groupBy("store_code").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        map_from_entries(collect_list(struct("month_key", "activity"))).alias(
            "by_month"
        ),
    )
    month = col("month")
    activity = try_element_at("by_month", month_key(month))
    bounds = clip_month_to_period(month, col("first_day"), col("last_day"))
    return store_stats.withColumn(
        "month", explode(month_starts("first_day", "last_day"))
    ).select(
        "store_code",
        month_key(month).alias("month_key"),
        *(day.alias(name) for name, day in bounds.items()),
        (size("by_month") > 1).alias("is_multi_month"),
        coalesce(activity["row_count"], lit(0)).alias("row_count"),
        coalesce(activity["amount"], lit(0)).cast(TOTAL_TYPE).alias("amount"),
    )
