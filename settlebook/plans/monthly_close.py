"""Run the monthly close for one marketplace: build and store its reports from the ledger and lookups."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from settlebook.controls.settlements import run_ledger_preflight
from settlebook.distributed.concurrent import run_concurrently
from settlebook.functions.money import total
from settlebook.operators import details, imports, layout, summary
from settlebook.operators.items import (
    AMOUNT_COLUMNS,
    MONTH_ITEM_KEY,
    with_amount_columns,
)
from settlebook.operators.lookups import Lookups
from settlebook.operators.postings import postings_of
from settlebook.periods import ALL_TIME, Period
from settlebook.plans import guard
from settlebook.profiles import Profile
from settlebook.schemas import ITEM_KEY, TOTAL_TYPE
from settlebook.storage.keyed import KeyedTable, SummedTable
from settlebook.storage.partitions import (
    MONTH_PARTITION_COLUMNS,
    PartitionPredicate,
    period_partition_filter,
    nothing,
)
from settlebook.storage.scratch import checkpoint
from settlebook.storage.store import StagedWrite, Store
from settlebook.validation import InputError

logger = logging.getLogger(__name__)

SUMMARY = "summary"
QUANTITIES = "qty"
ORDERS = "order"
ORDER_DETAILS = "order_details"
ORDER_IMPORT = "order_import"
TAX_REPORT_FILTER = "tax_report_filter"
ITEM_REPORTS = (QUANTITIES, ORDERS, ORDER_DETAILS)

# State tables stored alongside the reports, so that `incremental` can update them without reading the ledger.
SUMMARY_CELLS = "summary_cells"
RECOVERED_ITEMS = "recovered_items"
WITHHELD_UNITS = SummedTable("withheld_units", ITEM_KEY, bucket_by="order_id")
MAPPING_CORRECTIONS = KeyedTable("mapping_corrections", ("sku",), bucket_by="sku")


def close(
    ledger: DataFrame,
    lookups: Lookups,
    profile: Profile,
    output: str,
    period: Period = ALL_TIME,
    policy: str | None = None,
) -> Store:
    """Close the months in `period` and atomically publish the reports to `output`.

    The summary, quantities, orders, order details and import are partitioned by month; partitions outside
    `period` are left unchanged. For a profile with tax codes, the tax report's state rows are also stored. Lookup
    sheet issues are stored and logged. If `policy` is one of `guard.POLICIES`, the country's files are validated
    first, which requires an extra scan of the ledger.
    """
    store = open_report_store(ledger.sparkSession, profile, output)
    checks = (
        run_ledger_preflight(postings_of(ledger, profile), [profile])
        if policy
        else None
    )
    stage_fn = partial(
        stage_reports, store, lookups=lookups, profile=profile, period=period
    )
    guard.validate_and_publish(
        store,
        ledger,
        checks,
        lookups,
        policy or guard.BOOK,
        stage_fn,
        **build_close_metadata(profile, period),
    )
    return store


def build_close_metadata(profile: Profile, period: Period) -> dict[str, Any]:
    """Build the store metadata for a full close, which rebuilds the reports and so resets the applied loads."""
    bounds = [day and day.isoformat() for day in (period.start, period.end)]
    return {"marketplace": profile.marketplace, "period": bounds, "loads": []}


def get_closed_period(store: Store) -> Period | None:
    """Return the period of the last full close, or None if there was none or an import-only run followed it."""
    bounds = store.notes.get("period")
    return bounds and Period(*(day and date.fromisoformat(day) for day in bounds))


def stage_reports(
    store: Store,
    ledger: DataFrame,
    lookups: Lookups,
    profile: Profile,
    period: Period = ALL_TIME,
) -> list[StagedWrite]:
    """Stage the reports of `close` without publishing them."""
    postings = postings_of(ledger, profile)
    cells = summary.aggregate_summary_cells(postings, period=period)
    if SUMMARY_CELLS in store:
        cells = cells.unionByName(
            store.read(SUMMARY_CELLS).filter(
                ~col("month_key").between(*period.month_range())
            )
        )
    steps = [
        partial(_stage_items, store, postings, lookups, profile, period),
        partial(stage_summary, store, cells, period_partition_filter(period)),
    ]
    if profile.tax_codes:
        steps.append(partial(_stage_tax_rows, store, lookups.tax_states))
    writes = [
        write for staged in run_concurrently(store.spark, *steps) for write in staged
    ]
    return [*writes, *store.emptied(MAPPING_CORRECTIONS.name)]


def close_import(
    ledger: DataFrame,
    lookups: Lookups,
    profile: Profile,
    output: str,
    period: Period = ALL_TIME,
) -> Store:
    """Publish only the import, with each line's date range. Partitions outside `period` are left unchanged."""
    store = open_report_store(ledger.sparkSession, profile, output)
    lines = imports.with_period_bounds(
        imports.order_import(ledger, lookups, [profile], period), period
    )
    store.publish(
        stage_import(store, lines, profile, period_partition_filter(period)),
        marketplace=profile.marketplace,
        period=None,
    )
    return store


def open_report_store(spark: SparkSession, profile: Profile, output: str) -> Store:
    """Open the store at `output`, raising `InputError` if it contains another marketplace's reports."""
    store = Store(spark, output)
    stored_marketplace = store.notes.get("marketplace", profile.marketplace)
    if stored_marketplace != profile.marketplace:
        raise InputError(
            f"{output} holds the reports of {stored_marketplace}; give {profile.marketplace} a folder of its own"
        )
    return store


def compute_control_totals(store: Store) -> DataFrame:
    """Compute `row_count` and `control_total` per stored report and month, for reconciling the reports."""
    control_exprs = {
        SUMMARY: when(col("is_total"), col("grand_total")),
        QUANTITIES: col("quantity_purchased"),
        **dict.fromkeys((ORDERS, ORDER_DETAILS, ORDER_IMPORT), col("total_amount")),
    }
    reports = [
        store.read(name).select(
            lit(name).alias("report"),
            "month_key",
            control_expr.cast(TOTAL_TYPE).alias("amount"),
        )
        for name, control_expr in control_exprs.items()
    ]
    if TAX_REPORT_FILTER in store:
        state_rows = store.read(TAX_REPORT_FILTER)
        tax_amount = (
            col("tax_amount") if "tax_amount" in state_rows.columns else lit(None)
        )
        reports.append(
            state_rows.select(
                lit(TAX_REPORT_FILTER), lit("all"), tax_amount.try_cast(TOTAL_TYPE)
            )
        )
    rows = reduce(DataFrame.union, reports)
    return rows.groupBy("report", "month_key").agg(
        count("*").alias("row_count"), total().alias("control_total")
    )


def materialize_range_partitioned(items: DataFrame) -> DataFrame:
    """Range-partition `items` by the report sort key and checkpoint them, so all item reports share one shuffle."""
    return checkpoint(items.repartitionByRange(*layout.MONTH_ITEM_SORT_KEY))


def stage_item_reports(
    store: Store,
    items: DataFrame,
    profile: Profile,
    months: PartitionPredicate,
    tables: Collection[str] = ITEM_REPORTS,
) -> list[StagedWrite]:
    """Stage an overwrite of `months` in the item reports listed in `tables` and in `RECOVERED_ITEMS`.

    `items` must be order details returned by `materialize_range_partitioned`.
    """
    key = ["month_key", *ITEM_KEY]
    is_recovered = col("is_recovered")
    reports = {
        QUANTITIES: items.filter(~is_recovered).select(
            *key, col("qty").alias("quantity_purchased")
        ),
        ORDERS: items.select(*key, *AMOUNT_COLUMNS),
        ORDER_DETAILS: layout.drop_unused_profile_columns(
            items.drop("is_recovered"), profile
        ),
        RECOVERED_ITEMS: items.filter(is_recovered).select(*key, "qty"),
    }

    def stage_table(table: str) -> StagedWrite:
        sorted_report = reports[table].sortWithinPartitions(*layout.MONTH_ITEM_SORT_KEY)
        return store.stage(
            table,
            sorted_report,
            partition_by=MONTH_PARTITION_COLUMNS,
            replaces=months,
            rebalance=False,
        )

    return run_concurrently(
        store.spark,
        *(partial(stage_table, table) for table in (*tables, RECOVERED_ITEMS)),
    )


def stage_import(
    store: Store, lines: DataFrame, profile: Profile, months: PartitionPredicate
) -> StagedWrite:
    """Stage an overwrite of `months` in the import with the priced `lines`."""
    report = layout.sort_report(layout.drop_unused_profile_columns(lines, profile))
    return store.stage(
        ORDER_IMPORT,
        report,
        partition_by=MONTH_PARTITION_COLUMNS,
        replaces=months,
        rebalance=False,
    )


def stage_summary(
    store: Store, cells: DataFrame, months: PartitionPredicate
) -> list[StagedWrite]:
    """Stage an overwrite of `months` in the summary, or of every month if its columns have changed.

    `cells` must cover all months.
    """
    staged_cells = store.stage(SUMMARY_CELLS, cells)
    report = layout.sort_report(
        summary.pivot_summary(store.read_staged(staged_cells)).drop("country")
    )
    staged = store.stage(
        SUMMARY, report, partition_by=MONTH_PARTITION_COLUMNS, rebalance=False
    )
    has_same_columns = (
        SUMMARY in store and store.read(SUMMARY, nothing).columns == report.columns
    )
    return [staged_cells, staged.only(months) if has_same_columns else staged]


def compute_withheld_units(
    totals: DataFrame, column: str = "withheld_units"
) -> DataFrame:
    """Select the non-zero withheld units from item `totals`, as rows for `WITHHELD_UNITS`."""
    return totals.filter(col(column) != 0).select(
        *ITEM_KEY, col(column).alias("withheld_units")
    )


def _stage_items(
    store: Store,
    postings: DataFrame,
    lookups: Lookups,
    profile: Profile,
    period: Period,
) -> list[StagedWrite]:
    """Stage the item reports, the import and the withheld units from a single pass over the ledger."""
    totals = details.item_totals(postings, period).withColumn(
        "own_withheld_units", col("withheld_units")
    )
    items = with_amount_columns(
        details.with_units(totals),
        MONTH_ITEM_KEY,
        "own_withheld_units",
        "qty",
        "is_recovered",
    )
    sampled_keys = details.sample_item_keys(postings, period)
    items = materialize_range_partitioned(
        details.with_lookups(
            items, sampled_keys, lookups.sku_map, [profile], lookups.tax_locations
        )
    )
    report_items = items.filter(col("month_key").isNotNull()).drop("own_withheld_units")

    def stage_import_lines() -> StagedWrite:
        lines = imports.build_import_from_details(
            report_items, lookups.costs, [profile]
        )
        return stage_import(store, lines, profile, period_partition_filter(period))

    *writes, report_writes = run_concurrently(
        store.spark,
        stage_import_lines,
        partial(
            WITHHELD_UNITS.overwrite,
            store,
            compute_withheld_units(items, "own_withheld_units"),
        ),
        partial(
            stage_item_reports,
            store,
            report_items,
            profile,
            period_partition_filter(period),
        ),
    )
    return [*writes, *report_writes]


def _stage_tax_rows(store: Store, states: DataFrame | None) -> list[StagedWrite]:
    """Stage the tax report's state rows. Without a report, truncate the table, as its old rows would be stale."""
    if states is None:
        logger.warning(
            "closing without a tax report: all tax locations and codes are empty"
        )
        return store.emptied(TAX_REPORT_FILTER)
    # For raw files, `row_seq` is a struct of file and line, which the report already has as top-level columns.
    is_from_files = dict(states.dtypes)["row_seq"].startswith("struct")
    staged = store.stage(
        TAX_REPORT_FILTER, states.drop("row_seq") if is_from_files else states
    )
    if store.read_staged(staged).isEmpty():
        logger.warning(
            "the tax report has no State row: all tax locations and codes are empty"
        )
    return [staged]
