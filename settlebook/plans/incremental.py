"""Incrementally update stored reports with late-arriving files and mapping corrections, without a full recompute.

An update never reads the historical ledger. Amounts are additive, so the stored order details can be used instead.
Units are not: a late principal row supersedes recovered units, and a late withheld-tax row changes them in every
month of its item. To handle this, the store tracks each item's withheld units and which items have recovered units.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    when,
    xxhash64,
)

from settlebook.distributed.concurrent import run_concurrently
from settlebook.distributed.joins import lookup_join
from settlebook.functions.money import sum_non_key_columns, total, total_units
from settlebook.operators import details, imports, summary
from settlebook.operators.items import MONTH_ITEM_KEY, with_amount_columns
from settlebook.operators.lookups import Lookups, get_keyed_mapping_entries
from settlebook.operators.postings import REQUIRED_COLUMNS, postings_of
from settlebook.plans import monthly_close
from settlebook.plans.monthly_close import (
    MAPPING_CORRECTIONS,
    ORDER_DETAILS,
    ORDER_IMPORT,
    RECOVERED_ITEMS,
    SUMMARY,
    SUMMARY_CELLS,
    WITHHELD_UNITS,
    open_report_store,
)
from settlebook.profiles import MEASURE_NAMES, US, Profile
from settlebook.schemas import ITEM_KEY, TOTAL_COST_TYPE
from settlebook.storage.partitions import (
    MONTH_PARTITION_COLUMNS,
    PartitionPredicate,
    partition_filter_from_rows,
)
from settlebook.storage.scratch import materialize
from settlebook.storage.store import StagedWrite, Store
from settlebook.validation import InputError

logger = logging.getLogger(__name__)

LOADED_ROWS = "loaded_rows"
REMAPPED_ITEMS = "moved_items"
ADJUSTMENTS = "import_adjustments"

_STORED_ITEM_KEY = ("month_key", *ITEM_KEY)


def update_books(
    output: str,
    late_rows: DataFrame,
    corrections: DataFrame | None,
    lookups: Lookups,
    profile: Profile,
    load_id: str | None = None,
) -> Store:
    """Update all reports of a completed `monthly_close.close` in one atomic commit.

    The result matches a full close of the same period over all rows received so far, using the corrected mapping.
    Unaffected months are not rewritten. The adjustment lines to post on top of the booked import are appended to
    `ADJUSTMENTS` under the next `update_no`. The update is idempotent.

    Args:
        output: The output directory of the close.
        late_rows: Ledger rows not yet included in the reports; may be empty.
        corrections: One new `master_sku` per `sku`. Corrections are persisted for later updates.
        lookups: The lookups used for the original close.
        profile: The marketplace of the reports.
        load_id: Idempotency key used to detect a replay of `late_rows`. Defaults to a checksum of the rows.
    """
    store = open_report_store(late_rows.sparkSession, profile, output)
    period = monthly_close.get_closed_period(store)
    if period is None or not all(map(period.touches_month, store.months(SUMMARY))):
        raise InputError(
            f"the reports in {output} do not stem from one full close; close all their months again"
        )
    if (
        profile.tax_codes
        and lookups.tax_states is None
        and store.folders(monthly_close.TAX_REPORT_FILTER)
    ):
        raise InputError(
            f"the books in {output} were closed with a tax report, so their update needs it too"
        )

    postings = postings_of(late_rows, profile)
    applied_load_ids = store.notes["loads"]
    load_id = load_id or _compute_checksum(postings)
    if load_id in applied_load_ids:
        postings = postings.limit(0)
    sku_map = lookups.sku_map.select("sku", "master_sku")
    if MAPPING_CORRECTIONS.name in store:
        sku_map = _apply_corrections(sku_map, MAPPING_CORRECTIONS.read(store))
    changes = (
        sku_map.limit(0)
        if corrections is None
        else corrections.select(sku_map.columns).subtract(sku_map)
    )
    changes = materialize(changes, "corrections")
    has_changes = not changes.isEmpty()
    if load_id in applied_load_ids and not has_changes:
        logger.info("this update is already in the books")
        return store

    update_no = store.notes.get("updates", 0) + 1

    def stage_items() -> list[StagedWrite]:
        totals = materialize(details.item_totals(postings, period), "totals")
        remapped_items = (
            [
                lookup_join(
                    store.read(ORDER_DETAILS), changes.select("sku"), ["sku"], "inner"
                )
            ]
            if has_changes
            else []
        )
        months = _find_affected_months(store, totals, *remapped_items)
        withheld_write = WITHHELD_UNITS.append(
            store, monthly_close.compute_withheld_units(totals)
        )
        current_map = _apply_corrections(sku_map, changes)
        items = _recompute_items(
            store,
            totals,
            withheld_write,
            months,
            profile,
            current_map,
            lookups.tax_locations,
        )
        lines = imports.build_import_from_details(items, lookups.costs, [profile])
        import_write, report_writes = run_concurrently(
            store.spark,
            partial(monthly_close.stage_import, store, lines, profile, months),
            partial(monthly_close.stage_item_reports, store, items, profile, months),
        )
        adjustments = diff_imports(
            store.read(ORDER_IMPORT, months), store.read_staged(import_write)
        )
        adjustments = store.stage(
            ADJUSTMENTS, adjustments.withColumn("update_no", lit(update_no))
        )
        return [
            withheld_write,
            import_write,
            *report_writes,
            store.appended(adjustments),
            MAPPING_CORRECTIONS.stage(store, changes),
        ]

    def stage_summary() -> list[StagedWrite]:
        new_cells = materialize(
            summary.aggregate_summary_cells(postings, period=period), "cells"
        )
        cells = new_cells.unionByName(store.read(SUMMARY_CELLS))
        cells = cells.groupBy(*summary.CELL_KEY).agg(
            *sum_non_key_columns(cells, summary.CELL_KEY)
        )
        return monthly_close.stage_summary(
            store, cells, partition_filter_from_rows(new_cells)
        )

    item_writes, summary_writes = run_concurrently(
        store.spark, stage_items, stage_summary
    )
    store.publish(
        *item_writes,
        *summary_writes,
        loads=sorted({*applied_load_ids, load_id}),
        updates=update_no,
    )
    return store


def diff_imports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the import lines that were `added`, `removed` or `changed` in units or amount, with their deltas."""
    key = [name for name in imports.LINE_KEY if name in after.columns]
    sign = col("sign")
    signed_lines = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    changes = signed_lines.groupBy(key).agg(
        when(F.sum(sign) > 0, "added")
        .when(F.sum(sign) < 0, "removed")
        .otherwise("changed")
        .alias("change_type"),
        total_units(col("total_qty") * sign).alias("qty_change"),
        total(col("total_amount") * sign).alias("amount_change"),
        F.sum(coalesce("total_cost", lit(0)) * sign)
        .cast(TOTAL_COST_TYPE)
        .alias("cost_change"),
    )
    has_changed = (
        (col("change_type") != "changed")
        | (col("qty_change") != 0)
        | (col("amount_change") != 0)
    )
    return changes.filter(has_changed)


def append_load(
    load: DataFrame,
    load_id: str,
    sku_map: DataFrame,
    output: str,
    profile: Profile = US,
    tax_locations: DataFrame | None = None,
) -> Store:
    """Append `load` to the stored ledger and update the stored order details in one atomic commit.

    Use this for a store populated only by incremental loads; use `update_books` after a close. The stored ledger,
    `LOADED_ROWS`, contains only the rows for the profile's country and the columns that a close reads. A previously
    applied `load_id` is skipped. Only the months that the load can affect are rewritten.
    """
    store = open_report_store(load.sparkSession, profile, output)
    if ORDER_IMPORT in store or (ORDER_DETAILS in store and LOADED_ROWS not in store):
        raise InputError(
            f"{output} holds reports that were not built from loads; closed books take update_books"
        )
    applied_load_ids = store.notes.get("loads", [])
    if load_id in applied_load_ids:
        logger.info("load %s is already in the ledger", load_id)
        return store

    rows = postings_of(load, profile).select(
        "file_id", "line_no", *REQUIRED_COLUMNS, "posting_day", "month_key"
    )
    # Rows arrive grouped by file, and therefore roughly by month, so the partitioned write needs no shuffle.
    load_write = store.stage(
        LOADED_ROWS, rows, partition_by=MONTH_PARTITION_COLUMNS, rebalance=False
    )
    totals = materialize(
        details.item_totals(postings_of(store.read_staged(load_write), profile)),
        "totals",
    )
    months = _find_affected_months(store, totals)
    withheld_write = WITHHELD_UNITS.append(
        store, monthly_close.compute_withheld_units(totals)
    )
    items = _recompute_items(
        store, totals, withheld_write, months, profile, sku_map, tax_locations
    )
    report_writes = monthly_close.stage_item_reports(
        store, items, profile, months, [ORDER_DETAILS]
    )
    store.publish(
        store.appended(load_write),
        withheld_write,
        *report_writes,
        loads=[*applied_load_ids, load_id],
        marketplace=profile.marketplace,
    )
    return store


def _compute_checksum(postings: DataFrame) -> str:
    """Return a checksum of the postings that is independent of row order."""
    columns = [name for name in ("file_id", "line_no") if name in postings.columns]
    row_hash = xxhash64(*columns, *REQUIRED_COLUMNS).cast("decimal(20)")
    row_count, hash_sum = postings.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}:{hash_sum}"


def _apply_corrections(sku_map: DataFrame, corrections: DataFrame) -> DataFrame:
    return sku_map.join(corrections, "sku", "left_anti").unionByName(corrections)


def _find_affected_months(
    store: Store, new_totals: DataFrame, *remapped_items: DataFrame
) -> PartitionPredicate:
    """Return a partition filter for months with new order rows, `remapped_items` or changes to recovered units."""
    affected = [new_totals, *remapped_items]
    if RECOVERED_ITEMS in store:
        withheld_units = monthly_close.compute_withheld_units(new_totals)
        affected.append(
            store.read(RECOVERED_ITEMS).join(
                withheld_units, list(ITEM_KEY), "left_semi"
            )
        )
    return partition_filter_from_rows(
        reduce(DataFrame.union, (df.select("month_key") for df in affected)).dropna()
    )


def _recompute_items(
    store: Store,
    new_totals: DataFrame,
    withheld_write: StagedWrite,
    months: PartitionPredicate,
    profile: Profile,
    sku_map: DataFrame,
    tax_locations: DataFrame | None,
) -> DataFrame:
    """Merge `new_totals` into the details of `months`. Only items without a principal row look up withheld units."""
    units = col("principal_units")
    partial_totals = new_totals.filter(col("month_key").isNotNull())
    sold_flag = units.isNotNull().cast("long").alias("sold")
    partial_totals = partial_totals.select(
        *_STORED_ITEM_KEY, *MEASURE_NAMES, units.alias("qty"), sold_flag
    )
    if ORDER_DETAILS in store:
        # Count every stored item as sold, then offset the recovered items with negated rows.
        stored = (
            store.read(ORDER_DETAILS, months)
            .withColumn("sold", lit(1))
            .select(partial_totals.columns)
        )
        recovered_offsets = store.read(RECOVERED_ITEMS, months).withColumns(
            {"qty": -col("qty"), "sold": lit(-1)}
        )
        partial_totals = partial_totals.unionByName(stored).unionByName(
            recovered_offsets, allowMissingColumns=True
        )
    totals = materialize(
        partial_totals.groupBy(*_STORED_ITEM_KEY).agg(
            *sum_non_key_columns(partial_totals, _STORED_ITEM_KEY)
        ),
        "items",
    )

    is_recovered = col("sold") == 0
    missing_principal = totals.filter(is_recovered)
    withheld_units = WITHHELD_UNITS.read(
        store, missing_principal.select(*ITEM_KEY), withheld_write
    )
    recovered_items = missing_principal.join(
        withheld_units, list(ITEM_KEY), "left"
    ).withColumn("qty", coalesce("withheld_units", lit(0)))
    items = totals.filter(~is_recovered).union(recovered_items.select(totals.columns))
    items = items.withColumns(
        {"country": lit(profile.country), "is_recovered": is_recovered}
    )
    items = with_amount_columns(items, MONTH_ITEM_KEY, "qty", "is_recovered")
    return monthly_close.materialize_range_partitioned(
        details.with_lookups(items, totals, sku_map, [profile], tax_locations)
    )


def publish_details(report: DataFrame, output: str) -> Store:
    """Publish order details partitioned by month, as the baseline for `correct_master_skus`."""
    store = Store(report.sparkSession, output)
    store.publish(
        store.stage(ORDER_DETAILS, report, partition_by=MONTH_PARTITION_COLUMNS)
    )
    return store


def split_corrections(sku_mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the initial mapping (first entry per SKU) and the corrections (latest entry per repeated SKU)."""
    history = (
        get_keyed_mapping_entries(sku_mapping)
        .groupBy("sku")
        .agg(
            min_by("master_sku", "row_seq").alias("first"),
            max_by("master_sku", "row_seq").alias("last"),
            count("*").alias("entries"),
        )
    )
    corrections = history.filter(col("entries") > 1).select(
        "sku", col("last").alias("master_sku")
    )
    return history.select("sku", col("first").alias("master_sku")), corrections


def correct_master_skus(corrections: DataFrame, output: str) -> DataFrame:
    """Apply `corrections` (one new `master_sku` per `sku`) to the stored order details and return the remapped items.

    The ledger is not read, and months without remapped items are not rewritten. A store that contains an import is
    rejected, because the import would have to change too; use `update_books` instead.
    """
    store = Store(corrections.sparkSession, output)
    if ORDER_IMPORT in store:
        raise InputError(
            f"{output} holds an import, which must change with its details; use update_books"
        )
    corrections = corrections.select("sku", col("master_sku").alias("new_master_sku"))
    remapped_items = (
        lookup_join(store.read(ORDER_DETAILS), corrections, ["sku"], "inner")
        .withColumnRenamed("master_sku", "old_master_sku")
        .filter(~col("new_master_sku").eqNullSafe(col("old_master_sku")))
        .select(
            "month_key",
            *ITEM_KEY,
            "old_master_sku",
            "new_master_sku",
            "qty",
            "total_amount",
        )
    )
    remapped_write = store.stage(REMAPPED_ITEMS, remapped_items)
    remapped_items = store.read_staged(remapped_write)

    if not remapped_items.isEmpty():
        affected_months = partition_filter_from_rows(remapped_items)
        corrected = (
            lookup_join(
                store.read(ORDER_DETAILS, affected_months), corrections, ["sku"]
            )
            .withColumn("master_sku", coalesce("new_master_sku", "master_sku"))
            .drop("new_master_sku")
        )
        store.publish(
            store.stage(
                ORDER_DETAILS,
                corrected,
                partition_by=MONTH_PARTITION_COLUMNS,
                replaces=affected_months,
            ),
            remapped_write,
        )
    return remapped_items
