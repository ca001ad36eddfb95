"""Incremental updates to the accounting import from a stream of ledger rows.

Amounts are additive, but units are not: a late principal row overrides units that were inferred from
withheld tax, and a late withheld-tax row changes them in every month of its item. The store therefore
keeps the item totals, bucketed by order. Each micro-batch reads only the buckets of its own items, resolves
their units with and without the new rows, and applies the delta to their import lines. No other line is written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from settlebook.functions.money import sum_non_key_columns
from settlebook.operators import details, imports
from settlebook.operators.items import BOOKED_TOTALS, MONTH_ITEM_KEY
from settlebook.operators.lookups import Lookups
from settlebook.operators.postings import postings_of
from settlebook.profiles import US, Profile
from settlebook.storage.keyed import KeyedTable, SummedTable
from settlebook.storage.scratch import materialize
from settlebook.storage.store import StagedWrite, Store
from settlebook.streaming import sink

IMPORT_LINES = KeyedTable("import_lines", imports.LINE_KEY, bucket_by="month_key")

_ITEM_TOTALS = SummedTable("item_totals", MONTH_ITEM_KEY, bucket_by="order_id")


def track_order_import(
    ledger: DataFrame,
    lookups: Lookups,
    output: str,
    profiles: Sequence[Profile] = (US,),
    *,
    once: bool = False
) -> StreamingQuery:
    """Upsert and delete rows in `IMPORT_LINES` after each micro-batch. The `lookups` must be static."""
    # Materialize the lookups once so they are not cleaned again in every micro-batch.
    sku_map, costs, tax_locations = (
        None if lookup is None else materialize(lookup, "lookup")
        for lookup in (lookups.sku_map, lookups.costs, lookups.tax_locations)
    )

    def stage_batch(store: Store, batch: DataFrame) -> list[StagedWrite]:
        new_totals = materialize(
            details.item_totals(postings_of(batch, *profiles), money=BOOKED_TOTALS),
            "totals",
        )
        item_deltas = details.with_tax_code(
            _compute_item_deltas(store, new_totals), tax_locations, profiles, new_totals
        )
        line_deltas = imports.aggregate_line_totals(
            imports.aggregate_sku_totals(item_deltas, sku_map)
        )
        lines = imports.price_lines(
            _add_to_stored_lines(store, line_deltas), costs, profiles
        )
        lines_write = IMPORT_LINES.stage(
            store, lines, delete_where=imports.is_empty_shipping_line()
        )
        return [_ITEM_TOTALS.append(store, new_totals), lines_write]

    return sink.start(ledger, output, stage_batch, once=once)


def _compute_item_deltas(store: Store, new_totals: DataFrame) -> DataFrame:
    """Return the affected items' updated rows and their negated previous rows, which sum to the net change."""
    if _ITEM_TOTALS.name not in store:
        return details.resolve_order_units(new_totals)
    history = materialize(
        _ITEM_TOTALS.read(store, new_totals.select(*details.COUNTRY_ITEM_KEY)),
        "history",
    )
    before = details.resolve_order_units(history)
    after = details.resolve_order_units(
        details.merge_totals(history.unionByName(new_totals))
    )
    return after.unionByName(
        before.withColumns({name: -col(name) for name in ("qty", *BOOKED_TOTALS)})
    )


def _add_to_stored_lines(store: Store, deltas: DataFrame) -> DataFrame:
    if IMPORT_LINES.name not in store:
        return deltas
    deltas = materialize(deltas, "changes")
    stored = IMPORT_LINES.read(store, matching=deltas.select(*imports.LINE_KEY)).select(
        deltas.columns
    )
    return (
        deltas.union(stored)
        .groupBy(*imports.LINE_KEY)
        .agg(*sum_non_key_columns(deltas, imports.LINE_KEY))
    )
