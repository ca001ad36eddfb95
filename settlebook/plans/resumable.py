"""Publish the import one month at a time, so that an interrupted run can be resumed.

The store's manifest holds the durable state: its metadata records the status of every run under `runs`, and a
month is complete if and only if the manifest lists it. The two expensive intermediate steps, aggregating the ledger
into item totals and building import lines from them, are each checkpointed in the manifest on completion, so the
next run skips them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from settlebook.operators import details, imports, layout
from settlebook.operators.items import BOOKED_TOTALS
from settlebook.operators.lookups import Lookups
from settlebook.operators.postings import postings_of
from settlebook.plans.monthly_close import ORDER_IMPORT, open_report_store
from settlebook.profiles import CA, Profile
from settlebook.storage.partitions import (
    MONTH_PARTITION_COLUMNS,
    month_partition_filter,
    nothing,
)
from settlebook.storage.store import StagedWrite, Store

RUNNING = "running"
COMPLETE = "complete"
FAILED = "failed"

_ITEM_TOTALS = "pending_item_totals"
_PENDING_LINES = "pending_lines"

StopCondition = Callable[[int, int], bool]


class RunStoppedError(RuntimeError):
    """Raised when a run is asked to stop before it has published every month."""


def publish_import(
    ledger: DataFrame,
    lookups: Lookups,
    output: str,
    profile: Profile = CA,
    *,
    should_stop: StopCondition | None = None,
) -> Store:
    """Publish the pending months of the import in chronological order, each tagged with its `run_no`.

    Each month is published atomically. Uncommitted output from a failed run is never read. Committed steps are
    not recomputed, so all months reflect the inputs as they were when those steps ran. If everything is already
    complete, the run is a no-op.

    Args:
        ledger: The ledger to close.
        lookups: The cleaned lookup sheets and tax report.
        output: The store path. The remaining work is determined from the store alone.
        profile: The marketplace to close.
        should_stop: Called before each month is published, with the number of months this run has published and
            the total it has to publish. Returning True raises `RunStoppedError`, e.g. to enforce a deadline.
    """
    store = open_report_store(ledger.sparkSession, profile, output)
    # A killed run cannot record its own failure, so the next run marks it as failed.
    previous_statuses = [
        FAILED if status == RUNNING else status
        for status in store.notes.get("runs", [])
    ]
    is_pending = ~col("month_key").isin(store.months(ORDER_IMPORT))

    def commit_progress(
        status: str, *writes: StagedWrite, **metadata: list[str]
    ) -> None:
        store.publish(
            *writes,
            runs=[*previous_statuses, status],
            marketplace=profile.marketplace,
            **metadata,
        )

    try:
        if _ITEM_TOTALS not in store.notes.get("steps_done", []):
            totals = details.item_totals(
                postings_of(ledger, profile), money=BOOKED_TOTALS
            )
            staged_items = store.stage(
                _ITEM_TOTALS, details.resolve_order_units(totals).filter(is_pending)
            )
            if (
                previous_statuses[-1:] == [COMPLETE]
                and store.read_staged(staged_items).isEmpty()
            ):
                return store
            commit_progress(RUNNING, staged_items, steps_done=[_ITEM_TOTALS])
        if _PENDING_LINES not in store.notes["steps_done"]:
            lines = imports.build_import_from_items(
                store.read(_ITEM_TOTALS), lookups, [profile]
            )
            commit_progress(
                RUNNING,
                store.stage(_PENDING_LINES, lines),
                steps_done=[_ITEM_TOTALS, _PENDING_LINES],
            )

        lines = layout.drop_unused_profile_columns(
            store.read(_PENDING_LINES).filter(is_pending), profile
        )
        report = layout.sort_report(
            lines.withColumn("run_no", lit(len(previous_statuses) + 1))
        )
        staged = store.stage(
            ORDER_IMPORT, report, partition_by=MONTH_PARTITION_COLUMNS, rebalance=False
        )
        for published_count, month in enumerate(staged.months()):
            if should_stop and should_stop(published_count, len(staged.months())):
                raise RunStoppedError(
                    f"stopped before month {month}, with {published_count} months published"
                )
            commit_progress(RUNNING, staged.only(month_partition_filter([month])))
    except Exception:
        commit_progress(FAILED)
        raise
    # The empty write creates the table even if the import has no months.
    commit_progress(COMPLETE, staged.only(nothing), steps_done=[])
    return store
