"""Maintain a deduplicated ledger that contains only the latest delivery of each settlement.

Summary rows and rows without a settlement id are excluded. The ledger is partitioned by month and by a hash bucket
of the settlement id. An index maps each settlement to its partitions, so replacing a few settlements reads and
rewrites only those partitions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from settlebook.distributed.concurrent import run_concurrently
from settlebook.distributed.joins import lookup_join
from settlebook.functions.files import get_source_file_columns
from settlebook.functions.money import total
from settlebook.functions.rows import is_summary
from settlebook.operators.deliveries import (
    DELIVERY_KEY,
    get_latest_delivery,
    deduplicate_latest_deliveries,
)
from settlebook.operators.postings import with_posting_day
from settlebook.profiles import PROFILES, Profile
from settlebook.schemas import ORIGIN_COLUMNS, REPORT_COLUMNS
from settlebook.sources import settlement_files
from settlebook.storage.keyed import KeyedTable
from settlebook.storage.partitions import BUCKET, partition_filter_from_rows
from settlebook.storage.scratch import materialize
from settlebook.storage.store import Store
from settlebook.validation import require_columns

LEDGER = "ledger"
LAST_MERGE = "last_merge"
QUARANTINE = KeyedTable("merge_rejects", ("file_id", "line_no"), bucket_by="file_id")

_SETTLEMENT_PARTITIONS = "settlement_places"
_PARTITION_COLUMNS = ("month_key", BUCKET)


def initialize_ledger(
    ledger: DataFrame, output: str, profiles: Sequence[Profile] = PROFILES
) -> Store:
    """Initialize the stored ledger from the rows in `ledger`, which may be empty."""
    columns = [*ORIGIN_COLUMNS, *REPORT_COLUMNS]
    require_columns(ledger, columns, "the ledger")
    store = Store(ledger.sparkSession, output)
    settlement_rows = ledger.filter(
        ~is_summary() & col("settlement_id").isNotNull()
    ).select(*columns, *get_source_file_columns(ledger))
    rows = with_posting_day(
        deduplicate_latest_deliveries(settlement_rows).select(columns), profiles
    )
    staged = store.stage(
        LEDGER,
        rows.select("*", store.bucket("settlement_id")),
        partition_by=_PARTITION_COLUMNS,
    )
    store.publish(
        staged,
        store.stage(
            _SETTLEMENT_PARTITIONS,
            _get_settlement_partitions(store.read_staged(staged)),
            partition_by=[BUCKET],
        ),
    )
    return store


def merge_files(
    lines: DataFrame, output: str, profiles: Sequence[Profile] = PROFILES
) -> Store:
    """Upsert raw settlement files into the stored ledger, inserting or fully replacing each settlement.

    The ledger, the `QUARANTINE` table and the merge outcomes are published atomically, so an interrupted merge
    changes nothing and is safe to retry.
    """
    store = Store(lines.sparkSession, output)
    parsed = materialize(
        settlement_files.parse_lines(lines, profiles), "settlement-lines"
    )
    incoming_rows = settlement_files.select_ledger_rows(parsed).filter(
        col("settlement_id").isNotNull()
    )
    latest_deliveries = get_latest_delivery(
        incoming_rows.select(
            *DELIVERY_KEY, *get_source_file_columns(incoming_rows)
        ).distinct()
    )

    affected_buckets = store.buckets_of(incoming_rows, "settlement_id")
    partition_index = store.read(_SETTLEMENT_PARTITIONS, affected_buckets)
    delivery_partitions = materialize(
        latest_deliveries.join(partition_index, "settlement_id", "left"), "arrivals"
    )
    is_existing = col(BUCKET).isNotNull()
    outcome = when(is_existing, "replaced").otherwise("added")
    outcomes = delivery_partitions.select(
        *DELIVERY_KEY, outcome.alias("outcome")
    ).distinct()

    partitions_to_rewrite = partition_filter_from_rows(
        delivery_partitions.filter(is_existing), _PARTITION_COLUMNS
    )
    existing_rows = lookup_join(
        store.read(LEDGER, partitions_to_rewrite),
        outcomes.drop("file_id"),
        ["settlement_id"],
    )
    new_rows = lookup_join(
        incoming_rows.drop(*get_source_file_columns(incoming_rows)),
        outcomes,
        DELIVERY_KEY,
        "inner",
    )
    new_rows = new_rows.select("*", store.bucket("settlement_id"))
    # Retained rows are read partition by partition, so they can be written back without a shuffle.
    merged_rows = (
        existing_rows.filter(col("outcome").isNull())
        .unionByName(new_rows.hint("rebalance", *_PARTITION_COLUMNS))
        .drop("outcome")
    )
    partition_index = partition_index.join(
        outcomes, "settlement_id", "left_anti"
    ).unionByName(_get_settlement_partitions(new_rows))

    file_ids = parsed.select("file_id").distinct()
    writes = run_concurrently(
        store.spark,
        partial(
            store.stage,
            LEDGER,
            merged_rows,
            partition_by=_PARTITION_COLUMNS,
            replaces=partitions_to_rewrite,
            rebalance=False,
        ),
        partial(
            store.stage,
            _SETTLEMENT_PARTITIONS,
            partition_index,
            partition_by=[BUCKET],
            replaces=affected_buckets,
        ),
        partial(store.stage, LAST_MERGE, outcomes),
        partial(
            QUARANTINE.stage_replacement,
            store,
            settlement_files.select_rejects(parsed),
            matching=file_ids,
        ),
    )
    store.publish(*writes)
    return store


def list_stored_settlements(store: Store) -> DataFrame:
    """Return each settlement's file, row count, amount and last merge `outcome` (kept, replaced or added)."""
    settlements = (
        store.read(LEDGER)
        .groupBy(*DELIVERY_KEY)
        .agg(count("*").alias("row_count"), total().alias("amount"))
    )
    if LAST_MERGE in store:
        settlements = settlements.join(
            store.read(LAST_MERGE), list(DELIVERY_KEY), "left"
        ).fillna("kept", ["outcome"])
    else:
        settlements = settlements.withColumn("outcome", lit("kept"))
    return settlements.select(
        "settlement_id", "outcome", "file_id", "row_count", "amount"
    )


def _get_settlement_partitions(df: DataFrame) -> DataFrame:
    return df.select("settlement_id", *_PARTITION_COLUMNS).distinct()
