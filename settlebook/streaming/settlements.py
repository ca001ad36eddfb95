"""Streaming reconciliation of each settlement's latest delivery against its declared total.

Duplicate lines count once no matter how late they arrive, so the job must track every line it has seen. Streaming
deduplication would keep one state row per line. Instead, this job stores one bitmap row per 64 line numbers, with
a bit set for each line seen, and a separate table of totals per delivery. A batch reads only its own files' buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from settlebook.controls.settlements import control_total_aggregates
from settlebook.distributed.joins import lookup_join
from settlebook.functions.files import file_sort_key, get_source_file_columns
from settlebook.functions.money import total
from settlebook.operators.deliveries import (
    DELIVERY_KEY,
    deduplicate_lines,
    line_bitmask,
    line_bitmap_index,
)
from settlebook.storage.keyed import BucketedTable, KeyedTable
from settlebook.storage.scratch import materialize
from settlebook.storage.store import StagedWrite, Store
from settlebook.streaming import sink

SETTLEMENT_STATUS = KeyedTable(
    "settlement_status", ("settlement_id",), bucket_by="settlement_id"
)
TRACKED_COLUMNS = (
    *DELIVERY_KEY,
    "line_no",
    "transaction_type",
    "total_amount",
    "amount",
)

_SEEN_LINES = BucketedTable("seen_lines", ("file_id", "word"), bucket_by="file_id")
_DELIVERY_TOTALS = BucketedTable(
    "delivery_totals", DELIVERY_KEY, bucket_by="settlement_id"
)


def track_settlements(
    ledger: DataFrame, output: str, *, once: bool = False
) -> StreamingQuery:
    """Upsert each settlement's status (`balanced`, `unbalanced` or `no_total`) into `SETTLEMENT_STATUS`."""
    lines = ledger.select(*TRACKED_COLUMNS, *get_source_file_columns(ledger)).filter(
        col("settlement_id").isNotNull()
    )
    return sink.start(lines, output, _update_status, once=once)


def _update_status(store: Store, batch: DataFrame) -> list[StagedWrite]:
    delivery_columns = [*DELIVERY_KEY, *get_source_file_columns(batch)]
    bitmaps = _filter_unseen_lines(store, batch).groupBy(*delivery_columns, "word")
    bitmaps = materialize(
        bitmaps.agg(bit_or(line_bitmask()).alias("seen"), *control_total_aggregates()),
        "words",
    )
    new_totals = bitmaps.groupBy(delivery_columns).agg(
        F.sum(bit_count("seen")).alias("row_count"),
        F.max("declared_total").alias("declared_total"),
        total("computed_total").alias("computed_total"),
    )
    totals_write = _DELIVERY_TOTALS.append(store, new_totals)
    status = _compute_latest_status(
        _DELIVERY_TOTALS.stored_rows(
            store, bitmaps.select("settlement_id").distinct(), totals_write
        )
    )
    seen_lines_write = _SEEN_LINES.append(
        store, bitmaps.select("file_id", "word", "seen")
    )
    return [seen_lines_write, totals_write, SETTLEMENT_STATUS.stage(store, status)]


def _filter_unseen_lines(store: Store, batch: DataFrame) -> DataFrame:
    lines = deduplicate_lines(batch).withColumn("word", line_bitmap_index())
    if _SEEN_LINES.name not in store:
        return lines
    stored_bitmaps = _SEEN_LINES.stored_rows(
        store, materialize(batch.select("file_id").distinct(), "files")
    )
    bitmaps = stored_bitmaps.groupBy("file_id", "word").agg(
        bit_or("seen").alias("seen")
    )
    return lookup_join(lines, bitmaps, ["file_id", "word"]).filter(
        coalesce("seen", lit(0)).bitwiseAND(line_bitmask()) == 0
    )


def _compute_latest_status(totals: DataFrame) -> DataFrame:
    aggregates = {
        "row_count": F.sum("row_count"),
        "declared_total": F.max("declared_total"),
        "computed_total": total("computed_total"),
    }
    declared_total = col("declared_total")
    status = when(declared_total.isNull(), "no_total").when(
        declared_total == col("computed_total"), "balanced"
    )
    return (
        totals.groupBy(*DELIVERY_KEY, *get_source_file_columns(totals))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .groupBy("settlement_id")
        .agg(
            max_by("file_id", file_sort_key(totals)).alias("file_id"),
            count("*").alias("deliveries"),
            *(max_by(name, file_sort_key(totals)).alias(name) for name in aggregates),
        )
        .withColumn("status", status.otherwise("unbalanced"))
    )
