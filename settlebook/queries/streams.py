"""Queries that replay the input tables through a streaming job in micro-batches and return its output table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from settlebook.operators import layout
from settlebook.operators.postings import CLASSIFICATION_COLUMNS, REQUIRED_COLUMNS
from settlebook.operators.summary import SUMMARY_INPUT_COLUMNS
from settlebook.profiles import US
from settlebook.queries.inputs import QueryInputs
from settlebook.schemas import REQUIRED_TAX_COLUMNS
from settlebook.storage.scratch import new_scratch_path
from settlebook.storage.store import Store
from settlebook.streaming import ingest, lookups, order_import, settlements, totals
from settlebook.streaming.replay import (
    ReplaySource,
    create_grouped_source,
    replay,
    create_table_source,
)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw settlement files as they arrive and return the ledger totals per file and month."""
    file_source = create_grouped_source(
        QueryInputs(spark, data_dir).settlement_file_lines, ["file_id"]
    )
    return ingest.read_loaded_totals(
        _run_streaming_job(spark, ingest.load_lines, file_source)
    )


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly totals by amount type and transaction type, kept current as ledger rows arrive."""
    ledger_source = _ledger_feed(spark, data_dir, SUMMARY_INPUT_COLUMNS)
    return totals.MONTHLY_TOTALS.read(
        _run_streaming_job(spark, totals.track_monthly_totals, ledger_source)
    )


def stream_settlement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each settlement's latest delivery balances as its lines arrive."""
    ledger_source = _ledger_feed(spark, data_dir, settlements.TRACKED_COLUMNS)
    return settlements.SETTLEMENT_STATUS.read(
        _run_streaming_job(spark, settlements.track_settlements, ledger_source)
    )


def stream_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each store's sales and refunds over seven-day sliding windows as postings arrive."""
    ledger_source = _ledger_feed(
        spark, data_dir, [*CLASSIFICATION_COLUMNS, "store_code", "quantity_purchased"]
    )
    return totals.ROLLING_SALES.read(
        _run_streaming_job(spark, totals.track_rolling_sales, ledger_source)
    )


def stream_over_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts for purchases whose refunds exceed the sale amount."""
    ledger_source = _ledger_feed(
        spark, data_dir, [*CLASSIFICATION_COLUMNS, "order_id", "sku"]
    )
    return totals.OVER_REFUNDS.read(
        _run_streaming_job(spark, totals.track_over_refunds, ledger_source)
    )


def stream_order_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the US accounting import, updating published lines as ledger rows arrive."""
    job = partial(
        order_import.track_order_import, lookups=QueryInputs(spark, data_dir).lookups()
    )
    store = _run_streaming_job(
        spark, job, _ledger_feed(spark, data_dir, REQUIRED_COLUMNS)
    )
    return layout.drop_unused_profile_columns(order_import.IMPORT_LINES.read(store), US)


def stream_order_tax_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each Canadian order to its tax location across separate sales and tax report streams."""
    sales_source = _ledger_feed(spark, data_dir, [*CLASSIFICATION_COLUMNS, "order_id"])
    tax_source = create_table_source(
        spark,
        QueryInputs(spark, data_dir).path("tax_report"),
        ["row_seq", *REQUIRED_TAX_COLUMNS],
    )
    return lookups.ORDER_LOCATIONS.read(
        _run_streaming_job(
            spark, lookups.track_order_locations, sales_source, tax_source
        )
    )


def stream_mapping_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed sheet rows into the SKU mapping and return each current entry with the one it replaced."""
    mapping_source = create_table_source(
        spark, QueryInputs(spark, data_dir).path("sku_mapping")
    )
    return lookups.CURRENT_MAPPING.read(
        _run_streaming_job(spark, lookups.track_mapping, mapping_source)
    ).drop("previous_row_seq")


def _ledger_feed(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> ReplaySource:
    return create_table_source(
        spark, QueryInputs(spark, data_dir).path("settlement_ledger"), columns
    )


def _run_streaming_job(
    spark: SparkSession, job: Callable[..., StreamingQuery], *feeds: ReplaySource
) -> Store:
    output_path = new_scratch_path(spark, "stream")
    replay(partial(job, output=output_path), *feeds)
    return Store(spark, output_path)
