"""Queries that run a batch job end to end and return its stored output."""

import logging
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack

from settlebook.distributed.concurrent import run_concurrently
from settlebook.functions.dates import utc_midnight
from settlebook.functions.text import quoted_col
from settlebook.operators import details, imports, layout, summary
from settlebook.periods import Period
from settlebook.plans import (
    exports,
    file_close,
    guard,
    incremental,
    ingest,
    ledger_merge,
    monthly_close,
    resumable,
)
from settlebook.plans.monthly_close import ORDER_DETAILS, ORDER_IMPORT
from settlebook.profiles import CA, US, Profile
from settlebook.queries.inputs import QueryInputs
from settlebook.schemas import TAX_REPORT_COLUMNS
from settlebook.storage.scratch import new_scratch_path
from settlebook.storage.store import Store

logger = logging.getLogger(__name__)

QUANTITY_PERIOD = Period(date(2024, 2, 15), date(2025, 4, 15))
IMPORT_PERIOD = Period(date(2024, 2, 20), date(2025, 1, 10))
LOAD_CUTOFFS = (date(2024, 10, 1), date(2025, 3, 1))
CLOSING_DAY = date(2025, 3, 1)


def monthly_close_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full US close and return the row count and control total per stored report and month."""
    inputs = QueryInputs(spark, data_dir)
    store = monthly_close.close(
        inputs.ledger, inputs.lookups(), US, new_scratch_path(spark, "close")
    )
    return monthly_close.compute_control_totals(store)


def monthly_close_ca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full Canadian close and return the row count and control total per stored report and month."""
    inputs = QueryInputs(spark, data_dir)
    store = monthly_close.close(
        inputs.ledger,
        inputs.lookups(with_tax_report=True),
        CA,
        new_scratch_path(spark, "close"),
    )
    return monthly_close.compute_control_totals(store)


def date_range_close(
    spark: SparkSession, data_dir: str, period: Period = IMPORT_PERIOD
) -> DataFrame:
    """Write and return the US import for a period whose first and last months may be partial."""
    inputs = QueryInputs(spark, data_dir)
    store = monthly_close.close_import(
        inputs.ledger, inputs.lookups(), US, new_scratch_path(spark, "close"), period
    )
    return store.read(ORDER_IMPORT)


def close_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the import lines for both countries directly from raw settlement and tax report files."""
    inputs = QueryInputs(spark, data_dir)
    output_path = new_scratch_path(spark, "close")
    store = file_close.close_lines(
        inputs.settlement_file_lines,
        inputs.tax_file_lines,
        inputs.lookups(),
        output_path,
    )
    return store.read(ORDER_IMPORT)


def guarded_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an unattended close on raw files under the `HOLD` and then `STOP` failure policies; return both run reports."""
    inputs = QueryInputs(spark, data_dir)
    close_args = (
        inputs.settlement_file_lines,
        inputs.tax_file_lines,
        inputs.lookups(),
        new_scratch_path(spark, "close"),
    )

    def run_with_policy(policy: str) -> DataFrame:
        try:
            file_close.close_lines(*close_args, policy=policy)
        except guard.FilesFailed as error:
            logger.warning("the close under the policy %r stopped: %s", policy, error)
        return file_close.build_run_report(Store(spark, close_args[-1])).select(
            lit(policy).alias("policy"), "*"
        )

    return run_with_policy(guard.HOLD).union(run_with_policy(guard.STOP))


def per_file_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one accounting import per settlement file so that each payout can be booked separately."""
    inputs = QueryInputs(spark, data_dir)
    lookups = inputs.lookups(with_tax_report=True)
    store = file_close.close_per_file(
        inputs.ledger, lookups, new_scratch_path(spark, "close")
    )
    return file_close.FILE_IMPORTS.read(store)


def resumable_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure halfway through the Canadian import, resume it, and return the published result."""
    inputs = QueryInputs(spark, data_dir)
    publish_args = (
        inputs.ledger,
        inputs.lookups(with_tax_report=True),
        new_scratch_path(spark, "close"),
    )
    try:
        resumable.publish_import(
            *publish_args,
            should_stop=lambda num_published, num_months: num_published
            == num_months // 2,
        )
    except resumable.RunStoppedError as error:
        logger.info("the first run failed: %s", error)
    return resumable.publish_import(*publish_args).read(ORDER_IMPORT)


def incremental_close(
    spark: SparkSession, data_dir: str, cutoffs: tuple[date, ...] = LOAD_CUTOFFS
) -> DataFrame:
    """Load the ledger incrementally, split by `received_at` at `cutoffs`, and return the stored US order details."""
    inputs = QueryInputs(spark, data_dir)
    output_path = new_scratch_path(spark, "details")
    received_at = col("received_at")
    for start, end in pairwise([None, *cutoffs, None]):
        batch_df = inputs.ledger
        if start:
            batch_df = batch_df.filter(received_at >= utc_midnight(lit(start)))
        if end:
            batch_df = batch_df.filter(received_at < utc_midnight(lit(end)))
        incremental.append_load(
            batch_df, f"{start or ''}..{end or ''}", inputs.sku_map, output_path
        )
    return Store(spark, output_path).read(ORDER_DETAILS)


def closed_books_update(
    spark: SparkSession, data_dir: str, closing_day: date = CLOSING_DAY
) -> DataFrame:
    """Close both countries, apply late-arriving files and mapping corrections, and return the import adjustments."""
    inputs = QueryInputs(spark, data_dir)
    initial_mapping, corrections = incremental.split_corrections(inputs.sku_mapping)
    lookups = replace(inputs.lookups(with_tax_report=True), sku_map=initial_mapping)
    ledger = inputs.ledger
    is_late = col("received_at") >= utc_midnight(lit(closing_day))

    def close_and_update(profile: Profile) -> DataFrame:
        output_path = new_scratch_path(spark, "close")
        monthly_close.close(ledger.filter(~is_late), lookups, profile, output_path)
        store = incremental.update_books(
            output_path, ledger.filter(is_late), corrections, lookups, profile
        )
        return store.read(incremental.ADJUSTMENTS).withColumn(
            "country", lit(profile.country)
        )

    us_df, ca_df = run_concurrently(
        spark, partial(close_and_update, US), partial(close_and_update, CA)
    )
    adjustments = ca_df.unionByName(us_df.withColumn("tax_code", lit("")))
    return adjustments.select(
        *imports.LINE_KEY, "change_type", "qty_change", "amount_change", "cost_change"
    )


def mapping_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the US order details using each SKU's initial mapping, merge later corrections, and return the changes."""
    inputs = QueryInputs(spark, data_dir)
    output_path = new_scratch_path(spark, "details")
    initial_mapping, corrections = incremental.split_corrections(inputs.sku_mapping)
    incremental.publish_details(
        layout.drop_unused_profile_columns(
            details.order_details(inputs.ledger, initial_mapping, [US]), US
        ),
        output_path,
    )
    return incremental.correct_master_skus(corrections, output_path)


def settlement_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw settlement files and return the stored, typed ledger rows."""
    store = ingest.load_settlement_files(
        QueryInputs(spark, data_dir).settlement_file_lines,
        new_scratch_path(spark, "ledger"),
    )
    return ingest.read_ledger(store).drop("month_key")


def settlement_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid settlement files and lines and return them with their rejection reasons."""
    lines = QueryInputs(spark, data_dir).settlement_file_lines
    return ingest.quarantine_settlement_files(
        lines, new_scratch_path(spark, "quarantine")
    )


def tax_file_state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw tax report files and return the known columns of the stored province-level rows."""
    store = ingest.load_tax_files(
        QueryInputs(spark, data_dir).tax_file_lines, new_scratch_path(spark, "tax")
    )
    return ingest.read_state_rows(
        store, {name: name for name in TAX_REPORT_COLUMNS}
    ).drop("row_seq")


def tax_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tax reports' province-level rows to CSV, including unknown columns, and return one row per cell."""
    exported_df, columns = exports.export_tax_report(
        QueryInputs(spark, data_dir).tax_file_lines, new_scratch_path(spark, "csv")
    )
    stack_args = [
        expr
        for header, name in columns.items()
        for expr in (lit(header), quoted_col(name))
    ]
    return exported_df.select(
        "file_id",
        "line_no",
        stack(lit(len(columns)), *stack_args).alias("column_name", "cell_value"),
    )


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger, upsert the raw files into it, and return the stored state of each settlement."""
    inputs = QueryInputs(spark, data_dir)
    output_path = new_scratch_path(spark, "ledger")
    ledger_merge.initialize_ledger(inputs.ledger, output_path)
    return ledger_merge.list_stored_settlements(
        ledger_merge.merge_files(inputs.settlement_file_lines, output_path)
    )


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary of all months as a pivot table and return the same figures in long format."""
    _, cells = exports.export_summary(
        QueryInputs(spark, data_dir).ledger, new_scratch_path(spark, "summary")
    )
    return summary.build_summary_with_margins(cells)


def monthly_summary_cross_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the summary pivot table, with one column per transaction type in the ledger."""
    pivot_df, _ = exports.export_summary(
        QueryInputs(spark, data_dir).ledger, new_scratch_path(spark, "summary")
    )
    return pivot_df


def quantity_export(
    spark: SparkSession, data_dir: str, period: Period = QUANTITY_PERIOD
) -> DataFrame:
    """Export and return the quantity per US order item for a period."""
    return exports.export_quantities(
        QueryInputs(spark, data_dir).ledger,
        new_scratch_path(spark, "quantities"),
        US,
        period,
    )


def flat_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the estimated tax per US order row, at 10% for products and 5% for shipping."""
    return exports.export_flat_rate_estimate(
        QueryInputs(spark, data_dir).ledger, new_scratch_path(spark, "estimate")
    )


def five_term_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the amounts per US order item, with shipping tax net of all four withholding types."""
    return exports.export_net_item_amounts(
        QueryInputs(spark, data_dir).ledger, new_scratch_path(spark, "amounts")
    )


def order_details_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order details for both countries to CSV and return the rows read back from the files."""
    inputs = QueryInputs(spark, data_dir)
    return exports.export_order_details(
        inputs.ledger,
        inputs.sku_map,
        inputs.tax_locations,
        new_scratch_path(spark, "csv"),
    )
