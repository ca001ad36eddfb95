"""File-based close jobs: close directly from raw files, or build one import per file.

A close from raw files treats all accepted files as one ledger. It publishes the loaded and quarantined rows
together with the reports. Its `policy` controls how files that fail validation are handled; see `guard`.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, explode, lit, lower

from settlebook.controls.settlements import FILE_STATUSES, run_file_preflight
from settlebook.distributed.concurrent import run_concurrently
from settlebook.functions.money import total
from settlebook.operators import imports, layout
from settlebook.operators.lookups import Lookups
from settlebook.periods import ALL_TIME, Period
from settlebook.plans import guard, ingest, monthly_close
from settlebook.profiles import PROFILES, Profile
from settlebook.sources import settlement_files, tax_files
from settlebook.storage.keyed import KeyedTable
from settlebook.storage.store import StagedWrite, Store
from settlebook.validation import require_columns

FILE_IMPORTS = KeyedTable(
    "file_imports", ("file_id", *imports.LINE_KEY), bucket_by="file_id"
)


def read_folders(
    spark: SparkSession,
    settlement_folder: str,
    tax_folder: str | None,
    profiles: Sequence[Profile] = PROFILES,
) -> tuple[DataFrame, DataFrame | None]:
    """Read raw lines from a folder of TSV settlement files and, optionally, a folder of CSV tax files."""
    settlement_lines = settlement_files.read_lines(spark, settlement_folder, profiles)
    return settlement_lines, (
        tax_files.read_lines(spark, tax_folder) if tax_folder else None
    )


def close_folders(
    spark: SparkSession,
    settlement_folder: str,
    tax_folder: str | None,
    lookups: Lookups,
    output: str,
    profiles: Sequence[Profile] = PROFILES,
    policy: str = guard.BOOK,
) -> Store:
    """Read the files with `read_folders` and run `close_lines` on them."""
    return close_lines(
        *read_folders(spark, settlement_folder, tax_folder, profiles),
        lookups,
        output,
        profiles,
        policy,
    )


def close_lines(
    settlement_lines: DataFrame,
    tax_lines: DataFrame | None,
    lookups: Lookups,
    output: str,
    profiles: Sequence[Profile] = PROFILES,
    policy: str = guard.BOOK,
) -> Store:
    """Load raw files and publish the import for the profiles' countries, partitioned by country and month."""
    store = Store(settlement_lines.sparkSession, output)

    def stage_import(ledger: DataFrame, lookups_with_tax: Lookups) -> list[StagedWrite]:
        lines = layout.sort_report(
            imports.order_import(ledger, lookups_with_tax, profiles)
        )
        return [
            store.stage(
                monthly_close.ORDER_IMPORT,
                lines,
                partition_by=["country", "month_key"],
                rebalance=False,
            )
        ]

    _load_and_publish(
        store, settlement_lines, tax_lines, lookups, profiles, policy, stage_import
    )
    return store


def close_marketplace(
    settlement_lines: DataFrame,
    tax_lines: DataFrame | None,
    lookups: Lookups,
    profile: Profile,
    output: str,
    period: Period = ALL_TIME,
    policy: str = guard.BOOK,
) -> Store:
    """Load raw files and publish all `monthly_close.close` reports, skipping files from the other built-in countries."""
    store = monthly_close.open_report_store(
        settlement_lines.sparkSession, profile, output
    )
    other_countries = [
        other.country for other in PROFILES if other.country != profile.country
    ]
    lines = settlement_lines.filter(~col("country").isin(other_countries))
    stage_reports = partial(
        monthly_close.stage_reports, store, profile=profile, period=period
    )
    notes = monthly_close.build_close_metadata(profile, period)
    _load_and_publish(
        store, lines, tax_lines, lookups, [profile], policy, stage_reports, **notes
    )
    return store


def _load_and_publish(
    store: Store,
    settlement_lines: DataFrame,
    tax_lines: DataFrame | None,
    lookups: Lookups,
    profiles: Sequence[Profile],
    policy: str,
    stage_reports: Callable[[DataFrame, Lookups], list[StagedWrite]],
    **notes: Any,
) -> None:
    settlement_write, tax_load = run_concurrently(
        store.spark,
        partial(ingest.stage_settlement_files, store, settlement_lines, profiles),
        lambda: None if tax_lines is None else ingest.stage_tax_files(store, tax_lines),
    )
    writes = [settlement_write]
    if tax_load:
        writes.append(tax_load.lines)
        notes |= tax_load.notes
        lookups = replace(lookups, tax_states=tax_load.state_rows)

    def stage_outputs(ledger: DataFrame) -> list[StagedWrite]:
        return [*writes, *stage_reports(ledger, lookups)]

    parsed_lines = store.read_staged(settlement_write)
    ledger = settlement_files.select_ledger_rows(parsed_lines)
    guard.validate_and_publish(
        store,
        ledger,
        run_file_preflight(parsed_lines),
        lookups,
        policy,
        stage_outputs,
        **notes,
    )


def build_run_report(store: Store) -> DataFrame:
    """Report the `outcome` of the store's latest `close_lines` run, with `row_count` and `amount` per `section` and `name`.

    The sections cover files by status, issues per sheet, and each country's published import by month.
    """
    statuses = store.spark.range(1).select(
        explode(lit(list(FILE_STATUSES))).alias("status")
    )
    file_checks = statuses.unionByName(
        store.read(guard.FILE_CHECKS), allowMissingColumns=True
    )
    report = file_checks.groupBy(
        lit("files").alias("section"), col("status").alias("name")
    ).agg(count("file_id").alias("row_count"), total("computed_total").alias("amount"))
    if guard.SHEET_ISSUES in store:
        report = report.union(
            store.read(guard.SHEET_ISSUES)
            .groupBy("sheet", "issue")
            .agg(count("*"), lit(None))
        )
    if monthly_close.ORDER_IMPORT in store:
        import_lines = store.read(monthly_close.ORDER_IMPORT)
        by_country_month = import_lines.groupBy(
            concat(lit("import_"), lower("country")), "month_key"
        )
        report = report.union(by_country_month.agg(count("*"), total("total_amount")))
    return report.select(lit(store.notes["outcome"]).alias("outcome"), "*")


def close_per_file(
    ledger: DataFrame,
    lookups: Lookups,
    output: str,
    profiles: Sequence[Profile] = PROFILES,
) -> Store:
    """Build a separate import for each file in `ledger` in a single pass and write the lines to `FILE_IMPORTS`.

    Existing lines for those files are overwritten and all others are left unchanged, so passing the rows of a
    single file reprocesses only that file.
    """
    require_columns(ledger, ["file_id"], "the ledger")
    store = Store(ledger.sparkSession, output)
    lines = imports.order_import(ledger, lookups, profiles, scope=["file_id"])
    store.publish(
        FILE_IMPORTS.stage_replacement(
            store, lines, matching=ledger.select("file_id").distinct()
        )
    )
    return store
