"""Close the books of a marketplace seller from settlement reports."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlebook.controls.settlements import OK, run_file_preflight
from settlebook.operators import layout
from settlebook.operators.lookups import Lookups, clean_sku_mapping, state_rows
from settlebook.periods import Period
from settlebook.plans import file_close, guard, incremental, ledger_merge, monthly_close
from settlebook.plans.exports import export_quantities, export_tax_report
from settlebook.profiles import PROFILES, Profile
from settlebook.queries.registry import get_all_queries
from settlebook.session import build_session
from settlebook.sources import settlement_files, tax_files
from settlebook.sources.sheets import read_sheet, read_tax_files, read_tax_report
from settlebook.storage.exports import export_csv, export_parquet
from settlebook.storage.scratch import materialize, scratch_scope
from settlebook.storage.store import Store
from settlebook.streaming.ingest import watch_folder
from settlebook.streaming.lookups import CURRENT_MAPPING, ORDER_LOCATIONS
from settlebook.streaming.order_import import IMPORT_LINES
from settlebook.streaming.settlements import SETTLEMENT_STATUS
from settlebook.streaming.totals import MONTHLY_TOTALS, OVER_REFUNDS, ROLLING_SALES
from settlebook.validation import InputError

_EXPORTERS = {"csv": export_csv, "parquet": export_parquet}

# The tables that hold several versions of a row, of which only the current one is to be shown.
_KEYED_TABLES = (
    file_close.FILE_IMPORTS,
    ledger_merge.QUARANTINE,
    monthly_close.MAPPING_CORRECTIONS,
    CURRENT_MAPPING,
    ORDER_LOCATIONS,
    IMPORT_LINES,
    MONTHLY_TOTALS,
    OVER_REFUNDS,
    ROLLING_SALES,
    SETTLEMENT_STATUS,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 if it succeeded, 1 if files failed, 2 if input was unusable."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("settlebook").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.command(args)
    except (guard.FilesFailed, InputError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1 if isinstance(error, guard.FilesFailed) else 2
    return 0


def _check(args: argparse.Namespace) -> None:
    """Say whether each raw settlement file is readable, dated and balanced, and fail if one is not."""
    profiles = _load_profiles(args)
    lines = settlement_files.read_lines(build_session(), args.settlements, profiles)
    checks = materialize(
        run_file_preflight(settlement_files.parse_lines(lines, profiles)), "checks"
    )
    _export_or_show(checks.orderBy(col("status") == OK, "source_file"), args)
    if failure := guard.get_abort_reason(checks, guard.STOP):
        raise guard.FilesFailed(failure)


def _close(args: argparse.Namespace) -> None:
    """Close one marketplace: summary, quantities, orders, order details and accounting import."""
    (profile,) = _load_profiles(args)
    period = Period(args.start, args.end)
    if args.ledger and args.tax_files:
        raise InputError(
            "--tax-files goes with --settlements; a loaded ledger takes --tax-report"
        )
    spark = build_session()
    lookups = _load_lookups(spark, args, args.tax_report)
    if args.ledger:
        store = monthly_close.close(
            spark.read.parquet(args.ledger),
            lookups,
            profile,
            args.output,
            period,
            args.policy,
        )
    else:
        lines = file_close.read_folders(
            spark, args.settlements, args.tax_files, [profile]
        )
        store = file_close.close_marketplace(
            *lines, lookups, profile, args.output, period, args.policy
        )
    monthly_close.compute_control_totals(store).orderBy("report", "month_key").show(
        args.rows, truncate=False
    )


def _import(args: argparse.Namespace) -> None:
    """Build the accounting import of all countries straight from raw files."""
    profiles = _load_profiles(args)
    spark = build_session()
    lookups = _load_lookups(spark, args)
    folders = (args.settlements, args.tax_files)
    store = file_close.close_folders(
        spark, *folders, lookups, args.output, profiles, args.policy
    )
    layout.sort_report(store.read(monthly_close.ORDER_IMPORT)).show(
        args.rows, truncate=False
    )


def _update(args: argparse.Namespace) -> None:
    """Add late files and mapping corrections to closed books, and print the adjusting import lines."""
    (profile,) = _load_profiles(args)
    spark = build_session()
    corrections = (
        clean_sku_mapping(read_sheet(spark, args.corrections))
        if args.corrections
        else None
    )
    lookups = _load_lookups(spark, args, args.tax_report)
    if args.tax_files:
        lookups = replace(
            lookups, tax_states=state_rows(read_tax_files(spark, args.tax_files))
        )
    store = incremental.update_books(
        args.output, _load_ledger(spark, args, profile), corrections, lookups, profile
    )
    adjustments = store.read(incremental.ADJUSTMENTS).filter(
        col("update_no") == store.notes["updates"]
    )
    layout.sort_report(adjustments).show(args.rows, truncate=False)


def _tax(args: argparse.Namespace) -> None:
    """Write the province-level rows of raw tax reports as one comma-separated table."""
    written, _ = export_tax_report(
        tax_files.read_lines(build_session(), args.tax_files), args.output
    )
    written.show(args.rows, truncate=False)


def _quantities(args: argparse.Namespace) -> None:
    """Write the units of every order item over a range of days as one Parquet table, sorted by shipment."""
    (profile,) = _load_profiles(args)
    period = Period(args.start, args.end)
    spark = build_session()
    ledger = _load_ledger(spark, args, profile)
    layout.sort_report(export_quantities(ledger, args.output, profile, period)).show(
        args.rows, truncate=False
    )


def _watch(args: argparse.Namespace) -> None:
    """Load each settlement file that lands in a folder into a stored ledger, exactly once."""
    profiles = _load_profiles(args)
    watch_folder(
        build_session(), args.settlements, args.output, profiles, once=args.once
    ).awaitTermination()


def _show(args: argparse.Namespace) -> None:
    """Print or export a table that a job has published."""
    store = Store(build_session(), args.store)
    keyed = {table.name: table for table in _KEYED_TABLES}.get(args.table)
    _export_or_show(
        layout.sort_report(keyed.read(store) if keyed else store.read(args.table)), args
    )


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _export_or_show(get_all_queries()[args.name](build_session(), args.data_dir), args)


def _queries(_args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_all_queries().items():
        print(f"{name:30}{query.__doc__}")


def _load_profiles(args: argparse.Namespace) -> Sequence[Profile]:
    return [_read_profile(name) for name in args.profile] if args.profile else PROFILES


def _read_profile(name: str) -> Profile:
    built_in = {profile.country: profile for profile in PROFILES}
    if name in built_in:
        return built_in[name]
    try:
        settings = json.loads(Path(name).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise InputError(
            f"{name!r} is neither a built-in profile nor a JSON file: {error}"
        ) from error
    if not isinstance(settings, dict) or settings.get("based_on") not in list(built_in):
        raise InputError(
            f'{name} must hold a JSON object whose "based_on" is {" or ".join(built_in)}'
        )
    return built_in[settings.pop("based_on")].with_settings(settings)


def _load_ledger(
    spark: SparkSession, args: argparse.Namespace, profile: Profile
) -> DataFrame:
    if args.ledger:
        return spark.read.parquet(args.ledger)
    lines = settlement_files.read_lines(spark, args.settlements, [profile])
    return settlement_files.select_ledger_rows(
        settlement_files.parse_lines(lines, [profile])
    )


def _load_lookups(
    spark: SparkSession, args: argparse.Namespace, tax_report: str | None = None
) -> Lookups:
    sheets = (
        read_sheet(spark, path)
        for path in (args.sku_mapping, args.landed_costs, args.fallback_costs)
    )
    return Lookups.from_sheets(
        *sheets, read_tax_report(spark, tax_report) if tax_report else None
    )


def _export_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.export:
        _EXPORTERS[args.format](
            rows, args.export, ["month_key"] if args.by_month else []
        )
    else:
        rows.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="settlebook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[argparse.Namespace], None], *shared: Callable
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(command=action)
        for add_options in shared:
            add_options(options)
        return options

    command(_check, _raw_file_options, _delivery_options)

    closing = (_sheet_options, _policy_option, _output_option, _rows_option)
    command(_close, _marketplace_options, _period_options, _tax_options, *closing)

    from_files = command(_import, _raw_file_options, *closing)
    from_files.add_argument("--tax-files", help="a raw tax report, or a folder of them")

    update = command(
        _update,
        _marketplace_options,
        _tax_options,
        _sheet_options,
        _output_option,
        _rows_option,
    )
    update.add_argument(
        "--corrections", help="new rows of the SKU mapping, as .csv, .tsv or Parquet"
    )

    command(
        _quantities, _marketplace_options, _period_options, _output_option, _rows_option
    )

    tax_export = command(_tax, _output_option, _rows_option)
    tax_export.add_argument(
        "--tax-files", required=True, help="a raw tax report, or a folder of them"
    )

    watch = command(_watch, _raw_file_options, _output_option)
    watch.add_argument(
        "--once", action="store_true", help="stop after the files that are there now"
    )

    show = command(_show, _delivery_options)
    show.add_argument("store", help="the --output folder of a job")
    show.add_argument(
        "table", help="such as summary, qty, order, order_details or order_import"
    )

    query = command(_query, _delivery_options)
    query.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="as the queries command lists them",
    )
    query.add_argument(
        "data_dir",
        help="the folder with settlement_ledger.parquet and the other input tables",
    )

    command(_queries)
    return parser


def _marketplace_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--profile", nargs=1, required=True, help="US, CA or a JSON file of settings"
    )
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--settlements", help="a raw settlement file, or a folder of them"
    )
    source.add_argument("--ledger", help="a loaded ledger, as Parquet")


def _tax_options(options: argparse.ArgumentParser) -> None:
    tax = options.add_mutually_exclusive_group()
    tax.add_argument("--tax-files", help="a raw tax report, or a folder of them")
    tax.add_argument(
        "--tax-report", help="a loaded tax report, as Parquet or a single .csv file"
    )


def _policy_option(options: argparse.ArgumentParser) -> None:
    meaning = "for files that are refused, undated or unbalanced: book them anyway (default), hold them back, or stop"
    options.add_argument(
        "--policy", choices=guard.POLICIES, default=guard.BOOK, help=meaning
    )


def _period_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--start", type=date.fromisoformat, help="the first posting day, as YYYY-MM-DD"
    )
    options.add_argument("--end", type=date.fromisoformat, help="the last posting day")


def _raw_file_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--settlements",
        required=True,
        help="the raw settlement files, in folders such as country=CA",
    )
    options.add_argument(
        "--profile",
        action="append",
        help="US, CA or a JSON file; repeatable (default: US and CA)",
    )


def _sheet_options(options: argparse.ArgumentParser) -> None:
    for sheet in ("--sku-mapping", "--landed-costs", "--fallback-costs"):
        options.add_argument(
            sheet, required=True, help="the sheet, as .csv, .tsv or Parquet"
        )


def _output_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--output", required=True, help="the folder to write to")


def _rows_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--rows", type=int, default=100, help="how many rows to print (default: 100)"
    )


def _delivery_options(options: argparse.ArgumentParser) -> None:
    _rows_option(options)
    options.add_argument(
        "--export",
        metavar="PATH",
        help="write all rows to this new folder instead of printing",
    )
    options.add_argument(
        "--format",
        choices=_EXPORTERS,
        default="csv",
        help="of the export (default: csv)",
    )
    options.add_argument(
        "--by-month", action="store_true", help="export one folder per month"
    )
