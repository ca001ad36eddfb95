"""Validate the settlement files and lookup sheets of a close and decide whether to publish its reports.

A file is valid if it is readable, dated and reconciles to its declared payout. The policy determines how invalid
files are handled: `BOOK` includes them, `HOLD` excludes them and `STOP` aborts the run. Issues in the manually
maintained sheets never abort a close. Validation results are stored for every run, including aborted ones, and the
run's `outcome` is recorded in the store metadata.
"""

import logging
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from settlebook.controls.catalog import find_lookup_issues
from settlebook.controls.settlements import OK
from settlebook.distributed.concurrent import run_concurrently
from settlebook.distributed.joins import lookup_join
from settlebook.functions.files import get_source_file_columns
from settlebook.operators.lookups import Lookups
from settlebook.storage.store import StagedWrite, Store
from settlebook.validation import InputError

logger = logging.getLogger(__name__)

BOOK, HOLD, STOP = POLICIES = ("book", "hold", "stop")
PUBLISHED, STOPPED = "published", "stopped"

FILE_CHECKS = "file_checks"
SHEET_ISSUES = "sheet_issues"

_MAX_REPORTED_FILES = 20


class FilesFailed(RuntimeError):
    """Raised when settlement files fail validation and no report is published. The message lists the files."""


def validate_and_publish(
    store: Store,
    ledger: DataFrame,
    checks: DataFrame | None,
    lookups: Lookups,
    policy: str,
    stage_reports: Callable[[DataFrame], list[StagedWrite]],
    **notes: Any,
) -> None:
    """Run `stage_reports` on the rows allowed by `policy` and publish the reports, validation results and `notes`.

    `checks` holds the preflight results for the ledger's files; if None, all rows are included without validation.
    `HOLD` and `STOP` require at least one valid file. Even `BOOK` aborts if no file in an input directory has a dated
    row: this indicates the wrong directory, and an empty import would overwrite the stored one. An aborted run
    publishes its validation results and raises `FilesFailed`.
    """
    if policy not in POLICIES:
        raise InputError(
            f"the policy must be one of {', '.join(POLICIES)}, not {policy!r}"
        )

    def stage_file_checks() -> tuple[list[StagedWrite], str | None]:
        if checks is None:
            return store.emptied(FILE_CHECKS), None
        staged = store.stage(FILE_CHECKS, checks)
        return [staged], get_abort_reason(store.read_staged(staged), policy)

    # When all rows are included, the reports can be staged concurrently with validation.
    (check_writes, abort_reason), issue_writes, report_writes = run_concurrently(
        store.spark,
        stage_file_checks,
        partial(_stage_sheet_issues, store, lookups),
        lambda: stage_reports(ledger) if policy == BOOK or checks is None else None,
    )
    if abort_reason:
        store.publish(*check_writes, *issue_writes, outcome=STOPPED)
        raise FilesFailed(abort_reason)
    if report_writes is None:
        valid_files = (
            store.read_staged(*check_writes)
            .filter(col("status") == OK)
            .select("file_id")
        )
        report_writes = stage_reports(
            lookup_join(ledger, valid_files, ["file_id"], "inner")
            if policy == HOLD
            else ledger
        )
    store.publish(
        *check_writes, *issue_writes, *report_writes, outcome=PUBLISHED, **notes
    )


def get_abort_reason(checks: DataFrame, policy: str) -> str | None:
    """Return the reason to abort the run, or None if it can proceed. Non-fatal failures are logged."""
    file_count, valid_count, dated_count = checks.agg(
        count("*"), count_if(col("status") == OK), count("min_date")
    ).first()
    can_proceed = {
        BOOK: dated_count or not get_source_file_columns(checks),
        HOLD: valid_count,
        STOP: 0 < valid_count == file_count,
    }[policy]
    if not can_proceed:
        return _describe_failures(checks) or "there is no settlement file"
    if valid_count < file_count:
        description = (
            "are held back"
            if policy == HOLD
            else "are refused, undated or do not balance"
        )
        logger.warning(
            "%d of %d settlement files %s; see the table %s",
            file_count - valid_count,
            file_count,
            description,
            FILE_CHECKS,
        )
    return None


def _describe_failures(checks: DataFrame) -> str | None:
    """Return a message listing up to `_MAX_REPORTED_FILES` invalid files and their statuses, or None if all pass."""
    file_column = (*get_source_file_columns(checks), "file_id")[0]
    failures = (
        checks.filter(col("status") != OK)
        .select(file_column, "status")
        .orderBy(file_column)
        .take(_MAX_REPORTED_FILES + 1)
    )
    file_list = ", ".join(
        f"{file} ({status})" for file, status in failures[:_MAX_REPORTED_FILES]
    )
    return (
        f"settlement files that fail: {file_list}{' and more' * (len(failures) > _MAX_REPORTED_FILES)}"
        if failures
        else None
    )


def _stage_sheet_issues(store: Store, lookups: Lookups) -> list[StagedWrite]:
    if not lookups.sheets:
        return []
    staged = store.stage(SHEET_ISSUES, find_lookup_issues(*lookups.sheets))
    for sheet, issue, row_count in sorted(
        store.read_staged(staged).groupBy("sheet", "issue").count().collect()
    ):
        logger.warning(
            "%s: %d rows with %s; see the table %s",
            sheet,
            row_count,
            issue,
            SHEET_ISSUES,
        )
    return [staged]
