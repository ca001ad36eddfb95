"""Ingest raw settlement and tax report files into typed tables. Invalid input is quarantined and never fails a load."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from settlebook.operators.lookups import is_state_row
from settlebook.profiles import PROFILES, Profile
from settlebook.sources import settlement_files, tax_files, text_files
from settlebook.storage.store import StagedWrite, Store

logger = logging.getLogger(__name__)

SETTLEMENT_LINES = "settlement_lines"
SETTLEMENT_REJECTS = "settlement_rejects"
TAX_LINES = "tax_lines"

_LINE_PARTITION_COLUMNS = ("record_type", "country", "month_key")
_STATE, _OTHER = "state", "other"


def load_settlement_files(
    lines: DataFrame, output: str, profiles: Sequence[Profile] = PROFILES
) -> Store:
    """Parse and publish settlement file `lines`, read from a table or by `settlement_files.read_lines`.

    Read the result with `read_ledger`, `read_summary_rows` and `read_rejects`.
    """
    store = Store(lines.sparkSession, output)
    store.publish(stage_settlement_files(store, lines, profiles))
    return store


def stage_settlement_files(
    store: Store, lines: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> StagedWrite:
    """Parse and stage `lines` in one pass, with separate partitions for postings, summary rows and rejects."""
    parsed = settlement_files.parse_lines(lines, profiles)
    return store.stage(SETTLEMENT_LINES, parsed, partition_by=_LINE_PARTITION_COLUMNS)


def read_ledger(store: Store) -> DataFrame:
    """Read the loaded ledger rows, partitioned by country and posting month. Undated rows have a null month."""
    return settlement_files.select_ledger_rows(store.read(SETTLEMENT_LINES))


def read_summary_rows(store: Store) -> DataFrame:
    """Read the summary rows of the loaded files."""
    return settlement_files.select_summary_rows(store.read(SETTLEMENT_LINES))


def read_rejects(store: Store) -> DataFrame:
    """Read the quarantined files and malformed lines, with their raw text and rejection reason."""
    return settlement_files.select_rejects(store.read(SETTLEMENT_LINES))


def quarantine_settlement_files(lines: DataFrame, output: str) -> DataFrame:
    """Publish and return only the records that loading `lines` would reject, so they can be fixed first."""
    store = Store(lines.sparkSession, output)
    store.publish(
        store.stage(
            SETTLEMENT_REJECTS, text_files.rejects(settlement_files.parse_lines(lines))
        )
    )
    return store.read(SETTLEMENT_REJECTS)


@dataclass(frozen=True)
class StagedTaxLoad:
    """A staged load of tax files.

    Attributes:
        lines: The staged write of the parsed lines.
        state_rows: The province-level rows, as a flat report.
        notes: Metadata to publish with the lines: `tax_rows` (the `read`, `kept` and `rejected` line counts) and
            `tax_columns` (the result of `tax_files.resolve_report_columns`).
    """

    lines: StagedWrite
    state_rows: DataFrame
    notes: dict[str, dict]


def load_tax_files(lines: DataFrame, output: str) -> Store:
    """Parse and publish tax report `lines`, read from a table or by `tax_files.read_lines`.

    Read the result with `read_state_rows` and `read_tax_rejects`. Row counts are logged and saved in the metadata.
    """
    store = Store(lines.sparkSession, output)
    load = stage_tax_files(store, lines)
    store.publish(load.lines, **load.notes)
    return store


def stage_tax_files(store: Store, lines: DataFrame) -> StagedTaxLoad:
    """Parse and stage `lines` in one pass, with separate partitions for state rows, rejects and all other lines."""
    record_type = when(col("reason").isNotNull(), settlement_files.QUARANTINE).when(
        is_state_row(), _STATE
    )
    parsed = tax_files.parse_lines(lines).withColumn(
        "record_type", record_type.otherwise(_OTHER)
    )
    staged = store.stage(
        TAX_LINES, parsed, partition_by=["record_type"], rebalance=False
    )
    parsed = store.read_staged(staged)
    agg_exprs = [
        count_if("is_data_line"),
        count_if(is_state_row()),
        count("reason"),
        tax_files.collect_header_names(),
    ]
    read_count, state_count, rejected_count, header_names = parsed.agg(
        *agg_exprs
    ).first()

    logger.info("tax files: %d rows read, %d State rows kept", read_count, state_count)
    if rejected_count:
        logger.warning(
            "tax files: %d lines set aside; see the table %s", rejected_count, TAX_LINES
        )
    if not state_count:
        logger.warning(
            "the tax files have no State row: all tax locations and codes are empty"
        )
    columns = tax_files.resolve_report_columns(header_names)
    metadata = {
        "tax_rows": {
            "read": read_count,
            "kept": state_count,
            "rejected": rejected_count,
        },
        "tax_columns": columns,
    }
    return StagedTaxLoad(staged, _extract_state_rows(parsed, columns), metadata)


def read_state_rows(
    store: Store, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the province-level rows as a flat tax report, by default with all columns found in the loaded files."""
    return _extract_state_rows(
        store.read(TAX_LINES), columns or store.notes["tax_columns"]
    )


def read_tax_rejects(store: Store) -> DataFrame:
    """Read the quarantined tax files and malformed lines, with their raw text and rejection reason."""
    return settlement_files.select_rejects(store.read(TAX_LINES))


def _extract_state_rows(parsed: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return tax_files.to_flat_report(
        parsed.filter(col("record_type") == _STATE), columns
    )
