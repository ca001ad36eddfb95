"""Tests for physical query plans: scan counts, pushdown, pruning and shuffles."""

import re
from datetime import date

import pytest

from settlebook import Period
from settlebook.operators.summary import aggregate_summary_cells
from settlebook.plans.ingest import load_settlement_files, read_ledger
from settlebook.queries import analyses, checks, reports
from settlebook.queries.registry import get_all_queries
from settlebook.session import session_settings
from settlebook.sources.settlement_files import parse_lines
from settlebook.sources.tables import Tables

REPORT_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__ == reports.__name__
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_nodes(plan, prefix):
    """Return the descriptions of the plan nodes whose name starts with `prefix`."""
    return [
        node for node in plan.split("\n\n") if re.match(rf"\s*\(\d+\) {prefix}", node)
    ]


def find_ledger_scans(plan):
    return [
        node
        for node in find_plan_nodes(plan, "Scan parquet")
        if "settlement_ledger" in node
    ]


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(plan_of, name):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition", plan_of(REPORT_QUERIES[name])
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (reports.item_quantities, 1),
        (reports.order_amounts_ca, 1),
        (reports.item_components, 1),
        (checks.settlement_check, 1),
        (checks.tax_report_reconciliation, 1),
        (reports.recovered_quantities, 2),
        (analyses.refund_sale_match, 2),
    ],
)
def test_shuffle_count(plan_of, query, shuffles):
    assert len(find_plan_nodes(plan_of(query), "Exchange")) == shuffles


@pytest.mark.parametrize(
    "query",
    [
        reports.order_import_ca,
        reports.refund_import,
        analyses.promotion_costs,
        analyses.refund_cohorts,
    ],
)
def test_ledger_is_scanned_once(plan_of, query):
    assert len(find_ledger_scans(plan_of(query))) == 1


def test_ledger_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = find_ledger_scans(plan_of(reports.order_import_us))
    assert "EqualTo(country,US)" in scan
    assert "EqualTo(transaction_type,Order)" in scan
    assert "promotion_id" not in scan


def test_date_bounds_query_reads_only_two_columns(plan_of):
    (scan,) = find_ledger_scans(plan_of(checks.posting_date_bounds))
    assert "struct<country:string,posted_date:string>" in scan


def test_period_filter_prunes_ledger_partitions(spark, sample_dir, tmp_path, capsys):
    store = load_settlement_files(
        Tables(spark, sample_dir).settlement_file_lines, str(tmp_path)
    )
    aggregate_summary_cells(
        read_ledger(store), period=Period(start=date(2025, 2, 1))
    ).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*month_key#\d+ >= 202502", capsys.readouterr().out
    )


def test_preview_applies_limit_before_shuffle(plan_of):
    assert any(
        "Partial" in node
        for node in find_plan_nodes(plan_of(reports.order_preview), "WindowGroupLimit")
    )


def test_posting_date_is_parsed_once_for_filter_and_group_by(plan_of):
    assert plan_of(reports.order_amounts_us).count("RLIKE") == 1


def test_parser_codegen_stays_below_jit_method_size_limit(spark, sample_dir, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parse_lines(Tables(spark, sample_dir).settlement_file_lines).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.usefixtures("no_broadcast")
def test_joins_respect_session_broadcast_threshold(plan_of):
    assert "Broadcast" not in plan_of(reports.order_details_ca)
