"""Tests that queries with exact results match their reference SQL definitions."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from settlebook.queries import reports, sql
from settlebook.queries.registry import get_all_queries
from tests.comparison import assert_matches_sql

EXACT_QUERIES = {
    name: query for name, query in get_all_queries().items() if sql.has_definition(name)
}

# Disable automatic broadcast joins, use a time zone far from UTC, and turn off ANSI mode so overflows are silent.
ADVERSE_SPARK_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Apia",
    "spark.sql.ansi.enabled": "false",
}

# Jobs that have data-dependent control flow or must write a table even when it has no rows.
EMPTY_INPUT_SENSITIVE_QUERIES = [
    "monthly_close_ca",
    "close_from_files",
    "guarded_close",
    "closed_books_update",
    "tax_report_export",
    "payout_journal",
    "resumable_close",
    "incremental_close",
    "mapping_correction_merge",
    "ledger_upsert",
    "monthly_summary",
    "order_details_export",
    "run_diagnostics",
    "linked_settlements",
    "sku_chain_resolution",
    "suggest_sku_mappings",
    "audit_sample",
    "stream_file_ingest",
    "stream_settlement_check",
    "stream_order_import",
]


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        EXACT_QUERIES[name](spark, empty_dir),
        sql.load_definition(name),
        empty_dir,
        may_be_empty=True,
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.limit(3),
        lambda df: df.union(df.limit(1)),
        lambda df: df.withColumn("row_seq", col("row_seq").cast("int")),
        lambda df: df.withColumn("master_sku", nullif("master_sku", lit(""))),
    ],
    ids=["lost rows", "repeated row", "other type", "null for empty text"],
)
def test_assert_matches_sql_detects_corrupted_result(spark, sample_dir, spoil):
    corrupted_df = spoil(reports.clean_sku_mapping(spark, sample_dir))
    with pytest.raises(AssertionError):
        assert_matches_sql(
            corrupted_df, sql.load_definition("clean_sku_mapping"), sample_dir
        )
