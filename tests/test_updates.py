"""Tests that incremental updates to closed reports either match a full recompute or leave the reports unchanged."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from settlebook import CA, US, InputError, Period
from settlebook.operators import layout
from settlebook.plans import incremental, monthly_close
from settlebook.queries.inputs import QueryInputs
from settlebook.storage.store import Store
from tests.builders import make_df, ledger, make_posting, make_simple_lookups
from tests.comparison import collect_sorted_rows
from tests.test_jobs import (
    FEBRUARY,
    JANUARY,
    MARCH,
    WITHHELD_TAX_COMPONENT,
    inject_staging_failure,
    get_month_folders,
    read_rows_in_file_order,
)

REPORT_TABLES = ("summary", "qty", "order", "order_details", "order_import")


@pytest.fixture(scope="module")
def lookups(spark):
    return make_simple_lookups(spark)


def test_incremental_updates_match_full_recompute(spark, awkward_dir, tmp_path):
    inputs = QueryInputs(spark, awkward_dir)
    output = str(tmp_path / "books")
    period = Period(start=date(2024, 2, 15))
    initial_mapping_df, corrections_df = incremental.split_corrections(
        inputs.sku_mapping
    )
    current_lookups = inputs.lookups(with_tax_report=True)
    initial_lookups = replace(current_lookups, sku_map=initial_mapping_df)
    load_dfs = [
        inputs.ledger.filter(pmod(F.hash("file_id", "line_no"), lit(3)) == load_index)
        for load_index in range(3)
    ]

    monthly_close.close(load_dfs[0], initial_lookups, CA, output, period)
    incremental.update_books(output, load_dfs[1], corrections_df, initial_lookups, CA)
    store = incremental.update_books(output, load_dfs[2], None, initial_lookups, CA)

    expected_store = monthly_close.close(
        inputs.ledger, current_lookups, CA, str(tmp_path / "fresh"), period
    )
    for report in REPORT_TABLES:
        assert store.read(report).dtypes == expected_store.read(report).dtypes
        assert (
            collect_sorted_rows(store.read(report))
            == collect_sorted_rows(expected_store.read(report))
            != []
        )
    for folder in store.folders("order_details"):
        items = read_rows_in_file_order(
            store.folder.path(folder), *layout.ITEM_SORT_KEY
        )
        assert items == sorted(items)


def test_update_is_atomic_idempotent_and_rewrites_only_affected_months(
    spark, lookups, tmp_path, monkeypatch
):
    output = str(tmp_path)
    initial_df = ledger(
        spark,
        make_posting("Tax:ItemPrice", day=JANUARY),
        make_posting(day=FEBRUARY),
        make_posting(day=MARCH, sku="B"),
    )
    initial_store = monthly_close.close(initial_df, lookups, US, output)
    late_df = ledger(spark, make_posting(WITHHELD_TAX_COMPONENT, day=None, units=4))
    update_args = (late_df, make_df(spark, sku=["B"], master_sku=["MA"]), lookups, US)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk is full"):
        inject_staging_failure(patch, "order_import")
        incremental.update_books(output, *update_args)
    assert Store(spark, output).version == initial_store.version

    store = incremental.update_books(output, *update_args)
    adjustments_df = store.read(incremental.ADJUSTMENTS).drop(
        "is_shipping_line", "update_no"
    )
    assert collect_sorted_rows(adjustments_df) == [
        ("202501", "MA", "changed", 4, 0, 8),
        ("202503", "MA", "added", 1, 10, 2),
        ("202503", "MB", "removed", -1, -10, -3),
    ]
    for report in REPORT_TABLES:
        assert (
            get_month_folders(store, report)["202502"]
            == get_month_folders(initial_store, report)["202502"]
        )
    assert incremental.update_books(output, *update_args).version == store.version


def test_rejects_updates_that_would_leave_closed_reports_inconsistent(
    spark, lookups, tmp_path
):
    output = str(tmp_path)
    ledger_df = ledger(spark, make_posting(day=JANUARY), make_posting(day=FEBRUARY))
    monthly_close.close(ledger_df, lookups, US, output)
    with pytest.raises(InputError, match="update_books"):
        incremental.append_load(ledger_df, "late", lookups.sku_map, output)
    with pytest.raises(InputError, match="update_books"):
        incremental.correct_master_skus(
            make_df(spark, sku=["A"], master_sku=["MB"]), output
        )

    monthly_close.close(ledger_df, lookups, US, output, Period(start=date(2025, 2, 1)))
    with pytest.raises(InputError, match="one full close"):
        incremental.update_books(output, ledger_df, None, lookups, US)
    assert Store(spark, output).version == 2
