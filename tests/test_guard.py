"""Test how a close handles files that fail validation and data quality issues in lookup sheets."""

import pytest

from settlebook import US
from settlebook.operators.lookups import Lookups
from settlebook.plans import file_close, guard, monthly_close
from settlebook.sources import settlement_files
from settlebook.storage.store import Store
from tests.builders import (
    make_cost_sheet_df,
    make_summary_row,
    make_file_lines_df,
    ledger,
    make_mapping_df,
    make_posting,
    make_settlement_lines,
    write_file,
)
from tests.comparison import collect_sorted_rows

BALANCED_FILE_LINES = make_settlement_lines(make_summary_row("10"), make_posting())
UNBALANCED_FILE_LINES = make_settlement_lines(
    make_summary_row("10"), make_posting(amount="500")
)


@pytest.fixture(scope="module")
def lookups(spark):
    sheets = (
        make_mapping_df(spark, ("A", "OLD"), ("A", "MA")),
        make_cost_sheet_df(spark, ("MA", "n/a")),
        make_cost_sheet_df(spark, ("MA", "1")),
    )
    return Lookups.from_sheets(*sheets)


def read_booked_amounts(spark, output):
    return collect_sorted_rows(
        Store(spark, str(output)).read("order_import"), "total_amount"
    )


def test_hold_excludes_invalid_files_and_stop_updates_only_validation_results(
    spark, lookups, tmp_path, caplog
):
    output = str(tmp_path)
    file_close.close_lines(
        make_file_lines_df(spark, {1: BALANCED_FILE_LINES, 2: UNBALANCED_FILE_LINES}),
        None,
        lookups,
        output,
        policy=guard.HOLD,
    )
    assert read_booked_amounts(spark, output) == [(10,)]
    assert "1 of 2 settlement files are held back" in caplog.text
    assert "landed_costs: 1 rows with invalid_cost" in caplog.text

    next_batch_df = make_file_lines_df(
        spark,
        {1: BALANCED_FILE_LINES, 3: BALANCED_FILE_LINES, 4: UNBALANCED_FILE_LINES},
    )
    with pytest.raises(guard.FilesFailed, match=r"fail: 4 \(unbalanced\)$"):
        file_close.close_lines(next_batch_df, None, lookups, output, policy=guard.STOP)

    store = Store(spark, output)
    assert read_booked_amounts(spark, output) == [(10,)]
    assert store.notes["outcome"] == "stopped"
    assert collect_sorted_rows(store.read(guard.FILE_CHECKS), "file_id", "status") == [
        (1, "ok"),
        (3, "ok"),
        (4, "unbalanced"),
    ]
    assert collect_sorted_rows(store.read(guard.SHEET_ISSUES), "row_seq", "issue") == [
        (2, "invalid_cost"),
        (3, "duplicate_key"),
    ]


def test_hold_policy_raises_when_all_files_are_invalid(spark, lookups, tmp_path):
    with pytest.raises(guard.FilesFailed):
        file_close.close_lines(
            make_file_lines_df(spark, {2: UNBALANCED_FILE_LINES}),
            None,
            lookups,
            str(tmp_path),
            policy=guard.HOLD,
        )
    assert "order_import" not in Store(spark, str(tmp_path))


def test_close_from_ledger_applies_same_validation_policies(spark, lookups, tmp_path):
    other_country_row = make_posting(country="CA", file_id=3)
    ledger_df = ledger(
        spark,
        make_summary_row("10"),
        make_posting(),
        make_posting(amount="500", file_id=2),
        other_country_row,
    )
    with pytest.raises(guard.FilesFailed, match=r"fail: 2 \(no_total\)$"):
        monthly_close.close(ledger_df, lookups, US, str(tmp_path), policy=guard.STOP)
    store = monthly_close.close(
        ledger_df, lookups, US, str(tmp_path), policy=guard.HOLD
    )
    assert read_booked_amounts(spark, tmp_path) == [(10,)]
    assert store.read(guard.SHEET_ISSUES).count() == 2


def test_folder_without_country_partitions_does_not_overwrite_order_import(
    spark, lookups, tmp_path
):
    output = str(tmp_path / "out")
    input_dir = str(tmp_path / "in")
    file_close.close_lines(
        make_file_lines_df(spark, {1: BALANCED_FILE_LINES}),
        None,
        lookups,
        output,
        policy=guard.STOP,
    )
    write_file(tmp_path / "in" / "1.txt", BALANCED_FILE_LINES)

    with pytest.raises(guard.FilesFailed, match=r"1.txt \(refused\)"):
        file_close.close_folders(spark, input_dir, None, lookups, output)

    assert read_booked_amounts(spark, output) == [(10,)]
    rejects_df = settlement_files.select_rejects(
        settlement_files.parse_lines(settlement_files.read_lines(spark, input_dir))
    )
    assert collect_sorted_rows(rejects_df, "line_no", "reason") == [
        (1, "unknown_country")
    ]
