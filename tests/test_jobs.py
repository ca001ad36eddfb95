"""Tests for batch job outputs, partition-level overwrites and failure recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from settlebook import CA, US, InputError, Period
from settlebook.distributed import joins
from settlebook.operators import details, layout
from settlebook.plans import (
    exports,
    file_close,
    incremental,
    ledger_merge,
    monthly_close,
    resumable,
)
from settlebook.queries.inputs import QueryInputs
from settlebook.storage.store import Store
from tests.builders import (
    make_summary_row,
    make_file_lines_df,
    make_df,
    ledger,
    make_posting,
    make_settlement_lines,
    make_simple_lookups,
    tax_report,
)
from tests.comparison import collect_sorted_rows

WITHHELD_TAX_COMPONENT = "MarketplaceFacilitatorTax-Principal:ItemWithheldTax"
JANUARY, FEBRUARY, MARCH, APRIL = (f"2025-0{month}-15" for month in range(1, 5))


@pytest.fixture(scope="module")
def lookups(spark):
    return make_simple_lookups(spark)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def get_month_folders(store, table):
    """Map each month to its partition folder. An unchanged path means the partition was not rewritten."""
    return {
        folder.split("month_key=")[1].split("/")[0]: folder
        for folder in store.folders(table)
    }


def read_rows_in_file_order(folder, *columns):
    """Read the given columns from a folder's Parquet files in file name order, preserving row order."""
    files = sorted(Path(folder).glob("*.parquet"))
    return [
        tuple(row[name] for name in columns)
        for path in files
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def inject_staging_failure(monkeypatch, failing_table):
    original_stage = Store.stage

    def stage_or_fail(store, table, *args, **kwargs):
        if table == failing_table:
            raise OSError("the disk is full")
        return original_stage(store, table, *args, **kwargs)

    monkeypatch.setattr(Store, "stage", stage_or_fail)


class TestMonthlyClose:
    @pytest.mark.usefixtures("many_tasks")
    def test_reports_are_sorted_by_shipment_with_totals_and_shipping_last(
        self, spark, sample_dir, output
    ):
        inputs = QueryInputs(spark, sample_dir)
        store = monthly_close.close(
            inputs.ledger, inputs.lookups(with_tax_report=True), CA, output
        )
        sort_keys = {
            **dict.fromkeys(["qty", "order", "order_details"], layout.ITEM_SORT_KEY),
            "summary": ("is_total", "amount_type"),
            "order_import": ("is_shipping_line", "master_sku", "tax_code"),
        }
        for table, columns in sort_keys.items():
            assert store.months(table) == store.months("summary") != []
            for folder in store.folders(table):
                rows = read_rows_in_file_order(store.folder.path(folder), *columns)
                assert rows == sorted(rows), folder

    def test_reclosing_month_overwrites_only_its_partition(
        self, spark, lookups, output
    ):
        initial_store = monthly_close.close(
            ledger(
                spark, *(make_posting(day=day) for day in (JANUARY, FEBRUARY, MARCH))
            ),
            lookups,
            US,
            output,
        )
        corrected_df = ledger(
            spark,
            make_posting(amount="99", day=JANUARY),
            make_posting(amount="7", day=FEBRUARY, transaction_type="Refund"),
        )

        updated_store = monthly_close.close(
            corrected_df,
            lookups,
            US,
            output,
            Period(date(2025, 2, 1), date(2025, 2, 28)),
        )

        unchanged_folders = {
            month: folder
            for month, folder in get_month_folders(
                initial_store, "order_import"
            ).items()
            if month != "202502"
        }
        assert get_month_folders(updated_store, "order_import") == unchanged_folders
        assert collect_sorted_rows(
            updated_store.read("summary").filter("is_total"),
            "month_key",
            "Order",
            "Refund",
        ) == [
            ("202501", 10, 0),
            ("202502", 0, 7),
            ("202503", 10, 0),
        ]

    def test_close_is_atomic_and_idempotent(self, spark, lookups, output, monkeypatch):
        ledger_df = ledger(spark, make_posting())
        expected = collect_sorted_rows(
            monthly_close.compute_control_totals(
                monthly_close.close(ledger_df, lookups, US, output)
            )
        )
        with monkeypatch.context() as patch:
            inject_staging_failure(patch, "order_import")
            with pytest.raises(OSError, match="disk is full"):
                monthly_close.close(
                    ledger(spark, make_posting(amount="99")), lookups, US, output
                )
        assert (
            collect_sorted_rows(
                monthly_close.compute_control_totals(Store(spark, output))
            )
            == expected
        )
        assert (
            collect_sorted_rows(
                monthly_close.compute_control_totals(
                    monthly_close.close(ledger_df, lookups, US, output)
                )
            )
            == expected
        )

    def test_ca_close_succeeds_without_usable_tax_report(
        self, spark, lookups, output, caplog
    ):
        ledger_df = ledger(spark, make_posting(country="CA"))
        monthly_close.close(
            ledger_df,
            make_simple_lookups(spark, tax_report(spark, ("O1", "Country", "Canada"))),
            CA,
            output,
        )
        assert "no State row" in caplog.text

        store = monthly_close.close(ledger_df, lookups, CA, output)
        assert "without a tax report" in caplog.text
        assert collect_sorted_rows(
            store.read("order_details"), "tax_location", "tax_code"
        ) == [("", "")]

    def test_handles_high_cardinality_transaction_types(self, spark, lookups, output):
        extra_postings = [
            make_posting(amount=str(number), transaction_type=f"type {number}")
            for number in range(2_500)
        ]
        store = monthly_close.close(
            ledger(spark, make_posting(), *extra_postings), lookups, US, output
        )
        totals_df = store.read("summary").filter("is_total")
        assert collect_sorted_rows(totals_df, "Order", "type 2499", "grand_total") == [
            (10, 2_499, 10 + sum(range(2_500)))
        ]
        assert collect_sorted_rows(store.read("order_import"), "total_amount") == [
            (10,)
        ]

    @pytest.mark.usefixtures("no_broadcast")
    def test_skewed_keys_are_sampled_once_from_filtered_rows(
        self, spark, output, monkeypatch
    ):
        sampled_dfs = []
        monkeypatch.setattr(joins, "_sampled", lambda df: sampled_dfs.append(df) or df)
        excluded_postings = [
            make_posting(order_id="US"),
            make_posting(order_id="later", day=MARCH, country="CA"),
        ]
        tax_lookups = replace(
            make_simple_lookups(spark, tax_report(spark, ("O1", "State", "Ontario"))),
            sheets=(),
        )
        ledger_df = ledger(spark, make_posting(country="CA"), *excluded_postings)
        monthly_close.close(
            ledger_df, tax_lookups, CA, output, Period(end=date(2025, 2, 1))
        )
        assert [collect_sorted_rows(df) for df in sampled_dfs] == [[("A", "O1")]]

    def test_rejects_output_folder_of_another_marketplace(self, spark, lookups, output):
        monthly_close.close_import(ledger(spark), lookups, US, output)
        with pytest.raises(InputError, match="holds the reports of Market-US"):
            monthly_close.close(ledger(spark), lookups, CA, output)

    def test_open_ended_import_preserves_earlier_months(self, spark, lookups, output):
        ledger_df = ledger(
            spark,
            make_posting(day=JANUARY),
            make_posting(day="2025-02-01"),
            make_posting(day=FEBRUARY),
        )
        monthly_close.close_import(ledger_df, lookups, US, output)
        store = monthly_close.close_import(
            ledger_df, lookups, US, output, Period(start=date(2025, 2, 10))
        )
        assert collect_sorted_rows(
            store.read("order_import"), "period_start", "period_end", "total_qty"
        ) == [
            (date(2025, 1, 1), date(2025, 1, 31), 1),
            (date(2025, 2, 10), date(2025, 2, 28), 1),
        ]


def test_reclosing_file_replaces_only_its_lines(spark, lookups, output):
    ledger_df = ledger(
        spark,
        make_posting(file_id=1),
        make_posting(file_id=1, sku="B"),
        make_posting(file_id=2),
        make_posting(file_id=3),
    )
    file_close.close_per_file(ledger_df, lookups, output)

    store = file_close.close_per_file(
        ledger(
            spark,
            make_posting(amount="12", file_id=1),
            make_summary_row("0", file_id=3),
        ),
        lookups,
        output,
    )

    assert collect_sorted_rows(
        file_close.FILE_IMPORTS.read(store), "file_id", "master_sku", "total_amount"
    ) == [
        (1, "MA", 12),
        (2, "MA", 10),
    ]


def test_reclosing_file_reads_only_its_bucket(spark, lookups, output, folders_read):
    initial_store = file_close.close_per_file(
        ledger(spark, *(make_posting(file_id=n) for n in range(60))), lookups, output
    )
    store = file_close.close_per_file(
        ledger(spark, make_posting(file_id=1)), lookups, output
    )
    assert len(initial_store.folders("file_imports")) == 8
    assert len(folders_read & set(initial_store.folders("file_imports"))) == 1
    assert set(initial_store.folders("file_imports")) < set(
        store.folders("file_imports")
    )


def test_merge_replaces_entire_settlements_and_is_safe_to_retry(
    spark, output, monkeypatch
):
    existing_postings = [
        make_posting(day=day, file_id=90) for day in (JANUARY, FEBRUARY, None)
    ] + [make_posting(day=MARCH, settlement_id=2)]
    initial_store = ledger_merge.initialize_ledger(
        ledger(spark, *existing_postings), output
    )
    files = {
        7: make_settlement_lines(make_posting(amount="1", day=APRIL)),
        8: [
            *make_settlement_lines(
                make_summary_row("11"), make_posting(amount="11", day=FEBRUARY)
            ),
            "made-up damaged line",
        ],
        9: make_settlement_lines(make_posting(settlement_id=3)),
    }
    with monkeypatch.context() as patch:
        inject_staging_failure(patch, ledger_merge.LAST_MERGE)
        with pytest.raises(OSError, match="disk is full"):
            ledger_merge.merge_files(make_file_lines_df(spark, files), output)
    assert collect_sorted_rows(
        ledger_merge.list_stored_settlements(Store(spark, output))
    ) == [
        (1, "kept", 90, 3, 30),
        (2, "kept", 1, 1, 10),
    ]

    store = ledger_merge.merge_files(make_file_lines_df(spark, files), output)

    assert collect_sorted_rows(ledger_merge.list_stored_settlements(store)) == [
        (1, "replaced", 8, 1, 11),
        (2, "kept", 1, 1, 10),
        (3, "added", 9, 1, 10),
    ]
    assert (
        get_month_folders(store, "ledger")["202503"]
        == get_month_folders(initial_store, "ledger")["202503"]
    )
    rerun_store = ledger_merge.merge_files(make_file_lines_df(spark, files), output)
    assert collect_sorted_rows(rerun_store.read("ledger")) == collect_sorted_rows(
        store.read("ledger")
    )
    assert collect_sorted_rows(
        ledger_merge.QUARANTINE.read(rerun_store), "file_id", "line_no", "reason"
    ) == [(8, 4, "field_count")]


def test_merge_reads_and_rewrites_one_bucket_of_initially_empty_ledger(
    spark, output, folders_read
):
    ledger_merge.initialize_ledger(ledger(spark), output)
    files = {
        number: make_settlement_lines(make_posting(settlement_id=number))
        for number in range(60)
    }
    initial_store = ledger_merge.merge_files(make_file_lines_df(spark, files), output)
    folders_read.clear()

    store = ledger_merge.merge_files(
        make_file_lines_df(
            spark, {70: make_settlement_lines(make_posting(amount="1"))}
        ),
        output,
    )

    assert sorted(folder.split("/")[0] for folder in folders_read) == [
        "ledger",
        "settlement_places",
    ]
    assert len(set(initial_store.folders("ledger")) & set(store.folders("ledger"))) == 7
    assert collect_sorted_rows(store.read("ledger"), "settlement_id", "amount") == [
        (n, 1 if n == 1 else 10) for n in range(60)
    ]


def test_append_load_is_idempotent_and_rewrites_only_affected_months(
    spark, lookups, output, folders_read
):
    initial_df = ledger(
        spark,
        make_posting("Shipping:ItemPrice", day=JANUARY),
        make_posting(day=FEBRUARY),
        make_posting(day=MARCH),
    )
    initial_store = incremental.append_load(
        initial_df, "first", lookups.sku_map, output
    )
    late_df = ledger(
        spark,
        make_posting(WITHHELD_TAX_COMPONENT, day=None, units=4),
        make_posting(day=MARCH),
    )
    folders_read.clear()

    for _ in range(2):
        store = incremental.append_load(late_df, "late", lookups.sku_map, output)

    assert not folders_read & set(initial_store.folders(incremental.LOADED_ROWS))
    assert collect_sorted_rows(store.read("order_details"), "month_key", "qty") == [
        ("202501", 4),
        ("202502", 1),
        ("202503", 2),
    ]
    assert (
        get_month_folders(store, "order_details")["202502"]
        == get_month_folders(initial_store, "order_details")["202502"]
    )
    assert store.read(incremental.LOADED_ROWS).count() == 5


def test_sku_corrections_are_idempotent_and_rewrite_only_affected_months(
    spark, lookups, output
):
    ledger_df = ledger(
        spark,
        make_posting(day=JANUARY),
        make_posting(day=JANUARY, sku="new"),
        make_posting(day=FEBRUARY, sku="B"),
    )
    initial_store = incremental.publish_details(
        details.order_details(ledger_df, lookups.sku_map, [US]), output
    )
    corrections_df = make_df(spark, sku=["A", "B", "new"], master_sku=["", "MB", "MN"])

    remapped_df = incremental.correct_master_skus(corrections_df, output)

    store = Store(spark, output)
    assert collect_sorted_rows(
        remapped_df, "sku", "old_master_sku", "new_master_sku"
    ) == [("A", "MA", ""), ("new", None, "MN")]
    assert collect_sorted_rows(
        store.read("order_details"), "sku", "master_sku"
    ) == collect_sorted_rows(corrections_df)
    assert (
        get_month_folders(store, "order_details")["202502"]
        == get_month_folders(initial_store, "order_details")["202502"]
    )
    assert incremental.correct_master_skus(corrections_df, output).isEmpty()
    assert Store(spark, output).version == store.version


class TestResumableImport:
    @pytest.fixture
    def rows(self, spark):
        monthly_postings = [
            make_posting(day=day, country="CA") for day in (JANUARY, FEBRUARY, MARCH)
        ]
        qty_recovery_postings = [
            make_posting(WITHHELD_TAX_COMPONENT, day=JANUARY, country="CA", units=5),
            make_posting("Tax:ItemPrice", day=APRIL, country="CA"),
        ]
        return ledger(spark, *monthly_postings, *qty_recovery_postings)

    def test_resumes_stopped_run_and_is_idempotent(self, spark, rows, lookups, output):
        with pytest.raises(resumable.RunStoppedError):
            resumable.publish_import(
                rows,
                lookups,
                output,
                should_stop=lambda published_count, _: published_count == 2,
            )
        stopped_store = Store(spark, output)
        assert stopped_store.notes["runs"] == ["failed"]
        assert collect_sorted_rows(stopped_store.read("order_import"), "month_key") == [
            ("202501",),
            ("202502",),
        ]
        assert list(
            Path(output).glob("order_import/*/month_key=202503/*.parquet")
        ), "written but not published"

        resumed_store = resumable.publish_import(rows, lookups, output)
        assert resumed_store.notes["runs"] == ["failed", "complete"]
        assert set(stopped_store.folders("order_import")) < set(
            resumed_store.folders("order_import")
        )
        assert collect_sorted_rows(
            resumed_store.read("order_import"), "month_key", "total_qty", "run_no"
        ) == [
            ("202501", 1, 1),
            ("202502", 1, 1),
            ("202503", 1, 2),
            ("202504", 5, 2),
        ]
        assert (
            resumable.publish_import(rows, lookups, output).version
            == resumed_store.version
        )

    @pytest.mark.parametrize("failing_step", ["pending_lines", "order_import"])
    def test_restart_does_not_reaggregate_ledger(
        self, rows, lookups, output, monkeypatch, failing_step
    ):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="disk is full"
        ):
            inject_staging_failure(patch, failing_step)
            resumable.publish_import(rows, lookups, output)

        store = resumable.publish_import(
            rows.filter(raise_error("read again").isNull()), lookups, output
        )
        assert store.notes["runs"] == ["failed", "complete"]
        assert collect_sorted_rows(
            store.read("order_import"), "run_no", "total_qty"
        ) == [(2, 1), (2, 1), (2, 1), (2, 5)]

    def test_appends_new_months_after_completed_run(self, rows, lookups, output):
        resumable.publish_import(
            rows.filter(~col("posted_date").contains(".04.")), lookups, output
        )
        store = resumable.publish_import(rows, lookups, output)
        assert collect_sorted_rows(
            store.read("order_import"), "run_no", "total_qty"
        ) == [(1, 1), (1, 1), (1, 1), (2, 5)]

    def test_next_run_marks_killed_run_as_failed(self, spark, rows, lookups, output):
        def simulate_kill(_published_count, _months):
            raise SystemExit

        with pytest.raises(SystemExit):
            resumable.publish_import(rows, lookups, output, should_stop=simulate_kill)
        assert Store(spark, output).notes["runs"] == ["running"]
        assert resumable.publish_import(rows, lookups, output).notes["runs"] == [
            "failed",
            "complete",
        ]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "export",
    [
        exports.export_quantities,
        exports.export_flat_rate_estimate,
        exports.export_net_item_amounts,
    ],
)
def test_exports_are_globally_sorted_by_shipment(spark, awkward_dir, output, export):
    export(QueryInputs(spark, awkward_dir).ledger, output)
    shipment_ids = [
        shipment_id
        for (shipment_id,) in read_rows_in_file_order(output, "shipment_id")
        if shipment_id is not None
    ]
    assert shipment_ids == sorted(shipment_ids) != []


@pytest.mark.usefixtures("many_tasks")
def test_duplicate_lines_do_not_skew_export_sort(spark, output):
    duplicates_df = ledger(spark, *[make_posting(line_no=2)] * 400).repartition(4)
    estimate_df = exports.export_flat_rate_estimate(duplicates_df, output)
    assert estimate_df.count() == 400
    assert (
        max(pq.read_metadata(path).num_rows for path in Path(output).glob("*.parquet"))
        < 200
    )


def test_summary_export_is_sorted_by_month_with_grand_totals_last(
    spark, awkward_dir, output
):
    exports.export_summary(QueryInputs(spark, awkward_dir).ledger, output)
    rows = read_rows_in_file_order(output, "country", "month_key", "is_total")
    assert rows == sorted(rows) != []


def test_quantity_export_requires_posted_date_column(spark, output):
    with pytest.raises(InputError, match="posted_date"):
        exports.export_quantities(ledger(spark).drop("posted_date"), output)
