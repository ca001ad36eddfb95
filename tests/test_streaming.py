"""Micro-batch tests for the streaming jobs. Each delivery starts a new query, so every step also tests a restart."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from settlebook import US
from settlebook.plans.ingest import read_ledger, read_rejects
from settlebook.storage.store import MAX_APPENDS, Store
from settlebook.streaming import (
    ingest,
    lookups,
    order_import,
    settlements,
    sink,
    totals,
)
from settlebook.streaming.replay import replay, create_table_source
from tests import builders
from tests.builders import (
    make_summary_row,
    make_ledger_rows,
    make_posting,
    make_settlement_lines,
    write_file,
)
from tests.comparison import source_file_name, collect_sorted_rows

WITHHELD_TAX_COMPONENT = "MarketplaceFacilitatorTax-Principal:ItemWithheldTax"


class FileStreamSource:
    """A landing folder for one input table and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, table):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(
            builders.table(spark, table, []).schema
        ).parquet(str(self.folder))

    def deliver(self, *rows):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        rows = make_ledger_rows(*rows) if self.table == "settlement_ledger" else rows
        pq.write_table(
            builders.make_arrow_table(self.table, rows), self.folder / file_name
        )


@pytest.fixture
def ledger(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "settlement_ledger")


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a function that runs a job on all available input and returns its store."""
    output = str(tmp_path / "out")

    def run(job, *inputs, **options):
        job(*inputs, output=output, once=True, **options).awaitTermination()
        return Store(spark, output)

    return run


def test_ingest_loads_files_once_and_tolerates_malformed_input(
    spark, tmp_path, catch_up
):
    landing_dir = tmp_path / "landing"
    write_file(
        landing_dir / "1.txt",
        make_settlement_lines(
            make_summary_row("20"), make_posting(), make_posting(day="soon")
        ),
    )
    write_file(landing_dir / "2.txt", ["a made-up file that is no settlement report"])
    catch_up(
        ingest.watch_folder, spark, str(landing_dir), profiles=[US], files_per_batch=1
    )

    backdated_file = write_file(
        landing_dir / "3.txt",
        make_settlement_lines(make_posting(units="two"), make_posting(units=2)),
    )
    os.utime(backdated_file, (1e9, 1e9))
    store = catch_up(ingest.watch_folder, spark, str(landing_dir), profiles=[US])

    totals_df = ingest.read_loaded_totals(store).drop("file_id")
    assert collect_sorted_rows(totals_df) == [
        ("", 1, 10, 1),
        ("202501", 1, 10, 1),
        ("202501", 1, 10, 2),
    ]
    assert collect_sorted_rows(
        read_rejects(store), source_file_name(), "line_no", "reason"
    ) == [
        ("2.txt", 1, "missing_columns"),
        ("3.txt", 2, "bad_number"),
    ]


def test_files_with_same_name_load_identically_regardless_of_batch_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("settlebook.storage.store.MAX_APPENDS", 2)
    for store_code in "abc":
        write_file(
            tmp_path / "in" / f"store_code={store_code}" / "2025-01-31.txt",
            make_settlement_lines(make_posting()),
        )

    def run_ingest(output, files_per_batch):
        options = {"files_per_batch": files_per_batch, "once": True}
        ingest.watch_folder(
            spark, str(tmp_path / "in"), str(output), [US], **options
        ).awaitTermination()
        return Store(spark, str(output))

    multi_batch_store = run_ingest(tmp_path / "one", 1)
    single_batch_store = run_ingest(tmp_path / "all", None)
    assert collect_sorted_rows(read_ledger(multi_batch_store)) == collect_sorted_rows(
        read_ledger(single_batch_store)
    )
    assert ingest.read_loaded_totals(multi_batch_store).count() == 3
    assert (
        len(
            [
                folder
                for folder in multi_batch_store.folders("settlement_lines")
                if "202501" in folder
            ]
        )
        == 2
    )


def _make_sale(number):
    return make_posting(amount=str(number), line_no=number)


def _make_over_refund(number):
    return make_posting(amount=str(-number), transaction_type="Refund")


def _make_mapping_row(number):
    return {"row_seq": number, "channel_sku": "A"}


# Each value is (job, row factory, output reader, column to check, expected value after inputs 1, 2 and 4).
STATEFUL_JOBS = {
    "monthly totals": (
        totals.track_monthly_totals,
        _make_sale,
        totals.MONTHLY_TOTALS.read,
        "amount",
        7,
    ),
    "rolling sales": (
        partial(totals.track_rolling_sales, days=1),
        _make_sale,
        totals.ROLLING_SALES.read,
        "sales",
        7,
    ),
    "over-refunds": (
        totals.track_over_refunds,
        _make_over_refund,
        totals.OVER_REFUNDS.read,
        "excess",
        7,
    ),
    "settlements": (
        settlements.track_settlements,
        _make_sale,
        settlements.SETTLEMENT_STATUS.read,
        "computed_total",
        7,
    ),
    "import": (
        order_import.track_order_import,
        _make_sale,
        order_import.IMPORT_LINES.read,
        "total_amount",
        7,
    ),
    "locations": (
        partial(lookups.track_order_locations, profile=US),
        _make_sale,
        lookups.ORDER_LOCATIONS.read,
        "sales",
        7,
    ),
    "mapping": (
        lookups.track_mapping,
        _make_mapping_row,
        lookups.CURRENT_MAPPING.read,
        "entries",
        3,
    ),
}


@pytest.fixture
def survive_crashes(catch_up, monkeypatch):
    """Return a function that runs a job over three deliveries with injected failures.

    The second batch fails once just before publishing and again just after.
    """
    original_publish = Store.publish

    def fail_before_publish(*_args, **_kwargs):
        raise OSError("the power went out")

    def fail_after_publish(*args, **kwargs):
        original_publish(*args, **kwargs)
        fail_before_publish()

    def run(deliver, job, *inputs):
        deliver(1)
        catch_up(job, *inputs)
        deliver(2)
        for failing_publish in (fail_before_publish, fail_after_publish):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power went out"
            ):
                patch.setattr(Store, "publish", failing_publish)
                catch_up(job, *inputs)
        deliver(4)
        return catch_up(job, *inputs)

    return run


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_rows_are_processed_exactly_once_despite_crashes_around_publish(
    spark, tmp_path, survive_crashes, name
):
    job, make_row, read_output, column, expected = STATEFUL_JOBS[name]
    source = FileStreamSource(
        spark, tmp_path, "sku_mapping" if name == "mapping" else "settlement_ledger"
    )
    inputs = [source.stream]
    if name == "import":
        inputs.append(builders.make_simple_lookups(spark))
    elif name == "locations":
        inputs.append(FileStreamSource(spark, tmp_path, "tax_report").stream)
    store = survive_crashes(
        lambda number: source.deliver(make_row(number)), job, *inputs
    )
    assert collect_sorted_rows(read_output(store), column) == [(expected,)]


def test_files_are_loaded_exactly_once_despite_crashes_around_publish(
    spark, tmp_path, survive_crashes
):
    def deliver(number):
        write_file(
            tmp_path / "in" / f"{number}.txt", make_settlement_lines(_make_sale(number))
        )

    store = survive_crashes(
        deliver,
        partial(ingest.watch_folder, profiles=[US]),
        spark,
        str(tmp_path / "in"),
    )
    assert collect_sorted_rows(read_ledger(store), "amount") == [(1,), (2,), (4,)]


@pytest.mark.parametrize("name", ["import", "settlements"])
def test_small_batch_reads_one_bucket_per_table_and_only_appends(
    spark, ledger, catch_up, folders_read, name
):
    job = STATEFUL_JOBS[name][0]
    inputs = [
        ledger.stream,
        *([builders.make_simple_lookups(spark)] if name == "import" else []),
    ]
    state_tables = (
        ["item_totals"] if name == "import" else ["seen_lines", "delivery_totals"]
    )
    ledger.deliver(
        *(make_posting(order_id=f"O{n}", file_id=n, settlement_id=n) for n in range(60))
    )
    initial_store = catch_up(job, *inputs)
    folders_read.clear()

    ledger.deliver(make_posting(line_no=100))
    updated_store = catch_up(job, *inputs)

    for table in state_tables:
        assert len(initial_store.folders(table)) == 8
        assert len(folders_read & set(initial_store.folders(table))) == 1
        assert set(initial_store.folders(table)) < set(updated_store.folders(table))


def test_rejects_store_ahead_of_checkpoint(spark, tmp_path, ledger, catch_up):
    Store(spark, str(tmp_path / "out")).publish(batch_id=5)
    ledger.deliver(make_posting())
    with pytest.raises(StreamingQueryException, match="holds batch 5"):
        catch_up(totals.track_monthly_totals, ledger.stream)


@pytest.mark.parametrize("max_appends", [2, MAX_APPENDS])
def test_import_lines_are_inserted_updated_and_deleted(
    spark, ledger, catch_up, monkeypatch, max_appends
):
    monkeypatch.setattr("settlebook.storage.store.MAX_APPENDS", max_appends)
    lookup_tables = builders.make_simple_lookups(spark)

    def process_batch(*rows):
        ledger.deliver(*rows)
        store = catch_up(order_import.track_order_import, ledger.stream, lookup_tables)
        return collect_sorted_rows(
            order_import.IMPORT_LINES.read(store),
            "master_sku",
            "total_qty",
            "total_amount",
        )

    assert process_batch(make_posting("Shipping:ItemPrice", "5")) == [
        ("MA", 0, 0),
        ("Shipping", 1, 5),
    ]
    assert process_batch(make_posting(WITHHELD_TAX_COMPONENT, day=None, units=6)) == [
        ("MA", 6, 0),
        ("Shipping", 1, 5),
    ]
    assert process_batch(
        make_posting(units=3), make_posting("Shipping:Promotion", "-5")
    ) == [("MA", 3, 10)]


def test_over_refund_alert_is_raised_updated_and_cleared(ledger, catch_up):
    def process_batch(row):
        ledger.deliver(row)
        return collect_sorted_rows(
            totals.OVER_REFUNDS.read(
                catch_up(totals.track_over_refunds, ledger.stream)
            ),
            "sold",
            "excess",
        )

    assert process_batch(make_posting(amount="-30", transaction_type="Refund")) == [
        (0, 30)
    ]
    assert process_batch(make_posting(amount="10")) == [(10, 20)]
    assert process_batch(make_posting(amount="20", day=None)) == []


def test_settlement_status_deduplicates_lines_and_uses_latest_delivery(
    ledger, catch_up
):
    def process_batch(*rows):
        ledger.deliver(*rows)
        store = catch_up(settlements.track_settlements, ledger.stream)
        return collect_sorted_rows(
            settlements.SETTLEMENT_STATUS.read(store),
            "file_id",
            "deliveries",
            "row_count",
            "status",
        )

    first_line = make_posting(file_id=5, line_no=3)
    assert process_batch(make_summary_row("20", file_id=5, line_no=2), first_line) == [
        (5, 1, 2, "unbalanced")
    ]
    assert process_batch(
        first_line, make_posting(file_id=5, line_no=4), make_posting(file_id=4)
    ) == [(5, 2, 3, "balanced")]
    assert process_batch(make_posting(file_id=6)) == [(6, 3, 1, "no_total")]


def test_order_location_join_is_independent_of_arrival_order(
    spark, tmp_path, ledger, catch_up
):
    tax_report = FileStreamSource(spark, tmp_path, "tax_report")

    def make_state_row(row_seq, order_id, jurisdiction):
        return {
            "row_seq": row_seq,
            "order_id": order_id,
            "jurisdiction_level": "State",
            "jurisdiction_name": jurisdiction,
        }

    def process_batch():
        store = catch_up(
            lookups.track_order_locations, ledger.stream, tax_report.stream
        )
        return collect_sorted_rows(
            lookups.ORDER_LOCATIONS.read(store), "order_id", "tax_code"
        )

    ledger.deliver(make_posting(country="CA"))
    tax_report.deliver(make_state_row(9, "O2", "Ontario"))
    assert process_batch() == [("O1", "")]

    ledger.deliver(make_posting(country="CA", order_id="O2"))
    tax_report.deliver(
        make_state_row(1, "O1", "Alberta"), make_state_row(2, "O2", "Alberta")
    )
    assert process_batch() == [("O1", "GST"), ("O2", "HST ON")]


def test_out_of_order_mapping_row_does_not_overwrite_latest(spark, tmp_path, catch_up):
    mapping_source = FileStreamSource(spark, tmp_path, "sku_mapping")

    def process_batch(*row_seqs):
        mapping_source.deliver(
            *(
                {"row_seq": row_seq, "channel_sku": " A", "sku_backup": f"M{row_seq}"}
                for row_seq in row_seqs
            )
        )
        mapping_df = lookups.CURRENT_MAPPING.read(
            catch_up(lookups.track_mapping, mapping_source.stream)
        )
        return collect_sorted_rows(
            mapping_df, "master_sku", "previous_master_sku", "entries"
        )

    assert process_batch(9) == [("M9", None, 1)]
    assert process_batch(2, 5, 3) == [("M9", "M5", 4)]
    assert process_batch(4) == [("M9", "M5", 5)]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_each_row_once_across_batches(spark, tmp_path, files):
    spark.range(60, numPartitions=files).write.parquet(str(tmp_path / "table"))
    batches = []

    def record_batch(_store, batch_df):
        batches.append([row.id for row in batch_df.collect()])
        return []

    replay(
        lambda stream_df: sink.start(stream_df, str(tmp_path / "out"), record_batch),
        create_table_source(spark, str(tmp_path / "table")),
    )

    assert len(batches) == 3
    assert sorted(row_id for batch in batches for row_id in batch) == list(range(60))
