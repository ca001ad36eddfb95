"""Tests for published tables, keyed tables, exports and scratch storage."""

from decimal import Decimal as D
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from settlebook import InputError
from settlebook.distributed.concurrent import run_concurrently
from settlebook.session import session_settings
from settlebook.storage import scratch
from settlebook.storage.exports import export_csv, export_parquet
from settlebook.storage.keyed import KeyedTable
from settlebook.storage.partitions import (
    MONTH_PARTITION_COLUMNS,
    month_partition_filter,
    nothing,
)
from settlebook.storage.store import Store
from tests.builders import make_df
from tests.comparison import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    """Return a store whose `sales` table has one row each for January, February and a null month."""
    seeded_store = Store(spark, str(tmp_path / "the books"))
    df = make_df(spark, month_key=["202501", "202502", None], value=[1, 2, 3])
    seeded_store.publish(
        seeded_store.stage("sales", df, partition_by=MONTH_PARTITION_COLUMNS),
        author="test",
    )
    return seeded_store


def reopen_store(store):
    return Store(store.spark, store.folder.root)


def test_table_round_trip_preserves_schema_and_data(store):
    assert reopen_store(store).read("sales").dtypes == [
        ("month_key", "string"),
        ("value", "bigint"),
    ]
    assert collect_sorted_rows(reopen_store(store).read("sales")) == [
        (None, 3),
        ("202501", 1),
        ("202502", 2),
    ]
    assert reopen_store(store).notes == {"author": "test"}


def test_staged_rows_are_invisible_until_published_and_readers_keep_snapshot(
    spark, store
):
    snapshot_df = store.read("sales")
    staged = store.stage(
        "sales",
        make_df(spark, month_key=["202503"], value=[4]),
        partition_by=MONTH_PARTITION_COLUMNS,
    )
    assert reopen_store(store).read("sales").count() == 3
    store.publish(staged)
    assert collect_sorted_rows(reopen_store(store).read("sales")) == [("202503", 4)]
    assert snapshot_df.count() == 3
    assert len(store.superseded()) == 1


def test_overwrite_drops_replaced_partition_with_no_new_rows(spark, store):
    df = make_df(spark, month_key=["202501"], value=[9])
    store.publish(
        store.stage(
            "sales",
            df,
            partition_by=MONTH_PARTITION_COLUMNS,
            replaces=month_partition_filter(["202501", None]),
        )
    )
    assert collect_sorted_rows(store.read("sales")) == [("202501", 9), ("202502", 2)]


def test_append_rejects_schema_mismatch(spark, store):
    staged = store.stage(
        "sales",
        make_df(spark, month_key=["202503"], value=["x"]),
        partition_by=MONTH_PARTITION_COLUMNS,
        replaces=nothing,
    )
    with pytest.raises(InputError, match="differ in columns"):
        store.publish(staged)


def test_stale_writer_cannot_publish(store):
    reopen_store(store).publish(author="faster")
    with pytest.raises(FileExistsError):
        store.publish(author="slower")
    assert reopen_store(store).notes == {"author": "faster"}


def test_finds_latest_manifest_across_many_versions(store):
    for version in range(2, 11):
        store.publish()
        assert reopen_store(store).version == version


def test_keyed_table_reads_are_consistent_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("settlebook.storage.store.MAX_APPENDS", 2)
    store.buckets = 1
    table = KeyedTable("stock", ("sku",), bucket_by="sku")
    expected = {}
    for updates in [
        {"A": 1, "B": 1},
        {"A": 0, "C": 2},
        {"B": 5},
        {"C": 0, "D": 0},
        {"A": 7},
        {"B": 0},
    ]:
        store.publish(
            table.stage(
                store,
                make_df(spark, sku=list(updates), units=list(updates.values())),
                col("units") == 0,
            )
        )
        expected = {sku: units for sku, units in (expected | updates).items() if units}
        assert collect_sorted_rows(table.read(store)) == sorted(expected.items())
    assert sorted(
        partition["write_id"][0] for partition in store.partitions("stock")
    ) == ["0", "0", "2"]


def test_single_key_update_reads_and_compacts_only_its_bucket(
    spark, store, monkeypatch, folders_read
):
    monkeypatch.setattr("settlebook.storage.store.MAX_APPENDS", 2)
    table = KeyedTable("stock", ("sku",), bucket_by="sku")
    store.publish(
        table.stage(
            store, make_df(spark, sku=[f"S{n}" for n in range(100)], units=[1] * 100)
        )
    )
    initial_folders = set(store.folders("stock"))
    for units in (2, 3):
        store.publish(
            table.stage_replacement(
                store,
                make_df(spark, sku=["S1"], units=[units]),
                make_df(spark, sku=["S1"]),
            )
        )
    assert len(initial_folders) == 8
    assert (
        len(initial_folders & folders_read)
        == len(initial_folders - set(store.folders("stock")))
        == 1
    )
    assert collect_sorted_rows(table.read(store).filter("units > 1")) == [("S1", 3)]


def test_store_persists_initial_bucket_count(spark, tmp_path):
    with session_settings(spark, {"spark.settlebook.buckets": "500"}):
        Store(spark, str(tmp_path)).publish()
    assert Store(spark, str(tmp_path)).buckets == 500


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        *[None, "", " ", "007", " padded\t", "null", "#1", "é新😀"],
        *[
            "a,b",
            '"',
            '""',
            'say "hi"',
            '"\0',
            "a\nb",
            "a\r\nb",
            "a\rb",
            "\r",
            "\\",
            "\\N",
        ],
    ]
    df = make_df(spark, first=values, amount=[D("1.50")] * len(values), last=values)
    assert collect_sorted_rows(
        export_csv(df, str(tmp_path / "out"))
    ) == collect_sorted_rows(df)
    csv_text = "".join(
        path.read_text(encoding="utf-8") for path in tmp_path.glob("out/*.csv")
    )
    assert csv_text.startswith("first,amount,last\n")
    assert "007,1.50,007\n" in csv_text


@pytest.mark.parametrize("export", [export_csv, export_parquet])
def test_partitioned_export_keeps_month_as_string_and_never_overwrites(
    spark, tmp_path, export
):
    df = make_df(spark, month_key=["202501"], value=[1])
    assert collect_sorted_rows(
        export(df, str(tmp_path / "out"), MONTH_PARTITION_COLUMNS)
    ) == [("202501", 1)]
    with pytest.raises(AnalysisException, match="already exists"):
        export(df, str(tmp_path / "out"))


def test_scratch_tables_use_session_checkpoint_dir(spark):
    (file_uri,) = scratch.materialize(
        spark.range(1, numPartitions=1), "test"
    ).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def create_scratch_file():
        (file_uri,) = scratch.materialize(
            spark.range(1, numPartitions=1), "test"
        ).inputFiles()
        return Path(urlparse(file_uri).path)

    unscoped_path = create_scratch_file()
    with scratch.scratch_scope():
        scoped_paths = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert unscoped_path.exists()


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
