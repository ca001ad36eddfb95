"""Publish Parquet tables atomically, so that a failed job never leaves them partially updated.

Spark's overwrite mode deletes existing data before the write completes, and retains stale partitions that
have no new rows. Jobs therefore write in two phases. `stage` writes Parquet to a new directory that is not
yet visible to readers. `publish` then commits a small manifest listing the directories in each table:

    <root>/order_import/write_id=<id>/month_key=202501/part-*.parquet
    <root>/_manifests/00000001.json

Readers use the latest manifest, so they see either all of a job's changes or none. Files are never deleted
or modified in place. A store supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from settlebook.functions.text import quoted_col
from settlebook.storage.filesystem import Folder
from settlebook.storage.partitions import (
    BUCKET,
    Partition,
    PartitionPredicate,
    everything,
    partition_filter_from_rows,
)
from settlebook.validation import InputError

# Number of hash buckets for tables with key lookups. The count is fixed when a store is first published.
BUCKETS_SETTING = "spark.settlebook.buckets"
DEFAULT_BUCKETS = 8
MAX_APPENDS = 16

_WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StagedWrite:
    """A write that is not yet visible to readers. `folders` are partition directories relative to the store root."""

    table: str
    schema: StructType
    folders: tuple[str, ...]
    replaces: PartitionPredicate

    def months(self) -> list[str | None]:
        """Return the month partitions in this write, in ascending order."""
        return _distinct_month_keys(self.folders)

    def only(self, predicate: PartitionPredicate) -> "StagedWrite":
        """Return a copy of this write that contains and replaces only the partitions matching `predicate`."""
        return replace(
            self, folders=_filter_folders(self.folders, predicate), replaces=predicate
        )


class Store:
    """A snapshot of the tables under a root directory, taken when opened and updated by this instance's commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.version = self._newest_version()
        manifest = (
            json.loads(self.folder.read_text(_manifest_name(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self.buckets: int = manifest.get("buckets") or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def folders(self, table: str) -> list[str]:
        """Return a table's published directories, or an empty list if the table does not exist."""
        return list(self._tables[table]["folders"]) if table in self else []

    def partitions(self, table: str) -> list[Partition]:
        """Return the partition values for each of a table's published directories."""
        return [_parse_partition(folder) for folder in self.folders(table)]

    def months(self, table: str) -> list[str | None]:
        """Return the published months of a month-partitioned table, in ascending order."""
        return _distinct_month_keys(self.folders(table))

    def bucket(self, key: str) -> Column:
        """Return the hash bucket of column `key`, for use as a partition column."""
        return pmod(xxhash64(key), lit(self.buckets)).alias(BUCKET)

    def buckets_of(self, rows: DataFrame, key: str) -> PartitionPredicate:
        """Return a predicate matching the buckets of the keys in `rows`, for a table partitioned by `bucket(key)`."""
        return partition_filter_from_rows(rows.select(self.bucket(key)), [BUCKET])

    def read(
        self, table: str, partition_filter: PartitionPredicate = everything
    ) -> DataFrame:
        """Read a table's published rows. The result is a snapshot that remains readable and unchanged after later commits."""
        if table not in self:
            raise InputError(
                f"{self.folder.root} has no table {table!r}; it has {sorted(self._tables)}"
            )
        return self._scan(
            table,
            self._schema(table),
            _filter_folders(self.folders(table), partition_filter),
        )

    def read_staged(self, write: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, so that downstream tables can use them without recomputation."""
        return self._scan(write.table, write.schema, write.folders)

    def read_with(
        self, write: StagedWrite, partition_filter: PartitionPredicate = everything
    ) -> DataFrame:
        """Read the table as it will appear once `write` is published."""
        return self._scan(
            write.table,
            write.schema,
            _filter_folders(self._folders_with(write), partition_filter),
        )

    def stage(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        replaces: PartitionPredicate = everything,
        rebalance: bool = True,
        generation: int = 0,
    ) -> StagedWrite:
        """Write `rows` to a new directory of `table` without making them visible to readers.

        Args:
            table: The table name, also used as its directory name.
            rows: The DataFrame to write.
            partition_by: The partition columns.
            replaces: A predicate selecting the published partitions to overwrite.
            rebalance: Shuffle the rows into evenly sized files per partition, which also splits a skewed
                partition across tasks. Disable it for rows that are already sorted or grouped by partition.
            generation: The number of times the rows have been compacted by `appended`.
        """
        staging_dir = f"{table}/{_WRITE_ID}={generation}-{uuid.uuid4().hex}"
        output_df = (
            rows.hint("rebalance", *partition_by)
            if partition_by and rebalance
            else rows
        )
        output_df.write.partitionBy(*partition_by).parquet(
            self.folder.path(staging_dir)
        )
        return StagedWrite(
            table,
            rows.schema,
            tuple(self.folder.subfolders(staging_dir, len(partition_by))),
            replaces,
        )

    def emptied(self, table: str) -> list[StagedWrite]:
        """Return the writes that truncate `table` when published, or an empty list if it does not exist."""
        return (
            [StagedWrite(table, self._schema(table), (), everything)]
            if table in self
            else []
        )

    def appended(
        self,
        write: StagedWrite,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StagedWrite:
        """Convert `write` to an append, compacting partitions with at least `MAX_APPENDS` directories in one generation.

        Compacted rows, reduced by `combine` if given, are written to one directory in the next generation. Both the
        directory count per partition and write amplification therefore grow logarithmically with the number of appends.
        """
        folder_counts = Counter(
            _generation_partition_key(_parse_partition(folder))
            for folder in self.folders(write.table)
        )
        keys_to_compact = {
            key for key, count in folder_counts.items() if count >= MAX_APPENDS
        }
        folders = list(write.folders)
        for generation in sorted({generation for generation, _ in keys_to_compact}):
            generation_keys = {key for key in keys_to_compact if key[0] == generation}
            df = self.read(write.table, _generation_partition_filter(generation_keys))
            partition_columns = [column for column, _ in next(iter(generation_keys))[1]]
            df = combine(df) if combine else df
            folders += self.stage(
                write.table,
                df,
                partition_by=partition_columns,
                generation=generation + 1,
            ).folders
        return replace(
            write,
            folders=tuple(folders),
            replaces=_generation_partition_filter(keys_to_compact),
        )

    def publish(self, *writes: StagedWrite, **notes: Any) -> None:
        """Atomically commit `writes` together with `notes`, which hold small, JSON-serializable job metadata."""
        tables = dict(self._tables)
        for write in writes:
            tables[write.table] = {
                "schema": write.schema.jsonValue(),
                "folders": self._folders_with(write),
            }
        manifest = {
            "buckets": self.buckets,
            "tables": tables,
            "notes": {**self.notes, **notes},
        }
        self.folder.create_text(_manifest_name(self.version + 1), json.dumps(manifest))
        self.version, self._tables, self.notes = (
            self.version + 1,
            tables,
            manifest["notes"],
        )

    def superseded(self) -> list[str]:
        """Return write paths that the latest manifest does not reference. A retention job may delete them between runs."""
        unreferenced_paths = []
        for table in self._tables:
            referenced_dirs = {
                "/".join(folder.split("/")[:2]) for folder in self.folders(table)
            }
            unreferenced_paths += [
                self.folder.path(write_dir)
                for write_dir in self.folder.subfolders(table)
                if write_dir not in referenced_dirs
            ]
        return unreferenced_paths

    def _folders_with(self, write: StagedWrite) -> list[str]:
        retained_folders = [
            folder
            for folder in self.folders(write.table)
            if not write.replaces(_parse_partition(folder))
        ]
        if retained_folders and _column_types(
            self._schema(write.table)
        ) != _column_types(write.schema):
            raise InputError(
                f"new rows for {self.folder.path(write.table)} differ in columns from the stored ones"
            )
        return [*retained_folders, *write.folders]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _scan(
        self, table: str, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if not folders:
            return reader.parquet()
        paths = [self.folder.path(folder) for folder in folders]
        df = reader.option("basePath", self.folder.path(table)).parquet(*paths)
        return df.select([quoted_col(name) for name in schema.names])

    def _newest_version(self) -> int:
        """Find the latest manifest version by exponential search.

        Versions are contiguous, so there is no need to list the thousands of manifests a streaming job can produce.
        """

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:08}.json"


def _parse_partition(folder: str) -> Partition:
    pairs = (segment.split("=", 1) for segment in folder.split("/")[1:])
    return {
        column: None if value == _NULL_PARTITION else unquote(value)
        for column, value in pairs
    }


def _generation_partition_key(partition: Partition) -> tuple[int, tuple]:
    """Return a directory's compaction generation and its partition values, excluding the write ID."""
    values = dict(partition)
    return int(values.pop(_WRITE_ID).rpartition("-")[0] or 0), tuple(values.items())


def _generation_partition_filter(keys: set[tuple[int, tuple]]) -> PartitionPredicate:
    return lambda partition: _generation_partition_key(partition) in keys


def _filter_folders(
    folders: Sequence[str], predicate: PartitionPredicate
) -> tuple[str, ...]:
    return tuple(folder for folder in folders if predicate(_parse_partition(folder)))


def _distinct_month_keys(folders: Sequence[str]) -> list[str | None]:
    return sorted(
        {_parse_partition(folder)["month_key"] for folder in folders},
        key=lambda month: month or "",
    )


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
