"""Hash-bucketed tables with key lookups, so incremental updates read and write only the affected buckets."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from settlebook.functions.money import sum_non_key_columns
from settlebook.storage.partitions import BUCKET
from settlebook.storage.store import StagedWrite, Store

_VERSION = "_version"
_DELETED = "_deleted"


@dataclass(frozen=True)
class BucketedTable:
    """An append-only table in a `Store`, hash-bucketed on `bucket_by`, which is one of its `key` columns."""

    name: str
    key: tuple[str, ...]
    bucket_by: str

    def stored_rows(
        self, store: Store, matching: DataFrame, staged: StagedWrite | None = None
    ) -> DataFrame:
        """Return the stored rows, including any `staged` rows, semi-joined to `matching`.

        `matching` must contain `bucket_by` and may contain other key columns.
        """
        bucket_filter = store.buckets_of(matching, self.bucket_by)
        df = (
            store.read(self.name, bucket_filter)
            if staged is None
            else store.read_with(staged, bucket_filter)
        )
        return (
            df.join(matching, matching.columns, "left_semi")
            .select(df.columns)
            .drop(BUCKET)
        )

    def overwrite(self, store: Store, df: DataFrame) -> StagedWrite:
        """Stage `df` as a full overwrite of the table."""
        return store.stage(
            self.name,
            df.select("*", store.bucket(self.bucket_by)),
            partition_by=[BUCKET],
        )

    def append(self, store: Store, df: DataFrame) -> StagedWrite:
        """Stage `df` as an append and compact any buckets that have reached the append threshold."""
        return store.appended(self.overwrite(store, df), self._combine)

    def _combine(self, df: DataFrame) -> DataFrame:
        return df


class SummedTable(BucketedTable):
    """A table whose non-key columns are summed per key. Updates are appended as deltas."""

    def read(
        self, store: Store, matching: DataFrame, staged: StagedWrite | None = None
    ) -> DataFrame:
        """Return the result of `stored_rows`, summed to one row per key."""
        return self._combine(self.stored_rows(store, matching, staged))

    def _combine(self, df: DataFrame) -> DataFrame:
        group_columns = [name for name in df.columns if name in (*self.key, BUCKET)]
        return df.groupBy(group_columns).agg(*sum_non_key_columns(df, group_columns))


class KeyedTable(BucketedTable):
    """A merge-on-read table with one row per key, supporting upserts and deletes. Key columns must be non-null.

    Writes append only the changed rows, and reads return the latest version of each key.
    """

    def read(self, store: Store, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by `matching` as in `stored_rows`."""
        if matching is not None:
            current_df = self._combine(self.stored_rows(store, matching))
        else:
            # A bucket with a single write has one version per key, so it can skip the deduplication shuffle.
            write_counts = Counter(
                partition[BUCKET] for partition in store.partitions(self.name)
            )
            current_df = store.read(
                self.name, lambda partition: write_counts[partition[BUCKET]] == 1
            )
            if max(write_counts.values(), default=1) > 1:
                multi_write_df = store.read(
                    self.name, lambda partition: write_counts[partition[BUCKET]] > 1
                )
                current_df = current_df.union(self._combine(multi_write_df))
        return current_df.filter(~col(_DELETED)).drop(_VERSION, _DELETED, BUCKET)

    def stage(
        self, store: Store, changes_df: DataFrame, delete_where: Column | None = None
    ) -> StagedWrite:
        """Stage one change per key: a delete if `delete_where` is true, otherwise an upsert."""
        return self._stage(
            store,
            changes_df.withColumn(
                _DELETED, lit(False) if delete_where is None else delete_where
            ),
        )

    def stage_replacement(
        self, store: Store, df: DataFrame, matching: DataFrame
    ) -> StagedWrite:
        """Stage `df` to replace all current rows that `read` returns for `matching`."""
        changes_df = df.withColumn(_DELETED, lit(False))
        if self.name in store:
            tombstones_df = self.read(store, matching).withColumn(_DELETED, lit(True))
            changes_df = self._first(
                changes_df.unionByName(tombstones_df), col(_DELETED)
            )
        return self._stage(store, changes_df)

    def _stage(self, store: Store, changes_df: DataFrame) -> StagedWrite:
        return self.append(
            store, changes_df.withColumn(_VERSION, lit(store.version + 1))
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return self._first(df, desc(_VERSION))

    def _first(self, df: DataFrame, order_by: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(order_by)
        )
        return (
            df.withColumn("_place", row_number)
            .filter(col("_place") == 1)
            .drop("_place")
        )
