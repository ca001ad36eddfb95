"""Predicates that select which table partitions a job reads or overwrites."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from settlebook.periods import Period

MONTH_PARTITION_COLUMNS = ("month_key",)
BUCKET = "bucket"

# Maps each partition column to its value as a string.
Partition = dict[str, str | None]
PartitionPredicate = Callable[[Partition], bool]


def everything(_partition: Partition) -> bool:
    """Match all partitions. When passed as `replaces`, the write is a full overwrite."""
    return True


def nothing(_partition: Partition) -> bool:
    """Match no partitions. When passed as `replaces`, the write is an append."""
    return False


def month_partition_filter(month_keys: Collection[str | None]) -> PartitionPredicate:
    """Return a predicate matching the given months. None matches the partition of undated rows."""
    return lambda partition: partition["month_key"] in month_keys


def period_partition_filter(period: Period) -> PartitionPredicate:
    """Return a predicate matching every month that overlaps `period`."""
    return lambda partition: period.touches_month(partition["month_key"])


def partition_filter_from_rows(
    df: DataFrame, columns: Sequence[str] = MONTH_PARTITION_COLUMNS
) -> PartitionPredicate:
    """Return a predicate matching the partitions in `df`. Only the few distinct partition values are collected."""
    partition_values = set(
        map(
            tuple,
            df.select([col(name).cast("string") for name in columns])
            .distinct()
            .collect(),
        )
    )
    return (
        lambda partition: tuple(partition[name] for name in columns) in partition_values
    )
