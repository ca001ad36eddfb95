"""Lookup joins that handle skewed join keys and lookup tables too large to broadcast."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from settlebook.distributed.sizing import (
    fits_broadcast,
    materialize_for_size_stats,
    get_shuffle_partitions,
)
from settlebook.storage.scratch import materialize

# Any key with over 0.1% of the rows is in the top 1,000. Adaptive query execution handles milder skew.
_MAX_SALTED_KEYS = 1_000
_KEY_SAMPLE_FRACTION = 0.01
_SALT_COLUMN = "_salt"


class KeySample:
    """A lazy sample of a large table's join keys, shared across joins and computed only if one needs salting."""

    def __init__(self, rows: DataFrame, *columns: str) -> None:
        self._keys = rows.select(*columns)

    @cached_property
    def rows(self) -> DataFrame:
        """The sampled keys, materialized in a single scan of the table."""
        return materialize(_sampled(self._keys), "keys")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | KeySample | None = None,
    is_measured: bool = False,
) -> DataFrame:
    """Join `rows` to a `lookup` with one row per key, without concentrating a hot key in a single task.

    The lookup is broadcast if its measured size is within the session's broadcast threshold. Otherwise a
    shuffle join is used with the hot keys salted; detecting them takes one scan of the key columns.

    Args:
        rows: The large side of the join.
        lookup: The side with unique keys.
        on: The join key columns, with the same names and types on both sides.
        how: `left` or `inner`.
        keys_from: A table with roughly the same key distribution as `rows` that is cheaper to scan for
            hot keys, such as the ledger that `rows` was aggregated from.
        is_measured: Whether `lookup` comes from `materialize_for_size_stats` or directly from files, in
            which case it does not need to be materialized.
    """
    if not is_measured:
        lookup = materialize_for_size_stats(lookup)
    if fits_broadcast(lookup):
        joined = rows.join(broadcast(lookup), list(on), how)
    else:
        key_source = rows if keys_from is None else keys_from
        joined = _salted_join(
            rows,
            lookup,
            on,
            how,
            (
                key_source.rows
                if isinstance(key_source, KeySample)
                else _sampled(key_source)
            ),
        )
    return joined.select(
        *rows.columns, *(name for name in lookup.columns if name not in on)
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, sample: DataFrame
) -> DataFrame:
    """Join with hot keys salted across all shuffle partitions, replicating only the lookup rows of those keys."""
    num_salts = get_shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(*on)
    salts_per_key = when(
        key_hash.isin(_find_hot_keys(sample, key_hash, 2 * num_salts)), num_salts
    ).otherwise(1)
    # Salting by input partition ID splits even identical rows and, unlike a random salt, is stable on task retry.
    salted_rows = rows.withColumn(_SALT_COLUMN, spark_partition_id() % salts_per_key)
    salted_lookup = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*on, _SALT_COLUMN], how)


def _sampled(rows: DataFrame) -> DataFrame:
    return rows.sample(_KEY_SAMPLE_FRACTION, seed=0)


def _find_hot_keys(sample: DataFrame, key: Column, max_keys: int) -> list[int]:
    """Return the most frequent keys in `sample`. The selection affects only performance, never the join result."""
    counts = sample.groupBy(key.alias("key")).count()
    top_keys = (
        counts.filter(col("count") > 1)
        .orderBy(desc("count"))
        .take(min(max_keys, _MAX_SALTED_KEYS))
    )
    return [row.key for row in top_keys]
