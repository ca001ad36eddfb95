"""Fuzzy matching of strings within an edit distance of two, without a cross join.

Each reference string is split into blocks. Two edits affect at most two blocks, so a probe within that distance
matches the reference everywhere else, shifted by any insertions or deletions. Both sides therefore mask every
possible pair of blocks and join on a hash of the remainder; `levenshtein` then verifies each candidate pair.

Strings that follow a common pattern, such as SKUs, can produce oversized buckets because they differ only inside
the masked blocks. Instead of being compared, an oversized bucket moves to the next iteration with its blocks
halved, until it is small enough or the masks cover single characters. This refinement loses no matches.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    floor,
    inline,
    left,
    levenshtein,
    lit,
    right,
    substring,
    when,
    xxhash64,
)

from settlebook.distributed.joins import lookup_join
from settlebook.distributed.sizing import get_shuffle_partitions
from settlebook.storage.scratch import materialize

MAX_DISTANCE = 2

_INITIAL_BLOCK_COUNT = 5

# Possible length changes of the first and second masked blocks due to insertions and deletions.
_SHIFTS = [
    shifts
    for shifts in product(range(-MAX_DISTANCE, MAX_DISTANCE + 1), repeat=2)
    if sum(map(abs, shifts)) <= MAX_DISTANCE
]


def find_fuzzy_matches(
    probes: DataFrame, reference: DataFrame, max_bucket: int = 32
) -> DataFrame:
    """Return all `probe` and `match` pairs within `MAX_DISTANCE` edits, with their `distance`. Pairs may repeat.

    Both inputs must have distinct strings in a `text` column. `max_bucket` affects only performance.
    """
    num_blocks = _INITIAL_BLOCK_COUNT
    probes = _build_initial_masks(probes).select(
        "*", _explode_pairs(_SHIFTS, "first_shift", "second_shift")
    )
    reference = _build_initial_masks(reference).withColumns(
        {"first_shift": lit(0), "second_shift": lit(0)}
    )

    match_dfs = []
    while True:
        probes, reference = (
            df.withColumn("bucket", _blocking_key(num_blocks))
            for df in (probes, reference)
        )
        bucket_sizes = (
            reference.filter(F.length("text") > num_blocks)
            .groupBy("bucket")
            .agg(count("*").alias("size"))
        )
        oversized_buckets = materialize(
            bucket_sizes.filter(col("size") > max_bucket), "buckets"
        )
        if oversized_buckets.isEmpty():
            return reduce(
                DataFrame.unionByName, match_dfs, _verify_candidates(probes, reference)
            )

        reference = lookup_join(
            reference, oversized_buckets, ["bucket"], is_measured=True
        )
        match_dfs.append(
            _verify_candidates(probes, reference.filter(col("size").isNull()))
        )
        probes = _split_masks(
            lookup_join(
                probes, oversized_buckets, ["bucket"], "inner", is_measured=True
            )
        )
        reference = _split_masks(reference.filter(col("size").isNotNull()))
        num_blocks *= 2


def _build_initial_masks(texts: DataFrame) -> DataFrame:
    """Return one row per string and mask. Repartitions first because Spark cannot estimate the fan-out."""
    masks = combinations_with_replacement(range(_INITIAL_BLOCK_COUNT), 2)
    repartitioned = texts.repartition(get_shuffle_partitions(texts.sparkSession))
    return repartitioned.select("text", _explode_pairs(masks, "first", "second"))


def _explode_pairs(
    pairs: Iterable[tuple[int, int]], first_name: str, second_name: str
) -> Column:
    """Return a generator column that emits one row per pair of integers."""
    first_values, second_values = zip(*pairs, strict=True)
    return inline(arrays_zip(lit(list(first_values)), lit(list(second_values)))).alias(
        first_name, second_name
    )


def _blocking_key(num_blocks: int) -> Column:
    """Hash the mask and the unmasked text, using the block boundaries of the reference string that would match."""
    length = F.length("text") - col("first_shift") - col("second_shift")

    def block_start(block: Column) -> Column:
        return floor(block.cast("bigint") * length / num_blocks).cast("int")

    first, second = col("first"), col("second")
    prefix = left("text", block_start(first))
    middle = substring(
        "text",
        block_start(first + 1) + col("first_shift") + 1,
        block_start(second) - block_start(first + 1),
    )
    suffix = right("text", length - block_start(second + 1))
    return xxhash64(length, first, second, prefix, when(first < second, middle), suffix)


def _verify_candidates(probes: DataFrame, reference: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark's size estimates ignore the mask fan-out, so it might broadcast either side.
    candidates = reference.select("bucket", col("text").alias("match")).hint("merge")
    pairs = probes.select("bucket", col("text").alias("probe")).join(
        candidates, "bucket"
    )
    distance = levenshtein("probe", "match", MAX_DISTANCE)
    return pairs.select("probe", "match", distance.alias("distance")).filter(
        col("distance") >= 0
    )


def _split_masks(masks: DataFrame) -> DataFrame:
    refined_masks = masks.select(
        "*", _explode_pairs(product((0, 1), repeat=2), "first_half", "second_half")
    ).select(
        "text",
        (col("first") * 2 + col("first_half")).alias("first"),
        (col("second") * 2 + col("second_half")).alias("second"),
        "first_shift",
        "second_shift",
    )
    return materialize(refined_masks.filter(col("first") <= col("second")), "masks")
