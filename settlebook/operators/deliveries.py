"""Deduplicate ledger lines that were loaded twice and settlements that were redelivered.

A close counts every row, because a report can contain legitimate identical lines. These operators
are for jobs that need each physical line, or each settlement, exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    shiftright,
    struct,
    when,
    xxhash64,
)

from settlebook.distributed.joins import lookup_join
from settlebook.functions.files import file_sort_key, get_source_file_columns
from settlebook.storage.scratch import materialize

DELIVERY_KEY = ("settlement_id", "file_id")

_MAX_LISTED_FILES = 1_000


def line_bitmap_index() -> Column:
    """Return the index of the 64-bit word that holds `line_no` in a bitmap of a file's line numbers."""
    return shiftright("line_no", 6)


def line_bitmask() -> Column:
    """Return the mask that selects this line's bit in the word at `line_bitmap_index`."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), col("line_no").bitwiseAND(63).cast("int")
    )


def deduplicate_lines(df: DataFrame) -> DataFrame:
    """Return `df` with one copy of each (`file_id`, `line_no`).

    Few files contain duplicates. They are detected with a bitmap of line numbers, which shrinks the shuffle
    64-fold, and only their rows are deduplicated.
    """
    return _deduplicate_flagged_files(
        df,
        materialize(
            _flag_files_with_duplicates(df, ["file_id"]).filter("has_repeats"), "files"
        ),
        ["file_id"],
    )


def deduplicate_latest_deliveries(ledger: DataFrame) -> DataFrame:
    """Keep each settlement's latest delivery and deduplicate its lines. Rows without a settlement id are never superseded.

    A single pass over the key columns finds both superseded deliveries and those with duplicate lines.
    """
    keyed_ledger = ledger.withColumn("settlement_key", xxhash64("settlement_id"))
    files = _flag_files_with_duplicates(
        keyed_ledger,
        ["settlement_key", *DELIVERY_KEY, *get_source_file_columns(ledger)],
    )
    # Each file without a settlement id gets its own window partition.
    settlement_window = Window.partitionBy(
        "settlement_id", when(col("settlement_id").isNull(), col("file_id"))
    )
    next_file_id = lead("file_id").over(settlement_window.orderBy(file_sort_key(files)))
    files = files.withColumn("is_superseded", next_file_id.isNotNull())
    flagged_files = files.filter("has_repeats OR is_superseded").drop(
        "settlement_id", *get_source_file_columns(ledger)
    )
    return _deduplicate_flagged_files(
        keyed_ledger, materialize(flagged_files, "files"), ["settlement_key", "file_id"]
    ).drop("settlement_key")


def _flag_files_with_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per file, identified by `key`, with `has_repeats` set if it has duplicate line numbers."""
    has_duplicates = bit_count(bit_or(line_bitmask())) < count("*")
    bitmap_words = df.groupBy(*key, line_bitmap_index()).agg(
        has_duplicates.alias("has_repeats")
    )
    return bitmap_words.groupBy(*key).agg(bool_or("has_repeats").alias("has_repeats"))


def _deduplicate_flagged_files(
    df: DataFrame, flagged_files: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Drop superseded files, deduplicate the other flagged files, and pass unflagged files through unchanged."""
    file_ids = [row.file_id for row in flagged_files.take(_MAX_LISTED_FILES + 1)]
    if not file_ids:
        return df
    joined = lookup_join(df, flagged_files, join_key, is_measured=True)
    rows_to_deduplicate = joined.filter(
        ~col("is_superseded")
        if "is_superseded" in joined.columns
        else col("has_repeats")
    )
    if len(file_ids) <= _MAX_LISTED_FILES:
        # Predicate pushdown on the file ids lets the second scan skip the row groups of all other files.
        rows_to_deduplicate = rows_to_deduplicate.filter(col("file_id").isin(file_ids))
    return (
        joined.filter(col("has_repeats").isNull())
        .union(rows_to_deduplicate.distinct())
        .select(df.columns)
    )


def find_redeliveries(ledger: DataFrame) -> DataFrame:
    """Return each delivery of a redelivered settlement, with the previous (`before`) and next (`after`) file ids."""
    settlement_window = Window.partitionBy("settlement_id").orderBy(
        file_sort_key(ledger)
    )
    return (
        ledger.select(*DELIVERY_KEY, *get_source_file_columns(ledger))
        .dropna()
        .distinct()
        .withColumns(
            {
                "before": lag("file_id").over(settlement_window),
                "after": lead("file_id").over(settlement_window),
            }
        )
        .filter(col("before").isNotNull() | col("after").isNotNull())
        .drop(*get_source_file_columns(ledger))
    )


def get_latest_delivery(
    deliveries: DataFrame, key: Sequence[str] = ("settlement_id",)
) -> DataFrame:
    """Return the latest delivery for each `key`. `deliveries` must have one row per delivery."""
    latest = max_by(
        struct(deliveries.drop(*key, *get_source_file_columns(deliveries)).columns),
        file_sort_key(deliveries),
    )
    return deliveries.groupBy(*key).agg(latest.alias("latest")).select(*key, "latest.*")
