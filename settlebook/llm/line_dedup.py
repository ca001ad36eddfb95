"""Remove boilerplate lines, defined as lines that occur on many distinct sites.

Raw line frequency is a poor signal, since one site may repeat its own lines on every page. Cookie notices, licences
and share buttons are better identified by their distinct site count. A HyperLogLog sketch per line estimates it in
one aggregation, with fixed-size partial results however common the line is. Exact counts are computed only for lines
whose estimate is too close to the threshold to be reliable.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from settlebook.distributed.joins import lookup_join
from settlebook.llm.columns import ROW_COLUMN, pack_rows, unpack_rows
from settlebook.storage.scratch import materialize
from settlebook.validation import InputError

_TRIM_CHARACTERS = " \t\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def find_boilerplate_lines(
    documents: DataFrame,
    min_sites: int = 5,
    precision: int = 10,
    site: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return `line_hash`, `n_sites` and `is_exact` for each line that occurs on at least `min_sites` sites.

    `is_exact` is false when `n_sites` is estimated from a sketch, which has 2^`precision` registers. Lines are
    compared as in `remove_boilerplate`.
    """
    return _find_frequent_lines(
        _explode_lines(documents, site, text), min_sites, precision
    )


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 5,
    precision: int = 10,
    key: str = "doc_id",
    site: str = "source",
    text: str = "text",
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` distinct sites from every text.

    Texts are split on line feeds, and lines are compared by 64-bit hash after trimming spaces, tabs and carriage
    returns. Blank lines are never boilerplate. Null sites do not count towards the threshold, but their texts are
    still cleaned. A text duplicated in full on that many sites is all boilerplate and ends up empty.

    Returns every input row, including duplicates and rows with a null key, with the remaining lines unchanged and in
    order. Adds `n_lines` (before removal) and `n_removed`, overwriting existing columns with those names. A null text
    stays null and has zero lines; an empty text has one.
    """
    join_keys = {"key_hash": xxhash64(key), "text_hash": xxhash64(text)}
    lines = materialize(_explode_lines(documents, site, text, **join_keys), "lines")
    boilerplate = _find_frequent_lines(lines, min_sites, precision).select("line_hash")
    matches = lookup_join(lines, boilerplate, ["line_hash"], "inner")
    removals = materialize(
        matches.groupBy(*join_keys).agg(collect_set("position").alias("removed")),
        "removals",
    )

    joined = pack_rows(documents, **join_keys).join(removals, list(join_keys), "left")
    joined = joined.select(
        ROW_COLUMN, "removed", _split_lines(col(ROW_COLUMN)[text]).alias("lines")
    )
    remaining_positions = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    cleaned_text = array_join(
        transform(remaining_positions, lambda position: col("lines")[position]), "\n"
    )
    return unpack_rows(
        joined,
        **{
            text: when(col("removed").isNull(), col(ROW_COLUMN)[text]).otherwise(
                cleaned_text
            )
        },
        n_lines=coalesce(array_size("lines"), lit(0)),
        n_removed=coalesce(array_size("removed"), lit(0)),
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _explode_lines(
    documents: DataFrame, site: str, text: str, **extra_columns: Column
) -> DataFrame:
    """Return one row per non-blank line. Lines are hashed so that their text is never shuffled."""
    site_hash = when(col(site).isNotNull(), xxhash64(site))
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    texts = documents.select(
        *aliased_columns, site_hash.alias("site"), col(text).alias("text")
    )
    lines = texts.select(
        *extra_columns,
        "site",
        posexplode(_split_lines(col("text"))).alias("position", "line"),
    )
    trimmed = btrim("line", lit(_TRIM_CHARACTERS))
    return lines.filter(trimmed != "").select(
        *extra_columns, "site", "position", xxhash64(trimmed).alias("line_hash")
    )


def _find_frequent_lines(lines: DataFrame, min_sites: int, precision: int) -> DataFrame:
    if min_sites < 1 or not 4 <= precision <= 21:
        raise InputError(
            "a line needs at least one site, and the precision must be from 4 to 21"
        )
    error_margin = max(
        1.0, min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    )
    occurrences = lines.filter(col("site").isNotNull()).select("line_hash", "site")
    n_sites = col("n_sites")

    estimate = hll_sketch_estimate(hll_sketch_agg("site", precision))
    estimates = (
        occurrences.groupBy("line_hash")
        .agg(estimate.alias("n_sites"))
        .filter(n_sites >= min_sites - error_margin)
    )
    estimates = materialize(estimates, "spread")
    is_above_margin = n_sites > min_sites + error_margin

    borderline = lookup_join(
        occurrences,
        estimates.filter(~is_above_margin).select("line_hash"),
        ["line_hash"],
        "inner",
    )
    exact_counts = (
        borderline.groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(n_sites >= min_sites)
    )
    approx_counts = estimates.filter(is_above_margin).withColumn("is_exact", lit(False))
    return approx_counts.union(exact_counts.withColumn("is_exact", lit(True)))
