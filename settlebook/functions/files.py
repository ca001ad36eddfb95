"""Expressions for identifying and ordering source files.

In a table of loaded rows, `file_id` provides both identity and order. Rows read from a directory also have a
`source_file` column. Their `file_id` is a hash of that path, so it is stable regardless of which other files are
read, but does not imply an order. Those files are ordered by the numbers in their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    replace,
    shiftrightunsigned,
    substring_index,
    transform,
    url_decode,
    xxhash64,
)

from settlebook.functions.text import or_null

SOURCE_FILE = "source_file"


def get_source_file_columns(df: DataFrame) -> list[str]:
    """Return `[source_file]` if `df` was read from a directory, so findings can name the file; otherwise `[]`."""
    return [SOURCE_FILE] if SOURCE_FILE in df.columns else []


def file_id_from_path() -> Column:
    """Derive `file_id` by hashing the source file path."""
    return shiftrightunsigned(xxhash64(SOURCE_FILE), 1)


def file_sort_key(df: DataFrame) -> Column:
    """Return a sort key that orders files from earliest to latest.

    File names are compared by their numeric parts, regardless of digit count: `tax_2025-10-1` sorts after
    `tax_2025-9-30`. Names without numbers sort first, and ties are broken by path.
    """
    if not get_source_file_columns(df):
        return col("file_id")
    numbers = regexp_extract_all(
        substring_index(_decoded_path(), "/", -1), lit("0*([0-9]+)"), 1
    )
    length_prefixed = transform(
        numbers, lambda digits: concat(lpad(length(digits), 3, "0"), digits)
    )
    return concat(array_join(length_prefixed, ""), lit(" "), SOURCE_FILE)


def path_partition_value(name: str) -> Column:
    """Extract the value of a `<name>=<value>` partition directory from the source path, or null if absent."""
    return or_null(regexp_extract(_decoded_path(), f"/{name}=([^/]*)/", 1))


def _decoded_path() -> Column:
    return url_decode(replace(SOURCE_FILE, lit("+"), lit("%2B")))
