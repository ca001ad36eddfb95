"""Read delimited report files as numbered lines and parse each file's header.

Spark's CSV reader binds columns by position and applies one header to a whole directory. Column order
varies between reports, and rejected lines must be traceable to their source, so files are read as text instead.
"""

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    transform,
    when,
)

from settlebook.distributed.joins import lookup_join
from settlebook.functions.files import get_source_file_columns, file_id_from_path
from settlebook.functions.text import header_name, or_null
from settlebook.storage.scratch import materialize

logger = logging.getLogger(__name__)

HEADER_LINE = 1

# Rejection reasons shared by all report types. The first two apply to a whole file, the last to a single line.
MISSING_COLUMNS = "missing_columns"
UNKNOWN_COUNTRY = "unknown_country"
FIELD_COUNT = "field_count"

# Split on line feeds only, so a stray carriage return inside a field does not end the line.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

Splitter = Callable[[Column], Column]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under `path` into `raw_line`, numbered as in `number_lines`. Large files are read in parallel blocks."""
    scan_df = with_source_metadata(
        spark.read.options(**_TEXT_OPTIONS).text(path)
    ).withColumnRenamed("value", "raw_line")
    lines_df, blocks_df = _number_blocks(scan_df)
    if (
        empty_file_count := len(scan_df.inputFiles())
        - blocks_df.filter(col("block_start") == 0).count()
    ):
        logger.warning(
            "%d of the files in %s are empty and appear in no result",
            empty_file_count,
            path,
        )
    return lines_df


def stream_text(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving under `path`, ready for `number_lines`. Each micro-batch contains whole files."""
    # By default Spark skips files a week older than the newest, and moved files keep their modification time.
    reader = spark.readStream.options(**_TEXT_OPTIONS, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_source_metadata(reader.text(path)).withColumnRenamed(
        "value", "raw_line"
    )


def with_source_metadata(scan_df: DataFrame) -> DataFrame:
    """Add each row's source file path (`source_file`) and block byte offset (`block_start`)."""
    return scan_df.select(
        "*",
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Add `file_id` and a 1-based, per-file `line_no` to the output of `with_source_metadata`.

    Each block is numbered by the task that read it and then offset by the row count of the preceding
    blocks, which avoids processing an entire file in a single task.
    """
    return _number_blocks(scan_df)[0]


def _number_blocks(scan_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the numbered lines and a small lookup table of per-block offsets."""
    lines_df = materialize(
        scan_df.withColumn("read_order", monotonically_increasing_id()), "lines"
    )
    block_key = ["source_file", "block_start"]
    blocks_df = lines_df.groupBy(block_key).agg(
        F.min("read_order").alias("first_read"), count("*").alias("size")
    )

    preceding_window = (
        Window.partitionBy("source_file")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = coalesce(F.sum("size").over(preceding_window), lit(0))
    offsets_df = materialize(
        blocks_df.select(
            *block_key, (preceding_count + 1 - col("first_read")).alias("shift")
        ),
        "blocks",
    )
    numbered_df = lookup_join(lines_df, offsets_df, block_key, is_measured=True)
    numbered_df = numbered_df.withColumns(
        {"file_id": file_id_from_path(), "line_no": col("read_order") + col("shift")}
    )
    return numbered_df.drop("block_start", "read_order", "shift"), offsets_df


def line_text() -> Column:
    """`raw_line` without the one carriage return that may end it."""
    raw_line = col("raw_line")
    return when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)


def split_lines(lines_df: DataFrame, splitter: Splitter) -> DataFrame:
    """Add `fields`, with empty values as null, and `is_data_line`, true for non-empty lines after the header."""
    is_data_line = (col("line_no") > HEADER_LINE) & ~col("raw_line").isin("", "\r")
    # One array transform instead of per-column checks keeps the generated code small enough for the JIT compiler.
    fields = transform(splitter(line_text()), or_null)
    return lines_df.withColumns({"fields": fields, "is_data_line": is_data_line})


def parse_headers(
    lines_df: DataFrame,
    splitter: Splitter,
    columns: Sequence[str],
    required: Sequence[str],
) -> DataFrame:
    """Parse header lines, returning one row per file that has a header.

    `names` holds the header's column names and `width` their count. For each of `columns`, `<name>_position`
    holds its index (see `position_of`). `missing` lists the `required` columns that are absent.
    """
    header = regexp_replace(line_text(), rf"\A{_BYTE_ORDER_MARK}", "")
    header_names = coalesce(transform(splitter(header), header_name), array())
    headers_df = lines_df.filter(col("line_no") == HEADER_LINE).select(
        "file_id", header_names.alias("names")
    )
    return headers_df.withColumns(
        {
            "width": array_size("names"),
            **{f"{name}_position": position_of(lit(name)) for name in columns},
            "missing": array_join(array_except(lit(sorted(required)), "names"), ","),
        }
    )


def position_of(name: Column) -> Column:
    """Return the 0-based index of the first occurrence of `name` in the header's `names`, or -1 if absent."""
    return (array_position("names", name) - 1).cast("int")


def missing_columns(required: Iterable[str]) -> Column:
    """Return the missing columns, sorted and comma-separated, or '' if none. Requires lines joined to their headers."""
    return coalesce("missing", lit(",".join(sorted(required))))


def get_field(name: str) -> Column:
    """Return the string value of column `name`, or null if empty or absent. Requires lines joined to their headers."""
    return get("fields", f"{name}_position")


def is_file_rejected() -> Column:
    """Return whether a parsed line's `reason` is a file-level rejection."""
    return col("reason").isin(MISSING_COLUMNS, UNKNOWN_COUNTRY)


def rejects(parsed_df: DataFrame) -> DataFrame:
    """Return one row per invalid line and one per rejected file. File-level rejects reference the header line."""
    line_no = when(is_file_rejected(), HEADER_LINE).otherwise(col("line_no"))
    raw_line = when(col("line_no") == line_no, col("raw_line"))
    return (
        parsed_df.filter(col("reason").isNotNull())
        .withColumns({"line_no": line_no, "raw_line": raw_line})
        .groupBy(
            "file_id",
            *get_source_file_columns(parsed_df),
            "line_no",
            "reason",
            "detail",
        )
        .agg(F.max("raw_line").alias("raw_line"))
    )
