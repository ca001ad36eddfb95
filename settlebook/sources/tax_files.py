"""Parse raw, comma-separated tax reports whose headers vary from file to file."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    concat,
    flatten,
    get,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    transform_values,
    when,
)

from settlebook.distributed.joins import lookup_join
from settlebook.functions.files import (
    SOURCE_FILE,
    file_sort_key,
    get_source_file_columns,
)
from settlebook.functions.text import make_unique_column_names, or_null
from settlebook.schemas import REQUIRED_TAX_COLUMNS, TAX_REPORT_COLUMNS
from settlebook.sources import text_files
from settlebook.sources.text_files import FIELD_COUNT, MISSING_COLUMNS
from settlebook.validation import require_columns

BAD_QUOTES = "bad_quotes"

# Matches one field and its trailing comma, anchored at the end of the previous match. A field is either
# quoted, with embedded quotes doubled, or does not start with a quote.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
_RESERVED_COLUMNS = ("file_id", "line_no", "row_seq", "write_id", SOURCE_FILE)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 tax report, or all reports under a directory, as `file_id`, `line_no`, `raw_line` and `source_file`."""
    return text_files.read_lines(spark, path)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate tax report lines, returning one row per line.

    Valid data lines populate the known columns as strings and put extra columns in the `other_columns` map.
    Invalid lines, and all lines of a file missing a required column, populate `reason`, `detail` and
    `raw_line` instead. The header line of an accepted file holds its column names in `titles`.
    """
    require_columns(
        lines_df, ["file_id", "line_no", "raw_line"], "the table of tax file lines"
    )
    headers_df = text_files.parse_headers(
        lines_df, split_fields, TAX_REPORT_COLUMNS, REQUIRED_TAX_COLUMNS
    )
    headers_df = headers_df.withColumn("other_positions", _extra_column_positions())
    joined_df = lookup_join(
        text_files.split_lines(lines_df, split_fields),
        headers_df,
        ["file_id"],
        keys_from=lines_df,
    )

    missing = or_null(text_files.missing_columns(REQUIRED_TAX_COLUMNS))
    reason = (
        when(missing.isNotNull(), MISSING_COLUMNS)
        .when(~col("is_data_line"), None)
        .when(col("fields").isNull(), BAD_QUOTES)
        .when(array_size("fields") != col("width"), FIELD_COUNT)
    )
    field_exprs = {
        **{name: text_files.get_field(name) for name in TAX_REPORT_COLUMNS},
        "other_columns": transform_values(
            "other_positions", lambda _, index: get("fields", index)
        ),
    }
    is_valid = col("is_data_line") & col("reason").isNull()
    return joined_df.withColumns({"reason": reason, "detail": missing}).select(
        "file_id",
        "line_no",
        *get_source_file_columns(lines_df),
        *(when(is_valid, expr).alias(name) for name, expr in field_exprs.items()),
        when(
            (col("line_no") == text_files.HEADER_LINE) & missing.isNull(), col("names")
        ).alias("titles"),
        "is_data_line",
        "reason",
        "detail",
        when(col("reason").isNotNull(), col("raw_line")).alias("raw_line"),
    )


def collect_header_names() -> Column:
    """Aggregate parsed lines into the distinct header names of accepted files, for `resolve_report_columns`."""
    return array_distinct(flatten(collect_set("titles")))


def resolve_report_columns(header_names: list[str]) -> dict[str, str]:
    """Map header names to flat report column names: known columns first, then extra columns sorted by name.

    A header that collides with a reserved column, such as `line_no`, gets a trailing underscore.
    """
    known_columns = [
        name
        for name in TAX_REPORT_COLUMNS
        if name in (*header_names, *REQUIRED_TAX_COLUMNS)
    ]
    return make_unique_column_names(
        [*known_columns, *sorted({*header_names} - {*known_columns, ""})],
        taken=_RESERVED_COLUMNS,
    )


def to_flat_report(
    parsed_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Flatten valid parsed lines into a tax report, using the mapping from `resolve_report_columns`.

    `row_seq` orders rows by file and then line number, so later records take precedence.
    """
    field_exprs = [
        (
            col(header)
            if header in TAX_REPORT_COLUMNS
            else col("other_columns")[header]
        ).alias(name)
        for header, name in column_mapping.items()
    ]
    row_seq = struct(file_sort_key(parsed_df).alias("delivery"), "line_no").alias(
        "row_seq"
    )
    return parsed_df.filter(col("is_data_line") & col("reason").isNull()).select(
        "file_id", "line_no", *field_exprs, row_seq
    )


def split_fields(text: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if a closing quote is missing or misplaced."""
    fields = regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN), 1)
    unquoted_fields = when(array_join(fields, ",") == text, transform(fields, _unquote))
    return when(text.contains('"'), unquoted_fields).otherwise(split(text, ","))


def _unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _extra_column_positions() -> Column:
    extra_columns = array_except("names", lit(list(TAX_REPORT_COLUMNS)))
    return map_from_arrays(
        extra_columns, transform(extra_columns, text_files.position_of)
    )
