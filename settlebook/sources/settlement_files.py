"""Parse raw, tab-separated settlement reports into typed ledger rows.

`parse_lines` validates and classifies each line once. Ledger rows, summary rows and rejected records
are all derived from its output, so they are always consistent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    split,
    substring_index,
    when,
)

from settlebook.distributed.joins import lookup_join
from settlebook.functions.files import path_partition_value, get_source_file_columns
from settlebook.functions.rows import is_summary
from settlebook.functions.text import null_to_empty
from settlebook.operators.postings import with_posting_day
from settlebook.profiles import PROFILES, Profile
from settlebook.schemas import AMOUNT_TYPE, ORIGIN_COLUMNS, REPORT_COLUMNS
from settlebook.sources import text_files
from settlebook.sources.text_files import FIELD_COUNT, MISSING_COLUMNS, UNKNOWN_COUNTRY
from settlebook.validation import require_columns

# Values of `record_type`. Headers and empty lines in an accepted file are marked as skipped.
POSTING = "posting"
SUMMARY = "summary"
QUARANTINE = "quarantine"
SKIPPED = "skipped"

BAD_NUMBER = "bad_number"

# A cast alone would round `12.345` and accept padding; ledger values must be exactly representable.
_NUMBER_PATTERNS = {
    AMOUNT_TYPE: r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z",
    "bigint": r"\A-?[0-9]{1,18}(?:\.0)?\z",
}
_NUMERIC_COLUMNS = sorted(
    name for name, data_type in REPORT_COLUMNS.items() if data_type in _NUMBER_PATTERNS
)


def read_lines(
    spark: SparkSession, path: str, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Read the lines of a UTF-8 settlement file, or of all files under a directory; see `label_lines`."""
    return label_lines(text_files.read_lines(spark, path), profiles)


def label_lines(
    lines_df: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Add `store_code` and `country` to the output of `text_files.number_lines`.

    Reports contain neither value, so both come from partition directories such as `country=CA` and
    `store_code=north`. Missing values default to '', except that a single-profile run uses that profile's country.
    """
    default_country = profiles[0].country if len(profiles) == 1 else ""
    return lines_df.select(
        "file_id",
        "line_no",
        null_to_empty(path_partition_value("store_code")).alias("store_code"),
        coalesce(path_partition_value("country"), lit(default_country)).alias(
            "country"
        ),
        "raw_line",
        "source_file",
    )


def parse_lines(
    lines_df: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Parse and validate settlement lines, returning one row per line with its `record_type`.

    Valid lines populate the typed report columns, `posting_day` and `month_key`. Quarantined lines populate
    `reason`, `detail` and `raw_line` instead. An entire file is quarantined if its header is missing a
    report column or its path does not specify a country from `profiles`.
    """
    require_columns(
        lines_df, [*ORIGIN_COLUMNS, "raw_line"], "the table of settlement file lines"
    )
    columns = list(REPORT_COLUMNS)
    headers_df = text_files.parse_headers(
        lines_df, _split_fields, columns, required=columns
    ).drop("names")
    joined_df = lookup_join(
        text_files.split_lines(lines_df, _split_fields),
        headers_df,
        ["file_id"],
        keys_from=lines_df,
    )

    is_quarantined = col("reason").isNotNull()
    is_valid = col("is_data_line") & ~is_quarantined
    countries = [profile.country for profile in profiles]
    is_known_country = (
        col("country").isin(countries)
        if get_source_file_columns(lines_df)
        else lit(True)
    )
    validated_df = _with_reject_reason(joined_df, is_known_country).withColumns(
        {
            "fields": when(is_valid, col("fields")),
            "raw_line": when(is_quarantined, col("raw_line")),
        }
    )
    lineage_columns = [*ORIGIN_COLUMNS, *get_source_file_columns(lines_df)]
    typed_df = validated_df.select(
        *lineage_columns,
        *map(_cast_field, columns),
        "is_data_line",
        "reason",
        "detail",
        "raw_line"
    )
    record_type = (
        when(is_quarantined, QUARANTINE)
        .when(~is_valid, SKIPPED)
        .when(is_summary(), SUMMARY)
    )
    return with_posting_day(
        typed_df.withColumn("record_type", record_type.otherwise(POSTING)), profiles
    )


def _split_fields(text: Column) -> Column:
    return split(text, "\t")


def _with_reject_reason(lines_df: DataFrame, is_known_country: Column) -> DataFrame:
    """Add the rejection `reason` (null if not rejected) and a `detail` column listing the offending columns."""
    missing = col("missing")
    malformed = col("malformed")
    number_checks = [
        when(
            ~text_files.get_field(name).rlike(_NUMBER_PATTERNS[REPORT_COLUMNS[name]]),
            name,
        )
        for name in _NUMERIC_COLUMNS
    ]
    error_columns = {
        "missing": text_files.missing_columns(REPORT_COLUMNS),
        "malformed": concat_ws(",", *number_checks),
    }
    reason = (
        when(missing != "", MISSING_COLUMNS)
        .when(~is_known_country, UNKNOWN_COUNTRY)
        .when(~col("is_data_line"), None)
        .when(array_size("fields") != col("width"), FIELD_COUNT)
        .when(malformed != "", BAD_NUMBER)
    )
    detail = when(missing != "", missing).when(col("reason") == BAD_NUMBER, malformed)
    return (
        lines_df.withColumns(error_columns)
        .withColumn("reason", reason)
        .withColumn("detail", detail)
    )


def _cast_field(name: str) -> Column:
    text = text_files.get_field(name)
    data_type = REPORT_COLUMNS[name]
    return (
        (substring_index(text, ".", 1) if data_type == "bigint" else text)
        .try_cast(data_type)
        .alias(name)
    )


def select_ledger_rows(parsed_df: DataFrame) -> DataFrame:
    """Return valid non-summary rows. `posting_day` and `month_key` are null for undated rows."""
    return _select_typed_rows(parsed_df, POSTING)


def select_summary_rows(parsed_df: DataFrame) -> DataFrame:
    """Return valid summary rows, which hold each file's declared payout."""
    return _select_typed_rows(parsed_df, SUMMARY)


def _select_typed_rows(parsed_df: DataFrame, record_type: str) -> DataFrame:
    filtered_df = parsed_df.filter(col("record_type") == record_type)
    # An empty country is read back as null from a table partitioned by country.
    return filtered_df.withColumn("country", null_to_empty("country")).select(
        *ORIGIN_COLUMNS,
        *get_source_file_columns(parsed_df),
        *REPORT_COLUMNS,
        "posting_day",
        "month_key"
    )


def select_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return one row per invalid line and one per rejected file."""
    return text_files.rejects(parsed_df.filter(col("record_type") == QUARANTINE))
