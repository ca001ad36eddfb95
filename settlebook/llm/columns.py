"""Column expressions shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

# Struct column that wraps the input row, so temporary columns cannot collide with the caller's column names.
ROW_COLUMN = "row"


def sanitize_text(text: str) -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col(text).cast("string")), lit(""))


def pack_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack each row into the `ROW_COLUMN` struct and add `temp_columns` alongside it."""
    return rows.select(
        struct("*").alias(ROW_COLUMN),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_rows(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `ROW_COLUMN` struct and append `results`, replacing any existing columns with the same name."""
    columns = {
        name.lower(): col(ROW_COLUMN)[name].alias(name)
        for name in packed_df.schema[ROW_COLUMN].dataType.names
    }
    columns.update({name.lower(): value.alias(name) for name, value in results.items()})
    return packed_df.select(*columns.values())
