"""Read manually maintained sheets: the SKU mapping, cost sheets and individual tax reports."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from settlebook.sources import tax_files, text_files
from settlebook.validation import InputError, require_columns

logger = logging.getLogger(__name__)

_SEPARATORS = {".csv": ",", ".tsv": "\t"}


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet, preserving column order, with a `row_seq` column that defines the row order.

    Spreadsheet exports (`.csv` or `.tsv`) are read as strings, so SKUs keep leading zeros. Their `row_seq`
    is the record number, counting the header as 1. Any other path is read as Parquet and must contain `row_seq`.
    """
    path = str(path)
    separator = _SEPARATORS.get(path[-4:].lower())
    if separator is None:
        sheet_df = spark.read.parquet(path)
        require_columns(sheet_df, ["row_seq"], path)
        return sheet_df

    # Cells may contain line breaks, which makes the file unsplittable. Use Parquet for sheets too large for one task.
    raw_df = spark.read.csv(
        path, sep=separator, header=True, escape='"', multiLine=True
    )
    if len(raw_df.inputFiles()) > 1:
        raise InputError(
            f"{path} holds several files, but the rows of a sheet need one order"
        )
    temp_columns = [f"cell_{index}" for index in range(len(raw_df.columns))]
    numbered_df = text_files.number_lines(
        text_files.with_source_metadata(raw_df).toDF(
            *temp_columns, "source_file", "block_start"
        )
    )
    sheet_df = numbered_df.select(
        *temp_columns, col("line_no") + text_files.HEADER_LINE
    ).toDF(*raw_df.columns, "_row_seq")
    if "row_seq" in raw_df.columns:
        return sheet_df.withColumn("row_seq", col("row_seq").cast("bigint")).drop(
            "_row_seq"
        )
    return sheet_df.withColumnRenamed("_row_seq", "row_seq")


def read_tax_report(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a tax report with `row_seq`, or log a warning and return None if it cannot be read.

    The report is optional for a close. Its size grows with order volume, so a `.csv` file is read in
    parallel blocks rather than through `read_sheet`.
    """
    try:
        return (
            read_tax_files(spark, path)
            if str(path).lower().endswith(".csv")
            else read_sheet(spark, path)
        )
    except (AnalysisException, InputError) as error:
        logger.warning("the tax report cannot be read: %s", error)
        return None


def read_tax_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw tax report, or a directory of reports, into one flat report. Invalid lines are dropped."""
    parsed_df = tax_files.parse_lines(tax_files.read_lines(spark, str(path)))
    header_names, rejected_count = parsed_df.agg(
        tax_files.collect_header_names(), count("reason")
    ).first()
    if rejected_count:
        logger.warning(
            "%d lines of the tax report cannot be read and are left out", rejected_count
        )
    return tax_files.to_flat_report(
        parsed_df, tax_files.resolve_report_columns(header_names)
    )
