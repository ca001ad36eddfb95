"""Export plain Parquet and CSV datasets for downstream tools.

The output path must not exist; exports never overwrite data. Sort order is preserved within each
file, and across files when they are read in filename order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from settlebook.functions.text import quoted_col

# RFC 4180 quoting. Null is written as an empty field and the empty string as a pair of quotes.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads every field equal to `nullValue` as null, quoted or not, and the default is the empty string.
# Using Unicode noncharacters as the sentinel ensures that only unquoted empty fields are read as null.
_NULL_SENTINEL = "\uffff\ufffe"


def export_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as Parquet and return a DataFrame that reads the output."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select([quoted_col(name) for name in rows.columns])
    )


def export_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as UTF-8 CSV files with headers and return a DataFrame that reads the output."""
    rows.write.partitionBy(*partition_by).options(**_CSV_DIALECT).csv(path)
    return read_csv_export(rows.sparkSession, path, rows.schema)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `export_csv`, failing on any header or value that does not match `schema`."""
    df = (
        spark.read.schema(schema)
        .options(
            **_CSV_DIALECT,
            multiLine=True,
            nullValue=_NULL_SENTINEL,
            enforceSchema=False,
            mode="FAILFAST"
        )
        .csv(path)
    )
    return df.select([quoted_col(name) for name in schema.names])
