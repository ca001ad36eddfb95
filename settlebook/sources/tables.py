"""Input tables for a close, stored as Parquet in a single directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazily loads each table from `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def ledger(self) -> DataFrame:
        """Ingested settlement reports: one row per amount component, plus a summary row per file."""
        return self._read("settlement_ledger")

    @cached_property
    def tax_report(self) -> DataFrame:
        """Ingested tax reports: one row per order line and jurisdiction. Later rows have a higher `row_seq`."""
        return self._read("tax_report")

    @cached_property
    def sku_mapping(self) -> DataFrame:
        """The manually maintained mapping from `channel_sku` to `sku_backup`, the master SKU."""
        return self._read("sku_mapping")

    @cached_property
    def landed_costs(self) -> DataFrame:
        """The primary cost sheet, maintained manually."""
        return self._read("landed_costs")

    @cached_property
    def fallback_costs(self) -> DataFrame:
        """The cost sheet for products missing from `landed_costs`."""
        return self._read("fallback_costs")

    @cached_property
    def settlement_file_lines(self) -> DataFrame:
        """Raw lines of settlement reports awaiting ingestion."""
        return self._read("settlement_file_lines")

    @cached_property
    def tax_file_lines(self) -> DataFrame:
        """Raw lines of tax reports awaiting ingestion."""
        return self._read("tax_file_lines")

    @cached_property
    def bank_statement(self) -> DataFrame:
        """Raw transactions downloaded from the stores' bank accounts."""
        return self._read("bank_statement")

    def path(self, table_name: str) -> str:
        """Return the Parquet path for `table_name`."""
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table_name))
