"""Helpers for comparing Spark results with DuckDB results."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring_index

INPUT_TABLES = (
    "settlement_ledger",
    "settlement_file_lines",
    "tax_report",
    "tax_file_lines",
    "sku_mapping",
    "landed_costs",
    "fallback_costs",
    "bank_statement",
)

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that `result` and `sql` have the same schema and rows, ignoring row order, with a tolerance for doubles."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPE_NAMES.get(name, name)
            for name in (str(data_type).lower() for data_type in expected.types)
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
        expected_rows = Counter(expected.fetchall())
    assert (
        expected_rows or may_be_empty
    ), "these tables give no rows, so the comparison would prove nothing"
    arrow_table = result.toArrow()
    actual_rows = Counter(
        zip(
            *(
                [_strip_timezone(value) for value in column.to_pylist()]
                for column in arrow_table.columns
            ),
            strict=True,
        )
    )

    missing, unexpected = (
        sorted(rows.elements(), key=_sort_key_without_doubles)
        for rows in (expected_rows - actual_rows, actual_rows - expected_rows)
    )
    are_equal = len(missing) == len(unexpected) and all(
        map(_rows_are_close, missing, unexpected)
    )
    assert (
        are_equal
    ), f"{len(missing)} rows missing: {missing[:3]}; {len(unexpected)} too many: {unexpected[:3]}"


def collect_sorted_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order, with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def source_file_name() -> Column:
    """Return the base name of each row's source file."""
    return substring_index("source_file", "/", -1)


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key_without_doubles(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_are_close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
