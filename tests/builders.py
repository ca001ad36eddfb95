"""Builders for small input tables. All orders, stores and products in the tests are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa

from settlebook.operators.lookups import Lookups
from settlebook.schemas import REPORT_COLUMNS, TAX_REPORT_COLUMNS

_TEXT = pa.string()
_WHOLE = pa.int64()
_MONEY = pa.decimal128(18, 2)
_REPORT_TYPES = {"string": _TEXT, "bigint": _WHOLE, "decimal(18,2)": _MONEY}
_COST_SHEET_SCHEMA = {
    **dict.fromkeys(
        [
            "sku",
            "product_name",
            "category",
            *(f"remark_{n}" for n in range(7)),
            "unit_cost",
        ],
        _TEXT,
    ),
    "row_seq": _WHOLE,
}

SCHEMAS = {
    "settlement_ledger": {
        "file_id": _WHOLE,
        "line_no": _WHOLE,
        "received_at": pa.timestamp("us", "UTC"),
        "store_code": _TEXT,
        "country": _TEXT,
        **{
            name: _REPORT_TYPES[data_type] for name, data_type in REPORT_COLUMNS.items()
        },
    },
    "settlement_file_lines": {
        "file_id": _WHOLE,
        "line_no": _WHOLE,
        "store_code": _TEXT,
        "country": _TEXT,
        "raw_line": _TEXT,
    },
    "tax_report": {
        "row_seq": _WHOLE,
        **{
            name: _MONEY if name.endswith("_amount") else _TEXT
            for name in TAX_REPORT_COLUMNS
        },
    },
    "tax_file_lines": {"file_id": _WHOLE, "line_no": _WHOLE, "raw_line": _TEXT},
    "sku_mapping": {
        "row_seq": _WHOLE,
        "channel_sku": _TEXT,
        "sku_backup": _TEXT,
        "note": _TEXT,
    },
    "landed_costs": _COST_SHEET_SCHEMA,
    "fallback_costs": _COST_SHEET_SCHEMA,
    "bank_statement": {
        "entry_id": _WHOLE,
        "store_code": _TEXT,
        "booked_on": pa.date32(),
        "amount": _MONEY,
        "counterparty": _TEXT,
    },
}

SETTLEMENT_HEADER = "\t".join(name.replace("_", "-") for name in REPORT_COLUMNS)


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def table(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark, **columns):
    """Build a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def make_posting(
    component="Principal:ItemPrice",
    amount="10.00",
    day="2025-01-15",
    *,
    country="US",
    units=1,
    **overrides,
):
    """Build a home-marketplace order row for order O1, shipment S1 and SKU A, with `day` in the country's format."""
    description, amount_type = component.split(":")
    return {
        "country": country,
        "marketplace_name": f"Market-{country}",
        "settlement_id": 1,
        "transaction_type": "Order",
        "order_id": "O1",
        "shipment_id": "S1",
        "sku": "A",
        "amount_type": amount_type,
        "amount_description": description,
        "amount": None if amount is None else Decimal(amount),
        "posted_date": (
            ".".join(reversed(day.split("-"))) if day and country == "CA" else day
        ),
        "quantity_purchased": units,
        **overrides,
    }


def make_summary_row(total, **overrides):
    """Build a settlement summary row with the given declared total."""
    return {
        "country": "US",
        "settlement_id": 1,
        "total_amount": Decimal(total),
        **overrides,
    }


def make_ledger_rows(*rows):
    file_metadata = {
        "file_id": 1,
        "store_code": "north",
        "received_at": datetime(2025, 2, 5, tzinfo=UTC),
    }
    return [
        {**file_metadata, "line_no": line_no, **row}
        for line_no, row in enumerate(rows, start=2)
    ]


def ledger(spark, *rows):
    return table(spark, "settlement_ledger", make_ledger_rows(*rows))


def make_sheet_rows(columns, entries):
    return [
        {"row_seq": row_seq, **dict(zip(columns, entry, strict=True))}
        for row_seq, entry in enumerate(entries, start=2)
    ]


def make_mapping_df(spark, *entries):
    """Build a mapping sheet from (channel SKU, master SKU) pairs, in sheet order."""
    return table(
        spark, "sku_mapping", make_sheet_rows(["channel_sku", "sku_backup"], entries)
    )


def make_cost_sheet_df(spark, *entries):
    """Build a cost sheet from (SKU, cost string) pairs, in sheet order."""
    return table(spark, "landed_costs", make_sheet_rows(["sku", "unit_cost"], entries))


def tax_report(spark, *entries):
    """Build a tax report from (order ID, jurisdiction level, jurisdiction name) tuples, in report order."""
    return table(
        spark,
        "tax_report",
        make_sheet_rows(
            ["order_id", "jurisdiction_level", "jurisdiction_name"], entries
        ),
    )


def make_simple_lookups(spark, tax_report_df=None):
    """Build lookups that map SKUs A and B to MA and MB, with unit costs of 2 and 3."""
    return Lookups.from_sheets(
        make_mapping_df(spark, ("A", "MA"), ("B", "MB")),
        make_cost_sheet_df(spark, ("MA", "2")),
        make_cost_sheet_df(spark, ("MB", "3")),
        tax_report_df,
    )


def settlement_line(row, columns=tuple(REPORT_COLUMNS)):
    """Format a ledger row as a tab-separated line of a raw settlement file."""
    return "\t".join(
        "" if row.get(name) is None else str(row[name]) for name in columns
    )


def make_file_lines_df(spark, lines_by_file, country="US"):
    """Build a DataFrame of raw settlement lines from a mapping of file ID to lines."""
    rows = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "store_code": "north",
            "country": country,
            "raw_line": line,
        }
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return table(spark, "settlement_file_lines", rows)


def make_settlement_lines(*rows):
    """Build the lines of a well-formed settlement file, including the header."""
    return [SETTLEMENT_HEADER, *map(settlement_line, rows)]


def write_file(path, lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)
