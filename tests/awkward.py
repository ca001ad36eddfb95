"""Random input tables covering edge cases. All data, including the corrupted lines, is synthetic.

Keys have low cardinality so that items collide across files, months and countries, and ties are common.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq

from settlebook.profiles import CA, NET_SHIPPING_TAX
from settlebook.schemas import REPORT_COLUMNS, TAX_REPORT_COLUMNS
from tests.builders import make_arrow_table, settlement_line, make_sheet_rows

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
PADDING = [
    "",
    "",
    "",
    "",
    " ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\n",
]
SKUS = [
    *[
        "A",
        "a",
        "A ",
        "B",
        "00123",
        "123",
        'C, 24"',
        "É-新款",
        "",
        "\\N",
        "two\r\nlines",
        "#1",
        "😀x",
        "ｚ",
    ],
    *["L" * 300, "L" * 299 + "x"],
]
MASTERS = [
    "MA",
    "MB",
    "ma",
    "MC",
    "MD",
    "007",
    "Shipping",
    "shipping",
    "A",
    "B",
    "",
    None,
]
PLACES = [
    "Ontario",
    "ONTARIO",
    "quebec",
    "québec",
    "Yukon",
    "Yukon Territory",
    "Nova Scotia",
    "New Brunswick",
    "",
    None,
]
COSTS = [
    *["1", "2.5", "+3.5", ".5", "5.", "1.25E+01", "1e-7", "0.0000005", "-1.50", "0"],
    *["", None, "n/a", "1,234.5", "nan", "inf"],
    *[
        "1e12",
        "999999999999.9999994",
        "999999999999.9999995",
        "1e400",
        "٣",
        "1d",
        "0x10",
    ],
]
AMOUNTS = [
    "0",
    "0.01",
    "0.05",
    "1",
    "1",
    "2",
    "8",
    "8",
    "12.50",
    "40",
    "100",
    "-1",
    "-8",
    "-0.25",
    "33.33",
]
HUGE_AMOUNTS = ["9999999999999999.99", "-9999999999999999.99"]
COMPONENTS = [
    *["Principal:ItemPrice"] * 14,
    *["Tax:ItemPrice"] * 10,
    *(
        component
        for components in CA.measures.by_name().values()
        for component in components
    ),
    *NET_SHIPPING_TAX,
    *[
        "Commission:ItemFees",
        "Levy:ItemPrice",
        "Other:Tax",
        "Storage:other-transaction",
        ":Coupons",
        "x:Grand Total",
    ],
]
TRANSACTIONS = [
    *["Order"] * 14,
    *["Refund"] * 4,
    "ServiceFee",
    "order",
    "Grand Total",
    "a.b `c`",
    "",
    "month_key",
]
DAYS = [
    *[
        "2024-02-14",
        "2024-02-15",
        "2024-02-20",
        "2024-02-29",
        "2024-03-01",
        "2024-12-31",
    ],
    *[
        "2025-01-01",
        "2025-01-10",
        "2025-01-11",
        "2025-03-04",
        "2025-04-15",
        "2025-04-16",
    ],
]
INVALID_DATES = [
    *[
        "2025-02-29",
        "31.04.2024",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01T00",
        "0000-01-01",
        "25-01-01",
    ],
    *[
        "2025-01",
        "２０２５-01-01",
        "01.01.2025.",
        "2025-01-10",
        "10.01.2025",
        "pending",
        "",
    ],
]
INVALID_NUMBERS = [
    *[
        "n/a",
        "1,204.50",
        "12.345",
        " 1",
        "+1",
        "1.",
        "2.0",
        "2.00",
        "two",
        "1e3",
        "-0",
        "007",
    ],
    *["1" * 17, "1" * 19],
]
SAME_ITEM_COLUMNS = [
    "transaction_type",
    "marketplace_name",
    "posted_date",
    "order_id",
    "shipment_id",
    "sku",
]
CUTOFF_DAYS = [(2024, 3, 21), (2024, 10, 1), (2025, 2, 21), (2025, 3, 1)]


def generate_tables(seed):
    """Generate rows for all eight input tables, keyed by table name."""
    rng = Random(seed)
    chain = [(f"old-{step}", f"old-{step + 1}") for step in range(20)]
    cycles = [
        ("p", "q"),
        ("q", "r"),
        ("r", "p"),
        ("into-loop", "p"),
        ("x", "y"),
        ("y", "x"),
        ("self", "self"),
    ]
    entries = [
        (
            _random_padded_value(rng, [*SKUS[:-2], "Shipping", None]),
            _random_padded_value(rng, MASTERS),
        )
        for _ in range(25)
    ]
    return {
        "settlement_ledger": _generate_ledger(rng),
        "settlement_file_lines": _generate_settlement_files(rng),
        "tax_report": [
            {"row_seq": row_seq, **_generate_tax_row(rng)}
            for row_seq in rng.sample(range(500), 120)
        ],
        "tax_file_lines": _generate_tax_files(rng),
        "sku_mapping": make_sheet_rows(
            ["channel_sku", "sku_backup"], [*entries, *chain, *cycles, (SKUS[-2], "ME")]
        ),
        "landed_costs": _generate_cost_sheet(rng),
        "fallback_costs": _generate_cost_sheet(rng),
        "bank_statement": _generate_bank_statement(rng),
    }


def write_tables(folder, rows_by_table):
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(name, Random(0).sample(rows, len(rows))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _random_padded_value(rng, values):
    value = rng.choice(values)
    return None if value is None else rng.choice(PADDING) + value + rng.choice(PADDING)


def _generate_cost_sheet(rng):
    master_costs = [
        (_random_padded_value(rng, MASTERS), _random_padded_value(rng, COSTS))
        for _ in range(9)
    ]
    return make_sheet_rows(
        ["sku", "unit_cost"],
        [*master_costs, *((f"unsold-{n}", cost) for n, cost in enumerate(COSTS))],
    )


def _generate_bank_statement(rng):
    entries = []
    for entry_id in range(400):
        entry = {
            "store_code": rng.choice(["north", "North", "", "south"]),
            "booked_on": date.fromisoformat(rng.choice(DAYS[-4:]))
            + timedelta(rng.choice([-1, 0, 7, 8, 30, 31])),
            "amount": Decimal(rng.choice([*AMOUNTS, "100", "100", "40"])),
            "counterparty": _random_padded_value(
                rng, ["Market Payments", "MARKET PAYMENTS", "Market Payments Ltd", ""]
            ),
        }
        entries.append(
            {
                "entry_id": entry_id,
                **{name: v for name, v in entry.items() if rng.random() > 0.05},
            }
        )
    return entries + rng.sample(entries, 40)


def _random_date_string(rng, country):
    if rng.random() < 0.1:
        return rng.choice(INVALID_DATES)
    parts = rng.choice(DAYS).split("-")
    if rng.random() < 0.2:
        parts = [part.lstrip("0") for part in parts]
    return ".".join(reversed(parts)) if country == "CA" else "-".join(parts)


def _random_order_id(rng):
    return rng.choice(
        ["", "O1 ", "o1", *["O1"] * 10, *(f"O{number}" for number in range(20))]
    )


def _generate_report_rows(rng, country, settlement_id, num_rows):
    """Generate one settlement: consecutive postings per item, with random summary rows and nulls in any column."""
    rows = []
    shipment_ids = (
        ["S1", "s1", ""] if rng.random() < 0.6 else [f"S-{settlement_id // 2}"]
    )
    for _ in range(num_rows):
        description, amount_type = rng.choice(COMPONENTS).split(":")
        row = {
            "transaction_type": rng.choice(TRANSACTIONS),
            "marketplace_name": rng.choice(
                [*[f"Market-{country}"] * 8, "Market-MX", "Market-US", "market-ca"]
            ),
            "amount_type": amount_type,
            "amount_description": description,
            "amount": Decimal(
                rng.choice(HUGE_AMOUNTS if rng.random() < 0.001 else AMOUNTS)
            ),
            "posted_date": _random_date_string(rng, country),
            "quantity_purchased": rng.choice([1, 1, 1, 2, 2, 8, 0, -1]),
            "promotion_id": rng.choice(["P1", "P2", "", None]),
            "fulfillment_id": rng.choice(["SELLER", "WAREHOUSE"]),
        }
        if rng.random() < 0.92:
            sku = rng.choice(["A"] * 8 + SKUS)
            row |= {
                "order_id": _random_order_id(rng),
                "shipment_id": rng.choice(shipment_ids),
                "sku": sku,
            }
        if rows and rng.random() < 0.55:
            row |= {
                name: rows[-1][name] for name in SAME_ITEM_COLUMNS if name in rows[-1]
            }
        if rng.random() < 0.04:
            date_columns = [
                "settlement_start_date",
                "settlement_end_date",
                "deposit_date",
            ]
            dates = {
                name: _random_date_string(rng, country)
                + rng.choice([" 14:03:11 UTC", ""])
                for name in date_columns
            }
            row = {
                **(row if rng.random() < 0.3 else {}),
                **dates,
                "total_amount": Decimal(rng.choice(AMOUNTS)),
            }
        row["settlement_id"] = settlement_id
        rows.append({name: value for name, value in row.items() if rng.random() > 0.03})
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_ledger(rng):
    ledger, rows_by_settlement = [], {}
    for file_id in range(1, 41):
        settlement_id = rng.randrange(25)
        country = ["US", "CA", "US", "CA", "MX"][settlement_id % 5]
        rows = _generate_report_rows(
            rng, country, settlement_id, 250 if file_id % 6 else rng.randrange(3)
        )
        rows = rows_by_settlement[settlement_id] = (
            rows + rows_by_settlement.get(settlement_id, [])[rng.randrange(2) :]
        )
        cutoff = datetime(*rng.choice(CUTOFF_DAYS), tzinfo=UTC)
        file_metadata = {
            "file_id": file_id,
            "country": country,
            "store_code": rng.choice(["north", "North", ""]),
            "received_at": cutoff + timedelta(microseconds=rng.choice([-1, 0, 1])),
        }
        ledger += [
            {**file_metadata, "line_no": line_no * 1000, **row}
            for line_no, row in enumerate(rows)
        ]
    return ledger + rng.sample(ledger, len(ledger) // 20)


def _build_numbered_lines(rng, file_metadata, header, lines):
    line_ending = rng.choice(["", "\r"])
    raw_lines = [rng.choice(["", BYTE_ORDER_MARK]) + header, *lines]
    rows = [
        {**file_metadata, "line_no": line_no, "raw_line": text + line_ending}
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    return rows[1:] if rng.random() < 0.1 else rows


def _random_columns(rng, names):
    columns = rng.sample(list(names), len(names) - rng.choice([0, 0, 0, 0, 0, 2]))
    return columns + rng.choice([[], [], ["batch_note"], ["sku", "", ""]])


def _random_header_name(rng, name):
    return rng.choice(
        [
            name.replace("_", "-"),
            name.upper(),
            f" {name.replace('_', ' ').title()}\N{NO-BREAK SPACE}",
        ]
    )


def _generate_settlement_files(rng):
    rows = []
    for file_id in range(30, 50):
        country = rng.choice(["US", "US", "CA", "CA", ""])
        columns = _random_columns(rng, REPORT_COLUMNS)
        header = "\t".join(_random_header_name(rng, name) for name in columns)
        lines = []
        for row in _generate_report_rows(
            rng, country, rng.randrange(15, 35), 100 if file_id % 6 else file_id % 4
        ):
            for name in (
                "amount",
                "total_amount",
                "quantity_purchased",
                "order_item_code",
            ):
                if rng.random() < 0.04:
                    row[name] = rng.choice(INVALID_NUMBERS)
            line = settlement_line(row, columns)
            lines.append(
                rng.choice(
                    [*[line] * 30, line[:20], line + "\t", line + "\r", "", " ", header]
                )
            )
        rows += _build_numbered_lines(
            rng,
            {"file_id": file_id, "store_code": "north", "country": country},
            header,
            lines,
        )
    return rows


def _generate_tax_row(rng):
    return {
        "order_id": _random_padded_value(rng, [_random_order_id(rng)] * 9 + [None]),
        "transaction_type": rng.choice(["SHIPMENT", "SHIPMENT", "RETURN", None]),
        "sku": rng.choice(['24" wide', "A"]),
        "ship_to_city": rng.choice(["Upper, Ward 2", 'The "Old" Town', '"', ""]),
        "jurisdiction_level": rng.choice(
            ["State", "State", "State", "state", "State ", "Country", None]
        ),
        "jurisdiction_name": _random_padded_value(rng, PLACES),
        "tax_amount": rng.choice([None, *map(Decimal, AMOUNTS)]),
    }


def _generate_tax_files(rng):
    def format_csv_field(value):
        text = "" if value is None else str(value)
        must_quote = "," in text or text.startswith('"')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else text
        )

    rows = []
    for file_id in range(12):
        columns = _random_columns(rng, TAX_REPORT_COLUMNS)
        header = ",".join(
            format_csv_field(_random_header_name(rng, name)) for name in columns
        )
        lines = []
        for _ in range(40 if file_id else 0):
            row = _generate_tax_row(rng)
            line = ",".join(format_csv_field(row.get(name)) for name in columns)
            lines.append(
                rng.choice(
                    [
                        *[line] * 12,
                        line[:-3],
                        line + ",",
                        '"' + line,
                        '"x"' + line,
                        "",
                        header,
                    ]
                )
            )
        rows += _build_numbered_lines(rng, {"file_id": file_id}, header, lines)
    return rows
