"""End-to-end CLI tests, from raw input files to exported reports."""

import json
from pathlib import Path

import pytest

from settlebook.cli import main
from settlebook.plans.file_close import close_per_file
from settlebook.queries.registry import get_all_queries
from settlebook.storage.store import Store
from tests.builders import (
    make_summary_row,
    ledger,
    make_posting,
    make_settlement_lines,
    make_simple_lookups,
    write_file,
)

pytestmark = pytest.mark.usefixtures("spark")

COST_HEADER = ",".join(f"column {i}" for i in range(1, 12))
TAX_LINES = [
    "Order ID,Jurisdiction Level,Jurisdiction Name,Line No,v1.2",
    'O1,State,Ontario,007," a,b"',
]


@pytest.fixture
def sheets(tmp_path):
    costs_path = write_file(tmp_path / "costs.csv", [COST_HEADER, "MA,,,,,,,,,,2.5"])
    mapping_path = write_file(
        tmp_path / "mapping.csv", ["channel_sku,sku_backup", "A,MA"]
    )
    return [
        "--sku-mapping",
        mapping_path,
        "--landed-costs",
        costs_path,
        "--fallback-costs",
        costs_path,
    ]


@pytest.fixture
def settlements(tmp_path):
    rows = [
        make_summary_row("15.00"),
        make_posting(country="CA", units=2),
        make_posting("Shipping:ItemPrice", "5.00", country="CA"),
    ]
    write_file(
        tmp_path / "settlements" / "country=CA" / "payout-17.txt",
        make_settlement_lines(*rows),
    )
    return ["--settlements", str(tmp_path / "settlements")]


def test_close_from_raw_files_and_export_order_import_partitioned_by_month(
    tmp_path, sheets, settlements, capsys
):
    tax_path = write_file(tmp_path / "tax.csv", TAX_LINES)
    output_dir = str(tmp_path / "books")

    assert (
        main(
            [
                "close",
                "--profile",
                "CA",
                *settlements,
                "--tax-files",
                tax_path,
                *sheets,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert "tax_report_filter" in capsys.readouterr().out
    assert (
        main(
            [
                "show",
                output_dir,
                "order_import",
                "--export",
                str(tmp_path / "export"),
                "--by-month",
            ]
        )
        == 0
    )

    (csv_path,) = tmp_path.glob("export/month_key=202501/*.csv")
    assert csv_path.read_text().splitlines() == [
        "master_sku,tax_code,is_shipping_line,total_qty,total_amount,product_rate,product_cost,total_cost",
        "MA,HST ON,false,2,10.00,5.00,2.500000,5.000000",
        "Shipping,HST ON,true,1,5.00,5.00,0.000000,0.000000",
    ]

    assert (
        main(
            [
                "show",
                output_dir,
                "tax_report_filter",
                "--export",
                str(tmp_path / "filtered"),
            ]
        )
        == 0
    )
    assert (
        main(["tax", "--tax-files", tax_path, "--output", str(tmp_path / "direct")])
        == 0
    )
    for export_dir in ("filtered", "direct"):
        (csv_path,) = tmp_path.glob(f"{export_dir}/*.csv")
        assert [
            line.split(",", 1)[1] for line in csv_path.read_text().splitlines()
        ] == [
            "line_no,order_id,jurisdiction_level,jurisdiction_name,line_no_,v1.2",
            '2,O1,State,Ontario,007," a,b"',
        ]


def test_update_applies_late_arriving_file_and_mapping_corrections(
    tmp_path, sheets, settlements, capsys
):
    common_args = ["--profile", "CA", *sheets, "--output", str(tmp_path / "books")]
    tax_args = ["--tax-report", write_file(tmp_path / "tax.csv", TAX_LINES)]
    late_file_args = [
        "--settlements",
        write_file(
            tmp_path / "late.txt", make_settlement_lines(make_posting(country="CA"))
        ),
    ]
    corrections_path = write_file(
        tmp_path / "corrections.csv", ["channel_sku,sku_backup", "A,NEW"]
    )
    assert main(["close", *common_args, *tax_args, *settlements]) == 0

    assert main(["update", *common_args, *late_file_args]) == 2
    assert "closed with a tax report" in capsys.readouterr().err
    assert (
        main(
            [
                "update",
                *common_args,
                *tax_args,
                *late_file_args,
                "--corrections",
                corrections_path,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|MA|HSTON|false|removed|-2|-10.00|" in stdout
    assert "|NEW|HSTON|false|added|3|20.00|" in stdout


def test_unbalanced_file_fails_check_and_aborts_import_with_stop_policy(
    tmp_path, sheets, settlements, capsys
):
    unbalanced_lines = make_settlement_lines(
        make_summary_row("1"), make_posting(country="CA")
    )
    write_file(tmp_path / "settlements" / "country=CA" / "18.txt", unbalanced_lines)
    assert main(["check", *settlements]) == 1
    assert "18.txt (unbalanced)" in capsys.readouterr().err
    assert (
        main(
            [
                "import",
                *settlements,
                *sheets,
                "--policy",
                "stop",
                "--output",
                str(tmp_path / "books"),
            ]
        )
        == 1
    )
    assert "18.txt (unbalanced)" in capsys.readouterr().err


def test_close_from_ledger_applies_date_range_and_tolerates_missing_tax_report(
    spark, tmp_path, sheets, caplog
):
    ledger_df = ledger(
        spark,
        make_posting(day="2025-01-31", country="CA"),
        make_posting(day="2025-02-01", country="CA"),
    )
    ledger_df.write.parquet(str(tmp_path / "ledger"))
    input_args = [
        "--ledger",
        str(tmp_path / "ledger"),
        "--tax-report",
        str(tmp_path / "missing.csv"),
        *sheets,
    ]

    assert (
        main(
            [
                "close",
                "--profile",
                "CA",
                *input_args,
                "--start",
                "2025-02-01",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )

    assert "the tax report cannot be read" in caplog.text
    assert Store(spark, str(tmp_path / "out")).months("order_import") == ["202502"]


def test_import_loads_profile_from_json_file(tmp_path, sheets, settlements, capsys):
    profile_path = write_file(
        tmp_path / "profile.json",
        [json.dumps({"based_on": "CA", "measures": {"shipping": []}})],
    )
    assert (
        main(
            [
                "import",
                *settlements,
                "--profile",
                profile_path,
                *sheets,
                "--output",
                str(tmp_path / "books"),
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "|MA " in stdout
    assert "|Shipping" not in stdout


def test_check_prints_status_per_file(settlements, capsys):
    assert main(["check", *settlements]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|ok|" in stdout
    assert "payout-17.txt" in stdout


def test_quantities_writes_parquet_from_raw_files(spark, tmp_path, settlements):
    assert (
        main(
            [
                "quantities",
                "--profile",
                "CA",
                *settlements,
                "--output",
                str(tmp_path / "units"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "units")).collect() == [
        ("O1", "S1", "A", 2)
    ]


def test_watch_once_ingests_existing_files(tmp_path, settlements, capsys):
    assert (
        main(["watch", *settlements, "--output", str(tmp_path / "ledger"), "--once"])
        == 0
    )
    assert main(["show", str(tmp_path / "ledger"), "settlement_lines"]) == 0
    assert "2025-01-15" in capsys.readouterr().out


def test_show_prints_only_latest_version_of_updated_row(spark, tmp_path, capsys):
    for amount in ("11.11", "22.22"):
        close_per_file(
            ledger(spark, make_posting(amount=amount)),
            make_simple_lookups(spark),
            str(tmp_path),
        )
    assert main(["show", str(tmp_path), "file_imports"]) == 0
    stdout = capsys.readouterr().out
    assert "22.22" in stdout
    assert "11.11" not in stdout


def test_queries_can_be_listed_and_run(sample_dir, capsys):
    assert main(["queries"]) == 0
    assert "posting_date_bounds" in capsys.readouterr().out
    assert main(["query", "posting_date_bounds", sample_dir]) == 0
    assert "min_date" in capsys.readouterr().out


def test_docs_list_every_query_with_its_docstring():
    docs_text = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert [
        name
        for name, query in get_all_queries().items()
        if f"| `{name}` | {query.__doc__} |" not in docs_text
    ] == []


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    tmp_path, sheets, settlements, capsys
):
    invalid_cost_args = [
        "--landed-costs",
        write_file(tmp_path / "narrow.csv", ["sku,cost", "MA,1"]),
    ]
    assert (
        main(
            [
                "close",
                "--profile",
                "CA",
                *settlements,
                *sheets,
                *invalid_cost_args,
                "--output",
                str(tmp_path / "books"),
            ]
        )
        == 2
    )
    assert "the landed cost sheet has 2 columns" in capsys.readouterr().err
    assert not (tmp_path / "books").exists()
