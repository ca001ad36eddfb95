"""Test reading raw report files and sheets from directories. The malformed lines are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, substring_index

from settlebook import CA, US, InputError
from settlebook.controls.settlements import run_file_preflight
from settlebook.operators.lookups import clean_sku_mapping, resolve_order_locations
from settlebook.plans import file_close, guard, ingest, ledger_merge
from settlebook.queries import sql
from settlebook.queries.inputs import QueryInputs
from settlebook.schemas import REPORT_COLUMNS
from settlebook.session import session_settings
from settlebook.sources import settlement_files, tax_files
from settlebook.sources.sheets import read_sheet
from tests.awkward import BYTE_ORDER_MARK
from tests.builders import (
    SETTLEMENT_HEADER,
    make_summary_row,
    make_file_lines_df,
    make_df,
    make_posting,
    make_settlement_lines,
    settlement_line,
    write_file,
)
from tests.comparison import (
    assert_matches_sql,
    connect_duckdb,
    source_file_name,
    collect_sorted_rows,
)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    write_file(tmp_path / "report-7.txt", lines)
    write_file(tmp_path / "deeper" / "report 12.txt", ["carriage\rreturn"])
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = collect_sorted_rows(
            tax_files.read_lines(spark, str(tmp_path)),
            source_file_name(),
            "line_no",
            "raw_line",
        )
    numbered_lines = [
        ("report-7.txt", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    assert actual == [("report%2012.txt", 1, "carriage\rreturn"), *numbered_lines]


def test_file_ids_are_unique_and_stable_across_reads(spark, tmp_path):
    for name in ("a/5.txt", "b/5.txt", "b/copy of 5.txt", "final.txt"):
        write_file(tmp_path / name, [name])
    file_ids = dict(
        collect_sorted_rows(
            tax_files.read_lines(spark, str(tmp_path)), "raw_line", "file_id"
        )
    )
    assert len(set(file_ids.values())) == 4
    assert collect_sorted_rows(
        tax_files.read_lines(spark, str(tmp_path / "a")), "file_id"
    ) == [(file_ids["a/5.txt"],)]


def test_tax_files_sort_by_filename_numbers_of_any_length(spark, tmp_path):
    timestamped_names = [
        f"tax_20250{month}01_20250{month}28_120000" for month in range(1, 5)
    ]
    names = [
        "without number",
        "z 9",
        "report 010",
        "2025-9-30",
        "2025-10-1",
        *timestamped_names,
    ]
    for name in names:
        lines = ["order_id,jurisdiction_level,jurisdiction_name", f"O1,State,{name}"]
        write_file(tmp_path / "in" / f"{name}.csv", lines)
    store = ingest.load_tax_files(
        tax_files.read_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    states_df = ingest.read_state_rows(store)
    assert [
        row.jurisdiction_name for row in states_df.orderBy("row_seq").collect()
    ] == names
    assert collect_sorted_rows(resolve_order_locations(states_df)) == [
        ("O1", names[-1])
    ]


def test_highest_numbered_file_is_treated_as_latest(spark, tmp_path):
    for file_number in range(5, 13):
        write_file(
            tmp_path / "in" / f"{file_number}.txt",
            make_settlement_lines(make_posting(amount=str(file_number))),
        )
    lines_df = settlement_files.read_lines(spark, str(tmp_path / "in"), [US])
    ledger_df = settlement_files.select_ledger_rows(
        settlement_files.parse_lines(lines_df)
    )
    assert collect_sorted_rows(
        ledger_merge.initialize_ledger(ledger_df, str(tmp_path / "out")).read("ledger"),
        "amount",
    ) == [(12,)]
    assert collect_sorted_rows(
        ledger_merge.merge_files(lines_df, str(tmp_path / "out")).read("ledger"),
        "amount",
    ) == [(12,)]


def test_empty_file_logs_warning(spark, tmp_path, caplog):
    write_file(tmp_path / "1.txt", [])
    write_file(tmp_path / "2.txt", make_settlement_lines())
    assert settlement_files.read_lines(spark, str(tmp_path)).count() == 1
    assert "1 of the files" in caplog.text


def test_load_resolves_columns_by_name_and_separates_postings_summaries_and_rejects(
    spark, tmp_path
):
    reordered_columns = ["note", *reversed(REPORT_COLUMNS)]
    rows = [
        make_posting(day="2025-04-03", country="CA", units="2.0"),
        make_summary_row("20.00"),
        make_posting(day="soon", sku='24" "x'),
    ]
    header = BYTE_ORDER_MARK + "\t".join(
        name.replace("_", " ").title() for name in reordered_columns
    )
    lines = [
        header,
        *(settlement_line(row, reordered_columns) for row in rows),
        "",
        "cut\tshort",
    ]
    write_file(
        tmp_path / "in" / "country=CA" / "store_code=maple leaf" / "9.txt",
        lines,
        ending="\r\n",
    )

    store = ingest.load_settlement_files(
        settlement_files.read_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )

    ledger_df = ingest.read_ledger(store)
    assert collect_sorted_rows(
        ledger_df, "line_no", "store_code", "sku", "quantity_purchased", "posting_day"
    ) == [
        (2, "maple leaf", "A", 2, date(2025, 4, 3)),
        (4, "maple leaf", '24" "x', 1, None),
    ]
    assert collect_sorted_rows(
        ingest.read_summary_rows(store), "line_no", "total_amount"
    ) == [(3, 20)]
    ((_, path, *reject),) = collect_sorted_rows(ingest.read_rejects(store))
    assert reject == [6, "field_count", None, "cut\tshort\r"]
    assert path.endswith("/9.txt")
    assert list(
        tmp_path.glob(
            "out/*/*/record_type=posting/country=CA/month_key=202504/*.parquet"
        )
    )


def test_preflight_reports_first_failed_check_per_file(spark):
    files = {
        1: make_settlement_lines(
            make_summary_row("20.00"), make_posting(), make_posting()
        ),
        2: make_settlement_lines(
            make_summary_row("20.00"), make_posting(), make_posting(amount="10.005")
        ),
        3: make_settlement_lines(make_posting()),
        4: make_settlement_lines(make_summary_row("0")),
        5: make_settlement_lines(),
        6: [SETTLEMENT_HEADER.replace("\tsku", ""), settlement_line(make_posting())],
    }
    checks_df = run_file_preflight(
        settlement_files.parse_lines(make_file_lines_df(spark, files))
    )
    assert collect_sorted_rows(
        checks_df, "file_id", "status", "good_lines", "bad_lines"
    ) == [
        (1, "ok", 3, 0),
        (2, "unbalanced", 2, 1),
        (3, "no_total", 1, 0),
        (4, "no_dates", 1, 0),
        (5, "no_dates", 0, 0),
        (6, "refused", 0, 1),
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"é', max_size=4), min_size=1, max_size=4), min_size=50
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    records = [*records, ['long "text", ' * 20_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields_df = make_df(spark, line=buffer.getvalue().splitlines()).select(
        tax_files.split_fields(col("line"))
    )
    assert [row[0] for row in fields_df.collect()] == records


def test_tax_load_preserves_unknown_columns_and_reports_rejects(
    spark, tmp_path, caplog
):
    header = " Order ID,Jurisdiction_Level,Jurisdiction_Name,Export Flag"
    write_file(
        tmp_path / "in" / "1.csv",
        [
            header,
            'O1,State,"Ontario",Y',
            "O1,Country,Canada,",
            'O2,State,"open,N',
            "O3,State",
        ],
    )
    write_file(tmp_path / "in" / "2.csv", ["Jurisdiction_Level", "State"])

    store = ingest.load_tax_files(
        tax_files.read_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )

    states_df = ingest.read_state_rows(store).drop("file_id", "line_no", "row_seq")
    assert [row.asDict() for row in states_df.collect()] == [
        {
            "order_id": "O1",
            "jurisdiction_level": "State",
            "jurisdiction_name": "Ontario",
            "export_flag": "Y",
        }
    ]
    assert collect_sorted_rows(
        ingest.read_tax_rejects(store),
        source_file_name(),
        "line_no",
        "reason",
        "detail",
    ) == [
        ("1.csv", 4, "bad_quotes", None),
        ("1.csv", 5, "field_count", None),
        ("2.csv", 1, "missing_columns", "jurisdiction_name,order_id"),
    ]
    assert store.notes["tax_rows"] == {"read": 5, "kept": 1, "rejected": 4}
    assert "set aside" in caplog.text


def test_tax_load_warns_when_no_state_rows_are_found(spark, tmp_path, caplog):
    path = write_file(
        tmp_path / "1.csv",
        ["Order_ID,Jurisdiction_Level,Jurisdiction_Name", "O1,STATE,Ontario"],
    )
    ingest.load_tax_files(tax_files.read_lines(spark, path), str(tmp_path / "out"))
    assert "no State row" in caplog.text


def test_close_from_folders_matches_sql_over_line_tables(spark, sample_dir, tmp_path):
    with connect_duckdb(sample_dir) as connection:
        files = connection.sql("""
            SELECT format('settlements/country={}/{}.txt', country, file_id), list(raw_line ORDER BY line_no)
            FROM settlement_file_lines GROUP BY ALL
            UNION ALL SELECT format('tax/{}.csv', file_id), list(raw_line ORDER BY line_no)
            FROM tax_file_lines GROUP BY ALL
            """).fetchall()
    for name, lines in files:
        write_file(tmp_path / name, lines)

    input_dirs = (str(tmp_path / "settlements"), str(tmp_path / "tax"))
    store = file_close.close_folders(
        spark,
        *input_dirs,
        QueryInputs(spark, sample_dir).lookups(),
        str(tmp_path / "out"),
    )

    assert_matches_sql(
        store.read("order_import"), sql.load_definition("close_from_files"), sample_dir
    )
    file_number = substring_index(source_file_name(), ".", 1).cast("bigint")
    checks_df = (
        store.read(guard.FILE_CHECKS)
        .withColumn("file_id", file_number)
        .drop("source_file")
    )
    assert_matches_sql(
        checks_df, sql.load_definition("settlement_file_preflight"), sample_dir
    )
    assert_matches_sql(
        ingest.read_rejects(store)
        .withColumn("file_id", file_number)
        .drop("raw_line", "source_file"),
        f"SELECT * EXCLUDE (raw_line) FROM ({sql.load_definition('settlement_file_rejects')})",
        sample_dir,
    )


def test_single_profile_sets_default_country_for_unpartitioned_files(spark, tmp_path):
    path = write_file(tmp_path / "1.txt", make_settlement_lines())
    assert collect_sorted_rows(
        settlement_files.read_lines(spark, path, [CA]), "store_code", "country"
    ) == [("", "CA")]


def test_csv_sheet_preserves_row_order_and_leading_zeros(spark, tmp_path):
    header = BYTE_ORDER_MARK + "Channel_SKU,sku_backup,note v1.2"
    lines = [header, '00123,OLD,"two\nlines, ""quoted"""', "B,,", "00123,007,"]
    sheet_df = read_sheet(
        spark, write_file(tmp_path / "mapping.csv", lines, ending="\r\n")
    )
    assert collect_sorted_rows(clean_sku_mapping(sheet_df)) == [
        ("00123", "007", 4),
        ("B", "", 3),
    ]


def test_parquet_sheet_requires_row_seq_column(spark, tmp_path):
    make_df(spark, channel_sku=["A"], sku_backup=["MA"]).write.parquet(
        str(tmp_path / "sheet")
    )
    with pytest.raises(InputError, match="row_seq"):
        read_sheet(spark, str(tmp_path / "sheet"))
