"""Test boilerplate removal against exact distinct-site counts."""

from collections import Counter

import duckdb
from pyspark.sql.functions import lit

from settlebook.llm import queries, sql
from settlebook.llm.line_dedup import find_boilerplate_lines, remove_boilerplate
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, make_edge_case_documents_df


def test_sample_boilerplate_removal_matches_sql(spark, large_sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql.TEXTS_WITHOUT_BOILERPLATE).fetchall()
    assert sorted(
        queries.texts_without_boilerplate(spark, large_sample_dir).collect()
    ) == sorted(expected)


def test_low_precision_sketch_falls_back_to_exact_counts_near_threshold(spark):
    site_counts = [3, *range(90, 110), 1000]
    rows = [
        (0, f"line {n_sites}", None, f"site {n_sites}-{site}")
        for n_sites in site_counts
        for site in range(n_sites)
    ]
    boilerplate_rows = find_boilerplate_lines(
        make_documents_df(spark, rows * 2), min_sites=100, precision=7
    ).collect()
    assert sorted(row.n_sites for row in boilerplate_rows if row.is_exact) == list(
        range(100, 110)
    )
    assert [
        700 < row.n_sites < 1300 for row in boilerplate_rows if not row.is_exact
    ] == [True]


def test_removes_only_cross_site_lines_and_handles_edge_case_rows(spark):
    long_text = "\n".join(f"own {i}\nshared" for i in range(50_000))
    rows = [
        (0, "shared\n\nlocal\nlocal", None, "a"),
        (0, "local\n shared\r\n", None, "a"),
        (1, "shared", None, "b"),
        (None, "local\nshared\n\n", None, None),
        (2, long_text, None, "b"),
    ]
    cleaned_rows = remove_boilerplate(
        make_edge_case_documents_df(spark, rows).withColumn("n_lines", lit("old")),
        min_sites=2,
    ).collect()
    assert {
        row.text: (row.n_lines, row.n_removed) for row in cleaned_rows if row.n_removed
    } == {
        "\nlocal\nlocal": (4, 1),
        "local\n": (3, 1),
        "": (1, 1),
        "local\n\n": (4, 1),
        long_text.replace("\nshared", ""): (100_000, 50_000),
    }
    assert Counter(row.text for row in cleaned_rows if not row.n_removed) == Counter(
        row[1] for row in corpus.make_edge_case_rows()
    )
    assert corpus.conflicting_columns_preserved(cleaned_rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents_df(spark)).collect() == []
