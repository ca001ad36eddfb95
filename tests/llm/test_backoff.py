"""Test Stupid Backoff scores against the reference SQL and a hand-computed example."""

import math

import duckdb
import numpy as np
import pytest

from settlebook.llm import backoff, queries, sql
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_key,
    make_documents_df,
    make_edge_case_documents_df,
    prose,
)


def assert_matches_sql(scores_df, documents_table):
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", documents_table)
            .sql(sql.BACKOFF_SCORES)
            .fetchall()
        )
    np.testing.assert_allclose(
        np.array(sorted(scores_df.collect()), float),
        np.array(sorted(expected), float),
        rtol=1e-9,
    )


def test_scores_match_hand_computed_example(spark):
    row = collect_by_key(
        backoff.score_documents(
            make_documents_df(spark, ["A b c x b", "a b c", "a, b d!", "c"])
        )
    )[0]
    word_scores = [2 / 7, 2 / 2, 1 / 2, 0.4**3 / 8, 0.4**2 * 2 / 7]
    assert (row.n_words, row.n_backoffs) == (5, 2)
    assert row.log_score == pytest.approx(math.log(math.prod(word_scores)))
    assert row.perplexity == pytest.approx(math.prod(word_scores) ** -0.2)


def test_sample_document_scores_match_sql(spark, sample_dir):
    documents_table = queries.read_table(spark, sample_dir, "documents").toArrow()
    assert_matches_sql(queries.backoff_scores(spark, sample_dir), documents_table)


@pytest.mark.parametrize("max_fanout", [4096, 3])
def test_scores_are_unaffected_by_block_size_fanout_and_ngram_skew(spark, max_fanout):
    texts = [
        *(prose(seed, seed % 40) for seed in range(80)),
        *["ka ki " * 30] * 40,
        None,
        "",
        "?!",
        "lonely",
    ]
    scores_df = backoff.score_documents(
        make_documents_df(spark, texts), block_bytes=1_000, max_fanout=max_fanout
    )
    assert_matches_sql(scores_df, corpus.make_arrow_documents(texts))


def test_edge_case_rows_are_scored_and_duplicates_need_no_backoff(spark):
    rows = sorted(
        backoff.score_documents(make_edge_case_documents_df(spark)).collect(),
        key=lambda row: str(row.doc_id),
    )
    assert [row.n_words for row in rows] == [0, 0, 1, 150_000, 60, 60, 60]
    assert [(row.log_score, row.perplexity) for row in rows[:2]] == [(0, None)] * 2
    assert rows[4] == rows[5]
    assert rows[4].n_backoffs == 0 < rows[6].n_backoffs


def test_empty_input_returns_no_scores(spark):
    assert backoff.score_documents(make_documents_df(spark)).collect() == []
