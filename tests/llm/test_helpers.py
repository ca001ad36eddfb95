"""Test tokenization, batching and connected components against pure-Python reference implementations."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from settlebook.llm import batches
from settlebook.llm.columns import sanitize_text
from settlebook.llm.components import find_component_roots, to_star_edges
from settlebook.llm.training import SampleBounds, fit_logistic, collect_labelled_sample
from settlebook.llm.words import split_words
from tests.llm.corpus import (
    make_documents_df,
    arrow_to_df,
    prose,
    find_connected_components,
)

property_test_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@property_test_settings
@given(st.lists(st.text("abÄ新7 \n.\0😀", max_size=12), min_size=1, max_size=5))
def test_words_are_split_per_text_and_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    words, word_counts = split_words(texts)
    tokens = [words[i] for i in range(len(words))]
    assert (tokens, word_counts.tolist()) == (
        sum(expected, []),
        [len(text_tokens) for text_tokens in expected],
    )
    assert (
        len(set(zip(tokens, words.hashes(), strict=True)))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_word_hash_is_independent_of_position_in_long_text():
    hashes = split_words([f"first {prose(0, 100_000)} first"])[0].hashes()
    assert hashes[0] == hashes[-1] == split_words(["First"])[0].hashes()[0]


def test_groups_are_never_split_across_batches(monkeypatch):
    monkeypatch.setattr(batches, "_BYTES_PER_CALL", 1)
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4]
    tables = batches._rebatch_by_group(
        iter(pa.table({"key": keys}).to_batches(2)), ["key"]
    )
    assert [table["key"].to_pylist() for table in tables] == [
        [1] * 5,
        [2],
        [3] * 3,
        [4],
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert (
        invalid_utf8_df.select(sanitize_text("text")).first()[0]
        == "a\N{REPLACEMENT CHARACTER}b"
    )


@property_test_settings
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_star_edges_map_each_node_to_its_component_minimum(edges):
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(
        zip(*to_star_edges(*np.array(edges, int).reshape(-1, 2).T), strict=True)
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


@pytest.mark.usefixtures("many_tasks")
def test_components_with_long_paths_and_hubs_are_merged_across_tasks(spark):
    path = Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((100, spoke) for spoke in range(101, 400)),
        (500, 501),
    ]
    edges_df = arrow_to_df(
        spark, pa.table({"node": [*map(max, edges)], "root": [*map(min, edges)]})
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, root) for node, root in sorted(components.items()) if node != root
    ]
    assert sorted(find_component_roots(edges_df).collect()) == expected


def test_labelled_sample_respects_bounds_without_truncating_and_skips_invalid_labels(
    spark,
):
    docs_df = make_documents_df(
        spark, [*(f"text {i:02}" for i in range(30)), "too long " * 50, (3, "text 03")]
    )
    labels_df = arrow_to_df(
        spark,
        pa.table(
            {"doc_id": [*range(31), 3, 99, None], "good": [7, None, *[0] * 29, 1, 1, 1]}
        ),
    )

    def collect_sample(bounds):
        return dict(
            zip(
                *collect_labelled_sample(
                    docs_df, labels_df, "good", bounds, "doc_id", "text"
                ),
                strict=True,
            )
        )

    assert collect_sample(SampleBounds(100, 400)) == {
        f"text {i:02}": i == 3 for i in range(2, 30)
    }
    assert len(collect_sample(SampleBounds(5, 400))) == 5
    assert len(collect_sample(SampleBounds(100, 25))) == 3


def test_logistic_regression_recovers_known_rates_and_returns_prior_for_empty_input():
    features = np.array([[1, 0]] * 1000 + [[1, 1]] * 1000, float)
    is_positive = np.r_[np.arange(1000) < 200, np.arange(1000) < 500]
    assert fit_logistic(features, is_positive, np.zeros(2), 1e-6) == pytest.approx(
        [-np.log(4), np.log(4)], abs=1e-4
    )
    assert fit_logistic(
        features[:0], is_positive[:0], np.array([1, 2]), 1.0
    ).tolist() == [1, 2]
