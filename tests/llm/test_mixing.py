"""Test raking probabilities against a NumPy reference, sampled mixtures against targets, and keyword topic tagging."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from settlebook import InputError
from settlebook.llm.mixing import TemperedTarget, sample_mixture
from settlebook.llm.topics import tag_topics
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, make_edge_case_documents_df


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two topics and a dominant source that is skewed towards one language."""
    doc_id = col("doc_id")
    source = when(doc_id % 10 < 6, "hot").when(doc_id % 10 < 9, "mid")
    lang = when(
        (doc_id % 7 < 3) | ((source == "hot") & (doc_id % 7 < 4)), "xa"
    ).otherwise("xb")
    columns = {
        "source": source,
        "lang": lang,
        "topic": doc_id % 3 == 0,
        "n_tokens": doc_id % 11 + 1,
    }
    return spark.range(60_000, numPartitions=2).toDF("doc_id").withColumns(columns)


def test_probabilities_match_reference_raking_and_sample_meets_all_targets(
    skewed, capsys
):
    targets = {
        "source": {"hot": 5, "mid": 3, None: 2, "absent": 9},
        "lang": TemperedTarget(0),
        "topic": TemperedTarget(1),
    }
    sampled_df = sample_mixture(skewed, targets, fraction=0.3)
    sampled_df.explain()
    assert "Python" not in capsys.readouterr().out

    axes = [["hot", "mid", None], ["xa", "xb"], [False, True]]
    token_counts = np.zeros((3, 2, 2))
    for *values, n_tokens in skewed.groupBy(*targets).sum("n_tokens").collect():
        token_counts[tuple(map(list.index, axes, values))] = n_tokens
    target_marginals = [
        np.array([0.5, 0.3, 0.2]),
        np.array([0.5, 0.5]),
        token_counts.sum(axis=(0, 1)) / token_counts.sum(),
    ]
    fitted_counts = token_counts.copy()
    for _ in range(100):
        for axis, shares in enumerate(target_marginals):
            axis_view = np.moveaxis(fitted_counts, axis, -1)
            axis_view *= 0.3 * token_counts.sum() * shares / axis_view.sum(axis=(0, 1))

    sampled_counts = np.zeros_like(token_counts)
    for *values, probability, n_tokens in (
        sampled_df.groupBy(*targets, "probability").sum("n_tokens").collect()
    ):
        cell = tuple(map(list.index, axes, values))
        assert probability == pytest.approx(
            fitted_counts[cell] / token_counts[cell], rel=1e-3
        )
        sampled_counts[cell] = n_tokens
    for axis, shares in enumerate(target_marginals):
        assert np.moveaxis(sampled_counts, axis, -1).sum(axis=(0, 1)) == pytest.approx(
            0.3 * token_counts.sum() * shares, rel=0.04
        )


def test_undersized_stratum_is_fully_sampled_with_warning_and_unlisted_values_are_dropped(
    skewed, caplog
):
    rows = (
        sample_mixture(skewed, {"source": {"hot": 1, None: 1}})
        .select("source", "probability")
        .collect()
    )
    assert Counter(row.source for row in rows if row.probability == 1) == {None: 6_000}
    assert {row.source for row in rows} == {"hot", None}
    assert "is missed by 30.0% of the tokens" in caplog.text


def test_edge_case_rows_are_tagged_and_retained_when_fraction_is_one(spark):
    texts = ["The COURT upheld the License; see the code.", "one team, one market"]
    rows = sample_mixture(
        tag_topics(make_edge_case_documents_df(spark, texts)),
        {"topic": TemperedTarget(1)},
        fraction=1,
    ).collect()
    assert sorted((row.n_tokens, row.topic) for row in rows) == [
        *[(0, "general")] * 2,
        (1, "general"),
        (4, "business"),
        (8, "law"),
        *[(60, "general")] * 3,
        (150_000, "general"),
    ]
    assert corpus.conflicting_columns_preserved(rows)


def test_empty_input_returns_empty_sample_and_invalid_targets_are_rejected(spark):
    empty_df = tag_topics(make_documents_df(spark))
    assert sample_mixture(empty_df, {"source": TemperedTarget(0.5)}).collect() == []
    with pytest.raises(InputError, match="not negative"):
        sample_mixture(empty_df, {"source": {"a": -1}})
