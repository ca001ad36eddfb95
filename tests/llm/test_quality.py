"""Test hinge-loss solver convergence and quality scoring on synthetic low-quality text and held-out documents."""

from random import Random

import numpy as np
import pytest

from settlebook.llm import quality, queries
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, make_edge_case_documents_df, prose


def make_labels_df(spark, labels):
    return corpus.make_indexed_df(spark, "doc_id", "quality", "int32", labels)


def junk(seed, language="xa"):
    words = prose(seed, language=language).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join([Random(seed).choice(words)] * 60),
    ][seed % 3]


def test_log_count_ratios_match_hand_computed_example():
    feature_indices = [np.array([1, 2]), np.array([1]), np.array([2, 3])]
    ratios = quality.log_count_ratios(feature_indices, np.array([True, True, False]))
    assert np.exp(ratios[:5]) == pytest.approx(
        [1, 3 / 6 / (1 / 5), 2 / 6 / (2 / 5), 1 / 6 / (2 / 5), 1]
    )


def test_dual_coordinate_descent_minimises_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3)).astype(np.float32)
    labels = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=60))
    vectors = [(np.arange(3), point) for point in points]
    weights, bias = quality.dual_coordinate_descent(
        vectors, labels, cost=0.1, tolerance=0
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.1 * np.maximum(0, 1 - labels * (points @ params[:3] + params[3])).sum()
        )

    solution = np.r_[weights[:3], bias]
    assert (
        objective(solution)
        <= min(
            objective(solution + perturbation)
            for perturbation in rng.normal(0, 0.05, (2000, 4))
        )
        + 2e-3
    )


def test_hashed_features_are_independent_of_other_texts_in_batch():
    batch_features = quality.extract_hashed_features(["a b", "", "b b c", "c"])
    assert batch_features[1].size == 0
    assert (
        batch_features[2].tolist()
        == quality.extract_hashed_features(["b b c"])[0].tolist()
    )


def test_detects_low_quality_text_in_unseen_language_and_scores_edge_case_rows(spark):
    texts = [*map(prose, range(60)), *map(junk, range(30))]
    model = quality.train_quality_model(
        make_edge_case_documents_df(spark, texts),
        make_labels_df(spark, [1] * 60 + [0] * 30),
    )
    unseen_texts = [*(junk(seed, "xb") for seed in range(3)), prose(1, 60, "xb")]
    rows = quality.score_quality(
        make_edge_case_documents_df(spark, unseen_texts), model
    ).collect()
    assert [row.score >= 0.3 for row in rows[:4]] == [False, False, False, True]
    assert rows[4].margin == rows[5].margin == pytest.approx(model.bias)
    assert all(0.5 < row.score <= 1 for row in rows[7:])
    assert corpus.conflicting_columns_preserved(rows)


def test_score_defaults_to_one_half_without_labels(spark):
    model = quality.train_quality_model(
        make_documents_df(spark), make_labels_df(spark, [])
    )
    scored_df = quality.score_quality(make_documents_df(spark, [prose(1), None]), model)
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5]
    assert quality.score_quality(make_documents_df(spark), model).collect() == []


def test_holdout_predictions_match_quality_labels(spark, sample_dir):
    positive_rates = corpus.compute_holdout_positive_rates(
        spark, queries.quality_scores, sample_dir, "quality"
    )
    assert positive_rates[1] > 0.97
    assert positive_rates[0] < 0.1
