"""Test language identification on synthetic language mixtures and held-out documents."""

import numpy as np
import pytest

from settlebook import InputError
from settlebook.llm import language, queries
from tests.llm import corpus
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_key,
    make_documents_df,
    make_edge_case_documents_df,
    prose,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(seed, 400, lang), lang) for lang in SYLLABLES for seed in range(5)
    ]
    return language.train_language_model(
        make_edge_case_documents_df(spark, [*rows, (50, "1234", "digits")])
    )


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 50)) ** [[2], [3]]
    grid = np.linspace(0, 1, 1001)[:, None]
    grid_log_likelihoods = np.log(
        grid * likelihoods[0] + (1 - grid) * likelihoods[1]
    ).sum(axis=1)
    proportions, log_likelihood = language.estimate_proportions(
        likelihoods, np.array([50]), np.ones((2, 1)), iterations=200
    )
    assert (proportions[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_log_likelihoods.argmax(), 0], grid_log_likelihoods.max()), abs=1e-3
    )


def test_recovers_languages_and_proportions_of_mixed_text(spark, model):
    mixtures = [{"xb": 200}, {"xc": 140, "xa": 60}, {"xa": 100, "xb": 60, "xc": 40}]
    texts = [
        " ".join(prose(70, n_words, lang) for lang, n_words in mixture.items())
        for mixture in mixtures
    ]
    predictions = language.identify_languages(
        make_documents_df(spark, [*texts, f"{prose(71, 200)} schlung"]), model
    ).collect()
    for row, mixture in zip(predictions, [*mixtures, {"xa": 200}], strict=True):
        assert [entry.lang for entry in row.languages] == list(mixture)
        assert [200 * entry.proportion for entry in row.languages] == pytest.approx(
            list(mixture.values()), abs=3
        )
        assert (row.lang_pred, row.score) == (
            row.languages[0].lang,
            pytest.approx(row.languages[0].proportion),
        )


def test_handles_edge_case_rows_and_unknown_scripts(spark, model):
    rows = language.identify_languages(
        make_edge_case_documents_df(spark, ["совсем другой язык"]), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert rows[0].lang_pred in SYLLABLES
    assert rows[0].score < 0.1
    assert [(row.lang_pred, round(row.score, 3)) for row in rows[1:]] == [
        ("und", 0)
    ] * 3 + [("xa", 1)] * 4
    assert corpus.conflicting_columns_preserved(rows)
    assert language.identify_languages(make_documents_df(spark), model).collect() == []


def test_tie_resolves_to_first_language_with_half_score(spark):
    same_text_df = make_documents_df(spark, [(0, prose(1), "b"), (1, prose(1), "a")])
    row = language.identify_languages(
        same_text_df, language.train_language_model(same_text_df)
    ).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))
    with pytest.raises(InputError, match="over 1 values"):
        language.train_language_model(same_text_df, max_languages=1)


def test_language_is_undetermined_without_training_data(spark):
    predictions = collect_by_key(
        language.identify_languages(
            make_documents_df(spark, [prose(1)]),
            language.train_language_model(make_documents_df(spark)),
        )
    )
    assert (
        predictions[0].lang_pred,
        predictions[0].score,
        predictions[0].languages,
    ) == ("und", 0, [])


def test_holdout_predictions_match_language_labels(spark, sample_dir):
    predictions_df = queries.language_predictions(spark, sample_dir).filter("held_out")
    rows = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
