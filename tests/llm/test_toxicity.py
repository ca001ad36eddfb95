"""Tests for the Levenshtein automaton and for toxicity scoring on synthetic and held-out documents."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm import queries, toxicity
from settlebook.llm.levenshtein import LexiconAutomaton, edit_budget
from settlebook.llm.words import split_words
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_key,
    make_documents_df,
    make_edge_case_documents_df,
    prose,
)


def edit_distance(left, right):
    dp = [[i + j for j in range(len(right) + 1)] for i in range(len(left) + 1)]
    for i in range(1, len(left) + 1):
        for j in range(1, len(right) + 1):
            substitution_cost = dp[i - 1][j - 1] + (left[i - 1] != right[j - 1])
            dp[i][j] = min(dp[i - 1][j] + 1, dp[i][j - 1] + 1, substitution_cost)
            if i > 1 and j > 1 and left[i - 2 : i] == right[j - 2 : j][::-1]:
                dp[i][j] = min(dp[i][j], dp[i - 2][j - 2] + 1)
    return dp[-1][-1]


def make_labels_df(spark, values):
    return corpus.make_indexed_df(spark, "doc_id", "toxic", "int32", values)


@pytest.fixture(scope="module")
def seed_model(spark):
    return toxicity.train_toxicity(make_documents_df(spark), make_labels_df(spark, []))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.from_regex(r"[ab]{1,10}\*?", fullmatch=True), max_size=6),
    st.lists(st.text("abc", min_size=1, max_size=14)),
)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    def expected_matches(word):
        distances = {
            t: (
                (0 if word.startswith(t[:-1]) else 9)
                if t.endswith("*")
                else edit_distance(t, word)
            )
            for t in terms
        }
        return sorted(
            (term, distance)
            for term, distance in distances.items()
            if distance <= edit_budget(term)
        )

    matches_by_index = dict(
        LexiconAutomaton(list(terms)).find(split_words([" ".join(words)])[0])
    )
    assert [matches_by_index.get(i, []) for i in range(len(words))] == [
        expected_matches(word) for word in words
    ]


def test_flags_misspelled_insults_but_not_quotations(spark, seed_model):
    toxic_texts = [
        "You idiot.",
        "you IDOIT",
        "what a m0r*n",
        "stuupid 1d!ot",
        "don't be a moron, it's sad",
        '"Hi" jerk "x"',
    ]
    benign_texts = [
        'He was called an "idiot" once.',
        "The word moron is Greek.",
        "«Stupid», she wrote.",
        "A fine day.",
    ]
    rows_by_id = collect_by_key(
        toxicity.score_toxicity(
            make_documents_df(spark, toxic_texts + benign_texts), seed_model
        )
    )
    assert [
        row.text for _, row in sorted(rows_by_id.items()) if row.score >= 0.3
    ] == toxic_texts
    assert [hit[:4] for hit in rows_by_id[1].hits] == [(4, 9, "idiot", 1)]


def test_training_learns_terms_stems_and_benign_near_matches_and_counts_duplicates_once(
    spark,
):
    suffixes = ["er", "ers", "ing", "ish", "y", "oid", "ette"]
    toxic_texts = [f"{prose(n)} blorgle zarf{suffixes[n % 7]}" for n in range(14)]
    near_duplicates = [f"{prose(99, 400)} harmless blorgle {n}" for n in range(30)]
    benign_texts = [f"{prose(n)} closer" for n in range(100, 200)]
    texts = toxic_texts + near_duplicates + benign_texts
    labels_df = make_labels_df(spark, [int(text not in benign_texts) for text in texts])
    model = toxicity.train_toxicity(
        make_edge_case_documents_df(spark, texts), labels_df
    )
    assert set(model.terms) - set(toxicity.SEED_TERMS) == {"blorgle", "zarf*"}

    unseen_texts = [
        f"{prose(300)} {words}"
        for words in ("blorgel zarfish", "zarfest zarfdom", "closer closer harmless")
    ]
    scored_df = toxicity.score_toxicity(make_documents_df(spark, unseen_texts), model)
    assert [row.score >= 0.3 for row in scored_df.collect()] == [True, True, False]


def test_scoring_handles_edge_cases_and_does_not_truncate_long_text(spark, seed_model):
    rows = toxicity.score_toxicity(
        make_edge_case_documents_df(spark, [prose(1, 150_000) + " you idiot" * 30]),
        seed_model,
    ).collect()
    assert [row.score >= 0.3 for row in rows] == [True] + [False] * 7
    assert len({row.score for row in rows[1:]}) == 1
    assert corpus.conflicting_columns_preserved(rows)
    assert toxicity.score_toxicity(make_documents_df(spark), seed_model).collect() == []


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, large_sample_dir):
    positive_rates = corpus.compute_holdout_positive_rates(
        spark, queries.toxicity_scores, large_sample_dir, "toxic"
    )
    assert positive_rates[1] > 0.9
    assert positive_rates[0] < 0.01
