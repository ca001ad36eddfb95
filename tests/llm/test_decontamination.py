"""Test benchmark leak detection against brute-force alignment of every item with every document."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark import RDD

from settlebook import InputError
from settlebook.llm import decontamination, queries
from settlebook.llm.decontamination import (
    MatchConfig,
    decontaminate,
    find_leaks,
    summarize_leaks,
)
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, make_edge_case_documents_df, prose


def make_benchmark_df(spark, texts):
    return corpus.make_indexed_df(spark, "item_id", "text", "string", texts)


def substring_edit_distance(item, text):
    """Return the minimum edit distance between `item` and any substring of `text`."""
    text_chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for item_char in item:
        dp_row = np.minimum(
            dp_row + 1, np.r_[len(item), dp_row[:-1] + (text_chars != item_char)]
        )
        dp_row = np.minimum.accumulate(dp_row - positions) + positions
    return dp_row.min()


def min_passage_edit_distance(item, text, min_length=50):
    """Return the fewest edits of any `item` passage of at least `min_length` within budget in `text`, or None."""
    min_length = min(min_length, len(item))
    distances = []
    text_chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    dp_rows = np.zeros((0, len(text) + 1), int)
    for item_char in item:
        dp_rows = np.vstack([np.zeros_like(positions), dp_rows])
        dp_rows = np.minimum(
            dp_rows + 1,
            np.c_[dp_rows[:, 0] + 1, dp_rows[:, :-1] + (text_chars != item_char)],
        )
        dp_rows = np.minimum.accumulate(dp_rows - positions, axis=1) + positions
        lengths = np.arange(1, len(dp_rows) + 1)
        edits = dp_rows.min(axis=1)
        distances += edits[
            (lengths >= min_length) & (edits <= MatchConfig().edit_budget(lengths))
        ].tolist()
    return min(distances, default=None)


def apply_random_edits(text, n_edits, rng):
    edit_type = rng.choice(["any", "insert", "delete"])
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        inserted, n_deleted = {"insert": ("z", 0), "delete": ("", 1)}.get(
            edit_type
        ) or rng.choice([("z", 0), ("", 1), ("z", 1)])
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


@pytest.mark.parametrize(("block_characters", "step"), [(10**6, 1 << 20), (500, 700)])
def test_finds_exactly_the_matches_within_edit_budget(
    spark, monkeypatch, block_characters, step
):
    monkeypatch.setattr(decontamination, "_POSITIONS_PER_STEP", step)
    rng = Random(5)

    def random_text(length):
        return "".join(rng.choices("abcd", k=length))

    def random_padding():
        return random_text(rng.choice([0, 120]))

    items = [random_text(length) for length in (24, 40, 79, 80, 120, 150, 199)] + [
        "ab" * 40
    ]
    texts = [
        random_padding()
        + apply_random_edits(item, len(item) // 10 + extra_edits, rng)
        + random_padding()
        for item in items
        for extra_edits in (-2, -1, 0, 0, 0, 1, 1, 2, 3)
    ]
    texts += [items[4][:60], items[4][60:]]
    pairs = list(product(enumerate(texts), enumerate(items)))
    distances = [
        (doc_id, item_id, substring_edit_distance(item, text))
        for (doc_id, text), (item_id, item) in pairs
    ]
    full_matches = {
        row[:2]
        for row in distances
        if row[2] <= MatchConfig().edit_budget(np.array(len(items[row[1]])))
    }
    distances = [
        (doc_id, item_id, min_passage_edit_distance(item, text))
        for (doc_id, text), (item_id, item) in pairs
    ]
    expected = [row for row in distances if row[2] is not None]

    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        block_characters=block_characters,
    )
    assert (
        sorted(leaks_df.groupBy("doc_id", "item_id").min("edits").collect()) == expected
    )
    assert full_matches < {row[:2] for row in expected}
    assert len(texts) / 3 < len(full_matches) < len(texts) - 10
    assert len({row[0] for row in expected}) < len(texts)


def test_verbatim_excerpts_are_located_at_every_offset(spark):
    rng = Random(6)
    items = ["".join(rng.choices("abcdefgh", k=length)) for length in (190, 390)]
    excerpts = [
        (item_id, item[offset : offset + length])
        for item_id, item in enumerate(items)
        for length in (44, 50, 100, 160)
        for offset in range(len(item) - length + 1)
    ]
    docs_df = make_documents_df(
        spark, ["z" * 20 + excerpt + "z" * 20 for _, excerpt in excerpts]
    )
    expected = [
        (doc_id, item_id, 20, 20 + len(text), 0)
        for doc_id, (item_id, text) in enumerate(excerpts)
        if len(text) >= 50
    ]
    assert (
        sorted(
            find_leaks(docs_df, make_benchmark_df(spark, items))
            .drop("text_hash")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("block_characters", [10**6, 100])
def test_edited_excerpts_match_iff_passage_is_within_edit_budget(
    spark, block_characters
):
    rng = Random(7)
    item = "".join(rng.choices("abcd", k=170))
    texts = []
    for offset in range(len(item) - 49):
        excerpt = item[offset : offset + rng.randint(50, 99)]
        texts.append(
            apply_random_edits(
                excerpt, len(excerpt) // 10 + rng.choice([0, 0, 1, 3]), rng
            )
        )
        # Editing every eighth character leaves only as many shared q-grams as the q-gram lemma guarantees.
        texts.append(
            "".join(
                "z" if i % 8 == 7 and i < 40 else item[offset + i] for i in range(50)
            )
        )
    distances = [
        (doc_id, min_passage_edit_distance(item, text))
        for doc_id, text in enumerate(texts)
    ]
    expected = [row for row in distances if row[1] is not None]

    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [item]),
        block_characters=block_characters,
    )
    assert sorted(leaks_df.groupBy("doc_id").min("edits").collect()) == expected
    assert len(texts) / 2 < len(expected) < len(texts) - 10


def test_reformatted_and_partial_leaks_are_located_in_original_text(spark):
    item = prose(1, 120)
    reformatted = "İİ... " + item.upper().replace(" ", ",\n ") + "!"
    texts = [reformatted, f"{prose(2)} {item[150:420]} {prose(3)}", prose(4, 500)]
    leaks = corpus.collect_by_key(
        find_leaks(make_documents_df(spark, texts), make_benchmark_df(spark, [item]))
    )
    assert set(leaks) == {0, 1}
    assert (leaks[0].start, leaks[0].end, leaks[0].edits) == (6, len(texts[0]) - 1, 0)


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = prose(1, 30, "xb")
    docs_df = make_edge_case_documents_df(
        spark, [f"{prose(2, 250_000)} {item}", (1, item), (1, item), (None, item)]
    )
    benchmark_df = make_benchmark_df(spark, [item, item, None, "", "ka ki"])
    contaminated_rows = (
        summarize_leaks(docs_df, find_leaks(docs_df, benchmark_df))
        .filter("contaminated")
        .collect()
    )
    assert sorted((str(row.doc_id), row.n_leaks) for row in contaminated_rows) == [
        ("0", 2),
        ("1", 2),
        ("1", 2),
        ("None", 2),
    ]
    clean_rows = decontaminate(docs_df, benchmark_df).collect()
    assert len(clean_rows) == len(corpus.make_edge_case_rows())
    assert corpus.conflicting_columns_preserved(clean_rows + contaminated_rows)


def test_benchmark_too_large_to_broadcast_gives_same_leaks_without_collecting(
    spark, monkeypatch
):
    texts = [prose(seed, 40, "xb") for seed in range(20)] + [
        "brü schl ung ach eit pf erz ört"
    ]
    rng = Random(8)
    leaked_texts = [
        f"{prose(i)} {apply_random_edits(text[i:], i % 8, rng)}! {prose(99, 40, 'xb')}"
        for i, text in enumerate(texts)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *leaked_texts,
            (50, texts[0]),
            (50, texts[0]),
            (None, texts[1]),
            (51, None),
            (52, ""),
        ],
    )
    benchmark_df = make_benchmark_df(spark, [*texts, texts[0], None, ""])
    expected = Counter(find_leaks(docs_df, benchmark_df).collect())

    original_collect = type(benchmark_df).collect
    collected_rows = []

    def collect_spy(df):
        rows = original_collect(df)
        collected_rows.extend(rows)
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(type(benchmark_df), "collect", collect_spy)
        patch.setattr(type(benchmark_df), "toLocalIterator", collect_spy)
        patch.setattr(RDD, "collect", lambda _: pytest.fail("the index was collected"))
        leaks_df = find_leaks(docs_df, benchmark_df, block_characters=2000)
    assert len(collected_rows) == 1
    assert Counter(leaks_df.collect()) == expected
    assert {row.doc_id for row in expected} >= {*range(20), 50, None}


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            make_documents_df(spark, [prose(1)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        decontaminate(
            make_documents_df(spark), make_benchmark_df(spark, [prose(1)])
        ).count()
        == 0
    )


def test_rejects_error_rate_too_high_for_qgram_lemma(spark):
    with pytest.raises(InputError, match="below 1 / q"):
        find_leaks(
            make_documents_df(spark),
            make_benchmark_df(spark, []),
            MatchConfig(error_rate=0.2),
        )


def test_flags_all_verbatim_sample_leaks_with_few_extra_matches(spark, sample_dir):
    items = [
        row.text for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert verbatim_ids <= flagged_ids
    assert 0 < len(flagged_ids) <= 1.2 * len(verbatim_ids)
