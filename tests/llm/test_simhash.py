"""Test SimHash clusters against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from settlebook.llm import queries, simhash
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents_df,
    prose,
    find_connected_components,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \v",
        "One",
        "É\tb",
        "a b c d",
        "a\N{NO-BREAK SPACE}b \x1c c\r\nD a a a a",
        prose(1, 30),
    ],
)
def test_fingerprint_is_strict_bitwise_majority_of_shingle_hashes(text, monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_PER_STEP", 7)
    assert simhash.fingerprint(text, 3) % 2**64 == reference_simhash(text)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        simhash.fingerprint(" Ab\n É ", 3)
        == spark.range(1).select(xxhash64(lit("ab É"))).first()[0]
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_every_pair_within_max_distance_satisfies_a_chain_and_one_of_its_refinements(
    max_distance,
):
    def satisfies(chain, diff_mask):
        return not diff_mask & chain.equal and all(
            (diff_mask & mask).bit_count() <= budget for mask, budget in chain.budgets
        )

    refinements = {
        chain: chain.refine(max_distance)
        for chain in simhash.Chain().refine(max_distance)
    }
    for flipped_bits in combinations(range(64), max_distance):
        diff_mask = sum(1 << bit for bit in flipped_bits)
        chain = next(chain for chain in refinements if satisfies(chain, diff_mask))
        assert any(satisfies(child, diff_mask) for child in refinements[chain])


def test_oversized_buckets_are_split_without_losing_edges(spark):
    rng = Random(3)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 7)))
        for _ in range(700)
    }
    fingerprints = dict(enumerate(fingerprints))
    fingerprints_df = corpus.arrow_to_df(
        spark,
        pa.table(
            {"fingerprint": list(fingerprints.values()), "node": list(fingerprints)}
        ),
    )
    edges_by_level = list(
        simhash._find_edges_by_level(fingerprints_df, max_distance=3, max_bucket=60)
    )
    expected = reference_clusters(fingerprints)
    assert len(edges_by_level) > 1
    assert (
        find_connected_components(
            fingerprints,
            [edge for edges_df in edges_by_level for edge in edges_df.collect()],
        )
        == expected
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in reference_clusters(fingerprints).items()
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_keeps_one_document_per_cluster_with_edge_case_rows(spark):
    text = prose(7, 3000)
    deduplicated_rows = simhash.drop_near_duplicates(
        make_edge_case_documents_df(
            spark, [text + " more", text.upper(), text, prose(8)]
        )
    ).collect()
    assert sorted(str(row.doc_id) for row in deduplicated_rows) == [
        "0",
        "3",
        "900",
        "902",
        "903",
        "904",
        "None",
    ]
    assert corpus.conflicting_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_clusters(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark)).collect() == []
