"""Test embedding near-duplicate edges and clusters against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from settlebook.llm import embedding_dedup, queries
from settlebook.llm.embedding_dedup import find_near_duplicate_vectors
from settlebook.llm.projection_forest import (
    ProjectionForest,
    split_collision_probability,
)
from tests.llm import corpus


def table(vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, "int64")
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_pairs_with_cosine(cosine, n_pairs, rng, dimension=32):
    base = normalize_rows(rng.normal(size=(n_pairs, dimension)))
    noise = rng.normal(size=(n_pairs, dimension))
    orthogonal = normalize_rows(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    ("cosine", "spill"), [(0.95, 0.1), (0.95, 0), (0, 0.1), (-0.5, 0.3)]
)
def test_split_collision_probability_matches_simulation(cosine, spill):
    left, right = (
        np.random.default_rng(0)
        .multivariate_normal([0, 0], [[1, cosine], [cosine, 1]], 400_000)
        .T
    )
    is_separated = (np.maximum(left, right) >= spill) & (
        np.minimum(left, right) < -spill
    )
    assert split_collision_probability(cosine, spill) == pytest.approx(
        1 - is_separated.mean(), abs=0.003
    )


def test_forest_planned_for_100m_vectors_meets_recall_at_threshold():
    rng = np.random.default_rng(1)
    forest = ProjectionForest.plan(
        10**8,
        rng.normal(0, 0.17, 10_000),
        threshold=0.95,
        recall=0.95,
        spill=0.1,
        seed=0,
    )
    left_leaves, right_leaves = (
        set(zip(*forest.leaves(vectors), strict=True))
        for vectors in make_pairs_with_cosine(0.95, 1000, rng)
    )
    assert forest.depth > 20
    assert len({row for row, _ in left_leaves & right_leaves}) >= 930


@pytest.mark.parametrize(
    ("tile_size", "sample_size"), [(1024, 2000), (48, 2000), (48, 2)]
)
def test_edges_and_clusters_match_brute_force(spark, tile_size, sample_size):
    rng = np.random.default_rng(2)

    def make_cluster(size, stddev):
        return normalize_rows(rng.normal(size=(1, 32))) + rng.normal(
            0, stddev, (size, 32)
        )

    angles = np.arange(12) * 0.3
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    parts = [
        make_cluster(150, 0.026),
        make_cluster(80, 0.04),
        chain,
        *make_pairs_with_cosine(0.951, 40, rng),
        *make_pairs_with_cosine(0.949, 40, rng),
    ]
    vectors = np.vstack(parts)
    vectors = rng.permutation(np.vstack([vectors, vectors[::9], 3 * vectors[::20]]))
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    clusters = corpus.find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, cluster_id, vec_id == cluster_id)
        for vec_id, cluster_id in clusters.items()
    ]

    options = {"recall": 0.99999, "tile_size": tile_size, "sample_size": sample_size}
    assert (
        sorted(
            find_near_duplicate_vectors(
                corpus.arrow_to_df(spark, table(vectors.tolist())), **options
            ).collect()
        )
        == expected
    )


def test_clique_dominating_a_leaf_is_compared_only_with_non_members(spark):
    columns = [
        "id AS node",
        "1 AS copies",
        "array(1d) AS vector",
        "if(id < 3, -1, 0) AS clique",
        "array(7L) AS leaves",
    ]
    tiles_df = embedding_dedup._assign_tiles(
        spark.range(10_003).selectExpr(*columns), tile_size=100
    )
    tile_sizes = [
        row["count"]
        for row in tiles_df.groupBy("left_block", "right_block").count().collect()
    ]
    assert sum(tile_sizes) == 10_000 + 3 * 101
    assert max(tile_sizes) < 150


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    valid_vectors = [
        [1e300, 0.0],
        [1e-300, -0.0],
        [1.0, 0.0, 0.0],
        [0.0, 1.0],
        [0.0, 1.0],
        [0.0, 1.0],
    ]
    vectors_df = corpus.with_conflicting_columns(
        spark, table(invalid_vectors + valid_vectors, [*range(12), 11, None])
    )
    assert sorted(
        find_near_duplicate_vectors(vectors_df).collect(),
        key=lambda row: (row.vec_id is None, row.vec_id),
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(8)),
        (8, 1, 8, True),
        (9, 1, 8, False),
        (10, 0, 10, True),
        *[(11, 1, 11, True)] * 2,
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert (
        find_near_duplicate_vectors(corpus.arrow_to_df(spark, table([]))).collect()
        == []
    )


def test_sample_vector_edge_counts_match_brute_force(spark, sample_dir):
    rows = sorted(queries.read_table(spark, sample_dir, "embeddings").collect())
    matrix = normalize_rows(np.array([row.embedding for row in rows]))
    actual = sorted(queries.embedding_groups(spark, sample_dir).collect())
    assert [row.n_links for row in actual] == (
        (matrix @ matrix.T >= 0.95).sum(axis=1) - 1
    ).tolist()
