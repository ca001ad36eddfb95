"""Near-duplicate detection on embeddings, by cosine similarity within the leaves of a random-projection forest.

Three optimizations avoid generating all pairs of a large group. Identical vectors are deduplicated first. Vectors
within half the threshold angle of a common centroid are all linked by the triangle inequality, so they form a *clique*
whose pairs are counted but never compared. A leaf that is still too large is split into tiles that run as separate
tasks. Each tile returns link counts and spanning edges, at most one row per vector.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from settlebook.distributed.joins import lookup_join
from settlebook.llm.components import find_component_roots, to_star_edges
from settlebook.llm.projection_forest import ProjectionForest
from settlebook.storage.scratch import materialize
from settlebook.validation import InputError

_NO_CLIQUE = -1
_MAX_CLIQUES = 64
_MIN_SAMPLED_CLIQUE = 4
_VECTORS_PER_STEP = 2048
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    spill: float = 0.1,
    tile_size: int = 1024,
    sample_size: int = 2000,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `threshold` and label the connected components.

    A pair exactly at the threshold is found with probability at least `recall`, which rises for closer pairs. No
    pair below it is linked. Every vector is indexed; a sample of at most `sample_size` is used only to choose the
    tree depth and the clique centroids. A task compares two blocks of about `tile_size` vectors at a time.

    Returns one row per input row: the integer `key`, `n_links` (the number of directly linked rows), `component_id`
    (the smallest key in the component) and `kept` (whether the row has that key). Vectors that are null, empty or
    zero, or have a null or non-finite element, are never linked; nor are vectors of different dimensions. Duplicate
    rows count as separate copies. A row with a null key has no links or component and is kept. Other columns are
    ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and spill >= 0):
        raise InputError(
            "the threshold and the recall must lie between 0 and 1, and the spill cannot be negative"
        )
    rows = _validate_vectors(embeddings, key, vector)
    valid_df = rows.filter(col("vector").isNotNull())
    count = valid_df.count()
    sample = _sample_unit_vectors(valid_df, count, sample_size)
    centroids = _find_clique_centroids(sample, threshold)
    sampled_cliques = _assign_cliques(sample, centroids, threshold)
    cosines = (sample @ sample.T)[
        np.triu(_comparison_mask(sampled_cliques, sampled_cliques), 1)
    ]
    forest = ProjectionForest.plan(count, cosines, threshold, recall, spill, seed)

    @arrow_udf("clique int, leaves array<long>")
    def index_vectors(vectors: pa.Array) -> pa.Array:
        return _assign_cliques_and_leaves(vectors, forest, centroids, threshold)

    distinct_df = valid_df.groupBy(*_DIGEST_COLUMNS, "vector").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    indexed_df = distinct_df.withColumn("place", index_vectors("vector")).select(
        *distinct_df.columns, "place.*"
    )
    indexed_df = materialize(indexed_df, "vectors")

    joined_df = lookup_join(
        rows.drop("vector"),
        _link_similar_vectors(indexed_df, threshold, tile_size),
        _DIGEST_COLUMNS,
    )
    component = coalesce("component", "id")
    return joined_df.select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        col("id").eqNullSafe(component).alias("kept"),
    )


def _validate_vectors(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    """Set the vector to null in invalid rows and add a 128-bit digest of the vector to use as a join key."""
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    is_valid = (
        is_finite & exists(vector, lambda value: value != 0) & col(key).isNotNull()
    )
    rows = embeddings.select(
        col(key).cast("long").alias("id"), when(is_valid, col(vector)).alias("vector")
    )
    return rows.withColumns(
        {name: xxhash64(lit(name), "vector") for name in _DIGEST_COLUMNS}
    )


def _sample_unit_vectors(
    valid_df: DataFrame, count: int, sample_size: int
) -> np.ndarray:
    """Sample vectors by key hash and return those with the most common dimension, L2-normalized."""
    key_hash = xxhash64("id")
    sample_df = (
        valid_df.filter(pmod(key_hash, lit(max(count // sample_size, 1))) == 0)
        .orderBy(key_hash)
        .limit(sample_size)
    )
    vectors = sample_df.select("vector").toArrow()["vector"].combine_chunks()
    if not len(vectors):
        return np.empty((0, 0))
    dimensions = vectors.value_lengths().to_numpy()
    return _l2_normalize(vectors.filter(dimensions == np.bincount(dimensions).argmax()))


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    # Rescale first: squaring very large or very small elements would overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_clique_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the unit-length centroids of the largest clusters of similar vectors in the sample."""
    is_similar = sample @ sample.T >= threshold
    centroids = []
    while (
        len(centroids) < _MAX_CLIQUES
        and is_similar.sum(axis=1).max(initial=0) >= _MIN_SAMPLED_CLIQUE
    ):
        cluster = np.flatnonzero(is_similar[is_similar.sum(axis=1).argmax()])
        total = sample[cluster].sum(axis=0)
        centroids.append(total / np.linalg.norm(total))
        is_similar[:, cluster] = False
    return np.array(centroids).reshape(len(centroids), sample.shape[1])


def _assign_cliques(
    unit_vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of each vector's nearest centroid, or `_NO_CLIQUE` if not within half the threshold angle."""
    if not len(centroids) or centroids.shape[1] != unit_vectors.shape[1]:
        return np.full(len(unit_vectors), _NO_CLIQUE)
    cosines = unit_vectors @ centroids.T
    return np.where(
        cosines.max(axis=1) > math.sqrt((1 + threshold) / 2) + 1e-12,
        cosines.argmax(axis=1),
        _NO_CLIQUE,
    )


def _comparison_mask(left_cliques: np.ndarray, right_cliques: np.ndarray) -> np.ndarray:
    return (left_cliques[:, None] != right_cliques) | (right_cliques == _NO_CLIQUE)


def _assign_cliques_and_leaves(
    vectors: pa.Array, forest: ProjectionForest, centroids: np.ndarray, threshold: float
) -> pa.Array:
    """Return each vector's clique and all the forest leaves it is assigned to."""
    dimensions = vectors.value_lengths().to_numpy()
    cliques = np.empty(len(vectors), np.int32)
    assignments = [np.empty((2, 0), np.int64)]
    for dimension in np.unique(dimensions):
        same_dim_rows = np.flatnonzero(dimensions == dimension)
        for rows in np.array_split(
            same_dim_rows, math.ceil(len(same_dim_rows) / _VECTORS_PER_STEP)
        ):
            unit_vectors = _l2_normalize(vectors.take(rows))
            cliques[rows] = _assign_cliques(unit_vectors, centroids, threshold)
            members, leaves = forest.leaves(unit_vectors)
            assignments.append(np.stack([rows[members], leaves]))
    rows, leaves = np.hstack(assignments)
    order = np.argsort(rows)
    offsets = rows[order].searchsorted(np.arange(len(vectors) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [cliques, pa.ListArray.from_arrays(offsets, leaves[order])],
        ["clique", "leaves"],
    )


def _link_similar_vectors(
    indexed_df: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return `n_links` and `component` for each distinct vector, keyed by digest."""
    compare = partial(_compare_tile, threshold=threshold)
    tiles = _assign_tiles(indexed_df, tile_size).groupBy(
        "leaf", "left_block", "right_block"
    )
    tile_links = materialize(
        tiles.applyInArrow(
            lambda tile: compare(tile), "node long, root long, found long"
        ),
        "links",
    )

    members = indexed_df.filter(col("clique") != _NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("first"), F.sum("copies").alias("clique_size")
    )
    nodes = indexed_df.join(broadcast(cliques), "clique", "left")
    edges = (
        tile_links.select("node", "root")
        .union(nodes.select("node", "first"))
        .filter(col("root") < col("node"))
    )

    nodes = nodes.join(
        tile_links.groupBy("node").agg(F.sum("found").alias("found")), "node", "left"
    )
    return nodes.join(find_component_roots(edges), "node", "left").select(
        *_DIGEST_COLUMNS,
        (coalesce("clique_size", "copies") - 1 + coalesce("found", lit(0))).alias(
            "n_links"
        ),
        coalesce("root", "node").alias("component"),
    )


def _assign_tiles(indexed_df: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per vector and tile. A tile is a pair of blocks within a leaf; most leaves have one block.

    The largest clique of an oversized leaf gets its own blocks, which are paired only with the leaf's other blocks.
    """
    members = indexed_df.select(
        "node", "copies", "vector", "clique", "leaves", explode("leaves").alias("leaf")
    )
    clique_stats = when(col("clique") != _NO_CLIQUE, struct("count", "clique"))
    leaf_sizes = members.groupBy("leaf", "clique").count().groupBy("leaf")
    leaf_sizes = leaf_sizes.agg(
        F.sum("count").alias("size"), F.max(clique_stats).alias("core")
    )
    core_size = coalesce("core.count", lit(0))
    oversized_leaves = leaf_sizes.filter(col("size") > tile_size).select(
        "leaf",
        col("core.clique").alias("core"),
        ceil(core_size / tile_size).alias("core_blocks"),
        ceil((col("size") - core_size) / tile_size).alias("other_blocks"),
    )
    members = lookup_join(members, oversized_leaves, ["leaf"])

    other_blocks = coalesce("other_blocks", lit(1))
    core_blocks = coalesce("core_blocks", lit(0))
    in_core = col("clique") == col("core")
    node_hash = xxhash64("node")
    members = members.withColumns(
        {
            "block": when(
                in_core, other_blocks + pmod(node_hash, core_blocks)
            ).otherwise(pmod(node_hash, other_blocks)),
            "partners": when(in_core, other_blocks).otherwise(
                other_blocks + core_blocks
            ),
            "leaves": F.filter("leaves", lambda other_leaf: other_leaf < col("leaf")),
        }
    )
    paired = members.filter(col("partners") > 0)
    paired = paired.withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    return paired.select(
        *("leaf", "block", "node", "copies", "vector", "clique"),
        col("leaves").alias("earlier_leaves"),
        least("block", "partner").alias("left_block"),
        greatest("block", "partner").alias("right_block"),
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a link count and a spanning edge per linked vector. A pair is counted only in its first shared leaf."""
    block, nodes, copies, cliques = (
        tile[name].to_numpy() for name in ("block", "node", "copies", "clique")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    unit_vectors = _l2_normalize(tile["vector"])
    is_link = (
        unit_vectors[left] @ unit_vectors[right].T >= threshold
    ) & _comparison_mask(cliques[left], cliques[right])
    if tile["left_block"][0] == tile["right_block"][0]:
        is_link = np.triu(is_link, 1)

    left_mask = is_link.any(axis=1)
    right_mask = is_link.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    is_link = is_link[left_mask][:, right_mask]
    earlier_leaves = (
        tile["earlier_leaves"].take(np.concatenate([left, right])).combine_chunks()
    )
    leaves, columns = np.unique(
        earlier_leaves.flatten().to_numpy(), return_inverse=True
    )
    is_in_leaf = np.zeros((len(earlier_leaves), len(leaves)), np.float32)
    is_in_leaf[earlier_leaves.value_parent_indices().to_numpy(), columns] = 1
    is_link &= is_in_leaf[: len(left)] @ is_in_leaf[len(left) :].T == 0

    rows, columns = np.nonzero(is_link)
    edges = np.stack([left[rows], right[columns]])
    link_counts = np.bincount(
        edges.ravel(), weights=copies[edges[::-1].ravel()], minlength=len(nodes)
    ).astype(np.int64)
    roots = nodes.copy()
    linked_nodes, linked_roots = to_star_edges(*nodes[edges])
    node_order = np.argsort(nodes)
    roots[node_order[nodes.searchsorted(linked_nodes, sorter=node_order)]] = (
        linked_roots
    )
    return pa.table({"node": nodes, "root": roots, "found": link_counts}).filter(
        link_counts > 0
    )
