"""Graph algorithms whose iteration count grows only logarithmically with path length.

Each iteration is materialized to shared scratch storage, which truncates lineage and tolerates executor
loss. High-degree nodes are handled by pre-aggregation and `lookup_join`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from settlebook.distributed.joins import lookup_join
from settlebook.distributed.sizing import materialize_for_size_stats
from settlebook.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with its `component`, given edges as `left` and `right` columns.

    The label is an arbitrary node of the component. Nodes that have only self-loops are omitted.

    Each iteration merges every node into the neighbour with the smallest hash and rewrites the edges between
    the merged nodes, so the graph shrinks by a constant factor (Bögeholz, Brand and Todor, "In-database
    connected component analysis", ICDE 2020).
    """
    merge_maps: list[DataFrame] = []
    edges = _deduplicate_edges(edges)
    while not merge_maps or not edges.isEmpty():
        merge_maps.append(_choose_merge_targets(edges, seed=len(merge_maps)))
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "left", merge_maps[-1]), "right", merge_maps[-1])
        )

    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        labels = materialize_for_size_stats(_relabel(merge_map, "component", labels))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return materialize(
        normalized.filter(col("left") != col("right")).distinct(), "links"
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    left_hash, right_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("left", "right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"),
        when(left_hash <= right_hash, col("left"))
        .otherwise(col("right"))
        .alias("target"),
        least(left_hash, right_hash).alias("target_hash"),
    )
    min_hash_target = F.min(struct("target_hash", "target"))["target"]
    return materialize_for_size_stats(
        candidates.groupBy("node").agg(min_hash_target.alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("label"))
    labelled = lookup_join(df, lookup, [column], is_measured=True)
    return labelled.withColumn(column, coalesce("label", column)).select(df.columns)


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Follow the `next` pointers in `edges` from each `node` to a terminal node, one with no outgoing edge.

    Returns `node`, `end` and `hops`; the last two are null if the path leads into a cycle. Pointer jumping
    doubles the distance covered in each iteration. Only nodes with an incoming edge take part in the iterations.
    """
    paths = edges.select(
        "node", col("next").alias("end"), lit(1).cast("bigint").alias("hops")
    )
    paths = materialize(paths.withColumn("has_ended", lit(False)), "walks")
    inner_paths = paths.join(
        paths.select(col("end").alias("node")).distinct(), "node", "left_semi"
    )
    inner_paths = materialize(inner_paths, "walks")

    # A finite chain has a path of every remaining length, so if an iteration resolves none, only cycles are left.
    pending_count = inner_paths.count()
    previous_count = None
    while pending_count not in (0, previous_count):
        inner_paths = materialize(_extend(inner_paths, inner_paths), "walks")
        pending_count, previous_count = (
            inner_paths.filter(~col("has_ended")).count(),
            pending_count,
        )

    has_ended = col("has_ended")
    return _extend(paths, inner_paths).select(
        "node", *(when(has_ended, col(name)).alias(name) for name in ("end", "hops"))
    )


def _extend(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with the one in `next_paths` that starts at its end, or mark it as ended if there is none."""
    lookup = next_paths.select(
        col("node").alias("end"), struct("end", "hops", "has_ended").alias("onward")
    )
    return lookup_join(paths, lookup, ["end"], is_measured=True).select(
        "node",
        coalesce("onward.end", "end").alias("end"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.has_ended", lit(True)).alias("has_ended"),
    )
