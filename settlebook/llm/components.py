"""Connected components of a document graph: each node is labelled with the smallest node ID in its component.

The passes alternate as in Kiveris et al., "Connected components in MapReduce and beyond" (SoCC 2014), except that
each task contracts all of its edges rather than those of a single node. Every pass is materialized to shared scratch
storage, which truncates the lineage and limits recomputation after an executor loss to one pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from settlebook.distributed.joins import lookup_join
from settlebook.llm.batches import Columns, map_groups
from settlebook.storage.scratch import materialize

EDGE_SCHEMA = "node long, root long"


def find_component_roots(links: DataFrame) -> DataFrame:
    """Reduce edges from a `node` to a smaller `root` to one row per node, with its smallest reachable root.

    The smallest node of each component has no row. `links` should be the output of `to_star_edges`, which emits at
    most one edge per node per call, so no node becomes a hot key. Skew on `root` is handled by `lookup_join`.
    """
    while True:
        links = materialize(
            map_groups(links, ["node"], _contract_edges, EDGE_SCHEMA), "links"
        )
        parents = links.groupBy("node").agg(
            F.min("root").alias("parent"), count("*").alias("roots")
        )
        parents = materialize(parents.withColumnRenamed("node", "root"), "roots")
        joined = lookup_join(links, parents, ["root"], is_measured=True)
        if (
            parents.filter(col("roots") > 1).isEmpty()
            and joined.filter(col("parent").isNotNull()).isEmpty()
        ):
            return links
        links = joined.select("node", coalesce("parent", "root").alias("root"))


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (grandparent := root[root])).any():
            root = grandparent
        left, right = root[left], root[right]
    is_non_root = nodes[root] != nodes
    return nodes[is_non_root], nodes[root[is_non_root]]


def _contract_edges(links: pa.Table, _: np.ndarray) -> Columns:
    node, root = to_star_edges(links["node"].to_numpy(), links["root"].to_numpy())
    return {"node": node, "root": root}
