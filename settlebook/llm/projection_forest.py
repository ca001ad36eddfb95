"""A forest of random-projection spill trees that assigns vectors with high cosine similarity to the same leaves.

Each node splits on its own random hyperplane through the origin, and vectors close to the plane go to both children
(Liu, Moore, Gray and Yang, "An investigation of practical approximate nearest neighbor algorithms", 2004).
The probability that a split separates two vectors depends only on their angle, not on the other vectors, so the
number of trees needed for a target recall can be computed. Hyperplanes are derived from a seed, so no tree is stored.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from settlebook.llm.words import GOLDEN_RATIO_64, mix_hash64

_DIRECTION_BITS = 11
_DEPTHS = range(1, 65)
_MIN_TREES = 8
# Approximate cost of shuffling one vector to a leaf, measured in vector comparisons.
_SHUFFLE_COST = 2048


@dataclass(frozen=True)
class ProjectionForest:
    """`trees` trees of `depth` levels. A vector within `spill` standard deviations of a split goes to both children."""

    trees: int
    depth: int
    spill: float
    seed: int = 0

    @classmethod
    def plan(
        cls,
        n_vectors: int,
        cosines: np.ndarray,
        threshold: float,
        recall: float,
        spill: float,
        seed: int,
    ) -> Self:
        """Return the lowest-cost forest that finds a pair at the similarity `threshold` with probability `recall`.

        `cosines` holds the cosine similarities of random pairs among the `n_vectors` vectors. It is used to estimate
        how fast leaves shrink with depth, so it affects only the cost, not the recall.
        """
        pair_counts, bin_edges = np.histogram(cosines, bins=400, range=(-1, 1))
        bin_collision_probs = split_collision_probability(
            (bin_edges[:-1] + bin_edges[1:]) / 2, spill
        )
        threshold_collision_prob = float(split_collision_probability(threshold, spill))
        replication_factor = 1 + math.erf(spill / math.sqrt(2))

        def compute_tree_count(depth: int) -> int:
            recall_per_tree = min(threshold_collision_prob**depth, recall)
            return max(
                _MIN_TREES,
                math.ceil(math.log1p(-recall) / math.log1p(-recall_per_tree)),
            )

        def estimate_cost(depth: int) -> float:
            expected_candidates = (
                n_vectors
                * (pair_counts @ bin_collision_probs**depth)
                / max(len(cosines), 1)
            )
            return (
                compute_tree_count(depth)
                * replication_factor**depth
                * (_SHUFFLE_COST + expected_candidates)
            )

        depth = min(_DEPTHS, key=estimate_cost)
        return cls(compute_tree_count(depth), depth, spill, seed)

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors of equal dimension through every tree; return parallel arrays of row indices and leaf IDs."""
        dimension = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dimension])
        directions = rng.standard_normal((1 << _DIRECTION_BITS, dimension))
        projections = unit_vectors @ directions.T
        assignments = []
        for root in rng.integers(1 << 63, size=self.trees, dtype=np.uint64):
            rows = np.arange(len(unit_vectors))
            nodes = mix_hash64(np.full(len(unit_vectors), root))
            for _ in range(self.depth):
                node_projections = projections[rows, nodes >> (64 - _DIRECTION_BITS)]
                left = node_projections < self.spill
                right = node_projections >= -self.spill
                rows = np.concatenate([rows[left], rows[right]])
                nodes = mix_hash64(
                    np.concatenate(
                        [nodes[left] - GOLDEN_RATIO_64, nodes[right] + GOLDEN_RATIO_64]
                    )
                )
            assignments.append(np.stack([rows, nodes.view(np.int64)]))
        return tuple(np.hstack(assignments))


def split_collision_probability(cosine: np.ndarray | float, spill: float) -> np.ndarray:
    """Return the probability that two vectors share a side of a single split.

    They are separated if their projections, which are correlated normal variables, lie beyond opposite margins.
    By Craig's formula, that probability is the integral of 2 / pi * exp(-spill^2 / (2 sin^2 t)) up to half their angle.
    """
    angles = np.linspace(0, math.pi / 2, 2049)
    increments = np.exp(-(spill**2) / (2 * np.sin(angles[1:]) ** 2)) / (len(angles) - 1)
    return 1 - np.interp(
        np.arccos(np.clip(cosine, -1, 1)) / 2,
        angles,
        np.concatenate([[0], np.cumsum(increments)]),
    )
