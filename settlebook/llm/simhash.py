"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

Split 64 bits into a ring of m segments. If two fingerprints differ in at most d bits, then some segment starts a
chain whose first l segments differ in at most l * d / m bits, for every l (Qin and Xiao, "Pigeonring: a principle
for faster thresholded similarity search", VLDB 2018). With m = d + 1, a chain's first segment matches exactly and
its second differs in at most one bit, so one half of it matches too. Those bits form the shuffle key. Distance
budgets for longer chains then prune each bucket's candidates before the full Hamming check, with no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    sequence,
    when,
)

from settlebook.distributed.joins import lookup_join
from settlebook.llm.batches import Columns, apply_text_udf, map_groups
from settlebook.llm.columns import ROW_COLUMN, pack_rows, sanitize_text, unpack_rows
from settlebook.llm.components import EDGE_SCHEMA, find_component_roots, to_star_edges
from settlebook.storage.scratch import materialize
from settlebook.validation import InputError

_FINGERPRINT_BITS = 64
_SHINGLES_PER_STEP = 1 << 16
_MAX_BUFFERED_EDGES = 1 << 20
_BUCKET_COLUMNS = ["chain", "key"]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 3,
    max_bucket: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most `max_distance` bits.

    Returns one row per input row: the integer `key`, the 64-bit `fingerprint` and `component_id`, the smallest key
    in the component. Null and blank texts have fingerprint 0 and are matched normally. Repeated rows are treated as
    duplicates. A row with a null key matches nothing and has a null `component_id`. Other columns are ignored.

    Fingerprints are deduplicated before the search. `max_bucket` limits how many are compared pairwise: larger
    buckets are split again, which changes the query plan but never the result.
    """
    if shingle_length < 1 or not 0 <= max_distance < _FINGERPRINT_BITS // 2:
        raise InputError(
            f"shingles need at least one word, and the distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1}"
        )
    udf_result = apply_text_udf(
        text,
        partial(_compute_fingerprints, shingle_length=shingle_length),
        "fingerprint long",
    )
    fingerprints = documents.select(
        col(key).cast("long").alias("id"),
        udf_result["fingerprint"].alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = (
        fingerprints.filter(col("id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"))
    )
    nodes = materialize(nodes, "fingerprints")

    edges = reduce(
        DataFrame.union, _find_edges_by_level(nodes, max_distance, max_bucket)
    )
    components = nodes.join(find_component_roots(edges), "node", "left")
    components = components.select(
        "fingerprint", coalesce("root", "node").alias("component")
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        col("id").alias(key),
        "fingerprint",
        when(col("id").isNotNull(), col("component")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each group from `find_near_duplicate_groups`, with all its columns.

    If several rows share that key, the one whose text sorts first is kept. Rows with a null key are always kept.
    """
    groups = find_near_duplicate_groups(
        documents, shingle_length, max_distance, key=key, text=text
    )
    canonical_ids = groups.filter(col(key) == col("component_id")).select(
        col(key).alias("id")
    )
    canonical_rows = pack_rows(documents, id=col(key).cast("long")).join(
        canonical_ids, "id", "left_semi"
    )
    deduplicated = canonical_rows.groupBy("id").agg(
        min_by(ROW_COLUMN, sanitize_text(f"{ROW_COLUMN}.{text}")).alias(ROW_COLUMN)
    )
    return unpack_rows(deduplicated).union(documents.filter(col(key).isNull()))


def fingerprint(text: str, shingle_length: int) -> int:
    """Return a text's SimHash as a signed integer: each bit is set if it is set in over half of the shingle hashes.

    Words are split on ASCII whitespace and only A to Z are lower-cased. A shingle's hash is the XXH64 (seed 42) of
    its words joined by spaces; every occurrence counts. A text shorter than `shingle_length` words is one shingle.
    """
    words = text.encode().lower().split()
    width = min(shingle_length, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_STEP):
        end = min(start + _SHINGLES_PER_STEP, num_shingles)
        shingles = map(
            b" ".join,
            zip(
                *(words[start + offset : end + offset] for offset in range(width)),
                strict=True,
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", end - start
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _compute_fingerprints(texts: list[str], shingle_length: int) -> Columns:
    return {"fingerprint": [fingerprint(text, shingle_length) for text in texts]}


@dataclass(frozen=True)
class Chain:
    """A pigeonring chain: one set of bit constraints that makes two fingerprints a candidate pair.

    Attributes:
        equal: Mask of the bits that must match exactly.
        budgets: A (bit mask, maximum Hamming distance) pair for each longer prefix of the chain.
    """

    equal: int = 0
    budgets: tuple[tuple[int, int], ...] = ()

    def refine(self, max_distance: int) -> list["Chain"]:
        """Return the chains of a ring over the bits that may still differ. Every near-duplicate pair satisfies one."""
        num_segments = max_distance + 1
        free_bits = [
            1 << bit for bit in range(_FINGERPRINT_BITS) if not self.equal >> bit & 1
        ]
        ring = [free_bits[offset::num_segments] for offset in range(num_segments)] * 2
        chains = []
        for start in range(num_segments):
            budgets = tuple(
                (
                    sum(map(sum, ring[start : start + length])),
                    length * max_distance // num_segments,
                )
                for length in range(2, num_segments)
            )
            for half in (ring[start + 1][::2], ring[start + 1][1::2]):
                chains.append(
                    Chain(
                        self.equal | sum(ring[start]) | sum(half),
                        budgets + self.budgets,
                    )
                )
        return chains


def _find_edges_by_level(
    nodes: DataFrame, max_distance: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield the edges found at each level, splitting oversized buckets with a new ring over their remaining bits.

    Splitting terminates because fingerprints are distinct, so a bucket with k free bits holds at most 2^k of them.
    """
    fanout = 2 * (max_distance + 1)
    max_bucket = max(max_bucket, 2**max_distance)
    members, parents = nodes.withColumn("chain", lit(0)), [Chain()]
    while parents:
        chains = [chain for parent in parents for chain in parent.refine(max_distance)]
        masks = lit(
            np.array([chain.equal for chain in chains], np.uint64).view(np.int64)
        )
        first_child = col("chain") * fanout
        members = members.withColumn(
            "chain", explode(sequence(first_child, first_child + fanout - 1))
        )
        members = members.withColumn(
            "key", col("fingerprint").bitwiseAND(masks[col("chain")])
        )

        oversized = materialize(
            members.groupBy(_BUCKET_COLUMNS).count().filter(col("count") > max_bucket),
            "buckets",
        )
        to_refine = sorted(
            row.chain for row in oversized.select("chain").distinct().collect()
        )
        to_search, parents = members, [chains[i] for i in to_refine]
        if parents:
            with_counts = lookup_join(
                members, oversized, _BUCKET_COLUMNS, is_measured=True
            )
            to_search = with_counts.filter(col("count").isNull()).drop("count")
            parent_index = (
                (array_position(lit(to_refine), col("chain")) - 1)
                .cast("int")
                .alias("chain")
            )
            members = with_counts.filter(col("count").isNotNull()).select(
                "fingerprint", "node", parent_index
            )
            members = materialize(members, "buckets")
        yield map_groups(
            to_search,
            _BUCKET_COLUMNS,
            partial(_search_buckets, chains=chains, max_distance=max_distance),
            EDGE_SCHEMA,
        )


def _search_buckets(
    members: pa.Table, bucket: np.ndarray, chains: Sequence[Chain], max_distance: int
) -> Columns:
    """Compare all pairs within each bucket, one row offset at a time, and return the matches as star edges."""
    fingerprints = members["fingerprint"].to_numpy().view(np.uint64)
    nodes = members["node"].to_numpy()
    chain_ids = members["chain"].to_numpy()
    budgets = (
        np.array([chain.budgets for chain in chains], np.uint64)
        .reshape(len(chains), -1, 2)
        .transpose(1, 2, 0)
    )
    bucket_end = np.searchsorted(bucket, bucket, side="right")

    edges = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    rows, offset = np.arange(len(fingerprints)), 1
    while len(rows := rows[rows + offset < bucket_end[rows]]):
        left = rows
        diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
        for masks, limits in budgets:
            is_candidate = (
                np.bitwise_count(diff_bits & masks[chain_ids[left]])
                <= limits[chain_ids[left]]
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        edges.append(np.stack([nodes[left], nodes[left + offset]]))
        offset = offset + 1
        num_buffered = num_buffered + len(left)
        if num_buffered > _MAX_BUFFERED_EDGES:
            edges = [np.stack(to_star_edges(*np.hstack(edges)))]
            num_buffered = 0
    node, root = to_star_edges(*np.hstack(edges))
    return {"node": node, "root": root}
