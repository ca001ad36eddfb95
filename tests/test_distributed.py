"""Tests for the distributed primitives: correctness against brute-force implementations and handling of data skew."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, desc, shiftright, spark_partition_id, when

from settlebook.distributed.graphs import connected_components, resolve_chain_ends
from settlebook.distributed.joins import lookup_join
from settlebook.distributed.running import with_preceding_max, with_running_totals
from settlebook.distributed.similarity import find_fuzzy_matches
from settlebook.distributed.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    materialize_for_size_stats,
)
from settlebook.session import session_settings
from settlebook.storage.scratch import materialize
from tests.builders import make_df
from tests.comparison import collect_sorted_rows


@pytest.mark.usefixtures("no_broadcast", "many_tasks")
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot_key):
    skewed_df = spark.range(24_000, numPartitions=8).select(
        when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(12_000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )

    joined_rows = (
        lookup_join(skewed_df, lookup_df, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert Counter((row.key, row.value) for row in joined_rows) == Counter(
        map(tuple, skewed_df.join(lookup_df, "key", "left").collect())
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 24_000 / 4


@pytest.mark.usefixtures("no_broadcast")
def test_materializing_aggregated_lookup_enables_aqe_skew_join(spark, capsys):
    skewed_df = spark.range(40_000, numPartitions=8).select(
        "id", (col("id") % 2 * col("id")).alias("key")
    )
    lookup_df = spark.range(100).groupBy((col("id") % 50).alias("key")).count()
    skew_join_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    }

    def uses_skew_join(right_df):
        joined_df = skewed_df.join(right_df, "key", "left")
        joined_df.collect()
        joined_df.explain()
        return "skew=true" in capsys.readouterr().out

    with session_settings(spark, skew_join_config):
        assert not uses_skew_join(lookup_df)
        assert uses_skew_join(materialize_for_size_stats(lookup_df))


def test_fits_broadcast_respects_session_threshold(spark):
    lookup_df = materialize(spark.range(50_000), "test")
    assert fits_broadcast(lookup_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        assert not fits_broadcast(lookup_df)


def test_small_file_with_high_row_count_is_not_broadcast(spark, capsys):
    keys_df = spark.range(2**21, numPartitions=1).select(
        shiftright("id", 8).alias("a"), (col("id") % 256).alias("b")
    )
    lookup_df = materialize(keys_df, "test")
    assert estimate_size_bytes(lookup_df) < 2**20
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1mb"}):
        lookup_join(keys_df, lookup_df, ["a", "b"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_are_correct_across_partitions_and_ties(spark):
    rng = Random(1)
    rows = [
        (rng.choice("aaaabc"), rng.choice([5, 5, 5, -2, 9]), row_id)
        for row_id in range(600)
    ]
    groups, values, row_ids = zip(*rows, strict=True)
    totals_df = with_running_totals(
        make_df(spark, group=groups, value=values, number=row_ids),
        ["group"],
        [desc("value"), "number"],
        {"sum": col("value")},
    )

    group_sums, expected = Counter(), {}
    for group, value, row_id in sorted(rows, key=lambda row: (-row[1], row[2])):
        group_sums[group] += value
        expected[row_id] = group_sums[group]
    assert collect_sorted_rows(totals_df, "number", "running_sum", "group_sum") == [
        (n, expected[n], group_sums[g]) for g, _, n in rows
    ]


@pytest.mark.usefixtures("many_tasks")
def test_preceding_max_propagates_across_partitions(spark):
    rng = Random(5)
    groups = rng.choices("aaab", k=300)
    values = [rng.randrange(10 + i) for i in range(300)]
    values[40] = 200
    input_df = make_df(spark, group=groups, value=values, place=range(300))

    result_df = with_preceding_max(input_df, ["group"], ["place"], "value", "peak")

    def expected_preceding_max(i):
        return max(
            (values[j] for j in range(i) if groups[j] == groups[i]), default=None
        )

    assert collect_sorted_rows(result_df, "place", "peak") == [
        (i, expected_preceding_max(i)) for i in range(300)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(2)
    edges = [
        *((node, node + 1) for node in range(200)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)),
        (5000, 5000),
    ]
    left, right = zip(*edges, strict=True)
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, left=left, right=right)
    ).collect():
        nodes_by_component[component].add(node)

    expected = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in expected if nodes & edge]
        expected = [nodes for nodes in expected if nodes not in overlapping] + [
            edge.union(*overlapping)
        ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        sorted(nodes) for nodes in expected if len(nodes) > 1
    )


def test_resolve_chain_ends_follows_long_chains_and_detects_cycles(spark):
    rng = Random(3)
    successors = {node: node + 1 for node in range(300)}
    successors |= {node: 1000 + (node + 1) % 64 for node in range(1000, 1064)}
    successors |= {
        node: rng.choice([n for n in range(2000, 2220) if n != node])
        for node in range(2000, 2200)
    }

    def follow_chain(node):
        for hops in range(len(successors) + 1):
            if node not in successors:
                return node, hops
            node = successors[node]
        return None, None

    result_df = resolve_chain_ends(
        make_df(spark, node=list(successors), next=list(successors.values()))
    )
    assert collect_sorted_rows(result_df) == [
        (node, *follow_chain(node)) for node in successors
    ]


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        diagonal, costs[0] = costs[0], i
        for j, right_char in enumerate(right, start=1):
            min_cost = min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (left_char != right_char)
            )
            diagonal, costs[j] = costs[j], min_cost
    return costs[-1]


@pytest.mark.parametrize("max_bucket", [1, 1000])
def test_fuzzy_matches_agree_with_brute_force(spark, max_bucket):
    rng = Random(4)

    def apply_random_edits(text, num_edits):
        for _ in range(num_edits):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "b", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "".join(rng.choices("abc", k=length)) for length in (0, 2, 5, 8, 9, 16, 17, 40)
    ]
    references, probes = (
        {
            apply_random_edits(base_text, rng.randrange(4))
            for base_text in base_texts * 25
        }
        for _ in range(2)
    )
    matches_df = find_fuzzy_matches(
        make_df(spark, text=sorted(probes)),
        make_df(spark, text=sorted(references)),
        max_bucket,
    )

    candidate_pairs = [
        (probe, text)
        for probe in probes
        for text in references
        if abs(len(probe) - len(text)) <= 2
    ]
    assert set(collect_sorted_rows(matches_df)) == {
        (*pair, distance)
        for pair in candidate_pairs
        if (distance := edit_distance(*pair)) <= 2
    }
