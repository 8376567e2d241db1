"""Tests for the skew-handling joins and distributed connected components."""

import random

from frostline.frames import create_small_df
from frostline.llm import skew
from frostline.llm.components import connected_components
from frostline.storage import ScratchSpace
from tests.llm import brute_force
from tests.support import rows


def max_partition_size(df):
    return max(
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )


def test_skew_join_matches_plain_join_and_splits_hot_key(large):
    facts_df = large.range(9000).selectExpr("IF(id % 3 = 0, id, 1) AS key", "id")
    counts_df = skew.count_rows_per_key(facts_df, ["key"]).filter("key != 3")
    joined_df = skew.skew_join(facts_df, counts_df, ["key"], "id", how="left")
    assert rows(joined_df) == rows(facts_df.join(counts_df, "key", "left"))
    assert max_partition_size(joined_df) < 3000


def test_tiled_self_join_emits_each_pair_once_and_splits_hot_key(large):
    members_df = large.range(2010).selectExpr("id div 2000 AS key", "id AS serial")
    pairs_df = skew.tiled_self_join(
        members_df, "key", "serial % 2 = 0", "a.serial != b.serial"
    )
    assert pairs_df.count() == 1000 * 1999 + 5 * 9
    assert max_partition_size(pairs_df) < 1000 * 1999 / 3


def test_connected_components_match_brute_force_across_batches(large):
    rng = random.Random(11)
    nodes = rng.sample(range(1000), 700)
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *((node, max(nodes[40:500])) for node in nodes[40:500]),
    ]
    edges += [tuple(rng.sample(nodes[500:], 2)) for _ in range(80)]
    rng.shuffle(edges)
    with ScratchSpace(large, "test") as scratch:
        nodes_df = create_small_df(
            large, [(node, node) for node in nodes], "serial bigint, first bigint"
        )
        components_df = connected_components(
            create_small_df(large, edges, "a bigint, b bigint"),
            nodes_df,
            scratch,
            batch=20,
        )
        assert dict(
            rows(components_df, "serial", "component")
        ) == brute_force.components(nodes, edges)
