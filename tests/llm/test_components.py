import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.llm.corpus import row_multiset, component_ids
from viewtally.llm import joins
from viewtally.llm.batches import slice_by_size
from viewtally.llm.components import connected_components
from viewtally.llm.tiles import link_within_groups, local_roots


def test_connected_components_handles_paths_hubs_and_cycles(spark):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 150))]
    edges += [(60, 61), (61, 62), (62, 60), (61, 60), (70, 70)]
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    expected = component_ids(range(200), edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert row_multiset(result_df.collect()) == row_multiset(
        (node, expected[node]) for node in connected_nodes
    )


def test_finds_matches_across_nonadjacent_blocks(spark):
    def make_equality_matcher(payloads):
        values = np.array(payloads)
        return lambda index, candidates: values[candidates] == values[index]

    members_df = spark.range(120).selectExpr(
        "7 AS group",
        "12L AS blocks",
        "id AS node",
        "binary(string(id % 60)) AS payload",
    )
    result_df = link_within_groups(members_df, make_equality_matcher)
    assert dict(result_df.collect()) == {node: node % 60 for node in range(120)}


def test_near_duplicates_need_one_comparison_each():
    compared = []

    def match_all(index, candidates):
        compared.extend(candidates)
        return np.ones(len(candidates), bool)

    assert set(local_roots(np.arange(1000, 0, -1), match_all)) == {1}
    assert len(compared) == 999


def test_skew_join_spreads_hot_key_across_partitions(spark, set_conf, monkeypatch):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "LANE_ROWS", 50)
    monkeypatch.setattr(joins, "MAX_HOT_GROUPS", 1)
    skewed_df = spark.range(9000).selectExpr(
        "id", "IF(id < 6000, 0, id DIV 100) AS group"
    )
    groups_df = skewed_df.groupBy("group").agg(
        count("*").alias("size"), F.min("id").alias("least")
    )
    joined_df = joins.skew_join_groups(
        skewed_df, groups_df.filter("group != 89"), "group", "id", "left"
    )
    actual = joined_df.select("id", "least", spark_partition_id()).collect()
    expected = [
        (n, 0 if n < 6000 else n // 100 * 100 if n < 8900 else None)
        for n in range(9000)
    ]
    assert row_multiset(row[:2] for row in actual) == row_multiset(expected)
    assert max(row_multiset(row[2:] for row in actual).values()) < 2500


def test_prefilter_applies_only_within_broadcast_limit(spark, monkeypatch):
    df = spark.range(100)
    keys_df = spark.range(95, 105)
    assert row_multiset(
        joins.prefilter_by_keys(df, keys_df, "id").collect()
    ) == row_multiset(zip(range(95, 100)))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    assert joins.prefilter_by_keys(df, keys_df, "id") is df


def test_slices_are_bounded_and_cover_every_row():
    texts = pa.array(["aaaa", None, "bb", "c" * 20, "", "dddd", "eeee"])
    assert list(slice_by_size(texts, 6)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
        slice(6, 7),
    ]
