"""Compare the iterative and pairwise operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from tests.building import make_df
from tests.comparing import query_duckdb, collect_sorted_rows
from viewtally.jobs import load_reference_sql
from viewtally.operators.graphs import connected_components, page_rank
from viewtally.operators.overlap import greedy_max_coverage, shared_viewers
from viewtally.operators.rankings import rank_all
from viewtally.operators.similarity import build_similarity_edges
from viewtally.plans.affinity import max_reach_lineup
from viewtally.plans.journeys import title_flow_rank, title_transitions


def build_audiences(pairs):
    audiences = defaultdict(set)
    for item, user in pairs:
        if item is not None and user is not None:
            audiences[item].add(user)
    return audiences


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def solve_page_rank(nodes, edges, damping=0.85):
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[index[source], index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def test_connected_components_handles_shuffled_chain_cycle_and_isolated_node(spark):
    chain = random.Random(0).sample([f"n{i}" for i in range(200)], 200)
    nodes = [*chain, "", "x", "y", "alone"]
    edges = [*pairwise(chain), ("", "x"), ("x", "y"), ("y", ""), ("x", "x"), ("y", "x")]
    components_df = connected_components(
        make_df(spark, "node string", [(node,) for node in nodes]),
        make_df(spark, "a string, b string", edges),
    )
    assert dict(components_df.collect()) == reference_components(nodes, edges)


@pytest.mark.parametrize(
    ("similarity", "wide"), [(Fraction(1, 5), 16), (Fraction(1, 3), 1)]
)
def test_similarity_edges_preserve_connectivity_with_high_degree_viewers(
    spark, similarity, wide
):
    rng = random.Random(1)
    audiences = {
        f"t{title}": {
            "venue",
            *(f"u{title // 3 + rng.randrange(12)}" for _ in range(title % 9)),
        }
        for title in range(150)
    }
    audiences |= {f"copy{i}": audiences["t7"] for i in range(5)}
    reference_edges = [
        (a, b)
        for a, b in combinations(audiences, 2)
        if len(audiences[a] & audiences[b])
        >= max(2, similarity * len(audiences[a] | audiences[b]))
    ]
    rows = [(title, user) for title, users in audiences.items() for user in users]
    edges_df = build_similarity_edges(
        make_df(spark, "title string, user_id string", rows), 2, similarity, wide
    )
    edges = [tuple(edge) for edge in edges_df.collect()]
    assert set(map(frozenset, edges)) <= set(map(frozenset, reference_edges))
    assert reference_components(audiences, edges) == reference_components(
        audiences, reference_edges
    )


def test_edge_count_is_linear_when_many_small_audiences_share_two_viewers(spark):
    audiences = {f"t{n}": ["pub", "hotel", f"u{n}"] for n in range(1000)}
    audiences["large"] = ["pub", "hotel", *(f"v{n}" for n in range(8))]
    rows = [(title, user) for title, users in audiences.items() for user in users]
    edges = collect_sorted_rows(
        build_similarity_edges(make_df(spark, "title string, user_id string", rows))
    )
    assert edges == sorted(("t0", f"t{n}") for n in range(1, 1000))


def test_page_rank_handles_rank_sink_dangling_nodes_and_unusual_ids(spark, monkeypatch):
    monkeypatch.setattr("viewtally.operators.graphs.EDGES_PER_LANE", 1)
    nodes = ["", ">", "a", "b", "end", "alone"]
    edges = [("", ">", 3), ("", "a", 1), (">", "end", 1), ("a", "b", 5), ("b", "a", 1)]
    scores_df = page_rank(
        make_df(spark, "node string", [(node,) for node in nodes]),
        make_df(spark, "source string, target string, weight bigint", edges),
        damping=0.5,
    )
    assert dict(scores_df.collect()) == pytest.approx(
        solve_page_rank(nodes, edges, 0.5), rel=1e-7
    )


@pytest.mark.parametrize("tables_name", ["messy_dir", "sample_dir"])
def test_flow_rank_matches_exact_page_rank(spark, request, tables_name):
    data_dir = request.getfixturevalue(tables_name)
    titles = list(
        build_audiences(
            query_duckdb(data_dir, "SELECT DISTINCT title, user_id FROM views")
        )
    )
    transitions = [
        row[:3] for row in query_duckdb(data_dir, load_reference_sql(title_transitions))
    ]
    inflow = sum(
        (Counter({target: count}) for _, target, count in transitions), Counter()
    )
    ranked_rows = title_flow_rank(spark, data_dir).collect()
    assert {row.title: row.moves_in for row in ranked_rows} == {
        title: inflow[title] for title in titles
    }
    scores = {row.title: row.score for row in ranked_rows}
    assert scores == pytest.approx(solve_page_rank(titles, transitions), rel=1e-8)


def test_shared_viewers_across_multiple_tiles_and_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(2)
    items = [None, "", "a\0b", "a\0c", *"abcdefg"]
    users = [None, *map(str, range(40))]
    rows = [(rng.choice(items), rng.choice(users)) for _ in range(150)]
    audiences = build_audiences(rows)
    expected = [
        (a, b, len(audiences[a] & audiences[b]), len(audiences[a]), len(audiences[b]))
        for a, b in permutations(audiences, 2)
        if audiences[a] & audiences[b]
    ]
    overlap_df = shared_viewers(
        make_df(spark, "item string, user_id string", rows), "item", tile=3
    )
    assert collect_sorted_rows(overlap_df) == sorted(expected)


@pytest.mark.parametrize("tables_name", ["messy_dir", "sample_dir"])
def test_lineup_matches_greedy_reference(spark, request, tables_name):
    data_dir = request.getfixturevalue(tables_name)
    audiences = build_audiences(
        query_duckdb(data_dir, "SELECT DISTINCT channel_id, user_id FROM views")
    )
    expected, reached = [], set()
    for step in range(1, 11):
        best_channel = min(
            audiences, key=lambda channel: (-len(audiences[channel] - reached), channel)
        )
        new_viewers = audiences[best_channel] - reached
        reached |= new_viewers
        if new_viewers:
            expected.append((step, best_channel, len(new_viewers), len(reached)))
    assert collect_sorted_rows(max_reach_lineup(spark, data_dir)) == expected


def test_lineup_breaks_ties_by_name_and_stops_at_full_coverage(spark):
    rows = [
        ("b", "u1"),
        ("a", "u1"),
        ("a", "u1"),
        ("c", "u2"),
        (None, "u3"),
        ("d", None),
    ]
    lineup_df = greedy_max_coverage(
        make_df(spark, "item string, user_id string", rows), "item", 10
    )
    assert collect_sorted_rows(lineup_df) == [(1, "a", 1, 1), (2, "c", 1, 2)]


def test_ranks_are_consecutive_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(500).selectExpr("id", "id % 3 AS list", "id % 7 AS score")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY list ORDER BY score DESC, id)"
    )
    assert collect_sorted_rows(
        rank_all(df, "score", ["id"], by=["list"])
    ) == collect_sorted_rows(expected_df)
