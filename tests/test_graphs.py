"""Tests that compare the graph algorithms with reference implementations."""

import heapq
import random

import numpy as np
import pytest

from airstrata.operators.components import connected_components
from airstrata.operators.page_rank import page_rank
from airstrata.operators.shortest_paths import shortest_paths
from airstrata.places import queries, sql
from tests.builders import frame
from tests.compare import normalize_rows, run_sql


def edge_frame(spark, edges, value_col="weight"):
    rows = [dict(zip(("src", "dst", value_col), edge)) for edge in edges]
    return frame(spark, rows, f"src BIGINT, dst BIGINT, {value_col} BIGINT")


def solve_page_rank(edges, damping=0.85):
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[nodes.index(dst), nodes.index(src)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def dijkstra(edges, source):
    min_costs, heap = {}, [(0, source)]
    while heap:
        cost, node = heapq.heappop(heap)
        if node not in min_costs:
            min_costs[node] = cost
            for src, dst, edge_cost in edges:
                if src == node:
                    heapq.heappush(heap, (cost + edge_cost, dst))
    return min_costs


def solve_paths(edges, source):
    hops = dijkstra([(src, dst, 1) for src, dst, _ in edges], source)
    costs = dijkstra(edges, source)
    return sorted((node, hops[node], costs[node]) for node in hops)


@pytest.mark.parametrize("damping", [0.85, 0.5])
def test_page_rank_with_sinks_self_loops_and_closed_cycles(spark, damping):
    rng = random.Random(9)
    edges = [
        (rng.randrange(25), rng.choice([0, rng.randrange(35)]), rng.randint(1, 9))
        for _ in range(70)
    ]
    edges += [(0, 50, 1), (50, 51, 1), (51, 50, 3), (60, 60, 2)]
    ranks = page_rank(edge_frame(spark, edges), damping)
    assert dict(normalize_rows(ranks)) == pytest.approx(
        solve_page_rank(edges, damping), rel=1e-3
    )


def test_page_rank_of_empty_graph_is_empty_and_leaves_aqe_enabled(spark):
    assert page_rank(edge_frame(spark, [])).collect() == []
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_shortest_paths_minimizes_hops_and_cost_independently(spark):
    edges = [
        *[(i, i + 1, i % 2) for i in range(12)],
        (0, 12, 100),
        (12, 0, 1),
        (5, 5, 0),
        (99, 0, 1),
    ]
    actual = shortest_paths(
        edge_frame(spark, edges, "cost"), spark.range(1).toDF("node")
    )
    assert sorted(normalize_rows(actual)) == solve_paths(edges, 0)


@pytest.mark.parametrize("edges_per_merge", [1, 1_000])
def test_connected_components_with_long_chain_star_and_isolated_nodes(
    spark, edges_per_merge
):
    rng = random.Random(10)
    ids = rng.sample(range(-500, 500), 205)
    chain = ids[:100]
    star = ids[100:200]
    isolated = ids[200:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        (isolated[0], isolated[0]),
    ]
    nodes = frame(spark, [{"node": node} for node in ids], "node BIGINT")
    actual = connected_components(
        nodes, edge_frame(spark, rng.sample(edges, len(edges))), edges_per_merge
    )
    groups = [chain, star, *[[node] for node in isolated]]
    assert sorted(normalize_rows(actual)) == sorted(
        (node, min(group)) for group in groups for node in group
    )


def test_airfield_rank(spark, data_dir):
    edges = normalize_rows(
        run_sql(data_dir, sql.ROUTE_MATRIX).select(
            ["origin_id", "destination_id", "trips"]
        )
    )
    ranks = queries.airfield_rank(spark, data_dir).collect()
    assert {row.airfield_id: row.score for row in ranks} == pytest.approx(
        solve_page_rank(edges), rel=1e-3
    )
    assert sum(row.score for row in ranks) == pytest.approx(1)
    for row in ranks:
        assert row.departures == sum(
            trips for src, _, trips in edges if src == row.airfield_id
        )
        assert row.arrivals == sum(
            trips for _, dst, trips in edges if dst == row.airfield_id
        )


def test_airfield_reach(spark, data_dir):
    routes = run_sql(data_dir, sql.ROUTE_MATRIX)
    departures = normalize_rows(
        routes.group_by("origin_id").aggregate([("trips", "sum")])
    )
    _, hub = min((-trips, origin) for origin, trips in departures)
    paths = solve_paths(
        normalize_rows(routes.select(["origin_id", "destination_id", "min_seconds"])),
        hub,
    )
    actual = sorted(normalize_rows(queries.airfield_reach(spark, data_dir)))
    assert actual == [(node, hub, hops, seconds) for node, hops, seconds in paths]
