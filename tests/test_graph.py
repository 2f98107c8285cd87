"""Compare the iterative graph algorithms with naive single-machine reference implementations."""

import random
import re
import uuid
from contextlib import contextmanager

import numpy as np
import pytest

from firmframe.operators import graph
from firmframe.plans import pages, pages_sql
from tests.support import create_df, collect_rows, run_sql, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
}


def make_edges_df(spark, edges):
    return create_df(spark, "source long, target long", edges)


@contextmanager
def counting_tasks(spark):
    """Yield a list that is populated on exit with the completed task count of each stage run in the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    task_counts = []
    sc.addJobTag(job_tag)
    try:
        yield task_counts
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    stages = map(
        tracker.getStageInfo,
        {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        },
    )
    task_counts.extend(
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    )


def naive_distances(start_nodes, edges):
    distances, frontier = {}, set(start_nodes)
    for hops in range(len(edges) + 1):
        distances.update(dict.fromkeys(frontier, hops))
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
    return distances


def solve_exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: n for n, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def assert_page_rank_matches(rank_rows, edges):
    expected_scores = solve_exact_page_rank(edges)
    sources, targets = zip(*edges)
    assert [row[:3] for row in rank_rows] == [
        (n, targets.count(n), sources.count(n)) for n in expected_scores
    ]
    assert (
        sum(abs(score - expected_scores[node]) for node, _, _, score in rank_rows)
        < 1e-7
    )
    assert sum(row[3] for row in rank_rows) == pytest.approx(1, abs=1e-12)


def test_resolves_pointer_chains_and_detects_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cycles = [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
        (104, 103),
        (200, 201),
        (201, 200),
    ]
    resolved_df = graph.resolve_pointer_chains(
        create_df(spark, "node long, target long", chain + cycles)
    )
    assert collect_rows(resolved_df) == [
        *((n, 70, 70 - n, False) for n, _ in chain),
        *((n, None, None, True) for n, _ in cycles),
    ]


def test_connected_components_of_long_chain_and_random_graph(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), (300, 300)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    undirected_edges = edges + [(b, a) for a, b in edges]
    roots = {}
    for node in sorted(a for a, _ in undirected_edges):
        if node not in roots:
            roots.update(dict.fromkeys(naive_distances([node], undirected_edges), node))
    assert collect_rows(
        graph.find_connected_components(make_edges_df(spark, edges))
    ) == sorted((node, root) for node, root in roots.items() if node != root)


def test_shortest_hops_with_cycles_and_shortcuts(spark):
    edges = [*((n, n + 1) for n in range(20)), (20, 0), (2, 7), (9, 3), (50, 0)]
    start_nodes = create_df(spark, "node long", [(0,), (0,), (99,)])
    distances = graph.compute_shortest_hops(start_nodes, make_edges_df(spark, edges))
    assert dict(collect_rows(distances)) == naive_distances([0, 99], edges)


def test_shortest_hops_does_not_broadcast_nodes(spark, monkeypatch, capsys):
    original_materialize = graph.materialize_measured

    def explain_and_materialize(df, measure):
        df.explain("formatted")
        return original_materialize(df, measure)

    monkeypatch.setattr(graph, "materialize_measured", explain_and_materialize)
    edges = [(0, 1), (1, 0), (1, 2)]
    distances = graph.compute_shortest_hops(
        create_df(spark, "node long", [(0,)]), make_edges_df(spark, edges)
    )
    assert dict(collect_rows(distances)) == naive_distances([0], edges)
    plans = capsys.readouterr().out
    assert "LeftSemi" in plans
    assert not re.search(r"BroadcastExchange\nInput .*(node|source|target)#", plans)


def test_shortest_hops_uses_bounded_stage_count_per_iteration(spark):
    edges = [(n, (n + 1) % 6) for n in range(6)]
    with settings(spark, MANY_PARTITIONS_CONF), counting_tasks(spark) as task_counts:
        distances = graph.compute_shortest_hops(
            create_df(spark, "node long", [(0,)]), make_edges_df(spark, edges)
        )
    assert dict(collect_rows(distances)) == naive_distances([0], edges)
    assert len(task_counts) <= 7 * len(edges)
    assert max(task_counts) < 20


def test_page_rank_with_closed_cycle_and_dangling_nodes(spark):
    edges = [
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 3),
        (4, 2),
        (4, 3),
        (5, 6),
        (6, 7),
        (7, 5),
        (4, 5),
    ]
    assert_page_rank_matches(
        collect_rows(graph.compute_page_rank(make_edges_df(spark, edges))), edges
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(0, 2), (1, 2), (1, 3)], id="no node both receives and sends"),
        pytest.param([(0, 1), (1, 1), (1, 2), (1, 3), (1, 4)], id="a link to itself"),
    ],
)
def test_page_rank_without_edges_between_internal_nodes(spark, edges):
    assert_page_rank_matches(
        collect_rows(graph.compute_page_rank(make_edges_df(spark, edges))), edges
    )


def test_page_rank_scales_task_count_to_graph_and_stops_on_convergence(spark):
    edges = [*((n, n + 1) for n in range(8)), *((n, 99) for n in range(20)), (15, 3)]
    with settings(spark, MANY_PARTITIONS_CONF), counting_tasks(spark) as task_counts:
        assert_page_rank_matches(
            collect_rows(graph.compute_page_rank(make_edges_df(spark, edges))), edges
        )
    assert max(task_counts) < 20
    # PageRank converges in 12 iterations on this graph; setup and finalization add about 24 stages.
    assert len(task_counts) < 45


def test_page_rank_of_captured_profiles(spark, at_scale, data_dir):
    links = run_sql(data_dir, pages_sql.PROFILE_LINKS).to_pydict()
    edges = list(zip(links["source_url"], links["target_url"]))
    assert_page_rank_matches(
        collect_rows(pages.profile_link_rank(spark, data_dir)), edges
    )
