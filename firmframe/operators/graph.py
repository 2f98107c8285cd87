"""Iterative graph algorithms built from joins and aggregations.

Each iteration is materialized in the shared workspace, which truncates lineage and limits the cost of
a lost executor to one iteration. Its output is released once the next is stored. Algorithms run until
convergence rather than for a fixed number of iterations.
"""

import math
from contextlib import AbstractContextManager
from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from firmframe.operators.joins import prefilter, salted_join
from firmframe.operators.sizing import (
    BROADCAST_THRESHOLD_BYTES,
    estimate_partition_count,
    is_small,
)
from firmframe.sources.workspace import (
    cached,
    materialize,
    materialize_measured,
    release,
    scratch_tables,
)

# Number of PageRank iterations per query plan, between two materializations.
_RANK_HOPS = 12

# Maximum number of tables holding the visited set of a breadth-first search.
_MAX_LAYERS = 12


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``node`` -> ``target`` chains, with one pointer per node, to their terminal targets.

    Returns ``node``, ``target``, ``hops`` and ``looped``; target and hops are null for chains that
    never terminate. Uses pointer jumping, which doubles the distance covered in each iteration. If an
    iteration resolves no node, no longer chain can terminate either, so the rest lead into cycles.
    """
    ended, onward = col("ended"), col("onward")
    initial_state = pointers.withColumns(
        {"hops": lit(1).cast("long"), "ended": lit(False)}
    )
    state, n_unresolved = materialize_measured(initial_state, count("*"))
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        jumps = state.select("node", struct("target", "hops", "ended")).toDF(
            "target", "onward"
        )
        advanced = salted_join(
            state.filter(~ended), jumps, "target", ["node"], "left"
        ).select(
            "node",
            coalesce(onward.target, "target").alias("target"),
            (col("hops") + coalesce(onward.hops, lit(0))).alias("hops"),
            coalesce(onward.ended, lit(True)).alias("ended"),
        )
        prev_state = state
        prev_n_unresolved = n_unresolved
        state, n_unresolved = materialize_measured(
            state.filter(ended).unionByName(advanced), count_if(~ended)
        )
        release(prev_state)
    resolved_cols = (when(ended, col(name)).alias(name) for name in ("target", "hops"))
    return state.select("node", *resolved_cols, (~ended).alias("looped"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    The ``source`` - ``target`` edges are undirected, and roots get no row of their own. Uses the
    alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond": the
    edge count never grows, and even a long chain takes only a logarithmic number of iterations.
    """
    endpoints = ("source", "target")
    non_loop_edges = edges.filter(edges.source != edges.target)
    links = materialize(
        non_loop_edges.select(greatest(*endpoints), least(*endpoints)).toDF(
            "high", "low"
        )
    )
    steps = cycle([_large_star, _small_star])
    n_stable_steps = 0
    while n_stable_steps < 2:
        prev_links = links
        rewired = next(steps)(links).toDF("high", "low", "moved")
        deduplicated = rewired.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        links, n_moved = materialize_measured(deduplicated, count_if("moved"))
        release(prev_links)
        n_stable_steps = 0 if n_moved else n_stable_steps + 1
    return links.select("high", "low").toDF("node", "root")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = _with_min_neighbour(links, "low")
    return joined.select("high", coalesce("lowest", "low"), isnotnull("lowest"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    moved = col("low") != col("lowest")
    joined = _with_min_neighbour(links, "high")
    return joined.select(
        when(moved, col("low")).otherwise(col("high")), "lowest", moved
    )


def _with_min_neighbour(links: DataFrame, end: str) -> DataFrame:
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF(end, "lowest")
    return salted_join(
        links, min_neighbours, end, spread_by=["high", "low"], how="left"
    )


def compute_shortest_hops(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes``, with its minimum number of ``hops``.

    Runs a breadth-first search over ``source`` -> ``target`` edges. Each iteration shuffles and stores
    only the frontier and its neighbours; the edges and a large visited set are not reshuffled. Nodes are
    never collected to the driver, which receives at most one bounded bitmap per iteration.
    """
    frontier, n_new = materialize_measured(
        start_nodes.distinct().withColumn("hops", lit(0)), count("*")
    )
    layers, visited, hops, edges = [(frontier, n_new)], frontier, 0, materialize(edges)
    with _partitioned_by_source(edges) as links:
        while n_new:
            hops += 1
            out_edges = links.join(
                frontier.select("node").toDF("source").hint("merge"), "source", "semi"
            )
            candidates = out_edges.select(
                col("target").alias("node"), lit(hops).alias("hops")
            )
            frontier, n_new = _materialize_frontier(candidates, visited, hops)
            layers = [*_merge_smallest_layers(layers), (frontier, n_new)]
            visited = reduce(DataFrame.union, (table for table, _ in layers))
    release(edges)
    return visited


def _materialize_frontier(
    candidates: DataFrame, visited: DataFrame, hops: int
) -> tuple[DataFrame, int]:
    """Materialize the nodes first reached at depth ``hops`` and return them with their count."""
    if not is_small(visited):
        # Spark filters each layer of ``visited`` separately and would recompute the candidates for each.
        candidates = materialize(candidates)
        visited = prefilter(visited, candidates, "node")
    min_hops = (
        candidates.union(visited).groupBy("node").agg(F.min("hops").alias("hops"))
    )
    frontier, n_new = materialize_measured(
        min_hops.filter(min_hops.hops == hops), count("*")
    )
    release(candidates)
    return frontier, n_new


def _merge_smallest_layers(
    layers: list[tuple[DataFrame, int]],
) -> list[tuple[DataFrame, int]]:
    """Compact the smallest (table, row count) layers as needed to bound plan size at any graph depth."""
    if len(layers) < _MAX_LAYERS:
        return layers
    by_size = sorted(layers, key=lambda layer: layer[1])
    tables, sizes = zip(*by_size[: _MAX_LAYERS // 2])
    merged = materialize(reduce(DataFrame.union, tables).hint("rebalance"))
    release(*tables)
    return [*by_size[_MAX_LAYERS // 2 :], (merged, sum(sizes))]


def compute_page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute ``n_in``, ``n_out`` and the PageRank ``score`` per ``node`` from distinct directed edges.

    The L1 error of the scores is at most ``tolerance``. Redistributing the score of dangling nodes
    uniformly would only scale the solution, so it is skipped: each node's weight is 1 plus its
    incoming contributions, and the weights are normalized to sum to one at the end.

    Only inner nodes, which have both incoming and outgoing edges, are iterated on. Nodes without incoming
    edges always have weight 1 and dangling nodes affect no others, so one pass before and after suffices.
    """
    with scratch_tables() as retain:
        edges = materialize(edges)
        endpoints = edges.unpivot([], ["source", "target"], "end", "node")
        degrees = endpoints.groupBy("node").agg(
            count_if(endpoints.end == "target").alias("n_in"),
            count_if(endpoints.end == "source").alias("n_out"),
        )
        # Iterate on numeric IDs, which are much cheaper to shuffle and compare than URLs.
        indexed = degrees.withColumn("id", monotonically_increasing_id())
        nodes, n_nodes = materialize_measured(indexed, count("*"))
        transitions = materialize(_build_transition_edges(edges, nodes, damping))
        release(edges)
        inner_weights = _compute_inner_weights(
            nodes, n_nodes, transitions, damping, tolerance
        ).toDF("source", "weight")
        amount = F.sum(coalesce("weight", lit(1.0)) * col("share"))
        sums = (
            transitions.join(inner_weights, "source", "left")
            .groupBy("target")
            .agg(amount)
            .toDF("id", "amount")
        )
        contribs, total_contrib = materialize_measured(sums, F.sum("amount"))
        ranked = retain(nodes).join(retain(contribs), "id", "left")
    score = (1 + coalesce("amount", lit(0.0))) / (n_nodes + (total_contrib or 0))
    return ranked.select(*degrees.columns, score.alias("score"))


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Map edges to node IDs and add the ``share`` of the source's weight that each propagates.

    ``from_inner`` and ``to_inner`` flag the endpoints that have both incoming and outgoing edges.
    """
    sources = nodes.filter(nodes.n_out > 0).select(
        "node", "id", damping / nodes.n_out, nodes.n_in > 0
    )
    targets = nodes.filter(nodes.n_in > 0).select("node", "id", nodes.n_out > 0)
    return (
        salted_join(
            edges, targets.toDF("target", "to", "to_inner"), "target", ["source"]
        )
        .join(sources.toDF("source", "from", "share", "from_inner"), "source")
        .select(
            col("from").alias("source"),
            col("to").alias("target"),
            "share",
            "from_inner",
            "to_inner",
        )
    )


def _compute_inner_weights(
    nodes: DataFrame,
    n_nodes: int,
    transitions: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Return the ``id`` and converged ``weight`` of nodes with both incoming and outgoing edges."""
    base_weights = nodes.filter((nodes.n_in > 0) & (nodes.n_out > 0)).select(
        "id", lit(1.0).alias("weight")
    )
    outer_contribs = transitions.filter(
        ~transitions.from_inner & transitions.to_inner
    ).select("target", "share")
    sums = (
        base_weights.union(outer_contribs)
        .groupBy("id")
        .agg(F.sum("weight").alias("weight"))
    )
    fixed_weights, n_inner = materialize_measured(sums, count("*"))
    if not n_inner:
        return fixed_weights
    inner_transitions = transitions.filter(
        transitions.from_inner & transitions.to_inner
    )
    inner_links = inner_transitions.select(
        "source", "target", "share", lit(0.0).alias("fixed")
    )
    # Self-loops carry the constant term of each weight, so no node is dropped between iterations.
    links = materialize(
        inner_links.union(fixed_weights.select("id", "id", lit(0.0), "weight"))
    )
    return _iterate_until_converged(
        fixed_weights, links, n_nodes - n_inner, damping, tolerance
    )


def _iterate_until_converged(
    start: DataFrame, links: DataFrame, n_outer: int, damping: float, tolerance: float
) -> DataFrame:
    """Propagate weights until convergence; the ``n_outer`` excluded nodes each have weight 1 or more."""
    # All iterations in a plan reuse one shuffle of the links. Unlike caching, this lets Spark adapt
    # each iteration's task count to the data.
    links = (
        broadcast(links)
        if is_small(links, BROADCAST_THRESHOLD_BYTES)
        else links.hint("merge")
    )
    # ``growth`` is the change in ``weight`` from the last iteration.
    weight, growth, share, previous = map(col, ("weight", "growth", "share", "before"))
    update_aggs = F.sum(weight * share + col("fixed")), F.sum(growth * share)
    metrics = struct(F.sum(weight), F.sum(F.abs(growth)))
    # Each iteration's delta is at most ``damping`` times the previous one.
    decay = damping**_RANK_HOPS
    weights = start.select("id", weight, weight.alias("growth"))
    prev_delta = math.inf
    checkpoint = start
    while True:
        prev_weights = weights.select("id", struct(weight, growth).alias("before"))
        for _ in range(_RANK_HOPS):
            contribs = weights.withColumnRenamed("id", "source").join(links, "source")
            weights = (
                contribs.groupBy("target")
                .agg(*update_aggs)
                .toDF("id", "weight", "growth")
            )
        state, (total_weight, delta) = materialize_measured(
            weights.join(prev_weights, "id"), metrics
        )
        release(checkpoint)
        weights, checkpoint = state.drop("before"), state
        if 2 * delta * damping / (1 - damping) <= tolerance * (total_weight + n_outer):
            return weights.drop("growth")
        if delta > 0.9 * decay * prev_delta:
            # Only weight in closed cycles converges this slowly, and its limit can be extrapolated
            # (Haveliwala et al., "Computing PageRank using Power Extrapolation").
            limits = (
                (col(name) - decay * previous[name]) / (1 - decay)
                for name in ("weight", "growth")
            )
            weights = state.select("id", *limits).toDF(*weights.columns)
            delta = math.inf
        prev_delta = delta


def _partitioned_by_source(edges: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache edges partitioned and sorted by ``source`` so joins need not shuffle or sort them again.

    A node's outgoing edges come from a single page, so ``source`` is not skewed. Skewed targets are
    only used in aggregations.
    """
    return cached(
        edges.repartition(
            estimate_partition_count(edges), "source"
        ).sortWithinPartitions("source")
    )
