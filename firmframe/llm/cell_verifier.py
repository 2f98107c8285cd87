"""Exact verification of similarity join candidates, without materializing candidate pairs as rows.

Candidates are grouped into *cells*. Each cell is partitioned into blocks of bounded size, and a task
compares the sets in one *tile*, which consists of one or two blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from firmframe.functions.text import is_true
from firmframe.llm.partenum import ShingleSets, intersection_sizes
from firmframe.operators.graph import find_connected_components
from firmframe.operators.joins import prefilter, salted_join
from firmframe.sources.workspace import materialize, materialize_measured

# A set is identified by the two halves of its 128-bit digest.
NODE_TYPE = "struct<high: long, low: long>"

# Small sets are given a minimum weight, which caps a block at roughly this many members.
_MEMBERS_PER_BLOCK = 1024

# Builds a tile's edges from its member IDs, adjacency matrix, intersection sizes and set sizes.
_EdgeBuilder = Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.Table]


@dataclass(frozen=True)
class CellVerifier:
    """Verifies the candidates in each cell against the Jaccard threshold.

    ``members`` has the columns ``cell``, ``node`` and ``size``; ``sets`` has each node's ``shingles``.
    """

    members: DataFrame
    sets: DataFrame
    percent: int
    block_shingles: int

    def all_links(self) -> DataFrame:
        """Return ``source``, ``target``, ``n_common`` and ``n_union`` for every matching pair of nodes."""
        tiles = self._block_pairs(self.members.withColumn("settled", lit(False)))
        return self._verify(
            tiles, "node", _build_all_edges, ", n_common long, n_union long"
        ).distinct()

    def roots(self) -> DataFrame:
        """Map each matched ``node`` to the ``root`` of its connected component; roots get no row.

        Only edges that merge components are needed, so the cost of a large cell is roughly linear in its
        size. Members that cannot match are pruned, and the rest are compared within blocks that all
        include the cell's hub (its most representative member). Only members that could still merge two
        components are then compared with the whole cell.
        """
        cell_stats = self.members.groupBy("cell").agg(
            self._n_blocks(lit(True)), count("*")
        )
        cell_stats = cell_stats.toDF("cell", "n_blocks", "n_members")
        large_cells, n_large_cells = materialize_measured(
            cell_stats.filter(cell_stats.n_blocks > 1), count("*")
        )
        members = salted_join(self.members, large_cells, "cell", ["node"], "left")
        tiles = members.filter(isnull("n_blocks")).select(
            col("cell").alias("tile"), "node"
        )
        if not n_large_cells:
            return find_connected_components(
                self._verify(tiles, "node", _build_spanning_edges)
            )

        large_cell_members = materialize(members.dropna(subset="n_blocks"))
        large_cell_verifier = replace(
            self, sets=prefilter(self.sets, large_cell_members, "node")
        )
        member_sets = materialize(
            large_cell_members.join(large_cell_verifier.sets, "node")
        )
        shingle_counts = materialize(_count_shingle_frequencies(member_sets))
        large_cell_members = self._hopefuls(
            member_sets.drop("shingles"), shingle_counts
        )
        hubs = _select_hubs(member_sets, shingle_counts)
        roots = find_connected_components(
            self._verify(
                tiles.union(_assign_random_tiles(large_cell_members, hubs)),
                "node",
                _build_spanning_edges,
            )
        )
        remaining_tiles = self._block_pairs(
            self._with_settled(with_root(large_cell_members, roots), member_sets)
        )
        edges = large_cell_verifier._verify(
            remaining_tiles, "root", _build_spanning_edges
        )
        edges, n_edges = materialize_measured(
            edges.filter(edges.source != edges.target), count("*")
        )
        return find_connected_components(edges.union(roots)) if n_edges else roots

    def _n_blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by the members that meet ``condition``."""
        block_fraction = greatest(
            col("size") / self.block_shingles, lit(1 / _MEMBERS_PER_BLOCK)
        )
        return ceil(
            F.sum(when(condition, least(block_fraction, lit(0.5))).otherwise(0))
        )

    def _hopefuls(self, members: DataFrame, shingle_counts: DataFrame) -> DataFrame:
        """Keep the members that share enough shingles (``n_shared``) with others to possibly match."""
        unique_counts = (
            shingle_counts.filter(shingle_counts.n_holders == 1)
            .groupBy("cell", "node")
            .count()
        )
        n_shared = col("size") - coalesce("count", lit(0))
        overlap_bounds = members.join(
            unique_counts, ["cell", "node"], "left"
        ).withColumn("n_shared", n_shared)
        return materialize(
            self._with_hope(overlap_bounds)
            .filter("hopeful")
            .select(*members.columns, "n_shared")
        )

    def _with_hope(self, overlap_bounds: DataFrame) -> DataFrame:
        """Add ``hopeful``: whether a member can match, given ``n_shared`` as an upper bound on overlap."""
        overlap_bounds = materialize(overlap_bounds)
        # One entry per set size, so the list is no longer than the cell's largest set.
        max_by_size = overlap_bounds.groupBy("cell", "size").agg(
            F.max("n_shared").alias("n_shared")
        )
        partners = max_by_size.groupBy("cell").agg(
            collect_list(struct("size", "n_shared")).alias("partners")
        )

        def can_match(partner: Column) -> Column:
            max_overlap = least("n_shared", partner.n_shared)
            return (100 + self.percent) * max_overlap >= self.percent * (
                col("size") + partner["size"]
            )

        joined = salted_join(overlap_bounds, materialize(partners), "cell", ["node"])
        return joined.withColumn("hopeful", exists("partners", can_match))

    def _with_settled(self, members: DataFrame, member_sets: DataFrame) -> DataFrame:
        """Flag members of each cell as ``settled``, such that no edge between two of them merges components.

        This covers the cell's largest component, plus members of other multi-block components that have
        too many of their own component's distinctive shingles to match another multi-block component.
        """
        members = materialize(members)
        component = struct("cell", "root").alias("component")
        sizes = members.groupBy("cell", "root").agg(
            self._n_blocks(lit(True)), count("*")
        )
        sizes = sizes.toDF("cell", "root", "n_filled", "n_joined")
        is_large = col("n_filled") > 1
        largest_root = F.max(struct("n_filled", "n_joined", "root")).root.alias(
            "largest"
        )
        cells = sizes.groupBy("cell").agg(
            largest_root, (count_if(is_large) > 1).alias("divided")
        )
        cells, n_divided = materialize_measured(cells, count_if("divided"))
        annotated = salted_join(members, cells, "cell", ["node"])
        in_largest = col("root") == col("largest")
        if not n_divided:
            return annotated.withColumn("settled", in_largest)

        large_components = materialize(
            sizes.filter(is_large).select(component, "n_joined")
        )
        candidates = annotated.filter("divided").select(
            component, "cell", "node", "n_shared"
        )
        candidates = materialize(
            salted_join(candidates, large_components, "component", ["node"]).join(
                member_sets, ["cell", "node"]
            )
        )
        candidates = salted_join(
            candidates,
            materialize(_find_distinctive_shingles(candidates)),
            "component",
            ["node"],
            "left",
        )
        n_distinctive = coalesce(
            array_size(array_intersect("shingles", "hallmarks")), lit(0)
        )
        overlap_bounds = candidates.select(
            "cell", "node", "size", (col("n_shared") - n_distinctive).alias("n_shared")
        )
        match_flags = self._with_hope(overlap_bounds).select("cell", "node", "hopeful")
        flagged = annotated.join(match_flags, ["cell", "node"], "left")
        return materialize(
            flagged.withColumn("settled", in_largest | is_true(~col("hopeful")))
        )

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Assign tiles so that every pair of members in a cell shares one, unless both are ``settled``."""
        settled = col("settled")
        n_open = col("n_open")
        n_settled = col("n_settled")
        block_counts = members.groupBy("cell").agg(
            self._n_blocks(~settled), self._n_blocks(settled)
        )
        block_counts = materialize(
            block_counts.toDF("cell", "n_open", "n_settled").filter(n_open > 0)
        )
        node_hash = xxhash64("node")
        own_block = when(settled, n_open + pmod(node_hash, n_settled)).otherwise(
            pmod(node_hash, n_open)
        )
        other_block = explode(
            sequence(lit(0), n_open + when(settled, 0).otherwise(n_settled) - 1)
        )
        tile = xxhash64("cell", least(own_block, "other"), greatest(own_block, "other"))
        paired = salted_join(members, block_counts, "cell", ["node"]).withColumn(
            "other", other_block
        )
        return paired.withColumn("tile", tile)

    def _verify(
        self,
        tiles: DataFrame,
        id_col: str,
        build_edges: _EdgeBuilder,
        extra_schema: str = "",
    ) -> DataFrame:
        """Compare the sets in each tile and apply ``build_edges``, identifying members by ``id_col``."""
        percent = self.percent

        def verify_tile(tile: pa.Table) -> pa.Table:
            names, shingles = (
                column.combine_chunks() for column in tile.sort_by("name").columns[1:]
            )
            sizes = shingles.value_lengths().to_numpy().astype(np.int64)
            overlap = intersection_sizes(
                ShingleSets(shingles.flatten().to_numpy(), sizes)
            )
            min_overlap = -(-percent * np.add.outer(sizes, sizes) // (100 + percent))
            return build_edges(names, overlap >= min_overlap, overlap, sizes)

        tile_sets = tiles.join(self.sets, "node").select(
            "tile", col(id_col).alias("name"), "shingles"
        )
        return tile_sets.groupBy("tile").applyInArrow(
            verify_tile, f"source {NODE_TYPE}, target {NODE_TYPE}{extra_schema}"
        )


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _count_shingle_frequencies(member_sets: DataFrame) -> DataFrame:
    """Count the members containing each shingle per cell. ``node`` is only valid when the count is 1."""
    return (
        member_sets.select(
            "cell", "n_members", "node.*", explode("shingles").alias("shingle")
        )
        .groupBy("cell", "n_members", "shingle")
        .agg(
            count("*").alias("n_holders"),
            struct(F.min("high"), F.min("low")).cast(NODE_TYPE).alias("node"),
        )
    )


def _select_hubs(member_sets: DataFrame, shingle_counts: DataFrame) -> DataFrame:
    """Select the member closest to each cell's majority shingles, which are few enough to collect."""
    majority_shingles = shingle_counts.filter(
        2 * shingle_counts.n_holders > shingle_counts.n_members
    )
    majority_shingles = materialize(
        majority_shingles.groupBy("cell").agg(collect_list("shingle").alias("usual"))
    )
    distance = col("size") - 2 * size(array_intersect("shingles", "usual"))
    closest = min_by("node", struct(distance, "node")).alias("node")
    return (
        salted_join(member_sets, majority_shingles, "cell", ["node"])
        .groupBy("cell", "n_blocks")
        .agg(closest)
    )


def _assign_random_tiles(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Hash-partition members into one tile per block and replicate the cell's hub to every tile.

    Two independent rounds of partitioning also connect near-duplicates that do not match the hub.
    """
    hash_round = explode(lit([0, 1]))
    own_block = pmod(xxhash64("node", "cell", "deal"), "n_blocks")
    all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    assignments = (
        df.withColumn("deal", hash_round).select(
            "cell", "deal", block.alias("block"), "node"
        )
        for df, block in ((members, own_block), (hubs, all_blocks))
    )
    return DataFrame.union(*assignments).select(
        xxhash64("cell", "deal", "block"), "node"
    )


def _find_distinctive_shingles(members: DataFrame) -> DataFrame:
    """Collect each component's few majority shingles that no other input component in its cell contains."""
    exploded = members.select(
        "cell", "component", "n_joined", explode("shingles").alias("shingle")
    )
    majority_component = F.min(
        when(2 * col("count") > col("n_joined"), col("component"))
    )
    return (
        exploded.groupBy(exploded.columns)
        .count()
        .groupBy("cell", "shingle")
        .agg(count("*").alias("n_components"), majority_component.alias("component"))
        .filter((col("n_components") == 1) & isnotnull("component"))
        .groupBy("component")
        .agg(collect_list("shingle").alias("hallmarks"))
    )


def _build_spanning_edges(
    names: pa.Array, linked: np.ndarray, *_: np.ndarray
) -> pa.Table:
    """Build one edge from each member to the first member of its connected component within the tile."""
    roots = np.full(len(names), -1)
    for root in np.flatnonzero(linked.any(axis=1)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & (roots < 0))
    non_roots = np.flatnonzero((roots >= 0) & (roots != np.arange(len(names))))
    return pa.table(
        {"source": names.take(non_roots), "target": names.take(roots[non_roots])}
    )


def _build_all_edges(
    names: pa.Array, linked: np.ndarray, common: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    a, b = np.nonzero(np.triu(linked, 1))
    n_common = common[a, b].astype(np.int64)
    endpoints = {"source": names.take(a), "target": names.take(b)}
    return pa.table(
        endpoints | {"n_common": n_common, "n_union": sizes[a] + sizes[b] - n_common}
    )
