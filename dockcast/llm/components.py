"""Connected components of an edge list, or of the pairs that match a predicate within groups of nodes."""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from dockcast.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    row_sums,
    row_indices,
    slice_by_size,
)
from dockcast.llm.frames import join_summary, map_batches
from dockcast.runtime import (
    hint_join_by_count,
    repartition_by_group,
    write_and_reread,
    write_compacted_and_reread,
)

# Cap on the number of blocks when a group is split only for parallelism, since each block replicates the group.
DISTRIBUTED_MIN_BLOCKS = 8
# Random assignment replicates rows twice regardless of tile count, and small tiles merge duplicates just as well.
TILE_FILL_RATIO = 0.25

# Takes two arrays of member indices and returns a mask of matching pairs. Within a tile, all left indices are equal.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a PairPredicate from the members' payloads and the tile index of each member.
Matcher = Callable[[pa.StructArray, np.ndarray], PairPredicate]


class Subgroups(NamedTuple):
    """Smaller, overlapping groups that still cover every matching pair, and the maximum number of them per node."""

    members: DataFrame
    per_node: int


def _small_star(edges: DataFrame) -> DataFrame:
    """Run a small-star step: connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("component") == col("lowest"), col("node")).otherwise(
        col("component")
    )
    # Repartition once so that the deduplication, aggregation and join share a single shuffle.
    edges = edges.repartition("node").distinct()
    joined = edges.hint("merge").join(
        edges.groupBy("node").agg(F.min("component").alias("lowest")), "node"
    )
    return joined.select(source_node.alias("node"), col("lowest").alias("component"))


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the centre nor a leaf of a star, with their ``lowest`` neighbour."""
    endpoints = edges.select(
        explode(array("node", "component")).alias("end"), "component"
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("component").alias("lowest"), count("*").alias("n_members")
    )
    is_centre = col("lowest") == col("end")
    is_leaf = col("n_members") == 1
    return degrees.filter(~is_centre & ~is_leaf).withColumnRenamed("end", "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id of its ``component``. The minimum nodes themselves are omitted.

    Each edge points from ``node`` to a smaller id in ``component``. Large-star and small-star steps alternate until
    only stars remain (Kiveris et al., 2014), which takes a polylogarithmic number of rounds. No step increases the
    edge count or collects a node's neighbours, and each round is checkpointed to shared storage.
    """
    while True:
        edges = write_compacted_and_reread(edges.distinct())
        unconverged = write_compacted_and_reread(_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        with_lowest = join_summary(
            edges, unconverged, ["component"], col("node"), "left"
        )
        large_star = with_lowest.select(
            "node", coalesce("lowest", "component").alias("component")
        )
        edges = _small_star(large_star)


def cluster_within_tiles(tile_ids: np.ndarray, is_match: PairPredicate) -> np.ndarray:
    """Return, for each member, the index of the first connected member in its tile. ``tile_ids`` must be sorted.

    Runs a breadth-first search over all tiles at once. A member is compared only with unvisited members, so a
    tile of duplicates costs one comparison per member.
    """
    roots = np.arange(len(tile_ids))
    visited = np.zeros(len(tile_ids), bool)
    pending = roots.copy()
    while len(pending):
        is_tile_start = run_start_mask(tile_ids[pending])
        unvisited = ~visited[pending]
        starts = np.flatnonzero(is_tile_start)
        tile_idx = np.cumsum(is_tile_start) - 1
        # Each tile's pivot is its first visited member. If there is none, its first member starts a new component.
        pivot_idx = np.minimum.reduceat(
            np.arange(len(pending)) + unvisited * len(pending), starts
        ) % len(pending)
        unvisited[pivot_idx] = False
        pivots = pending[pivot_idx][tile_idx[unvisited]]
        candidates = pending[unvisited]
        matched = is_match(pivots, candidates)
        roots[candidates[matched]], visited[candidates[matched]] = (
            roots[pivots[matched]],
            True,
        )
        still_pending = (
            np.bincount(tile_idx[unvisited][~matched], minlength=len(starts))[tile_idx]
            > 0
        )
        still_pending[pivot_idx] = False
        pending = pending[still_pending]
    return roots


def _spanning_edges(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher, capacity: int
) -> DataFrame:
    """Return an edge from each member to the minimum node that it is connected to within each tile."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            weights = row_sums(
                batch["members"].flatten().field("weight").to_numpy(),
                lengths_to_offsets(sizes),
            )
            for chunk in slice_by_size(weights, capacity):
                members = batch["members"][chunk].flatten()
                tile_ids = row_indices(sizes[chunk])
                nodes = members.field("node").to_numpy()
                roots = cluster_within_tiles(tile_ids, matcher(members, tile_ids))
                min_nodes = nodes.copy()
                np.minimum.at(min_nodes, roots, nodes)
                yield pa.record_batch(
                    {"node": nodes, "component": min_nodes[roots]}
                ).filter(min_nodes[roots] < nodes)

    by_tile = repartition_by_group(
        assignments.join(payloads, "node"), ["group", "tile"]
    ).groupBy("group", "tile")
    packed = by_tile.agg(
        collect_list(struct("weight", *payloads.columns)).alias("members")
    ).select("members")
    return map_batches(packed, emit_edges, "node bigint, component bigint")


def _block_id(n_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("node", "group", lit(seed)), n_blocks)


class _TileLimits(NamedTuple):
    """Per-task limits: total weight bounds memory use, and member count bounds pairwise comparisons."""

    weight: int
    members: int

    def block_count(self, weight: Column, n_members: Column) -> Column:
        """Return the number of blocks to split a group into, where a block is half a tile."""
        for_parallelism = least(
            ceil(2 * n_members / self.members), lit(DISTRIBUTED_MIN_BLOCKS)
        )
        return least(
            greatest(ceil(2 * weight / self.weight), for_parallelism), n_members
        )

    def dealt_count(self, weight: Column, n_members: Column) -> Column:
        """Return a group's tile count for the first pass, which assigns each member to two random tiles."""
        for_parallelism = ceil(2 * n_members / (TILE_FILL_RATIO * self.members))
        return greatest(
            self.block_count(weight, n_members), least(for_parallelism, n_members)
        )


def _remaining_tiles(
    members: DataFrame,
    components: DataFrame,
    size: _TileLimits,
    subgroups: Subgroups | None,
) -> list[DataFrame]:
    """Return tile assignments that cover every pair in a group, except pairs already in its largest component.

    A group is replaced by its ``subgroups`` if tiling would replicate each member more than ``per_node`` times.
    """
    labelled = members.join(hint_join_by_count(components), "node", "left")
    labelled = write_and_reread(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    component_sizes = labelled.groupBy("group", "component").agg(
        F.sum("weight").alias("weight"), count("*").alias("n")
    )
    largest = F.max(struct("weight", "n", "component"))
    group_stats = component_sizes.groupBy("group").agg(
        largest["component"].alias("largest"),
        size.block_count(
            F.sum("weight") - largest["weight"], F.sum("n") - largest["n"]
        ).alias("n_open"),
        size.block_count(largest["weight"], largest["n"]).alias("n_settled"),
        F.sum("n").alias("n_members"),
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    in_largest = col("component") == col("largest")
    group_stats = write_compacted_and_reread(group_stats.filter(n_open > 0))
    if group_stats.isEmpty():
        return []
    with_stats = join_summary(labelled, group_stats, ["group"], col("node"))
    use_subgroups = lit(False) if subgroups is None else n_open > subgroups.per_node
    block_pairs = with_stats.filter(~use_subgroups).select(
        *members.columns,
        when(in_largest, n_open + _block_id(n_settled, 2))
        .otherwise(_block_id(n_open, 2))
        .alias("own"),
        explode(
            sequence(lit(0), when(in_largest, n_open).otherwise(n_open + n_settled) - 1)
        ).alias("other"),
    )
    tile_id = shiftleft(least("own", "other"), 32) + greatest("own", "other")
    assignments = block_pairs.select(*members.columns, tile_id.alias("tile"))
    if subgroups is None or group_stats.filter(use_subgroups).isEmpty():
        return [assignments]
    regrouped = (
        with_stats.filter(use_subgroups)
        .select("node", "weight")
        .join(subgroups.members, "node")
    )
    return [assignments, *_remaining_tiles(regrouped, components, size, None)]


def connected_components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    capacity: int,
    subgroups: Subgroups | None = None,
    max_tile_members: int | None = None,
) -> DataFrame:
    """Compute the connected components of all matching pairs that share a group, without materialising the pairs.

    ``members`` has ``group``, ``node`` and a positive ``weight``. ``payloads`` has one row per ``node`` with the
    columns that ``matcher`` needs. Both are read more than once. Each task processes *tiles* of about ``capacity``
    total weight. When comparisons are expensive, set ``max_tile_members`` to also split groups by member count.

    Members of an oversized group are first assigned to two random tiles each, which merges large sets of duplicates
    at linear cost. Members outside the group's largest component are then compared with all others block by block,
    so no match is missed.
    """
    totals = members.groupBy("group").agg(
        count("*").alias("n_members"), F.sum("weight").alias("total")
    )
    totals = write_compacted_and_reread(totals.filter(col("n_members") > 1))
    with_totals = join_summary(members, totals, ["group"], col("node"))
    limits = _TileLimits(capacity, max_tile_members or capacity)
    too_large = (col("total") > limits.weight) | (col("n_members") > limits.members)
    n_tiles = when(
        too_large, limits.dealt_count(col("total"), col("n_members"))
    ).otherwise(1)
    tile_id = explode(
        array_distinct(array(_block_id(n_tiles, 0), _block_id(n_tiles, 1)))
    )
    assignments = with_totals.select(*members.columns, tile_id.alias("tile"))
    components = connected_components(
        _spanning_edges(assignments, payloads, matcher, capacity)
    )
    if totals.filter(too_large).isEmpty():
        return components
    remaining = _remaining_tiles(
        with_totals.filter(too_large).select(*members.columns),
        components,
        limits,
        subgroups,
    )
    if not remaining:
        return components
    assignments = reduce(DataFrame.unionByName, remaining)
    return connected_components(
        components.unionByName(
            _spanning_edges(assignments, payloads, matcher, capacity)
        )
    )
