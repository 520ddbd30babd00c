"""Prune the hot buckets of a similarity join without losing any similar pair.

Pages that share a template have close signatures and land in the same buckets, even when their content differs.
*Hot nodes* are the nodes of all oversized buckets. A shingle is *rare* if it occurs in few hot nodes, and *common*
otherwise. With shingles ordered rarest first, the overlap of two nodes is bounded by the number of shingles that
either has *remaining* from their first shared shingle onwards (the positional filter of Xiao et al., 2008):

- If that shingle is common, the pair stays in its buckets, provided that its common shingles can reach the threshold.
- If it is rare, the pair is compared within that shingle's posting list, subject to the same overlap bound.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    lit,
    zeroifnull,
)

from dockcast.llm.arrays import MIB, split_batches, run_start_mask, row_sums, splitmix64
from dockcast.llm.frames import join_summary, map_batches
from dockcast.llm.repeats import (
    PACKET_SCHEMA,
    Occurrences,
    bucket_count,
    group_by_bucket,
    pack_first_shuffle,
    lane_count,
    unpack_occurrences,
)
from dockcast.runtime import hint_join_by_size, run_step, write_compacted_and_reread

# Shingles in more texts of one block than this are marked common without a global count, to avoid skewed buckets.
MAX_BLOCK_DOC_FREQ = 8

# Returns the hashes and offsets of each text's distinct shingles.
Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _run_offsets(*columns: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def _block_shingle_occurrences(
    block: pa.RecordBatch, shingler: Shingler
) -> Occurrences:
    """Return one occurrence per shingle and node. A shingle common in the block gets just one, at position 1."""
    hashes, offsets = shingler(block["text"])
    _, first_idx, inverse, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    is_common = counts[inverse] > MAX_BLOCK_DOC_FREQ
    emit_mask = ~is_common
    emit_mask[first_idx] = True
    node_ids = np.repeat(block["node"].to_numpy(), np.diff(offsets))
    return Occurrences(
        hashes[emit_mask], node_ids[emit_mask], is_common[emit_mask].astype(np.int64)
    )


def _count_posting_lists(occurrences: Occurrences, max_doc_freq: int) -> pa.Table:
    order = np.lexsort(
        (occurrences.owners, -occurrences.positions, occurrences.fingerprints)
    )
    order = order[
        run_start_mask(occurrences.fingerprints[order], occurrences.owners[order])
    ]
    node_ids = occurrences.owners[order]
    offsets = _run_offsets(occurrences.fingerprints[order])
    doc_freqs = np.diff(offsets)
    is_rare = (doc_freqs <= max_doc_freq) & (
        occurrences.positions[order[offsets[:-1]]] == 0
    )
    group_ids = row_sums(splitmix64(~splitmix64(node_ids)), offsets, np.uint64).view(
        np.int64
    )
    postings = pa.table(
        {
            "group": np.repeat(group_ids, doc_freqs),
            "n_holders": np.repeat(doc_freqs, doc_freqs),
            "node": node_ids,
        }
    )
    grouped = postings.filter(np.repeat(is_rare, doc_freqs)).group_by(
        postings.column_names, use_threads=False
    )
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "n_scarce"}
    )


def _rare_shingle_groups(
    texts: DataFrame, shingler: Shingler, n_shingles: int, max_doc_freq: int
) -> DataFrame:
    """Return each rare posting list as a ``group`` of ``n_holders`` nodes, with partial shingle counts per ``node``."""
    n_buckets = bucket_count(texts.sparkSession, n_shingles)
    n_lanes = lane_count(n_buckets)

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text", MIB):
            occurrences = _block_shingle_occurrences(block, shingler)
            yield pack_first_shuffle(
                occurrences, occurrences.fingerprints % np.uint64(n_buckets), n_lanes
            )

    def count_postings(packets: pa.Table) -> pa.Table:
        return _count_posting_lists(unpack_occurrences(packets), max_doc_freq)

    by_bucket = group_by_bucket(
        map_batches(texts.sortWithinPartitions("node"), emit_packets, PACKET_SCHEMA),
        n_lanes,
    )
    return by_bucket.applyInArrow(
        count_postings, "group bigint, n_holders bigint, node bigint, n_scarce bigint"
    )


def _with_remaining_shingle_counts(
    buckets: DataFrame, rare_groups: DataFrame, hot_nodes: DataFrame
) -> DataFrame:
    """Return the members of the buckets and multi-node rare groups, with their remaining shingle count ``n_left``.

    A bucket represents the common shingles. Its ``n_holders`` is null, so it sorts after a node's rare groups.
    """
    by_node = rare_groups.unionByName(buckets, allowMissingColumns=True).repartition(
        "node"
    )
    members = by_node.groupBy("node", "group", "n_holders").agg(
        zeroifnull(F.sum("n_scarce")).alias("n_scarce")
    )
    rarest_first = Window.partitionBy("node").orderBy(
        asc_nulls_last("n_holders"), "group"
    )
    ranked = members.withColumn(
        "n_rarer", F.sum("n_scarce").over(rarest_first) - col("n_scarce")
    )
    candidates = ranked.filter(~col("n_holders").eqNullSafe(1)).join(hot_nodes, "node")
    return candidates.withColumn("n_left", col("n_shingles") - col("n_rarer"))


def _filter_by_overlap_bound(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep members that could match another in their ``group`` by sharing ``n_left`` of their ``n_shingles``.

    Similar sets share at least ``threshold / (1 + threshold)`` of their summed sizes, which bounds a match's size.
    """
    size = col("n_shingles")
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_match_size = (
        call_function("div", col("n_left") * (numerator + denominator), lit(numerator))
        - size
    )
    eligible = members.filter(col("n_left") * denominator >= size * numerator).select(
        "group", "node", size, max_match_size.alias("reach")
    )
    eligible = write_compacted_and_reread(eligible)
    bounds = eligible.groupBy("group").agg(
        count("*").alias("n_members"),
        F.min(size).alias("smallest"),
        F.max("reach").alias("furthest"),
    )
    with_bounds = join_summary(
        eligible,
        write_compacted_and_reread(bounds.filter(col("n_members") > 1)),
        ["group"],
        col("node"),
    )
    return with_bounds.filter(
        (col("smallest") <= col("reach")) & (size <= col("furthest"))
    ).select("group", "node")


def _split_buckets_by_hot_nodes(
    buckets: DataFrame, bucket_sizes: DataFrame, hot_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split buckets into those containing only hot nodes, which includes every oversized bucket, and the rest.

    Comparing each bucket's hot node count with its size avoids joining the rows of other nodes to classify it.
    """
    hot_members = buckets.join(hot_nodes, "node", "left_semi")
    hot_counts = (
        hot_members.groupBy("group")
        .agg(count("*").alias("n_inside"))
        .join(bucket_sizes, "group")
    )
    hot_only_groups = write_compacted_and_reread(
        hot_counts.filter(col("n_inside") == col("n_members")).drop("n_inside")
    )
    hot_only_buckets = join_summary(
        hot_members, hot_only_groups, ["group"], col("node"), "left_semi"
    )
    return hot_only_buckets, join_summary(
        buckets, hot_only_groups, ["group"], col("node"), "left_anti"
    )


def prune_hot_buckets(
    buckets: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    shingler: Shingler,
    threshold: Fraction,
    max_bucket_size: int,
) -> DataFrame:
    """Regroup ``buckets`` to reduce candidate pairs, keeping every pair whose Jaccard similarity reaches ``threshold``.

    ``buckets`` and the result have ``group`` and ``node``, and ``nodes`` has each node's ``n_shingles``. Both inputs
    must be materialised, with each node in a bounded number of buckets. ``texts`` has each node's ``text`` at least
    once. Only nodes in buckets with more than ``max_bucket_size`` members are shingled, and a bucket containing any
    other node is passed through unchanged.
    """
    bucket_sizes = buckets.groupBy("group").agg(count("*").alias("n_members"))
    hot_groups = write_compacted_and_reread(
        bucket_sizes.filter(col("n_members") > max_bucket_size)
    )
    if hot_groups.isEmpty():
        return buckets

    def prune() -> DataFrame:
        hot_members = join_summary(buckets, hot_groups, ["group"], col("node"))
        hot_nodes = write_compacted_and_reread(
            nodes.select("node", "n_shingles").join(
                hot_members.select("node").distinct(), "node"
            )
        )
        hot_nodes, n_shingles = (
            hint_join_by_size(hot_nodes),
            hot_nodes.agg(F.sum("n_shingles")).first()[0],
        )
        rare_groups = _rare_shingle_groups(
            texts.join(hot_nodes, "node", "left_semi"),
            shingler,
            n_shingles,
            max_bucket_size,
        )
        hot_only_buckets, other_buckets = _split_buckets_by_hot_nodes(
            buckets, bucket_sizes, hot_nodes
        )
        return other_buckets.unionByName(
            _filter_by_overlap_bound(
                _with_remaining_shingle_counts(
                    hot_only_buckets, rare_groups, hot_nodes
                ),
                threshold,
            )
        )

    return run_step(buckets.sparkSession, prune)
