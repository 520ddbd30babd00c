"""Group near-duplicate documents by a Hamming join of their b-bit MinHash signatures.

1. Convert each text to a set of word shingles and a signature: 16 bits from each of 120 MinHash values. Two signatures
   differ at a given position with probability one minus the Jaccard similarity of the sets.
2. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
3. Find candidate groups of nodes with close signatures using a multi-index Hamming join. Hot buckets are first pruned
   of nodes that provably have no match in the bucket, such as pages that share only a template.
4. Verify the candidate pairs in each group against their full shingle sets, then compute connected components.

Verification rules out false positives. False negatives occur only when a similar pair's signatures fall outside the
join radius, which is chosen to miss fewer than one in a million pairs exactly at the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    struct,
)

from dockcast.llm.arrays import (
    MIB,
    split_batches,
    matrix_to_column,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    row_sums,
    splitmix64,
    slice_by_size,
)
from dockcast.llm.components import (
    Matcher,
    PairPredicate,
    Subgroups,
    connected_components_within_groups,
)
from dockcast.llm.crowds import prune_hot_buckets
from dockcast.llm.frames import join_summary, map_batches, with_row_key
from dockcast.llm.hamming_join import (
    SYMBOL,
    TILE_SIGNATURES,
    MultiIndex,
    hamming_components,
    probe_buckets,
)
from dockcast.llm.words import TokenizedTexts, word_count
from dockcast.runtime import (
    hint_join_by_count,
    hint_join_by_size,
    run_step,
    write_and_reread,
    write_compacted_and_reread,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SIGNATURE_LENGTH = 120
MISS_PROBABILITY = 1e-6
# Minimum size charged per text when filling a tile, so one byte budget bounds both row count and total bytes.
MIN_TEXT_BYTES = 1024
# Texts are more expensive to compare than signatures, so a bucket counts as hot at the tile size divided by this ratio.
TILE_TO_HOT_BUCKET_RATIO = 16


def miss_probability(index: MultiIndex, similarity: float) -> float:
    """Return the binomial probability that two sets with this similarity have signatures outside the index radius."""
    n = index.length
    return sum(
        comb(n, d) * (1 - similarity) ** d * similarity ** (n - d)
        for d in range(index.radius + 1, n + 1)
    )


def index_for_threshold(threshold: float) -> MultiIndex:
    """Return the index with the widest (most selective) chunks that stays under ``MISS_PROBABILITY`` at the threshold."""
    widths = [
        width
        for width in range(SIGNATURE_LENGTH, 1, -1)
        if SIGNATURE_LENGTH % width == 0
    ]
    for index in (MultiIndex(SIGNATURE_LENGTH // width, width) for width in widths):
        if 0 < threshold <= 1 and miss_probability(index, threshold) < MISS_PROBABILITY:
            return index
    raise ValueError(f"signatures cannot serve a similarity threshold of {threshold}")


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's distinct shingles.

    A text with fewer than ``size`` words yields a single shingle, or none if it has no words.
    """
    words = TokenizedTexts(texts, fold_case=True)
    sizes = np.clip(words.counts, 1, size)
    counts = words.counts - sizes + 1
    hashes = words.rabin_karp(
        concat_ranges(words.offsets[:-1], counts), np.repeat(sizes, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], lengths_to_offsets(row_sums(distinct_mask, offsets))


def minhash(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of each set. Each permutation multiplies the 32-bit hashes by an odd number."""
    multipliers = splitmix64(np.arange(1, SIGNATURE_LENGTH + 1)).astype(np.uint32) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((len(offsets) - 1, SIGNATURE_LENGTH), np.uint32)
    # Process the sets in batches small enough to stay in the CPU cache across all permutations.
    for batch_slice in slice_by_size(np.diff(offsets)[non_empty], 50_000):
        set_ids = non_empty[batch_slice]
        values = hashes[offsets[set_ids[0]] : offsets[set_ids[-1] + 1]].astype(
            np.uint32
        )
        starts = offsets[set_ids] - offsets[set_ids[0]]
        min_hashes[set_ids] = np.transpose(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
    return splitmix64(min_hashes).astype(SYMBOL)


def _compute_sketches(keyed_df: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set ``digest``, signature and ``weight`` in bytes."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MIB):
            hashes, offsets = shingle_sets(batch["text"], shingle_words)
            digests = np.column_stack(
                [
                    row_sums(values, offsets, np.uint64)
                    for values in (hashes, splitmix64(hashes))
                ]
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("row_key", "doc_id", "weight")},
                    "n_shingles": np.diff(offsets),
                    "digest": matrix_to_column(digests),
                    "signature": matrix_to_column(minhash(hashes, offsets)),
                }
            )

    weight = greatest(octet_length("text"), lit(MIN_TEXT_BYTES)).alias("weight")
    schema = "row_key bigint, doc_id bigint, weight int, n_shingles bigint, digest binary, signature binary"
    return map_batches(
        keyed_df.select("row_key", "doc_id", weight, "text"), sketch_batches, schema
    )


def _shared_shingles(
    texts: pa.Array, tile_ids: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return each text's shingle count, plus the ids and offsets of the shingles it shares within its tile."""
    batch = pa.record_batch({"text": texts})
    parts = [
        shingle_sets(sub_batch["text"], shingle_words)
        for sub_batch in split_batches([batch], "text", MIB)
    ]
    set_sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    salted_hashes = np.concatenate([hashes for hashes, _ in parts]) + np.repeat(
        splitmix64(tile_ids), set_sizes
    )
    _, shingle_ids, counts = np.unique(
        salted_hashes, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    return (
        set_sizes,
        np.cumsum(counts > 1)[shingle_ids[is_shared]],
        lengths_to_offsets(row_sums(is_shared, lengths_to_offsets(set_sizes))),
    )


def _jaccard_matcher(
    index: MultiIndex, min_similarity: Fraction, shingle_words: int
) -> Matcher:
    def build_predicate(members: pa.StructArray, tile_ids: np.ndarray) -> PairPredicate:
        is_within_radius = index.closeness(members.field("signature"))
        set_sizes, shingle_ids, offsets = _shared_shingles(
            members.field("text"), tile_ids, shingle_words
        )
        n_shared = np.diff(offsets)
        in_left = np.zeros(shingle_ids.max(initial=0) + 1, bool)

        def meets_threshold(
            n_common: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return (
                n_common * min_similarity.denominator
                >= (set_sizes[left] + set_sizes[right] - n_common)
                * min_similarity.numerator
            )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = meets_threshold(
                np.minimum(n_shared[left], n_shared[right]), left, right
            )
            is_match[is_match] = is_within_radius(left[is_match], right[is_match])
            left, right = left[is_match], right[is_match]
            pivots = np.unique(left)
            pivot_shingles = shingle_ids[
                concat_ranges(offsets[pivots], n_shared[pivots])
            ]
            in_left[pivot_shingles] = True
            hits = in_left[shingle_ids[concat_ranges(offsets[right], n_shared[right])]]
            in_left[pivot_shingles] = False
            is_match[is_match] = meets_threshold(
                row_sums(hits, lengths_to_offsets(n_shared[right])), left, right
            )
            return is_match

        return is_similar

    return build_predicate


def _similarity_components(
    keyed_df: DataFrame,
    nodes: DataFrame,
    threshold: float,
    shingle_words: int,
    tile_size: int,
) -> DataFrame:
    """Return the ``component`` of every node connected to a lower node id. Only candidate texts are shuffled."""
    index = index_for_threshold(threshold)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = keyed_df.select(col("row_key").alias("node"), "text")
    hot_bucket_size = max(tile_size // TILE_TO_HOT_BUCKET_RATIO, 4)
    shingler = partial(shingle_sets, size=shingle_words)
    buckets = prune_hot_buckets(
        probe_buckets(nodes, index),
        nodes,
        texts,
        shingler,
        min_similarity,
        hot_bucket_size,
    )
    hamming_groups = hamming_components(nodes, buckets, index, tile_size).select(
        "node", col("component").alias("group")
    )
    candidates = hamming_groups.union(
        hamming_groups.select(col("group").alias("node"), "group").distinct()
    )
    texts = texts.join(
        hint_join_by_size(write_compacted_and_reread(candidates)), "node"
    )
    members = write_and_reread(
        texts.dropDuplicates(["node"]).join(
            nodes.select("node", "signature", "weight"), "node"
        )
    )
    return connected_components_within_groups(
        members.select("group", "node", "weight"),
        members.select("node", "signature", "text"),
        _jaccard_matcher(index, min_similarity, shingle_words),
        tile_size * MIN_TEXT_BYTES,
        Subgroups(buckets, index.n_probes),
        hot_bucket_size,
    )


def _id_sort_key() -> Column:
    """Return a sort key that orders rows by ``doc_id``, nulls last, and breaks ties by ``row_key``."""
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its ``first`` row and row count ``n_copies``."""
    grouped = sketches.filter(col("n_shingles") > 0).groupBy(
        "digest", "signature", "n_shingles"
    )
    distinct_sets = grouped.agg(
        F.min(_id_sort_key()).alias("first"),
        F.max("weight").alias("weight"),
        count("*").alias("n_copies"),
    )
    return distinct_sets.withColumn("node", col("first.row_key"))


def _group_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` in a multi-row duplicate group to the group's representative row, ``first``."""
    assigned_nodes = nodes.join(
        hint_join_by_count(components), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    groups = assigned_nodes.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("n_members")
    )
    multi_node_groups = write_compacted_and_reread(groups.filter(col("n_members") > 1))
    joined_df = join_summary(
        assigned_nodes, multi_node_groups, ["component"], col("digest"), "left"
    )
    return joined_df.filter(col("leader").isNotNull() | (col("n_copies") > 1)).select(
        "digest",
        coalesce("leader", "first").alias("first"),
        col("n_copies").alias("n_members"),
    )


def _assign_duplicate_groups(
    keyed_df: DataFrame, threshold: float, shingle_words: int, tile_size: int
) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id``, ``n_shingles`` and ``first``, the lowest-id row in its group."""
    sketches = write_and_reread(_compute_sketches(keyed_df, shingle_words))

    def find_representatives() -> DataFrame:
        nodes = write_and_reread(_distinct_shingle_sets(sketches))
        return _group_representatives(
            nodes,
            _similarity_components(
                keyed_df, nodes, threshold, shingle_words, tile_size
            ),
        )

    joined_df = join_summary(
        sketches,
        run_step(keyed_df.sparkSession, find_representatives),
        ["digest"],
        col("row_key"),
        "left",
    )
    return joined_df.select(
        "row_key",
        "doc_id",
        "n_shingles",
        coalesce("first", _id_sort_key()).alias("first"),
    )


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_size: int = TILE_SIGNATURES,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected component) and ``kept``
    (whether the row has that id). Only A-Z are lowercased. A text with no words matches nothing. Rows that share an
    id are each compared by their own text, and duplicate rows get identical results. Null ids sort last.
    ``tile_size`` limits how many documents a task compares at once and does not affect the result.
    """
    assignments = _assign_duplicate_groups(
        with_row_key(documents), threshold, shingle_words, tile_size
    )
    component_id = col("first.doc_id")
    is_representative = component_id.eqNullSafe(col("doc_id"))
    return assignments.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Deduplicate documents, keeping the lowest-id row of each near-duplicate group and all rows with no words."""
    keyed_df = with_row_key(documents)
    assignments = _assign_duplicate_groups(
        keyed_df, threshold, shingle_words, TILE_SIGNATURES
    )
    duplicate_keys = assignments.filter(col("row_key") != col("first.row_key")).select(
        "row_key"
    )
    retained_df = keyed_df.join(
        hint_join_by_size(write_and_reread(duplicate_keys)), "row_key", "left_anti"
    )
    needs_dedup = ~col("own_id") & (word_count(col("text")) > 0)
    return (
        retained_df.filter(~needs_dedup)
        .unionByName(retained_df.filter(needs_dedup).dropDuplicates(["row_key"]))
        .select("row.*")
    )
