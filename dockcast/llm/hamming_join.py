"""A multi-index Hamming self-join of signatures, which are vectors of 16-bit symbols.

A signature is split into ``m`` chunks. By the pigeonhole principle, two signatures that differ in fewer than
``m * (e + 1)`` symbols have a chunk with at most ``e`` mismatches. Each chunk is therefore hashed once for every
combination of ``e`` omitted symbols. Any two signatures within that distance share one of these *probes*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dockcast.llm.arrays import MIB, split_batches, column_to_matrix, splitmix64
from dockcast.llm.components import PairPredicate, connected_components_within_groups
from dockcast.llm.repeats import Occurrences, bucket_count, find_repeated_occurrences
from dockcast.runtime import write_and_reread

SYMBOL = np.uint16
TILE_SIGNATURES = 4096


@dataclass(frozen=True)
class MultiIndex:
    """Signature layout: ``chunks`` chunks of ``width`` symbols, each allowing up to ``errors`` mismatches."""

    chunks: int
    width: int
    errors: int = 1

    @property
    def length(self) -> int:
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        """The largest Hamming distance at which a shared probe is guaranteed."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def n_probes(self) -> int:
        return self.chunks * comb(self.width, self.errors)

    def probes(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of probe hashes per signature."""
        symbol_hashes = splitmix64(
            signatures + (np.arange(1, self.length + 1) << 16)
        ).reshape(-1, self.chunks, self.width)
        chunk_hashes = symbol_hashes.sum(axis=2)
        omissions = combinations(range(self.width), self.errors)
        return np.hstack(
            [
                chunk_hashes - symbol_hashes[:, :, list(omitted)].sum(axis=2)
                for omitted in omissions
            ]
        )

    def closeness(self, signatures: pa.Array) -> PairPredicate:
        """Return a predicate that checks whether pairs of these signatures are within the Hamming radius."""
        symbols = column_to_matrix(signatures, SYMBOL)
        return (
            lambda left, right: (symbols[left] != symbols[right]).sum(
                axis=1, dtype=np.uint16
            )
            <= self.radius
        )


def probe_buckets(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return a (``group``, ``node``) row for each probe shared by multiple nodes, where ``group`` is the probe hash.

    ``signatures`` has one ``signature`` per ``node`` and must be materialised. The result is materialised too.
    """

    def emit_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Occurrences, np.ndarray]]:
        for block in split_batches(batches, "signature", MIB):
            hashes = index.probes(column_to_matrix(block["signature"], SYMBOL)).ravel()
            node_ids = np.repeat(block["node"].to_numpy(), index.n_probes)
            yield Occurrences(hashes, node_ids, np.zeros_like(node_ids)), hashes

    def to_member_batch(occurrences: Occurrences) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "group": occurrences.fingerprints.view(np.int64),
                "node": occurrences.owners,
            }
        )

    signatures = signatures.select("node", "signature")
    n_buckets = bucket_count(
        signatures.sparkSession, signatures.count() * index.n_probes
    )
    shared_probes = find_repeated_occurrences(
        signatures,
        "node",
        emit_probes,
        n_buckets,
        to_member_batch,
        "group bigint, node bigint",
    )
    return write_and_reread(shared_probes)


def hamming_components(
    signatures: DataFrame,
    buckets: DataFrame,
    index: MultiIndex,
    tile_size: int = TILE_SIGNATURES,
) -> DataFrame:
    """Compute the connected components of signature pairs within ``index.radius``, as ``node`` and ``component``.

    Signatures are joined to their :func:`probe_buckets`, and candidate pairs are verified within each bucket.
    """

    def build_predicate(members: pa.StructArray, _: np.ndarray) -> PairPredicate:
        return index.closeness(members.field("signature"))

    members = buckets.withColumn("weight", lit(1))
    return connected_components_within_groups(
        members, signatures.select("node", "signature"), build_predicate, tile_size
    )
