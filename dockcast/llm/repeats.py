"""Find duplicate fingerprints in a corpus that has several fingerprints per word.

An *occurrence* is a 64-bit fingerprint at a position in a document. Shuffling occurrences as individual Spark rows
would cost about 30 bytes each. Instead, a task packs all its occurrences for one bucket into a single row, a *packet*,
at about 10 bytes each, and Spark groups the packets by bucket for counting.

Buckets have a fixed size, so with terabytes of text there are more buckets than occurrences in a block, and each packet
would hold a single occurrence. In that case the shuffle runs in two stages, with the buckets arranged as a square grid
whose columns are called *lanes*. The first stage sends an occurrence to its bucket's grid row, in a lane shared by its
whole block, and the second sends it to its own lane. Each stage has a fan-out of only the square root of the bucket
count, which keeps over 100 occurrences per packet at 100 TB. The final bucket is the same with one stage or two.
"""

from collections.abc import Callable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from dockcast.llm.arrays import (
    binary_column,
    binary_buffers,
    duplicate_mask,
    lengths_to_offsets,
    run_start_mask,
    splitmix64,
)
from dockcast.llm.frames import map_batches
from dockcast.runtime import get_partition_count

MARKS_PER_BUCKET = 1_000_000
# Up to this many buckets, a block has roughly ten or more occurrences per bucket, so a second shuffle would cost more
# than it saves.
DIRECT_BUCKETS = 2**16
PACKET_SCHEMA = "bucket bigint, n_marks bigint, fingerprints binary, owners binary, positions binary"


class Occurrences(NamedTuple):
    """Parallel arrays, where ``owners`` holds document keys. Packing is most compact when sorted by owner and position."""

    fingerprints: np.ndarray | None
    owners: np.ndarray
    positions: np.ndarray


def bucket_count(spark: SparkSession, n_marks: int) -> int:
    return max(-(-n_marks // MARKS_PER_BUCKET), get_partition_count(spark))


def lane_count(n_buckets: int) -> int:
    return 1 if n_buckets <= DIRECT_BUCKETS else isqrt(n_buckets)


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit integers as unsigned LEB128 varints and return the bytes and offsets."""
    values = values.view(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    cursors = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[cursors] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        values = values[pending] >> np.uint64(7)
        cursors = cursors[pending] + 1
    return data, offsets


def from_varints(data: np.ndarray) -> np.ndarray:
    cursors = np.flatnonzero(data < 128)
    values = data[cursors].astype(np.int64)
    pending = np.arange(len(cursors))
    while len(continued := np.flatnonzero(data[cursors - 1] > 127)):
        pending = pending[continued]
        cursors = cursors[continued] - 1
        values[pending] = values[pending] << 7 | data[cursors] & 127
    return values


def pack(occurrences: Occurrences, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack occurrences into one row per non-empty bucket. Owners are delta-encoded."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    owners = occurrences.owners[order]
    bounds = np.append(np.flatnonzero(run_start_mask(buckets)), len(order))
    deltas = np.diff(owners, prepend=0)
    deltas[bounds[:-1]] = owners[bounds[:-1]]
    columns = {
        "bucket": buckets[bounds[:-1]].astype(np.int64),
        "n_marks": np.diff(bounds),
    }
    if occurrences.fingerprints is None:
        columns["fingerprints"] = pa.nulls(len(bounds) - 1, pa.binary())
    else:
        columns["fingerprints"] = binary_column(occurrences.fingerprints[order], bounds)
    for name, values in (
        ("owners", deltas),
        ("positions", occurrences.positions[order]),
    ):
        data, offsets = to_varints(values)
        columns[name] = binary_column(data, offsets[bounds])
    return pa.record_batch(columns)


def unpack_occurrences(packets: pa.Table) -> Occurrences:
    sizes = packets["n_marks"].to_numpy()
    prefix_sums = lengths_to_offsets(from_varints(binary_buffers(packets["owners"])[0]))
    owners = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )
    positions = from_varints(binary_buffers(packets["positions"])[0])
    return Occurrences(
        binary_buffers(packets["fingerprints"])[0].view(np.uint64), owners, positions
    )


def pack_first_shuffle(
    occurrences: Occurrences, buckets: np.ndarray, n_lanes: int
) -> pa.RecordBatch:
    """Pack a block of occurrences for the first shuffle, encoding each one's target lane in its position.

    The block's lane is an order-independent hash of its occurrences, so a retried task routes them the same way.
    """
    if n_lanes == 1:
        return pack(occurrences, buckets)
    grid_rows, lanes = np.divmod(buckets.astype(np.int64), n_lanes)
    shared_lane = (
        int(
            splitmix64(
                splitmix64(occurrences.owners).view(np.int64) + occurrences.positions
            ).sum()
        )
        % n_lanes
    )
    return pack(
        occurrences._replace(positions=occurrences.positions * n_lanes + lanes),
        grid_rows * n_lanes + shared_lane,
    )


def pack_second_shuffle(packets: pa.Table, n_lanes: int) -> pa.RecordBatch:
    """Repack one group of packets from the first shuffle by target bucket."""
    fingerprints, owners, positions = unpack_occurrences(packets)
    order = np.argsort(owners)
    positions, lanes = np.divmod(positions[order], n_lanes)
    occurrences = Occurrences(
        fingerprints[order] if len(fingerprints) else None, owners[order], positions
    )
    return pack(occurrences, packets["bucket"][0].as_py() // n_lanes * n_lanes + lanes)


def group_by_bucket(packets_df: DataFrame, n_lanes: int) -> GroupedData:
    """Group the packets from :func:`pack_first_shuffle` by target bucket, adding a second shuffle if needed."""

    def repack(packets: pa.Table) -> pa.Table:
        return pa.Table.from_batches([pack_second_shuffle(packets, n_lanes)])

    routed_df = (
        packets_df
        if n_lanes == 1
        else packets_df.groupBy("bucket").applyInArrow(repack, PACKET_SCHEMA)
    )
    return routed_df.groupBy("bucket")


def _surplus_duplicate_indices(
    fingerprints: np.ndarray, routing_hashes: np.ndarray
) -> np.ndarray:
    """Return the indices of all but the first two occurrences of each fingerprint."""
    sorted_fingerprints = np.sort(fingerprints)
    is_candidate_prefix = np.zeros(1 << 20, bool)
    is_candidate_prefix[
        sorted_fingerprints[2:][sorted_fingerprints[2:] == sorted_fingerprints[:-2]]
        >> np.uint64(44)
    ] = True
    candidates = np.flatnonzero(
        is_candidate_prefix[(fingerprints >> np.uint64(44)).view(np.int64)]
    )
    candidates = candidates[np.argsort(fingerprints[candidates], kind="stable")]
    matches_previous = ~run_start_mask(
        fingerprints[candidates], routing_hashes[candidates]
    )
    return np.sort(candidates[1:][matches_previous[1:] & matches_previous[:-1]])


def find_repeated_occurrences(
    df: DataFrame,
    owner: str,
    extract_occurrences: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[Occurrences, np.ndarray]]
    ],
    n_buckets: int,
    build_output: Callable[[Occurrences], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``build_output``, bucket by bucket, to the occurrences whose fingerprint appears at least twice.

    ``extract_occurrences`` yields blocks of occurrences with their *routing hashes*: 64-bit hashes of the same content
    that select the bucket. A block sends each fingerprint to its bucket at most twice. Further occurrences are known
    duplicates and are spread evenly over all buckets, so a fingerprint found in every document causes no skew.

    An occurrence's bucket therefore depends on its block. Rows are sorted by ``owner`` within each partition so that a
    task retried after an executor failure produces the same blocks.
    """
    n_lanes = lane_count(n_buckets)

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences, routing_hashes in extract_occurrences(batches):
            buckets = routing_hashes % np.uint64(n_buckets)
            positions = occurrences.positions * 2
            known_duplicates = _surplus_duplicate_indices(
                occurrences.fingerprints, routing_hashes
            )
            buckets[known_duplicates] = (
                np.arange(len(known_duplicates)) // 64
                + int(routing_hashes.sum()) % n_buckets
            ) % n_buckets
            positions[known_duplicates] += 1
            yield pack_first_shuffle(
                occurrences._replace(positions=positions), buckets, n_lanes
            )

    def find_duplicates(packets: pa.Table) -> pa.Table:
        fingerprints, owners, positions = unpack_occurrences(packets)
        duplicates = np.flatnonzero(duplicate_mask(fingerprints) | (positions & 1 == 1))
        return pa.Table.from_batches(
            [
                build_output(
                    Occurrences(
                        fingerprints[duplicates],
                        owners[duplicates],
                        positions[duplicates] >> 1,
                    )
                )
            ]
        )

    return group_by_bucket(
        map_batches(df.sortWithinPartitions(owner), build_packets, PACKET_SCHEMA),
        n_lanes,
    ).applyInArrow(find_duplicates, schema)
