"""Store a corpus as token ids in wavelet-matrix shards, and read, count and search for tokens in them.

A shard is one file of whole documents, about ``shard_tokens`` tokens in total, sorted by document id. It is written as
a single-row Parquet file, so that Spark's commit protocol handles executor failures on any file system:

- ``planes``: the bit-planes of the shard's wavelet matrix as little-endian 64-bit words, compressed with Zstandard;
- ``doc_ids`` and ``doc_lengths``: the shard's documents and their token counts, which sum to ``n_tokens``;
- ``part`` and ``part_offset``: the shard's range partition, and its token offset within that partition.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from dockcast.llm.arrays import (
    MIB,
    split_batches,
    list_column,
    lengths_to_offsets,
    run_start_mask,
)
from dockcast.llm.vocabularies import TextCodec, broadcast_vocabulary
from dockcast.llm.wavelet import WaveletMatrix
from dockcast.runtime import broadcast_if_small, get_partition_count

SHARD_TOKENS = 2**21
SHARD_SCHEMA = "part int, part_offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, planes binary"


class Shard(NamedTuple):
    """A deserialized shard. ``start`` is the corpus position of its first token; ``offsets`` are shard-relative."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def locate(self, positions: np.ndarray) -> dict:
        """Map shard-relative positions to corpus positions, document ids and offsets within those documents."""
        doc_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        doc_offsets = positions - self.offsets[doc_indices]
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": doc_offsets,
        }


def _shard_row(documents: pa.Table, part_offset: int) -> pa.RecordBatch:
    token_ids = documents["token_ids"].combine_chunks()
    matrix = WaveletMatrix.of(token_ids.flatten().to_numpy())
    list_offsets = [0, len(documents)]
    return pa.record_batch(
        {
            "part": documents["part"][:1].combine_chunks(),
            "part_offset": [part_offset],
            "n_tokens": [matrix.size],
            "doc_ids": list_column(documents["doc_id"].combine_chunks(), list_offsets),
            "doc_lengths": list_column(
                token_ids.value_lengths().cast(pa.int64()), list_offsets
            ),
            "planes": [matrix.words.tobytes()],
        }
    )


def _shard_rows(
    encoded_batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Group documents that start in the same interval of ``shard_tokens`` tokens into one shard."""
    buffer, shard_start, tokens_seen = [], 0, 0
    for batch in encoded_batches:
        starts = tokens_seen + lengths_to_offsets(
            batch["token_ids"].value_lengths().to_numpy()
        )
        boundaries = np.flatnonzero(run_start_mask(starts[:-1] // shard_tokens))
        for first, stop in pairwise([*boundaries.tolist(), len(batch)]):
            if starts[first] // shard_tokens > shard_start // shard_tokens:
                yield _shard_row(pa.Table.from_batches(buffer), shard_start)
                buffer, shard_start = [], int(starts[first])
            buffer.append(batch[first:stop])
        tokens_seen = starts[-1]
    if buffer:
        yield _shard_row(pa.Table.from_batches(buffer), shard_start)


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory, sorted by ``doc_id``.

    A null or empty text is encoded as ``end_id`` alone. Rows are not deduplicated. Null ids sort last, and ties are
    broken by a hash of the text, so the order is deterministic. Documents are never split across shards.
    """
    spark = documents.sparkSession
    get_codec = broadcast_vocabulary(spark, tokenizer_path, TextCodec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MIB):
            ids, offsets = get_codec().encode_all(batch["text"])
            terminated_ids = list_column(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield batch.drop_columns("text").append_column("token_ids", terminated_ids)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _shard_rows(encode_batches(batches), shard_tokens)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(
        get_partition_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.withColumn("part", spark_partition_id()).mapInArrow(
        build_shards, SHARD_SCHEMA
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    shards.write.options(**options).parquet(path)
    return TokenShards(spark, path)


class TokenShards:
    """Reader for a directory of shards. Positions are zero-based and corpus-wide. Reads never shuffle token data."""

    def __init__(self, spark: SparkSession, path: str):
        shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
        part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        self._parts = broadcast_if_small(part_sizes.withColumn("before", part_start))
        joined = shards.join(self._parts, "part")
        start = (col("before") + col("part_offset")).alias("start")
        self._shards = joined.select(
            "part", start, "n_tokens", "doc_ids", "doc_lengths", "planes"
        )

    def documents(self) -> DataFrame:
        """Return the ``doc_id``, ``start`` and ``token_ids`` of each document."""

        def read_shard(shard: Shard) -> Iterator[dict]:
            ids = list_column(shard.tokens.values().astype(np.int32), shard.offsets)
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "token_ids": ids,
            }

        return _scan(
            self._shards,
            read_shard,
            "doc_id bigint, start bigint, token_ids array<int>",
        )

    def checksums(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and CRC-32 of its ids as little-endian uint32."""

        def read_shard(shard: Shard) -> Iterator[dict]:
            ids = shard.tokens.values().astype("<u4")
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(shard.offsets.tolist())
                ],
            }

        return _scan(
            self._shards,
            read_shard,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id``, ``doc_id`` and ``offset`` at each ``position`` in ``[start, stop)``."""

        def read_shard(shard: Shard) -> Iterator[dict]:
            positions = np.arange(
                max(start - shard.start, 0), min(stop - shard.start, shard.tokens.size)
            )
            yield {"token_id": shard.tokens.access(positions)} | shard.locate(positions)

        def overlaps(start_col: str, size_col: str) -> Column:
            return (col(start_col) < stop) & (col(start_col) + col(size_col) > start)

        # The filter on part is pushed down to the scan, so the planes of other partitions are never read.
        part_range = (
            self._parts.filter(overlaps("before", "size"))
            .agg(F.min("part"), F.max("part"))
            .first()
        )
        matching_shards = self._shards.filter(
            col("part").between(*part_range) & overlaps("start", "n_tokens")
        )
        return _scan(
            matching_shards,
            read_shard,
            "token_id bigint, position bigint, doc_id bigint, offset bigint",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each given ``token_id``, using only rank queries."""
        distinct_ids = sorted(set(token_ids))

        def read_shard(shard: Shard) -> Iterator[dict]:
            token_counts = [shard.tokens.count(token_id) for token_id in distinct_ids]
            yield {
                "token_id": np.array(distinct_ids, np.int64),
                "n": np.array(token_counts, np.int64),
            }

        shard_counts = _scan(self._shards, read_shard, "token_id bigint, n bigint")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("count"))

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return every ``position`` of each given ``token_id``, with its ``doc_id`` and ``offset`` in that document."""
        distinct_ids = sorted(set(token_ids))

        def read_shard(shard: Shard) -> Iterator[dict]:
            for token_id in distinct_ids:
                positions = shard.tokens.occurrences(token_id)
                yield {"token_id": np.full(len(positions), token_id)} | shard.locate(
                    positions
                )

        return _scan(
            self._shards,
            read_shard,
            "token_id bigint, position bigint, doc_id bigint, offset bigint",
        )


def _scan(
    shards: DataFrame, read_shard: Callable[[Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, size, doc_ids, lengths, planes in zip(*batch.columns):
                matrix = WaveletMatrix(
                    np.frombuffer(planes.as_buffer(), "<u8"), size.as_py()
                )
                shard = Shard(
                    start.as_py(),
                    doc_ids.values,
                    lengths_to_offsets(lengths.values.to_numpy()),
                    matrix,
                )
                yield from map(pa.record_batch, read_shard(shard))

    return shards.drop("part").mapInArrow(read_partition, schema)
