"""Exact k-NN search over binary codes using incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into ``m`` segments, each with its own hash table. Step ``t`` of a search probes table ``t % m`` for
all keys that differ from the query's key in ``t // m`` bits. Any code not found by then has a Hamming distance greater
than ``t``, so the search terminates once ``t`` reaches the k-th smallest verified distance.

Spark partitions each table into *cells* by key prefix, so a code is stored once per segment. Each pass runs all steps
for one radius. A query probes only the cells whose prefix is within that radius of its own, and carries its global
k-th best distance as a pruning bound. Finished queries are excluded from later passes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    length,
    lit,
    nanvl,
    pmod,
    posexplode,
    row_number,
    rpad,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dockcast.llm.arrays import (
    column_to_matrix,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    slice_by_size,
)
from dockcast.llm.frames import map_batches, salted_join
from dockcast.runtime import broadcast_if_small, get_partition_count, write_and_reread

DEFAULT_NEIGHBOURS = 10
CODES_PER_CELL = 250_000
# Maximum number of probes or table lookups a task holds in memory at once; also a soft limit on candidates.
STEP_SIZE = 500_000

_ENTRY_SCHEMA = pa.schema({"cell": pa.int64(), "code": pa.binary(), "id": pa.int64()})
_PROBE_SCHEMA = pa.schema(
    {"cell": pa.int64(), "code": pa.binary(), "flips": pa.int64(), "bound": pa.int64()}
)
_MATCH_SCHEMA = pa.schema(
    {
        "query": pa.binary(),
        "distance": pa.int64(),
        "id": pa.int64(),
        "code": pa.binary(),
    }
)


def sign_code(vector: Column) -> Column:
    """Binarise a vector to one bit per component, in order, set if positive. Null or empty vectors yield null."""

    def to_hex_digit(index: Column) -> Column:
        components = [
            nanvl(get(vector, 4 * index + bit).cast("double"), lit(0.0))
            for bit in range(4)
        ]
        return F.hex(
            sum(
                when(value > 0, 8 >> bit).otherwise(0)
                for bit, value in enumerate(components)
            )
        )

    digit_indices = sequence(lit(0), 2 * ceil(size(vector) / 8).cast("int") - 1)
    return when(
        size(vector) > 0, unhex(array_join(transform(digit_indices, to_hex_digit), ""))
    )


def _first_k_per_run(is_run_start: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask selecting the first ``k`` positions of each run."""
    positions = np.arange(len(is_run_start))
    return positions - np.maximum.accumulate(positions * is_run_start) < k


def _bits_to_int(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each code into an integer. ``codes`` has one row of bytes per code."""
    packed = np.zeros(len(codes), np.int64)
    for shift, bit in enumerate(bits.tolist()):
        packed |= (codes[:, bit // 8] >> (bit % 8) & 1).astype(np.int64) << shift
    return packed


def _as_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


class IndexLayout:
    """Defines the code segments and the prefix length that partitions each table into at least ``n_cells`` cells."""

    def __init__(self, n_bits: int, n_codes: int, n_cells: int):
        # Segments of about log2(n) bits give roughly one code per key.
        self.segments = np.array_split(
            np.arange(n_bits), -(-n_bits // max(n_codes.bit_length(), 4))
        )
        self.prefix_bits = min((n_cells - 1).bit_length(), len(self.segments[-1]))

    def _cells(self, codes: np.ndarray, table: int) -> np.ndarray:
        return table << self.prefix_bits | _bits_to_int(
            codes, self.segments[table][: self.prefix_bits]
        )

    def bits_within(self, cell: int) -> np.ndarray:
        return self.segments[cell >> self.prefix_bits][self.prefix_bits :]

    def entries(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one index entry per code and table, tagged with its cell."""
        for batch in filter(len, batches):
            codes = column_to_matrix(batch["code"], np.uint8)
            for table in range(len(self.segments)):
                yield pa.record_batch(
                    [self._cells(codes, table), batch["code"], batch["id"]],
                    schema=_ENTRY_SCHEMA,
                )

    def probes(
        self, batches: Iterable[pa.RecordBatch], radius: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the cells each query must still probe at this radius, with the ``flips`` left for the key suffix."""
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << self.prefix_bits)) <= radius
        )
        flips = radius - np.bitwise_count(masks).astype(np.int64)
        for batch in filter(len, batches):
            codes = column_to_matrix(batch["code"], np.uint8)
            bounds = batch["bound"].to_numpy()
            for table in range(len(self.segments)):
                cells, active = self._cells(codes, table), np.flatnonzero(
                    bounds >= radius * len(self.segments) + table
                )
                for chunk in slice_by_size(np.full(len(active), len(masks)), STEP_SIZE):
                    query_idx, mask_idx = (
                        grid.ravel()
                        for grid in np.meshgrid(active[chunk], np.arange(len(masks)))
                    )
                    columns = [
                        cells[query_idx] ^ masks[mask_idx],
                        batch["code"].take(query_idx),
                        flips[mask_idx],
                        bounds[query_idx],
                    ]
                    yield pa.record_batch(columns, schema=_PROBE_SCHEMA)


class _CellHashTable:
    """Hash table over one cell's ``entries``, keyed by the key suffix ``bits``. Entries must be sorted by id."""

    def __init__(self, entries: pa.RecordBatch, bits: np.ndarray):
        codes = column_to_matrix(entries["code"], np.uint8)
        keys = _bits_to_int(codes, bits)
        self._entries = entries
        self._bits = bits
        self._words = _as_uint64_words(codes)
        self._rows = np.argsort(keys)
        self._offsets = lengths_to_offsets(np.bincount(keys, minlength=1 << len(bits)))
        self._mask_sizes = np.bitwise_count(np.arange(1 << len(bits)))

    def _candidates(
        self, keys: np.ndarray, flips: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paired arrays of indices into ``keys`` and entry rows whose keys differ in exactly ``flips`` bits."""
        masks = np.flatnonzero(self._mask_sizes == flips)
        for key_slice in slice_by_size(np.full(len(keys), len(masks)), STEP_SIZE):
            lookups = (keys[key_slice, None] ^ masks).ravel()
            starts = self._offsets[lookups]
            sizes = self._offsets[lookups + 1] - self._offsets[lookups]
            query_idx = np.repeat(
                np.arange(key_slice.start, key_slice.stop), len(masks)
            )
            for chunk in slice_by_size(sizes, STEP_SIZE):
                yield np.repeat(query_idx[chunk], sizes[chunk]), self._rows[
                    concat_ranges(starts[chunk], sizes[chunk])
                ]

    def search(self, probes: pa.RecordBatch, flips: int, k: int) -> pa.RecordBatch:
        """Return the ``k`` nearest candidates within each probe's distance bound."""
        queries = column_to_matrix(probes["code"], np.uint8)
        n = len(self._words)
        # Encode each neighbour as distance * n + row, so that it sorts by distance and then by id.
        words = _as_uint64_words(queries)
        sentinel = (probes["bound"].to_numpy()[:, None] + 1) * n
        top_k = sentinel + np.arange(min(k, n))
        for query_idx, rows in self._candidates(
            _bits_to_int(queries, self._bits), flips
        ):
            candidates = (
                np.bitwise_count(words[query_idx] ^ self._words[rows]).sum(
                    axis=1, dtype=np.int64
                )
                * n
                + rows
            )
            is_better = candidates < top_k[query_idx, -1]
            self._merge(top_k, query_idx[is_better], candidates[is_better])
        query_idx, ranks = np.nonzero(top_k < sentinel)
        distances, rows = np.divmod(top_k[query_idx, ranks], n)
        neighbours = self._entries.select(["id", "code"]).take(rows).columns
        return pa.record_batch(
            [probes["code"].take(query_idx), distances, *neighbours],
            schema=_MATCH_SCHEMA,
        )

    @staticmethod
    def _merge(
        top_k: np.ndarray, query_idx: np.ndarray, candidates: np.ndarray
    ) -> None:
        affected, k = np.unique(query_idx), top_k.shape[1]
        query_idx = np.append(query_idx, np.repeat(affected, k))
        candidates = np.append(candidates, top_k[affected])
        order = np.lexsort((candidates, query_idx))
        order = order[run_start_mask(query_idx[order], candidates[order])]
        top_k[affected] = candidates[
            order[_first_k_per_run(run_start_mask(query_idx[order]), k)]
        ].reshape(-1, k)


def _split_into_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, int, pa.RecordBatch]]:
    """Split sorted batches into runs of equal ``cell``, ``part`` and ``flips``, yielding these keys and the rows."""
    for batch in batches:
        keys = [batch[name].to_numpy() for name in ("cell", "part", "flips")]
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(*keys)).tolist(), len(batch)]
        ):
            yield *(int(key[start]) for key in keys), batch[start:stop]


def _search_cells(
    batches: Iterable[pa.RecordBatch], layout: IndexLayout, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's entries, which sort first (negative ``flips``), then stream its probes against them."""
    for (cell, _), runs in groupby(_split_into_runs(batches), itemgetter(0, 1)):
        entries, table = [], None
        for *_, flips, rows in runs:
            if flips < 0:
                entries.append(rows)
            elif entries:
                table = table or _CellHashTable(
                    pa.concat_batches(entries), layout.bits_within(cell)
                )
                yield table.search(rows, flips, k)


class _Index:
    """Materialised entries of all hash tables. Skewed cells, over twice the target size, are salted into parts."""

    def __init__(
        self, codes: DataFrame, n_codes: int, n_bits: int, codes_per_cell: int
    ):
        spark = codes.sparkSession
        n_cells = n_codes // codes_per_cell + 1
        self.layout = IndexLayout(
            n_bits, n_codes, max(n_cells, spark.sparkContext.defaultParallelism)
        )
        self._n_tasks = max(
            get_partition_count(spark), n_cells * len(self.layout.segments)
        )
        self._entries = write_and_reread(
            map_batches(codes, self.layout.entries, from_arrow_schema(_ENTRY_SCHEMA))
        )
        part_counts = self._entries.groupBy("cell").agg(
            ceil(F.count("*") / (2 * codes_per_cell)).alias("n_parts")
        )
        self._cut_cells = broadcast_if_small(part_counts.where(col("n_parts") > 1))

    def search(self, queries: DataFrame, radius: int, k: int) -> DataFrame:
        """Run one pass at ``radius`` and return the matches for each query ``code`` within its ``bound``."""
        n_parts = coalesce("n_parts", lit(1))
        entries = self._entries.join(self._cut_cells, "cell", "left")
        entries = entries.withColumns(
            {"part": pmod(xxhash64("id"), n_parts), "flips": lit(-1)}
        )
        probes = map_batches(
            queries,
            partial(self.layout.probes, radius=radius),
            from_arrow_schema(_PROBE_SCHEMA),
        )
        probes = probes.join(self._cut_cells, "cell", "left")
        probes = probes.withColumn("part", explode(sequence(lit(0), n_parts - 1)))
        combined = entries.unionByName(probes, allowMissingColumns=True).drop("n_parts")
        cells = combined.repartition(
            self._n_tasks, "cell", "part"
        ).sortWithinPartitions("cell", "part", "flips", "id")
        return map_batches(
            cells,
            partial(_search_cells, layout=self.layout, k=k),
            from_arrow_schema(_MATCH_SCHEMA),
        )


def _merge_top_k(
    active_queries: DataFrame, matches: DataFrame, k: int, n_bits: int
) -> DataFrame:
    """Merge new matches into each query's top k (``best``) and tighten its ``bound`` to the k-th distance."""
    matches_by_query = matches.groupBy("query").agg(
        collect_set(struct("distance", "id", "code")).alias("news")
    )
    joined = active_queries.join(
        matches_by_query.withColumnRenamed("query", "code"), "code", "left"
    )
    top_k = F.slice(sort_array(array_union("best", coalesce("news", array()))), 1, k)
    bound = coalesce(get("best", k - 1)["distance"], lit(n_bits))
    return joined.withColumn("best", top_k).withColumn("bound", bound).drop("news")


def nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    codes_per_cell: int = CODES_PER_CELL,
) -> DataFrame:
    """Find the ``k`` nearest codes to each query by Hamming distance.

    Both inputs need an integer ``id`` and a binary ``code``. The result has ``query_id``, a 1-based ``rank``,
    ``neighbour_id`` and ``distance``. Ties are broken by lowest id, and self-matches are included. Rows with a null id
    or a null or empty code are dropped, duplicate rows are removed, and shorter codes are right-padded with zero bits.
    An id with several codes can match once per code and, as a query, gets one ranking per code. If there are fewer than
    ``k`` codes, all are returned. ``codes_per_cell`` bounds memory use per task and does not affect the result.
    """
    if k < 1:
        raise ValueError("k is at least 1")

    def clean_rows(df: DataFrame) -> DataFrame:
        return (
            df.select(col("id").cast("bigint"), "code")
            .where("id is not null and length(code) > 0")
            .distinct()
        )

    def materialise_with_stats(df: DataFrame) -> tuple[DataFrame, int, int]:
        stored = write_and_reread(df)
        return (
            stored,
            *stored.agg(F.count("*"), coalesce(F.max(length("code")), lit(1))).first(),
        )

    # Among identical codes, only the k lowest ids can be neighbours. Each task drops the rest before the shuffle.
    numbered = clean_rows(codes).withColumn(
        "copy", row_number().over(Window.partitionBy("code").orderBy("id"))
    )
    codes, n_codes, code_bytes = materialise_with_stats(
        numbered.where(col("copy") <= k)
    )
    queries, _, query_bytes = materialise_with_stats(clean_rows(queries))
    n_bits = 8 * max(code_bytes, query_bytes)
    k = max(min(k, n_codes), 1)
    padded = rpad("code", n_bits // 8, lit(b"\0")).alias("code")
    index = _Index(codes.select("id", padded), n_codes, n_bits, codes_per_cell)
    queries = queries.select("id", padded)

    active = queries.groupBy("code").agg(F.count("*").alias("n_members"))
    finished = []
    active = active.withColumns({"best": array(), "bound": lit(n_bits).cast("bigint")})
    for radius in count():
        state = write_and_reread(
            _merge_top_k(
                active,
                index.search(active.select("code", "bound"), radius, k),
                k,
                n_bits,
            )
        )
        is_finished = col("bound") < (radius + 1) * len(index.layout.segments)
        finished.append(state.where(is_finished))
        if (active := state.where(~is_finished)).isEmpty():
            break
    results = salted_join(
        queries, reduce(DataFrame.union, finished), ["code"], col("id")
    )
    ranked = results.select(
        col("id").alias("query_id"), posexplode("best").alias("place", "neighbour")
    )
    rank = (col("place") + 1).alias("rank")
    neighbour_id = col("neighbour.id").alias("neighbour_id")
    return ranked.select("query_id", rank, neighbour_id, "neighbour.distance")
