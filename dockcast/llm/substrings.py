"""Remove passages that occur more than once in a corpus, using Rabin-Karp hashes of sliding word windows.

Every occurrence is removed, including the first. Each window has two independent 64-bit hashes: one selects
its bucket, and the other is the fingerprint counted within that bucket. Buckets have a fixed size, so the
collision probability for a given window stays near 2**-44 regardless of corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, left, lit, when
from pyspark.sql.types import StructType

from dockcast.llm.arrays import (
    MIB,
    binary_column,
    split_batches,
    list_column,
    run_start_mask,
    concat_ranges,
    row_sums,
    splitmix64,
    list_buffers,
)
from dockcast.llm.frames import map_batches, total_text_bytes, with_row_key
from dockcast.llm.repeats import (
    PACKET_SCHEMA,
    Occurrences,
    bucket_count,
    group_by_bucket,
    pack_first_shuffle,
    lane_count,
    find_repeated_occurrences,
    unpack_occurrences,
)
from dockcast.llm.words import HASH_BASES, TokenizedTexts
from dockcast.runtime import broadcast_if_small

WINDOW_WORDS = 35
# Only used to choose the number of buckets.
BYTES_PER_WORD = 6


def repeated_spans(keyed: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Return the maximal word spans covered by repeated windows, for each ``row_key`` that has any.

    ``span_starts`` and ``span_ends`` are zero-based word indices, and ends are exclusive.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    n_buckets = bucket_count(
        keyed.sparkSession, total_text_bytes(keyed) // BYTES_PER_WORD
    )
    n_lanes = lane_count(n_buckets)

    def hash_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Occurrences, np.ndarray]]:
        for block in split_batches(batches, "text", 4 * MIB):
            words = TokenizedTexts(block["text"])
            window_starts, counts = words.windows(window_size)
            owners = np.repeat(block["row_key"].to_numpy(), counts)
            fingerprints, routing_hashes = (
                words.rabin_karp(window_starts, window_size, base)
                for base in HASH_BASES
            )
            yield Occurrences(
                fingerprints,
                owners,
                window_starts - np.repeat(words.offsets[:-1], counts),
            ), routing_hashes

    def pack_by_owner(occurrences: Occurrences) -> pa.RecordBatch:
        order = np.lexsort((occurrences.positions, occurrences.owners))
        unique_indices = order[
            run_start_mask(occurrences.owners[order], occurrences.positions[order])
        ]
        owners = occurrences.owners[unique_indices]
        return pack_first_shuffle(
            Occurrences(None, owners, occurrences.positions[unique_indices]),
            splitmix64(owners) % np.uint64(n_buckets),
            n_lanes,
        )

    def merge_windows(packets: pa.Table) -> pa.Table:
        _, owners, positions = unpack_occurrences(packets)
        order = np.lexsort((positions, owners))
        owners = owners[order]
        positions = positions[order]
        is_span_start = run_start_mask(owners) | (
            np.diff(positions, prepend=0) > window_size
        )
        starts = positions[is_span_start]
        ends = positions[np.roll(is_span_start, -1)] + window_size
        owners = owners[is_span_start]
        offsets = np.append(np.flatnonzero(run_start_mask(owners)), len(owners))
        spans = [
            list_column(bounds.astype(np.int32), offsets) for bounds in (starts, ends)
        ]
        return pa.table(
            [owners[offsets[:-1]], *spans], ["row_key", "span_starts", "span_ends"]
        )

    repeated = find_repeated_occurrences(
        keyed.select("row_key", "text"),
        "row_key",
        hash_windows,
        n_buckets,
        pack_by_owner,
        PACKET_SCHEMA,
    )
    schema = "row_key bigint, span_starts array<int>, span_ends array<int>"
    return group_by_bucket(repeated, n_lanes).applyInArrow(merge_windows, schema)


def _remove_spans(block: pa.RecordBatch) -> dict:
    """Remove each span with its trailing whitespace, or with its leading whitespace if the span ends the text."""
    words = TokenizedTexts(block["text"])
    (starts, offsets), (ends, _) = list_buffers(block["span_starts"]), list_buffers(
        block["span_ends"]
    )
    first_word, n_words = (
        np.repeat(values, np.diff(offsets))
        for values in (words.offsets[:-1], words.counts)
    )
    at_end = ends == n_words
    byte_starts = np.where(
        at_end & (starts > 0),
        words.ends[first_word + starts - 1],
        words.starts[first_word + starts],
    )
    byte_ends = np.where(
        at_end,
        words.ends[first_word + ends - 1],
        words.starts[first_word + ends - at_end],
    )
    removed_indices = concat_ranges(byte_starts, byte_ends - byte_starts)
    text = binary_column(
        np.delete(words.data, removed_indices),
        words.text_offsets - np.searchsorted(removed_indices, words.text_offsets),
    )
    return {
        "text": text.view(pa.string()),
        "n_words": words.counts,
        "n_removed": row_sums(ends - starts, offsets),
    }


def _remove_repeated_spans(
    keyed: DataFrame, window_size: int, *passthrough_columns: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text", MIB):
            yield pa.record_batch(
                {name: block[name] for name in passthrough_columns}
                | _remove_spans(block)
            )

    joined = keyed.join(
        broadcast_if_small(repeated_spans(keyed, window_size)), "row_key", "left"
    )
    added_fields = StructType.fromDDL("text string, n_words bigint, n_removed bigint")
    input_columns = dict.fromkeys(
        [*passthrough_columns, "text", "span_starts", "span_ends"]
    )
    return map_batches(
        joined.select(*input_columns),
        process_batches,
        StructType([*joined.select(*passthrough_columns).schema, *added_fields]),
    )


def cut_repeated_passages(
    documents: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window of ``window_size`` words that also occurs elsewhere in the corpus.

    Returns ``doc_id``, the ``span_starts`` and ``span_ends`` of the removed spans, the remaining ``text`` with its
    whitespace preserved, ``n_words`` and ``n_removed``. Words are compared exactly, and duplicates are detected on the
    input, before any removal. Repeats within one text or across duplicate rows also count. Text shorter than a window
    is unchanged, and null text becomes an empty string.
    """
    span_columns = ("span_starts", "span_ends")
    result = _remove_repeated_spans(
        with_row_key(documents), window_size, "doc_id", *span_columns
    )
    return result.withColumns({name: coalesce(name, array()) for name in span_columns})


def drop_repeated_passages(
    documents: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove repeated passages, drop documents whose words are all removed, and update ``n_chars`` if present."""
    # Replace the text in the passthrough row with a placeholder so that it is serialised to Python only once.
    keyed = with_row_key(documents).withColumn(
        "row", col("row").withField("text", left("text", lit(0)))
    )
    is_unchanged = col("n_removed") == 0
    row = col("row").withField("text", concat("row.text", "text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    remaining = _remove_repeated_spans(keyed, window_size, "row").filter(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    return remaining.select(row.alias("row")).select("row.*")
