"""Deduplicate boilerplate lines, such as menus and footers, across documents using only built-in Spark functions.

A line's *key* is the line trimmed of ASCII whitespace, with A-Z lowercased. Keys are shuffled as 128-bit hashes,
range-partitioned and sorted by document and position, so that the first document for each key keeps the line and
later ones drop it. The result is a run-length encoded bitmap of the lines to keep.

A *document* is identified by its id and text, so duplicate rows count once and all get the same result. Documents are
ordered by id descending, nulls last, with ties broken by a hash of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    flatten,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from dockcast.llm.frames import MAX_HOT_KEYS
from dockcast.runtime import broadcast_if_small, get_partition_count, write_and_reread

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Target number of lines per range partition, and per salted slice of a hot key.
RANGE_LINES, SLICE_LINES = 4_000_000, 2_000
# Sample one in this many lines to detect hot keys. Sampling affects only the partitioning, never the result.
SAMPLE_INTERVAL = 100

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH_COLUMNS = ["high", "low"]
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, even if ``body`` uses it repeatedly or inside a loop."""
    return transform(array(value), body)[0]


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _key_hash(line: Column, min_chars: int) -> Column:
    """Return the hash of a line's key, or null if the key is shorter than ``min_chars``."""

    def hash_key(key: Column) -> Column:
        return struct(xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low"))

    def lowercase_and_hash(stripped: Column, n_chars: Column) -> Column:
        # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
        is_ascii = n_chars == octet_length(stripped)
        key = when(is_ascii, lower(stripped)).otherwise(
            translate(stripped, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
        )
        return when(n_chars >= min_chars, _let(key, hash_key))

    stripped = btrim(line, lit(" \t\n\v\f\r"))
    return _let(
        stripped,
        lambda key: _let(
            F.length(key), lambda n_chars: lowercase_and_hash(key, n_chars)
        ),
    )


def _hash_document_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    hashes = transform(_split_lines(), lambda line: _key_hash(line, min_chars))
    return write_and_reread(
        documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), hashes.alias("hashes")
        )
    )


def _hot_key_stats(lines: DataFrame) -> DataFrame:
    """Return the most frequent keys with their slice count, first document and document count.

    The last two are computed up front because they cannot be derived from a single salted slice.
    """
    sample_counts = (
        lines.filter(xxhash64("document", "position") % SAMPLE_INTERVAL == 0)
        .groupBy(*_HASH_COLUMNS)
        .count()
    )
    slice_counts = sample_counts.select(
        *_HASH_COLUMNS,
        ceil(col("count") * SAMPLE_INTERVAL / SLICE_LINES).alias("n_slices"),
    )
    hot_keys = (
        slice_counts.filter(col("n_slices") > 1)
        .orderBy(desc("n_slices"), *_HASH_COLUMNS)
        .limit(MAX_HOT_KEYS)
    )
    key_documents = (
        lines.join(broadcast(hot_keys), _HASH_COLUMNS)
        .select(*hot_keys.columns, "document")
        .distinct()
    )
    aggregates = [
        F.max("document").alias("first_document"),
        count("*").alias("n_documents"),
    ]
    return write_and_reread(key_documents.groupBy(*hot_keys.columns).agg(*aggregates))


def _find_lines_to_drop(hashed: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``document``, ``n_lines`` and ``position`` of every line to drop."""
    document = struct(*_DOCUMENT_KEYS).alias("document")
    n_lines = size("hashes").alias("n_lines")
    lines = hashed.select(
        document, n_lines, posexplode("hashes").alias("position", "hash")
    )
    lines = lines.filter(col("hash").isNotNull()).select(
        "hash.*", "document", "n_lines", "position"
    )
    n_partitions = max(
        get_partition_count(hashed.sparkSession),
        (hashed.agg(F.sum(n_lines)).first()[0] or 0) // RANGE_LINES,
    )

    salted = lines.join(broadcast(_hot_key_stats(lines)), _HASH_COLUMNS, "left")
    salted = salted.withColumn(
        "slice", pmod(xxhash64("document"), coalesce("n_slices", lit(1)))
    )
    partition_keys = [*_HASH_COLUMNS, "slice"]
    ordered = salted.repartitionByRange(
        n_partitions, *partition_keys
    ).sortWithinPartitions(*partition_keys, desc("document"), "position")

    ranked = ordered.withColumn(
        "rank",
        dense_rank().over(
            Window.partitionBy(*partition_keys).orderBy(desc("document"))
        ),
    )
    n_documents = coalesce(
        "n_documents", F.max("rank").over(Window.partitionBy(*partition_keys))
    )
    is_first = coalesce(col("document") == col("first_document"), col("rank") == 1)
    flagged = ranked.withColumn("goes", (n_documents >= min_documents) & ~is_first)
    return flagged.filter("goes").select("document", "n_lines", "position")


def _run_struct(first: Column, length: Column) -> Column:
    return struct(first.alias("first"), length.alias("length"))


def _kept_line_runs(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the runs of consecutive kept lines, given the sorted ``dropped_positions`` among ``n_lines`` lines."""
    left_bounds = array_prepend(dropped_positions, -1)
    right_bounds = array_append(dropped_positions, n_lines)
    gaps = zip_with(
        left_bounds,
        right_bounds,
        lambda left, right: _run_struct(left + 1, right - left - 1),
    )
    return F.filter(gaps, lambda run: run["length"] > 0)


def _bitmaps_for_changed_documents(hashed: DataFrame, min_documents: int) -> DataFrame:
    by_document = _find_lines_to_drop(hashed, min_documents).groupBy(
        "document", "n_lines"
    )
    dropped_lines = by_document.agg(
        sort_array(collect_set("position")).alias("dropped")
    )
    keep = _kept_line_runs(col("dropped"), col("n_lines"))
    return dropped_lines.select(
        "document.*", size("dropped").alias("n_dropped"), keep.alias("keep")
    )


def _join_bitmaps(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add the ``n_dropped`` and ``keep`` columns. ``keep`` is null for documents with no dropped lines."""
    changed = bitmaps.filter(col("n_dropped") > 0).select(
        struct(*_DOCUMENT_KEYS).alias("document"), "n_dropped", "keep"
    )
    joined = df.join(
        broadcast_if_small(changed.distinct()),
        struct(*_DOCUMENT_KEYS) == col("document"),
        "left",
    )
    return joined.withColumn("n_dropped", coalesce("n_dropped", lit(0)).cast("bigint"))


def compute_keep_bitmaps(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep`` bitmap, without the text.

    A line is dropped if its key has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents, except in the first of those documents, which keeps every occurrence. Text is split on line feeds only,
    and null or empty text counts as one empty line. ``keep`` lists the runs of kept lines, each as a zero-based
    ``first`` line and a ``length``.
    """
    hashed = _hash_document_lines(documents, min_chars)
    line_counts = hashed.select(*_DOCUMENT_KEYS, size("hashes").alias("n_lines"))
    keep = coalesce("keep", array(_run_struct(lit(0), col("n_lines"))))
    joined = _join_bitmaps(
        line_counts, _bitmaps_for_changed_documents(hashed, min_documents)
    )
    return joined.select(
        *_DOCUMENT_KEYS, col("n_lines").cast("bigint"), "n_dropped", keep.alias("keep")
    )


def _filter_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    def concat_kept_lines(lines: Column) -> Column:
        runs = transform(
            "keep", lambda run: F.slice(lines, run["first"] + 1, run["length"])
        )
        return array_join(flatten(runs), "\n")

    keyed = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text", struct("*").alias("row")
    )
    text = when(col("keep").isNull(), col("text")).otherwise(
        _let(_split_lines(), concat_kept_lines)
    )
    return _join_bitmaps(keyed, bitmaps).withColumns(
        {"n_lines": size(_split_lines()).cast("bigint"), "text": text}
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, original ``n_lines``, ``n_dropped``, and the kept lines as ``text``.

    A row keeps all its lines if it has no bitmap, or if its text has changed since the bitmap was computed. Null text
    becomes an empty string.
    """
    text = coalesce("text", lit("")).alias("text")
    return _filter_lines(documents, bitmaps).select(
        "doc_id", "n_lines", "n_dropped", text
    )


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the lines that :func:`compute_keep_bitmaps` drops. All rows are preserved, and null text stays null."""
    filtered = _filter_lines(
        documents,
        _bitmaps_for_changed_documents(
            _hash_document_lines(documents, min_chars), min_documents
        ),
    )
    return filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
