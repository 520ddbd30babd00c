"""Quality filters based on tokeniser fertility: how efficiently public vocabularies encode a text.

The vocabularies were trained on ordinary prose. All-caps text, symbol runs and mojibake split into short tokens or
single bytes, while lists and repetitive text reuse a few tokens. Words are encoded individually, so layout has no
effect. These metrics are checked against the allowed ranges for the text's language or script:

- ``chars_per_token``: word characters per token of a SentencePiece vocabulary;
- ``chars_per_multilingual_token``: the same for a multilingual byte-level vocabulary;
- ``byte_fallback_share``: the fraction of SentencePiece tokens that are byte fallbacks for unknown characters;
- ``token_entropy``: the collision (Renyi) entropy of the SentencePiece tokens in bits, from the fraction of equal
  token pairs. Unlike sample Shannon entropy it does not grow with length, so one range applies to all text lengths.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    greatest,
    lit,
    log2,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from dockcast.llm.arrays import (
    MIB,
    split_batches,
    duplicate_mask,
    run_start_mask,
    row_sums,
    row_indices,
    splitmix64,
)
from dockcast.llm.frames import map_batches
from dockcast.llm.vocabularies import WordCache, broadcast_vocabulary, vocabulary_path
from dockcast.llm.words import TokenizedTexts

PIECE_VOCABULARY = "piece_bpe_32k.model"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenisation regex, applied before the BPE merges of the multilingual vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# The code points of each script's letters, as inclusive ranges. A later entry overrides an earlier one.
SCRIPTS = {
    "other": [(0x0370, 0x1DFF), (0x2C00, 0x2DFF), (0xA000, 0xABFF)],
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}


class MetricRanges(NamedTuple):
    """The allowed range of each metric, with inclusive bounds."""

    chars_per_token: tuple[float, float]
    chars_per_multilingual_token: tuple[float, float]
    byte_fallback_share: tuple[float, float]
    token_entropy: tuple[float, float]


# Ranges by script, with overrides for languages that are known to differ. They are tuned for the two default
# vocabularies, which fall back to character or byte tokens for poorly covered scripts.
METRIC_RANGES = {
    "latin": MetricRanges((1.4, 7.0), (1.5, 7.0), (0.0, 0.15), (5.0, 12.0)),
    "latin/de": MetricRanges((1.6, 7.0), (1.8, 7.0), (0.0, 0.1), (5.3, 12.0)),
    "latin/en": MetricRanges((1.6, 7.0), (1.8, 7.0), (0.0, 0.1), (5.3, 12.0)),
    "latin/es": MetricRanges((1.5, 7.0), (1.75, 7.0), (0.0, 0.1), (5.0, 12.0)),
    "latin/fr": MetricRanges((1.5, 7.0), (1.75, 7.0), (0.0, 0.1), (5.3, 12.0)),
    "latin/vi": MetricRanges((0.9, 4.0), (1.4, 5.0), (0.0, 0.3), (4.5, 12.0)),
    "greek": MetricRanges((0.7, 4.0), (1.1, 5.0), (0.0, 0.2), (3.3, 12.0)),
    "cyrillic": MetricRanges((1.1, 6.0), (1.1, 6.0), (0.0, 0.2), (4.8, 12.0)),
    "hebrew": MetricRanges((0.7, 4.0), (1.0, 5.0), (0.0, 0.2), (3.2, 12.0)),
    "arabic": MetricRanges((0.6, 4.0), (1.0, 5.0), (0.0, 0.4), (3.2, 12.0)),
    "cjk": MetricRanges((0.45, 3.0), (0.5, 3.0), (0.0, 0.8), (4.0, 12.0)),
    "hangul": MetricRanges((0.4, 3.0), (0.7, 3.0), (0.0, 0.7), (3.2, 12.0)),
    "other": MetricRanges((0.25, 4.0), (0.25, 5.0), (0.0, 1.0), (2.0, 12.0)),
}

METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, script string, "
    "n_tokens bigint, n_multilingual_tokens bigint, n_byte_tokens bigint, n_equal_token_pairs bigint"
)


class _SentencePieceEncoder:
    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cache = WordCache()
        self.is_byte = np.array(
            self.model.is_byte(list(range(self.model.vocab_size())))
        )


def _load_tiktoken_encoding(ranks_file: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_file.splitlines())
    }
    return tiktoken.Encoding(
        "multilingual", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    window_starts, counts = words.windows(REPEAT_WINDOW)
    salted_hashes = words.rabin_karp(window_starts, REPEAT_WINDOW) + np.repeat(
        splitmix64(np.arange(len(counts))), counts
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        window_starts[duplicate_mask(salted_hashes), None] + np.arange(REPEAT_WINDOW)
    ] = True
    return row_sums(is_repeated, words.offsets)


def _script_table() -> np.ndarray:
    """Build a lookup table from code point to script index. Non-letters map to ``len(SCRIPTS)``."""
    table = np.full(0x110000, len(SCRIPTS), np.uint8)
    for script_id, spans in enumerate(SCRIPTS.values()):
        for first, last in spans:
            table[first : last + 1] = script_id
    return table


def _text_counts(
    words: TokenizedTexts, texts: pa.Array, script_table: np.ndarray
) -> dict:
    is_char_start = (words.data & 0xC0) != 0x80
    script_ids = script_table.take(
        np.frombuffer(words.data.tobytes().decode().encode("utf-32-le"), "<u4")
    )
    char_offsets = np.append(0, np.cumsum(row_sums(is_char_start, words.text_offsets)))
    letter_counts = np.zeros((len(SCRIPTS), len(texts)), np.int64)
    for script_id in range(len(SCRIPTS)):
        if (in_script := script_ids == script_id).any():
            letter_counts[script_id] = row_sums(in_script, char_offsets)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    return {
        "n_words": words.counts,
        "word_chars": row_sums(is_char_start & words.in_word, words.text_offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        "n_dup_lines": [
            _count_duplicate_lines(text or b"")
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        "n_repeat_words": _count_repeated_words(words),
        "script": pa.array(list(SCRIPTS)).take(letter_counts.argmax(axis=0)),
    }


def _token_counts(
    words: TokenizedTexts,
    sp_encoder: _SentencePieceEncoder,
    multilingual: tiktoken.Encoding,
) -> dict:
    def encode_words(uncached_words: list[str]) -> Iterator[list[int]]:
        # Both vocabularies share one cache: each entry is a word's SentencePiece ids, then its multilingual token count.
        for word, encoded in zip(
            uncached_words, sp_encoder.model.encode(uncached_words, num_threads=1)
        ):
            yield [*encoded, len(multilingual.encode_ordinary(word))]

    entries, offsets = sp_encoder.cache.encode(
        words.data, words.starts, words.ends, encode_words
    )
    n_multilingual = entries[offsets[1:] - 1]
    token_ids = np.delete(entries, offsets[1:] - 1)
    offsets = offsets[words.offsets] - words.offsets
    text_token_keys = np.sort(
        row_indices(np.diff(offsets)) * len(sp_encoder.is_byte) + token_ids
    )
    run_starts = np.flatnonzero(run_start_mask(text_token_keys))
    token_freqs = np.diff(run_starts, append=len(token_ids))
    return {
        "n_tokens": np.diff(offsets),
        "n_multilingual_tokens": row_sums(n_multilingual, words.offsets),
        "n_byte_tokens": row_sums(sp_encoder.is_byte.take(token_ids), offsets),
        "n_equal_token_pairs": row_sums(
            token_freqs * (token_freqs - 1) // 2, np.searchsorted(run_starts, offsets)
        ),
    }


def _compute_metrics(
    df: DataFrame, passthrough_cols: list[str], vocabulary_folder: str | None
) -> DataFrame:
    spark = df.sparkSession
    get_sp_encoder = broadcast_vocabulary(
        spark,
        vocabulary_path(PIECE_VOCABULARY, vocabulary_folder),
        _SentencePieceEncoder,
    )
    get_multilingual = broadcast_vocabulary(
        spark,
        vocabulary_path(MULTILINGUAL_VOCABULARY, vocabulary_folder),
        _load_tiktoken_encoding,
    )

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        script_table = _script_table()
        for block in split_batches(batches, "text", MIB):
            words = TokenizedTexts(block["text"])
            counts = _text_counts(words, block["text"], script_table) | _token_counts(
                words, get_sp_encoder(), get_multilingual()
            )
            yield pa.record_batch(
                {name: block[name] for name in passthrough_cols} | counts
            )

    with_counts = map_batches(
        df,
        compute_counts,
        StructType(
            [*df.select(passthrough_cols).schema, *StructType.fromDDL(METRICS_SCHEMA)]
        ),
    )
    n_pairs = col("n_tokens") * (col("n_tokens") - 1) / 2
    return with_counts.withColumns(
        {
            "chars_per_token": try_divide("word_chars", "n_tokens"),
            "chars_per_multilingual_token": try_divide(
                "word_chars", "n_multilingual_tokens"
            ),
            "byte_fallback_share": try_divide("n_byte_tokens", "n_tokens"),
            "token_entropy": log2(n_pairs / greatest("n_equal_token_pairs", lit(1))),
        }
    )


def _out_of_range_metrics(ranges: MetricRanges) -> Column:
    names = [
        when(~col(name).between(*bounds), lit(name))
        for name, bounds in ranges._asdict().items()
    ]
    return array(*names)


def _apply_quality_rules(
    metrics: DataFrame, ranges: Mapping[str, MetricRanges], min_words: int
) -> DataFrame:
    language_key = concat("script", lit("/"), "lang")
    with_range_key = metrics.withColumn(
        "band",
        when(language_key.isin(list(ranges)), language_key).otherwise(col("script")),
    )
    out_of_range = reduce(
        lambda acc, key: when(
            col("band") == key, _out_of_range_metrics(ranges[key])
        ).otherwise(acc),
        ranges,
        array().cast("array<string>"),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < min_words) | is_repetitive
    flagged = with_range_key.withColumns(
        {"base_failed": base_failed, "outside_bands": array_compact(out_of_range)}
    )
    return flagged.withColumn(
        "kept", ~col("base_failed") & (size("outside_bands") == 0)
    )


def _language(documents: DataFrame) -> Column:
    return (
        (col("lang") if "lang" in documents.columns else lit(None))
        .cast("string")
        .alias("lang")
    )


def fertility_report(
    documents: DataFrame,
    vocabulary_folder: str | None = None,
    ranges: Mapping[str, MetricRanges] = METRIC_RANGES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Compute quality metrics and apply the quality rules to every row, in one pass without a shuffle.

    Besides the fertility metrics, it reports ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one) and ``n_repeat_words`` (words in trigrams that repeat within the text).
    ``base_failed`` flags a text with fewer than ``min_words`` words, or with over half of them in repeated trigrams.
    A row is ``kept`` unless ``base_failed`` is set or ``outside_bands`` lists any out-of-range metrics.

    ``script`` is the script with the most letters: the first in ``SCRIPTS`` on a tie, and "other" if there are no
    letters. A null, unknown or missing ``lang`` falls back to the script's ranges, and a script without ranges skips
    the range checks. A null or empty text has zero counts and null metrics.
    """
    df = documents.select("doc_id", _language(documents), "text")
    flagged = _apply_quality_rules(
        _compute_metrics(df, ["doc_id", "lang"], vocabulary_folder), ranges, min_words
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    diagnostic_cols = ["script", "n_tokens", *MetricRanges._fields, "outside_bands"]
    return flagged.select(
        "doc_id", *count_cols, "base_failed", "kept", *diagnostic_cols
    )


def drop_low_quality(
    documents: DataFrame,
    vocabulary_folder: str | None = None,
    ranges: Mapping[str, MetricRanges] = METRIC_RANGES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return the documents that pass the quality rules of :func:`fertility_report`."""
    # Blank out the text in the passthrough struct, so that it is serialised to Python only once.
    row = struct("*").withField("text", lit("")).alias("row")
    metrics = _compute_metrics(
        documents.select(row, _language(documents), "text"),
        ["row", "lang", "text"],
        vocabulary_folder,
    )
    passed = _apply_quality_rules(metrics, ranges, min_words).filter("kept")
    return passed.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
