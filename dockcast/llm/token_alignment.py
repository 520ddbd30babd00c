"""Align the tokens of two vocabularies on the same texts: A is a byte-level BPE and B a SentencePiece model.

The byte offsets where both tokenisers have a token boundary split a text into *groups*. A *link* pairs a group's last
A token with its last B token. Both tokenisers prefix words with a space, so once a text is fully tokenised, most
space-prefixed A tokens start at the same offset as a B token. Each such shared offset is an *anchor*. Anchors split the
token ids into short *windows*, which repeat much as words do, so alignment is memoised: each distinct window in a block
of texts is aligned once, and the result is reused for its other occurrences.

An alignment is packed as one 32-bit *code* per token, ``2 * id`` for A and ``2 * id + 1`` for B, ordered by group with
A before B. Use :func:`groups_to_arrays` or :func:`groups_to_text` to unpack it.
"""

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from dockcast.llm.arrays import (
    MIB,
    binary_column,
    split_batches,
    binary_buffers,
    list_column,
    lengths_to_offsets,
    row_sums,
)
from dockcast.llm.frames import map_batches
from dockcast.llm.vocabularies import TextCodec, WordCache, broadcast_vocabulary
from dockcast.runtime import new_scratch_path

BLOCK_BYTES = MIB // 2
# One token of a link is a suffix of the other, so the number of distinct links is less than twice the vocabularies'
# size in bytes: about a million for 50,000 entries each. Link counts are broadcast, so larger tables are rejected.
MAX_DISTINCT_LINKS = 2**24

_SPACE = 0x20
_SPACE_MARK = "▁"
# Bytes that a byte-level vocabulary maps to the same code point. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_ALIGNMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_a": pa.int64(),
        "n_b": pa.int64(),
        "n_groups": pa.int64(),
        "groups": pa.binary(),
    }
)
_LINK_COUNT_SCHEMA = pa.schema(
    {"a_id": pa.int32(), "b_id": pa.int32(), "count": pa.int64()}
)


class _TokenBlock(NamedTuple):
    """One tokeniser's output for a block of texts.

    Text ``t`` has the tokens ``ids[offsets[t]:offsets[t + 1]]``, and ``starts`` holds each token's byte offset.
    ``spell_their_text[t]`` is true if those tokens decode back to the original text.
    """

    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    spell_their_text: np.ndarray


class _Vocabulary:
    """Base class that holds each token's bytes and encodes space-prefixed texts."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.lengths = np.diff(binary_buffers(self.token_bytes)[1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def tokens(self, texts: pa.Array) -> _TokenBlock:
        ids, offsets = self.encode(texts)
        data, starts = binary_buffers(self.token_bytes.take(ids))
        is_lossless = pc.equal(binary_column(data, starts[offsets]), texts).to_numpy(
            zero_copy_only=False
        )
        return _TokenBlock(ids, offsets, starts[:-1], is_lossless)


class _ByteLevelVocabulary(_Vocabulary):
    def __init__(self, content: bytes):
        definition = json.loads(content)
        definition["added_tokens"] = [
            token for token in definition["added_tokens"] if not token["special"]
        ]
        self._codec = TextCodec(json.dumps(definition).encode())
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        unicode_to_byte = {
            0x100 + index: byte for index, byte in enumerate(non_printable)
        }
        entries = {
            i: entry.translate(unicode_to_byte).encode("latin-1")
            for entry, i in definition["model"]["vocab"].items()
        }
        entries |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        super().__init__([entries.get(i, b"") for i in range(max(entries) + 1)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._codec.encode_all(texts)


class _SentencePieceVocabulary(_Vocabulary):
    """SentencePiece vocabulary, cached per word if it preserves whitespace and no piece has a space after a word."""

    _TRIAL = " a  b\tc\n\nﬁ "

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._cache = WordCache()
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        preserves_whitespace = (
            self._model.decode(self._model.encode(self._TRIAL)) == self._TRIAL
        )
        self._by_words = preserves_whitespace and not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )
        piece_bytes = [piece.replace(_SPACE_MARK, " ").encode() for piece in pieces]
        super().__init__(
            [
                bytes.fromhex(p[3:5]) if self._model.is_byte(i) else piece_bytes[i]
                for i, p in enumerate(pieces)
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = binary_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[1:-1] = (data[:-1] != _SPACE) & (data[1:] == _SPACE)
            # The model adds the leading space itself, except to an empty word, so keep a trailing space with its word.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = self._cache.encode(
            data, boundaries[:-1], boundaries[1:], self._encode_words
        )
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return self._model.encode([word[1:] for word in words], num_threads=1)


def _shared_boundary_mask(
    a_starts: np.ndarray, b_starts: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return a mask of the byte offsets where both an A token and a B token start."""
    is_start = np.zeros((2, n_bytes), bool)
    is_start[0, a_starts], is_start[1, b_starts] = True, True
    return is_start[0] & is_start[1]


def _split_at_boundaries(
    a_codes: np.ndarray,
    b_codes: np.ndarray,
    a_start_mask: np.ndarray,
    b_start_mask: np.ndarray,
) -> pa.Array:
    """Split both sequences at the flagged start tokens and return each segment's A codes followed by its B codes."""
    a_segments = binary_column(
        a_codes, np.append(np.flatnonzero(a_start_mask), len(a_codes))
    )
    b_segments = binary_column(
        b_codes, np.append(np.flatnonzero(b_start_mask), len(b_codes))
    )
    return pc.binary_join_element_wise(a_segments, b_segments, b"")


def _unpack_codes(groups: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = binary_buffers(groups)
    return data.view(np.int32), offsets // 4


def _align_windows(
    windows: pa.Array, a_vocab: _Vocabulary, b_vocab: _Vocabulary
) -> pa.Array:
    """Reorder the codes of each window by group."""
    codes, offsets = _unpack_codes(windows)
    a_codes = codes[codes & 1 == 0]
    b_codes = codes[codes & 1 == 1]
    a_starts = lengths_to_offsets(a_vocab.lengths[a_codes >> 1])
    b_starts = lengths_to_offsets(b_vocab.lengths[b_codes >> 1])
    is_shared = _shared_boundary_mask(a_starts[:-1], b_starts[:-1], a_starts[-1])
    return binary_column(
        _unpack_codes(
            _split_at_boundaries(
                a_codes, b_codes, is_shared[a_starts[:-1]], is_shared[b_starts[:-1]]
            )
        )[0],
        offsets,
    )


def _group_end_indices(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each group's last A code and last B code."""
    ends = np.flatnonzero(np.diff(codes & 1, append=0))
    return ends[::2], ends[1::2]


def _align_block(
    block: pa.RecordBatch, a_vocab: _Vocabulary, b_vocab: _Vocabulary
) -> pa.RecordBatch:
    texts = block["text"].cast(pa.binary())
    a_tokens, b_tokens = a_vocab.tokens(texts), b_vocab.tokens(texts)
    if not (is_lossless := a_tokens.spell_their_text & b_tokens.spell_their_text).all():
        texts = pc.if_else(is_lossless, texts, b"")
        a_tokens, b_tokens = a_vocab.tokens(texts), b_vocab.tokens(texts)
    data = binary_buffers(texts)[0]
    is_anchor = _shared_boundary_mask(a_tokens.starts, b_tokens.starts, len(data)) & (
        data == _SPACE
    )
    windows = _split_at_boundaries(
        2 * a_tokens.ids,
        2 * b_tokens.ids + 1,
        is_anchor[a_tokens.starts],
        is_anchor[b_tokens.starts],
    )
    encoded_windows = windows.dictionary_encode()
    codes = _unpack_codes(
        _align_windows(encoded_windows.dictionary, a_vocab, b_vocab).take(
            encoded_windows.indices
        )
    )[0]
    offsets = a_tokens.offsets + b_tokens.offsets
    sizes = [
        np.diff(bounds)
        for bounds in (
            a_tokens.offsets,
            b_tokens.offsets,
            np.searchsorted(_group_end_indices(codes)[1], offsets),
        )
    ]
    return pa.record_batch(
        [block["doc_id"], *sizes, binary_column(codes, offsets)],
        schema=_ALIGNMENT_SCHEMA,
    )


def align_tokens(
    documents: DataFrame, byte_level_path: str, piece_model_path: str
) -> DataFrame:
    """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups`` and the packed ``groups``.

    Both tokenisers encode the text with a leading space and treat special-token strings as plain text. A text has no
    tokens if it is null or empty, or if it does not round-trip through both tokenisers. Duplicate rows produce
    duplicate results.
    """
    spark = documents.sparkSession
    text = col("text")
    get_a_vocab = broadcast_vocabulary(spark, byte_level_path, _ByteLevelVocabulary)
    get_b_vocab = broadcast_vocabulary(
        spark, piece_model_path, _SentencePieceVocabulary
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _align_block(block, get_a_vocab(), get_b_vocab())
            for block in split_batches(batches, "text", BLOCK_BYTES)
        )

    prefixed_text = when(text != "", concat(lit(" "), text)).otherwise("")
    texts = documents.select(col("doc_id").cast("bigint"), prefixed_text.alias("text"))
    return map_batches(texts, align, from_arrow_schema(_ALIGNMENT_SCHEMA))


def store_alignments(alignments: DataFrame, path: str | None = None) -> DataFrame:
    """Write alignments to a new Parquet directory and read them back. Small row groups limit reader memory usage."""
    spark = alignments.sparkSession
    path = path or new_scratch_path(spark)
    alignments.write.option("parquet.block.size", 8 * MIB).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(alignments.schema).parquet(path)


def _apply_blockwise(
    function: Callable[[pa.Array], pa.Array], return_type: str, groups: Column | str
) -> Column:
    """Apply a function to packed groups block by block, as an Arrow UDF. UDFs in one projection share a Python worker."""

    def apply(packed: pa.Array) -> pa.Array:
        blocks = split_batches(
            [pa.record_batch({"groups": packed})], "groups", 2 * BLOCK_BYTES
        )
        return pa.concat_arrays([function(block["groups"]) for block in blocks])

    return arrow_udf(apply, return_type)(groups)


def _extract_links(groups: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return every link packed as ``a_id << 32 | b_id``, and the offsets of each text's links."""
    codes, offsets = _unpack_codes(groups)
    a_ends, b_ends = _group_end_indices(codes)
    return (codes[a_ends] >> 1).astype(np.int64) << 32 | codes[
        b_ends
    ] >> 1, np.searchsorted(b_ends, offsets)


def count_links(alignments: DataFrame) -> DataFrame:
    """Count links by ``a_id`` and ``b_id``. ``is_best`` flags the highest ``count`` per ``b_id``, including ties."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_links, counts = np.zeros((2, 0), np.int64)
        for batch in batches:
            batch_links, batch_counts = np.unique(
                _extract_links(batch["groups"])[0], return_counts=True
            )
            seen_links, inverse = np.unique(
                np.concatenate([seen_links, batch_links]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, batch_counts])
            ).astype(np.int64)
        yield pa.record_batch(
            [seen_links >> 32, seen_links & 0xFFFFFFFF, counts],
            schema=_LINK_COUNT_SCHEMA,
        )

    partial_counts = map_batches(
        alignments.select("groups"),
        count_partition,
        from_arrow_schema(_LINK_COUNT_SCHEMA),
    )
    totals = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return totals.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_link_support(alignments: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add each text's ``n_links``, ``n_best`` (links flagged ``is_best``) and ``count_sum`` (sum of link counts).

    ``link_counts`` is the output of :func:`count_links` for this or another corpus. Links missing from it count as 0.
    """
    table = (
        link_counts.select("a_id", "b_id", "count", "is_best")
        .limit(MAX_DISTINCT_LINKS + 1)
        .toArrow()
    )
    if len(table) > MAX_DISTINCT_LINKS:
        raise ValueError("there are more distinct links than two vocabularies can have")
    a_ids, b_ids, counts, is_best = (
        column.to_numpy().astype(np.int64) for column in table.columns
    )
    # ``get_indexer`` returns -1 for unknown links, which selects the appended zero.
    lookup = (
        pd.Index(a_ids << 32 | b_ids),
        np.append(is_best, 0),
        np.append(counts, 0),
    )
    broadcast_lookup = alignments.sparkSession.sparkContext.broadcast(lookup)

    def compute_support(groups: pa.Array) -> pa.Array:
        (link_index, *link_metrics), (links, offsets) = (
            broadcast_lookup.value,
            _extract_links(groups),
        )
        indices = link_index.get_indexer(links)
        sums = [row_sums(metric[indices], offsets) for metric in link_metrics]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    support = _apply_blockwise(
        compute_support, "n_best bigint, count_sum bigint", "groups"
    )
    with_support = alignments.withColumns(
        {"n_links": col("n_groups"), "support": support}
    )
    return with_support.select("*", "support.*").drop("support")


def groups_to_arrays(groups: Column | str) -> Column:
    """Unpack groups into an array of structs holding each group's ``a`` and ``b`` token ids."""

    def unpack(packed: pa.Array) -> pa.Array:
        codes, offsets = _unpack_codes(packed)
        a_ends, b_ends = _group_end_indices(codes)
        id_lists = list_column(
            codes >> 1, np.append(0, np.column_stack([a_ends, b_ends]) + 1)
        )
        a_ids, b_ids = (
            id_lists.take(np.arange(side, len(id_lists), 2)) for side in (0, 1)
        )
        return list_column(
            pa.StructArray.from_arrays([a_ids, b_ids], ["a", "b"]),
            np.searchsorted(b_ends, offsets),
        )

    return _apply_blockwise(
        unpack, "array<struct<a: array<int>, b: array<int>>>", groups
    )


def _id_string_table(n_ids: int) -> pa.Array:
    """Build a lookup table of decimal id strings, each prefixed with each of the four possible separators."""
    separators = pa.array([",", "|", ";", ""]).take(np.arange(4 * n_ids) % 4)
    ids = pa.array(np.arange(4 * n_ids) // 4)
    return pc.binary_join_element_wise(separators, ids.cast(pa.string()), "")


def groups_to_text(groups: Column | str) -> Column:
    """Format packed groups as text such as ``12,7|40;9|3,5``, where ``;`` separates groups and ``|`` A from B ids."""
    id_strings = _id_string_table(0)

    def format_groups(packed: pa.Array) -> pa.Array:
        nonlocal id_strings
        codes, offsets = _unpack_codes(packed)
        indices = np.diff(codes & 1, prepend=np.int32(0)) % 3
        indices[offsets[offsets < len(codes)]] = 3
        indices += 4 * (codes >> 1)
        if (max_index := int(indices.max(initial=0))) >= len(id_strings):
            id_strings = _id_string_table(1 << (max_index // 4).bit_length())
        data, starts = binary_buffers(id_strings.take(indices))
        return binary_column(data, starts[offsets]).view(pa.string())

    return _apply_blockwise(format_groups, "string", groups)
