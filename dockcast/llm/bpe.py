"""Byte-pair encoding of arbitrarily long texts by tree concatenation, and decoding.

A text is recursively split at its midpoint, ignoring token boundaries, until each part fits in a leaf. Spark encodes
the leaves in parallel. They are then merged pairwise up the tree: the text around each boundary is re-encoded in a
window that doubles until it matches both sides exactly. The token ids equal those from encoding the whole text at once.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
)

from dockcast.llm.arrays import MIB, split_batches, list_column, list_buffers
from dockcast.llm.frames import map_batches
from dockcast.llm.vocabularies import TextCodec, broadcast_vocabulary
from dockcast.runtime import repartition_by_group

LEAF_BYTES = 16_384
FIRST_WINDOW_CHARS = 32
# For BPE merges alone, two encodings can be spliced wherever they share one token at the same position.
# Requiring a few more tokens lets the pre-tokenization regex resynchronize as well.
MIN_MATCHING_TOKENS = 4


class EncodedSegment(NamedTuple):
    text: str
    ids: np.ndarray


def _boundary_token_diff(
    ids: np.ndarray, alone: list[int], joined: list[int], covers_all: bool
) -> tuple[int, int] | None:
    """Compare a segment's trailing ``ids`` with its part of the window, encoded ``alone`` and ``joined`` to the other.

    Return the number of tokens to drop from the end of the segment and the number of leading ``joined`` tokens it
    already contains, or None if the three encodings disagree on the tokens just before the first difference.
    """
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(alone, joined)) if a != b),
        min(len(alone), len(joined)),
    )
    expected = alone[prefix_len - MIN_MATCHING_TOKENS :]
    if covers_all or (
        prefix_len >= MIN_MATCHING_TOKENS and ids[-len(expected) :].tolist() == expected
    ):
        return len(alone) - prefix_len, prefix_len
    return None


def _is_all_combining_marks(text: str) -> bool:
    """Check if the text is only combining marks. Unicode normalization can reorder these across the window boundary."""
    return all(unicodedata.category(char).startswith("M") for char in text)


def join(
    codec: TextCodec, left: EncodedSegment, right: EncodedSegment, window: int
) -> EncodedSegment:
    """Concatenate two segments, re-encoding the boundary with an initial ``window`` of characters on each side."""
    while True:
        tail = left.text[-window:]
        head = right.text[:window]
        covers_left = len(tail) == len(left.text)
        covers_right = len(head) == len(right.text)
        window *= 2
        if (not covers_left and _is_all_combining_marks(tail)) or (
            not covers_right and _is_all_combining_marks(head)
        ):
            continue
        joined = codec.encode(tail + head)
        left_diff = _boundary_token_diff(
            left.ids, codec.encode(tail), joined, covers_left
        )
        if left_diff is None:
            continue
        middle = joined[left_diff[1] :]
        right_diff = _boundary_token_diff(
            right.ids[::-1], codec.encode(head)[::-1], middle[::-1], covers_right
        )
        if right_diff is not None:
            middle = np.array(middle[: len(middle) - right_diff[1]], np.int32)
            ids = np.concatenate(
                [
                    left.ids[: len(left.ids) - left_diff[0]],
                    middle,
                    right.ids[right_diff[0] :],
                ]
            )
            return EncodedSegment(left.text + right.text, ids)


def merge_leaves(
    codec: TextCodec, leaves: Sequence[EncodedSegment], window: int
) -> EncodedSegment:
    """Recursively merge consecutive leaves into one segment."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    return join(
        codec,
        merge_leaves(codec, leaves[:mid], window),
        merge_leaves(codec, leaves[mid:], window),
        window,
    )


def split_into_leaves(text: str, leaf_bytes: int) -> list[str]:
    """Recursively halve a text until each part fits in ``leaf_bytes`` or is a single character."""
    if len(text) == 1 or len(text.encode()) <= leaf_bytes:
        return [text]
    return split_into_leaves(text[: len(text) // 2], leaf_bytes) + split_into_leaves(
        text[len(text) // 2 :], leaf_bytes
    )


def _decode_token_ids(codec: TextCodec, token_ids: pa.ListArray) -> pa.Array:
    ids, offsets = list_buffers(token_ids)
    return pa.array(
        [codec.decode(ids[start:stop]) for start, stop in pairwise(offsets.tolist())],
        pa.string(),
    )


def _token_columns(
    codec: TextCodec, token_ids: pa.ListArray, decoded: bool
) -> dict[str, pa.Array]:
    return {"token_ids": token_ids} | (
        {"decoded": _decode_token_ids(codec, token_ids)} if decoded else {}
    )


def _token_schema(decoded: bool) -> str:
    return "token_ids array<int>" + ", decoded string" * decoded


def _encode_leaves(
    leaves: DataFrame,
    codec: Callable[[], TextCodec],
    keep_cols: list[str],
    decoded: bool,
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MIB):
            token_cols = _token_columns(
                codec(), list_column(*codec().encode_all(batch["text"])), decoded
            )
            yield pa.record_batch(
                {name: batch[name] for name in keep_cols} | token_cols
            )

    return map_batches(
        leaves,
        encode_batches,
        f"{leaves.select(keep_cols).schema.toDDL()}, {_token_schema(decoded)}",
    )


def _encode_trees(
    texts: DataFrame, codec: Callable[[], TextCodec], leaf_bytes: int, decoded: bool
) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MIB):
            trees = [
                split_into_leaves(text, leaf_bytes)
                for text in batch["text"].to_pylist()
            ]
            rows, positions, leaves = zip(
                *[
                    (row, *leaf)
                    for row, tree in enumerate(trees)
                    for leaf in enumerate(tree)
                ]
            )
            key_cols = {
                name: batch[name].take(list(rows)) for name in ("doc_id", "digest")
            }
            yield pa.record_batch(
                key_cols | {"place": pa.array(positions), "text": pa.array(leaves)}
            )

    def merge_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window = max(
            [FIRST_WINDOW_CHARS, *(2 * len(token) for token in codec().special_tokens)]
        )
        for batch in batches:
            for row, tree in enumerate(batch["leaves"]):
                leaves = [
                    EncodedSegment(
                        leaf["text"].as_py(), leaf["token_ids"].values.to_numpy()
                    )
                    for leaf in tree.values
                ]
                ids = merge_leaves(codec(), leaves, window).ids
                doc_cols = {
                    name: batch[name][row : row + 1] for name in ("doc_id", "count")
                }
                yield pa.record_batch(
                    doc_cols
                    | _token_columns(codec(), list_column(ids, [0, len(ids)]), decoded)
                )

    # Duplicate rows are counted and encoded once, so a tree only ever holds the leaves of one copy of a text.
    leaves = texts.withColumn("digest", unhex(sha2("text", 256)))
    leaves = map_batches(
        leaves, split_texts, "doc_id bigint, digest binary, place bigint, text string"
    )
    deduped = leaves.groupBy(*leaves.columns).count()
    encoded = repartition_by_group(
        _encode_leaves(deduped, codec, deduped.columns, decoded=False),
        ["doc_id", "digest"],
    )
    sorted_leaves = sort_array(
        collect_list(struct("place", "text", "token_ids"))
    ).alias("leaves")
    trees = encoded.groupBy("doc_id", "digest", "count").agg(sorted_leaves)
    merged = map_batches(
        trees, merge_trees, f"doc_id bigint, count bigint, {_token_schema(decoded)}"
    )
    return merged.withColumn("count", explode(sequence(lit(1), "count"))).drop("count")


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    leaf_bytes: int = LEAF_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, using a BPE tokenizer file from the ``tokenizers`` library.

    No special tokens are added and nothing is truncated. Null or empty text has no tokens, and duplicate rows are
    preserved. ``leaf_bytes`` only controls how work is distributed: a text that fits in one leaf is not shuffled.
    If ``decoded`` is set, a ``decoded`` column holds the output of :func:`decode`, computed in the same pass.
    """
    codec = broadcast_vocabulary(documents.sparkSession, tokenizer_path, TextCodec)
    texts = documents.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    is_short = octet_length("text") <= leaf_bytes
    encoded_short = _encode_leaves(texts.filter(is_short), codec, ["doc_id"], decoded)
    return encoded_short.unionByName(
        _encode_trees(texts.filter(~is_short), codec, leaf_bytes, decoded)
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and ``text``, including special tokens. Null ids decode to ""."""
    codec = broadcast_vocabulary(encoded.sparkSession, tokenizer_path, TextCodec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode_token_ids(codec(), batch["token_ids"]),
                }
            )

    tokens = encoded.select(
        col("doc_id").cast("bigint"), array_compact("token_ids").alias("token_ids")
    )
    return tokens.mapInArrow(decode_batches, "doc_id bigint, text string")
