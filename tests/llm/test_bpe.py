import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockcast.llm import bpe
from dockcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from dockcast.llm.vocabularies import TextCodec, WordCache, vocabulary_path
from dockcast.llm.words import TokenizedTexts
from tests.compare import to_sorted_tuples
from tests.llm.corpus import generate_text

FRAGMENTS = [
    *(
        "the",
        "ing",
        "a",
        "ab",
        "ΟΣ",
        "İ",
        "渔民",
        "ᄀ",
        "ᅡ",
        "🙂",
        "7",
        "'",
        "'s",
        "'ll",
        "!",
        "-",
        "\x00",
        "\x1c",
    ),
    *(".", ",", "É", "ß", "Word"),
    *(
        " ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u0085",
        "\u2003",
        "\u3000",
        "\u0301",
        "\u0316",
        "<|endoftext|>",
        "<|",
    ),
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70])
)
TEXTS = st.lists(REPEATED_FRAGMENTS, min_size=1, max_size=25).map("".join)
PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


@cache
def codec(name: str) -> TextCodec:
    return TextCodec(Path(vocabulary_path(name)).read_bytes())


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def reference_encode(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=3))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = codec(name).encode_all(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]] == [
        reference_encode(name, text) for text in texts
    ]


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=300)
@given(text=TEXTS, leaf_bytes=st.sampled_from([5, 40, 150]))
@example(text="a" + "\u0316" * 300 + "\u0301", leaf_bytes=150)
@example(text="b" + "a" * 2000, leaf_bytes=150)
@example(text=generate_text(0, 500).replace(" ", ""), leaf_bytes=150)
def test_tree_merge_matches_full_text_encoding(name, text, leaf_bytes):
    leaves = [
        bpe.EncodedSegment(leaf, np.array(reference_encode(name, leaf), np.int32))
        for leaf in bpe.split_into_leaves(text, leaf_bytes)
    ]
    assert bpe.merge_leaves(
        codec(name), leaves, bpe.FIRST_WINDOW_CHARS
    ).ids.tolist() == reference_encode(name, text)


def test_join_inside_long_word_reencodes_only_small_window(monkeypatch):
    halves = bpe.split_into_leaves(generate_text(1, 4000).replace(" ", ""), 15_000)
    left, right = (
        bpe.EncodedSegment(half, np.array(reference_encode(WORD_TOKENIZER, half)))
        for half in halves
    )
    input_lengths = []
    original_encode = codec(WORD_TOKENIZER).encode
    monkeypatch.setattr(
        codec(WORD_TOKENIZER),
        "encode",
        lambda text: input_lengths.append(len(text)) or original_encode(text),
    )
    assert bpe.join(
        codec(WORD_TOKENIZER), left, right, 32
    ).ids.tolist() == reference_encode(WORD_TOKENIZER, "".join(halves))
    assert max(input_lengths) <= 128


def test_word_cache_is_correct_under_collisions_and_overflow():
    small_cache = WordCache(slots=16)
    for seed in range(40):
        text = f"{generate_text(seed % 7, seed)} {'y' * 22}a {'y' * 22}b {'y' * 23}a {'y' * 23}b z z\x00"
        words = TokenizedTexts(pa.array([text]))
        ids, _ = small_cache.encode(
            words.data,
            words.starts,
            words.ends,
            lambda missing: map(str.encode, missing),
        )
        assert bytes(ids.tolist()) == text.replace(" ", "").encode()


def test_falls_back_to_full_text_encoding_when_whitespace_split_is_unsafe():
    tokenizer_config = json.loads(Path(vocabulary_path(BYTE_TOKENIZER)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    modified_codec = TextCodec(json.dumps(tokenizer_config).encode())
    text = "one\ntwo\n\nthree"
    assert (
        modified_codec.encode_all(pa.array([text]))[0].tolist()
        == modified_codec.tokenizer.encode(text).ids
    )
