import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
import sentencepiece
from tokenizers import Tokenizer

from dockcast.llm import queries
from dockcast.llm.token_alignment import (
    align_tokens,
    count_links,
    groups_to_text,
    with_link_support,
)
from dockcast.llm.vocabularies import vocabulary_path
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import run_sql


@pytest.fixture(scope="module")
def paths():
    return vocabulary_path(queries.BYTE_TOKENIZER), vocabulary_path(
        queries.PIECE_TOKENIZER
    )


@pytest.fixture(scope="module")
def plain_groups(paths):
    """Return a reference aligner that groups the full-text encodings from ``tokenizers`` and ``sentencepiece``."""
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> list[dict]:
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return []
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        a_ids = encoding.ids
        token_lengths = [
            map(len, encoding.tokens),
            (len(piece_to_bytes(i)) for i in b_ids),
        ]
        a_index, b_index = (
            {end: n for n, end in enumerate(accumulate(lengths, initial=0))}
            for lengths in token_lengths
        )
        spans = pairwise(sorted(a_index.keys() & b_index.keys()))
        return [
            {
                "a": a_ids[a_index[start] : a_index[end]],
                "b": b_ids[b_index[start] : b_index[end]],
            }
            for start, end in spans
        ]

    return align


def reference_report(rows: list[dict], align) -> list[dict]:
    aligned = [align(row["text"]) for row in rows]
    counts = Counter(
        (group["a"][-1], group["b"][-1]) for groups in aligned for group in groups
    )
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def build_report_row(doc_id: int | None, groups: list[dict]) -> dict:
        links = [(group["a"][-1], group["b"][-1]) for group in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group.values())
            for group in groups
        )
        return {
            "doc_id": doc_id,
            "n_a": sum(len(group["a"]) for group in groups),
            "n_b": sum(len(group["b"]) for group in groups),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(counts[link] == max_counts[link[1]] for link in links),
            "count_sum": sum(counts[link] for link in links),
            "groups_sha256": serialized
            and hashlib.sha256(serialized.encode()).hexdigest(),
        }

    return [
        build_report_row(row["doc_id"], groups) for row, groups in zip(rows, aligned)
    ]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(3)
    fragments = [
        *"the The in ing 's 'll 12 3 . , é 渔 🙂 ﬁ <s> </s> <unk> <0x41> <|endoftext|> x.com".split(),
        *" " * 8,
    ]
    fragments += [
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x00",
        "\x1c",
        "\ufffd",
        " " * 17,
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(count)]


def test_tokenizer_links_match_reference(spark, small_data_dir, plain_groups):
    expected = reference_report(run_sql("FROM documents", small_data_dir), plain_groups)
    assert_same_rows(queries.tokenizer_links(spark, small_data_dir), expected)
