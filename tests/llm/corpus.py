"""Small test corpora and pure-Python reference implementations of the operators. All text is synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "count",
    "kept",
    "n_words",
    "size",
    "copies",
    "score",
    "key",
    "content",
    "node",
    "salt",
)
CONFLICTING_COLUMNS_SCHEMA = f"{DOCUMENTS_SCHEMA}, {', '.join(f'{name} string' for name in CONFLICTING_COLUMNS)}, `a.b` map<string, int>"


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "the an re on in ter ing st ble ou tion ly ed es mar lo vi ca do pe su ni".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    row = {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }
    return (
        row
        | {name: f"{name} of {doc_id}" for name in CONFLICTING_COLUMNS}
        | {"a.b": [("k", 1)]}
    )


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls, empty and very long texts, duplicate rows, duplicate IDs and special characters."""
    return [
        make_document(1, None, None, None),
        make_document(2, ""),
        make_document(3, " \t\n\v\f\r "),
        make_document(4, "One"),
        make_document(5, "oNE\n"),
        make_document(6, generate_text(6, 80)),
        make_document(6, generate_text(6, 80)),
        make_document(7, generate_text(7, 90), source=None),
        make_document(7, generate_text(6, 50) + " " + generate_text(70, 60), lang=None),
        make_document(None, generate_text(8, 70)),
        make_document(None, generate_text(7, 90)),
        make_document(-(2**63), generate_text(9, 40_000), source="books"),
        make_document(2**63 - 1, "x" * 70_000),
        make_document(
            10,
            "É\u00a0é\u2003 \u0085 ΟΔΟΣ İ e\u0301 \x00\x1c 渔民 🙂\r\n\r\nit's <|endoftext|> 'll  12 ",
        ),
        make_document(11, f"\n {generate_text(11, 60)}\n\n{generate_text(12, 20)}\t"),
    ]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_duplicated_positions(words: list[str], size: int, counts: Counter) -> set[int]:
    """Return the word positions covered by windows that occur more than once."""
    starts = [
        start
        for start, window in enumerate(sliding_windows(words, size))
        if counts[window] > 1
    ]
    return {start + i for start in starts for i in range(size)}


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = tokenize_words((text or "").encode().lower().decode())
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similar_groups(texts: dict[int, str], threshold: str) -> dict[int, int]:
    shingle_sets = {doc_id: shingles_of(text) for doc_id, text in texts.items()}
    min_jaccard = Fraction(threshold)
    pairs = combinations([item for item in shingle_sets.items() if item[1]], 2)
    return find_connected_components(
        shingle_sets,
        [(a, b) for (a, x), (b, y) in pairs if len(x & y) >= min_jaccard * len(x | y)],
    )


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table().to_pylist()
