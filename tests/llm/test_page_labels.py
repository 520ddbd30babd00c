from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col

from dockcast.llm.page_labels import (
    FEATURE_THRESHOLDS,
    has_indicator_term,
    learn_indicator_terms,
)
from dockcast.llm.queries import bad_documents, read
from tests.compare import to_sorted_tuples
from tests.llm.corpus import run_sql

LABELS_SCHEMA = "doc_id bigint, bad boolean"


def reference_terms(text: str) -> set[str]:
    words = regex.findall(r"\p{L}{1,40}", text.lower())
    counts = {
        "symbols": sum(not c.isalnum() and c not in " \t\n\v\f\r" for c in text),
        "capitals": sum(map(str.isupper, text)),
        "digits": sum(map(str.isdigit, text)),
    }
    features = {
        f"{kind} per word": count / max(len(words), 1) for kind, count in counts.items()
    }
    features |= {
        "words": len(words),
        "variety": len(set(words)) / min(max(len(words), 1), 1000),
    }
    feature_terms = [
        f"{name} {'<' if value < threshold else '>='} {threshold}"
        for name, value in features.items()
        for threshold in FEATURE_THRESHOLDS
    ]
    return {*words, *feature_terms}


def reference_cues(examples: list[tuple[set[str], bool]]) -> list[str]:
    n_all = Counter(term for terms, _ in examples for term in terms)
    n_bad = Counter(term for terms, is_bad in examples if is_bad for term in terms)
    high_precision_terms = {
        term for term in n_bad if 10 * n_bad[term] >= 9 * (n_all[term] + 1)
    }
    candidates = [terms & high_precision_terms for terms, is_bad in examples if is_bad]
    top_term_counts = Counter(
        max(terms, key=lambda term: (n_bad[term], term))
        for terms in candidates
        if terms
    )
    return sorted(term for term, count in top_term_counts.items() if count >= 2)


def test_indicator_terms_match_reference_and_detect_held_out_bad_documents(
    spark, data_dir
):
    rows = run_sql(
        "SELECT *, quality = 0 OR toxic = 1 AS bad FROM documents JOIN labels USING (doc_id)",
        data_dir,
    )
    documents_df = read(spark, data_dir)
    labels_df = bad_documents(spark, data_dir)
    indicator_terms = learn_indicator_terms(
        documents_df, labels_df.filter("doc_id % 5 > 0")
    )
    assert indicator_terms == reference_cues(
        [
            (reference_terms(row["text"]), row["bad"])
            for row in rows
            if row["doc_id"] % 5
        ]
    )
    held_out_df = documents_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id")
    confusion = Counter(
        to_sorted_tuples(
            held_out_df,
            "bad",
            has_indicator_term(col("text"), indicator_terms).alias("found"),
        )
    )
    assert (
        confusion[True, True] >= 2 * confusion[True, False]
        and confusion[False, False] >= 19 * confusion[False, True]
    )
