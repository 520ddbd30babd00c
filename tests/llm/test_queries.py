import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from dockcast.llm import queries, queries_sql
from dockcast.llm.vocabularies import vocabulary_path
from tests.compare import assert_same_rows, collect_records, to_sorted_tuples
from tests.llm.corpus import run_sql

SQL_BY_QUERY = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.nearest_embeddings: queries_sql.HAMMING_NEIGHBOURS_SQL,
    queries.repeated_passages: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.repeated_lines: queries_sql.LINE_DEDUP_SQL,
    queries.collocations: queries_sql.TOP_COLLOCATIONS_SQL,
}


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in run_sql("FROM documents ORDER BY doc_id", data_dir)
    }


@pytest.fixture(scope="module")
def labels(data_dir):
    return {row["doc_id"]: row["quality"] for row in run_sql("FROM labels", data_dir)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


def test_url_parts_and_rules_match_reference_sql(spark, data_dir):
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("rule_verdict")
    verdicts_df = queries.url_verdicts(spark, data_dir).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_same_rows(verdicts_df, run_sql(queries_sql.URL_RULES_SQL, data_dir))


def test_quality_classifier_has_high_held_out_recall_for_both_classes(
    spark, data_dir, labels
):
    scored = collect_records(queries.quality_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in scored
    )
    confusion = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scored
        if row["held_out"]
    )
    assert all(
        confusion[label, label] >= 9 * confusion[label, 1 - label] for label in (0, 1)
    )


def test_quality_rules_keep_clean_documents_and_reject_low_quality_ones(
    spark, data_dir, labels
):
    report = collect_records(
        queries.token_fertility(spark, data_dir).filter("not base_failed")
    )
    confusion = Counter((labels.get(row["doc_id"]), row["kept"]) for row in report)
    assert (
        confusion[1, True] >= 99 * confusion[1, False]
        and confusion[0, False] >= 19 * confusion[0, True]
    )


def test_licence_scan_detects_all_standalone_notices(spark, data_dir, texts):
    notices = {
        "MIT": "Released under the MIT License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    }
    detected = to_sorted_tuples(
        queries.licence_scan(spark, data_dir), "doc_id", "licences"
    )
    for licence, notice in notices.items():
        expected_ids = {
            doc_id for doc_id, text in texts.items() if notice in text.split("\n")
        }
        assert expected_ids and expected_ids == {
            doc_id for doc_id, licences in detected if licence in licences
        }


def test_bpe_round_trip_matches_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_TOKENIZER))
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]
    assert to_sorted_tuples(queries.bpe_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(texts, encoded)
    ]


def test_shard_checksums_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.BYTE_TOKENIZER))
    encoded = [
        np.array([*encoding.ids, 2], "<u4")
        for encoding in tokenizer.encode_batch(list(texts.values()))
    ]
    offsets = np.cumsum([0, *map(len, encoded)])
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for doc_id, offset, ids in zip(texts, offsets, encoded)
    ]
    assert to_sorted_tuples(queries.token_shard_checksums(spark, data_dir)) == expected
