"""Predefined corpus queries over a directory of Parquet tables, each with signature ``(spark, data_dir) -> DataFrame``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, when

from dockcast.llm import bpe, token_alignment
from dockcast.llm.collocations import top_collocations
from dockcast.llm.fertility import fertility_report
from dockcast.llm.hamming_search import nearest_codes, sign_code
from dockcast.llm.licences import scan_licences
from dockcast.llm.mixing import round_robin_weights, plan_mix
from dockcast.llm.near_duplicates import near_duplicate_groups
from dockcast.llm.page_labels import (
    has_indicator_term,
    learn_indicator_terms,
    visible_text,
)
from dockcast.llm.quality_classifier import fit_neighbour_model, score_documents
from dockcast.llm.repeated_lines import apply_bitmaps, compute_keep_bitmaps
from dockcast.llm.substrings import cut_repeated_passages
from dockcast.llm.token_shards import write_token_shards
from dockcast.llm.url_filters import ALLOW, BLOCK, UrlRule, classify_urls
from dockcast.llm.vocabularies import vocabulary_path
from dockcast.llm.words import normalize_whitespace
from dockcast.runtime import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each labelled ``doc_id`` as ``bad`` if it is low quality or toxic."""
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    return read(spark, data_dir, "labels").select("doc_id", is_bad.alias("bad"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicate_groups(read(spark, data_dir), threshold=0.85)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the ids are marked ``held_out`` and excluded from training."""
    documents = read(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_labels = (
        read(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scored_df = score_documents(documents, fit_neighbour_model(documents, train_labels))
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the 10 nearest among all embeddings by Hamming distance between sign bits."""
    embeddings = read(spark, data_dir, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), sign_code(col("embedding")).alias("code")
    )
    return nearest_codes(codes, codes.filter(col("id") % 50 == 0))


def token_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, token fertility metrics and whether it passes the quality filters."""
    return fertility_report(read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized data mix, with source weights cycling through 1, 2, 3."""
    documents = read(spark, data_dir)
    return plan_mix(documents, round_robin_weights(documents))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licences that each document reproduces or declares."""
    return scan_licences(read(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to how many pages with its URL template are flagged as bad."""
    indicator_terms = learn_indicator_terms(
        read(spark, data_dir), bad_documents(spark, data_dir)
    )
    return classify_urls(
        read(spark, data_dir, "pages"),
        has_indicator_term(visible_text(col("html")), indicator_terms),
        URL_RULES,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts, removed spans and output text digest."""
    digest = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    deduplicated_df = cut_repeated_passages(read(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest, "span_starts", "span_ends"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        read(spark, data_dir), vocabulary_path(WORD_TOKENIZER), decoded=True
    )
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards to a scratch directory and read back each document's location and checksum."""
    tokenizer_path = vocabulary_path(BYTE_TOKENIZER)
    return write_token_shards(
        read(spark, data_dir), new_scratch_path(spark), tokenizer_path, END_OF_DOCUMENT
    ).checksums()


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents and return each document's line counts and output text digest."""
    documents = read(spark, data_dir)
    deduplicated_df = apply_bitmaps(documents, compute_keep_bitmaps(documents))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated bigrams and trigrams for each language."""
    return top_collocations(read(spark, data_dir))


def tokenizer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and report the corpus-wide support of its alignment links."""
    vocabulary_paths = vocabulary_path(BYTE_TOKENIZER), vocabulary_path(PIECE_TOKENIZER)
    aligned_df = token_alignment.store_alignments(
        token_alignment.align_tokens(read(spark, data_dir), *vocabulary_paths)
    )
    digest = when(
        col("n_groups") > 0, sha2(token_alignment.groups_to_text("groups"), 256)
    ).otherwise("")
    support_df = token_alignment.with_link_support(
        aligned_df, token_alignment.count_links(aligned_df)
    )
    return support_df.withColumn("groups_sha256", digest).drop("groups")
