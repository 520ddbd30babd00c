"""Job entry points for the corpus operators. Each job reads Parquet and writes to a new directory."""

import json
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from dockcast.llm import (
    bpe,
    collocations,
    fertility,
    hamming_search,
    licences,
    mixing,
    near_duplicates,
    phrase_counts,
    repeated_lines,
    substrings,
    token_alignment,
    token_shards,
)
from dockcast.llm.page_labels import (
    has_indicator_term,
    learn_indicator_terms,
    visible_text,
)
from dockcast.llm.quality_classifier import (
    MAX_EXAMPLES,
    fit_neighbour_model,
    score_documents,
)
from dockcast.llm.url_filters import UrlRule, classify_urls


def filter_quality(
    spark: SparkSession,
    documents: str,
    output: str,
    vocabulary_folder: str | None = None,
) -> None:
    """Keep the documents that pass the quality rules."""
    fertility.drop_low_quality(
        spark.read.parquet(documents), vocabulary_folder
    ).write.parquet(output)


def score_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    max_examples: int = MAX_EXAMPLES,
) -> None:
    """Score documents with a nearest-neighbour model; the labels table needs doc_id and label columns."""
    docs_df = spark.read.parquet(documents)
    score_documents(
        docs_df, fit_neighbour_model(docs_df, spark.read.parquet(labels), max_examples)
    ).write.parquet(output)


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    threshold: float = near_duplicates.THRESHOLD,
) -> None:
    """Keep one document from each cluster of near duplicates."""
    near_duplicates.drop_near_duplicates(
        spark.read.parquet(documents), threshold
    ).write.parquet(output)


def drop_repeated_passages(
    spark: SparkSession,
    documents: str,
    output: str,
    window: int = substrings.WINDOW_WORDS,
) -> None:
    """Remove passages that occur more than once."""
    substrings.drop_repeated_passages(
        spark.read.parquet(documents), window
    ).write.parquet(output)


def mix_sources(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    share: float = 1.0,
    seed: int = mixing.SEED,
) -> None:
    """Resample documents according to a JSON file that maps each source to a weight."""
    source_weights = json.loads(Path(weights).read_text(encoding="utf-8"))
    mixing.mix_sources(
        spark.read.parquet(documents), source_weights, share, seed=seed
    ).write.parquet(output)


def scan_licences(
    spark: SparkSession, documents: str, output: str, more_licences: str | None = None
) -> None:
    """Detect each document's licences; an optional table with licence and text columns extends the catalogue."""
    catalogue = licences.known_licences(spark)
    if more_licences:
        extra_licences = spark.read.parquet(more_licences).select("licence", "text")
        catalogue = catalogue.unionByName(extra_licences, allowMissingColumns=True)
    licences.scan_licences(spark.read.parquet(documents), catalogue).write.parquet(
        output
    )


def filter_urls(
    spark: SparkSession,
    pages: str,
    documents: str,
    labels: str,
    output: str,
    rules: str | None = None,
) -> None:
    """Classify each page's URL by rules and by how many pages under similar URLs resemble documents labelled bad.

    The labels table needs doc_id and bad columns. The rules file is a JSON list of objects with verdict, host and path.
    """
    url_rules = (
        [
            UrlRule(**rule)
            for rule in json.loads(Path(rules).read_text(encoding="utf-8"))
        ]
        if rules
        else []
    )
    terms = learn_indicator_terms(
        spark.read.parquet(documents), spark.read.parquet(labels)
    )
    classify_urls(
        spark.read.parquet(pages),
        has_indicator_term(visible_text(col("html")), terms),
        url_rules,
    ).write.parquet(output)


def search_codes(
    spark: SparkSession,
    codes: str,
    queries: str,
    output: str,
    k: int = hamming_search.DEFAULT_NEIGHBOURS,
) -> None:
    """Find each query's nearest binary codes; both tables need id and code columns."""
    hamming_search.nearest_codes(
        spark.read.parquet(codes), spark.read.parquet(queries), k
    ).write.parquet(output)


def encode(spark: SparkSession, documents: str, tokenizer: str, output: str) -> None:
    """Tokenize each document and write its token ids as an array."""
    bpe.encode(spark.read.parquet(documents), tokenizer).write.parquet(output)


def write_token_shards(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Write all token ids to searchable shards, ordered by document id."""
    token_shards.write_token_shards(
        spark.read.parquet(documents), output, tokenizer, end_id
    )


def drop_repeated_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_chars: int = repeated_lines.MIN_CHARS,
    min_documents: int = repeated_lines.MIN_DOCUMENTS,
) -> None:
    """Deduplicate lines shared by many documents, keeping each line in only one document."""
    repeated_lines.drop_repeated_lines(
        spark.read.parquet(documents), min_chars, min_documents
    ).write.parquet(output)


def mine_collocations(
    spark: SparkSession,
    documents: str,
    output: str,
    top: int = collocations.DEFAULT_TOP_K,
    max_words: int = phrase_counts.MAX_WORDS,
    min_count: int = phrase_counts.MIN_COUNT,
) -> None:
    """Extract the highest-scoring collocations for each language."""
    collocations.top_collocations(
        spark.read.parquet(documents), top, max_words, min_count
    ).write.parquet(output)


def align_tokenizers(
    spark: SparkSession, documents: str, byte_level: str, piece_model: str, output: str
) -> None:
    """Align two tokenizers, writing each document's token groups to alignments/ and token id pair counts to links/."""
    aligned = token_alignment.align_tokens(
        spark.read.parquet(documents), byte_level, piece_model
    )
    stored = token_alignment.store_alignments(aligned, f"{output}/alignments")
    token_alignment.count_links(stored).write.parquet(f"{output}/links")


JOBS = (
    filter_quality,
    score_quality,
    drop_near_duplicates,
    drop_repeated_passages,
    mix_sources,
    scan_licences,
    filter_urls,
    search_codes,
    encode,
    write_token_shards,
    drop_repeated_lines,
    mine_collocations,
    align_tokenizers,
)
