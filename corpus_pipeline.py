"""Turn raw documents into token ids: quality filtering, near and substring deduplication, source mixing, encoding.

Each stage takes a session, the output of the previous stage, and the input table directory. All but the last
preserve the input schema. See each operator for how it handles nulls, duplicate rows and empty tables.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from dockcast.llm import bpe
from dockcast.llm.fertility import drop_low_quality
from dockcast.llm.mixing import round_robin_weights, mix_sources
from dockcast.llm.near_duplicates import drop_near_duplicates
from dockcast.llm.queries import WORD_TOKENIZER, read
from dockcast.llm.substrings import drop_repeated_passages
from dockcast.llm.vocabularies import vocabulary_path
from dockcast.runtime import run_chain, start_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or poorly tokenized by public vocabularies."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates (five-word shingles, 0.8 similarity), keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated passage of 35 words or more, and drop documents that end up empty."""
    return drop_repeated_passages(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match round-robin source weights of 1, 2 and 3."""
    return mix_sources(docs, round_robin_weights(docs))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for every input row, including duplicates."""
    encoded = bpe.encode(docs, vocabulary_path(WORD_TOKENIZER))
    return encoded.select(
        "doc_id", size("token_ids").cast("bigint").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is materialized as Parquet and deleted once the next is written."""
    return run_chain(
        read(spark, sf_dir),
        [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES],
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(start_session("dockcast corpus pipeline"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
