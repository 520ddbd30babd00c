"""Score document quality with a k-nearest-neighbour classifier in a latent semantic space.

Each text is a bag of terms from three feature groups: hashed words; character-class trigrams, which capture uppercase
letters, digits and symbols in any language; and the distance between repeats of a word. The weighted term frequencies
are projected onto the top singular vectors of the training examples. The example vectors are broadcast, and each batch
of documents is scored against all of them by exact, brute-force search.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from dockcast.llm.arrays import (
    MIB,
    split_batches,
    matrix_to_column,
    column_to_matrix,
    row_indices,
)
from dockcast.llm.words import TokenizedTexts

MAX_EXAMPLES = 8192
DIMENSIONS = 64
NEIGHBOURS = 15

WORD_TERMS = 512
MAX_REPEAT_DISTANCE = 8
# Byte classes for the trigram features. Two more are implicit: lowercase letters plus non-ASCII bytes, and symbols.
BYTE_CLASSES = (
    b" \t\n\v\f\r",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"?-()",
)
N_BYTE_CLASSES = len(BYTE_CLASSES) + 2
N_TERMS = WORD_TERMS + N_BYTE_CLASSES**3 + MAX_REPEAT_DISTANCE + 1
# Treat similarities within this tolerance as ties, so results do not depend on floating-point summation order.
TIE_TOLERANCE = 1e-9
MATMUL_BATCH_ROWS = 128


def _byte_class_table() -> np.ndarray:
    table = np.full(256, N_BYTE_CLASSES - 1, np.uint8)
    table[ord("a") : ord("z") + 1] = table[128:] = N_BYTE_CLASSES - 2
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        table[list(class_bytes)] = class_id
    return table


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies, normalized per feature group.

    A text with no words gets a zero vector.
    """
    words = TokenizedTexts(texts)
    byte_classes = _byte_class_table().take(words.data)
    trigram_ids = byte_classes.copy()
    for factor in (N_BYTE_CLASSES, N_BYTE_CLASSES**2):
        # Shift to the previous byte's class, padding the start of each text with whitespace.
        byte_classes = np.append(np.uint8(0), byte_classes)
        byte_classes[words.text_offsets] = 0
        byte_classes = byte_classes[:-1]
        trigram_ids += byte_classes * np.uint8(factor)
    text_indices = row_indices(words.counts)
    repeat_distances = np.zeros(len(words.starts), np.int64)
    salted_hashes = words.hashes + text_indices.view(np.uint64)
    for distance in range(MAX_REPEAT_DISTANCE, 0, -1):
        repeat_distances[distance:][
            salted_hashes[distance:] == salted_hashes[:-distance]
        ] = distance

    def compute_frequencies(
        term_ids: np.ndarray, counts: np.ndarray, n_terms: int
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(texts)) * n_terms, counts) + term_ids
        return _l2_normalize_rows(
            np.sqrt(
                np.bincount(flat_indices, minlength=len(texts) * n_terms).reshape(
                    -1, n_terms
                )
            )
        )

    feature_groups = [
        compute_frequencies(
            (words.hashes % np.uint64(WORD_TERMS)).view(np.int64),
            words.counts,
            WORD_TERMS,
        ),
        compute_frequencies(
            trigram_ids, np.diff(words.text_offsets), N_BYTE_CLASSES**3
        ),
        compute_frequencies(repeat_distances, words.counts, MAX_REPEAT_DISTANCE + 1),
    ]
    return (np.hstack(feature_groups) * (words.counts > 0)[:, None]).astype(np.float32)


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: the ``projection`` from terms to the latent space, and the examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls, term_matrix: np.ndarray, labels: np.ndarray, dimensions: int
    ) -> "NeighbourModel":
        """Fit a model by applying IDF weighting and keeping the top right singular vectors."""
        idf = 1 + np.log(
            (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0))
        )
        tfidf = _l2_normalize_rows(term_matrix * idf)
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        basis = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
        return cls(idf[:, None] * basis, _l2_normalize_rows(tfidf @ basis), labels)

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalize_rows(term_vectors(texts) @ self.projection)

    def vote(self, vectors: np.ndarray, n_neighbours: int) -> np.ndarray:
        """Return the mean label of each vector's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = max(len(self.labels) - n_neighbours, 0)
        for start in range(0, len(vectors), MATMUL_BATCH_ROWS):
            similarities = vectors[start : start + MATMUL_BATCH_ROWS] @ self.examples.T
            min_similarity = np.maximum(
                np.partition(similarities, kth, axis=1)[:, [kth]] - TIE_TOLERANCE,
                TIE_TOLERANCE,
            )
            rows, neighbour_ids = np.divmod(
                np.flatnonzero(similarities >= min_similarity), len(self.labels)
            )
            total_weights = np.bincount(
                rows, similarities[rows, neighbour_ids], len(similarities)
            )
            weighted_votes = np.bincount(
                rows,
                similarities[rows, neighbour_ids] * self.labels[neighbour_ids],
                len(similarities),
            )
            np.divide(
                weighted_votes,
                total_weights,
                out=scores[start : start + MATMUL_BATCH_ROWS],
                where=total_weights > 0,
            )
        return scores


def fit_neighbour_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> NeighbourModel:
    """Fit a k-NN model from ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

    Trains on the ``max_examples`` labelled documents with the lowest id hashes, which bounds the data collected (3 KB
    per example) and broadcast (8 bytes per dimension per example). Null ids, null labels and texts with no words are
    ignored. Multiple labels for an id are averaged; if it has multiple texts, the first in code point order is used.
    """
    doc_labels = (
        labels.filter(col("label").between(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", MIB):
            yield batch.drop_columns("text").append_column(
                "terms", matrix_to_column(term_vectors(batch["text"]))
            )

    deduplicated_df = texts.groupBy(
        col("doc_id").cast("bigint"), col("label").cast("double")
    ).agg(F.min("text").alias("text"))
    examples = deduplicated_df.toDF("doc_id", "label", "text").mapInArrow(
        vectorize_batches, "doc_id bigint, label double, terms binary"
    )
    examples = examples.toArrow().sort_by("doc_id")
    term_matrix = (
        column_to_matrix(examples["terms"], np.float32)
        if len(examples)
        else np.zeros((0, N_TERMS))
    )
    has_words = term_matrix.any(axis=1)
    return NeighbourModel.of(
        term_matrix[has_words], examples["label"].to_numpy()[has_words], dimensions
    )


def score_documents(
    documents: DataFrame, model: NeighbourModel, n_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if the score is at least 0.5).

    The score depends only on the text. All examples tied with the k-th neighbour are included in the vote. A text with
    no words or no similar examples gets the mean training label. A model with no examples always scores 0.5.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = NeighbourModel(**broadcast_model.value)
        for batch in split_batches(batches, "text", MIB):
            scores = local_model.vote(local_model.embed(batch["text"]), n_neighbours)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    scored_df = documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        score_batches, "doc_id bigint, score double"
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
