"""Classify web pages with a decision list learned from labelled documents, using only built-in Spark functions.

A text's *terms* are its lowercased words plus threshold features such as ``symbols per word >= 0.5``. A term is
*high-purity* if nearly all examples containing it are labelled bad. Each bad example votes for its most frequent
high-purity term, and terms with enough votes become *indicator terms*. Voting excludes words that merely co-occur with
an indicator term. A text containing any indicator term is classified as bad.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    bool_or,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from dockcast.runtime import hint_join_by_size, write_and_reread

MAX_EXAMPLES = 8192
# Minimum fraction of a term's examples that must be bad, smoothed by adding one good example.
MIN_PURITY = 0.9
MIN_MENTIONS = 2
# Each numeric text metric is binarized at every one of these thresholds.
FEATURE_THRESHOLDS = (0.05, 0.1, 0.2, 0.5, 1, 2, 5, 10, 20, 50)
# Cap the denominator of the type-token ratio, since vocabulary grows more slowly as a text gets longer.
DIVERSITY_SAMPLE_WORDS = 1000

# Runs of more than 40 letters are split into multiple words.
_WORD = r"\p{L}{1,40}"
_CHARACTER_CLASSES = {
    "symbols": r"[^\s\p{L}\p{N}]",
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
}
_HTML_MARKUP = r"(?is)<(?:script\b.*?(?:</script>|\z)|style\b.*?(?:</style>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"


def visible_text(html: Column) -> Column:
    """Strip tags, scripts, styles, comments and entities from HTML."""
    return regexp_replace(html, _HTML_MARKUP, " ")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _threshold_features(name: str, metric: Column) -> Column:
    def binarize(value: Column) -> Column:
        return array(
            *[
                when(value < cutoff, f"{name} < {cutoff}").otherwise(
                    f"{name} >= {cutoff}"
                )
                for cutoff in FEATURE_THRESHOLDS
            ]
        )

    return _let(metric, binarize)


def _extract_terms(text: Column) -> Column:
    def add_features(words: Column) -> Column:
        n_words = greatest(size(words), lit(1))
        char_counts = {
            char_class: regexp_count(text, lit(pattern))
            for char_class, pattern in _CHARACTER_CLASSES.items()
        }
        rate_features = [
            _threshold_features(f"{char_class} per word", count / n_words)
            for char_class, count in char_counts.items()
        ]

        def add_diversity_features(distinct_words: Column) -> Column:
            return concat(
                distinct_words,
                _threshold_features(
                    "variety",
                    size(distinct_words) / least(n_words, lit(DIVERSITY_SAMPLE_WORDS)),
                ),
            )

        return concat(
            _let(array_distinct(words), add_diversity_features),
            _threshold_features("words", size(words)),
            *rate_features,
        )

    return _let(regexp_extract_all(lower(text), lit(_WORD), 0), add_features)


def learn_indicator_terms(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[str]:
    """Learn a sorted list of terms that indicate a bad document, given ``labels`` with ``doc_id`` and ``bad``.

    Trains on the full texts of the ``max_examples`` labelled documents with the lowest id hashes, which bounds both the
    ids broadcast and the terms collected. Null ids, labels and texts are ignored. An id is bad if any of its labels is
    bad; if it has multiple texts, the first in code point order is used. When terms tie on frequency, an example votes
    for the last in code point order. Returns an empty list if there are no examples.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(bool_or(col("bad").cast("boolean")).alias("bad"))
        .dropna()
    )
    matched_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated_df = texts.groupBy("doc_id", "bad").agg(F.min("text").alias("text"))
    examples = write_and_reread(
        deduplicated_df.select(
            "doc_id", "bad", _extract_terms(col("text")).alias("terms")
        )
    )

    doc_terms = examples.select("doc_id", "bad", explode("terms").alias("term"))
    term_counts = doc_terms.groupBy("term").agg(
        count_if("bad").alias("n_bad"), F.count("*").alias("n_examples")
    )
    high_purity_terms = write_and_reread(
        term_counts.filter(col("n_bad") / (col("n_examples") + 1) >= MIN_PURITY)
    )
    candidates = doc_terms.filter("bad").join(
        hint_join_by_size(high_purity_terms), "term"
    )
    votes = candidates.groupBy("doc_id").agg(
        F.max(struct("n_bad", "term"))["term"].alias("term")
    )
    return sorted(
        term
        for term, _ in votes.groupBy("term")
        .count()
        .filter(col("count") >= MIN_MENTIONS)
        .collect()
    )


def has_indicator_term(text: Column, indicator_terms: Sequence[str]) -> Column:
    """Return whether the text contains any indicator term, or null if the text is null.

    An empty text still has threshold features, computed for zero words, and can match on those.
    """
    indicator_array = lit(list(indicator_terms)).cast("array<string>")
    return _let(
        text, lambda value: arrays_overlap(_extract_terms(value), indicator_array)
    )
