"""Extract collocations (phrases whose words are strongly associated) per language.

Splitting a phrase that occurs ``a`` times gives two parts that occur ``l`` and ``r`` times. The split scores
``floor(1000000 * a * a / (l * r))``, which is one million if neither part ever occurs without the other. A phrase's
score is the minimum over all its splits.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from dockcast.llm.frames import salted_join
from dockcast.llm.phrase_counts import MAX_WORDS, MIN_COUNT, count_phrases
from dockcast.runtime import broadcast_if_small, get_partition_count, write_and_reread

DEFAULT_TOP_K = 2000
SUBSUMED_PERCENT = 50
SCORE_SCALE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]
# Maximum rank checkpoints sampled per partition to find the top-k cutoff. One per partition is needed on average.
_CHECKPOINTS_PER_PARTITION = 2


def _as_decimal(name: str) -> Column:
    """Cast a count column to decimal, so that the products in the score are exact for counts up to 10**16."""
    return col(name).cast("decimal(38, 0)")


def _parts(counts: DataFrame) -> DataFrame:
    """Explode each multi-word phrase into its left and right ``part`` at every split position (``cut``)."""
    n_words = size(split("phrase", " "))
    cut = col("cut")
    splits = counts.filter(n_words > 1).withColumn(
        "cut", explode(sequence(lit(1), n_words - 1))
    )
    sides = expr(
        "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - n_words))"
    )
    parts = splits.withColumn("n_words", n_words).select(
        "*", posexplode(sides).alias("side", "part")
    )
    return parts.select(*_PHRASE_KEYS, col("count").alias("a"), cut, "side", "part")


def score_phrases(
    counts: DataFrame, subsumed_percent: int = SUBSUMED_PERCENT
) -> DataFrame:
    """Score the materialized output of :func:`count_phrases`.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score``. If splits tie for the lowest score, the first is
    used. A phrase is dropped if a longer phrase containing it (dropped or not) accounts for at least
    ``subsumed_percent`` of its occurrences. Checking phrases that are one word longer is enough, because any longer
    phrase contains one of them, which is at least as frequent.
    """
    parts = _parts(counts)
    part_usage = parts.groupBy("lang", "part").agg(
        count("*").alias("n_members"), F.max("a").alias("most_in_one")
    )
    part_stats = write_and_reread(
        part_usage.join(counts.withColumnRenamed("phrase", "part"), ["lang", "part"])
    )
    parts_with_counts = salted_join(
        parts, part_stats.drop("most_in_one"), ["lang", "part"], col("phrase")
    )

    ordered_counts = sort_array(collect_list(struct("cut", "side", "count")))["count"]
    phrases = parts_with_counts.groupBy(*_PHRASE_KEYS, "a").agg(
        ordered_counts.alias("sides")
    )

    def score_split(cut: Column) -> Column:
        left = col("sides")[2 * cut - 2]
        right = col("sides")[2 * cut - 1]
        score = call_function(
            "div",
            SCORE_SCALE * _as_decimal("a") * col("a"),
            left.cast("decimal(38, 0)") * right,
        )
        return struct(
            score.alias("score"), cut.alias("cut"), left.alias("l"), right.alias("r")
        )

    weakest = array_min(
        transform(sequence(lit(1), shiftright(size("sides"), 1)), score_split)
    )
    subsumed = part_stats.filter(
        100 * _as_decimal("most_in_one") >= subsumed_percent * _as_decimal("count")
    )
    retained = phrases.join(
        subsumed.select("lang", col("part").alias("phrase")), _PHRASE_KEYS, "left_anti"
    )
    return retained.withColumn("weakest", weakest).select(
        *_PHRASE_KEYS, "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _rank_sort_key() -> Column:
    return struct((-col("score")).alias("score"), (-col("a")).alias("a"), "phrase")


def _top_k_per_group(
    scored: DataFrame, group_cols: list[Column | str], k: int
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(_rank_sort_key())
    return scored.withColumn("rank", row_number().over(window).cast("bigint")).filter(
        col("rank") <= k
    )


def _top_k_candidates(scored: DataFrame, k: int) -> DataFrame:
    """Return a small superset of each language's top ``k`` phrases without sorting a whole language in one task.

    Each language is hash-partitioned and ranked per partition. Every ``step``-th phrase in a partition is a checkpoint
    that accounts for ``step`` phrases ranked at least as high, so the best ``n_needed`` checkpoints give a cutoff that
    all of the top ``k`` phrases meet.
    """
    n_partitions = get_partition_count(scored.sparkSession)
    step = math.ceil(k / n_partitions)
    rank = col("rank")
    n_needed = math.ceil(k / step)
    local_top = write_and_reread(
        _top_k_per_group(
            scored, ["lang", pmod(xxhash64("phrase"), lit(n_partitions))], k
        )
    )
    checkpoints = local_top.filter(
        (rank % step == 0) & (rank <= _CHECKPOINTS_PER_PARTITION * step)
    )
    cutoffs = (
        _top_k_per_group(checkpoints, ["lang"], n_needed)
        .filter(rank == n_needed)
        .select("lang", _rank_sort_key().alias("bar"))
    )
    with_cutoff = local_top.join(broadcast_if_small(cutoffs), "lang", "left")
    return with_cutoff.filter(isnull("bar") | (_rank_sort_key() <= col("bar"))).drop(
        "bar"
    )


def top_collocations(
    documents: DataFrame,
    top: int = DEFAULT_TOP_K,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsumed_percent: int = SUBSUMED_PERCENT,
) -> DataFrame:
    """Return each language's ``top`` phrases of 2 to ``max_words`` words, with ``rank`` and total word count ``n``.

    Score ties are broken by higher frequency, then by UTF-8 byte order. Ids are not read, and duplicate rows are
    counted every time. A null language becomes "und", null and empty texts are ignored, and a language with no
    frequent phrases produces no rows.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    counts = write_and_reread(count_phrases(documents, max_words, min_count))
    ranked = _top_k_per_group(
        _top_k_candidates(score_phrases(counts, subsumed_percent), top), ["lang"], top
    )
    word_totals = counts.filter(col("phrase") == "").select(
        "lang", col("count").alias("n")
    )
    return ranked.join(word_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
