"""Detect licences by the digest of their canonical text, using only built-in Spark functions.

Normalisation follows the SPDX matching guidelines: it ignores case, punctuation, whitespace, list markers, copyright
lines, spelling variants and the name in a BSD endorsement clause. Any other difference changes the digest.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    when,
    xxhash64,
)

from dockcast.llm.licence_texts import LICENCE_DIGESTS, known_licence_texts
from dockcast.runtime import broadcast_if_small

# Maps spelling variants to their canonical form. Entries are stems, so inflected forms are covered too.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancell": "cancel",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

_COPYRIGHT = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|\(c\)[ \t]*+(?:copyright|\d{4})|©)"
)
# Opening phrases of licences and notices, which mark the end of a preceding copyright statement.
_LICENCE_START = (
    r"\b(?:permission (?:is|to)|redistribution and|(?:licen[sc]ed|released|distributed) under|spdx-"
    r"|this (?:is free|program|project|software|source|work)\b)"
)
# Words that follow "copyright" when it is part of a sentence and does not introduce a holder.
_NON_HOLDER_WORDS = r"(?:and|holders?|laws?|licen[sc]es?|notices?|or|owners?)\b"
_COMMENT_MARKS = r"[^\p{L}\p{N}\n©(]*+"
# Matches a copyright statement or list marker at the start of a line.
_LINE_NOISE = rf"\n{_COMMENT_MARKS}(?:{_COPYRIGHT}[^\n]*?(?=\n|\z|{_LICENCE_START})|\(?(?:\d{{1,2}}|[a-z])[.)](?=[ \t]+\S))"
# Without a year or symbol, match only a short first line of a paragraph, to avoid false positives in wrapped text.
_UNDATED_COPYRIGHT = rf"\n{_COMMENT_MARKS}\n{_COMMENT_MARKS}copyright[ \t:]++(?!{_NON_HOLDER_WORDS})[^\n]{{1,80}}+(?=\n)"
# Match a mid-line copyright statement only between a licence's title and its opening phrase.
_INLINE_COPYRIGHT = (
    rf"copyright[ \t:]*+(?:\(c\)|©|\d{{4}})[^\n]{{0,200}}?(?={_LICENCE_START})"
)
# Matches the part of the BSD endorsement clause where each project fills in its own name.
_ENDORSEMENT_CLAUSE = (
    r"(?s)neither\W++the\W++names?\W++of\W.{1,100}?\Wnor\W++the\W++names"
)


def canonical_lines(text: Column) -> Column:
    """Normalise a text to its canonical form, preserving line breaks."""
    lines = concat(lit("\n\n"), lower(coalesce(text, lit(""))))
    for line_end in ("\r\n", "\r"):
        lines = replace(lines, lit(line_end), lit("\n"))
    for pattern, replacement in (
        (_LINE_NOISE, "\n"),
        (_UNDATED_COPYRIGHT, "\n\n"),
        (_INLINE_COPYRIGHT, ""),
    ):
        lines = regexp_replace(lines, pattern, replacement)
    expanded = replace(lines, lit("&"), lit("and"))
    anonymised = regexp_replace(
        expanded,
        _ENDORSEMENT_CLAUSE,
        "neither the name of the copyright holder nor the names",
    )
    stripped = regexp_replace(anonymised, r"[^\p{L}\p{N}\n]+", "")
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        stripped,
    )


def _digest(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n"), lit("")), 256)


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of a text's canonical form."""
    return _digest(canonical_lines(text))


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue. Each row has a ``licence`` and either its ``text`` or that text's ``digest``."""
    entries = [
        {"licence": licence, "text": text} for licence, text in known_licence_texts()
    ]
    entries += [
        {"licence": licence, "digest": digest} for licence, digest in LICENCE_DIGESTS
    ]
    parsed = from_json(
        lit(json.dumps(entries)),
        "array<struct<licence: string, text: string, digest: string>>",
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def scan_licences(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a licence catalogue by digest.

    Returns ``doc_id``, the ``digest`` of the full canonical text, the ``licence`` matching the full text (or null), and
    ``licences``, a sorted array of all matches on the full text or any paragraph or line. ``catalogue`` defaults to
    :func:`known_licences` and needs ``licence`` and ``text`` columns; an optional ``digest`` column can supply a
    precomputed :func:`canonical_digest` in place of the text. If two licences share a digest, the first by name is
    used. Texts that are null or have no letters or digits never match. Duplicate rows produce duplicate results.
    """
    catalogue = (
        known_licences(documents.sparkSession) if catalogue is None else catalogue
    )
    precomputed = col("digest") if "digest" in catalogue.columns else lit(None)
    entries = catalogue.select(
        "licence", coalesce(precomputed, canonical_digest(col("text"))).alias("digest")
    )
    licence_if_nonempty = when(col("digest") != _digest(lit("")), col("licence"))
    lookup = entries.groupBy("digest").agg(F.min(licence_if_nonempty).alias("licence"))

    text, lines = col("text"), col("lines")
    normalised = documents.select(
        "doc_id", xxhash64(text).alias("content"), canonical_lines(text).alias("lines")
    )
    paragraphs = when(lines.contains("\n\n"), split(lines, "\n\n")).otherwise(array())
    segments = posexplode(concat(array(lines), paragraphs, split(lines, "\n"))).alias(
        "place", "unit"
    )
    digests = normalised.select("doc_id", "content", segments).withColumn(
        "digest", _digest(col("unit"))
    )
    is_full_text = col("place") == 0
    matches = digests.join(broadcast_if_small(lookup), "digest", "left").filter(
        is_full_text | col("licence").isNotNull()
    )
    results = matches.groupBy("doc_id", "content").agg(
        F.max(when(is_full_text, col("digest"))).alias("digest"),
        F.max(when(is_full_text, col("licence"))).alias("licence"),
        sort_array(collect_set("licence")).alias("licences"),
        count_if(is_full_text).alias("n_rows"),
    )
    return results.withColumn("n_rows", explode(sequence(lit(1), "n_rows"))).drop(
        "content", "n_rows"
    )
