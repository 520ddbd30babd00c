"""Allow or block URLs using explicit rules and a learned tree of path templates, with built-in Spark functions only.

Each host has a tree with one level per path segment. Numbers and identifiers in a segment are first replaced with
wildcards. All branches at a level start out merged as ``*``. Branches whose bad-page rate differs significantly from
their siblings' are split off, those with a higher rate into one merged branch and those with a lower rate into another,
and each merged branch is tested recursively. Siblings therefore pool their labels unless the labels distinguish them.

A page's *template* is its path through that tree. A template is blocked if its *purity*, its bad-page rate smoothed
towards the rate for the rest of the host, is high.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_replace,
    signum,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from dockcast.llm.frames import salted_join
from dockcast.runtime import write_and_reread

ALLOW, BLOCK = "allow", "block"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Groups path patterns that have taken the same branches so far. ``named`` holds each non-``*`` branch's level and name.
_SUBTREE_KEYS = ["host", "named"]
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Matches a hash or UUID: eight or more hex digits and dashes, including at least one decimal digit and one letter.
_IDENTIFIER = (
    r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])(?=[0-9-]*+[a-f])[0-9a-f-]{8,}+(?![a-z])"
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for learning and scoring the template tree.

    A branch is split off if it has at least ``least_labels`` labelled pages and an absolute z-score of at least
    ``significance`` against its siblings. ``smoothing`` is the prior weight, in pages, used to smooth a template's
    purity towards the rate for the rest of the host, and that rate towards the global rate.
    """

    least_labels: int = 5
    significance: float = 3.0
    smoothing: float = 2.0
    block_purity: float = 0.7


def url_host(url: Column) -> Column:
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    host, candidates = col("host"), []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & col(
            "path"
        ).startswith(rule.path)
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        candidates.append(when(is_match, outcome))
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _path_pattern(path: Column) -> Column:
    """Normalize a path by replacing numbers and identifiers with wildcards and dropping empty segments."""
    masked_path = regexp_replace(
        regexp_replace(path, _IDENTIFIER, "{id}"), r"[0-9]+", "{n}"
    )
    return array_join(array_remove(split(masked_path, "/"), ""), "/")


def _label_sums(prefix: str = "") -> list[Column]:
    return [
        F.sum("n_labelled").alias(f"{prefix}n_labelled"),
        F.sum("n_bad").alias(f"{prefix}n_bad"),
    ]


def _path_segments() -> Column:
    return array_remove(split("shape", "/"), "")


def _score_branches(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Test each subtree's branches against their siblings at every remaining ``level``.

    ``side`` is 1 if a branch's bad-page rate is significantly higher, -1 if significantly lower, and 0 otherwise.
    """
    parent_keys = [*_SUBTREE_KEYS, "level"]
    segments = patterns.select(
        "*", posexplode(_path_segments()).alias("level", "segment")
    ).filter("level >= reached")
    branches = write_and_reread(
        segments.groupBy(*parent_keys, "segment").agg(
            *_label_sums(), F.count("*").alias("n_shapes")
        )
    )
    parent_totals = branches.groupBy(*parent_keys).agg(
        *_label_sums("all_"), F.count("*").alias("n_members")
    )
    candidates = salted_join(
        branches,
        write_and_reread(parent_totals.filter(col("n_members") > 1)),
        parent_keys,
        col("segment"),
    )
    n, n_bad, total_n, total_bad = (
        col(name).cast("double")
        for name in ("n_labelled", "n_bad", "all_n_labelled", "all_n_bad")
    )
    # The squared z-score of a branch against its siblings equals the chi-square of their 2 x 2 contingency table.
    excess = n_bad * total_n - total_bad * n
    margins = n * (total_n - n) * total_bad * (total_n - total_bad)
    is_significant = (n >= settings.least_labels) & (
        try_divide(total_n * excess**2, margins) >= settings.significance**2
    )
    return candidates.select(
        *parent_keys,
        "segment",
        "n_shapes",
        when(is_significant, signum(excess)).otherwise(0).alias("side"),
    )


def _merged_branch_name() -> Column:
    """Aggregate segments into a branch name, such as ``news``, ``{news|sport}`` or ``{arts|...|sport}``."""
    first = F.min("segment")
    last = F.max("segment")
    count = F.count("*")
    alternatives = concat_ws("|", first, when(count > 2, "..."), last)
    return when(count == 1, first).otherwise(concat(lit("{"), alternatives, lit("}")))


def _split_subtrees(
    patterns: DataFrame, branches: DataFrame, splits: DataFrame
) -> DataFrame:
    """Split each subtree at its ``level`` in ``splits``. Patterns with no further split get a null ``reached``."""
    split_branches = salted_join(
        branches, splits, [*_SUBTREE_KEYS, "level"], col("segment")
    ).drop("n_members")
    is_named = array_contains(col("named.level"), col("level"))
    to_rename = write_and_reread(split_branches.filter(is_named | (col("side") != 0)))
    merged_branches = to_rename.groupBy(*_SUBTREE_KEYS, "side").agg(
        _merged_branch_name().alias("name"), F.count("*").alias("n_members")
    )
    renamed = salted_join(
        to_rename,
        write_and_reread(merged_branches),
        [*_SUBTREE_KEYS, "side"],
        col("segment"),
    )
    branch_names = write_and_reread(
        renamed.select(
            *_SUBTREE_KEYS, "segment", "name", col("n_shapes").alias("n_members")
        )
    )

    with_splits = salted_join(
        patterns, splits, _SUBTREE_KEYS, col("shape"), "left"
    ).drop("n_members")
    with_splits = with_splits.withColumn("segment", get(_path_segments(), "level"))
    with_names = salted_join(
        with_splits.dropna(subset="segment"),
        branch_names,
        [*_SUBTREE_KEYS, "segment"],
        col("shape"),
        "left",
    )
    ancestors = F.filter("named", lambda branch: branch["level"] < col("level"))
    named = when(isnull("name"), col("named")).otherwise(
        array_append(ancestors, struct("level", "name"))
    )
    active = with_names.withColumns({"named": named, "reached": col("level")}).select(
        *patterns.columns
    )
    finished = (
        with_splits.filter(isnull("segment"))
        .withColumn("reached", lit(None))
        .select(*patterns.columns)
    )
    return active.unionByName(finished)


def _with_templates(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Traverse each host's tree and add the resulting ``template`` to the materialized path patterns.

    A subtree's patterns stay together until its first split, so each iteration tests all levels at once and applies
    that split. The number of iterations therefore depends on the number of splits along a path, not on its depth.
    """
    initial_state = {
        "named": array().cast("array<struct<level: int, name: string>>"),
        "reached": lit(0),
    }
    active = patterns.withColumns(initial_state)
    finished_dfs = []
    while True:
        branches = _score_branches(active, settings)
        first_split_level = F.min(when(col("side") != 0, col("level"))).alias("level")
        subtrees = branches.groupBy(*_SUBTREE_KEYS).agg(
            first_split_level, F.sum("n_shapes").alias("n_members")
        )
        splits = write_and_reread(subtrees.dropna(subset="level"))
        if splits.isEmpty():
            break
        updated = write_and_reread(_split_subtrees(active, branches, splits))
        active = updated.filter(col("reached").isNotNull())
        finished_dfs.append(updated.filter(isnull("reached")))
    names_by_level = map_from_entries("named")
    segments = transform(
        _path_segments(), lambda _, level: coalesce(names_by_level[level], lit("*"))
    )
    template = concat(lit("/"), array_join(segments, "/"))
    return reduce(DataFrame.unionByName, finished_dfs, active).select(
        *patterns.columns, template.alias("template")
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the ``template``, template ``purity`` and page count for each ``host`` and path pattern (``shape``).

    ``urls`` must have ``host``, ``shape`` and the nullable label ``bad``. Pages are pre-aggregated by pattern to avoid
    skew, so a large host or template contributes only a few rows to any task.
    """
    counts = [
        F.count("*").alias("n_pages"),
        F.count("bad").alias("n_labelled"),
        count_if("bad").alias("n_bad"),
    ]
    patterns = _with_templates(
        write_and_reread(urls.groupBy("host", "shape").agg(*counts)), settings
    )
    n_labelled, n_bad = patterns.agg(*_label_sums()).first()

    def smooth_rate(
        bad_count: Column, labelled_count: Column, prior: Column | float
    ) -> Column:
        rate = try_divide(
            bad_count + settings.smoothing * prior, labelled_count + settings.smoothing
        )
        return coalesce(rate, lit(prior))

    templates = patterns.groupBy("host", "template").agg(
        *_label_sums(), F.count("*").alias("n_shapes")
    )
    hosts = templates.groupBy("host").agg(
        *_label_sums("host_"), F.count("*").alias("n_members")
    )
    # Exclude a template's own labels from its host prior to avoid double counting.
    template_counts = [col("n_bad"), col("n_labelled")]
    rest_of_host_counts = [
        col("host_n_bad") - template_counts[0],
        col("host_n_labelled") - template_counts[1],
    ]
    purity = smooth_rate(
        *template_counts,
        smooth_rate(*rest_of_host_counts, n_bad / n_labelled if n_labelled else 0.0),
    )
    scored_templates = salted_join(
        templates, write_and_reread(hosts), ["host"], col("template")
    ).select(
        "host", "template", purity.alias("purity"), col("n_shapes").alias("n_members")
    )
    scored_patterns = salted_join(
        patterns, write_and_reread(scored_templates), ["host", "template"], col("shape")
    )
    return write_and_reread(
        scored_patterns.select(
            "host", "shape", "template", "purity", col("n_pages").alias("n_members")
        )
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``is_bad`` labels each row of ``pages`` as true, false, or null if unknown. The longest matching rule determines the
    verdict, falling back to the template's purity. Host and path are empty for a URL that is null or lacks "://"; such
    rows are grouped as one host. An unlabelled template inherits its host's purity, and if there are no labels at all,
    no template is blocked. Duplicate rows count as separate pages.
    """
    url = col("url")
    label = is_bad.cast("boolean").alias("bad")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), label
    )
    urls = write_and_reread(parsed.withColumn("shape", _path_pattern(col("path"))))
    scored_urls = salted_join(
        urls,
        learn_templates(urls, settings),
        ["host", "shape"],
        struct("page_id", "path"),
    )
    rule = _longest_matching_rule(rules)
    template_verdict = when(col("purity") >= settings.block_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce(rule["verdict"], template_verdict).alias("verdict")
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        rule["rule"].alias("rule"),
        verdict,
        "template",
        "purity",
    )
