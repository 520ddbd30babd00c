"""Versioning, stages and promotions on the model registry table, applied to all model names at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from dockcast.config import RegressorConfig
from dockcast.functions.metrics import ErrorMetrics
from dockcast.operators.columns import select_labelled_rows
from dockcast.operators.groups import join_summary
from dockcast.operators.merging import keep_last, union_tables
from dockcast.operators.ordering import with_position
from dockcast.runtime import broadcast_if_small, checkpoint, write_and_reread
from dockcast.schemas import (
    STAGE_ARCHIVED,
    STATION_GROUP_KEYS,
    STAGE_CANDIDATE,
    POOLED_MODEL_NAME,
    STAGE_PRODUCTION,
)

FIRST = "first"
PROMOTED = "promoted"
REJECTED = "rejected"

# The two roles compared in a promotion. Each uses the highest version in its stage.
_STAGE_BY_ROLE = {"candidate": STAGE_CANDIDATE, "production": STAGE_PRODUCTION}


def in_scope(name_column: str, keys: Sequence[str]) -> Column:
    """Return a predicate that matches per-station model names, or the pooled model name if ``keys`` is empty."""
    return (
        col(name_column) != POOLED_MODEL_NAME
        if keys
        else col(name_column) == POOLED_MODEL_NAME
    )


def get_latest_versions(registry_df: DataFrame, stage: str | None = None) -> DataFrame:
    """Return the highest version per model name and stage, optionally filtered to one stage."""
    versions_df = (
        registry_df if stage is None else registry_df.filter(col("stage") == stage)
    )
    return keep_last(versions_df, ["name", "stage"], ["version"])


def assign_next_versions(
    registry_df: DataFrame | None, fitted_df: DataFrame
) -> DataFrame:
    """Mark fitted models as candidates and assign each the highest stored version for its name plus one."""
    max_version = lit(0).cast("bigint")
    if registry_df is not None:
        max_versions_df = registry_df.groupBy("name").agg(
            F.max("version").alias("version")
        )
        fitted_df = fitted_df.join(broadcast_if_small(max_versions_df), "name", "left")
        max_version = coalesce("version", max_version)
    return fitted_df.withColumns(
        {"version": max_version + 1, "stage": lit(STAGE_CANDIDATE)}
    )


def _pair_candidate_and_production(versions_df: DataFrame, *fields: str) -> DataFrame:
    """Return the ``fields`` of the latest candidate and production versions per model name, prefixed by role."""
    latest_per_role = [
        max_by(struct(*fields), when(col("stage") == stage, col("version"))).alias(role)
        for role, stage in _STAGE_BY_ROLE.items()
    ]
    columns = [
        col(role)[field].alias(f"{role}_{field}")
        for role in _STAGE_BY_ROLE
        for field in fields
    ]
    return versions_df.groupBy("name").agg(*latest_per_role).select("name", *columns)


def _with_decision(comparisons_df: DataFrame) -> DataFrame:
    has_production = col("production_version").isNotNull()
    is_better = (col("candidate_mse") < col("production_mse")) & (
        col("candidate_evs") > col("production_evs")
    )
    decision_expr = (
        when(col("candidate_version").isNull(), "no_candidate")
        .when(~col("has_test_rows").eqNullSafe(True), "no_test_rows")
        .when(
            ~col("candidate_loads") | (has_production & ~col("production_loads")),
            "load_failed",
        )
        .when(~has_production, FIRST)
        .when(is_better, PROMOTED)
        .otherwise(REJECTED)
    )
    decision = col("decision")
    candidate_stage = when(decision.isin(FIRST, PROMOTED), STAGE_PRODUCTION).when(
        decision == REJECTED, STAGE_ARCHIVED
    )
    return comparisons_df.withColumn("decision", decision_expr).withColumns(
        {
            "candidate_stage": candidate_stage.when(
                col("candidate_version").isNotNull(), STAGE_CANDIDATE
            ),
            "production_stage": when(decision == PROMOTED, STAGE_ARCHIVED).when(
                has_production, STAGE_PRODUCTION
            ),
        }
    )


def _is_decided() -> Column:
    return col("decision").isin(FIRST, PROMOTED, REJECTED)


def decide_promotions(comparisons_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add the promotion ``decision`` and both resulting stages. ``metrics`` are set to null for undecided rows.

    The input must have ``has_test_rows``, plus ``version``, ``loads``, ``mse`` and ``evs`` prefixed with each role.
    """
    return _with_decision(comparisons_df).withColumns(
        {metric: when(_is_decided(), col(metric)) for metric in metrics}
    )


def _metric_exprs(errors: ErrorMetrics, prefix: str = "") -> list[Column]:
    return [
        *errors.named("mae", "mse", prefix=prefix),
        errors.explained_variance.alias(f"{prefix}evs"),
    ]


def apply_promotions(registry_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Apply each decision's candidate and production stages to the registry, leaving everything else unchanged."""
    new_stage = coalesce(
        *[
            when(col("version") == col(f"{role}_version"), col(f"{role}_stage"))
            for role in _STAGE_BY_ROLE
        ],
        "stage",
    )
    updates_df = decisions_df.select(
        "name",
        *[
            f"{role}_{field}"
            for role in _STAGE_BY_ROLE
            for field in ("version", "stage")
        ],
    )
    joined_df = registry_df.join(broadcast_if_small(updates_df), "name", "left")
    return joined_df.withColumn("stage", new_stage).select(*registry_df.columns)


def promote_latest(registry_df: DataFrame, archive_previous: bool = True) -> DataFrame:
    """Promote each model's latest candidate to production without evaluating it."""
    pairs_df = _pair_candidate_and_production(registry_df, "version").filter(
        col("candidate_version").isNotNull()
    )
    stages = {
        "candidate_stage": lit(STAGE_PRODUCTION),
        "production_stage": lit(
            STAGE_ARCHIVED if archive_previous else STAGE_PRODUCTION
        ),
    }
    return apply_promotions(registry_df, pairs_df.withColumns(stages))


def _compute_stage_transitions(versions_df: DataFrame) -> DataFrame:
    """Compare each model's candidates with production in ``turn`` order, stopping at the first that is not rejected."""
    fields = ("version", "loads", "mse", "evs")
    candidate_columns = [col(field).alias(f"candidate_{field}") for field in fields]
    candidates_df = versions_df.filter(col("stage") == STAGE_CANDIDATE).select(
        "name", "turn", *candidate_columns
    )
    production_df = _pair_candidate_and_production(versions_df, *fields).select(
        "name", *[f"production_{field}" for field in fields]
    )
    comparisons_df = _with_decision(
        candidates_df.join(production_df, "name").withColumn("has_test_rows", lit(True))
    )
    cutoffs_df = comparisons_df.groupBy("name").agg(
        F.min(when(col("decision") != REJECTED, col("turn"))).alias("halt")
    )
    decided_df = comparisons_df.join(cutoffs_df, "name").filter(
        _is_decided() & (col("turn") <= coalesce("halt", "turn"))
    )

    def build_transition(role: str) -> Column:
        return struct(
            col(f"{role}_version").alias("version"),
            col(f"{role}_stage").alias("new_stage"),
        )

    transitions = array_compact(
        array(
            build_transition("candidate"),
            when(col("decision") == PROMOTED, build_transition("production")),
        )
    )
    return decided_df.select(
        "name", inline(transitions), col("turn").cast("int").alias("new_turn")
    )
