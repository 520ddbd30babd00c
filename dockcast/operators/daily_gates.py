"""Backtest the quality gate on every day of each station's history.

A day's baseline depends on the preceding verdicts. A *trial* evaluates the gate for one day against the baseline of a
given earlier day. Each iteration speculatively evaluates a batch of trials for all stations, then advances each station
as far as the results allow. The lookahead grows with consecutive failures, so long histories need few iterations.

Most days need no trial. The baseline is a subset of the current data, so a day that adds a small fraction of the rows
has a bounded effect on every statistic. If the gate passes on those upper bounds, it also passes on the actual data.

Most trials need no scan of the values either. Histograms give lower and upper bounds for each statistic, at one row per
column and day, and under persistent drift the lower bounds alone keep failing the gate. A test is computed exactly only
when its bounds are inconclusive and its result could change the verdict.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    ln,
    posexplode,
    reverse,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from dockcast.config import DriftConfig
from dockcast.functions.times import utc_day
from dockcast.operators.columns import nan_to_null, unpivot_numeric_columns
from dockcast.operators.distributions import MIN_STDDEV, compare_value_counts
from dockcast.operators.drift import column_verdicts, has_drifted
from dockcast.operators.gate_bounds import (
    compute_statistic_bounds,
    infer_verdicts_from_bounds,
    assign_bins,
)
from dockcast.operators.gates import (
    FAILED_VALIDATION,
    PASSED,
    count_verdicts,
    gate_verdict,
)
from dockcast.operators.merging import union_tables
from dockcast.operators.validation import suite_passes
from dockcast.runtime import broadcast_if_small, checkpoint, write_and_reread

FIRST = "first"
# Days of lookahead per iteration, multiplied by the age in days of the station's baseline.
LOOKAHEAD_DAYS = 8
# Each upcoming day is also tried as a baseline, in case it passes, for this many subsequent days.
LOOKAHEAD_DAYS_AFTER_PASS = 4
# Maximum number of days a station advances in one iteration.
DAYS_PER_ROUND = 2048

_STATION_DAY_KEYS = ["station", "day"]
_STATION_COLUMN_KEYS = ["station", "column_name"]
# Days are numbered from 1 per station. A trial's baseline contains all rows up to and including day ``base``.
_TRIAL = ["station", "base", "day_number"]


def _index_station_days(dated_df: DataFrame) -> DataFrame:
    """Number each station's days, adding the cumulative row count and whether all rows to date are ``valid``."""
    cumulative_window = Window.partitionBy("station").orderBy("day")
    daily_df = dated_df.groupBy(*_STATION_DAY_KEYS).agg(
        count("*").alias("n"), suite_passes(dated_df).alias("valid")
    )
    return daily_df.select(
        *_STATION_DAY_KEYS,
        row_number().over(cumulative_window).alias("day_number"),
        F.sum("n").over(cumulative_window).alias("n_current"),
        bool_and("valid").over(cumulative_window).alias("valid"),
    )


def _compute_day_over_day_bounds(values: DataFrame) -> DataFrame:
    """Compute exact sample sizes and an upper bound on each test statistic for each day against the previous day.

    The current data is a mixture of the baseline and a fraction of new values. The CDFs therefore differ by at most
    that fraction, and the Jensen-Shannon divergence is at most the fraction times ln 2. The Wasserstein distance is
    the fraction times the distance from the baseline to the new values, which is at most the root mean square
    difference between a value drawn from each. The within-day variance is a lower bound on the baseline variance.
    A null statistic counts as drift.
    """
    daily_keys = [*_STATION_COLUMN_KEYS, "day_number"]
    value = col("value")
    first_seen_counts = (
        values.groupBy(*_STATION_COLUMN_KEYS, "value")
        .agg(F.min("day_number").alias("day_number"))
        .groupBy(*daily_keys)
        .count()
    )
    moments = [
        count("*").alias("n"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
    ]
    daily_df = (
        values.groupBy(*daily_keys)
        .agg(*moments)
        .join(first_seen_counts, daily_keys, "left")
    )

    cumulative_window = Window.partitionBy(*_STATION_COLUMN_KEYS).orderBy("day_number")
    baseline_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    n = col("n")
    n_baseline = F.sum("n").over(baseline_window)
    n_distinct = F.sum("count").over(cumulative_window)
    mean, variance = (
        F.sum(n * col(name)).over(baseline_window) / n_baseline
        for name in ("mean", "variance")
    )
    new_fraction = n / (n + n_baseline)
    mean_squared_deviation = (col("mean") - mean) ** 2 + col("variance")
    return daily_df.select(
        *daily_keys,
        (col("day_number") - 1).alias("base"),
        n_baseline.alias("n_baseline"),
        (n_baseline + n).alias("n_current"),
        n_distinct.alias("n_distinct"),
        new_fraction.alias("ks_statistic"),
        (
            new_fraction
            * sqrt(1 + mean_squared_deviation / greatest(variance, lit(MIN_STDDEV**2)))
        ).alias("wasserstein_score"),
        when(n_distinct > 1, sqrt(new_fraction * ln(lit(2))))
        .otherwise(0.0)
        .alias("jensen_shannon_score"),
        lit(None).cast("double").alias("chi_square_statistic"),
        when(n_distinct == 1, 0.0).alias("z_statistic"),
    ).filter(col("n_baseline") > 0)


def _aggregate_verdicts(tests: DataFrame, config: DriftConfig) -> DataFrame:
    return count_verdicts(tests, _TRIAL).select(
        *_TRIAL, gate_verdict(lit(True), config).alias("verdict")
    )


def _plan_trials(active_stations: DataFrame, guaranteed_passes: DataFrame) -> DataFrame:
    """Return this iteration's candidate baselines, each with the days ``first`` to ``last`` to evaluate it on."""
    accepted_day = col("accepted")
    judged_day = col("judged")
    base_day = col("base")
    candidate_bases = array_prepend(
        sequence(judged_day + 1, judged_day + LOOKAHEAD_DAYS), accepted_day
    )
    lookahead = when(
        base_day == accepted_day,
        least(LOOKAHEAD_DAYS * (judged_day - accepted_day + 1), lit(DAYS_PER_ROUND)),
    )
    start = greatest(judged_day, base_day)
    planned_trials = active_stations.withColumn(
        "base", explode(candidate_bases)
    ).select(
        "station",
        "base",
        (start + 1).alias("first"),
        least(
            start + lookahead.otherwise(LOOKAHEAD_DAYS_AFTER_PASS), "last_valid"
        ).alias("last"),
    )
    return planned_trials.filter(col("first") <= col("last")).join(
        guaranteed_passes, ["station", "base"], "left_anti"
    )


def _select_unresolved_tests(tests: DataFrame, config: DriftConfig) -> DataFrame:
    """Return the unresolved tests that could change their trial's verdict, as day ranges ``first`` to ``last``."""
    trial_window = Window.partitionBy(*_TRIAL)
    drifted = col("drifted")
    ks_failed = col("ks_failed")
    drift_certain, drift_possible = (
        has_drifted(
            count_if(coalesce(drifted, lit(assume_drifted))).over(trial_window),
            count("*").over(trial_window),
            config,
        )
        for assume_drifted in (False, True)
    )
    no_known_ks_failure = count_if(ks_failed).over(trial_window) == 0
    affects_verdict = ~drift_certain & (
        (drifted.isNull() & drift_possible) | (ks_failed.isNull() & no_known_ks_failure)
    )
    unresolved_df = tests.withColumn("matters", affects_verdict).filter("matters")
    range_id = col("day_number") - row_number().over(
        Window.partitionBy(*_STATION_COLUMN_KEYS, "base").orderBy("day_number")
    )
    day_ranges = unresolved_df.withColumn("run", range_id).groupBy(
        *_STATION_COLUMN_KEYS, "base", "run"
    )
    return day_ranges.agg(
        F.min("day_number").alias("first"), F.max("day_number").alias("last")
    ).drop("run")


def _count_values_for_tests(values: DataFrame, day_ranges: DataFrame) -> DataFrame:
    """Compute each column's baseline and current value counts for every day in each range."""
    keys = [*_STATION_COLUMN_KEYS, "base", "last", "value"]
    day = col("day_number")
    matched_values = values.join(
        broadcast_if_small(day_ranges), _STATION_COLUMN_KEYS
    ).filter(day <= col("last"))
    # Collapse all earlier days into the first day of the range.
    daily_counts = matched_values.groupBy(
        *keys, greatest(day, "first").alias("since")
    ).agg(
        count_if(day <= col("base")).alias("in_baseline"),
        count("*").alias("in_current"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("since")
    running_totals = {
        name: F.sum(name).over(cumulative_window)
        for name in ("in_baseline", "in_current")
    }
    intervals = daily_counts.withColumns(
        running_totals
        | {"until": coalesce(lead("since").over(cumulative_window) - 1, "last")}
    )
    exploded_day = explode(sequence("since", "until")).alias("day_number")
    return intervals.select(
        *_STATION_COLUMN_KEYS, "base", exploded_day, "value", *running_totals
    )


def _evaluate_trials(
    values: DataFrame, trials: DataFrame, max_series_length: int, config: DriftConfig
) -> DataFrame:
    """Compute each trial's verdict. Tests left unresolved cannot affect it and are treated as passed."""
    inferred_verdicts = write_and_reread(
        infer_verdicts_from_bounds(compute_statistic_bounds(values, trials), config)
    )
    statistics = compare_value_counts(
        _count_values_for_tests(
            values, _select_unresolved_tests(inferred_verdicts, config)
        ),
        _TRIAL,
        max_series_length,
    )
    outcome_exprs = [F.max(name).alias(name) for name in ("drifted", "ks_failed")]
    tests = (
        union_tables(inferred_verdicts, column_verdicts(statistics, _TRIAL, config))
        .groupBy(*_TRIAL, "column_name")
        .agg(*outcome_exprs)
    )
    return _aggregate_verdicts(tests, config)


def _apply_trial_verdict(walk: Column, trial: Column) -> Column:
    """Apply a trial's verdict to the ``walk`` accumulator if it matches the next day and the current baseline."""
    is_next = (trial["day_number"] == walk["judged"] + 1) & (
        trial["base"] == walk["accepted"]
    )
    accepted_day = when(trial["verdict"] == PASSED, trial["day_number"]).otherwise(
        walk["accepted"]
    )
    applied_verdicts = array_append(walk["taken"], trial["verdict"])
    next_state = struct(
        accepted_day.alias("accepted"),
        trial["day_number"].alias("judged"),
        applied_verdicts.alias("taken"),
    )
    return when(is_next, next_state).otherwise(walk)


def _advance_stations(active_stations: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Advance each station through the known verdicts. ``taken`` lists those applied, ending at day ``judged``."""
    upcoming_verdicts = active_stations.join(verdicts, "station").filter(
        (col("day_number") - col("judged")).between(1, DAYS_PER_ROUND)
    )
    sorted_trials = sort_array(collect_list(struct("day_number", "base", "verdict")))
    initial_state = struct(
        "accepted", "judged", array().cast("array<string>").alias("taken")
    )
    station_trials = upcoming_verdicts.groupBy(*active_stations.columns).agg(
        sorted_trials.alias("trials")
    )
    return station_trials.select(
        "station",
        "last_valid",
        inline(array(aggregate("trials", initial_state, _apply_trial_verdict))),
    )


def compute_daily_verdicts(
    hours: DataFrame, config: DriftConfig = DriftConfig()
) -> DataFrame:
    """Return the ``verdict`` and the resulting current and baseline row counts per station and UTC day with data."""
    dated_df = nan_to_null(hours).withColumn("day", utc_day("timestamp"))
    days = write_and_reread(_index_station_days(dated_df))
    # The current data is cumulative, so drift tests can be skipped from the first invalid day onward.
    n_days = count("*").over(Window.partitionBy("station")).alias("n_days")
    valid_days = days.filter("valid").select(
        *_STATION_DAY_KEYS, "day_number", "n_current", n_days
    )
    values = unpivot_numeric_columns(
        dated_df.join(valid_days, _STATION_DAY_KEYS),
        ["station", "day_number", "n_current", "n_days"],
    )
    max_series_length = days.filter("valid").agg(F.max("n_current")).first()[0] or 0
    values = write_and_reread(assign_bins(values, max_series_length))
    worst_case_verdicts = _aggregate_verdicts(
        column_verdicts(_compute_day_over_day_bounds(values), _TRIAL, config), config
    )
    guaranteed_passes = write_and_reread(
        worst_case_verdicts.filter(col("verdict") == PASSED)
    )

    last_valid_days = valid_days.groupBy("station").agg(
        F.max("day_number").alias("last_valid")
    )
    states = [
        last_valid_days.withColumns(
            {"accepted": lit(1), "judged": lit(1), "taken": array(lit(FIRST))}
        )
    ]
    while not (
        active_stations := states[-1]
        .filter(col("judged") < col("last_valid"))
        .drop("taken")
    ).isEmpty():
        trial_verdicts = _evaluate_trials(
            values,
            checkpoint(_plan_trials(active_stations, guaranteed_passes)),
            max_series_length,
            config,
        )
        states.append(
            write_and_reread(
                _advance_stations(
                    active_stations, union_tables(guaranteed_passes, trial_verdicts)
                )
            )
        )

    exploded_df = union_tables(*states).select(
        "station", "judged", posexplode(reverse("taken")).alias("days_back", "verdict")
    )
    verdicts = exploded_df.select(
        "station", (col("judged") - col("days_back")).alias("day_number"), "verdict"
    )
    default_verdict = when(col("day_number") == 1, FIRST).otherwise(FAILED_VALIDATION)
    daily_verdicts = days.join(verdicts, ["station", "day_number"], "left")
    daily_verdicts = daily_verdicts.withColumn(
        "verdict", coalesce("verdict", default_verdict)
    )
    accepted_row_count = when(col("verdict").isin(FIRST, PASSED), col("n_current"))
    n_baseline = F.max(accepted_row_count).over(
        Window.partitionBy("station").orderBy("day")
    )
    return daily_verdicts.select(
        *_STATION_DAY_KEYS, "verdict", "n_current", n_baseline.alias("n_baseline")
    )


def build_final_baseline(hours: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each station's rows through the last day accepted by :func:`compute_daily_verdicts`."""
    last_accepted_days = (
        verdicts.filter(col("verdict").isin(FIRST, PASSED))
        .groupBy("station")
        .agg(F.max("day").alias("day"))
    )
    hours_with_cutoff = hours.join(broadcast_if_small(last_accepted_days), "station")
    return hours_with_cutoff.filter(utc_day("timestamp") <= col("day")).select(
        *hours.columns
    )
