"""Validation, drift tests and quality gates, comparing ``station_hours`` with ``baseline_hours``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, lit

from dockcast.operators import drift, sketches, validation
from dockcast.operators.distributions import compare_distributions
from dockcast.operators.groups import join_summary
from dockcast.operators.merging import union_tables
from dockcast.plans import quality
from dockcast.queries import create_working_copies, working_copy
from dockcast.runtime import new_scratch_path
from dockcast.schemas import STATION_GROUP_KEYS, POOLED_GROUP_KEYS
from dockcast.sources.tables import Table, load


def _load_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "baseline_hours"), load(
        spark, data_dir, "station_hours"
    )


def _compare_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_distributions(
        *_load_baseline_and_current(spark, data_dir), STATION_GROUP_KEYS
    )


def validation_reports_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard validation rules per station and return the results from the JSON reports."""
    reports = quality.validation_report(
        spark, load(spark, data_dir, "station_hours"), new_scratch_path(spark)
    )
    return validation.rule_results(reports, STATION_GROUP_KEYS)


def validation_report_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard validation rules across all stations and return the results from the JSON report."""
    hours = load(spark, data_dir, "station_hours")
    report = quality.validation_report(
        spark, hours, new_scratch_path(spark), pooled=True
    )
    return validation.rule_results(report, POOLED_GROUP_KEYS)


def run_stored_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stored validation suite and return its result per station."""
    hours = load(spark, data_dir, "station_hours")
    rules = load(spark, data_dir, "suite_rules")
    return validation.run_suites(hours, STATION_GROUP_KEYS, rules)


def ks_test_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test per station and measure."""
    return drift.ks_test(_compare_by_station(spark, data_dir), STATION_GROUP_KEYS)


def ks_test_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test per measure across all stations."""
    return drift.ks_test(
        compare_distributions(
            *_load_baseline_and_current(spark, data_dir), POOLED_GROUP_KEYS
        ),
        POOLED_GROUP_KEYS,
    )


def wasserstein_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized Wasserstein distance per station and measure."""
    return drift.wasserstein_drift(
        _compare_by_station(spark, data_dir), STATION_GROUP_KEYS
    )


def jensen_shannon_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance per station and measure."""
    return drift.jensen_shannon_drift(
        _compare_by_station(spark, data_dir), STATION_GROUP_KEYS
    )


def chi_square_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test per station and low-cardinality measure."""
    return drift.chi_square_drift(
        _compare_by_station(spark, data_dir), STATION_GROUP_KEYS
    )


def proportion_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-proportion z-test per station and constant or binary measure."""
    return drift.proportion_drift(
        _compare_by_station(spark, data_dir), STATION_GROUP_KEYS
    )


def column_drift_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the appropriate drift test per station and measure, and return its result."""
    return drift.column_drift(_compare_by_station(spark, data_dir), STATION_GROUP_KEYS)


def column_drift_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the appropriate drift test per measure across all stations and return the results from the JSON report."""
    report = quality.drift_report(
        spark,
        *_load_baseline_and_current(spark, data_dir),
        new_scratch_path(spark),
        pooled=True,
    )
    return report.select(inline("columns"))


def drift_reports_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dataset-level drift per station and return the results from the JSON reports."""
    return quality.drift_report(
        spark, *_load_baseline_and_current(spark, data_dir), new_scratch_path(spark)
    ).drop("columns")


def approx_drift_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drift per measure using sketches, for screening very large tables."""
    return sketches.approx_drift(*_load_baseline_and_current(spark, data_dir))


def approx_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure in the baseline and current datasets using sketches."""
    datasets = zip(("baseline", "current"), _load_baseline_and_current(spark, data_dir))
    return union_tables(
        *[
            sketches.profile_columns(df).select(lit(name).alias("dataset"), "*")
            for name, df in datasets
        ]
    )


def logged_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the features in the prediction log and each model's baseline data."""
    return drift.logged_feature_drift(
        load(spark, data_dir, "prediction_log"), load(spark, data_dir, "baseline_hours")
    )


def _run_quality_gate(
    spark: SparkSession, data_dir: str, pooled: bool
) -> tuple[DataFrame, DataFrame]:
    baseline_path = working_copy(spark, data_dir, "baseline_hours")
    current_df = load(spark, data_dir, "station_hours")
    gate_results = quality.run_gate(
        spark, baseline_path, current_df, new_scratch_path(spark), pooled
    )
    return gate_results, Table(spark, baseline_path).read()


def quality_gate_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's quality gate result, with the resulting baseline's row count and latest timestamp."""
    gate_results, baseline_df = _run_quality_gate(spark, data_dir, pooled=False)
    baseline_stats = baseline_df.groupBy("station").agg(
        count("*").alias("baseline_rows"), F.max("timestamp").alias("baseline_newest")
    )
    return join_summary(gate_results, baseline_stats, STATION_GROUP_KEYS)


def quality_gate_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled quality gate result, with the resulting baseline's row count."""
    gate_result, baseline_df = _run_quality_gate(spark, data_dir, pooled=True)
    return join_summary(
        gate_result,
        baseline_df.agg(count("*").alias("baseline_rows")),
        POOLED_GROUP_KEYS,
    )


def quality_gate_with_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-station gate with the stored "weather" suite and the pooled gate with the "docks" suite."""
    baseline_paths = [new_scratch_path(spark), new_scratch_path(spark)]
    create_working_copies(
        spark, data_dir, dict.fromkeys(baseline_paths, "baseline_hours")
    )
    hours = load(spark, data_dir, "station_hours")
    rules = load(spark, data_dir, "suite_rules")
    return quality.run_suite_gates(
        spark,
        *baseline_paths,
        hours,
        rules,
        new_scratch_path(spark),
        "weather",
        "docks",
    )


def backfill_daily_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the quality gate result for every day of each station's history."""
    work_dir = new_scratch_path(spark)
    return quality.backfill_gates(
        spark,
        load(spark, data_dir, "station_hours"),
        f"{work_dir}/verdicts",
        f"{work_dir}/baseline",
    )
