"""Data quality queries for stored readings, the station map and the existing mart."""

from pyspark.sql import DataFrame, SparkSession

from frostline.functions import numbers
from frostline.functions.names import EXTRACT_KEY
from frostline.operators import (
    cleaning,
    clipping,
    copies,
    enrich,
    history,
    quality,
    revisions,
    sequences,
    sketches,
)
from frostline.plans import checks
from frostline.schemas import EXTRACT
from frostline.sources.tables import read_table, read_tables
from frostline.storage import new_temp_path


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extract's row count, nulls, date range, missing days and outliers, and write a JSON report."""
    profile = checks.profile_readings(
        read_table(spark, data_dir, "observations"),
        new_temp_path(spark, "quality-report"),
    )
    return profile.selectExpr(
        *EXTRACT,
        f"{EXTRACT_KEY} AS extract_key",
        "record_count",
        "null_cells",
        "coalesce(null_counts['observed_at'], 0) AS null_times",
        "coalesce(null_counts['temperature_celsius'], 0) AS null_temperatures",
        "first_date",
        "last_date",
        "missing_days",
        "temperature_outliers",
    )


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one finding per extract and issue type, enriched with the station name."""
    readings, station_map, places = read_tables(
        spark, data_dir, "observations", "station_map", "places"
    )
    findings = quality.quality_findings(quality.quality_profile(readings))
    return enrich.with_place(findings, station_map, places).select(
        *findings.columns, "station_name"
    )


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates missing between each extract's first and last reading."""
    return quality.missing_days(read_table(spark, data_dir, "observations"))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than three standard deviations from their extract's mean."""
    return quality.temperature_outliers(read_table(spark, data_dir, "observations"))


def iterative_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigma-clip each extract until no outliers remain and summarise the retained readings."""
    return clipping.clip_outliers(read_table(spark, data_dir, "observations"))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each extract's monthly coverage, including leading and trailing gaps."""
    return quality.monthly_completeness(read_table(spark, data_dir, "observations"))


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate readings and return per-extract counts of accepted rows and of rows quarantined by each rule."""
    return checks.validate_readings(
        read_table(spark, data_dir, "observations"), new_temp_path(spark, "validation")
    )


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each reading's latest delivery in full and return it with delivery and distinct temperature counts."""
    deduped = checks.dedupe_readings(
        read_table(spark, data_dir, "observations"), new_temp_path(spark, "deliveries")
    )
    return deduped.selectExpr(
        "station_id",
        "observed_at",
        "received_at",
        f"{numbers.finite_or_null('temperature_celsius')} AS temperature_celsius",
        "deliveries",
        "distinct_temperatures",
    )


def cleaned_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly aggregates before and after removing duplicates, out-of-range values and outliers."""
    return cleaning.cleaned_monthly_rollup(read_table(spark, data_dir, "observations"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages relative to each station's median reporting interval."""
    return sequences.reporting_gaps(read_table(spark, data_dir, "observations"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that spike above or below both the previous and the next reading."""
    return sequences.temperature_spikes(read_table(spark, data_dir, "observations"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive readings with the same temperature."""
    return sequences.stuck_sensor_runs(read_table(spark, data_dir, "observations"))


def copied_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months of readings that are duplicated across stations."""
    return copies.find_duplicate_months(read_table(spark, data_dir, "observations"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of twenty readings per extract for manual review."""
    return sketches.sample_for_review(read_table(spark, data_dir, "observations"))


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each extract revision against the previous version."""
    return revisions.revision_diff(
        *read_tables(spark, data_dir, "observations", "extract_revisions")
    )


def station_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the station map for stations with no valid place to join to, a shared place or no readings."""
    return enrich.audit_station_map(
        *read_tables(spark, data_dir, "observations", "station_map", "places")
    )


def mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the existing mart for duplicate months, invalid aggregates and stale year-over-year changes."""
    return history.audit_mart(read_table(spark, data_dir, "mart_history"))
