"""Data quality checks and audits for a data directory. Each check returns its findings and logs its status."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from civiclake.plans.staging import read_requests, stage_requests, cast_columns
from civiclake.quality import gaps, profiles, repairs, rules
from civiclake.quality.checks import CheckResult, Severity, check_build
from civiclake.quality.freshness import evaluate_freshness
from civiclake.quality.quarantine import quarantine
from civiclake.sources.tables import read_feed, read_lake, read_log, read_pages
from civiclake.storage import materialize
from civiclake.workspace import create_empty_warehouse

DEFAULT_FRESHNESS_MOMENTS = (
    datetime(2024, 12, 29, 9),
    datetime(2024, 12, 30, 9),
    datetime(2025, 4, 17, 9),
)


def _materialize_and_log_findings(
    findings_df: DataFrame,
    layer: str,
    name: str,
    severity: Severity,
    fails: Column | None = None,
) -> DataFrame:
    """Materialize the findings and log the failure count: rows matching `fails`, or all rows if it is omitted."""
    result_df = materialize(findings_df)
    CheckResult(
        layer,
        name,
        severity,
        (result_df if fails is None else result_df.where(fails)).count(),
    ).log()
    return result_df


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten build checks and report each as pass, warn or error."""
    return check_build(
        read_lake(spark, data_dir), read_requests(spark, data_dir)
    ).as_table(spark)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a null key or creation time that would block a build if the feed were appended to the lake."""
    findings_df = rules.find_blocking_rows(
        read_lake(spark, data_dir), read_feed(spark, data_dir)
    )
    return _materialize_and_log_findings(
        findings_df, "raw and staging", "not_null", "error"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the raw lake as a warning. Duplicates that remain in staging are logged as an error."""
    duplicates_df = materialize(
        rules.find_duplicate_key_rows(read_lake(spark, data_dir))
    )
    CheckResult(
        "staging",
        "key_unique",
        "error",
        rules.find_duplicate_values(
            stage_requests(duplicates_df), "unique_key"
        ).count(),
    ).log()
    return _materialize_and_log_findings(
        rules.summarize_duplicate_keys(duplicates_df), "raw", "key_unique", "warn"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each borough and status that is not an accepted value."""
    findings_df = rules.find_unaccepted_values(
        read_requests(spark, data_dir), rules.SOURCE_DOMAINS
    )
    return _materialize_and_log_findings(
        findings_df, "staging", "accepted_values", "warn"
    )


def check_closed_after_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests recorded as closed before they were created. They are not dropped from staging."""
    findings_df = rules.find_current_closed_before_created(read_lake(spark, data_dir))
    return _materialize_and_log_findings(
        findings_df, "staging", "closed_after_created", "warn"
    )


def check_validity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by validity flag and response time sign. A negative time flagged as valid is an error."""
    findings_df = rules.validity_breakdown(read_requests(spark, data_dir))
    return _materialize_and_log_findings(
        findings_df, "enriched", "validity_flag", "error", fails=col("is_failure")
    )


def check_derived_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the enriched day-of-week and time-of-day columns against their documented values."""
    findings_df = rules.count_observed_values(
        read_requests(spark, data_dir), rules.DERIVED_DOMAINS
    )
    return _materialize_and_log_findings(
        findings_df, "enriched", "derived_domains", "warn", fails=~col("is_accepted")
    )


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = DEFAULT_FRESHNESS_MOMENTS,
) -> DataFrame:
    """Report the age of the latest request in the lake and the feed as of each timestamp, and whether it is stale."""
    lake_df = evaluate_freshness(read_lake(spark, data_dir), moments)
    feed_df = evaluate_freshness(cast_columns(read_feed(spark, data_dir)), moments)
    return lake_df.select(lit("request_lake").alias("source_table"), "*").union(
        feed_df.select(lit("request_feed"), "*")
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into accepted and quarantined deliveries, and return the validation errors."""
    return quarantine(
        read_feed(spark, data_dir), create_empty_warehouse(spark, "quarantine")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the raw lake by year."""
    return profiles.profile_text_columns(read_lake(spark, data_dir))


def field_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per agency how often status is inconsistent with closing time, or borough with district."""
    return profiles.find_inconsistencies(read_requests(spark, data_dir))


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected source fields by month."""
    return profiles.detect_schema_drift(read_pages(spark, data_dir))


def ingest_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day in the lake against the loads that covered it."""
    return gaps.find_load_gaps(read_lake(spark, data_dir), read_log(spark, data_dir))


def complaint_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map complaint types that differ only in case or whitespace to a canonical spelling."""
    return repairs.map_label_variants(read_requests(spark, data_dir))


def board_fill_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a district for each request that lacks one, based on other requests with the same postal code."""
    return repairs.impute_boards_by_postal_code(read_requests(spark, data_dir))
