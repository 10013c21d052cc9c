"""Build job: stage, enrich and validate the lake data, then replace the marts if no error-level check fails."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from civiclake.plans.marts import MART_INPUTS, MARTS
from civiclake.plans.staging import (
    ENRICHED_NAME,
    STAGING_NAME,
    enrich_requests,
    stage_requests,
)
from civiclake.quality.checks import CHECK_INPUTS, QualityReport, check_build
from civiclake.schema import LONG, NUMBER_COLUMNS, TEXT, TIME_COLUMNS, make_schema
from civiclake.sources.warehouse import Warehouse
from civiclake.storage import materialize, create_small_dataframe

# The table that holds the check results of the latest build, whether or not that build passed.
CHECKS_TABLE = "build_checks"

_SUMMARY_SCHEMA = make_schema(
    table_name=TEXT, status=TEXT, row_count=LONG, total_requests=LONG
)


@dataclass(frozen=True)
class BuildResult:
    """The outcome of a build. If the checks failed, `marts` holds the DataFrames that were not written."""

    report: QualityReport
    marts: Mapping[str, DataFrame]

    @property
    def passed(self) -> bool:
        """Whether the checks passed and the marts were replaced."""
        return self.report.passed

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per mart, with status `built` and its row and request counts, or status `skipped`."""
        if not self.passed:
            return create_small_dataframe(
                spark,
                [(name, "skipped", None, None) for name in self.marts],
                _SUMMARY_SCHEMA,
            )
        mart_summaries = (
            df.agg(
                lit(name),
                lit("built"),
                count("*"),
                coalesce(F.sum("total_requests"), lit(0)),
            )
            for name, df in self.marts.items()
        )
        return reduce(DataFrame.union, mart_summaries).toDF(*_SUMMARY_SCHEMA.names)


def build_warehouse(
    raw_df: DataFrame,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    enriched_as_table: bool = False
) -> BuildResult:
    """Build the warehouse from raw lake rows.

    Staged and enriched rows are registered as views. With `enriched_as_table`, the enriched rows are also written to
    a table for export, which every later build refreshes. With `strict`, a malformed timestamp or number raises before
    anything is replaced.

    The marts and their check results are replaced atomically, so a crash leaves the previous build intact.
    """
    report, tables = plan_build(
        raw_df, warehouse, strict=strict, enriched_as_table=enriched_as_table
    )
    tables |= warehouse.replace_tables(
        tables if report.passed else {CHECKS_TABLE: tables[CHECKS_TABLE]}
    )
    return BuildResult(report, {name: tables[name] for name in MARTS})


def plan_build(
    raw_df: DataFrame,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    enriched_as_table: bool = False
) -> tuple[QualityReport, dict[str, DataFrame]]:
    """Register the views, run the checks, and return the quality report and the tables to write.

    Staging runs only once: the marts and the staging checks share a materialized projection of the result.
    """
    enriched_as_table = enriched_as_table or ENRICHED_NAME in warehouse.table_names()
    staged_df = warehouse.replace_view(STAGING_NAME, stage_requests(raw_df, strict))
    enriched_df = warehouse.replace_view(ENRICHED_NAME, enrich_requests(staged_df))

    # A strict cast can only fail if its column is evaluated, so these columns must not be pruned.
    required_cols = {
        *CHECK_INPUTS,
        *MART_INPUTS,
        *((*TIME_COLUMNS, *NUMBER_COLUMNS) if strict else ()),
    }
    requests = materialize(
        enriched_df.select(
            [
                name
                for name in enriched_df.columns
                if enriched_as_table or name in required_cols
            ]
        )
    )

    report = check_build(raw_df, requests)
    tables = {
        **plan_marts(requests),
        CHECKS_TABLE: report.as_table(warehouse.spark).coalesce(1),
    }
    return report, tables | ({ENRICHED_NAME: requests} if enriched_as_table else {})


def plan_marts(requests: DataFrame) -> dict[str, DataFrame]:
    """Return the five marts derived from enriched requests, keyed by name."""
    return {name: build_mart(requests) for name, build_mart in MARTS.items()}


def last_build_passed(warehouse: Warehouse) -> bool:
    """Return whether the warehouse has been built and its latest build had no error-level failures."""
    if CHECKS_TABLE not in warehouse.table_names():
        return False
    return warehouse.table(CHECKS_TABLE).where(col("status") == "error").isEmpty()
