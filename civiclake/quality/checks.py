"""Data quality checks with severity levels: errors block a build, warnings are only reported."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, starmap
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, when

from civiclake.plans.staging import closed_before_created
from civiclake.quality.rules import is_wrongly_valid
from civiclake.schema import LONG, TEXT, make_schema
from civiclake.storage import create_small_dataframe
from civiclake.vocabulary import BOROUGHS, STATUSES

logger = logging.getLogger(__name__)

Severity = Literal["warn", "error"]

_LOG_LEVELS = {"pass": logging.INFO, "warn": logging.WARNING, "error": logging.ERROR}
_REPORT_SCHEMA = make_schema(
    layer=TEXT, check_name=TEXT, severity=TEXT, failures=LONG, status=TEXT
)


class Rule(NamedTuple):
    """A validation rule. Rows are grouped by non-null `finding`; `failures` maps each row count to a failure count."""

    finding: Callable[[], Column]
    failures: Callable[[Column], Column]


def no_rows_matching(predicate: Callable[[], Column]) -> Rule:
    """Build a rule that counts each row matching `predicate` as a failure."""
    return Rule(lambda: when(predicate(), ""), lambda rows: rows)


def not_null(column: str) -> Rule:
    """Build a rule that counts each null in `column` as a failure."""
    return no_rows_matching(lambda: col(column).isNull())


def unique(column: str) -> Rule:
    """Build a rule that counts each duplicated non-null value as one failure."""
    return Rule(lambda: col(column), lambda rows: rows > 1)


def accepted_values(column: str, values: Sequence[str]) -> Rule:
    """Build a rule that counts each distinct non-null value outside `values` as one failure."""
    return Rule(
        lambda: when(~col(column).isin(*values), col(column)), lambda rows: rows > 0
    )


class Check(NamedTuple):
    """A rule applied to one layer."""

    layer: str
    name: str
    severity: Severity
    rule: Rule


class CheckResult(NamedTuple):
    """The failure count for one check."""

    layer: str
    name: str
    severity: Severity
    failures: int

    @property
    def status(self) -> str:
        """`pass` if there are no failures, otherwise the check's severity."""
        return self.severity if self.failures else "pass"

    def log(self) -> None:
        """Log the result at the level that matches its status."""
        logger.log(
            _LOG_LEVELS[self.status],
            "%s %s: %s, %d failure(s)",
            self.layer,
            self.name,
            self.status,
            self.failures,
        )


@dataclass(frozen=True)
class QualityReport:
    """The results of a set of checks."""

    results: Sequence[CheckResult]

    @property
    def passed(self) -> bool:
        """True unless an error-level check failed."""
        return all(result.status != "error" for result in self.results)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        return create_small_dataframe(
            spark, [(*result, result.status) for result in self.results], _REPORT_SCHEMA
        )


# Duplicate keys are expected in the raw layer. Invalid labels and out-of-order timestamps are known source issues.
BUILD_CHECKS = (
    Check("raw", "key_not_null", "error", not_null("unique_key")),
    Check("raw", "key_unique", "warn", unique("unique_key")),
    Check("raw", "created_not_null", "error", not_null("created_date")),
    Check("staging", "key_not_null", "error", not_null("unique_key")),
    Check("staging", "key_unique", "error", unique("unique_key")),
    Check("staging", "created_not_null", "error", not_null("created_date")),
    Check("staging", "borough_accepted", "warn", accepted_values("borough", BOROUGHS)),
    Check("staging", "status_accepted", "warn", accepted_values("status", STATUSES)),
    Check(
        "staging",
        "closed_after_created",
        "warn",
        no_rows_matching(closed_before_created),
    ),
    Check("enriched", "validity_flag", "error", no_rows_matching(is_wrongly_valid)),
)

# Enriched request columns required by the build checks.
CHECK_INPUTS = (
    "unique_key",
    "created_date",
    "closed_date",
    "borough",
    "status",
    "response_time",
    "is_response_time_valid",
)


def run_checks(
    layers: Mapping[str, DataFrame], checks: Sequence[Check]
) -> QualityReport:
    """Count the failures of all checks in one query, and log each result.

    Each DataFrame is scanned once, even when several checks or layers share it.
    """
    rules: dict[DataFrame, dict[int, Rule]] = defaultdict(dict)
    for index, check in enumerate(checks):
        rules[layers[check.layer]][index] = check.rule
    failure_counts = dict(
        reduce(DataFrame.union, starmap(_count_failures, rules.items())).collect()
    )
    results = [
        CheckResult(*check[:3], failure_counts.get(index, 0))
        for index, check in enumerate(checks)
    ]
    for result in results:
        result.log()
    return QualityReport(results)


def _count_failures(rows: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    findings = create_map(
        *chain(
            *((lit(index), rule.finding().cast(TEXT)) for index, rule in rules.items())
        )
    )
    failure_exprs = (
        when(col("check") == index, rule.failures(col("count")).cast(LONG))
        for index, rule in rules.items()
    )
    counts = (
        rows.select(explode(findings).alias("check", "finding"))
        .dropna()
        .groupBy("finding", "check")
        .count()
    )
    return counts.groupBy("check").agg(F.sum(coalesce(*failure_exprs)))


def check_build(raw: DataFrame, enriched: DataFrame) -> QualityReport:
    """Run the build checks. Enrichment only adds columns, so the staging checks also run on `enriched`."""
    report = run_checks(
        {"raw": raw, "staging": enriched, "enriched": enriched}, BUILD_CHECKS
    )
    if report.passed:
        logger.info("No error-level check failed; warnings do not block a build.")
    else:
        logger.error(
            "An error-level check failed, which blocks the build; earlier marts stay in place."
        )
    return report
