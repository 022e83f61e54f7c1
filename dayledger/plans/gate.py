"""Stage 4: run data quality checks on the published warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dayledger.errors import QualityError
from dayledger.execution import run_concurrently, create_summary_df
from dayledger.operators.quality import (
    UNIQUE_DAY,
    UNIQUE_EVENT_ID,
    bronze_violations,
    count_gold_violations,
)
from dayledger.rules import EXPECTED_RANGES, ExpectedRange
from dayledger.schemas import BRONZE, GOLD, QUARANTINE
from dayledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

GOLD_EXISTS = "gold_exists"


@dataclass(frozen=True)
class QualityResult:
    """Violation counts per check, in check order, and row counts per table."""

    violations: dict[str, int]
    row_counts: dict[str, int]

    @property
    def first_failure(self) -> str | None:
        return next((check for check, count in self.violations.items() if count), None)

    @property
    def passed(self) -> bool:
        return self.first_failure is None

    def __str__(self) -> str:
        row_summary = ", ".join(
            f"{table}: {count}" for table, count in self.row_counts.items()
        )
        if self.passed:
            return f"quality gate passed ({row_summary})"
        count = self.violations[self.first_failure]
        return f"quality gate failed at {self.first_failure} with {count} violation(s) ({row_summary})"

    def enforce(self) -> None:
        """Raise :class:`QualityError` if any check failed, reporting the first failure."""
        if not self.passed:
            raise QualityError(str(self))

    def report(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check."""
        rows = [
            (check_no, check, count, count == 0, check == self.first_failure)
            for check_no, (check, count) in enumerate(self.violations.items(), start=1)
        ]
        return create_summary_df(
            spark,
            rows,
            "check_no int, check_name string, violations bigint, passed boolean, "
            "first_failure boolean",
        )


def check_quality(
    warehouse: Warehouse, ranges: Sequence[ExpectedRange] = EXPECTED_RANGES
) -> QualityResult:
    """Check that Gold exists, keys are unique and daily values are within their expected ranges.

    Every check runs, in one pass per table. Quarantined rows are counted but never fail the gate.
    """
    event_count = warehouse.bronze.row_count()
    gold_counts, bronze_counts, quarantine_count = run_concurrently(
        warehouse.spark,
        [
            count_gold_violations(warehouse.gold.read(), ranges).first,
            bronze_violations(warehouse.bronze.read(), size_hint=event_count).first,
            warehouse.quarantine.row_count,
        ],
    )
    result = QualityResult(
        violations={
            GOLD_EXISTS: 0 if warehouse.gold.exists() else 1,
            UNIQUE_DAY: gold_counts[UNIQUE_DAY],
            UNIQUE_EVENT_ID: bronze_counts[UNIQUE_EVENT_ID],
            **{expected.check: gold_counts[expected.check] for expected in ranges},
        },
        row_counts={
            BRONZE.name: bronze_counts.bronze_rows,
            QUARANTINE.name: quarantine_count,
            GOLD.name: gold_counts.gold_rows,
        },
    )
    log.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    return result
