"""Shared context for a job's steps: warehouse, run timestamp, quality checks and checkpoints."""

import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from furlong.functions.dates import Days
from furlong.operators.checks import ChecksFailed, failed_rules, build_quality_report
from furlong.quality.rules import RULES
from furlong.runtime import concurrently, temporary_rows
from furlong.sources.catalog import CHECK_RESULTS
from furlong.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """A layer's stored quality report, with one message per failed rule."""

    layer: str
    report: DataFrame
    failures: list[str]

    @property
    def passed(self) -> bool:
        """Whether the layer passed its quality checks."""
        return not self.failures

    def require_passed(self) -> None:
        """Raise `ChecksFailed` if any rule failed."""
        if not self.passed:
            raise ChecksFailed(
                f"The {self.layer} checks failed: {'; '.join(self.failures)}"
            )


def check_layer(
    warehouse: Warehouse,
    layer: str,
    tables: Mapping[str, DataFrame],
    now: datetime,
    days: Days | None = None,
) -> CheckResult:
    """Run the quality checks on `tables`, which cover `days`, and store the results."""
    report = build_quality_report(tables, RULES)
    audit_columns = {
        "layer": lit(layer),
        "first_day": lit(min(days) if days else None).cast("date"),
        "last_day": lit(max(days) if days else None).cast("date"),
        "run_at": lit(now),
    }
    stored_report = (
        warehouse[CHECK_RESULTS]
        .append(report.withColumns(audit_columns))
        .select(report.columns)
    )
    result = CheckResult(layer, stored_report, failed_rules(stored_report))
    if not result.passed:
        log.warning("Failed %s checks: %s", layer, "; ".join(result.failures))
    return result


def resolve_run_days(day: date | None, full_refresh: bool) -> list[date] | None:
    """Return the days to process, or None for a full refresh."""
    if full_refresh:
        return None
    if day is None:
        raise ValueError("Give a day or ask for a full refresh.")
    return [day]


class Run:
    """Context manager for a single job run.

    In strict mode, the run blocks on each layer's checks and fails fast. Otherwise, checks run in
    the background and are awaited on exit, and rule failures are only recorded. Intermediate data
    is cleaned up when the run ends.
    """

    def __init__(
        self, warehouse: Warehouse, now: datetime | None = None, strict: bool = False
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.now = now or datetime.now(UTC)
        self.strict = strict
        self.marks: dict[str, int] = {}
        self._recorder = ThreadPoolExecutor(1)
        self._records: list[Future] = []
        self._resources = ExitStack()

    def __enter__(self) -> "Run":
        self._resources.enter_context(temporary_rows(self.spark))
        self._resources.enter_context(self._recorder)
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._resources.close()
        if exc_type is None:
            self.await_records()

    def concurrently(self, *steps: Callable) -> list:
        """Run steps concurrently. They must write to different tables."""
        return concurrently(self.spark, *steps)

    def record(self, step: Callable) -> Future:
        """Submit a write to a log table. These writes run sequentially on a background thread."""
        self._records.append(
            self._recorder.submit(inheritable_thread_target(self.spark)(step))
        )
        return self._records[-1]

    def check(
        self, layer: str, tables: Mapping[str, DataFrame], days: Days | None
    ) -> None:
        """Run a layer's quality checks and record the results."""
        future = self.record(
            partial(check_layer, self.warehouse, layer, tables, self.now, days)
        )
        if self.strict:
            future.result().require_passed()

    def await_records(self) -> None:
        """Block until all submitted check results and reports are written."""
        for future in self._records:
            future.result()

    def track_progress(self, name: str, last_day: date) -> None:
        """Set checkpoint `name` to `last_day`, to be committed with subsequent writes."""
        self.marks = {name: last_day.toordinal()}

    def days_left(self, spec: TableSpec, days: Collection[date]) -> list[date]:
        """Return the `days` after the table's last committed value for the active checkpoint."""
        checkpoint = max(
            (self.warehouse[spec].mark(name) or 0 for name in self.marks), default=0
        )
        return [day for day in days if day.toordinal() > checkpoint]

    def is_done(self, spec: TableSpec) -> bool:
        """Return whether a checkpoint is set and the table has already reached it."""
        checkpoint_days = [date.fromordinal(mark) for mark in self.marks.values()]
        return bool(checkpoint_days) and not self.days_left(spec, checkpoint_days)

    def days_for(self, spec: TableSpec, days: Days | None) -> Days | None:
        """Return `days`, or None (all history) if the table does not exist yet."""
        return days if self.warehouse[spec].exists() else None
