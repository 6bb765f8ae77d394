"""Load files from the landing zone into the raw tables."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from furlong.functions.dates import Days
from furlong.operators import loading
from furlong.operators.checks import enforce_contract
from furlong.operators.merging import filter_days
from furlong.plans.run import Run
from furlong.runtime import materialize
from furlong.sources.catalog import FEEDS, LOAD_LOG, Feed
from furlong.sources.landing import LOCATOR, Landing, fetch_deliveries, newest
from furlong.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

LAST_ID = "last_id"


@dataclass(frozen=True)
class LoadReport:
    """File and row counts for one load into a raw table."""

    table_name: str
    files_seen: int
    rows_attempted: int
    failed_files: int


@dataclass(frozen=True)
class _ParsedBatch:
    """The valid documents of one load, with their file days and the load report."""

    documents: DataFrame
    days: Days
    report: LoadReport


def load_day(
    landing: Landing, warehouse: Warehouse, day: date, *, now: datetime | None = None
) -> list[LoadReport]:
    """Upsert one day's files into both raw tables by path, quarantining invalid files."""
    with Run(warehouse, now) as run:
        return upsert_days(run, landing, [day])


def backfill_history(
    landing: Landing, warehouse: Warehouse, *, now: datetime | None = None
) -> list[LoadReport]:
    """Append every landed file whose path and content are new. The backfill is idempotent."""
    with Run(warehouse, now) as run:
        return append_all(run, landing)


def upsert_days(run: Run, landing: Landing, days: Collection[date]) -> list[LoadReport]:
    """Upsert the files for `days`. Increments import counts, so a resumed run must not redo it."""

    def upsert_feed(feed: Feed) -> LoadReport:
        files = landing.scan_day_files(feed, run.days_left(feed.raw, days))
        parsed = loading.parse_documents(files, landing.volatile_keys)
        batch = _ingest_files(run, feed, loading.clear_valid_file_bytes(parsed))
        raw = run.warehouse[feed.raw]
        last_id, id_marks = reserve_ids(raw, batch.report.rows_attempted)
        existing = _read_raw(run, feed, batch.days)
        rows = loading.upsert_raw(existing, batch.documents, run.now, last_id)
        raw.replace_days(rows, batch.days, marks=run.marks | id_marks)
        return batch.report

    pending = [
        partial(upsert_feed, feed) for feed in FEEDS if not run.is_done(feed.raw)
    ]
    return _log_reports(run, run.concurrently(*pending))


def append_all(run: Run, landing: Landing) -> list[LoadReport]:
    """Append all new files, selecting them by metadata before fetching their content."""

    def append_feed(feed: Feed) -> LoadReport:
        deliveries = landing.deliveries(feed)

        def fetch_bytes(invalid_files: DataFrame) -> DataFrame:
            return fetch_deliveries(deliveries, invalid_files.select(LOCATOR, "reason"))

        files = newest(
            loading.parse_verbatim(deliveries).drop("file_bytes", "json_data")
        )
        batch = _ingest_files(run, feed, files, fetch_bytes)
        raw = run.warehouse[feed.raw]
        last_id, id_marks = reserve_ids(raw, batch.report.rows_attempted)
        new_files = loading.select_new_files(
            _read_raw(run, feed), batch.documents, last_id
        )
        fetched = fetch_deliveries(
            deliveries, materialize(new_files.select(LOCATOR, "id", "file_hash"))
        )
        # Files overwritten since validation are deferred to the next load.
        unchanged = fetched.filter(col("file_hash") == loading.content_fingerprint())
        rows = loading.build_new_raw_rows(unchanged, run.now)
        raw.append(rows, marks=id_marks, expected_days=batch.days)
        return batch.report

    return _log_reports(
        run, run.concurrently(*(partial(append_feed, feed) for feed in FEEDS))
    )


def import_raw(warehouse: Warehouse, feed: Feed, rows: DataFrame) -> None:
    """Overwrite a raw table with `rows`, which must match its schema and have unique paths."""
    validated = enforce_contract(
        rows, StructType.fromDDL(loading.RAW_SCHEMA), "source_file"
    )
    warehouse[feed.raw].full_refresh(validated, marks={LAST_ID: None})


def reserve_ids(raw: Table, path_count: int) -> tuple[int, dict]:
    """Reserve ids for `path_count` paths. Return the last id and the high-water mark to commit.

    The high-water mark lets later loads avoid a full table scan for the maximum id.
    """
    last_id = raw.mark(LAST_ID)
    if last_id is None:
        last_id = (
            raw.read().selectExpr("coalesce(max(id), 0)").first()[0]
            if raw.exists()
            else 0
        )
    return last_id, (
        {LAST_ID: last_id + path_count * loading.ID_BUCKETS} if path_count else {}
    )


def check_raw(run: Run, days: Days | None) -> None:
    """Run quality checks on the raw rows for `days`, including id uniqueness across all days."""

    def get_rows_to_check(feed: Feed) -> DataFrame:
        rows = _read_raw(run, feed, days)
        if days is None:
            return rows
        other_rows = filter_days(_read_raw(run, feed), feed.raw.day(), days, keep=False)
        # Documents from other days were already checked, so avoid reading their JSON again.
        id_collisions = other_rows.withColumn("json_data", lit("")).join(
            rows, "id", "left_semi"
        )
        return rows.unionByName(id_collisions)

    run.check("raw", {feed.raw.name: get_rows_to_check(feed) for feed in FEEDS}, days)


def _read_raw(run: Run, feed: Feed, days: Days | None = None) -> DataFrame:
    return run.warehouse[feed.raw].read(days, default_schema=loading.RAW_SCHEMA)


def _ingest_files(
    run: Run, feed: Feed, parsed: DataFrame, fetch_bytes: Callable = lambda df: df
) -> _ParsedBatch:
    """Materialize and count the parsed files, and quarantine invalid ones with their raw bytes."""
    parsed = materialize(parsed)

    reason_counts = Counter()
    valid_days = set()
    rejected_days = set()
    for day, reason, file_count in (
        parsed.groupBy(feed.raw.day(), "reason").count().collect()
    ):
        reason_counts[reason] += file_count
        (rejected_days if reason else valid_days).add(day)
    valid_count = reason_counts.pop(None, 0)
    if reason_counts:
        rejected = fetch_bytes(parsed.filter("reason IS NOT NULL"))
        quarantine = run.warehouse[feed.rejected_files]
        quarantine.merge(rejected.select(loading.REJECTED_FILE_COLUMNS), rejected_days)
        log.warning(
            "Skipped files, listed in %s: %s",
            feed.rejected_files.name,
            dict(reason_counts),
        )
    report = LoadReport(
        feed.raw.name,
        valid_count + reason_counts.total(),
        valid_count,
        reason_counts.total(),
    )
    return _ParsedBatch(parsed.filter("reason IS NULL"), valid_days, report)


def _log_reports(run: Run, reports: Sequence[LoadReport]) -> list[LoadReport]:
    if any(report.files_seen for report in reports):
        rows = pa.Table.from_pylist([asdict(report) for report in reports])
        log_entries = run.warehouse.spark.createDataFrame(rows).withColumn(
            "run_at", lit(run.now)
        )
        run.record(partial(run.warehouse[LOAD_LOG].append, log_entries))
    for report in reports:
        log.log(logging.INFO if report.files_seen else logging.WARNING, "%s", report)
    return list(reports)
