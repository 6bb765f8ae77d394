"""End-to-end jobs, from landed files to the marts and the feature table.

Results arrive a day after the race cards, under the same paths, so each day is processed twice:
that morning by `refresh_day`, and the night after by `restate_previous_day`. Both are safe to rerun.
"""

from collections.abc import Callable, Mapping
from datetime import date, datetime, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from furlong.features.store import refresh_feature_store
from furlong.functions.dates import Days, days_between
from furlong.plans import ingest, star_schema
from furlong.plans.run import Run, resolve_run_days
from furlong.plans.transform import clean_days
from furlong.sources.catalog import FACT, FEATURE_STORE, REJECTED_FACT, Feed
from furlong.sources.landing import Landing
from furlong.sources.warehouse import Warehouse


def refresh_day(
    landing: Landing,
    warehouse: Warehouse,
    day: date,
    *,
    full_refresh: bool = False,
    now: datetime | None = None,
    strict: bool = False,
) -> list[ingest.LoadReport]:
    """Load a day's files, merge them into the clean, fact and feature tables, and rebuild the rest.

    With `full_refresh`, the clean and fact tables are rebuilt from all raw rows instead. With
    `strict`, a layer that fails its checks raises `ChecksFailed` before the next layer runs.
    """
    with Run(warehouse, now, strict) as run:
        reports = ingest.upsert_days(run, landing, [day])
        run_downstream_layers(run, resolve_run_days(day, full_refresh))
    return reports


def restate_previous_day(
    landing: Landing,
    warehouse: Warehouse,
    run_day: date,
    *,
    now: datetime | None = None,
    strict: bool = False,
) -> list[ingest.LoadReport]:
    """Reprocess the day before `run_day` so that its results replace its pre-race rows."""
    return refresh_day(
        landing, warehouse, run_day - timedelta(days=1), now=now, strict=strict
    )


def rebuild_history(
    landing: Landing,
    warehouse: Warehouse,
    *,
    now: datetime | None = None,
    strict: bool = False,
) -> list[ingest.LoadReport]:
    """Backfill every landed file and rebuild all downstream layers. The warehouse may be empty."""
    with Run(warehouse, now, strict) as run:
        reports = ingest.append_all(run, landing)
        run_downstream_layers(run, None)
    return reports


def bootstrap_warehouse(
    warehouse: Warehouse, raw: Mapping[Feed, DataFrame], *, now: datetime | None = None
) -> None:
    """Initialize a warehouse from external raw tables, up to the fact table that daily runs extend.

    Daily runs check only their own day, so checks on the full history are run and recorded here.
    """
    with Run(warehouse, now) as run:
        run.concurrently(
            *(partial(ingest.import_raw, warehouse, *item) for item in raw.items())
        )
        ingest.check_raw(run, None)
        clean_days(run, None)
        star_schema.update_fact(run, None)
        star_schema.check_fact(run)


def catch_up(
    landing: Landing,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    *,
    name: str = "catch_up",
    days_per_batch: int = 7,
    should_stop: Callable[[date], bool] = lambda last_loaded_day: False,
    now: datetime | None = None,
    strict: bool = False,
) -> bool:
    """Run the daily job over an inclusive date range and return whether it completed.

    Days are independent, so they go through each layer in batches, and the dimensions and
    aggregates are rebuilt once. Each table checkpoints its progress in the same commit as its
    data. After a crash, or if `should_stop` ends the run between a raw load and its cleaning, a
    call with the same range and `name` resumes from the checkpoints, so no load is applied twice.
    To reprocess a completed range, pass a different `name`.
    """
    days = days_between(first_day, last_day)
    with Run(warehouse, now, strict) as run:
        for batch in batched(days, days_per_batch):
            run.track_progress(f"{name} {first_day} {last_day}", batch[-1])
            if run.is_done(FACT) and run.is_done(REJECTED_FACT):
                continue
            reports = ingest.upsert_days(run, landing, batch)
            if reports and should_stop(batch[-1]):
                return False
            ingest.check_raw(run, batch)
            clean_days(run, batch)
            run.await_records()
            star_schema.update_fact(run, batch)
        run.concurrently(
            partial(_finish_marts, run, days), partial(_update_features, run, days)
        )
    return True


def run_downstream_layers(run: Run, days: Days | None) -> None:
    """Build and check every downstream layer from the raw rows of `days`, or all days if `None`."""
    ingest.check_raw(run, days)
    clean_days(run, days)
    update_marts = partial(star_schema.update_marts, run, days)
    run.concurrently(update_marts, partial(_update_features, run, days))


def _finish_marts(run: Run, days: Days) -> None:
    star_schema.rebuild_dimensions(run, star_schema.CleanRows.stored(run.warehouse))
    star_schema.rebuild_aggregates(run)
    run.check("marts", star_schema.read_marts(run.warehouse, days), days)


def _update_features(run: Run, days: Days | None) -> None:
    if not run.is_done(FEATURE_STORE):
        refresh_feature_store(run.warehouse, days, run.marks)
