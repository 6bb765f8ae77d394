"""Build the six marts from the clean race and runner tables."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from furlong.functions.dates import Days
from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators import marts
from furlong.plans.run import Run, resolve_run_days
from furlong.runtime import materialize
from furlong.sources import catalog
from furlong.sources.catalog import FACT, PROGRAMMES, RUNNER_LISTS
from furlong.sources.warehouse import TableSpec, Warehouse

AGGREGATES = {
    catalog.DRIVER_PERFORMANCE: marts.driver_performance,
    catalog.TRAINER_PERFORMANCE: marts.trainer_performance,
    catalog.RACE_PROFILES: marts.race_profile_stats,
}


@dataclass(frozen=True)
class CleanRows:
    """Clean races and runners, from the warehouse or an external source."""

    races: DataFrame
    runners: DataFrame

    @classmethod
    def stored(cls, warehouse: Warehouse, days: Days | None = None) -> "CleanRows":
        """Read the clean rows for `days` from the warehouse."""
        return cls(
            warehouse[PROGRAMMES.clean].read(days),
            warehouse[RUNNER_LISTS.clean].read(days),
        )


def build_marts(
    warehouse: Warehouse,
    day: date | None = None,
    *,
    full_refresh: bool = False,
    now: datetime | None = None,
    strict: bool = False,
) -> None:
    """Update the fact table for one file day or in full, rebuild the other marts, and check all."""
    with Run(warehouse, now, strict) as run:
        update_marts(run, resolve_run_days(day, full_refresh))


def build_marts_from(warehouse: Warehouse, clean: CleanRows) -> dict[str, DataFrame]:
    """Rebuild all six marts from external clean rows and return them by name.

    Nothing is quarantined: orphan rows and runners without a horse id stay in the fact table.
    The inputs may be expensive to compute, so the columns the marts need are materialized once.
    """
    required_columns = {
        RACE_KEY,
        *marts.FACT_COLUMNS,
        *marts.HORSE_DIMENSION_COLUMNS,
        *marts.RECENCY_ORDER,
    }
    races = clean.races.select(marts.RACE_DIMENSION_COLUMNS)
    runners = clean.runners.select(
        [name for name in clean.runners.columns if name in required_columns]
    )
    with Run(warehouse) as run:
        materialized = run.concurrently(
            partial(materialize, races), partial(materialize, runners)
        )
        clean = CleanRows(*materialized)
        fact = marts.build_participation_fact(clean.runners, clean.races)
        days = catalog.race_days(warehouse, clean.races)
        run.concurrently(
            partial(warehouse[FACT].full_refresh, fact, expected_days=days),
            partial(rebuild_dimensions, run, clean),
        )
        rebuild_aggregates(run)
    return read_marts(warehouse)


def update_marts(run: Run, days: Days | None) -> None:
    """Update the fact table for `days`, rebuild the other marts, and run quality checks."""
    run.concurrently(
        partial(update_fact, run, days),
        partial(rebuild_dimensions, run, CleanRows.stored(run.warehouse)),
    )
    rebuild_aggregates(run)
    run.check("marts", read_marts(run.warehouse, days), days)


def update_fact(run: Run, days: Days | None) -> None:
    """Merge the participations for `days` into the fact table.

    Rows with a null race or horse id are quarantined. They would never match on the merge key, so
    every rerun would insert duplicates.
    """
    days = run.days_for(FACT, days)
    clean = CleanRows.stored(run.warehouse, days)
    fact = materialize(
        marts.build_participation_fact(clean.runners, clean.races, by=[RUNNER_KEY])
    )
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in FACT.key)
    valid = fact.filter(has_key).drop(RUNNER_KEY)
    rejected = fact.filter(f"NOT ({has_key})")
    run.concurrently(
        partial(run.warehouse[FACT].update, valid, days, marks=run.marks),
        partial(
            run.warehouse[catalog.REJECTED_FACT].replace_days,
            rejected,
            days,
            marks=run.marks,
        ),
    )


def check_fact(run: Run) -> None:
    """Validate the full fact table against dimensions recomputed from the clean tables."""
    clean = CleanRows.stored(run.warehouse)
    tables = {
        FACT.name: run.warehouse[FACT].read(),
        catalog.RACE_DIMENSION.name: marts.race_dimension(clean.races),
        catalog.HORSE_DIMENSION.name: marts.horse_dimension(clean.runners),
    }
    run.check("marts", tables, None)


def rebuild_dimensions(run: Run, clean: CleanRows) -> None:
    """Rebuild the race and horse dimensions from the full history."""
    run.concurrently(
        partial(
            _rebuild, run, catalog.RACE_DIMENSION, marts.race_dimension, clean.races
        ),
        partial(
            _rebuild, run, catalog.HORSE_DIMENSION, marts.horse_dimension, clean.runners
        ),
    )


def rebuild_aggregates(run: Run) -> None:
    """Rebuild the three aggregates from the stored fact table and race dimension."""
    fact = run.warehouse[FACT].read()
    races = run.warehouse[catalog.RACE_DIMENSION].read()
    run.concurrently(
        *(
            partial(_rebuild, run, spec, build, fact, races)
            for spec, build in AGGREGATES.items()
        )
    )


def read_marts(
    warehouse: Warehouse, fact_days: Days | None = None
) -> dict[str, DataFrame]:
    """Return the stored marts by name, filtering the fact table to `fact_days` if given."""
    return {
        spec.name: warehouse[spec].read(fact_days if spec is FACT else None)
        for spec in catalog.MARTS
    }


def _rebuild(run: Run, spec: TableSpec, build, *inputs: DataFrame) -> None:
    if not run.is_done(spec):
        run.warehouse[spec].full_refresh(build(*inputs), marks=run.marks)
