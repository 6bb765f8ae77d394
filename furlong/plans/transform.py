"""Stage the raw documents and transform them into the clean race and runner tables."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from furlong.functions.dates import Days, is_in_calendar
from furlong.operators import cleaning, staging
from furlong.operators.merging import filter_days
from furlong.plans.run import Run, resolve_run_days
from furlong.runtime import repartition_evenly, materialize, ensure_min_partitions
from furlong.sources.catalog import PROGRAMMES, RUNNER_LISTS, Feed
from furlong.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Entity:
    """Staging and cleaning configuration for races or runners, with the names used in reports.

    `loses_value` is a SQL predicate for rows that are kept but have a value nulled by cleaning.
    """

    feed: Feed
    staged_name: str
    clean_name: str
    flatten: Callable[..., DataFrame]
    clean: Callable[[DataFrame], DataFrame]
    columns_used: frozenset[str]
    loses_value: str = "false"

    @property
    def key(self) -> str:
        """The natural key."""
        return self.feed.clean.key[0]

    def stage(
        self, raw: DataFrame, columns: Collection[str] | None = None
    ) -> DataFrame:
        """Parse `raw` once and materialize the columns needed for cleaning, checks and quarantine.

        Reports can pass `columns` to materialize a subset; the rest are filled with typed nulls.
        """
        required = self.columns_used | {"misfits"}
        selected = {*(columns or required), "element_num", "fits"}
        flattened = self.flatten(raw, with_json=f"{self.feed.subject}_json" in selected)
        staged = materialize(
            flattened.selectExpr(*filter(selected.__contains__, flattened.columns))
        )
        pruned = [
            (name, dtype)
            for name, dtype in flattened.dtypes
            if name in required - selected
        ]
        return staged.selectExpr(
            "*", *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in pruned)
        )

    def rejects(self, df: DataFrame) -> DataFrame:
        """Map fully or partially rejected staged rows to the quarantine schema."""
        return df.selectExpr(
            self.key,
            "source_file",
            "element_num",
            f"""
            CASE
                WHEN fits IS NULL THEN 'unparsed_document'
                WHEN NOT fits THEN 'misfit'
                WHEN {"superseded" if "superseded" in df.columns else "false"} THEN 'superseded'
                ELSE 'value_out_of_range'
            END AS reason
            """,
            "misfits",
            f"{self.feed.subject}_json AS element_json",
        )

    def split(self, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the clean rows, deduplicated by key, and the rows to quarantine."""
        flagged = cleaning.flag_superseded(staged, self.key)
        is_accepted = "fits AND NOT superseded"
        rejected = flagged.filter(f"({is_accepted}) IS NOT TRUE OR {self.loses_value}")
        return self.clean(flagged.filter(is_accepted)), self.rejects(rejected)


RACES = Entity(
    PROGRAMMES,
    "stage_races",
    "transform_races",
    staging.flatten_races,
    cleaning.clean_races,
    frozenset([*cleaning.CLEAN_RACE_COLUMNS, "course_heure_depart"]),
    loses_value=f"NOT {is_in_calendar('course_heure_depart')}",
)
RUNNERS = Entity(
    RUNNER_LISTS,
    "stage_runners",
    "transform_runners",
    staging.flatten_runners,
    cleaning.clean_runners,
    frozenset([*cleaning.CLEAN_RUNNER_COLUMNS, *cleaning.HORSE_ID_INPUTS]),
)
ENTITIES = (RACES, RUNNERS)


def transform(
    warehouse: Warehouse,
    day: date | None = None,
    *,
    full_refresh: bool = False,
    raw: Mapping[Entity, DataFrame] | None = None,
    now: datetime | None = None,
    strict: bool = False,
) -> None:
    """Clean one file day's raw rows and merge them by key, or rebuild from all raw rows.

    If `raw` is given, process only its entities, using its DataFrames instead of the raw tables.
    """
    with Run(warehouse, now, strict) as run:
        clean_days(run, resolve_run_days(day, full_refresh), raw)


def clean_days(
    run: Run, days: Days | None, raw: Mapping[Entity, DataFrame] | None = None
) -> None:
    """Stage the raw rows for `days`, write the clean and rejected rows, and check both layers."""
    warehouse = run.warehouse
    entities = list(raw or ENTITIES)
    days_by_entity = {
        entity: run.days_for(entity.feed.clean, days) for entity in entities
    }

    def stage_entity(entity: Entity) -> DataFrame:
        spec = entity.feed.raw
        entity_days = days_by_entity[entity]
        if not raw:
            return entity.stage(
                repartition_evenly(warehouse[spec].read(entity_days), "source_file")
            )
        documents = (
            filter_days(raw[entity], spec.day(), entity_days)
            if entity_days
            else raw[entity]
        )
        return entity.stage(ensure_min_partitions(documents))

    def write_entity(entity: Entity) -> DataFrame:
        clean, rejected = entity.split(staged[entity])
        table = warehouse[entity.feed.clean]
        entity_days = days_by_entity[entity]
        run.concurrently(
            partial(table.update, clean, entity_days),
            partial(
                warehouse[entity.feed.rejected_rows].replace_days, rejected, entity_days
            ),
        )
        return table.read(entity_days)

    staged = dict(
        zip(
            entities,
            run.concurrently(*(partial(stage_entity, entity) for entity in entities)),
        )
    )
    run.check(
        "staging",
        {entity.staged_name: staged[entity].filter("fits") for entity in entities},
        days,
    )
    clean_tables = run.concurrently(
        *(partial(write_entity, entity) for entity in entities)
    )
    run.check(
        "clean",
        {entity.clean_name: df for entity, df in zip(entities, clean_tables)},
        days,
    )
