"""Quality-gated refresh that publishes only the file days that pass the checks at every layer.

Each day is validated independently, but all days go through each layer together, with the file day
as an extra grouping column. A failed day therefore adds no extra pass and blocks no other day.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from furlong.operators import marts
from furlong.operators.checks import ChecksFailed, build_quality_report
from furlong.operators.groups import summarize
from furlong.operators.merging import union_all
from furlong.plans import star_schema
from furlong.plans.run import Run
from furlong.plans.transform import ENTITIES, RACES, RUNNERS, Entity
from furlong.quality.rules import RULES
from furlong.runtime import materialize
from furlong.sources import catalog
from furlong.sources.catalog import FACT, Feed
from furlong.sources.warehouse import TableSpec, Warehouse

DAY = "file_day"


def gated_refresh(
    warehouse: Warehouse,
    raw: Mapping[Feed, DataFrame],
    *,
    now: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge the passing days of `raw` into the clean tables and marts; return one row per day.

    A failed day reports its `failed_layer` and how many rules failed there. With `strict`, passing
    days are still published, and `ChecksFailed` is raised afterwards if any day failed.
    """
    with Run(warehouse, now) as run:

        def stage_entity(entity: Entity) -> DataFrame:
            raw_df = raw[entity.feed].filter(entity.feed.raw.day().isNotNull())
            staged_df = entity.stage(raw_df)
            rejected_df = entity.rejects(staged_df.filter("fits IS NOT TRUE"))
            run.record(partial(warehouse[entity.feed.rejected_rows].merge, rejected_df))
            return _with_file_day(entity, staged_df)

        def clean_entity(entity: Entity) -> DataFrame:
            clean_df, _ = entity.split(
                _exclude_failed_days(staged[entity], failed_days)
            )
            return materialize(_with_file_day(entity, clean_df))

        staged = dict(
            zip(
                ENTITIES,
                run.concurrently(
                    *(partial(stage_entity, entity) for entity in ENTITIES)
                ),
            )
        )
        failed_days = _apply_quality_gate(run, "staging", _build_staging_report(staged))

        races, runners = run.concurrently(
            partial(clean_entity, RACES), partial(clean_entity, RUNNERS)
        )
        tables = {RACES.clean_name: races, RUNNERS.clean_name: runners}
        failed_days = failed_days.union(
            _apply_quality_gate(
                run, "clean", build_quality_report(tables, RULES, [DAY])
            )
        )

        tables = _build_daily_marts(
            _exclude_failed_days(races, failed_days),
            _exclude_failed_days(runners, failed_days),
        )
        failed_days = failed_days.union(
            _apply_quality_gate(
                run, "marts", build_quality_report(tables, RULES, [DAY])
            )
        )

        decisions = _build_gate_decisions(
            raw, failed_days, tables[FACT.name]
        ).withColumn("run_at", lit(run.now))
        decisions = warehouse[catalog.GATE_DECISIONS].append(decisions).drop("run_at")
        candidates = {
            RACES.feed.clean: races,
            RUNNERS.feed.clean: runners,
            FACT: tables[FACT.name],
        }
        _publish(run, candidates, decisions)
    if strict and (count := decisions.filter("failed_layer IS NOT NULL").count()):
        raise ChecksFailed(
            f"{count} days were held back; see {catalog.DAILY_CHECK_RESULTS.name}."
        )
    return decisions


def _with_file_day(entity: Entity, df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, entity.feed.clean.day())


def _exclude_failed_days(df: DataFrame, failed_days: DataFrame) -> DataFrame:
    return df.join(failed_days, DAY, "left_anti")


def _apply_quality_gate(run: Run, layer: str, report: DataFrame) -> DataFrame:
    """Write a layer's per-day check results and return the days that failed."""
    timestamped = report.withColumns({"layer": lit(layer), "run_at": lit(run.now)})
    failed = (
        run.warehouse[catalog.DAILY_CHECK_RESULTS]
        .append(timestamped)
        .filter("failures > 0")
    )
    return summarize(failed, [DAY], failed_layer=f"'{layer}'", failed_rules="count(*)")


def _build_staging_report(staged: Mapping[Entity, DataFrame]) -> DataFrame:
    """Report on the declared checks, plus a rule that no race or runner has a failed cast."""
    tables = {entity.staged_name: df.filter("fits") for entity, df in staged.items()}
    cast_report = summarize(
        union_all(df.select(DAY, "fits") for df in staged.values()),
        [DAY],
        rule_name="'fits_declared_types'",
        failures="count_if(NOT fits)",
    )
    return build_quality_report(tables, RULES, [DAY]).unionByName(
        cast_report, allowMissingColumns=True
    )


def _build_daily_marts(races: DataFrame, runners: DataFrame) -> dict[str, DataFrame]:
    fact = materialize(marts.build_participation_fact(runners, races, [DAY]))
    race_dim = marts.race_dimension(races, [DAY])
    aggregates = star_schema.AGGREGATES.items()
    return {
        FACT.name: fact,
        catalog.RACE_DIMENSION.name: race_dim,
        catalog.HORSE_DIMENSION.name: marts.horse_dimension(runners, [DAY]),
        **{spec.name: build(fact, race_dim, [DAY]) for spec, build in aggregates},
    }


def _build_gate_decisions(
    raw: Mapping[Feed, DataFrame], failed_days: DataFrame, fact: DataFrame
) -> DataFrame:
    days = union_all(df.select(feed.raw.day().alias(DAY)) for feed, df in raw.items())
    return (
        days.dropna()
        .distinct()
        .join(failed_days, DAY, "left")
        .join(summarize(fact, [DAY], runners="count(*)"), DAY, "left")
        .selectExpr(
            DAY,
            "failed_layer",
            "coalesce(failed_rules, 0) AS failed_rules",
            "if(failed_layer IS NULL, coalesce(runners, 0), 0) AS published_runners",
        )
    )


def _publish(
    run: Run, candidates: Mapping[TableSpec, DataFrame], decisions: DataFrame
) -> None:
    """Merge rows from passing days into their tables, then rebuild dimensions and aggregates."""
    failed_days = decisions.filter("failed_layer IS NOT NULL")
    passed_days = [
        row[DAY] for row in decisions.filter("failed_layer IS NULL").collect()
    ]
    run.concurrently(
        *(
            partial(
                run.warehouse[spec].merge,
                _exclude_failed_days(df, failed_days).drop(DAY),
                passed_days,
            )
            for spec, df in candidates.items()
        )
    )
    star_schema.rebuild_dimensions(run, star_schema.CleanRows.stored(run.warehouse))
    star_schema.rebuild_aggregates(run)
