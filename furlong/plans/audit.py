"""Audit and reconcile the whole warehouse. Daily runs check and merge only their own days."""

from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from furlong.operators.checks import build_quality_report
from furlong.operators.groups import summarize
from furlong.operators.merging import union_all
from furlong.plans import daily
from furlong.plans.run import CheckResult, Run
from furlong.plans.transform import ENTITIES, Entity
from furlong.quality.rules import RULES
from furlong.runtime import repartition_evenly, empty_dataframe
from furlong.sources import catalog
from furlong.sources.catalog import FACT, FEEDS
from furlong.sources.warehouse import Warehouse

LAYERS = {
    "raw": [feed.raw.name for feed in FEEDS],
    "staging": [entity.staged_name for entity in ENTITIES],
    "clean": [entity.clean_name for entity in ENTITIES],
    "marts": [spec.name for spec in catalog.MARTS],
}
RULE_KEY = ["table_name", "column_name", "rule_name"]


def audit_warehouse(
    warehouse: Warehouse, *, now: datetime | None = None, strict: bool = False
) -> CheckResult:
    """Run and record every data quality check on all stored days, without modifying the data.

    A rule that depends on a missing table has null `failures` and counts as failed. With `strict`,
    `ChecksFailed` is raised for failures after all results are written.
    """
    with Run(warehouse, now) as run:
        tables = _read_existing_tables(run)
        declared_rules = [
            dict(zip(["layer", *RULE_KEY], (layer, table_name, *rule)))
            for layer, table_names in LAYERS.items()
            for table_name in table_names
            for rule in RULES[table_name].listed()
        ]
        report = run.spark.createDataFrame(pa.Table.from_pylist(declared_rules))
        report = report.join(_build_audit_results(run, tables), RULE_KEY, "left")
        columns = ["layer", *RULE_KEY, "rows_checked", "failures"]
        timestamped = report.select(*columns, lit(run.now).alias("run_at"))
        saved_report = (
            warehouse[catalog.AUDIT_RESULTS].append(timestamped).select(columns)
        )
    failed = saved_report.filter("failures IS DISTINCT FROM 0")
    failures = failed.selectExpr(
        *RULE_KEY, "nvl(string(failures), 'a table is absent')"
    ).collect()
    result = CheckResult(
        "audit", saved_report, sorted("{}.{} {}: {}".format(*row) for row in failures)
    )
    if strict:
        result.require_passed()
    return result


def reconcile_full_refresh(
    warehouse: Warehouse, *, now: datetime | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild all layers from the raw tables and record how the merged fact table had drifted.

    Merges never delete rows, so they retain runners removed at the source and outdated horse IDs.
    """
    merged = warehouse[FACT].read()
    with Run(warehouse, now, strict) as run:
        daily.run_downstream_layers(run, None)
        differences = fact_differences(merged, warehouse[FACT].read())
        timestamped = differences.withColumn("run_at", lit(run.now))
        return warehouse[catalog.FACT_DIFFERENCES].append(timestamped).drop("run_at")


def fact_differences(merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the (race, horse) keys that differ between two fact tables, with the change type."""
    combined = merged.selectExpr("*", "true AS is_merged").unionByName(
        rebuilt.selectExpr("*", "false AS is_merged")
    )
    row_counts = summarize(
        combined,
        merged.columns,
        in_merged="count_if(is_merged)",
        in_rebuilt="count_if(NOT is_merged)",
    )
    runner_numbers = rebuilt.selectExpr(
        "course_id", "participant_num", "true AS is_worn"
    ).distinct()
    comparison = summarize(
        row_counts.join(runner_numbers, ["course_id", "participant_num"], "left"),
        FACT.key,
        merged_rows="sum(in_merged)",
        rebuilt_rows="sum(in_rebuilt)",
        differs="bool_or(in_merged <> in_rebuilt)",
        cloth_is_worn="bool_or(is_worn)",
    )
    difference_sql = """
        CASE
            WHEN merged_rows = 0 THEN 'added'
            WHEN rebuilt_rows > 0 THEN 'altered'
            WHEN cloth_is_worn THEN 'id_changed'
            ELSE 'vanished'
        END AS difference
    """
    return comparison.filter("differs").selectExpr(
        *FACT.key, "merged_rows", "rebuilt_rows", difference_sql
    )


def _read_existing_tables(run: Run) -> dict[str, DataFrame]:
    """Read existing tables, keyed by their names in `RULES`. Staging is derived from raw rows."""
    specs = {
        spec.name: spec for spec in (*(feed.raw for feed in FEEDS), *catalog.MARTS)
    }
    specs |= {entity.clean_name: entity.feed.clean for entity in ENTITIES}
    tables = {name: run.warehouse[spec] for name, spec in specs.items()}
    dfs = {name: table.read() for name, table in tables.items() if table.exists()}

    def stage_entity(entity: Entity) -> tuple[str, DataFrame]:
        raw = repartition_evenly(dfs[entity.feed.raw.name], "source_file")
        required_cols = RULES[entity.staged_name].columns
        return entity.staged_name, entity.stage(raw, required_cols).filter("fits")

    tasks = [
        partial(stage_entity, entity)
        for entity in ENTITIES
        if entity.feed.raw.name in dfs
    ]
    return dfs | dict(run.concurrently(*tasks))


def _build_audit_results(run: Run, tables: dict[str, DataFrame]) -> DataFrame:
    if not tables:
        columns = [
            *(f"{name} STRING" for name in RULE_KEY),
            "rows_checked BIGINT",
            "failures BIGINT",
        ]
        return empty_dataframe(run.spark, ", ".join(columns))
    row_counts = union_all(
        summarize(df, [], table_name=f"'{name}'", rows_checked="count(*)")
        for name, df in tables.items()
    )
    return build_quality_report(tables, RULES).join(row_counts, "table_name")
