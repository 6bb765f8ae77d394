"""Entry points for data quality reports on an export.

The four layer reports write their results to `warehouse`, which defaults to a new one in the shared
directory. With `strict`, they raise `ChecksFailed` if a failed check blocks the next layer.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators import cleaning, staging
from furlong.operators.merging import union_all
from furlong.plans import star_schema
from furlong.plans.run import check_layer
from furlong.plans.transform import ENTITIES, Entity
from furlong.quality import coverage, deliveries, documents, history
from furlong.quality.rules import RULES
from furlong.runtime import concurrently
from furlong.sources import catalog
from furlong.sources.archive import Archive
from furlong.sources.catalog import FEEDS, PROGRAMMES, RUNNER_LISTS, Feed
from furlong.sources.dataset import (
    EXPORTED_AT,
    read_documents,
    read_table,
    scratch_warehouse,
)
from furlong.sources.landing import Landing
from furlong.sources.warehouse import Warehouse


def raw_quality_report(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the data quality checks on both raw tables."""
    tables = {
        feed.raw.name: read_table(spark, data_dir, feed.raw.name) for feed in FEEDS
    }
    warehouse = warehouse or scratch_warehouse(spark)
    return _report(warehouse, "raw", tables, strict)


def staging_quality_report(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the data quality checks on the staged races and runners."""

    def stage_entity(entity: Entity) -> tuple[str, DataFrame]:
        staged = _stage(spark, data_dir, entity, RULES[entity.staged_name].columns)
        return entity.staged_name, staged.filter("fits")

    tables = dict(
        concurrently(spark, *(partial(stage_entity, entity) for entity in ENTITIES))
    )
    warehouse = warehouse or scratch_warehouse(spark)
    return _report(warehouse, "staging", tables, strict)


def clean_quality_report(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the data quality checks on the clean races and runners."""

    def clean_entity(entity: Entity) -> tuple[str, DataFrame]:
        columns = RULES[entity.clean_name].columns
        cleaned, _ = entity.split(
            _stage(spark, data_dir, entity, columns | cleaning.HORSE_ID_INPUTS)
        )
        return entity.clean_name, cleaned.select(*columns)

    tables = dict(
        concurrently(spark, *(partial(clean_entity, entity) for entity in ENTITIES))
    )
    warehouse = warehouse or scratch_warehouse(spark)
    return _report(warehouse, "clean", tables, strict)


def mart_quality_report(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the six marts from the archives and run their data quality checks."""
    warehouse = warehouse or scratch_warehouse(spark)
    archive = Archive(spark, data_dir)
    clean = star_schema.CleanRows(archive.clean_races(), archive.clean_runners())
    return _report(
        warehouse, "marts", star_schema.build_marts_from(warehouse, clean), strict
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seen, attempted and failed landing files per raw table and day."""
    logs = {
        feed.raw.name: read_documents(spark, data_dir, feed.delivery_log)
        for feed in FEEDS
    }
    return deliveries.build_load_report(_labelled(logs))


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and changed landing files per raw table and day, flagging the days to reload."""
    landing = Landing(spark, data_dir)

    def find_pending(feed: Feed) -> DataFrame:
        raw = read_table(spark, data_dir, feed.raw.name)
        return deliveries.find_pending_loads(landing.deliveries(feed), raw)

    return _labelled({feed.raw.name: find_pending(feed) for feed in FEEDS})


def rejected_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return rejected deliveries with their reasons, saving their bytes to a quarantine table."""
    rejected = deliveries.rejected_files(_delivery_logs(spark, data_dir))
    warehouse = warehouse or scratch_warehouse(spark)
    quarantine = warehouse[catalog.REJECTED_DELIVERIES]
    return quarantine.full_refresh(rejected).drop("file_bytes")


def delivery_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid delivery's fingerprint, change type and version number."""
    return deliveries.classify_delivery_changes(_delivery_logs(spark, data_dir))


def race_fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every runner list expected from the programmes, with its load status."""
    return coverage.build_race_fetch_manifest(
        read_documents(spark, data_dir, PROGRAMMES.raw.name),
        read_table(spark, data_dir, RUNNER_LISTS.raw.name),
    )


def backfill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical date, flagging whether a programme was ever loaded for it."""
    return coverage.backfill_calendar(
        read_table(spark, data_dir, PROGRAMMES.raw.name),
        read_table(spark, data_dir, "race_archive"),
        last_day=EXPORTED_AT.date(),
    )


def normalize_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested run date in both date formats, flagging invalid dates."""
    return coverage.normalize_run_dates(read_table(spark, data_dir, "run_requests"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in all races and runners."""

    def profile_feed(feed: Feed, explode_fn, element_column: str) -> DataFrame:
        raw = read_documents(spark, data_dir, feed.raw.name).withColumn(
            "file_day", feed.raw.day()
        )
        return documents.profile_json_keys(
            explode_fn(raw, documents.JSON_OBJECT_TYPE), element_column
        )

    return _labelled(
        {
            PROGRAMMES.raw.name: profile_feed(
                PROGRAMMES, staging.explode_races, "race"
            ),
            RUNNER_LISTS.raw.name: profile_feed(
                RUNNER_LISTS, staging.explode_runners, "runner"
            ),
        }
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate race and runner keys in staging."""

    def find_duplicates(entity: Entity) -> tuple[str, DataFrame]:
        # Without materializing first, filtering on `fits` re-parses each element for every field.
        staged = _stage(spark, data_dir, entity, {entity.key, "source_file"})
        return entity.staged_name, documents.find_duplicate_keys(
            staged.filter("fits"), entity.key
        )

    return _labelled(
        dict(
            concurrently(
                spark, *(partial(find_duplicates, entity) for entity in ENTITIES)
            )
        )
    )


def contract_violations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return a table of document values that violate their column's declared type."""
    violations = {
        entity.feed.raw.name: documents.type_violations(
            _flatten(spark, data_dir, entity)
        )
        for entity in ENTITIES
    }
    warehouse = warehouse or scratch_warehouse(spark)
    table = warehouse[catalog.TYPE_VIOLATIONS]
    return table.full_refresh(_labelled(violations))


def runner_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw runners per file day that reach the fact table or are dropped at each step."""
    columns = {
        *staging.LINEAGE,
        RACE_KEY,
        RUNNER_KEY,
        "course_date",
        *cleaning.HORSE_ID_INPUTS,
    }
    steps = (partial(_stage, spark, data_dir, entity, columns) for entity in ENTITIES)
    races, runners = concurrently(spark, *steps)
    flagged = cleaning.flag_superseded(runners, RUNNER_KEY)
    return documents.build_runner_funnel(flagged, races.filter("fits").select(RACE_KEY))


def runner_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes made by each reload of an archived runner."""
    return history.runner_change_feed(read_table(spark, data_dir, "runner_archive"))


def orphan_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived runners with no matching race in any programme."""
    archive = Archive(spark, data_dir)
    return history.find_orphan_runners(archive.runners(), archive.races())


def race_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each archived race with its runner list."""
    archive = Archive(spark, data_dir)
    return history.reconcile_races(archive.races(), archive.runners())


def career_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived starts where a horse's career counters decrease."""
    return history.career_counter_audit(
        Archive(spark, data_dir).starts(identified=True)
    )


def _report(
    warehouse: Warehouse, layer: str, tables: Mapping[str, DataFrame], strict: bool
) -> DataFrame:
    result = check_layer(warehouse, layer, tables, EXPORTED_AT)
    if strict:
        result.require_passed()
    return result.report


def _labelled(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in tables.items()
    )


def _delivery_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [feed.delivery_log for feed in FEEDS]
    return _labelled({name: read_documents(spark, data_dir, name) for name in names})


def _flatten(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return entity.flatten(
        read_documents(spark, data_dir, entity.feed.raw.name), with_json=False
    )


def _stage(
    spark: SparkSession, data_dir: str, entity: Entity, only: Collection[str]
) -> DataFrame:
    return entity.stage(read_documents(spark, data_dir, entity.feed.raw.name), only)
