"""Predefined queries that run a job on an exported dataset and return its result.

All job output, including quarantine tables and check results, is written to `warehouse`, which
should be empty. It defaults to a new scratch warehouse in the shared directory.
"""

from datetime import UTC, date, datetime, time, timedelta
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from furlong.operators import marts, staging
from furlong.operators.groups import join_lookup, summarize
from furlong.operators.merging import union_all
from furlong.plans import (
    audit,
    daily,
    gated,
    incremental,
    ingest,
    morning,
    predict,
    star_schema,
)
from furlong.plans.run import check_layer
from furlong.plans.transform import RACES, RUNNERS, Entity, transform
from furlong.runtime import concurrently, materialize
from furlong.sources import catalog
from furlong.sources.archive import VERSION_ORDER, Archive
from furlong.sources.catalog import FACT, FEEDS, Feed
from furlong.sources.dataset import (
    CURRENT_MODEL,
    EXPORTED_AT,
    read_documents,
    read_table,
    scratch_warehouse,
)
from furlong.sources.landing import Landing
from furlong.sources.warehouse import TableSpec, Warehouse

TODAY = EXPORTED_AT.date()
YESTERDAY = TODAY - timedelta(days=1)
LAST_ARCHIVED_DAY = date(2025, 12, 31)

# Incrementally maintained marts, mapped to the column used as their row key.
ROW_KEYS = {
    catalog.RACE_DIMENSION: "course_id_naturel",
    catalog.HORSE_DIMENSION: "participant_id_cheval",
    catalog.DRIVER_PERFORMANCE: "driver",
    catalog.TRAINER_PERFORMANCE: "entraineur",
    catalog.RACE_PROFILES: "conditions_course",
}
MART_ROW_COLUMNS = """
    mart row_key course_discipline course_distance is_changed course_date course_statut
    course_ordre_arrivee_json participant_nom participant_sexe source_file nb_participations
    nb_courses nb_chevaux_distincts nb_jours_course nb_victoires nb_top_3 taux_victoire_pct
    taux_top3_pct moy_partants_par_course max_partants min_partants premiere_course derniere_course
    discipline_principale
""".split()


def daily_raw_load(
    spark: SparkSession,
    data_dir: str,
    day: date = YESTERDAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert one day's landed files and return the union of both raw tables."""
    warehouse = _seed_raw_tables(spark, data_dir, warehouse)
    ingest.load_day(Landing(spark, data_dir), warehouse, day, now=EXPORTED_AT)
    return _union_raw_tables(warehouse)


def backfill_raw_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append every landed file with new content and return the union of both raw tables."""
    warehouse = _seed_raw_tables(spark, data_dir, warehouse)
    ingest.backfill_history(Landing(spark, data_dir), warehouse, now=EXPORTED_AT)
    return _union_raw_tables(warehouse)


def stage_races(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one typed row per race in the raw programmes, quarantining invalid rows."""
    return _stage_entity(spark, data_dir, warehouse, RACES, staging.STAGED_RACE_COLUMNS)


def stage_runners(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one typed row per runner in the raw runner lists, quarantining invalid rows."""
    return _stage_entity(
        spark, data_dir, warehouse, RUNNERS, staging.STAGED_RUNNER_COLUMNS
    )


def transform_races(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the clean race table from the raw programmes."""
    return _transform_entity(spark, data_dir, warehouse, RACES)


def transform_runners(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the clean runner table from the raw runner lists."""
    return _transform_entity(spark, data_dir, warehouse, RUNNERS)


def race_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the race dimension from the archive."""
    races = marts.race_dimension(Archive(spark, data_dir).clean_races())
    warehouse = warehouse or scratch_warehouse(spark)
    return warehouse[catalog.RACE_DIMENSION].full_refresh(races)


def horse_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the horse dimension from the archive."""
    horses = marts.horse_dimension(Archive(spark, data_dir).clean_runners())
    warehouse = warehouse or scratch_warehouse(spark)
    return warehouse[catalog.HORSE_DIMENSION].full_refresh(horses)


def participation_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the participation fact table from the archives."""
    warehouse = warehouse or scratch_warehouse(spark)
    return _rebuild_fact(warehouse, Archive(spark, data_dir))


def driver_performance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate performance metrics per driver from the archives."""
    return _build_aggregate(spark, data_dir, warehouse, catalog.DRIVER_PERFORMANCE)


def trainer_performance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate performance metrics per trainer from the archives."""
    return _build_aggregate(spark, data_dir, warehouse, catalog.TRAINER_PERFORMANCE)


def race_profile_stats(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate archived race counts and field sizes by conditions, discipline and distance."""
    return _build_aggregate(spark, data_dir, warehouse, catalog.RACE_PROFILES)


def build_marts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and check all six marts from the archives, and return control totals per mart."""
    warehouse = warehouse or scratch_warehouse(spark)
    archive = Archive(spark, data_dir)
    clean = star_schema.CleanRows(archive.clean_races(), archive.clean_runners())
    mart_tables = star_schema.build_marts_from(warehouse, clean)
    check_layer(warehouse, "marts", mart_tables, EXPORTED_AT)
    return union_all(_control_totals(name, df) for name, df in mart_tables.items())


def incremental_fact_merge(
    spark: SparkSession,
    data_dir: str,
    day: date = LAST_ARCHIVED_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the fact table as of the end of `day`, then merge that day's late-arriving data."""
    cutoff = datetime.combine(day + timedelta(days=1), time(), UTC)
    warehouse = warehouse or scratch_warehouse(spark)
    fact = warehouse[FACT]
    _, batch = concurrently(
        spark,
        lambda: _rebuild_fact(
            warehouse, Archive(spark, data_dir, loaded_before=cutoff)
        ),
        lambda: materialize(_build_fact(Archive(spark, data_dir), day)),
    )
    fact.merge(batch)
    return fact.read()


def refresh_day(
    spark: SparkSession,
    data_dir: str,
    day: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the daily job on one day's race cards and return the full fact table."""
    warehouse = _bootstrap_from_export(spark, data_dir, warehouse)
    daily.refresh_day(Landing(spark, data_dir), warehouse, day, now=EXPORTED_AT)
    return warehouse[FACT].read()


def restate_previous_day(
    spark: SparkSession,
    data_dir: str,
    run_day: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the results job and return each participation's outcome, flagging inserted rows."""
    warehouse = _bootstrap_from_export(spark, data_dir, warehouse)
    existing_keys = (
        warehouse[FACT].read().selectExpr(*FACT.key, "true AS was_known").distinct()
    )
    daily.restate_previous_day(
        Landing(spark, data_dir), warehouse, run_day, now=EXPORTED_AT
    )
    restated = warehouse[FACT].read().join(existing_keys, list(FACT.key), "left")
    return restated.selectExpr(
        *FACT.key,
        "course_date",
        "participant_num",
        "participant_driver",
        "participant_statut",
        "participant_ordre_arrivee",
        "participant_cote_directe",
        "is_gagnant",
        "is_top_3",
        "was_known IS NULL AS is_new",
    )


def rebuild_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the warehouse from the landed files alone and return driver performance."""
    warehouse = warehouse or scratch_warehouse(spark)
    daily.rebuild_history(Landing(spark, data_dir), warehouse, now=EXPORTED_AT)
    return warehouse[catalog.DRIVER_PERFORMANCE].read()


def catch_up_after_failure(
    spark: SparkSession,
    data_dir: str,
    missed_days: int = 3,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Interrupt and resume a catch-up through today, then return trainer performance.

    Days are processed in batches of two. The interruption occurs after yesterday is loaded into
    the raw tables but before it is cleaned, with all earlier batches complete.
    """
    warehouse = _bootstrap_from_export(spark, data_dir, warehouse)
    catch_up = partial(
        daily.catch_up,
        Landing(spark, data_dir),
        warehouse,
        TODAY - timedelta(days=missed_days),
        TODAY,
        days_per_batch=2,
        now=EXPORTED_AT,
    )
    catch_up(should_stop=lambda loaded_through: loaded_through >= YESTERDAY)
    catch_up()
    return warehouse[catalog.TRAINER_PERFORMANCE].read()


def gated_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a quality-gated refresh and report each file day's failed layer or published runners."""
    raw = {feed: read_documents(spark, data_dir, feed.raw.name) for feed in FEEDS}
    warehouse = warehouse or scratch_warehouse(spark)
    return gated.gated_refresh(warehouse, raw, now=EXPORTED_AT)


def audit_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the results job, then run every quality check on the full tables."""
    warehouse = _bootstrap_from_export(spark, data_dir, warehouse)
    daily.restate_previous_day(
        Landing(spark, data_dir), warehouse, TODAY, now=EXPORTED_AT
    )
    return audit.audit_warehouse(warehouse, now=EXPORTED_AT).report


def reconcile_full_refresh(
    spark: SparkSession,
    data_dir: str,
    merged_days: int = 4,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Merge recent days incrementally and return participations that differ from a full refresh."""
    warehouse = _bootstrap_from_export(spark, data_dir, warehouse)
    first_day = TODAY - timedelta(days=merged_days - 1)
    daily.catch_up(
        Landing(spark, data_dir), warehouse, first_day, TODAY, now=EXPORTED_AT
    )
    return audit.reconcile_full_refresh(warehouse, now=EXPORTED_AT)


def incremental_aggregates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply two incremental batches and return dimension and aggregate rows with a change flag.

    The initial marts contain everything loaded by the end of the last archived day. The first
    batch contains the next day's loads, and the second contains all later loads.
    """
    warehouse = warehouse or scratch_warehouse(spark)
    cutoff = datetime.combine(LAST_ARCHIVED_DAY + timedelta(days=1), time(), UTC)
    snapshots = []
    for since, until in pairwise([None, cutoff, cutoff + timedelta(days=1), None]):
        archive = Archive(spark, data_dir, loaded_from=since, loaded_before=until)
        races = archive.clean_races(keep=VERSION_ORDER)
        runners = archive.clean_runners(keep=VERSION_ORDER)
        incremental.apply_changes(warehouse, star_schema.CleanRows(races, runners))
        snapshots.append({spec: warehouse[spec].read() for spec in ROW_KEYS})

    def flag_changed_rows(spec: TableSpec) -> DataFrame:
        before = snapshots[0][spec]
        after = snapshots[-1][spec]
        return join_lookup(
            after, before.selectExpr("*", "true AS is_known"), after.columns
        ).selectExpr(
            "*",
            f"'{spec.name}' AS mart",
            f"{ROW_KEYS[spec]} AS row_key",
            "is_known IS NULL AS is_changed",
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, map(flag_changed_rows, ROW_KEYS)).select(
        MART_ROW_COLUMNS
    )


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_table(spark, data_dir, feed.raw.name) for feed in FEEDS}


def _seed_raw_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    warehouse, raw = warehouse or scratch_warehouse(spark), _read_raw_tables(
        spark, data_dir
    )
    concurrently(
        spark, *(partial(ingest.import_raw, warehouse, *table) for table in raw.items())
    )
    return warehouse


def _bootstrap_from_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    warehouse = warehouse or scratch_warehouse(spark)
    daily.bootstrap_warehouse(
        warehouse, _read_raw_tables(spark, data_dir), now=EXPORTED_AT
    )
    return warehouse


def _union_raw_tables(warehouse: Warehouse) -> DataFrame:
    columns = (
        "source_file id file_hash json_data ingested_at updated_at import_count".split()
    )
    return union_all(
        warehouse[feed.raw]
        .read()
        .selectExpr(f"'{feed.raw.name}' AS table_name", *columns)
        for feed in FEEDS
    )


def _stage_entity(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    entity: Entity,
    columns: list,
) -> DataFrame:
    staged = materialize(
        entity.flatten(read_documents(spark, data_dir, entity.feed.raw.name))
    )
    warehouse = warehouse or scratch_warehouse(spark)
    quarantine = warehouse[entity.feed.rejected_rows]
    quarantine.full_refresh(entity.rejects(staged.filter("fits IS NOT TRUE")))
    return staged.filter("fits").selectExpr(*columns)


def _transform_entity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, entity: Entity
) -> DataFrame:
    warehouse = warehouse or scratch_warehouse(spark)
    raw = {entity: read_table(spark, data_dir, entity.feed.raw.name)}
    transform(warehouse, full_refresh=True, raw=raw, now=EXPORTED_AT)
    return warehouse[entity.feed.clean].read()


def _build_fact(archive: Archive, day: date | None = None) -> DataFrame:
    return marts.build_participation_fact(
        archive.clean_runners(day), archive.clean_races(day)
    )


def _rebuild_fact(warehouse: Warehouse, archive: Archive) -> DataFrame:
    days = catalog.race_days(warehouse, archive.clean_races())
    return warehouse[FACT].full_refresh(_build_fact(archive), expected_days=days)


def _build_aggregate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, spec: TableSpec
) -> DataFrame:
    """Build one aggregate from the runners. It joins the races itself, so needs no fact table."""
    archive = Archive(spark, data_dir)
    runners = archive.clean_runners().withColumnRenamed(
        "course_id_naturel", "course_id"
    )
    aggregated = star_schema.AGGREGATES[spec](
        runners.drop("course_date"), archive.clean_races()
    )
    warehouse = warehouse or scratch_warehouse(spark)
    return warehouse[spec].full_refresh(aggregated)


def _control_totals(mart: str, df: DataFrame) -> DataFrame:
    def build_sum_expr(column: str) -> str:
        return f"coalesce(sum({column}), 0)" if column in df.columns else "bigint(NULL)"

    is_fact = mart == FACT.name
    return summarize(
        df,
        [],
        mart=f"'{mart}'",
        row_count="count(*)",
        participations="count(*)" if is_fact else build_sum_expr("nb_participations"),
        wins="count_if(is_gagnant)" if is_fact else build_sum_expr("nb_victoires"),
    )
