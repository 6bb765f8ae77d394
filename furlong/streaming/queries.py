"""Predefined queries that replay an export through a streaming job and return its output table.

Tables and checkpoints are written to `warehouse`, by default a new one in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from furlong.functions.keys import RUNNER_KEY
from furlong.operators.merging import union_all
from furlong.runtime import concurrently
from furlong.sources.catalog import FEEDS, RUNNER_LISTS, Feed
from furlong.sources.dataset import CURRENT_MODEL, scratch_warehouse, table_path
from furlong.sources.landing import DELIVERY_SCHEMA
from furlong.sources.warehouse import Warehouse
from furlong.streaming import deliveries, picks, versions
from furlong.streaming.batches import Inbox


def stream_raw_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load both raw tables from the delivery streams and return their rows with `delivery_id`."""
    warehouse = warehouse or scratch_warehouse(spark)

    def start_replay(feed: Feed) -> StreamingQuery:
        return deliveries.start_raw_upsert(
            warehouse, feed, _deliveries(spark, data_dir, feed)
        )

    def read_result(feed: Feed) -> DataFrame:
        history = deliveries.summarize_path_history(
            warehouse[deliveries.accepted_deliveries_spec(feed)].read()
        )
        raw_df = warehouse[feed.raw].read()
        return raw_df.join(
            history.select("source_file", "delivery_id"), "source_file"
        ).selectExpr(
            f"'{feed.raw.name}' AS table_name",
            "source_file",
            "delivery_id",
            "json_data",
            "ingested_at",
            "updated_at",
            "import_count",
        )

    concurrently(spark, *(start_replay(feed).awaitTermination for feed in FEEDS))
    return union_all(read_result(feed) for feed in FEEDS)


def stream_runner_results(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the latest row for each runner from the stream of runner lists."""
    warehouse = warehouse or scratch_warehouse(spark)
    inbox = _deliveries(spark, data_dir, RUNNER_LISTS)
    deliveries.start_runner_results(warehouse, inbox).awaitTermination()
    return warehouse[deliveries.RUNNER_RESULTS].read().drop("element_num")


def stream_load_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return delivery, byte, failure and late-file counts per feed and 15-minute window."""
    warehouse = warehouse or scratch_warehouse(spark)
    inboxes = {feed: _deliveries(spark, data_dir, feed) for feed in FEEDS}
    deliveries.start_load_monitor(warehouse, inboxes).awaitTermination()
    return warehouse[deliveries.LOAD_MONITOR].read()


def stream_participation_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join the runner and race streams and return each latest runner with its latest race."""
    warehouse = warehouse or scratch_warehouse(spark)
    races = _replay_race_versions(spark, data_dir)
    runners = _replay_runner_versions(spark, data_dir)
    versions.start_participation_fact(warehouse, races, runners).awaitTermination()
    fact_df = warehouse[versions.LIVE_FACT].read()
    return fact_df.selectExpr(
        RUNNER_KEY,
        "row_id AS runner_row_id",
        "race_row_id",
        "course_id",
        "course_date",
        "course_discipline",
        "course_statut",
        "participant_driver",
        "participant_ordre_arrivee",
    )


def stream_driver_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each driver's yearly totals, aggregated from the stream of runner versions."""
    warehouse = warehouse or scratch_warehouse(spark)
    versions.start_driver_totals(
        warehouse, _replay_runner_versions(spark, data_dir)
    ).awaitTermination()
    return warehouse[versions.DRIVER_TOTALS].read()


def stream_overdue_results(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each race's result state: on time, late, waiting or overdue."""
    warehouse = warehouse or scratch_warehouse(spark)
    versions.start_overdue_results(
        warehouse, _replay_race_versions(spark, data_dir)
    ).awaitTermination()
    return warehouse[versions.RESULT_STATES].read()


def _deliveries(spark: SparkSession, data_dir: str, feed: Feed) -> Inbox:
    path = table_path(data_dir, feed.delivery_log)
    return Inbox.replaying(spark, path, DELIVERY_SCHEMA, arrival="delivery_id")


def _replay_race_versions(spark: SparkSession, data_dir: str) -> Inbox:
    path = table_path(data_dir, "race_archive")
    return Inbox.replaying(spark, path, versions.RACE_VERSION_SCHEMA, arrival="row_id")


def _replay_runner_versions(spark: SparkSession, data_dir: str) -> Inbox:
    path = table_path(data_dir, "runner_archive")
    return Inbox.replaying(
        spark, path, versions.RUNNER_VERSION_SCHEMA, arrival="row_id"
    )
