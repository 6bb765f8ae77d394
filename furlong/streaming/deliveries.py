"""Streaming jobs for file deliveries, which may be late, duplicated or malformed."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from furlong.functions.canonical import VOLATILE_KEYS
from furlong.functions.dates import utc_date
from furlong.functions.json_text import rejection_reason
from furlong.functions.keys import RACE_KEY, RUNNER_KEY, is_json_file
from furlong.operators import loading
from furlong.operators.cleaning import horse_id, add_outcome_flags
from furlong.operators.groups import summarize
from furlong.operators.merging import union_all
from furlong.operators.staging import flatten_runners
from furlong.plans.ingest import reserve_ids
from furlong.runtime import concurrently, materialize
from furlong.sources.catalog import (
    RUNNER_LISTS,
    Feed,
    day_partitioned_spec,
    file_keyed_spec,
)
from furlong.sources.landing import DELIVERY_ORDER, DELIVERY_SCHEMA
from furlong.sources.manifest import Slice
from furlong.sources.warehouse import Table, TableSpec, Warehouse
from furlong.streaming.batches import Inbox, keep_latest, start_job

RUNNER_RESULTS = day_partitioned_spec("live_runner_results", RUNNER_KEY)
REJECTED_LISTS = file_keyed_spec(
    "quarantine_live_runner_lists", RUNNER_LISTS.subject, "delivery_id"
)
REJECTED_RESULTS = day_partitioned_spec(
    "quarantine_live_runners", RUNNER_KEY, "delivery_id", "element_num"
)

MONITOR_SECONDS = 15 * 60
LATE_AFTER_DAYS = 2


def _interval_bucketed_spec(name: str, key: str, timestamp_col: str) -> TableSpec:
    """Build a table spec in which rows from the same monitoring window share a bucket."""
    bucket_expr = f"floor(unix_seconds({timestamp_col}) / {MONITOR_SECONDS})"
    return TableSpec(
        name, ("table_name", key), partial(utc_date, timestamp_col), bucket_expr
    )


SEEN_DELIVERIES = _interval_bucketed_spec(
    "live_deliveries", "delivery_id", "fetched_at"
)
LOAD_MONITOR = _interval_bucketed_spec(
    "live_load_monitor", "interval_start", "interval_start"
)


def accepted_deliveries_spec(feed: Feed) -> TableSpec:
    """Return the spec for the ledger of loaded deliveries, which prevents double counting."""
    return file_keyed_spec(
        f"live_{feed.subject}_deliveries", feed.subject, "delivery_id"
    )


def summarize_path_history(accepted: DataFrame) -> DataFrame:
    """Return the latest `delivery_id` and the raw table's audit columns for each ledger path."""
    return summarize(
        accepted,
        ["source_file"],
        delivery_id=f"max_by(delivery_id, struct({', '.join(DELIVERY_ORDER)}))",
        ingested_at="min(fetched_at)",
        updated_at="max(fetched_at)",
        import_count="int(count(*))",
    )


def start_raw_upsert(
    warehouse: Warehouse,
    feed: Feed,
    inbox: Inbox,
    interval: str | None = None,
    volatile_keys: tuple[str, ...] = VOLATILE_KEYS,
) -> StreamingQuery:
    """Upsert deliveries into a feed's raw table, as an alternative to the daily load.

    Each path keeps its latest valid delivery. Invalid or older, late-arriving ones never replace it.
    """
    raw_table = warehouse[feed.raw]
    ledger = warehouse[accepted_deliveries_spec(feed)]

    def upsert(valid_df: DataFrame, accepted: DataFrame, batch_slice: Slice) -> None:
        existing = raw_table.read(batch_slice, default_schema=loading.RAW_SCHEMA)
        last_id, id_marks = reserve_ids(raw_table, valid_df.count())
        document_expr = "struct(file_hash, json_data)"
        existing_docs = existing.selectExpr("source_file", f"{document_expr} AS kept")
        incoming_docs = valid_df.selectExpr(
            "delivery_id", f"{document_expr} AS delivered"
        )
        existing_ids = existing.select("source_file", "id")
        path_history = summarize_path_history(accepted).join(
            existing_ids, "source_file", "left"
        )
        upserts = (
            loading.assign_missing_ids(path_history, last_id)
            .join(incoming_docs.dropDuplicates(["delivery_id"]), "delivery_id", "left")
            .join(existing_docs, "source_file", "left")
            .selectExpr("*", "coalesce(delivered, kept) AS document")
            .select("*", "document.*")
            .select(loading.RAW_COLUMNS)
        )
        unchanged = existing.join(accepted, "source_file", "left_anti")
        raw_table.replace_days(
            upserts.unionByName(unchanged), batch_slice, marks=id_marks
        )

    def apply_batch(files: DataFrame, _: int) -> None:
        batch_slice = raw_table.slice_of(files)
        valid_df = files.filter("reason IS NULL")
        entries = valid_df.select("source_file", *DELIVERY_ORDER)
        accepted = (
            ledger.read(batch_slice, default_schema=entries.schema)
            .union(entries)
            .distinct()
        )
        concurrently(
            warehouse.spark,
            partial(upsert, valid_df, accepted, batch_slice),
            partial(ledger.replace_days, accepted, batch_slice),
            partial(_quarantine_files, warehouse[feed.rejected_files], files),
        )

    files = loading.parse_documents(
        inbox.stream(warehouse.spark, DELIVERY_SCHEMA), volatile_keys
    )
    files = loading.clear_valid_file_bytes(_flag_invalid_file_names(files))
    return start_job(warehouse, f"upsert_{feed.raw.name}", files, apply_batch, interval)


def start_runner_results(
    warehouse: Warehouse, inbox: Inbox, interval: str | None = None
) -> StreamingQuery:
    """Flatten incoming runner lists and upsert the latest row for each runner.

    Runners missing from a newer file are retained, and a late race card never overwrites a result.
    """
    results = warehouse[RUNNER_RESULTS]
    key_columns = ("course_date", "reunion_num", "course_num_ordre", "participant_num")
    has_incomplete_key = " OR ".join(f"{column} IS NULL" for column in key_columns)
    columns = [
        RUNNER_KEY,
        RACE_KEY,
        "delivery_id",
        "fetched_at",
        "horse_id",
        "participant_driver",
        "participant_entraineur",
        "participant_statut",
        "participant_ordre_arrivee",
        "is_gagnant",
        "element_num",
    ]

    def merge_runners(files: DataFrame) -> None:
        documents = files.filter("reason IS NULL").selectExpr(
            "source_file", *DELIVERY_ORDER, "string(file_bytes) AS json_data"
        )
        runners = add_outcome_flags(flatten_runners(documents, with_json=False))
        runners = materialize(
            runners.withColumn("horse_id", horse_id()).selectExpr(
                *columns,
                "source_file",
                "misfits",
                f"""
                CASE
                    WHEN fits IS NULL THEN 'unparsed_document'
                    WHEN NOT fits THEN 'misfit'
                    WHEN {has_incomplete_key} THEN 'incomplete_key'
                END AS reason
                """,
            )
        )
        valid_df = runners.filter("reason IS NULL").select(columns)
        rejected_df = runners.filter("reason IS NOT NULL").dropDuplicates(
            REJECTED_RESULTS.key
        )
        merge_latest = keep_latest([RUNNER_KEY], [*DELIVERY_ORDER, "element_num"])
        batch_slice = results.slice_of(runners)
        concurrently(
            warehouse.spark,
            partial(results.merge, valid_df, batch_slice, combine=merge_latest),
            partial(warehouse[REJECTED_RESULTS].merge, rejected_df, batch_slice),
        )

    def apply_batch(files: DataFrame, _: int) -> None:
        concurrently(
            warehouse.spark,
            partial(merge_runners, files),
            partial(_quarantine_files, warehouse[REJECTED_LISTS], files),
        )

    files = inbox.stream(warehouse.spark, DELIVERY_SCHEMA)
    files = _flag_invalid_file_names(
        files.withColumn("reason", rejection_reason("file_bytes"))
    )
    return start_job(warehouse, RUNNER_RESULTS.name, files, apply_batch, interval)


def start_load_monitor(
    warehouse: Warehouse, inboxes: Mapping[Feed, Inbox], interval: str | None = None
) -> StreamingQuery:
    """Aggregate each feed's volume, failures and late files over 15-minute windows."""
    ledger = warehouse[SEEN_DELIVERIES]

    def read_delivery_metrics(feed: Feed, inbox: Inbox) -> DataFrame:
        delay_days = datediff(utc_date("fetched_at"), feed.raw.day())
        return inbox.stream(warehouse.spark, DELIVERY_SCHEMA).select(
            lit(feed.delivery_log).alias("table_name"),
            *DELIVERY_ORDER,
            expr("coalesce(length(file_bytes), 0) AS size_bytes"),
            rejection_reason("file_bytes").alias("reason"),
            (delay_days >= LATE_AFTER_DAYS).alias("is_late"),
        )

    def apply_batch(batch: DataFrame, _: int) -> None:
        batch_slice = ledger.slice_of(batch)
        deliveries = (
            ledger.read(batch_slice, default_schema=batch.schema)
            .union(batch)
            .distinct()
        )
        window_start = window("fetched_at", f"{MONITOR_SECONDS} seconds")["start"]
        window_metrics = summarize(
            deliveries.withColumn("interval_start", window_start),
            LOAD_MONITOR.key,
            deliveries="count(*)",
            total_bytes="sum(size_bytes)",
            failed="count(reason)",
            late="count_if(is_late)",
        )
        concurrently(
            warehouse.spark,
            partial(ledger.replace_days, deliveries, batch_slice),
            partial(warehouse[LOAD_MONITOR].replace_days, window_metrics, batch_slice),
        )

    stream = union_all(
        read_delivery_metrics(feed, inbox) for feed, inbox in inboxes.items()
    )
    return start_job(warehouse, LOAD_MONITOR.name, stream, apply_batch, interval)


def _flag_invalid_file_names(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "reason", when(is_json_file(), col("reason")).otherwise("bad_name")
    )


def _quarantine_files(quarantine: Table, files: DataFrame) -> None:
    rejected_df = files.filter("reason IS NOT NULL").select(
        loading.REJECTED_FILE_COLUMNS
    )
    quarantine.merge(rejected_df.dropDuplicates(["delivery_id"]))
