"""Delivery log reports. Content is validated during the scan to avoid shuffling file bytes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from furlong.functions.json_text import rejection_reason
from furlong.functions.keys import day_prefix, is_json_file
from furlong.operators import loading
from furlong.operators.groups import (
    PreviousValue,
    RunningSum,
    latest,
    join_lookup,
    scan_groups,
    summarize,
)
from furlong.runtime import materialize
from furlong.sources.landing import DELIVERY_ORDER, LOCATOR, fetch_deliveries, newest

# The keys include `table_name` so that logs from several feeds can be processed in one pass.
PATH_KEY = ["table_name", "source_file"]
DELIVERY_KEY = ["table_name", "delivery_id"]


def build_load_report(deliveries: DataFrame) -> DataFrame:
    """Count the daily load's seen, attempted and failed files per table and day prefix."""
    validated = deliveries.filter(is_json_file() & day_prefix().isNotNull()).select(
        *PATH_KEY, *DELIVERY_ORDER, rejection_reason("file_bytes").alias("reason")
    )
    return summarize(
        latest(validated, PATH_KEY, DELIVERY_ORDER),
        ["table_name", day_prefix().alias("day_prefix")],
        files_seen="count(*)",
        rows_attempted="count_if(reason IS NULL)",
        failed_files="count(reason)",
    )


def find_pending_loads(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare one feed's `Landing.deliveries` with `raw` and count files by state per day prefix.

    A raw row is up to date if its hash matches the one a daily load or a backfill would produce.
    Only already loaded files with a different content hash are re-fetched and canonicalized.
    """
    validated = deliveries.filter(day_prefix().isNotNull()).select(
        "source_file",
        LOCATOR,
        *DELIVERY_ORDER,
        loading.content_fingerprint().alias("content_hash"),
        rejection_reason("file_bytes").alias("reason"),
    )
    joined = newest(validated).join(
        raw.select("source_file", "id", "file_hash"), "source_file", "left"
    )
    state_expr = """
        CASE
            WHEN reason IS NOT NULL THEN 'bad'
            WHEN id IS NULL THEN 'new'
            WHEN file_hash = content_hash THEN 'current'
        END AS state
    """
    files = materialize(
        joined.selectExpr("source_file", LOCATOR, "file_hash", state_expr)
    )
    hash_mismatches = fetch_deliveries(
        deliveries, files.filter("state IS NULL").select(LOCATOR, "file_hash")
    )
    is_unchanged = col("file_hash") == loading.canonical_fingerprint()
    compared = loading.strip_volatile_keys(hash_mismatches).select(
        "source_file", when(is_unchanged, "current").otherwise("changed").alias("state")
    )
    states = ("current", "changed", "new", "bad")
    return summarize(
        compared.union(
            files.filter("state IS NOT NULL").select("source_file", "state")
        ),
        [day_prefix().alias("day_prefix")],
        **{f"{state}_files": f"count_if(state = '{state}')" for state in states},
        needs_load="bool_or(state IN ('changed', 'new'))",
    )


def rejected_files(deliveries: DataFrame) -> DataFrame:
    """Return each rejected delivery with its reason, bytes and its path's latest valid delivery."""
    validated = deliveries.withColumn("reason", rejection_reason("file_bytes"))
    validated = materialize(loading.clear_valid_file_bytes(validated))
    latest_id_expr = f"max_by(delivery_id, struct({', '.join(DELIVERY_ORDER)}))"
    latest_by_path = summarize(
        validated,
        PATH_KEY,
        newest_delivery_id=latest_id_expr,
        last_good_delivery_id=f"{latest_id_expr} FILTER (WHERE reason IS NULL)",
    )
    rejected = validated.filter("reason IS NOT NULL").dropDuplicates(DELIVERY_KEY)
    return join_lookup(rejected, latest_by_path, PATH_KEY).selectExpr(
        *DELIVERY_KEY,
        "source_file",
        "reason",
        "bigint(length(file_bytes)) AS size_bytes",
        "delivery_id = newest_delivery_id AS is_newest",
        "last_good_delivery_id",
        "file_bytes",
    )


def classify_delivery_changes(deliveries: DataFrame) -> DataFrame:
    """Classify each valid delivery as first, identical, cosmetic or changed.

    A cosmetic change affects only volatile keys or formatting.
    """
    hashed = loading.strip_volatile_keys(deliveries).select(
        *PATH_KEY,
        *DELIVERY_ORDER,
        loading.content_fingerprint().alias("content_hash"),
        loading.canonical_fingerprint().alias("fingerprint"),
    )
    valid_deliveries = materialize(hashed.distinct()).filter("fingerprint IS NOT NULL")
    return scan_groups(
        valid_deliveries,
        PATH_KEY,
        DELIVERY_ORDER,
        {"before": PreviousValue("struct(content_hash, fingerprint)")},
        {
            "version_num": RunningSum(
                "int(fingerprint IS DISTINCT FROM before.fingerprint)"
            )
        },
    ).selectExpr(
        *DELIVERY_KEY,
        "source_file",
        "content_hash",
        "fingerprint",
        """
        CASE
            WHEN before IS NULL THEN 'first'
            WHEN content_hash = before.content_hash THEN 'identical'
            WHEN fingerprint = before.fingerprint THEN 'cosmetic'
            ELSE 'changed'
        END AS change_kind
        """,
        "version_num",
    )
