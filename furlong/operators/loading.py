"""Transformations for ingesting source files into the raw tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, coalesce, expr, lit, row_number, sha2

from furlong.functions.canonical import VOLATILE_KEYS, canonicalize_json
from furlong.functions.json_text import NOT_OBJECT, rejection_reason
from furlong.operators.groups import top_n_per_group
from furlong.runtime import set_default_conf

RAW_SCHEMA = """
    id BIGINT, source_file STRING, file_hash STRING, json_data STRING,
    ingested_at TIMESTAMP, updated_at TIMESTAMP, import_count INT
"""
RAW_COLUMNS = [column.split()[0] for column in RAW_SCHEMA.split(",")]
REJECTED_FILE_COLUMNS = [
    "source_file",
    "delivery_id",
    "fetched_at",
    "reason",
    "file_bytes",
]

# New IDs come from this many interleaved sequences, to avoid numbering all rows in a single task.
ID_BUCKETS = 4096

# A Python worker holds several copies of each document batch. Spark's default limit is 64 MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def strip_volatile_keys(
    files: DataFrame, keys: tuple[str, ...] = VOLATILE_KEYS
) -> DataFrame:
    """Add `json_data`, the file's canonical JSON object with the top-level `keys` removed."""
    set_default_conf(files.sparkSession, BATCH_BYTES_SETTING, BATCH_BYTES)
    return files.withColumn("json_data", canonicalize_json("file_bytes", keys))


def canonical_fingerprint() -> Column:
    """Return the SHA-256 of canonical `json_data`, which changes only when the content does."""
    return sha2("json_data", 256)


def content_fingerprint() -> Column:
    """Return the SHA-256 of the raw file bytes."""
    return sha2("file_bytes", 256)


def parse_documents(
    files: DataFrame, keys: tuple[str, ...] = VOLATILE_KEYS
) -> DataFrame:
    """Parse files for the daily load into canonical JSON, removing volatile `keys`.

    Adds `json_data`, `file_hash` and a rejection `reason`. Only JSON objects are accepted, and an
    invalid file never fails the batch.
    """
    reason = rejection_reason("file_bytes", canonical="json_data")
    return strip_volatile_keys(files, keys).withColumns(
        {"file_hash": canonical_fingerprint(), "reason": reason}
    )


def parse_verbatim(files: DataFrame) -> DataFrame:
    """Parse files for a backfill, accepting any JSON value and preserving its original text.

    Adds the same columns as `parse_documents`.
    """
    return (
        files.withColumn("reason", rejection_reason("file_bytes"))
        .withColumn("reason", expr(f"if(reason = '{NOT_OBJECT}', NULL, reason)"))
        .withColumn("json_data", expr("if(reason IS NULL, string(file_bytes), NULL)"))
        .withColumn("file_hash", content_fingerprint())
    )


def clear_valid_file_bytes(files: DataFrame) -> DataFrame:
    """Set `file_bytes` to null for valid files, since only quarantined files still need them."""
    return files.withColumn("file_bytes", expr("if(reason IS NULL, NULL, file_bytes)"))


def assign_missing_ids(paths: DataFrame, last_id: int) -> DataFrame:
    """Assign an ID above `last_id` to each distinct `source_file` whose `id` is null.

    For n new paths, IDs never exceed `last_id + n * ID_BUCKETS`. Assignment is deterministic
    across task retries.
    """
    bucket = expr(f"pmod(xxhash64(source_file), {ID_BUCKETS})")
    window = Window.partitionBy(bucket).orderBy(asc_nulls_first("id"), "source_file")
    row_index = row_number().over(window).cast("long") - 1
    return paths.withColumn(
        "id", coalesce("id", row_index * ID_BUCKETS + bucket + (last_id + 1))
    )


def upsert_raw(
    existing: DataFrame, documents: DataFrame, now: datetime, last_id: int
) -> DataFrame:
    """Return the `existing` raw rows after upserting `documents`, which has one row per path.

    A matched path keeps its `id` and `ingested_at`. Its `import_count` is incremented even if the
    content is unchanged.
    """
    existing_audit = existing.select("source_file", "id", "ingested_at", "import_count")
    audit = (
        documents.select("source_file")
        .join(existing_audit, "source_file", "left")
        .withColumn("import_count", expr("if(id IS NULL, 1, import_count + 1)"))
        .withColumn("ingested_at", coalesce("ingested_at", lit(now)))
    )
    unchanged = existing.join(documents, "source_file", "left_anti")
    upserted = documents.join(assign_missing_ids(audit, last_id), "source_file")
    return (
        upserted.withColumn("updated_at", lit(now))
        .select(RAW_COLUMNS)
        .unionByName(unchanged)
    )


def select_new_files(existing: DataFrame, files: DataFrame, last_id: int) -> DataFrame:
    """Select files whose path and hash are both new, and assign each a new `id`.

    Files are deduplicated by hash, keeping the first path in sort order. Only paths and hashes are
    compared, so omit the content from `files`.
    """
    new_paths = files.join(existing.select("source_file"), "source_file", "left_anti")
    deduped = top_n_per_group(
        new_paths, ["file_hash"], ["source_file"], 1, "copy_num"
    ).drop("copy_num")
    new_files = deduped.join(
        existing.select("file_hash").distinct(), "file_hash", "left_anti"
    )
    return assign_missing_ids(new_files.selectExpr("*", "bigint(NULL) AS id"), last_id)


def build_new_raw_rows(new_files: DataFrame, now: datetime) -> DataFrame:
    """Build the raw rows to append from `select_new_files` output joined with `file_bytes`."""
    audit = {"ingested_at": lit(now), "updated_at": lit(now), "import_count": lit(1)}
    content = {
        "json_data": expr("string(file_bytes)"),
        "file_hash": content_fingerprint(),
    }
    return new_files.withColumns(audit | content).select(RAW_COLUMNS)
