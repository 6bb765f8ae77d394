"""Write, normalise and read web archives (WARC files).

An archive gzipped as a single stream is compact but not splittable: one task must read it from the
start. `normalise_archives` decompresses it once and rewrites each record as its own gzip member,
with a sidecar index of offsets. `read_archives` can then read any part of any file in parallel.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from furlong.llm import warc_format
from furlong.llm.storage import open_file, publishing, stage
from furlong.llm.workers import ARROW_BATCH_BYTES, prepare_workers, iter_rows
from furlong.operators.groups import join_lookup, summarize
from furlong.runtime import broadcast_if_small
from furlong.sources.files import Folder

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**30
READ_SPLIT_BYTES = 8 * 2**20

_ARCHIVE_SCHEMA = pa.schema({"archive": pa.string(), "n_records": pa.int64()})
_REPORT_SCHEMA = pa.schema(
    [("source", pa.string()), *_ARCHIVE_SCHEMA, ("error", pa.string())]
)
_INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    level: int = 1,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new folder.

    Each archive is one gzip stream of about `archive_bytes` before compression. Identical payloads
    of at least 100 bytes are deduplicated: the lowest `page_id` becomes the response record and the
    others become revisit records. Rows that share that id are responses too, and a null id is never
    referenced. Null html becomes an empty payload. Whitespace and control characters in URLs are
    percent-encoded. Other columns are ignored. Returns each `archive` with its `n_records`; empty
    input produces no archives.
    """
    prepare_workers(pages.sparkSession)
    folder = Folder(pages.sparkSession, location).create()
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("digest"),
    )
    candidates = records.where(col("payload_bytes") >= MIN_REVISIT_BYTES)
    duplicates = summarize(
        candidates, ["digest"], first="min(page_id)", n="count(*)"
    ).where("n > 1")
    originals = broadcast_if_small(
        stage(duplicates.select("digest", "first").dropna()), row_bytes=128
    )
    original_id = expr("if(first <=> page_id, NULL, first)")
    records = records.join(originals, "digest", "left").withColumn(
        "original", original_id
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(_write_streams, folder, date, level, archive_bytes)
    # Sort deterministically so that a retried task writes identical files.
    sorted_records = records.sortWithinPartitions("page_id", "digest", "url")
    return stage(sorted_records.mapInArrow(write, from_arrow_schema(_ARCHIVE_SCHEMA)))


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 3
) -> DataFrame:
    """Rewrite each `.warc.gz` under `source` to a new folder `target`, one gzip member per record.

    Source files may have any member boundaries. Record bytes and order are preserved. Each archive
    gets a `<name>.idx` sidecar with one JSON line per record. For a corrupt file, complete records
    before the corruption are kept. Returns `source`, `archive`, `n_records` and any `error`.
    """
    prepare_workers(spark)
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.warc.gz"}
    files = spark.read.format("binaryFile").options(**options).load(source)
    normalise = partial(_normalise_files, Folder(spark, target).create(), level)
    paths = files.select(col("_metadata.file_path").alias("uri"))
    return stage(paths.mapInArrow(normalise, from_arrow_schema(_REPORT_SCHEMA)))


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read a folder's sidecar indexes: `archive`, `offset`, `length`, `record_type` and `url`."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        location, pathGlobFilter="*.idx", mode="FAILFAST"
    )


def read_archives(
    spark: SparkSession, location: str, index: DataFrame | None = None
) -> DataFrame:
    """Read records from normalised archives, optionally limited to a subset of `read_index` rows.

    `payload` is the HTTP message body, or the whole content block for other records. It is null for
    revisit records, whose `payload_bytes` and `payload_digest` come from their headers.
    """
    prepare_workers(spark)
    index = read_index(spark, location) if index is None else index
    byte_ranges = index.select("archive", "offset", "length")
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism,
        (byte_ranges.agg(F.sum("length")).first()[0] or 0) // (4 * READ_SPLIT_BYTES),
    )
    splits = byte_ranges.repartition(
        n_partitions, "archive", expr(f"offset DIV {READ_SPLIT_BYTES}")
    )
    read = partial(_read_members, Folder(spark, location).uri())
    sorted_splits = splits.sortWithinPartitions("archive", "offset")
    return sorted_splits.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add `refers_to`: the `page_id` of the response that a revisit references, otherwise null.

    The records are materialized once and scanned twice, so drop `payload` first unless you need it.
    """
    records = stage(records.drop("refers_to"))
    responses = records.where("record_type = 'response' AND record_id IS NOT NULL")
    join_key = col("record_id").alias("refers_to_record")
    page_lookup = summarize(responses, [join_key], refers_to="min(page_id)")
    has_reference = col("refers_to_record").isNotNull()
    resolved = join_lookup(
        records.where(has_reference), page_lookup, ["refers_to_record"]
    )
    return resolved.unionByName(records.where(~has_reference), allowMissingColumns=True)


def _write_streams(
    folder: str,
    date: str,
    level: int,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (warc_format.build_page_record(page, date) for page in iter_rows(batches))
    for file_number, first_record in enumerate(records):
        name = f"pages-{TaskContext.get().partitionId():06d}-{file_number:03d}.warc.gz"
        compressor = warc_format.create_gzip_compressor(level)
        size = 0
        with publishing(f"{folder}/{name}") as file:
            for n_records, record in enumerate(chain([first_record], records), 1):
                file.write(compressor.compress(record))
                if (size := size + len(record)) >= archive_bytes:
                    break
            file.write(compressor.flush())
        yield pa.record_batch([[name], [n_records]], schema=_ARCHIVE_SCHEMA)


def _normalise_files(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in iter_rows(batches):
        yield pa.RecordBatch.from_pylist(
            [_normalise_archive(unquote(file["uri"]), folder, level)], _REPORT_SCHEMA
        )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    # File names can collide across folders, so the output name includes a hash of the full path.
    stem = source.rpartition("/")[2].removesuffix(".warc.gz")
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {"source": source, "archive": name, "n_records": 0}
    offset = 0
    with (
        open_file(source) as source_file,
        publishing(f"{folder}/{name}.idx") as index,
        publishing(f"{folder}/{name}") as archive,
    ):
        try:
            for header, member in warc_format.compress_records(
                gzip.open(source_file), level
            ):
                byte_range = {"archive": name, "offset": offset, "length": len(member)}
                metadata = {
                    "record_type": header.get("WARC-Type"),
                    "url": _get_target_url(header),
                }
                index.write(json.dumps(byte_range | metadata).encode() + b"\n")
                offset += archive.write(member)
                report["n_records"] += 1
        except (
            warc_format.MalformedWarcError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as error:
            report["error"] = str(error)
    return report


def _read_members(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    for name, byte_ranges in groupby(
        iter_rows(batches), key=lambda row: row["archive"]
    ):
        with io.BufferedReader(open_file(f"{folder}/{name}"), 2**20) as archive:
            for byte_range in byte_ranges:
                archive.seek(byte_range["offset"])
                records.append(_parse_member(archive.read(byte_range["length"])))
                batch_bytes += byte_range["length"] + len(records[-1]["payload"] or b"")
                if batch_bytes >= ARROW_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, batch_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_member(member: bytes) -> dict:
    header, http_header, payload = warc_format.parse_member(member)
    is_revisit = header.get("WARC-Type") == "revisit"
    declared_digest = (header.get("WARC-Payload-Digest") or "").removeprefix(
        "sha256:"
    ) or None
    return {
        "record_id": header.get("WARC-Record-ID"),
        "record_type": header.get("WARC-Type"),
        "page_id": header.number(warc_format.PAGE_ID_FIELD),
        "url": _get_target_url(header),
        "date": header.get("WARC-Date"),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            http_header.number("Content-Length") if is_revisit else len(payload)
        ),
        "payload_digest": (
            declared_digest if is_revisit else hashlib.sha256(payload).hexdigest()
        ),
        "refers_to_record": header.get("WARC-Refers-To"),
    }


def _get_target_url(header: warc_format.Header) -> str | None:
    url = header.get("WARC-Target-URI")
    return None if url == warc_format.NO_TARGET else url
