"""The landing zone for fetched JSON files.

A landing zone stores each feed in one of two formats, which produce the same rows when read:

* raw files, at any depth under `course/` and `participant/`;
* a Parquet log of every delivery, `programme_files.parquet` and `runner_files.parquet`. Prefer
  this format at scale, as it avoids listing and opening millions of small files.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, md5

from furlong.functions.canonical import VOLATILE_KEYS
from furlong.functions.keys import day_prefix, is_json_file
from furlong.operators.groups import latest
from furlong.operators.merging import filter_to_range
from furlong.runtime import broadcast_if_small, empty_dataframe
from furlong.sources.catalog import Feed
from furlong.sources.files import Folder

DELIVERY_SCHEMA = (
    "delivery_id BIGINT, source_file STRING, fetched_at TIMESTAMP, file_bytes BINARY"
)
DELIVERY_ORDER = ("fetched_at", "delivery_id")

# Uniquely identifies a stored row, even among duplicates, so its payload can be fetched later.
LOCATOR = "locator"


@dataclass(frozen=True)
class Landing:
    """A landing zone. Scans return the latest delivery per file path, in `DELIVERY_SCHEMA`.

    `volatile_keys` are the top-level JSON keys whose values the source regenerates on every fetch.
    """

    spark: SparkSession
    location: str
    volatile_keys: tuple[str, ...] = VOLATILE_KEYS

    def scan_day_files(self, feed: Feed, days: Collection[date]) -> DataFrame:
        """Return the latest delivery of each `YYYYMMDD_*.json` file for the given `days`."""
        prefixes = [day.isoformat().replace("-", "") for day in days]
        delivery_log = self._log(feed)
        if delivery_log is None:
            return self._files(feed, "{" + ",".join(prefixes) + "}_*.json")
        day_filter = day_prefix().isin(prefixes)
        return newest(
            filter_to_range(delivery_log, day_filter, "delivery_id").filter(
                day_filter & is_json_file()
            )
        )

    def scan_all_files(self, feed: Feed) -> DataFrame:
        """Return the latest delivery of each `*.json` file, with or without a date prefix."""
        return newest(self.deliveries(feed)).drop(LOCATOR)

    def deliveries(self, feed: Feed) -> DataFrame:
        """Return all `*.json` deliveries without deduplicating, adding a `LOCATOR` column."""
        delivery_log = self._log(feed)
        if delivery_log is None:
            return self._files(feed, "*.json").withColumn(LOCATOR, md5("source_file"))
        row_location = concat_ws("#", "_metadata.file_path", "_metadata.row_index")
        return delivery_log.withColumn(LOCATOR, md5(row_location)).filter(
            is_json_file()
        )

    def _log(self, feed: Feed) -> DataFrame | None:
        path = f"{self.location}/{feed.delivery_log}.parquet"
        if not Folder(self.spark, path).exists():
            return None
        return self.spark.read.schema(DELIVERY_SCHEMA).parquet(path)

    def _files(self, feed: Feed, name_glob: str) -> DataFrame:
        feed_dir = Folder(self.spark, f"{self.location}/{feed.subject}")
        if not feed_dir.exists():
            return empty_dataframe(self.spark, DELIVERY_SCHEMA)
        return _read_files(self.spark, feed_dir.location, name_glob)


def newest(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file path."""
    return latest(deliveries, ["source_file"], DELIVERY_ORDER)


def fetch_deliveries(deliveries: DataFrame, selected_rows: DataFrame) -> DataFrame:
    """Inner join `deliveries` to `selected_rows` on `LOCATOR`, keeping the columns of both.

    Payloads are shuffled once, or not at all if `selected_rows` is small enough to broadcast.
    """
    return deliveries.join(broadcast_if_small(selected_rows, row_bytes=160), LOCATOR)


def _read_files(spark: SparkSession, directory: str, name_glob: str) -> DataFrame:
    """Read one row per file. The scan skips empty files, so they are added from Spark's listing."""
    scan = spark.read.load(
        directory, "binaryFile", recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    listed_files = _list_input_files(scan)
    files = scan.withColumn("uri", col("_metadata.file_path"))
    path = expr("regexp_replace(url_decode(replace(uri, '+', '%2B')), '^file:/+', '/')")
    files = files.withColumn("source_file", path)
    listed_files = listed_files.withColumn("source_file", path)
    empty_files = listed_files.join(files, "source_file", "left_anti").withColumn(
        "content", lit(b"")
    )
    return files.unionByName(empty_files, allowMissingColumns=True).selectExpr(
        "xxhash64(source_file, modificationTime) AS delivery_id",
        "source_file",
        "modificationTime AS fetched_at",
        "content AS file_bytes",
    )


def _list_input_files(scan: DataFrame) -> DataFrame:
    """Return the `uri` of each file in the scan's file index, keeping the listing in the JVM."""
    spark = scan.sparkSession
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan._jdf.inputFiles())
        .toList()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("uri")
