"""Versioned Parquet tables with atomic commits.

A write puts new files into a new directory and then publishes a small, versioned manifest. Readers
use the latest manifest, so they never see a partial write, a failed job leaves the previous version
intact, and a merge can read the table that it replaces. A merge reads and writes only the
partitions affected by its batch. A small batch splits a monthly partition into days, and a daily
one into buckets. Files are never deleted or overwritten. Each table supports one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, collect_set, expr, lit, struct, unix_date
from pyspark.sql.types import StructType

from furlong.functions.dates import Days
from furlong.operators.merging import incremental_merge, require_schema
from furlong.runtime import PARQUET_OPTIONS, empty_dataframe, set_default_conf
from furlong.sources import manifest
from furlong.sources.files import Folder
from furlong.sources.manifest import (
    BUCKET,
    BUCKETS,
    DAY,
    WRITE,
    Manifest,
    Partition,
    Slice,
)

# By default, Spark starts one task per directory when listing files.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_IS_OUT_OF_RANGE = "_is_stray"
_EMPTY_SLICE = Slice.of([])


@dataclass(frozen=True)
class TableSpec:
    """A table's name, merge key, partition day expression and SQL expression for hash bucketing.

    Rows with the same key must have the same day and bucket, so a merge can prune other partitions.
    Set `is_log` if each write contains a single day.
    """

    name: str
    key: tuple[str, ...] = ()
    day: Callable[[], Column] | None = None
    bucket_by: str | None = None
    is_log: bool = False

    def cell(self) -> tuple[Column, Column]:
        """Return the column expressions for a row's day and bucket."""
        bucket = (
            f"int(pmod(xxhash64({self.bucket_by}), {BUCKETS}))"
            if self.bucket_by
            else "0"
        )
        return self.day() if self.day else expr("date(NULL)"), expr(bucket)


class Table:
    """A warehouse table, created on first write.

    Methods that take `days` also accept a `Slice` to select specific buckets. `expected_days` skips
    the scan that sizes a write's partitions; a wrong estimate affects the layout, never the data.
    """

    def __init__(self, warehouse: "Warehouse", spec: TableSpec):
        self.spec = spec
        self._warehouse = warehouse
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/{spec.name}")
        self._data = f"{self._folder.location}/data"

    def version(self) -> int:
        """Return the number of commits, using binary search to avoid listing the manifests."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._folder.exists(_manifest_name(1))

    def mark(self, name: str) -> Any:
        """Return the JSON metadata value last committed under `name`, or None."""
        return self._manifest().marks.get(name)

    def slice_of(self, rows: DataFrame) -> Slice:
        """Collect the distinct days and buckets of `rows`. The date range bounds the result size."""
        day, bucket = self.spec.cell()
        days, buckets = rows.agg(collect_set(struct(day)), collect_set(bucket)).first()
        return Slice(frozenset(day for (day,) in days), frozenset(buckets))

    def read(
        self,
        days: Days | Slice | None = None,
        *,
        default_schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to `days`. Later writes don't affect it.

        If the table doesn't exist, return an empty DataFrame with `default_schema`, or raise
        `FileNotFoundError` if no schema is given.
        """
        current = self._manifest()
        if current.version:
            return self._scan(current, None if days is None else Slice.of(days))
        if default_schema is None:
            raise FileNotFoundError(f"There is no table at {self._folder.location}.")
        return empty_dataframe(self._warehouse.spark, default_schema)

    def full_refresh(
        self,
        rows: DataFrame,
        *,
        marks: dict | None = None,
        expected_days: Days | None = None,
    ) -> DataFrame:
        """Overwrite the table, including its schema, and return the written rows."""
        previous = self._manifest()
        truncated = Manifest(previous.version, marks=previous.marks)
        return self._scan(
            self._commit(truncated, rows, marks, self._extent(rows, expected_days))
        )

    def append(
        self,
        rows: DataFrame,
        *,
        marks: dict | None = None,
        expected_days: Days | None = None,
    ) -> DataFrame:
        """Append rows without modifying existing data, and return the written rows."""
        extent = self._extent(rows, expected_days)
        return self._scan(self._commit(self._manifest(), rows, marks, extent))

    def merge(
        self,
        batch: DataFrame,
        days: Days | Slice | None = None,
        *,
        combine: MergeFunction | None = None,
        marks: dict | None = None,
    ) -> None:
        """Upsert `batch` into the table by merge key.

        `combine(existing, batch)` overrides the merge logic. Passing the batch's `days` skips the
        scan that computes them. A batch is rejected if it has rows outside those days, or if its
        columns or types differ from the table schema.
        """
        current = self._manifest()
        bounds = None if days is None else Slice.of(days)
        if current.version:
            require_schema(batch, StructType.fromJson(current.schema), self.spec.name)
            # A key containing a null never matches, so its row is inserted without reading its day.
            scope = bounds or self.slice_of(
                batch if combine else batch.dropna(subset=self.spec.key)
            )
            if not scope.days and not marks and batch.isEmpty():
                return
            existing = self._scan(current, scope)
        else:
            existing = batch.limit(0)
            scope = self._extent(batch, bounds)
        if combine:
            merged = combine(existing, batch)
        else:
            merged = incremental_merge(existing, batch, self.spec.key)
        self._commit(current, merged, marks, scope, replaced=scope, within=bounds)

    def update(
        self, rows: DataFrame, days: Days | None, *, marks: dict | None = None
    ) -> None:
        """Upsert the rows for `days`, or overwrite the table if `days` is None."""
        if days is None:
            self.full_refresh(rows, marks=marks)
        else:
            self.merge(rows, days, marks=marks)

    def replace_days(
        self, rows: DataFrame, days: Days | Slice | None, *, marks: dict | None = None
    ) -> None:
        """Overwrite `days` with `rows`, or the whole table if `days` is None.

        Overwriting days with their own rows compacts the small files left by streaming writes.
        """
        if days is None:
            self.full_refresh(rows, marks=marks)
        else:
            self.merge(rows, days, combine=lambda _, batch: batch, marks=marks)

    def unused_folders(self) -> list[str]:
        """List directories used only by earlier versions or failed writes, for retention cleanup.

        Call this only when no write is in progress, as an uncommitted write looks like a failed one.
        """
        referenced = {partition.folder for partition in self._manifest().partitions}
        folders = Folder(self._warehouse.spark, self._data).matches(
            f"{WRITE}=*/{DAY}=*/{BUCKET}=*"
        )
        return [f"{self._data}/{name}" for name in folders if name not in referenced]

    def _manifest(self) -> Manifest:
        if not (version := self.version()):
            return Manifest()
        return Manifest.from_json(self._folder.read_text(_manifest_name(version)))

    def _scan(self, snapshot: Manifest, scope: Slice | None = None) -> DataFrame:
        # Prune partitions here, because Spark lists every input directory before it prunes.
        partitions = [p for p in snapshot.partitions if not scope or p.overlaps(scope)]
        if not partitions:
            return empty_dataframe(
                self._warehouse.spark, StructType.fromJson(snapshot.schema)
            )
        rows = self._read_folders(snapshot, partitions)
        if scope and any(partition.straddles(scope) for partition in partitions):
            rows = self._with_cells(rows)
        return (rows.filter(scope.condition()) if scope else rows).drop(DAY, BUCKET)

    def _read_folders(
        self, snapshot: Manifest, partitions: Sequence[Partition]
    ) -> DataFrame:
        spark = self._warehouse.spark
        schema = StructType.fromJson(snapshot.schema)
        set_default_conf(
            spark, LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism
        )
        full_schema = (
            schema.add(WRITE, "string").add(DAY, "integer").add(BUCKET, "integer")
        )
        paths = [f"{self._data}/{partition.folder}" for partition in partitions]
        return (
            spark.read.schema(full_schema)
            .option("basePath", self._data)
            .parquet(*paths)
            .drop(WRITE)
        )

    def _with_cells(self, rows: DataFrame) -> DataFrame:
        """Set the partition columns to each row's exact day and bucket."""
        day, bucket = self.spec.cell()
        day_number = coalesce(unix_date(day) + manifest.EPOCH, lit(0))
        return rows.withColumns({DAY: day_number, BUCKET: bucket})

    def _extent(self, rows: DataFrame, expected_days: Days | Slice | None) -> Slice:
        """Estimate the slice that `rows` cover. Used only for partition sizing, which logs skip."""
        if expected_days is not None:
            return Slice.of(expected_days)
        return (
            self.slice_of(rows)
            if self.spec.day and not self.spec.is_log
            else _EMPTY_SLICE
        )

    def _write_partitions(self, df: DataFrame) -> tuple[Partition, ...]:
        """Write partitioned data to a new directory, then raise if any row was out of range."""
        write_id = uuid.uuid4().hex
        metrics = Observation()
        partition_values = expr(f"collect_set(array({DAY}, {BUCKET})) AS folders")
        out_of_range = expr(f"count_if({_IS_OUT_OF_RANGE}) AS strays")
        # Rebalance to write one file per small partition and split large partitions across tasks.
        df = df.hint("rebalance", DAY, BUCKET).observe(
            metrics, partition_values, out_of_range
        )
        writer = (
            df.drop(_IS_OUT_OF_RANGE)
            .write.partitionBy(DAY, BUCKET)
            .options(**PARQUET_OPTIONS)
        )
        writer.parquet(f"{self._data}/{WRITE}={write_id}")
        if metrics.get["strays"]:
            raise ValueError(
                f"The batch for {self.spec.name} has rows outside its stated days."
            )
        return tuple(
            Partition(write_id, *values) for values in sorted(metrics.get["folders"])
        )

    def _write(
        self,
        base: Manifest,
        rows: DataFrame,
        extent: Slice,
        replaced: Slice,
        within: Slice | None,
    ) -> tuple[Partition, ...]:
        """Write `rows`, along with the retained rows of partitions that `replaced` partly covers."""
        if not self.spec.day and not self.spec.bucket_by:
            single_partition = Partition(uuid.uuid4().hex, 0, 0)
            if within and not single_partition.overlaps(within):
                raise ValueError(
                    f"The batch for {self.spec.name} lies outside its stated days."
                )
            rows.write.options(**PARQUET_OPTIONS).parquet(
                f"{self._data}/{single_partition.folder}"
            )
            return (single_partition,)

        is_out_of_range = ~within.condition() if within else lit(False)
        output = self._with_cells(rows).withColumn(_IS_OUT_OF_RANGE, is_out_of_range)
        if shared := [
            partition for partition in base.partitions if partition.straddles(replaced)
        ]:
            retained = self._with_cells(self._read_folders(base, shared)).filter(
                ~replaced.condition()
            )
            output = output.unionByName(
                retained.withColumn(_IS_OUT_OF_RANGE, lit(False))
            )
        return self._write_partitions(
            manifest.assign_partitions(output, extent, shared)
        )

    def _commit(
        self,
        base: Manifest,
        rows: DataFrame,
        marks: dict | None,
        extent: Slice,
        replaced: Slice = _EMPTY_SLICE,
        within: Slice | None = None,
    ) -> Manifest:
        """Commit a new version of `base` in which `rows` overwrite the `replaced` slice.

        Return a manifest of only the newly written partitions.
        """
        schema = StructType.fromJson(base.schema) if base.schema else rows.schema
        require_schema(rows, schema, self.spec.name)
        version = base.version + 1
        written = self._write(base, rows, extent, replaced, within)
        retained = base.without(replaced).partitions
        marks = base.marks | (marks or {})
        snapshot = Manifest(version, schema.jsonValue(), retained + written, marks)
        self._folder.publish_text(_manifest_name(version), snapshot.to_json())
        return Manifest(version, snapshot.schema, written)


def _manifest_name(version: int) -> str:
    return f"_versions/{version:010}.json"


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables. `warehouse[spec]` returns the table that `spec` describes."""

    spark: SparkSession
    root: str

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def create_views(
        self, specs: Iterable[TableSpec], days: Days | None = None
    ) -> None:
        """Register each table as a temporary view, filtering day-partitioned tables to `days`."""
        for spec in specs:
            self[spec].read(days if spec.day else None).createOrReplaceTempView(
                spec.name
            )
