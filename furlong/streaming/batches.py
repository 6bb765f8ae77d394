"""File streaming sources and micro-batch processing helpers."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from furlong.operators.groups import latest
from furlong.runtime import materialize, scratch_path, temporary_rows
from furlong.sources.files import Folder
from furlong.sources.warehouse import MergeFunction, Warehouse

# Approximate maximum replay file size. A replay runs several batches, each with one file per core.
REPLAY_FILE_BYTES = 64 * 2**20
MIN_REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Inbox:
    """A source directory of incoming Parquet files, with a limit on files per micro-batch."""

    path: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the directory as a streaming DataFrame with the given schema."""
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(str(self.path))

    @classmethod
    def replaying(
        cls, spark: SparkSession, path: str, schema: str, arrival: str
    ) -> "Inbox":
        """Create an inbox that replays a stored table to backfill a job's tables.

        The columns in `schema` are copied into files range-partitioned by `arrival`, so that each
        batch has a bounded size and affects few days, like a live batch.
        """
        cores = spark.sparkContext.defaultParallelism
        inbox_path = scratch_path(spark, "inbox")
        min_files = math.ceil(Folder(spark, path).size() / REPLAY_FILE_BYTES)
        num_files = max(min_files, MIN_REPLAY_BATCHES * cores)
        source_df = spark.read.schema(schema).parquet(path)
        source_df.repartitionByRange(num_files, arrival).write.parquet(inbox_path)
        return cls(inbox_path, files_per_batch=cores)


def start_job(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Run `apply_batch(df, batch_id)` on each micro-batch, resuming from the warehouse checkpoint.

    With a trigger `interval` such as "1 minute", the query runs until it is stopped. Without one,
    it processes all available data and terminates.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_rows(warehouse.spark):
            apply_batch(materialize(batch, warehouse.spark), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def keep_latest(key: Sequence[str], order: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps each key's latest row by `order`, not by arrival time."""
    return lambda existing, batch: latest(existing.unionByName(batch), key, order)
