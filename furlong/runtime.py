"""Spark session utilities: shared scratch storage, lineage truncation and concurrent actions."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_CONCURRENT_STEPS = 8

# Size limit for explicit broadcasts. The session setting overrides the default.
BROADCAST_BYTES_SETTING = "spark.furlong.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Lets Spark split skewed join partitions even if that requires an extra shuffle.
SPLIT_SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    SPLIT_SKEW_SETTING: "true",
    # Cache generated code across job steps, and keep methods small enough for JIT compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs run unattended, so disable the UI and debugging output.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

PARQUET_OPTIONS = {
    # A row group is the smallest unit a task can read, and documents decompress to many times their
    # on-disk size. The default of 128 MB would produce too few tasks, each with too much data.
    "parquet.block.size": str(8 * 2**20),
    # Directories are only read after their write completes, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on its settings, so any session works."""
    builder = SparkSession.builder.appName("furlong").config(map=SESSION_SETTINGS)
    builder = builder.config(map=settings or {})
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_conf(spark: SparkSession, name: str, value: str | int) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="furlong-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/furlong-{app_id}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_rows(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory for data materialized in this context and delete it on exit."""
    temp_dir = scratch_path(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield temp_dir
    finally:
        _temporary_folder.reset(token)
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to the checkpoint directory and read them back, in another session if given.

    The result survives executor loss, has no lineage, and has an accurate size for join planning.
    """
    spark = spark or rows.sparkSession
    temp_dir = _temporary_folder.get()
    path = (
        f"{temp_dir}/rows-{uuid.uuid4().hex}"
        if temp_dir
        else scratch_path(spark, "rows")
    )
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def assign_row_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Assign a unique ID to each row, materializing the result so IDs are stable across retries."""
    return materialize(
        rows.selectExpr("*", f"monotonically_increasing_id() AS {id_column}")
    )


def fits_broadcast(rows: DataFrame, row_bytes: int) -> bool:
    """Return whether materialized rows of at most `row_bytes` each fit the broadcast limit."""
    max_bytes = int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return rows.count() * row_bytes <= max_bytes


def broadcast_if_small(rows: DataFrame, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if the materialized rows fit the limit. Otherwise the join shuffles."""
    return rows.hint("broadcast") if fits_broadcast(rows, row_bytes) else rows


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.read.schema(schema).parquet().limit(0)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan that is small on disk but expensive to parse across all cores.

    A scan that already has at least one partition per core is returned as is, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def repartition_evenly(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by a unique `key` to balance expensive parsing across tasks.

    Spark packs a scan's largest files together, leaving one task with most of a high-volume day.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = max(1, math.ceil(df.rdd.getNumPartitions() / cores))
    return df.repartition(partitions_per_core * cores, key)


def concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All steps are awaited before the first failure is raised, so nothing is left running.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        thread_targets = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with its UDFs so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
