"""Access to the exported dataset used by the predefined queries: one `<name>.parquet` per table."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from furlong.runtime import scratch_path, ensure_min_partitions
from furlong.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Defaults for the predefined queries: the export's timestamp and the models it contains.
EXPORTED_AT = datetime(2026, 3, 30, 6, tzinfo=UTC)
CURRENT_MODEL = "run_04"
PREVIOUS_MODEL = "run_03"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an exported table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of JSON or text documents with enough partitions to use all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, table_name))


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared directory for queries called without one."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    log.info("Writing tables to %s", warehouse.root)
    return warehouse
