"""Helpers for running this package's batch functions on Spark's Python workers."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from furlong.llm.ragged import Ragged
from furlong.runtime import scratch_path, set_default_conf
from furlong.sources.files import Folder

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 * 2**20

# Bytes of text per chunk, sized so that NumPy's temporary arrays stay in the CPU cache.
CHUNK_BYTES = 2**18

_LIBRARY_ARCHIVE = "furlong-workers.zip"
_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured."""
    set_default_conf(spark, ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    with _upload_lock:
        if not any(
            path.endswith(_LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, scratch_path(spark, "code"))
            folder.publish(_LIBRARY_ARCHIVE, _zip_library())
            spark.sparkContext.addPyFile(f"{folder.uri()}/{_LIBRARY_ARCHIVE}")


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()


def map_texts(
    spark: SparkSession,
    batch_fn: Callable[[Ragged], pa.Array],
    result_type: str,
    text: Column | str = "text",
    step_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF, passing it chunks of complete texts as UTF-8 bytes."""
    prepare_workers(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = Ragged.from_bytes(texts).parts(step_bytes)
        return pa.concat_arrays([batch_fn(chunk) for _, chunk in chunks])

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()(text)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one at a time, for heavy per-row work such as processing a file or block."""
    for batch in batches:
        yield from batch.to_pylist()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
