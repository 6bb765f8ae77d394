"""Builders for small test inputs. All names, races and files are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furlong.operators.loading import RAW_SCHEMA
from furlong.scoring.alignment import FeatureList
from furlong.sources.manifest import WRITE, Manifest
from furlong.sources.warehouse import TableSpec, Warehouse

DAY = date(2026, 4, 15)
NOON_MILLIS = 1_776_254_400_000
LATE_EVENING_MILLIS = 1_776_292_200_000


def at(hour: int, day: int = 15, minute: int = 0) -> datetime:
    """Return a UTC timestamp in April 2026."""
    return datetime(2026, 4, day, hour, minute, tzinfo=UTC)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from rows in the format accepted by `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, nulls first, with timestamps in UTC."""
    return sorted_rows((df.selectExpr(*columns) if columns else df).toArrow())


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table, sorted with nulls first."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_last_write_values(warehouse: Warehouse, spec: TableSpec, column: str) -> list:
    """Read a column's values from the files produced by the table's most recent write."""
    root = Path(warehouse.root, spec.name)
    manifests = [
        Manifest.from_json(p.read_text()) for p in sorted(root.glob("_versions/*.json"))
    ]
    *previous_ids, latest_ids = (
        {partition.write for partition in m.partitions} for m in manifests
    )
    [write_id] = latest_ids.difference(*previous_ids)
    files = [
        str(file) for file in (root / "data" / f"{WRITE}={write_id}").rglob("*.parquet")
    ]
    return pq.read_table(files, partitioning="hive")[column].to_pylist()


def race(number, meeting=1, **fields) -> dict:
    """Build a valid race record, with optional field overrides."""
    defaults = {
        "numReunion": meeting,
        "numOrdre": number,
        "heureDepart": NOON_MILLIS,
        "discipline": "PLAT",
        "distance": 2000,
        "conditions": "A",
    }
    return defaults | fields


def programme(*races, meeting=1) -> dict:
    """Build a programme document with one meeting."""
    return {
        "programme": {"reunions": [{"numOfficiel": meeting, "courses": list(races)}]}
    }


def runner(number, **fields) -> dict:
    """Build a valid runner record, with optional field overrides."""
    defaults = {
        "num": number,
        "idCheval": f"H{number}",
        "nom": f"HORSE {number}",
        "driver": "DA",
        "entraineur": "TA",
        "statut": "PARTANT",
        "nombreCourses": 3,
    }
    return defaults | fields


def make_runner_list(*runners) -> dict:
    """Build a runner list document."""
    return {"participants": list(runners)}


def as_bytes(content) -> bytes | None:
    """Serialize a document to indented JSON bytes. Bytes and None are returned unchanged."""
    if content is None or isinstance(content, bytes):
        return content
    return json.dumps(content, indent=2).encode()


def write_landing_files(landing_dir: Path, files: dict) -> None:
    """Write files, keyed by relative path, to a landing directory."""
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(as_bytes(content))


def make_raw_table(spark: SparkSession, documents: dict) -> DataFrame:
    """Build a raw table with one row per path. Dicts are serialized; text is stored as is."""
    rows = [
        (
            row_id,
            path,
            "hash",
            json.dumps(doc) if isinstance(doc, dict) else doc,
            at(3),
            at(3),
            1,
        )
        for row_id, (path, doc) in enumerate(documents.items(), 1)
    ]
    return make_dataframe(spark, RAW_SCHEMA, rows)


FEATURES_SCHEMA = """
    row_id BIGINT, race_id STRING, horse_id STRING, participant_num INT, course_date DATE,
    discipline STRING, driver_change BOOLEAN, cote_reference STRING, indice_forme DOUBLE,
    ordre_arrivee INT, cote_directe DOUBLE
"""
MODEL_RUNS_SCHEMA = (
    "model_run STRING, feature_cols ARRAY<STRING>, categorical_cols ARRAY<STRING>"
)
MODEL_NODES_SCHEMA = """
    model_run STRING, tree_num INT, node_num INT, feature_name STRING, threshold DOUBLE,
    categories ARRAY<STRING>, missing_left BOOLEAN, leaf_value DOUBLE
"""


class FormModel:
    """A stub model that returns the form rating as its score. Also acts as its own model store."""

    run = "form"
    features = FeatureList(("indice_forme",))

    def score(self, df: DataFrame) -> Column:
        return self.features.value(df, "indice_forme")

    def load(self, run: str) -> "FormModel":
        return self
