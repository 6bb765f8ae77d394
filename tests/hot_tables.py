"""Build a skewed export: hot race, horse, trainer and path keys cover about a third of the rows."""

from pathlib import Path

import duckdb

SKEWED_TABLE_QUERIES = {
    "race_archive": "SELECT * FROM race_archive WHERE date_str >= '2025'",
    "runner_archive": """
        WITH hot AS (
            SELECT [min(course_id_naturel), max(course_id_naturel)] AS races
            FROM race_archive WHERE date_str >= '2025' AND course_is_arrivee_definitive
        )
        SELECT * REPLACE (
            coalesce((SELECT races FROM hot)[row_id % 6], course_id_naturel) AS course_id_naturel,
            if(row_id % 7 < 2, 'HOT', participant_id_cheval) AS participant_id_cheval,
            if(row_id % 5 < 2, 'HOT', participant_entraineur) AS participant_entraineur
        ) FROM runner_archive
    """,
    "runner_features": """
        SELECT * REPLACE (if(row_id % 3 = 0, 'HOT', race_id) AS race_id) FROM runner_features
    """,
    "stored_predictions": """
        SELECT DISTINCT ON (race_id, horse_id) * FROM (
            SELECT * REPLACE (if(participant_num % 3 = 0, 'HOT', race_id) AS race_id)
            FROM stored_predictions
        )
    """,
    "runner_files": """
        SELECT * REPLACE (if(delivery_id % 3 = 0, '/hot.json', source_file) AS source_file)
        FROM runner_files
    """,
    "programme_files": "FROM programme_files",
    "raw_course": "FROM raw_course",
    "model_runs": "FROM model_runs",
    "model_nodes": "FROM model_nodes",
}


def write_skewed_tables(source_dir: Path, output_dir: Path) -> None:
    """Write a skewed copy of the export in `source_dir` to `output_dir`."""
    with duckdb.connect() as connection:
        for table, sql in SKEWED_TABLE_QUERIES.items():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
            connection.execute(f"COPY ({sql}) TO '{output_dir}/{table}.parquet'")
