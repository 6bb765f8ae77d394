"""Data quality reports on raw documents: schema drift, invalid values and duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from furlong.functions.json_text import json_type
from furlong.functions.keys import RACE_KEY
from furlong.operators.cleaning import horse_id
from furlong.operators.groups import join_lookup, summarize

# The element type to pass to `staging.explode_*` when preparing input for `profile_json_keys`.
JSON_OBJECT_TYPE = "map<string, variant>"


def profile_json_keys(elements: DataFrame, map_column: str) -> DataFrame:
    """Return the occurrence count, document count and date range for each key and JSON type.

    `elements` must include the document's `id` and `file_day`. Counts are pre-aggregated per
    document before the shuffle, because there are few distinct keys and all of them are hot.
    """
    entries = elements.selectExpr(
        "id", "file_day", f"explode({map_column}) AS (key_name, value)"
    )
    typed = entries.withColumn("json_type", json_type("value"))
    per_document = summarize(
        typed, ["key_name", "json_type", "id", "file_day"], objects="count(*)"
    )
    return summarize(
        per_document,
        ["key_name", "json_type"],
        occurrences="sum(objects)",
        documents="count(*)",
        first_day="min(file_day)",
        last_day="max(file_day)",
    )


def find_duplicate_keys(staged: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys in staged data, with a summary of their source files."""
    per_file = summarize(
        staged, [col(key).alias("key_value"), "source_file"], rows="count(*)"
    )
    return summarize(
        per_file,
        ["key_value"],
        n_records="sum(rows)",
        n_files="count(*)",
        first_file="min(source_file)",
        last_file="max(source_file)",
    ).filter("n_records > 1")


def build_runner_funnel(flagged: DataFrame, race_keys: DataFrame) -> DataFrame:
    """Count listed runners per file day, and those dropped at each step before the fact table.

    `flagged` is the output of `cleaning.flag_superseded`. A dropped runner is attributed to the
    first step that excludes it.
    """
    races = race_keys.distinct().withColumn("has_race", lit(True))
    outcome_expr = expr("""
        CASE
            WHEN NOT fits THEN 'misfit'
            WHEN superseded THEN 'superseded'
            WHEN has_race IS NULL THEN 'without_race'
            WHEN horse_id IS NULL THEN 'without_horse_id'
            ELSE 'in_fact'
        END
    """)
    outcomes = ("misfit", "superseded", "without_race", "without_horse_id", "in_fact")
    listed_runners = flagged.filter("element_num > 0").withColumn(
        "horse_id", horse_id()
    )
    runners = join_lookup(listed_runners, races, [RACE_KEY])
    return summarize(
        runners.withColumn("fate", outcome_expr),
        [col("course_date").alias("file_day")],
        listed="count(*)",
        **{outcome: f"count_if(fate = '{outcome}')" for outcome in outcomes},
    )


def type_violations(flattened: DataFrame) -> DataFrame:
    """Return one row per value that violates its staging type or overflows its clean table type."""
    element_key = ["source_file", "element_num"]
    return (
        flattened.selectExpr(
            *element_key,
            "stack(2, 'misfit', misfits, 'overflow', overflows) AS (problem, texts)",
        )
        .selectExpr(
            *element_key, "problem", "explode(texts) AS (column_name, bad_value)"
        )
        .select(*element_key, "column_name", "problem", "bad_value")
    )
