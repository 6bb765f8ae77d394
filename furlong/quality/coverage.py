"""Fetch manifests for source extraction: expected files, their URL paths and load status."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    date_format,
    expr,
    format_string,
    isnotnull,
    lower,
)

from furlong.functions.dates import run_day, utc_date
from furlong.functions.keys import file_day, file_name
from furlong.operators.groups import summarize
from furlong.operators.staging import explode_races

# The first day for which the source has a programme.
START_OF_HISTORY = date(2013, 3, 9)


def build_race_fetch_manifest(
    raw_programmes: DataFrame, raw_runner_lists: DataFrame
) -> DataFrame:
    """Return the runner list URL path, file name and load status for each programmed race."""
    programmes = raw_programmes.select(
        file_day("course").alias("file_day"), "json_data"
    ).dropna()
    races = explode_races(programmes, "struct<numOrdre: string>").selectExpr(
        "file_day",
        "try_cast(meeting.numOfficiel AS INT) AS meeting_num",
        "try_cast(race.numOrdre AS INT) AS race_num",
    )

    def format_race_path(template: str, day_format: str):
        day = date_format("file_day", day_format)
        return format_string(template, day, "meeting_num", "race_num")

    loaded_files = raw_runner_lists.select(
        lower(file_name()).alias("loaded_name")
    ).distinct()
    return (
        races.dropna()
        .distinct()
        .withColumn("url_path", format_race_path("%s/R%d/C%d/participants", "ddMMyyyy"))
        .withColumn(
            "file_name", format_race_path("%s_participant_r%d_c%d.json", "yyyyMMdd")
        )
        .join(loaded_files, expr("file_name = loaded_name"), "left")
        .withColumn("is_loaded", isnotnull("loaded_name"))
        .drop("loaded_name")
    )


def backfill_calendar(
    raw_programmes: DataFrame,
    archived_races: DataFrame,
    last_day: date,
    first_day: date = START_OF_HISTORY,
) -> DataFrame:
    """Return one row per day in the range with its URL path and loaded programme count."""
    raw_files = raw_programmes.select(
        date_format(file_day("course"), "yyyyMMdd"), "source_file"
    )
    programmes = archived_races.select("date_str", "source_file").union(raw_files)
    daily_counts = summarize(
        programmes, ["date_str"], programmes="count(DISTINCT source_file)"
    )
    return (
        raw_programmes.sparkSession.range((last_day - first_day).days + 1)
        .selectExpr(f"date_add(DATE '{first_day}', int(id)) AS file_day")
        .withColumn("date_str", date_format("file_day", "yyyyMMdd"))
        .join(daily_counts, "date_str", "left")
        .selectExpr(
            "file_day",
            "date_format(file_day, 'ddMMyyyy') AS url_path",
            "concat(date_str, '_course.json') AS file_name",
            "coalesce(programmes, 0) AS programme_count",
            "programmes IS NOT NULL AS is_loaded",
        )
    )


def normalize_run_dates(requests: DataFrame) -> DataFrame:
    """Format each requested day as DDMMYYYY and YYYYMMDD, using `requested_at` if it is invalid."""
    resolved_day = coalesce("day", utc_date("requested_at"))
    return requests.withColumn("day", run_day("requested_day")).select(
        "request_id",
        date_format(resolved_day, "ddMMyyyy").alias("ddmmyyyy"),
        date_format(resolved_day, "yyyyMMdd").alias("yyyymmdd"),
        isnotnull("day").alias("is_valid"),
    )
