"""Metadata parsed from file names, and the natural keys built from it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    regexp_extract,
    regexp_substr,
    substring_index,
)

from furlong.functions.dates import parse_leading_date

RACE_KEY = "course_id_naturel"
RUNNER_KEY = "participant_course_id_naturel"


def file_name() -> Column:
    """Return the base name of `source_file`. Directories are ignored even if they contain digits."""
    return substring_index("source_file", "/", -1)


def is_json_file() -> Column:
    """Check whether `source_file` ends in `.json`, which excludes partial files such as `.tmp`."""
    return expr("endswith(source_file, '.json')")


def day_prefix() -> Column:
    """Return the eight-digit prefix the daily load filters on (valid date or not), or null."""
    return regexp_substr(file_name(), lit("^[0-9]{8}(?=_)"))


def file_day(subject: str) -> Column:
    """Parse the date from a case-insensitive `YYYYMMDD_<subject>` name prefix; null if invalid."""
    return parse_leading_date(file_name(), f"[0-9]{{8}}(?=_(?i:{subject}))", "yyyyMMdd")


def extract_filename_number(prefix: str) -> Column:
    """Extract the first number after `prefix` in the file name: `r` for meeting, `c` for race."""
    return regexp_extract(file_name(), f"(?i){prefix}([0-9]+)", 1).try_cast("int")


def race_key(day: Column | str, meeting: Column | str, race: Column | str) -> Column:
    """Build a key such as `2026-03-31_R6C7`. Null parts are left empty, so it is never null."""
    return concat_ws("", day, lit("_R"), meeting, lit("C"), race)


def runner_key(race: Column | str, cloth_number: Column | str) -> Column:
    """Build a key such as `2026-03-31_R6C7_P4` from a race key and a saddlecloth number."""
    return concat_ws("", race, lit("_P"), cloth_number)


def key_day(key: str) -> Column:
    """Return the file date at the start of a race key or runner key, or null."""
    starts_with_year = f"substr({key}, 5, 1) = '-' AND {key} >= '0001'"
    return expr(f"if({starts_with_year}, try_cast(left({key}, 10) AS DATE), NULL)")
