"""Archives of staged races and runners from all past loads, with multiple versions per key.

* The *current* race or runner is the most recently loaded version of its key.
* An *entry* is a current runner joined to its current race. An unmatched runner is an *orphan*.
* A *start* is an entry that actually ran, in a race with a start time and a final result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, year

from furlong.functions.dates import race_date, millis_to_timestamp
from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators.cleaning import (
    clean_races,
    clean_runners,
    horse_id,
    add_outcome_flags,
)
from furlong.operators.groups import latest, join_lookup
from furlong.operators.merging import filter_to_range
from furlong.sources.dataset import read_table

VERSION_ORDER = ("loaded_at", "row_id")

# Sort columns that order a horse's entries chronologically.
CAREER_ORDER = ("start_time", RUNNER_KEY)

IS_FINAL = "course_is_arrivee_definitive"
IS_START = f"participant_statut <=> 'PARTANT' AND {IS_FINAL} <=> true AND start_time IS NOT NULL"


@dataclass(frozen=True)
class Archive:
    """Reader for an export's race and runner archives, optionally filtered by load time."""

    spark: SparkSession
    data_dir: str
    loaded_before: datetime | None = None
    loaded_from: datetime | None = None

    def races(self, day: date | None = None) -> DataFrame:
        """Return the current races, optionally filtered to one file date."""
        day_filter = col("date_str") == f"{day:%Y%m%d}" if day else None
        return self._current("race_archive", RACE_KEY, day_filter)

    def runners(self, day: date | None = None) -> DataFrame:
        """Return the current runners, optionally filtered to one file date."""
        day_filter = col("course_date") == day if day else None
        return self._current("runner_archive", RUNNER_KEY, day_filter)

    def clean_races(
        self, day: date | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the current races in the clean table's schema. The full JSON is not archived."""
        return clean_races(
            self.races(day).selectExpr("*", "string(NULL) AS course_json"), keep
        )

    def clean_runners(
        self, day: date | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the current runners in the clean table's schema."""
        runners = self.runners(day).selectExpr("*", "string(NULL) AS participant_json")
        return clean_runners(runners, keep)

    def dated_races(self) -> DataFrame:
        """Return the current races with `start_time`, `race_date` and `race_year` added."""
        start_time = millis_to_timestamp("course_heure_depart")
        day = race_date(start_time)
        return self.races().withColumns(
            {"start_time": start_time, "race_date": day, "race_year": year(day)}
        )

    def identified_runners(self) -> DataFrame:
        """Return the current runners with `horse_id` added, excluding null or empty IDs."""
        has_id = "coalesce(participant_id_cheval, trim(participant_nom)) <> ''"
        return self.runners().filter(has_id).withColumn("horse_id", horse_id())

    def entries(self, *, identified: bool = False) -> DataFrame:
        """Join current runners to their races and add outcome flags and `is_start`.

        If `identified` is set, add `horse_id` and exclude runners without one.
        """
        runners = add_outcome_flags(
            self.identified_runners() if identified else self.runners()
        )
        races = self.dated_races()
        races = races.drop(*(set(races.columns) & set(runners.columns) - {RACE_KEY}))
        return join_lookup(runners, races, [RACE_KEY], "inner").withColumn(
            "is_start", expr(IS_START)
        )

    def starts(self, *, identified: bool = False) -> DataFrame:
        """Return the entries that count as starts."""
        return self.entries(identified=identified).filter("is_start")

    def _current(
        self, table_name: str, key_col: str, predicate: Column | None
    ) -> DataFrame:
        versions = read_table(self.spark, self.data_dir, table_name)
        if self.loaded_before:
            versions = versions.filter(col("loaded_at") < self.loaded_before)
        if self.loaded_from:
            versions = versions.filter(col("loaded_at") >= self.loaded_from)
        if predicate is None:
            return latest(versions, [key_col], VERSION_ORDER)
        # A key's latest version may no longer match the predicate, so deduplicate across all of
        # its versions before applying the final filter.
        return latest(
            filter_to_range(versions, predicate, key_col), [key_col], VERSION_ORDER
        ).filter(predicate)
