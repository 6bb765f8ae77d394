"""Check reports on the tiny export against results hand-computed independently of their SQL."""

from datetime import date
from hashlib import sha256
from math import log, log2

import pytest

from furlong.cli import discover_queries
from furlong.sources import catalog
from furlong.sources.catalog import PROGRAMMES, RUNNER_LISTS
from furlong.streaming.deliveries import REJECTED_LISTS
from tests.builders import as_bytes, at, sorted_rows, collect_sorted_rows
from tests.side_by_side import run_queries, get_selected_query_names
from tests.tiny_export import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MAY,
    PROGRAMME_PATH,
    runner_list_path,
    write_tiny_export,
)

FILE_DAY = date(2026, 3, 29)


def digest(content) -> str:
    return sha256(as_bytes(content)).hexdigest()


def expected_strengths() -> dict[str, float]:
    """Compute the expected Bradley-Terry strengths.

    A and B meet three times, scoring 1.5 points each, and both beat C once.
    """
    opponents = {"A": "BBBC", "B": "AAAC", "C": "AB"}
    points = {"A": 2.5, "B": 2.5, "C": 0}
    strengths = dict.fromkeys(opponents, 1.0)
    for _ in range(15):
        pairwise_sums = {
            horse: sum(
                1 / (strengths[horse] + strengths[opponent])
                for opponent in opponents[horse]
            )
            for horse in strengths
        }
        strengths = {
            horse: (points[horse] + 1)
            / (2 / (strengths[horse] + 1) + pairwise_sums[horse])
            for horse in strengths
        }
    return strengths


def expected_driver_effects() -> dict[str, float]:
    """Compute the expected driver effects on top-3 rate, controlling for the horse.

    Six of the seven starts finish in the top 3; the exception is horse C with driver DB.
    """
    starts = (
        [("A", "DA")] * 2 + [("B", "DA")] * 2 + [("A", "DB"), ("B", "DB"), ("C", "DB")]
    )
    centered_outcomes, driver_effects = {"A": 1 / 7, "B": 1 / 7, "C": -6 / 7}, {
        "DA": 0,
        "DB": 0,
    }
    for _ in range(10):
        residuals = {
            horse: [
                centered_outcomes[h] - driver_effects[d]
                for h, d in starts
                if h == horse
            ]
            for horse in centered_outcomes
        }
        horse_effects = {
            horse: sum(values) / (len(values) + 5)
            for horse, values in residuals.items()
        }
        residuals = {
            driver: [
                centered_outcomes[h] - horse_effects[h]
                for h, d in starts
                if d == driver
            ]
            for driver in driver_effects
        }
        driver_effects = {
            driver: sum(values) / (len(values) + 20)
            for driver, values in residuals.items()
        }
    return driver_effects


def expected_form_drift() -> float:
    """Compute the expected population stability index (PSI) of the form rating.

    Baseline values 1 and 2 fall in bins 0 and 5. Recent values 1, 3, 3 and null fall in
    bins 0, 9, 9 and 10.
    """
    bin_counts = [(1, 1), (1, 0), (0, 2), (0, 1)] + [(0, 0)] * 7
    proportions = [
        ((baseline + 0.5) / 7.5, (recent + 0.5) / 9.5)
        for baseline, recent in bin_counts
    ]
    return sum(
        (recent - baseline) * log(recent / baseline) for baseline, recent in proportions
    )


# In Q1, A gains 16 Elo points and loses 16, and B gains 16. They then tie for first in April.
APRIL_GAIN = 32 * (0.5 - 1 / (1 + 10 ** (16 / 400)))
STAMPED = {"v": 1, "cached": True}
PLAIN = digest(b'{"v": 1}')

REJECTED_ROW_COLUMNS = ("source_file", "element_num", "reason", "map_values(misfits)")
REJECTED_RACE = (PROGRAMME_PATH, 5, "misfit", ["N/C"])
REJECTED_RUNNERS = [
    (runner_list_path(1), 3, "misfit", ["N/C"]),
    (runner_list_path(2), 0, "unparsed_document", None),
]
REJECTED_FILE_COLUMNS = ("source_file", "reason", "file_bytes")
REJECTED_FILES = [
    (PROGRAMME_PATH, "not_json", b"{cut"),
    (runner_list_path(4), "empty", b""),
]

QUARANTINE_CASES = {
    "stage_races": (PROGRAMMES.rejected_rows, REJECTED_ROW_COLUMNS, [REJECTED_RACE]),
    "stage_runners": (
        RUNNER_LISTS.rejected_rows,
        REJECTED_ROW_COLUMNS,
        REJECTED_RUNNERS,
    ),
    "transform_races": (
        PROGRAMMES.rejected_rows,
        REJECTED_ROW_COLUMNS,
        [
            (PROGRAMME_PATH, 2, "superseded", None),
            (PROGRAMME_PATH, 4, "value_out_of_range", None),
            REJECTED_RACE,
        ],
    ),
    "transform_runners": (
        RUNNER_LISTS.rejected_rows,
        REJECTED_ROW_COLUMNS,
        [(runner_list_path(1), 1, "superseded", None), *REJECTED_RUNNERS],
    ),
    "rejected_files": (
        catalog.REJECTED_DELIVERIES,
        REJECTED_FILE_COLUMNS,
        REJECTED_FILES,
    ),
    "backfill_raw_load": (
        RUNNER_LISTS.rejected_files,
        REJECTED_FILE_COLUMNS,
        REJECTED_FILES[1:],
    ),
    "stream_runner_results": (
        REJECTED_LISTS,
        REJECTED_FILE_COLUMNS,
        REJECTED_FILES[1:],
    ),
}


@pytest.fixture(scope="module")
def tiny_export(tmp_path_factory, spark) -> str:
    export_dir = tmp_path_factory.mktemp("tiny")
    write_tiny_export(export_dir)
    return str(export_dir)


@pytest.fixture(scope="module")
def results(request, spark, tiny_export):
    return run_queries(spark, tiny_export, get_selected_query_names(request))


@pytest.mark.parametrize("name", ["backfill_calendar"])
def test_backfill_calendar_covers_all_days_and_flags_loaded_days(results, name):
    calendar_rows = sorted_rows(results[name].result())
    assert calendar_rows[0] == (
        date(2013, 3, 9),
        "09032013",
        "20130309_course.json",
        0,
        False,
    )
    assert len(calendar_rows) == 4770
    expected_loaded_days = [
        *(key[:10] for key in (JANUARY, FEBRUARY, APRIL, MAY)),
        str(FILE_DAY),
    ]
    assert [
        str(day) for day, *_, is_loaded in calendar_rows if is_loaded
    ] == expected_loaded_days


@pytest.mark.parametrize("job", QUARANTINE_CASES)
def test_job_writes_rejected_records_to_quarantine(spark, tiny_export, warehouse, job):
    spec, columns, expected = QUARANTINE_CASES[job]
    discover_queries()[job](spark, tiny_export, warehouse=warehouse)
    assert collect_sorted_rows(warehouse[spec].read(), *columns) == expected
