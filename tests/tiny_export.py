"""A synthetic test export, small enough to compute every report's expected results by hand."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq

from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators.document_fields import (
    JSON,
    MEETING_FIELDS,
    RACE_FIELDS,
    RUNNER_FIELDS,
)
from furlong.operators.loading import RAW_SCHEMA
from furlong.plans.predict import PREDICTION_SCHEMA
from furlong.sources.landing import DELIVERY_SCHEMA
from tests import builders
from tests.builders import (
    make_arrow_table,
    as_bytes,
    at,
    programme,
    race,
    runner,
    make_runner_list,
)

JANUARY, FEBRUARY, APRIL, MAY = (f"2025-{month:02}-10_R1C1" for month in (1, 2, 4, 5))

SIMPLE = {"typePari": "SIMPLE", "miseBase": 100, "enVente": True}
HIGHER_STAKE_BET = SIMPLE | {"miseBase": 200}
DUO = {"typePari": "DUO", "miseBase": 150, "enVente": False}

# Race key, distance, winning time (ms), purse, prizes, declared runners, finish order and bets.
RACES = [
    (JANUARY, 2000, 120_000, 1000, (500, 200), 3, "[[1], [2], [3]]", [SIMPLE, DUO]),
    (
        FEBRUARY,
        2000,
        130_000,
        2000,
        (1000, 400),
        4,
        "[[2], [1], [9]]",
        [HIGHER_STAKE_BET],
    ),
    (APRIL, 3000, 185_000, None, (300, None), 2, "[[1, 2]]", SIMPLE),
    (MAY, 2700, None, None, (None, None), None, None, None),
]

# Race key, runner number (also the stall), horse, driver, trainer, position, odds and overrides.
RUNNERS = [
    (JANUARY, 1, "A", "DB", "TA", None, None, {}),
    (JANUARY, 1, "A", "DA", "TA", 1, 2, {"cote_reference": 4, "est_favori": True}),
    (JANUARY, 2, "B", "DB", "TA", 2, 4, {}),
    (JANUARY, 3, "C", "DB", "TB", 4, 4, {}),
    (FEBRUARY, 1, "A", "DA", "TA", 2, 2, {"deferre": "D4", "nombre_courses": 6}),
    (FEBRUARY, 2, "B", "DA", "TB", 1, 5, {}),
    (FEBRUARY, 3, "C", "DB", "TB", None, 9, {"statut": "NON_PARTANT"}),
    (APRIL, 1, "A", "DB", "TB", 1, 2, {"deferre": "D4", "nombre_courses": 4}),
    (APRIL, 2, "B", "DA", "TB", 1, 2, {}),
    (MAY, 1, "A", "d.a", "TB", None, None, {}),
    ("2025-01-10_R1C2", 1, "D", None, None, None, None, {}),
    ("2025-01-10_R7C1", 1, "E", None, None, None, None, {}),
]
SIRES = {"A": "Roi (FR)", "B": "ROI"}

PROGRAMME_PATH = "/course/20260329_course.json"
EMPTY_RUNNER_LIST = {"participants": []}
EMPTY_RUNNER_LIST_HASH = sha256(json.dumps(EMPTY_RUNNER_LIST).encode()).hexdigest()

# Race ID, horse, date, form rating, position, odds and stored prediction (score, model run).
FEATURES = [
    ("R1", "A", date(2026, 2, 1), 1.0, 1, 3.5, (3, "run_01")),
    ("R1", "B", date(2026, 2, 1), 2.0, 2, 2.0, (1, "run_01")),
    ("R2", "A", date(2026, 3, 1), 3.0, 2, 2.0, (5, "run_02")),
    ("R2", "B", date(2026, 3, 1), None, 1, 9.0, (5, "run_02")),
    ("R2", "C", date(2026, 3, 1), 1.0, 3, 4.0, (None, "run_02")),
    ("R3", "A", date(2026, 3, 2), 3.0, None, None, None),
]


def runner_list_path(number: int, meeting: int = 1) -> str:
    """Return the landing path of a race's runner list on the programme date."""
    return f"/participant/20260329_participant_r{meeting}_c{number}.json"


def write_tiny_export(export_dir: Path) -> None:
    """Write each test table to a Parquet file in the export directory."""
    for table_name, (schema, rows) in (
        _build_archive_tables() | _build_document_tables() | _build_scoring_tables()
    ).items():
        pq.write_table(
            make_arrow_table(schema, rows), export_dir / f"{table_name}.parquet"
        )


def _build_archive_schema(extra_columns: str, fields: tuple) -> str:
    fields_ddl = ", ".join(
        f"{field.column} {field.type.replace(JSON, 'string')}" for field in fields
    )
    return f"""
        row_id BIGINT, loaded_at TIMESTAMP, raw_id BIGINT, source_file STRING, file_hash STRING,
        ingested_at TIMESTAMP, {RACE_KEY} STRING, {extra_columns}, {fields_ddl}
    """


def _make_version_metadata(row_id: int, race_key: str) -> dict:
    lineage = {"raw_id": 1, "source_file": f"/{race_key}", "ingested_at": at(3)}
    return {"row_id": row_id, "loaded_at": at(3), RACE_KEY: race_key} | lineage


def _make_race_row(
    row_id,
    race_key,
    distance,
    duration_ms,
    purse,
    prizes,
    declared_count,
    finish_order,
    bets,
) -> dict:
    start_time = datetime.fromisoformat(race_key[:10]).replace(hour=12, tzinfo=UTC)
    is_finished = race_key != MAY
    return _make_version_metadata(row_id, race_key) | {
        "date_str": f"{start_time:%Y%m%d}",
        "reunion_num_officiel": 1,
        "reunion_pays_code": "FRA",
        "reunion_hippodrome_code": "X" if is_finished else "Y",
        "course_discipline": "PLAT" if is_finished else "TROT",
        "course_is_arrivee_definitive": is_finished,
        "course_heure_depart": int(start_time.timestamp()) * 1000,
        "course_distance": distance,
        "course_duree_course": duration_ms,
        "course_montant_prix": purse,
        "course_montant_offert_1er": prizes[0],
        "course_montant_offert_2eme": prizes[1],
        "course_nb_declares_partants": declared_count,
        "course_ordre_arrivee_json": finish_order,
        "course_paris_json": json.dumps(bets),
    }


def _make_runner_row(
    row_id, race_key, runner_num, horse, driver, trainer, position, odds, overrides
) -> dict:
    fields = {
        "num": runner_num,
        "place_corde": runner_num,
        "id_cheval": horse,
        "nom_pere": SIRES.get(horse),
    }
    fields |= {"driver": driver, "entraineur": trainer, "statut": "PARTANT"}
    fields |= {"ordre_arrivee": position, "cote_directe": odds} | overrides
    race_fields = {
        "course_date": date.fromisoformat(race_key[:10]),
        "reunion_num": int(race_key[12]),
    }
    prefixed_fields = {f"participant_{name}": value for name, value in fields.items()}
    return (
        _make_version_metadata(row_id, race_key)
        | {RUNNER_KEY: f"{race_key}_P{runner_num}"}
        | race_fields
        | prefixed_fields
    )


def _build_archive_tables() -> dict:
    runner_columns = (
        f"{RUNNER_KEY} STRING, course_date DATE, reunion_num INT, course_num_ordre INT"
    )
    return {
        "race_archive": (
            _build_archive_schema("date_str STRING", MEETING_FIELDS + RACE_FIELDS),
            [_make_race_row(row_id, *row) for row_id, row in enumerate(RACES)],
        ),
        "runner_archive": (
            _build_archive_schema(runner_columns, RUNNER_FIELDS),
            [_make_runner_row(row_id, *row) for row_id, row in enumerate(RUNNERS)],
        ),
    }


def _build_document_tables() -> dict:
    # Some of these files are deliberately corrupted.
    programmes = [
        {"v": 1, "cached": True},
        {"v": 1, "cached": True},
        {"v": 1},
        {"v": 2},
        b"{cut",
    ]
    runner_lists = [
        (1, EMPTY_RUNNER_LIST),
        (2, EMPTY_RUNNER_LIST),
        (3, EMPTY_RUNNER_LIST),
        (4, b""),
        (4, b""),
        (5, EMPTY_RUNNER_LIST),
    ]
    raw_programme = programme(
        race(1), race(2), race(2), race(3, heureDepart=2**62), race(4, distance="N/C")
    )
    runners = (
        runner(1),
        runner(1),
        runner(2, age="N/C"),
        runner(3, idCheval=None, nom=""),
    )
    raw_runner_lists = [
        (
            runner_list_path(1),
            EMPTY_RUNNER_LIST_HASH,
            json.dumps(make_runner_list(*runners)),
        ),
        (runner_list_path(2), "stale", "{cut"),
        (runner_list_path(5), sha256(as_bytes(EMPTY_RUNNER_LIST)).hexdigest(), None),
        (
            runner_list_path(1, meeting=9),
            "gone",
            json.dumps(make_runner_list(runner(1))),
        ),
    ]
    requested_days = ["29032026", None, "", "None", "null", "2026", "20260329"]
    return {
        "programme_files": (
            DELIVERY_SCHEMA,
            [
                (n, PROGRAMME_PATH, at(n), as_bytes(payload))
                for n, payload in enumerate(programmes, 1)
            ],
        ),
        "runner_files": (
            DELIVERY_SCHEMA,
            [
                (n, runner_list_path(n), at(n), as_bytes(payload))
                for n, payload in runner_lists
            ],
        ),
        "raw_course": (
            RAW_SCHEMA,
            [(1, PROGRAMME_PATH, "stale", json.dumps(raw_programme), at(3))],
        ),
        "raw_participant": (
            RAW_SCHEMA,
            [(n, *row, at(3)) for n, row in enumerate(raw_runner_lists)],
        ),
        "run_requests": (
            "request_id BIGINT, requested_at TIMESTAMP, job_name STRING, requested_day STRING",
            [
                (n, at(23, minute=30), "load", day)
                for n, day in enumerate(requested_days)
            ],
        ),
    }


def _build_scoring_tables() -> dict:
    def make_decision_stump(
        run_id: str, left_value: float, right_value: float
    ) -> list[tuple]:
        leaves = [
            (run_id, 0, node_id, None, None, None, True, value)
            for node_id, value in ((2, left_value), (3, right_value))
        ]
        return [(run_id, 0, 1, "indice_forme", 1.5, None, True, None), *leaves]

    return {
        "runner_features": (
            builders.FEATURES_SCHEMA + ", course_heure_depart_ts TIMESTAMP",
            [
                (
                    row_id,
                    race_id,
                    horse,
                    1,
                    day,
                    None,
                    None,
                    None,
                    form_rating,
                    position,
                    odds,
                )
                for row_id, (
                    race_id,
                    horse,
                    day,
                    form_rating,
                    position,
                    odds,
                    _,
                ) in enumerate(FEATURES)
            ],
        ),
        "stored_predictions": (
            PREDICTION_SCHEMA,
            [
                (
                    race_id,
                    horse,
                    1,
                    prediction[0] and Decimal(prediction[0]),
                    day,
                    prediction[1],
                    at(3),
                )
                for race_id, horse, day, *_, prediction in FEATURES
                if prediction
            ],
        ),
        "model_runs": (
            builders.MODEL_RUNS_SCHEMA,
            [(run_id, ["indice_forme"], []) for run_id in ("run_03", "run_04")],
        ),
        "model_nodes": (
            builders.MODEL_NODES_SCHEMA,
            make_decision_stump("run_03", 1, 0) + make_decision_stump("run_04", 0, 1),
        ),
    }
