"""Test staging, cleaning and mart builds end to end with handwritten documents."""

import json
from datetime import date
from decimal import Decimal

import pytest

from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators import cleaning, marts, staging
from furlong.plans.transform import RUNNERS
from furlong.quality import documents
from furlong.runtime import materialize
from tests.builders import (
    DAY,
    LATE_EVENING_MILLIS,
    programme,
    race,
    make_raw_table,
    runner,
    make_runner_list,
    collect_sorted_rows,
)

PROGRAMME_PATH = "/course/20260415_course.json"
NEXT_DAY = date(2026, 4, 16)


def runner_list_path(
    meeting: int = 1, number: int = 1, folder: str = "participant"
) -> str:
    return f"/{folder}/20260415_participant_r{meeting}_c{number}.json"


def test_malformed_documents_and_non_array_participants_produce_no_rows(spark):
    # Synthetic test documents, deliberately corrupted.
    payloads = [
        *(
            None,
            "",
            "null",
            "{}",
            '{"participants": null}',
            '{"participants": {"num": 1}}',
        ),
        *('{"participants": [{"num": 1}]} junk', '{"participants": [{"num": 1}'),
        '[{"participants": [{"num": 1}]}]',
    ]
    raw_df = make_raw_table(
        spark,
        {runner_list_path(number=i): payload for i, payload in enumerate(payloads)},
    )
    assert staging.stage_runners(raw_df).isEmpty()


def test_values_are_cast_from_text_and_type_mismatch_drops_only_affected_row(spark):
    runner_list = make_runner_list(
        runner(
            1, age="12", robe="bay", nom=7, dernierRapportDirect={"rapport": "2.45"}
        ),
        runner(2, age=1.7, supplement="4,5"),
        runner(3, age=3_000_000_000, driverChange=[True]),
        runner(4, age=None, dernierRapportReference={"rapport": "12000.50"}),
    )
    raw_df = make_raw_table(spark, {runner_list_path(): runner_list})
    columns = ["num", "age", "nom", "robe_code", "cote_directe"]
    assert collect_sorted_rows(
        staging.stage_runners(raw_df), *(f"participant_{name}" for name in columns)
    ) == [
        (1, 12, "7", None, Decimal("2.45")),
        (4, None, "HORSE 4", None, None),
    ]
    violations_df = documents.type_violations(staging.flatten_runners(raw_df)).drop(
        "source_file"
    )
    assert collect_sorted_rows(violations_df) == [
        (2, "participant_age", "misfit", "1.7"),
        (2, "participant_supplement", "misfit", "4,5"),
        (3, "participant_age", "misfit", "3000000000"),
        (3, "participant_driver_change", "misfit", "[true]"),
        (4, "participant_cote_reference", "overflow", "12000.50"),
    ]


def test_flatten_runners_preserves_json_including_non_object_elements(spark):
    elements = [runner(1, unknown={"kept": [1.0]}), None, "scratched", 7, [1]]
    flattened_df = staging.flatten_runners(
        make_raw_table(spark, {runner_list_path(): make_runner_list(*elements)})
    )
    actual = collect_sorted_rows(
        flattened_df, "element_num", "participant_json", RUNNER_KEY
    )
    assert [json.loads(text) for _, text, _ in actual] == elements
    assert [key for *_, key in actual] == ["2026-04-15_R1C1_P1"] + [
        "2026-04-15_R1C1_P"
    ] * 4


def test_races_are_numbered_across_meetings_and_inherit_meeting_type_errors(spark):
    meetings = [
        {
            "numOfficiel": 1,
            "courses": [race(1, paris=None), race(2, numReunion=None, paris="x")],
        },
        {"numOfficiel": 2, "courses": {"not": "a list"}},
        None,
        {"numOfficiel": "N/C", "courses": [race(1, meeting=3)]},
        {"numOfficiel": "4", "courses": [race(1, meeting=4, paris=[{"miseBase": 1}])]},
    ]
    raw_df = make_raw_table(
        spark, {PROGRAMME_PATH: {"programme": {"reunions": meetings}}}
    )
    columns = (
        "element_num",
        RACE_KEY,
        "reunion_num_officiel",
        "fits",
        "course_paris_json",
    )
    flattened_df = materialize(staging.flatten_races(raw_df))
    assert collect_sorted_rows(flattened_df, *columns) == [
        (1, "2026-04-15_R1C1", 1, True, "null"),
        (2, "2026-04-15_RC2", 1, True, '"x"'),
        (3, "2026-04-15_R3C1", None, False, None),
        (4, "2026-04-15_R4C1", 4, True, '[{"miseBase":1}]'),
    ]
    last_race_json = collect_sorted_rows(flattened_df, "element_num", "course_json")[
        -1
    ][1]
    assert json.loads(last_race_json) == meetings[-1]["courses"][0]


def test_deduplication_prefers_greatest_path_then_last_valid_element(spark):
    runner_list = make_runner_list(
        runner(1, nom="early"), runner(1, nom="kept"), runner(1, age="N/C")
    )
    raw_df = make_raw_table(
        spark,
        {
            runner_list_path(folder="b"): runner_list,
            runner_list_path(folder="a"): make_runner_list(runner(2), runner(1)),
        },
    )
    clean_df, rejected_df = RUNNERS.split(RUNNERS.stage(raw_df))
    assert collect_sorted_rows(clean_df, "participant_num", "participant_nom") == [
        (1, "kept"),
        (2, "HORSE 2"),
    ]
    assert collect_sorted_rows(
        rejected_df, "substr(source_file, 2, 1)", "element_num", "reason"
    ) == [
        ("a", 2, "superseded"),
        ("b", 1, "superseded"),
        ("b", 3, "misfit"),
    ]


def test_horse_id_uses_source_id_and_falls_back_to_pedigree(spark):
    parents = {"nomMere": " Étoile  du - Nord (FR) ", "nomPere": "Roi  Soleil (ITY)"}
    runner_list = make_runner_list(
        runner(1, **parents),
        runner(2, idCheval=None, nom=" Béta ", **parents),
        runner(3, idCheval=None, nom="GAMMA", nomMere="(ITY)"),
        runner(4, idCheval=None, nom="  "),
        runner(5, idCheval=""),
    )
    clean_df = cleaning.clean_runners(
        staging.stage_runners(make_raw_table(spark, {runner_list_path(): runner_list}))
    )
    assert collect_sorted_rows(
        clean_df, "participant_num", "participant_id_cheval"
    ) == [
        (1, "H1"),
        (2, "Béta-ETOILE DU-NORD-ROI SOLEIL"),
        (3, "GAMMA-UNKNOWN-UNKNOWN"),
        (4, None),
        (5, ""),
    ]


@pytest.fixture(scope="module")
def one_day(spark):
    """Build four races (one after midnight in Paris, one without runners) and an orphan runner."""

    def make_runner_result(number, horse, driver, trainer, position):
        return runner(
            number,
            idCheval=horse,
            driver=driver,
            entraineur=trainer,
            ordreArrivee=position,
        )

    race_programme = programme(
        race(1, nombreDeclaresPartants=3),
        race(2, nombreDeclaresPartants=2, heureDepart=LATE_EVENING_MILLIS),
        race(
            3,
            nombreDeclaresPartants=2,
            conditions=None,
            discipline="TROT",
            distance=2700,
        ),
        race(4, nombreDeclaresPartants=9, conditions="C"),
    )
    runner_lists = {
        runner_list_path(1, 1): make_runner_list(
            make_runner_result(1, "H1", "DA", "TA", 1),
            make_runner_result(2, "H2", "DB", "TA", 2),
            make_runner_result(3, "H3", None, "TB", None),
        ),
        runner_list_path(1, 2): make_runner_list(
            make_runner_result(1, "H4", "DA", "TB", 2),
            make_runner_result(2, "H5", "DC", "TB", 1),
        ),
        runner_list_path(1, 3): make_runner_list(
            make_runner_result(1, "H1", "DB", "TA", 4),
            make_runner_result(2, "H6", "DA", None, 0),
        ),
        runner_list_path(9, 1): make_runner_list(
            make_runner_result(1, "H7", "DA", "TA", 1)
        ),
    }
    races_df = cleaning.clean_races(
        staging.stage_races(make_raw_table(spark, {PROGRAMME_PATH: race_programme}))
    )
    runners_df = cleaning.clean_runners(
        staging.stage_runners(make_raw_table(spark, runner_lists))
    )
    races_df = materialize(races_df)
    runners_df = materialize(runners_df)
    return (
        materialize(marts.build_participation_fact(runners_df, races_df)),
        races_df,
        runners_df,
    )


def test_fact_keeps_orphan_runners_and_uses_race_date(one_day):
    fact_df, _, _ = one_day
    actual = collect_sorted_rows(
        fact_df, "course_id", "course_date", "participant_id_cheval"
    )
    assert len(actual) == 8
    assert actual[0] == (None, None, "H7")
    assert ("2026-04-15_R1C2", NEXT_DAY, "H4") in actual


def test_horse_dimension_breaks_ties_by_greatest_runner_key(one_day):
    _, _, runners_df = one_day
    source_file_by_horse = dict(
        collect_sorted_rows(
            marts.horse_dimension(runners_df), "participant_id_cheval", "source_file"
        )
    )
    assert len(source_file_by_horse) == 7
    assert source_file_by_horse["H1"] == runner_list_path(1, 3)


def test_aggregates_match_expected_values_for_sample_day(one_day):
    fact_df, races_df, _ = one_day
    one_third_pct = Decimal("33.33")
    two_thirds_pct = Decimal("66.67")
    assert collect_sorted_rows(marts.driver_performance(fact_df, races_df)) == [
        ("DA", 3, 2, 1, 3, one_third_pct, 100, DAY, NEXT_DAY, "PLAT"),
        ("DB", 2, 1, 0, 1, 0, 50, DAY, DAY, "PLAT"),
        ("DC", 1, 1, 1, 1, 100, 100, NEXT_DAY, NEXT_DAY, "PLAT"),
    ]
    assert collect_sorted_rows(marts.trainer_performance(fact_df, races_df)) == [
        ("TA", 3, 2, 1, 1, 2, one_third_pct, two_thirds_pct, DAY, DAY, "PLAT"),
        ("TB", 3, 3, 2, 1, 2, one_third_pct, two_thirds_pct, DAY, NEXT_DAY, "PLAT"),
    ]
    assert collect_sorted_rows(marts.race_profile_stats(fact_df, races_df)) == [
        (None, "TROT", 2700, 1, 1, 2, Decimal("2.0"), 2, 2, DAY, DAY),
        ("A", "PLAT", 2000, 2, 1, 5, Decimal("2.6"), 3, 2, DAY, NEXT_DAY),
    ]


def test_numeric_literals_are_preserved_in_string_columns_and_json(spark):
    elements = [
        '{"nom":1.50,"musique":1e3,"idCheval":10.0,"driver":-0,"allure":[2.50,"2.50"]}',
        r'{"nom":"a \"1.50\" \\","x":12345678901234.5678901234,"y":1e400,"supplement":2.5e1}',
        '{"unknown":' + "9" * 1200 + "}",
        *('"12"', "12", "1.0", '"true"', '"[1]"', "[1.10]"),
    ]
    raw_df = make_raw_table(
        spark, {runner_list_path(): '{"participants": [' + ", ".join(elements) + "]}"}
    )
    flattened_df = materialize(staging.flatten_runners(raw_df))
    assert [
        text
        for _, text in collect_sorted_rows(
            flattened_df, "element_num", "participant_json"
        )
    ] == elements
    columns = [
        f"participant_{name}" for name in "nom musique id_cheval driver allure".split()
    ]
    assert collect_sorted_rows(
        flattened_df.filter("element_num <= 2"), *columns, "participant_supplement"
    ) == [
        ("1.50", "1e3", "10.0", "-0", '[2.50,"2.50"]', None),
        ('a "1.50" \\', None, None, None, None, 25),
    ]


def test_unparseable_documents_are_quarantined(spark):
    # Synthetic documents: two are malformed and two exceed the limits of Spark's parser.
    members = [
        "1.5: 2",
        '"a": 01.5',
        f'"{"k" * 60_000}": 1',
        '"a": ' + "[" * 1200 + "]" * 1200,
    ]
    payloads = [
        None,
        *('{"participants": [{"num": 1}], ' + member + "}" for member in members),
    ]
    raw_df = make_raw_table(
        spark,
        {runner_list_path(number=i): payload for i, payload in enumerate(payloads)},
    )
    clean_df, rejected_df = RUNNERS.split(RUNNERS.stage(raw_df))
    assert clean_df.isEmpty()
    assert collect_sorted_rows(rejected_df, "source_file", "reason") == [
        (runner_list_path(number=i), "unparsed_document") for i in (1, 2, 3, 4)
    ]
