"""Edge case tests for the column expressions."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import isnotnull

from furlong.functions import dates, decimals, keys, names
from furlong.functions.canonical import canonicalize_json
from furlong.functions.json_text import rejection_reason
from furlong.operators.loading import parse_documents
from tests.builders import make_dataframe


def assert_maps(spark, schema: str, expression, cases: dict) -> None:
    inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
    actual = [
        row[0]
        for row in make_dataframe(spark, schema, inputs).select(expression).collect()
    ]
    assert dict(zip(cases, actual)) == cases


def test_horse_name_normalizes_case_accents_parentheses_and_whitespace(spark):
    cases = {
        "ROI SOLEIL": "ROI SOLEIL",
        " Brœli - Véda (VLD)": "BROELI-VEDA",
        "Cœur d'Or (FR)": "COEUR D'OR",
        "Ærø\t\tŁódź\n": "AERO LODZ",
        "Étoile": "ETOILE",
        "a (x) b (y": "A B (Y",
        "a - - b": "A--B",
        "Йод ά": "ЙОД Ά",
        "й": "Й",
        "é " * 20: "E " * 19 + "E",
        "(ITY)": "UNKNOWN",
        " \t": "UNKNOWN",
        None: "UNKNOWN",
    }
    assert_maps(spark, "name STRING", names.horse_name("name"), cases)


def test_person_match_key_ignores_punctuation(spark):
    cases = {"J.-M. d'Élan": "JMDELAN", "jm délan": "JMDELAN", " .-": "", None: None}
    assert_maps(spark, "name STRING", names.person_match_key("name"), cases)


def test_race_date_respects_paris_daylight_saving_time(spark):
    cases = {
        1_774_737_000_000: date(2026, 3, 28),
        1_774_823_400_000: date(2026, 3, 30),
        -7_200_000: date(1969, 12, 31),
        2**63 - 1: None,
        None: None,
    }
    assert_maps(
        spark,
        "millis BIGINT",
        dates.race_date(dates.millis_to_timestamp("millis")),
        cases,
    )


INVALID_RUN_DAYS = [
    *(None, "", "None", "null", "2026", "20260415", "31022026", "1042026", "01010999"),
    *("15042026 ", "15042026\n", "15/04/2026", "١٥٠٤٢٠٢٦"),
]


def test_run_day_parsing_is_strict(spark):
    cases = {"15042026": date(2026, 4, 15), "29022024": date(2024, 2, 29)}
    assert {text: dates.parse_run_day(text) for text in cases} == cases
    assert_maps(
        spark,
        "day STRING",
        dates.run_day("day"),
        cases | dict.fromkeys(INVALID_RUN_DAYS),
    )


@pytest.mark.parametrize("text", INVALID_RUN_DAYS)
def test_parse_run_day_raises_on_invalid_input(text):
    with pytest.raises(ValueError):
        dates.parse_run_day(text)


def test_race_key_uses_filename_and_ignores_directories(spark):
    key = keys.race_key(
        keys.file_day("participant"),
        keys.extract_filename_number("r"),
        keys.extract_filename_number("c"),
    )
    cases = {
        "/dir1/c2/20250101/20260415_participant_r6_c7.json": "2026-04-15_R6C7",
        "20260415_PARTICIPANT_R06_C7.json": "2026-04-15_R6C7",
        "/copy_20260415_participant_r6_c7.json": "_R6C7",
        "/20260231_participant_r6.json": "_R6C",
        "/20260415_participant_r99999999999_c1.json": "2026-04-15_RC1",
    }
    assert_maps(spark, "source_file STRING", key, cases)


def test_key_day_is_null_without_valid_date_prefix(spark):
    invalid_keys = [
        "_R1C2",
        "2026",
        "1234567",
        "2026-02-31_R1C1",
        "0000-01-01_R1C1",
        "",
        None,
    ]
    cases = {"2026-04-15_R1C2_P4": date(2026, 4, 15)} | dict.fromkeys(invalid_keys)
    assert_maps(spark, "key STRING", keys.key_day("key"), cases)


def test_ratios_are_exact_decimals(spark):
    schema = "part INT, whole INT"
    rates = {
        (2, 3): Decimal("0.66666666666666666667"),
        (0, 0): None,
        (1, -1): None,
        (10_000, 1): None,
    }
    assert_maps(spark, schema, decimals.career_rate("part", "whole"), rates)
    percentages = {(23, 160): Decimal("14.38"), (1, 1): Decimal("100.00"), (0, 0): None}
    assert_maps(spark, schema, decimals.percentage("part", "whole"), percentages)
    odds = {Decimal("2.45"): Decimal("2.5"), Decimal("9999.95"): None}
    assert_maps(spark, "odds DECIMAL(38, 10)", decimals.rounded_odds("odds"), odds)


# Synthetic test files, deliberately corrupted.
FILE_VALIDATION_CASES = {
    b' \r\n{"a": 1}\t': None,
    None: "missing",
    b"": "empty",
    b'{"a": "\xff"}': "not_utf8",
    b'{"a": "\xed\xa0\x80"}': "not_utf8",
    b"  ": "not_json",
    b"{bad": "not_json",
    b'{"a": 1} junk': "not_json",
    b'{"a": 1}, 5]': "not_json",
    b"{},{}": "not_json",
    b'{"a": 1,}': "not_json",
    b'{"a": NaN}': "not_json",
    b'{"a": 01}': "not_json",
    b"{'a': 1}": "not_json",
    b'{"a": "line\nbreak"}': "not_json",
    b"\xef\xbb\xbf{}": "not_json",
    b"[1]": "not_object",
    b"null": "not_object",
}


def test_rejection_reason_reports_first_failed_check(spark):
    assert_maps(
        spark, "content BINARY", rejection_reason("content"), FILE_VALIDATION_CASES
    )


def test_parse_documents_matches_rejection_reasons_and_parses_valid_files_once(
    spark, capsys
):
    # Additional synthetic files: a duplicate key, and arrays that Spark's parser rejects.
    edge_cases = {
        b'{"a": 1, "a": 2}': None,
        b"[" + b"9" * 1200 + b"]": "not_object",
        b"[1": "not_json",
    }
    expected_reasons = FILE_VALIDATION_CASES | edge_cases
    parsed_df = parse_documents(
        make_dataframe(
            spark, "file_bytes BINARY", [(content,) for content in expected_reasons]
        )
    )
    assert {
        row.file_bytes: row.reason for row in parsed_df.collect()
    } == expected_reasons
    parsed_df.explain()
    [parse_step] = [
        line for line in capsys.readouterr().out.splitlines() if "parseJson" in line
    ]
    assert "EvalPython" not in parse_step and "CASE WHEN isnull(" in parse_step


def test_canonicalize_json_is_null_only_for_invalid_files(spark):
    cases = {
        content: reason is None for content, reason in FILE_VALIDATION_CASES.items()
    }
    assert_maps(spark, "content BINARY", isnotnull(canonicalize_json("content")), cases)


def test_validation_and_canonicalization_agree_on_oversized_json(spark):
    valid_members = [
        '"a": ' + "9" * 1200,
        f'"{"k" * 60_000}": 1',
        f'"a": "{"s" * 21_000_000}"',
        *('"a": ' + "[" * depth + "]" * depth for depth in (990, 2500)),
    ]
    members = [*valid_members, '"a": ' + "[" * 100_000 + "]" * 100_000]
    files_df = make_dataframe(
        spark, "content BINARY", [(f"{{{member}}}".encode(),) for member in members]
    )
    result_df = files_df.select(
        rejection_reason("content"), isnotnull(canonicalize_json("content"))
    )
    assert result_df.collect() == [(None, True)] * len(valid_members) + [
        ("not_json", False)
    ]


def test_canonicalize_json_normalizes_formatting_and_preserves_numeric_literals(spark):
    nested = {"z": [1, None, {"cached": True}], "é": 'a "b"\n\x1f/', "a": {}}
    cases = {
        b'{"b":1.50,"cached":true,"a":[17.0,-0,1E2],"timestampApi":5}': (
            '{"a": [17.0, -0, 1E2], "b": 1.50}'
        ),
        json.dumps(nested, indent=4).encode(): (
            json.dumps(nested, sort_keys=True, ensure_ascii=False)
        ),
        rb'{"half": "\ud800"}': r'{"half": "\ud800"}',
    }
    assert_maps(spark, "content BINARY", canonicalize_json("content"), cases)
