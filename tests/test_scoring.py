"""Test feature alignment, scoring, explanations and prediction storage against brute-force results."""

import math
import random
from decimal import Decimal

import pytest

from furlong.plans.predict import PredictionReport, predict_day
from furlong.scoring.alignment import FeatureList, align_features
from furlong.sources.catalog import PREDICTIONS, REJECTED_PREDICTIONS
from tests.builders import (
    DAY,
    FEATURES_SCHEMA,
    MODEL_NODES_SCHEMA,
    MODEL_RUNS_SCHEMA,
    FormModel,
    at,
    make_dataframe,
    collect_sorted_rows,
)

FEATURE_COLUMNS = [
    "indice_forme",
    "discipline",
    "driver_change",
    "cote_reference",
    "absent",
]


def make_random_nodes(rng: random.Random) -> dict:
    """Generate trees with repeated split features, an unlisted feature, missing nodes and null leaves."""
    nodes = {}
    for tree_id in range(6):
        for node_id in range(1, 32):
            is_leaf = node_id >= 16 or rng.random() < 0.1
            if rng.random() > 0.04:
                nodes[tree_id, node_id] = (
                    (
                        None
                        if is_leaf
                        else rng.choice([*FEATURE_COLUMNS, "participant_num"])
                    ),
                    rng.choice([0.0, 0.5, 2.0, 5.0, None]),
                    rng.choice([["PLAT"], ["TROT", ""], None]),
                    rng.random() < 0.5,
                    rng.choice([None] + [rng.uniform(-1, 1)] * 9),
                )
    return nodes


def compute_reference_score(nodes: dict, feature_values: dict) -> float:
    total = 0.0
    for tree_id in range(6):
        node_id = 1
        while (tree_id, node_id) in nodes:
            feature, threshold, categories, missing_left, leaf_value = nodes[
                tree_id, node_id
            ]
            if feature is None:
                total += leaf_value or 0.0
                break
            value = feature_values.get(feature)
            if value is None:
                go_left = missing_left
            elif isinstance(value, str):
                go_left = value in (categories or [])
            else:
                go_left = threshold is not None and value <= threshold
            node_id = 2 * node_id + (not go_left)
    return total


def test_align_features_coerces_values_strictly(spark):
    cases = {" 4.5 ": 4.5, "-.5": -0.5, "+3.": 3.0, "1.2e1": 12.0}
    cases |= dict.fromkeys(
        ["4,5", "1d", "5f", "NaN", "Infinity", "", "4\n", "0x1p3", None]
    )
    rows = [
        (n, "R", "H", 1, DAY, "", True, text, math.nan) for n, text in enumerate(cases)
    ]
    feature_names = (
        "cote_reference",
        "driver_change",
        "indice_forme",
        "course_date",
        "ROW_ID",
    )
    features = FeatureList((*feature_names, "discipline"), categorical=("discipline",))
    actual = collect_sorted_rows(
        align_features(make_dataframe(spark, FEATURES_SCHEMA, rows), features)
    )
    assert [row[3] for row in actual if row[1] == 1] == list(cases.values())
    assert [row[3:] for row in actual[1:6]] == [
        (1.0, None),
        *[(None, None)] * 3,
        (None, ""),
    ]


def test_predictions_are_upserted_by_race_and_horse(spark, warehouse):
    def run_prediction(hour: int, day: str, *scores: tuple) -> PredictionReport:
        rows = [
            dict(
                row_id=n,
                race_id="R",
                horse_id=horse,
                participant_num=n,
                indice_forme=score,
            )
            | {"course_date": DAY}
            for n, (horse, score) in enumerate(scores)
        ]
        features_df = make_dataframe(spark, FEATURES_SCHEMA, rows)
        return predict_day(
            warehouse, features_df, FormModel(), day, "form", now=at(hour)
        )

    assert run_prediction(3, "16042026", ("A", 1.0)).scored_rows == 0
    assert not warehouse[PREDICTIONS].exists()

    report = run_prediction(
        4, "15042026", ("A", 1.0), ("B", -0.000005), (None, 1.0), ("L" * 101, 1.0)
    )
    assert report == PredictionReport(DAY, "form", scored_rows=3, quarantined_rows=1)
    run_prediction(5, "15042026", ("A", 0.123456), ("C", 1.0), ("C", 1.0), ("C", 2.0))

    columns = ("horse_id", "participant_num", "pred_score", "ingested_at", "updated_at")
    assert collect_sorted_rows(warehouse[PREDICTIONS].read(), *columns) == [
        ("A", 0, Decimal("0.12346"), at(4), at(4)),
        ("B", 1, Decimal("-0.00001"), at(4), at(4)),
        ("C", 2, Decimal("1.00000"), at(5), at(5)),
    ]
    assert collect_sorted_rows(warehouse[REJECTED_PREDICTIONS].read(), "horse_id") == [
        ("L" * 101,)
    ]
