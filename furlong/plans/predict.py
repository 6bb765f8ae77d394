"""The daily prediction job."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, struct

from furlong.functions.dates import Days, parse_run_day
from furlong.operators.groups import summarize, top_n_per_group
from furlong.plans.run import Run
from furlong.runtime import materialize
from furlong.scoring.alignment import get_scoring_candidates
from furlong.scoring.models import ModelStore
from furlong.scoring.ranking import rank_predictions, score_runners
from furlong.sources.catalog import PREDICTIONS, REJECTED_PREDICTIONS
from furlong.sources.manifest import ordinal
from furlong.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = """
    race_id STRING, horse_id STRING, participant_num INT, pred_score DECIMAL(10, 5),
    prediction_date DATE, model_run STRING, ingested_at TIMESTAMP, updated_at TIMESTAMP
"""

# Maximum id lengths, in characters, accepted by consumers of the prediction table.
MAX_RACE_ID_LENGTH = 50
MAX_HORSE_ID_LENGTH = 100
HAS_TOO_LONG_ID = f"(length(race_id) > {MAX_RACE_ID_LENGTH} OR length(horse_id) > {MAX_HORSE_ID_LENGTH})"


@dataclass(frozen=True)
class PredictionReport:
    """The number of rows scored for a day, and how many of those were quarantined."""

    day: date
    model_run: str
    scored_rows: int
    quarantined_rows: int


def predict_day(
    warehouse: Warehouse,
    features: DataFrame,
    models: ModelStore,
    day: str,
    model_run: str,
    *,
    now: datetime | None = None,
) -> PredictionReport:
    """Score the runners for `day`, given as DDMMYYYY, and upsert their predictions.

    An invalid day or unknown model run raises an error. A day without runners is a no-op.
    """
    race_day = parse_run_day(day)
    model = models.load(model_run)
    with Run(warehouse, now) as run:
        scored = materialize(
            score_runners(get_scoring_candidates(features, race_day), model)
        )
        measures = {"rows": "count(*)", "bad": f"count_if({HAS_TOO_LONG_ID})"}
        counts = summarize(
            scored, [PREDICTIONS.day().alias("day")], **measures
        ).collect()
        days = [row.day for row in counts]
        scored_count = sum(row.rows for row in counts)
        rejected_count = sum(row.bad for row in counts)
        if rejected_count:
            rejected = scored.filter(HAS_TOO_LONG_ID).withColumn(
                "row_id", expr("string(row_id)")
            )
            warehouse[REJECTED_PREDICTIONS].merge(rejected, days)
        if scored_count > rejected_count:
            existing = warehouse[PREDICTIONS].read(
                days, default_schema=PREDICTION_SCHEMA
            )
            accepted = scored.filter(f"NOT {HAS_TOO_LONG_ID}")
            batch = upsert_predictions(existing, accepted, race_day, run.now)
            warehouse[PREDICTIONS].merge(
                batch, days, marks=_build_file_days_mark(warehouse, race_day, days)
            )
    report = PredictionReport(
        race_day, model_run, scored_rows=scored_count, quarantined_rows=rejected_count
    )
    log.log(logging.INFO if scored_count else logging.WARNING, "%s", report)
    return report


def read_ranked_predictions(warehouse: Warehouse, day: date) -> DataFrame:
    """Return the stored predictions for a race date, ordered by race and predicted rank.

    The read is pruned to the file days that `predict_day` recorded for the date. If none were
    recorded, e.g. for predictions loaded another way, it falls back to a full scan.
    """
    table = warehouse[PREDICTIONS]
    day_ordinals = table.mark(_file_days_mark_key(day))
    file_days = day_ordinals and [
        date.fromordinal(n) if n else None for n in day_ordinals
    ]
    predictions = table.read(file_days, default_schema=PREDICTION_SCHEMA)
    ranked = rank_predictions(predictions.filter(col("prediction_date") == day))
    return ranked.orderBy("race_id", "pred_rank")


def _file_days_mark_key(race_day: date) -> str:
    return f"file days of {race_day}"


def _build_file_days_mark(
    warehouse: Warehouse, race_day: date, file_days: Days
) -> dict:
    existing_ordinals = warehouse[PREDICTIONS].mark(_file_days_mark_key(race_day)) or []
    return {
        _file_days_mark_key(race_day): sorted(
            {*existing_ordinals, *map(ordinal, file_days)}
        )
    }


def upsert_predictions(
    existing: DataFrame, scored: DataFrame, day: date, now: datetime
) -> DataFrame:
    """Build the rows to upsert by race and horse, preserving both timestamps for existing keys.

    Deduplication keeps the lowest score per key, breaking ties by the highest `row_id`.
    """
    merge_keys = list(PREDICTIONS.key)
    existing_timestamps = existing.selectExpr(
        *merge_keys, "struct(ingested_at, updated_at) AS stamps"
    )
    new_timestamps = struct(lit(now).alias("ingested_at"), lit(now).alias("updated_at"))
    return (
        top_n_per_group(
            scored, merge_keys, ["pred_score", desc("row_id")], 1, "copy_num"
        )
        .join(existing_timestamps, merge_keys, "left")
        .withColumn("stamps", coalesce("stamps", new_timestamps))
        .selectExpr(
            *merge_keys,
            "participant_num",
            "try_cast(pred_score AS DECIMAL(10, 5)) AS pred_score",
            f"DATE '{day}' AS prediction_date",
            "model_run",
            "stamps.*",
        )
    )
