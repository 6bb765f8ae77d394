"""Morning pipeline: load yesterday's results and today's race cards, then score today's races."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from furlong.features.store import features_of_day
from furlong.operators.groups import join_lookup
from furlong.plans import daily, ingest, predict
from furlong.plans.run import Run
from furlong.scoring.alignment import RACE_HORSE_KEY
from furlong.scoring.models import ModelStore
from furlong.sources.landing import Landing
from furlong.sources.warehouse import Warehouse

DISPLAY_FEATURES = ["prior_starts", "driver_wins_30"]


def run_morning_pipeline(
    landing: Landing,
    warehouse: Warehouse,
    day: date,
    models: ModelStore,
    model_run: str,
    *,
    now: datetime | None = None,
    strict: bool = False,
) -> predict.PredictionReport:
    """Process the files for `day` and the previous day through all layers, then score `day`.

    Both days run as one batch. An unknown model run raises an error before any data is loaded.
    """
    now = now or datetime.now(UTC)
    models.load(model_run)
    days = [day - timedelta(days=1), day]
    with Run(warehouse, now, strict) as run:
        ingest.upsert_days(run, landing, days)
        daily.run_downstream_layers(run, days)
    features = features_of_day(warehouse, day)
    return predict.predict_day(
        warehouse, features, models, f"{day:%d%m%Y}", model_run, now=now
    )


def build_morning_report(warehouse: Warehouse, day: date) -> DataFrame:
    """Return a day's stored predictions with selected features, ordered by race and rank."""
    join_keys = [*RACE_HORSE_KEY, "participant_num"]
    features = features_of_day(warehouse, day).filter(f"NOT {predict.HAS_TOO_LONG_ID}")
    display_features = features.select(*join_keys, *DISPLAY_FEATURES)
    report = join_lookup(
        predict.read_ranked_predictions(warehouse, day), display_features, join_keys
    )
    columns = [*join_keys, "pred_score", "model_run", "pred_rank", *DISPLAY_FEATURES]
    return report.select(columns).orderBy("race_id", "pred_rank")
