"""Streaming model inference on incoming feature rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from furlong.operators.groups import top_n_per_group
from furlong.runtime import concurrently
from furlong.scoring.alignment import RACE_HORSE_KEY, get_scoring_candidates
from furlong.scoring.models import Model
from furlong.scoring.ranking import score_runners
from furlong.sources.catalog import day_partitioned_spec
from furlong.sources.warehouse import Warehouse
from furlong.streaming.batches import Inbox, keep_latest, start_job

FEATURE_SCHEMA = """
    row_id BIGINT, race_id STRING, horse_id STRING, course_date DATE,
    course_heure_depart_ts TIMESTAMP, participant_num INT, discipline STRING, distance INT,
    nb_partants INT, age INT, sexe STRING, deferre STRING, driver_change BOOLEAN,
    nombre_courses INT, nombre_victoires INT, gains_carriere BIGINT, cote_reference STRING,
    indice_forme DOUBLE, indice_driver DOUBLE, ordre_arrivee INT, cote_directe DOUBLE
"""

LIVE_SCORES = day_partitioned_spec("live_scores", *RACE_HORSE_KEY)
TOP_PICKS = day_partitioned_spec("live_top_picks", "race_id", "pred_rank")
PICKS_PER_RACE = 3


def start_top_picks(
    warehouse: Warehouse,
    features: Inbox,
    model: Model,
    interval: str | None = None,
    schema: str = FEATURE_SCHEMA,
) -> StreamingQuery:
    """Maintain the top-scoring runners for each race.

    Every horse's latest score is stored, so it can re-enter the top picks when another is rescored.
    """
    scores_table = warehouse[LIVE_SCORES]

    def apply_batch(batch: DataFrame, _: int) -> None:
        batch_slice = scores_table.slice_of(batch)
        existing = scores_table.read(batch_slice, default_schema=batch.schema)
        latest_scores = keep_latest(RACE_HORSE_KEY, ["row_id"])(existing, batch)
        order_by = [desc("pred_score"), "horse_id"]
        picks = top_n_per_group(
            latest_scores, ["race_id"], order_by, PICKS_PER_RACE, "pred_rank"
        )
        concurrently(
            warehouse.spark,
            partial(scores_table.replace_days, latest_scores, batch_slice),
            partial(warehouse[TOP_PICKS].replace_days, picks, batch_slice),
        )

    stream = score_runners(
        get_scoring_candidates(features.stream(warehouse.spark, schema)), model
    )
    return start_job(warehouse, TOP_PICKS.name, stream, apply_batch, interval)
