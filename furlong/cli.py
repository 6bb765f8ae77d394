"""Command-line interface for running jobs from a scheduler. Dates use the DDMMYYYY format.

The exit status is 0 on success, 2 for an invalid argument and 3 when strict checks fail.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from furlong.features.store import (
    STORE_FEATURES,
    features_of_day,
    refresh_feature_store,
)
from furlong.functions.canonical import VOLATILE_KEYS
from furlong.functions.dates import RACE_TIMEZONE, parse_run_day
from furlong.operators.checks import ChecksFailed
from furlong.plans import (
    audit,
    daily,
    gated,
    ingest,
    morning,
    predict,
    star_schema,
    transform,
)
from furlong.runtime import build_session, ensure_min_partitions
from furlong.scoring import training
from furlong.scoring.alignment import get_scoring_candidates
from furlong.scoring.linear import TrainedModels
from furlong.scoring.models import ModelStore, TreeModels, UnknownModel
from furlong.sources.catalog import FEATURE_STORE, FEEDS
from furlong.sources.landing import Landing
from furlong.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXIT_REFUSED = 2
EXIT_CHECKS_FAILED = 3
MAX_DISPLAY_ROWS = 100

QUERY_PACKAGES = (
    "plans",
    "quality",
    "scoring",
    "features",
    "analytics",
    "identity",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"furlong.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def publish_sound_days(warehouse: Warehouse, strict: bool) -> None:
    """Publish the days in the raw tables that pass every layer's data quality checks."""
    raw_tables = {
        feed: ensure_min_partitions(warehouse[feed.raw].read()) for feed in FEEDS
    }
    gated.gated_refresh(warehouse, raw_tables, strict=strict)


def train(
    warehouse: Warehouse, features: str | None, day: date, model_run: str
) -> None:
    """Train a ranker on races before the given day, and save it under a run name."""
    feature_cols = training.PRE_RACE_FEATURES if features else STORE_FEATURES
    features_df = (
        warehouse.spark.read.parquet(features)
        if features
        else warehouse[FEATURE_STORE].read()
    )
    candidates = get_scoring_candidates(features_df)
    TrainedModels(warehouse).save(
        training.train_ranker(candidates, model_run, day, feature_cols)
    )


def score(
    warehouse: Warehouse,
    features: str | None,
    models: str | None,
    day: date,
    model_run: str,
) -> None:
    """Score a day's runners and upsert their predictions."""
    store = _get_model_store(warehouse, models)
    features_df = (
        warehouse.spark.read.parquet(features)
        if features
        else features_of_day(warehouse, day)
    )
    predict.predict_day(warehouse, features_df, store, f"{day:%d%m%Y}", model_run)


def run_morning(
    landing: Landing,
    warehouse: Warehouse,
    models: str | None,
    day: date,
    model_run: str,
    strict: bool,
) -> None:
    """Load yesterday's results and today's racecards, refresh marts and features, and score today."""
    store = _get_model_store(warehouse, models)
    morning.run_morning_pipeline(
        landing, warehouse, day, store, model_run, strict=strict
    )


def predictions(warehouse: Warehouse, day: date, output: str | None) -> None:
    """Write or show a day's predictions, sorted by predicted finish within each race."""
    _write_or_show(predict.read_ranked_predictions(warehouse, day), output)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a predefined query on an export, and write its result or show the first rows."""
    _write_or_show(discover_queries()[name](spark, data_dir), output)


def _get_model_store(warehouse: Warehouse, models_dir: str | None) -> ModelStore:
    return (
        TreeModels.from_export(warehouse.spark, models_dir)
        if models_dir
        else TrainedModels(warehouse)
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS)


# Maps each command to its handler and the options passed to it as keyword arguments.
COMMANDS = {
    "load-day": (ingest.load_day, "landing warehouse day"),
    "backfill": (ingest.backfill_history, "landing warehouse"),
    "transform": (transform.transform, "warehouse day full_refresh strict"),
    "build-marts": (star_schema.build_marts, "warehouse day full_refresh strict"),
    "refresh-day": (daily.refresh_day, "landing warehouse day full_refresh strict"),
    "restate-previous-day": (
        daily.restate_previous_day,
        "landing warehouse run_day strict",
    ),
    "rebuild-history": (daily.rebuild_history, "landing warehouse strict"),
    "catch-up": (daily.catch_up, "landing warehouse first_day last_day name strict"),
    "gated-refresh": (publish_sound_days, "warehouse strict"),
    "morning": (run_morning, "landing warehouse models day model_run strict"),
    "audit": (audit.audit_warehouse, "warehouse strict"),
    "reconcile": (audit.reconcile_full_refresh, "warehouse strict"),
    "build-features": (refresh_feature_store, "warehouse"),
    "train": (train, "warehouse features day model_run"),
    "predict": (score, "warehouse features models day model_run"),
    "predictions": (predictions, "warehouse day output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    today = datetime.now(ZoneInfo(RACE_TIMEZONE)).date()
    date_kwargs = {"type": parse_run_day, "metavar": "DDMMYYYY"}
    options = {
        "landing": {
            "required": True,
            "help": "folder of the landed files or delivery logs",
        },
        "warehouse": {"required": True, "help": "folder of the warehouse's tables"},
        "day": date_kwargs
        | {"default": today, "help": "the day to work on; today by default"},
        "run_day": date_kwargs
        | {"default": today, "help": "the day after the one to restate"},
        "first_day": date_kwargs | {"required": True},
        "last_day": date_kwargs | {"required": True},
        "name": {
            "default": "catch_up",
            "help": "a new name runs a finished range again",
        },
        "full_refresh": {"action": "store_true", "help": "rebuild from all history"},
        "strict": {"action": "store_true", "help": "fail when a layer's checks do"},
        "features": {"help": "a Parquet feature table; the warehouse's own by default"},
        "models": {
            "help": "folder of supplied tree models; the trained models by default"
        },
        "model_run": {"required": True, "help": "the model's run name"},
        "output": {"help": "a new folder for the result, as Parquet"},
        "volatile_keys": {
            "nargs": "*",
            "default": VOLATILE_KEYS,
            "help": "top-level keys that the source stamps anew on every fetch",
        },
    }
    parser = argparse.ArgumentParser(prog="furlong", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(function=handler)
        return subparser

    for name, (handler, option_names) in COMMANDS.items():
        subparser = add_command(name, handler)
        for option in option_names.split():
            subparser.add_argument(f"--{option.replace('_', '-')}", **options[option])
        if "landing" in option_names:
            subparser.add_argument("--volatile-keys", **options["volatile_keys"])
    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder of the export's tables"
    )
    query_parser.add_argument("--output", **options["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("furlong").setLevel(logging.INFO)
    handler = arguments.pop("function")
    spark = build_session()
    if "landing" in arguments:
        volatile_keys = tuple(arguments.pop("volatile_keys"))
        arguments["landing"] = Landing(spark, arguments["landing"], volatile_keys)
    if "warehouse" in arguments:
        arguments["warehouse"] = Warehouse(spark, arguments["warehouse"])
    else:
        arguments["spark"] = spark
    try:
        handler(**arguments)
    except (ChecksFailed, UnknownModel) as error:
        log.error("%s", error)
        return EXIT_CHECKS_FAILED if isinstance(error, ChecksFailed) else EXIT_REFUSED
    return 0
