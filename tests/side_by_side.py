"""Helpers to run small queries concurrently, since running them serially leaves most cores idle."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from furlong.cli import discover_queries

MAX_CONCURRENT_QUERIES = 6


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run the named queries to completion. Each future holds its query's Arrow table or exception."""
    queries = discover_queries()
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }


def get_selected_query_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct `name` parameter values of the requesting module's selected tests."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return list(
        dict.fromkeys(params["name"] for params in test_params if "name" in params)
    )
