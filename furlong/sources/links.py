"""Identify the stored races and runners affected by a batch of incoming versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.sources.catalog import day_partitioned_spec
from furlong.sources.manifest import Slice
from furlong.sources.warehouse import Table


def slices_to_rematch(cell_links: Table, updates: DataFrame) -> tuple[Slice, Slice]:
    """Return the race and runner slices to rejoin. Race rows in `updates` have a null runner key.

    A runner key is normally prefixed by its race key, so both map to the same *cell*, a
    (day, bucket) pair. When the cells differ, the link is recorded in `cell_links` so that a later
    update to the race also reprocesses the runner.
    """

    def build_cell_struct(key_expr: str) -> Column:
        day, bucket = day_partitioned_spec("", key_expr).cell()
        return struct(day.alias("day"), bucket.alias("bucket"))

    row_cell = build_cell_struct(f"coalesce({RUNNER_KEY}, {RACE_KEY})")
    cell_pairs = updates.select(
        row_cell.alias("runner"), build_cell_struct(RACE_KEY).alias("race")
    ).distinct()
    links = set(cell_pairs.collect())
    changed_cells = {cell for link in links for cell in link}
    if any(runner != race for runner, race in links):
        cross_cell_links = cell_pairs.filter("runner <> race")
        cell_links.merge(
            cross_cell_links,
            combine=lambda existing, new: existing.union(new).distinct(),
        )
    if cell_links.exists():
        links |= set(cell_links.read().collect())
    affected_cells = changed_cells | {
        runner for runner, race in links if race in changed_cells
    }
    runner_slice = Slice.around(affected_cells)
    return (
        Slice.around(
            affected_cells | {race for runner, race in links if runner in runner_slice}
        ),
        runner_slice,
    )
