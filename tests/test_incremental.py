"""Test that incrementally updated marts match a full rebuild from all record versions."""

import pytest

from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators import marts
from furlong.operators.groups import latest
from furlong.plans import incremental, star_schema
from furlong.plans.star_schema import CleanRows
from furlong.runtime import materialize
from furlong.sources import catalog
from furlong.sources.archive import VERSION_ORDER, Archive
from furlong.sources.warehouse import Table
from tests.builders import read_last_write_values, collect_sorted_rows
from tests.tiny_export import APRIL, FEBRUARY, MAY, write_tiny_export


def rebuild_tables(races_df, runners_df) -> dict:
    races_df = latest(races_df, [RACE_KEY], VERSION_ORDER)
    runners_df = latest(runners_df, [RUNNER_KEY], VERSION_ORDER)
    fact_df = marts.build_participation_fact(runners_df, races_df)
    return {
        spec: build(fact_df, races_df) for spec, build in star_schema.AGGREGATES.items()
    } | {
        catalog.RACE_DIMENSION: marts.race_dimension(races_df),
        catalog.HORSE_DIMENSION: marts.horse_dimension(runners_df),
    }


def test_revised_rows_are_retracted_exactly_once_after_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    write_tiny_export(tmp_path)
    archive = Archive(spark, str(tmp_path))
    races_df = materialize(archive.clean_races(keep=VERSION_ORDER))
    runners_df = materialize(archive.clean_runners(keep=VERSION_ORDER))
    initial_batch = CleanRows(races_df.filter(f"{RACE_KEY} <> '{APRIL}'"), runners_df)
    assert incremental.apply_changes(warehouse, initial_batch)

    # April's race arrives after its runners. The latest runs of A and C are reassigned to another horse.
    revised_df = runners_df.filter(
        f"{RUNNER_KEY} IN ('{MAY}_P1', '{FEBRUARY}_P3')"
    ).withColumns(
        {
            "row_id": runners_df.row_id + 100,
            "participant_id_cheval": runners_df[RUNNER_KEY].substr(1, 4),
            "participant_driver": runners_df.participant_entraineur,
        }
    )
    batch = CleanRows(races_df.filter(f"{RACE_KEY} = '{APRIL}'"), revised_df)
    original_replace_days = Table.replace_days

    def fail_on_final_write(table, *args, **kwargs):
        if table.spec is incremental.CURRENT_RUNNERS:
            raise ConnectionError
        original_replace_days(table, *args, **kwargs)

    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(Table, "replace_days", fail_on_final_write)
        incremental.apply_changes(warehouse, batch)
    assert incremental.apply_changes(warehouse, batch)
    assert not incremental.apply_changes(warehouse, batch)
    assert not incremental.apply_changes(
        warehouse, CleanRows(races_df.limit(0), runners_df.limit(0))
    )

    for spec, expected_df in rebuild_tables(
        races_df, runners_df.union(revised_df)
    ).items():
        assert collect_sorted_rows(warehouse[spec].read()) == collect_sorted_rows(
            expected_df
        ), spec.name
    rewritten_race_keys = read_last_write_values(
        warehouse, incremental.CURRENT_RUNNERS, RACE_KEY
    )
    assert set(rewritten_race_keys) == {FEBRUARY, APRIL, MAY}
