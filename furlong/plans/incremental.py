"""Incrementally maintain the two dimensions and three aggregates from batches of changes.

A batch reads stored races and runners only for the days it affects. The previous contribution of
those days is subtracted from running totals, and their new contribution is added. The totals count
each person per discipline, day and horse, so distinct counts, min/max values and main disciplines
also support retraction. The aggregates are then derived from the totals.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from furlong.functions.keys import RACE_KEY, RUNNER_KEY, key_day
from furlong.operators import marts
from furlong.operators.groups import latest, join_lookup, summarize
from furlong.plans.run import Run
from furlong.plans.star_schema import CleanRows
from furlong.runtime import materialize
from furlong.sources import catalog
from furlong.sources.archive import VERSION_ORDER
from furlong.sources.links import slices_to_rematch
from furlong.sources.manifest import Slice
from furlong.sources.warehouse import Table, TableSpec, Warehouse

CURRENT_RACES = catalog.day_partitioned_spec("current_races", RACE_KEY)
CURRENT_RUNNERS = catalog.day_partitioned_spec("current_runners", RUNNER_KEY)
CELL_LINKS = TableSpec("current_runner_links")
LATEST_APPEARANCES = TableSpec("horse_newest_appearances")
RACE_DIMENSION_BY_DAY = catalog.day_partitioned_spec(
    catalog.RACE_DIMENSION.name, RACE_KEY
)

# Checkpoint key for the ID of the last batch applied to a totals table.
BATCH = "batch"

_HORSE_ID = "participant_id_cheval"
_APPEARANCE_COLUMNS = [*marts.HORSE_DIMENSION_COLUMNS, *marts.RECENCY_ORDER, "row_id"]
_RACE_COLUMNS = [*marts.RACE_DIMENSION_COLUMNS, *VERSION_ORDER]
_RUNNER_COLUMNS = [
    *_APPEARANCE_COLUMNS,
    "loaded_at",
    RACE_KEY,
    "participant_driver",
    "participant_entraineur",
    "is_gagnant",
    "is_top_3",
]


@dataclass(frozen=True)
class _Aggregate:
    """An aggregate mart, with the functions that compute its additive totals and roll them up."""

    mart: TableSpec
    totals: Callable[[DataFrame, DataFrame], DataFrame]
    counts: tuple[str, ...]
    records: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_people(cls, mart: TableSpec, role: str) -> "_Aggregate":
        """Create the performance aggregate for drivers or trainers."""
        totals_fn = partial(marts.person_totals, role=role)
        count_cols = ("entries", "wins", "top3")
        return cls(
            mart, totals_fn, count_cols, partial(marts.person_records, role=role)
        )


_AGGREGATES = (
    _Aggregate.of_people(catalog.DRIVER_PERFORMANCE, "driver"),
    _Aggregate.of_people(catalog.TRAINER_PERFORMANCE, "entraineur"),
    _Aggregate(
        catalog.RACE_PROFILES,
        marts.profile_totals,
        ("runners", "races"),
        marts.profile_records,
    ),
)


@dataclass(frozen=True)
class _Change:
    """Snapshots of a table slice before and after a batch is applied."""

    before: DataFrame
    after: DataFrame

    @classmethod
    def of(cls, table: Table, table_slice: Slice, updates: DataFrame) -> "_Change":
        """Compute, but don't commit, an upsert of `updates`, which must all be in `table_slice`."""
        before = table.read(table_slice, default_schema=updates.schema)
        after = latest(before.unionByName(updates), table.spec.key, VERSION_ORDER)
        return cls(before, materialize(after))

    def added(self) -> DataFrame:
        """Return the row versions that became current."""
        return self.after.join(self.before, "row_id", "left_anti")

    def replaced(self) -> DataFrame:
        """Return the row versions that were superseded."""
        return self.before.join(self.after, "row_id", "left_anti")


def apply_changes(warehouse: Warehouse, changes: CleanRows) -> bool:
    """Upsert clean races and runners for any days. Each row needs `loaded_at` and `row_id`.

    The first batch builds the marts. Returns whether anything changed: empty batches, replayed
    batches and stale versions are no-ops. After a failure, retry the same batch before the next.
    """
    races = warehouse[CURRENT_RACES]
    runners = warehouse[CURRENT_RUNNERS]
    with Run(warehouse) as run:
        new_races, new_runners = run.concurrently(
            partial(materialize, changes.races.select(_RACE_COLUMNS)),
            partial(materialize, changes.runners.select(_RUNNER_COLUMNS)),
        )
        incoming = new_runners.unionByName(new_races, allowMissingColumns=True)
        race_slice, runner_slice = slices_to_rematch(warehouse[CELL_LINKS], incoming)
        race_change, runner_change = run.concurrently(
            partial(_Change.of, races, race_slice, new_races),
            partial(_Change.of, runners, runner_slice, new_runners),
        )
        # The runners table commits last, so a batch ID based on its version is stable on retry.
        batch_id = runners.version() + 1
        last_batch_complete = batch_id > 1 and races.mark(BATCH) != batch_id
        if (
            last_batch_complete
            and race_change.added().isEmpty()
            and runner_change.added().isEmpty()
        ):
            return False

        race_dim = marts.race_dimension(race_change.after)
        run.concurrently(
            partial(
                warehouse[RACE_DIMENSION_BY_DAY].replace_days, race_dim, race_slice
            ),
            partial(_update_horses, warehouse, runner_change),
            *(
                partial(
                    _update_aggregate,
                    warehouse,
                    aggregate,
                    race_change,
                    runner_change,
                    batch_id,
                )
                for aggregate in _AGGREGATES
            ),
        )
        races.replace_days(race_change.after, race_slice, marks={BATCH: batch_id})
        runners.replace_days(runner_change.after, runner_slice, marks={BATCH: batch_id})
    return True


def _update_aggregate(
    warehouse: Warehouse,
    aggregate: _Aggregate,
    races: _Change,
    runners: _Change,
    batch: int,
) -> None:
    def compute_signed_totals(
        runners_df: DataFrame, races_df: DataFrame, sign: int
    ) -> DataFrame:
        fact = runners_df.drop("course_date").withColumnRenamed(RACE_KEY, "course_id")
        totals = aggregate.totals(fact, races_df)
        return totals.withColumns({name: sign * col(name) for name in aggregate.counts})

    def sum_totals(left: DataFrame, right: DataFrame) -> DataFrame:
        group_keys = [name for name in left.columns if name not in aggregate.counts]
        sum_exprs = {name: f"sum({name})" for name in aggregate.counts}
        has_nonzero_count = " OR ".join(f"{name} <> 0" for name in aggregate.counts)
        return summarize(left.unionByName(right), group_keys, **sum_exprs).filter(
            has_nonzero_count
        )

    table = warehouse[
        TableSpec(f"{aggregate.mart.name}_totals", day=partial(col, "course_date"))
    ]
    if table.mark(BATCH) != batch:
        retractions = compute_signed_totals(runners.before, races.before, -1)
        delta = sum_totals(
            compute_signed_totals(runners.after, races.after, 1), retractions
        )
        table.merge(materialize(delta), combine=sum_totals, marks={BATCH: batch})
    warehouse[aggregate.mart].full_refresh(aggregate.records(table.read()))


def _update_horses(warehouse: Warehouse, runners: _Change) -> None:
    """Update each horse's latest appearance and the file days on which it has ever appeared."""
    table = warehouse[LATEST_APPEARANCES]
    replaced = runners.replaced()
    file_days_col = array(key_day(RUNNER_KEY)).alias("file_days")
    added = runners.added().select(*_APPEARANCE_COLUMNS, file_days_col)
    existing = table.read(default_schema=added.schema)

    # Fall back to a horse's history if its latest row is retracted and no added row is as recent.
    recency = f"struct({', '.join(marts.RECENCY_ORDER)})"
    retracted = existing.join(replaced, "row_id", "left_semi")
    retracted = join_lookup(
        retracted, summarize(added, [_HORSE_ID], best=f"max({recency})"), [_HORSE_ID]
    )
    retracted = materialize(retracted.filter(f"best IS NULL OR best < {recency}"))
    days = [
        day for (day,) in retracted.select(explode("file_days")).distinct().collect()
    ]
    history = warehouse[CURRENT_RUNNERS].read(
        days, default_schema=runners.before.schema
    )
    history = join_lookup(
        history, retracted.select(_HORSE_ID), [_HORSE_ID], "left_semi"
    )

    candidates = existing.unionByName(
        history.select(*_APPEARANCE_COLUMNS, file_days_col)
    ).unionByName(added)
    horses = summarize(
        candidates.join(
            replaced.selectExpr("row_id", "true AS is_gone"), "row_id", "left"
        ),
        [_HORSE_ID],
        newest=f"max_by(struct({', '.join(_APPEARANCE_COLUMNS)}), if(is_gone, NULL, {recency}))",
        file_days="array_distinct(flatten(collect_set(file_days)))",
    )
    written = table.full_refresh(
        horses.filter("newest IS NOT NULL").select("newest.*", "file_days")
    )
    warehouse[catalog.HORSE_DIMENSION].full_refresh(
        written.select(marts.HORSE_DIMENSION_COLUMNS)
    )
