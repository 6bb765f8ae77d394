"""Group operations that stay parallel under data skew.

A window processes each group in one task, so a hot key such as a busy trainer or a placeholder ID
can stall a job. The top-N, lookup join and group scan helpers return the same results as standard
windows and joins without that risk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    desc,
    expr,
    flatten,
    get,
    lit,
    max_by,
    pmod,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from furlong.runtime import SPLIT_SKEW_SETTING, materialize, set_default_conf

# Groups up to this many rows are never split. The session setting overrides the default.
GROUP_ROWS_SETTING = "spark.furlong.maxGroupRows"
DEFAULT_GROUP_ROWS = 250_000
SLICES_PER_PARTITION = 4
BUCKETS_PER_PARTITION = 8


def summarize(
    rows: DataFrame, keys: Sequence[Column | str], /, **measures: str
) -> DataFrame:
    """Group by `keys` and aggregate, with each measure given as `name="SQL aggregate"`."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order`. Nulls rank lowest."""
    return top_n_per_group(
        rows, keys, [desc(column) for column in order], 1, "_rank"
    ).drop("_rank")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup`, which must have one row per key, using null-safe equality.

    Adaptive query execution splits a skewed join key only if both sides come directly from a
    shuffle, which is not true of a side just aggregated by that key. The null-safe comparison
    forces a separate shuffle of that smaller side. Unless the session overrides it, skew splitting
    is applied even if it adds a downstream shuffle.
    """
    set_default_conf(rows.sparkSession, SPLIT_SKEW_SETTING, "true")
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class GroupTotal:
    """A SQL aggregate over the row's whole group."""

    sql: str


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a non-nullable SQL expression, including the current row."""

    sql: str

    def state(self, window: WindowSpec) -> Column:
        """Return the running sum within the current slice."""
        return expr(f"sum({self.sql})").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def handed_on(self, state: Column) -> Column:
        """Return the subtotal to carry forward from a slice ending at this row."""
        return state

    def carried(self, summary_col: str, across_slices: WindowSpec) -> Column:
        """Return the sum of the subtotals of all preceding slices."""
        return F.sum(summary_col).over(
            across_slices.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(self, state: Column, carry: Column | None = None) -> Column:
        """Return the slice-local sum plus any total carried from preceding slices."""
        return state if carry is None else state + coalesce(carry, lit(0))


@dataclass(frozen=True)
class RecentValues:
    """The last `count` non-null values of a SQL expression before the current row, newest first."""

    sql: str
    count: int = 1

    def _lags(self, sql: str, window: WindowSpec) -> Column:
        offsets = range(1, self.count + 1)
        lags = [
            expr(f"lag({sql}, {offset}) IGNORE NULLS").over(window)
            for offset in offsets
        ]
        return array(*lags)

    def _newest(self, *values: Column) -> Column:
        return F.slice(array_compact(concat(*values)), 1, self.count)

    def state(self, window: WindowSpec) -> Column:
        """Return the lagged values within the current slice."""
        return self._lags(self.sql, window)

    def handed_on(self, state: Column) -> Column:
        """Return the values to carry forward from a slice ending at this row, or null if none."""
        values = self._newest(expr(f"array({self.sql})"), state)
        return when(size(values) > 0, values)

    def carried(self, summary_col: str, across_slices: WindowSpec) -> Column:
        """Return the values carried from preceding slices, newest first."""
        return flatten(array_compact(self._lags(summary_col, across_slices)))

    def result(self, state: Column, carry: Column | None = None) -> Column:
        """Return the latest `count` values from the slice-local and carried state."""
        return self._newest(state) if carry is None else self._newest(state, carry)


class PreviousValue(RecentValues):
    """The previous non-null value of a SQL expression. Null fields in a struct are preserved."""

    def result(self, state: Column, carry: Column | None = None) -> Column:
        """Return the latest value from the slice-local and carried state."""
        return get(state if carry is None else self._newest(state, carry), 0)


Measures = dict[str, GroupTotal | RunningSum | RecentValues]


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *passes: Measures,
) -> DataFrame:
    """Add the named window measures over each group sorted by `order`, which must break all ties.

    Later passes may reference columns from earlier ones. A skew check runs first, so `rows` should
    be cheap to read twice. Without skew, this uses a plain window. Otherwise the data is
    range-partitioned into balanced slices that are scanned independently, and per-slice summaries
    carry state across slice boundaries. Both strategies return the same rows.
    """
    if _has_skewed_group(rows, keys):
        return _scan_in_slices(rows, keys, order, passes)
    window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def to_column(measure: GroupTotal | RunningSum | RecentValues) -> Column:
        if isinstance(measure, GroupTotal):
            return expr(measure.sql).over(unbounded_window)
        return measure.result(measure.state(window))

    for measures in passes:
        rows = rows.withColumns(
            {name: to_column(measure) for name, measure in measures.items()}
        )
    return rows


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _has_skewed_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any group may exceed both the row limit and the average partition size.

    Counting rows per hash bucket gives an upper bound on group size with minimal shuffling.
    """
    limit = int(rows.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))
    n_partitions = _shuffle_partitions(rows)
    buckets = rows.groupBy(
        pmod(xxhash64(*keys), BUCKETS_PER_PARTITION * n_partitions)
    ).count()
    max_bucket_rows, total_rows = buckets.selectExpr("max(count)", "sum(count)").first()
    return bool(total_rows) and max_bucket_rows > max(limit, total_rows / n_partitions)


def _scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    passes: Sequence[Measures],
) -> DataFrame:
    n_slices = SLICES_PER_PARTITION * _shuffle_partitions(rows)
    rows = rows.repartitionByRange(n_slices, *keys, *order)
    rows = rows.withColumn("_slice", spark_partition_id())
    for measures in passes:
        rows = _scan_slices_once(rows, keys, order, measures)
    return rows.drop("_slice")


def _scan_slices_once(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Measures,
) -> DataFrame:
    totals = {name: m.sql for name, m in measures.items() if isinstance(m, GroupTotal)}
    scans = {name: m for name, m in measures.items() if name not in totals}
    slice_keys = [*keys, "_slice"]
    within_slice = Window.partitionBy(*slice_keys).orderBy(*order)
    across_slices = Window.partitionBy(*keys).orderBy("_slice")

    # Range boundaries are sampled, so materialize the slices to keep repeated reads consistent.
    states = {name: m.state(within_slice) for name, m in scans.items()}
    scanned = materialize(
        rows.withColumns({**states, "_step": F.row_number().over(within_slice)})
    )
    result = scanned
    if scans:
        summaries = scanned.groupBy(*slice_keys).agg(
            *(
                max_by(m.handed_on(col(name)), "_step").alias(name)
                for name, m in scans.items()
            )
        )
        carry = struct(
            *(m.carried(name, across_slices).alias(name) for name, m in scans.items())
        )
        result = join_lookup(
            result, summaries.select(*slice_keys, carry.alias("_carried")), slice_keys
        )
        result = result.withColumns(
            {
                name: m.result(col(name), col(f"_carried.{name}"))
                for name, m in scans.items()
            }
        )
    if totals:
        result = join_lookup(result, summarize(scanned, keys, **totals), keys)
    return result.drop("_step", "_carried")
