"""Manifests that track the partition directories in the current version of a table.

Writes spanning a few days are partitioned by day and key bucket. Longer date ranges use one
directory per day or per month, so years of history don't produce tens of thousands of small files.
Updates are copy-on-write: new directories are written and replace the old ones in the manifest.
"""

import json
from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from furlong.functions.dates import Days

BUCKETS = 16
ALL_BUCKETS = frozenset(range(BUCKETS))

# Partition columns, stored only in directory names. The day is a date ordinal, or 0 if null.
WRITE, DAY, BUCKET = "_write", "_day", "_bucket"
EPOCH = date(1970, 1, 1).toordinal()

# Sentinel buckets: the partition holds all buckets of its day, or of the month starting that day.
WHOLE_DAY, WHOLE_MONTH = -1, -2

# A write that could exceed this many directories falls back to daily, then monthly, partitions.
MAX_FOLDERS = 128


def ordinal(day: date | None) -> int:
    """Convert a date to its partition value: its ordinal, or 0 for None."""
    return day.toordinal() if day else 0


@dataclass(frozen=True)
class Slice:
    """A set of days and buckets that limits the scope of a read or merge."""

    days: frozenset[date | None]
    buckets: frozenset[int] = ALL_BUCKETS

    @classmethod
    def of(cls, days: Days | Self) -> Self:
        """Build a slice covering all buckets of `days`, or return an existing slice unchanged."""
        return days if isinstance(days, cls) else cls(frozenset(days))

    @classmethod
    def around(cls, cells: Iterable[tuple[date | None, int]]) -> Self:
        """Build the smallest slice containing the given (day, bucket) pairs."""
        cells = list(cells)
        return cls(
            frozenset(day for day, _ in cells), frozenset(bucket for _, bucket in cells)
        )

    def __contains__(self, cell: tuple[date | None, int]) -> bool:
        day, bucket = cell
        return day in self.days and bucket in self.buckets

    @cached_property
    def ordinals(self) -> frozenset[int]:
        """The slice's days as ordinal partition values."""
        return frozenset(map(ordinal, self.days))

    def condition(self) -> Column:
        """Return the partition pruning predicate for this slice."""
        if not self.days:
            return lit(False)
        days_sql = ", ".join(map(str, self.ordinals))
        buckets_sql = ", ".join(map(str, [WHOLE_DAY, *self.buckets]))
        return expr(f"{DAY} IN ({days_sql}) AND {BUCKET} IN ({buckets_sql})")


class Partition(NamedTuple):
    """The output of one write for a single bucket of a day, a whole day or a whole month."""

    write: str
    day: int
    bucket: int

    @property
    def folder(self) -> str:
        """The partition path, relative to the table's data directory."""
        return f"{WRITE}={self.write}/{DAY}={self.day}/{BUCKET}={self.bucket}"

    @property
    def ordinals(self) -> range:
        """The date ordinals covered by this partition."""
        if self.bucket != WHOLE_MONTH:
            return range(self.day, self.day + 1)
        month_start = date.fromordinal(self.day)
        return range(
            self.day, self.day + monthrange(month_start.year, month_start.month)[1]
        )

    @property
    def buckets(self) -> frozenset[int]:
        """The buckets covered by this partition."""
        return (
            ALL_BUCKETS
            if self.bucket in (WHOLE_DAY, WHOLE_MONTH)
            else frozenset([self.bucket])
        )

    def overlaps(self, table_slice: Slice) -> bool:
        """Return whether this partition can contain rows in the slice."""
        return bool(
            table_slice.ordinals.intersection(self.ordinals)
            and table_slice.buckets & self.buckets
        )

    def straddles(self, table_slice: Slice) -> bool:
        """Return whether this partition can contain rows both inside and outside the slice."""
        is_contained = (
            table_slice.ordinals.issuperset(self.ordinals)
            and table_slice.buckets >= self.buckets
        )
        return self.overlaps(table_slice) and not is_contained


def assign_partitions(
    df: DataFrame, write_slice: Slice, rewritten_partitions: Iterable[Partition]
) -> DataFrame:
    """Coarsen the day and bucket columns as needed to limit the number of output directories.

    All rows must fall within `write_slice` or `rewritten_partitions`. The latest month is never
    coarsened beyond daily partitions, because upcoming merges will target it.
    """
    days = set(write_slice.ordinals)
    buckets = set(write_slice.buckets)
    for partition in rewritten_partitions:
        days.update(partition.ordinals)
        buckets.update(partition.buckets)
    if len(days) * len(buckets) <= MAX_FOLDERS:
        return df
    if len(days) <= MAX_FOLDERS:
        return df.withColumn(BUCKET, lit(WHOLE_DAY))
    latest_month_start = date.fromordinal(max(days)).replace(day=1).toordinal()
    is_earlier_month = f"{DAY} > 0 AND {DAY} < {latest_month_start}"
    month_start = f"{DAY} + 1 - dayofmonth(date_from_unix_date({DAY} - {EPOCH}))"
    return df.withColumns(
        {
            DAY: expr(f"if({is_earlier_month}, {month_start}, {DAY})"),
            BUCKET: expr(f"if({is_earlier_month}, {WHOLE_MONTH}, {WHOLE_DAY})"),
        }
    )


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. `marks` holds job checkpoints, committed with their data."""

    version: int = 0
    schema: dict | None = None
    partitions: tuple[Partition, ...] = ()
    marks: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a manifest produced by `to_json`."""
        content = json.loads(text)
        if "partitions" not in content:
            raise ValueError(
                "The table has an older layout. Rebuild it in a new warehouse."
            )
        return cls(
            **content
            | {"partitions": tuple(map(Partition._make, content["partitions"]))}
        )

    def to_json(self) -> str:
        """Serialize the manifest to JSON."""
        return json.dumps(vars(self))

    def without(self, table_slice: Slice) -> Self:
        """Return a copy with the same version, excluding partitions that overlap the slice."""
        return replace(
            self,
            partitions=tuple(p for p in self.partitions if not p.overlaps(table_slice)),
        )
