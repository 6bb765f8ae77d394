"""Operators for filtering a batch and merging it with existing rows."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, unix_date
from pyspark.sql.types import StructType

from furlong.functions.dates import Days


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types don't match the table's declared schema."""


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise on missing or extra columns or type mismatches, ignoring order and nullability."""
    expected, actual = (
        {f"{field.name} {field.dataType.simpleString()}" for field in fields}
        for fields in (schema, df.schema)
    )
    if expected != actual:
        raise SchemaMismatchError(
            f"{table_name} needs {sorted(expected - actual)} and doesn't take {sorted(actual - expected)}."
        )


def is_in_days(day_col: Column, days: Days) -> Column:
    """Return a boolean column, never null, indicating whether `day_col` is in `days`."""
    epoch, null_sentinel = date(1970, 1, 1), -(2**31)
    epoch_days = [(day - epoch).days if day else null_sentinel for day in days]
    return coalesce(unix_date(day_col), lit(null_sentinel)).isin(epoch_days)


def filter_days(
    df: DataFrame, day_col: Column, days: Days, keep: bool = True
) -> DataFrame:
    """Keep rows whose `day_col` is in `days`, or exclude them if `keep` is false."""
    return df.filter(is_in_days(day_col, days) == keep)


def filter_to_range(df: DataFrame, predicate: Column, column: str) -> DataFrame:
    """Filter `df` to the min/max range of `column` among the rows matching `predicate`.

    Computing the bounds reads only a column or two. Parquet statistics can then skip the wide rows
    outside the range, even if `predicate` itself can't be pushed down.
    """
    low, high = (
        df.filter(predicate).selectExpr(f"min({column})", f"max({column})").first()
    )
    return df.filter(df[column].between(low, high))


def incremental_merge(
    existing: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `batch` by dropping existing rows with matching keys and appending the whole batch.

    Rows whose key is not in the batch are retained. Keys containing a null never match, and the
    batch is not deduplicated.
    """
    unmatched = existing.join(batch.select(*key_cols), list(key_cols), "left_anti")
    return batch.unionByName(unmatched)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
