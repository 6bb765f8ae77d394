"""Not-null, unique and foreign-key checks.

Each check accepts grouping columns, `by`, and validates every group independently in one pass.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from furlong.operators.groups import summarize
from furlong.operators.merging import require_schema, union_all

log = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """Raised when a data quality rule fails under strict validation."""


@dataclass(frozen=True)
class TableRules:
    """Constraints for one table. `references` maps a foreign key to its parent table and column."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> set[str]:
        """The columns of this table that the rules check."""
        return {*self.not_null, *self.unique, *self.references}

    def listed(self) -> list[tuple[str, str]]:
        """Return a (column, rule name) pair for each rule, as named in the quality report."""
        rules = {
            "not_null": self.not_null,
            "unique": self.unique,
            "relationships": self.references,
        }
        return [(column, rule) for rule, columns in rules.items() for column in columns]


def check_not_null(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count nulls in a single scan, returning `failures` per `column_name`."""
    counts = summarize(
        df, by, **{column: f"count_if({column} IS NULL)" for column in columns}
    )
    return counts.unpivot(list(by), None, "column_name", "failures")


def check_unique(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return duplicate non-null values, with their row counts in `n_records`."""
    counts = summarize(
        df.filter(f"{column} IS NOT NULL"), [*by, column], n_records="count(*)"
    )
    return counts.filter("n_records > 1")


def check_relationship(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return non-null foreign keys missing from `parent`, with their row counts in `n_records`."""
    child_keys = summarize(
        child.filter(f"{column} IS NOT NULL"), [*by, column], n_records="count(*)"
    )
    parent_keys = parent.selectExpr(*by, f"{parent_column} AS {column}")
    return child_keys.join(parent_keys, [*by, column], "left_anti")


def build_quality_report(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, TableRules],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per table, column and rule with its `failures` count, including zeros.

    `unique` counts distinct duplicated values; the other rules count rows. Rules that reference a
    table missing from `tables` are skipped with a warning.
    """
    results = []

    def add_result(table: str, rule: str, column: str, counts: DataFrame) -> None:
        labels = [
            f"'{table}' AS table_name",
            f"{column} AS column_name",
            f"'{rule}' AS rule_name",
        ]
        results.append(
            counts.selectExpr(*by, *labels, "coalesce(failures, 0) AS failures")
        )

    def count_failures(df: DataFrame, violations: DataFrame, agg_sql: str) -> DataFrame:
        counts = summarize(violations, by, failures=agg_sql)
        return (
            df.select(*by).distinct().join(counts, list(by), "left") if by else counts
        )

    for name, df in tables.items():
        table_rules = rules[name]
        if table_rules.not_null:
            add_result(
                name,
                "not_null",
                "column_name",
                check_not_null(df, table_rules.not_null, by),
            )
        for column in table_rules.unique:
            duplicates = check_unique(df, column, by)
            add_result(
                name,
                "unique",
                f"'{column}'",
                count_failures(df, duplicates, "count(*)"),
            )
        for column, (parent, parent_column) in table_rules.references.items():
            if parent in tables:
                orphans = check_relationship(
                    df, column, tables[parent], parent_column, by
                )
                add_result(
                    name,
                    "relationships",
                    f"'{column}'",
                    count_failures(df, orphans, "sum(n_records)"),
                )
            else:
                log.warning(
                    "%s.%s is not checked, as %s is absent.", name, column, parent
                )
    return union_all(results)


def failed_rules(report: DataFrame) -> list[str]:
    """Return a message for each failed rule. `report` must have one row per rule."""
    return sorted(
        "{}.{} {}: {}".format(*rule) for rule in report.collect() if rule.failures
    )


def enforce_contract(df: DataFrame, schema: StructType, primary_key: str) -> DataFrame:
    """Return `df` in `schema` column order, raising if its types or primary key are invalid."""
    require_schema(df, schema, "The table")
    rules = TableRules(not_null=[primary_key], unique=[primary_key])
    if failures := failed_rules(build_quality_report({"rows": df}, {"rows": rules})):
        raise ChecksFailed("; ".join(failures))
    return df.select(schema.names)
