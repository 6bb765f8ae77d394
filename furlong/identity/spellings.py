"""Detection of people whose records are split across several spellings of their name."""

from pyspark.sql import DataFrame

from furlong.analytics.people import unpivot_by_role
from furlong.functions.names import person_match_key
from furlong.operators.groups import join_lookup, summarize
from furlong.runtime import materialize


def person_name_variants(runners: DataFrame) -> DataFrame:
    """Return variant spellings of driver, trainer and owner names, with the preferred spelling."""
    name_counts = summarize(
        unpivot_by_role(runners), ["role_name", "person"], runners="count(*)"
    )
    spellings = materialize(
        name_counts.withColumn("match_key", person_match_key("person"))
    )
    name_groups = summarize(
        spellings.filter("match_key <> ''"),
        ["role_name", "match_key"],
        spellings="count(*)",
        preferred="min_by(person, struct(-runners, person))",
    )
    variants = join_lookup(
        spellings,
        name_groups.filter("spellings > 1"),
        ["role_name", "match_key"],
        "inner",
    )
    return variants.selectExpr(
        "role_name", "person AS spelling", "match_key", "runners", "preferred"
    )
