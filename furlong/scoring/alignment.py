"""Select scoring candidates from a feature table and align their values with a model's inputs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import BooleanType, NumericType, StringType

from furlong.operators.groups import latest

# Matches a plain decimal number. Spark's built-in cast would also accept `1d`, `5f` and `NaN`.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

RACE_HORSE_KEY = ["race_id", "horse_id"]


@dataclass(frozen=True)
class FeatureList:
    """A model's ordered input features and the subset that is categorical."""

    columns: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def distinct(self) -> list[str]:
        """The deduplicated feature names, in order."""
        return list(dict.fromkeys(self.columns))

    @property
    def numeric(self) -> list[str]:
        """The deduplicated non-categorical feature names, in order."""
        return [name for name in self.distinct if name not in self.categorical]

    def value(self, df: DataFrame, name: str) -> Column:
        """Cast a feature to string if categorical, otherwise to double. Missing values are null.

        A value is missing if `df` has no column with exactly that name, or if the feature is
        numeric and the value is NaN, a date, or a string that is not a plain number.
        """
        data_type = df.schema[name].dataType if name in df.columns else None
        column = "NULL" if data_type is None else "`" + name.replace("`", "``") + "`"
        if name in self.categorical:
            return expr(f"string({column})")
        if isinstance(data_type, StringType):
            return expr(
                f"double(if({column} RLIKE r'{NUMBER_PATTERN}', {column}, NULL))"
            )
        if isinstance(data_type, NumericType | BooleanType):
            return expr(f"nanvl(double({column}), NULL)")
        return expr("double(NULL)")

    def as_struct(self, df: DataFrame) -> Column:
        """Pack the distinct features into a struct, which a pandas UDF receives as a DataFrame."""
        return struct(*(self.value(df, name).alias(name) for name in self.distinct))


def get_scoring_candidates(
    features: DataFrame, race_date: date | None = None
) -> DataFrame:
    """Return rows with non-null race and horse IDs, optionally filtered to one race date."""
    candidates = features.dropna(subset=RACE_HORSE_KEY)
    return (
        candidates.where(col("course_date") == race_date) if race_date else candidates
    )


def get_settled_races(candidates: DataFrame) -> DataFrame:
    """Return the IDs of races that have a winner."""
    return candidates.where("ordre_arrivee = 1").select("race_id").distinct()


def get_latest_outcomes(candidates: DataFrame) -> DataFrame:
    """Return the finish position and last odds from the latest row for each race and horse."""
    return latest(candidates, RACE_HORSE_KEY, ["row_id"]).select(
        *RACE_HORSE_KEY, "ordre_arrivee", "cote_directe"
    )


def align_features(candidates: DataFrame, features: FeatureList) -> DataFrame:
    """Return one row per candidate and feature, with the exact value passed to the model."""

    def build_struct(position: int, name: str) -> Column:
        value = features.value(candidates, name)
        null = lit(None)
        numeric_value, category_value = (
            (null, value) if name in features.categorical else (value, null)
        )
        return struct(lit(position), lit(name), numeric_value, category_value)

    structs = array(
        *(
            build_struct(position, name)
            for position, name in enumerate(features.columns, 1)
        )
    )
    fields = "feature_num: int, feature_name: string, numeric_value: double, category_value: string"
    return candidates.select("row_id", inline(structs.cast(f"array<struct<{fields}>>")))
