"""Exact decimal ratios. Floating point rounds 23/160 to 14.37% instead of the correct 14.38%."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

ODDS_TYPE = "decimal(5,1)"


def career_rate(numerator: str, denominator: str) -> Column:
    """Divide two ints to 20 decimal places; null on overflow or a non-positive denominator."""
    quotient = (
        f"CAST({numerator} AS DECIMAL(27, 17)) / CAST({denominator} AS DECIMAL(10, 0))"
    )
    return expr(f"if({denominator} > 0, try_cast({quotient} AS DECIMAL(24, 20)), NULL)")


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimal places."""
    return expr(
        f"CAST(try_divide(CAST({numerator} AS DECIMAL(20)) * 100, {denominator}) AS DECIMAL(5, 2))"
    )


def rounded_odds(odds: str) -> Column:
    """Round odds half up to one decimal place. Values of 9999.95 or more overflow to null."""
    return expr(f"try_cast({odds} AS {ODDS_TYPE})")
