"""Exact arithmetic for rates and monetary amounts. Avoids floating point and rounds half away from zero."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TOTAL_TYPE = "decimal(22,2)"


def percentage(part: str, total: str) -> Column:
    """Return ``100 * part / total`` for two counts, rounded to one decimal place, or null when ``total`` is 0."""
    tenths = f"(2000 * {part} + {total}) div nullif(2 * {total}, 0)"
    return expr(f"cast(cast({tenths} AS decimal(5,0)) * 0.1 AS decimal(4,1))")


def safe_divide(amount: str, divisor: str, precision: int, scale: int) -> Column:
    """Return ``amount / divisor`` rounded to the given decimal type, or null when the divisor is 0."""
    return expr(
        f"cast(try_divide({amount}, {divisor}) AS decimal({precision},{scale}))"
    )


def total_or_zero(amount: str) -> Column:
    """Cast a monetary total to ``MONEY_TOTAL_TYPE``, replacing null (such as a sum over no rows) with 0."""
    return expr(f"cast(coalesce({amount}, 0) AS {MONEY_TOTAL_TYPE})")


def flag(condition: str) -> Column:
    """Return 1 if the condition is true and 0 otherwise, so that the flag can be summed."""
    return expr(f"if({condition}, 1, 0)")
