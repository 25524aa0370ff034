"""Integer division, and ratios that return null instead of failing on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    pmod,
    try_divide,
    when,
)

WIDE_INTEGER = "decimal(38,0)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide an integer by a positive constant without losing precision."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def safe_ratio(
    numerator: Column | str, denominator: Column | str, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` as a double, or null on division by zero."""
    return try_divide(as_column(numerator).cast("double") * factor, denominator)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide an integer by a count, rounding half away from zero to ``places`` decimal places.

    Rounding uses integer arithmetic because a value such as 1.005 falls just below the midpoint
    when stored as a double.
    """
    scale = 10**places
    dividend = as_column(numerator).cast(WIDE_INTEGER)
    divisor = nullif(as_column(denominator), lit(0)).cast(WIDE_INTEGER)
    scaled_abs = call_function(
        "div", F.abs(dividend) * (2 * scale) + divisor, divisor * 2
    )
    return when(dividend < 0, -scaled_abs).otherwise(scaled_abs) / lit(float(scale))


def as_flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def holds(condition: Column | str) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))
