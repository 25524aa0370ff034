"""Aggregation helpers shared by the reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit


def filtered_counts(conditions: Mapping[str, Column | bool]) -> list[Column]:
    """Return one ``count_if`` aggregate per condition, aliased to its name."""
    return [
        count_if(lit(condition)).alias(name) for name, condition in conditions.items()
    ]


def distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    entity_col: str,
    conditions: Mapping[str, Column | bool],
) -> DataFrame:
    """Count distinct non-null ``entity_col`` values per group among rows matching each condition.

    Multiple ``count_distinct`` calls would expand every row once per condition. Instead, each
    entity is pre-aggregated to one row of flags, which also spreads a skewed group over all tasks.
    """
    entity_flags = df.groupBy(*keys, entity_col).agg(
        *(bool_or(lit(condition)).alias(name) for name, condition in conditions.items())
    )
    has_entity = col(entity_col).isNotNull()
    return entity_flags.groupBy(*keys).agg(
        *filtered_counts({name: has_entity & col(name) for name in conditions})
    )


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` over all of ``df`` as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()
