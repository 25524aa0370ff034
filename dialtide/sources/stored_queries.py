"""Run analyst-written Spark SQL against the source tables."""

from collections.abc import Mapping
from string import Formatter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dialtide.functions.periods import Period
from dialtide.sources.schemas import SCHEMAS
from dialtide.sources.tables import Source, read_table


def run_stored_query(
    spark: SparkSession,
    source: Source,
    query: str,
    params: Mapping[str, Any] | None = None,
    key_sets: Mapping[str, DataFrame] | None = None,
    periods: Mapping[str, Period] | None = None,
) -> DataFrame:
    """Run ``query``, where ``:name`` is a parameter and ``{name}`` is a source table or key set.

    Parameters are bound, never interpolated into the SQL. A key set is a DataFrame of any size,
    used as in ``id IN (SELECT * FROM {name})`` without being collected to the driver. Escape literal
    braces by doubling them. Tables listed in ``periods`` are filtered to rows created in their
    period, and only those days are scanned.
    """
    placeholders = {name for _, name, _, _ in Formatter().parse(query) if name}
    tables, periods = placeholders & SCHEMAS.keys(), periods or {}
    dfs = {name: read_table(spark, source, name, periods.get(name)) for name in tables}
    dfs |= {name: keys.distinct() for name, keys in (key_sets or {}).items()}
    return spark.sql(query if dfs else query.format(), dict(params or {}), **dfs)


def register_views(spark: SparkSession, source: Source) -> None:
    """Register each source table as a temporary view of the same name, for use in notebooks."""
    for name in SCHEMAS:
        read_table(spark, source, name).createOrReplaceTempView(name)
