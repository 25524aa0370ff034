"""Read source tables by name, regardless of the storage backend."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache
from os import PathLike
from typing import Protocol
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dialtide.functions.periods import Period
from dialtide.sources.schemas import (
    KEY_VALUE_COLUMNS,
    KEY_VALUE_TYPE,
    SCHEMAS,
    check_schema,
    columns,
    conform_to_schema,
    create_empty_df,
)
from dialtide.sources.stored import StoredTable

# Optional partition columns, keyed by the timestamp column whose local date they hold.
STORED_ON = "stored_on"
DATE_PARTITION_COLUMNS = {"created_at": STORED_ON, "response_ts": "responded_on"}


class TableReader(Protocol):
    """Interface for reading tables by name, for example from a catalog schema or a database."""

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read all rows of ``table``, using ``schema`` if given and the stored schema otherwise."""


# A directory of ``<table>.parquet`` files or directories, DataFrames by table name, or a reader.
Source = str | PathLike | Mapping[str, DataFrame] | TableReader


def table_path(source_dir: str | PathLike, name: str) -> str:
    """Return the Parquet path of a table in a source directory."""
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def _read_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    if isinstance(source, str | PathLike):
        return spark.read.parquet(table_path(source, name))
    return source[name] if isinstance(source, Mapping) else source.read(name)


@contextmanager
def _suppress_spark_error(condition: str) -> Iterator[None]:
    """Suppress an ``AnalysisException`` with the given Spark error condition."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != condition:
            raise


@lru_cache(maxsize=256)
def _detect_map_columns(spark: SparkSession, file: str) -> tuple[str, ...]:
    dtypes = spark.read.parquet(unquote(file)).dtypes
    return tuple(
        name for name, dtype in dtypes if dtype == KEY_VALUE_TYPE.simpleString()
    )


def _read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the declared schema, preserving a key-value column stored as a map.

    As in Spark's schema inference, a single file is assumed to be representative.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    kv_column = KEY_VALUE_COLUMNS.get(name)
    sample_file = kv_column and next(iter(df._jdf.inputFiles()), None)
    if not sample_file or kv_column not in _detect_map_columns(spark, sample_file):
        return df
    types = {field.name: field.dataType for field in SCHEMAS[name]} | {
        kv_column: KEY_VALUE_TYPE
    }
    return spark.read.schema(columns(**types)).parquet(path)


def _read_folder(
    spark: SparkSession, source_dir: str | PathLike, name: str
) -> DataFrame:
    """Read ``<name>.parquet``, falling back to stored table ``<name>``, then an empty DataFrame."""
    with _suppress_spark_error("PATH_NOT_FOUND"):
        return _read_files(spark, table_path(source_dir, name), name)
    with _suppress_spark_error("UNABLE_TO_INFER_SCHEMA"):
        return StoredTable(spark, f"{source_dir}/{name}").read()
    return create_empty_df(spark, SCHEMAS[name])


def read_table(
    spark: SparkSession,
    source: Source,
    name: str,
    period: Period | None = None,
    by: str = "created_at",
) -> DataFrame:
    """Read a source table with its declared schema, optionally filtered to ``period`` on ``by``.

    If the table is partitioned by the date of ``by``, partitions outside the period are pruned.
    """
    is_path = isinstance(source, str | PathLike)
    df = (
        _read_folder(spark, source, name)
        if is_path
        else _read_raw_table(spark, source, name)
    )
    actual_schema = df.schema
    declared_schema = SCHEMAS[name]
    if period is not None:
        df = df.filter(period.contains(by))
        if DATE_PARTITION_COLUMNS[by] in actual_schema.names:
            df = df.filter(period.touches_day(DATE_PARTITION_COLUMNS[by]))
    return (
        df
        if actual_schema == declared_schema
        else conform_to_schema(df, declared_schema)
    )


def read_checked(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Like :func:`read_table`, but raise on a schema mismatch instead of null-filling or casting."""
    df = _read_raw_table(spark, source, name)
    check_schema(name, df.schema)
    return conform_to_schema(df, SCHEMAS[name])


def union_legs(disposed: DataFrame, abandoned: DataFrame) -> DataFrame:
    """Union handled and abandoned call legs, adding an ``origin`` column to distinguish them.

    Abandoned legs get zero talk and hold time, and handled legs get empty DTMF inputs.
    """
    zero_duration = lit(0).cast("long")
    handled_legs = disposed.withColumns(
        {"origin": lit("disposed"), "dtmf_inputs": lit("")}
    )
    abandoned_legs = abandoned.withColumns(
        {
            "origin": lit("abandoned"),
            "talk_time": zero_duration,
            "hold_time": zero_duration,
        }
    )
    return handled_legs.unionByName(abandoned_legs.select(*handled_legs.columns))


def read_legs(
    spark: SparkSession, source: Source, period: Period | None = None
) -> DataFrame:
    """Read all call legs, or only those created in ``period``. See :func:`union_legs`."""
    return union_legs(
        read_table(spark, source, "disposed_calls", period),
        read_table(spark, source, "abandoned_calls", period),
    )
