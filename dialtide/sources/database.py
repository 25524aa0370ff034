"""JDBC access to relational databases, used as query sources and as warehouse sinks.

Connections are configured with ``spark.dialtide.connection.<name>.<JDBC option>`` Spark properties,
usually passed with ``--properties-file``. This keeps URLs and credentials out of the code.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from time import sleep

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dialtide.session import materialize
from dialtide.sources.schemas import conform_to_schema
from dialtide.sources.warehouse import JointAppend

CONNECTION_PREFIX = "spark.dialtide.connection"

# ``numPartitions`` caps the number of concurrent connections per read or write.
DEFAULT_OPTIONS = {
    "batchsize": "1000",
    "fetchsize": "10000",
    "numPartitions": "8",
    "preferTimestampNTZ": "true",
}

# SQLSTATE codes for a missing table or schema: ODBC style, PostgreSQL and Derby.
_TABLE_NOT_FOUND_SQLSTATES = ("42S02", "42P01", "3F000", "42X05", "42Y07")

log = logging.getLogger(__name__)


class UnknownConnection(LookupError):
    """Raised when the named connection is not configured in the Spark session."""


class AppendFailed(RuntimeError):
    """Raised when rows could not be appended exactly once. The target table is left unchanged."""


@dataclass(frozen=True)
class Database:
    """A JDBC database client. Fetches and appends are tried up to ``attempts`` times."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    attempts: int = 5
    first_pause_seconds: float = 1.0

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Database":
        """Create a client from the session configuration for connection ``name``."""
        prefix = f"{CONNECTION_PREFIX}.{name}."
        settings = spark.conf.getAll.items()
        options = {
            key[len(prefix) :]: value
            for key, value in settings
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise UnknownConnection(f"Set {prefix}url to use the connection {name!r}.")
        return cls(spark, options)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table or view, partitioning the read on its first integer column, if any.

        Spark pushes subsequent filters and column pruning down to the database.
        """
        int_columns = [
            name
            for name, dtype in self._scan(table).dtypes
            if dtype in ("int", "bigint")
        ]
        df = (
            self._split_scan(table, int_columns[0])
            if int_columns
            else self._scan(table)
        )
        return df if schema is None else conform_to_schema(df, schema)

    def fetch(
        self, query: str, schema: StructType, split_by: str | None = None
    ) -> DataFrame:
        """Run ``query`` in the database and materialize the result, cast to ``schema``.

        ``split_by`` names an integer result column on which to range-partition the read. The result
        is written to the shared directory eagerly, so failures surface here, where they can be
        retried, and downstream steps never query the database again.
        """
        relation = f"({query}) fetched"

        def fetch_once() -> DataFrame:
            df = (
                self._split_scan(relation, split_by)
                if split_by
                else self._scan(relation)
            )
            return materialize(conform_to_schema(df, schema))

        for attempt in range(1, self.attempts):
            try:
                return fetch_once()
            except (Py4JJavaError, PySparkException) as error:
                log.warning("Fetch %d of %d failed: %s", attempt, self.attempts, error)
                sleep(self.first_pause_seconds * 2 ** (attempt - 1))
        return fetch_once()

    def exists(self, table: str) -> bool:
        """Return whether ``table`` exists. Connection failures raise instead of returning False."""
        with self._transaction() as statement:
            try:
                statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() not in _TABLE_NOT_FOUND_SQLSTATES:
                    raise
                return False
        return True

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to ``table`` atomically and exactly once, creating the table if needed.

        Spark commits JDBC writes per task and reruns a task that is lost after its commit. To avoid
        duplicates, tasks write to a staging table, and a single transaction copies its rows to the
        target if the row count matches. ``partition_by`` is ignored because the database manages
        its own table layout.
        """
        with self.joint_load() as append:
            append(table, df, partition_by)

    @contextmanager
    def joint_load(self) -> Iterator[JointAppend]:
        """Like :meth:`append`, but commit all tables in one transaction when the block exits."""
        loads: dict[str, DataFrame] = {}

        def queue_append(
            table: str, df: DataFrame, _partition_by: Sequence[str]
        ) -> DataFrame:
            loads[table] = materialize(df)
            return loads[table]

        yield queue_append
        for table, df in loads.items():
            self._write(df.limit(0), table, "append")
        for attempt in range(1, self.attempts):
            try:
                return self._append_through_staging(loads)
            except AppendFailed as error:
                log.warning(
                    "Append %d of %d was undone: %s", attempt, self.attempts, error
                )
        return self._append_through_staging(loads)

    def execute(self, sql: str) -> None:
        """Execute a single SQL statement that returns no rows."""
        with self._transaction() as statement:
            statement.execute(sql)

    def _append_through_staging(self, loads: Mapping[str, DataFrame]) -> None:
        with ExitStack() as cleanup:
            inserts = []
            for table, df in loads.items():
                staging = ".".join(
                    [*table.split(".")[:-1], f"dialtide_load_{uuid.uuid4().hex}"]
                )
                self._write(df.limit(0), staging, "errorifexists")
                cleanup.callback(self.execute, f"DROP TABLE {staging}")
                self._write(df, staging, "append")
                column_list = ", ".join(map(self._quote, df.columns))
                sql = f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging}"
                inserts.append((table, sql, df.count()))
            with self._transaction() as statement:
                for table, sql, expected in inserts:
                    if (inserted := statement.executeLargeUpdate(sql)) != expected:
                        raise AppendFailed(
                            f"{table} got {inserted} rows in place of {expected}."
                        )

    def _scan(self, relation: str, **options: str) -> DataFrame:
        jdbc_options = {
            **DEFAULT_OPTIONS,
            **self.options,
            **options,
            "dbtable": relation,
        }
        return self.spark.read.format("jdbc").options(**jdbc_options).load()

    def _split_scan(self, relation: str, column: str) -> DataFrame:
        quoted = self._quote(column)
        bounds_query = f"(SELECT MIN({quoted}) AS lowest, MAX({quoted}) AS highest FROM {relation}) bounds"
        lower, upper = self._scan(bounds_query).first()
        if lower is None:
            return self._scan(relation)
        return self._scan(
            relation,
            partitionColumn=column,
            lowerBound=str(lower),
            upperBound=str(upper),
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        jdbc_options = {**DEFAULT_OPTIONS, **self.options, "dbtable": table}
        df.write.format("jdbc").options(**jdbc_options).mode(mode).save()

    def _quote(self, identifier: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.options["url"]).quoteIdentifier(identifier)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        jvm = self.spark._jvm
        if driver := self.options.get("driver"):
            # Drivers supplied with ``--jars`` are only visible to Spark's class loader.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver
            )
        java = jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
