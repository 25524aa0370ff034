"""Test JDBC reads and writes against an embedded in-memory database."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from dialtide.sources.database import AppendFailed, Database, UnknownConnection
from dialtide.sources.schemas import BIGINT, columns
from dialtide.sources.tables import read_table
from tests.support import collect_sorted_rows

ID_SCHEMA = columns(id=BIGINT)


def test_unknown_connection_error_includes_missing_config_key(spark):
    with pytest.raises(
        UnknownConnection, match=r"spark\.dialtide\.connection\.nowhere\.url"
    ):
        Database.named(spark, "nowhere")


def test_repr_does_not_leak_credentials(spark):
    # Dummy password, used only in this test.
    assert "not-a-secret" not in repr(
        Database(spark, {"url": "x", "password": "not-a-secret"})
    )


def test_exists_raises_when_database_is_unreachable(spark):
    with pytest.raises(Py4JJavaError):
        Database(spark, {"url": "jdbc:derby:memory:never_created"}).exists("funnel")


def test_configured_jdbc_driver_is_loaded_before_connecting(spark, database):
    missing_driver_db = replace(
        database, options={**database.options, "driver": "example.NoSuchClass"}
    )
    with pytest.raises(Py4JJavaError, match="ClassNotFoundException"):
        missing_driver_db.exists("funnel")


@pytest.mark.parametrize(
    "ids", [[], [7], [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1, None]]
)
def test_partitioned_fetch_reads_each_row_once(spark, database, ids):
    database.append("numbers", spark.createDataFrame([(n,) for n in ids], ID_SCHEMA))
    fetched_df = database.fetch("SELECT * FROM numbers", ID_SCHEMA, split_by="id")
    assert [n for (n,) in collect_sorted_rows(fetched_df)] == ids
    assert fetched_df.rdd.getNumPartitions() == (8 if len(ids) > 1 else 1)


def test_fetch_makes_five_attempts_with_exponential_backoff(
    spark, database, monkeypatch
):
    retry_delays = []

    def create_table_on_fourth_sleep(seconds):
        retry_delays.append(seconds)
        if len(retry_delays) == 4:
            database.append("late", spark.range(1))

    monkeypatch.setattr("dialtide.sources.database.sleep", create_table_on_fourth_sleep)
    assert collect_sorted_rows(database.fetch("SELECT * FROM late", ID_SCHEMA)) == [
        (0,)
    ]
    with pytest.raises(Exception, match="NEVER"):
        database.fetch("SELECT * FROM never", ID_SCHEMA)
    assert retry_delays == [1, 2, 4, 8] * 2


def test_task_retries_do_not_duplicate_rows_in_target_table(
    spark, database, monkeypatch
):
    original_write = Database._write
    task_retry_flags = [True, True, False]

    def write_with_task_retry(self, df, table, mode):
        original_write(self, df, table, mode)
        if not df.isEmpty() and task_retry_flags.pop(0):
            original_write(self, df.limit(1), table, mode)

    monkeypatch.setattr(Database, "_write", write_with_task_retry)
    with pytest.raises(AppendFailed):
        replace(database, attempts=1).append("reports.numbers", spark.range(3))
    assert database.read("reports.numbers").isEmpty()

    database.append("reports.numbers", spark.range(3))
    assert collect_sorted_rows(database.read("reports.numbers")) == [(0,), (1,), (2,)]
    user_tables_df = database.read("sys.systables").filter("TABLETYPE = 'T'")
    assert collect_sorted_rows(user_tables_df, "TABLENAME") == [("NUMBERS",)]
