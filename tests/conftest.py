import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest

from dialtide.session import CHECKPOINT_DIR_KEY, build_session
from dialtide.sources.database import CONNECTION_PREFIX, Database
from dialtide.sources.stored import StoredTable
from tests.messy import generate_messy_tables
from tests.support import write_tables

# The tests run thousands of tiny stages, for which the JVM's optimizing compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with DST, to expose reliance on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "dialtide-tests",
        master="local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR_KEY: str(base_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path_factory):
    """Build a source directory from rows keyed by table name; the other tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def conf(spark):
    """Set otherwise unset session options for the duration of one test."""
    changed_keys = []

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            changed_keys.append(key)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def connection(conf) -> str:
    """Configure a new in-memory Derby database and return its connection name."""
    name = f"db_{uuid.uuid4().hex}"
    conf({f"{CONNECTION_PREFIX}.{name}.url": f"jdbc:derby:memory:{name};create=true"})
    return name


@pytest.fixture
def database(spark, connection) -> Database:
    return Database.named(spark, connection)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_at(monkeypatch):
    """Crash the enclosed job after it writes the files of its n-th load, and assert that it fails.

    If ``path`` is given, only loads of that table are counted.
    """

    @contextmanager
    def crash_at_load(count, error=SimulatedCrash, after_commit=False, path=None):
        original_commit = StoredTable.mark_complete
        load_dirs = []

        def commit_or_crash(table, load_dir):
            if path not in (None, table.path):
                original_commit(table, load_dir)
                return
            load_dirs.append(load_dir)
            if len(load_dirs) < count or after_commit:
                original_commit(table, load_dir)
            if len(load_dirs) >= count:
                raise SimulatedCrash(load_dir)

        with monkeypatch.context() as patch, pytest.raises(error) as exc_info:
            patch.setattr(StoredTable, "mark_complete", commit_or_crash)
            yield exc_info

    return crash_at_load
