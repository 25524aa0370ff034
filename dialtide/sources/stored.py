"""Parquet tables with atomic commits and append-only storage.

A plain append leaves a partial load if the job fails mid-commit, and a plain overwrite deletes the
existing data first. Here each load is a regular Spark write to its own directory, and readers only
see directories with a commit marker. No files are renamed, so commits are atomic on object stores
too. Concurrent writers to the same table are not supported.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from dialtide.session import resolve_hadoop_path
from dialtide.sources.schemas import create_empty_df

LOAD = "_load"
_WRITE = "_write"
_DELETED = "_deleted"
_MARKER = "_COMPLETE"
_JOINT_MARKERS = "_joint_loads"


class CommittedLoad(NamedTuple):
    """A committed write covering load numbers ``first`` through ``number``, inclusive."""

    number: int
    first: int
    folder: str


def _touch(spark: SparkSession, path: str) -> None:
    fs, marker_path = resolve_hadoop_path(spark, path)
    fs.create(marker_path).close()


def commit_joint_load(spark: SparkSession, root: str, name: str) -> None:
    """Atomically commit the joint load ``name`` across all tables under ``root``."""
    _touch(spark, f"{root}/{_JOINT_MARKERS}/{name}")


@dataclass(frozen=True)
class StoredTable:
    """A table stored under ``path`` as ``_load=<number>/_write=<mode>-<uuid>/<partitions>``.

    If ``joint_load`` is set, appends are not visible until :func:`commit_joint_load` is called.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    joint_load: str | None = None

    def loads(self) -> list[CommittedLoad]:
        """Return the active loads, oldest first, without opening superseded ones."""
        return sorted(self._newest_first())

    def last_load(self) -> int:
        """Return the latest committed load number, or 0 if the table does not exist yet."""
        return next((load.number for load in self._newest_first()), 0)

    def obsolete_folders(self) -> list[str]:
        """List superseded load directories that a retention job may delete once readers finish."""
        active = {load.number for load in self.loads()}
        superseded = (
            n for n in self._numbers() if n not in active and n < max(active, default=0)
        )
        return [f"{self.path}/{LOAD}={load_number}" for load_number in superseded]

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` as the next load and return the written rows."""
        return self._write(
            df, f"joint{self.joint_load}" if self.joint_load else "append"
        )

    def replace(self, df: DataFrame, since: int = 1) -> DataFrame:
        """Replace loads numbered ``since`` or later (all loads by default) with ``df``.

        Readers see the old rows until the replacement is committed.
        """
        return self._write(df, f"replace{since}")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. If ``schema`` is given, a missing or empty table returns no rows."""
        return self.read_loads(self.loads(), schema).drop(LOAD)

    def read_loads(
        self, loads: Sequence[CommittedLoad], schema: StructType | None = None
    ) -> DataFrame:
        """Read ``loads``, including each row's load number in the ``_load`` column."""
        reader = self.spark.read.option("basePath", self.path)
        load_paths = [load.folder for load in loads]
        if schema is None:
            if not load_paths:
                raise FileNotFoundError(f"There is no table at {self.path}.")
            return reader.parquet(*load_paths).drop(_WRITE)
        read_schema = StructType([*schema, StructField(LOAD, LongType())])
        if not load_paths:
            return create_empty_df(self.spark, read_schema)
        return (
            reader.schema(read_schema).parquet(*load_paths).select(*read_schema.names)
        )

    def size_of(self, load: CommittedLoad) -> int:
        """Return the total size of a load's files in bytes."""
        fs, load_path = resolve_hadoop_path(self.spark, load.folder)
        return fs.getContentSummary(load_path).getLength()

    def mark_complete(self, load_path: str) -> None:
        """Commit a written load by creating an empty marker file."""
        _touch(self.spark, f"{load_path}/{_MARKER}")

    def _write(self, df: DataFrame, mode: str) -> DataFrame:
        load_number = self.last_load() + 1
        load_path = (
            f"{self.path}/{LOAD}={load_number}/{_WRITE}={mode}-{uuid.uuid4().hex}"
        )
        if self.partition_by:
            # Rebalance to limit small files while splitting large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        df.write.partitionBy(*self.partition_by).parquet(load_path)
        self.mark_complete(load_path)
        return self.read_loads(
            [CommittedLoad(load_number, load_number, load_path)], df.schema
        ).drop(LOAD)

    def _matches(self, pattern: str) -> str:
        """Return glob matches under the table as one string, avoiding a slow Py4J call per path."""
        fs, glob_path = resolve_hadoop_path(self.spark, f"{self.path}/{pattern}")
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(glob_path))
        return apache.commons.lang3.ArrayUtils.toString(paths)

    def _numbers(self) -> list[int]:
        return sorted(
            map(int, re.findall(rf"/{LOAD}=(\d+)[,}}]", self._matches(f"{LOAD}=*")))
        )

    def _finished(self, load_number: int) -> CommittedLoad | None:
        markers = self._matches(f"{LOAD}={load_number}/{_WRITE}=*/{_MARKER}")
        pattern = rf"({_WRITE}=(append|replace|joint)(\w*)-\w+)/{_MARKER}"
        for write_dir, mode, mode_suffix in re.findall(pattern, markers):
            if mode != "joint" or self._is_complete(mode_suffix):
                first = int(mode_suffix or 1) if mode == "replace" else load_number
                return CommittedLoad(
                    load_number, first, f"{self.path}/{LOAD}={load_number}/{write_dir}"
                )
        return None

    def _is_complete(self, joint_load: str) -> bool:
        fs, marker_path = resolve_hadoop_path(
            self.spark, f"{self.path}/../{_JOINT_MARKERS}/{joint_load}"
        )
        return fs.exists(marker_path)

    def _newest_first(self) -> Iterator[CommittedLoad]:
        superseded_from = float("inf")
        for load_number in reversed(self._numbers()):
            if load_number < superseded_from and (load := self._finished(load_number)):
                superseded_from = load.first
                yield load


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, supporting upserts and deletes.

    Merges write only changed rows, and reads return the latest version of each row. Once there are
    ``max_loads`` loads, the next merge also compacts the most recent ones, extending back until it
    reaches a load larger than all later loads combined. A large table is therefore rewritten only
    after a comparable volume of changes. Rows are identified by their key and partition columns
    together, so filters on either are pushed down to the file scan.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    max_loads: int = 32

    @property
    def _log(self) -> StoredTable:
        return StoredTable(self.spark, self.path, self.partition_by)

    @property
    def _identity(self) -> list[str]:
        return list(dict.fromkeys([*self.key, *self.partition_by]))

    def last_load(self) -> int:
        """Return the latest load number, which equals the number of committed merges."""
        return self._log.last_load()

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table does not exist yet."""
        loads = self._log.loads()
        versions = self._versions(loads)
        latest = self._newest(versions) if len(loads) > 1 else versions
        return latest.filter(~col(_DELETED)).select(*self.schema.names)

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Apply ``upserts`` and ``deletes`` atomically. A row must not appear in both."""
        changes = upserts.withColumn(_DELETED, lit(False)).select(
            *self.schema.names, _DELETED
        )
        if deletes is not None:
            tombstones = deletes.select(*self._identity, lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        loads = self._log.loads()
        if len(loads) < self.max_loads:
            self._log.append(changes)
            return
        loads_to_compact = self._to_fold(loads)
        new_versions = changes.withColumn(LOAD, lit(loads[-1].number + 1))
        latest = self._newest(
            self._versions(loads_to_compact).unionByName(new_versions)
        ).drop(LOAD)
        # Tombstones must be retained while an older load may still contain the deleted row.
        compacted = (
            latest.filter(~col(_DELETED)) if loads_to_compact == loads else latest
        )
        self._log.replace(compacted, since=loads_to_compact[0].first)

    def _to_fold(self, loads: list[CommittedLoad]) -> list[CommittedLoad]:
        sizes = [self._log.size_of(load) for load in loads]
        start = len(loads) // 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return loads[start:]

    def _versions(self, loads: Sequence[CommittedLoad]) -> DataFrame:
        changelog_schema = StructType(
            [*self.schema, StructField(_DELETED, BooleanType())]
        )
        return self._log.read_loads(loads, changelog_schema)

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self._identity).orderBy(desc(LOAD))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )
