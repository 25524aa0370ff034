"""Runs Arrow functions on the executors, splitting the input into batches of a target byte size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialtide.llm.arrays import balanced_slices
from dialtide.session import resolve_hadoop_path, make_unique_path

# Keep batches small: a function's intermediate arrays are tens of times larger than its input.
BATCH_BYTES = 2 << 20
# Per-row overhead added to the text size, which limits the row count in batches of tiny texts.
ROW_BYTES = 512

# Result columns by name: Arrow arrays, NumPy arrays or lists.
ColumnBatch = Mapping[str, pa.Array | np.ndarray | list]

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-code.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors through shared storage, once per application."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    fs, path = resolve_hadoop_path(
        spark, f"{make_unique_path(spark, 'code')}/{_ARCHIVE_NAME}"
    )
    with closing(fs.create(path)) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(fs.makeQualified(path).toString())


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: pa.Array | np.ndarray | list, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def _row_sizes(column: pa.Array) -> np.ndarray:
    return (
        column if pa.types.is_integer(column.type) else pc.binary_length(column)
    ).to_numpy()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    sized_by: str | None = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to non-empty batches of roughly equal byte size.

    ``sized_by`` names the column holding each row's text or its size. Columns of ``schema`` that
    ``func`` does not return are passed through from the input.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.full(len(batch), ROW_BYTES)
            if sized_by is not None:
                sizes += _row_sizes(batch[sized_by])
            for chunk in (batch[span] for span in balanced_slices(sizes, batch_bytes)):
                input_columns = dict(zip(chunk.schema.names, chunk.columns))
                yield _to_record_batch({**input_columns, **func(chunk)}, arrow_schema)
        # The Python worker outlives its task and would otherwise hold this memory in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``key`` group as one batch. The caller must bound the group size."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        batch = pa.concat_batches(group.to_batches())
        return pa.Table.from_batches([_to_record_batch(func(batch), arrow_schema)])

    return df.groupBy(key).applyInArrow(apply, schema)
