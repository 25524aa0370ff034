"""Read and write lossless CSV dumps.

Files follow RFC 4180 and include a header row. Null is written as an empty field and an empty
string as ``""``, matching PostgreSQL's ``COPY ... CSV``. Fields may contain line breaks, so files
are not splittable and large dumps must be spread across many files.
"""

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dialtide.sources.schemas import TEXT, columns

# Holds the raw text of a record that has too few or too many fields.
CORRUPT_RECORD_COLUMN = "broken_record"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_dump(df: DataFrame, path: str, records_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV files to a new directory."""
    df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=records_per_file,
    ).csv(path)


def read_raw_fields(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all fields as strings. The read fails if a header does not match ``schema``."""
    string_schema = columns(
        **dict.fromkeys([*schema.names, CORRUPT_RECORD_COLUMN], TEXT)
    )
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine="true",
        enforceSchema="false",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        # Empty fields always parse as null. A random sentinel stops "" from parsing as null too.
        nullValue=uuid.uuid4().hex,
    ).csv(path, string_schema)


def cast_fields(schema: StructType) -> list[Column]:
    """Return expressions that cast each field to its declared type, or null if the cast fails."""
    return [
        col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]


def matches_schema(schema: StructType) -> Column:
    """Return a predicate for well-formed records whose fields all cast to their declared types."""
    checks = (
        col(field.name).isNull() | col(field.name).try_cast(field.dataType).isNotNull()
        for field in schema
    )
    return reduce(and_, checks, col(CORRUPT_RECORD_COLUMN).isNull())
