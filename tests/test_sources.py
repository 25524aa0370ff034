from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, sha2

from dialtide.functions.text import json_entries
from dialtide.plans.orders.volumes import orders_by_day
from dialtide.sources import delimited
from dialtide.sources.schemas import (
    BIGINT,
    DATE,
    SCHEMAS,
    TEXT,
    TIME,
    SchemaMismatch,
    columns,
)
from dialtide.sources.stored import KeyedTable, StoredTable
from dialtide.sources.stored_queries import register_views
from dialtide.sources.tables import read_checked, read_table
from tests.support import assert_rows, collect_sorted_rows

SCHEMA = columns(id=BIGINT, day=DATE, note=TEXT)
MONDAY = date(2023, 3, 6)
TUESDAY = date(2023, 3, 7)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


def test_read_checked_reports_missing_columns_and_type_mismatches(spark, messy):
    drivers_df = read_table(spark, messy, "drivers")
    invalid_source = {
        "drivers": drivers_df.drop("is_test").withColumn("id", col("id").cast("string"))
    }
    with pytest.raises(
        SchemaMismatch, match="id is string, not bigint; is_test is missing"
    ):
        read_checked(spark, invalid_source, "drivers")


def test_uncommitted_load_is_not_visible_to_readers(spark, frame, tmp_path, stop_at):
    table = StoredTable(spark, str(tmp_path / "with space"), ["day"])
    table.append(frame((1, MONDAY, "kept")))
    with stop_at(1):
        table.replace(frame((2, MONDAY, "lost")))
    table.append(frame((3, TUESDAY, "added")))
    assert collect_sorted_rows(table.read(SCHEMA), "note") == [("added",), ("kept",)]
    assert table.last_load() == 2


def test_replace_preserves_snapshot_for_existing_readers(spark, frame, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(frame((1, MONDAY, "old")))
    snapshot_df = table.read(SCHEMA)
    table.replace(frame((2, MONDAY, "new")))
    assert collect_sorted_rows(table.read(SCHEMA), "note") == [("new",)]
    assert collect_sorted_rows(snapshot_df, "note") == [("old",)]


@pytest.mark.parametrize("max_loads", [2, 32])
def test_keyed_table_returns_latest_record_per_key(spark, frame, tmp_path, max_loads):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], ["day"], max_loads)
    assert table.read().isEmpty()
    table.merge(
        frame((1, MONDAY, "a"), (2, MONDAY, "b"), (3, MONDAY, "c"), (None, None, "d"))
    )
    table.merge(
        frame((1, MONDAY, None)),
        deletes=frame((2, MONDAY, "b"), (9, MONDAY, "unknown")),
    )
    table.merge(frame((None, None, "e")), deletes=frame((3, MONDAY, "c")))
    table.merge(frame((2, MONDAY, "back")))
    assert collect_sorted_rows(table.read(), "id", "note") == [
        (1, None),
        (2, "back"),
        (None, "e"),
    ]
    assert table.last_load() == 4
    assert len(StoredTable(spark, table.path).loads()) <= max_loads


def test_small_merges_do_not_rewrite_large_table(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_loads=2)
    note_col = sha2(col("id").cast("string"), 256)
    table.merge(spark.range(2000).withColumns({"day": lit(MONDAY), "note": note_col}))
    for row_id in range(4):
        table.merge(frame(), deletes=frame((row_id, MONDAY, "gone")))

    change_log = StoredTable(spark, table.path)
    assert [(load.first, load.number) for load in change_log.loads()] == [
        (1, 1),
        (2, 5),
    ]
    assert change_log.obsolete_folders() == [
        f"{tmp_path}/_load={load_number}" for load_number in (2, 3, 4)
    ]
    assert collect_sorted_rows(table.read(), "id") == [
        (row_id,) for row_id in range(4, 2000)
    ]


def test_csv_dump_round_trip_preserves_strings(spark, tmp_path):
    # Synthetic edge-case strings.
    strings = [
        None,
        "",
        " ",
        '""',
        '"',
        'a"b',
        ",",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
    ]
    strings += [
        "\r",
        " padded ",
        "\ttab",
        "#hash",
        "null",
        "\\N",
        "पैसे 🚚",
        "﻿mark",
        "a\0b",
    ]
    strings.append("x" * 50_000)
    schema = columns(note=TEXT, id=BIGINT, at=TIME, last=TEXT)
    rows = [
        (text, n, datetime(2023, 3, 12, 2, 30, 0, n), text)
        for n, text in enumerate(strings)
    ]
    rows.append((None, None, None, None))
    dump_dir = str(tmp_path / "dump")
    delimited.write_dump(
        spark.createDataFrame(rows, schema), dump_dir, records_per_file=2
    )
    raw_df = delimited.read_raw_fields(spark, dump_dir, schema)
    assert_rows(
        raw_df.filter(delimited.matches_schema(schema)).select(
            *delimited.cast_fields(schema)
        ),
        rows,
    )


def test_rejects_csv_dump_with_mismatched_header(spark, tmp_path):
    (tmp_path / "part.csv").write_text("day,id,note\n2023-03-06,1,a\n")
    with pytest.raises(Exception, match="header does not conform"):
        delimited.read_raw_fields(spark, str(tmp_path), SCHEMA).collect()


def test_register_views_exposes_all_source_tables(spark, messy):
    session = spark.newSession()
    register_views(session, messy)
    assert {table.name for table in session.catalog.listTables()} >= set(SCHEMAS)
    assert session.sql("SELECT count(*) FROM geo_regions").first()[0] == 3
