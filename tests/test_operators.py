"""Test the operators against brute-force Python results on random rows with nulls and hot keys."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from math import ceil, floor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from dialtide.functions.clock import EPOCH, HOUR, MINUTE, to_micros
from dialtide.functions.numbers import floor_div
from dialtide.operators import joins, ranking
from dialtide.operators.aggregates import distinct_counts
from dialtide.operators.changes import diff_by_key
from dialtide.operators.graphs import connected_components, trace_roots
from dialtide.operators.history import with_point_in_time_aggregates
from dialtide.operators.intervals import explode_range, hourly_concurrency, sessionize
from dialtide.operators.percentiles import group_percentiles
from tests.support import assert_rows, collect_sorted_rows

KEYS = ["hot"] * 4 + ["a", "b", "c", None]
NOON = datetime(2023, 3, 1, 12)


@pytest.fixture
def rng():
    return random.Random(11)


def test_join_operators_match_native_joins(spark, rng):
    left_df = spark.createDataFrame(
        [(rng.choice(KEYS), n) for n in range(40)], "key string, n int"
    )
    right_rows = [("hot", 1), ("hot", 2), ("a", None), (None, 4)]
    right_df = spark.createDataFrame(right_rows, "key string, m int")
    assert_rows(
        joins.skew_join(left_df, right_df, "key"),
        left_df.join(right_df, "key").collect(),
    )
    left_join_rows = left_df.join(right_df, "key", "left").collect()
    assert_rows(
        joins.lookup_join(left_df, right_df, "key", spread_by="n"), left_join_rows
    )
    assert_rows(joins.one_to_many_left_join(left_df, right_df, "key"), left_join_rows)
    assert_rows(
        joins.semi_join(left_df, right_df, "key"),
        left_df.join(right_df, "key", "semi").collect(),
    )
    unmatched_rows = left_df.join(right_df, "key", "anti").collect()
    assert_rows(
        joins.anti_join(left_df, right_df, "key", spread_by="n"), unmatched_rows
    )


def test_fallback_lookup_preserves_nulls_from_primary_match(spark):
    df = spark.createDataFrame(
        [(1, 7), (2, 7), (None, 7), (2, 8)], "order int, driver int"
    )
    orders_df = spark.createDataFrame([(1, None)], "order int, region int")
    drivers_df = spark.createDataFrame([(7, 5)], "driver int, region int")
    result_df = joins.lookup_join_with_fallback(
        df, orders_df, "order", drivers_df, "driver"
    )
    assert collect_sorted_rows(result_df, "order", "driver", "region") == [
        (1, 7, None),
        (2, 7, 5),
        (2, 8, None),
        (None, 7, 5),
    ]


def test_distinct_counts_keeps_groups_with_only_null_entities(spark):
    rows = [
        ("a", 1, True),
        ("a", 1, False),
        ("a", 2, None),
        ("b", None, True),
        (None, 1, True),
    ]
    df = spark.createDataFrame(rows, "key string, entity int, marked boolean")
    result_df = distinct_counts(
        df, ["key"], "entity", {"all": True, "some": col("marked")}
    )
    assert_rows(result_df, [("a", 2, 1), ("b", 0, 0), (None, 1, 1)])


def test_dense_rank_across_slices(spark, rng):
    rows = [(rng.choice(KEYS), rng.choice([None, *range(-15, 15)])) for _ in range(300)]
    df = spark.createDataFrame(rows, "key string, value long")

    def compute_rank(key, value):
        distinct_values = {v for k, v in rows if k == key and v is not None}
        return None if value is None else sum(v <= value for v in distinct_values)

    result_df = ranking.dense_rank(df, ["key"], "value", floor_div("value", 4), "rank")
    assert_rows(result_df, [(*row, compute_rank(*row)) for row in rows])


def test_exclusive_running_total_across_range_partitions(spark, rng, conf):
    conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [*sorted(["", "é", *(f"call-{n}" for n in range(60))]), None]
    weights = {
        (rng.choice(KEYS), rng.choice(texts)): rng.randint(1, 5) for _ in range(200)
    }
    rows = [(*key, weight) for key, weight in weights.items()]
    df = spark.createDataFrame(rows, "key string, text string, w int")
    partitioned_df = ranking.slice_by_range(df, ["key", asc_nulls_last("text")], "part")
    assert partitioned_df.filter("key = 'hot'").select("part").distinct().count() > 1

    result_df = ranking.exclusive_running_total(
        partitioned_df, ["key"], "text", "w", col("part"), "before"
    )
    expected = [
        (
            key,
            text,
            sum(
                weights.get((key, preceding), 0)
                for preceding in texts[: texts.index(text)]
            ),
        )
        for key, text in weights
    ]
    assert_rows(result_df.select("key", "text", "before"), expected)


def test_latest_per_key_keeps_ties(spark):
    rows = [("s", 1, "a"), ("s", 2, "b"), ("s", 2, "c")]
    df = spark.createDataFrame(rows, "key string, t int, leg string")
    assert collect_sorted_rows(ranking.latest_per_key(df, ["key"], "t"), "leg") == [
        ("b",),
        ("c",),
    ]


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_weighted_percentiles_are_exact(spark, rng, slice_width):
    percents = [0, 10, 50, 95, 99, 100]
    choices = [None, *range(-30, 30)]
    rows = [
        (rng.choice(KEYS), rng.choice(choices), rng.randint(1, 3)) for _ in range(150)
    ]
    rows += [("single", 5, 1), ("blank", None, 2)]
    groups = defaultdict(list)
    for key, value, weight in rows:
        groups[key] += [value] * weight

    def compute_percentile(values, percent):
        position = Fraction((len(values) - 1) * percent, 100)
        low = values[floor(position)]
        high = values[ceil(position)]
        return float(low + (high - low) * (position % 1))

    expected = set()
    for key, all_values in groups.items():
        values = sorted(v for v in all_values if v is not None)
        percentiles = [
            compute_percentile(values, percent) if values else None
            for percent in percents
        ]
        expected.add(
            (
                key,
                len(all_values),
                len(values),
                sum(v <= 3 for v in values),
                *percentiles,
            )
        )

    df = spark.createDataFrame(rows, "key string, value int, w int")
    result_df = group_percentiles(
        df, ["key"], "value", percents, col("w"), [3], slice_width
    )
    columns = [
        "key",
        "rows",
        "values",
        "up_to_3",
        *(f"p{percent}" for percent in percents),
    ]
    assert set(collect_sorted_rows(result_df, *columns)) == expected


@pytest.mark.parametrize("inclusive", [False, True])
def test_point_in_time_aggregates_include_only_prior_events(spark, rng, inclusive):
    timestamps = [None, *(NOON + timedelta(minutes=20 * n) for n in range(20))]
    rows = [(n, rng.choice(KEYS), rng.choice(timestamps)) for n in range(120)]
    events = [
        (rng.choice(KEYS), rng.choice(timestamps), *[rng.randint(0, 99)] * 3)
        for _ in range(50)
    ]

    def compute_aggregates(key, as_of):
        prior_values = [
            value
            for k, t, value, _, _ in events
            if None not in (key, as_of, t)
            and k == key
            and (t <= as_of if inclusive else t < as_of)
        ]
        return (
            (min(prior_values), max(prior_values), sum(prior_values))
            if prior_values
            else (None, None, None)
        )

    result_df = with_point_in_time_aggregates(
        spark.createDataFrame(rows, "n int, key string, at timestamp_ntz"),
        spark.createDataFrame(
            events, "key string, at timestamp_ntz, low int, high int, total int"
        ),
        "key",
        "at",
        {"low": F.min, "high": F.max, "total": F.sum},
        inclusive,
    )
    assert_rows(
        result_df,
        [(n, key, as_of, *compute_aggregates(key, as_of)) for n, key, as_of in rows],
    )


def test_explode_range_in_chunks(spark):
    df = spark.createDataFrame([(1, 7), (4, 4), (3, 2)], "a long, b long")
    result_df = explode_range(df, col("a"), col("b"), "n", chunk=3)
    assert_rows(result_df, [*((1, 7, n) for n in range(1, 8)), (4, 4, 4)])


def test_hourly_concurrency(spark, rng):
    tick_micros = to_micros(MINUTE) // 2
    ticks_per_hour = 120
    starts = [rng.randrange(0, 600, 3) for _ in range(80)]
    intervals = [
        (start, start + rng.choice([-1, 0, 1, 3, 6, 120, 400])) for start in starts
    ]
    intervals += [(2400, 2460), (2460, 2520)]
    counts_by_hour = defaultdict(list)
    for tick in range(2700):
        counts_by_hour[tick // ticks_per_hour].append(
            sum(a <= tick < b for a, b in intervals)
        )
    expected = [
        (EPOCH + HOUR * n, max(counts), sum(counts) * tick_micros)
        for n, counts in counts_by_hour.items()
        if any(counts)
    ]

    df = spark.createDataFrame([*intervals, (None, 5)], "a long, b long")
    assert_rows(
        hourly_concurrency(df, col("a") * tick_micros, col("b") * tick_micros), expected
    )


def test_sessionize_does_not_split_session_after_nested_interval(spark):
    minutes = [(0, 100), (10, 20), (130, 131), (162, 170)]
    intervals = [("k", NOON + MINUTE * a, NOON + MINUTE * b) for a, b in minutes]
    df = spark.createDataFrame(
        intervals, "key string, a timestamp_ntz, b timestamp_ntz"
    )
    sessions_df = sessionize(df, ["key"], "a", "b", MINUTE * 30, "run")
    assert [
        session_id for _, session_id in collect_sorted_rows(sessions_df, "a", "run")
    ] == [0, 0, 0, 1]


def test_connected_components_on_path_star_and_random_graphs(spark, rng):
    edges = [(n, n + 1) for n in range(400)] + [(1000, 1000 + n) for n in range(1, 100)]
    edges += [(rng.randint(2000, 2200), rng.randint(2000, 2200)) for _ in range(120)]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    degenerate_edges = [(5000, 5000), (None, 1), (1, 0), (1, 0)]
    actual = defaultdict(list)
    edges_df = spark.createDataFrame(edges + degenerate_edges, "a long, b long")
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(
        sorted(nodes) for nodes in set(component_by_node.values())
    )


def test_trace_roots_on_deep_chain_and_random_tree(spark, rng):
    parents = {n: n - 1 for n in range(1, 300)}
    parents |= {n: rng.randrange(1000, n) for n in range(1001, 1100)}

    def find_root(node, depth=0):
        return find_root(parents[node], depth + 1) if node in parents else (node, depth)

    result_df = trace_roots(
        spark.createDataFrame(parents.items(), "id long, parent_id long")
    )
    assert_rows(result_df, [(node, *find_root(node)) for node in parents])


def test_diff_by_key_uses_null_safe_equality(spark):
    old_df = spark.createDataFrame(
        [(None, None), (1, 1), (2, None), (3, 3)], "key int, value int"
    )
    new_df = spark.createDataFrame(
        [(None, None), (1, 1), (2, 2), (4, None)], "key int, value int"
    )
    result_df = diff_by_key(old_df, new_df, ["key"], ["value"]).select(
        "old.key", "new.key"
    )
    assert_rows(result_df, [(2, 2), (3, None), (None, 4)])
