"""Tests that block-partitioned joins and windows match brute-force results and distribute hot keys evenly."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from pulseloom.functions.numeric import (
    stddev_from_squared_deviations,
    pooled_sum_squared_deviations,
    sum_squared_deviations,
)
from pulseloom.plans.skew import (
    join_lookup,
    filter_by_keys,
    time_block,
    as_of_join,
    with_lag_and_lead,
    with_running_total,
)
from pulseloom.sources.literals import create_dataframe
from tests.builders import timestamp_at, collect_as_map, collect_sorted_tuples


def generate_skewed_rows():
    """Yield rows for a hot key and a rare key, in bursts up to decades apart, with many tied timestamps."""
    rng = random.Random(1)
    for _ in range(300):
        burst_start = rng.choice([-2e9, 0, 0, 1e6])
        yield rng.choice("aaab"), timestamp_at(
            burst_start + 150 * rng.randint(0, 30)
        ), rng.randint(-2, 5)


ROWS = [
    *sorted(generate_skewed_rows()),
    ("c", timestamp_at(0), 1),
    ("c", timestamp_at(0), 1),
    ("d", timestamp_at(0), 1),
]
SCHEMA = "key STRING, time TIMESTAMP, amount BIGINT"


def test_lag_and_lead_handle_block_boundaries_gaps_and_ties(spark):
    lag_lead_df = with_lag_and_lead(
        create_dataframe(spark, ROWS, SCHEMA), ["key"], ["time", "amount"]
    )

    def get_amount(index, key):
        return (
            ROWS[index][2] if 0 <= index < len(ROWS) and ROWS[index][0] == key else None
        )

    expected = [
        (*row, get_amount(index - 1, row[0]), get_amount(index + 1, row[0]))
        for index, row in enumerate(ROWS)
    ]
    flattened_df = lag_lead_df.withColumns(
        {"before": col("previous.amount"), "after": col("following.amount")}
    )
    actual = collect_sorted_tuples(
        flattened_df, "key", "time", "amount", "before", "after"
    )
    assert len(actual) == len(expected) and all(
        actual.count(row) == expected.count(row) for row in expected
    )


def test_running_total_includes_ties(spark):
    df = create_dataframe(spark, ROWS, SCHEMA)
    totals_df = with_running_total(
        df, ["key"], "time", time_block("time"), col("amount"), "total"
    )
    expected = [
        (key, time, sum(a for k, t, a in ROWS if k == key and t <= time))
        for key, time, _ in ROWS
    ]
    assert collect_sorted_tuples(totals_df, "key", "time", "total") == expected


def test_as_of_join_is_inclusive_and_forward_fills_across_long_gaps(spark):
    events = [
        ("a", timestamp_at(-1e9)),
        ("a", timestamp_at(600)),
        ("a", timestamp_at(600)),
        ("a", timestamp_at(750)),
        ("b", timestamp_at(1e6 + 1)),
        ("e", timestamp_at(0)),
    ]
    events_df = create_dataframe(spark, events, "key STRING, mark TIMESTAMP")
    joined_df = as_of_join(
        create_dataframe(spark, ROWS, SCHEMA), events_df, ["key"], "time", "mark"
    )
    expected = [
        (key, time, max((t for k, t in events if k == key and t <= time), default=None))
        for key, time, _ in ROWS
    ]
    assert collect_sorted_tuples(joined_df, "key", "time", "mark") == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("weight", [None, "extra"])
def test_join_lookup_without_broadcast_matches_standard_join(wide_spark, how, weight):
    df = create_dataframe(wide_spark, ROWS, SCHEMA)
    lookup_df = create_dataframe(
        wide_spark, [("a", 1), ("c", None), ("z", 3)], "key STRING, extra INT"
    )
    expected_df = df.join(lookup_df, "key", how)
    actual_df = join_lookup(df, lookup_df, ["key"], "time", how, weight)
    assert collect_sorted_tuples(
        actual_df, *actual_df.columns
    ) == collect_sorted_tuples(expected_df, *expected_df.columns)


@pytest.mark.parametrize("weight", [None, "size"])
def test_join_lookup_distributes_hot_key_across_partitions(wide_spark, weight):
    session = wide_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    df = session.range(80_000).selectExpr(
        "id div 80000 AS key", "timestamp_seconds(id * 10) AS time"
    )
    lookup_df = session.range(5).selectExpr("id AS key", "if(id = 0, 80000, 0) AS size")
    joined_df = join_lookup(df, lookup_df, ["key"], "time", weight=weight)
    rows_per_partition = collect_as_map(
        joined_df.groupBy(spark_partition_id().alias("task")).count(), "task", "count"
    )
    assert (
        sum(rows_per_partition.values()) == 80_000
        and max(rows_per_partition.values()) < 80_000 / 5
    )


@pytest.mark.parametrize("n_keys", [0, 3, 1500])
def test_filter_by_keys_is_consistent_across_filter_and_join_strategies(spark, n_keys):
    keys_df = spark.range(2 * n_keys).selectExpr("id div 2 AS id")
    assert filter_by_keys(spark.range(-5, 2000), keys_df, "id").count() == n_keys


@pytest.mark.parametrize(
    "values",
    [[0.1] * 9, [1e4 + n / 7 for n in range(9)], [None, 3.0, None, 5.0], [2.0]],
)
def test_merged_partial_moments_match_overall_stddev(spark, values):
    df = create_dataframe(
        spark,
        [(index % 4, value) for index, value in enumerate(values)],
        "part INT, x DOUBLE",
    )
    partials_df = df.groupBy("part").agg(
        count("x").alias("n"),
        F.sum("x").alias("s"),
        sum_squared_deviations(df.x).alias("q"),
    )
    merged_df = partials_df.agg(
        F.sum("n").alias("n"), pooled_sum_squared_deviations("n", "s", "q").alias("q")
    )
    non_null_values = [value for value in values if value is not None]
    expected = (
        pytest.approx(statistics.stdev(non_null_values), abs=1e-12, rel=1e-6)
        if len(non_null_values) > 1
        else None
    )
    assert (
        merged_df.select(stddev_from_squared_deviations("n", "q")).first()[0]
        == expected
    )
