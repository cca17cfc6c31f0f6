"""Check that blockwise operators match a single pass over the full series."""

import itertools
import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    tick,
)
from tickstrata.functions.numbers import floor_divide
from tickstrata.operators import bursts, ordered, smoothing
from tickstrata.operators.benchmark import find_busiest_topic
from tickstrata.operators.cusum import detect_cusum_events
from tickstrata.operators.medians import lower_medians
from tickstrata.operators.outliers import price_outliers
from tickstrata.operators.peers import correlated_peers
from tickstrata.operators.shaping import join_lookup, anti_join_stored
from tickstrata.operators.spans import merge_spans
from tickstrata.plans.inputs import read_bronze, read_valid_windows
from tickstrata.plans.ticks_sql import PRICE_OUTLIERS
from tickstrata.plans.windows_sql import CORRELATED_PEERS, CUSUM_EVENTS
from tickstrata.schemas import BRONZE, DOUBLE, LONG, SERIES, STRING, TIMESTAMP, schema
from tickstrata.session import configured

STEP_SCHEMA = schema(topic=STRING, step=LONG, value=DOUBLE)


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture
def steps(dice):
    return [
        ("a", step, dice.random())
        for step in sorted(dice.sample(range(-300, 300), 200))
    ]


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_totals(spark, steps, block_size):
    actual = ordered.with_seq_no(
        create_df(spark, [*steps, ("b", 0, 5.0)], STEP_SCHEMA),
        ["topic"],
        floor_divide(col("step"), block_size),
        ["step"],
        total=ordered.running_sum("value"),
        peak=ordered.running_max("value"),
    )
    values = [value for _, _, value in steps]
    expected = [
        ("a", n + 1, 200, sum(values[:n], 0.0), max(values[:n], default=None))
        for n in range(200)
    ]
    columns = ("topic", "seq_no", "seq_count", "total", "peak")
    assert_same_rows(actual.select(*columns), [*expected, ("b", 1, 1, 0.0, None)])


@pytest.mark.parametrize("block_size", [3, 50])
def test_lookback_window_crosses_block_boundaries(spark, steps, block_size):
    def rolling_sum(window):
        return {"value": F.sum("value").over(window.rangeBetween(-9, 0))}

    actual = ordered.with_lookback(
        create_df(spark, steps, STEP_SCHEMA),
        ["topic"],
        col("step"),
        9,
        block_size,
        rolling_sum,
    )
    expected = [
        (
            "a",
            current_step,
            sum(v for _, step, v in steps if 0 <= current_step - step <= 9),
        )
        for _, current_step, _ in steps
    ]
    assert_same_rows(actual, expected)


def test_decayed_sums_retain_history_to_double_precision(spark, dice):
    values = [dice.random() for _ in range(2000)] + [0.0] * 900
    terms = {"fast": (col("value"), 0.5), "slow": (col("value"), 0.99)}
    df = create_df(
        spark, [("a", step, value) for step, value in enumerate(values)], STEP_SCHEMA
    )
    actual = smoothing.with_decayed_sums(df, col("step"), terms).orderBy("step")
    for name, (_, decay) in terms.items():
        expected = list(
            itertools.accumulate(
                values, lambda total, value, decay=decay: total * decay + value
            )
        )
        assert [
            value for (value,) in collect_rows(actual.select(name))
        ] == pytest.approx(expected, rel=1e-11, abs=0)


def test_spans_merge_across_days(spark, dice):
    starts = [dice.randrange(0, 20 * 1440, 30) for _ in range(150)]
    spans = sorted(
        (start, start + dice.choice((0, 0, 30, 60, 200) * 9 + (4000,)))
        for start in starts
    )
    merged = []
    for first, last in spans:
        if merged and first - merged[-1][1] <= 60:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]), merged[-1][2] + 1)
        else:
            merged.append((first, last, 1))
    span_schema = schema(
        topic=STRING, first_time=TIMESTAMP, last_time=TIMESTAMP, pieces=LONG
    )
    spans_df = create_df(
        spark, [("a", at(first), at(last), 1) for first, last in spans], span_schema
    )
    actual = merge_spans(spans_df, timedelta(hours=1), ["pieces"])
    assert_same_rows(
        actual, [("a", at(first), at(last), count) for first, last, count in merged]
    )


def test_medians_are_exact(spark, dice):
    choices = (0.0, 1e-300, 1.0, 1.00001, 1.00002, 1.002, 1e300)
    counts = [
        (dice.randrange(40), dice.choice(choices), dice.randint(1, 4))
        for _ in range(200)
    ]
    groups = {}
    for key, value, count in counts:
        groups.setdefault(key, []).extend([value] * count)
    actual = lower_medians(
        create_df(spark, counts, schema(key=LONG, value=DOUBLE, count=LONG)),
        ["key"],
        "value",
    )
    expected = [
        (key, len(values), statistics.median_low(values))
        for key, values in groups.items()
    ]
    assert_same_rows(actual, expected, tolerance=0)


def test_median_of_pegged_price_is_exact_after_multiple_refinement_passes(spark, dice):
    values = [
        1 + dice.random() * 10.0 ** -dice.choice((4, 12, 12)) for _ in range(3001)
    ]
    counts_df = create_df(
        spark,
        [(0, value, 1) for value in values],
        schema(key=LONG, value=DOUBLE, count=LONG),
    )
    assert collect_rows(lower_medians(counts_df, ["key"], "value")) == [
        (0, 3001, statistics.median_low(values))
    ]


def test_outliers_match_sql_when_hours_exceed_rows_per_task(spark, awkward_dir):
    actual = price_outliers(read_bronze(spark, awkward_dir), rows_per_task=33)
    assert_matches_sql(actual, PRICE_OUTLIERS, awkward_dir)


def test_hot_key_is_spread_across_partitions_when_lookup_is_not_broadcast(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") < 29_000, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(29_500).toDF("key")
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        partition_counts_df = (
            join_lookup(skewed_df, lookup_df, ["key"], ["id"])
            .groupBy(spark_partition_id())
            .count()
        )
        sizes = [count for _, count in collect_rows(partition_counts_df)]
    assert sum(sizes) == 29_500 and max(sizes) < 10_000


def test_lookup_is_broadcast_only_below_threshold(spark, capsys):
    df = spark.range(10**6)
    lookup_df = spark.range(1000)
    for threshold, expect_broadcast in ((9000, True), (7000, False)):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            join_lookup(df, lookup_df, ["id"], ["id"]).explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast


def test_anti_joins_small_batch_against_large_table(spark):
    actual = anti_join_stored(spark.range(-2, 50), spark.range(5_000_000), ["id"])
    assert_same_rows(actual, [(-2,), (-1,)])


def test_range_partitioner_preserves_order_and_splits_skewed_minute(spark, monkeypatch):
    monkeypatch.setattr(bursts, "PIECES_PER_CORE", 64)
    monkeypatch.setattr(bursts, "MAX_PIECES", 64)
    skewed_df = spark.range(900_000).withColumn("minute", greatest("id", lit(600_000)))
    partition_stats_df = (
        bursts.RangePartitioner(skewed_df, ["minute", "id"])
        .assign(skewed_df)
        .groupBy("piece")
        .agg(F.min("id"), F.count("*"))
    )
    _, starts, sizes = zip(*sorted(collect_rows(partition_stats_df)))
    assert (*starts, 900_000) == (0, *itertools.accumulate(sizes))
    assert max(sizes) <= 900_000 / 8


def test_busiest_topic_ignores_duplicate_ticks(spark):
    rows = [tick(0, topic="echo")] * 9 + [
        tick(minute, topic=topic) for topic in "bB" for minute in (0, 1)
    ]
    assert find_busiest_topic(create_df(spark, rows, BRONZE)) == "B"


def test_cusum_matches_sql_with_small_blocks(spark, sample_dir):
    actual = detect_cusum_events(
        read_valid_windows(spark, sample_dir), block=timedelta(days=2)
    )
    assert_matches_sql(actual, CUSUM_EVENTS, sample_dir)


def test_cusum_when_every_block_depends_on_initial_state(spark):
    uptrend_df = create_df(
        spark, [("a", at(n), math.exp(0.003 * n), 1.0) for n in range(30)], SERIES
    )
    actual = detect_cusum_events(uptrend_df, block=timedelta(minutes=6))
    assert_same_rows(actual, [("a", at(4 * n), n, "up", 0.012) for n in range(1, 8)])


def test_correlated_peers_are_independent_of_tile_size(spark, awkward_dir):
    actual = correlated_peers(read_valid_windows(spark, awkward_dir), group_size=1)
    assert_matches_sql(actual, CORRELATED_PEERS, awkward_dir)
