"""Check the error bounds and invariants of queries whose exact output is unspecified."""

import json
from collections import Counter

import numpy as np
import pytest

from tests.support import assert_same_rows, at, create_df, collect_rows, run_sql
from tickstrata.operators import quality, sketches
from tickstrata.plans import bronze, monitors, ticks, windows
from tickstrata.plans.inputs import read_windows
from tickstrata.plans.inputs_sql import CLEAN_TICKS
from tickstrata.schemas import TICK


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(sql, data_dir):
    return collect_rows(run_sql(f"WITH {CLEAN_TICKS} {sql}", data_dir))


def assert_quantiles_within_tolerance(values, estimates, probabilities):
    values = np.sort(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        ranks = np.flatnonzero(values == estimate) + 1
        assert (
            np.abs(ranks - probability * len(values)).min() <= 0.001 * len(values) + 1
        )


def test_price_quantiles(spark, data_dir):
    groups = sorted(
        run_reference_sql(
            "SELECT topic, event_time::DATE, list(price) FROM ticks GROUP BY ALL",
            data_dir,
        )
    )
    actual = sorted(collect_rows(ticks.approx_price_quantiles(spark, data_dir)))
    for row, (topic, day, prices) in zip(actual, groups, strict=True):
        assert row[:3] == (topic, day, len(prices))
        assert_quantiles_within_tolerance(prices, row[3:], (0.05, 0.5, 0.95))


def test_ingest_delays(spark, data_dir):
    sql = """SELECT date_trunc('hour', ingest_ts), list(epoch_us(ingest_ts) - epoch_us(event_time))
        FROM bronze_ticks GROUP BY ALL"""
    actual = sorted(collect_rows(ticks.approx_ingest_delay(spark, data_dir)))
    for row, (hour, delays) in zip(
        actual, sorted(run_reference_sql(sql, data_dir)), strict=True
    ):
        assert row[:4] == (
            hour,
            len(delays),
            sum(delay < 0 for delay in delays),
            max(delays),
        )
        assert_quantiles_within_tolerance(delays, row[4:], (0.5, 0.95, 0.99))


def test_distinct_ticks(spark, data_dir):
    sql = """SELECT topic, period, count(*), count(DISTINCT (ts_text, price, volume, event_time))
        FROM (SELECT *, unnest([ingest_ts::DATE::VARCHAR, 'all']) AS period FROM bronze_ticks) GROUP BY ALL"""
    actual = sorted(collect_rows(ticks.approx_distinct_ticks(spark, data_dir)))
    for row, expected_row in zip(
        actual, sorted(run_reference_sql(sql, data_dir)), strict=True
    ):
        assert row[:3] == expected_row[:3]
        assert abs(row[3] - expected_row[3]) <= max(2, 0.05 * expected_row[3])


def assert_frequent_items(actual, topic_volumes):
    counts = Counter(topic_volumes)
    totals = Counter(topic for topic, _ in topic_volumes)
    for topic, volume, total, estimate in actual:
        assert total == totals[topic] and counts[topic, volume] >= 0.01 * total
        assert abs(estimate - counts[topic, volume]) <= 0.005 * total
    assert {row[:2] for row in actual} >= {
        key for key, n in counts.items() if n >= 0.02 * totals[key[0]]
    }


def test_frequent_sizes(spark, data_dir):
    actual = collect_rows(ticks.approx_frequent_sizes(spark, data_dir))
    assert_frequent_items(
        actual, run_reference_sql("SELECT topic, volume FROM ticks", data_dir)
    )


def test_sketch_error_bounds_hold_when_capacity_is_exceeded(spark):
    rng = np.random.default_rng(5)
    lot_sizes = rng.choice(
        [1.0, 2.0, 3.0, np.nan], 120_000, p=[0.2, 0.021, 0.009, 0.77]
    )
    volumes = np.where(
        np.isnan(lot_sizes), rng.random(len(lot_sizes)), lot_sizes
    ).tolist()
    prices = rng.lognormal(size=len(lot_sizes)).tolist()
    ticks_df = create_df(
        spark, [("a", "", *values, at()) for values in zip(prices, volumes)], TICK
    ).repartition(9)
    assert_frequent_items(
        collect_rows(sketches.estimate_frequent_sizes(ticks_df)),
        [("a", volume) for volume in volumes],
    )
    assert_quantiles_within_tolerance(
        prices,
        collect_rows(sketches.price_quantiles(ticks_df))[0][3:],
        (0.05, 0.5, 0.95),
    )


def test_audit_sample_is_complete_uniform_and_deterministic(spark, sample_dir):
    sample = collect_rows(windows.audit_window_sample(spark, sample_dir))
    sql = """SELECT topic, start_ts, row_number() OVER (stratum ORDER BY start_ts), count(*) OVER stratum
        FROM gold_windows WINDOW stratum AS (PARTITION BY topic, start_ts::DATE)"""
    stratum_ranks = {
        (topic, start): (rank, size)
        for topic, start, rank, size in run_reference_sql(sql, sample_dir)
    }
    expected_counts = {
        (topic, start.date()): min(20, size)
        for (topic, start), (_, size) in stratum_ranks.items()
    }
    assert (
        Counter((topic, start.date()) for topic, start in {row[:2] for row in sample})
        == expected_counts
    )
    assert all(row[4] == stratum_ranks[row[:2]][1] for row in sample)
    assert (
        0.45
        < np.mean([(stratum_ranks[row[:2]][0] - 0.5) / row[4] for row in sample])
        < 0.55
    )
    repartitioned_df = read_windows(spark, sample_dir).repartition(5)
    assert_same_rows(quality.sample_windows(repartitioned_df), sample)
    assert {
        row[:2]
        for row in collect_rows(quality.sample_windows(repartitioned_df, seed=1))
    } != {row[:2] for row in sample}


def test_published_messages_match_ticks_exactly(spark, data_dir):
    published = collect_rows(bronze.publish_ticks(spark, data_dir))
    expected = run_reference_sql(
        "SELECT topic, ts_text, price, volume FROM ticks", data_dir
    )
    assert_same_rows([row[:4] for row in published], expected, tolerance=0)
    for _, ts_text, price, volume, payload in published:
        assert json.loads(payload) == {
            "timestamp": ts_text,
            "price": price,
            "volume": volume,
        }


def test_stream_dedupe_keeps_one_timestamp_string_per_tick(spark, data_dir):
    expected = sorted(
        run_reference_sql(
            "SELECT topic, event_time, price, volume, list(ts_text) FROM ticks GROUP BY ALL",
            data_dir,
        )
    )
    for row, expected_row in zip(
        sorted(collect_rows(monitors.stream_dedupe_instants(spark, data_dir))),
        expected,
        strict=True,
    ):
        assert row[:4] == expected_row[:4] and row[4] in expected_row[4]
