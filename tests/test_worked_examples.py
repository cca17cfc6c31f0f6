"""Tests for built-in queries against hand-computed results, covering ties, boundaries and nulls."""

import json
import math
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import INF, NAN, assert_same_rows, at, tick, write_data_dir
from tickstrata.cli import QUERIES

MINUTES_PER_DAY = 1440
FIRST = at().date()
SECOND = at(MINUTES_PER_DAY).date()
MICROS_PER_MINUTE = 60_000_000


@pytest.fixture
def check(spark, tmp_path):
    def check_query(name, expected, **tables):
        assert_same_rows(
            QUERIES[name](spark, write_data_dir(tmp_path, **tables)), expected
        )

    return check_query


def make_gold_windows(prices, topic="a"):
    """Build gold rows from a minute-to-price dict or a list of prices for consecutive minutes."""
    prices = prices if isinstance(prices, dict) else dict(enumerate(prices))
    return [
        (topic, at(minute), at(minute + 1), float(price), 1.0)
        for minute, price in prices.items()
    ]


def make_message(offset, second=0, payload=None, partition=0):
    return "a", partition, offset, at(seconds=second), None, payload


def test_ohlc_candles(check):
    ticks = [
        tick(0, 5),
        tick(0, 3),
        tick(0, 3),
        tick(0.5, 9, volume=2),
        tick(0.5, 2),
        tick(0.7, NAN),
    ]
    expected = [
        ("a", at(0), 3, 9, 2, 9, 5, 28 / 5, 4),
        ("a", at(1), 4, 4, 4, 4, 0, None, 1),
    ]
    check("ohlc_candles", expected, bronze_ticks=[*ticks, tick(1, 4, volume=0)])


def test_running_vwap(check):
    ticks = [
        tick(0, 7, volume=0),
        tick(1, 2),
        tick(MINUTES_PER_DAY - 0.5, 6, volume=3),
        tick(MINUTES_PER_DAY, 10),
        tick(2, INF),
    ]
    expected = [
        ("a", at(0), 0, None),
        ("a", at(1), 1, 2),
        ("a", at(MINUTES_PER_DAY - 1), 4, 5),
        ("a", at(MINUTES_PER_DAY), 1, 10),
    ]
    check("running_vwap", expected, bronze_ticks=ticks)


def test_time_weighted_price(check):
    ticks = [tick(0, 1), tick(0, 3), tick(50, 5), tick(55, 8), tick(110, 2)]
    expected = [
        ("a", at(0), 20 * MICROS_PER_MINUTE, (2 * 10 + 5 * 5 + 8 * 5) / 20),
        ("a", at(60), 15 * MICROS_PER_MINUTE, 4.0),
    ]
    check("time_weighted_price", expected, bronze_ticks=ticks)


def test_volume_bars(check):
    volumes = {1: 0.1, 2: 0.2, 3: 0.0000004, 4: 14.6999985, 5: 0.0000005}
    expected = [
        ("a", FIRST, 0, at(1), at(2), 1, 2, 2, 0.3),
        ("a", FIRST, 1, at(4), at(4), 4, 4, 1, 14.699999),
        ("a", FIRST, 49, at(5), at(5), 5, 5, 1, 0.000001),
    ]
    check(
        "volume_bars",
        expected,
        bronze_ticks=[tick(n, n, volume=volume) for n, volume in volumes.items()],
    )


@pytest.mark.parametrize("huge", [1e30, 1.5e308])
def test_volume_bars_preserve_precision_with_extreme_volumes(check, huge):
    large_volume_ticks = [
        tick(minute, topic=topic, volume=huge) for minute in (1, 2) for topic in "ab"
    ]
    bars = [
        ("a", 0, 1, huge),
        ("a", 25, 2, huge),
        ("b", 0, 1, huge),
        ("b", 24, 2, huge),
        ("b", 49, 3, 1e-6),
    ]
    expected = [
        (topic, FIRST, bar, at(minute), at(minute), 1, 1, 1, volume)
        for topic, bar, minute, volume in bars
    ]
    check(
        "volume_bars",
        expected,
        bronze_ticks=[*large_volume_ticks, tick(3, topic="b", volume=1e-6)],
    )


def test_volume_profile(check):
    ticks = [
        tick(0, 1),
        tick(1, 1.0009, volume=2),
        tick(2, 0.9999),
        tick(MINUTES_PER_DAY, 1, volume=0),
    ]
    expected = [
        ("a", FIRST, -1, 1 / 1.001, 1, 1.0, 0.25),
        ("a", FIRST, 0, 1.0, 2, 3.0, 0.75),
        ("a", SECOND, 0, 1.0, 1, 0.0, None),
    ]
    check("volume_profile", expected, bronze_ticks=ticks)


def test_extreme_ingest_delay_keeps_microsecond_precision(check):
    future_event_time = datetime(5000, 1, 1, microsecond=1, tzinfo=UTC)
    delay_micros = (at() - future_event_time) // timedelta(microseconds=1)
    check(
        "approx_ingest_delay",
        [(at(), 1, 1, *[delay_micros] * 4)],
        bronze_ticks=[("a", "t", 1.0, 1.0, future_event_time, at())],
    )


def test_max_drawdown(check):
    series = [
        *make_gold_windows([4, 8, 8, 4, 4, NAN, 8, 4]),
        *make_gold_windows([2, 2], "flat"),
        *make_gold_windows([4, 3], "sinking"),
    ]
    expected = [
        ("a", 0.5, at(1), 8, at(3), 4, at(6)),
        ("flat", 0, at(0), 2, at(0), 2, None),
        ("sinking", 0.25, at(0), 4, at(1), 3, None),
    ]
    check("max_drawdown", expected, gold_windows=series)


def test_chart_downsample(check):
    series = make_gold_windows({0: 5, 1: 9, 2: 9, 3: 1, 4: 1, 5: 5, 6: 7, 2999: 2})
    expected_points = [
        (0, 0, 5),
        (1, 0, 9),
        (3, 0, 1),
        (5, 0, 5),
        (6, 1, 7),
        (2999, 499, 2),
    ]
    check(
        "chart_downsample",
        [("a", at(minute), pixel, price) for minute, pixel, price in expected_points],
        gold_windows=series,
    )


def test_minute_grid_fill(check):
    forward_filled_rows = [
        ("a", at(MINUTES_PER_DAY - 2 + age), 3, 0 if age else 1, age)
        for age in range(61)
    ]
    series = make_gold_windows(
        {MINUTES_PER_DAY - 2: 3, MINUTES_PER_DAY: NAN, MINUTES_PER_DAY + 60: 4}
    )
    check(
        "minute_grid_fill",
        [*forward_filled_rows, ("a", at(MINUTES_PER_DAY + 60), 4, 1, 0)],
        gold_windows=series,
    )


def test_crossover_backtest(check):
    # The 51st window triggers a buy signal. The strategy enters at 4, holds through 8 and is still long at 6.
    series = make_gold_windows([*[1] * 50, 2, 4, 8, 6])
    expected_with_trades = [
        ("a", fast, 50, 1, 0.999 * 1.5, 0.25) for fast in (5, 10, 20)
    ]
    expected_without_trades = [
        ("a", fast, slow, 0, 1.0, 0.0) for fast in (5, 10, 20) for slow in (100, 200)
    ]
    check(
        "crossover_backtest",
        expected_with_trades + expected_without_trades,
        gold_windows=series,
    )


def test_value_at_risk_backtest(check):
    # The two largest of 101 losses (0.5 and 0.25) form the tail. A loss equal to the VaR is not a breach.
    history = make_gold_windows([8, 4, *[3] * 100])
    backtest_windows = make_gold_windows(
        {
            5 * MINUTES_PER_DAY: 16,
            5 * MINUTES_PER_DAY + 1: 12,
            5 * MINUTES_PER_DAY + 2: 6,
            6 * MINUTES_PER_DAY: 2,
            6 * MINUTES_PER_DAY + 1: 1,
        }
    )
    check(
        "value_at_risk_backtest",
        [("a", at(5 * MINUTES_PER_DAY).date(), 101, 0.25, 0.375, 2, 1)],
        gold_windows=history + backtest_windows,
    )


def test_consumer_lag(check):
    messages = [
        make_message(5, 30),
        make_message(7, 20),
        make_message(9, 40),
        make_message(1, 50, partition=1),
    ]
    commits = [
        ("a", 0, "rewound", 10, at(0)),
        ("a", 0, "rewound", 6, at(1)),
        ("a", 0, "rewound", 7, at(1)),
        ("a", 0, "rewound", None, at(2)),
        ("a", 0, "slow", 4, at(0)),
        ("a", 1, "slow", 2, at(0)),
    ]
    expected = [
        ("rewound", "a", 0, 7, 2, at(seconds=20), False),
        ("rewound", "a", 1, None, 1, at(seconds=50), False),
        ("slow", "a", 0, 4, 3, at(seconds=20), True),
        ("slow", "a", 1, 2, 0, None, False),
    ]
    check("consumer_lag", expected, tick_messages=messages, offset_commits=commits)


def test_topic_throughput(check):
    messages = [
        make_message(0, 9.9),
        make_message(1, 10, b"abc"),
        make_message(0, 19, b"", 1),
        make_message(2, 20),
        make_message(3, 29, b"x"),
    ]
    expected = [
        ("a", at(0), 5, 4, 2, 2, at(seconds=10)),
        ("a", at(60), 1, 0, 1, 1, at(60)),
    ]
    check(
        "topic_throughput", expected, tick_messages=[*messages, make_message(4, 3600)]
    )


def test_market_beta(check):
    # Returns of 3r, r and 0 average to a market return of 4r/3. The short series has only 29 one-minute returns.
    series = [
        *make_gold_windows([1, 8] * 15 + [1]),
        *make_gold_windows([1, 2] * 15 + [1], "b"),
        *make_gold_windows([5] * 31, "flat"),
    ]
    prices = {100 + minute: 1 + minute % 2 for minute in range(30)}
    short_series = [
        *make_gold_windows(prices, "short"),
        *make_gold_windows(prices, "its twin"),
    ]
    check(
        "market_beta",
        [("a", 30, 2.25, 1), ("b", 30, 0.75, 1), ("flat", 30, 0, None)],
        gold_windows=series + short_series,
    )


def test_top_movers(check):
    series = [
        window for topic in "bBcdef" for window in make_gold_windows([1, 9, 2], topic)
    ]
    series += [
        *make_gold_windows([3, 1, 3], "flat"),
        *make_gold_windows({0: 4, MINUTES_PER_DAY - 1: 1, MINUTES_PER_DAY: 99}, "down"),
        *make_gold_windows([INF, 1], "odd"),
    ]
    gainers = [
        (FIRST, "gainer", rank, topic, 1, 2, 2, 3)
        for rank, topic in enumerate("Bbcde", 1)
    ]
    check(
        "top_movers",
        [*gainers, (FIRST, "loser", 1, "down", 4, 1, 0.25, 2)],
        gold_windows=series,
    )


def test_layer_reconciliation(check):
    def make_payload(minute, price=1):
        return json.dumps(
            {"timestamp": at(minute).isoformat(), "price": price, "volume": 1}
        ).encode()

    first_batch = [
        None,
        make_payload(99, price=0),
        make_payload(20, math.nan),
        make_payload(20, math.nan),
        make_payload(0),
    ]
    second_batch = [make_payload(10), make_payload(10.1), make_payload(0)]
    arrivals = [(9.9, payload) for payload in first_batch] + [
        (10, payload) for payload in second_batch
    ]
    messages = [
        make_message(offset, *arrival) for offset, arrival in enumerate(arrivals)
    ]
    check("layer_reconciliation", [("a", 8, 1, 1, 2, 1, 3, 3)], tick_messages=messages)


def test_watermark_loss_by_delay(check):
    ticks = [
        tick(40),
        tick(0),
        tick(99, -1),
        *(tick(minute, arrives=1) for minute in (0, 39.5, 35, 30, 30.5, 10)),
    ]
    expected = [
        ("a", 1, 7, 4, 3),
        ("a", 5, 7, 4, 3),
        ("a", 10, 7, 2, 2),
        ("a", 30, 7, 1, 1),
        ("a", 60, 7, 0, 0),
    ]
    check("watermark_loss_by_delay", expected, bronze_ticks=ticks)
