"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from tickstrata.cli import QUERIES
from tickstrata.session import configured

# Maximum number of shuffles allowed per query. Only covers queries that are lazy from scan to result.
EXPECTED_SHUFFLES = {
    "parse_ticks": 0,
    "event_time_formats": 0,
    "payload_schema_drift": 1,
    "history_column_mapping": 2,
    "candle_resample": 6,
    "gold_window_sizes": 3,
    "dashboard_series": 5,
    "dashboard_latest_windows": 2,
    "ohlc_candles": 2,
    "time_weighted_price": 4,
    "volume_bars": 6,
    "moving_average_bands": 1,
    "volume_spikes": 1,
    "stale_price_runs": 2,
    "realized_volatility": 2,
    "top_movers": 2,
    "market_beta": 4,
    "return_autoregression": 2,
    "consumer_lag": 13,
    "asof_benchmark_price": 10,
    "exponential_averages": 9,
    "relative_strength": 9,
    "max_drawdown": 8,
    "crossover_backtest": 7,
    "value_at_risk_backtest": 3,
}
# The JVM interprets methods larger than this instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Return a function that explains a query as planned at scale, where no input is small enough to broadcast."""

    def explain(name: str, mode: str = "formatted") -> str:
        with configured(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.adaptive.enabled": False,
            },
        ):
            QUERIES[name](spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plans_are_jvm_only_and_within_shuffle_limits(plan, name):
    operators = re.findall(r"^\(\d+\) (\w+)", plan(name), re.M)
    assert not [
        op
        for op in operators
        if re.search("Python|Pandas|Arrow|Broadcast|Cartesian", op)
    ]
    assert operators.count("Exchange") <= EXPECTED_SHUFFLES[name]
    assert "SinglePartition" not in plan(name)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(name, "codegen"))))
        < JIT_LIMIT_BYTES
    )


def test_filters_do_not_reparse_payload(plan):
    assert plan("event_time_formats").count("from_json") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("ohlc_candles")
    assert (
        "GreaterThan(price,0.0)" in plan_text
        and "LessThan(volume,Infinity)" in plan_text
    )
    assert "ingest_ts" not in plan_text


@pytest.mark.parametrize("name", ["dashboard_latest_windows", "top_movers"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name, "simple"))
