"""Backtests of a trading strategy and a risk estimate over each topic's full price history."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    col,
    collect_list,
    date_from_unix_date,
    element_at,
    exp,
    expm1,
    flatten,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickstrata.functions.numbers import truncating_divide
from tickstrata.functions.times import DAY, MINUTE, time_bucket_index
from tickstrata.operators.ordered import with_lookback
from tickstrata.operators.series import (
    minute_no,
    with_minute_lookback,
    with_window_numbers,
)

_STRATEGY_KEY = ["topic", "fast_span", "slow_span"]


def crossover_backtest(
    series: DataFrame,
    fast_spans: Sequence[int] = (5, 10, 20),
    slow_spans: Sequence[int] = (50, 100, 200),
    margin: float = 1.0001,
    cost: float = 0.001,
    block_size: int = 4096,
) -> DataFrame:
    """Backtest a moving average crossover strategy for each pair of spans.

    The strategy is long after the fast average exceeds ``margin`` times the slow one. Equity starts at 1
    and each trade costs the fraction ``cost`` of it. Log equity is a cumulative sum, so blocks of windows
    are evaluated in parallel and only their summaries are merged sequentially.
    """
    span_pairs = list(product(fast_spans, slow_spans))
    seq_no = col("seq_no")
    price = col("avg_price")

    def compute_signals(window: WindowSpec) -> dict[str, Column]:
        moving_avgs = {
            span: avg(price).over(window.rowsBetween(1 - span, 0))
            for span in {*fast_spans, *slow_spans}
        }
        return {
            "signals": array(
                *(
                    (seq_no >= slow) & (moving_avgs[fast] > margin * moving_avgs[slow])
                    for fast, slow in span_pairs
                )
            )
        }

    def compute_positions(window: WindowSpec) -> dict[str, Column]:
        log_return = log(price) - log(lag(price).over(window))
        return {
            "holds": lag("signals").over(window),
            "held": lag("signals", 2).over(window),
            "move": log_return,
        }

    def evaluate_strategy(index: int, fast: int, slow: int) -> Column:
        is_long, was_long = (
            col(name)[index].eqNullSafe(True) for name in ("holds", "held")
        )
        trades = (is_long != was_long).cast("long")
        net_log_return = when(was_long, col("move")).otherwise(
            0.0
        ) + trades * math.log1p(-cost)
        spans = lit(fast).alias("fast_span"), lit(slow).alias("slow_span")
        return struct(*spans, trades.alias("trades"), net_log_return.alias("gain"))

    lookback = max(*fast_spans, *slow_spans) + 1
    positions = with_lookback(
        with_window_numbers(series),
        ["topic"],
        seq_no,
        lookback,
        block_size,
        compute_signals,
        compute_positions,
    )
    strategy_results = inline(
        array(
            *(evaluate_strategy(index, *pair) for index, pair in enumerate(span_pairs))
        )
    )
    step_returns = positions.select(
        "topic",
        seq_no,
        truncating_divide(seq_no, block_size).alias("block"),
        strategy_results,
    )
    segments = step_returns.withColumns(
        {"high": col("gain"), "low": col("gain"), "fall": lit(0.0)}
    )
    strategy_totals = _merge_equity_segments(
        _merge_equity_segments(segments, [*_STRATEGY_KEY, "block"], "seq_no"),
        _STRATEGY_KEY,
        "block",
    )
    drawdown = F.abs(expm1("fall")).alias("worst_drawdown")
    return strategy_totals.select(
        *_STRATEGY_KEY, "trades", exp("gain").alias("final_equity"), drawdown
    )


def _merge_equity_segments(
    segments: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge consecutive log equity segments, each with a ``gain``, ``high``, ``low`` and max drawdown (``fall``)."""
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_equity = zeroifnull(F.sum("gain").over(preceding_window))
    rebased = segments.withColumns(
        {name: start_equity + col(name) for name in ("high", "low")}
    )
    peak = greatest(F.max("high").over(preceding_window), lit(0.0))
    agg_funcs = {
        "trades": F.sum,
        "gain": F.sum,
        "high": F.max,
        "low": F.min,
        "fall": F.min,
    }
    rebased = rebased.withColumn("fall", least("fall", col("low") - peak))
    return rebased.groupBy(*key_cols).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def value_at_risk_backtest(
    series: DataFrame, lookback_days: int = 5, tail_divisor: int = 100
) -> DataFrame:
    """Compute each day's one-minute historical value at risk, expected shortfall and breach count.

    Estimates use the n losses from the preceding ``lookback_days``, where n must be at least
    ``tail_divisor``. The tail is the largest ceil(n / tail_divisor) of them. Each day contributes only
    the losses that could fall in a tail.
    """

    def compute_losses(window: WindowSpec) -> dict[str, Column]:
        is_consecutive = lag(minute_no()).over(window) == minute_no() - 1
        return {
            "loss": when(
                is_consecutive, 1 - col("avg_price") / lag("avg_price").over(window)
            )
        }

    minute_losses = with_minute_lookback(series, 1, compute_losses).filter(
        isnotnull("loss")
    )
    daily_losses = minute_losses.groupBy(
        "topic", time_bucket_index("window_start", DAY).alias("day")
    )
    daily_losses = daily_losses.agg(
        sort_array(collect_list("loss"), asc=False).alias("losses")
    )

    def compute_historical_tail(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rangeBetween(-lookback_days, -1)
        top_losses = F.slice(
            "losses", 1, math.ceil(lookback_days * DAY / MINUTE / tail_divisor)
        )
        count = F.sum(size("losses")).over(lookback_window)
        pooled_losses = flatten(collect_list(top_losses).over(lookback_window))
        tail = F.slice(
            sort_array(pooled_losses, asc=False),
            1,
            ceil(count / tail_divisor).cast("int"),
        )
        return {"history_count": count, "tail": tail}

    value_at_risk = element_at("tail", -1)
    shortfall = aggregate("tail", lit(0.0), lambda acc, loss: acc + loss) / size("tail")
    daily_tails = with_lookback(
        daily_losses,
        ["topic"],
        col("day"),
        lookback_days,
        20 * lookback_days,
        compute_historical_tail,
    )
    return daily_tails.filter(col("history_count") >= tail_divisor).select(
        "topic",
        date_from_unix_date(col("day").cast("int")).alias("trade_date"),
        "history_count",
        value_at_risk.alias("value_at_risk"),
        shortfall.alias("expected_shortfall"),
        size("losses").cast("long").alias("minute_count"),
        size(F.filter("losses", lambda loss: loss > value_at_risk))
        .cast("long")
        .alias("breaches"),
    )
