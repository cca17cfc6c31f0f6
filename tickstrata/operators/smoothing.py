"""Exponential smoothing over a topic's full history, without a sequential scan.

The recurrence ``y[t] = decay * y[t - 1] + x[t]`` equals the sum of ``x[s] * decay ** (t - s)``. This is
computed as a running sum within each block of steps, plus a weighted carry-over from earlier blocks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from tickstrata.functions.numbers import floor_divide
from tickstrata.operators.aggregate import WINDOW_KEY
from tickstrata.operators.ordered import previous_row
from tickstrata.operators.series import with_window_numbers

# On a natural log scale: the maximum weight range within a block, and the point where doubles underflow to 0.
_BLOCK_RANGE = 100
_UNDERFLOW_EXPONENT = 746


def with_decayed_sums(
    df: DataFrame, step: Column, terms: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Add an exponentially decayed running sum per topic for each ``(value, decay)`` in ``terms``.

    Each block is carried forward until its weight underflows, so no representable weight is truncated.
    """
    decays = {name: decay for name, (_, decay) in terms.items()}
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError(f"Decays must lie strictly between 0 and 1, but got {decays}")
    block_size = math.ceil(_BLOCK_RANGE / -math.log(min(decays.values())))
    max_distance = math.ceil(
        _UNDERFLOW_EXPONENT / -math.log(max(decays.values())) / block_size
    )
    block = col("_block")
    offset = col("_offset")
    distance = col("_distance")
    with_blocks = df.withColumns(
        {
            "_block": floor_divide(step, block_size),
            "_offset": pmod(step, lit(block_size)),
        }
    )
    # Rescale each value relative to the first step of its block.
    scaled = with_blocks.withColumns(
        {name: value * F.pow(decay, -offset) for name, (value, decay) in terms.items()}
    )
    carry_over = (
        scaled.groupBy("topic", block)
        .agg(*(F.sum(name).alias(name) for name in terms))
        .withColumn("_distance", explode(sequence(lit(1), lit(max_distance))))
        .groupBy("topic", (block + distance).alias("_block"))
        .agg(
            *(
                F.sum(col(n) * F.pow(d, distance * block_size)).alias(f"_{n}")
                for n, d in decays.items()
            )
        )
    )
    block_window = Window.partitionBy("topic", block).orderBy(offset)
    decayed_sums = {
        name: (col(name) + coalesce(f"_{name}", lit(0.0))) * F.pow(decay, offset)
        for name, decay in decays.items()
    }
    return (
        scaled.withColumns({name: F.sum(name).over(block_window) for name in terms})
        .join(carry_over, ["topic", "_block"], "left")
        .withColumns(decayed_sums)
        .select(*df.columns, *terms)
    )


def exponential_averages(
    series: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute an ``ema_<span>`` column per span, seeded with the first price. Gaps count as a single step."""
    step, price = col("seq_no"), col("avg_price")
    alphas = {f"ema_{span}": 2 / (span + 1) for span in spans}
    terms = {
        name: (price * when(step == 1, 1.0).otherwise(alpha), 1 - alpha)
        for name, alpha in alphas.items()
    }
    return with_decayed_sums(with_window_numbers(series), step, terms).select(
        *WINDOW_KEY, price, *terms
    )


def relative_strength(series: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI: smoothed gains as a percentage of smoothed gains plus losses, or 50 if both are zero."""
    change = col("avg_price") - col("before.avg_price")
    terms = {
        name: (greatest(delta, lit(0.0)) / period, 1 - 1 / period)
        for name, delta in (("gain", change), ("loss", -change))
    }
    numbered = with_window_numbers(
        series, before=previous_row("window_start", "avg_price")
    )
    # The first ``period`` price changes share one step, which seeds the RSI with a simple average.
    step = greatest("seq_no", lit(period + 1))
    rsi = coalesce(100 * try_divide("gain", col("gain") + col("loss")), lit(50.0))
    return (
        with_decayed_sums(numbered, step, terms)
        .filter(col("seq_no") > period)
        .select(*WINDOW_KEY, rsi.alias("rsi"))
    )
