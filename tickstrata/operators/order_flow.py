"""Order flow by the tick rule: each trade takes the side of the last price change, with unbounded lookback.

Within any segment of trades, the side is known from the first price change onward. Earlier trades
share the segment's *opening side*, which is derived from the preceding segments. The same step resolves
the side for trades within a window, windows within a day, and days within a topic.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from tickstrata.functions.numbers import sum_where
from tickstrata.functions.times import DAY, MINUTE, time_bucket_index
from tickstrata.operators.aggregate import WINDOW_KEY, window_start
from tickstrata.operators.bursts import RangePartitioner
from tickstrata.operators.clean import clean_ticks
from tickstrata.sources.storage import materialize

_BUY, _SELL = 1, -1


def order_flow(bronze: DataFrame, window_size: timedelta = 5 * MINUTE) -> DataFrame:
    """Split each window's clean volume into buy, sell and unsigned (before any price change) volume."""
    windows = materialize(
        _summarize_windows(bronze, window_size), "order_flow"
    ).withColumn("day", time_bucket_index("window_start", DAY))
    day_key = ["topic", "day"]
    windows = _with_opening_side(windows, day_key)
    days = _with_opening_side(
        windows.groupBy(*day_key).agg(*_segment_aggregates()), ["topic"]
    )
    side = coalesce("opening_side", "day_side")
    buy_volume = F.sum("bought") + sum_where(side == _BUY, "opening_volume")
    sell_volume = F.sum("sold") + sum_where(side == _SELL, "opening_volume")
    return (
        windows.join(
            days.select(*day_key, col("opening_side").alias("day_side")),
            day_key,
            "left",
        )
        .groupBy(*WINDOW_KEY, "day")
        .agg(
            buy_volume.alias("buy_volume"),
            sell_volume.alias("sell_volume"),
            sum_where(side.isNull(), "opening_volume").alias("unsigned_volume"),
            try_divide(buy_volume, buy_volume + sell_volume).alias("buy_share"),
        )
        .drop("day")
    )


def _summarize_windows(bronze: DataFrame, window_size: timedelta) -> DataFrame:
    """Aggregate buy, sell and unclassified opening volume per window and range partition."""
    trade_key = ["topic", "event_time"]
    block_key = [*WINDOW_KEY, "piece"]
    side = col("opening_side")
    trades = (
        clean_ticks(bronze)
        .groupBy(*trade_key)
        .agg(F.max("price").alias("price"), F.sum("volume").alias("volume"))
    )
    segments = (
        RangePartitioner(bronze, trade_key)
        .assign(trades)
        .select("*", window_start(window_size))
    )
    return (
        segments.repartition(*block_key)
        .withColumnsRenamed({"event_time": "first_time", "price": "first_price"})
        .withColumns(
            {"last_price": col("first_price"), "last_side": lit(None).cast("int")}
        )
        .transform(_with_opening_side, block_key)
        .groupBy(*block_key)
        .agg(
            *_segment_aggregates(),
            sum_where(side == _BUY, "volume").alias("bought"),
            sum_where(side == _SELL, "volume").alias("sold"),
            sum_where(side.isNull(), "volume").alias("opening_volume"),
        )
    )


def _with_opening_side(stretches: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add each segment's ``opening_side`` within its group; null until the group's first price change."""
    window_spec = Window.partitionBy(*group).orderBy("first_time")
    price = col("first_price")
    previous_price = lag("last_price").over(window_spec)
    last_known_side = last(coalesce("last_side", "step"), ignorenulls=True)
    previous_side = last_known_side.over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stretches.withColumn(
            "step",
            when(price > previous_price, _BUY).when(price < previous_price, _SELL),
        )
        .withColumn("opening_side", coalesce("step", previous_side))
        .drop("step")
    )


def _segment_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge consecutive segments into one."""
    return [
        F.min("first_time").alias("first_time"),
        min_by("first_price", "first_time").alias("first_price"),
        max_by("last_price", "first_time").alias("last_price"),
        max_by(coalesce("last_side", "opening_side"), "first_time").alias("last_side"),
    ]
