"""Trading statistics over clean ticks.

Sorts over ticks are limited to one short time window of one topic, split further during bursts.
Operators that sort take bronze as input because they compute range partition boundaries before cleaning.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    max_by,
    rint,
    sequence,
    struct,
    try_divide,
    unix_micros,
)

from tickstrata.functions import wide_numbers
from tickstrata.functions.numbers import floor_divide, is_valid_volume, sum_where
from tickstrata.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from tickstrata.operators.aggregate import WINDOW_KEY, window_start
from tickstrata.operators.bursts import RangePartitioner
from tickstrata.operators.clean import clean_ticks
from tickstrata.operators.ordered import running_sum, with_running_aggregates

QUOTE_TTL = 10 * MINUTE
BARS_PER_DAY = 50
BAND_RATIO = 1.001

_INSTANT_KEY = ("topic", "event_time")


def ohlc_candles(ticks: DataFrame, window_size: timedelta = MINUTE) -> DataFrame:
    """Compute OHLC candles per topic and window, breaking event-time ties by price."""
    sort_key = struct("event_time", "price")
    return ticks.groupBy("topic", window_start(window_size)).agg(
        F.min(sort_key)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(sort_key)["price"].alias("close_price"),
        F.sum("volume").alias("total_volume"),
        try_divide(F.sum(col("price") * col("volume")), F.sum("volume")).alias("vwap"),
        count("*").alias("tick_count"),
    )


def running_vwap(ticks: DataFrame) -> DataFrame:
    """Compute cumulative volume and VWAP from UTC midnight to the end of each minute."""
    minute_totals = ticks.groupBy("topic", window_start()).agg(
        F.sum("volume").alias("volume"),
        F.sum(col("price") * col("volume")).alias("turnover"),
    )
    day_window = Window.partitionBy(
        "topic", time_bucket_index("window_start", DAY)
    ).orderBy("window_start")
    cumulative = minute_totals.withColumns(
        {name: F.sum(name).over(day_window) for name in ("volume", "turnover")}
    )
    return cumulative.select(
        *WINDOW_KEY,
        col("volume").alias("day_volume"),
        try_divide("turnover", "volume").alias("day_vwap"),
    )


def instant_prices(ticks: DataFrame) -> DataFrame:
    """Return the unweighted mean price per topic and event time."""
    return ticks.groupBy(*_INSTANT_KEY).agg(avg("price").alias("price"))


def time_weighted_price(bronze: DataFrame, ttl: timedelta = QUOTE_TTL) -> DataFrame:
    """Compute hourly TWAP, weighting each price by its holding period, capped at ``ttl``.

    Holding periods within a minute are pre-aggregated. Only each minute's last price depends on
    later minutes, so an hour is computed from about sixty summary rows.
    """
    last_us = col("at")
    hour = col("hour")
    ttl_us = to_micros(ttl)
    event_hour = floor_divide(last_us, to_micros(HOUR))
    spanned_hours = sequence(
        event_hour, floor_divide(last_us + ttl_us, to_micros(HOUR))
    )
    next_event_us = lead("first_at").over(
        Window.partitionBy("topic", hour).orderBy(last_us)
    )
    end_us = least(next_event_us, last_us + ttl_us, (hour + 1) * to_micros(HOUR))
    tail_us = greatest(end_us - greatest(last_us, hour * to_micros(HOUR)), lit(0))
    covered_us = F.sum("tail") + sum_where(hour == event_hour, "inner_time")
    weighted_sum = F.sum(col("tail") * col("price")) + sum_where(
        hour == event_hour, "inner_weight"
    )
    return (
        _holding_periods_by_minute(bronze, ttl)
        .withColumn("hour", explode(spanned_hours))
        .withColumn("tail", tail_us)
        .groupBy("topic", hour)
        .agg(
            covered_us.alias("covered_us"),
            try_divide(weighted_sum, covered_us).alias("twap"),
        )
        .filter(col("covered_us") > 0)
        .select(
            "topic",
            time_bucket_start(hour, HOUR).alias("hour_start"),
            "covered_us",
            "twap",
        )
    )


def _holding_periods_by_minute(bronze: DataFrame, ttl: timedelta) -> DataFrame:
    """Aggregate holding periods per minute and range partition, keeping the last ``price`` and its time ``at``."""
    event_us = col("at")
    partition_cols = ["topic", "minute", "piece"]
    prices = RangePartitioner(bronze, _INSTANT_KEY).assign(
        instant_prices(clean_ticks(bronze))
    )
    next_event_us = lead(event_us).over(
        Window.partitionBy(*partition_cols).orderBy(event_us)
    )
    return (
        prices.withColumns(
            {
                "at": unix_micros("event_time"),
                "minute": time_bucket_index("event_time", MINUTE),
            }
        )
        .withColumn(
            "held",
            least(coalesce(next_event_us - event_us, lit(0)), lit(to_micros(ttl))),
        )
        .groupBy(*partition_cols)
        .agg(
            F.sum("held").alias("inner_time"),
            F.sum(col("held") * col("price")).alias("inner_weight"),
            F.min(event_us).alias("first_at"),
            F.max(event_us).alias("at"),
            max_by("price", event_us).alias("price"),
        )
    )


def volume_bars(bronze: DataFrame, num_bars: int = BARS_PER_DAY) -> DataFrame:
    """Split each topic's day into ``num_bars`` bars of roughly equal volume, without splitting a tick.

    Volumes of any magnitude are summed exactly to six decimal places, so bar boundaries never depend
    on summation order. Ticks whose volume rounds to zero are excluded.
    """
    day_key = ["topic", "trade_date"]
    order_cols = ["event_time", "price", "volume"]
    max_volume = (
        bronze.filter(is_valid_volume("volume")).agg(F.max("volume")).first()[0] or 0.0
    )
    limbs = wide_numbers.split_into_limbs(
        col("volume"), wide_numbers.limb_count(max_volume)
    )
    limb_names = [f"limb_{index}" for index in range(len(limbs))]
    nonzero_ticks = clean_ticks(bronze.filter(col("volume") >= 0.5e-6))
    partitioned = RangePartitioner(bronze, ["topic", *order_cols]).assign(nonzero_ticks)
    cumulative = with_running_aggregates(
        partitioned.withColumns(
            {"trade_date": utc_date("event_time"), **dict(zip(limb_names, limbs))}
        ),
        day_key,
        time_bucket_index("event_time", MINUTE) + col("piece"),
        order_cols,
        overall={f"total_{name}": running_sum(name) for name in limb_names},
        **{f"before_{name}": running_sum(name) for name in limb_names},
    )
    before, total = (
        [col(f"{prefix}_{name}") for name in limb_names]
        for prefix in ("before", "total")
    )
    # Find the nearest bar boundary with doubles, scaled to avoid overflow; exact sums decide which side a tick is on.
    boundary = rint(
        num_bars
        * wide_numbers.limbs_to_double(before, 1e30)
        / wide_numbers.limbs_to_double(total, 1e30)
    ).cast("int")
    below_boundary = wide_numbers.is_negative(
        [
            before_limb * num_bars - total_limb * col("edge")
            for before_limb, total_limb in zip(before, total)
        ]
    )
    sort_key = struct("event_time", "price")
    return (
        cumulative.withColumn("edge", boundary)
        .groupBy(*day_key, (col("edge") - below_boundary.cast("int")).alias("bar_no"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.min(sort_key)["price"].alias("open_price"),
            F.max(sort_key)["price"].alias("close_price"),
            count("*").alias("tick_count"),
            wide_numbers.limbs_to_double([F.sum(name) for name in limb_names]).alias(
                "total_volume"
            ),
        )
    )


def volume_profile(ticks: DataFrame, ratio: float = BAND_RATIO) -> DataFrame:
    """Aggregate daily volume by price band; each band's upper bound is ``ratio`` times its lower bound."""
    band = floor(log("price") / log(lit(ratio)))
    bands = ticks.groupBy(
        "topic", utc_date("event_time").alias("trade_date"), band.alias("band")
    ).agg(count("*").alias("tick_count"), F.sum("volume").alias("total_volume"))
    day_volume = F.sum("total_volume").over(Window.partitionBy("topic", "trade_date"))
    return bands.select(
        "topic",
        "trade_date",
        "band",
        F.pow(ratio, "band").alias("band_low"),
        "tick_count",
        "total_volume",
        try_divide("total_volume", day_volume).alias("volume_share"),
    )
