"""Summaries of live ticks that can be merged batch by batch, in any order of arrival."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, when

from tickstrata.functions.numbers import is_valid_price
from tickstrata.functions.times import (
    MINUTE,
    shift_time,
    time_bucket_index,
    time_bucket_start,
)
from tickstrata.operators.aggregate import (
    TOTAL_COLUMNS,
    WINDOW_KEY,
    mean_price,
    sum_columns,
    tick_totals,
    window_start,
)
from tickstrata.operators.shaping import join_lookup
from tickstrata.operators.spans import merge_spans

SLIDING_MINUTES = 5
SESSION_GAP = MINUTE


def aggregate_sliding_partials(
    ticks: DataFrame, window_minutes: int = SLIDING_MINUTES
) -> DataFrame:
    """Compute partial aggregates for sliding windows of ``window_minutes`` with a one-minute slide.

    Ticks are pre-aggregated per minute, so only the aggregates are replicated to each window.
    """
    minute = col("minute")
    return (
        ticks.groupBy("topic", time_bucket_index("event_time", MINUTE).alias("minute"))
        .agg(
            *tick_totals(),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .withColumn("first", explode(sequence(minute - window_minutes + 1, minute)))
        .withColumn("window_start", time_bucket_start(col("first"), MINUTE))
        .withColumn("window_end", shift_time("window_start", window_minutes * MINUTE))
        .drop("minute", "first")
    )


def merge_sliding(pieces: DataFrame) -> DataFrame:
    """Merge the output of ``aggregate_sliding_partials`` into one row per window."""
    return (
        pieces.groupBy(*WINDOW_KEY, "window_end")
        .agg(
            *sum_columns(),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
        .select("*", mean_price())
    )


def aggregate_session_partials(
    ticks: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate ticks into time buckets of length ``gap``, which cannot span two sessions."""
    return (
        ticks.groupBy("topic", time_bucket_index("event_time", gap).alias("stretch"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            *tick_totals(),
        )
        .drop("stretch")
    )


def merge_sessions(pieces: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge partial and complete sessions, starting a new session after more than ``gap`` of inactivity."""
    return merge_spans(pieces, gap, TOTAL_COLUMNS).select("*", mean_price())


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each topic's latest tick, breaking ties by highest price, then highest volume."""
    latest_tick = F.max(struct("event_time", "price", "volume")).alias("newest")
    return ticks.groupBy("topic").agg(latest_tick).select("topic", "newest.*")


def price_ranges(gold: DataFrame) -> DataFrame:
    """Return each topic's minimum and maximum valid window price."""
    return (
        gold.filter(is_valid_price("avg_price"))
        .groupBy("topic")
        .agg(
            F.min("avg_price").alias("range_low"),
            F.max("avg_price").alias("range_high"),
        )
    )


def build_breakout_partials(ticks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return one partial aggregate per tick strictly outside its topic's range. Supports streaming input."""
    is_above = col("price") > col("range_high")
    is_below = col("price") < col("range_low")
    return (
        join_lookup(ticks, ranges, ["topic"], ["event_time", "price"])
        .filter(is_above | is_below)
        .select(
            "topic",
            window_start(),
            when(is_above, "above").otherwise("below").alias("side"),
            lit(1).cast("long").alias("tick_count"),
            when(is_above, col("range_high"))
            .otherwise(col("range_low"))
            .alias("range_price"),
            col("price").alias("extreme_price"),
        )
    )


def merge_breakouts(pieces: DataFrame) -> DataFrame:
    """Merge the output of ``build_breakout_partials`` into one row per topic, minute and side."""
    price = col("extreme_price")
    extreme_price = when(col("side") == "above", F.max(price)).otherwise(F.min(price))
    return pieces.groupBy(*WINDOW_KEY, "side").agg(
        F.sum("tick_count").alias("tick_count"),
        F.max("range_price").alias("range_price"),
        extreme_price.alias("extreme_price"),
    )
