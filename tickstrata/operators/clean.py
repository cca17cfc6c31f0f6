"""Silver layer rules: tick validation, deduplication and late data detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from tickstrata.functions.numbers import is_valid_price, is_valid_volume
from tickstrata.functions.times import (
    HOUR,
    MINUTE,
    format_interval,
    shift_time,
    time_bucket_index,
)
from tickstrata.operators.ordered import running_max, with_running_aggregates
from tickstrata.schemas import TICK
from tickstrata.sources.storage import materialize

ALLOWED_LATENESS = 10 * MINUTE
MAX_CLOCK_SKEW = 5 * MINUTE
ARRIVAL_KEY = ["topic", "ingest_ts"]


def is_valid(finite_only: bool = False) -> Column:
    """Check for a positive price and non-negative volume. NaN and +Infinity pass unless ``finite_only``."""
    if finite_only:
        return is_valid_price("price") & is_valid_volume("volume")
    return (col("price") > 0) & (col("volume") >= 0)


def is_future_dated(max_skew: timedelta = MAX_CLOCK_SKEW) -> Column:
    """Check whether a tick's event time is more than ``max_skew`` after its ingestion time."""
    return col("event_time") > shift_time("ingest_ts", max_skew)


def is_late() -> Column:
    """Check whether the event time is at or before ``watermark_ts``. Ticks without one are on time."""
    return coalesce(col("event_time") <= col("watermark_ts"), lit(False))


def filter_valid_ticks(ticks: DataFrame, finite_only: bool = False) -> DataFrame:
    """Keep the valid ticks, including duplicates."""
    return ticks.filter(is_valid(finite_only))


def filter_quotable_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the ticks that may set a current price: finite, valid and not future-dated."""
    return ticks.filter(is_valid(finite_only=True) & ~is_future_dated())


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Drop duplicate ticks. On a stream, ``apply_watermark`` lets Spark evict old ticks from state."""
    return ticks.dropDuplicates(TICK.names)


def apply_watermark(ticks: DataFrame, delay: timedelta = ALLOWED_LATENESS) -> DataFrame:
    """Apply Spark's built-in watermark, which is shared by all topics in a stream."""
    return ticks.withWatermark("event_time", format_interval(delay))


def build_silver_ticks(bronze: DataFrame, finite_only: bool = False) -> DataFrame:
    """Return the distinct valid ticks, including late arrivals."""
    return deduplicate_ticks(
        filter_valid_ticks(bronze, finite_only).select(*TICK.names)
    )


def clean_ticks(bronze: DataFrame) -> DataFrame:
    """Return the distinct valid ticks with finite values, the input to all tick analytics."""
    return build_silver_ticks(bronze, finite_only=True)


def get_first_arrivals(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per tick with its earliest ``ingest_ts`` and any ``extra_aggs`` over its duplicates."""
    return ticks.groupBy(*TICK.names).agg(
        F.min("ingest_ts").alias("ingest_ts"), *extra_aggs
    )


def compute_effective_watermarks(
    valid_ticks: DataFrame, delay: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute ``watermark_ts`` for each topic's latest ``ingest_ts`` and for any with a late row.

    A watermark is the maximum event time among the topic's earlier arrivals, minus ``delay``. Rows are
    pre-aggregated to one per arrival, so the sorting cost doesn't grow with the tick rate. Most
    arrivals have no late rows and are omitted, which keeps the result small.
    """
    arrivals = valid_ticks.groupBy(*ARRIVAL_KEY).agg(
        F.min("event_time").alias("oldest"), F.max("event_time").alias("newest")
    )
    running_stats = with_running_aggregates(
        arrivals,
        ["topic"],
        time_bucket_index("ingest_ts", HOUR),
        ["ingest_ts"],
        overall={"last_arrival": running_max("ingest_ts")},
        # Referencing both columns lets the block summaries reuse the shuffle from arrivals.
        seen=running_max(greatest("oldest", "newest")),
    )
    return (
        running_stats.withColumn("watermark_ts", shift_time("seen", -delay))
        .filter(
            (col("oldest") <= col("watermark_ts"))
            | (col("ingest_ts") == col("last_arrival"))
        )
        .select(*ARRIVAL_KEY, "watermark_ts")
    )


def build_watermarked_ticks(
    bronze: DataFrame, delay: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the distinct valid ticks with their earliest ``ingest_ts`` and a watermark for ``is_late``.

    The watermarks are materialized first so Spark knows their size. When they are small enough to
    broadcast, this avoids a second shuffle of the ticks.
    """
    valid_ticks = filter_valid_ticks(bronze)
    watermarks = materialize(
        compute_effective_watermarks(valid_ticks, delay), "watermarks"
    )
    return get_first_arrivals(valid_ticks).join(watermarks, ARRIVAL_KEY, "left")
