"""Approximate aggregates from mergeable sketches. Only a small summary per task and group is shuffled."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from tickstrata.functions.times import HOUR, floor_time, micros_between, utc_date
from tickstrata.schemas import TICK

# Limits the rank error of a quantile to 0.01% of the group size.
QUANTILE_ACCURACY = 10_000
# A KLL sketch of this size has a rank error of at most about 0.02%.
HLL_PRECISION = 2**14
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Tracking 1,000 items limits the error of each estimated count to 0.2% of the group size.
MAX_TRACKED_ITEMS = 1_000


def _quantiles(value: Column, probabilities: Mapping[str, float]) -> list[Column]:
    quantiles = percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def price_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per topic and day."""
    return ticks.groupBy("topic", utc_date("event_time").alias("trade_date")).agg(
        count("*").alias("tick_count"),
        *_quantiles(col("price"), {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
    )


def ingest_delays(bronze: DataFrame) -> DataFrame:
    """Estimate hourly percentiles of the ingestion delay, which is negative for future-dated ticks.

    The sketch stores longs, so each percentile is an observed delay with no precision loss at any size.
    """
    delay = micros_between("event_time", "ingest_ts")
    hourly_stats = bronze.groupBy(
        floor_time("ingest_ts", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("row_count"),
        count_if(delay < 0).alias("future_rows"),
        F.max(delay).alias("max_delay_us"),
        kll_sketch_agg_bigint(delay, HLL_PRECISION).alias("sketch"),
    )
    probabilities = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(p))
        for name, p in probabilities.items()
    }
    return hourly_stats.withColumns(quantiles).drop("sketch")


def daily_tick_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of distinct ticks per topic and ingest date."""
    return bronze.groupBy("topic", utc_date("ingest_ts").alias("ingest_date")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(*TICK.names), DISTINCT_PRECISION).alias("sketch"),
    )


def estimate_distinct_ticks(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tick counts per day and overall (period 'all') from the daily sketches."""
    periods = array(col("ingest_date").cast("string"), lit("all"))
    return (
        sketches.withColumn("period_name", explode(periods))
        .groupBy("topic", "period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
        .withColumn("distinct_ticks", least(hll_sketch_estimate("sketch"), "row_count"))
        .drop("sketch")
    )


def estimate_frequent_sizes(ticks: DataFrame, min_support: float = 0.015) -> DataFrame:
    """Return the volumes estimated to occur in at least a ``min_support`` fraction of a topic's ticks."""
    # Request twice as many items as can reach the minimum support, so the top-k limit never drops one.
    top_k = 2 * int(1 / min_support)
    max_tracked = max(MAX_TRACKED_ITEMS, 4 * top_k)
    # Adding zero normalizes -0.0 to 0.0, which the sketch would otherwise count separately.
    top_items = call_function(
        "approx_top_k", col("volume") + 0.0, lit(top_k), lit(max_tracked)
    )
    return (
        ticks.groupBy("topic")
        .agg(count("*").alias("topic_ticks"), top_items.alias("top"))
        .select("topic", "topic_ticks", inline("top"))
        .filter(col("count") >= min_support * col("topic_ticks"))
        .select(
            "topic",
            col("item").alias("volume"),
            "topic_ticks",
            col("count").alias("est_count"),
        )
    )
