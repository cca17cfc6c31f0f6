"""Data quality checks on the feed and the layers: data loss, mismatches and anomalies."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tickstrata.functions.numbers import is_finite
from tickstrata.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    shift_time,
    time_bucket_index,
    utc_date,
)
from tickstrata.operators import clean
from tickstrata.operators.aggregate import WINDOW_KEY, sum_columns, window_start
from tickstrata.operators.ingest import (
    broker_batch_start,
    validate_messages,
    with_ingest_ts,
)
from tickstrata.operators.ordered import running_max
from tickstrata.operators.series import minute_no, with_prior_window_aggregates
from tickstrata.operators.shaping import join_lookup
from tickstrata.operators.spans import merge_spans
from tickstrata.schemas import TICK
from tickstrata.sources.storage import materialize

CANDIDATE_DELAYS = (1, 5, 10, 30, 60)


def reconcile_layers(
    messages: DataFrame, delay: timedelta = clean.ALLOWED_LATENESS
) -> DataFrame:
    """Count the rejected, invalid, late, duplicate and retained messages per topic."""
    validated = with_ingest_ts(validate_messages(messages), broker_batch_start())
    status = when(isnotnull("reason"), "rejected").when(~clean.is_valid(), "invalid")
    # Null out the values of rejected and invalid messages so that they aggregate into a few rows.
    value_cols = [*TICK.names[1:], "ingest_ts"]
    parsed = validated.withColumn("fate", status).select(
        "topic",
        "fate",
        *(when(isnull("fate"), col(name)).alias(name) for name in value_cols),
    )
    parsed = materialize(parsed, "parsed_messages")
    watermarks = materialize(
        clean.compute_effective_watermarks(parsed.filter(isnull("fate")), delay),
        "watermarks",
    )
    statuses = ("rejected", "invalid", "late", "on_time")
    final_status = coalesce("fate", when(clean.is_late(), "late").otherwise("on_time"))
    return (
        parsed.join(watermarks, clean.ARRIVAL_KEY, "left")
        .groupBy(*TICK.names)
        .agg(*(count_if(final_status == name).alias(name) for name in statuses))
        .groupBy("topic", time_bucket_index("event_time", MINUTE))
        .agg(*sum_columns(statuses), count_if(col("on_time") > 0).alias("kept"))
        .groupBy("topic")
        .agg(
            sum(map(F.sum, statuses)).alias("messages"),
            *sum_columns(statuses[:-1]),
            (F.sum("on_time") - F.sum("kept")).alias("repeated"),
            F.sum("kept").alias("kept"),
            count_if(col("kept") > 0).alias("minute_windows"),
        )
    )


def compute_watermark_losses(
    bronze: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the dropped ticks and affected windows per topic for each candidate watermark delay, in minutes."""
    min_delay = min(delays) * MINUTE
    lateness_us = micros_between("event_time", shift_time("watermark_ts", min_delay))
    dropped_counts = {
        d: count_if(lateness_us >= to_micros(d * MINUTE)).alias(f"lost_{d}")
        for d in delays
    }
    delay_metrics = (
        struct(
            lit(delay).alias("delay_minutes"),
            F.sum("ticks").alias("ticks"),
            F.sum(f"lost_{delay}").alias("lost_ticks"),
            count_if(col(f"lost_{delay}") > 0).alias("affected_windows"),
        )
        for delay in dropped_counts
    )
    return (
        clean.build_watermarked_ticks(bronze, min_delay)
        .groupBy("topic", time_bucket_index("event_time", MINUTE))
        .agg(count("*").alias("ticks"), *dropped_counts.values())
        .groupBy("topic")
        .agg(array(*delay_metrics).alias("outcomes"))
        .select("topic", inline("outcomes"))
    )


def compute_live_and_complete_stats(watermarked: DataFrame) -> DataFrame:
    """Compute per-minute statistics in one pass, excluding (``live``) and including (``complete``) late ticks."""

    def stats_where(condition: Column) -> Column:
        price, volume = (when(condition, col(name)) for name in ("price", "volume"))
        return struct(
            avg(price).alias("avg_price"), F.sum(volume).alias("total_volume")
        )

    by_minute = watermarked.groupBy("topic", window_start())
    return by_minute.agg(
        stats_where(~clean.is_late()).alias("live"),
        stats_where(lit(True)).alias("complete"),
    )


def audit_windows(
    published: DataFrame, expected: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compare two series and label each window 'ok', 'differs', 'missing' or 'unbacked'."""

    def prefix_measures(series: DataFrame, prefix: str) -> DataFrame:
        return series.select(
            *WINDOW_KEY,
            col("avg_price").alias(f"{prefix}_price"),
            col("total_volume").alias(f"{prefix}_volume"),
        )

    def is_close(measure: str) -> Column:
        published_value = col(f"published_{measure}")
        expected_value = col(f"expected_{measure}")
        within_tolerance = F.abs(published_value - expected_value) <= tolerance * F.abs(
            expected_value
        )
        return (published_value == expected_value) | (
            is_finite(expected_value) & within_tolerance
        )

    status = (
        when(isnull("published_price"), "missing")
        .when(isnull("expected_price"), "unbacked")
        .when(is_close("price") & is_close("volume"), "ok")
        .otherwise("differs")
    )
    joined = prefix_measures(published, "published").join(
        prefix_measures(expected, "expected"), list(WINDOW_KEY), "full"
    )
    return joined.select(
        *WINDOW_KEY, status.alias("status"), *joined.columns[len(WINDOW_KEY) :]
    )


def sample_windows(series: DataFrame, per_day: int = 20, seed: int = 0) -> DataFrame:
    """Sample windows, stratified by topic and day. The sample depends only on the window keys and the seed."""
    sample_hash = xxhash64(lit(seed), *WINDOW_KEY)
    stratum_window = Window.partitionBy("topic", "day").orderBy(
        sample_hash, "window_start"
    )
    full_frame = stratum_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        series.withColumn("day", utc_date("window_start"))
        .withColumns(
            {
                "stratum_windows": count("*").over(full_frame),
                "draw": row_number().over(stratum_window),
            }
        )
        .filter(col("draw") <= per_day)
        .drop("day", "draw")
    )


def find_feed_gaps(series: DataFrame) -> DataFrame:
    """Return the ranges of missing minutes between consecutive windows of each topic."""
    missing_minutes = minute_no() - time_bucket_index("before", MINUTE) - 1
    return (
        with_prior_window_aggregates(series, before=running_max("window_start"))
        .filter(missing_minutes > 0)
        .select(
            "topic",
            shift_time("before", MINUTE).alias("gap_start"),
            col("window_start").alias("gap_end"),
            missing_minutes.alias("missing_minutes"),
        )
    )


def find_unfilled_gaps(series: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the parts of each topic's feed gaps that no historical candle covers."""
    bounds = series.groupBy("topic").agg(
        F.min("window_start").alias("first"), F.max("window_start").alias("last")
    )
    covered = series.select(*WINDOW_KEY).union(candles.select("topic", "minute_start"))
    in_bounds = (col("gap_start") > col("first")) & (col("gap_end") <= col("last"))
    return (
        join_lookup(find_feed_gaps(covered), bounds, ["topic"], ["gap_start"])
        .filter(in_bounds)
        .drop("first", "last")
    )


def find_stale_runs(series: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Return the runs of at least ``min_minutes`` consecutive minutes in which a topic's price is constant."""
    minute_spans = series.select(
        "topic",
        col("avg_price").alias("price"),
        col("window_start").alias("first_time"),
        col("window_start").alias("last_time"),
        lit(1).alias("run_minutes"),
        "total_volume",
    )
    is_stale = col("run_minutes") >= min_minutes
    runs = merge_spans(
        minute_spans,
        MINUTE,
        ["run_minutes", "total_volume"],
        alike=["price"],
        keep=is_stale,
    )
    return runs.select(
        "topic",
        col("first_time").alias("run_start"),
        shift_time("last_time", MINUTE).alias("run_end"),
        "run_minutes",
        "price",
        "total_volume",
    )


def reconcile_with_history(
    series: DataFrame, candles: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare coverage, prices and volumes between gold and historical candles, per topic and day."""
    history = candles.select(
        "topic", col("minute_start").alias("window_start"), "price", "volume"
    )
    in_gold = isnotnull("avg_price")
    in_history = isnotnull("price")
    is_price_mismatch = F.abs(col("avg_price") - col("price")) > tolerance * col(
        "price"
    )
    return (
        series.join(history, list(WINDOW_KEY), "full")
        .groupBy("topic", utc_date("window_start").alias("trade_date"))
        .agg(
            count_if(in_gold & in_history).alias("both_minutes"),
            count_if(~in_history).alias("gold_only"),
            count_if(~in_gold).alias("history_only"),
            count_if(is_price_mismatch).alias("price_mismatches"),
            F.sum(when(in_history, col("total_volume"))).alias("gold_volume"),
            F.sum(when(in_gold, col("volume"))).alias("history_volume"),
        )
    )
