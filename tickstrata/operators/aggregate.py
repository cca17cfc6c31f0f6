"""Gold statistics: mean price and total volume per topic and event-time window."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
    window,
)

from tickstrata.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    format_interval,
    time_bucket_index,
    utc_date,
)

WINDOW_KEY = ("topic", "window_start")
TOTAL_COLUMNS = ("tick_count", "price_sum", "total_volume")
RESOLUTION_MINUTES = (1, 5, 15, 60, 1440)


def window_stats(
    ticks: DataFrame,
    size: timedelta = MINUTE,
    keys: Sequence[str] = ("topic",),
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Compute the unweighted mean price and total volume per tumbling ``window``, on a batch or a stream."""
    return ticks.groupBy(*keys, window("event_time", format_interval(size))).agg(
        avg("price").alias("avg_price"), F.sum("volume").alias("total_volume"), *extras
    )


def with_window_bounds(gold: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end``."""
    return gold.select(
        *gold.columns[: gold.columns.index("window")],
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "avg_price",
        "total_volume",
    )


def window_start(size: timedelta = MINUTE) -> Column:
    """Return the start of the tumbling window that contains a tick."""
    return floor_time("event_time", size).alias("window_start")


def tick_totals() -> list[Column]:
    """Return additive tick aggregates that, unlike a mean, can be rolled up later."""
    return [
        count("*").alias("tick_count"),
        F.sum("price").alias("price_sum"),
        F.sum("volume").alias("total_volume"),
    ]


def sum_columns(names: Sequence[str] = TOTAL_COLUMNS) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def mean_price() -> Column:
    """Compute the mean price from ``price_sum`` and ``tick_count``."""
    return (col("price_sum") / col("tick_count")).alias("avg_price")


def roll_up_minutes(
    minute_stats: DataFrame,
    time_col: str,
    sizes: Sequence[int],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate one-minute rows into windows of several ``sizes`` in a single shuffle.

    Rows are partitioned by topic and day (at most 1,440 per key) before being replicated for each size.
    """
    if any(DAY % (size * MINUTE) for size in sizes):
        raise ValueError(
            f"Every window size must divide a day, but got {list(sizes)} minutes"
        )
    windows = [
        struct(
            lit(size).alias("size_minutes"),
            floor_time(time_col, size * MINUTE).alias("window_start"),
        )
        for size in sizes
    ]
    return (
        minute_stats.withColumn("_day", time_bucket_index(time_col, DAY))
        .repartition("topic", "_day")
        .select("*", inline(array(*windows)))
        .groupBy("topic", "_day", "size_minutes", "window_start")
        .agg(*aggregates)
        .drop("_day")
    )


def aggregate_resolutions(
    ticks: DataFrame, sizes: Sequence[int] = RESOLUTION_MINUTES
) -> DataFrame:
    """Compute gold statistics at several resolutions, weighting ticks equally at each one."""
    minute_totals = ticks.groupBy("topic", window_start().alias("minute")).agg(
        *tick_totals()
    )
    return roll_up_minutes(minute_totals, "minute", sizes, sum_columns()).select(
        "topic",
        "size_minutes",
        "window_start",
        "tick_count",
        mean_price(),
        "total_volume",
    )


def build_daily_changelog(first_arrivals: DataFrame) -> DataFrame:
    """Return each window's updated state for every date on which it received ticks.

    ``first_arrivals`` contains distinct ticks with their earliest ``ingest_ts``.
    """
    daily_increments = first_arrivals.groupBy(
        utc_date("ingest_ts").alias("snapshot_date"), "topic", window_start()
    ).agg(*tick_totals())
    cumulative_window = Window.partitionBy(*WINDOW_KEY).orderBy("snapshot_date")
    change_type = when(row_number().over(cumulative_window) == 1, "insert").otherwise(
        "update"
    )
    return daily_increments.withColumns(
        {
            "change_type": change_type,
            **{name: F.sum(name).over(cumulative_window) for name in TOTAL_COLUMNS},
        }
    ).select(
        "snapshot_date",
        *WINDOW_KEY,
        "change_type",
        "tick_count",
        mean_price(),
        "total_volume",
    )


def gold_as_of(changelog: DataFrame, as_of_date: date) -> DataFrame:
    """Rebuild the gold snapshot at the end of ``as_of_date`` from ``build_daily_changelog`` output."""
    value_cols = ("tick_count", "avg_price", "total_volume")
    return (
        changelog.filter(col("snapshot_date") <= lit(as_of_date))
        .groupBy(*WINDOW_KEY)
        .agg(*(max_by(name, "snapshot_date").alias(name) for name in value_cols))
    )


def upsert_windows(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Update stored windows and insert new ones. The operation is idempotent.

    ``origin`` is set to 'inserted' for windows created by an upsert and 'updated' for pre-existing
    ones. Windows absent from ``changed`` keep their ``origin``.
    """
    # Use a single join: each additional reference to a micro-batch would rerun its stateful aggregation.
    value_cols = ("avg_price", "total_volume")
    updates = changed.select(*WINDOW_KEY, struct(*value_cols).alias("new"))
    is_unchanged = col("new").isNull()
    origin = (
        when(is_unchanged, col("origin"))
        .when(col("origin") != "inserted", "updated")
        .otherwise("inserted")
    )
    return stored.join(updates, list(WINDOW_KEY), "full").select(
        *WINDOW_KEY,
        *(
            when(is_unchanged, col(name)).otherwise(col("new")[name]).alias(name)
            for name in value_cols
        ),
        origin.alias("origin"),
    )
