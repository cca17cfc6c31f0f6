"""Time series indicators over each topic's one-minute gold windows.

Windows are unique per topic and minute, so ordered operations partition by topic and day (at most 1,440 rows).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickstrata.functions.numbers import (
    is_valid_price,
    is_valid_volume,
    truncating_divide,
)
from tickstrata.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from tickstrata.operators.aggregate import WINDOW_KEY
from tickstrata.operators.ordered import (
    RunningAggregate,
    previous_row,
    running_max,
    with_lookback,
    with_running_aggregates,
    with_seq_no,
)
from tickstrata.operators.serve import flatten_window
from tickstrata.operators.shaping import with_pushdown_barrier, join_lookup


def is_valid_window() -> Column:
    """Check that a window has a finite, positive price and a finite, non-negative volume."""
    return is_valid_price("avg_price") & is_valid_volume("total_volume")


def filter_valid_windows(gold: DataFrame) -> DataFrame:
    """Return the series of valid windows, which is the input to all analytics on gold."""
    return flatten_window(gold).filter(is_valid_window())


def minute_no() -> Column:
    """Return the window start in minutes since the epoch."""
    return time_bucket_index("window_start", MINUTE)


def with_prior_window_aggregates(
    series: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over all of the topic's prior windows."""
    return with_running_aggregates(
        series,
        ["topic"],
        time_bucket_index("window_start", DAY),
        ["window_start"],
        **aggregates,
    )


def with_window_numbers(series: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
    """Like ``with_prior_window_aggregates``, but also add a sequence number that ignores gaps."""
    return with_seq_no(
        series,
        ["topic"],
        time_bucket_index("window_start", DAY),
        ["window_start"],
        **aggregates,
    )


def with_minute_lookback(
    series: DataFrame,
    lookback_minutes: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window function columns that look back at most ``lookback_minutes``. Range frames are in minutes."""
    return with_lookback(
        series, ["topic"], minute_no(), lookback_minutes, DAY // MINUTE, build_columns
    )


def with_returns(series: DataFrame, lags: int = 0) -> DataFrame:
    """Add the one-minute log return ``ret`` and its lagged values ``ret_1`` to ``ret_<lags>``.

    A return is null if any minute between it and the current window is missing.
    """

    def build_return_columns(window: WindowSpec) -> dict[str, Column]:
        def lagged_price(offset: int) -> Column:
            is_contiguous = (
                F.lag(minute_no(), offset).over(window) == minute_no() - offset
            )
            return when(is_contiguous, F.lag("avg_price", offset).over(window))

        prices = [col("avg_price"), *map(lagged_price, range(1, lags + 2))]
        names = ["ret", *(f"ret_{lag}" for lag in range(1, lags + 1))]
        return {
            name: log(prices[lag] / prices[lag + 1]) for lag, name in enumerate(names)
        }

    return with_minute_lookback(series, lags + 1, build_return_columns)


def minute_returns(series: DataFrame) -> DataFrame:
    """Compute each window's one-minute log return ``ret``, dropping windows where it is null."""
    return with_returns(series).filter(isnotnull("ret")).select(*WINDOW_KEY, "ret")


def forward_fill_minutes(series: DataFrame, max_age: int = 60) -> DataFrame:
    """Forward-fill prices into missing minutes, for at most ``max_age`` minutes."""
    previous_minute = time_bucket_index("before.window_start", MINUTE)
    fill_count = least(
        coalesce(minute_no() - previous_minute - 1, lit(0)), lit(max_age)
    )
    is_observed = col("age_minutes") == 0
    age = col("age_minutes")
    return (
        with_prior_window_aggregates(
            series, before=previous_row("window_start", "avg_price")
        )
        .withColumn("age_minutes", explode(sequence(lit(0), fill_count.cast("int"))))
        .select(
            "topic",
            time_bucket_start(
                when(is_observed, minute_no()).otherwise(previous_minute + age), MINUTE
            ).alias("window_start"),
            when(is_observed, col("avg_price"))
            .otherwise(col("before.avg_price"))
            .alias("avg_price"),
            when(is_observed, col("total_volume")).otherwise(0.0).alias("total_volume"),
            age,
        )
    )


def downsample(series: DataFrame, pixels: int = 500) -> DataFrame:
    """Keep the first, last, lowest and highest window per pixel (M4), which preserves the rendered line."""
    bounds = series.groupBy("topic").agg(
        F.min(minute_no()).alias("first"), F.max(minute_no()).alias("last")
    )
    total_minutes = col("last") - col("first") + 1
    pixel = truncating_divide(
        (minute_no() - col("first")) * pixels, total_minutes
    ).cast("int")
    time = minute_no().cast("double")
    price = col("avg_price")
    extrema = (
        F.min(struct(sort_key.alias("rank"), "window_start", price)).dropFields("rank")
        for sort_key in (time, -time, price, -price)
    )
    return (
        join_lookup(
            series, bounds, ["topic"], [time_bucket_index("window_start", DAY)], "left"
        )
        .groupBy("topic", pixel.alias("pixel"))
        .agg(array_distinct(array(*extrema)).alias("kept"))
        .select("topic", "pixel", inline("kept"))
        .select(*WINDOW_KEY, "pixel", "avg_price")
    )


def moving_average_bands(
    series: DataFrame, lookback_minutes: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands: a moving average plus and minus ``num_stddevs`` standard deviations."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(1 - lookback_minutes, 0)
        return {
            "frame_windows": F.count("*").over(frame).cast("int"),
            "moving_avg": avg("avg_price").over(frame),
            "spread": stddev_pop("avg_price").over(frame) * num_stddevs,
        }

    return with_minute_lookback(
        series, lookback_minutes - 1, build_rolling_stats
    ).select(
        *WINDOW_KEY,
        "avg_price",
        "frame_windows",
        "moving_avg",
        (col("moving_avg") + col("spread")).alias("upper_band"),
        (col("moving_avg") - col("spread")).alias("lower_band"),
    )


def realized_volatility(series: DataFrame) -> DataFrame:
    """Compute the square root of the summed squared returns, and the min and max return, per topic and day."""
    return (
        minute_returns(series)
        .groupBy("topic", utc_date("window_start").alias("trade_date"))
        .agg(
            F.count("*").alias("return_count"),
            sqrt(F.sum(col("ret") * col("ret"))).alias("volatility"),
            F.min("ret").alias("worst_return"),
            F.max("ret").alias("best_return"),
        )
    )


def max_drawdown(series: DataFrame) -> DataFrame:
    """Return each topic's largest peak-to-trough decline and the time it first recovered to the peak."""
    tiebreaker = (-minute_no()).alias("earliest")
    point = struct("avg_price", tiebreaker, "window_start")
    with_peak = with_prior_window_aggregates(series, peak=running_max(point))
    drawdown = struct(
        (1 - col("avg_price") / col("peak.avg_price")).alias("drawdown"),
        tiebreaker,
        col("peak.window_start").alias("peak_time"),
        col("peak.avg_price").alias("peak_price"),
        col("window_start").alias("trough_time"),
        col("avg_price").alias("trough_price"),
    )
    max_drawdowns = (
        with_peak.withColumn("peak", greatest("peak", point))
        .groupBy("topic")
        .agg(F.max(drawdown).dropFields("earliest").alias("fall"))
    )
    is_recovered = (
        (col("fall.drawdown") > 0)
        & (col("window_start") > col("fall.trough_time"))
        & (col("avg_price") >= col("fall.peak_price"))
    )
    return (
        join_lookup(series, max_drawdowns, ["topic"], ["window_start"], "left")
        .groupBy("topic", "fall")
        .agg(F.min(when(is_recovered, col("window_start"))).alias("recovery_time"))
        .select("topic", "fall.*", "recovery_time")
    )


def hour_of_day() -> Column:
    """Return the UTC hour (0 to 23) of the window start."""
    return pmod(time_bucket_index("window_start", HOUR), lit(24)).cast("int")


def intraday_seasonality(series: DataFrame) -> DataFrame:
    """Aggregate each topic's volume and absolute returns by hour of day, across all dates."""
    topic_volume = F.sum(F.sum("total_volume")).over(Window.partitionBy("topic"))
    return (
        with_returns(series)
        .groupBy("topic", hour_of_day().alias("hour_of_day"))
        .agg(
            F.count("*").alias("window_count"),
            avg("total_volume").alias("mean_volume"),
            try_divide(F.sum("total_volume"), topic_volume).alias("volume_share"),
            avg(F.abs("ret")).alias("mean_abs_return"),
        )
    )


def volume_spikes(
    series: DataFrame,
    lookback_minutes: int = 60,
    factor: float = 5.0,
    min_windows: int = 10,
) -> DataFrame:
    """Return windows whose volume exceeds ``factor`` times the median of the preceding ``lookback_minutes``."""

    def build_baseline(window: WindowSpec) -> dict[str, Column]:
        return {
            "baseline": collect_list("total_volume").over(
                window.rangeBetween(-lookback_minutes, -1)
            )
        }

    count = size("baseline")
    volume = col("total_volume")
    median = col("median_volume")
    median_expr = get(sort_array("baseline"), shiftright(count - 1, 1))
    with_baseline = with_minute_lookback(
        series, lookback_minutes, build_baseline
    ).filter(count >= min_windows)
    return (
        with_pushdown_barrier(
            with_baseline, baseline_windows=count, median_volume=median_expr
        )
        .filter((median > 0) & (volume > factor * median))
        .select(
            *WINDOW_KEY,
            volume,
            "baseline_windows",
            median,
            (volume / median).alias("spike_ratio"),
        )
    )
