"""Price outliers: ticks far from their hour's median price, measured in median absolute deviations (MAD).

Both medians are exact. A typical hour is sorted in one task. Skewed hours with too many rows for that
use ``lower_medians``, which avoids shuffling the whole hour into a single partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from tickstrata.functions.times import HOUR, time_bucket_index
from tickstrata.operators.clean import filter_valid_ticks
from tickstrata.operators.medians import lower_medians
from tickstrata.operators.shaping import join_lookup
from tickstrata.schemas import TICK
from tickstrata.sources.storage import materialize

MAX_ROWS_PER_TASK = 250_000

_HOUR_KEY = ["topic", "hour"]


def price_outliers(
    bronze: DataFrame,
    mad_threshold: float = 10.0,
    min_ticks: int = 10,
    rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return clean ticks over ``mad_threshold`` MADs from the median, in hours with at least ``min_ticks`` and MAD > 0."""
    rows = filter_valid_ticks(bronze, finite_only=True).select(
        *TICK.names, time_bucket_index("event_time", HOUR).alias("hour")
    )
    skewed_hours = materialize(
        rows.groupBy(*_HOUR_KEY).count().filter(col("count") > rows_per_task),
        "crowded_hours",
    )
    if skewed_hours.isEmpty():
        with_mad = _compute_mad_by_sorting(rows)
    else:
        non_skewed = _compute_mad_by_sorting(
            rows.join(skewed_hours, _HOUR_KEY, "left_anti")
        )
        with_mad = non_skewed.unionByName(
            _compute_mad_by_counting(rows.join(skewed_hours, _HOUR_KEY, "left_semi"))
        )
    mad = col("mad")
    is_outlier = (
        (col("size") >= min_ticks)
        & (mad > 0)
        & (_absolute_deviation() > mad_threshold * mad)
    )
    return with_mad.filter(is_outlier).select(*TICK.names, "median_price", mad)


def _absolute_deviation() -> Column:
    return F.abs(col("price") - col("median_price"))


def _compute_mad_by_sorting(rows: DataFrame) -> DataFrame:
    """Deduplicate ticks and add their hour's ``size``, ``median_price`` and ``mad``."""

    def with_median(ticks: DataFrame, value_col: str, output_col: str) -> DataFrame:
        rank_window = Window.partitionBy(*_HOUR_KEY).orderBy(value_col)
        hour_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = ticks.withColumns(
            {
                "rank": row_number().over(rank_window),
                "size": count("*").over(hour_window),
            }
        )
        upper_half_value = when(2 * col("rank") >= col("size"), col(value_col))
        return ranked.withColumn(
            output_col, F.min(upper_half_value).over(hour_window)
        ).drop("rank")

    deviations = with_median(rows.distinct(), "price", "median_price").withColumn(
        "deviation", _absolute_deviation()
    )
    return with_median(deviations, "deviation", "mad").drop("deviation")


def _compute_mad_by_counting(rows: DataFrame) -> DataFrame:
    """Compute the same result as ``_compute_mad_by_sorting`` from the tick count at each price."""
    price_counts = materialize(
        rows.distinct().groupBy(*_HOUR_KEY, "price").count(), "hourly_prices"
    )
    medians = lower_medians(price_counts, _HOUR_KEY, "price").select(
        *_HOUR_KEY, col("median").alias("median_price")
    )
    counts_with_median = join_lookup(
        price_counts, materialize(medians, "hourly_medians"), _HOUR_KEY, ["price"]
    )
    hourly_mad = lower_medians(
        counts_with_median.withColumn("deviation", _absolute_deviation()),
        [*_HOUR_KEY, "median_price"],
        "deviation",
    ).withColumnRenamed("median", "mad")
    return join_lookup(
        rows, materialize(hourly_mad, "hourly_spreads"), _HOUR_KEY, TICK.names
    ).distinct()
