"""Merge time intervals that overlap or lie within a maximum gap of each other."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when

from tickstrata.functions.times import DAY, shift_time, time_bucket_index


def merge_spans(
    spans: DataFrame,
    max_gap: timedelta,
    sum_cols: Sequence[str],
    alike: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Merge each topic's spans (``first_time`` to ``last_time``) that are at most ``max_gap`` apart.

    Spans merge only if their ``alike`` columns are equal. ``sum_cols`` are summed, and the result is
    filtered by the ``keep`` predicate. Spans are first merged within each day. Only those near a day
    boundary are then merged again in one task per topic, so a merged span may be arbitrarily long.
    """
    day = col("_day")
    start_day = time_bucket_index("first_time", DAY)
    keep = lit(True) if keep is None else keep
    # Replicate each span to every day it covers, with its totals on the first day only to avoid double counting.
    by_day = spans.withColumn(
        "_day", explode(sequence(start_day, time_bucket_index("last_time", DAY)))
    )
    by_day = by_day.withColumns(
        {name: when(day == start_day, col(name)) for name in sum_cols}
    )
    is_final = (time_bucket_index(shift_time("first_time", -max_gap), DAY) == day) & (
        time_bucket_index(shift_time("last_time", max_gap), DAY) == day
    )
    daily_merged = _merge_by_day(by_day, max_gap, sum_cols, alike).filter(
        ~is_final | keep
    )
    regrouped = daily_merged.withColumn("_day", when(is_final, day))
    return _merge_by_day(regrouped, max_gap, sum_cols, alike).filter(keep).drop("_day")


def _merge_by_day(
    spans: DataFrame, max_gap: timedelta, sum_cols: Sequence[str], alike: Sequence[str]
) -> DataFrame:
    group_cols = ["topic", "_day", *alike]
    window = Window.partitionBy(*group_cols).orderBy("first_time")
    max_prior_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.repartition("topic", "_day")
        .withColumn("_opens", col("first_time") > shift_time(max_prior_end, max_gap))
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(*group_cols, "_span")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_span")
    )
