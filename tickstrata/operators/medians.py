"""Exact medians of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log

from tickstrata.functions.numbers import truncating_divide
from tickstrata.operators.shaping import join_lookup
from tickstrata.sources.storage import materialize


def lower_medians(
    counts: DataFrame, key: Sequence[str], value_col: str, num_buckets: int = 1000
) -> DataFrame:
    """Return each key's total count n as ``size`` and its lower ``median``, at ascending rank ceil(n / 2).

    Each row of ``counts`` represents ``count`` occurrences of a non-negative value. Values are counted in
    histogram buckets, and the median's bucket is split into ``num_buckets`` narrower ones until it holds one value.
    Only a key's bucket totals are gathered in a single task, and doubles converge within six passes.
    """
    bucket = coalesce(floor(log(value_col) * num_buckets), lit(-(2**62)))
    histogram = _aggregate_buckets(counts, key, value_col, bucket).withColumn(
        "size", F.sum("count").over(Window.partitionBy(*key))
    )
    median_buckets = _find_median_buckets(
        histogram.withColumn("rank", truncating_divide(col("size") + 1, 2)), key
    )
    all_median_buckets = median_buckets
    is_unresolved = col("low") < col("high")
    while not median_buckets.filter(is_unresolved).isEmpty():
        candidates = join_lookup(
            counts, median_buckets.filter(is_unresolved), key, [value_col]
        )
        candidates = candidates.filter(col(value_col).between(col("low"), col("high")))
        bucket = floor(
            (col(value_col) - col("low")) / (col("high") - col("low")) * num_buckets
        )
        median_buckets = _find_median_buckets(
            _aggregate_buckets(candidates, [*key, "size", "rank"], value_col, bucket),
            key,
        )
        all_median_buckets = all_median_buckets.union(median_buckets)
    return all_median_buckets.filter(~is_unresolved).select(
        *key, "size", col("low").alias("median")
    )


def _aggregate_buckets(
    counts: DataFrame, key: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    return counts.groupBy(*key, bucket.alias("band")).agg(
        F.sum("count").alias("count"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )


def _find_median_buckets(histogram: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize the bucket containing ``rank`` for each key, with the rank relative to the bucket's start."""
    prior_count = F.sum("count").over(Window.partitionBy(*key).orderBy("band")) - col(
        "count"
    )
    median_buckets = histogram.withColumn("rank", col("rank") - prior_count).filter(
        col("rank").between(1, col("count"))
    )
    return materialize(
        median_buckets.select(*key, "size", "rank", "low", "high"), "median_bands"
    )
