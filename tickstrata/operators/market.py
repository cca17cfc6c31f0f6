"""Compare each topic with the overall market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    max_by,
    min_by,
    row_number,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tickstrata.functions.numbers import varies
from tickstrata.functions.times import utc_date
from tickstrata.operators.series import minute_returns


def top_movers(series: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each day's top gainers and losers by the ratio of last to first price, breaking ties by topic."""
    ratio = col("price_ratio")
    daily_changes = (
        series.groupBy("topic", utc_date("window_start").alias("trade_date"))
        .agg(
            min_by("avg_price", "window_start").alias("first_price"),
            max_by("avg_price", "window_start").alias("last_price"),
            F.sum("total_volume").alias("total_volume"),
        )
        .withColumn("price_ratio", col("last_price") / col("first_price"))
        .filter(ratio != 1)
        .withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
    )
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        when(ratio > 1, -ratio).otherwise(ratio), "topic"
    )
    return (
        daily_changes.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "trade_date",
            "side",
            "place",
            "topic",
            "first_price",
            "last_price",
            ratio,
            "total_volume",
        )
    )


def market_beta(series: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Compute each topic's beta and correlation against the equal-weighted return of all topics."""
    returns = minute_returns(series)
    market_returns = (
        returns.groupBy("window_start")
        .agg(avg("ret").alias("market"), count("*").alias("topics"))
        .filter(col("topics") >= 2)
    )
    covariance = covar_pop("ret", "market")
    beta = try_divide(covariance, var_pop("market"))
    correlation = try_divide(covariance, stddev_pop("ret") * stddev_pop("market"))
    return (
        returns.join(market_returns, "window_start")
        .groupBy("topic")
        .agg(
            count("*").alias("minute_count"),
            when(varies("market"), beta).alias("beta"),
            when(varies("market") & varies("ret"), correlation).alias("correlation"),
        )
        .filter(col("minute_count") >= min_minutes)
    )
