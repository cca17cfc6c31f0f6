"""Market regimes: k-means clusters of trading hours, ordered by increasing volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
)

from tickstrata.functions.times import HOUR, floor_time
from tickstrata.operators.series import with_returns
from tickstrata.operators.shaping import join_lookup
from tickstrata.sources.storage import materialize

REGIME_FEATURES = ("volatility", "relative_volume")


def build_hourly_features(series: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute each active hour's root mean square return and mean volume relative to the topic's mean."""
    baseline_volumes = series.groupBy("topic").agg(
        avg("total_volume").alias("usual_volume")
    )
    hourly_stats = (
        with_returns(series)
        .groupBy("topic", floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            count("ret").alias("returns"),
            sqrt(avg(col("ret") * col("ret"))).alias("volatility"),
            avg("total_volume").alias("volume"),
        )
        .filter((col("returns") >= min_returns) & (col("volume") > 0))
    )
    return join_lookup(
        hourly_stats, baseline_volumes, ["topic"], ["hour_start"], "left"
    ).select(
        "topic",
        "hour_start",
        "volatility",
        try_divide("volume", "usual_volume").alias("relative_volume"),
    )


def cluster_market_regimes(
    series: DataFrame, num_regimes: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster the hours of all topics on standardized features and number the clusters by volatility."""
    hourly_features = materialize(build_hourly_features(series), "trading_hours")
    feature_stats = hourly_features.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in REGIME_FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return hourly_features.withColumn("regime", lit(0))
    standardized = (
        (col(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(REGIME_FEATURES, feature_stats)
    )
    feature_vectors = hourly_features.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    clustered = (
        KMeans(k=num_regimes, seed=seed, maxIter=100, tol=5e-3)
        .fit(feature_vectors)
        .transform(feature_vectors)
    )
    cluster_volatilities = (
        clustered.groupBy("prediction").agg(avg("volatility").alias("level")).collect()
    )
    sorted_cluster_ids = [
        cluster.prediction
        for cluster in sorted(cluster_volatilities, key=lambda cluster: cluster.level)
    ]
    regime = array_position(lit(sorted_cluster_ids), col("prediction")) - 1
    return clustered.select(
        *hourly_features.columns, regime.cast("int").alias("regime")
    )
