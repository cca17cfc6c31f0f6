"""Per-topic anomaly scoring for gold windows.

Each window's features are its price move, the magnitude of that move, and its log volume. Magnitude is
included because large moves in either direction normally come with high volume. The score is the
Mahalanobis distance from the topic's baseline, so it also detects multivariate outliers, such as a
sharp move on low volume. A price that stays flat for improbably long, given its topic, is scored on
the same scale.
"""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    hypot,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from tickstrata.functions.times import MINUTE, time_bucket_index
from tickstrata.operators.ordered import running_max
from tickstrata.operators.series import (
    is_valid_window,
    minute_no,
    with_prior_window_aggregates,
    with_window_numbers,
)
from tickstrata.operators.shaping import with_pushdown_barrier, join_lookup
from tickstrata.schemas import SERIES
from tickstrata.sources.storage import materialize

# With three Gaussian features, 1 in 1,000 and 1 in 10 million windows would exceed these distances.
TRIM_DISTANCE = 4.03
ALERT_DISTANCE = 5.95
MAX_SCORE = sys.float_info.max

# Minimum standard deviation per feature, so that a topic with constant values still has a nonzero scale.
_FEATURE_FLOORS = {"price_move": 1e-6, "move_size": 1e-4, "log_volume": 1e-2}
_FEATURES = tuple(_FEATURE_FLOORS)


def score_anomalies(
    series: DataFrame, alert_distance: float = ALERT_DISTANCE
) -> DataFrame:
    """Score every window, flag those above ``alert_distance``, and label each with its ``main_cause``.

    The baseline is fitted twice, the second time without the first fit's outliers, so that one
    extreme outlier cannot mask milder ones. Windows with invalid values get ``MAX_SCORE``.
    """
    features = materialize(_build_features(series), "window_features")
    valid_windows = features.filter(is_valid_window())
    initial_scores = _with_mahalanobis_distance(
        valid_windows, _fit_gaussian(valid_windows)
    )
    inliers = initial_scores.filter(col("anomaly_score") <= TRIM_DISTANCE)
    flat_count = count_if(col("price_move") == 0)
    flat_rates = valid_windows.groupBy("topic").agg(
        ((flat_count + 1) / (count("*") + 2)).alias("still_share")
    )
    scored = _with_mahalanobis_distance(
        _with_flat_run_length(features),
        _fit_gaussian(inliers).join(flat_rates, "topic"),
    )
    # Convert the probability of this many consecutive flat windows to an equivalent Gaussian distance.
    flat_run_score = sqrt(-2 * col("still_windows") * log("still_share"))
    distance = col("anomaly_score")
    score = when(is_valid_window(), greatest(distance, flat_run_score)).otherwise(
        MAX_SCORE
    )
    cause = (
        when(~is_valid_window(), "unsound_value")
        .when(flat_run_score > distance, "frozen_price")
        .when(hypot("z_0", "z_1") >= F.abs("z_2"), "price")
        .otherwise("volume")
    )
    return scored.select(
        *SERIES.names,
        "price_move",
        score.alias("anomaly_score"),
        (score > alert_distance).alias("is_anomaly"),
        cause.alias("main_cause"),
    )


def _with_flat_run_length(features: DataFrame) -> DataFrame:
    """Add ``still_windows``, the number of consecutive windows with no price change, including the current one."""
    move_seq_no = when(
        ~col("price_move").eqNullSafe(0.0) | (col("seq_no") == 1), col("seq_no")
    )
    with_last_move = with_prior_window_aggregates(
        features, last_move=running_max(move_seq_no)
    )
    return with_last_move.withColumn(
        "still_windows", col("seq_no") - coalesce(move_seq_no, "last_move")
    )


def _build_features(series: DataFrame) -> DataFrame:
    """Build features, scaling the log return since the last valid window to one minute assuming a random walk."""
    is_valid = is_valid_window()
    last_valid = running_max(when(is_valid, struct("window_start", "avg_price")))
    elapsed_minutes = minute_no() - time_bucket_index("before.window_start", MINUTE)
    price_move = coalesce(
        (log("avg_price") - log("before.avg_price")) / sqrt(elapsed_minutes), lit(0.0)
    )
    values = (price_move, sqrt(F.abs(price_move)), log1p("total_volume"))
    return with_window_numbers(series, before=last_valid).select(
        *SERIES.names,
        "seq_no",
        *(when(is_valid, value).alias(name) for name, value in zip(_FEATURES, values)),
    )


def _fit_gaussian(windows: DataFrame) -> DataFrame:
    """Compute each topic's feature means and the Cholesky factor ``l_ij`` of its covariance matrix."""
    cholesky: dict[tuple[int, int], Column] = {}
    for i, row in enumerate(_FEATURES):
        for j, column in enumerate(_FEATURES[: i + 1]):
            residual_cov = covar_pop(row, column) - sum(
                cholesky[i, k] * cholesky[j, k] for k in range(j)
            )
            floored_std = sqrt(greatest(residual_cov, lit(_FEATURE_FLOORS[row] ** 2)))
            cholesky[i, j] = floored_std if i == j else residual_cov / cholesky[j, j]
    return windows.groupBy("topic").agg(
        *(avg(name).alias(f"mean_{i}") for i, name in enumerate(_FEATURES)),
        *(value.alias(f"l_{i}{j}") for (i, j), value in cholesky.items()),
    )


def _with_mahalanobis_distance(
    windows: DataFrame, gaussian_params: DataFrame
) -> DataFrame:
    """Add ``z_i``, each feature's z-score given the preceding features, and their L2 norm as ``anomaly_score``."""
    z_scores: list[Column] = []
    for i, name in enumerate(_FEATURES):
        conditional_mean = col(f"mean_{i}") + sum(
            col(f"l_{i}{j}") * z_scores[j] for j in range(i)
        )
        z_scores.append((col(name) - conditional_mean) / col(f"l_{i}{i}"))
    joined = join_lookup(windows, gaussian_params, ["topic"], ["window_start"], "left")
    scored = with_pushdown_barrier(
        joined, **{f"z_{i}": value for i, value in enumerate(z_scores)}
    )
    return scored.withColumn("anomaly_score", hypot(hypot("z_0", "z_1"), "z_2"))
