"""One-step-ahead forecasts of trading volume and price direction.

Each model is shared across all topics and uses dimensionless features computed from earlier windows only.
The first 80% of each topic's windows are used for training and the rest are held out.
"""

import math
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    exp,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    pmod,
    signum,
    sin,
    tanh,
    try_divide,
)

from tickstrata.functions.numbers import truncating_divide
from tickstrata.functions.times import DAY, MINUTE
from tickstrata.operators.aggregate import WINDOW_KEY
from tickstrata.operators.ordered import with_lookback
from tickstrata.operators.series import minute_no, with_window_numbers
from tickstrata.sources.storage import Folder, materialize

VOLUME_FEATURES = (
    "last_1",
    "last_2",
    "last_3",
    "mean_5",
    "mean_15",
    "mean_60",
    "clock_sin",
    "clock_cos",
)
DIRECTION_FEATURES = (
    "move_1",
    "move_2",
    "move_3",
    "sign_1",
    "flat_1",
    "flat_2",
    "after_gap",
)

_LOOKBACK_WINDOWS = 60
_WINDOWS_PER_BLOCK = 4096
# Prevents the forecast from overflowing on any input: exp(709) is close to the largest double.
_MAX_LOG_VOLUME = 709.0


def _with_lookback_features(
    series: DataFrame, build_features: Callable[[WindowSpec], dict[str, Column]]
) -> DataFrame:
    """Add ``held_out`` and features computed over each topic's preceding windows, regardless of time gaps."""
    numbered = with_window_numbers(series)
    is_held_out = col("seq_no") > truncating_divide(4 * col("seq_count") + 4, 5)
    return with_lookback(
        numbered.withColumn("held_out", is_held_out),
        ["topic"],
        col("seq_no"),
        _LOOKBACK_WINDOWS + 1,
        _WINDOWS_PER_BLOCK,
        build_features,
    )


def _trailing_mean(value: Column, n_rows: int, window: WindowSpec) -> Column:
    """Average up to ``n_rows`` preceding rows using cumulative sums; a sliding frame would re-sum for every row."""
    cumulative_sum = F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lagged_sum = coalesce(lag(cumulative_sum, n_rows).over(window), lit(0.0))
    return try_divide(
        cumulative_sum - lagged_sum, least(col("seq_no") - 1, lit(n_rows))
    )


def volume_features(series: DataFrame) -> DataFrame:
    """Add log volume as ``label``, along with its lags, its trailing means and time-of-day features."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        means = {
            n: _trailing_mean(col("label"), n, window)
            for n in (5, 15, _LOOKBACK_WINDOWS)
        }
        lags = {n: coalesce(lag("label", n).over(window), means[5]) for n in (1, 2, 3)}
        angle = pmod(minute_no(), lit(DAY // MINUTE)) * (2 * math.pi * (MINUTE / DAY))
        return {
            **{f"last_{n}": coalesce(value, lit(0.0)) for n, value in lags.items()},
            **{f"mean_{n}": coalesce(value, lit(0.0)) for n, value in means.items()},
            "clock_sin": sin(angle),
            "clock_cos": cos(angle),
        }

    return _with_lookback_features(
        series.withColumn("label", log1p("total_volume")), build_features
    )


def direction_features(series: DataFrame) -> DataFrame:
    """Add a binary ``label`` for a price rise, and lagged returns scaled by the trailing mean absolute return."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        prev_price = lag("avg_price").over(window)
        log_return = log(col("avg_price") / prev_price)
        mean_abs_return = _trailing_mean(F.abs(log_return), _LOOKBACK_WINDOWS, window)
        lags = {n: lag(log_return, n).over(window) for n in (1, 2, 3)}
        is_consecutive = (lag(minute_no()).over(window) == minute_no() - 1).cast(
            "double"
        )
        columns = {
            "label": (col("avg_price") > prev_price).cast("double"),
            **{
                f"move_{n}": is_consecutive
                * tanh(try_divide(lags[n], 3 * mean_abs_return))
                for n in lags
            },
            "sign_1": is_consecutive * signum(lags[1]),
            "flat_1": (lags[1] == 0).cast("double"),
            "flat_2": ((lags[1] == 0) & (lags[2] == 0)).cast("double"),
            "after_gap": 1 - is_consecutive,
        }
        return {name: coalesce(value, lit(0.0)) for name, value in columns.items()}

    return _with_lookback_features(series, build_features)


def _train(
    features: DataFrame,
    feature_cols: tuple[str, ...],
    estimator: Estimator,
    model_folder: Folder,
) -> PipelineModel | None:
    """Fit a model on the training split and save it. Return None if there are no training rows."""
    training = features.filter(~col("held_out") & (col("seq_no") > 1))
    if training.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(
        training.select("label", *feature_cols)
    )
    model.save(model_folder.path)
    return model


def _linear_score(model: PipelineModel | None) -> Column:
    """Return the linear predictor as a column expression, which compiles with the scan and avoids building vectors."""
    if model is None:
        return lit(0.0)
    assembler, linear_model = model.stages
    terms = zip(assembler.getInputCols(), linear_model.coefficients.toArray().tolist())
    return sum(
        (col(name) * weight for name, weight in terms), lit(linear_model.intercept)
    )


def predict_volume(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Score ``volume_features`` with a trained or loaded model."""
    clamped_log_volume = least(
        greatest(_linear_score(model), lit(0.0)), lit(_MAX_LOG_VOLUME)
    )
    return features.select(
        *WINDOW_KEY,
        col("total_volume").alias("actual_volume"),
        expm1(clamped_log_volume).alias("predicted_volume"),
    )


def predict_direction(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Score ``direction_features`` with a trained or loaded model."""
    probability = 1 / (1 + exp(-_linear_score(model)))
    return features.select(
        *WINDOW_KEY,
        (col("label") == 1).alias("went_up"),
        probability.alias("up_probability"),
    )


def forecast_volume(series: DataFrame, model_folder: Folder) -> DataFrame:
    """Train a linear model of log volume, save it, and forecast the held-out windows."""
    features = materialize(volume_features(series), "volume_features")
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    model = _train(features, VOLUME_FEATURES, estimator, model_folder)
    return predict_volume(model, features.filter("held_out"))


def forecast_direction(series: DataFrame, model_folder: Folder) -> DataFrame:
    """Train a logistic model of a price rise, save it, and score the held-out windows."""
    features = materialize(direction_features(series), "direction_features")
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=30, tol=1e-4
    )
    model = _train(features, DIRECTION_FEATURES, estimator, model_folder)
    return predict_direction(model, features.filter("held_out"))
