"""Models fitted to the stored gold series."""

from pyspark.sql import DataFrame, SparkSession

from tickstrata.models import anomalies, autoregression, forecast, garch, regimes
from tickstrata.plans.inputs import read_valid_windows, read_windows
from tickstrata.sources.storage import work_folder


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a volume model, and forecast each topic's held-out windows."""
    windows_df = read_valid_windows(spark, data_dir)
    return forecast.forecast_volume(windows_df, work_folder(spark, "volume_model"))


def price_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a price direction classifier, and score each topic's held-out windows."""
    windows_df = read_valid_windows(spark, data_dir)
    return forecast.forecast_direction(
        windows_df, work_folder(spark, "direction_model")
    )


def return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an autoregressive model per topic to measure momentum or reversal over three minutes."""
    return autoregression.fit_autoregression(read_valid_windows(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trading hours into market regimes, from 0 (calm) to 3 (volatile)."""
    return regimes.cluster_market_regimes(read_valid_windows(spark, data_dir))


def volatility_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's GARCH(1,1) parameters and its variance forecast for the next minute."""
    return garch.fit_garch(read_valid_windows(spark, data_dir))


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a joint anomaly score from each window's price change and volume."""
    return anomalies.score_anomalies(read_windows(spark, data_dir))
