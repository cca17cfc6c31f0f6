"""Analytics on the stored gold series."""

from pyspark.sql import DataFrame, SparkSession

from tickstrata.operators import (
    backtests,
    cusum,
    market,
    peers,
    quality,
    series,
    smoothing,
)
from tickstrata.plans.inputs import read_valid_windows, read_windows


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each topic's time series."""
    return quality.find_feed_gaps(read_windows(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale feeds: runs of five or more consecutive minutes with an identical price."""
    return quality.find_stale_runs(read_valid_windows(spark, data_dir))


def audit_window_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of 20 windows per topic and day for release validation."""
    return quality.sample_windows(read_windows(spark, data_dir), seed=seed)


def minute_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to a regular one-minute series, forward-filling prices for up to an hour."""
    return series.forward_fill_minutes(read_valid_windows(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to at most 2,000 points per topic, preserving the price chart's shape and extremes."""
    return series.downsample(read_valid_windows(spark, data_dir))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-minute moving average with Bollinger Bands at two standard deviations."""
    return series.moving_average_bands(read_valid_windows(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility and each day's worst and best one-minute return."""
    return series.realized_volatility(read_valid_windows(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's maximum drawdown and its recovery time."""
    return series.max_drawdown(read_valid_windows(spark, data_dir))


def intraday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and absolute returns by hour of day."""
    return series.intraday_seasonality(read_valid_windows(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes whose volume exceeds five times the median of the preceding hour."""
    return series.volume_spikes(read_valid_windows(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages over each topic's full history."""
    return smoothing.exponential_averages(read_valid_windows(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI)."""
    return smoothing.relative_strength(read_valid_windows(spark, data_dir))


def cusum_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CUSUM events, where cumulative price drift exceeds one percent in either direction."""
    return cusum.detect_cusum_events(read_valid_windows(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and top five losers."""
    return market.top_movers(read_valid_windows(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's beta against an equal-weighted index of all topics."""
    return market.market_beta(read_valid_windows(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's top three peers by return correlation."""
    return peers.correlated_peers(read_valid_windows(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine moving-average crossovers, reporting trades, final equity and max drawdown after costs."""
    return backtests.crossover_backtest(read_valid_windows(spark, data_dir))


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's 99% one-minute value at risk from the previous five days, and count breaches."""
    return backtests.value_at_risk_backtest(read_valid_windows(spark, data_dir))
