"""Analytics on individual ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickstrata.operators import benchmark, outliers, sketches, trading
from tickstrata.operators.order_flow import order_flow
from tickstrata.plans.inputs import read_bronze, read_clean_ticks
from tickstrata.sources.storage import work_folder
from tickstrata.sources.tables import VersionedTable


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC candles with a volume-weighted average price (VWAP)."""
    return trading.ohlc_candles(read_clean_ticks(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative daily VWAP as of each minute."""
    return trading.running_vwap(read_clean_ticks(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP), so that bursts of ticks don't dominate."""
    return trading.time_weighted_price(read_bronze(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50 bars of approximately equal volume per topic and day."""
    return trading.volume_bars(read_bronze(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each day's volume across price levels."""
    return trading.volume_profile(read_clean_ticks(spark, data_dir))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell volume over five-minute windows."""
    return order_flow(read_bronze(spark, data_dir))


def asof_benchmark_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each tick's price relative to the most active instrument's price as of its event time."""
    bronze_df = read_bronze(spark, data_dir)
    return benchmark.relative_prices(bronze_df, benchmark.find_busiest_topic(bronze_df))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers that pass silver validation but would distort a mean."""
    return outliers.price_outliers(read_bronze(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily price quantiles per topic."""
    return sketches.price_quantiles(read_clean_ticks(spark, data_dir))


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of bronze ingestion latency."""
    return sketches.ingest_delays(read_bronze(spark, data_dir))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per topic and day, and estimate distinct tick counts from the stored sketches."""
    daily_sketches_df = sketches.daily_tick_sketches(read_bronze(spark, data_dir))
    table = VersionedTable(
        work_folder(spark, "approx_distinct_ticks"), daily_sketches_df.schema
    )
    table.replace(daily_sketches_df)
    return sketches.estimate_distinct_ticks(table.read())


def approx_frequent_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent trade sizes per topic."""
    return sketches.estimate_frequent_sizes(read_clean_ticks(spark, data_dir))
