"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tickstrata.operators.clean import clean_ticks
from tickstrata.operators.series import filter_valid_windows
from tickstrata.operators.serve import flatten_window
from tickstrata.sources.datasets import read_input


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages retained by the broker."""
    return read_input(spark, data_dir, "tick_messages")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed, uncleaned bronze ticks."""
    return read_input(spark, data_dir, "bronze_ticks")


def read_clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated ticks with finite, valid values."""
    return clean_ticks(read_bronze(spark, data_dir))


def read_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored gold windows, including those with invalid values."""
    return flatten_window(read_input(spark, data_dir, "gold_windows"))


def read_valid_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored gold windows with finite, valid values."""
    return filter_valid_windows(read_input(spark, data_dir, "gold_windows"))
