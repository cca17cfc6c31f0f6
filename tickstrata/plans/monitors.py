"""Live views, each built by replaying bronze in arrival order with a restart after every batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickstrata.operators.clean import get_first_arrivals, filter_valid_ticks
from tickstrata.plans.inputs import read_bronze, read_windows
from tickstrata.sources.layouts import Grid
from tickstrata.sources.storage import work_folder
from tickstrata.streaming.monitors import LIVE_VIEWS
from tickstrata.streaming.replay import FeedReplayer, assign_time_slices


def _replay_and_read_view(
    spark: SparkSession, data_dir: str, name: str, **settings: object
) -> DataFrame:
    view = LIVE_VIEWS[name]
    bronze_df = read_bronze(spark, data_dir)
    work_dir = work_folder(spark, name)
    df = (
        bronze_df
        if view.layer == "bronze"
        else get_first_arrivals(filter_valid_ticks(bronze_df, finite_only=True))
    )
    table = view.table(work_dir / name, Grid.sized_for(bronze_df))
    FeedReplayer(df, assign_time_slices(bronze_df, "ingest_ts"), work_dir).run(
        partial(view.start, table=table, **settings)
    )
    return table.read()


def stream_dedupe_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks, even when producers format the same timestamp differently."""
    return _replay_and_read_view(spark, data_dir, "instants")


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and volume statistics over five-minute windows that slide every minute."""
    return _replay_and_read_view(spark, data_dir, "sliding").drop("price_sum")


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ticks into trading sessions separated by more than a minute of inactivity."""
    return _replay_and_read_view(spark, data_dir, "sessions").drop("price_sum")


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each topic."""
    return _replay_and_read_view(spark, data_dir, "latest")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a topic's latest price changes by more than one percent."""
    return _replay_and_read_view(spark, data_dir, "alerts")


def stream_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which live ticks fall outside their topic's price range in the gold table."""
    return _replay_and_read_view(
        spark, data_dir, "breakouts", gold=read_windows(spark, data_dir)
    )
