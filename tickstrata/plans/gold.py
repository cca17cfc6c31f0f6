"""Queries for silver-to-gold aggregation, end-to-end medallion runs, and the dashboard."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tickstrata.jobs.repair import import_gold, publish_daily_changes
from tickstrata.operators import clean, quality, serve
from tickstrata.operators.aggregate import (
    upsert_windows,
    with_window_bounds,
    aggregate_resolutions,
)
from tickstrata.plans.inputs import (
    read_bronze,
    read_clean_ticks,
    read_messages,
    read_windows,
)
from tickstrata.schemas import GOLD, SERIES
from tickstrata.sources.datasets import input_path, read_gold
from tickstrata.sources.layouts import Grid
from tickstrata.sources.messages import FileSource
from tickstrata.sources.storage import materialize, work_folder
from tickstrata.sources.tables import AppendTable, VersionedTable
from tickstrata.streaming.gold import (
    start_closed_windows,
    start_gold_snapshots,
    start_gold_upserts,
)
from tickstrata.streaming.medallion import (
    Medallion,
    simulate_crash_before_checkpoint,
    layer_counts,
)
from tickstrata.streaming.replay import FeedReplayer, assign_time_slices
from tickstrata.streaming.upgrade import UpgradableLayers


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into gold snapshots, restarting midway, and return the latest snapshot."""
    bronze = read_bronze(spark, data_dir)
    work_dir = work_folder(spark, "gold_aggregate")
    gold = VersionedTable(work_dir / "gold", GOLD)
    silver = clean.get_first_arrivals(clean.filter_valid_ticks(bronze))
    FeedReplayer(silver, assign_time_slices(bronze, "ingest_ts", 2), work_dir).run(
        partial(start_gold_snapshots, gold=gold)
    )
    return with_window_bounds(gold.read())


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert windows from the silver stream into a copy of the gold table and return the result."""
    bronze = read_bronze(spark, data_dir)
    work_dir = work_folder(spark, "gold_upsert")
    gold = import_gold(
        read_windows(spark, data_dir),
        work_dir / "gold",
        origin="kept",
        grid=Grid.sized_for(bronze),
    )
    silver = clean.get_first_arrivals(clean.filter_valid_ticks(bronze))
    FeedReplayer(silver, assign_time_slices(bronze, "ingest_ts"), work_dir).run(
        partial(start_gold_upserts, gold=gold)
    )
    return gold.read()


def gold_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotable ticks in event-time order and return the windows finalized by the watermark."""
    bronze = read_bronze(spark, data_dir)
    work_dir = work_folder(spark, "gold_closed_windows")
    gold = AppendTable(work_dir / "gold", GOLD)
    ticks = clean.get_first_arrivals(clean.filter_quotable_ticks(bronze))
    FeedReplayer(ticks, assign_time_slices(bronze, "event_time"), work_dir).run(
        partial(start_closed_windows, gold=gold)
    )
    return with_window_bounds(gold.read())


def gold_window_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold statistics at five resolutions, from one minute to one day, for zoomable charts."""
    return aggregate_resolutions(read_clean_ticks(spark, data_dir))


def gold_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the windows inserted or updated in each daily gold snapshot."""
    target_dir = work_folder(spark, "gold_snapshot_changes")
    return publish_daily_changes(read_bronze(spark, data_dir), target_dir).read()


def gold_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert simulated streaming output into a copy of gold and audit it against all ticks."""
    windows = materialize(
        quality.compute_live_and_complete_stats(
            clean.build_watermarked_ticks(read_bronze(spark, data_dir))
        ),
        "windows",
    )
    live, expected = (
        windows.select("topic", "window_start", f"{stats_col}.*")
        for stats_col in ("live", "complete")
    )
    published = VersionedTable(work_folder(spark, "gold_window_audit"), SERIES)
    stored = read_windows(spark, data_dir).withColumn("origin", lit("kept"))
    published.replace(upsert_windows(stored, live.filter(isnotnull("avg_price"))))
    return quality.audit_windows(published.read(), expected)


def medallion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream broker messages through all three layers and return the gold windows."""
    source = FileSource(input_path(data_dir, "tick_messages"))
    pipeline = Medallion(
        work_folder(spark, "medallion_stream"), source, drain=True, broker_clock=True
    )
    pipeline.run()
    return with_window_bounds(pipeline.gold.read())


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery across all layers and return each layer's row counts.

    The layers crash after writing the first batch but before checkpointing it. On restart they reprocess
    that batch and consume the remaining messages. A final restart runs with no new input.
    """
    messages = read_messages(spark, data_dir)
    work_dir = work_folder(spark, "medallion_restart")
    replayer = FeedReplayer(
        messages, assign_time_slices(messages, "broker_ts", 2), work_dir
    )
    pipeline = Medallion(
        work_dir, FileSource(replayer.feed.folder.path), drain=True, broker_clock=True
    )
    next(replayer.deliveries(), None)
    simulate_crash_before_checkpoint(pipeline)
    replayer.deliver_all()
    pipeline.run()
    pipeline.run()
    return layer_counts(pipeline)


def medallion_schema_upgrade(
    spark: SparkSession,
    data_dir: str,
    upgrade: datetime = datetime(2024, 3, 4, 0, 10, tzinfo=UTC),
) -> DataFrame:
    """Run the layers until ``upgrade``, resume with trade side added to the schema, and return gold."""
    work_dir = work_folder(spark, "medallion_schema_upgrade")
    replayer = FeedReplayer(
        read_messages(spark, data_dir),
        (col("broker_ts") >= upgrade).cast("int"),
        work_dir,
    )
    for upgraded in (False, True):
        layers = UpgradableLayers(work_dir, with_side=upgraded)
        layers.drain(FileSource(replayer.deliver_all(up_to=int(upgraded)).folder.path))
    gold = layers.gold.read()
    return gold.select(
        "topic", col("window.start").alias("window_start"), *gold.columns[2:]
    )


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored gold windows in chronological order for the dashboard."""
    return serve.chronological(read_gold(spark, input_path(data_dir, "gold_windows")))


def dashboard_latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest gold windows per topic, oldest first."""
    return serve.latest(read_gold(spark, input_path(data_dir, "gold_windows")))


def dashboard_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price chart series in chronological order."""
    return serve.price_series(read_gold(spark, input_path(data_dir, "gold_windows")))


def dashboard_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume chart series in chronological order."""
    return serve.volume_series(read_gold(spark, input_path(data_dir, "gold_windows")))
