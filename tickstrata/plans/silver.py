"""Bronze-to-silver cleaning and analysis of the data dropped by the watermark."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickstrata.functions.times import DAY, time_bucket_index
from tickstrata.jobs.history import merge_into_silver
from tickstrata.jobs.purge import purge, get_purge_outcomes
from tickstrata.jobs.repair import import_gold, rebuild_silver
from tickstrata.jobs.retention import TieredTicks
from tickstrata.operators import quality
from tickstrata.operators.aggregate import window_stats
from tickstrata.operators.clean import (
    get_first_arrivals,
    build_silver_ticks,
    filter_valid_ticks,
)
from tickstrata.operators.history import parse_history_ticks
from tickstrata.plans.inputs import read_bronze, read_messages
from tickstrata.schemas import SILVER, STRING, TICK, schema
from tickstrata.sources.datasets import input_path, read_history
from tickstrata.sources.layouts import Grid, partition_by_date
from tickstrata.sources.storage import work_folder
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable
from tickstrata.streaming.medallion import Medallion
from tickstrata.streaming.replay import FeedReplayer, assign_time_slices
from tickstrata.streaming.silver import (
    LATE_TICK_SCHEMA,
    start_guarded_silver,
    start_shared_silver,
    start_silver,
)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver in order of arrival, with a restart midway, and read silver back."""
    bronze_df = read_bronze(spark, data_dir)
    work_dir = work_folder(spark, "silver_transform")
    silver = AppendTable(work_dir / "silver", SILVER)
    FeedReplayer(
        bronze_df, assign_time_slices(bronze_df, "ingest_ts", 2), work_dir
    ).run(partial(start_silver, silver=silver))
    return silver.read()


def silver_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job with a side output for late ticks, and return those ticks."""
    bronze_df = read_bronze(spark, data_dir)
    work_dir = work_folder(spark, "silver_late_ticks")
    silver = AppendTable(work_dir / "silver", SILVER, partition_by_date("event_time"))
    late_ticks = AppendTable(
        work_dir / "late_ticks", LATE_TICK_SCHEMA, partition_by_date("event_time")
    )
    replayer = FeedReplayer(
        bronze_df, assign_time_slices(bronze_df, "ingest_ts", 2), work_dir
    )
    replayer.run(partial(start_silver, silver=silver, late_ticks=late_ticks))
    return late_ticks.read()


def silver_shared_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job with Spark's built-in watermark once per ingest date, and return the silver table.

    Compare with ``silver_future_guard`` to see how one future-dated tick causes data loss in all topics.
    """
    work_dir = work_folder(spark, "silver_shared_watermark")
    silver = AppendTable(work_dir / "silver", TICK)
    replayer = FeedReplayer(
        read_bronze(spark, data_dir), time_bucket_index("ingest_ts", DAY), work_dir
    )
    replayer.run(partial(start_shared_silver, silver=silver))
    return silver.read()


def _run_guarded_daily_replay(
    spark: SparkSession, data_dir: str, label: str
) -> Medallion:
    pipeline = Medallion(work_folder(spark, label))
    job = partial(
        start_guarded_silver,
        silver=pipeline.silver,
        quarantine=pipeline.future_ticks,
        reports=pipeline.silver_runs,
    )
    FeedReplayer(
        read_bronze(spark, data_dir), time_bucket_index("ingest_ts", DAY), pipeline.base
    ).run(job)
    return pipeline


def silver_future_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the guarded silver job once per ingest date, and return the silver table."""
    return (
        _run_guarded_daily_replay(spark, data_dir, "silver_future_guard")
        .silver.read()
        .select(*TICK.names)
    )


def silver_guard_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily run's watermark and the number of rows it quarantined or dropped as late."""
    return _run_guarded_daily_replay(
        spark, data_dir, "silver_guard_runs"
    ).silver_runs.read()


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date-partitioned silver table from all of bronze, recovering late ticks, and return it."""
    bronze_df = spark.read.parquet(input_path(data_dir, "bronze_ticks"))
    return rebuild_silver(bronze_df, work_folder(spark, "silver_rebuild")).read()


def silver_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table, backfill the missing historical ticks, and return the merged table."""
    silver = AppendTable(
        work_folder(spark, "silver_merge_history"), schema(TICK, origin=STRING)
    )
    live_df = build_silver_ticks(read_bronze(spark, data_dir))
    silver.append(live_df.withColumn("origin", lit("live")), Commit("live"))
    merge_into_silver(parse_history_ticks(*read_history(spark, data_dir)), silver)
    return silver.read()


def silver_purge_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and gold, purge non-finite and future-dated ticks, and return each window's outcome."""
    bronze_df = read_bronze(spark, data_dir)
    work_dir = work_folder(spark, "silver_purge_repair")
    silver = VersionedTable(
        work_dir / "silver", SILVER, partition_by_date("event_time")
    )
    quarantine = AppendTable(work_dir / "purged", SILVER)
    silver.replace(get_first_arrivals(filter_valid_ticks(bronze_df)))
    gold = import_gold(
        window_stats(silver.read()),
        work_dir / "gold",
        "built",
        Grid.sized_for(bronze_df),
    )
    purge(silver, gold, quarantine)
    return get_purge_outcomes(gold.read(), quarantine.read())


def tick_retention(
    spark: SparkSession, data_dir: str, retention: timedelta = DAY
) -> DataFrame:
    """Run the retention job once per ingest date, and return the hourly series from both tiers."""
    work_dir = work_folder(spark, "tick_retention")
    store = TieredTicks(work_dir, retention)
    ticks_df = get_first_arrivals(
        filter_valid_ticks(read_bronze(spark, data_dir), finite_only=True)
    )
    replayer = FeedReplayer(ticks_df, time_bucket_index("ingest_ts", DAY), work_dir)
    for epoch_day in replayer.deliveries():
        store.run(
            date(1970, 1, 1) + epoch_day * DAY,
            replayer.feed.read(replayer.feed.commits()[-1:]),
        )
    return store.series()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts across layers, from raw messages to gold."""
    return quality.reconcile_layers(read_messages(spark, data_dir))


def watermark_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped ticks and affected windows for a range of watermark delays."""
    return quality.compute_watermark_losses(read_bronze(spark, data_dir))
