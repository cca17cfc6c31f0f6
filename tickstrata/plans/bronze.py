"""Queries for ingesting broker messages into the bronze table and monitoring the broker."""

import os
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, length, lit

from tickstrata.functions.times import detect_time_format
from tickstrata.jobs import backfill, repair
from tickstrata.jobs.compaction import TARGET_FILE_BYTES, CompactedTicks
from tickstrata.operators import broker, ingest
from tickstrata.plans.inputs import read_bronze, read_clean_ticks, read_messages
from tickstrata.schemas import ADDRESS, TICK
from tickstrata.sources.datasets import input_path, read_input
from tickstrata.sources.kafka import ReaderSettings
from tickstrata.sources.messages import FileSource, MessageFolder
from tickstrata.sources.storage import work_folder
from tickstrata.streaming.bronze import (
    BACKLOG_COMMIT,
    backfill_skipped_messages,
    read_offset_summary,
)
from tickstrata.streaming.medallion import Medallion
from tickstrata.streaming.replay import FeedReplayer, assign_time_slices

_FIELDS = ("ts_text", "price", "volume")
_ADDRESSED_TICK = (*ADDRESS.names, *_FIELDS, "event_time")


def _run_bronze_ingest(
    spark: SparkSession, data_dir: str, label: str, **settings: object
) -> Medallion:
    source = FileSource(input_path(data_dir, "tick_messages"))
    pipeline = Medallion(work_folder(spark, label), source, drain=True, **settings)
    pipeline.run(["bronze"])
    return pipeline


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's tick fields, returning null for missing or wrongly typed values."""
    return ingest.parse_ticks(read_messages(spark, data_dir)).select(
        *ADDRESS.names, *_FIELDS
    )


def event_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw producer timestamp with its detected format and parsed event time."""
    timestamped = ingest.parse_ticks(read_messages(spark, data_dir)).filter(
        isnotnull("ts_text")
    )
    time_format = detect_time_format(col("ts_text"), col("event_time")).alias(
        "time_format"
    )
    return ingest.with_event_time(timestamped).select(
        *ADDRESS.names, "ts_text", time_format, "event_time"
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into bronze and return the stored ticks."""
    pipeline = _run_bronze_ingest(spark, data_dir, "bronze_ingest")
    return pipeline.bronze.read().select(*TICK.names)


def bronze_deadletter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages and return the dead letters with their rejection reasons."""
    pipeline = _run_bronze_ingest(
        spark, data_dir, "bronze_deadletter", keep_dead_letters=True
    )
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    return pipeline.dead_letters.read().select(
        *ADDRESS.names, "broker_ts", "reason", payload_bytes
    )


def deadletter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages, repair the dead letters, and read the recovered ticks from bronze."""
    pipeline = _run_bronze_ingest(
        spark, data_dir, "deadletter_replay", keep_dead_letters=True
    )
    repair.replay_dead_letters(pipeline.dead_letters, pipeline.bronze)
    return repair.read_recovered_ticks(pipeline.bronze).select(*_ADDRESSED_TICK)


def deadletter_unrepaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unrecoverable dead letters by topic and reason. These need a producer-side fix."""
    pipeline = _run_bronze_ingest(
        spark, data_dir, "deadletter_unrepaired", keep_dead_letters=True
    )
    return (
        repair.get_unrecoverable_dead_letters(pipeline.dead_letters)
        .groupBy("topic", "reason")
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )


def bronze_resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion from a stopped consumer's committed offsets."""
    commits_path = input_path(data_dir, "offset_commits")
    pipeline = _run_bronze_ingest(
        spark, data_dir, "bronze_resume_offsets", resume_from=commits_path
    )
    return pipeline.bronze.read().select(*_ADDRESSED_TICK)


def bronze_capped_catch_up(
    spark: SparkSession,
    data_dir: str,
    max_per_batch: int = 1_000_000,
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Drain the backlog in batches of at most ``max_per_batch`` messages and return an offset summary.

    A backlog under the limit is still split into a few batches, so an interruption loses only part of
    the work. With ``fail_on_data_loss``, any offset gap remaining after the drain fails the job.
    """
    messages = read_messages(spark, data_dir)
    work_dir = work_folder(spark, "bronze_capped_catch_up")
    source = FileSource.capped(
        messages,
        work_dir / "backlog",
        min(max_per_batch, 2 * messages.count() // 5 + 1),
    )
    pipeline = Medallion(
        work_dir,
        source,
        drain=True,
        count_offsets=True,
        fail_on_data_loss=fail_on_data_loss,
    )
    pipeline.run(["bronze"])
    return read_offset_summary(pipeline.options("bronze"))


def bronze_live_cutover(
    spark: SparkSession,
    data_dir: str,
    go_live: datetime = datetime(2024, 3, 4, tzinfo=UTC),
    environment: Mapping[str, str] = os.environ,
) -> DataFrame:
    """Start from the latest offsets as of ``go_live``, restart, and backfill the skipped messages.

    The per-trigger limit and the data loss policy are read from ``environment``.
    """
    settings = ReaderSettings.from_environment(
        {**environment, "KAFKA_STARTING_OFFSETS": "latest"}
    )
    work_dir = work_folder(spark, "bronze_live_cutover")
    batch_limit = settings.max_per_trigger
    replayer = FeedReplayer(
        read_messages(spark, data_dir),
        (col("broker_ts") >= go_live).cast("int"),
        work_dir,
        batch_limit or 0,
    )
    source = FileSource(
        replayer.feed.folder.path,
        batch_limit and 1,
        starting_offsets=settings.starting_offsets,
    )
    pipeline = Medallion(
        work_dir, source, drain=True, fail_on_data_loss=settings.fail_on_data_loss
    )
    for slice_no in (0, 1):
        replayer.deliver_all(up_to=slice_no)
        pipeline.run(["bronze"])
    bronze = pipeline.bronze
    live = bronze.read(bronze.commits()).withColumn("origin", lit("live"))
    backfill_skipped_messages(
        source.retained(spark), pipeline.options("bronze"), bronze
    )
    return live.union(
        bronze.read([BACKLOG_COMMIT]).withColumn("origin", lit("backlog"))
    ).select(*_ADDRESSED_TICK, "origin")


def bronze_compaction(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write bronze as small streaming-style appends, compact it, and summarize it by date and topic."""
    bronze = read_bronze(spark, data_dir)
    replayer = FeedReplayer(
        bronze,
        assign_time_slices(bronze, "ingest_ts", 24),
        work_folder(spark, "bronze_compaction"),
    )
    ticks = CompactedTicks(replayer.deliver_all())
    ticks.compact(target_file_bytes)
    return (
        ticks.read()
        .groupBy("event_date", "topic")
        .agg(
            count("*").alias("row_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.max("ingest_ts").alias("last_ingest"),
        )
    )


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean ticks to a message folder and return the parsed messages."""
    outbox = MessageFolder(work_folder(spark, "publish_ticks"))
    backfill.publish_ticks(read_clean_ticks(spark, data_dir), outbox)
    payload_text = ingest.decode_payload().alias("payload")
    return ingest.parse_ticks(outbox.read()).select("topic", *_FIELDS, payload_text)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and partition, and whether the committed offset has expired."""
    commits = read_input(spark, data_dir, "offset_commits")
    return broker.consumer_lag(read_messages(spark, data_dir), commits)


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput and the peak trigger interval per topic, for sizing the broker and jobs."""
    return broker.topic_throughput(read_messages(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed payload fields and types to expose drift hidden by the fixed schema."""
    return broker.schema_drift(read_messages(spark, data_dir))
