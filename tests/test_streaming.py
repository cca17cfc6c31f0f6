"""Tests for streaming jobs across micro-batches, restarts and failures."""

import json
import os
import time
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NAN,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    tick,
    write_data_dir,
)
from tickstrata.jobs import repair
from tickstrata.jobs.history import merge_into_silver
from tickstrata.operators.aggregate import with_window_bounds
from tickstrata.plans.bronze import bronze_capped_catch_up, bronze_live_cutover
from tickstrata.schemas import BRONZE, GOLD, MESSAGE, OFFSET_COMMIT, SERIES, SILVER
from tickstrata.sources.datasets import read_gold
from tickstrata.sources.layouts import Grid, partition_by_date
from tickstrata.sources.messages import FileSource
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable
from tickstrata.streaming import gold, silver
from tickstrata.streaming.bronze import (
    LostOffsetsError,
    backfill_skipped_messages,
    read_offset_summary,
)
from tickstrata.streaming.medallion import Medallion, simulate_crash_before_checkpoint
from tickstrata.streaming.monitors import LIVE_VIEWS
from tickstrata.streaming.runner import CommitFeed, StreamOptions, start_foreach_batch
from tickstrata.streaming.upgrade import UpgradableLayers

MINUTES_PER_DAY = 1440


def crash(_):
    raise RuntimeError("crash before the checkpoint")


def run_batches_with_restarts(folder, start_query, *batches, crashing=False):
    """Restart the query for each batch. With ``crashing``, the last batch fails after its write and is retried."""
    input_table = AppendTable(folder / "feed", BRONZE)
    options = StreamOptions(folder / "checkpoint", drain=True)
    for batch in batches:
        input_table.append(
            create_df(folder.spark, batch, BRONZE),
            Commit("feed", len(input_table.commits())),
        )
        if crashing and batch is batches[-1]:
            with pytest.raises(StreamingQueryException, match="crash before"):
                start_query(
                    input_table.stream(), replace(options, after_write=crash)
                ).awaitTermination()
        query = start_query(input_table.stream(), options)
        query.awaitTermination()
    return query


def message(offset, minute=0, price=1, partition=0):
    payload = json.dumps(
        {"timestamp": at(minute).isoformat(), "price": price, "volume": 1}
    )
    return "a", partition, offset, at(minute), None, payload.encode()


class FakeBroker:
    def __init__(self, folder):
        self.log = AppendTable(folder / "broker", MESSAGE)
        self.log.create()
        self.source = FileSource(self.log.folder.path)

    def send(self, *messages):
        self.log.append(
            create_df(self.log.spark, messages, MESSAGE),
            Commit("producer", len(self.log.commits())),
        )


@pytest.fixture
def broker(folder):
    return FakeBroker(folder)


def test_bronze_crash_recovery_and_dead_letter_replay_are_idempotent(folder, broker):
    pipeline = Medallion(
        folder, broker.source, drain=True, keep_dead_letters=True, count_offsets=True
    )
    broker.send(message(0), message(1, price="2.5"), message(2, price="junk"))
    simulate_crash_before_checkpoint(pipeline)
    broker.send(message(4))
    pipeline.run(["bronze"])
    assert_same_rows(pipeline.dead_letters.read().select("msg_offset"), [(1,), (2,)])
    assert collect_rows(read_offset_summary(pipeline.options("bronze"))) == [
        ("a", 0, 4, 2, 0, 4, 1)
    ]
    for _ in range(2):
        repair.replay_dead_letters(pipeline.dead_letters, pipeline.bronze)
    assert_same_rows(
        pipeline.bronze.read().select("msg_offset", "price"), [(0, 1), (1, 2.5), (4, 1)]
    )
    unrecoverable_df = repair.get_unrecoverable_dead_letters(
        pipeline.dead_letters
    ).select("reason", "payload")
    assert collect_rows(unrecoverable_df) == [
        ("bad_price", message(2, price="junk")[-1])
    ]
    ingest_timestamps = [
        ts.timestamp()
        for (ts,) in collect_rows(pipeline.bronze.read().select("ingest_ts"))
    ]
    assert all(0 < time.time() - ts < 600 for ts in ingest_timestamps)


def test_batch_ids_do_not_collide_across_checkpoints(folder, broker):
    broker.send(message(0))
    for name in ("first", "second"):
        Medallion(folder, broker.source, checkpoints=folder / name, drain=True).run(
            ["bronze"]
        )
    assert Medallion(folder).bronze.read().count() == 2


def test_file_with_old_modification_time_is_not_skipped(folder, broker):
    pipeline = Medallion(folder, broker.source, drain=True)
    broker.send(message(0))
    pipeline.run(["bronze"])
    broker.send(message(1))
    for path in Path(broker.log.commit_folder(Commit("producer", 1)).path).iterdir():
        os.utime(path, (at().timestamp(),) * 2)
    pipeline.run(["bronze"])
    assert pipeline.bronze.read().count() == 2


def test_commit_feed_reads_whole_commits_in_order_within_rate_limit(spark, folder):
    table = AppendTable(folder / "table", spark.range(0).schema)
    batches = []
    # Cover multi-file commits, a commit whose first file is empty, and an empty commit.
    commit_dfs = [
        spark.range(0, 6, 1, 3),
        spark.range(0, 9, 1, 3).filter("id >= 6"),
        spark.range(0),
        spark.range(9, 12),
    ]
    for batch_id, df in enumerate(commit_dfs):
        table.append(df, Commit("writer", batch_id))
    spark.range(99, 100).write.parquet((table.folder / "_staging" / "unfinished").path)

    def record_batch(batch_df, _):
        batches.append(sorted(value for (value,) in collect_rows(batch_df)))

    start_foreach_batch(
        CommitFeed(table, 2),
        record_batch,
        StreamOptions(folder / "checkpoint", drain=True),
    ).awaitTermination()
    assert batches == [list(range(9)), [9, 10, 11]]


def test_commit_feed_rejects_unsupported_table_layouts(spark, folder):
    spark.range(3).write.parquet((folder / "plain").path)
    for table in (
        AppendTable(folder / "plain", BRONZE),
        AppendTable(folder / "dated", BRONZE, partition_by_date("event_time")),
    ):
        with pytest.raises(ValueError, match="unpartitioned commits"):
            CommitFeed(table, 1)


def test_rate_limited_layers_drain_backlog_in_batches_and_recover_from_crash(
    spark, folder
):
    written_batches = []
    pipeline = Medallion(
        folder, drain=True, commits_per_trigger=1, gold_bytes_per_trigger=1
    )
    # The second commit contains a duplicate tick and the third contains a late tick.
    for batch_id, minutes in enumerate([(0, 20), (20, 21), (5, 22)]):
        rows = [
            ("a", str(minute), 1.0, 1.0, at(minute), at(30 + batch_id))
            for minute in minutes
        ]
        AppendTable(pipeline.bronze.folder, BRONZE).append(
            create_df(spark, rows, BRONZE), Commit("bronze", batch_id)
        )
    with pytest.raises(StreamingQueryException, match="crash before"):
        replace(pipeline, after_write=crash).run(["silver"])
    pipeline.run(["silver"])
    replace(pipeline, after_write=written_batches.append).run(["gold"])
    assert len(pipeline.silver.commits()) == len(written_batches) == 3
    windows_df = pipeline.gold.read().select("window.start", "total_volume")
    assert_same_rows(windows_df, [(at(minute), 1.0) for minute in (0, 20, 21, 22)])


def test_rejects_rate_limits_that_would_cause_data_loss(folder):
    with pytest.raises(ValueError, match="splits commits"):
        Medallion(folder, gold_bytes_per_trigger=1, gold_mode="closed")
    with pytest.raises(ValueError, match="order of arrival"):
        Medallion(folder, commits_per_trigger=1, broker_clock=True)


def test_commit_feed_resumes_from_file_stream_checkpoint(spark, folder):
    table = AppendTable(folder / "table", spark.range(0).schema)
    counts = []
    options = StreamOptions(folder / "checkpoint", drain=True)
    for batch_id, create_source in enumerate(
        [table.stream, partial(CommitFeed, table, 5)]
    ):
        table.append(spark.range(10 + batch_id), Commit("writer", batch_id))
        start_foreach_batch(
            create_source(),
            lambda batch_df, _: counts.append(batch_df.count()),
            options,
        ).awaitTermination()
    assert counts == [10, 11]


def test_fail_on_data_loss_detects_offset_gap_between_batches(folder, broker):
    pipeline = Medallion(folder, broker.source, drain=True, fail_on_data_loss=True)
    broker.send(message(7), message(8))
    pipeline.run(["bronze"])
    broker.send(message(11))
    with pytest.raises(StreamingQueryException, match="lacks 2 offsets"):
        pipeline.run(["bronze"])
    assert pipeline.bronze.read().count() == 2


def test_batch_size_does_not_exceed_rate_limit(spark, folder):
    source = FileSource.capped(
        create_df(spark, map(message, range(40)), MESSAGE), folder / "backlog", 17
    )
    pipeline = Medallion(folder, source, drain=True)
    pipeline.run(["bronze"])
    batch_sizes = [
        pipeline.bronze.read([commit]).count() for commit in pipeline.bronze.commits()
    ]
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 17


def test_rate_limited_catch_up_fails_only_on_missing_offsets(spark, tmp_path):
    unordered_messages = [message(offset * 7 % 40) for offset in range(40)]
    run_catch_up = partial(
        bronze_capped_catch_up, spark, max_per_batch=17, fail_on_data_loss=True
    )
    assert collect_rows(
        run_catch_up(
            write_data_dir(tmp_path / "whole", tick_messages=unordered_messages)
        )
    ) == [("a", 0, 40, 40, 0, 39, 0)]
    with pytest.raises(LostOffsetsError, match="lacks 1 offsets"):
        run_catch_up(
            write_data_dir(tmp_path / "holed", tick_messages=unordered_messages[:-1])
        )


def test_backfill_after_starting_at_latest_offsets_leaves_no_gap_or_overlap(
    spark, folder, broker
):
    pipeline = Medallion(
        folder, replace(broker.source, starting_offsets="latest"), drain=True
    )
    broker.send(message(0), message(2, price="junk"))
    pipeline.run(["bronze"])
    broker.send(message(1), message(3), message(0, partition=1))
    pipeline.run(["bronze"])
    assert_same_rows(
        pipeline.bronze.read().select("partition_no", "msg_offset"), [(0, 3), (1, 0)]
    )
    for _ in range(2):
        backfill_skipped_messages(
            broker.source.retained(spark), pipeline.options("bronze"), pipeline.bronze
        )
    assert_same_rows(
        pipeline.bronze.read().select("partition_no", "msg_offset"),
        [(0, 0), (0, 1), (0, 3), (1, 0)],
    )


def test_cutover_reads_rate_limit_and_fail_on_data_loss_from_environment(
    spark, tmp_path
):
    data_dir = write_data_dir(
        tmp_path, tick_messages=[message(offset, offset) for offset in (0, 5, 3, 2)]
    )
    env = {"KAFKA_MAX_OFFSETS_PER_TRIGGER": "2"}
    result_df = bronze_live_cutover(spark, data_dir, at(1), env).select(
        "msg_offset", "origin"
    )
    assert_same_rows(result_df, [(0, "backlog"), (2, "live"), (3, "live"), (5, "live")])
    commit_dirs = {path.rpartition("/")[0] for path in result_df.inputFiles()}
    assert (
        max(spark.read.parquet(commit_dir).count() for commit_dir in commit_dirs) == 2
    )
    with pytest.raises(LostOffsetsError):
        bronze_live_cutover(
            spark, data_dir, at(1), env | {"KAFKA_FAIL_ON_DATA_LOSS": "true"}
        )


def test_schema_upgrade_adds_side_column_without_rewriting_existing_rows(
    folder, broker
):
    def make_message_with_side(offset, price, side):
        *metadata, payload = message(offset, price=price)
        return *metadata, payload.replace(b"}", f', "side": "{side}"}}'.encode())

    old_layers = UpgradableLayers(folder, with_side=False)
    new_layers = UpgradableLayers(folder, with_side=True)
    broker.send(make_message_with_side(0, 1, "buy"))
    old_layers.drain(broker.source)
    original_files = {
        *old_layers.bronze.read().inputFiles(),
        *old_layers.silver.read().inputFiles(),
    }
    broker.send(
        make_message_with_side(1, 1, "buy"),
        make_message_with_side(3, 5, "buy"),
        make_message_with_side(2, 5, "sell"),
    )
    new_layers.drain(broker.source)
    assert (
        original_files
        < {
            *new_layers.bronze.read().inputFiles(),
            *new_layers.silver.read().inputFiles(),
        }
        and new_layers.bronze.read().count() == 4
    )
    assert collect_rows(new_layers.gold.read().drop("topic", "window")) == [
        (3, 2, 0, 1)
    ]


def test_silver_processes_restored_bronze_commit(spark, folder):
    pipeline = Medallion(folder, drain=True)
    for batch_id in range(2):
        df = create_df(spark, [(*tick(batch_id), 0, batch_id)], pipeline.bronze.columns)
        pipeline.bronze.append(df, Commit("job", batch_id))
        for path in Path(pipeline.bronze.commit_folder(Commit("job", 1)).path).glob(
            "*"
        ):
            os.utime(path, (time.time() - 30 * 86_400,) * 2)
        pipeline.run(["silver"])
    assert pipeline.silver.read().count() == 2


@pytest.mark.parametrize("watermark", ["topic", "guarded"])
def test_live_ticks_are_deduplicated_against_merged_history(
    spark, folder, broker, watermark
):
    pipeline = Medallion(folder, broker.source, drain=True, watermark=watermark)
    historical_ticks = [
        ("a", at(minute).isoformat(), *tick(minute)[2:]) for minute in (0, 2)
    ]
    merge_into_silver(create_df(spark, historical_ticks, BRONZE), pipeline.silver)
    for minutes in [(0, 1), (2,)]:
        broker.send(*(message(minute, minute) for minute in minutes))
        pipeline.run(["bronze", "silver"])
    assert_same_rows(
        pipeline.silver.read().select("event_time"), zip(map(at, range(3)))
    )


def test_keep_late_ticks_can_be_enabled_on_restart(folder, broker):
    for offset, minute in enumerate((60, 0, 61)):
        broker.send(message(offset, minute))
        pipeline = Medallion(
            folder, broker.source, drain=True, keep_late_ticks=offset == 1
        )
        pipeline.run(["bronze", "silver"])
    assert (pipeline.silver.read().count(), pipeline.late_ticks.read().count()) == (
        2,
        1,
    )


@pytest.mark.parametrize(
    "settings",
    [{"gold_mode": "closed"}, {"gold_mode": "upsert", "forget_after": timedelta(1)}],
)
@pytest.mark.parametrize("silver_knows", [True, False])
def test_future_dated_tick_does_not_drop_windows_of_other_topics(
    spark, folder, broker, settings, silver_knows
):
    base_pipeline = Medallion(folder, broker.source, drain=True, broker_clock=True)
    bounded_state_pipeline = replace(base_pipeline, **settings)
    future_message = (
        "b",
        *message(0)[1:-1],
        message(0, minute=400 * MINUTES_PER_DAY)[-1],
    )
    for messages in [future_message], [
        message(offset, minute) for offset, minute in enumerate((1, 2, 30))
    ]:
        broker.send(*messages)
        (bounded_state_pipeline if silver_knows else base_pipeline).run(
            ["bronze", "silver"]
        )
        bounded_state_pipeline.run(["gold"])
    assert {("a", at(1), 1, 1), ("a", at(2), 1, 1)} <= set(
        collect_rows(read_gold(spark, bounded_state_pipeline.gold.folder.path))
    )
    assert bounded_state_pipeline.future_ticks.read().count() == silver_knows


def test_checkpoint_overrides_later_offset_commits(spark, folder, broker):
    offset_commits = AppendTable(folder / "commits", OFFSET_COMMIT)
    pipeline = Medallion(
        folder, broker.source, drain=True, resume_from=offset_commits.folder.path
    )
    for batch_id, (committed_offset, offsets) in enumerate([(2, (1, 2)), (99, (3, 4))]):
        commit_row = ("a", 0, "bronze-job", committed_offset, at(batch_id))
        offset_commits.append(
            create_df(spark, [commit_row], OFFSET_COMMIT), Commit("reader", batch_id)
        )
        broker.send(*map(message, offsets))
        pipeline.run(["bronze"])
    assert_same_rows(pipeline.bronze.read().select("msg_offset"), [(2,), (3,), (4,)])


ARRIVALS = [
    tick(0, arrives=1),
    tick(30, NAN, arrives=1),
    tick(5, arrives=1),
    tick(0, arrives=1),
    tick(999, -1, arrives=1),
    tick(20, arrives=2),
    tick(21, arrives=2),
    tick(30, NAN, arrives=2),
    tick(1, arrives=2, topic="b"),
    tick(5, arrives=3),
    tick(20, arrives=3),
    tick(21, arrives=3),
]


@pytest.mark.parametrize("cuts", [(), (2, 7), (5, 9)])
def test_silver_output_is_independent_of_batch_boundaries(folder, cuts):
    table = AppendTable(folder / "silver", SILVER, partition_by_date("event_time"))
    late_table = AppendTable(
        folder / "late", silver.LATE_TICK_SCHEMA, partition_by_date("event_time")
    )
    batches = [ARRIVALS[start:end] for start, end in zip((0, *cuts), (*cuts, None))]
    run_batches_with_restarts(
        folder,
        partial(silver.start_silver, silver=table, late_ticks=late_table),
        *batches,
        crashing=True,
    )
    assert_same_rows(table.read(), [ARRIVALS[index] for index in (0, 1, 2, 6, 8)])
    assert collect_rows(late_table.read()) == [(*tick(20, arrives=2), at(20), 0)]


def test_silver_scans_each_batch_only_twice(folder):
    table = AppendTable(folder / "silver", SILVER)
    query = run_batches_with_restarts(
        folder, partial(silver.start_silver, silver=table), [tick(0)], [tick(1)]
    )
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 2


def test_silver_evicts_old_state_without_admitting_duplicates(folder):
    table = AppendTable(folder / "silver", SILVER)
    first_batch = [tick(minute, arrives=minute) for minute in range(100)]
    run_batches_with_restarts(
        folder,
        partial(silver.start_silver, silver=table),
        first_batch,
        [tick(3, arrives=3)],
    )
    assert_same_rows(table.read(), first_batch)
    assert (
        StreamOptions(folder / "checkpoint")
        .carried("open_arrivals", SILVER)
        .read()
        .count()
        <= 12
    )


def test_silver_deduplicates_ticks_from_idle_topic(folder):
    table = AppendTable(folder / "silver", SILVER)
    idle_topic_tick = tick(0, topic="quiet")
    active_topic_ticks = [tick(minute, arrives=minute) for minute in (100, 200)]
    run_batches_with_restarts(
        folder,
        partial(silver.start_silver, silver=table),
        [idle_topic_tick],
        active_topic_ticks,
        [tick(0, arrives=300, topic="quiet")],
    )
    assert_same_rows(table.read(), [idle_topic_tick, *active_topic_ticks])


def test_silver_retries_batch_that_failed_before_saving_state(folder, monkeypatch):
    table = AppendTable(folder / "silver", SILVER)
    start_query = partial(silver.start_silver, silver=table)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash before"
    ):
        patch.setattr(VersionedTable, "replace", lambda *args: crash(args))
        run_batches_with_restarts(folder, start_query, [tick(30)])
    run_batches_with_restarts(
        folder,
        start_query,
        [tick(30, arrives=1), tick(10, arrives=1), tick(31, arrives=1)],
    )
    assert_same_rows(table.read(), [tick(30), tick(31, arrives=1)])


def test_shared_watermark_drops_late_ticks_across_topics(folder):
    table = AppendTable(folder / "silver", SILVER)
    second_batch = [tick(0), tick(5, topic="b"), tick(20), tick(25), tick(30)]
    run_batches_with_restarts(
        folder,
        partial(silver.start_shared_silver, silver=table),
        [tick(0), tick(0), tick(30)],
        second_batch,
    )
    assert_same_rows(table.read(), [tick(0), tick(25), tick(30)])


def test_guarded_silver_quarantines_future_ticks_and_reports_late_rows(folder):
    pipeline = Medallion(folder)
    start_query = partial(
        silver.start_guarded_silver,
        silver=pipeline.silver,
        quarantine=pipeline.future_ticks,
        reports=pipeline.silver_runs,
    )
    first_batch = [tick(35, arrives=30), tick(999, arrives=30)]
    second_batch = [tick(m, arrives=40) for m in (25, 26, 35)]
    run_batches_with_restarts(
        folder, start_query, first_batch, second_batch, crashing=True
    )
    assert_same_rows(pipeline.silver.read(), [first_batch[0], second_batch[1]])
    assert collect_rows(pipeline.future_ticks.read()) == [first_batch[1]]
    assert_same_rows(
        pipeline.silver_runs.read(), [(0, None, 2, 1, 0), (1, at(25), 3, 0, 1)]
    )


def test_gold_snapshots_count_late_ticks_once(folder):
    table = VersionedTable(folder / "gold", GOLD)
    run_batches_with_restarts(
        folder,
        partial(gold.start_gold_snapshots, gold=table),
        [tick(0), tick(99)],
        [tick(0.5, 3)],
        crashing=True,
    )
    assert_same_rows(
        with_window_bounds(table.read()),
        [("a", at(0), at(1), 2, 2), ("a", at(99), at(100), 1, 1)],
    )
    assert len(table.versions()) == 2


def test_upserts_overwrite_values_without_rewriting_other_dates(spark, folder):
    existing_df = create_df(
        spark, [("a", at(0), 50.0, 50.0), ("a", at(-MINUTES_PER_DAY), 7.0, 7.0)], SERIES
    )
    table = repair.import_gold(existing_df, folder / "gold", "kept")
    previous_day_partitions = table.partitions_of(existing_df.filter("avg_price = 7"))
    original_files = table.read(previous_day_partitions).inputFiles()
    batches = [tick(0), tick(1)], [tick(0, 3), tick(1, 5)]
    run_batches_with_restarts(
        folder, partial(gold.start_gold_upserts, gold=table), *batches, crashing=True
    )
    assert_same_rows(
        table.read(),
        [
            ("a", at(-MINUTES_PER_DAY), 7, 7, "kept"),
            ("a", at(0), 2, 2, "updated"),
            ("a", at(1), 3, 2, "inserted"),
        ],
    )
    assert (
        original_files
        and table.read(previous_day_partitions).inputFiles() == original_files
    )


def test_upserts_evict_old_window_state_and_reject_partitioning_changes(folder):
    hour = timedelta(hours=1)
    table = gold.mergeable_gold(folder / "gold", Grid(hour, 1))
    start_query = partial(gold.start_gold_upserts, gold=table, forget_after=hour)
    query = run_batches_with_restarts(
        folder,
        start_query,
        [tick(0), tick(200, 1, 200)],
        [tick(0, 9, 201), tick(200, 3, 201)],
    )
    assert_same_rows(
        table.read().select("window_start", "avg_price"), [(at(0), 1), (at(200), 2)]
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    with pytest.raises(StreamingQueryException, match="is partitioned by"):
        run_batches_with_restarts(
            folder,
            partial(start_query, gold=gold.mergeable_gold(table.folder)),
            [tick(201, arrives=202)],
        )


def test_closed_windows_are_appended_once_and_evicted_from_state(folder):
    table = AppendTable(folder / "gold", GOLD)
    start_query = partial(gold.start_closed_windows, gold=table)
    query = run_batches_with_restarts(
        folder,
        start_query,
        [tick(0), tick(11, 1, 11)],
        [tick(11.5, 3, 22), tick(0.5, 1, 22), tick(22, 1, 22)],
    )
    assert_same_rows(
        with_window_bounds(table.read()),
        [("a", at(0), at(1), 1, 1), ("a", at(11), at(12), 2, 2)],
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def run_view_batches(folder, view_name, *batches, **view_kwargs):
    table = LIVE_VIEWS[view_name].table(folder / view_name)
    run_batches_with_restarts(
        folder,
        partial(LIVE_VIEWS[view_name].start, table=table, **view_kwargs),
        *batches,
        crashing=True,
    )
    return table.read()


@pytest.mark.parametrize("name", ["gold", "sliding", "sessions", "instants"])
def test_new_tick_reads_and_rewrites_only_its_partition(folder, name):
    create_table, start_view = (
        (gold.mergeable_gold, gold.start_gold_upserts)
        if name == "gold"
        else LIVE_VIEWS[name][1:]
    )
    table = create_table(folder / name)

    def start_query(stream_df, options):
        return start_view(stream_df, options, table)

    run_batches_with_restarts(
        folder,
        start_query,
        [tick(minute, topic=topic) for minute in (30, 150) for topic in "abcdef"],
    )
    (target_partition,) = table.partitions_of(
        table.read()
        .filter("topic = 'a'")
        .orderBy(table.partitioning.value.desc())
        .limit(1)
    )
    original_files = set(Path(table.folder.path).rglob("*.parquet"))
    other_partition_files = [
        path
        for path in original_files
        if not path.parent.name.endswith(f"={target_partition}")
    ]
    for path in other_partition_files:
        path.write_text("made unreadable for the test")
    run_batches_with_restarts(folder, start_query, [tick(150.5)])
    new_files = set(Path(table.folder.path).rglob("*.parquet")) - original_files
    assert len(other_partition_files) > 3 and [
        path.parent.name.partition("=")[2] for path in new_files
    ] == [target_partition]


def test_late_tick_merges_two_sessions_across_midnight(folder):
    sessions_df = run_view_batches(
        folder, "sessions", [tick(-1), tick(1), tick(2.5)], [tick(0)]
    )
    result_df = sessions_df.select("first_time", "last_time", "tick_count")
    assert_same_rows(result_df, [(at(-1), at(1), 3), (at(2.5), at(2.5), 1)])


def test_late_tick_merges_into_session_ending_days_later(folder):
    sessions_df = run_view_batches(
        folder,
        "sessions",
        [tick(minute) for minute in range(4 * MINUTES_PER_DAY)],
        [tick(MINUTES_PER_DAY + 700.5)],
    )
    assert collect_rows(sessions_df.select("first_time", "tick_count")) == [
        (at(0), 4 * MINUTES_PER_DAY + 1)
    ]


def test_sliding_windows_do_not_double_count_retried_batch(folder):
    windows_df = run_view_batches(folder, "sliding", [tick(0)], [tick(1)]).select(
        "window_start", "tick_count"
    )
    assert_same_rows(windows_df, zip(map(at, range(-4, 2)), (1, 2, 2, 2, 2, 1)))


def test_instants_view_deduplicates_regardless_of_timestamp_format_or_age(folder):
    reformatted_tick = ("a", "another spelling", *tick(0)[2:])
    ticks_df = run_view_batches(
        folder,
        "instants",
        [tick(0), reformatted_tick, tick(9 * MINUTES_PER_DAY)],
        [reformatted_tick, tick(0, 2), tick(0, NAN)],
    )
    assert_same_rows(
        ticks_df.select("event_time", "price"),
        [(at(0), 1.0), (at(0), 2.0), (at(9 * MINUTES_PER_DAY), 1.0)],
    )


def test_latest_price_ignores_late_and_future_ticks(folder):
    latest_df = run_view_batches(
        folder,
        "latest",
        [tick(5, 2, arrives=5)],
        [tick(4, 9, arrives=6), tick(12, 9, arrives=6)],
    )
    assert collect_rows(latest_df) == [("a", at(5), 2, 1)]


def test_alert_quote_state_persists_across_restarts(folder):
    batches = [tick(1, 100, arrives=1)], [
        tick(1, 500, arrives=2),
        tick(2, 101, arrives=3),
        tick(3, 99, arrives=4),
    ]
    assert collect_rows(run_view_batches(folder, "alerts", *batches)) == [
        ("a", at(4), at(3), 99, at(2), 101)
    ]


def test_breakouts_accumulate_across_batches(spark, folder):
    gold_df = create_df(
        spark,
        [("a", at(0), 2.0, 1.0), ("a", at(1), 4.0, NAN), ("a", at(2), NAN, 1.0)],
        SERIES,
    )
    batches = [tick(0, 4), tick(0, 6), tick(0, 9, topic="b")], [tick(0, 5), tick(0, 1)]
    result_df = run_view_batches(folder, "breakouts", *batches, gold=gold_df)
    assert_same_rows(
        result_df, [("a", at(0), "above", 2, 4, 6), ("a", at(0), "below", 1, 2, 1)]
    )


def test_concurrent_layers_can_start_in_any_order(spark, folder, broker):
    pipeline = Medallion(folder, broker.source, interval=timedelta(milliseconds=200))
    queries = [pipeline.start(layer) for layer in ("gold", "silver", "bronze")]
    try:
        assert read_gold(spark, pipeline.gold.folder.path).isEmpty()
        for offset, price in enumerate((1, 3)):
            broker.send(message(offset, price=price))
            for query in reversed(queries):
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_rows(read_gold(spark, pipeline.gold.folder.path)) == [
        ("a", at(0), 2, 2)
    ]


@pytest.mark.parametrize(
    "watermark, mode, windows", [("shared", "upsert", 2), ("guarded", "closed", 1)]
)
def test_alternative_watermark_and_gold_modes_run_end_to_end(
    spark, folder, broker, watermark, mode, windows
):
    pipeline = Medallion(
        folder, broker.source, drain=True, watermark=watermark, gold_mode=mode
    )
    broker.send(message(0), message(1), message(2, minute=30))
    pipeline.run()
    gold_df = read_gold(spark, pipeline.gold.folder.path)
    assert_same_rows(gold_df, [("a", at(0), 1, 1), ("a", at(30), 1, 1)][:windows])


def test_pipeline_rejects_invalid_settings(folder):
    with pytest.raises(ValueError, match="Unknown watermark"):
        Medallion(folder, watermark="none")
    with pytest.raises(ValueError, match="needs a message source"):
        Medallion(folder).start("bronze")
