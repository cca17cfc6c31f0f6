"""Tests for table storage: atomic commits, idempotent retries and preserving other writers' files."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    tick,
    write_data_dir,
)
from tickstrata.jobs import compaction
from tickstrata.jobs.compaction import CompactedTicks, CompactionError, read_ticks
from tickstrata.jobs.repair import rebuild_silver
from tickstrata.operators.aggregate import window_stats
from tickstrata.operators.serve import flatten_window
from tickstrata.plans.bronze import bronze_compaction
from tickstrata.plans.bronze_sql import BRONZE_COMPACTION
from tickstrata.schemas import BRONZE, GOLD, SERIES, TICK
from tickstrata.sources.datasets import read_gold
from tickstrata.sources.delta import DeltaTable
from tickstrata.sources.layouts import partition_by_date
from tickstrata.sources.storage import azure_key_settings, join_path, materialize
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable

MINUTES_PER_DAY = 1440


def ticks(spark, *minutes):
    return create_df(spark, map(tick, minutes), BRONZE)


def test_paths_are_joined_with_single_slashes():
    assert (
        join_path("abfss://lake@host/base/", "/bronze/", "", "x")
        == "abfss://lake@host/base/bronze/x"
    )


def test_azure_key_settings_require_account_and_key():
    # The account and key are dummy test values.
    assert azure_key_settings("acct", " ") == azure_key_settings(None, "k") == {}
    assert azure_key_settings(" acct ", "k") == {
        "fs.azure.account.auth.type.acct.dfs.core.windows.net": "SharedKey",
        "fs.azure.account.key.acct.dfs.core.windows.net": "k",
    }


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(ticks(spark, 1), "example")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_rows(materialized_df) == [tick(1)]


def test_append_is_idempotent_per_commit(spark, folder):
    table = AppendTable(folder / "t", BRONZE)
    assert collect_rows(table.read()) == []
    for commit in (Commit("job", 0), Commit("job", 0), Commit("other-job", 0)):
        table.append(ticks(spark, 1), commit)
    assert collect_rows(table.read()) == [tick(1), tick(1)]


@pytest.mark.parametrize(
    "kind, change", [(AppendTable, "append"), (VersionedTable, "replace")]
)
def test_failed_write_leaves_table_unchanged(spark, folder, kind, change):
    table = kind(folder, BRONZE)
    getattr(table, change)(ticks(spark, 1), Commit("job", 0))
    failing_expr = when(col("ts_text") == "t3", raise_error("disk full")).otherwise(
        col("topic")
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(table, change)(
            ticks(spark, 2, 3).repartition(2).withColumn("topic", failing_expr),
            Commit("job", 1),
        )
    assert collect_rows(table.read()) == [tick(1)]
    assert not table.has(Commit("job", 1))


def test_append_only_table_rejects_overwrite(spark, folder):
    AppendTable(folder, BRONZE).append(ticks(spark, 1), Commit("job"))
    with pytest.raises(ValueError, match="append-only"):
        rebuild_silver(ticks(spark, 2), folder)


def test_insert_missing_adds_each_key_once(spark, folder):
    table = AppendTable(folder, BRONZE, partition_by_date("event_time"))
    table.insert_missing(
        ticks(spark, 1, 1, MINUTES_PER_DAY), TICK.names, Commit("job", 0)
    )
    table.insert_missing(ticks(spark, 1, 2), TICK.names, Commit("job", 1))
    assert_same_rows(table.read(), map(tick, (1, 2, MINUTES_PER_DAY)))
    assert collect_rows(
        table.read_partitions(table.partitions_of(ticks(spark, MINUTES_PER_DAY + 5)))
    ) == [tick(MINUTES_PER_DAY)]


def test_merge_rewrites_only_affected_partitions(spark, folder):
    table = VersionedTable(folder, BRONZE, partition_by_date("event_time"))
    table.replace(ticks(spark, 1, MINUTES_PER_DAY))
    original_files = table.read({"2024-01-01"}).inputFiles()
    for _ in range(2):
        table.merge(
            ticks(spark, MINUTES_PER_DAY + 1),
            lambda existing_df, updates_df: existing_df.union(updates_df),
            Commit("job"),
        )
    assert_same_rows(table.read(), map(tick, (1, MINUTES_PER_DAY, MINUTES_PER_DAY + 1)))
    assert original_files and table.read({"2024-01-01"}).inputFiles() == original_files


def test_empty_overwrite_clears_partition(spark, folder):
    table = VersionedTable(folder, BRONZE, partition_by_date("event_time"))
    table.replace(ticks(spark, 1, MINUTES_PER_DAY))
    table.replace(ticks(spark), partitions={"2024-01-01"})
    assert collect_rows(table.read()) == [tick(MINUTES_PER_DAY)]


def test_writer_vacuums_only_its_own_superseded_versions(spark, folder):
    VersionedTable(folder, BRONZE, partition_by_date("event_time")).replace(
        ticks(spark, 0)
    )
    table = VersionedTable(folder, BRONZE, partition_by_date("event_time"), keep=1)
    for minute in (MINUTES_PER_DAY, 1, 2, 3, 4):
        table.merge(ticks(spark, minute), lambda _, updates_df: updates_df)
    assert [int(name[1:11]) for name in table.versions()] == [1, 2, 5, 6]
    assert table.superseded() == table.versions()[:1]
    assert_same_rows(table.read(), [tick(4), tick(MINUTES_PER_DAY)])


def test_vacuum_does_not_restore_overwritten_rows(spark, folder):
    VersionedTable(folder, BRONZE, partition_by_date("event_time")).replace(
        ticks(spark, 0, MINUTES_PER_DAY)
    )
    table = VersionedTable(folder, BRONZE, partition_by_date("event_time"), keep=0)
    table.replace(ticks(spark, 1))
    table.merge(ticks(spark, 2), lambda _, updates_df: updates_df)
    assert collect_rows(table.read()) == [tick(2)]


def test_overwrite_can_change_schema(spark, folder):
    windows_df = window_stats(ticks(spark, 1))
    VersionedTable(folder, GOLD).replace(windows_df)
    VersionedTable(folder, SERIES).replace(
        flatten_window(windows_df).withColumn("avg_price", lit(7.0))
    )
    assert collect_rows(read_gold(spark, folder.path)) == [("a", at(1), 7, 1)]


def test_compaction_preserves_all_rows_and_later_commits(spark, folder):
    table, expected = AppendTable(folder, BRONZE), []
    compacted = CompactedTicks(table)
    for batch_id in range(4):
        table.append(
            ticks(spark, 1, MINUTES_PER_DAY + batch_id), Commit("job", batch_id)
        )
        expected += [tick(1), tick(MINUTES_PER_DAY + batch_id)]
        if batch_id >= 2:
            assert_same_rows(compacted.read().drop("event_date"), expected)
            compacted.compact()
            assert len(compacted.read().inputFiles()) == 2
    assert_same_rows(compacted.read().drop("event_date"), expected)
    assert_same_rows(table.read(), expected)
    compacted.compact(target_file_bytes=1)
    assert len(compacted.read().inputFiles()) == len(expected)


def test_compaction_rewrites_only_dates_with_new_commits(spark, folder):
    table = AppendTable(folder, BRONZE)
    table.append(ticks(spark, 1, MINUTES_PER_DAY), Commit("job", 0))
    CompactedTicks(table).compact()
    original_paths = set(Path(folder.path).rglob("*"))
    compacted_files = set(read_ticks(table).inputFiles())
    CompactedTicks(table).compact()
    assert set(Path(folder.path).rglob("*")) == original_paths and all(
        "_compacted" in path for path in compacted_files
    )
    table.append(ticks(spark, MINUTES_PER_DAY + 1), Commit("job", 1))
    CompactedTicks(table).compact()
    assert [
        "2024-01-01" in path
        for path in compacted_files & set(read_ticks(table).inputFiles())
    ] == [True]
    assert_same_rows(
        read_ticks(table), map(tick, (1, MINUTES_PER_DAY, MINUTES_PER_DAY + 1))
    )


@pytest.mark.parametrize("days", [1, 100])
def test_compaction_avoids_sorting_in_write_tasks(spark, tmp_path, monkeypatch, days):
    original_write = compaction.Folder.write_parquet
    requires_sort = {}

    def record_sort_and_write(target, df, partition_col, **options):
        """Record whether Spark would sort, which it does once a task's output partitions reach the writer limit."""
        partition_counts_df = (
            df.select(spark_partition_id().alias("task"), partition_col)
            .distinct()
            .groupBy("task")
            .count()
        )
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        requires_sort[partition_col] = any(
            count >= max_writers for _, count in collect_rows(partition_counts_df)
        )
        original_write(target, df, partition_col, **options)

    monkeypatch.setattr(compaction.Folder, "write_parquet", record_sort_and_write)
    data_dir = write_data_dir(
        tmp_path,
        bronze_ticks=[
            tick(n % days * MINUTES_PER_DAY, arrives=n % 24) for n in range(240)
        ],
    )
    assert_matches_sql(bronze_compaction(spark, data_dir), BRONZE_COMPACTION, data_dir)
    assert requires_sort == {"slice": False, "event_date": False}


@pytest.mark.parametrize("flat_first", [True, False])
def test_partitioning_mismatch_is_rejected_before_writing(spark, folder, flat_first):
    unpartitioned = AppendTable(folder, BRONZE)
    partitioned = AppendTable(folder, BRONZE, partition_by_date("event_time"))
    first_table, second_table = (
        (unpartitioned, partitioned) if flat_first else (partitioned, unpartitioned)
    )
    first_table.append(ticks(spark, 1), Commit("job", 0))
    with pytest.raises(ValueError, match="is partitioned by"):
        second_table.append(ticks(spark, 2), Commit("job", 1))
    assert collect_rows(first_table.read()) == [tick(1)]


def test_compaction_aborts_when_output_differs_from_source(spark, folder, monkeypatch):
    table = AppendTable(folder, BRONZE)
    table.append(ticks(spark, 1, 2), Commit("job"))
    original_write = compaction.Folder.write_parquet

    def write_wrong_prices(target, df, *partition_cols, **options):
        original_write(
            target, df.withColumn("price", lit(2.0)), *partition_cols, **options
        )

    monkeypatch.setattr(compaction.Folder, "write_parquet", write_wrong_prices)
    with pytest.raises(CompactionError):
        CompactedTicks(table).compact()
    assert_same_rows(
        CompactedTicks(table).read().drop("event_date"), [tick(1), tick(2)]
    )


def test_rebuild_validates_input_schema_and_overwrites_output(spark, folder):
    bronze_df = ticks(spark, 1, 1, MINUTES_PER_DAY)
    with pytest.raises(
        ValueError, match="price: expected double, found string.*volume.*no such column"
    ):
        rebuild_silver(bronze_df.withColumn("price", lit("1")).drop("volume"), folder)
    rebuild_silver(bronze_df, folder)
    silver = rebuild_silver(bronze_df, folder)
    assert_same_rows(
        silver.read().select("event_date", "copies"),
        [(at().date(), 2), (at(MINUTES_PER_DAY).date(), 1)],
    )
    assert (Path(silver.current_paths()[0]) / "event_date=2024-01-02").is_dir()


def test_delta_append_passes_commit_as_transaction_options(spark, folder, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda _, *args, **options: calls.append((*args, options)),
    )
    table = DeltaTable(folder, BRONZE)
    table.append(ticks(spark, 1), Commit("job", 7))
    table.replace(ticks(spark, 1))
    assert calls == [
        (folder.path, "delta", "append", {"txnAppId": "job", "txnVersion": 7}),
        (folder.path, "delta", "overwrite", {"overwriteSchema": True}),
    ]
