"""Tests for the purge and retention jobs, including retries after partial failures."""

from pathlib import Path

import pytest

from tests.support import NAN, assert_same_rows, at, create_df, tick
from tickstrata.jobs.purge import purge, get_purge_outcomes
from tickstrata.jobs.repair import import_gold
from tickstrata.jobs.retention import TieredTicks
from tickstrata.operators.aggregate import window_stats
from tickstrata.schemas import SILVER
from tickstrata.sources.layouts import partition_by_date
from tickstrata.sources.tables import AppendTable, VersionedTable

MINUTES_PER_DAY = 1440


def test_purge_recovers_from_failure_and_is_idempotent(spark, folder, monkeypatch):
    silver = VersionedTable(folder / "silver", SILVER, partition_by_date("event_time"))
    silver.replace(
        create_df(
            spark, [tick(0, 2), tick(0.5, NAN), tick(5), tick(MINUTES_PER_DAY)], SILVER
        )
    )
    gold = import_gold(window_stats(silver.read()), folder / "gold", "built")
    quarantine = AppendTable(folder / "purged", SILVER)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(silver, "replace", lambda *_, **__: 1 / 0)
        purge(silver, gold, quarantine)
    purge(silver, gold, quarantine)
    paths_before_rerun = set(Path(folder.path).rglob("*"))
    purge(silver, gold, quarantine)
    assert set(Path(folder.path).rglob("*")) == paths_before_rerun
    assert_same_rows(silver.read(), [tick(0, 2), tick(5)])
    assert_same_rows(
        get_purge_outcomes(gold.read(), quarantine.read()).drop("topic"),
        [
            (at(0), "recomputed", 1, 2, 1),
            (at(5), "kept", 0, 1, 1),
            (at(MINUTES_PER_DAY), "deleted", 1, None, None),
        ],
    )


def test_retention_counts_each_tick_once_and_deletes_expired_files(
    spark, folder, monkeypatch
):
    store = TieredTicks(folder)

    def run_retention(day, *ticks):
        store.run(at(day * MINUTES_PER_DAY).date(), create_df(spark, ticks, SILVER))

    run_retention(0, tick(0, 2), tick(900 * MINUTES_PER_DAY))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.ticks, "replace", lambda *_: 1 / 0)
        run_retention(2, tick(1, 4), tick(MINUTES_PER_DAY))
    with pytest.raises(ValueError, match="2024-01-03 stopped midway"):
        run_retention(3)
    for _ in range(2):
        run_retention(2, tick(1, 4), tick(MINUTES_PER_DAY))
    run_retention(3, tick(2, 9))
    assert_same_rows(
        store.series().drop("topic"),
        [
            (at(0), "summary", 3, 5, 2, 9, 3),
            (at(MINUTES_PER_DAY), "summary", 1, 1, 1, 1, 1),
            (at(900 * MINUTES_PER_DAY), "raw", 1, 1, 1, 1, 1),
        ],
    )
    remaining_partitions = {
        path.parent.name for path in Path(store.ticks.folder.path).rglob("*.parquet")
    }
    assert remaining_partitions == {f"event_date={at(900 * MINUTES_PER_DAY).date()}"}
