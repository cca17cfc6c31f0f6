"""Tests that each built-in query with reference SQL returns the same rows as that SQL."""

import pytest

from tests.support import assert_matches_sql
from tickstrata.cli import QUERIES
from tickstrata.operators import bursts
from tickstrata.plans import (
    bronze_sql,
    gold_sql,
    history_sql,
    monitors_sql,
    silver_sql,
    ticks_sql,
    windows_sql,
)

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        bronze_sql,
        silver_sql,
        gold_sql,
        history_sql,
        monitors_sql,
        ticks_sql,
        windows_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
SKEW_AWARE_QUERIES = (
    "time_weighted_price",
    "volume_bars",
    "order_flow_imbalance",
    "asof_benchmark_price",
    "replay_time_slices",
)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), REFERENCE_SQL[name], sample_dir
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
    )


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_matches_sql_when_windows_are_split_for_skew(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(bursts, "piece_count", lambda _: 512)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
