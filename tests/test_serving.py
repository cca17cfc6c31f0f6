"""Tests for serving gold data to the dashboard, plus end-to-end CLI tests."""

import gzip
import json
from datetime import date

import pytest

from tests.support import assert_same_rows, at, create_df, collect_rows, run_sql, tick
from tickstrata.cli import build_parser, main
from tickstrata.jobs.history import CandleStore
from tickstrata.jobs.repair import publish_daily_changes
from tickstrata.operators import serve
from tickstrata.operators.aggregate import gold_as_of, window_stats
from tickstrata.plans import gold, history_sql
from tickstrata.schemas import BRONZE, FEED_GOLD, FEED_TICK
from tickstrata.sources.datasets import read_gold, read_stored_table
from tickstrata.sources.storage import Folder


@pytest.mark.parametrize(
    "query", [gold.dashboard_series, gold.dashboard_latest_windows]
)
def test_dashboard_rows_are_sorted(spark, awkward_dir, query):
    keys = [
        (topic.encode(), start)
        for topic, start, *_ in collect_rows(query(spark, awkward_dir))
    ]
    assert keys and keys == sorted(keys)


@pytest.mark.parametrize("name", ["missing", ""])
def test_missing_or_empty_table_returns_no_rows(spark, tmp_path, name):
    result = serve.latest(read_gold(spark, str(tmp_path / name)))
    assert (tuple(result.columns), result.collect()) == (serve.SERVED_COLUMNS, [])


def test_corrupt_table_raises(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("made up for the test, and not Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_gold(spark, str(tmp_path)).collect()


def test_window_struct_is_flattened_to_start_time(spark, folder):
    (folder / "gold").write_parquet(
        window_stats(create_df(spark, [tick(7.5, 3, volume=2), tick(1)], BRONZE))
    )
    series = read_gold(spark, (folder / "gold").path)
    assert collect_rows(serve.price_series(series)) == [
        ("a", at(1), 1),
        ("a", at(7), 3),
    ]
    assert collect_rows(serve.volume_series(series)) == [
        ("a", at(1), 1),
        ("a", at(7), 2),
    ]


def test_single_feed_does_not_require_topic_column(spark, folder):
    (folder / "gold").write_parquet(
        window_stats(
            create_df(spark, [tick(1), tick(1, 3, topic="b")], BRONZE), keys=()
        )
    )
    assert collect_rows(serve.latest(read_gold(spark, (folder / "gold").path))) == [
        ("", at(1), 1, 2, 2)
    ]


def test_gold_can_be_read_as_of_an_earlier_date(spark, folder):
    bronze = create_df(
        spark, [tick(0), tick(0, arrives=1440), tick(0, 5, arrives=2880)], BRONZE
    )
    changes = publish_daily_changes(bronze, folder).read()
    snapshots = [
        collect_rows(gold_as_of(changes, day))
        for day in (date(2023, 12, 31), date(2024, 1, 2), date(2024, 1, 3))
    ]
    assert snapshots == [[], [("a", at(0), 1, 1, 1)], [("a", at(0), 2, 3, 2)]]


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str) -> tuple[int, str]:
        return (
            main(command.replace("~", str(tmp_path)).split(), spark),
            capsys.readouterr().out,
        )

    return run_command


def test_csv_to_dashboard_end_to_end(spark, tmp_path, run):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "Open time,Close,Volume\n1704067200000,100,2\n1704067259000001,130,0\n"
    )
    (tmp_path / "csv" / "b.csv.gz").write_bytes(
        gzip.compress(b"volume,price,time\n5,200,2024-01-01 00:01\n")
    )
    (tmp_path / "csv" / "c.csv").write_text("a,b\n")
    backfill_result = run(
        "backfill --files ~/csv --topic a --messages ~/inbox --quarantine ~/bad"
    )
    assert backfill_result == (0, "Sent 3 messages and skipped 1 files\n")
    stream_command = (
        "stream --base ~/lake --messages ~/inbox --drain --keep-dead-letters --delay 5m"
    )
    run(stream_command)
    assert run("replay-dead-letters --base ~/lake") == (
        0,
        "0 messages stay quarantined\n",
    )
    run(f"{stream_command} --layers silver")
    assert run("audit --base ~/lake")[0] == 1
    run(f"{stream_command} --layers gold")
    assert run("audit --base ~/lake")[0] == 0
    run("serve latest --gold ~/lake/gold --output ~/served")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/served"),
        [("a", at(0), 1, 115, 2), ("a", at(1), 2, 200, 5)],
    )
    run("watch sessions --base ~/lake --drain")
    run("compact --base ~/lake")
    run("rebuild-silver --base ~/lake --target ~/rebuilt")
    assert spark.read.parquet(f"{tmp_path}/rebuilt/v*").count() == 3
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/lake/sessions/v*").select("tick_count")
    ) == [(3,)]
    assert run("publish --base ~/lake --messages ~/outbox") == (0, "Sent 3 messages\n")


def test_json_lines_reach_gold_and_late_ticks_can_be_reprocessed(spark, tmp_path, run):
    def ingest_file(file_name, *ticks):
        lines = [
            json.dumps(dict(zip(("timestamp", "price", "volume"), tick)))
            for tick in ticks
        ]
        (tmp_path / "inbox" / file_name).write_text("\n".join([*lines, "not json"]))
        run(
            "stream --base ~/lake --messages ~/inbox --text-topic a --drain --keep-late-ticks"
        )
        return read_gold(spark, f"{tmp_path}/lake/gold").drop("topic")

    (tmp_path / "inbox").mkdir()
    duplicates = [(1704067200000, 100, 2)] * 2
    reformatted = ("2024-01-01 00:00:00", 100, 2)
    invalid = [("1704067201", 0, 1), ("1704067202", 50, -1), ("1704067203", "1.5", 1)]
    ingest_file(
        "1.json",
        *duplicates,
        reformatted,
        ("1704067259", 130, 0),
        *invalid,
        ("2024-01-01 01:00", 200, 5),
    )
    assert_same_rows(
        ingest_file("2.json", ("1704067230", 150, 1)),
        [(at(0), 110, 4), (at(60), 200, 5)],
    )
    for _ in range(2):
        run("admit-late-ticks --base ~/lake")
    assert_same_rows(ingest_file("3.json"), [(at(0), 120, 5), (at(60), 200, 5)])
    assert "v0000000001" in run("superseded --table ~/lake/gold --keep 0")[1]


@pytest.mark.parametrize(
    "command",
    [
        "stream --base ~/lake --messages ~/inbox --drain",
        "watch latest --base ~/lake --drain",
        "publish --base ~/lake --messages ~/outbox",
        "merge-history --files ~/csv --topic a --base ~/lake",
        "replay-dead-letters --base ~/lake",
        "admit-late-ticks --base ~/lake",
        "load-backlog --base ~/lake --messages ~/csv",
        "compact --base ~/lake",
        "rebuild-silver --base ~/lake --target ~/rebuilt",
        "rebuild-feed --table ~/csv --target ~/lake",
        "retain --base ~/lake --target ~/tiers --day 2024-01-01",
        "audit --base ~/lake",
    ],
)
def test_delta_table_is_not_treated_as_parquet(tmp_path, run, command):
    for name in ("csv", "lake/bronze/_delta_log", "lake/silver/_delta_log"):
        (tmp_path / name).mkdir(parents=True)
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="in Delta format"):
        run(command)
    assert set(tmp_path.rglob("*")) == paths_before


def test_cli_flags_override_reader_settings_from_environment(monkeypatch):
    for name, value in dict(
        STARTING_OFFSETS="latest", FAIL_ON_DATA_LOSS="on", MAX_OFFSETS_PER_TRIGGER="9"
    ).items():
        monkeypatch.setenv(f"KAFKA_{name}", value)
    override_flags = ["--no-fail-on-data-loss", "--max-per-trigger=2"]
    for flags, expected in [
        ([], ("latest", True, 9)),
        (override_flags, ("latest", False, 2)),
    ]:
        args = build_parser().parse_args(["stream", "--base=lake", *flags])
        assert (
            args.starting_offsets,
            args.fail_on_data_loss,
            args.max_per_trigger,
        ) == expected


def test_single_feed_is_rebuilt_from_bronze_or_its_own_silver(spark, folder, run):
    rows = [tick(0, arrives=2), tick(0, arrives=1), tick(0.5, 4), tick(1, -1)]
    (folder / "bronze").write_parquet(
        create_df(spark, [row[1:] for row in rows], FEED_TICK)
    )
    for source in ("bronze", "feed/silver"):
        run(f"rebuild-feed --table ~/{source} --target ~/feed")
        assert_same_rows(
            read_stored_table(folder / "feed/silver", FEED_TICK),
            [rows[1][1:], rows[2][1:]],
        )
        assert collect_rows(read_stored_table(folder / "feed/gold", FEED_GOLD)) == [
            ({"start": at(0), "end": at(1)}, 2.5, 2)
        ]


def test_history_commands(spark, tmp_path, run, awkward_dir):
    run(f"load-history --data-dir {awkward_dir} --target ~/past")
    expected = run_sql(history_sql.HISTORY_TO_GOLD, awkward_dir).drop_columns(
        "window_end"
    )
    assert_same_rows(read_gold(spark, f"{tmp_path}/past/gold"), expected)
    run(f"merge-history --data-dir {awkward_dir} --base ~/lake")
    run("stream --base ~/lake --layers gold --drain")
    assert_same_rows(read_gold(spark, f"{tmp_path}/lake/gold"), expected)
    run(
        f"fill-gold --data-dir {awkward_dir} --gold {awkward_dir}/gold_windows.parquet --target ~/filled"
    )
    expected_filled = run_sql(
        history_sql.GOLD_FILL_FROM_HISTORY, awkward_dir
    ).drop_columns("origin")
    assert_same_rows(read_gold(spark, f"{tmp_path}/filled"), expected_filled)
    run(f"load-candles --data-dir {awkward_dir} --target ~/candles")
    assert (
        len(CandleStore(Folder(spark, f"{tmp_path}/candles")).candles.versions()) == 1
    )
    assert (
        "missing_minutes"
        in run(f"query feed_gaps --data-dir {awkward_dir} --show 1")[1]
    )
