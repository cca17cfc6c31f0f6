"""Tests for CSV history ingestion and idempotent loads. The corrupt files are synthetic."""

import csv
import gzip
import io
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, timestamp_seconds

from tests.support import (
    NAN,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    write_data_dir,
)
from tickstrata import schemas
from tickstrata.jobs import backfill
from tickstrata.jobs import history as loads
from tickstrata.jobs.repair import import_gold
from tickstrata.operators import clean, history
from tickstrata.operators.aggregate import with_window_bounds
from tickstrata.operators.ingest import validate_messages, parse_ticks
from tickstrata.plans.history import history_read_downloads, history_rejected_downloads
from tickstrata.session import configured
from tickstrata.sources import csv_files
from tickstrata.sources.csv_files import FetchedFiles, LineFiles
from tickstrata.sources.datasets import input_path, read_history
from tickstrata.sources.landing import build_folder_manifest, land_downloads, land_lines
from tickstrata.sources.messages import MessageFolder
from tickstrata.sources.tables import AppendTable, VersionedTable

HEADER = "time,close,volume"


def deliveries(spark, *texts, name="x.csv"):
    files = [
        (file_id, "a", name, at(file_id), None, None, None)
        for file_id in range(len(texts))
    ]
    lines = [
        (file_id, *line)
        for file_id, text in enumerate(texts)
        for line in enumerate(text.splitlines())
    ]
    return create_df(spark, files, schemas.HISTORY_FILE), create_df(
        spark, lines, schemas.HISTORY_LINE
    )


def candles(price, *minutes):
    return "\n".join(
        [HEADER, *(f"{at(minute):%Y-%m-%d %H:%M},{price},1" for minute in minutes)]
    )


def test_columns_resolve_by_preferred_name_then_alias(spark):
    cases = {
        "Open time,Open,High,Low,Close,Volume": (1, 5, 6, ""),
        "timestamp,Close,price,volume": (1, 3, 4, ""),
        "Timestamp,open_time,Price,CLOSE,base_volume,BaseVolume": (2, 4, 6, ""),
        'time,Close,"close",Volume': (1, 3, 4, ""),
        "time, close,qty": (1, None, None, "price,volume"),
        "": (None, None, None, "timestamp,price,volume"),
    }
    layouts = history.infer_file_layouts(*deliveries(spark, *cases)).orderBy("file_id")
    assert collect_rows(layouts.select(*history.MAPPED_INDEXES, "missing")) == list(
        cases.values()
    )


def reference_read_download(download: dict) -> list[tuple]:
    data = download["file_bytes"] or b""
    if (
        download["file_name"].lower().endswith(".gz")
        or "gzip" in (download["content_type"] or "").lower()
    ):
        try:
            data = gzip.decompress(data)
        except (EOFError, OSError, zlib.error):
            return []
    header, *records = list(
        csv.reader(io.StringIO(data.decode(errors="replace"), newline=""))
    ) or [[]]
    exact, lowercase = (
        {normalize(name): i for i, name in enumerate(header)}
        for normalize in (str, str.lower)
    )
    indexes = [
        exact.get(
            field,
            next((lowercase[alias] for alias in aliases if alias in lowercase), None),
        )
        for field, aliases in history.COLUMN_ALIASES.items()
    ]
    projected = (
        [dict(enumerate(record)).get(i) for i in indexes] for record in records
    )
    number_pattern = re.compile(
        r" *(NaN|[+-]?(Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)) *"
    )
    return [
        (
            download["download_id"],
            download["topic"],
            ts_text,
            float(price),
            float(volume),
        )
        for ts_text, price, volume in projected
        if None not in indexes
        and number_pattern.fullmatch(price or "")
        and number_pattern.fullmatch(volume or "")
    ]


def test_read_downloads_matches_python_reference(spark, sample_dir):
    downloads = pq.read_table(input_path(sample_dir, "history_downloads")).to_pylist()
    expected = [
        row for download in downloads for row in reference_read_download(download)
    ]
    assert_same_rows(history_read_downloads(spark, sample_dir), expected, tolerance=0)


def test_every_download_is_parsed_or_rejected(spark, tmp_path):
    contents = (candles(1, 0).encode(), b"time,close\n0,1", None)
    downloads = [
        (download_id, "a", "x.csv", None, content)
        for download_id, content in enumerate(contents)
    ]
    data_dir = write_data_dir(tmp_path, history_downloads=downloads)
    assert collect_rows(history_read_downloads(spark, data_dir)) == [
        (0, "a", "2024-01-01 00:00", 1, 1)
    ]
    assert_same_rows(
        history_rejected_downloads(spark, data_dir),
        [
            (1, "a", "x.csv", "unmappable", "volume"),
            (2, "a", "x.csv", "empty", "timestamp,price,volume"),
        ],
    )


def test_bad_downloads_are_quarantined_with_a_reason(spark, folder):
    readable_csv = b'close,volume,time\r\n1,NaN,"two\nlines, \xff"\r\n\r\n2,3\r\n4,5,""\r\nx,1,t\r\n6,7,"open'
    compressed = gzip.compress(candles(1, *range(5000)).encode())
    files = [
        ("plain.csv", None, readable_csv),
        (
            "plain.csv",
            "application/x-GZIP",
            gzip.compress(readable_csv[:30]) + gzip.compress(readable_csv[30:]),
        ),
        ("cut.GZ", None, compressed[:-4]),
        ("not-packed.gz", None, readable_csv),
        ("null.csv", None, None),
        ("empty.gz", None, b""),
        ("other.csv", None, b"time,open,volume\n1,1,1"),
    ]
    landing = folder / "landing zone é"
    downloads = create_df(
        spark,
        [(n, "a", *file) for n, file in enumerate(files)],
        schemas.HISTORY_DOWNLOAD,
    )
    manifest = land_downloads(downloads, landing)
    ticks, rejected = backfill.read_history_folder(
        FetchedFiles(landing), manifest, folder / "quarantine"
    )
    expected = [
        ("two\nlines, �", 1.0, NAN),
        (None, 2.0, 3.0),
        ("", 4.0, 5.0),
        ("open", 6.0, 7.0),
    ]
    actual = ticks.select("download_id", "ts_text", "price", "volume")
    assert_same_rows(
        actual, [(download_id, *row) for download_id in (0, 1) for row in expected]
    )
    assert_same_rows(
        rejected.select("download_id", "reason"),
        [(2, "damaged"), (3, "damaged"), (4, "empty"), (5, "empty"), (6, "unmappable")],
    )


@pytest.mark.parametrize("block_chars", [3, 2**20])
def test_only_unquoted_line_feeds_terminate_records(
    spark, tmp_path, monkeypatch, block_chars
):
    monkeypatch.setattr(csv_files, "_BLOCK_CHARS", block_chars)
    content = b'note,time,close,volume\r\na\rb,1,2,3\nx"y,4,5,6,z\r0,9,8,7\n"""\n0,9,8,7\n","t\r\n",1,1\r\n,5,5,5\r'
    data_dir = write_data_dir(
        tmp_path, history_downloads=[(0, "a", "x.csv", None, content)]
    )
    actual = history_read_downloads(spark, data_dir).select(
        "ts_text", "price", "volume"
    )
    assert_same_rows(actual, [("1", 2, 3), ("4", 5, 6), ("t\r\n", 1, 1)])


@pytest.mark.parametrize("reader", [LineFiles, FetchedFiles])
def test_numeric_header_is_dropped_by_position(folder, tmp_path, reader):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(
        'time,1,2\ntime,1,2\n #\\\x00 ,3,4\n"x,""",5,6'
    )
    (tmp_path / "files" / "empty.csv").touch()
    manifest = build_folder_manifest(
        folder / "files", "a", price_col="1", volume_col="2"
    )
    ticks, rejected = backfill.read_history_folder(
        reader(folder / "files"), manifest, folder / "quarantine"
    )
    assert_same_rows(
        ticks.select("ts_text", "price", "volume"),
        [("time", 1, 2), (" #\\\x00 ", 3, 4), ('x,"', 5, 6)],
    )
    assert collect_rows(rejected.select("stored_name", "reason")) == [
        ("empty.csv", "empty")
    ]


def test_retried_tasks_land_each_file_exactly_once(spark, folder):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")
            yield batch

    rows = [
        (download_id, "a", "x.csv", None, candles(1, download_id).encode())
        for download_id in range(10)
    ]
    downloads = create_df(spark, rows, schemas.HISTORY_DOWNLOAD).coalesce(2)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        manifest = land_downloads(
            downloads.mapInArrow(fail_on_first_attempt, downloads.schema),
            folder / "files",
        )
    ticks, _ = backfill.read_history_folder(
        FetchedFiles(folder / "files"), manifest, folder / "quarantine"
    )
    assert_same_rows(ticks.select("download_id"), zip(range(10)))


def test_backfill_reports_sent_count_and_rejected_files(spark, folder, caplog):
    files, lines = deliveries(
        spark, candles(1, *range(25)), "time,open,qty\n1,1,1", name="x.csv.gz"
    )
    manifest = land_lines(files, lines, folder / "files", lines_per_file=10)
    landed_paths = sorted(Path(folder.path, "files").glob("0_*.csv.gz"))
    assert [
        gzip.decompress(path.read_bytes()).decode().split("\n")[0]
        for path in landed_paths
    ] == [HEADER] * 3
    sink = MessageFolder(folder / "messages")
    result = backfill.backfill(
        LineFiles(folder / "files"), manifest, sink, folder / "quarantine"
    )
    assert result.sent == sink.read().count() == 25
    assert collect_rows(result.rejected_files.select("file_id", "missing")) == [
        (1, "price,volume")
    ]
    assert "price,volume" in caplog.text
    with pytest.raises(backfill.UnusableFileError, match="not found: price,volume"):
        backfill.backfill(
            LineFiles(folder / "files"),
            manifest,
            sink,
            folder / "quarantine",
            strict=True,
        )
    assert sink.read().count() == 25


@pytest.mark.parametrize("reader", [LineFiles, FetchedFiles])
def test_csv_folder_is_read_with_preferred_column_names(
    spark, folder, tmp_path, reader
):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "big file+1%é.csv").write_text(
        "time,last,volume\n" + "7,2,3\n" * 2000
    )
    (tmp_path / "files" / "small.csv").write_text("Volume,close,time\n4,5,6")
    manifest = build_folder_manifest(folder / "files", "a", price_col="last")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        ticks, rejected = backfill.read_history_folder(
            reader(folder / "files"), manifest, folder / "quarantine"
        )
        assert_same_rows(
            ticks.groupBy("ts_text", "price", "volume").count(),
            [("7", 2, 3, 2000), ("6", 5, 4, 1)],
        )
    assert rejected.isEmpty()


def test_sliced_replay_produces_no_late_ticks(spark, folder, awkward_dir):
    ticks = history.parse_history_ticks(*read_history(spark, awkward_dir))
    sink = MessageFolder(folder, slice_no=schemas.LONG)
    assert backfill.publish_slices(ticks, sink, slice_rows=7) == ticks.count()
    consumed = validate_messages(sink.read()).withColumn(
        "ingest_ts", timestamp_seconds("slice_no")
    )
    assert clean.build_watermarked_ticks(consumed).filter(clean.is_late()).isEmpty()
    assert not parse_ticks(sink.read()).filter(col("slice_no") > 10).isEmpty()


def test_load_history_is_idempotent(spark, folder):
    inputs = deliveries(spark, candles(1, 0), candles(1, 0), candles(4, 0), "a,b\n1,2")
    for _ in range(2):
        gold = loads.load_history(
            loads.extract_history_ticks(*inputs, folder / "rejected"), folder
        )
        assert collect_rows(with_window_bounds(gold.read())) == [
            ("a", at(0), at(1), 2.5, 2)
        ]


def test_merge_into_silver_inserts_no_duplicates(spark, folder):
    silver = AppendTable(folder, schemas.SILVER)
    for text in (candles(1, 0, 0, 1), candles("1.0", 0, 1, 2), candles(1, 2)):
        loads.merge_into_silver(
            history.parse_history_ticks(*deliveries(spark, text)), silver
        )
    assert_same_rows(
        silver.read().select("event_time"), [(at(minute),) for minute in range(3)]
    )


def test_fill_gold_gaps_fills_only_interior_gaps(spark, folder):
    existing = create_df(
        spark, [("a", at(1), NAN, 1.0), ("a", at(4), 1.0, 1.0)], schemas.SERIES
    )
    gold = import_gold(existing, folder, "stored")
    for price in (7, 8):
        loads.fill_gold_gaps(*deliveries(spark, candles(price, 0, 1, 2, 5)), gold)
    expected = [(at(1), NAN, "stored"), (at(2), 7.0, "history"), (at(4), 1.0, "stored")]
    assert_same_rows(
        gold.read().select("window_start", "avg_price", "origin"), expected
    )


def test_candle_store_skips_loaded_files_and_resumes_interrupted_loads(
    spark, folder, monkeypatch
):
    files, lines = deliveries(spark, candles(1, 0, 1), candles(2, 0), candles(-3, 0))
    store = loads.CandleStore(folder)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "merge", lambda *_: 1 / 0)
        store.load(files.filter("file_id = 1"), lines)
    for _ in range(2):
        store.load(files, lines)
    assert_same_rows(
        store.candles.read().select("minute_start", "price", "versions"),
        [(at(0), 2, 2), (at(1), 1, 1)],
    )
    assert len(store.candles.versions()) == 2


def test_bad_lines_are_quarantined_with_raw_text(spark, folder):
    quarantined = loads.quarantine_bad_lines(
        *deliveries(spark, f"{HEADER}\n60,1,1\nsoon,1,1\n60,0,1,x"), folder
    )
    assert sorted(collect_rows(quarantined)) == [
        (0, 2, "soon,1,1", ["bad_time"]),
        (0, 3, "60,0,1,x", ["field_count", "bad_price", "time_order"]),
    ]
