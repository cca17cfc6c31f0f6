"""Queries that validate historical CSV data, publish it, and load it into the medallion layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tickstrata.jobs import backfill
from tickstrata.jobs import history as loads
from tickstrata.jobs.repair import import_gold
from tickstrata.operators import history, quality
from tickstrata.operators.aggregate import with_window_bounds
from tickstrata.operators.ingest import parse_ticks, with_event_time
from tickstrata.plans.inputs import read_valid_windows, read_windows
from tickstrata.schemas import LONG
from tickstrata.sources.csv_files import FetchedFiles, LineFiles
from tickstrata.sources.datasets import read_history, read_input
from tickstrata.sources.landing import land_downloads, land_lines
from tickstrata.sources.layouts import Grid
from tickstrata.sources.messages import MessageFolder
from tickstrata.sources.storage import work_folder
from tickstrata.streaming.replay import assign_time_slices


def history_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's time, price and volume column mapping, and list any missing columns."""
    mapping_cols = (
        f"{field}_{suffix}"
        for field in ("time", "price", "volume")
        for suffix in ("name", "index")
    )
    return history.infer_file_layouts(*read_history(spark, data_dir)).select(
        "file_id", *mapping_cols, "missing"
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history CSV files, publish their rows, and return the parsed messages."""
    work_dir = work_folder(spark, "history_backfill")
    manifest = land_lines(*read_history(spark, data_dir), work_dir / "files")
    outbox = MessageFolder(work_dir / "messages", file_id=LONG)
    backfill.backfill(
        LineFiles(work_dir / "files"), manifest, outbox, work_dir / "rejected_files"
    )
    return parse_ticks(outbox.read()).select(
        "file_id", "topic", "ts_text", "price", "volume"
    )


def _read_downloads(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[DataFrame, DataFrame]:
    work_dir = work_folder(spark, label)
    manifest = land_downloads(
        read_input(spark, data_dir, "history_downloads"), work_dir / "files"
    )
    return backfill.read_history_folder(
        FetchedFiles(work_dir / "files"), manifest, work_dir / "rejected_files"
    )


def history_read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloaded files, quarantine invalid ones, and return the rows from the valid files."""
    ticks, _ = _read_downloads(spark, data_dir, "history_read_downloads")
    return ticks.select("download_id", "topic", "ts_text", "price", "volume")


def history_rejected_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files quarantined as empty, corrupt or unmappable, so they can be downloaded again."""
    _, rejected = _read_downloads(spark, data_dir, "history_rejected_downloads")
    return rejected.select("download_id", "topic", "file_name", "reason", "missing")


def backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a backfill publishes and skips for each file."""
    return history.count_backfill_rows(*read_history(spark, data_dir))


def replay_time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish history in time-ordered slices and return the parsed messages."""
    lineage_cols = ("file_id", "line_no")
    sequence_cols = ("seq_no", "slice_no")
    outbox = MessageFolder(
        work_folder(spark, "replay_time_slices"),
        **dict.fromkeys(lineage_cols + sequence_cols, LONG),
    )
    backfill.publish_slices(
        history.parse_history_ticks(*read_history(spark, data_dir)), outbox
    )
    ticks = with_event_time(parse_ticks(outbox.read()))
    return ticks.select(
        *lineage_cols, "topic", "event_time", "price", "volume", *sequence_cols
    )


def history_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load all history through bronze and silver and return the gold windows."""
    work_dir = work_folder(spark, "history_to_gold")
    ticks = loads.extract_history_ticks(
        *read_history(spark, data_dir), work_dir / "rejected_files"
    )
    return with_window_bounds(loads.load_history(ticks, work_dir).read())


def gold_fill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in a copy of the gold table with historical candles and return the result."""
    stored = read_windows(spark, data_dir)
    target_dir = work_folder(spark, "gold_fill_from_history")
    gold = import_gold(stored, target_dir, origin="stored", grid=Grid.sized_for(stored))
    loads.fill_gold_gaps(*read_history(spark, data_dir), gold)
    return gold.read()


def history_merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads, each given all files delivered so far, and return the merged candles."""
    files, lines = read_history(spark, data_dir)
    grid = Grid.sized_for(files, [loads.CANDLE_GRID.span])
    store = loads.CandleStore(work_folder(spark, "history_merge_revisions"), grid)
    run_no = assign_time_slices(files, "delivered_at", 3)
    for delivered_files in (
        files.filter(run_no <= 0),
        files.filter(run_no <= 1),
        files,
    ):
        store.load(delivered_files, lines)
    return store.candles.read().drop("delivered_at")


def candle_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail validation and return one row per rule violation."""
    quarantine_dir = work_folder(spark, "candle_validation")
    invalid_lines = loads.quarantine_bad_lines(
        *read_history(spark, data_dir), quarantine_dir
    )
    return invalid_lines.select(
        "file_id", "line_no", explode("rules").alias("rule_name")
    )


def candle_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample historical minute candles into hourly and daily candles."""
    return history.resample_candles(*read_history(spark, data_dir))


def history_live_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold windows from the live feed with historical candles, per day."""
    candles = history.build_history_candles(*read_history(spark, data_dir))
    return quality.reconcile_with_history(read_valid_windows(spark, data_dir), candles)


def history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges missing from both gold and delivered history, to request from the vendor."""
    candles = history.build_history_candles(*read_history(spark, data_dir))
    return quality.find_unfilled_gaps(read_windows(spark, data_dir), candles)
