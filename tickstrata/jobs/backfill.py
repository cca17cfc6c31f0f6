"""Backfill job that reads a folder of historical CSV files and publishes their rows as tick messages."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from tickstrata.operators import history
from tickstrata.operators.ingest import encode_ticks
from tickstrata.operators.shaping import join_lookup
from tickstrata.schemas import PREFERRED_NAMES
from tickstrata.sources.csv_files import FetchedFiles, LineFiles
from tickstrata.sources.kafka import KafkaSink
from tickstrata.sources.messages import MessageFolder
from tickstrata.sources.storage import Folder, materialize
from tickstrata.sources.tables import VersionedTable

log = logging.getLogger(__name__)

Sink = KafkaSink | MessageFolder

_MAX_LOGGED_FILES = 5


class UnusableFileError(ValueError):
    """Raised by a strict backfill when a file is empty, corrupt or missing a required tick column."""


class BackfillResult(NamedTuple):
    """The number of messages sent and a DataFrame with one row per rejected file."""

    sent: int
    rejected_files: DataFrame


def report_rejected_files(rejected_files: DataFrame, quarantine: Folder) -> DataFrame:
    """Write the rejected-file report, log a warning if it is not empty, and return the stored report."""
    table = VersionedTable(quarantine, rejected_files.schema)
    table.replace(rejected_files)
    report = table.read()
    if sample_rows := report.take(_MAX_LOGGED_FILES):
        sample_dicts = [row.asDict() for row in sample_rows]
        log.warning(
            "Skipped history files such as %s; %s lists them all",
            sample_dicts,
            quarantine.path,
        )
    return report


def read_history_folder(
    files: LineFiles | FetchedFiles, manifest: DataFrame, quarantine: Folder
) -> tuple[DataFrame, DataFrame]:
    """Parse each file in the manifest using its own header; return publishable ticks and rejected files.

    Ticks retain the manifest's metadata columns. Empty, corrupt or unmappable files produce no ticks
    and are recorded in ``quarantine`` with the rejection ``reason`` and the ``missing`` columns.
    """
    metadata_columns = [
        name for name in manifest.columns if name not in PREFERRED_NAMES.names
    ]
    reason = (
        when(col("damaged"), "damaged")
        .when(isnull("header"), "empty")
        .when(~history.is_mapped(), "unmappable")
    )
    mapped_headers = history.map_columns(
        manifest.join(files.headers(), "stored_name", "left")
    )
    column_mappings = materialize(
        mapped_headers.select(
            *metadata_columns,
            *history.MAPPED_INDEXES,
            reason.alias("reason"),
            "missing",
        ),
        "layouts",
    )
    rejected_files = column_mappings.filter(isnotnull("reason")).select(
        *metadata_columns, "reason", "missing"
    )
    records = join_lookup(
        files.records(),
        column_mappings.filter(isnull("reason")),
        ["stored_name"],
        ["fields"],
    )
    ticks = history.coerce_ticks(records).filter(history.is_publishable())
    ticks = ticks.select(*metadata_columns, "ts_text", "price", "volume")
    return ticks, report_rejected_files(rejected_files, quarantine)


def publish_ticks(ticks: DataFrame, sink: Sink) -> int:
    """Publish each tick as an unkeyed JSON message and return the number sent."""
    sent_count = sink.send(encode_ticks(ticks))
    log.info("Sent %d messages", sent_count)
    return sent_count


def backfill(
    files: LineFiles | FetchedFiles,
    manifest: DataFrame,
    sink: Sink,
    quarantine: Folder,
    strict: bool = False,
) -> BackfillResult:
    """Publish every historical row that has a numeric price and volume.

    With ``strict``, any rejected file fails the job before anything is sent. Rows are sent in
    parallel and arrive out of order, so a running silver job would drop many as late. Use
    ``publish_slices`` for a consumer that preserves slice order, or ``jobs.history`` to load the layers directly.
    """
    ticks, rejected_files = read_history_folder(files, manifest, quarantine)
    if strict and (file := rejected_files.first()):
        raise UnusableFileError(
            f"{file.stored_name} is {file.reason}; columns not found: {file.missing}"
        )
    return BackfillResult(publish_ticks(ticks, sink), rejected_files)


def publish_slices(
    ticks: DataFrame, sink: MessageFolder, slice_rows: int = history.REPLAY_SLICE_ROWS
) -> int:
    """Write historical ticks as messages with a ``slice_no`` that defines the replay order.

    Each file holds a contiguous range of slices, so filtering on ``slice_no`` skips unrelated files.
    """
    slices = history.assign_replay_slices(ticks, slice_rows)
    return publish_ticks(slices.orderBy("slice_no", "topic", "seq_no"), sink)
