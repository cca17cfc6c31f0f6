"""Small-file compaction for tick tables written by streaming appends."""

import json

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from tickstrata.functions.times import utc_date
from tickstrata.session import configured
from tickstrata.sources.layouts import partition_by_date
from tickstrata.sources.storage import UNSORTED_WRITES, Folder
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable

TARGET_FILE_BYTES = 128 * 2**20

_COVERAGE_FILE = "_covers.json"


class CompactionError(RuntimeError):
    """Raised when the compacted data does not match the source. The new version is not committed."""


class CompactedTicks:
    """A read-optimized view of a tick table: compacted event-date partitions plus uncompacted commits.

    The compacted copy is stored in a hidden subfolder, with metadata recording each writer's last
    compacted commit. One atomic rename commits both, so readers never see a mix of old and new files.
    The original commits are retained for running streams.
    """

    def __init__(self, table: AppendTable):
        self.table = table
        self._copy = VersionedTable(
            table.folder / "_compacted", table.columns, partition_by_date("event_time")
        )

    def read(self) -> DataFrame:
        """Return all rows in the table with an added ``event_date`` column."""
        versions = self._copy.versions()
        uncompacted_ticks = self.table.read(
            self._uncovered(self._label(versions)) if versions else None
        )
        ticks = uncompacted_ticks.union(
            self._copy.load(self._copy.current_paths(versions=versions))
        )
        return ticks.withColumn("event_date", utc_date("event_time"))

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite the date partitions affected by new commits, validating the output before committing.

        Changing the target file size rewrites all partitions. Otherwise, this is a no-op without new commits.
        """
        metadata = self._label(self._copy.versions())
        new_commits = self._uncovered(metadata)
        target_size_changed = (
            metadata.get("target_file_bytes", target_file_bytes) != target_file_bytes
        )
        if not (new_commits or target_size_changed):
            return
        uncompacted_ticks = self.table.read(new_commits)
        partitions = self._copy.partitions()
        if partitions and not target_size_changed:
            partitions &= self._copy.partitions_of(uncompacted_ticks)
        paths = self._copy.current_paths(partitions)
        source_metrics = Observation()
        ticks = uncompacted_ticks.union(self._copy.load(paths))
        last_commit_by_writer = metadata.get("covered", {}) | dict(sorted(new_commits))

        def validate_and_write_metadata(staging_folder: Folder) -> None:
            staged_metrics = (
                self._copy.load([staging_folder.path])
                .agg(*_checksum_aggregates(ticks))
                .first()
                .asDict()
            )
            if staged_metrics != source_metrics.get:
                raise CompactionError(
                    f"Expected {source_metrics.get} in {staging_folder.path}, but found {staged_metrics}"
                )
            (staging_folder / _COVERAGE_FILE).write_text(
                json.dumps(
                    {
                        "covered": last_commit_by_writer,
                        "target_file_bytes": target_file_bytes,
                    }
                )
            )

        if not (row_count := ticks.count()):
            return
        folders = [
            *(Folder(self.table.spark, path) for path in paths),
            *map(self.table.commit_folder, new_commits),
        ]
        rows_per_file = max(
            1, target_file_bytes * row_count // sum(folder.size() for folder in folders)
        )
        aqe_settings = {
            # Shuffle blocks take roughly twice the space of the same rows in Parquet.
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * target_file_bytes,
            # Dates never share a file, so coalescing would only give a task too many dates to write without sorting.
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        with configured(ticks.sparkSession, aqe_settings | UNSORTED_WRITES):
            observed_ticks = ticks.observe(source_metrics, *_checksum_aggregates(ticks))
            self._copy.replace(
                observed_ticks,
                partitions=partitions,
                check=validate_and_write_metadata,
                maxRecordsPerFile=rows_per_file,
            )

    def _label(self, versions: list[str]) -> dict:
        return (
            json.loads((self._copy.folder / versions[-1] / _COVERAGE_FILE).read_text())
            if versions
            else {}
        )

    def _uncovered(self, metadata: dict) -> list[Commit]:
        last_commit_by_writer = metadata.get("covered", {})
        return [
            commit
            for commit in self.table.commits()
            if commit.number > last_commit_by_writer.get(commit.writer, -1)
        ]


def read_ticks(table: AppendTable) -> DataFrame:
    """Read all rows of a layer as a batch DataFrame, using compacted files where available."""
    return (
        CompactedTicks(table).read().drop("event_date")
        if table.format == "parquet"
        else table.read()
    )


def _checksum_aggregates(df: DataFrame) -> list[Column]:
    """Return row count and checksum aggregates that are order-independent but sensitive to duplicates."""
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(28, 0)"))
    return [count("*").alias("row_count"), checksum.cast("string").alias("checksum")]
