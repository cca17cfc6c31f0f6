"""Parquet tables with atomic, idempotent writes that are safe to retry or interrupt.

Spark writes each change to a hidden staging folder, which is then renamed to publish it under its
commit name. Readers never see a partial write, and a commit that already exists is skipped.
This requires atomic folder renames (HDFS, ADLS Gen2, POSIX); elsewhere use ``sources.delta``.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from tickstrata.operators.shaping import anti_join_stored
from tickstrata.schemas import STRING, schema
from tickstrata.session import cached
from tickstrata.sources.layouts import Partitioning, require_layout, require_parquet
from tickstrata.sources.storage import Folder, OwnedFolder

# Identifies a folder written by Spark's built-in streaming file sink.
_SINK_LOG = "_spark_metadata"
# Every unpartitioned write produces exactly one file matching this glob, even if it has no rows.
_FIRST_FILE_GLOB = "part-00000-*-c000.*"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary, commit string"


class Commit(NamedTuple):
    """Identifies one write, for example by streaming query ID and batch ID."""

    writer: str
    number: int = 0

    @classmethod
    def fresh(cls, label: str) -> "Commit":
        """Create a commit with a unique writer ID."""
        return cls(f"{label}-{uuid.uuid4().hex}")

    @classmethod
    def parse(cls, name: str) -> "Commit":
        writer, _, number = name.rpartition("-")
        return cls(writer, int(number))

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:010d}"


def empty_dataframe(spark: SparkSession, columns: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in columns.fields
    )
    return spark.range(1).select(*null_columns).limit(0)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that reads files regardless of age.

    By default Spark skips files over a week older than the newest one, such as restored files.
    """
    return spark.readStream.option("maxFileAge", "36500d")


class _ParquetTable:
    format = "parquet"

    def __init__(
        self,
        folder: Folder,
        columns: StructType,
        partitioning: Partitioning | None = None,
    ):
        require_parquet(folder)
        self.spark = folder.spark
        self.folder = folder
        self.columns = columns
        self.partitioning = partitioning

    def create(self) -> None:
        """Create the table folder if it is missing, so readers can start before the writer."""
        self.folder.create()

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``: at most one per date, bucket or grid cell."""
        values_df = rows.select(self.partitioning.value.alias("value")).distinct()
        return {
            row[0] for row in values_df.select(col("value").cast("string")).collect()
        }

    @contextmanager
    def _publishing(
        self, rows: DataFrame, name: str, **options: object
    ) -> Iterator[OwnedFolder]:
        """Write rows to a staging folder, then publish it as ``name`` unless the block raises."""
        staging_folder = OwnedFolder(self.folder / "_staging", "write")
        rows = rows.select(*self.columns.names)
        partition_cols = []
        if self.partitioning:
            partition_cols = [self.partitioning.name]
            # Rebalance so that small partitions get one file each and large ones are split across tasks.
            rows = rows.withColumn(*partition_cols, self.partitioning.value).hint(
                "rebalance", *partition_cols
            )
        try:
            staging_folder.write_parquet(rows, *partition_cols, **options)
            yield staging_folder
            staging_folder.move_to(self.folder / name)
        except Exception:
            staging_folder.remove()
            raise


class AppendTable(_ParquetTable):
    """An append-only table with one ``commit=`` folder per write, readable as a stream."""

    def commits(self) -> list[Commit]:
        name_parts = (name.partition("=") for name in self.folder.names())
        return [
            Commit.parse(value) for column, _, value in name_parts if column == "commit"
        ]

    def commit_folder(self, commit: Commit) -> Folder:
        return self.folder / f"commit={commit}"

    def has(self, commit: Commit) -> bool:
        return self.commit_folder(commit).exists()

    def append(self, rows: DataFrame, commit: Commit) -> None:
        """Append rows, skipping the write if the commit already exists."""
        if (self.folder / _SINK_LOG).exists():
            raise ValueError(
                f"{self.folder.path} belongs to a file sink, whose readers would miss these rows"
            )
        if not self.has(commit):
            require_layout(self.folder, self.partitioning)
            with self._publishing(rows, f"commit={commit}"):
                pass

    def insert_missing(
        self, rows: DataFrame, key_cols: Sequence[str], commit: Commit
    ) -> None:
        """Deduplicate rows on ``key_cols`` and append those whose key is not in the table.

        For a partitioned table, the lookup is pruned to the partitions and event time range of ``rows``.
        """
        if self.partitioning:
            event_micros = unix_micros("event_time")
            partition_values = collect_set(self.partitioning.value.cast("string"))
            partitions, *bounds = rows.agg(
                partition_values, F.min(event_micros), F.max(event_micros)
            ).first()
            min_time, max_time = (
                timestamp_micros(lit(bound).cast("long")) for bound in bounds
            )
            existing_df = self.read_partitions(partitions).filter(
                col("event_time").between(min_time, max_time)
            )
        else:
            existing_df = self.read()
        self.append(
            anti_join_stored(
                rows.dropDuplicates(list(key_cols)), existing_df, key_cols
            ),
            commit,
        )

    def read(self, commits: Collection[Commit] | None = None) -> DataFrame:
        """Read the whole table, or only the given commits."""
        return self._scan(commits).select(*self.columns.names)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, identified by the values that ``partitions_of`` returns."""
        partition_filter = col(self.partitioning.name).cast("string").isin(*partitions)
        return self._scan().filter(partition_filter).select(*self.columns.names)

    def stream(self, **options: object) -> DataFrame:
        """Stream existing rows, then new commits. A commit is split only if ``options`` limit the batch size."""
        self.create()
        reader = (
            file_stream_reader(self.spark)
            .options(**options)
            .schema(self._stored_columns())
        )
        return reader.parquet(self.folder.path).select(*self.columns.names)

    def stream_commits(self, max_per_trigger: int | None = None) -> DataFrame:
        """Stream an unpartitioned table's commit names, oldest first, up to ``max_per_trigger`` per batch."""
        self.create()
        reader = file_stream_reader(self.spark).option(
            "pathGlobFilter", _FIRST_FILE_GLOB
        )
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        return reader.load(self.folder.path, "binaryFile", _FILE_SCHEMA).select(
            "commit"
        )

    def _scan(self, commits: Collection[Commit] | None = None) -> DataFrame:
        folders = (
            [self.folder] if commits is None else list(map(self.commit_folder, commits))
        )
        if not (folders and self.folder.exists()):
            return empty_dataframe(self.spark, self._stored_columns())
        reader = self.spark.read.schema(self._stored_columns()).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _stored_columns(self) -> StructType:
        partition_types = {"commit": STRING}
        if self.partitioning:
            partition_types[self.partitioning.name] = self.partitioning.kind
        data_fields = [
            field for field in self.columns.fields if field.name not in partition_types
        ]
        return schema(StructType(data_fields), **partition_types)


class VersionedTable(_ParquetTable):
    """A single-writer table that supports full and partition-level overwrites.

    Each write creates a numbered version folder, and each partition is read from the latest version
    that contains it. A running writer deletes only files it wrote itself, once they have been
    superseded for ``keep`` further versions, which gives slow readers time to finish.
    """

    _VERSION = re.compile(r"v(?P<number>\d{10})-(?P<extent>whole|part)-(?P<commit>.+)")

    def __init__(
        self,
        folder: Folder,
        columns: StructType,
        partitioning: Partitioning | None = None,
        keep: int = 30,
    ):
        super().__init__(folder, columns, partitioning)
        self.keep = keep
        self._written: dict[str, OwnedFolder] = {}

    def versions(self) -> list[str]:
        """Return the version folder names, oldest first."""
        return [name for name in self.folder.names() if self._VERSION.fullmatch(name)]

    def has(self, commit: Commit) -> bool:
        return any(
            self._VERSION.match(name)["commit"] == str(commit)
            for name in self.versions()
        )

    def last_commit(self) -> Commit | None:
        """Return the commit of the latest version, if any. Assumes every write specified a commit."""
        return next(
            (
                Commit.parse(self._VERSION.match(name)["commit"])
                for name in reversed(self.versions())
            ),
            None,
        )

    def superseded(self) -> list[str]:
        """Return the version or partition folders that were superseded at least ``keep`` versions ago."""
        versions = self.versions()
        old_versions = versions[: max(0, len(versions) - self.keep)]
        partition_versions = self._holders(old_versions)
        expired = []
        # Retain the latest full overwrite even when empty, so it still shadows earlier versions.
        last_full_version = next(
            filter(self._is_whole, reversed(old_versions[1:])), None
        )
        for version in old_versions[:-1]:
            partitions = [
                name for name in (self.folder / version).names() if "=" in name
            ]
            replaced = [
                f"{version}/{name}"
                for name in partitions
                if partition_versions.get(name) != version
            ]
            expired += (
                [version]
                if len(replaced) == len(partitions) and version != last_full_version
                else replaced
            )
        return expired

    def partitions(self) -> set[str]:
        """Return all written partition values, excluding those dropped by a full overwrite."""
        return {name.partition("=")[2] for name in self._holders(self.versions())}

    def current_paths(
        self,
        partitions: Collection[str] | None = None,
        versions: list[str] | None = None,
    ) -> list[str]:
        """Return the table's data paths, optionally limited to ``partitions`` or as of the given ``versions``."""
        versions = self.versions() if versions is None else versions
        if partitions is None and versions and self._is_whole(versions[-1]):
            return [(self.folder / versions[-1]).path]
        return [
            (self.folder / version / partition).path
            for partition, version in self._holders(versions).items()
            if partitions is None or partition.partition("=")[2] in partitions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, which is empty if the table has never been written."""
        return self.load(self.current_paths(partitions))

    def load(self, paths: Sequence[str]) -> DataFrame:
        """Read the paths returned by ``current_paths``, even if the table has changed since."""
        if not paths:
            return empty_dataframe(self.spark, self.columns)
        return (
            self.spark.read.schema(self.columns)
            .parquet(*paths)
            .select(*self.columns.names)
        )

    def replace(
        self,
        rows: DataFrame,
        commit: Commit | None = None,
        partitions: Collection[str] | None = None,
        check: Callable[[Folder], None] | None = None,
        **options: object,
    ) -> None:
        """Overwrite the table with ``rows`` as a new version.

        If ``partitions`` is given, overwrite only those partitions and any others present in ``rows``.
        Listed partitions with no rows become empty.

        ``check`` can validate the staged files and raise to abort the write.
        """
        name = self._next_version("whole" if partitions is None else "part", commit)
        if partitions is not None:
            require_layout(self.folder, self.partitioning)
        with self._publishing(rows, name, **options) as staged:
            for missing in {
                f"{self.partitioning.name}={value}" for value in partitions or ()
            } - set(staged.names()):
                (staged / missing).create()
            if check:
                check(staged)
        self._retire_versions(name, staged)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        commit: Commit | None = None,
    ) -> None:
        """Rewrite only the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``."""
        if commit and self.has(commit):
            return
        with cached(updates_df):
            affected_partitions = self.partitions_of(updates_df)
            self.replace(
                merge_fn(self.read(affected_partitions), updates_df),
                commit,
                affected_partitions,
            )

    def _is_whole(self, version: str) -> bool:
        return self._VERSION.match(version)["extent"] == "whole"

    def _next_version(self, extent: str, commit: Commit | None) -> str:
        if any(
            name.startswith(("commit=", "part-", _SINK_LOG))
            for name in self.folder.names()
        ):
            raise ValueError(
                f"{self.folder.path} is a plain or append-only table, which a new version would hide"
            )
        version_numbers = [
            int(self._VERSION.match(name)["number"]) for name in self.versions()
        ]
        return (
            f"v{max(version_numbers, default=0) + 1:010d}-{extent}-{commit or 'batch'}"
        )

    def _holders(self, versions: Sequence[str]) -> dict[str, str]:
        """Map each partition folder name to the latest of ``versions`` that contains it."""
        partition_versions: dict[str, str] = {}
        for version in reversed(versions):
            for name in (self.folder / version).names():
                if "=" in name:
                    partition_versions.setdefault(name, version)
            if self._is_whole(version):
                break
        return partition_versions

    def _retire_versions(self, name: str, version_folder: OwnedFolder) -> None:
        self._written[name] = version_folder
        if len(self._written) > self.keep:
            for version, _, partition in (
                path.partition("/") for path in self.superseded()
            ):
                if version in self._written:
                    (
                        self._written[version]
                        if partition
                        else self._written.pop(version)
                    ).remove(partition)
