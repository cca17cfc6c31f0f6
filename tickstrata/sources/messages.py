"""File-based source and sink for tick messages, used for broker archives and transfers between environments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import DataType

from tickstrata.schemas import BINARY, MESSAGE, STRING, TIMESTAMP, schema
from tickstrata.sources.storage import Folder
from tickstrata.sources.tables import AppendTable, Commit, file_stream_reader


class MessageFolder(AppendTable):
    """Append-only message sink with optional provenance columns."""

    def __init__(self, folder: Folder, **provenance: DataType):
        super().__init__(
            folder,
            schema(topic=STRING, broker_ts=TIMESTAMP, payload=BINARY, **provenance),
        )

    def send(self, messages: DataFrame) -> int:
        """Atomically append messages with their arrival timestamp and return the number written."""
        commit = Commit.fresh("publish")
        self.append(messages.withColumn("broker_ts", current_timestamp()), commit)
        return self.read([commit]).count()


@dataclass(frozen=True)
class FileSource:
    """Streams Parquet files in the message schema or, if ``topic`` is set, text files with one payload per line.

    Files are processed oldest first, at most ``max_per_trigger`` per micro-batch. Offsets are unordered
    across files written together, so rate limiting can leave offset gaps that later batches fill.
    """

    path: str
    max_per_trigger: int | None = None
    topic: str | None = None
    starting_offsets: str = "earliest"

    def __post_init__(self) -> None:
        if self.starting_offsets not in (
            ("earliest",) if self.topic else ("earliest", "latest")
        ):
            raise ValueError(
                f"These message files cannot be read from {self.starting_offsets!r}"
            )

    @classmethod
    def capped(
        cls, messages: DataFrame, folder: Folder, max_messages: int
    ) -> "FileSource":
        """Write a backlog and return a source that streams it in micro-batches of at most ``max_messages``.

        A file is never split across batches, so the limit is divided among the files in a batch, one per core.
        """
        files_per_trigger = min(
            max_messages, folder.spark.sparkContext.defaultParallelism
        )
        folder.write_parquet(
            messages, maxRecordsPerFile=max_messages // files_per_trigger
        )
        return cls(folder.path, max_per_trigger=files_per_trigger)

    def retained(self, spark: SparkSession) -> DataFrame:
        """Batch-read the messages currently stored in the Parquet files."""
        return spark.read.schema(MESSAGE).parquet(self.path).select(*MESSAGE.names)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = file_stream_reader(spark)
        source_path = self._watched(spark)
        if self.max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_per_trigger)
        if self.topic is None:
            # MessageFolder adds a commit partition column, which must be declared before its directories appear.
            return (
                reader.schema(schema(MESSAGE, commit=STRING))
                .parquet(source_path)
                .drop("commit")
            )
        column_exprs = {
            "topic": lit(self.topic),
            "broker_ts": col("_metadata.file_modification_time"),
            "payload": col("value"),
        }
        return reader.text(source_path, recursiveFileLookup=True).select(
            *(
                column_exprs.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
                for f in MESSAGE.fields
            )
        )

    def _watched(self, spark: SparkSession) -> str:
        """Return the path to monitor. File streams require a directory or glob, so a single file becomes a glob."""
        if not Folder(spark, self.path).is_file():
            return self.path
        parent, separator, file_name = self.path.rpartition("/")
        return f"{parent}{separator}{{{file_name}}}"
