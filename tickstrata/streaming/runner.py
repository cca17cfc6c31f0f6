"""Streaming query helpers for triggers, checkpoints, and idempotent batch writes."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickstrata.functions.times import format_interval
from tickstrata.operators.ingest import TRIGGER_INTERVAL
from tickstrata.session import LISTING_DEFAULTS, configured, is_local_mode
from tickstrata.sources.layouts import require_layout
from tickstrata.sources.storage import Folder
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable

BatchWriter = Callable[[DataFrame, Commit], None]

# Spark disables adaptive query execution (AQE) for streams, but each micro-batch runs as a regular
# batch job that relies on AQE to handle skewed keys and to size output files.
_BATCH_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# Use RocksDB to keep state off-heap, unless the session overrides these settings.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    The job triggers every ``interval`` until stopped. With ``drain``, it processes its backlog and exits.
    ``state_partitions`` is fixed in the checkpoint on the first run of a stateful job. It defaults to
    the session's shuffle partitions on a cluster, and to the number of cores in local mode.
    ``after_write`` is called after a batch is written and before it is checkpointed.
    """

    checkpoint: Folder
    drain: bool = False
    interval: timedelta = TRIGGER_INTERVAL
    state_partitions: int | None = None
    after_write: Callable[[Commit], None] | None = None

    def carried(self, name: str, schema: StructType) -> VersionedTable:
        """Return a table that persists state between batches. It is stored and deleted with the checkpoint."""
        return VersionedTable(self.checkpoint / "carried" / name, schema, keep=2)


@dataclass(frozen=True)
class CommitFeed:
    """A streaming source that reads at most ``per_trigger`` commits of a table per micro-batch.

    Spark's built-in rate limits count files or bytes, so they could split a commit's unordered rows
    across batches. The checkpoint records one file per commit, so a regular stream cannot resume from it.
    """

    table: AppendTable
    per_trigger: int | None = None

    def __post_init__(self) -> None:
        if self.table.partitioning or any(
            name.endswith(".parquet") for name in self.table.folder.names()
        ):
            raise ValueError(
                f"{self.table.folder.path} is not made of unpartitioned commits"
            )

    def rows(self, commits_df: DataFrame) -> DataFrame:
        """Read the commits listed in a micro-batch, using that batch's Spark session."""
        table = AppendTable(
            Folder(commits_df.sparkSession, self.table.folder.path), self.table.columns
        )
        return table.read({Commit.parse(name) for (name,) in commits_df.collect()})


def start_foreach_batch(
    stream: DataFrame | CommitFeed,
    write_batch: BatchWriter,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch with a commit that is stable across retries."""
    if isinstance(stream, CommitFeed):
        commits_df = stream.table.stream_commits(stream.per_trigger)
        return start_foreach_batch(
            commits_df, lambda df, commit: write_batch(stream.rows(df), commit), options
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # The query ID is stored in the checkpoint, so batch 0 of a new checkpoint gets a distinct commit.
        commit = Commit(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        with configured(spark, _BATCH_SPARK_CONF):
            write_batch(batch_df, commit)
        if options.after_write:
            options.after_write(commit)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(
        stream.sparkSession, writer, options, stateful=output_mode != "append"
    )


def make_idempotent_writer(
    table: VersionedTable, write_batch: BatchWriter
) -> BatchWriter:
    """Wrap a stateful stream's writer to skip writes that are already committed to ``table``.

    A retried batch must still execute for Spark to save its state, so it goes to the noop sink.
    """

    def write_if_uncommitted(batch_df: DataFrame, commit: Commit) -> None:
        if table.has(commit):
            batch_df.write.save(format="noop", mode="append")
        else:
            write_batch(batch_df, commit)

    return write_if_uncommitted


def start_append_stream(
    stream: DataFrame, table: AppendTable, options: StreamOptions
) -> StreamingQuery:
    """Append to ``table`` using Spark's exactly-once file sink. The stream must be the table's only writer."""
    if isinstance(table, AppendTable):
        require_layout(table.folder, table.partitioning)
        if table.commits():
            raise ValueError(
                f"{table.folder.path} holds other jobs' rows, which a file sink would hide"
            )
    output_df = stream.select(*table.columns.names)
    partition_cols = []
    if table.partitioning:
        partition_cols = [table.partitioning.name]
        output_df = output_df.withColumn(*partition_cols, table.partitioning.value)
    writer = output_df.writeStream.format(table.format).option(
        "path", table.folder.path
    )
    return _start_query(
        stream.sparkSession, writer.partitionBy(*partition_cols), options, stateful=True
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    options: StreamOptions,
    stateful: bool,
) -> StreamingQuery:
    defaults = LISTING_DEFAULTS | (_STATE_STORE_DEFAULTS if stateful else {})
    settings = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    # Every state partition is committed on every trigger, so keep the partition count low in local mode.
    local_cores = (
        spark.sparkContext.defaultParallelism if is_local_mode(spark) else None
    )
    if stateful and (num_partitions := options.state_partitions or local_cores):
        settings["spark.sql.shuffle.partitions"] = num_partitions
    trigger = (
        {"availableNow": True}
        if options.drain
        else {"processingTime": format_interval(options.interval)}
    )
    with configured(spark, settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", options.checkpoint.path)
            .start()
        )
