"""Bronze, silver and gold as three independent streaming jobs connected only by their tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tickstrata import schemas
from tickstrata.functions.times import MINUTE
from tickstrata.operators.clean import ALLOWED_LATENESS
from tickstrata.operators.ingest import TRIGGER_INTERVAL, broker_batch_start
from tickstrata.operators.serve import flatten_window
from tickstrata.sources.delta import DeltaTable
from tickstrata.sources.kafka import KafkaSource
from tickstrata.sources.layouts import Grid, Partitioning, partition_by_date
from tickstrata.sources.messages import FileSource
from tickstrata.sources.storage import Folder
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable
from tickstrata.streaming import bronze, gold, silver
from tickstrata.streaming.runner import CommitFeed, StreamOptions

LAYERS = ("bronze", "silver", "gold")
TABLE_FORMATS = ("parquet", "delta")
WATERMARK_MODES = ("topic", "shared", "guarded")
GOLD_MODES = ("snapshot", "upsert", "closed")


@dataclass(frozen=True)
class Medallion:
    """A pipeline's table locations, checkpoint locations and job configuration.

    Attributes:
        base: Root folder, with each layer's table in a subfolder named after the layer.
        source: Message source for the bronze job.
        checkpoints: Checkpoint root, with one checkpoint per layer; defaults to ``<base>/_checkpoints``.
        drain, interval, state_partitions, after_write: See ``StreamOptions``.
        broker_clock: Use broker time instead of processing time as the ingest timestamp, so that a
            replay treats the same ticks as late as the live run did.
        keep_dead_letters: Write rejected messages to ``dead_letters``.
        count_offsets, fail_on_data_loss: See ``start_bronze``. A rate-limited file source is unordered,
            so its offsets are checked after the backlog is drained.
        resume_from: Path to a Parquet log of offset commits; on its first run, bronze starts from the
            offsets committed by ``consumer_group``.
        watermark: 'topic' uses per-topic watermarks, 'shared' uses Spark's global watermark, and 'guarded'
            uses a global watermark and quarantines future-dated ticks in ``future_ticks``.
        keep_late_ticks: Write ticks dropped by a per-topic watermark to ``late_ticks``.
        commits_per_trigger: Maximum bronze commits per silver batch (per-topic watermarks on Parquet only).
            Commits must be in arrival order, which is not guaranteed with ``broker_clock``.
        gold_mode: 'snapshot' overwrites gold, 'upsert' merges updated windows, and 'closed'
            appends finalized windows.
        partition_span, topic_buckets: ``Grid`` settings for the upserted gold table and the live views.
        forget_after: See ``start_gold_upserts``. When set, or in 'closed' mode, gold has a watermark, so
            a silver job with per-topic watermarks quarantines future-dated ticks in ``future_ticks``.
        gold_bytes_per_trigger: Soft limit on silver bytes per gold batch. It can split a commit across
            batches, so it requires a gold job without a watermark.
    """

    base: Folder
    source: KafkaSource | FileSource | None = None
    checkpoints: Folder | None = None
    table_format: str = "parquet"
    drain: bool = False
    interval: timedelta = TRIGGER_INTERVAL
    state_partitions: int | None = None
    after_write: Callable[[Commit], None] | None = None

    broker_clock: bool = False
    keep_dead_letters: bool = False
    count_offsets: bool = False
    fail_on_data_loss: bool = False
    resume_from: str | None = None
    consumer_group: str = "bronze-job"

    watermark: str = "topic"
    delay: timedelta = ALLOWED_LATENESS
    finite_only: bool = False
    keep_late_ticks: bool = False
    commits_per_trigger: int | None = None

    gold_mode: str = "snapshot"
    window: timedelta = MINUTE
    partition_span: timedelta = Grid().span
    topic_buckets: int = Grid().buckets
    forget_after: timedelta | None = None
    gold_bytes_per_trigger: int | None = None

    def __post_init__(self) -> None:
        _require_choice("table format", self.table_format, TABLE_FORMATS)
        _require_choice("watermark", self.watermark, WATERMARK_MODES)
        _require_choice("gold mode", self.gold_mode, GOLD_MODES)
        if self.keep_late_ticks and self.watermark != "topic":
            raise ValueError("Late ticks can only be kept under a watermark per topic")
        if self.table_format == "delta" and (
            self.keep_late_ticks or self.gold_mode == "upsert"
        ):
            raise ValueError(
                "Late ticks and upserts are only supported on Parquet tables"
            )
        if self._judges_offsets_last and not self.drain:
            raise ValueError(
                "Capped message files can only be checked for lost offsets when they are drained"
            )
        if self.gold_bytes_per_trigger and self._gold_has_watermark:
            raise ValueError(
                "A cap on gold's bytes splits commits, whose later parts a watermark would drop"
            )
        if self.commits_per_trigger and not self._silver_reads_commits:
            raise ValueError(
                "Only a silver job per topic on Parquet tables can cap its commits"
            )
        if self.commits_per_trigger and self.broker_clock:
            raise ValueError(
                "Under the broker's clock commits are not in order of arrival, so a cap would lose ticks"
            )

    @property
    def _silver_reads_commits(self) -> bool:
        return self.watermark == "topic" and self.table_format == "parquet"

    @property
    def _gold_has_watermark(self) -> bool:
        return self.gold_mode == "closed" or self.forget_after is not None

    @property
    def _judges_offsets_last(self) -> bool:
        return (
            self.fail_on_data_loss
            and isinstance(self.source, FileSource)
            and bool(self.source.max_per_trigger)
        )

    @property
    def grid(self) -> Grid:
        return Grid(self.partition_span, self.topic_buckets)

    @property
    def bronze(self) -> AppendTable:
        return self._table("bronze", schemas.ADDRESSED_BRONZE)

    @property
    def dead_letters(self) -> AppendTable:
        return self._table("bronze_deadletter", schemas.DEAD_LETTER)

    @property
    def silver(self) -> AppendTable:
        return self._table(
            "silver", schemas.SILVER, partitioning=partition_by_date("event_time")
        )

    @property
    def late_ticks(self) -> AppendTable:
        return AppendTable(
            self.base / "silver_late",
            silver.LATE_TICK_SCHEMA,
            partition_by_date("event_time"),
        )

    @property
    def future_ticks(self) -> AppendTable:
        return self._table("silver_future", schemas.BRONZE)

    @property
    def silver_runs(self) -> AppendTable:
        return self._table("silver_runs", silver.RUN_REPORT_SCHEMA)

    @property
    def gold(self) -> VersionedTable | AppendTable:
        if self.gold_mode == "upsert":
            return gold.mergeable_gold(self.base / "gold", self.grid)
        table_cls = AppendTable if self.gold_mode == "closed" else VersionedTable
        return self._table("gold", schemas.GOLD, table_cls)

    def options(self, job_name: str) -> StreamOptions:
        """Return the stream options for a job, with its own checkpoint location."""
        checkpoint = (self.checkpoints or self.base / "_checkpoints") / job_name
        return StreamOptions(
            checkpoint,
            self.drain,
            self.interval,
            self.state_partitions,
            self.after_write,
        )

    def start(self, layer: str) -> StreamingQuery:
        """Start one layer's job. Missing tables are created empty, so layers can start in any order."""
        _require_choice("layer", layer, LAYERS)
        for table in (self.bronze, self.silver, self.gold):
            table.create()
        jobs = {
            "bronze": self._start_bronze,
            "silver": self._start_silver,
            "gold": self._start_gold,
        }
        return jobs[layer](self.options(layer))

    def run(self, layers: Sequence[str] = LAYERS) -> None:
        """Run the layers sequentially in drain mode, otherwise concurrently until any query terminates."""
        if self.drain:
            for layer in sorted(layers, key=LAYERS.index):
                self.start(layer).awaitTermination()
                if layer == "bronze" and self._judges_offsets_last:
                    bronze.require_no_offset_gaps(
                        bronze.read_offset_summary(self.options(layer))
                    )
            return
        streams, queries = self.base.spark.streams, []
        try:
            streams.resetTerminated()
            queries.extend(self.start(layer) for layer in layers)
            streams.awaitAnyTermination()
        finally:
            for query in queries:
                query.stop()

    def _table(
        self,
        name: str,
        columns: StructType,
        table_cls: type = AppendTable,
        partitioning: Partitioning | None = None,
    ):
        if self.table_format == "delta":
            return DeltaTable(self.base / name, columns)
        return table_cls(self.base / name, columns, partitioning)

    def _start_bronze(self, options: StreamOptions) -> StreamingQuery:
        if self.source is None:
            raise ValueError("The bronze layer needs a message source")
        spark = self.base.spark
        messages = self.source.stream(spark)
        if self.resume_from:
            commits_df = spark.read.schema(schemas.OFFSET_COMMIT).parquet(
                self.resume_from
            )
            messages = bronze.start_from_committed_offsets(
                messages, options, commits_df, self.consumer_group
            )
        elif (
            isinstance(self.source, FileSource)
            and self.source.starting_offsets == "latest"
        ):
            messages = bronze.start_at_latest(
                messages, options, self.source.retained(spark)
            )
        return bronze.start_bronze(
            messages,
            options,
            self.bronze,
            ingest_time=broker_batch_start() if self.broker_clock else None,
            dead_letters=self.dead_letters if self.keep_dead_letters else None,
            count_offsets=self.count_offsets or self.fail_on_data_loss,
            fail_on_data_loss=self.fail_on_data_loss and not self._judges_offsets_last,
        )

    def _start_silver(self, options: StreamOptions) -> StreamingQuery:
        table = self.bronze
        ticks = (
            CommitFeed(table, self.commits_per_trigger)
            if self._silver_reads_commits
            else table.stream()
        )
        job_args = (ticks, options, self.silver)
        filter_kwargs = {"delay": self.delay, "finite_only": self.finite_only}
        if self.watermark == "shared":
            return silver.start_shared_silver(*job_args, **filter_kwargs)
        if self.watermark == "guarded":
            side_outputs = {
                "quarantine": self.future_ticks,
                "reports": self.silver_runs,
            }
            return silver.start_guarded_silver(
                *job_args, **filter_kwargs, **side_outputs
            )
        late_ticks = self.late_ticks if self.keep_late_ticks else None
        quarantine = self.future_ticks if self._gold_has_watermark else None
        return silver.start_silver(
            *job_args, **filter_kwargs, late_ticks=late_ticks, quarantine=quarantine
        )

    def _start_gold(self, options: StreamOptions) -> StreamingQuery:
        reader_options = (
            {"maxBytesPerTrigger": self.gold_bytes_per_trigger}
            if self.gold_bytes_per_trigger
            else {}
        )
        job_args = (self.silver.stream(**reader_options), options, self.gold)
        if self.gold_mode == "upsert":
            return gold.start_gold_upserts(
                *job_args, size=self.window, forget_after=self.forget_after
            )
        if self.gold_mode == "closed":
            return gold.start_closed_windows(
                *job_args, size=self.window, delay=self.delay
            )
        return gold.start_gold_snapshots(*job_args, size=self.window)


def _require_choice(setting: str, value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"Unknown {setting} {value!r}; choose from {', '.join(choices)}"
        )


def simulate_crash_before_checkpoint(pipeline: Medallion) -> None:
    """Fail each layer after it writes its next batch but before it checkpoints, to test worst-case recovery."""
    crash_message = "Stopped on purpose for a recovery drill"

    def crash(_: Commit) -> None:
        raise RuntimeError(crash_message)

    for layer in LAYERS:
        try:
            replace(pipeline, drain=True, after_write=crash).run([layer])
        except StreamingQueryException as error:
            if crash_message not in str(error):
                raise


def layer_counts(pipeline: Medallion) -> DataFrame:
    """Return the row count and time range for each topic in each layer."""
    layer_dfs = {
        "bronze": pipeline.bronze.read().select("topic", "event_time"),
        "silver": pipeline.silver.read().select("topic", "event_time"),
        "gold": flatten_window(pipeline.gold.read()).select("topic", "window_start"),
    }
    labeled_dfs = (
        df.toDF("topic", "time").withColumn("layer", lit(layer))
        for layer, df in layer_dfs.items()
    )
    return (
        reduce(lambda acc, df: acc.union(df), labeled_dfs)
        .groupBy("topic", "layer")
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
