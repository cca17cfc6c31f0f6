"""The bronze job: parse broker messages and append the complete ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from tickstrata.operators import broker
from tickstrata.operators.ingest import (
    drop_incomplete_ticks,
    validate_messages,
    with_ingest_ts,
)
from tickstrata.schemas import ADDRESSED_BRONZE
from tickstrata.session import cached
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable
from tickstrata.streaming.runner import StreamOptions, start_foreach_batch

BACKLOG_COMMIT = Commit("backlog")


class LostOffsetsError(RuntimeError):
    """Raised when the source has offset gaps and the job is configured to fail on data loss."""


def start_bronze(
    messages: DataFrame,
    options: StreamOptions,
    bronze: AppendTable,
    *,
    ingest_time: Column | None = None,
    dead_letters: AppendTable | None = None,
    count_offsets: bool = False,
    fail_on_data_loss: bool = False,
) -> StreamingQuery:
    """Append every message that has a price, a volume and an event time to ``bronze``.

    The ingest timestamp defaults to the batch's processing time. Pass ``broker_batch_start()`` as
    ``ingest_time`` to use broker time instead, so that lateness doesn't depend on when this job runs.

    Rejected messages are dropped, or written to ``dead_letters`` with their raw payload and a reason.
    ``count_offsets`` tracks the totals reported by ``read_offset_summary``. ``fail_on_data_loss`` fails
    the job before writing the first batch that leaves an offset gap in a partition; it requires the
    source to deliver offsets in order.
    """
    validated_df = with_ingest_ts(validate_messages(messages), ingest_time)
    count_offsets = count_offsets or fail_on_data_loss
    if not (dead_letters or count_offsets):
        ticks = drop_incomplete_ticks(validated_df).select(*bronze.columns.names)
        return start_foreach_batch(ticks, bronze.append, options)

    is_rejected = isnotnull("reason")
    columns = [*ADDRESSED_BRONZE.names, "reason"]
    if dead_letters:
        columns += ["broker_ts", when(is_rejected, col("payload")).alias("payload")]
    offsets = _offsets_read_table(options)

    def write_batch(df: DataFrame, commit: Commit) -> None:
        with cached(df):
            if count_offsets and not offsets.has(commit):
                summary = broker.summarize_offset_ranges(
                    broker.compute_offset_ranges(df).unionByName(offsets.read())
                )
                if fail_on_data_loss:
                    require_no_offset_gaps(summary)
                offsets.replace(summary, commit)
            bronze.append(df.filter(~is_rejected), commit)
            if dead_letters:
                dead_letters.append(df.filter(is_rejected), commit)

    return start_foreach_batch(validated_df.select(*columns), write_batch, options)


def read_offset_summary(options: StreamOptions) -> DataFrame:
    """Return read, accepted and lost message counts per partition for a job run with ``count_offsets``."""
    return broker.summarize_offset_ranges(_offsets_read_table(options).read())


def start_from_committed_offsets(
    messages: DataFrame,
    options: StreamOptions,
    commits_df: DataFrame,
    consumer_group: str,
) -> DataFrame:
    """Start a stream from a consumer group's committed offsets, or the earliest message if they have expired.

    The starting offsets are saved with the checkpoint on the first run. Restarts resume from the
    checkpoint and ignore the group's later commits.
    """
    positions_table = _start_positions_table(options)
    if not positions_table.versions():
        group_commits_df = commits_df.filter(col("consumer_group") == consumer_group)
        positions_table.replace(broker.get_committed_positions(group_commits_df))
    return broker.filter_from_positions(messages, positions_table.read())


def start_at_latest(
    messages: DataFrame, options: StreamOptions, retained_df: DataFrame
) -> DataFrame:
    """Skip messages already in the source on the first run. Restarts reuse the same starting offsets."""
    positions_table = _start_positions_table(options)
    if not positions_table.versions():
        positions_table.replace(broker.get_end_positions(retained_df))
    return broker.filter_from_positions(messages, positions_table.read())


def backfill_skipped_messages(
    retained_df: DataFrame, options: StreamOptions, bronze: AppendTable
) -> None:
    """Idempotently backfill the messages that precede the job's saved starting offsets."""
    positions_table = _start_positions_table(options)
    if not positions_table.versions():
        raise ValueError(
            f"The job at {options.checkpoint.path} has recorded no start positions"
        )
    skipped_df = broker.filter_before_positions(retained_df, positions_table.read())
    bronze.append(
        drop_incomplete_ticks(with_ingest_ts(validate_messages(skipped_df))),
        BACKLOG_COMMIT,
    )


def _start_positions_table(options: StreamOptions) -> VersionedTable:
    return options.carried("start_positions", broker.POSITION)


def _offsets_read_table(options: StreamOptions) -> VersionedTable:
    return options.carried("offsets_read", broker.OFFSET_RANGE)


def require_no_offset_gaps(summary: DataFrame) -> None:
    """Raise ``LostOffsetsError`` if any partition in the summary (see ``read_offset_summary``) has a gap."""
    gap_row = summary.filter(col("lost_offsets") > 0).first()
    if gap_row:
        raise LostOffsetsError(
            f"Partition {gap_row.partition_no} of {gap_row.topic} lacks {gap_row.lost_offsets} offsets "
            f"between {gap_row.first_offset} and {gap_row.last_offset}"
        )
