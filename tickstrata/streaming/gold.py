"""The gold jobs: the same windowed aggregation in complete, update and append output modes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, struct, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from tickstrata.functions.times import MINUTE, floor_time, shift_time
from tickstrata.operators.aggregate import upsert_windows, window_stats
from tickstrata.operators.clean import (
    ALLOWED_LATENESS,
    apply_watermark,
    is_future_dated,
)
from tickstrata.operators.serve import flatten_window
from tickstrata.schemas import MERGED_GOLD
from tickstrata.sources.layouts import Grid
from tickstrata.sources.storage import Folder
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable
from tickstrata.streaming.runner import (
    StreamOptions,
    make_idempotent_writer,
    start_append_stream,
    start_foreach_batch,
)


def start_gold_snapshots(
    silver: DataFrame,
    options: StreamOptions,
    gold: VersionedTable,
    *,
    size: timedelta = MINUTE,
) -> StreamingQuery:
    """Overwrite ``gold`` with all windows, including open ones, after every batch.

    Late ticks are never dropped, but state and write sizes grow with the full history. For years of
    data use ``start_gold_upserts`` or ``start_closed_windows``.
    """
    write_batch = make_idempotent_writer(gold, gold.replace)
    return start_foreach_batch(
        window_stats(silver, size), write_batch, options, "complete"
    )


def mergeable_gold(folder: Folder, grid: Grid = Grid()) -> VersionedTable:
    """Return a gold table partitioned by ``grid``, so a merge reads and rewrites only affected partitions."""
    return VersionedTable(folder, MERGED_GOLD, grid.by("window_start"))


def start_gold_upserts(
    silver: DataFrame,
    options: StreamOptions,
    gold: VersionedTable,
    *,
    size: timedelta = MINUTE,
    forget_after: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each batch's updated windows into ``gold``, rewriting only their partitions.

    By default late ticks are never dropped. ``forget_after`` sets a watermark delay that bounds the
    state by dropping older ticks. It also drops future-dated ticks, which would otherwise advance
    the watermark and make every other topic's ticks late.
    """

    def upsert(updates_df: DataFrame, commit: Commit) -> None:
        gold.merge(flatten_window(updates_df), upsert_windows, commit)

    ticks = (
        silver
        if forget_after is None
        else apply_watermark(silver.filter(~is_future_dated()), forget_after)
    )
    return start_foreach_batch(
        window_stats(ticks, size),
        make_idempotent_writer(gold, upsert),
        options,
        "update",
    )


def start_closed_windows(
    silver: DataFrame,
    options: StreamOptions,
    gold: AppendTable,
    *,
    size: timedelta = MINUTE,
    delay: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each window once, when the watermark closes it, and evict its state.

    Spark's watermark is global across topics, so future-dated ticks are filtered out: a single one
    would close every topic's windows early.
    """
    # Spark's watermark starts at the Unix epoch, so clamp earlier event times to it and group by the true start.
    clamped_df = silver.filter(~is_future_dated()).withColumns(
        {
            "start": floor_time("event_time", size),
            "event_time": greatest("event_time", timestamp_micros(lit(0))),
        }
    )
    stats_df = window_stats(
        apply_watermark(clamped_df, delay), size, ["topic", "start"]
    )
    window = struct("start", shift_time("start", size).alias("end"))
    return start_append_stream(stats_df.withColumn("window", window), gold, options)
