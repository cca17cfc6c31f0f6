"""Live views of the tick stream that accept arbitrarily late data.

Without a watermark Spark's state store would grow without bound, so these jobs don't use it. They
aggregate each batch and merge it into only the affected ``Grid`` partitions of the output table.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import StreamingQuery

from tickstrata.functions.times import shift_time
from tickstrata.operators import live, quotes
from tickstrata.operators.clean import filter_quotable_ticks, filter_valid_ticks
from tickstrata.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from tickstrata.session import cached
from tickstrata.sources.layouts import Grid, partition_by_hash
from tickstrata.sources.storage import Folder
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable
from tickstrata.streaming.runner import StreamOptions, start_foreach_batch

Transform = Callable[[DataFrame], DataFrame]

INSTANT_SCHEMA = schema(topic=STRING, event_time=TIMESTAMP, price=DOUBLE, volume=DOUBLE)
_TOTALS_SCHEMA = schema(tick_count=LONG, price_sum=DOUBLE, avg_price=DOUBLE)
_WINDOW_SCHEMA = schema(topic=STRING, window_start=TIMESTAMP)


def _start_merge_stream(
    stream_df: DataFrame,
    options: StreamOptions,
    table: VersionedTable,
    aggregate_fn: Transform,
    merge_fn: Transform,
) -> StreamingQuery:
    def merge_partials(existing_df: DataFrame, partials_df: DataFrame) -> DataFrame:
        return merge_fn(partials_df.union(existing_df.select(*partials_df.columns)))

    def write_batch(df: DataFrame, commit: Commit) -> None:
        table.merge(aggregate_fn(df), merge_partials, commit)

    return start_foreach_batch(stream_df, write_batch, options)


def instant_table(folder: Folder, grid: Grid = Grid()) -> AppendTable:
    """Return the output table for ``start_instant_dedupe``."""
    return AppendTable(
        folder, schema(INSTANT_SCHEMA, ts_text=STRING), grid.by("event_time")
    )


def start_instant_dedupe(
    bronze: DataFrame, options: StreamOptions, table: AppendTable
) -> StreamingQuery:
    """Append valid, finite ticks, deduplicated regardless of timestamp format or arrival time."""

    def write_batch(df: DataFrame, commit: Commit) -> None:
        table.insert_missing(df, INSTANT_SCHEMA.names, commit)

    ticks = filter_valid_ticks(bronze, finite_only=True).select(*table.columns.names)
    return start_foreach_batch(ticks, write_batch, options)


def sliding_table(folder: Folder, grid: Grid = Grid()) -> VersionedTable:
    """Return the output table for ``start_sliding_stats``."""
    stats_schema = schema(low_price=DOUBLE, high_price=DOUBLE, total_volume=DOUBLE)
    columns = schema(
        schema(_WINDOW_SCHEMA, window_end=TIMESTAMP), _TOTALS_SCHEMA, stats_schema
    )
    return VersionedTable(folder, columns, grid.by("window_start"))


def start_sliding_stats(
    ticks: DataFrame,
    options: StreamOptions,
    table: VersionedTable,
    *,
    minutes: int = live.SLIDING_MINUTES,
) -> StreamingQuery:
    """Maintain price and volume statistics over sliding windows of ``minutes`` with a one-minute slide."""
    return _start_merge_stream(
        ticks.select(*INSTANT_SCHEMA.names),
        options,
        table,
        lambda df: live.aggregate_sliding_partials(df, minutes),
        live.merge_sliding,
    )


def latest_price_table(folder: Folder, grid: Grid = Grid()) -> VersionedTable:
    """Return the output table for ``start_latest_prices``, hash-partitioned into the grid's topic buckets."""
    return VersionedTable(
        folder, INSTANT_SCHEMA, partition_by_hash("topic", grid.buckets)
    )


def start_latest_prices(
    bronze: DataFrame, options: StreamOptions, table: VersionedTable
) -> StreamingQuery:
    """Maintain the latest price per topic. Late and future-dated ticks cannot overwrite it."""
    ticks = filter_quotable_ticks(bronze).select(*INSTANT_SCHEMA.names)
    return _start_merge_stream(
        ticks, options, table, live.latest_prices, live.latest_prices
    )


def breakout_table(folder: Folder, grid: Grid = Grid()) -> VersionedTable:
    """Return the output table for ``start_range_breakouts``."""
    columns = schema(
        _WINDOW_SCHEMA,
        side=STRING,
        tick_count=LONG,
        range_price=DOUBLE,
        extreme_price=DOUBLE,
    )
    return VersionedTable(folder, columns, grid.by("window_start"))


def start_range_breakouts(
    ticks: DataFrame, options: StreamOptions, table: VersionedTable, *, gold: DataFrame
) -> StreamingQuery:
    """Maintain per-minute aggregates of ticks outside their topic's price range in the static ``gold``.

    The ranges are saved on the first run, so batches don't rescan gold and restarts don't change them.
    """
    ranges_table = options.carried(
        "ranges", schema(topic=STRING, range_low=DOUBLE, range_high=DOUBLE)
    )
    if not ranges_table.versions():
        ranges_table.replace(live.price_ranges(gold))
    partials_df = live.build_breakout_partials(ticks, ranges_table.read())
    return _start_merge_stream(
        partials_df, options, table, live.merge_breakouts, live.merge_breakouts
    )


class SessionTable(VersionedTable):
    """The output table for ``start_sessions``. Each session is stored in the grid cell of its end time."""

    def __init__(self, folder: Folder, grid: Grid = Grid()):
        bounds_schema = schema(topic=STRING, first_time=TIMESTAMP, last_time=TIMESTAMP)
        super().__init__(
            folder,
            schema(bounds_schema, _TOTALS_SCHEMA, total_volume=DOUBLE),
            grid.by("last_time"),
        )
        self._grid = grid

    def cells_near(self, partials_df: DataFrame, gap: timedelta) -> set[str]:
        """Return the grid cells to rewrite when merging partial sessions.

        These are the cells within ``gap`` of a partial session, plus any later cells that store a
        session overlapping them.
        """
        cell_range = self._grid.cells(
            shift_time("first_time", -gap), shift_time("last_time", gap)
        )
        nearby_cells = {
            row[0]
            for row in partials_df.select(explode(cell_range)).distinct().collect()
        }
        min_by_bucket = {
            cell % self._grid.buckets: cell
            for cell in sorted(nearby_cells, reverse=True)
        }
        other_cells = set(map(int, self.partitions())) - nearby_cells
        later_cells = {
            str(cell)
            for cell in other_cells
            if cell > min_by_bucket.get(cell % self._grid.buckets, cell)
        }
        if later_cells:
            cells_df = self.read(later_cells).withColumn(
                "cell", explode(self._grid.cells("first_time", "last_time"))
            )
            later_cells = self.partitions_of(
                cells_df.filter(col("cell").isin(*nearby_cells))
            )
        return later_cells.union(map(str, nearby_cells))


def start_sessions(
    ticks: DataFrame,
    options: StreamOptions,
    table: SessionTable,
    *,
    gap: timedelta = live.SESSION_GAP,
) -> StreamingQuery:
    """Sessionize each topic's ticks by inactivity ``gap``. A late tick may merge two sessions.

    Avoids Spark's ``session_window``, which would shuffle all of a topic's ticks to one task.
    """

    def write_batch(df: DataFrame, commit: Commit) -> None:
        if table.has(commit):
            return
        with cached(live.aggregate_session_partials(df, gap)) as partials_df:
            affected_partitions = table.cells_near(partials_df, gap)
            existing_df = table.read(affected_partitions).select(*partials_df.columns)
            table.replace(
                live.merge_sessions(partials_df.union(existing_df), gap),
                commit,
                affected_partitions,
            )

    return start_foreach_batch(
        ticks.select(*INSTANT_SCHEMA.names), write_batch, options
    )


def alert_table(folder: Folder, grid: Grid = Grid()) -> AppendTable:
    """Return the output table for ``start_price_alerts``. It is never merged into, so ``grid`` is unused."""
    return AppendTable(folder, quotes.PRICE_ALERT)


def start_price_alerts(
    bronze: DataFrame,
    options: StreamOptions,
    table: AppendTable,
    *,
    move: float = quotes.ALERT_THRESHOLD,
) -> StreamingQuery:
    """Append an alert whenever the relative change in a topic's quote exceeds ``move``.

    Batches must arrive in ``ingest_ts`` order with equal timestamps in the same batch, as bronze commits do.
    """
    quote_state = options.carried("quotes", quotes.QUOTE)

    def write_batch(df: DataFrame, commit: Commit) -> None:
        if quote_state.has(commit):
            return
        ticks = df.union(quote_state.read())
        table.append(quotes.detect_price_alerts(ticks, move), commit)
        quote_state.replace(quotes.get_latest_quotes(ticks), commit)

    return start_foreach_batch(
        filter_quotable_ticks(bronze).select(*quotes.QUOTE.names), write_batch, options
    )


class LiveView(NamedTuple):
    """A live view's source layer, output table factory and job start function."""

    layer: str
    table: Callable[[Folder, Grid], AppendTable | VersionedTable]
    start: Callable[..., StreamingQuery]


LIVE_VIEWS = {
    "instants": LiveView("bronze", instant_table, start_instant_dedupe),
    "latest": LiveView("bronze", latest_price_table, start_latest_prices),
    "alerts": LiveView("bronze", alert_table, start_price_alerts),
    "sliding": LiveView("silver", sliding_table, start_sliding_stats),
    "sessions": LiveView("silver", SessionTable, start_sessions),
    "breakouts": LiveView("silver", breakout_table, start_range_breakouts),
}
