"""Silver streaming jobs that deduplicate valid ticks and drop those behind the watermark."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickstrata.functions.times import micros_between, shift_time
from tickstrata.operators import clean
from tickstrata.operators.shaping import join_lookup, anti_join_stored
from tickstrata.schemas import LONG, SILVER, STRING, TICK, TIMESTAMP, schema
from tickstrata.session import cached
from tickstrata.sources.tables import AppendTable, Commit
from tickstrata.streaming.runner import (
    CommitFeed,
    StreamOptions,
    start_append_stream,
    start_foreach_batch,
)

LATE_TICK_SCHEMA = schema(SILVER, watermark_ts=TIMESTAMP, behind_us=LONG)
RUN_REPORT_SCHEMA = schema(
    batch_no=LONG,
    watermark_ts=TIMESTAMP,
    valid_rows=LONG,
    future_rows=LONG,
    late_rows=LONG,
)

# Per-arrival state: its latest event time, the batch that wrote its ticks, and its topic's current watermark.
_ARRIVAL_SCHEMA = schema(
    topic=STRING, ingest_ts=TIMESTAMP, event_time=TIMESTAMP, batch_no=LONG
)
_OPEN_ARRIVAL_SCHEMA = schema(_ARRIVAL_SCHEMA, watermark_ts=TIMESTAMP)
_MIN_ARRIVAL_SENTINEL = -(2**62)


def start_silver(
    bronze: DataFrame | CommitFeed,
    options: StreamOptions,
    silver: AppendTable,
    *,
    delay: timedelta = clean.ALLOWED_LATENESS,
    finite_only: bool = False,
    late_ticks: AppendTable | None = None,
    quarantine: AppendTable | None = None,
) -> StreamingQuery:
    """Deduplicate valid, on-time ticks and append them to ``silver``, using per-topic watermarks.

    Spark's built-in watermark is shared by all topics and advances once per micro-batch, so one feed's
    clock or a restart would affect which rows are dropped from the others. This job advances each topic's
    watermark in ``ingest_ts`` order, which makes the output independent of batch boundaries.

    State holds one row per arrival that is still ahead of its watermark, regardless of tick rate.
    Duplicates are looked up in the few silver commits written for those arrivals, and in other jobs'
    commits. This distributes a high-volume topic across all tasks and lets state expire behind the
    watermark. Each batch is read twice: once to compute the arrivals that drive all state tracking,
    and once to write.

    If ``late_ticks`` is set, it stores late ticks that have no on-time duplicate. Both it and ``silver``
    must then be partitioned by event date, because late rows are looked up in them. If ``quarantine``
    is set, future-dated rows are routed there before they can advance a watermark.
    """
    state_table = options.carried("open_arrivals", _OPEN_ARRIVAL_SCHEMA)
    is_late = clean.is_late()

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        if state_table.has(commit):
            return
        batch_df = clean.filter_valid_ticks(batch_df, finite_only).select(*SILVER.names)
        if quarantine:
            quarantine.append(batch_df.filter(clean.is_future_dated()), commit)
            batch_df = batch_df.filter(~clean.is_future_dated())
        state_df = state_table.read()
        with (
            cached(
                _get_arrival_bounds(batch_df, commit).union(
                    state_df.select(*_ARRIVAL_SCHEMA.names)
                )
            ) as arrivals_df,
            cached(_compute_watermarks(arrivals_df, state_df, delay)) as watermarks_df,
        ):
            stored_df = _read_duplicate_candidates(
                arrivals_df, watermarks_df, silver, commit
            )
            joined_df = batch_df.join(watermarks_df, clean.ARRIVAL_KEY, "left")
            silver.append(
                anti_join_stored(
                    clean.get_first_arrivals(joined_df.filter(~is_late)),
                    stored_df,
                    TICK.names,
                ),
                commit,
            )
            if late_ticks:
                _write_late_ticks(joined_df.filter(is_late), silver, late_ticks, commit)
            state_table.replace(
                _filter_open_arrivals(arrivals_df, watermarks_df), commit
            )

    return start_foreach_batch(bronze, write_batch, options)


def _get_arrival_bounds(batch_df: DataFrame, commit: Commit) -> DataFrame:
    """Return up to two rows per arrival, holding its minimum and maximum event times."""
    bounds_df = batch_df.groupBy(*clean.ARRIVAL_KEY).agg(
        array(F.min("event_time"), F.max("event_time")).alias("ends")
    )
    batch_no = lit(commit.number).cast("long").alias("batch_no")
    return bounds_df.select(
        *clean.ARRIVAL_KEY,
        explode(array_distinct("ends")).alias("event_time"),
        batch_no,
    )


def _compute_watermarks(
    arrivals_df: DataFrame, state_df: DataFrame, delay: timedelta
) -> DataFrame:
    # A row with an out-of-order ingest_ts must not get a watermark below the one already used to evict state.
    lower_bound_df = state_df.select(
        "topic",
        timestamp_micros(lit(_MIN_ARRIVAL_SENTINEL)).alias("ingest_ts"),
        shift_time("watermark_ts", delay).alias("event_time"),
    )
    return clean.compute_effective_watermarks(
        arrivals_df.select(*lower_bound_df.columns).union(lower_bound_df), delay
    )


def _read_duplicate_candidates(
    arrivals_df: DataFrame,
    watermarks_df: DataFrame,
    silver: AppendTable,
    commit: Commit,
) -> DataFrame:
    """Read the stored ticks that an on-time row in this batch could duplicate."""
    is_current_batch = col("batch_no") == commit.number
    event_time = col("event_time")
    time_ranges_df = (
        arrivals_df.join(watermarks_df, clean.ARRIVAL_KEY, "left")
        .groupBy("topic", "batch_no")
        .agg(
            F.min(greatest(event_time, "watermark_ts")).alias("oldest"),
            F.max(event_time).alias("newest"),
        )
        .withColumn(
            "since",
            F.min(when(is_current_batch, col("oldest"))).over(
                Window.partitionBy("topic")
            ),
        )
    )
    overlapping_batch_no = when(
        ~is_current_batch & (col("newest") >= col("since")), col("batch_no")
    )
    batch_ids, since_us = time_ranges_df.agg(
        collect_set(overlapping_batch_no), unix_micros(F.min("since"))
    ).first()
    stored_df = silver.read(
        [
            *(Commit(commit.writer, batch_id) for batch_id in batch_ids),
            *_get_other_writer_commits(silver, commit),
        ]
    )
    return stored_df.filter(
        event_time >= timestamp_micros(lit(since_us).cast("long"))
    ).select(*TICK.names)


def _get_other_writer_commits(silver: AppendTable, commit: Commit) -> list[Commit]:
    """Return commits from backfills and earlier checkpoints. An event-time filter skips most of their data."""
    return [other for other in silver.commits() if other.writer != commit.writer]


def _filter_open_arrivals(
    arrivals_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Return the arrivals containing a tick whose duplicate could still arrive on time."""
    latest_watermarks_df = watermarks_df.groupBy("topic").agg(
        F.max("watermark_ts").alias("watermark_ts")
    )
    return (
        join_lookup(
            arrivals_df,
            latest_watermarks_df,
            ["topic"],
            ["event_time", "ingest_ts"],
            "left",
        )
        .filter(~clean.is_late())
        .groupBy(*clean.ARRIVAL_KEY, "batch_no", "watermark_ts")
        .agg(F.max("event_time").alias("event_time"))
    )


def _write_late_ticks(
    df: DataFrame, silver: AppendTable, late_ticks: AppendTable, commit: Commit
) -> None:
    """Append deduplicated late ticks, excluding those already in ``silver`` or ``late_ticks``."""
    deduped_df = clean.get_first_arrivals(
        df, F.min("watermark_ts").alias("watermark_ts")
    )
    with cached(
        deduped_df.withColumn("behind_us", micros_between("event_time", "watermark_ts"))
    ) as late_df:
        dates = silver.partitions_of(late_df)
        on_time_df, stored_late_df = (
            table.read_partitions(dates).select(*TICK.names)
            for table in (silver, late_ticks)
        )
        late_ticks.append(
            anti_join_stored(late_df, on_time_df.union(stored_late_df), TICK.names),
            commit,
        )


def start_shared_silver(
    bronze: DataFrame,
    options: StreamOptions,
    silver: AppendTable,
    *,
    delay: timedelta = clean.ALLOWED_LATENESS,
    finite_only: bool = False,
) -> StreamingQuery:
    """Start a silver job that uses Spark's built-in watermark and state store.

    This is the cheapest option for a single feed, but which rows are late depends on micro-batch boundaries.
    """
    deduped_df = clean.deduplicate_ticks(
        clean.apply_watermark(clean.filter_valid_ticks(bronze, finite_only), delay)
    )
    return start_append_stream(deduped_df, silver, options)


def start_guarded_silver(
    bronze: DataFrame,
    options: StreamOptions,
    silver: AppendTable,
    *,
    quarantine: AppendTable,
    reports: AppendTable,
    delay: timedelta = clean.ALLOWED_LATENESS,
    lead: timedelta = clean.MAX_CLOCK_SKEW,
    finite_only: bool = False,
) -> StreamingQuery:
    """Start a silver job that shares one watermark across topics and quarantines future-dated ticks.

    Rows dated more than ``lead`` after their arrival are routed to ``quarantine`` before they can advance
    the watermark. Each batch appends a row to ``reports`` with the number of rows dropped as late.
    Unlike Spark's watermark, this one has microsecond precision and takes effect in the very next batch.
    """
    state_table = options.carried("recent_ticks", TICK)
    is_future = clean.is_future_dated(lead)
    is_late = clean.is_late()

    def compute_watermark(accepted_df: DataFrame) -> Column:
        max_event_us = accepted_df.agg(unix_micros(F.max("event_time"))).first()[0]
        return shift_time(
            timestamp_micros(lit(max_event_us).cast("long")), -delay
        ).alias("watermark_ts")

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        if state_table.has(commit):
            return
        state_df = state_table.read()
        watermark = compute_watermark(state_df)
        watermarked_df = batch_df.select("*", watermark)
        on_time_df = watermarked_df.filter(~is_future & ~is_late)
        quarantine.append(watermarked_df.filter(is_future), commit)
        external_df = silver.read(_get_other_writer_commits(silver, commit)).select(
            *TICK.names, watermark
        )
        external_df = external_df.filter(
            isnull("watermark_ts") | (col("event_time") > col("watermark_ts"))
        )
        stored_df = state_df.union(external_df.drop("watermark_ts"))
        silver.append(
            clean.get_first_arrivals(on_time_df).join(
                stored_df, TICK.names, "left_anti"
            ),
            commit,
        )
        counts_df = watermarked_df.agg(
            count("*").alias("valid_rows"),
            count_if(is_future).alias("future_rows"),
            count_if(~is_future & is_late).alias("late_rows"),
        )
        reports.append(
            counts_df.select(
                "*", watermark, lit(commit.number).cast("long").alias("batch_no")
            ),
            commit,
        )
        seen_df = on_time_df.select(*TICK.names).union(state_df)
        state_table.replace(
            clean.deduplicate_ticks(
                seen_df.select("*", compute_watermark(seen_df)).filter(~is_late)
            ),
            commit,
        )

    return start_foreach_batch(
        clean.filter_valid_ticks(bronze, finite_only), write_batch, options
    )
