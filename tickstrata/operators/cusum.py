"""The symmetric CUSUM filter: detect events where cumulative price drift exceeds a threshold.

The filter resets after each event, so unlike a running total it cannot be pre-aggregated per block.
Instead, all blocks are scanned in parallel from zero, and a block is rescanned while its initial sums
differ from its predecessor's final sums. Scans with different initial sums agree after their first
shared reset, so this usually converges on the second pass, and a topic never needs more passes than it
has blocks. Each pass materializes only the rescanned blocks. The result always matches a sequential scan.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tickstrata.functions.times import DAY, MINUTE, time_bucket_index, time_bucket_start
from tickstrata.operators.ordered import previous_row
from tickstrata.operators.series import minute_no, with_prior_window_aggregates
from tickstrata.session import register_pickle_by_value
from tickstrata.sources.storage import materialize

register_pickle_by_value(__name__)

_BLOCK_KEY = ["topic", "block"]
_SCAN_SCHEMA = "up double, down double, minutes array<long>, drifts array<double>"


def _scan(
    minutes: pa.Array,
    returns: pa.Array,
    up_sums: pa.Array,
    down_sums: pa.Array,
    threshold: float,
) -> pa.Array:
    """Run the filter vectorized across blocks; return their final sums and each event's minute and signed drift."""
    sizes = returns.value_lengths().to_numpy()
    flat_returns = returns.flatten().to_numpy()
    offsets = np.append(0, np.cumsum(sizes))
    longest_first = np.argsort(-sizes)
    starts = offsets[longest_first]
    signs = np.array([[1.0], [-1.0]])
    sums = np.stack([up_sums.to_numpy(), down_sums.to_numpy()])[:, longest_first]
    drifts = np.zeros(len(flat_returns))
    for step, num_active in enumerate(len(sizes) - np.cumsum(np.bincount(sizes))[:-1]):
        positions = starts[:num_active] + step
        active_sums = sums[:, :num_active]
        np.maximum(active_sums + signs * flat_returns[positions], 0.0, out=active_sums)
        if active_sums.max() > threshold:
            side_idx, block_idx = np.nonzero(active_sums > threshold)
            drifts[positions[block_idx]] = (
                active_sums[side_idx, block_idx] * signs[side_idx, 0]
            )
            active_sums[:, block_idx] = 0.0
    event_idx = np.flatnonzero(drifts)
    event_offsets = pa.array(np.searchsorted(event_idx, offsets), pa.int32())
    events = [
        pa.ListArray.from_arrays(event_offsets, values)
        for values in (minutes.flatten().take(event_idx), drifts[event_idx])
    ]
    final_sums = sums[:, np.argsort(longest_first)]
    return pa.StructArray.from_arrays(
        [*final_sums, *events], ["up", "down", "minutes", "drifts"]
    )


def detect_cusum_events(
    series: DataFrame, threshold: float = 0.01, block: timedelta = 30 * DAY
) -> DataFrame:
    """Return one row per window where cumulative log returns exceed ``threshold`` in either direction."""

    @arrow_udf(_SCAN_SCHEMA)
    def scan_udf(
        minutes: pa.Array, returns: pa.Array, up_sums: pa.Array, down_sums: pa.Array
    ) -> pa.Array:
        return _scan(minutes, returns, up_sums, down_sums, threshold)

    def scan_blocks(blocks: DataFrame) -> DataFrame:
        return blocks.withColumn(
            "scan", scan_udf("steps.minute", "steps.move", "up", "down")
        )

    log_return = log(col("avg_price") / col("before.avg_price"))
    step = struct(
        minute_no().alias("minute"), coalesce(log_return, lit(0.0)).alias("move")
    )
    initial_blocks = (
        with_prior_window_aggregates(
            series, before=previous_row("window_start", "avg_price")
        )
        .groupBy("topic", time_bucket_index("window_start", block).alias("block"))
        .agg(sort_array(collect_list(step)).alias("steps"))
        .withColumns({"up": lit(0.0), "down": lit(0.0)})
    )
    first_pass = materialize(
        scan_blocks(initial_blocks).withColumn("pass_no", lit(0)), "cusum"
    )
    steps = first_pass.select(*_BLOCK_KEY, "steps")
    scans = first_pass.drop("steps")
    while not (stale_blocks := _find_stale_blocks(scans)).isEmpty():
        scans = scans.unionByName(
            materialize(
                scan_blocks(steps.join(stale_blocks, _BLOCK_KEY)).drop("steps"), "cusum"
            )
        )
    return _number_events(
        scans.join(_get_latest_sums(scans), [*_BLOCK_KEY, "pass_no"], "left_semi")
    )


def _get_latest_sums(scans: DataFrame) -> DataFrame:
    """Return each block's latest pass number, with its ``start`` and ``end`` sums."""
    sums = struct(
        "pass_no",
        struct("up", "down").alias("start"),
        struct("scan.up", "scan.down").alias("end"),
    )
    return (
        scans.groupBy(*_BLOCK_KEY)
        .agg(F.max(sums).alias("latest"))
        .select(*_BLOCK_KEY, "latest.*")
    )


def _find_stale_blocks(scans: DataFrame) -> DataFrame:
    """Return the blocks with stale initial sums, with the corrected sums as ``up`` and ``down``."""
    return (
        _get_latest_sums(scans)
        .withColumn(
            "due", lag("end").over(Window.partitionBy("topic").orderBy("block"))
        )
        .filter(col("due") != col("start"))
        .select(*_BLOCK_KEY, "due.*", (col("pass_no") + 1).alias("pass_no"))
    )


def _number_events(scans: DataFrame) -> DataFrame:
    counts = scans.select(*_BLOCK_KEY, size("scan.minutes").alias("count"))
    prior_event_count = F.sum("count").over(
        Window.partitionBy("topic").orderBy("block")
    ) - col("count")
    events = arrays_zip(
        col("scan.minutes").alias("minute"), col("scan.drifts").alias("drift")
    )
    return (
        scans.join(counts.withColumn("earlier", prior_event_count), _BLOCK_KEY)
        .select("topic", "earlier", posexplode(events).alias("index", "event"))
        .select(
            "topic",
            time_bucket_start(col("event.minute"), MINUTE).alias("window_start"),
            (col("earlier") + col("index") + 1).alias("event_no"),
            when(col("event.drift") > 0, "up").otherwise("down").alias("direction"),
            F.abs("event.drift").alias("drift"),
        )
    )
