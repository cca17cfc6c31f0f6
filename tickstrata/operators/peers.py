"""Exact top-k correlated peers per topic, computed without materializing a row per topic pair.

Topics are hashed into groups, and each pair of groups forms a tile of the correlation matrix. Matrix
products give the sufficient statistics for each tile and week. A single task accumulates a tile's
weeks incrementally and emits only each topic's top peers, so task memory depends only on group size.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bround,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from tickstrata.functions.numbers import floor_divide
from tickstrata.operators.series import minute_no, minute_returns
from tickstrata.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WEEK_MINUTES = 7 * 24 * 60
_TILE_KEY = ["low_group", "high_group"]
_PEERS_SCHEMA = (
    "topic string, peer_topic string, shared_minutes long, correlation double"
)
# Differences beyond this many decimals are floating-point error caused by summation order.
_DECIMALS = 12

_PairSums = tuple[list[str], list[str], np.ndarray]


def correlated_peers(
    series: DataFrame, top_k: int = 3, min_minutes: int = 30, group_size: int = 256
) -> DataFrame:
    """Rank each topic's peers by the Pearson correlation of returns over their shared minutes."""
    num_topics = series.agg(approx_count_distinct("topic")).first()[0]
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        1,
        math.ceil(num_topics / group_size),
        min(num_topics, math.isqrt(2 * parallelism)),
    )
    topic_group = pmod(F.hash("topic"), lit(num_groups))
    other_group = col("other_group")
    point = struct(
        pmod(minute_no(), lit(_WEEK_MINUTES)).cast("short").alias("minute"), "ret"
    )
    weekly_returns = (
        minute_returns(series)
        .groupBy("topic", floor_divide(minute_no(), _WEEK_MINUTES).alias("week"))
        .agg(collect_list(point).alias("points"))
        .select(
            "topic", "week", "points.minute", "points.ret", topic_group.alias("group")
        )
        .withColumn("other_group", explode(sequence(lit(0), lit(num_groups - 1))))
        .withColumns(
            {
                "low_group": least(topic_group, other_group),
                "high_group": greatest(topic_group, other_group),
            }
        )
    )

    def compute_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(
            _iter_tile_weeks(batches),
            lambda week: week.select(_TILE_KEY).slice(0, 1).to_pylist(),
        ):
            yield from _select_top_peers(
                *_merge_weekly_sums(map(_compute_weekly_sums, tile)), top_k, min_minutes
            )

    tiles = weekly_returns.repartition(
        min(num_groups * (num_groups + 1), 4 * parallelism), *_TILE_KEY
    )
    candidates = tiles.sortWithinPartitions(*_TILE_KEY, "week").mapInArrow(
        compute_candidates, _PEERS_SCHEMA
    )
    rank_window = Window.partitionBy("topic").orderBy(
        desc(bround("correlation", _DECIMALS)), "peer_topic"
    )
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .select("topic", "place", "peer_topic", "shared_minutes", "correlation")
    )


def _iter_tile_weeks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into one table per tile and week."""

    def iter_key_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            keys = np.column_stack(
                [batch[name].to_numpy() for name in (*_TILE_KEY, "week")]
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1, len(batch)]
            ):
                yield keys[start].tolist(), batch.slice(start, end - start)

    for _, slices in groupby(iter_key_slices(), lambda item: item[0]):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in slices])


def _compute_weekly_sums(week: pa.Table) -> _PairSums:
    """Return both groups' topics and, over each pair's shared minutes, n and the sums of x, y, xx, yy and xy."""
    minutes = week["minute"].combine_chunks()
    returns = week["ret"].combine_chunks()
    row_idx = np.repeat(np.arange(len(week)), minutes.value_lengths())
    unique_minutes, col_idx = np.unique(minutes.flatten(), return_inverse=True)
    values, present = np.zeros((2, len(week), len(unique_minutes)))
    values[row_idx, col_idx], present[row_idx, col_idx] = returns.flatten(), 1
    low_mask, high_mask = (
        week["group"].to_numpy() == week[key_col][0].as_py() for key_col in _TILE_KEY
    )
    x = values[low_mask]
    has_x = present[low_mask]
    y = values[high_mask].T
    has_y = present[high_mask].T
    sums = np.stack(
        [has_x @ has_y, x @ has_y, has_x @ y, x**2 @ has_y, has_x @ y**2, x @ y]
    )
    return (
        week["topic"].filter(low_mask).to_pylist(),
        week["topic"].filter(high_mask).to_pylist(),
        sums,
    )


def _merge_weekly_sums(weekly_sums: Iterable[_PairSums]) -> _PairSums:
    """Accumulate a tile's weekly sums incrementally and sort the result by topic name."""
    low_index = {}
    high_index = {}
    total = np.zeros((6, 0, 0))
    for low_topics, high_topics, sums in weekly_sums:
        row_idx = np.array(
            [low_index.setdefault(name, len(low_index)) for name in low_topics], int
        )
        col_idx = np.array(
            [high_index.setdefault(name, len(high_index)) for name in high_topics], int
        )
        pad_widths = np.subtract((6, len(low_index), len(high_index)), total.shape)
        total = np.pad(total, [(0, width) for width in pad_widths])
        total[:, row_idx[:, None], col_idx] += sums
    for axis, topic_index in ((1, low_index), (2, high_index)):
        total = total.take(
            np.array([topic_index[name] for name in sorted(topic_index)], int), axis
        )
    return sorted(low_index), sorted(high_index), total


def _select_top_peers(
    low_topics: list[str],
    high_topics: list[str],
    sums: np.ndarray,
    top_k: int,
    min_minutes: int,
) -> Iterator[pa.RecordBatch]:
    count, x, y, xx, yy, xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        centered_xx = xx - x * x / count
        centered_yy = yy - y * y / count
        correlation = ((xy - x * y / count) / np.sqrt(centered_xx * centered_yy)).clip(
            -1, 1
        )
    tolerance = 10.0**-_DECIMALS
    valid_mask = (
        (count >= min_minutes)
        & (centered_xx > tolerance * xx)
        & (centered_yy > tolerance * yy)
    )
    scores = np.where(valid_mask, correlation, -np.inf)
    if low_topics == high_topics:
        scores[np.tril_indices(len(low_topics))] = -np.inf
        orientations = [(low_topics, low_topics, np.maximum(scores, scores.T), count)]
    else:
        orientations = [
            (low_topics, high_topics, scores, count),
            (high_topics, low_topics, scores.T, count.T),
        ]
    for topics, peers, score_matrix, shared_minutes in orientations:
        top_indices = np.argsort(
            -np.around(score_matrix, _DECIMALS), axis=1, kind="stable"
        )[:, :top_k]
        records = [
            (
                topics[row],
                peers[column],
                int(shared_minutes[row, column]),
                score_matrix[row, column],
            )
            for (row, _), column in np.ndenumerate(top_indices)
            if score_matrix[row, column] > -np.inf
        ]
        if records:
            names = ["topic", "peer_topic", "shared_minutes", "correlation"]
            yield pa.record_batch(
                [list(column) for column in zip(*records)], names=names
            )
