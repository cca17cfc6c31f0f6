"""Order-dependent columns for series that are too long for one task.

A window partitioned by topic alone would sort the busiest feed's whole history on one core. These
operators split each series into blocks, process the blocks in parallel, and pass only a summary or a
short overlap from one block to the next. Blocks depend only on the data, so task retries are deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    struct,
)

from tickstrata.functions.numbers import as_column, floor_divide


class RunningAggregate(NamedTuple):
    """A value expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_max(value: Column | str) -> RunningAggregate:
    """Define the maximum over all preceding rows, null for the first row."""
    return RunningAggregate(as_column(value), F.max, greatest)


def running_sum(value: Column | str) -> RunningAggregate:
    """Define the sum over all preceding rows, 0 for the first row."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def previous_row(order: str, *columns: str) -> RunningAggregate:
    """Select the previous row as a struct, regardless of gaps. ``order`` must be unique in the series."""
    return running_max(struct(order, *columns))


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    block: Column,
    order: Sequence[str],
    overall: Mapping[str, RunningAggregate] | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all preceding rows with the same key, excluding the current row.

    Aggregates in ``overall`` cover all of the key's rows instead. ``block`` must be non-decreasing in
    ``order``, and neither it nor the key may be null. A task processes either one block's rows or one
    summary row per block.
    """
    block_key = [*key, "_block"]
    block_window = Window.partitionBy(*key).orderBy("_block")
    prior_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_window = Window.partitionBy(*block_key).orderBy(*order)
    prior_rows = row_window.rowsBetween(Window.unboundedPreceding, -1)
    # Filter nulls up front: the join would add this filter to one side only, preventing shuffle reuse.
    block_rows = rows.withColumn("_block", block).filter(
        reduce(and_, map(isnotnull, block_key))
    )
    block_summaries = block_rows.groupBy(*block_key).agg(
        *(
            agg.fold(agg.fold(agg.value)).over(prior_blocks).alias(f"_{name}")
            for name, agg in aggregates.items()
        ),
        *(
            agg.fold(agg.fold(agg.value)).over(all_blocks).alias(name)
            for name, agg in (overall or {}).items()
        ),
    )
    return (
        block_rows.withColumns(
            {
                name: agg.fold(agg.value).over(prior_rows)
                for name, agg in aggregates.items()
            }
        )
        .join(block_summaries, block_key, "left")
        .withColumns(
            {
                name: agg.merge(col(f"_{name}"), col(name))
                for name, agg in aggregates.items()
            }
        )
        .drop("_block", *(f"_{name}" for name in aggregates))
    )


def with_seq_no(
    rows: DataFrame,
    key: Sequence[str],
    block: Column,
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Number each key's rows as ``seq_no``, from 1 to ``seq_count``, and add any running ``aggregates``."""
    count = running_sum(lit(1))
    numbered = with_running_aggregates(
        rows, key, block, order, {"seq_count": count}, seq_no=count, **aggregates
    )
    return numbered.withColumn("seq_no", col("seq_no") + 1)


def with_lookback(
    rows: DataFrame,
    key: Sequence[str],
    position: Column,
    max_lookback: int,
    block_size: int,
    *column_builders: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``max_lookback`` along an integer ``position``.

    The tail of each block is replicated into the next, so blocks are independent and one shuffle is
    enough. Each of ``column_builders`` receives a window ordered by position, to which it may add a
    frame, and may reference columns added by earlier builders.
    """
    position_col = col("_position")
    source_block = floor_divide(position_col, block_size)
    target_blocks = sequence(
        source_block, floor_divide(position_col + max_lookback, block_size)
    )
    block_rows = rows.withColumn("_position", position).withColumn(
        "_block", explode(target_blocks)
    )
    for build_columns in column_builders:
        block_rows = block_rows.withColumns(
            build_columns(Window.partitionBy(*key, "_block").orderBy(position_col))
        )
    return block_rows.filter(col("_block") == source_block).drop("_position", "_block")
