"""Skew handling for bursts: time ranges with too many ticks to sort in a single task.

A crash or a stuck clock can put a large share of all ticks into one time block. Blocks are therefore
also split at range boundaries sampled from the rows, which are densest where the data is. The
boundaries affect only how work is partitioned, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickstrata.operators.shaping import with_pushdown_barrier

PIECES_PER_CORE = 8
MAX_PIECES = 2**14


def piece_count(rows: DataFrame) -> int:
    """Return the target number of ranges: ``PIECES_PER_CORE`` per core, capped at ``MAX_PIECES``."""
    return min(
        PIECES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism, MAX_PIECES
    )


class RangePartitioner:
    """Splits ``rows`` into sort key ranges of similar size.

    The boundaries are the rows with the smallest hashes, so they are deterministic across task retries.
    ``rows`` may be any cheap proxy for the data to be partitioned, such as bronze for its clean ticks.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str]):
        self._halvings = (piece_count(rows) - 1).bit_length()
        self._key = struct(*order)
        keys_by_hash = rows.select(*order, xxhash64(*order).alias("_draw")).orderBy(
            "_draw", *order
        )
        self._edges = (
            keys_by_hash.limit(2**self._halvings - 1)
            .agg(sort_array(collect_list(self._key)))
            .scalar()
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``piece``, the number of boundaries at or before each row, found by binary search.

        It is non-decreasing in sort order, so adding it to a block index gives a unique sub-block index.
        """
        range_index = col("_passed")
        indexed = rows.withColumns({"_key": self._key, "_passed": lit(0)})
        for bit in reversed(range(self._halvings)):
            candidate_index = range_index + 2**bit
            next_index = when(
                get(self._edges, candidate_index - 1) <= col("_key"), candidate_index
            ).otherwise(range_index)
            indexed = indexed.withColumn("_passed", next_index)
        return with_pushdown_barrier(indexed, piece=range_index).drop("_key", "_passed")
