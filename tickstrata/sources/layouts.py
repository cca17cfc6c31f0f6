"""Table partitioning schemes and storage layout validation. A partition is the unit that a merge rewrites."""

import math
from collections.abc import Iterator, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, lit, pmod, sequence
from pyspark.sql.types import DataType, IntegerType

from tickstrata.functions.times import DAY, HOUR, MINUTE, time_bucket_index, utc_date
from tickstrata.schemas import DATE, LONG
from tickstrata.sources.storage import Folder

# Maximum minutes per partition, summed over its topics, that ``Grid.sized_for`` targets.
CELL_MINUTES = 250_000
# Metadata directories that identify other table formats.
_OTHER_FORMATS = {"_delta_log": "Delta", ".hoodie": "Hudi", "metadata": "Iceberg"}


class Partitioning(NamedTuple):
    """A partition column: its name, its data type and the expression that computes it."""

    name: str
    kind: DataType
    value: Column


def partition_by_date(time_col: str, partition_col: str = "event_date") -> Partitioning:
    """Partition by the UTC date of a timestamp."""
    return Partitioning(partition_col, DATE, utc_date(time_col))


def partition_by_hash(key_col: str, num_buckets: int) -> Partitioning:
    """Partition into a fixed number of hash buckets."""
    return Partitioning(
        f"bucket_of_{num_buckets}",
        IntegerType(),
        pmod(F.hash(key_col), lit(num_buckets)),
    )


class Grid(NamedTuple):
    """A scheme with one partition (cell) per time interval and topic hash bucket, fixed at table creation."""

    span: timedelta = HOUR
    buckets: int = 8

    @classmethod
    def sized_for(
        cls, df: DataFrame, spans: Sequence[timedelta] = (DAY, 6 * HOUR, HOUR)
    ) -> "Grid":
        """Return the coarsest grid whose partitions stay within ``CELL_MINUTES`` for the topic count of ``df``."""
        num_topics = max(df.agg(approx_count_distinct("topic")).first()[0], 1)
        span = next(
            (span for span in spans if num_topics * (span // MINUTE) <= CELL_MINUTES),
            spans[-1],
        )
        return cls(span, math.ceil(num_topics * (span // MINUTE) / CELL_MINUTES))

    def cell(self, time_col: Column | str) -> Column:
        """Return a row's partition ID. IDs for consecutive intervals of a hash bucket differ by ``buckets``."""
        return time_bucket_index(time_col, self.span) * self.buckets + pmod(
            F.hash("topic"), lit(self.buckets)
        )

    def cells(self, start_time: Column | str, end_time: Column | str) -> Column:
        """Return the partition IDs that cover an inclusive time range for a row's topic."""
        return sequence(self.cell(start_time), self.cell(end_time), lit(self.buckets))

    def by(self, time_col: str) -> Partitioning:
        """Return this grid's partitioning on a timestamp column."""
        return Partitioning(
            f"cell_{self.span // MINUTE}m_x{self.buckets}", LONG, self.cell(time_col)
        )


def require_parquet(folder: Folder) -> None:
    """Raise ValueError if the directory holds another table format, which must be read through its own metadata."""
    for marker, fmt in _OTHER_FORMATS.items():
        if (folder / marker).exists():
            raise ValueError(
                f"{folder.path} holds a table in {fmt} format, which must not be used as plain Parquet"
            )


def require_layout(folder: Folder, partitioning: Partitioning | None) -> None:
    """Raise ValueError if existing files are partitioned differently, since mixed layouts cannot be read."""
    expected = partitioning.name if partitioning else "nothing"
    if (actual := next(_partition_levels(folder), expected)) != expected:
        raise ValueError(f"{folder.path} is partitioned by {actual}, not by {expected}")


def _partition_levels(folder: Folder) -> Iterator[str]:
    """Yield partition column names found in a table, newest entries first, or "nothing" for unpartitioned files."""
    for name in reversed(folder.names()):
        partition_col, separator, _ = name.partition("=")
        if name.endswith(".parquet"):
            yield "nothing"
        elif separator and partition_col != "commit":
            yield partition_col
        elif name[0] not in "_." and not (folder / name).is_file():
            yield from _partition_levels(folder / name)
