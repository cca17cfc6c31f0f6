"""Query plan optimizations: a predicate pushdown barrier, and joins for inputs of very different sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, inline, lit, pmod, struct

from tickstrata.session import fits_broadcast


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in a way that stops downstream filters from re-evaluating them.

    Catalyst pushes a filter through a projection by inlining the projected expression, so each
    predicate would parse the row again. Filters on a generator's output are not pushed down.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one row per join key.

    The lookup is broadcast if it is under the session's threshold. Otherwise the join is salted with a
    hash of ``salt_cols``. The salt count grows with the cluster size, and adaptive query execution splits
    any partitions that are still skewed. The salt is deterministic, so task retries are consistent.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(join_keys), how)
    # The lookup is replicated once per salt, so scale with the square root of the parallelism.
    num_salts = 8 * math.isqrt(rows.sparkSession.sparkContext.defaultParallelism)
    salted = rows.withColumn("_salt", pmod(F.hash(*salt_cols), lit(num_salts)))
    # Unlike explode, unpivot scales the optimizer's size estimate, so the replicated lookup is not underestimated.
    salts = [lit(salt).alias(f"_way_{salt}") for salt in range(num_salts)]
    replicated_lookup = lookup.unpivot(lookup.columns, salts, "_way", "_salt").drop(
        "_way"
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def anti_join_stored(
    rows: DataFrame, stored: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key does not exist in ``stored``.

    An anti join can only broadcast its right side. For a small batch, a broadcast semi join first
    reduces ``stored`` to the matching keys, so the full table is scanned but never shuffled.
    """
    join_keys = list(join_keys)
    if fits_broadcast(batch_keys := rows.select(join_keys)) and not fits_broadcast(
        stored
    ):
        stored = stored.join(broadcast(batch_keys), join_keys, "left_semi")
    return rows.join(stored, join_keys, "left_anti")
