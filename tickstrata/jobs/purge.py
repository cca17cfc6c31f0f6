"""Purge invalid ticks from silver and recompute the affected gold windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, when, zeroifnull

from tickstrata.operators.aggregate import WINDOW_KEY, window_start, window_stats
from tickstrata.operators.clean import is_future_dated, is_valid
from tickstrata.operators.serve import flatten_window
from tickstrata.schemas import TICK
from tickstrata.sources.storage import materialize
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable


def purge(
    silver: VersionedTable, gold: VersionedTable, quarantine: AppendTable
) -> None:
    """Move non-finite and future-dated ticks to ``quarantine``, and recompute or delete their windows.

    Only affected partitions are rewritten. Silver is updated last, so a retry after a partial failure
    finds the same ticks again. A run that finds no invalid ticks writes nothing.
    """
    should_purge = ~is_valid(finite_only=True) | is_future_dated()
    join_keys = list(WINDOW_KEY)
    purged_ticks = materialize(silver.read().filter(should_purge), "purged_ticks")
    if not (partitions := silver.partitions_of(purged_ticks)):
        return
    quarantine.insert_missing(purged_ticks, TICK.names, Commit.fresh("purge"))
    valid_ticks = silver.read(partitions).filter(~should_purge)

    def recompute_windows(existing: DataFrame, affected: DataFrame) -> DataFrame:
        window_ticks = valid_ticks.select("*", window_start()).join(
            affected, join_keys, "left_semi"
        )
        recomputed = flatten_window(window_stats(window_ticks)).withColumn(
            "origin", lit("updated")
        )
        return existing.join(affected, join_keys, "left_anti").unionByName(
            recomputed, allowMissingColumns=True
        )

    gold.merge(
        purged_ticks.select("topic", window_start()).distinct(), recompute_windows
    )
    silver.replace(valid_ticks, partitions=partitions)


def get_purge_outcomes(gold: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return each pre-purge gold window with its outcome ('kept', 'recomputed' or 'deleted') and current values."""
    counts = quarantine.groupBy("topic", window_start()).count()
    outcome = (
        when(isnull("count"), "kept")
        .when(isnull("avg_price"), "deleted")
        .otherwise("recomputed")
    )
    return gold.join(counts, list(WINDOW_KEY), "full").select(
        *WINDOW_KEY,
        outcome.alias("outcome"),
        zeroifnull("count").alias("purged_ticks"),
        "avg_price",
        "total_volume",
    )
