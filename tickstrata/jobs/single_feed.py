"""Migrate a single-instrument deployment whose tables have a string ``timestamp`` and no topic column."""

from tickstrata.operators.aggregate import window_stats
from tickstrata.operators.clean import filter_valid_ticks
from tickstrata.schemas import FEED_GOLD, FEED_TICK, require_schema
from tickstrata.sources.datasets import read_stored_table
from tickstrata.sources.storage import Folder
from tickstrata.sources.tables import VersionedTable


def rebuild_feed(source: Folder, target: Folder) -> VersionedTable:
    """Rebuild ``silver`` and ``gold`` under ``target`` from an existing bronze or silver table; return gold.

    No ticks are dropped as late. The source may be Parquet or Delta. All three folders are validated
    before any write.
    """
    silver = VersionedTable(target / "silver", FEED_TICK)
    gold = VersionedTable(target / "gold", FEED_GOLD)
    if not source.exists():
        raise FileNotFoundError(f"There is no table at {source.path}")
    valid_ticks = filter_valid_ticks(
        require_schema(read_stored_table(source, FEED_TICK), FEED_TICK)
    )
    silver.replace(
        valid_ticks.groupBy(*FEED_TICK.names[:-1])
        .agg({"ingest_ts": "min"})
        .toDF(*FEED_TICK.names)
    )
    gold.replace(window_stats(silver.read(), keys=()))
    return gold
