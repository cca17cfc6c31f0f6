"""Jobs that recover data dropped by the streaming pipeline and prepare gold for repairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, struct

from tickstrata import schemas
from tickstrata.functions.times import utc_date
from tickstrata.operators.aggregate import build_daily_changelog
from tickstrata.operators.clean import get_first_arrivals, filter_valid_ticks
from tickstrata.operators.ingest import (
    repair_ticks,
    drop_incomplete_ticks,
    with_ingest_ts,
)
from tickstrata.operators.serve import flatten_window
from tickstrata.sources.layouts import Grid, Partitioning, partition_by_date
from tickstrata.sources.storage import Folder
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable
from tickstrata.streaming.gold import mergeable_gold

REBUILT_SILVER_SCHEMA = schemas.schema(
    schemas.SILVER, event_date=schemas.DATE, copies=schemas.LONG
)

_RECOVERY_WRITER = "recovery"


def read_recovered_ticks(bronze: AppendTable) -> DataFrame:
    """Read the bronze rows that were recovered from dead letters."""
    return bronze.read(_get_recovery_commits(bronze))


def replay_dead_letters(dead_letters: AppendTable, bronze: AppendTable) -> None:
    """Append repairable dead letters to bronze, skipping those already replayed.

    The dead-letter table is never modified; ``get_unrecoverable_dead_letters`` returns the unrepairable rows.
    Ticks are ingested at replay time, so a running silver job drops old ones as late; ``rebuild_silver``
    includes them.
    """
    repairable = dead_letters.read().filter(~col("reason").isin("empty", "malformed"))
    ticks = with_ingest_ts(drop_incomplete_ticks(repair_ticks(repairable)))
    # Messages from text files have no partition or offset, so the key also includes the tick columns.
    dedup_key = struct(*schemas.TICK.names, "partition_no", "msg_offset").alias(
        "identity"
    )
    new_ticks = ticks.select("*", dedup_key).join(
        read_recovered_ticks(bronze).select(dedup_key), "identity", "left_anti"
    )
    bronze.append(
        new_ticks, Commit(_RECOVERY_WRITER, len(_get_recovery_commits(bronze)))
    )


def get_unrecoverable_dead_letters(dead_letters: AppendTable) -> DataFrame:
    """Return the dead letters that still lack a price, volume or event time after repair."""
    is_incomplete = isnull("price") | isnull("volume") | isnull("event_time")
    return (
        repair_ticks(dead_letters.read())
        .filter(is_incomplete)
        .select(*dead_letters.columns.names)
    )


def _get_recovery_commits(bronze: AppendTable) -> list[Commit]:
    return [commit for commit in bronze.commits() if commit.writer == _RECOVERY_WRITER]


def merge_late_ticks(late_ticks: AppendTable, silver: AppendTable) -> None:
    """Insert ticks dropped by the watermark into ``silver``, skipping those already present."""
    silver.insert_missing(late_ticks.read(), schemas.TICK.names, Commit.fresh("late"))


def rebuild_silver(bronze: DataFrame, target: Folder) -> VersionedTable:
    """Overwrite the table at ``target`` with deduplicated, finite, valid bronze ticks, including late ones."""
    valid_ticks = filter_valid_ticks(
        schemas.require_schema(bronze, schemas.BRONZE), finite_only=True
    )
    ticks = get_first_arrivals(valid_ticks, count("*").alias("copies"))
    silver = VersionedTable(
        target, REBUILT_SILVER_SCHEMA, partition_by_date("event_time")
    )
    silver.replace(ticks.withColumn("event_date", utc_date("event_time")))
    return silver


def import_gold(
    gold: DataFrame, target: Folder, origin: str, grid: Grid = Grid()
) -> VersionedTable:
    """Copy another deployment's gold into a mergeable table, tagging its windows with ``origin``."""
    table = mergeable_gold(target, grid)
    table.replace(flatten_window(gold).withColumn("origin", lit(origin)))
    return table


def publish_daily_changes(bronze: DataFrame, target: Folder) -> VersionedTable:
    """Write a changelog of the gold windows inserted or updated each day, partitioned by arrival date."""
    changes = build_daily_changelog(
        get_first_arrivals(filter_valid_ticks(bronze, finite_only=True))
    )
    partitioning = Partitioning("snapshot_date", schemas.DATE, col("snapshot_date"))
    table = VersionedTable(target, changes.schema, partitioning)
    table.replace(changes)
    return table
