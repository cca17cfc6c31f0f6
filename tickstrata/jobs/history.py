"""Batch jobs that load historical data files into tables. No ticks are dropped as late."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickstrata import schemas
from tickstrata.jobs.backfill import report_rejected_files
from tickstrata.operators import history
from tickstrata.operators.aggregate import WINDOW_KEY, window_stats
from tickstrata.operators.clean import get_first_arrivals, filter_valid_ticks
from tickstrata.operators.ingest import with_ingest_ts
from tickstrata.operators.shaping import join_lookup
from tickstrata.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema
from tickstrata.sources.layouts import Grid
from tickstrata.sources.storage import Folder
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable

# A delivery covers a long time range for one topic, so each partition spans a long period and few topics.
CANDLE_GRID = Grid(timedelta(weeks=1), 64)
CANDLE_SCHEMA = schema(
    topic=STRING,
    minute_start=TIMESTAMP,
    price=DOUBLE,
    volume=DOUBLE,
    file_id=LONG,
    line_no=LONG,
    versions=LONG,
    delivered_at=TIMESTAMP,
)


def extract_history_ticks(
    files: DataFrame, lines: DataFrame, quarantine: Folder
) -> DataFrame:
    """Parse ticks from all mapped files. Unmapped files are skipped and reported in ``quarantine``."""
    unmapped_files = history.infer_file_layouts(files, lines).filter(
        ~history.is_mapped()
    )
    report_rejected_files(
        unmapped_files.select("file_id", "file_name", "missing"), quarantine
    )
    return history.parse_history_ticks(files, lines)


def load_history(ticks: DataFrame, base: Folder) -> VersionedTable:
    """Build bronze, silver and gold under ``base`` from historical ticks only, and return gold.

    Each run overwrites all three tables, so ``base`` must not be shared with the streaming jobs.
    """
    bronze = VersionedTable(base / "bronze", schemas.BRONZE)
    silver = VersionedTable(base / "silver", schemas.SILVER)
    gold = VersionedTable(base / "gold", schemas.GOLD)
    bronze.replace(with_ingest_ts(ticks))
    silver.replace(get_first_arrivals(filter_valid_ticks(bronze.read())))
    gold.replace(window_stats(silver.read()))
    return gold


def merge_into_silver(ticks: DataFrame, silver: AppendTable) -> None:
    """Insert valid historical ticks that are missing from ``silver``, regardless of age."""
    candidates = with_ingest_ts(filter_valid_ticks(ticks)).withColumn(
        "origin", lit("history")
    )
    silver.insert_missing(
        candidates.select(*silver.columns.names),
        schemas.TICK.names,
        Commit.fresh("history"),
    )


def fill_gold_gaps(files: DataFrame, lines: DataFrame, gold: VersionedTable) -> None:
    """Backfill missing minutes within each topic's existing time range from historical candles."""
    topic_ranges = (
        gold.read()
        .groupBy("topic")
        .agg(F.min("window_start").alias("first"), F.max("window_start").alias("last"))
    )
    versions = history.to_candle_versions(history.parse_history_records(files, lines))
    in_range = join_lookup(
        versions, topic_ranges, ["topic"], ["file_id", "line_no"]
    ).filter(col("minute_start").between(col("first"), col("last")))
    candidates = history.get_latest_candles(in_range).select(
        "topic",
        col("minute_start").alias("window_start"),
        col("price").alias("avg_price"),
        col("volume").alias("total_volume"),
        lit("history").alias("origin"),
    )

    def insert_missing(existing: DataFrame, candles: DataFrame) -> DataFrame:
        return candles.join(existing, list(WINDOW_KEY), "left_anti").unionByName(
            existing
        )

    gold.merge(candidates, insert_missing)


def quarantine_bad_lines(
    files: DataFrame, lines: DataFrame, quarantine: Folder
) -> DataFrame:
    """Write lines that fail validation to ``quarantine`` with their raw text, and return the written rows."""
    violations = history.find_rule_violations(files, lines)
    table = VersionedTable(quarantine, violations.schema)
    table.replace(violations)
    return table.read()


class CandleStore:
    """Incrementally loaded store of the most recently delivered candle for each topic and minute.

    A load records its input files first, then merges them under the same commit. If it fails between
    the two steps, the next load completes it, so each file is processed exactly once.
    """

    def __init__(self, base: Folder, grid: Grid = CANDLE_GRID):
        self.candles = VersionedTable(
            base / "candles", CANDLE_SCHEMA, grid.by("minute_start")
        )
        self.loaded_files = AppendTable(base / "loaded_files", schemas.HISTORY_FILE)

    def load(self, files: DataFrame, lines: DataFrame) -> None:
        """Upsert candles from the ``files`` that have not been loaded yet."""
        commits = self.loaded_files.commits()
        if commits and not self.candles.has(commits[-1]):
            self._merge(commits[-1], lines)
        new_files = files.join(self.loaded_files.read(), "file_id", "left_anti")
        if not new_files.isEmpty():
            commit = Commit("load", len(commits))
            self.loaded_files.append(new_files, commit)
            self._merge(commit, lines)

    def _merge(self, commit: Commit, lines: DataFrame) -> None:
        new_candles = history.build_history_candles(
            self.loaded_files.read([commit]), lines
        )
        self.candles.merge(
            new_candles,
            lambda existing, updates: history.get_latest_candles(
                updates.unionByName(existing)
            ),
            commit,
        )
