"""Two-tier retention: keep recent raw ticks and roll up expired ticks into hourly summaries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickstrata.functions.times import DAY, HOUR, floor_time
from tickstrata.operators.aggregate import mean_price, sum_columns, tick_totals
from tickstrata.schemas import DOUBLE, LONG, STRING, TICK, TIMESTAMP, schema
from tickstrata.sources.layouts import partition_by_date
from tickstrata.sources.storage import Folder
from tickstrata.sources.tables import Commit, VersionedTable

_HOURLY_KEY_SCHEMA = schema(topic=STRING, hour_start=TIMESTAMP)
HOURLY_SUMMARY_SCHEMA = schema(
    _HOURLY_KEY_SCHEMA,
    tick_count=LONG,
    price_sum=DOUBLE,
    total_volume=DOUBLE,
    low_price=DOUBLE,
    high_price=DOUBLE,
)


class TieredTicks:
    """Tiered tick storage under ``base``. Raw ticks expire ``retention`` after their event date.

    Files written by this instance are deleted as soon as they are no longer in use. Files from earlier
    processes are listed by each table's ``superseded`` for external cleanup.
    """

    def __init__(self, base: Folder, retention: timedelta = DAY):
        self.ticks = VersionedTable(
            base / "ticks", TICK, partition_by_date("event_time"), keep=0
        )
        self.summaries = VersionedTable(
            base / "summaries",
            HOURLY_SUMMARY_SCHEMA,
            partition_by_date("hour_start"),
            keep=0,
        )
        self.retention = retention

    def run(self, run_date: date, new_ticks: DataFrame) -> None:
        """Store a day's clean ticks and roll up expired ones. Days must run in order; completed days are skipped.

        Summaries are written before ticks, each in one atomic commit identified by the run date.
        """
        commit = Commit("day", run_date.toordinal())
        summary_commit, tick_commit = (
            table.last_commit() or Commit("day")
            for table in (self.summaries, self.ticks)
        )
        if tick_commit >= commit:
            return
        if summary_commit not in (tick_commit, commit):
            raise ValueError(
                f"The run of {date.fromordinal(summary_commit.number)} stopped midway; repeat it first"
            )
        cutoff = run_date - self.retention
        expired_dates = {
            name
            for name in self.ticks.partitions()
            if name < cutoff.isoformat() and name[0] != "+"
        }
        is_expired = self.ticks.partitioning.value < lit(cutoff)
        new_ticks = new_ticks.select(*TICK.names)
        if summary_commit != commit:
            rollups = _aggregate_hourly(
                new_ticks.filter(is_expired).union(self.ticks.read(expired_dates))
            )
            self.summaries.merge(
                rollups,
                lambda existing, updates: _added(existing.unionByName(updates)),
                commit,
            )
        recent_ticks = new_ticks.filter(~is_expired)
        recent_dates = self.ticks.partitions_of(recent_ticks)
        self.ticks.replace(
            recent_ticks.union(self.ticks.read(recent_dates)),
            commit,
            recent_dates | expired_dates,
        )

    def series(self) -> DataFrame:
        """Return hourly aggregates for each topic across both tiers."""
        raw = _aggregate_hourly(self.ticks.read()).withColumn("tier", lit("raw"))
        # Between a run's two commits, an expiring hour exists in both tiers, so prefer the summary.
        raw = raw.join(self.summaries.read(), _HOURLY_KEY_SCHEMA.names, "left_anti")
        hourly = raw.unionByName(
            self.summaries.read().withColumn("tier", lit("summary"))
        )
        return hourly.select(
            *_HOURLY_KEY_SCHEMA.names,
            "tier",
            "tick_count",
            mean_price(),
            "low_price",
            "high_price",
            "total_volume",
        )


def _aggregate_hourly(ticks: DataFrame) -> DataFrame:
    grouped = ticks.groupBy("topic", floor_time("event_time", HOUR).alias("hour_start"))
    return grouped.agg(
        *tick_totals(),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )


def _added(summaries: DataFrame) -> DataFrame:
    min_max_aggs = F.min("low_price").alias("low_price"), F.max("high_price").alias(
        "high_price"
    )
    return summaries.groupBy(*_HOURLY_KEY_SCHEMA.names).agg(
        *sum_columns(), *min_max_aggs
    )
