"""Schema evolution that adds the trade ``side`` payload field to an existing pipeline.

Bronze and silver keep their checkpoints and data files, since Parquet reads the new column as null in
old files. Spark cannot change an aggregation's state schema, so gold starts a new checkpoint,
re-aggregates silver, and atomically replaces the old table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tickstrata.functions.numbers import sum_where
from tickstrata.operators.aggregate import window_stats
from tickstrata.operators.clean import filter_valid_ticks
from tickstrata.operators.ingest import with_string_field
from tickstrata.schemas import (
    ADDRESSED_BRONZE,
    DOUBLE,
    GOLD,
    STRING,
    TICK,
    TIMESTAMP,
    schema,
)
from tickstrata.session import cached
from tickstrata.sources.kafka import KafkaSource
from tickstrata.sources.layouts import partition_by_date
from tickstrata.sources.messages import FileSource
from tickstrata.sources.storage import Folder
from tickstrata.sources.tables import AppendTable, Commit, VersionedTable
from tickstrata.streaming.bronze import start_bronze
from tickstrata.streaming.runner import (
    StreamOptions,
    make_idempotent_writer,
    start_foreach_batch,
)

SIDES = ("buy", "sell")


class UpgradableLayers:
    """Bronze, silver and gold tables under ``base``, using the upgraded schema if ``with_side`` is set.

    Silver deduplicates finite, valid ticks regardless of lateness, keeping the first occurrence's side.
    """

    def __init__(self, base: Folder, with_side: bool):
        self._base = base
        self._sides = SIDES if with_side else ()
        self._added = {"side": STRING} if with_side else {}
        self.bronze = AppendTable(
            base / "bronze",
            schema(ADDRESSED_BRONZE, broker_ts=TIMESTAMP, **self._added),
        )
        self.silver = AppendTable(
            base / "silver",
            schema(TICK, **self._added),
            partition_by_date("event_time"),
        )
        self.gold = VersionedTable(
            base / "gold",
            schema(GOLD, **{f"{side}_volume": DOUBLE for side in self._sides}),
        )

    def drain(self, source: KafkaSource | FileSource) -> None:
        """Run all unprocessed messages through bronze, silver and gold."""
        messages_df = source.stream(self._base.spark)
        for field_name in self._added:
            messages_df = with_string_field(messages_df, field_name)
        start_bronze(
            messages_df, self._options("bronze"), self.bronze
        ).awaitTermination()

        valid_df = filter_valid_ticks(self.bronze.stream(), finite_only=True)
        start_foreach_batch(
            valid_df, self._append_first_copies, self._options("silver")
        ).awaitTermination()

        volume_aggs = [
            sum_where(col("side") == side, "volume").alias(f"{side}_volume")
            for side in self._sides
        ]
        stats_df = window_stats(self.silver.stream(), extras=volume_aggs)
        write_batch = make_idempotent_writer(self.gold, self.gold.replace)
        start_foreach_batch(
            stats_df,
            write_batch,
            self._options("_".join(["gold", *self._added])),
            "complete",
        ).awaitTermination()

    def _append_first_copies(self, batch_df: DataFrame, commit: Commit) -> None:
        first_occurrence = F.min(
            struct("broker_ts", "partition_no", "msg_offset", *self._added)
        ).alias("first")
        with cached(
            batch_df.groupBy(*TICK.names)
            .agg(first_occurrence)
            .select(*TICK.names, "first.*")
        ) as deduped_df:
            self.silver.insert_missing(deduped_df, TICK.names, commit)

    def _options(self, job_name: str) -> StreamOptions:
        return StreamOptions(self._base / "_checkpoints" / job_name, drain=True)
