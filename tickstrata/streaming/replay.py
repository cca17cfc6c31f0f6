"""Replay stored rows through streaming jobs in time order, for reprocessing or backtesting."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tickstrata.session import configured
from tickstrata.sources.storage import UNSORTED_WRITES, Folder, OwnedFolder
from tickstrata.sources.tables import AppendTable, Commit
from tickstrata.streaming.runner import StreamOptions


def assign_time_slices(rows: DataFrame, time_col: str, num_slices: int = 3) -> Column:
    """Return a slice number column that buckets rows into ``num_slices`` approximate quantiles of ``time_col``.

    Rows with the same timestamp always fall in the same slice.
    """
    quantiles = [i / num_slices for i in range(1, num_slices)]
    boundaries = rows.agg(
        percentile_approx(unix_seconds(time_col), quantiles or [1.0], 100)
    ).first()[0]
    return sum(
        (
            (unix_seconds(time_col) > boundary).cast("int")
            for boundary in boundaries or []
        ),
        lit(0),
    )


class FeedReplayer:
    """Stages rows once, partitioned by slice, then publishes the slices to a feed table one at a time.

    Each slice is written and read in parallel, so slice order is preserved without a sequential producer.
    """

    def __init__(
        self,
        rows: DataFrame,
        slice_no: Column,
        work_folder: Folder,
        rows_per_file: int = 0,
    ):
        replay_folder = OwnedFolder(work_folder, "replay")
        self._work = work_folder
        self._held = replay_folder / "held"
        # The staged data is read only once, so skip sorting by slice and dictionary encoding.
        with configured(rows.sparkSession, UNSORTED_WRITES):
            parquet_options = {
                "parquet.enable.dictionary": False,
                "parquet.block.size": 16 * 2**20,
            }
            sliced_df = rows.withColumn("slice", slice_no)
            self._held.write_parquet(
                sliced_df, "slice", maxRecordsPerFile=rows_per_file, **parquet_options
            )
        replay_folder.remove_on_exit()
        self.feed = AppendTable(replay_folder / "feed", rows.schema)
        self.feed.create()

    def deliveries(self, up_to: float = math.inf) -> Iterator[int]:
        """Publish the remaining slices in order, yielding each slice number once it is in the feed."""
        name_parts = (name.partition("=") for name in self._held.names())
        pending = sorted(
            int(value)
            for column, _, value in name_parts
            if column == "slice" and int(value) <= up_to
        )
        for commit_no, slice_no in enumerate(pending, len(self.feed.commits())):
            target = self.feed.commit_folder(Commit("slice", commit_no))
            (self._held / f"slice={slice_no}").move_to(target)
            yield slice_no

    def deliver_all(self, up_to: float = math.inf) -> AppendTable:
        """Publish all remaining slices up to and including ``up_to``, and return the feed table."""
        for _ in self.deliveries(up_to):
            pass
        return self.feed

    def run(
        self, start_query: Callable[[DataFrame, StreamOptions], StreamingQuery]
    ) -> None:
        """After publishing each slice, resume the job from its checkpoint and process all available data."""
        options = StreamOptions(self._work / "checkpoint", drain=True)
        for _ in self.deliveries():
            start_query(self.feed.stream(), options).awaitTermination()
