"""Delta Lake table backend, for clusters that have Delta installed."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickstrata.sources.storage import Folder
from tickstrata.sources.tables import Commit, empty_dataframe


class DeltaTable:
    """Drop-in replacement for the Parquet tables in the bronze, silver and gold jobs."""

    format = "delta"
    partitioning = None

    def __init__(self, folder: Folder, columns: StructType):
        self.spark = folder.spark
        self.folder = folder
        self.columns = columns

    def create(self) -> None:
        """Create an empty table if none exists, so readers can start before the writer."""
        self._save(empty_dataframe(self.spark, self.columns), "ignore")

    def commits(self) -> list[Commit]:
        """Return an empty list, since ``read`` always includes the rows of every writer."""
        return []

    def has(self, commit: Commit) -> bool:
        """Return False: Delta skips duplicate appends itself, and overwrites are idempotent."""
        return False

    def append(self, rows: DataFrame, commit: Commit) -> None:
        """Append rows idempotently, using the commit as the transaction identifier."""
        self._save(rows, "append", txnAppId=commit.writer, txnVersion=commit.number)

    def replace(self, rows: DataFrame, commit: Commit | None = None) -> None:
        """Overwrite the table's data and schema."""
        self._save(rows, "overwrite", overwriteSchema=True)

    def read(self, commits: Collection[Commit] | None = None) -> DataFrame:
        """Read the current snapshot. ``commits`` is ignored, as Delta skips files using filter predicates."""
        if not self.folder.names():
            return empty_dataframe(self.spark, self.columns)
        return self.spark.read.load(self.folder.path, self.format)

    def stream(self, **options: object) -> DataFrame:
        """Stream the existing rows, followed by each new append."""
        self.create()
        return self.spark.readStream.load(self.folder.path, self.format, **options)

    def _save(self, rows: DataFrame, mode: str, **options: object) -> None:
        rows.select(*self.columns.names).write.save(
            self.folder.path, self.format, mode, **options
        )
