"""Access to the cluster's shared storage through Spark's Hadoop FileSystem clients."""

import os
import tempfile
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickstrata.session import configured, is_local_mode

# Tasks that write to fewer partitions than this use concurrent writers instead of sorting rows in memory.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": 32}


def join_path(base: str | os.PathLike, *segments: str) -> str:
    """Join a base path and segments with single slashes, skipping empty segments."""
    base = os.fspath(base)
    for segment in filter(None, segments):
        base = f"{base.rstrip('/')}/{segment.strip('/')}"
    return base


def azure_key_settings(account: str | None, key: str | None) -> dict[str, str]:
    """Return Spark settings for shared-key access to ``abfss://`` paths. Empty if either argument is blank."""
    account = (account or "").strip()
    key = (key or "").strip()
    if not (account and key):
        return {}
    host = f"{account}.dfs.core.windows.net"
    return {
        f"fs.azure.account.auth.type.{host}": "SharedKey",
        f"fs.azure.account.key.{host}": key,
    }


class Folder:
    """A path on any file system accessible to the session. ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = str(path)
        self._parent = parent

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, join_path(self.path, name), self)

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        if self._parent is not None:
            return self._parent._system
        return self._location.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by other file system clients."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, because one Py4J call per entry would be far slower than the listing.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._location)
        )
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._location).getLength()

    def create(self) -> "Folder":
        self._system.mkdirs(self._location)
        return self

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._location, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read a small text file."""
        with closing(self._system.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_parquet(
        self, rows: DataFrame, *partition_by: str, **options: object
    ) -> None:
        """Write a new Parquet dataset using TIMESTAMP_MICROS, which has statistics unlike Spark's default INT96."""
        timestamp_settings = {
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
        }
        with configured(rows.sparkSession, timestamp_settings):
            rows.write.options(**options).partitionBy(*partition_by).parquet(self.path)


class OwnedFolder(Folder):
    """A uniquely named directory owned by this run, and the only ``Folder`` type that supports deletion."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(
            parent.spark, join_path(parent.path, f"{label}-{uuid.uuid4().hex}"), parent
        )

    def move_to(self, target: Folder) -> None:
        super().move_to(target)
        self.path, self._location = target.path, target._location

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the directory, or only ``subpath`` if given."""
        self._system.delete((self / subpath)._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def work_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Name a new folder in the shared location that ``spark.checkpoint.dir`` points to."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickstrata-"))
        checkpoint_dir = sc.getCheckpointDir()
    return OwnedFolder(Folder(spark, checkpoint_dir), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage. It survives executor loss and is deleted on application exit."""
    folder = work_folder(rows.sparkSession, label)
    folder.write_parquet(rows)
    folder.remove_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
