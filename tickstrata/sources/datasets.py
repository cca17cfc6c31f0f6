"""Readers for the input tables in a data directory and for the gold table in any supported format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickstrata import schemas
from tickstrata.operators.serve import flatten_window
from tickstrata.sources.delta import DeltaTable
from tickstrata.sources.storage import Folder, join_path
from tickstrata.sources.tables import VersionedTable, empty_dataframe

INPUT_TABLES = {
    "tick_messages": schemas.MESSAGE,
    "offset_commits": schemas.OFFSET_COMMIT,
    "bronze_ticks": schemas.BRONZE,
    "gold_windows": schemas.FLAT_GOLD,
    "history_files": schemas.HISTORY_FILE,
    "history_lines": schemas.HISTORY_LINE,
    "history_downloads": schemas.HISTORY_DOWNLOAD,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``history_files`` and ``history_lines`` tables."""
    return read_input(spark, data_dir, "history_files"), read_input(
        spark, data_dir, "history_lines"
    )


def read_stored_table(folder: Folder, fallback_schema: StructType) -> DataFrame:
    """Read a versioned, Delta or plain Parquet table with its stored schema.

    If the table is missing or has no files yet, return an empty DataFrame with ``fallback_schema``.
    All other errors propagate, so a broken table is never mistaken for a lack of market activity.
    """
    if not folder.exists():
        return empty_dataframe(folder.spark, fallback_schema)
    if (folder / "_delta_log").exists():
        return DeltaTable(folder, fallback_schema).read()
    versioned_table = VersionedTable(folder, fallback_schema)
    paths = (
        versioned_table.current_paths() if versioned_table.versions() else [folder.path]
    )
    if not (
        paths and folder.spark.read.schema(fallback_schema).parquet(*paths).inputFiles()
    ):
        return empty_dataframe(folder.spark, fallback_schema)
    return folder.spark.read.parquet(*paths)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read the current gold series from any supported table format."""
    return flatten_window(read_stored_table(Folder(spark, path), schemas.SERIES))
