"""Landing zone for historical files, and the manifest that describes them.

A manifest has one row per file: its ``stored_name``, its ``topic``, its preferred column names and
any columns that identify the source file.
"""

import gzip
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tickstrata.functions.numbers import floor_divide
from tickstrata.functions.text import ascii_lower
from tickstrata.schemas import PREFERRED_NAMES
from tickstrata.session import register_pickle_by_value
from tickstrata.sources.storage import Folder

register_pickle_by_value(__name__)

LINES_PER_FILE = 20_000


def list_stored_names(folder: Folder) -> DataFrame:
    """List the ``stored_name`` of every non-hidden file, including empty ones. The listing runs on an executor."""
    uri = folder.uri

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        names = (
            entry.base_name
            for entry in filesystem.get_file_info(fs.FileSelector(root))
            if entry.is_file
        )
        yield pa.record_batch(
            {
                "stored_name": pa.array(
                    [name for name in names if name[0] not in "_."], pa.string()
                )
            }
        )

    return folder.spark.range(1, numPartitions=1).mapInArrow(
        list_files, "stored_name string"
    )


def build_folder_manifest(
    folder: Folder, topic: str, **preferred_names: str | None
) -> DataFrame:
    """Build the manifest for a directory whose files share the same topic and preferred column names."""
    return list_stored_names(folder).withColumns(
        {"topic": lit(topic), **_preferred_name_columns(**preferred_names)}
    )


def land_lines(
    files: DataFrame,
    lines: DataFrame,
    folder: Folder,
    lines_per_file: int = LINES_PER_FILE,
) -> DataFrame:
    """Rebuild CSV files from archived lines, gzipped if the originals were, and return the manifest.

    Large source files are split into parts that each repeat the header, so no task holds an entire file.
    A source file without a header cannot be parsed and is written as an empty file.
    """
    data_line = when(col("line_no") > 0, struct("line_no", "line_text"))
    part = floor_divide(col("line_no"), lines_per_file).alias("part")
    bodies = lines.groupBy("file_id", part).agg(
        sort_array(collect_list(data_line))["line_text"].alias("body")
    )
    headers = lines.filter(col("line_no") == 0).select(
        "file_id", col("line_text").alias("header")
    )
    # Join headers to the distinct parts first, so the bodies are never shuffled on file_id alone.
    parts = (
        files.join(headers, "file_id", "left")
        .join(lines.select("file_id", part).distinct(), "file_id", "left")
        .join(bodies, ["file_id", "part"], "left")
    )
    # Readers strip a leading byte order mark, so double it when it is part of the first column name.
    header = regexp_replace("header", "^\ufeff", "$0$0")
    content = concat(header, lit("\n"), array_join(array_append("body", ""), "\n"))
    df = parts.withColumn(
        "stored_name", _stored_name(_has_gzip_extension(), "file_id", "part")
    )
    return _write_landing_files(
        df,
        folder,
        content.cast("binary"),
        pack=_has_gzip_extension(),
        manifest_columns=files.columns,
    )


def land_downloads(downloads: DataFrame, folder: Folder) -> DataFrame:
    """Write downloaded files byte for byte and return the manifest.

    A file gets a ``.gz`` extension if its original name or content type indicates gzip.
    """
    is_gzip = _has_gzip_extension() | ascii_lower(col("content_type")).contains("gzip")
    df = downloads.withColumns(
        {
            "stored_name": _stored_name(is_gzip, "download_id"),
            **_preferred_name_columns(),
        }
    )
    manifest_columns = ["download_id", "topic", "file_name", *PREFERRED_NAMES.names]
    return _write_landing_files(
        df,
        folder,
        col("file_bytes"),
        pack=lit(False),
        manifest_columns=manifest_columns,
    )


def _has_gzip_extension() -> Column:
    return ascii_lower(col("file_name")).endswith(".gz")


def _preferred_name_columns(**names: str | None) -> dict[str, Column]:
    return {
        column: lit(names.get(column)).cast("string")
        for column in PREFERRED_NAMES.names
    }


def _stored_name(is_gzip: Column, *id_columns: str) -> Column:
    """Build a file name from ID columns, because original names are not unique and may not be path-safe."""
    return concat(
        concat_ws("_", *id_columns), when(is_gzip, ".csv.gz").otherwise(".csv")
    )


def _write_landing_files(
    files: DataFrame,
    folder: Folder,
    content: Column,
    pack: Column,
    manifest_columns: list[str],
) -> DataFrame:
    """Write one file per row on the executors, then save the manifest alongside them and return it."""
    uri = folder.create().uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, file_content, should_compress in zip(
                batch["stored_name"], batch["content"], batch["pack"]
            ):
                data = file_content.as_py() or b""
                # Write to a temporary path first, so retried or speculative tasks never expose a partial file.
                temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(
                        gzip.compress(data, 6)
                        if data and should_compress.as_py()
                        else data
                    )
                filesystem.move(temp_path, f"{root}/{name.as_py()}")
            yield batch.drop_columns(["content", "pack"])

    df = files.select(
        "stored_name", *manifest_columns, content.alias("content"), pack.alias("pack")
    )
    manifest_schema = df.drop("content", "pack").schema
    manifest_folder = folder / "_manifest" / "files"
    manifest_folder.write_parquet(df.mapInArrow(write_files, manifest_schema))
    return folder.spark.read.schema(manifest_schema).parquet(manifest_folder.path)
