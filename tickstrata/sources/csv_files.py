"""Readers for a directory of historical CSV files, each with its own header.

Spark's CSV source applies one schema to all files, so these readers return fields as arrays. Both
provide ``headers`` (``stored_name``, ``header``, ``damaged``), which omits empty files, and
``records`` (``stored_name``, ``fields``), which excludes the header and preserves quotes.
Tasks stream files through PyArrow, so no file has to fit in memory.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    url_decode,
    when,
)

from tickstrata.functions.csv_fields import RECORD_PATTERN, split_csv_record
from tickstrata.operators.history import split_header
from tickstrata.session import register_pickle_by_value
from tickstrata.sources.landing import list_stored_names
from tickstrata.sources.storage import Folder, materialize

register_pickle_by_value(__name__)

_UNPACKING_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)
_BLOCK_CHARS = 2**20
_BYTES_PER_TASK = 16 * 2**20


def _estimate_task_count(folder: Folder) -> int:
    """Estimate the task count from total size, as Spark's 4 MB file open cost over-partitions small files."""
    return max(
        folder.spark.sparkContext.defaultParallelism, folder.size() // _BYTES_PER_TASK
    )


def _read_blocks(
    folder: Folder, splitter: Callable[[BinaryIO], Iterator[str]]
) -> DataFrame:
    """Split each decompressed file into text blocks, header first. A null block marks a corrupt file."""
    uri = folder.uri
    arrow_schema = pa.schema(
        {"stored_name": pa.string(), "is_header": pa.bool_(), "block": pa.string()}
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for name in (
            name for batch in batches for name in batch["stored_name"].to_pylist()
        ):
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                try:
                    for i, block in enumerate(
                        splitter(
                            gzip.open(stream)
                            if name.lower().endswith(".gz")
                            else stream
                        )
                    ):
                        yield pa.record_batch(
                            [[name], [i == 0], [block]], schema=arrow_schema
                        )
                except _UNPACKING_ERRORS:
                    yield pa.record_batch([[name], [True], [None]], schema=arrow_schema)

    file_names = list_stored_names(folder).repartition(
        _estimate_task_count(folder), "stored_name"
    )
    return file_names.mapInArrow(
        read_files, "stored_name string, is_header boolean, block string"
    )


def _extract_headers(blocks: DataFrame) -> DataFrame:
    is_corrupt = F.max(isnull("block"))
    header = when(
        ~is_corrupt, split_header(regexp_extract(F.max("block"), RECORD_PATTERN, 0))
    )
    return (
        blocks.filter("is_header")
        .groupBy("stored_name")
        .agg(header.alias("header"), is_corrupt.alias("damaged"))
    )


def _read_first_line(stream: BinaryIO) -> Iterator[str]:
    if line := io.TextIOWrapper(stream, "utf-8-sig", "replace").readline():
        yield line


def _iter_record_blocks(stream: BinaryIO) -> Iterator[str]:
    """Yield the header record, then the remaining records in blocks aligned to record boundaries."""
    reader = io.TextIOWrapper(stream, "utf-8", "replace", newline="")
    buffer = ""
    block_pattern = re.compile(rf"(?:{RECORD_PATTERN}\r?\n)?")
    while chunk := reader.read(max(_BLOCK_CHARS, len(buffer))):
        buffer += chunk
        while end := block_pattern.match(buffer).end():
            yield buffer[:end]
            buffer = buffer[end:]
            block_pattern = re.compile(rf"(?:{RECORD_PATTERN}\r?\n)*+")
    if buffer:
        yield buffer


class LineFiles:
    """Reader for CSV files with one record per line.

    Records are read in the JVM, in parallel splits for uncompressed files. An unclosed quote ends at
    the end of its line. A corrupt gzip file fails the read.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def headers(self) -> DataFrame:
        return _extract_headers(_read_blocks(self._folder, _read_first_line))

    def records(self) -> DataFrame:
        # Lines never contain a carriage return, so the CSV source leaves them intact and only skips each header.
        lines = self._folder.spark.read.csv(
            self._folder.path, "line string", sep="\r", quote="\r", header=True
        )
        # Spark reports URI-encoded file names, in which a plus sign is literal and must not decode to a space.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        records = lines.select(
            file_name.alias("stored_name"),
            split_csv_record(col("line")).alias("fields"),
        )
        return records.coalesce(_estimate_task_count(self._folder))


class FetchedFiles:
    """Reader for raw downloaded CSV files of any size. Records are terminated by LF, CRLF or EOF.

    Quoted fields may span lines, and a gzip file that cannot be fully decompressed is flagged as ``damaged``
    instead of failing the job. Neither case can be detected from a file split, so each file is decompressed
    once, by a single task, into materialized blocks. The JVM then parses the blocks in parallel.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    @cached_property
    def _blocks(self) -> DataFrame:
        return materialize(
            _read_blocks(self._folder, _iter_record_blocks), "unpacked_files"
        )

    def headers(self) -> DataFrame:
        return _extract_headers(self._blocks)

    def records(self) -> DataFrame:
        record = explode(
            regexp_extract_all("block", lit(rf"(?!\z)({RECORD_PATTERN})(?:\r?\n)?"), 1)
        )
        records = self._blocks.filter(~col("is_header")).select(
            "stored_name", record.alias("record")
        )
        return records.select(
            "stored_name", split_csv_record(col("record")).alias("fields")
        )
