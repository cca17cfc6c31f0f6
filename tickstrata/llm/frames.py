"""Shared DataFrame utilities for the corpus operators: bounded batches, size-checked broadcasts and salted joins."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickstrata.llm.arrays import mark_run_starts, sizes_to_offsets, get_run_offsets
from tickstrata.sources.storage import materialize

Built = TypeVar("Built")

BATCH_BYTES = 1 << 20
ARROW_BATCH_BYTES = 2 << 20
ROW_BYTES = 64
BROADCAST_ROWS = 1_000_000
HOT_KEYS = 100_000
TASKS_PER_CORE = 64
ROW_KEY = ["doc_id", "version"]


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` and ``text`` as valid UTF-8, dropping null ids and replacing null text with an empty string."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def select_versioned_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Apply ``select_texts`` and add a ``version`` hash to distinguish different texts with the same id."""
    return select_texts(docs, *extra_cols).withColumn("version", F.hash("text"))


def estimate_corpus_bytes(texts: DataFrame) -> int:
    """Estimate the corpus size in bytes, adding a per-row overhead so that empty texts also count."""
    return (
        texts.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )


def get_arrow_schema(spark: SparkSession, columns: StructType | str) -> pa.Schema:
    """Return the Arrow schema that the session expects for task output with these columns."""
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    columns = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    return to_arrow_schema(columns, prefers_large_types=use_large_types)


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless it is explicitly configured.

    With Spark's 64 MB default, the JVM and Python copies of a text batch use hundreds of megabytes
    per core. The setting is not restored because plans only read it at execution time.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, ARROW_BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``size`` bytes of text, excluding its last row."""
    for batch in batches:
        row_offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )[:-1]
        for start, end in pairwise(
            get_run_offsets(mark_run_starts(row_offsets // size))
        ):
            yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    columns: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns, converting them to the ``columns`` schema."""
    use_small_arrow_batches(rows.sparkSession)
    schema = get_arrow_schema(rows.sparkSession, columns)
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(list(arrays), schema=schema) for arrays in func(batches)
        ),
        columns,
    )


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], columns: str
) -> DataFrame:
    """Return each document's id and the ``columns`` that ``func`` computes from its text, without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in split_batches(batches):
            yield batch["doc_id"], *func(batch["text"])

    return map_batches(select_texts(docs), process_batches, f"doc_id long, {columns}")


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into batches of about ``rows`` rows, splitting only at key boundaries."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(mark_run_starts(batch[key].to_numpy()))
        starts = starts[mark_run_starts(starts // rows)]
        for start, end in pairwise(starts):
            yield batch.slice(start, end - start)
        pending = [batch.slice(starts[-1])]
    yield from pending


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort within partitions by ``key``. An explicit count stops AQE coalescing small partitions."""
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), key
    ).sortWithinPartitions(key)


def repartition_and_group(rows: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by ``key`` with about one partition per group, up to a cap based on cluster parallelism.

    The cap is needed because fixed-size groups can number in the millions, too many partitions for a shuffle.
    """
    spark = rows.sparkSession
    n_partitions = min(n_groups, TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return rows.repartition(
        max(n_partitions, get_shuffle_partitions(spark)), key
    ).groupBy(key)


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments: object
) -> Callable[[], Built]:
    """Broadcast bounded-size ``arguments`` and return a getter that calls ``build`` on them once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_or_build


def broadcast_if_small(
    side: DataFrame, rows: int, threshold: int = BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a join side with at most ``rows`` narrow rows, or hint a sort-merge join above ``threshold``."""
    return broadcast(side) if rows <= threshold else side.hint("merge")


def salted_join(
    rows: DataFrame,
    key_counts: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 1000,
) -> DataFrame:
    """Join ``rows`` to ``key_counts``, a materialized table with one row per key and its row count in ``n_rows``.

    To mitigate skew, the ``HOT_KEYS`` most frequent keys are salted in proportion to their counts. That list is
    small enough to broadcast, and no other key accounts for more than ``1 / HOT_KEYS`` of the rows.
    """
    hot_keys = (
        key_counts.filter(col("n_rows") > rows_per_salt)
        .orderBy(desc("n_rows"), key)
        .limit(HOT_KEYS)
    )
    hot_keys = broadcast(
        hot_keys.select(key, ceil(col("n_rows") / rows_per_salt).alias("_ways"))
    )
    n_salts = least(
        coalesce("_ways", lit(1)), lit(get_shuffle_partitions(rows.sparkSession))
    )
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(*salt_cols), n_salts)
    )
    replicated = key_counts.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [key, "_salt"], how)
        .drop("_salt")
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or in ``excluded``. Texts shuffle only if the ids are too many to broadcast."""
    ids = materialize(excluded.select("doc_id").distinct(), "unwanted-ids")
    ids = broadcast_if_small(ids, ids.count())
    return docs.filter(col("doc_id").isNotNull()).join(
        ids, docs["doc_id"] == ids["doc_id"], "left_anti"
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the row whose JSON representation sorts first."""
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    row = struct("*")
    return (
        docs.groupBy("doc_id")
        .agg(min_by(row, to_json(row)).alias("row"))
        .select("row.*")
    )
