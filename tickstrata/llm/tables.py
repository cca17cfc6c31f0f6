"""Readers for the corpus tables in a data directory, and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tickstrata.sources.datasets import input_path

HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` with all its columns."""
    return spark.read.parquet(input_path(data_dir, name))


def held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as held out, using a CRC32 of the id so other tools can reproduce it."""
    return (crc32(col("doc_id").cast("string")) % n_folds == HELD_OUT_FOLD).alias(
        "held_out"
    )
