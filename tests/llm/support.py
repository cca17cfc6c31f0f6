"""Test helpers for building small synthetic corpora and collecting results."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, create_df, collect_rows
from tickstrata.sources.datasets import input_path

# Synthetic edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "\x00 nul \x00",
    "ΟΔΟΣ İstanbul ǅ ß é ́a ﬁ",
    "日本語のテキスト、空白なし。" * 30,
    "👩‍👩‍👧‍👦🙂" * 40,
    "it's they'LL 'tis !'s x's's's",
    "a<|endoftext|>b <|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endof",
    "no break em   space　\n \u0085x\x1c",
    "1234567890" * 40,
]


def generate_text(seed: int, n_words: int, alphabet: str = "aeioustrnlhd") -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "zzz") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    return create_df(spark, rows, StructType.fromDDL(schema)).repartition(3)


def create_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts))


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect columns in ``doc_id`` order, as values for a single column or tuples for multiple columns."""
    rows = collect_rows(df.select("doc_id", *columns).toArrow().sort_by("doc_id"))
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    """Read a sample table, sorted by its first column."""
    arrow_table = pq.read_table(input_path(data_dir, name))
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def read_sample_texts(data_dir: str) -> list[str]:
    return [row["text"] or "" for row in read_sample_table(data_dir, "documents")]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        expected = pa.table(connection.sql(sql))
    actual = result_df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
