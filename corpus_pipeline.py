"""Corpus preprocessing pipeline: quality filtering, boilerplate removal, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless of their names.
Every stage drops rows with a null ``doc_id`` and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    left,
    length,
    lit,
    size,
    struct,
    when,
)

from tickstrata.llm.bpe import encode_texts
from tickstrata.llm.decontamination import find_benchmark_matches
from tickstrata.llm.frames import deduplicate_by_doc_id, exclude_doc_ids
from tickstrata.llm.jaccard_join import near_duplicate_groups
from tickstrata.llm.line_dedup import drop_common_lines
from tickstrata.llm.queries import (
    ENCODING_TOKENIZER,
    QUALITY_THRESHOLD,
    train_quality_model,
)
from tickstrata.llm.tables import read_table
from tickstrata.llm.vocabulary import resolve_tokenizer_path
from tickstrata.sources.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. If none of the documents are labelled, all pass."""
    quality_score = train_quality_model(docs, sf_dir).score(col("text"))
    return docs.filter(col("doc_id").isNotNull() & (quality_score >= QUALITY_THRESHOLD))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across documents and update ``n_chars``. Rows with no removed lines are unchanged."""
    updated_row = col("carried").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    # Truncate the text in the passthrough struct to avoid carrying it twice; only its null status is preserved.
    cleaned_df = drop_common_lines(
        docs, carry=struct("*").withField("text", left("text", lit(0)))
    )
    original_row = col("carried").withField("text", concat("carried.text", "text"))
    return cleaned_df.select(
        inline(array(when(col("n_dropped") > 0, updated_row).otherwise(original_row)))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, then deduplicate by ``doc_id``."""
    groups_df = near_duplicate_groups(docs)
    return deduplicate_by_doc_id(
        exclude_doc_ids(docs, groups_df.filter(col("doc_id") != col("component_id")))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a match for a benchmark item."""
    return exclude_doc_ids(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``n_tokens``, token ``ids`` and ``decoded`` text."""
    encoded_df = encode_texts(
        docs, resolve_tokenizer_path(ENCODING_TOKENIZER), decoded=True
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
