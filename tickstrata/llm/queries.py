"""Predefined reports, each applying one corpus operator to a full table in a data directory."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, sha2, size

from tickstrata.llm.arrays import sizes_to_offsets
from tickstrata.llm.bpe import encode_texts
from tickstrata.llm.decontamination import flag_contaminated
from tickstrata.llm.jaccard_join import near_duplicate_groups
from tickstrata.llm.language import fit_language_model, identify_languages
from tickstrata.llm.line_dedup import drop_common_lines
from tickstrata.llm.lm_scoring import score_documents
from tickstrata.llm.quality import QualityModel, fit_quality_model, score_quality
from tickstrata.llm.suffix_dedup import remove_repeats
from tickstrata.llm.tables import held_out, read_table
from tickstrata.llm.token_counts import count_tokens
from tickstrata.llm.top_k import quantize, top_k_search
from tickstrata.llm.vocabulary import resolve_tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.7
QUERY_STRIDE = 50


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs`` with the labels in ``data_dir``, holding out a quarter."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~held_out(4))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a 0.7 threshold."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id", held_out(4), "score", predicted
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% Jaccard similarity of five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and return per-document counts and a checksum of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _ids_sha256(ids: Column) -> Column:
    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy().astype("<u4")
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        return pa.array(
            [
                hashlib.sha256(flat_ids[start:end]).hexdigest()
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )

    return hash_token_ids(ids)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(ENCODING_TOKENIZER),
        decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _ids_sha256(col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~held_out(4)))
    )
    return predictions.select("doc_id", held_out(4), "lang_pred", "score", "ambiguous")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in 3+ documents and return per-document counts and a checksum of the remaining text."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PPM and unigram log probabilities, holding out a seventh from training."""
    return score_documents(read_table(spark, data_dir, "documents"), held_out(7))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of every 50th embedding by quantized inner product, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
