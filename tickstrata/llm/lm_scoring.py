"""Document scoring with a pretrained PPM model and a word unigram baseline.

A single pass over all texts counts their *keys*: byte n-grams (positive) and word hashes (negative). Keys that
occur only in held-out texts are included with a count of 0. The context trie is then built branch by branch,
computing the log probability of each n-gram, including escapes. The model stays distributed: each block of
documents is joined to only the log scores it needs, which are then summed per document.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log10,
    pmod,
    shiftright,
    when,
    zeroifnull,
)

from tickstrata.llm.arrays import (
    read_uint64_windows,
    iter_ragged_chunks,
    segment_sum,
    to_byte_buffers,
    hash_words,
)
from tickstrata.llm.context_trie import Tally, compute_log_probabilities
from tickstrata.llm.frames import (
    get_arrow_schema,
    estimate_corpus_bytes,
    repartition_and_group,
    map_batches,
    split_batches,
    select_texts,
)
from tickstrata.sources.storage import materialize

# Sentinel bytes that never occur in UTF-8: start-of-text context padding and the end-of-text marker.
BEGIN, END = 0xFF, 0xFE
END_TOKEN = -1
KEYS_AT_ONCE = 1 << 20
TALLY_KEYS = 1 << 21
BLOCK_BYTES = 32 << 20
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"


class KeyChunk(NamedTuple):
    """A chunk of keys with per-text offsets."""

    values: np.ndarray
    offsets: np.ndarray
    are_words: bool


def _iter_key_chunks(texts: pa.Array, order: int) -> Iterator[KeyChunk]:
    """Yield the word and n-gram keys of the lowercased texts in bounded chunks, with an end marker after each text."""
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    words, word_offsets = hash_words(data, offsets)
    words = np.insert((words | 1 << 63).view(np.int64), word_offsets[1:], END_TOKEN)
    for start, end, chunk_offsets in iter_ragged_chunks(
        word_offsets + np.arange(len(offsets)), KEYS_AT_ONCE
    ):
        yield KeyChunk(words[start:end], chunk_offsets, True)

    symbols = np.append(
        np.full(order, BEGIN, np.uint8), np.insert(data, offsets[1:], END)
    )
    offsets = offsets + np.arange(len(offsets))
    for start, end, chunk_offsets in iter_ragged_chunks(offsets, KEYS_AT_ONCE):
        ngrams = (
            read_uint64_windows(symbols[start : end + order])[: end - start]
            >> np.uint64(56 - 8 * order)
        ).view(np.int64)
        for context_len in range(order):
            pos = offsets[:-1][np.diff(offsets) > context_len] + context_len
            ngrams[pos[(pos >= start) & (pos < end)] - start] |= (
                1 << 8 * (order + 1)
            ) - (1 << 8 * (context_len + 1))
        yield KeyChunk(ngrams, chunk_offsets, False)


def _count_keys(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Tally]:
    """Count keys within a task, flushing partial counts when the buffer holds too many distinct keys."""
    partial_counts = []

    def merge_counts() -> Tally:
        return Tally.of(*map(np.concatenate, zip(*partial_counts)))

    for batch in split_batches(batches):
        for held_out in (False, True):
            for chunk in _iter_key_chunks(
                batch["text"].filter(pc.equal(batch["held_out"], held_out)), order
            ):
                unique_keys, counts = np.unique(chunk.values, return_counts=True)
                partial_counts.append(Tally(unique_keys, counts * (not held_out)))
                if (
                    sum(len(partial.keys) for partial in partial_counts[1:])
                    > TALLY_KEYS // 2
                ):
                    partial_counts = [merge_counts()]
                    if len(partial_counts[0].keys) > TALLY_KEYS:
                        yield partial_counts.pop()
    if partial_counts:
        yield merge_counts()


def _compute_log_scores(counts: DataFrame, n_keys: int, order: int) -> DataFrame:
    """Compute the log10 probability of each n-gram and log10(count + 1) of each word as ``price``."""
    ngrams = counts.filter(col("key") >= 0)
    bigram_table = (
        ngrams.filter(col("count") > 0)
        .groupBy(col("key") % 65_536)
        .sum("count")
        .toArrow()
    )
    bigram_counts = Tally.of(*(column.to_numpy() for column in bigram_table.columns))

    def score_shard(shard: pa.Table) -> pa.Table:
        keys = shard["key"].to_numpy()
        log_probs = compute_log_probabilities(
            keys, shard["count"].to_numpy(), bigram_counts, order
        )
        return pa.table({"key": keys, "price": log_probs})

    n_shards = max(
        math.ceil(n_keys / KEYS_AT_ONCE),
        counts.sparkSession.sparkContext.defaultParallelism,
    )
    sharded = ngrams.withColumn(
        "shard", pmod(F.hash(shiftright("key", 8) % 65_536), lit(n_shards))
    )
    word_scores = counts.filter(col("key") < 0).select(
        "key", log10(col("count") + 1).alias("price")
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(score_shard, "key long, price double")
        .union(word_scores)
    )


def _sum_batch_scores(
    batch: pa.RecordBatch, score_lookup: Tally, order: int
) -> Sequence:
    n_tokens, n_known = np.zeros((2, len(batch)), np.int64)
    log_counts, score = np.zeros((2, len(batch)))
    for chunk in _iter_key_chunks(batch["text"], order):
        encoded = pa.array(chunk.values).dictionary_encode()
        unique_keys = encoded.dictionary.to_numpy()
        sort_idx = np.argsort(unique_keys)
        key_scores = np.empty(len(unique_keys))
        key_scores[sort_idx] = score_lookup.at(unique_keys[sort_idx])
        chunk_scores = key_scores[encoded.indices.to_numpy()]
        if chunk.are_words:
            n_tokens += np.diff(chunk.offsets)
            n_known += segment_sum((chunk_scores > 0).astype(np.int64), chunk.offsets)
            log_counts += segment_sum(chunk_scores, chunk.offsets)
        else:
            score += segment_sum(chunk_scores, chunk.offsets)
    return batch["doc_id"], batch["held_out"], n_tokens, n_known, log_counts, score


def _sum_document_scores(
    texts: DataFrame, log_scores: DataFrame, order: int
) -> DataFrame:
    """Hash-partition texts into blocks, join each block's distinct keys to their log scores, and sum per document."""
    spark = texts.sparkSession
    n_blocks = max(
        math.ceil(estimate_corpus_bytes(texts) / BLOCK_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    blocks = repartition_and_group(
        texts.withColumn("block", pmod(F.hash("doc_id"), lit(n_blocks))),
        "block",
        n_blocks,
    )
    schema = get_arrow_schema(spark, SCORES)

    def get_block_keys(block: pa.Table) -> pa.Table:
        keys = np.unique(
            np.concatenate(
                [counts.keys for counts in _count_keys(block.to_batches(), order)]
            )
        )
        return pa.table(
            {"asked_by": pa.repeat(block["block"][0], len(keys)), "key": keys}
        )

    def score_block(block: pa.Table, key_scores: pa.Table) -> pa.Table:
        score_lookup = Tally.of(
            key_scores["key"].to_numpy(), key_scores["price"].to_numpy()
        )
        scored = (
            _sum_batch_scores(batch, score_lookup, order)
            for batch in split_batches(block.to_batches())
        )
        return pa.Table.from_batches(
            (pa.record_batch(list(columns), schema=schema) for columns in scored),
            schema,
        )

    block_key_scores = blocks.applyInArrow(
        get_block_keys, "asked_by int, key long"
    ).join(log_scores.hint("merge"), "key")
    return blocks.cogroup(block_key_scores.groupBy("asked_by")).applyInArrow(
        score_block, SCORES
    )


def score_documents(
    docs: DataFrame, held_out: Column | None = None, order: int = 4
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents, with A-Z lowercased.

    Returns one row per input row with ``doc_id``, ``held_out`` and:

    * ``score``: the log10 probability of the text's bytes and end marker under PPM-C of the given ``order``.
    * ``base_score``: the log10 probability of its words and end marker under an add-one smoothed unigram model,
      with ``n_tokens``, ``n_known`` (seen in training) and ``train_tokens``. Words are compared by hash.

    A null or empty text consists of only the end marker. With no training data, each symbol has probability 1/256.
    Duplicate rows are each counted, and a null ``held_out`` is treated as false. Rows with a null id are dropped,
    other columns are ignored, and empty input returns no rows.
    """
    if not 2 <= order <= 6:
        raise ValueError("The order must be from 2 to 6")
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = select_texts(docs, held_out.alias("held_out"))
    partial_counts = map_batches(
        texts, lambda batches: _count_keys(batches, order), "key long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "key-counts"
    )
    word_count = when((col("key") < 0) & (col("count") > 0), col("count"))
    n_keys, vocab_size, train_tokens = counts.agg(
        count("*"), count(word_count), zeroifnull(F.sum(word_count))
    ).first()
    base_score = col("log_counts") - col("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return _sum_document_scores(
        texts, _compute_log_scores(counts, n_keys, order), order
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
    )
