"""Word-shingle sets in the compact, globally ordered form used by the Jaccard join.

Shingles that occur in exactly the same documents always match together, so they are merged into one
weighted *token*. A shingle unique to one document cannot match and only counts towards its set's size.
Two 1,000-word near-duplicates therefore reduce to a few tokens each, and their overlap remains exact.

Postings are aggregated in two stages so that no key accumulates a long list of documents. First, each
batch assigns an id to every group of its rows that share a shingle (a *holder*) and emits each shingle
once with its holder. A shingle's token is then the sum of its holders' hashes across all batches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickstrata.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mark_run_starts,
    to_list_array,
    mix64,
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
    segment_sum,
    to_byte_buffers,
    hash_words,
)
from tickstrata.llm.frames import (
    get_arrow_schema,
    estimate_corpus_bytes,
    repartition_and_group,
    split_batches,
    use_small_arrow_batches,
)
from tickstrata.sources.storage import materialize

BATCH_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20
DOCUMENT = "doc_id long, n_shingles long, digest binary, holders array<long>"
POSTINGS = "batch long, shingles binary, details binary"
TOKEN = "holder long, token long, frequency long, weight long"


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes and row indices of each text's distinct shingles, sorted by hash and then row."""
    words, offsets = hash_words(*to_byte_buffers(pc.ascii_lower(texts)))
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    row_idx = get_parent_indices(counts)
    starts = concat_ranges(offsets[:-1], counts)
    words = np.append(words, np.zeros(width, np.uint64))
    doc_lengths = n_words[row_idx]
    hashes = np.zeros(len(row_idx), np.uint64)
    for i in range(width):
        hashes = hashes * GOLDEN_GAMMA + words[starts + i] * (i < doc_lengths)
    hashes = mix64(hashes)
    order = np.argsort(hashes)
    hashes = hashes[order]
    shingle_row_keys = np.sort(
        np.cumsum(mark_run_starts(hashes)) << 32 | row_idx[order]
    )
    is_distinct = mark_run_starts(shingle_row_keys)
    return hashes[is_distinct], shingle_row_keys[is_distinct] & 0xFFFFFFFF


def _build_null_padded_batch(schema: pa.Schema, **columns: object) -> pa.RecordBatch:
    """Build a record batch with the given schema, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )


def _hash_posting_docs(batch: np.ndarray, holders: np.ndarray) -> np.ndarray:
    return mix64(batch + holders).view(np.int64)


def _build_index_batches(
    batch: pa.RecordBatch,
    name: np.ndarray,
    width: int,
    n_buckets: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's document rows, then its postings packed into one row per shingle hash range."""
    hashes, row_idx = hash_shingles(batch["text"], width)
    digests = np.zeros((2, len(batch)), np.uint64)
    np.add.at(digests[0], row_idx, hashes)
    np.add.at(digests[1], row_idx, mix64(hashes))

    posting_offsets = get_run_offsets(mark_run_starts(hashes))
    shingles = hashes[posting_offsets[:-1]]
    counts = np.diff(posting_offsets)
    holders = row_idx[posting_offsets[:-1]]
    shared_idx = np.flatnonzero(counts > 1)
    _, first_idx, group_ids = np.unique(
        segment_sum(mix64(row_idx), posting_offsets)[shared_idx],
        return_index=True,
        return_inverse=True,
    )
    holders[shared_idx] = len(batch) + group_ids
    first_idx = shared_idx[first_idx]
    singletons = np.arange(len(batch))
    member_rows = np.append(
        singletons,
        row_idx[concat_ranges(posting_offsets[first_idx], counts[first_idx])],
    )
    doc_holders = np.append(
        singletons, np.repeat(holders[first_idx], counts[first_idx])
    )[np.argsort(member_rows, kind="stable")]
    yield _build_null_padded_batch(
        schema,
        bucket=_hash_posting_docs(name, singletons) % n_buckets,
        doc_id=batch["doc_id"],
        n_shingles=np.bincount(row_idx, minlength=len(batch)),
        digest=to_binary_array(
            digests.T.ravel().view(np.uint8), 16 * np.arange(len(batch) + 1)
        ),
        holders=to_list_array(
            _hash_posting_docs(name, doc_holders),
            sizes_to_offsets(np.bincount(member_rows)),
        ),
    )

    bucket_ids = ((shingles >> 32) * n_buckets >> 32).astype(np.int64)
    order = np.argsort(bucket_ids << 32 | holders)
    block_offsets = get_run_offsets(mark_run_starts(bucket_ids))
    details = np.stack([holders[order], counts[order]]).astype(np.int32)
    packed = [
        _compress_postings(details[:, start:end])
        for start, end in zip(block_offsets, block_offsets[1:])
    ]
    yield _build_null_padded_batch(
        schema,
        bucket=bucket_ids[block_offsets[:-1]],
        batch=np.repeat(name, len(packed)),
        shingles=to_binary_array(shingles[order].view(np.uint8), 8 * block_offsets),
        details=packed,
    )


def _compress_postings(details: np.ndarray) -> bytes:
    """Delta-encode and compress a block of postings.

    The deltas compress well because holders are sorted within a block and nearly all counts are 1.
    """
    return pa.compress(
        np.diff(details, prepend=np.int32(0)).tobytes(), "zstd", asbytes=True
    )


def _decompress_postings(packed: bytes, size: int) -> np.ndarray:
    deltas = np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.int32)
    return deltas.reshape(2, size).cumsum(axis=1, dtype=np.int32)


def _tokens(bucket: pa.Table, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pass through a bucket's document rows and aggregate its shared shingles into weighted tokens per holder."""
    for documents in bucket.filter(pc.field("batch").is_null()).to_batches():
        yield _build_null_padded_batch(
            schema,
            **{
                name: documents[name]
                for name in schema.names
                if name in documents.schema.names
            },
        )
    blocks = bucket.filter(pc.field("batch").is_valid())
    if not len(blocks):
        return
    data, offsets = to_byte_buffers(blocks["shingles"].combine_chunks())
    shingles = data.view(np.uint64)
    sizes = np.diff(offsets) // 8
    local_holders, counts = np.hstack(
        [*map(_decompress_postings, blocks["details"].to_pylist(), sizes)]
    )
    order = np.argsort(shingles)
    posting_offsets = get_run_offsets(mark_run_starts(shingles[order]))
    frequencies = segment_sum(counts[order].astype(np.int64), posting_offsets)
    is_shared = frequencies > 1
    lengths = np.diff(posting_offsets)[is_shared]
    posting_idx = order[concat_ranges(posting_offsets[:-1][is_shared], lengths)]
    holders = _hash_posting_docs(
        np.repeat(blocks["batch"].to_numpy(), sizes)[posting_idx],
        local_holders[posting_idx],
    )
    tokens = np.repeat(segment_sum(holders, sizes_to_offsets(lengths)), lengths)
    _, first_idx, weights = np.unique(
        mix64(tokens) ^ holders.view(np.uint64), return_index=True, return_counts=True
    )
    frequencies = np.repeat(frequencies[is_shared], lengths)
    yield _build_null_padded_batch(
        schema,
        holder=holders[first_idx],
        token=tokens[first_idx],
        frequency=frequencies[first_idx],
        weight=weights,
    )


def shingle_tokens(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Materialize and return each row's shingle set (``DOCUMENT``) and each holder's tokens (``TOKEN``).

    Identical sets have the same ``digest``. A set's tokens are those of its ``holders``, and ``frequency``
    is the number of rows containing a token. About nine bytes per shingle are shuffled, and no text.
    """
    spark = texts.sparkSession
    use_small_arrow_batches(spark)
    n_buckets = max(
        math.ceil(estimate_corpus_bytes(texts) / BUCKET_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    index_ddl = f"bucket long, {DOCUMENT}, {POSTINGS}"
    output_ddl = f"{DOCUMENT}, {TOKEN}"
    index_schema = get_arrow_schema(spark, index_ddl)
    output_schema = get_arrow_schema(spark, output_ddl)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(split_batches(batches, BATCH_BYTES)):
            batch_id = mix64(
                np.array([TaskContext.get().partitionId() << 32 | i])
            ).view(np.int64)
            yield from _build_index_batches(
                batch, batch_id, width, n_buckets, index_schema
            )

    def build_tokens(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_tokens(bucket, output_schema), output_schema)

    # Sort so that a retried task produces the same batches, and therefore the same holders, as its first attempt.
    indexed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        index_partition, index_ddl
    )
    materialized = materialize(
        repartition_and_group(indexed, "bucket", n_buckets).applyInArrow(
            build_tokens, output_ddl
        ),
        "shingle-tokens",
    )
    documents = materialized.filter(col("doc_id").isNotNull()).select(
        "doc_id", "n_shingles", "digest", "holders"
    )
    grouped_tokens = materialized.filter(col("holder").isNotNull()).groupBy(
        "holder", "token", "frequency"
    )
    return documents, grouped_tokens.agg(F.sum("weight").alias("weight"))
