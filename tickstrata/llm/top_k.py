"""Exact top-k inner-product search using MaxScore (Turtle and Flood, 1995).

Each vector dimension is a term. A shard stores one posting list per term, and since embeddings are dense a
posting list is simply that term's weight in every row. Weights may be negative, so a term's upper bound
uses the maximum or minimum weight in its list, whichever gives the query the higher score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from tickstrata.llm.arrays import (
    mark_run_starts,
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
)
from tickstrata.llm.frames import TASKS_PER_CORE

INT64_INFO = np.iinfo(np.int64)
DOUBLE_EXACT_LIMIT = 2.0**52
QUERY_BATCH_SIZE = 128
MAX_SEGMENT_SIZE = 2048
MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``embedding`` into ``weights`` as ``floor(scale * x)``, clamped to the range of a long.

    Drops rows with a null ``vec_id``, and vectors that are null or contain a null or non-finite value.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    weights = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(col("vec_id").isNotNull() & is_finite).select(
        "vec_id", weights.alias("weights")
    )


def _build_weight_matrix(weights: pa.ChunkedArray, n_terms: int) -> np.ndarray:
    weights = weights.combine_chunks()
    sizes = weights.value_lengths().to_numpy()
    matrix = np.zeros((len(weights), n_terms), np.int64)
    matrix[get_parent_indices(sizes), concat_ranges(0, sizes)] = (
        weights.flatten().to_numpy()
    )
    return matrix


def find_competitive_pairs(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, row index and score of every pair that scores above its query's threshold.

    Terms whose cumulative upper bound does not exceed the threshold are non-essential. Essential terms'
    postings are scanned in full. Non-essential ones are probed in descending order of bound, and only
    for rows that can still exceed the threshold.
    """
    bounds = np.maximum(
        np.maximum(queries * postings.max(axis=1), queries * postings.min(axis=1)), 0
    )
    terms = np.argsort(bounds, axis=1, kind="stable")
    bounds, weights = (
        np.take_along_axis(values, terms, axis=1) for values in (bounds, queries)
    )
    non_essential = np.cumsum(bounds, axis=1) <= thresholds[:, None]
    by_query = zip(weights, terms, ~non_essential)
    partial_scores = np.stack(
        [
            weight[essential] @ postings[term[essential]]
            for weight, term, essential in by_query
        ]
    )

    weights, bounds = weights * non_essential, bounds * non_essential
    partial_thresholds = thresholds - bounds.sum(axis=1)
    query_idx, row_idx = np.nonzero(partial_scores > partial_thresholds[:, None])
    scores = partial_scores[query_idx, row_idx]
    for term_rank in reversed(range(non_essential.sum(axis=1).max())):
        scores += (
            weights[:, term_rank][query_idx]
            * postings[terms[:, term_rank][query_idx], row_idx]
        )
        partial_thresholds = partial_thresholds + bounds[:, term_rank]
        competitive = np.flatnonzero(scores > partial_thresholds[query_idx])
        query_idx = query_idx[competitive]
        row_idx = row_idx[competitive]
        scores = scores[competitive]
    return query_idx, row_idx, scores


def _search_segments(
    queries: np.ndarray,
    query_ids: np.ndarray,
    postings: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
) -> pa.Table:
    """Scan a shard in id order, in growing segments, raising each query's threshold to its k-th best score."""
    thresholds = -abs(queries) @ abs(postings).max(axis=1) - 1
    top_k = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = 0
    while low < len(vec_ids):
        high = low + min(max(low, 4 * k), MAX_SEGMENT_SIZE)
        query_idx, row_idx, scores = find_competitive_pairs(
            queries, postings[:, low:high], thresholds
        )
        candidates = (
            query_idx,
            vec_ids[low + row_idx],
            scores.clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64),
        )
        not_self_match = candidates[1] != query_ids[query_idx]
        query_idx, match_ids, scores = (
            np.append(current, new[not_self_match])
            for current, new in zip(top_k, candidates)
        )
        order = np.lexsort((match_ids, ~scores, query_idx))
        rank = concat_ranges(
            0, np.diff(get_run_offsets(mark_run_starts(query_idx[order])))
        )
        thresholds[query_idx[order[rank == k - 1]]] = scores[order[rank == k - 1]]
        top_k, low = (
            tuple(values[order[rank < k]] for values in (query_idx, match_ids, scores)),
            high,
        )
    return pa.table([query_ids[top_k[0]], *top_k[1:]], schema=MATCH_SCHEMA)


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.Table]:
    yield MATCH_SCHEMA.empty_table()
    if not (len(queries) and len(shard)):
        return
    shard = shard.sort_by("vec_id")
    n_terms = max(
        table["weights"].combine_chunks().value_lengths().to_numpy().max()
        for table in (queries, shard)
    )
    query_matrix, shard_matrix = (
        _build_weight_matrix(table["weights"], max(n_terms, 1))
        for table in (queries, shard)
    )
    score_bound = (
        abs(query_matrix.astype(float)).sum(axis=1).max()
        * abs(shard_matrix.astype(float)).max()
    )
    dtype = float if score_bound < DOUBLE_EXACT_LIMIT else object
    query_matrix = query_matrix.astype(dtype)
    postings = shard_matrix.T.astype(dtype, order="C")
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + QUERY_BATCH_SIZE)
        yield _search_segments(
            query_matrix[batch_slice], query_ids[batch_slice], postings, vec_ids, k
        )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_rows: int = 65_536,
    block_queries: int = 65_536,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and integer ``weights``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, with ties broken by ascending id. A task searches one
    shard of at most about ``shard_rows`` rows for a block of about ``block_queries`` queries, and emits
    up to ``k`` rows per query.

    Rows with a null id, vector or weight are dropped, and rows are deduplicated by id, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded. Scores are exact, but clamped to
    the range of a long. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def clean_vectors(df: DataFrame) -> DataFrame:
        df = df.select(
            col("vec_id").cast("long"), col("weights").cast("array<long>")
        ).dropna()
        return (
            df.filter(forall("weights", isnotnull))
            .groupBy("vec_id")
            .agg(F.min("weights").alias("weights"))
        )

    def hash_to_bucket(n_buckets: int) -> Column:
        return pmod(F.hash("vec_id"), lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.concat_tables(_search_shard(block, shard, k))

    n_blocks = max(math.ceil(queries.count() / block_queries), 1)
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(vectors.count() / shard_rows), math.ceil(n_cores / n_blocks)
    )
    tiled_queries = clean_vectors(queries).select(
        "*",
        hash_to_bucket(n_blocks).alias("block"),
        explode_buckets(n_shards).alias("shard"),
    )
    tiled_vectors = clean_vectors(vectors).select(
        "*",
        explode_buckets(n_blocks).alias("block"),
        hash_to_bucket(n_shards).alias("shard"),
    )
    tile = (col("block").cast("long") * n_shards + col("shard")).alias("tile")
    n_partitions = min(2 * n_blocks * n_shards, TASKS_PER_CORE * n_cores)
    tiled_queries, tiled_vectors = (
        df.select("vec_id", "weights", tile).repartition(n_partitions, "tile")
        for df in (tiled_queries, tiled_vectors)
    )
    matches = tiled_queries.groupBy("tile").cogroup(tiled_vectors.groupBy("tile"))
    matches = matches.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
