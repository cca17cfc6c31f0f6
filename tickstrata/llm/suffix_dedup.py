"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer, the smallest hash
among its k-grams, so identical windows have the same anchor. Texts are split into *pieces*, runs of
windows that share an anchor, and sharded by anchor. This avoids all-pairs shard comparisons, and pieces
whose anchor occurs only once in the corpus are skipped. Skewed anchors are salted across several shards,
whose sorted suffixes are merged afterwards. Hashes are only used for partitioning: every removal is
based on an exact byte match.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, count, struct

from tickstrata.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mark_run_starts,
    read_uint64_windows,
    to_list_array,
    mix64,
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
    segment_sum,
    to_byte_buffers,
)
from tickstrata.llm.frames import (
    ROW_KEY,
    salted_join,
    select_versioned_texts,
    map_batches,
    split_batches,
    repartition_and_sort,
    rebatch_by_key,
)
from tickstrata.llm.suffix_array import (
    SEPARATOR,
    compute_lcp,
    mark_cross_run_duplicates,
    build_suffix_array,
)
from tickstrata.sources.storage import materialize

# Shorter anchors give fewer, longer pieces, but are more often shared by windows that differ.
ANCHOR_FRACTION = 0.4
MERGES_PER_SHARD = 16
WINDOW_BITS = 20
WINDOW_BATCH_SIZE = 1 << 15
PIECES_PER_SHARD = 4096
SPAN_COLUMNS = ["doc_id", "version", "start", "stop"]
SPANS_FIELD_DDL = (
    "places array<struct<doc_id: long, version: int, start: int, stop: int>>"
)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, doubling the bytes covered in each pass."""
    covered = min(length, 8)
    hashes = read_uint64_windows(data)[: len(data) - covered + 1] >> np.uint64(
        64 - 8 * covered
    )
    while covered < length:
        step = min(covered, length - covered)
        left = hashes[:-step] * GOLDEN_GAMMA
        hashes = (left ^ left >> 29) + hashes[step:]
        covered = covered + step
    return mix64(hashes)


def _find_minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``window_size`` hashes."""
    minima = hashes << WINDOW_BITS | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & (1 << WINDOW_BITS) - 1).view(np.int64)


def _split_into_pieces(batch: pa.RecordBatch, length: int) -> Iterator[list]:
    """Split a batch of texts into pieces. ``echoes`` flags pieces that contain their anchor more than once."""
    data, offsets = to_byte_buffers(batch["text"])
    anchor_length = math.ceil(ANCHOR_FRACTION * length)
    hashes_per_window = length - anchor_length + 1
    piece_arrays = []
    boundaries = np.concatenate([offsets, offsets - length + 1])
    for low in range(0, len(data) - length + 1, WINDOW_BATCH_SIZE):
        hashes = _hash_substrings(
            data[low : low + WINDOW_BATCH_SIZE + length - 1], anchor_length
        )
        min_positions = _find_minimizer_positions(hashes, hashes_per_window)
        is_run_start = mark_run_starts(hashes[min_positions])
        is_run_start[
            boundaries[(boundaries >= low) & (boundaries < low + len(min_positions))]
            - low
        ] = True
        run_offsets = get_run_offsets(is_run_start)
        pieces_per_run = -(-np.diff(run_offsets) // hashes_per_window)
        first = np.repeat(
            run_offsets[:-1], pieces_per_run
        ) + hashes_per_window * concat_ranges(0, pieces_per_run)
        last = np.append(first[1:], len(min_positions)) - 1
        anchors = hashes[min_positions[first]].view(np.int64)
        piece_arrays.append(
            np.stack(
                [
                    low + first,
                    low + last + length,
                    anchors,
                    min_positions[first] != min_positions[last],
                ]
            )
        )
    if piece_arrays:
        starts, stops, anchors, has_repeated_anchor = np.hstack(piece_arrays)
        rows = np.searchsorted(offsets, starts, "right") - 1
        within_doc = stops <= offsets[rows + 1]
        columns = [
            starts - offsets[rows],
            stops - starts,
            anchors,
            has_repeated_anchor.astype(bool),
        ]
        yield [
            *batch.select(ROW_KEY).take(rows[within_doc]).columns,
            *(column[within_doc] for column in columns),
        ]


def _find_candidate_pieces(
    texts: DataFrame, length: int, pieces_per_salt: int
) -> DataFrame:
    """Collect each document's pieces whose anchor recurs, with the anchor's salt bucket count (``ways``)."""
    pieces = map_batches(
        texts,
        lambda batches: (
            columns
            for batch in split_batches(batches)
            for columns in _split_into_pieces(batch, length)
        ),
        "doc_id long, version int, start int, size int, anchor long, echoes boolean",
    )
    anchor_counts = pieces.groupBy("anchor").agg(
        count("*").alias("n_rows"), F.max("echoes").alias("echoes")
    )
    repeated_anchors = materialize(
        anchor_counts.filter((col("n_rows") > 1) | col("echoes")).drop("echoes"),
        "anchors",
    )
    candidates = salted_join(
        pieces.drop("echoes"), repeated_anchors, "anchor", ["doc_id", "start"]
    )
    piece = struct(
        "start", "size", "anchor", ceil(col("n_rows") / pieces_per_salt).alias("ways")
    )
    return candidates.groupBy(*ROW_KEY).agg(collect_set(piece).alias("pieces"))


def _extract_piece_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Extract each candidate piece's bytes and compute its salted shard key."""
    for batch in split_batches(batches):
        data, offsets = to_byte_buffers(batch["text"])
        rows = get_parent_indices(batch["pieces"].value_lengths().to_numpy())
        starts, sizes, anchors, n_salts = (
            field.to_numpy() for field in batch["pieces"].flatten().flatten()
        )
        keys, text_bytes, lows = (
            batch.select(ROW_KEY).take(rows),
            data.tobytes(),
            offsets[rows] + starts,
        )
        salts = (
            mix64(mix64(keys["doc_id"].to_numpy()).view(np.int64) + starts).view(
                np.int64
            )
            % n_salts
        )
        pieces = [
            text_bytes[low:high]
            for low, high in zip(lows.tolist(), (lows + sizes).tolist())
        ]
        yield [*keys.columns, starts, anchors, n_salts, anchors + salts, pieces]


class Shard:
    """A suffix array over a batch of pieces. Identical pieces are indexed once, but every occurrence is counted."""

    def __init__(self, rows: pa.RecordBatch, length: int):
        encoded = rows["piece"].dictionary_encode()
        data, offsets = to_byte_buffers(encoded.dictionary)
        sizes = np.diff(offsets)
        self._rows = rows
        self._length = length
        self._piece_of_row = encoded.indices.to_numpy()
        self._text = np.insert(data, offsets[1:], SEPARATOR)
        self._starts = sizes_to_offsets(sizes + 1)[:-1]
        self._piece_at = get_parent_indices(sizes + 1)

        suffix_array, rank = build_suffix_array(self._text)
        lcp = compute_lcp(
            self._text, suffix_array, rank, self._starts, sizes - length + 1, length
        )
        self._windows = suffix_array[
            np.sort(rank[concat_ranges(self._starts, sizes - length + 1)])
        ]
        self._equal_runs = get_run_offsets(lcp[self._windows] < length)
        occurrences = np.bincount(self._piece_of_row)[self._piece_at[self._windows]]
        self._repeats = segment_sum(occurrences, self._equal_runs) > 1

    def _places(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Array:
        """Convert ranges of the shard's text to document-relative spans for the given rows."""
        shift = (
            self._rows["start"].to_numpy()[rows]
            - self._starts[self._piece_of_row[rows]]
        )
        bounds = [pa.array(bound + shift, pa.int32()) for bound in (starts, stops)]
        return pa.StructArray.from_arrays(
            [*self._rows.select(ROW_KEY).take(rows).columns, *bounds], SPAN_COLUMNS
        )

    def repeated_places(self) -> pa.Array:
        """Return the spans covered by windows duplicated within this shard, for every occurrence of each piece."""
        is_duplicate = np.zeros(len(self._text), bool)
        is_duplicate[self._windows] = np.repeat(
            self._repeats, np.diff(self._equal_runs)
        )
        lows, highs = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        spans_per_piece = np.bincount(self._piece_at[lows], minlength=len(self._starts))
        spans_per_row = spans_per_piece[self._piece_of_row]
        span_indices = concat_ranges(
            sizes_to_offsets(spans_per_piece)[self._piece_of_row], spans_per_row
        )
        return self._places(
            get_parent_indices(spans_per_row),
            lows[span_indices],
            highs[span_indices] + self._length - 1,
        )

    def open_runs(self) -> Iterator[list]:
        """Yield the distinct windows that may also occur in other shards, as one sorted run per merge key."""
        piece_to_row = np.empty(len(self._starts), np.int64)
        piece_to_row[self._piece_of_row] = np.arange(len(self._rows))
        windows = self._windows[self._equal_runs[:-1]]
        n_salts = self._rows["ways"].to_numpy()
        is_salted = n_salts[piece_to_row[self._piece_at[windows]]] > 1
        if not is_salted.any():
            return
        windows = windows[is_salted]
        rows = piece_to_row[self._piece_at[windows]]
        hashes = _hash_substrings(self._text, self._length)[windows]
        merge_keys = self._rows["anchor"].to_numpy()[rows] + hashes.view(np.int64) % (
            MERGES_PER_SHARD * n_salts[rows]
        )
        order = np.argsort(merge_keys, kind="stable")
        offsets = get_run_offsets(mark_run_starts(merge_keys[order]))
        prefixes = sliding_window_view(self._text, self._length)[windows[order]].ravel()
        # Windows already marked for removal are emitted with an empty span, only for other shards to match against.
        spans = self._places(
            rows, windows, windows + self._length * ~self._repeats[is_salted]
        )
        yield [
            merge_keys[order][offsets[:-1]],
            to_binary_array(prefixes, self._length * offsets),
            to_list_array(spans.take(order), offsets),
        ]


def _merge_runs(runs: pa.RecordBatch, length: int) -> Iterator[pa.Array]:
    """Yield the duplicate spans found within shards, then the spans of windows that occur in multiple runs."""
    is_resolved = np.diff(to_byte_buffers(runs["prefixes"])[1]) == 0
    yield runs["places"].filter(is_resolved).flatten()
    runs = runs.filter(~is_resolved)
    for low, high in pairwise(
        get_run_offsets(mark_run_starts(runs["route"].to_numpy()))
    ):
        data, offsets = to_byte_buffers(runs["prefixes"][low:high])
        yield runs["places"][low:high].flatten().filter(
            mark_cross_run_duplicates(data.view(f"S{length}"), offsets // length)
        )


def _find_duplicate_spans(
    pieces: DataFrame, length: int, shard_pieces: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in rebatch_by_key(batches, "shard", shard_pieces):
            shard = Shard(rows, length)
            local_spans = shard.repeated_places()
            yield [
                rows["shard"][:1],
                [b""],
                to_list_array(local_spans, np.array([0, len(local_spans)])),
            ]
            yield from shard.open_runs()

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for runs in rebatch_by_key(batches, "route", rows=256):
            spans = pa.concat_arrays(list(_merge_runs(runs, length)))
            yield spans.filter(
                spans.field("stop").to_numpy() > spans.field("start").to_numpy()
            ).flatten()

    runs = map_batches(
        repartition_and_sort(pieces, "shard"),
        search_partition,
        f"route long, prefixes binary, {SPANS_FIELD_DDL}",
    )
    return map_batches(
        repartition_and_sort(runs, "route"),
        merge_partition,
        "doc_id long, version int, start int, stop int",
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Merge each document's overlapping and adjacent spans, and remove them from its text."""
    for batch in split_batches(batches):
        data, offsets = to_byte_buffers(batch["text"])
        rows = get_parent_indices(
            batch["ranges"].value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = (
            np.sort(offsets[rows] + field.to_numpy())
            for field in batch["ranges"].flatten().flatten()
        )
        run_offsets = get_run_offsets(
            mark_run_starts(rows) | (starts > np.roll(stops, 1))
        )
        rows, starts, stops = (
            rows[run_offsets[:-1]],
            starts[run_offsets[:-1]],
            stops[run_offsets[1:] - 1],
        )
        span_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
        n_removed = segment_sum(stops - starts, span_offsets)
        segment_sizes = np.diff(
            np.stack([starts, stops], axis=1).ravel(), prepend=0, append=len(data)
        )
        deduplicated = to_binary_array(
            data[np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)],
            offsets - sizes_to_offsets(n_removed),
        )
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
        )
        yield [
            batch["doc_id"],
            np.diff(offsets),
            n_removed,
            to_list_array(spans, span_offsets),
            deduplicated,
        ]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges) and ``kept``,
    one row per input row. ``kept`` is binary, since a span may split a multi-byte character. All
    occurrences are removed, including overlapping ones and those within a single document. Matches never
    cross document boundaries. Each suffix array covers about ``shard_pieces`` pieces; this setting does
    not affect the result.

    Null text is treated as empty, and repeated rows count as duplicates of each other. Rows with a null
    id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_bytes <= 1 << WINDOW_BITS:
        raise ValueError(
            f"The minimum length must be from 1 to {1 << WINDOW_BITS} bytes"
        )
    texts = select_versioned_texts(docs)
    candidates = _find_candidate_pieces(texts, min_bytes, max(shard_pieces // 4, 1))
    # Repartition the texts once so that both joins reuse the same shuffle.
    partitioned_texts = texts.repartition(*ROW_KEY)
    schema = "doc_id long, version int, start int, anchor long, ways long, shard long, piece binary"
    pieces = map_batches(
        partitioned_texts.join(candidates, ROW_KEY), _extract_piece_bytes, schema
    )
    duplicate_spans = _find_duplicate_spans(pieces, min_bytes, shard_pieces).groupBy(
        *ROW_KEY
    )
    duplicate_spans = duplicate_spans.agg(
        collect_set(struct("start", "stop")).alias("ranges")
    )
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"
    return map_batches(
        partitioned_texts.join(duplicate_spans, ROW_KEY, "left"), _remove_spans, schema
    )
