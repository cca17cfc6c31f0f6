"""Per-shard suffix array and longest common prefix (LCP) construction, and merging of sorted suffix runs."""

from collections import deque
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickstrata.llm.arrays import mark_run_starts, read_uint64_windows

# This byte never occurs in UTF-8, so it can safely terminate each string in a shard.
SEPARATOR = 0xFF
INITIAL_PREFIX_BYTES = 5
POSITION_BITS = 64 - 8 * INITIAL_PREFIX_BYTES
COMPARISON_CHUNK_SIZE = 32


def _sort_order(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and the sorted keys.

    When both fit in 64 bits, each key is packed with its index and sorted directly, which is faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = np.sort(
        keys.view(np.uint64) << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed & (1 << index_bits) - 1).view(np.int64), packed >> index_bits


def build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse for concatenated ``SEPARATOR``-terminated strings.

    Separators are ordered by position, so matches never cross a string boundary. After an initial sort by
    prefix, each Larsson-Sadakane pass doubles the prefix length and re-sorts only the groups still tied.
    """
    ends = np.flatnonzero(text == SEPARATOR)
    bytes_to_end = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))
    excess_bits = (8 * np.maximum(INITIAL_PREFIX_BYTES - 1 - bytes_to_end, 0)).astype(
        np.uint64
    )
    prefixes = (
        read_uint64_windows(text)
        >> np.uint64(POSITION_BITS)
        >> excess_bits
        << excess_bits
    )
    suffixes, prefixes = _sort_order(prefixes, 8 * INITIAL_PREFIX_BYTES)
    is_group_start = mark_run_starts(prefixes) | (
        bytes_to_end[suffixes] < INITIAL_PREFIX_BYTES
    )

    suffix_array, rank = np.empty((2, len(text)), np.int32)
    slots = np.arange(len(text))
    depth = INITIAL_PREFIX_BYTES
    rank_bits = len(text).bit_length()
    while len(slots):
        group_rank = np.maximum.accumulate(slots * is_group_start)
        suffix_array[slots], rank[suffixes] = suffixes, group_rank
        tied_idx = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[tied_idx]
        suffixes = suffixes[tied_idx]
        order, keys = _sort_order(
            group_rank[tied_idx] << rank_bits | rank[suffixes + depth], 2 * rank_bits
        )
        suffixes = suffixes[order]
        is_group_start = mark_run_starts(keys)
        depth = 2 * depth
    return suffix_array, rank


def compute_lcp(
    text: np.ndarray,
    suffix_array: np.ndarray,
    rank: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, capped at ``limit`` bytes.

    The result is indexed by text position and covers only the first ``counts`` suffixes of the strings at
    ``starts``. Uses Kasai's algorithm, vectorized across strings: a suffix's LCP is at most one byte
    shorter than that of the previous suffix in the text.
    """
    windows = sliding_window_view(
        np.append(text, np.full(COMPARISON_CHUNK_SIZE, SEPARATOR, np.uint8)),
        COMPARISON_CHUNK_SIZE,
    )
    lcp = np.zeros(len(text), np.int32)
    match_len = np.zeros(len(starts), np.int64)
    for offset in range(counts.max(initial=0)):
        has_suffix = counts > offset
        starts = starts[has_suffix]
        counts = counts[has_suffix]
        match_len = match_len[has_suffix]
        suffixes = starts + offset
        predecessors = np.where(
            rank[suffixes] > 0, suffix_array[rank[suffixes] - 1], len(text) - 1
        )
        active = np.flatnonzero(
            text[suffixes + match_len] == text[predecessors + match_len]
        )
        while len(active):
            left = windows[suffixes[active] + match_len[active]]
            right = windows[predecessors[active] + match_len[active]]
            is_match_end = (left != right) | (left == SEPARATOR)
            n_matched = np.where(
                is_match_end.any(axis=1),
                is_match_end.argmax(axis=1),
                COMPARISON_CHUNK_SIZE,
            )
            match_len[active] += n_matched
            active = active[
                (n_matched == COMPARISON_CHUNK_SIZE) & (match_len[active] < limit)
            ]
        lcp[suffixes] = match_len = np.minimum(match_len, limit)
        match_len = np.maximum(match_len - 1, 0)
    return lcp


def mark_cross_run_duplicates(prefixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the prefixes that occur in more than one run. Each run must be sorted and deduplicated.

    Runs are merged pairwise, using binary search to find each prefix's insertion point in the other run.
    """
    is_duplicate = np.zeros(len(prefixes), bool)
    runs = deque(np.arange(start, end) for start, end in pairwise(offsets))
    while len(runs) > 1:
        left, right = runs.popleft(), runs.popleft()
        insert_idx = np.searchsorted(prefixes[left], prefixes[right])
        candidates = left[np.minimum(insert_idx, len(left) - 1)]
        is_match = prefixes[candidates] == prefixes[right]
        is_duplicate[candidates[is_match]] = is_duplicate[right[is_match]] = True
        runs.append(np.insert(left, insert_idx[~is_match], right[~is_match]))
    return is_duplicate
