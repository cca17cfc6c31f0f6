"""Prediction by partial matching (PPM) over one branch of a byte-context trie.

An n-gram is packed into an integer, with the predicted symbol in the lowest byte and its context in the
higher bytes. The trie is stored level by level as sorted n-grams with counts. Dropping an n-gram's
symbol gives its context node, and dropping that node's oldest byte gives its parent.
"""

from typing import NamedTuple

import numpy as np

from tickstrata.llm.arrays import mark_run_starts, get_run_offsets, segment_sum

ALPHABET_SIZE = 256


class Tally(NamedTuple):
    """Frequency table of sorted, distinct keys and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "Tally":
        """Build a frequency table by summing counts per key."""
        sort_order = np.argsort(keys, kind="stable")
        run_offsets = get_run_offsets(mark_run_starts(keys[sort_order]))
        return cls(
            keys[sort_order[run_offsets[:-1]]],
            segment_sum(counts[sort_order], run_offsets),
        )

    def at(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count for each key, returning 0 for missing keys."""
        if not len(self.keys):
            return np.zeros(len(keys), self.counts.dtype)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.counts[indices] * (self.keys[indices] == keys)


def truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate each n-gram's context to its ``order`` most recent bytes."""
    return ngrams & (1 << 8 * (order + 1)) - 1


def compute_log_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, bigram_counts: Tally, order: int
) -> np.ndarray:
    """Compute the log10 probability of each n-gram's symbol given its context, using the training counts.

    ``ngrams`` must include every training n-gram that shares its two most recent context bytes with any
    entry; ``bigram_counts`` supplies corpus-wide counts for orders 0 and 1. A symbol is coded in the
    longest context in which it was observed. Each longer context incurs an escape, estimated by method C:
    the escape count is the number of distinct candidate symbols. Symbols seen in a longer context are
    excluded when backing off to shorter ones.
    """
    train_counts = Tally(ngrams[counts > 0], counts[counts > 0])
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    longer_ngrams = np.zeros(0, np.int64)
    num_excluded = np.zeros(len(ngrams), np.int64)
    for depth in range(order, -1, -1):
        source = train_counts if depth > 1 else bigram_counts
        level = Tally.of(truncate_context(source.keys, depth), source.counts)
        queries = ngrams[pending]
        contexts = truncate_context(queries, depth) >> 8
        num_distinct = Tally.of(level.keys >> 8, np.ones_like(level.counts)).at(
            contexts
        )
        excluded_counts = Tally.of(
            longer_ngrams >> 8, level.at(truncate_context(longer_ngrams, depth))
        ).at(truncate_context(queries >> 8, depth))
        escape_counts = num_distinct - num_excluded
        total = (
            Tally.of(level.keys >> 8, level.counts).at(contexts)
            - excluded_counts
            + escape_counts
        )
        symbol_counts = level.at(truncate_context(queries, depth))
        log_probs[pending] += np.log10(
            np.where(symbol_counts > 0, symbol_counts, np.maximum(escape_counts, 1))
            / np.maximum(total, 1)
        )
        pending = pending[symbol_counts == 0]
        num_excluded = num_distinct[symbol_counts == 0]
        longer_ngrams = level.keys
    log_probs[pending] -= np.log10(ALPHABET_SIZE - num_excluded)
    return log_probs
