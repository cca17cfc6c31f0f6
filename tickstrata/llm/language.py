"""Language identification using error-correcting output codes.

Each language has a codeword. One logistic classifier over hashed byte n-grams predicts each bit, and
loss-weighted decoding (Escalera, Pujol and Radeva, 2008) picks the nearest codeword, weighting each bit
by its accuracy for that language. Codewords are well separated, so decoding tolerates a mispredicted bit.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tickstrata.llm.arrays import (
    GOLDEN_GAMMA,
    read_uint64_windows,
    iter_ragged_chunks,
    segment_sum,
    to_byte_buffers,
)
from tickstrata.llm.frames import map_texts, cache_per_worker, select_texts

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 5)
HASH_BITS = 17
PIECE_BYTES = 32
MAX_LANGUAGES = 1000
# Byte normalization table for classifier input: ASCII bytes other than lowercase letters map to a space.
LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).islower() else 32 for byte in range(256)], np.uint8
)


class LanguageModel(NamedTuple):
    """Model parameters. ``codes`` and ``trust`` have shape (languages, bits); ``weights`` is (n-gram buckets, bits)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def generate_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Generate a +1/-1 codeword per language: an exhaustive code for up to five, else the best of 100 random codes."""
    if n_languages <= 5:
        splits = np.arange(1, max(2 ** (n_languages - 1), 2))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    candidates = (rng.choice([-1.0, 1.0], (n_languages, n_bits)) for _ in range(100))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _normalize_and_pad(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and normalize texts, padding with spaces so that no n-gram spans two texts."""
    suffix, prefix, separator = (
        pa.scalar(pad, texts.type) for pad in (" ", " " * (max(NGRAM_ORDERS) - 1), "")
    )
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(prefix, pc.utf8_lower(texts), suffix, separator)
    )
    return LETTER_BYTES[data], offsets


def _hash_ngrams(text_bytes: np.ndarray) -> list[np.ndarray]:
    """Return the hash bucket at each position for each n-gram order. All-space n-grams map to bucket 0."""
    windows = read_uint64_windows(text_bytes ^ 32).astype(np.uint64)
    ngrams = (windows >> (64 - 8 * order) for order in NGRAM_ORDERS)
    return [
        (ngram * (2 * i + 1) * GOLDEN_GAMMA >> (64 - HASH_BITS)).view(np.int64)
        for i, ngram in enumerate(ngrams)
    ]


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute each text's margin for each bit, scaled to the length of one training example."""
    text_bytes, offsets = _normalize_and_pad(texts)
    totals = np.zeros((len(texts), weights.shape[1]))
    for start, end, chunk_offsets in iter_ragged_chunks(offsets, 1 << 14):
        buckets = _hash_ngrams(text_bytes[start : end + max(NGRAM_ORDERS)])
        totals += segment_sum(
            sum(weights.take(bucket[: end - start], axis=0) for bucket in buckets),
            chunk_offsets,
        )
    return totals / np.maximum(np.diff(offsets) / PIECE_BYTES, 1)[:, None]


def _fit_bit_classifiers(
    features: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the bit classifiers with AdaGrad. Return the weights and which predictions were correct before each update."""
    weights, grad_sq_sums = np.zeros((2, 1 << HASH_BITS, targets.shape[1]), np.float32)
    is_correct = np.zeros(targets.shape, bool)
    for batch in np.array_split(
        rng.permutation(len(features)), math.ceil(len(features) / 256)
    ):
        margins = weights[features[batch]].sum(axis=1) * targets[batch]
        is_correct[batch] = margins > 0
        residuals = targets[batch] * (0.5 - 0.5 * np.tanh(0.5 * margins))
        active_buckets, inverse = np.unique(
            features[batch].ravel(), return_inverse=True
        )
        grads = np.stack(
            [
                np.bincount(inverse, np.repeat(residual, features.shape[1]))
                for residual in residuals.T
            ],
            axis=1,
        )
        grad_sq_sums[active_buckets] += grads**2
        weights[active_buckets] += (
            0.2 * grads / np.sqrt(grad_sq_sums[active_buckets] + 1)
        )
        weights[0] = 0
    # Quantize to multiples of 1/256 so that per-text sums are exact and independent of how rows are batched.
    return np.round(weights * 256) / 256, is_correct


def _sample_excerpts(docs: DataFrame, max_docs: int, excerpt_chars: int) -> pa.Table:
    """Draw a deterministic stratified sample with roughly equal counts and at least one document per language."""
    labeled = (
        select_texts(docs, col("lang").cast("string"))
        .dropna()
        .filter(col("text").rlike(r"\p{L}"))
    )
    labeled = labeled.withColumn(
        "draw", pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    )
    lang_stats = labeled.groupBy("lang").agg(
        count("*").alias("size"), F.min("draw").alias("first_draw")
    )
    stats_table = lang_stats.limit(MAX_LANGUAGES + 1).toArrow()
    if len(stats_table) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    labeled = labeled.join(
        broadcast(docs.sparkSession.createDataFrame(stats_table, lang_stats.schema)),
        "lang",
    )
    approx_rank = (col("draw") - col("first_draw")) * col("size")
    start = 1 + pmod(
        F.hash("doc_id"), greatest(length("text") - excerpt_chars + 1, lit(1))
    )
    excerpt = substring("text", start, excerpt_chars)
    sample = labeled.filter(approx_rank < max_docs).select(
        approx_rank.alias("turn"), "lang", excerpt.alias("text")
    )
    return sample.orderBy(*sample.columns).limit(max_docs).toArrow()


def fit_language_model(
    docs: DataFrame, max_docs: int = 6000, excerpt_chars: int = 512, seed: int = 0
) -> LanguageModel:
    """Fit the bit classifiers on the ``text`` and ``lang`` columns of ``docs``.

    Training uses an ``excerpt_chars``-character excerpt from each of at most ``max_docs`` documents, split into
    short examples and balanced by language. Rows with a null id, a null language or no letters are ignored.
    """
    rng = np.random.default_rng(seed)
    sample = _sample_excerpts(docs, max_docs, excerpt_chars)
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], *np.zeros((3, 0, 0)))
    lang_bytes = [
        _normalize_and_pad(
            sample.filter(pc.field("lang") == lang)["text"].combine_chunks()
        )[0]
        for lang in languages
    ]
    examples_per_lang = max(sum(map(len, lang_bytes)) // PIECE_BYTES, 8192) // len(
        languages
    )
    buckets = [
        np.stack(_hash_ngrams(np.resize(text, examples_per_lang * PIECE_BYTES)), axis=1)
        for text in lang_bytes
    ]
    features = np.concatenate(buckets, dtype=np.int32).reshape(
        len(languages) * examples_per_lang, -1
    )
    codes = generate_codewords(len(languages), rng)
    weights, is_correct = _fit_bit_classifiers(
        features, np.repeat(codes, examples_per_lang, axis=0), rng
    )
    accuracy = (
        is_correct.reshape(len(languages), examples_per_lang, -1).mean(axis=1) + 1e-9
    )
    return LanguageModel(
        languages, codes, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def decode(
    margins: np.ndarray, codes: np.ndarray, bit_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the codeword with the lowest weighted logistic loss (first on ties) and its softmax score."""
    losses = (
        np.logaddexp(0, -margins) @ (bit_weights * (codes > 0)).T
        + np.logaddexp(0, margins) @ (bit_weights * (codes < 0)).T
    )
    relative_likelihoods = np.exp(
        codes.shape[1] * (losses.min(axis=1, keepdims=True) - losses)
    )
    return losses.argmin(axis=1), 1 / relative_likelihoods.sum(axis=1)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Classify each input row's full text and return ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous``.

    Predictions scoring below ``min_score`` are ambiguous; ties go to the first language by name. Texts
    that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Duplicate rows get identical results. Rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    get_model = cache_per_worker(docs.sparkSession, LanguageModel, *model)

    def predict_batch(texts: pa.Array) -> list:
        languages, codes, weights, bit_weights = get_model()
        lang_idx = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        if languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            lang_idx[has_letters], scores[has_letters] = decode(
                _compute_margins(texts, weights)[has_letters], codes, bit_weights
            )
        return [
            pa.array([*languages, UNDETERMINED]).take(lang_idx),
            scores,
            scores < min_score,
        ]

    return map_texts(
        docs, predict_batch, "lang_pred string, score double, ambiguous boolean"
    )
