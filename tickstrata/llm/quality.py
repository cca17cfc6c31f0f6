"""Document quality classifier that learns passage importance from document-level labels.

This is multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018). A document
is a bag of passages. Each passage is encoded and the attention-weighted mean is scored, so a short
section of spam can lower a document's score instead of being averaged out.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from tickstrata.llm.arrays import (
    GOLDEN_GAMMA,
    mark_run_starts,
    to_list_array,
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    segment_sum,
    to_byte_buffers,
    hash_words,
)
from tickstrata.llm.frames import map_texts, use_small_arrow_batches, select_texts

PASSAGE_BYTES = 256
PASSAGE_BATCH_SIZE = 1024
N_FEATURES = 256 + 5
HIDDEN, ATTENTION = 32, 16


def _count_passages(offsets: np.ndarray) -> np.ndarray:
    return np.maximum(-(-np.diff(offsets) // PASSAGE_BYTES), 1)


def _compute_passage_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split each text evenly into passages. An empty text has one empty passage."""
    counts = _count_passages(offsets)
    text_idx = get_parent_indices(counts)
    return np.append(
        offsets[text_idx]
        + concat_ranges(0, counts) * np.diff(offsets)[text_idx] // counts[text_idx],
        offsets[-1],
    )


def extract_passage_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute byte frequency, word repetition, word density and length features for each passage."""
    sizes = np.diff(offsets)
    byte_counts = np.bincount(
        256 * get_parent_indices(sizes) + data, minlength=256 * len(sizes)
    ).reshape(-1, 256)
    words, word_offsets = hash_words(data, offsets)
    n_words = np.diff(word_offsets)
    passage_keys = get_parent_indices(n_words).astype(np.uint64) << 40

    def compute_repeat_rate(keys: np.ndarray) -> np.ndarray:
        repeat_passage_idx = (keys[~mark_run_starts(keys)] >> 40).astype(np.int64)
        return np.bincount(repeat_passage_idx, minlength=len(sizes)) / np.maximum(
            n_words, 1
        )

    unigrams = passage_keys | words >> 24
    bigrams = passage_keys[1:] | (words[:-1] * GOLDEN_GAMMA + words[1:]) >> 24
    features = np.empty((len(sizes), N_FEATURES), np.float32)
    features[:, :256] = byte_counts / np.maximum(sizes, 1)[:, None]
    features[:, 256] = compute_repeat_rate(unigrams)
    features[:, 257] = compute_repeat_rate(np.sort(unigrams))
    features[:, 258] = compute_repeat_rate(
        np.sort(bigrams[passage_keys[1:] == passage_keys[:-1]])
    )
    features[:, 259] = n_words / np.maximum(sizes, 1)
    features[:, 260] = sizes / PASSAGE_BYTES
    return np.sqrt(features)


def _iter_feature_batches(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the features of all passages in batches of ``PASSAGE_BATCH_SIZE``."""
    passage_offsets = _compute_passage_offsets(offsets)
    for start in range(0, len(passage_offsets) - 1, PASSAGE_BATCH_SIZE):
        batch_offsets = passage_offsets[start : start + PASSAGE_BATCH_SIZE + 1]
        yield extract_passage_features(
            data[batch_offsets[0] : batch_offsets[-1]], batch_offsets - batch_offsets[0]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _softmax_by_bag(logits: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
    offsets = sizes_to_offsets(bag_sizes)
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, offsets[:-1]), bag_sizes)
    )
    return exp_logits / np.repeat(segment_sum(exp_logits, offsets), bag_sizes)


class QualityModel(NamedTuple):
    """Weights of the network: about 10,000 parameters, regardless of corpus size."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        """Initialize a model that scores every text 0.88, so nothing is rejected before training."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape)

        return cls(
            encoder=init_weights(N_FEATURES, HIDDEN),
            encoder_bias=np.zeros(HIDDEN),
            content=init_weights(HIDDEN, ATTENTION),
            gate=init_weights(HIDDEN, ATTENTION),
            attention=init_weights(ATTENTION),
            head=np.zeros(HIDDEN),
            head_bias=np.full(1, 2.0),
        )

    def _encode(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden = np.tanh(features @ self.encoder + self.encoder_bias)
        return hidden, np.tanh(hidden @ self.content), _sigmoid(hidden @ self.gate)

    def gradients(
        self,
        features: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray | None = None,
    ) -> "QualityModel":
        """Compute the gradients of the mean cross-entropy over bags, optionally weighted by ``sample_weights``."""
        sample_weights = (
            np.ones(len(labels)) if sample_weights is None else sample_weights
        )
        hidden, content, gate = self._encode(features)
        attention_weights = _softmax_by_bag(
            (content * gate) @ self.attention, bag_sizes
        )
        pooled = segment_sum(
            attention_weights[:, None] * hidden, sizes_to_offsets(bag_sizes)
        )
        errors = (
            (_sigmoid(pooled @ self.head + self.head_bias) - labels)
            * sample_weights
            / sample_weights.sum()
        )
        bag_idx = get_parent_indices(bag_sizes)
        grad_value = errors[bag_idx] * attention_weights
        grad_logit = grad_value * ((hidden - pooled[bag_idx]) @ self.head)
        grad_content = np.outer(grad_logit, self.attention) * gate * (1 - content**2)
        grad_gate = np.outer(grad_logit, self.attention) * content * gate * (1 - gate)
        grad_hidden = (
            np.outer(grad_value, self.head)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_hidden * (1 - hidden**2)
        return QualityModel(
            encoder=features.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=hidden.T @ grad_content,
            gate=hidden.T @ grad_gate,
            attention=grad_logit @ (content * gate),
            head=errors @ pooled,
            head_bias=errors.sum(keepdims=True),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score whole texts. The head is linear, so it is applied before pooling to save memory."""
        data, offsets = to_byte_buffers(texts)
        bag_sizes = _count_passages(offsets)
        logits, values = np.empty((2, bag_sizes.sum()))
        for start, features in zip(
            range(0, len(logits), PASSAGE_BATCH_SIZE),
            _iter_feature_batches(data, offsets),
        ):
            hidden, content, gate = self._encode(features)
            logits[start : start + PASSAGE_BATCH_SIZE] = (
                content * gate
            ) @ self.attention
            values[start : start + PASSAGE_BATCH_SIZE] = hidden @ self.head
        return _sigmoid(
            segment_sum(
                _softmax_by_bag(logits, bag_sizes) * values, sizes_to_offsets(bag_sizes)
            )
            + self.head_bias
        )

    def score(self, text: Column) -> Column:
        """Return a column with the probability of label 1 for texts of any length. Nulls are treated as empty."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return quality_score(coalesce(text.cast("string"), lit("")))


def _select_within_budget(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Return a mask that greedily selects items in order, skipping any that exceed the remaining ``budget``."""
    selected = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes):
        if size <= budget:
            selected[i], budget = True, budget - size
    return selected


def _sample_training_bags(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_passages: int
) -> pa.Table:
    """Collect labels and passage features for a deterministic sample of whole documents, without shuffling text."""

    def extract_bag_features(texts: pa.Array) -> list:
        data, offsets = to_byte_buffers(texts)
        features = np.concatenate(list(_iter_feature_batches(data, offsets)))
        return [
            to_list_array(
                features.ravel(),
                N_FEATURES * sizes_to_offsets(_count_passages(offsets)),
            )
        ]

    texts = select_texts(docs)
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    doc_sizes = texts.join(broadcast(sample), "doc_id").groupBy("doc_id", "label")
    doc_sizes = (
        doc_sizes.agg(F.max(octet_length("text")).alias("n_bytes"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .toArrow()
    )
    selected = doc_sizes.filter(
        _select_within_budget(
            _count_passages(sizes_to_offsets(doc_sizes["n_bytes"].to_numpy())),
            max_passages,
        )
    )
    sample = broadcast(
        docs.sparkSession.createDataFrame(
            selected.select(sample.columns), sample.schema
        )
    )
    features = map_texts(
        texts.join(sample, "doc_id", "left_semi"),
        extract_bag_features,
        "features array<float>",
    )
    features = features.groupBy("doc_id").agg(F.min("features").alias("features"))
    return features.join(sample, "doc_id").toArrow().sort_by("doc_id")


def _fit(sample: pa.Table, steps: int, seed: int) -> QualityModel:
    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)
    if not len(sample):
        return model
    bags = sample["features"].combine_chunks()
    targets = sample["label"].to_numpy()
    features = bags.flatten().to_numpy().reshape(-1, N_FEATURES)
    bag_sizes = bags.value_lengths().to_numpy() // N_FEATURES
    bag_offsets = sizes_to_offsets(bag_sizes)
    feature_mean = features.mean(axis=0)
    moments = [np.zeros((2, *weights.shape)) for weights in model]
    for step in range(1, steps + 1):
        # Deduplicate the drawn documents so each is encoded once and no batch is larger than the sample.
        batch, draw_counts = np.unique(
            rng.integers(len(bag_sizes), size=64), return_counts=True
        )
        batch_features = (
            features[concat_ranges(bag_offsets[batch], bag_sizes[batch])] - feature_mean
        )
        gradients = model.gradients(
            batch_features, bag_sizes[batch], targets[batch], draw_counts
        )
        learning_rate = 0.02 * (1 - step / (steps + 1))
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
            weights -= learning_rate * (direction + 0.05 * weights)
    return model._replace(
        encoder_bias=model.encoder_bias - feature_mean @ model.encoder
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 3000,
    max_passages: int = 96_000,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Fit the model with AdamW on the documents labeled in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Training uses all passages of at most ``max_docs`` documents, sampled by a hash of their ids. The
    sample is capped at ``max_passages`` in total: 24 MB of text and 100 MB of features by default.
    Documents that exceed the remaining budget are skipped, never truncated. Null labels are ignored and
    labels for duplicate ids are averaged. If there are no labels, the model is returned untrained.
    """
    model = _fit(
        _sample_training_bags(docs, labels, max_docs, max_passages), steps, seed
    )
    # Release the sample's memory, which Arrow's allocator would otherwise retain during downstream steps.
    pa.default_memory_pool().release_unused()
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each input row. The score depends only on the row's full text.

    Null or empty text is scored as one empty passage, and duplicate rows get the same score. Rows with
    a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    use_small_arrow_batches(docs.sparkSession)
    return select_texts(docs).select("doc_id", model.score(col("text")).alias("score"))
