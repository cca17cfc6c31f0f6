import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    generate_text,
    read_sample_table,
    table,
)
from tickstrata.llm import queries
from tickstrata.llm.arrays import to_byte_buffers
from tickstrata.llm.quality import (
    N_FEATURES,
    PASSAGE_BYTES,
    QualityModel,
    _sample_training_bags,
    fit_quality_model,
    extract_passage_features,
    score_quality,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_document(seed: int, is_good: bool, n_words: int = 200) -> str:
    """Generate synthetic text, with a block of spam in the middle for a low-quality document."""
    spam = "" if is_good else generate_text(-seed, 60).upper().replace(" ", "!! ")
    return (
        f"{generate_text(seed, n_words)} {spam} {generate_text(seed + 10_000, n_words)}"
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)]
    docs = create_corpus_df(
        spark, (generate_document(doc_id, is_good) for doc_id, is_good in labels)
    )
    return fit_quality_model(
        docs,
        table(spark, [*labels, (0, 0), (1, None), (None, 1), (999, 0)], LABEL_SCHEMA),
    )


def test_attention_detects_single_spam_passage_in_unseen_documents(spark, model):
    texts = [
        generate_document(500 + doc_id, doc_id % 2, n_words=100 * (1 + doc_id))
        for doc_id in range(20)
    ]
    assert [
        score >= 0.7
        for score in collect_by_id(
            score_quality(create_corpus_df(spark, texts), model), "score"
        )
    ] == [False, True] * 10


def test_detects_spam_at_end_of_long_text(model):
    clean = generate_text(1, 60_000)
    good_score, bad_score = model.probabilities(
        pa.array([clean, clean + " " + clean[:40_000].upper().replace(" ", "!! ")])
    )
    assert good_score > 0.7 > bad_score


def test_learns_from_single_spam_passage_in_long_documents(spark):
    def generate_long_document(seed: int, is_good: bool) -> str:
        """Generate 64 synthetic passages, replacing the second with spam for a low-quality document."""
        clean = generate_text(seed, 4000)[: 64 * PASSAGE_BYTES]
        spam = generate_text(seed, 99).upper().replace(" ", "!! ")[:PASSAGE_BYTES]
        return (
            clean
            if is_good
            else clean[:PASSAGE_BYTES] + spam + clean[2 * PASSAGE_BYTES :]
        )

    labels = [(doc_id, doc_id % 2) for doc_id in range(20)]
    docs = create_corpus_df(
        spark,
        (generate_long_document(doc_id // 2, is_good) for doc_id, is_good in labels),
    )
    fitted_model = fit_quality_model(docs, table(spark, labels, LABEL_SCHEMA))
    good_score, bad_score = fitted_model.probabilities(
        pa.array([generate_long_document(99, True), generate_long_document(99, False)])
    )
    assert good_score > 0.7 > bad_score


@pytest.mark.parametrize(
    "total, wanted",
    [(39, []), (130, [40] * 3), (500, [40] * 5), (800, [*[40] * 5, 600])],
)
def test_samples_whole_documents_within_passage_budget(spark, total, wanted):
    docs = create_corpus_df(
        spark, ("x" * n_passages * PASSAGE_BYTES for n_passages in [*[40] * 5, 600])
    )
    bags = _sample_training_bags(
        docs, table(spark, [(doc_id, 1) for doc_id in range(6)], LABEL_SCHEMA), 6, total
    )
    assert [len(bag) / N_FEATURES for bag in bags["features"]] == wanted


def test_releases_training_sample_memory_after_fit(spark, monkeypatch):
    docs = create_corpus_df(spark, ["x" * 1000 * PASSAGE_BYTES])
    labels = table(spark, [(0, 1)], LABEL_SCHEMA)
    baseline_bytes = pa.total_allocated_bytes()
    retained_bytes = []
    pool = SimpleNamespace(
        release_unused=lambda: retained_bytes.append(
            pa.total_allocated_bytes() - baseline_bytes
        )
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    fit_quality_model(docs, labels, steps=1)
    assert retained_bytes and retained_bytes[-1] < 100 * N_FEATURES


def test_scores_depend_only_on_text(spark, model):
    scores = collect_by_id(
        score_quality(create_corpus_df(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert scores == pytest.approx(
        [model.probabilities(pa.array([text or ""]))[0] for text in EDGE_CASE_TEXTS]
    )
    assert all(0 <= score <= 1 for score in scores)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = QualityModel(
        *(rng.normal(0, 0.3, weights.shape) for weights in QualityModel.untrained(rng))
    )
    passages = [
        generate_text(seed, 99, alphabet)[:PASSAGE_BYTES]
        for seed, alphabet in enumerate(["ab", "cd!", "EF", "g", "hi"])
    ]
    texts = pa.array(["".join(passages[:3]), "".join(passages[3:])])
    labels = np.array([1.0, 0.0])
    gradients = network.gradients(
        extract_passage_features(*to_byte_buffers(pa.array(passages))),
        np.array([3, 2]),
        labels,
    )
    for name, weights, gradient in zip(network._fields, network, gradients):
        perturbation = rng.normal(0, 1e-6, weights.shape)
        perturbed_scores = (
            network._replace(**{name: weights + sign * perturbation}).probabilities(
                texts
            )
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            -np.log(abs(1 - labels - scores)).mean() for scores in perturbed_scores
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_accepts_all_documents_when_trained_without_labels(spark):
    docs = create_corpus_df(spark, EDGE_CASE_TEXTS)
    assert (
        min(
            collect_by_id(
                score_quality(
                    docs, fit_quality_model(docs, table(spark, [], LABEL_SCHEMA))
                ),
                "score",
            )
        )
        > 0.7
    )


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, sample_dir):
    actual = collect_by_id(
        queries.quality_scores(spark, sample_dir), "held_out", "predicted"
    )
    assert [held_out for held_out, _ in actual] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(actual))
    ]
    for quality in (0, 1):
        predictions = (
            actual[row["doc_id"]]
            for row in read_sample_table(sample_dir, "labels")
            if row["quality"] == quality
        )
        assert (
            np.mean(
                [
                    predicted == quality
                    for held_out, predicted in predictions
                    if held_out
                ]
            )
            >= 0.9
        )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = create_corpus_df(spark, (generate_text(seed, 50) for seed in range(40)))
    labels = [
        (doc_id, 0) for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    table(spark, labels, LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert not queries.train_quality_model(docs, str(tmp_path)).head.any()
