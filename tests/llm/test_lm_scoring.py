import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    generate_text,
    read_sample_texts,
)
from tickstrata.llm import queries
from tickstrata.llm.lm_scoring import BEGIN, END, score_documents

BASE_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score"]


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def reference_unigram_scores(texts: list, train_texts: list) -> list[tuple]:
    counts = Counter(
        word
        for text in train_texts
        for word in [*to_lowercase_bytes(text).split(), None]
    )
    total = counts.total()

    def score_words(words: list) -> tuple:
        score = sum(
            math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words
        )
        return (
            len(words),
            sum(word in counts for word in words),
            total,
            pytest.approx(score),
        )

    return [score_words([*to_lowercase_bytes(text).split(), None]) for text in texts]


def reference_ppm_scores(texts: list, train_texts: list, order: int) -> list[float]:
    def count_ngrams(text: str | None) -> Counter:
        padded = bytes([BEGIN] * order) + to_lowercase_bytes(text) + bytes([END])
        return Counter(
            (padded[pos - order : pos], padded[pos])
            for pos in range(order, len(padded))
        )

    counts_by_context = defaultdict(Counter)
    for text in train_texts:
        for (context, symbol), frequency in count_ngrams(text).items():
            for backoff in range(order + 1):
                counts_by_context[context[backoff:]][symbol] += frequency

    def probability(context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            candidates = {
                byte: count
                for byte, count in counts_by_context[context[backoff:]].items()
                if byte not in excluded
            }
            total = sum(candidates.values()) + len(candidates)
            if symbol in candidates:
                return escape_prob * candidates[symbol] / total
            escape_prob *= len(candidates) / total if candidates else 1
            excluded |= candidates.keys()
        return escape_prob / (256 - len(excluded))

    assert sum(
        probability(b"the sta"[-order:], symbol) for symbol in range(256)
    ) == pytest.approx(1)
    return [
        sum(
            frequency * math.log10(probability(*ngram))
            for ngram, frequency in count_ngrams(text).items()
        )
        for text in texts
    ]


@pytest.mark.parametrize("order", [2, 4, 6])
def test_scores_match_reference_models(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 25, 3 * seed).title() for seed in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_documents(
        create_corpus_df(spark, texts), col("doc_id") % 3 == 0, order
    )
    actual = collect_by_id(scored_df, "score", *BASE_COLUMNS)
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    assert [row[0] for row in actual] == pytest.approx(
        reference_ppm_scores(texts, train_texts, order)
    )
    assert [row[1:] for row in actual] == reference_unigram_scores(texts, train_texts)


def test_scores_text_longer_than_one_chunk(spark):
    texts = ["short", (generate_text(1, 300) + "\n") * 700, "tail"]
    assert collect_by_id(
        score_documents(create_corpus_df(spark, texts)), "score"
    ) == pytest.approx(reference_ppm_scores(texts, texts, 4))


def test_empty_training_set_gives_uniform_distribution(spark):
    actual = collect_by_id(
        score_documents(create_corpus_df(spark, ["ab c", None]), lit(True)),
        "score",
        *BASE_COLUMNS
    )
    uniform_log_prob = -math.log10(256)
    assert actual == [
        (pytest.approx(5 * uniform_log_prob), 3, 0, 0, 0.0),
        (pytest.approx(uniform_log_prob), 1, 0, 0, 0.0),
    ]


def test_model_scores_query_matches_unigram_baseline_and_compresses_held_out_text(
    spark, sample_dir
):
    texts = read_sample_texts(sample_dir)
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    actual = collect_by_id(
        queries.model_scores(spark, sample_dir), "held_out", "score", *BASE_COLUMNS
    )
    assert [row[0] for row in actual] == held_out_mask
    assert [row[2:] for row in actual] == reference_unigram_scores(
        texts, [text for text, held_out in zip(texts, held_out_mask) if not held_out]
    )
    bits = -sum(row[1] for row in actual if row[0]) / math.log10(2)
    assert (
        bits
        / sum(
            len(to_lowercase_bytes(text))
            for text, held_out in zip(texts, held_out_mask)
            if held_out
        )
        < 3
    )
