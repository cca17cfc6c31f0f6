from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    generate_text,
    read_sample_texts,
)
from tickstrata.llm import queries
from tickstrata.llm.token_counts import (
    HuggingFaceEncoder,
    SentencePieceEncoder,
    TiktokenEncoder,
    count_tokens,
    select_encoder_class,
    count_tokens_chunked,
)
from tickstrata.llm.vocabulary import resolve_tokenizer_path

ENCODERS_BY_FILE = {
    "byte_bpe_50k.json": TiktokenEncoder,
    "word_bpe_49k.json": HuggingFaceEncoder,
    "piece_bpe_32k.model": SentencePieceEncoder,
}
FRAGMENTS = [
    *"a \n'7!é語🙂",
    "aaaaaaa",
    "   ",
    "'s",
    "the",
    "ing",
    "000",
    "==",
    "<|endoftext|>",
]


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str):
    return ENCODERS_BY_FILE[name](Path(resolve_tokenizer_path(name)).read_bytes())


@pytest.mark.parametrize("name", ENCODERS_BY_FILE)
def test_counts_with_small_chunks_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        "x" + "ab" * 3000,
        "x" + " " * 3001 + "y",
    ]
    counts_df = count_tokens(
        create_corpus_df(spark, texts),
        resolve_tokenizer_path(name),
        chunk_chars=200,
        overlap=45,
    )
    expected = [
        (len((text or "").encode()), len(library(name)(text or ""))) for text in texts
    ]
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == expected
    assert (
        select_encoder_class(Path(resolve_tokenizer_path(name)))
        is ENCODERS_BY_FILE[name]
    )


@pytest.mark.parametrize("name", ENCODERS_BY_FILE)
@settings(max_examples=150, deadline=None)
@given(
    runs=st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.integers(1, 25)), max_size=40
    ),
    size=st.integers(41, 150),
)
def test_counts_are_exact_for_any_chunk_boundary(name, runs, size):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    assert count_tokens_chunked(encoder(name), text, size, 40)[0] == len(
        library(name)(text)
    )


def test_overlap_widens_only_on_chunk_token_mismatch():
    tiktoken_encoder = encoder("byte_bpe_50k.json")
    misaligned_text = "b" + "a" * 5000
    assert (
        count_tokens_chunked(tiktoken_encoder, generate_text(2, 3000), 1000, 128)[1]
        == 0
    )
    n_tokens, n_widenings = count_tokens_chunked(
        tiktoken_encoder, misaligned_text, 1000, 128
    )
    assert n_widenings > 0 and n_tokens == len(
        library("byte_bpe_50k.json")(misaligned_text)
    )


def test_tiktoken_character_classes_match_reference_tokenizer():
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x1FB00)])
    text = "".join(f"{character}'s1{character}" for character in characters)
    assert count_tokens_chunked(encoder("byte_bpe_50k.json"), text, 16_384, 128)[
        0
    ] == len(library("byte_bpe_50k.json")(text))


def test_handles_whitespace_run_exceeding_tiktoken_regex_limit():
    text = " " * 1_100_000 + "x"
    assert encoder("byte_bpe_50k.json").chunk(text, 0, len(text)).n_tokens == 1_100_000


def test_token_counts_query_matches_reference_tokenizer(spark, sample_dir):
    expected_counts = [
        len(library(queries.COUNTING_TOKENIZER)(text))
        for text in read_sample_texts(sample_dir)
    ]
    assert collect_by_id(
        queries.token_counts(spark, sample_dir), "n_tokens", "over_limit"
    ) == [(n, n > 1024) for n in expected_counts]
