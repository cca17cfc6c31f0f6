import hashlib
import json
import struct
import weakref
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    generate_text,
    read_sample_texts,
    table,
)
from tickstrata.llm import bpe, queries
from tickstrata.llm.bpe import (
    BacktrackingEncoder,
    Encoder,
    decode_ids,
    encode_texts,
    read_tokenizer,
)
from tickstrata.llm.vocabulary import resolve_tokenizer_path

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    "a",
    "the",
    "ING",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "́",
    "̸",
    "'",
    "s",
    ".",
    "=",
    "<|endoftext|>",
]


@cache
def codecs(name: str) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(resolve_tokenizer_path(name)), Encoder(
        read_tokenizer(resolve_tokenizer_path(name))
    )


def reference_round_trip(name: str, text: str | None) -> tuple[list[int], str]:
    ids = codecs(name)[0].encode(text or "", add_special_tokens=False).ids
    return ids, codecs(name)[0].decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_and_long_texts_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "a" * 100_001,
        generate_text(2, 10_000).replace(" ", ""),
    ]
    encoded_df = encode_texts(
        create_corpus_df(spark, texts), resolve_tokenizer_path(name), decoded=True
    )
    assert collect_by_id(encoded_df, "ids", "decoded") == [
        reference_round_trip(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_arbitrary_batches_match_reference_tokenizer(name, texts):
    assert codecs(name)[1].encode(pa.array(texts)).to_pylist() == [
        reference_round_trip(name, text)[0] for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    picks=st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    word=st.text("ab", min_size=1),
)
def test_backtracking_matches_reference_bpe_for_arbitrary_merges(picks, word):
    tokens, merges = ["a", "b"], []
    for index_pair in picks:
        left, right = (tokens[index % len(tokens)] for index in index_pair)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {text: token_id for token_id, text in enumerate(tokens)}
    for text in (word, word + tokens[-1]):
        expected = [token.id for token in models.BPE(vocabulary, merges).tokenize(text)]
        assert BacktrackingEncoder(vocabulary, merges).encode(text) == expected


def test_byte_level_vocabulary_round_trips(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    decoded_df = decode_ids(
        encode_texts(create_corpus_df(spark, EDGE_CASE_TEXTS), path), path
    )
    assert collect_by_id(decoded_df, "decoded") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_null_and_unknown_ids_are_skipped(spark, name):
    ids_df = table(
        spark,
        enumerate([None, [], [None, -1, 2**40, 500], [160, 500]]),
        "doc_id long, ids array<long>",
    )
    expected = [codecs(name)[0].decode(ids) for ids in [[], [], [500], [160, 500]]]
    assert (
        collect_by_id(decode_ids(ids_df, resolve_tokenizer_path(name)), "decoded")
        == expected
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(read_tokenizer(resolve_tokenizer_path(TOKENIZER_FILES[0]))) | {
        "normalizer": {"type": "Prepend", "prepend": "_"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        read_tokenizer(str(tmp_path / "other.json"))


def test_token_ids_query_matches_reference_digests(spark, sample_dir):
    def compute_digests(text: str) -> tuple:
        ids, decoded = reference_round_trip(queries.ENCODING_TOKENIZER, text)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    actual = collect_by_id(
        queries.token_ids(spark, sample_dir), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == [compute_digests(text) for text in read_sample_texts(sample_dir)]


def test_pair_cache_collisions_do_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(bpe, "PAIR_SLOTS", 3)
    text = generate_text(1, 2000)
    encoder = Encoder(read_tokenizer(resolve_tokenizer_path(TOKENIZER_FILES[0])))
    actual = encoder.encode(pa.array([text])).to_pylist()
    assert actual == [
        Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILES[0]))
        .encode(text, add_special_tokens=False)
        .ids
    ]


def test_encoder_is_freed_without_cyclic_gc():
    encoder = BacktrackingEncoder({"a": 0, "b": 1, "ab": 2}, [("a", "b")])
    assert encoder.encode("aabb") == [0, 2, 1]
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None
