import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    replace_words,
    generate_text,
    read_sample_texts,
)
from tickstrata.llm import queries
from tickstrata.llm.arrays import sizes_to_offsets
from tickstrata.llm.suffix_array import (
    SEPARATOR,
    compute_lcp,
    mark_cross_run_duplicates,
    build_suffix_array,
)
from tickstrata.llm.suffix_dedup import remove_repeats


def brute_force_dedup(texts: list, min_bytes: int = 200) -> list[tuple]:
    texts = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(text[pos : pos + min_bytes])
        for text in texts
        for pos in range(len(text) - min_bytes + 1)
    )

    def deduplicate(text: bytes) -> tuple:
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - min_bytes + 1):
            if hash_counts[hash(text[pos : pos + min_bytes])] > 1:
                removed_mask[pos : pos + min_bytes] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        return (
            len(text),
            removed_mask.sum(),
            [{"start": start, "stop": stop} for start, stop in spans],
            kept_bytes,
        )

    return list(map(deduplicate, texts))


def run_suffix_dedup(spark, texts: list, **kwargs) -> list[tuple]:
    return collect_by_id(
        remove_repeats(create_corpus_df(spark, texts), **kwargs),
        "n_bytes",
        "n_removed",
        "spans",
        "kept",
    )


def test_handles_boundaries_overlaps_and_edge_case_texts(spark):
    a = generate_text(1, 99)[:200]
    b = generate_text(2, 99)[:199]
    c = generate_text(3, 99)[:200]
    long_text = generate_text(4, 30_000)
    texts = [
        f"1{a}2",
        f"3{a}{c}4",
        f"5{b}6",
        f"7{b}8",
        c[:100],
        c[100:],
        c,
        "x" * 200,
        "y" * 201,
        "ab" * 101,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"é{a}è",
        f"©{a}é",
        long_text,
        replace_words(long_text[90_000:], 7, 900),
        "z" * 100_000,
    ]
    assert run_suffix_dedup(spark, texts) == brute_force_dedup(texts)


@pytest.mark.parametrize("shard_pieces", [4, 4096])
def test_shared_passage_across_shards_matches_brute_force(spark, shard_pieces):
    rng = random.Random(1)
    passage = generate_text(5, 99)[:170]
    texts = [
        generate_text(rng.randrange(90), 12)
        + passage
        + generate_text(rng.randrange(90), 12)
        for _ in range(70)
    ]
    assert run_suffix_dedup(
        spark, texts, shard_pieces=shard_pieces
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("length", [1, 7, 12, 21])
def test_removes_short_repeats_with_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("a\x00é", [8, 2, 1], k=rng.randint(0, 60)))
        for _ in range(60)
    ]
    assert run_suffix_dedup(
        spark, texts, min_bytes=length, shard_pieces=32
    ) == brute_force_dedup(texts, length)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=50).map(str.encode), min_size=1),
    st.integers(1, 60),
)
def test_suffix_array_and_lcp_match_brute_force(strings, limit):
    strings = strings + strings[:1]
    text = np.frombuffer(
        b"".join(string + bytes([SEPARATOR]) for string in strings), np.uint8
    )
    symbols = [
        256 + pos if byte == SEPARATOR else int(byte) for pos, byte in enumerate(text)
    ]
    suffix_array, rank = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda pos: symbols[pos:]
    )
    sizes = np.array([*map(len, strings)])
    lcp = compute_lcp(
        text, suffix_array, rank, sizes_to_offsets(sizes + 1)[:-1], sizes, limit
    )
    expected = [
        min(len(commonprefix([symbols[a:], symbols[b:]])), limit)
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert lcp[suffix_array].tolist() == [0, *expected]


@given(
    runs=st.lists(
        st.sets(st.binary(min_size=2, max_size=2), min_size=1).map(sorted), min_size=1
    )
)
def test_marks_duplicates_across_sorted_runs(runs):
    prefixes = sum(runs, [])
    actual = mark_cross_run_duplicates(
        np.frombuffer(b"".join(prefixes), "S2"), sizes_to_offsets([*map(len, runs)])
    )
    assert actual.tolist() == [prefixes.count(prefix) > 1 for prefix in prefixes]


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    actual = collect_by_id(
        queries.repeated_passages(spark, sample_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    expected = brute_force_dedup(read_sample_texts(sample_dir))
    assert actual == [
        (n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for n_bytes, n_removed, spans, kept_bytes in expected
    ]
