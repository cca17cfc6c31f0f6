import random
from collections import Counter

import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    replace_words,
    generate_text,
    read_sample_texts,
    read_sample_table,
    table,
)
from tests.support import assert_same_rows, collect_rows
from tickstrata.llm import queries, simhash
from tickstrata.llm.decontamination import find_benchmark_matches, flag_contaminated

BENCHMARK_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def count_shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def find_similar_windows(doc_words: list[str], item_words: list[str]) -> list[tuple]:
    """Match an item against sliding windows of its length, or the whole text if the item is shorter than a shingle."""
    matches = []
    item_shingles = count_shingles(item_words)
    for start in range(1 - len(item_words), len(doc_words) * bool(item_words)):
        window = (
            doc_words[max(start, 0) : start + len(item_words)]
            if len(item_words) >= 5
            else doc_words
        )
        intersection_size = (count_shingles(window) & item_shingles).total()
        union_size = (count_shingles(window) | item_shingles).total()
        if 100 * intersection_size >= 80 * union_size:
            matches.append((intersection_size / union_size, -max(start, 0)))
    return matches


def brute_force_matches(texts: list, items: list) -> list[tuple]:
    """Return the best match for each document and benchmark item, falling back to the item's word 12-grams."""
    rows = []
    for doc_id, doc_words in enumerate(map(words_of, texts)):
        for item_id, item_words in enumerate(map(words_of, items)):
            ngrams = (item_words[i : i + 12] for i in range(len(item_words) - 11))
            matches = find_similar_windows(doc_words, item_words) or [
                match
                for ngram in ngrams
                for match in find_similar_windows(doc_words, ngram)
            ]
            rows += (
                [(doc_id, item_id, max(matches)[0], -max(matches)[1])]
                if matches
                else []
            )
    return rows


@pytest.mark.parametrize("broadcast_rows", [simhash.INDEX_ROWS_TO_BROADCAST, 0])
def test_matches_equal_brute_force_search(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(simhash, "INDEX_ROWS_TO_BROADCAST", broadcast_rows)
    items = [
        generate_text(1, 60),
        generate_text(2, 14),
        generate_text(3, 5),
        "two words",
        "la " * 30,
        generate_text(1, 60),
        "",
        None,
    ]
    passages = [
        *items[:5],
        items[0].upper().replace(" ", ",\n"),
        replace_words(items[0], 30),
        replace_words(items[0], 15, 45),
    ]
    passages += [
        replace_words(items[1], 0),
        replace_words(items[1], 7),
        generate_text(1, 30),
        "la " * 27,
        "la " * 12,
    ]
    texts = [
        f"{generate_text(100 + i, 20)} {passage} {generate_text(200 + i, 20)}"
        for i, passage in enumerate(passages)
    ]
    texts += [
        *passages,
        generate_text(1, 52),
        items[0].split(" ", 7)[7],
        f"{items[1]} {items[1]}",
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force_matches(texts, items)
    assert {(0, 0), (5, 0), (6, 0), (7, 0), (10, 0)} <= {row[:2] for row in expected}
    assert not find_similar_windows(
        words_of(texts[7]), words_of(items[0])
    ) and 3 not in {row[0] for row in expected}
    assert_same_rows(
        find_benchmark_matches(
            create_corpus_df(spark, texts),
            table(spark, enumerate(items), BENCHMARK_SCHEMA),
        ),
        expected,
    )


@pytest.mark.parametrize("radius, n_stored", [(3, 10), (11, 10), (11, 10**9)])
def test_index_finds_each_fingerprint_within_hamming_radius_once(
    spark, radius, n_stored
):
    rng = random.Random(radius)
    stored_fingerprints = [rng.getrandbits(64) for _ in range(10)]
    probes = {
        value ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for value in stored_fingerprints * 9
        for distance in range(14)
    }
    expected = [
        (a - 2**63, b - 2**63)
        for a in probes
        for b in stored_fingerprints
        if (a ^ b).bit_count() <= radius
    ]
    join_inputs = [
        (probes, "size int, fingerprint long"),
        (stored_fingerprints, "size int, stored_fingerprint long"),
    ]
    join_inputs = [
        table(spark, [(7, value - 2**63) for value in values], schema)
        for values, schema in join_inputs
    ]
    assert sorted(
        collect_rows(
            simhash.join_within_radius(*join_inputs, n_stored, radius).drop("size")
        )
    ) == sorted(expected)


def test_index_broadcast_stays_small_for_thousands_of_fingerprints(spark, capsys):
    rng = random.Random(1)
    stored_fingerprints = [rng.getrandbits(64) for _ in range(3000)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for value in stored_fingerprints[:200]
        for distance in (11, 12)
    ]
    expected = [
        (a - 2**63, b - 2**63)
        for a in probes
        for b in stored_fingerprints
        if (a ^ b).bit_count() <= 11
    ]
    join_inputs = [
        (probes, "size int, fingerprint long"),
        (stored_fingerprints, "size int, stored_fingerprint long"),
    ]
    join_inputs = [
        table(spark, [(7, value - 2**63) for value in values], schema)
        for values, schema in join_inputs
    ]
    joined_df = simhash.join_within_radius(
        *join_inputs, len(stored_fingerprints), 11
    ).drop("size")
    assert sorted(map(tuple, joined_df.collect())) == sorted(expected)
    joined_df.explain("formatted")
    broadcast_sizes = regex.findall(
        r"BroadcastQueryStage.*sizeInBytes=([\d.]+) ([KMG])iB", capsys.readouterr().out
    )
    assert (
        0
        < sum(float(size) * 1024 ** "KMG".index(unit) for size, unit in broadcast_sizes)
        < 8 * 1024
    )


def test_simhash_is_bitwise_majority_of_features(spark):
    rng = random.Random(1)
    rows = [
        [rng.getrandbits(64) - 2**63 for _ in range(count)]
        for count in range(simhash.MAX_FEATURES + 1)
    ]
    fingerprints_df = simhash.with_simhash(
        table(spark, enumerate(rows), "doc_id long, features array<long>")
    )
    expected = [
        sum(
            (2 * sum(value >> bit & 1 for value in row) > len(row)) << bit
            for bit in range(64)
        )
        for row in rows
    ]
    assert [
        value % 2**64 for value in collect_by_id(fingerprints_df, "fingerprint")
    ] == expected


def test_exact_match_of_any_length_is_found_at_any_offset(spark):
    items = {length: generate_text(length, length) for length in [*range(5, 42), 300]}
    length_offset_pairs = [(length, offset) for length in items for offset in range(9)]
    texts = [
        f"{generate_text(-1, offset)} {items[length]} {generate_text(-2, offset % 2)}"
        for length, offset in length_offset_pairs
    ]
    matches_df = find_benchmark_matches(
        create_corpus_df(spark, texts),
        table(spark, items.items(), BENCHMARK_SCHEMA),
        radius=0,
    )
    assert collect_by_id(matches_df, "item_id", "first_word") == length_offset_pairs


def test_fuzzy_match_with_one_intact_window_is_found_at_any_offset(spark):
    item = generate_text(1, 59)
    texts = [
        f"{generate_text(2, offset)} {replace_words(item, 32)} {generate_text(3, 20)}"
        for offset in range(17)
    ]
    matches_df = find_benchmark_matches(
        create_corpus_df(spark, texts),
        table(spark, [(1, item)], BENCHMARK_SCHEMA),
        radius=0,
    )
    assert collect_by_id(matches_df, "similarity", "first_word") == [
        (50 / 60, offset) for offset in range(17)
    ]


def test_partial_match_requires_at_least_twelve_words(spark):
    item_words = generate_text(1, 48).split()
    ngrams = [
        item_words[start : start + length]
        for length in (38, 24, 12, 11)
        for start in range(len(item_words) - length + 1)
    ]
    texts = [
        " ".join([generate_text(2, 20 + i % 9), *ngram, generate_text(3, 20)])
        for i, ngram in enumerate(ngrams)
    ]
    flagged_df = flag_contaminated(
        create_corpus_df(spark, texts),
        table(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA),
    )
    assert collect_by_id(flagged_df, "contaminated") == [
        len(ngram) >= 12 for ngram in ngrams
    ]


def test_full_line_match_requires_at_least_eight_words(spark):
    lines = [generate_text(length, length) for length in (24, 11, 8, 7)]
    texts = [
        f"{generate_text(-1, 20)} {line} {generate_text(-2, 20)}"
        for line in [*lines, generate_text(11, 10)]
    ]
    flagged_df = flag_contaminated(
        create_corpus_df(spark, texts),
        table(spark, [(1, "\n".join(lines))], BENCHMARK_SCHEMA),
    )
    assert collect_by_id(flagged_df, "contaminated") == [True, True, True, False, False]


def test_flags_item_at_end_of_long_text_and_in_many_duplicates(spark):
    item = generate_text(1, 20)
    docs = create_corpus_df(
        spark,
        [generate_text(2, 300), f"{generate_text(3, 200_000)} {item}", *[item] * 2000],
    )
    flagged_df = flag_contaminated(
        docs,
        table(
            spark,
            [(7, item), (7, item), (None, generate_text(2, 20))],
            BENCHMARK_SCHEMA,
        ),
    )
    expected = [(False, 0, None, 0.0), *[(True, 1, 7, 1.0)] * 2001]
    assert (
        collect_by_id(flagged_df, "contaminated", "n_items", "item_id", "similarity")
        == expected
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert not any(
        collect_by_id(
            flag_contaminated(
                create_corpus_df(spark, EDGE_CASE_TEXTS),
                table(spark, [], BENCHMARK_SCHEMA),
            ),
            "contaminated",
        )
    )


def test_contamination_query_matches_substring_search(spark, sample_dir):
    normalized_items = [
        f" {' '.join(words_of(row['text']))} "
        for row in read_sample_table(sample_dir, "benchmark")
    ]
    normalized_texts = (
        f" {' '.join(words_of(text))} " for text in read_sample_texts(sample_dir)
    )
    expected = [
        sum(item in text for item in normalized_items) for text in normalized_texts
    ]
    assert (
        any(expected)
        and collect_by_id(queries.contamination(spark, sample_dir), "n_items")
        == expected
    )
