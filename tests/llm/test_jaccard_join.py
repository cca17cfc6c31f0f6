import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_id,
    create_corpus_df,
    replace_words,
    generate_text,
    table,
)
from tests.support import collect_rows
from tickstrata.llm import queries, queries_sql
from tickstrata.llm.arrays import sizes_to_offsets
from tickstrata.llm.components import connected_components
from tickstrata.llm.jaccard_join import near_duplicate_groups
from tickstrata.llm.prefix_tree import PrefixTree


def reference_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def brute_force_groups(
    texts: list, shingle_size: int = 5, threshold_percent: int = 80
) -> list[tuple[int, int]]:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = list(map(extract_shingles, texts))
    pairs = combinations(
        (doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles), 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    return list(
        zip(map(len, shingle_sets), reference_components(len(shingle_sets), edges))
    )


def collect_duplicate_groups(spark, texts: list, **kwargs) -> list[tuple[int, int]]:
    return collect_by_id(
        near_duplicate_groups(create_corpus_df(spark, texts), **kwargs),
        "n_shingles",
        "component_id",
    )


def test_matches_brute_force_on_edge_cases_chains_and_threshold_boundary(spark):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 200_000)
    chain = [" ".join(words[start : start + 104]) for start in range(200, 0, -10)]
    at_threshold = [generate_text(3, 104), generate_text(3, 84)]
    below_threshold = [generate_text(4, 104), generate_text(4, 83)]
    short_texts = ["A b", "a\tB ", "a b c", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *at_threshold,
        *below_threshold,
        *short_texts,
        long_text,
        replace_words(long_text, 5, 150_000),
    ]
    assert collect_duplicate_groups(spark, texts) == brute_force_groups(texts)


@pytest.mark.parametrize("block_sets", [7, 1024])
def test_groups_many_near_duplicates_regardless_of_block_size(spark, block_sets):
    rng = random.Random(5)
    base_text = generate_text(5, 90)
    texts = [
        replace_words(base_text, *rng.sample(range(0, 90, 4), 3), mark=rng.choice("xy"))
        for _ in range(300)
    ]
    expected = brute_force_groups(texts)
    assert 20 < len({component for _, component in expected}) < 250
    assert collect_duplicate_groups(spark, texts, block_sets=block_sets) == expected


def test_duplicate_input_rows_do_not_change_components(spark):
    base_text = generate_text(8, 100)
    texts = [
        base_text,
        replace_words(base_text, 50),
        replace_words(base_text, 10, 30, 70, 90),
    ]
    docs = create_corpus_df(spark, texts)
    assert collect_by_id(near_duplicate_groups(docs.union(docs)), "component_id") == [
        0,
        0,
        0,
        0,
        2,
        2,
    ]


def test_custom_shingle_size_and_threshold_on_small_vocabulary(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 14))) for _ in range(250)]
    assert collect_duplicate_groups(
        spark, texts, width=2, percent=60, block_sets=16
    ) == brute_force_groups(texts, 2, 60)


@settings(max_examples=200, deadline=None)
@given(
    sets=st.lists(st.tuples(st.sets(st.integers(0, 7)), st.integers(1, 3)), min_size=1),
    percent=st.integers(30, 90),
)
def test_prefix_tree_pairs_match_brute_force(sets, percent):
    weights = np.array([1, 4, 2, 9, 1, 3, 5, 2])
    paths = [sorted(tokens) for tokens, _ in sets]
    sizes = np.array(
        [weights[path].sum() + n_unshared for path, (_, n_unshared) in zip(paths, sets)]
    )
    tree = PrefixTree(
        np.array(sum(paths, []), int),
        sizes_to_offsets([*map(len, paths)]),
        weights,
        sizes,
    )
    actual = {
        (a, b)
        for a, neighbours in tree.similar(np.arange(len(sets)), percent)
        for b in neighbours
    }
    overlaps = {
        (a, b): weights[[*sets[a][0] & sets[b][0]]].sum()
        for a in range(len(sets))
        for b in range(len(sets))
    }
    assert actual == {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= percent * (sizes[a] + sizes[b] - overlap)
    }


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(7).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((150, node) for node in range(70, 200)), (65, 65)]
    component_by_node = dict(
        collect_rows(connected_components(table(spark, edges, "node long, other long")))
    )
    assert [
        component_by_node.get(node, node) for node in range(200)
    ] == reference_components(200, edges)


def test_near_duplicates_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        queries_sql.NEAR_DUPLICATES,
        sample_dir,
    )
