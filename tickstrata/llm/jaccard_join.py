"""Near-duplicate document clustering using an exact Jaccard similarity join over prefix trees.

Each set's shingles are sorted by ascending frequency. Two similar sets must share a prefix token, so sets
with a common prefix token form a *group*, and each group is self-joined using a trie. Tasks emit only a
spanning forest of the edges they find rather than all matching pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickstrata.llm.arrays import mark_run_starts, sizes_to_offsets, get_run_offsets
from tickstrata.llm.components import connected_components, relabel
from tickstrata.llm.frames import (
    salted_join,
    map_batches,
    repartition_and_sort,
    rebatch_by_key,
    select_texts,
)
from tickstrata.llm.prefix_tree import PrefixTree
from tickstrata.llm.shingle_sets import shingle_tokens
from tickstrata.sources.storage import materialize


def _build_ordered_sets(
    distinct_sets: DataFrame, tokens: DataFrame, percent: int
) -> DataFrame:
    """Return the sets with enough shared shingles to reach the threshold, with their tokens in global order."""
    set_tokens = distinct_sets.select(
        "digest", "node", "size", explode("holders").alias("holder")
    ).join(tokens, "holder")
    frequency_window = Window.partitionBy("digest").orderBy(
        desc("frequency"), desc("token")
    )
    in_prefix = 100 * F.sum("weight").over(frequency_window) >= percent * col("size")
    sets = set_tokens.withColumn("in_prefix", in_prefix).groupBy(
        "digest", "node", "size"
    )
    return sets.agg(
        sort_array(collect_list(struct("frequency", "token", "weight"))).alias(
            "tokens"
        ),
        collect_list(when(col("in_prefix"), col("token"))).alias("prefix"),
        (F.sum(col("weight") * col("frequency")) / col("size")).alias("centrality"),
    ).filter(size("prefix") > 0)


def _assign_prefix_groups(sets: DataFrame) -> DataFrame:
    """Assign sets to groups. Prefix tokens with the same minimum ``node`` share that node as their ``group`` id.

    Near-duplicates share hundreds of prefix tokens and would otherwise be replicated to one trie per token.
    """
    prefixes = sets.select(
        "digest", "node", "centrality", explode("prefix").alias("token")
    )
    shared_tokens = prefixes.groupBy("token").agg(
        count("*").alias("n_rows"), F.min("node").alias("group")
    )
    shared_tokens = materialize(
        shared_tokens.filter(col("n_rows") > 1), "prefix-tokens"
    )
    return (
        salted_join(prefixes, shared_tokens, "token", ["digest"])
        .drop("token", "n_rows")
        .distinct()
    )


def _label_tile_components(
    tile: dict[str, np.ndarray], tokens: np.ndarray, offsets: np.ndarray, percent: int
) -> np.ndarray:
    """Label each set in a tile with its component's minimum node. ``tokens`` has rows of frequency, token, weight."""
    _, first_idx, inverse, counts = np.unique(
        tokens[1], return_index=True, return_inverse=True, return_counts=True
    )
    shared_idx = np.flatnonzero(counts > 1)
    shared_idx = shared_idx[np.argsort(tokens[0, first_idx[shared_idx]], kind="stable")]
    ranks = np.full(len(first_idx), -1)
    ranks[shared_idx] = np.arange(len(shared_idx))
    is_shared = ranks[inverse] >= 0
    tree = PrefixTree(
        ranks[inverse[is_shared]],
        sizes_to_offsets(is_shared)[offsets],
        tokens[2, first_idx[shared_idx]],
        tile["size"],
    )
    labels = tile["node"].copy()
    for probe_idx, neighbors in tree.similar(np.flatnonzero(tile["probes"]), percent):
        if (labels[neighbors] != labels[probe_idx]).any():
            labels_to_merge = np.append(labels[neighbors], labels[probe_idx])
            in_component = np.isin(labels, labels_to_merge)
            labels[in_component] = labels_to_merge.min()
            if in_component.all():
                break
    return labels


def _join_tiles(assignments: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Join the sets flagged by ``probes`` to all sets in the same ``tile`` and return the connected components."""

    def build_spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in rebatch_by_key(batches, "tile", rows=1024):
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in ["tile", "node", "size", "probes"]
            }
            tokens = np.stack(
                [field.to_numpy() for field in batch["tokens"].flatten().flatten()]
            )
            offsets = sizes_to_offsets(batch["tokens"].value_lengths().to_numpy())
            tile_offsets = get_run_offsets(mark_run_starts(columns["tile"]))
            labels = np.empty(len(batch), np.int64)
            for start, end in zip(tile_offsets, tile_offsets[1:]):
                tile = {name: values[start:end] for name, values in columns.items()}
                bounds = offsets[start : end + 1]
                labels[start:end] = _label_tile_components(
                    tile, tokens[:, bounds[0] : bounds[-1]], bounds - bounds[0], percent
                )
            is_relabeled = labels != columns["node"]
            yield [columns["node"][is_relabeled], labels[is_relabeled]]

    tile_sets = assignments.select("tile", "digest", "node", "probes").join(
        sets.select("digest", "size", "tokens"), "digest"
    )
    return connected_components(
        map_batches(
            repartition_and_sort(tile_sets.drop("digest"), "tile"),
            build_spanning_forests,
            "node long, other long",
        )
    )


def _block_count(count_col: str, block_sets: int) -> Column:
    return ceil(col(count_col) / block_sets)


def _explode_blocks(n_blocks: Column, replicate: Column) -> Column:
    """Emit one row for the set's hash-assigned block, or one row per block where ``replicate`` is true."""
    assigned_block = array(pmod(xxhash64("digest", "group"), n_blocks))
    return explode(
        when(replicate, sequence(lit(0), n_blocks - 1)).otherwise(assigned_block)
    )


def _assign_within_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Split groups into blocks, replicating each group's most central set (``hub``) to every block to connect them."""
    blocks = _explode_blocks(
        _block_count("n_rows", block_sets), col("digest") == col("hub")
    )
    assignments = members.withColumn("block", blocks)
    return assignments.withColumns(
        {"tile": xxhash64("group", "block"), "probes": lit(True)}
    )


def _assign_across_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Pair sets outside their group's largest component with the whole group; only they can merge components."""
    component_sizes = members.groupBy("group", "node").count().groupBy("group")
    summary = component_sizes.agg(
        F.sum("count").alias("n_rows"), F.max(struct("count", "node")).alias("main")
    )
    summary = summary.withColumn("n_strays", col("n_rows") - col("main.count")).filter(
        col("n_strays") > 0
    )
    members = salted_join(
        members, materialize(summary, "split-groups"), "group", ["digest"]
    )
    probe_flags = when(col("node") != col("main.node"), lit([False, True])).otherwise(
        lit([False])
    )
    return (
        members.withColumn("probes", explode(probe_flags))
        .withColumn(
            "block", _explode_blocks(_block_count("n_rows", block_sets), col("probes"))
        )
        .withColumn(
            "probe_block",
            _explode_blocks(_block_count("n_strays", block_sets), ~col("probes")),
        )
        .withColumn("tile", xxhash64("group", "block", "probe_block"))
    )


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, block_sets: int = 1024
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its
    connected component. Words are split on ASCII whitespace, with A-Z lowercased, and compared by 64-bit
    hash. A text with fewer than ``width`` words is one shingle; a null text or one without words has no
    shingles and never matches. Each trie holds about ``block_sets`` sets, which does not affect the result.

    Rows with duplicate ids are each matched on their own text. Rows with a null id are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    if not (width > 0 and 0 < percent <= 100):
        raise ValueError(
            "Shingles need at least one word, and the percentage must be from 1 to 100"
        )
    documents, tokens = shingle_tokens(select_texts(docs), width)
    docs_by_digest = documents.filter(col("n_shingles") > 0).groupBy(
        "digest", col("n_shingles").alias("size")
    )
    distinct_sets = docs_by_digest.agg(
        F.min("doc_id").alias("node"),
        count("*").alias("n_rows"),
        F.min("holders").alias("holders"),
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")
    sets = materialize(
        _build_ordered_sets(distinct_sets, tokens, percent), "ordered-sets"
    )
    members = materialize(_assign_prefix_groups(sets), "group-members")
    hub = F.max(struct("centrality", "digest"))["digest"]
    groups = materialize(
        members.groupBy("group").agg(count("*").alias("n_rows"), hub.alias("hub")),
        "groups",
    )

    assignments = _assign_within_blocks(
        salted_join(members, groups, "group", ["digest"]), block_sets
    )
    components = _join_tiles(assignments, sets, percent)
    labeled_sets = relabel(distinct_sets.select("digest", "node", "n_rows"), components)
    split_groups = groups.filter(col("n_rows") > block_sets)
    if not split_groups.isEmpty():
        split_members = relabel(
            salted_join(members, split_groups, "group", ["digest"], "left_semi"),
            components,
        )
        assignments = _assign_across_blocks(
            materialize(split_members, "crowded-groups"), block_sets
        )
        labeled_sets = relabel(labeled_sets, _join_tiles(assignments, sets, percent))

    joined = salted_join(
        documents,
        materialize(labeled_sets, "set-components"),
        "digest",
        ["doc_id"],
        "left",
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("node", "doc_id").alias("component_id")
    )
