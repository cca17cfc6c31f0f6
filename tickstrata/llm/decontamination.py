"""Benchmark contamination detection using only built-in DataFrame functions.

Benchmark items are bucketed into size classes by length. For each class, a sliding window is run over every
document that shares a shingle with the benchmark. The SimHash of each window's word bigrams is looked up in the
item index, and candidates within the Hamming radius are verified by weighted Jaccard similarity of their shingles.

Items are also fingerprinted at every offset, so any window of a quoted passage can produce a candidate.

The parts of an item are its ``PART_WORDS``-word n-grams and its lines of at least ``LINE_WORDS`` words. Parts are
matched and verified like whole items, which detects quotations that are truncated or have missing lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickstrata.llm import simhash
from tickstrata.llm.frames import ROW_KEY, broadcast_if_small, select_versioned_texts
from tickstrata.operators.shaping import with_pushdown_barrier
from tickstrata.sources.storage import materialize

# Window size in bigrams -> minimum item length in words. The extra words let some windows avoid an edited word.
SIZE_CLASSES = {4: 5, 7: 9, 11: 14, 15: 19, 22: 28, simhash.MAX_FEATURES: 39}
# Minimum words for an n-gram or a full line to count as a quotation; shorter matches are common phrases.
PART_WORDS, LINE_WORDS = 12, 8
ITEM_KEY = ["item_id", "item_version"]


def _with_words(df: DataFrame) -> DataFrame:
    """Replace ``text`` with lowercase alphanumeric ``words``, so that formatting does not affect matching."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return (
        with_pushdown_barrier(df, words=words).drop("text").filter(F.size("words") > 0)
    )


def _fingerprint_windows(df: DataFrame, window_sizes: Column) -> DataFrame:
    """Explode ``words`` into windows with ``size``, ``start`` and ``fingerprint``. The last ends at the final word."""
    bigrams = transform("words", lambda word, i: xxhash64(word, get("words", i + 1)))
    last_start = greatest(F.size("pairs") - 1 - col("size"), lit(0))
    windows = (
        with_pushdown_barrier(df, pairs=bigrams)
        .drop("words")
        .withColumn("size", explode(window_sizes))
    )
    windows = windows.withColumn("start", explode(sequence(lit(0), last_start)))
    features = F.slice("pairs", col("start") + 1, col("size"))
    return simhash.with_simhash(windows.withColumn("features", features).drop("pairs"))


def _build_shingles(width: int) -> Column:
    """Build the shingles of ``words``. A text with fewer than ``width`` words yields a single shingle."""
    starts = sequence(lit(1), greatest(F.size("words") - width + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice("words", start, width), " ")
    )


def _with_numbered_shingles(df: DataFrame, width: int, output_col: str) -> DataFrame:
    """Add the shingles of ``words`` as ``output_col``, each prefixed with its occurrence number.

    The intersection size of two such sets is the sum of the minimum counts, as weighted Jaccard requires.
    """
    numbered = transform(
        "sorted",
        lambda text, i: concat_ws(":", i - array_position("sorted", text), text),
    )
    return with_pushdown_barrier(
        with_pushdown_barrier(df, sorted=sort_array(_build_shingles(width))),
        **{output_col: numbered}
    ).drop("sorted")


def _parts(items: DataFrame, width: int) -> DataFrame:
    """Explode ``text`` into the ``words`` of each part. Parts span at least one shingle; n-grams cover long lines."""
    length = max(PART_WORDS, width)
    ngrams = transform(
        sequence(lit(1), F.size("words") - length + 1),
        lambda i: F.slice("words", i, length),
    )
    ngrams = (
        _with_words(items)
        .filter(F.size("words") > length)
        .withColumn("words", explode(ngrams))
    )
    lines = _with_words(items.withColumn("text", explode(split("text", "\n"))))
    return ngrams.unionByName(
        lines.filter(F.size("words").between(max(LINE_WORDS, width), length - 1))
    )


def _prepare_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct ``whole`` items and their parts, with ``words``, ``size_class`` and shingles (``theirs``)."""
    items = benchmark.select("item_id", col("text").cast("string")).dropna()
    parts = _parts(items, width).withColumn("whole", lit(False))
    items = (
        _with_words(items).withColumn("whole", lit(True)).unionByName(parts).distinct()
    )
    eligible_sizes = (
        when(F.size("words") >= min_words, size)
        for size, min_words in SIZE_CLASSES.items()
    )
    items = items.withColumn(
        "size_class", greatest(lit(min(SIZE_CLASSES)), *eligible_sizes)
    )
    span = greatest(F.size("words"), lit(width))
    items = items.withColumns(
        {"item_version": xxhash64("words", "whole"), "span": span}
    )
    return _with_numbered_shingles(items, width, "theirs")


def _hash_shingles(df: DataFrame, width: int, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into ``shingle`` hashes. Runs on the full corpus, so it avoids lambdas, which lack codegen."""
    starts = sequence(lit(0), greatest(F.size("words") - width, lit(0)))
    shingle_hash = xxhash64(*(get("words", col("start") + i) for i in range(width)))
    return df.withColumn("start", explode(starts)).select(
        *keep_cols, shingle_hash.alias("shingle")
    )


def _filter_by_shared_shingle(
    texts: DataFrame, items: DataFrame, n_words: int, width: int
) -> DataFrame:
    """Keep documents that share a shingle with an item; all others have zero similarity."""
    item_hashes = broadcast_if_small(
        _hash_shingles(items, width).distinct(),
        n_words,
        10 * simhash.INDEX_ROWS_TO_BROADCAST,
    )
    matched_keys = _hash_shingles(_with_words(texts), width, *ROW_KEY).join(
        item_hashes, "shingle", "left_semi"
    )
    matched_keys = materialize(matched_keys.select(*ROW_KEY).distinct(), "suspect-ids")
    return texts.join(
        broadcast_if_small(matched_keys, matched_keys.count()), ROW_KEY, "left_semi"
    )


def _find_candidates(texts: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Find fingerprint pairs within ``radius`` and return the item's implied start position in the document."""
    index = _fingerprint_windows(items.drop("theirs"), array("size_class"))
    index = materialize(
        index.withColumnsRenamed(
            {"start": "offset", "fingerprint": "stored_fingerprint"}
        ),
        "windows",
    )
    n_indexed, window_sizes = index.agg(count("*"), collect_set("size")).first()
    doc_windows = _fingerprint_windows(
        _with_words(texts), lit(sorted(window_sizes)).cast("array<int>")
    )
    join_keys = ["size", "stored_fingerprint"]
    neighbors = simhash.join_within_radius(
        doc_windows, index.select(*join_keys).distinct(), n_indexed, radius
    )
    matches = neighbors.join(broadcast_if_small(index, n_indexed), join_keys)
    return matches.select(
        *ROW_KEY, *ITEM_KEY, "span", (col("start") - col("offset")).alias("begin")
    ).distinct()


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the ``words`` in each candidate's span, clipped to the document bounds."""
    doc_spans = candidates.groupBy(*ROW_KEY).agg(
        collect_list(struct(*ITEM_KEY, "span", "begin")).alias("places")
    )
    candidate_docs = _with_words(
        texts.join(broadcast_if_small(doc_spans, candidates.count()), ROW_KEY)
    )
    first_word = greatest("begin", lit(0))
    words = F.slice("words", first_word + 1, col("begin") + col("span") - first_word)
    spans = candidate_docs.select("doc_id", "words", inline("places"))
    return spans.select(
        "doc_id", *ITEM_KEY, first_word.alias("first_word"), words.alias("words")
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    percent: int = 80,
    radius: int = 11,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and ``first_word`` for the best match per document and item.

    A passage of the item's length is a candidate if one of its windows and one of the item's have SimHashes
    that differ in at most ``radius`` of 64 bits. It matches if the count-weighted Jaccard similarity of their
    ``width``-word shingles is at least ``percent``. A quotation that differs only in case, punctuation or
    formatting always matches; ties go to the earliest passage. An item with fewer than ``width`` words matches
    only a document consisting of exactly those words. Items with a null id or no words never match.

    If no passage matches the whole item, the best match for any of its parts is returned with that part's
    similarity. ``PART_WORDS`` consecutive words of an item therefore always match, as does a full line of
    ``LINE_WORDS`` words, provided that they span at least one shingle.
    """
    if not (width > 0 and 0 < percent <= 100):
        raise ValueError(
            "Shingles need at least one word, and the percentage must be from 1 to 100"
        )
    texts = select_versioned_texts(docs)
    items = materialize(_prepare_benchmark_items(benchmark, width), "benchmark-items")
    word_counts = dict(items.groupBy("whole").agg(F.sum("span")).collect())
    whole_items = items.filter("whole")
    parts = items.filter(~col("whole"))
    texts = materialize(
        _filter_by_shared_shingle(texts, whole_items, word_counts.get(True, 0), width),
        "suspects",
    )
    # A verbatim part has exactly the item's fingerprints, so its index needs no variants.
    candidates = _find_candidates(texts, whole_items, radius).unionByName(
        _find_candidates(texts, parts, radius=0)
    )
    candidates = materialize(candidates, "candidates")
    item_shingles = broadcast_if_small(
        items.select(*ITEM_KEY, "whole", "theirs"), sum(word_counts.values())
    )
    pairs = _with_numbered_shingles(
        _extract_passages(texts, candidates).join(item_shingles, ITEM_KEY),
        width,
        "ours",
    )
    pairs = with_pushdown_barrier(
        pairs, common=F.size(array_intersect("ours", "theirs")).cast("long")
    )
    union_size = F.size("ours") + F.size("theirs") - col("common")
    verified = pairs.filter(100 * col("common") >= percent * union_size).withColumn(
        "similarity", col("common") / union_size
    )
    best_match = F.max(
        struct("whole", "similarity", (-col("first_word")).alias("earliness"))
    )
    matches = verified.groupBy("doc_id", "item_id")
    return matches.agg(
        best_match["similarity"].alias("similarity"),
        (-best_match["earliness"]).alias("first_word"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Return ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``similarity`` for each input row.

    ``match_options`` are passed to ``find_benchmark_matches``. Ties go to the largest item id. Clean documents
    have a null ``item_id`` and similarity 0. Null and empty texts are clean, as are all documents if the
    benchmark is empty. Rows with duplicate ids share one result. Rows with a null id are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    matches = find_benchmark_matches(docs, benchmark, **match_options).groupBy("doc_id")
    match_stats = matches.agg(
        count("*").alias("n_items"),
        F.max(struct("similarity", "item_id")).alias("best"),
    )
    flagged = (
        select_versioned_texts(docs)
        .select("doc_id")
        .join(match_stats, "doc_id", "left")
    )
    return flagged.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        col("best.item_id"),
        coalesce("best.similarity", lit(0.0)).alias("similarity"),
    )
