"""Deduplication of boilerplate lines across documents using only built-in DataFrame functions."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    countDistinct,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
)

from tickstrata.llm.frames import ROW_KEY, salted_join, select_versioned_texts
from tickstrata.sources.storage import materialize


def normalize_line(line: Column) -> Column:
    """Trim leading and trailing ASCII whitespace and lowercase A-Z."""
    return translate(btrim(line, lit(whitespace)), ascii_uppercase, ascii_lowercase)


def _find_dropped_positions(
    texts: DataFrame, min_chars: int, min_docs: int
) -> DataFrame:
    """Find the line positions to drop from each document. Lines are shuffled only as 128-bit hashes."""
    lines = texts.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    lines = lines.filter(length(btrim("line", lit(whitespace))) >= min_chars)
    lines = lines.select(
        *ROW_KEY, "position", unhex(md5(normalize_line(col("line")))).alias("hash")
    )
    lines = materialize(lines, "line-hashes")
    line_counts = lines.groupBy("hash").agg(
        countDistinct("doc_id").alias("n_docs"),
        count("*").alias("n_rows"),
        F.max("doc_id").alias("keeper"),
    )
    common_lines = materialize(
        line_counts.filter(col("n_docs") >= min_docs), "common-lines"
    )
    dropped = salted_join(lines, common_lines, "hash", ["doc_id", "position"]).filter(
        col("doc_id") != col("keeper")
    )
    return dropped.groupBy(*ROW_KEY).agg(collect_set("position").alias("dropped"))


def drop_common_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, carry: Column | None = None
) -> DataFrame:
    """Drop lines that, once normalized, have at least ``min_chars`` code points and occur in ``min_docs`` or more docs.

    Of the documents containing a line, the one with the largest ``doc_id`` keeps all its occurrences. Returns one
    row per input row with ``doc_id``, the remaining ``text``, ``n_lines`` (before dropping) and ``n_dropped``.
    If given, ``carry`` is passed through as ``carried``; other columns are ignored.

    A null or empty text counts as one empty line, and a text with all lines dropped becomes empty. Rows with
    duplicate ids count as one document. Rows with a null id are dropped, and empty input returns no rows.
    """
    passthrough_cols = [] if carry is None else [carry.alias("carried")]
    texts = select_versioned_texts(docs, *passthrough_cols)
    joined = texts.join(
        _find_dropped_positions(texts, min_chars, min_docs), ROW_KEY, "left"
    )
    joined = joined.withColumns(
        {"lines": split("text", "\n"), "dropped": coalesce("dropped", array())}
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return joined.select(
        "doc_id",
        array_join(
            transform(retained_positions, lambda position: get("lines", position)), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        *(["carried"] if passthrough_cols else []),
    )
