from tests.llm.support import assert_matches_sql, collect_by_id, create_corpus_df, table
from tickstrata.llm import queries, queries_sql
from tickstrata.llm.line_dedup import drop_common_lines

BOILERPLATE_LINE = "all rights reserved."


def run_line_dedup(docs):
    return collect_by_id(drop_common_lines(docs), "text", "n_lines", "n_dropped")


def test_largest_doc_id_keeps_all_occurrences_of_common_line(spark):
    texts = [
        f"a\n \t{BOILERPLATE_LINE.upper()}\r\n\nb\n",
        BOILERPLATE_LINE,
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
        None,
        "",
    ]
    expected = [
        ("a\n\nb\n", 5, 1),
        ("", 1, 1),
        (texts[2], 2, 0),
        ("", 1, 0),
        ("", 1, 0),
    ]
    assert run_line_dedup(create_corpus_df(spark, texts)) == expected


def test_preserves_short_lines_rare_lines_and_non_ascii_case_variants(spark):
    short_line, accented_line = "🙂" * 19, "é" * 20
    texts = [
        f"{short_line} \n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{accented_line}",
        f"{short_line} \n{BOILERPLATE_LINE}\n{accented_line}",
        f"{short_line} \n{accented_line.upper()}",
    ]
    assert [
        text
        for text, _, _ in run_line_dedup(
            create_corpus_df(spark, [*texts, f" {BOILERPLATE_LINE}"])
        )
    ][:3] == texts


def test_rows_with_duplicate_doc_id_count_as_one_document(spark):
    assert [
        row[2]
        for row in run_line_dedup(
            table(
                spark,
                [(1, BOILERPLATE_LINE), (1, BOILERPLATE_LINE), (2, BOILERPLATE_LINE)],
            )
        )
    ] == [0, 0, 0]
    actual = run_line_dedup(
        table(
            spark,
            [
                (1, f"{BOILERPLATE_LINE}\nx"),
                (1, f"y\n{BOILERPLATE_LINE}"),
                (2, BOILERPLATE_LINE),
                (3, BOILERPLATE_LINE),
            ],
        )
    )
    assert sorted(text for text, _, _ in actual) == ["", BOILERPLATE_LINE, "x", "y"]


def test_deduplicates_line_across_thousands_of_documents_and_long_text(spark):
    actual = run_line_dedup(
        create_corpus_df(
            spark,
            [
                f"{BOILERPLATE_LINE}\nx\n" * 50_000,
                *(f"{BOILERPLATE_LINE}\n{i}" for i in range(3000)),
            ],
        )
    )
    assert actual[0] == ("x\n" * 50_000, 100_001, 50_000)
    assert [text for text, _, _ in actual[1:]] == [
        *map(str, range(2999)),
        f"{BOILERPLATE_LINE}\n2999",
    ]


def test_common_lines_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.common_lines(spark, sample_dir), queries_sql.COMMON_LINES, sample_dir
    )
