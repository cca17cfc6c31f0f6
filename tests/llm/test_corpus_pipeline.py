import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import replace_words, generate_text, table
from tickstrata.llm.queries import ENCODING_TOKENIZER
from tickstrata.llm.tables import read_table
from tickstrata.llm.vocabulary import resolve_tokenizer_path
from tickstrata.sources.datasets import input_path
from tickstrata.sources.storage import materialize

FOOTER = "a footer that every page repeats"
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def data_dir(spark, base_dir, **rows_by_table) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        table(spark, rows_by_table.get(name, []), schema).write.parquet(
            input_path(str(base_dir), name)
        )
    return str(base_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(30)}
    # Add synthetic spam, boilerplate, a near duplicate, an exact duplicate and a benchmark-contaminated document.
    texts |= {
        doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
        for doc_id in range(30, 50)
    }
    texts |= {
        doc_id: f"{generate_text(doc_id, 150)}\n{FOOTER}" for doc_id in (50, 51, 52)
    }
    texts |= {
        53: replace_words(texts[0], 70),
        54: texts[1],
        55: f"{generate_text(55, 99)} {generate_text(999, 25)}",
        None: generate_text(56, 150),
    }
    documents = [
        (doc_id, text, None, "web", len(text)) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(45)]
    benchmark_items = [(1, generate_text(999, 25))]
    sf_dir = data_dir(
        spark,
        tmp_path,
        documents=[*documents, documents[2]],
        labels=labels,
        benchmark=benchmark_items,
    )

    extra_columns = dict.fromkeys(
        "score n_dropped carried component_id row count item_id a.b".split(), lit("x")
    )
    docs = read_table(spark, sf_dir, "documents").withColumns(extra_columns)
    stage_outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sf_dir), name)
        stage_outputs.append(docs.toArrow().sort_by("doc_id").to_pylist())

    high_quality_ids = sorted([*range(30), 2, *range(50, 56)])
    final_ids = [*range(30), 50, 51, 52]
    assert [[row["doc_id"] for row in rows] for rows in stage_outputs] == [
        high_quality_ids,
        high_quality_ids,
        [*final_ids, 55],
        final_ids,
        final_ids,
    ]
    assert [row["doc_id"] for row in stage_outputs[3] if FOOTER in row["text"]] == [52]
    assert all(
        row["n_chars"] == len(row["text"])
        and {row[name] for name in extra_columns} == {"x"}
        for row in stage_outputs[3]
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(ENCODING_TOKENIZER))
    assert [row["ids"] for row in stage_outputs[4]] == [
        tokenizer.encode(row["text"]).ids for row in stage_outputs[3]
    ]


def test_contamination_is_detected_after_line_dedup_removes_middle_line(
    spark, tmp_path
):
    lines = [generate_text(901, 24), generate_text(902, 18), generate_text(903, 6)]
    item = "\n".join(lines)
    texts = [
        *(
            f"{generate_text(seed, 80)} {item} {generate_text(10 + seed, 80)}"
            for seed in range(3)
        ),
        generate_text(3, 150),
    ]
    docs, sf_dir = table(spark, enumerate(texts)), data_dir(
        spark, tmp_path, benchmark=[(1, item)]
    )
    docs = materialize(corpus_pipeline.drop_boilerplate(spark, docs, sf_dir), "cleaned")
    assert [row["doc_id"] for row in docs.collect() if lines[1] in row["text"]] == [2]
    assert [
        row["doc_id"]
        for row in corpus_pipeline.drop_contaminated(spark, docs, sf_dir).collect()
    ] == [3]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_null_and_empty_texts_pass_unchanged(spark, tmp_path, stage):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        (3, "", None, "web", 9),
    ]
    docs = table(spark, rows, TABLE_SCHEMAS["documents"])
    assert sorted(stage(spark, docs, data_dir(spark, tmp_path)).collect()) == sorted(
        docs.collect()
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, data_dir(spark, tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids",
        "decoded",
    ]
