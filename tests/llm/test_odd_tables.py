"""Edge cases common to all document operators: null IDs, duplicate rows, column name conflicts and empty tables."""

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import generate_text, table
from tickstrata.llm.bpe import encode_texts
from tickstrata.llm.decontamination import flag_contaminated
from tickstrata.llm.jaccard_join import near_duplicate_groups
from tickstrata.llm.language import fit_language_model, identify_languages
from tickstrata.llm.line_dedup import drop_common_lines
from tickstrata.llm.lm_scoring import score_documents
from tickstrata.llm.quality import fit_quality_model, score_quality
from tickstrata.llm.suffix_dedup import remove_repeats
from tickstrata.llm.token_counts import count_tokens
from tickstrata.llm.vocabulary import resolve_tokenizer_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
CONFLICTING_COLUMNS = """version position line lines hash dropped carried words digest node size start count key block score
    held_out n_rows n_tokens ids item_id label quality draw turn _salt component_id""".split()
OPERATORS = {
    "token counts": lambda docs: count_tokens(
        docs, resolve_tokenizer_path("piece_bpe_32k.model")
    ),
    "quality": lambda docs: score_quality(
        docs, fit_quality_model(docs, docs.withColumn("quality", lit(1)))
    ),
    "jaccard join": near_duplicate_groups,
    "suffix dedup": remove_repeats,
    "encoding": lambda docs: encode_texts(
        docs, resolve_tokenizer_path("word_bpe_49k.json")
    ),
    "language": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "line dedup": drop_common_lines,
    "model scores": score_documents,
    "decontamination": lambda docs: flag_contaminated(
        docs, docs.withColumn("item_id", col("doc_id"))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_with_non_null_id(spark, name):
    text = generate_text(1, 60)
    rows = [
        (-(2**63), text, "aa"),
        (-(2**63), text, "aa"),
        (None, generate_text(2, 60), "aa"),
        (2**63 - 1, None, None),
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    )
    result = OPERATORS[name](docs).toArrow().sort_by("doc_id")
    first, second, last = result.to_pylist()
    assert first == second and last["doc_id"] == 2**63 - 1
    assert "clash" not in [*first.values(), *last.values()]

    empty_result = OPERATORS[name](table(spark, [], DOCUMENT_SCHEMA)).toArrow()
    assert len(empty_result) == 0 and empty_result.schema.types == result.schema.types
