import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    create_corpus_df,
    generate_text,
    read_sample_table,
    table,
)
from tickstrata.llm import queries
from tickstrata.llm.language import (
    generate_codewords,
    decode,
    fit_language_model,
    identify_languages,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages, each defined by a different alphabet.
LANGUAGE_ALPHABETS = dict(
    aa="aeiostn",
    bb="aeiokpm",
    cc="ouyrlzn",
    dd="αβγδεο",
    ee="абвгде",
    ff="日本語文字",
    gg="éèçast",
)


@pytest.fixture(scope="module")
def model(spark):
    labels = [*["aa"] * 300, *[*LANGUAGE_ALPHABETS] * 6]
    rows = [
        (doc_id, generate_text(doc_id, 120, LANGUAGE_ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]
    rows += [
        (900, None, "xx"),
        (901, "123", "yy"),
        (902, generate_text(0, 50), None),
        (None, "no id", "zz"),
        rows[0],
    ]
    return fit_language_model(table(spark, rows, DOCUMENT_SCHEMA), max_docs=50)


def test_learns_rare_languages_despite_class_imbalance(spark, model):
    texts = [
        generate_text(1000, 15, alphabet).title()
        for alphabet in LANGUAGE_ALPHABETS.values()
    ]
    assert model.languages == [*LANGUAGE_ALPHABETS]
    predictions = collect_by_id(
        identify_languages(create_corpus_df(spark, texts), model),
        "lang_pred",
        "ambiguous",
    )
    assert predictions == [(lang, False) for lang in LANGUAGE_ALPHABETS]


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 5000, LANGUAGE_ALPHABETS['aa'])} {generate_text(2, 200_000, LANGUAGE_ALPHABETS['cc'])}"
    assert collect_by_id(
        identify_languages(create_corpus_df(spark, [text]), model), "lang_pred"
    ) == ["cc"]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_ambiguous(
    spark, model
):
    docs = create_corpus_df(spark, [None, "", "12 ?! 🙂", "ת"])
    predictions = collect_by_id(
        identify_languages(docs, model), "lang_pred", "score", "ambiguous"
    )
    assert predictions[:3] == [("und", 0.0, True)] * 3
    assert predictions[3][0] in LANGUAGE_ALPHABETS and predictions[3][2]


@pytest.mark.parametrize(
    "rows, wanted", [([], ("und", 0.0)), ([(1, "only one", "aa")], ("aa", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, rows, wanted):
    predictions_df = identify_languages(
        create_corpus_df(spark, ["words"]),
        fit_language_model(table(spark, rows, DOCUMENT_SCHEMA)),
    )
    assert collect_by_id(predictions_df, "lang_pred", "score") == [wanted]


@pytest.mark.parametrize("n_languages", [4, 5, 6, 40])
def test_decode_corrects_single_bit_errors_and_splits_score_on_ties(n_languages):
    codewords = generate_codewords(n_languages, np.random.default_rng(0))
    weights = np.full(codewords.shape, 1 / codewords.shape[1])
    assert set(
        decode(codewords[2] * (1 - 2 * np.eye(codewords.shape[1])), codewords, weights)[
            0
        ]
    ) == {2}
    assert decode(3 * (codewords[[1]] + codewords[[3]]), codewords, weights)[
        1
    ] == pytest.approx(0.5, abs=0.01)


def test_languages_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_with_docs = zip(
        collect_by_id(queries.languages(spark, sample_dir), "held_out", "lang_pred"),
        read_sample_table(sample_dir, "documents"),
    )
    assert (
        np.mean(
            [
                predicted == row["lang"]
                for (is_held_out, predicted), row in predictions_with_docs
                if is_held_out
            ]
        )
        >= 0.97
    )
