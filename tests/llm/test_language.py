import pytest

from cindergrid.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    preserves_extra_columns,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (n, generate_text(n, 150, lang), lang) for lang in SYLLABLES for n in range(60)
    ]
    return train_language_model(
        make_documents(spark, [*rows, (1, "123", "digits"), (2, "words", None)]),
        40,
        8000,
    )


def test_training_caps_dictionary_size_and_skips_unlabeled_or_non_alphabetic_texts(
    model,
):
    assert sorted(model.dictionaries) == sorted(SYLLABLES)
    assert all(
        7000 < len(dictionary) <= 8001 for dictionary in model.dictionaries.values()
    )


def test_identifies_unseen_texts_regardless_of_case_and_label(spark, model):
    rows = [
        (n, generate_text(1000 + n, 8 + n, lang).upper().replace(" ", "!! "), lang)
        for lang in SYLLABLES
        for n in range(40)
    ]
    result = identify_languages(make_documents(spark, rows), model)
    assert collect_sorted_rows(result, "lang", "lang_pred", "lang_accepted") == sorted(
        (lang, lang, True) for *_, lang in rows
    )


def test_scores_full_text_and_rejects_low_margin_predictions(spark, model):
    texts = [
        generate_text(1, 500, "en") + " " + generate_text(2, 5000, "de"),
        "ελληνικά γράμματα " * 30,
    ]
    rows = collect_sorted_rows(
        identify_languages(make_documents(spark, list(enumerate(texts))), model),
        "doc_id",
        "lang_pred",
        "lang_accepted",
    )
    assert rows[0] == (0, "de", True) and rows[1][1] in SYLLABLES and not rows[1][2]


def test_texts_without_letters_are_undetermined(spark, model):
    result = identify_languages(
        make_documents(spark, [*EDGE_CASE_ROWS, (1, "12 + ́")]), model
    )
    assert (
        collect_sorted_rows(result, "lang_pred", "lang_accepted")
        == [("en", True)] * 5 + [("und", False)] * 4
    )
    assert preserves_extra_columns(result)


def test_empty_and_single_language_models(spark):
    docs = make_documents(spark, [(1, "word")])
    for dictionaries, expected in (
        ({}, ("und", 0.0)),
        ({"en": b" word "}, ("en", 1.0)),
    ):
        assert collect_sorted_rows(
            identify_languages(docs, LanguageModel(dictionaries)),
            "lang_pred",
            "lang_margin",
        ) == [expected]
