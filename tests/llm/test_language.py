import pyarrow as pa
import pytest

from tallyhouse.llm.language import fit_language_model
from tests.builders import rows
from tests.llm.corpus import DOCUMENT_SCHEMA, SYLLABLES, documents, generate_text, table

LABELLED_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("lang", pa.string()))


def examples(spark, labelled):
    return table(
        spark,
        LABELLED_SCHEMA,
        ((doc_id, *pair) for doc_id, pair in enumerate(labelled)),
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(25)
    ]
    labelled += [(generate_text(seed, 40), "en") for seed in range(25, 400)]
    labelled += [("日本語の文章です" * (1 + seed), "ja") for seed in range(5)]
    labelled += [
        (None, "en"),
        ("123", "xx"),
        (generate_text(0, 40), None),
        (generate_text(1, 40), "und"),
    ]
    return fit_language_model(examples(spark, labelled), max_examples=200)


def test_language_classifiers_are_trained_per_family(model):
    by_family = {
        family: classifier.classes for family, classifier in model.languages.items()
    }
    assert by_family == {
        "germanic": ("de", "en"),
        "ja": ("ja",),
        "romance": ("es", "fr"),
    }
    assert (
        len(model.families.machines) == 3
        and len(model.languages["romance"].machines) == 1
    )


def test_identifies_unseen_documents_using_full_text(spark, model):
    cases = [
        (generate_text(f"new{seed}", 25, lang), lang)
        for lang in SYLLABLES
        for seed in range(25)
    ]
    cases += [(generate_text("loud", 30, "es").upper(), "es"), ("文章です", "ja")]
    cases += [
        (f"{generate_text('start', 2000)} {generate_text('rest', 50_000, 'fr')}", "fr")
    ]

    predictions = rows(model.identify(documents(spark, [text for text, _ in cases])))

    assert [lang for _, _, lang, _ in predictions] == [lang for _, lang in cases]
    assert all(0.4 < score <= 1 for *_, score in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    records = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 ✓"),
        (3, "12 + 3 = 15 ✓"),
        (None, "\u0301"),
    ]
    result = model.identify(table(spark, DOCUMENT_SCHEMA, records))
    assert rows(result, "lang_pred", "score") == [("und", 0)] * 5
    assert model.identify(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], "und"), ([("a text", "en")], "en")]
)
def test_predicts_only_languages_seen_in_training(spark, labelled, expected):
    result = fit_language_model(examples(spark, labelled)).identify(
        documents(spark, ["un mot"])
    )
    assert rows(result, "lang_pred") == [expected]
