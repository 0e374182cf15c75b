import pytest
from pyspark.sql import functions as F

from edgeloom.llm.language import drop_unidentified, fit_languages, identify_languages
from tests.helpers import bag
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

# The "other" label spans two scripts, which a single centroid could not represent.
LABELS = {"north": "north", "south": "other", "east": "other"}


@pytest.fixture(scope="module")
def training(spark):
    languages = list(LABELS) * 100
    rows = [
        (i, generate_text(5 + i, i, language), LABELS[language])
        for i, language in enumerate(languages)
    ]
    edge_case_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, generate_text(50, 0, "west"), None),
        rows[0],
    ]
    return with_conflicting_columns(documents(spark, rows + edge_case_rows))


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training, examples_per_language=90)


def test_identifies_language_of_unseen_texts(spark, model):
    languages = list(LABELS) * 10
    docs = documents(
        spark,
        [
            (i, generate_text(120, 1_000 + i, language))
            for i, language in enumerate(languages)
        ],
    )
    predictions = identify_languages(docs, model).collect()
    assert model.languages == ["north", "other"]
    assert [row.language for row in predictions] == [
        LABELS[language] for language in languages
    ]
    assert all(0.85 < row.score <= 1 and not row.rejected for row in predictions)


def test_rejects_unknown_languages_but_not_short_or_very_long_texts(spark, model):
    accepted_rows = [
        (1, "Kitu rasa!"),
        (1, "Kitu rasa!"),
        (None, generate_text(200_000, 1)),
    ]
    rejected_rows = [
        (2, generate_text(100, 1, "west")),
        (3, "日本語の文章です" * 20),
        (4, None),
        (5, ""),
        (6, "12 + 3 ́"),
    ]
    docs = with_conflicting_columns(documents(spark, accepted_rows + rejected_rows))
    assert bag(drop_unidentified(docs, model)) == bag(
        with_conflicting_columns(documents(spark, accepted_rows))
    )
    undetermined = identify_languages(docs, model).where("language = 'und'")
    assert bag(undetermined) == bag((doc_id, "und", 0.0, True) for doc_id in (4, 5, 6))


def test_prediction_is_not_limited_to_text_prefix(spark, model):
    docs = documents(
        spark, [(1, f"{generate_text(5_000, 1, 'south')} {generate_text(30_000, 2)}")]
    )
    assert identify_languages(docs, model).first().language == "north"


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert bag(identify_languages(docs, fit_languages(docs)).select("language")) == {
        ("a",): 2
    }


def test_returns_undetermined_without_training_examples(spark, model):
    docs = documents(spark, [(1, "words")])
    assert bag(identify_languages(docs, fit_languages(docs))) == bag(
        [(1, "und", 0.0, True)]
    )
    assert identify_languages(docs.limit(0), model).count() == 0


def test_raises_when_max_languages_is_exceeded(training):
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(training.withColumn("lang", F.col("doc_id")))
