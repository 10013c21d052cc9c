"""Tests for language identification. All pages and URLs are synthetic."""

import pyarrow as pa
import pytest

from civiclake.llm.language import identify_languages, train_text_model
from civiclake.llm.tables import read_documents
from tests.builders import values
from tests.llm.corpora import collect_by_key, table, add_conflicting_columns

SENTENCES = {
    "en": "The weather was fine, and the children were playing in the garden with their friends all through the day.",
    "de": "Das Wetter war schön, und die Kinder spielten den ganzen Tag mit ihren Freunden draußen auf der Straße.",
    "fr": "Il faisait très beau, et les enfants jouaient toute la journée avec leurs amis dans le jardin de l'école.",
}
SCHEMA = "page_id bigint, url string, html string"


def html(language: str | None, declared: str | None = None) -> str:
    lang_attribute = f' lang="{declared}"' if declared else ""
    return f"<html{lang_attribute}><body><p>{SENTENCES.get(language, '12:30')}</p>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *SENTENCES.items(),
        (None, "ignored"),
        ("not a code", "ignored"),
        ("it", None),
    ]
    return train_text_model(table(spark, rows, "lang string, text string"))


@pytest.fixture
def identify(spark, model):
    def identify_pages(*pages):
        pages_df = table(
            spark, [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMA
        )
        return collect_by_key(identify_languages(pages_df, model), "page_id")

    return identify_pages


def test_classifies_held_out_documents_from_short_snippets(spark, sample_dir):
    docs_df = read_documents(spark, sample_dir)
    model = train_text_model(docs_df.where("doc_id % 2 = 0"))
    held_out = docs_df.where("doc_id % 2 = 1").collect()
    snippets = pa.array([row.text[len(row.text) // 2 :][:40] for row in held_out])
    predictions = (
        model.languages[index]
        for index in model.log_likelihoods(snippets).argmax(axis=1)
    )
    assert sum(
        prediction == row.lang
        for prediction, row in zip(predictions, held_out, strict=True)
    ) >= 0.97 * len(held_out)


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(identify):
    cases = [
        ("de", "https://shop.example.fr/a", html("de", declared="en")),
        ("fr", "https://unseen.example.test/", html(None, declared="FR-ca")),
        ("fr", "https://other.test/", '<meta content="fr_FR" property="og:locale">'),
        ("de", "https://user@DE.site.invalid.:8080/new", html(None)),
        ("en", "https://www.site.invalid/new", html(None)),
        ("fr", "https://new.journal.invalid/", html(None)),
        ("de", "https://unseen.example.at/", html(None)),
    ]
    background_pages = [
        *[("https://de.site.invalid/", html("de"))] * 10,
        *[("https://www.site.invalid/", html("en"))] * 100,
        *[("https://www.journal.invalid/", html("fr"))] * 10,
    ]
    results = identify(*(case[1:] for case in cases), *background_pages)
    assert [results[page_id].language for page_id in range(len(cases))] == [
        case[0] for case in cases
    ]
    assert (
        results[3].host,
        results[3].text_language,
        results[1].declared_language,
    ) == ("de.site.invalid", None, "fr")
    assert all(
        sum(entry.chance for entry in row.posterior) == pytest.approx(1)
        for row in results.values()
    )


def test_host_prior_matches_manual_calculation(identify):
    # The corpus prior for German is (2 + 1) / (2 + 3). The host prior weights it as two pages and adds two German pages.
    results = identify(
        ("http://a.invalid", html(None)), *[("http://a.invalid", html("de"))] * 2
    )
    assert (results[0].language, results[0].confidence) == (
        "de",
        pytest.approx((2 + 2 * 0.6) / 4),
    )


@pytest.mark.parametrize(
    ("declared_on_german_pages", "expected"), [("de", "en"), ("en", "de")]
)
def test_declared_language_is_weighted_by_observed_accuracy(
    identify, declared_on_german_pages, expected
):
    german_pages = [("http://a.invalid", html("de", declared_on_german_pages))] * 20
    english_pages = [("http://b.invalid", html("en", "en"))] * 20
    assert (
        identify(("http://a.invalid", html(None, "en")), *german_pages, *english_pages)[
            0
        ].language
        == expected
    )


def test_text_language_ignores_boilerplate_and_scripts(identify):
    english_text = SENTENCES["en"] * 5
    page = f"<nav>{english_text}</nav><script>{english_text}</script><p>{SENTENCES['de']}</p><footer>{english_text}</footer>"
    long_page = f"<p>{SENTENCES['en'] * 5_000}{SENTENCES['fr'] * 25_000}"
    assert [
        row.text_language
        for _, row in sorted(identify((None, page), (None, long_page)).items())
    ] == ["de", "fr"]


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark, model):
    rows = [
        (None, None, None),
        (1, "", ""),
        (1, "", ""),
        (2, "::not a url::", html(None, declared="xx")),
    ]
    result_df = identify_languages(
        add_conflicting_columns(
            table(spark, rows, SCHEMA), "host", "language", "pages"
        ),
        model,
    )
    assert values(result_df, "page_id", "host", "language") == [
        (key, "", "de") for key in (None, 1, 1, 2)
    ]
    assert values(result_df, "confidence") == pytest.approx([1 / 3] * 4)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(table(spark, [], SCHEMA), model).isEmpty()
    untrained_model = train_text_model(table(spark, [], "lang string, text string"))
    assert values(
        identify_languages(
            table(spark, [(1, "a.de", html("de"))], SCHEMA), untrained_model
        ),
        "language",
    ) == ["und"]
