"""Tests for language identification from multiple signals."""

from __future__ import annotations

import re

import pytest

from siltworks.llm.corpus import read_table
from siltworks.llm.language import identify_languages
from siltworks.llm.language_model import train_language_model
from siltworks.llm.queries import page_languages
from tests.llm.texts import documents, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

SENTENCES = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft schließlich zurück",
    "en": "the quick brown fox jumps over the lazy dog and then walks through the woods",
    "fr": "le renard brun rapide saute par dessus le chien paresseux et rentre chez lui",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, text, f"{lang.upper()}-x")
        for doc_id, (lang, text) in enumerate(SENTENCES.items())
    ]
    rows += [(7, None, "en"), (8, "words", None), (None, "words", "unknown")]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows, LABELLED_SCHEMA))
    )


def make_page(lang: str | None = None, declared: str | None = None) -> str:
    return f"<html{f' lang={declared}' if declared else ''}><p>{SENTENCES.get(lang, '123')}</p></html>"


def identify_page_languages(
    spark, model, pages: list[tuple[str | None, str | None]]
) -> list:
    pages_df = documents(
        spark, [(page_id, *row) for page_id, row in enumerate(pages)], PAGE_SCHEMA
    )
    return sorted(identify_languages(pages_df, model).collect())


def test_accuracy_on_sample_pages(spark, sample_dir):
    """The expected language comes from each sample URL's path, which is not used as a signal."""
    urls = dict(
        read_table(spark, sample_dir, "pages").select("page_id", "url").collect()
    )
    rows = page_languages(spark, sample_dir).collect()
    assert len(rows) == len(urls)
    for column in ("lang", "text_lang"):
        assert sum(
            row[column] == re.search("/([a-z]{2})/", urls[row.page_id])[1]
            for row in rows
        ) >= 0.97 * len(rows)


def test_each_signal_determines_language_when_others_are_missing(
    spark, model, as_if_large
):
    ambiguous_pages = [
        ("http://one.org/", make_page(declared="'fr-CA'")),
        ("http://two.org/", '<meta content="de" http-equiv="Content-Language">'),
        ("HTTPS://user@Drei.AT.:8080/", make_page()),
        ("http://news.paris.co.uk/", make_page()),
        ("http://shop.paris.co.uk/", make_page()),
        (
            "http://four.de/",
            f"<script>{SENTENCES['de'] * 9}</script>{make_page('en', declared='de')}",
        ),
    ]
    known_pages = [("http://news.paris.co.uk/a", make_page("fr"))] * 20 + [
        (f"http://h{n}.co.uk", make_page("en")) for n in range(40)
    ]
    rows = identify_page_languages(
        spark,
        model,
        ambiguous_pages + known_pages + [("http://five.net", make_page("de"))] * 20,
    )
    assert [row.lang for row in rows[:6]] == ["fr", "de", "de", "fr", "fr", "en"]
    assert rows[2][3:] == (None, None, "at", "drei.at") and rows[5][3:] == (
        "en",
        "de",
        "de",
        "four.de",
    )


def test_downweights_language_declared_on_every_page(spark, model):
    pages = [("http://berlin.com/", make_page(declared="en"))] + [
        ("http://berlin.com/", make_page("de", "en"))
    ] * 4
    pages += [
        (f"http://h{n}.com/", make_page(lang, "en"))
        for n, lang in enumerate(list(SENTENCES) * 30)
    ]
    assert identify_page_languages(spark, model, pages)[0].lang == "de"


def test_posterior_matches_manual_calculation(spark, model):
    """A French page and a blank page share all three levels of the host hierarchy, and neither declares a language."""
    corpus_prior = {"de": 1 / 4, "en": 1 / 4, "fr": 2 / 4}

    def smooth(prior: dict) -> dict:
        return {
            lang: ((lang == "fr") + 5 * probability) / 6
            for lang, probability in prior.items()
        }

    host_probs = smooth(smooth(smooth(corpus_prior)))
    declared_probs = smooth(corpus_prior)
    odds = {
        lang: host_probs[lang] * declared_probs[lang] / corpus_prior[lang]
        for lang in corpus_prior
    }
    blank, _ = identify_page_languages(
        spark, model, [("http://a.org", make_page()), ("http://a.org", make_page("fr"))]
    )
    assert (blank.lang, blank.probability) == (
        "fr",
        pytest.approx(odds["fr"] / sum(odds.values()), abs=1e-4),
    )


def test_handles_edge_case_rows(spark, model):
    long_html = (
        "<" * 200_000 + "1 " * 200_000 + "<b>" + SENTENCES["fr"] + "<script>" * 20_000
    )
    rows = [
        (1, None, None),
        (2, "no address", ""),
        (3, "//" + "a." * 50_000, long_html),
        (None, "", make_page("en")),
    ]
    pages = with_conflicting_columns(documents(spark, [*rows, rows[-1]], PAGE_SCHEMA))
    actual = (
        identify_languages(pages, model)
        .select("page_id", "lang", "text_lang")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == [
        (1, "en", None),
        (2, "en", None),
        (3, "fr", "fr"),
    ] + 2 * [(None, "en", "en")]


def test_ties_and_empty_tables(spark, model):
    assert identify_page_languages(spark, model, []) == []
    assert identify_page_languages(spark, model, [(None, None)])[0][1:3] == (
        "de",
        pytest.approx(1 / 3),
    )
    empty_model = train_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert identify_page_languages(
        spark, empty_model, [("http://a.de", make_page("de", "de"))]
    )[0][1:3] == ("und", 1.0)
