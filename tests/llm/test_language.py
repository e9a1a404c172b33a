"""Tests for language identification. The URLs and pages defined here are synthetic."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.language import (
    UNDETERMINED,
    extract_declared_language,
    extract_host,
    identify_language,
    train,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_records,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df

PAGES_SCHEMA = "name string, host string, declared string, text string"
GERMAN_TEXT = (
    "der hund und die katze sind nicht in dem garten, sondern schlafen auf einem sofa"
)
FRENCH_TEXT = (
    "le chien et le chat ne sont pas dans le jardin, mais ils dorment sur un canapé"
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("de", GERMAN_TEXT),
        ("fr", FRENCH_TEXT),
        (None, "unlabelled"),
        ("fr", None),
    ]
    return train(create_df(spark, "lang string, text string", rows))


def test_identifies_held_out_documents_from_text(spark, corpus):
    docs_df = jobs.read_table(spark, corpus.path, "documents")
    is_held_out = F.xxhash64("text") % 3 == 0
    test_df = docs_df.filter(is_held_out).selectExpr(
        "lang truth", "text", "source host", "null declared"
    )
    rows = collect_records(
        identify_language(test_df, train(docs_df.filter(~is_held_out)))
    )
    assert sum(row["lang"] == row["truth"] for row in rows) >= 0.98 * len(rows) > 200


def test_assigns_language_to_every_page_and_document(spark, corpus):
    rows = collect_records(jobs.languages(spark, corpus.path))
    pages = [row for row in rows if row["page_id"] is not None]
    assert len(pages) == len(corpus.rows("pages"))
    assert len(rows) - len(pages) == len(corpus.rows("documents"))
    assert sum(row["lang"] == row["declared"] for row in pages) >= 0.98 * len(pages)


def test_falls_back_to_most_specific_signal_when_text_is_inconclusive(spark, model):
    background_rows = [
        *[(None, "de.wiki.org", None, GERMAN_TEXT)] * 20,
        *[(None, "fr.wiki.org", None, FRENCH_TEXT)] * 60,
        *[(None, f"site{n}.org", None, GERMAN_TEXT) for n in range(100)],
        *[(None, f"site{n}.ca", None, FRENCH_TEXT) for n in range(20)],
    ]
    cases = [
        ("host", "de.wiki.org", None, "123", "de"),
        ("domain", "new.wiki.org", None, "123", "fr"),
        ("learned suffix", "new.ca", None, "123", "fr"),
        ("spelled suffix", "new.fr", None, "123", "fr"),
        ("all pages", None, None, None, "de"),
        ("declared", "new.net", "fr", "", "fr"),
        ("unknown declaration", "new.net", "xx", "", "de"),
        ("text over all else", "de.wiki.org", "de", FRENCH_TEXT, "fr"),
    ]
    pages_df = create_df(
        spark, PAGES_SCHEMA, [*background_rows, *(case[:4] for case in cases)]
    )
    result_df = (
        identify_language(pages_df, model)
        .filter("name IS NOT NULL")
        .select("name", "lang")
    )
    assert_rows(result_df, [(name, lang) for name, *_, lang in cases])


def test_weights_declared_language_by_observed_reliability(spark, model):
    unreliable_rows = [
        (None, None, "de", text) for text in (GERMAN_TEXT, FRENCH_TEXT, FRENCH_TEXT)
    ] * 100
    pages_df = create_df(
        spark, PAGES_SCHEMA, [*unreliable_rows, ("asked", None, "de", None)]
    )
    assert_rows(
        identify_language(pages_df, model).filter("name = 'asked'").select("lang"),
        [("fr",)],
    )


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, FRENCH_TEXT * 40_000]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(str(n), "", None, text) for n, text in enumerate(texts)] * 2,
    )
    rows = collect_records(
        identify_language(
            with_clashing_columns(pages_df).withColumn("lang", F.lit(0)), model
        )
    )
    assert len(rows) == 2 * len(texts)
    assert all(0.5 <= row["confidence"] <= 1 for row in rows)
    assert {row["name"] for row in rows if row["text_lang"] == UNDETERMINED} == {
        "0",
        "1",
        "2",
    }
    assert {row["lang"] for row in rows if row["name"] == "6"} == {"fr"}
    assert_clashing_columns_preserved(rows)


def test_handles_ties_empty_input_and_untrained_model(spark, model):
    all_null_df = create_df(spark, PAGES_SCHEMA, [(None, None, None, None)])
    assert_rows(
        identify_language(all_null_df, model).select("lang", "confidence"),
        [("de", 0.5)],
    )
    assert_rows(identify_language(create_df(spark, PAGES_SCHEMA, []), model), [])
    untrained_model = train(create_df(spark, "lang string, text string", []))
    assert_rows(
        identify_language(all_null_df, untrained_model).select("lang"),
        [(UNDETERMINED,)],
    )


def test_extracts_host_and_declared_language(spark):
    meta = "<meta content='fr' http-equiv=Content-Language>"
    cases = [
        (
            "HTTPS://me@WWW.Example.DE.:80/a?b",
            '<HTML id=x LANG="de-AT">',
            "www.example.de",
            "de",
        ),
        ("example.org/x@y", f"<html><p lang=es>{meta}", "example.org", "fr"),
        ("", '<html lang="english">', None, None),
        (None, None, None, None),
    ]
    pages_df = create_df(spark, "url string, html string", [case[:2] for case in cases])
    assert_rows(
        pages_df.select("*", extract_host("url"), extract_declared_language("html")),
        cases,
    )
