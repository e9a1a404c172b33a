"""Tests for HTML text extraction.

All pages except the supplied ones are synthetic, and some are intentionally malformed.
"""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.html_text import extract_text, main_text
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    generate_prose,
    collect_records,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df

ONE, TWO, THREE = (generate_prose(seed, 60) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Ok.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n\n{ONE}\n\nOk.\n\n{TWO}"
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(12))
COMMENTS_HTML = "".join(
    f"<div><b>Reader</b><p>{generate_prose(seed, 90)}</p></div>"
    for seed in range(10, 20)
)

LAYOUTS = {
    "nameless boxes": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>We bake cookies.</div>
        <div><div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS_HTML}</ul></div></div><div>&copy; <a>Us</a></div>""",
    "a table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a>Imprint</a></table>",
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}</main>
        <aside><p>{THREE}</p></aside><footer>{THREE}</footer>""",
    "longer comments": f'<article>{ARTICLE_HTML}<section id="comments">{COMMENTS_HTML}</section></article>',
    "a form around all": f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div></div></form>',
    "straight in the body": f"<ul>{NAV_LINKS_HTML}</ul>{ARTICLE_HTML}",
    "sections": f"""<article><header><h1>Title</h1></header><section><p>{ONE}<p>Ok.</section>
        <div class="ad">{THREE}</div><form>Join<input></form><div><ul>{NAV_LINKS_HTML}</ul></div>
        <section>{TWO}</section></article>""",
}

HTML_FRAGMENTS = [*"<>/&; =\"'!-x", *re.findall("<[^>]*>", "".join(LAYOUTS.values()))]


def test_extracts_article_blocks_from_supplied_pages(spark, corpus):
    expected = []
    for page in corpus.rows("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", fragment)
            for fragment in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.page_texts(spark, corpus.path), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Site</title><style>p{}</style><script>if (a<b) x='</p>'</script></head>"
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}") == ARTICLE_TEXT
    )


def test_keeps_second_subtree_above_density_threshold():
    page = f"<div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS_HTML}</ul></div><div><p>{THREE}</p><p>End.</p></div>"
    assert main_text(page) == f"{ARTICLE_TEXT}\n\n{THREE}\n\nEnd."


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F600; &amp;amp; </p>",
            "a&b <i> é😀 &amp;",
        ),
        (
            "<P>in<B>line</B> <a title='a>b'>link</a><br>next<!-- <p>no --></P>",
            "inline link next",
        ),
        ("<ul><li>one<li>two</ul>three<hr>four", "one\n\ntwo\n\nthree\n\nfour"),
        ("<p>a < b <svg/>c<span hidden>x</span><button>Go</button>", "a < b c"),
        ("<p>cut <a href='x", "cut"),
        ("<nav><a>Home</a></nav><script>never closed", ""),
        ("plain", "plain"),
    ],
)
def test_splits_blocks_and_decodes_entities(markup, text):
    assert main_text(markup) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>x", "<a ", "<!--", "</p>", '<a b="', "&#9"]
)
def test_handles_deep_nesting_and_unclosed_markup_efficiently(piece):
    assert main_text(f"<article>{ARTICLE_HTML}</article>" + piece * 30_000 + "9" * 5000)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_handles_null_empty_long_and_duplicate_pages(spark):
    long_text = generate_prose(4, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<p>{long_text}", long_text),
        *[(ARTICLE_HTML, ARTICLE_TEXT)] * 2,
    ]
    pages_df = create_df(spark, "html string, expected string", cases).withColumn(
        "text", F.lit(1)
    )
    rows = collect_records(extract_text(with_clashing_columns(pages_df)))
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (text, len(text)) for _, text in cases
    ]
    assert_clashing_columns_preserved(rows)
    assert_rows(extract_text(create_df(spark, "html string", [])), [])
