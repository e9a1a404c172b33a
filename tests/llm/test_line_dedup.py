from pyspark.sql import functions as F

from tallyhouse.llm import expected_sql, jobs
from tallyhouse.llm.line_dedup import drop_boilerplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    collect_records,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df

PAGES_SCHEMA = "source string, text string, expected string"


def assert_cleaned(spark, pages, **kwargs):
    cleaned_df = drop_boilerplate(create_df(spark, PAGES_SCHEMA, pages), **kwargs)
    assert_rows(
        cleaned_df.select("text", "expected"),
        [(expected, expected) for *_, expected in pages],
    )


def test_corpus_matches_reference_sql(spark, corpus):
    cleaned_df = jobs.texts_without_boilerplate(spark, corpus.path)
    corpus.assert_matches(cleaned_df, expected_sql.TEXTS_WITHOUT_BOILERPLATE)
    assert not cleaned_df.filter("n_dropped_lines > 0").isEmpty()


def test_drops_line_only_on_sites_where_it_exceeds_ratio(spark, no_broadcasts):
    pages = [
        *(("a", f"Menu\nstory {n}\n\n Menu\r", f"story {n}\n") for n in range(3)),
        ("a", "Menu", ""),
        *(("b", f"Menu\nMenu\nstory {n}", f"Menu\nMenu\nstory {n}") for n in range(2)),
        *(("b", f"other {n}", f"other {n}") for n in range(2)),
        *(
            (None, f"story {n}\nImprint\nend {n}", f"story {n}\nend {n}")
            for n in range(2)
        ),
        ("alone", "Menu", "Menu"),
    ]
    assert_cleaned(spark, pages, ratio=0.5, min_pages=2)


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    assert_cleaned(spark, [("a", "one\ntwo", "one\ntwo")] * 50)


def test_drops_interleaved_boilerplate_from_long_pages(spark):
    def make_page(n, boilerplate):
        return "\n".join(f"{boilerplate}own {n} {line}" for line in range(40_000))

    assert_cleaned(
        spark, [("a", make_page(n, "shared\n"), make_page(n, "")) for n in range(4)]
    )


def test_leaves_edge_case_texts_unchanged(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS)).withColumn(
        "n_lines", F.lit("stale")
    )
    rows = collect_records(
        drop_boilerplate(docs_df, site=F.lit(None).cast("string")).orderBy("doc_id")
    )
    assert [row["text"] for row in rows] == EDGE_CASE_TEXTS
    assert [row["n_lines"] for row in rows[:4]] == [0, 0, 2, 1]
    assert not any(row["dropped_lines"] for row in rows)
    assert_clashing_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert_cleaned(spark, [])
