import random
from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, mixing
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_corpus, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_prose,
    collect_records,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, create_df

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_matches_target_mix(rows: list[dict], share: Fraction = Fraction(1)) -> None:
    """Assert that the plan matches a reference allocation with cyclic weights 5, 2 and 1.

    Sources allocated more than three times their size are capped one at a time, and the remaining
    budget is redistributed among the others.
    """
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle((5, 2, 1))))
    targets, budget = {}, share * sum(sizes.values())
    while over_cap := [
        s for s in weights if budget * weights[s] > 3 * sizes[s] * sum(weights.values())
    ]:
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]
        budget -= targets[over_cap[0]]
        del weights[over_cap[0]]
    targets |= {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    for source, source_rows in rows_by_source.items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(
            row["target"] == pytest.approx(float(targets[source]))
            for row in source_rows
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            for row in source_rows
        )
        abs_error = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert 2 * abs_error <= max(row["size"] for row in source_rows)


def test_corpus_matches_target_mix(spark, corpus):
    rows = collect_records(jobs.source_mix(spark, corpus.path))
    sizes = [
        (row["doc_id"], len(split_words(row["text"])))
        for row in corpus.rows("documents")
    ]
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sizes
    assert_matches_target_mix(rows)


def test_caps_cascade_and_smaller_budget_yields_subset(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKETS", 16)
    rng = random.Random(2)
    counts = {"B": 3, "a": 4000, "": 300, "é": 200, "￿": 0, "😀": 700, None: 900}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, source, rng.randrange(50)) for n, source in enumerate(sources)]
    docs_df = create_df(spark, SIZES_SCHEMA, [*rows, (-1, "￿", None)])
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))

    def get_copy_counts(df, share):
        plan_rows = collect_records(
            plan_mix(df, weights_df, F.col("size"), share=float(share))
        )
        assert_matches_target_mix(plan_rows, share)
        return {row["doc_id"]: row["copies"] for row in plan_rows}

    half_counts = get_copy_counts(docs_df, Fraction(1, 2))
    full_counts = get_copy_counts(docs_df, Fraction(1))
    assert all(half_counts[doc_id] <= full_counts[doc_id] for doc_id in full_counts)
    assert get_copy_counts(docs_df.repartition(5), Fraction(1)) == full_counts


def test_upsamples_edge_case_rows_unchanged_and_skips_unweighted_sources(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 200_000)]
    docs_df = documents(spark, texts).union(documents(spark, texts, "unlisted"))
    docs_df = with_clashing_columns(docs_df.union(docs_df)).withColumn(
        "size", F.lit("mine")
    )
    docs_df = docs_df.withColumn("doc_id", F.nullif("doc_id", F.lit(3)))
    mixed_df = mix_corpus(
        docs_df, create_df(spark, WEIGHTS_SCHEMA, [("web", 1.0), ("absent", 9.0)])
    )
    assert mixed_df.dtypes == docs_df.dtypes
    rows = collect_records(mixed_df)
    assert sorted((row["text"] for row in rows), key=str) == sorted(4 * texts, key=str)
    assert {(row["source"], row["size"]) for row in rows} == {("web", "mine")}
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_corpus_has_zero_targets(spark, texts):
    docs_df = documents(spark, texts)
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    assert_rows(plan_df.select("size", "target", "taken"), [(0, 0.0, 0)] * len(texts))
