import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import expected_sql, jaccard, jobs
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_prose,
    collect_records,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows


def compute_shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links_of(
    shingle_sets: list[frozenset], threshold: str
) -> list[tuple[int, int, float]]:
    pairs = (
        (a, b, shingle_sets[a], shingle_sets[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    scores = ((a, b, Fraction(len(x & y), len(x | y))) for a, b, x, y in pairs if x & y)
    return [
        (a, b, float(score)) for a, b, score in scores if score >= Fraction(threshold)
    ]


def compute_expected_components(
    texts: list[str | None], width: int, threshold: str
) -> list[tuple]:
    shingle_sets, labels = [compute_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b, _ in links_of(shingle_sets, threshold):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles), labels[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts that each differ from another by a few edits; some share a common passage."""
    rng = random.Random(seed)
    passage = split_words(generate_prose(seed, 40))
    texts = [
        split_words(generate_prose(seed + n, 12 * n)) + passage * (n % 2)
        for n in range(1, 7)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = [f"new{rng.randrange(30)}"]
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_corpus_matches_reference_sql(spark, corpus):
    components_df = jobs.duplicate_components(spark, corpus.path)
    corpus.assert_matches(components_df, expected_sql.DUPLICATE_COMPONENTS)


@pytest.mark.parametrize(
    ("width", "threshold", "sizes"),
    [(5, "0.8", {}), (2, "0.85", {"group_sets": 3, "band_groups": 1})],
    ids=["one pass", "tiny groups and bands"],
)
def test_components_match_brute_force(spark, width, threshold, sizes):
    texts = generate_near_duplicates(width, 300)
    components_df = find_similar_components(
        documents(spark, texts), width, float(threshold), **sizes
    )
    assert_rows(components_df, compute_expected_components(texts, width, threshold))


def test_pairs_link_distinct_shingle_sets_and_their_exact_duplicates(spark):
    texts = generate_near_duplicates(9, 200)
    shingle_sets = [compute_shingles(text, 5) for text in texts]
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    expected = [
        (a, b, score)
        for a, b, score in links_of(shingle_sets, "0.8")
        if canonical_ids[a] == a
    ]
    expected = [(a, b, score) for a, b, score in expected if canonical_ids[b] in (a, b)]
    assert_rows(find_similar_pairs(documents(spark, texts)), expected)


def test_handles_edge_case_long_and_near_threshold_texts(spark):
    words = [f"w{n}" for n in range(23)]
    long_text = generate_prose(1, 150_000)
    at_threshold = " ".join(words[:20])
    below_threshold = " ".join(words[4:])
    short_texts = ["Two words", "two\n\tWORDS", "two words more", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
        " ".join(words),
        at_threshold,
        below_threshold,
    ]
    texts += [long_text, f"{long_text} and an ending"]
    docs_df = with_clashing_columns(documents(spark, texts))
    expected = compute_expected_components(texts, 4, "0.85")
    assert [component for *_, component in expected[-5:]] == [17, 17, 19, 20, 20]
    assert_rows(
        find_similar_components(docs_df.union(docs_df.limit(15)), 4, 0.85), expected
    )


def test_large_cluster_avoids_comparing_all_group_pairs(spark, monkeypatch):
    pair_counts = []
    original_spanning_links = jaccard.spanning_links

    def spy_spanning_links(groups_df, group_pairs_df, threshold):
        pair_counts.append(group_pairs_df.count())
        return original_spanning_links(groups_df, group_pairs_df, threshold)

    monkeypatch.setattr(jaccard, "spanning_links", spy_spanning_links)
    near_duplicates = [f"{generate_prose(1, 30)} copy{n}" for n in range(2000)]
    below_threshold = [generate_prose(2, 30) + f" copy{n}" * 4 for n in range(2000)]
    components_df = find_similar_components(
        documents(spark, near_duplicates + below_threshold), group_sets=4, band_groups=4
    )
    singletons = [(n, 1) for n in range(2000, 4000)]
    assert_rows(components_df.groupBy("component_id").count(), [(0, 2000), *singletons])
    assert sum(pair_counts) < 500 * 500 / 2 / 10


def test_keeps_one_row_per_component(spark, no_broadcasts):
    texts = [
        generate_prose(1, 99),
        generate_prose(2, 99),
        generate_prose(1, 99) + " more",
        None,
        None,
        generate_prose(1, 99),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    docs_df = docs_df.union(docs_df).withColumn("doc_id", F.nullif("doc_id", F.lit(5)))
    rows = collect_records(drop_near_duplicates(docs_df))
    assert sorted((row["doc_id"] for row in rows), key=str) == [0, 1, 3, 4, None, None]
    assert_clashing_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert_rows(find_similar_components(documents(spark, [])), [])
