"""Tests for toxicity scoring. The texts and insults defined here are synthetic."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.block_max import EXAMPLES_PER_BLOCK, BlockMaxIndex
from tallyhouse.llm.toxicity import fit, score
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_prose,
    collect_records,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["Grumbler", "grumblers!", "snotling", "snotty", "zounds,"]

TEXTS = [
    " ".join(
        [
            generate_prose(n, 20 + n % 200),
            *random.Random(n).choices(INSULTS, k=3 * (n % 7 == 0)),
        ]
    )
    for n in range(900)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, int(n % 7 == 0)) for n in range(600)),
        (None, 1),
        (700, None),
        (7, 0),
        (1, 0),
    ]
    return fit(
        documents(spark, TEXTS),
        create_df(spark, LABELS_SCHEMA, labels),
        max_examples=500,
    )


def test_classifies_held_out_corpus_documents(spark, corpus):
    scores = {
        row["doc_id"]: row
        for row in collect_records(jobs.toxicity_scores(spark, corpus.path))
    }
    assert len(scores) == len(corpus.rows("documents"))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert not scores[row["nearest_example"]]["held_out"]
    labels = [row for row in corpus.rows("labels") if scores[row["doc_id"]]["held_out"]]
    confusion = Counter(
        (row["toxic"], scores[row["doc_id"]]["predicted"]) for row in labels
    )
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )


def test_unlabelled_texts_get_accurate_and_calibrated_scores(spark, model):
    assert len(model.doc_ids) == 500
    rows = collect_records(
        score(documents(spark, TEXTS), model).filter("doc_id >= 600")
    )
    assert all((row["score"] >= 0.5) == (row["doc_id"] % 7 == 0) for row in rows)
    assert sum(row["score"] for row in rows) == pytest.approx(300 / 7, rel=0.1)


def test_evidence_matches_brute_force_tf_idf_nearest_neighbors(spark, model):
    def count_terms(text):
        words = re.findall(r"[^\W_]+", text.lower())
        terms = [*words, *(f"{word[:4]}-" for word in words)]
        return Counter(term if term in model.vocabulary else None for term in terms)

    def compute_tf_idf(counts):
        idf = {
            term: 1 + math.log((1 + len(TEXTS)) / (1 + doc_freq[term]))
            for term in counts
        }
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    term_counts = list(map(count_terms, TEXTS))
    doc_freq = Counter(term for counts in term_counts for term in counts)
    vectors = list(map(compute_tf_idf, term_counts))
    for row in collect_records(
        score(documents(spark, TEXTS), model).filter("doc_id >= 800")
    ):
        query = vectors[row["doc_id"]].items()
        cosines = {
            n: sum(w * vectors[n].get(t, 0) for t, w in query) for n in model.doc_ids
        }
        top_cosines = sorted(cosines.values(), reverse=True)[: model.k]
        assert [neighbor["cosine"] for neighbor in row["evidence"]] == pytest.approx(
            top_cosines
        )
        assert [
            cosines[neighbor["doc_id"]] for neighbor in row["evidence"]
        ] == pytest.approx(top_cosines)


def test_index_is_exact_on_ties_and_prunes_blocks(monkeypatch):
    rng, num_blocks = np.random.default_rng(1), 20
    vectors = rng.integers(0, 2, (num_blocks * EXAMPLES_PER_BLOCK - 5, 3)).astype(float)
    topics = np.eye(num_blocks)[np.arange(len(vectors)) // EXAMPLES_PER_BLOCK]
    vectors = np.hstack([vectors, 4 * topics])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = BlockMaxIndex.of(
        *np.nonzero(vectors), vectors[vectors > 0], vectors.shape[1]
    )
    query_counts = []
    original_scores = BlockMaxIndex.scores

    def scores_spy(self, block, queries):
        query_counts.append(len(queries))
        return original_scores(self, block, queries)

    monkeypatch.setattr(BlockMaxIndex, "scores", scores_spy)
    queries = vectors[::9]
    examples, _ = index.nearest(queries, 7)
    expected = np.argsort(-(queries @ vectors.T).round(10), axis=1, kind="stable")[
        :, :7
    ]
    assert (examples == expected).all()
    assert sum(query_counts) < 0.6 * num_blocks * len(queries)


def test_scores_edge_case_long_and_duplicate_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 200_000),
        f"{generate_prose(1, 200_000)} snotty grumbler zounds",
    ]
    docs = with_clashing_columns(documents(spark, texts)).withColumn(
        "score", F.lit("stale")
    )
    rows = collect_records(
        score(docs.union(docs), model).drop("text").orderBy("doc_id")
    )
    assert rows[::2] == rows[1::2]
    assert [row["score"] >= 0.5 for row in rows[::2]] == [
        *[False] * (len(texts) - 1),
        True,
    ]
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert [row["evidence"] for row in rows[:6]] == [[]] * 6
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (EDGE_CASE_TEXTS, []), (EDGE_CASE_TEXTS, [(0, 1), (3, 0), (4, 0)])],
    ids=["no rows", "no labels", "hardly any labels"],
)
def test_insufficient_training_data_yields_low_scores(spark, texts, labels):
    docs = documents(spark, texts)
    scored_df = score(docs, fit(docs, create_df(spark, LABELS_SCHEMA, labels)))
    assert_rows(scored_df.selectExpr("score BETWEEN 0 AND 0.5"), [(True,)] * len(texts))
