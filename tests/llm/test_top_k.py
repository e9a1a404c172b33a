import math
import random

import numpy as np
import pytest

from tallyhouse.llm import expected_sql, jobs
from tallyhouse.llm.top_k import SortedLists, quantize_vectors, search
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows, create_df

VECTORS_SCHEMA = "id bigint, vector array<bigint>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = {
            n: sum(a * b for a, b in zip(query, vector))
            for n, vector in candidates.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    return results


def test_corpus_results_match_reference_sql(spark, corpus):
    corpus.assert_matches(
        jobs.nearest_vectors(spark, corpus.path), expected_sql.NEAREST_VECTORS
    )


@pytest.mark.parametrize(
    "values",
    [(-1, 0, 1), range(-99, 99), (-(2**29), 2**29 - 1, 2**29, 1)],
    ids=["mostly ties", "spread", "beyond doubles"],
)
def test_tiled_search_matches_brute_force(spark, values):
    rng = random.Random(4)
    vectors = {
        n: rng.choices(values, k=rng.choice((0, 5, 8, 8, 8))) for n in range(-9, 291)
    }
    queries = {n: vector for n, vector in vectors.items() if n % 3 == 0}
    queries_df, candidates_df = (
        create_df(spark, VECTORS_SCHEMA, [*by_id.items()] * 2)
        for by_id in (queries, vectors)
    )
    assert_rows(
        search(queries_df, candidates_df, 4, block_rows=90),
        brute_force_top_k(queries, vectors, 4),
    )


def test_scan_terminates_early_when_top_candidates_dominate():
    vectors = np.random.default_rng(1).integers(-5, 6, (800, 16))
    vectors[[3, 77]] = [[90], [80]]
    ((_, rows, depth),) = SortedLists(vectors).contenders(np.ones((1, 16), np.int64), 2)
    assert (rows.tolist(), depth) == ([3, 77], 100)


def test_drops_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1e6, 0.0]),
        (2, []),
        (None, [1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    embeddings = create_df(spark, "vec_id bigint, embedding array<float>", rows)
    vectors = quantize_vectors(with_clashing_columns(embeddings))
    assert vectors.collect() == [(0, [128, -1]), (1, [256_000_000, 0]), (2, [])]
    expected = [(0, 1, 1, 128 * 256_000_000), (0, 2, 2, 0)]
    assert_rows(search(vectors.filter("id = 0"), vectors), expected)


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [])])
    for queries, candidates in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert_rows(search(queries, candidates), [])
