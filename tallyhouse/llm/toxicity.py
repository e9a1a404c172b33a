"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

Texts are represented as TF-IDF vectors of words and their four-letter stems, which inflected forms
share. Abuse is usually a few words in a long text, so a full vocabulary would match neighbours by
topic. The vocabulary is therefore limited to terms associated with toxic texts, plus a single
out-of-vocabulary term. Document frequencies are computed over the whole corpus. The neighbour
search is exact, votes are distance-weighted, and logistic calibration maps them to probabilities.

The model is fitted on at most ``max_examples`` labelled texts and ``max_terms`` terms. This bounds
the broadcast index at 11 bytes per (example, term) pair, and it is far smaller in practice.
Scoring reads each text once and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import WordBatch, apply_text_udf, record, iter_slices
from tallyhouse.llm.block_max import BlockMaxIndex
from tallyhouse.llm.frames import sanitize_text, filter_by_doc_ids, workspace
from tallyhouse.plans.lineage import materialize

_STEM_LENGTH = 4

# Minimum G statistic of a term against the label, corresponding to a p-value of about 1e-5.
_MIN_G_STATISTIC = 19.5

# Minimum ratio of toxic to non-toxic term frequency. In a large sample, any word is significant.
_MIN_LIFT = 3

# A stem is counted once per distinct word that contains it, up to this cap per text.
_MAX_TERM_FREQUENCY = 3

# A neighbour's weight is 1 / (distance + scale)^2, so an exact match cannot decide the vote alone.
_NEIGHBOUR_SIMILARITY_SCALE = 0.05

# Prior (intercept, slope) that calibration is regularized towards: a 0.5 vote has probability 0.5.
_DEFAULT_CALIBRATION = (-4.0, 8.0)
_CALIBRATION_REGULARIZATION = 0.02

_NEIGHBOURS_SCHEMA = "array<struct<doc_id bigint, toxic int, cosine double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted k-NN model. Term n + 1 is ``vocabulary[n]``; term 0 is the out-of-vocabulary term."""

    vocabulary: list[str]
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    k: int
    curve: tuple[float, float] = _DEFAULT_CALIBRATION


def fit(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 10,
    max_examples: int = 20_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Null labels and ids are ignored, and a document with conflicting labels counts as toxic. Exact
    and most near duplicates are deduplicated, keeping the smallest doc_id. Examples are sampled by
    a hash of their words. If there are no examples, every text gets the same low score.
    """
    docs = docs.select("doc_id", sanitize_text().alias("text"))
    with workspace(docs.sparkSession):
        examples = materialize(_sample_examples(docs, labels, max_examples))
        vocabulary = _select_vocabulary(examples, max_terms)
        idf = _compute_idf(docs, vocabulary)
        model = ToxicityModel(
            vocabulary, idf, *_build_index(examples, vocabulary, idf), k
        )
        return replace(model, curve=_fit_calibration(examples, model))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the row's ``text`` is toxic, and its ``evidence``.

    ``evidence`` lists the nearest examples (doc_id, toxic, cosine), with ties broken by a fixed
    example order. The score depends on the full text and on no other column. Null texts and texts
    without letters or digits have no evidence and therefore a toxic vote of 0. All rows and columns
    are preserved, except that existing ``score`` and ``evidence`` columns are overwritten.
    """
    intercept, slope = model.curve
    probability = 1 / (
        1 + F.exp(-intercept - slope * _weighted_vote(F.col("evidence")))
    )
    with_evidence = docs.withColumn("evidence", _find_neighbours(docs, model, model.k))
    return with_evidence.withColumn("score", probability)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    toxic = F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    doc_labels = labels.groupBy("doc_id").agg(toxic).dropna()
    minhash = apply_text_udf(lambda: _compute_minhash, "bigint", F.col("text")).alias(
        "family"
    )
    first_doc = F.min(F.struct("doc_id", "toxic")).alias("first")
    deduplicated = (
        docs.select("doc_id", minhash)
        .join(doc_labels, "doc_id")
        .groupBy("family")
        .agg(first_doc)
    )
    sampled = deduplicated.select(
        F.xxhash64("family").alias("draw"), "first.*"
    ).orderBy("draw")
    sampled = materialize(sampled.limit(limit))
    return (
        filter_by_doc_ids(docs, sampled)
        .dropDuplicates(["doc_id"])
        .join(sampled, "doc_id")
    )


def _select_vocabulary(examples: DataFrame, limit: int) -> list[str]:
    """Return the terms overrepresented in toxic texts, ordered by descending G statistic.

    A word is dropped if its stem ranks higher, since it would only separate texts sharing the stem.
    """
    partial_counts = examples.mapInArrow(
        _count_term_occurrences, "term string, uses bigint, toxic bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("uses", "toxic")]
    term_counts = materialize(partial_counts.groupBy("term").agg(*sums))
    total, toxic_total = term_counts.agg(*sums).first()
    if toxic_total in (0, total):
        return []

    def log_likelihood(successes: Column, trials: Column) -> Column:
        """Return the binomial log-likelihood at the observed success rate."""
        return sum(
            F.when(n > 0, n * F.log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    toxic_count = F.col("toxic")
    term_count = F.col("uses")
    alt_log_likelihood = log_likelihood(toxic_count, term_count) + log_likelihood(
        toxic_total - toxic_count, total - term_count
    )
    candidates = term_counts.filter(
        toxic_count / toxic_total
        >= _MIN_LIFT * (term_count - toxic_count) / (total - toxic_total)
    )
    scored = candidates.withColumn(
        "g", 2 * (alt_log_likelihood - log_likelihood(F.lit(toxic_total), F.lit(total)))
    )
    significant = scored.filter(F.col("g") >= _MIN_G_STATISTIC).orderBy(
        F.desc("g"), "term"
    )
    ranks = {row.term: rank for rank, row in enumerate(significant.take(limit))}
    return [
        term
        for term, rank in ranks.items()
        if ranks.get(f"{term[:_STEM_LENGTH]}-", rank) >= rank
    ]


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> np.ndarray:
    count_fn = partial(_count_document_frequencies, vocabulary)
    partial_counts = docs.select("text").mapInArrow(
        count_fn, "term bigint, texts bigint"
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term_id, doc_count in partial_counts.groupBy("term").sum("texts").collect():
        doc_freqs[term_id] = doc_count
    return 1 + np.log((1 + docs.count()) / (1 + doc_freqs))


def _build_index(
    examples: DataFrame, vocabulary: list[str], idf: np.ndarray
) -> tuple[BlockMaxIndex, np.ndarray, np.ndarray]:
    """Return the index of the examples, along with their ids and labels in index order."""
    vector_schema = "array<struct<weight double, term bigint>>"
    vector = apply_text_udf(
        lambda: partial(_compute_sparse_vectors, vocabulary, idf),
        vector_schema,
        F.col("text"),
    )
    vectorized = examples.select(
        F.col("doc_id").cast("long"), "toxic", "draw", vector.alias("vector")
    )
    # Cluster examples by their highest-weighted term to keep the per-block bounds tight.
    top_term = F.array_max(F.filter("vector", lambda entry: entry["term"] > 0))["term"]
    table = vectorized.withColumn("leading", F.coalesce(top_term, F.lit(0))).toArrow()
    table = table.sort_by([("leading", "ascending"), ("draw", "ascending")])
    vectors = table["vector"].combine_chunks()
    weights, term_ids = (field.to_numpy() for field in vectors.flatten().flatten())
    index = BlockMaxIndex.of(
        pc.list_parent_indices(vectors).to_numpy(), term_ids, weights, len(idf)
    )
    return index, table["doc_id"].to_numpy(), table["toxic"].to_numpy()


def _fit_calibration(examples: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Fit the logistic calibration curve to the examples' leave-one-out votes."""
    with_neighbours = examples.withColumn(
        "found", _find_neighbours(examples, model, model.k + 1)
    )
    other_neighbours = F.filter(
        "found", lambda neighbour: neighbour["doc_id"] != F.col("doc_id")
    )
    by_vote = with_neighbours.groupBy(
        F.round(_weighted_vote(F.slice(other_neighbours, 1, model.k)), 3).alias("vote")
    )
    histogram = sorted(by_vote.agg(F.count("*"), F.sum("toxic")).collect())
    votes, counts, toxic_counts = np.array(histogram, float).reshape(-1, 3).T

    features = np.column_stack([np.ones(len(votes)), votes])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ coefs))
        gradient = features.T @ (
            counts * probs - toxic_counts
        ) + _CALIBRATION_REGULARIZATION * (coefs - _DEFAULT_CALIBRATION)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _CALIBRATION_REGULARIZATION * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient)
    return tuple(coefs.tolist())


def _find_neighbours(docs: DataFrame, model: ToxicityModel, k: int) -> Column:
    model_state = (
        model.vocabulary,
        model.idf,
        tuple(model.index),
        model.doc_ids,
        model.labels,
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(model_state)
    return apply_text_udf(
        lambda: partial(_find_nearest_neighbors, k, *broadcast_state.value),
        _NEIGHBOURS_SCHEMA,
        sanitize_text(),
    )


def _weighted_vote(neighbours: Column) -> Column:
    """Return the toxic neighbours' share of the total weight, or 0 if there are no neighbours."""

    def sum_weights(subset: Column) -> Column:
        weights = F.transform(
            subset,
            lambda neighbour: F.pow(
                1 - neighbour["cosine"] + _NEIGHBOUR_SIMILARITY_SCALE, -2
            ),
        )
        return F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)

    toxic_neighbours = F.filter(neighbours, lambda neighbour: neighbour["toxic"] == 1)
    return F.coalesce(
        F.try_divide(sum_weights(toxic_neighbours), sum_weights(neighbours)), F.lit(0.0)
    )


def _compute_minhash(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    return pa.array(words.least(words.windows(5)[0]))


def _extract_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms and parallel arrays of text index, term id and count.

    The arrays have one entry per term of each distinct word in each text.
    """
    words = WordBatch(texts)
    split_words = pc.split_pattern_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+"
    )
    non_empty = pc.not_equal(split_words.flatten(), "")
    tokens = split_words.flatten().filter(non_empty)
    token_word_ids = pc.list_parent_indices(split_words).filter(non_empty)
    stems = pc.utf8_replace_slice(tokens, _STEM_LENGTH, 1 << 30, "-")
    encoded = pa.concat_arrays([tokens, stems]).dictionary_encode()
    offsets = 2 * np.searchsorted(
        token_word_ids.to_numpy(), np.arange(len(split_words) + 1)
    )
    terms_by_word = pa.ListArray.from_arrays(
        offsets, encoded.indices.to_numpy().reshape(2, -1).T.ravel()
    )
    text_indices, word_ids, counts = _count_pairs(words.owners, words.codes)
    term_ids = terms_by_word.take(word_ids)
    parent_indices = pc.list_parent_indices(term_ids).to_numpy()
    return (
        encoded.dictionary,
        text_indices[parent_indices],
        term_ids.flatten().to_numpy(),
        counts[parent_indices],
    )


def _count_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, code) pairs and their counts."""
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_term_count_matrix(vocabulary: list[str], texts: pa.Array) -> np.ndarray:
    terms, text_indices, term_ids, term_counts = _extract_terms(texts)
    vocab_ids = (
        pc.index_in(terms, pa.array(vocabulary, terms.type)).fill_null(-1).to_numpy()
        + 1
    )
    num_terms = len(vocabulary) + 1
    counts = np.bincount(
        text_indices * num_terms + vocab_ids[term_ids],
        term_counts,
        minlength=len(texts) * num_terms,
    )
    return counts.reshape(len(texts), num_terms)


def _compute_tfidf_vectors(
    vocabulary: list[str], idf: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return L2-normalized (1 + ln count) * idf vectors. Texts without terms get a zero vector."""
    counts = _build_term_count_matrix(vocabulary, texts)
    rows, term_ids = np.nonzero(counts)
    weights = (1 + np.log(counts[rows, term_ids])) * idf[term_ids]
    vectors = np.zeros(counts.shape)
    vectors[rows, term_ids] = weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    return vectors


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            terms, *pairs, _ = _extract_terms(batch["text"][chunk])
            text_indices, term_ids, counts = _count_pairs(*pairs)
            counts, toxic = (
                np.minimum(counts, _MAX_TERM_FREQUENCY),
                batch["toxic"][chunk].to_numpy()[text_indices],
            )
            sums = (
                np.bincount(term_ids, weights, len(terms)).astype(int)
                for weights in (counts, counts * toxic)
            )
            yield pa.record_batch([terms, *sums], names=["term", "uses", "toxic"])


def _count_document_frequencies(
    vocabulary: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            doc_freqs += np.count_nonzero(
                _build_term_count_matrix(vocabulary, batch["text"][chunk]), axis=0
            )
    yield pa.record_batch(
        [np.arange(len(doc_freqs)), doc_freqs], names=["term", "texts"]
    )


def _compute_sparse_vectors(
    vocabulary: list[str], idf: np.ndarray, texts: pa.Array
) -> pa.Array:
    vectors = _compute_tfidf_vectors(vocabulary, idf, texts)
    rows, term_ids = np.nonzero(vectors)
    entries = record(weight=vectors[rows, term_ids], term=term_ids.copy())
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)), entries
    )


def _find_nearest_neighbors(
    k: int,
    vocabulary: list[str],
    idf: np.ndarray,
    index: tuple,
    doc_ids: np.ndarray,
    labels: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    example_indices, similarities = BlockMaxIndex(*index).nearest(
        _compute_tfidf_vectors(vocabulary, idf, texts), k
    )
    is_match = similarities > 0
    neighbour_indices = example_indices[is_match]
    entries = record(
        doc_id=doc_ids[neighbour_indices],
        toxic=labels[neighbour_indices],
        cosine=similarities[is_match],
    )
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(is_match.sum(axis=1))], entries)
