"""Bayesian language identification from a page's text, declared language and URL.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a byte trigram model. The other two terms are estimated from the
input pages by aggregating their text-based probabilities (*votes*). The prior is hierarchical: all
pages, top-level domain (suffix), domain and host. Each level is smoothed towards its parent, so a
host with two pages falls back on its domain while one with thousands relies on its own counts. A
page's own text is excluded from its prior (leave-one-out). Texts are read once and never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import apply_text_udf, get_bytes_and_offsets, iter_slices
from tallyhouse.llm.frames import sanitize_text, workspace
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.lineage import materialize

UNDETERMINED = "und"

# These limits on languages and hash buckets cap the model size at 32 MB.
MAX_LANGUAGES = 128
_NUM_BUCKETS = 1 << 16
_SMOOTHING = 0.01

# Weight, in pages, of both the parent level's prior and the prior on declared-language accuracy.
_PRIOR_PSEUDOCOUNT = 10.0
_DECLARED_LANGUAGE_PRIOR = 0.9

# A suffix that matches a language code, such as "de", counts as this many pages in that language.
_SUFFIX_PSEUDOCOUNT = 10.0

_HOST_LEVELS = ("suffix", "domain", "host")

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed byte trigrams."""

    languages: Sequence[str]
    log_probabilities: np.ndarray


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercased host without user info, port or trailing dot; null if absent."""
    return F.nullif(
        F.rtrim(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(".")), F.lit("")
    )


def extract_declared_language(html: Column | str) -> Column:
    """Extract the language code declared in the HTML, without its region; null if absent."""
    matches = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    return F.lower(F.coalesce(*matches))


def train(docs: DataFrame) -> LanguageModel:
    """Train a trigram model on each ``text`` with a non-null ``lang``, counting duplicate rows."""
    language_rows = (
        docs.select("lang").dropna().distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    languages = [row.lang for row in language_rows] or [UNDETERMINED]
    language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    labelled = docs.filter("lang IS NOT NULL").select(
        sanitize_text().alias("text"), language_index.alias("lang")
    )
    partial_counts = labelled.mapInArrow(
        partial(_count, len(languages)), "cell bigint, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()

    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Interpolate with a uniform distribution so unseen trigrams are equally likely in all languages.
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / _NUM_BUCKETS
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_language(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each row's ``text`` with lang, its posterior ``confidence``, and text_lang.

    The input also needs ``host`` and ``declared`` columns. Nulls in either are ignored, as are
    declared languages unknown to the model. ``text_lang`` is the prediction from the text alone; it
    is ``UNDETERMINED`` for null or empty text, in which case the other signals determine lang. Ties
    are broken alphabetically.

    Every row is returned, and duplicate rows count separately. Texts are never truncated. Other
    columns pass through unless they share a name with an output column, and empty input returns an
    empty DataFrame.
    """
    languages = F.lit(list(model.languages))
    n_languages = len(model.languages)
    with workspace(pages.sparkSession) as persist:
        scored = materialize(_with_text_likelihoods(pages, model))
        global_votes, declaration_probs = _fit_declaration_model(scored, n_languages)
        scored = skew_join(
            scored, _aggregate_votes_by_level(scored, n_languages), "host", "left"
        )

        prior = _normalize(
            F.transform(
                _exclude_own_votes(F.lit(global_votes)), lambda votes: votes + 1
            )
        )
        for level in _HOST_LEVELS:
            votes = _exclude_own_votes(F.coalesce(f"{level}_votes", "votes"))
            prior = F.zip_with(
                votes,
                prior,
                lambda level_votes, parent_prior: level_votes
                + _PRIOR_PSEUDOCOUNT * parent_prior,
            )
            if level == "suffix":
                prior = F.zip_with(prior, languages, _add_suffix_prior)
            prior = _normalize(prior)
        declared_likelihood = F.lit(declaration_probs)[F.col("declared")]
        posterior = _normalize(
            _elementwise_product(
                _elementwise_product(prior, declared_likelihood), F.col("likelihood")
            )
        )

        with_posterior = scored.select(
            "row", "has_text", "likelihood", posterior.alias("posterior")
        )
        text_lang = F.when(
            F.col("has_text"), _most_likely_language(languages, "likelihood")
        )
        result = (
            F.col("row")
            .withField("lang", _most_likely_language(languages, "posterior"))
            .withField("confidence", F.array_max("posterior"))
            .withField("text_lang", text_lang.otherwise(UNDETERMINED))
        )
        return persist(with_posterior.select(result.alias("row")).select("row.*"))


def _with_text_likelihoods(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Add text likelihoods, ``votes`` and the declared language's 1-based index (0 if unknown)."""
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    likelihood = apply_text_udf(
        lambda: partial(_compute_likelihoods, broadcast_log_probs.value),
        "array<double>",
        sanitize_text(),
    )
    declared_index = F.array_position(
        F.lit(list(model.languages)), F.col("declared").cast("string")
    )
    scored = pages.select(
        F.struct("*").dropFields("text").alias("row"),
        F.col("host").cast("string"),
        F.coalesce(declared_index, F.lit(0)).cast("int").alias("declared"),
        F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("has_text"),
        likelihood.alias("likelihood"),
    )
    weight = F.col("has_text").cast("int")
    return scored.withColumn(
        "votes", F.transform("likelihood", lambda prob: prob * weight)
    )


def _fit_declaration_model(
    scored: DataFrame, n_languages: int
) -> tuple[list[float], list[list[float]]]:
    """Return the global vote totals and P(declared | language), indexed by declared language."""
    votes = np.zeros((n_languages + 1, n_languages))
    for declared_index, vote_totals in (
        scored.groupBy("declared").agg(_elementwise_sum("votes", n_languages)).collect()
    ):
        votes[declared_index] = vote_totals
    prior = (
        _DECLARED_LANGUAGE_PRIOR * np.eye(n_languages)
        + (1 - _DECLARED_LANGUAGE_PRIOR) / n_languages
    )
    confusion = votes[1:] + _PRIOR_PSEUDOCOUNT * prior
    probs = np.vstack([np.ones(n_languages), confusion / confusion.sum(axis=0)])
    return votes.sum(axis=0).tolist(), probs.tolist()


def _aggregate_votes_by_level(scored: DataFrame, n_languages: int) -> DataFrame:
    """Return each host's vote totals at the host, domain and suffix levels."""
    hosts = scored.filter("host IS NOT NULL").groupBy("host")
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    parent_levels = {"domain": domain, "suffix": F.substring_index("host", ".", -1)}
    hosts = materialize(
        hosts.agg(
            _elementwise_sum("votes", n_languages).alias("host_votes")
        ).withColumns(parent_levels)
    )
    result = hosts
    for level in parent_levels:
        votes = hosts.groupBy(level).agg(
            _elementwise_sum("host_votes", n_languages).alias(f"{level}_votes")
        )
        result = skew_join(result, votes, level)
    return result


def _elementwise_sum(column: str, length: int) -> Column:
    """Sum an array column element-wise, using decimals so the result is independent of row order."""
    elements = (F.col(column)[i].cast("decimal(24,6)") for i in range(length))
    return F.array(*(F.sum(element).cast("double") for element in elements))


def _exclude_own_votes(votes: Column) -> Column:
    return F.zip_with(
        votes, "votes", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )


def _add_suffix_prior(votes: Column, language: Column) -> Column:
    return votes + F.when(F.col("suffix") == language, _SUFFIX_PSEUDOCOUNT).otherwise(
        0.0
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _normalize(weights: Column) -> Column:
    """Scale an array to sum to 1. The outer transform ensures the input is evaluated only once."""

    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(values, lambda x: x / total),
        )

    return F.transform(F.array(weights), divide_by_sum)[0]


def _most_likely_language(languages: Column, probs_col: str) -> Column:
    return F.element_at(
        languages, F.array_position(probs_col, F.array_max(probs_col)).cast("int")
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each byte, and Arrow-style text offsets."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    non_empty = np.diff(offsets) > 0
    prev_bytes = np.roll(data, 1)
    next_bytes = np.roll(data, -1)
    prev_bytes[offsets[:-1][non_empty]] = next_bytes[offsets[1:][non_empty] - 1] = ord(
        " "
    )
    trigrams = (
        prev_bytes.astype(np.uint32) << 16 | data.astype(np.uint32) << 8 | next_bytes
    )
    return (trigrams * np.uint32(0x9E3779B1) >> 16).astype(np.intp), offsets


def _count(
    languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages * _NUM_BUCKETS, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            buckets, offsets = _hash_trigrams(batch["text"][row_slice])
            buckets += np.repeat(
                batch["lang"][row_slice].to_numpy() * _NUM_BUCKETS, np.diff(offsets)
            )
            counts += np.bincount(buckets, minlength=len(counts))
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch(
        [nonzero_cells, counts[nonzero_cells]], names=["cell", "count"]
    )


def _compute_likelihoods(log_probabilities: np.ndarray, texts: pa.Array) -> pa.Array:
    """Compute each text's per-language likelihoods, normalized to sum to 1."""
    buckets, offsets = _hash_trigrams(texts)
    non_empty = np.diff(offsets) > 0
    log_likelihoods = np.zeros((len(texts), len(log_probabilities)))
    for language, bucket_log_probs in enumerate(log_probabilities):
        log_likelihoods[non_empty, language] = np.add.reduceat(
            bucket_log_probs.astype(float)[buckets], offsets[:-1][non_empty]
        )
    # Each byte appears in three trigrams, so divide by 3 to avoid triple-counting its evidence.
    probs = np.exp((log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)) / 3)
    probs /= probs.sum(axis=1, keepdims=True)
    list_offsets = np.arange(len(texts) + 1) * len(log_probabilities)
    return pa.ListArray.from_arrays(list_offsets, probs.ravel())
