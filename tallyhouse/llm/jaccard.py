"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

A set of n shingles must share at least ``threshold * n`` of them with any similar set. Every step
prunes on this bound, so there are no false negatives:

1. Filter out documents with too many shingles unique to them. This removes most of a corpus.
2. Deduplicate the remaining sets and sort their shingles by ascending frequency. Similar sets share
   at least one of their rarest shingles, the *probes* (prefix filtering).
3. Store similar sets in size-limited groups, each with the union of its shingles.
4. Pair groups that share a probe. Bound each set's overlap using the other group's union, and
   compare it with that group's sets only if the bound qualifies; see ``token_groups``.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from fractions import Fraction
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import WordBatch, apply_text_udf
from tallyhouse.llm.frames import sanitize_text, filter_by_doc_ids, workspace
from tallyhouse.llm.token_groups import (
    MAX_SETS_PER_GROUP,
    find_all_edges,
    build_groups,
    spanning_links,
)
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import semi_join, skew_join, union_all
from tallyhouse.plans.lineage import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate number of groups per band. The first pass only pairs groups in the same band.
BAND_GROUPS = 32


def find_similar_components(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_sets: int = MAX_SETS_PER_GROUP,
    band_groups: int = BAND_GROUPS,
) -> DataFrame:
    """Return each doc_id with n_shingles and component_id, the smallest id in its component.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least
    ``threshold``, compared using integer arithmetic. A set holds the distinct ``words``-word
    n-grams of the full ``text``, with ASCII letters lowercased. A shorter text is a single shingle.
    A text that is null or has no words matches nothing.

    Rows with the same doc_id are assumed to be duplicates and produce one row; rows with a null
    doc_id are dropped. Other columns are ignored, and empty input returns an empty DataFrame.
    ``group_sets`` and ``band_groups`` affect performance only, never the result.
    """
    exact_threshold = _to_fraction(threshold)
    with workspace(docs.sparkSession) as persist:
        members, sets = _prepare_candidate_sets(docs, words, exact_threshold)
        components = _find_connected_components(
            sets, exact_threshold, group_sets, band_groups
        ).toDF("set_id", "root")
        component_id = F.coalesce("root", "set_id").alias("component_id")
        with_roots = skew_join(members, components, "set_id", "left")
        return persist(with_roots.select("doc_id", "n_shingles", component_id))


def find_similar_pairs(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the edges behind ``find_similar_components``: doc_id, a larger other_id and jaccard.

    Documents with identical sets are represented by their smallest id, which is paired with each of
    the others at 1.0. Every edge between distinct sets is returned, so n near duplicates can
    produce n^2 / 2 rows.
    """
    exact_threshold = _to_fraction(threshold)
    with workspace(docs.sparkSession) as persist:
        members, sets = _prepare_candidate_sets(docs, words, exact_threshold)
        groups = build_groups(sets)
        edges = find_all_edges(
            groups,
            _find_candidate_group_pairs(groups, _build_postings(groups)),
            exact_threshold,
        )
        duplicate_edges = members.filter("doc_id != set_id").select(
            "set_id", "doc_id", F.lit(1.0)
        )
        return persist(
            edges.union(duplicate_edges).toDF("doc_id", "other_id", "jaccard")
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row per component, with the smallest doc_id, plus all rows with a null doc_id."""
    duplicates = find_similar_components(docs, words, threshold).filter(
        "doc_id != component_id"
    )
    retained = filter_by_doc_ids(docs, duplicates, "left_anti")
    repeated_ids = (
        retained.select("doc_id").dropna().groupBy("doc_id").count().filter("count > 1")
    )
    if repeated_ids.isEmpty():
        return retained
    deduplicated = filter_by_doc_ids(retained, repeated_ids).dropDuplicates(["doc_id"])
    return filter_by_doc_ids(retained, repeated_ids, "left_anti").union(deduplicated)


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _min_overlap(threshold: Fraction) -> Column:
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}")


def _compute_shingles(words: int, texts: pa.Array) -> pa.Array:
    return WordBatch(pc.ascii_lower(texts)).shingles(words)


def _build_shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    shingles = apply_text_udf(
        lambda: partial(_compute_shingles, words), "array<bigint>", sanitize_text()
    )
    sets = docs.select("doc_id", shingles.alias("shingles"))
    return sets.withColumn("n_shingles", F.size("shingles").cast("long"))


def _prepare_candidate_sets(
    docs: DataFrame, words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document's n_shingles and set_id, and the distinct sets that may have a match."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    isolated = materialize(
        _find_isolated_docs(_build_shingle_sets(docs, words), threshold)
    )
    candidates = filter_by_doc_ids(
        docs, docs.select("doc_id").join(isolated, "doc_id", "left_anti")
    )
    digest = F.array(*(F.xxhash64(F.lit(seed), "shingles") for seed in (1, 2)))
    shingled = materialize(
        _build_shingle_sets(candidates, words).withColumn("digest", digest)
    )

    by_digest = shingled.groupBy("digest")
    set_id = F.min("doc_id").alias("set_id")
    doc_to_set = skew_join(
        shingled.drop("shingles"), by_digest.agg(set_id), "digest"
    ).drop("digest")
    doc_to_set = doc_to_set.withColumn(
        "set_id", F.expr("if(n_shingles = 0, doc_id, set_id)")
    )
    members = union_all(
        [doc_to_set.distinct(), isolated.withColumn("set_id", F.col("doc_id"))]
    )
    distinct_sets = by_digest.agg(
        set_id, *(F.first(name).alias(name) for name in ("n_shingles", "shingles"))
    )
    return members, materialize(_apply_prefix_filter(distinct_sets, threshold))


def _find_isolated_docs(shingled: DataFrame, threshold: Fraction) -> DataFrame:
    """Return documents that provably have too many unique shingles to match any other document.

    Only a sample of the hash space is checked, twice the fraction of shingles that a set may leave
    unmatched, so the other shingles are never shuffled. A document with too few unique shingles in
    the sample simply proceeds to the join.
    """
    in_sample = F.pmod("shingle", F.lit(1000)) < int(2000 * (1 - threshold)) + 1
    exploded = shingled.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    doc_aggs = (F.min(name).alias(name) for name in ("doc_id", "n_shingles"))
    frequencies = (
        exploded.filter(in_sample)
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), *doc_aggs)
    )
    unique_counts = (
        frequencies.filter("holders = 1").groupBy("doc_id", "n_shingles").count()
    )
    return unique_counts.filter(
        F.col("n_shingles") - F.col("count") < _min_overlap(threshold)
    ).drop("count")


def _apply_prefix_filter(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return sets with enough shared shingles, reduced to those shingles, for ``build_groups``.

    With shingles sorted by frequency, the overlap of two sets is limited to their rarest shared
    shingle and those after it. A shingle is a probe if that bound allows a match with the smallest
    set containing it, or if a later shingle is a probe. Near duplicates with too many edits to
    match any other set therefore have no probes.

    ``family`` is the minimum hash among shingles whose frequency is close to the set's median,
    which excludes both rare edits and common boilerplate.
    """
    exploded = sets.select(
        "set_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_aggs = F.count("*").alias("holders"), F.min("n_shingles").alias("smallest")
    frequencies = exploded.groupBy("shingle").agg(*shingle_aggs).filter("holders > 1")
    numerator, denominator = threshold.as_integer_ratio()
    combined_size = F.col("n_shingles") + F.greatest(
        "smallest", _min_overlap(threshold)
    )
    required_overlap = F.call_function(
        "div",
        combined_size * numerator + numerator + denominator - 1,
        F.lit(numerator + denominator),
    )
    entry = F.struct("holders", "shingle", required_overlap.alias("needed"))
    by_set = skew_join(exploded, frequencies, "shingle").groupBy("set_id", "n_shingles")
    ranked_sets = by_set.agg(F.sort_array(F.collect_list(entry)).alias("ranked"))

    def prefix_length_at(shingle: Column, index: Column) -> Column:
        return F.when(F.size("ranked") - index >= shingle["needed"], index + 1)

    n_probes = F.array_max(F.transform("ranked", prefix_length_at))
    median = F.expr("ranked[CAST(size(ranked) / 2 AS int)].holders")
    near_median_expr = (
        "filter(ranked, it -> 2 * it.holders > median AND it.holders < 2 * median)"
    )
    candidates = ranked_sets.withColumns(
        {"median": median, "n_probes": n_probes}
    ).filter("n_probes > 0")
    return candidates.selectExpr(
        "CAST(NULL AS bigint) AS label",
        f"array_min({near_median_expr}.shingle) AS family",
        "set_id",
        "n_shingles",
        "n_probes",
        "ranked.shingle AS shingles",
    )


def _find_connected_components(
    sets: DataFrame, threshold: Fraction, group_sets: int, band_groups: int
) -> DataFrame:
    """Find the connected components of the sets without pairing all groups of a large cluster.

    The first pass splits the groups of each hot probe into bands, which differ per probe, and only
    pairs groups within a band. This is linear work and connects nearly all of a cluster. Its sets
    are then regrouped by component, and a second pass compares all groups that are not yet known
    to be connected.
    """
    groups = build_groups(sets, group_sets)
    postings = _build_postings(groups)
    hot_probes = postings.groupBy("probe").agg(
        F.ceil(F.count("*") / band_groups).alias("bands")
    )
    hot_probes = materialize(hot_probes.filter("bands > 1"))
    band = F.pmod(F.xxhash64("probe", "group_id"), "bands")
    banded = skew_join(postings, hot_probes, "probe", "left")
    banded = banded.select(
        "group_id", "label", F.xxhash64("probe", band).alias("probe")
    )
    components = find_connected_components(
        spanning_links(groups, _find_candidate_group_pairs(groups, banded), threshold)
    )
    if hot_probes.isEmpty():
        return components

    hot_groups = semi_join(
        groups, semi_join(postings, hot_probes, ["probe"]), ["group_id"]
    )
    pending_sets = semi_join(
        sets, hot_groups.select(F.explode("set_ids").alias("set_id")), ["set_id"]
    )
    large_roots = (
        components.groupBy("root")
        .count()
        .filter(F.col("count") >= group_sets)
        .select("root")
    )
    labels = semi_join(components, large_roots, ["root"]).union(
        large_roots.select("root", "root")
    )
    labelled_sets = pending_sets.drop("label").join(
        labels.toDF("set_id", "label"), "set_id", "left"
    )
    groups = build_groups(labelled_sets, group_sets)
    edges = spanning_links(
        groups, _find_candidate_group_pairs(groups, _build_postings(groups)), threshold
    )
    return find_connected_components(components.union(edges))


def _build_postings(groups: DataFrame) -> DataFrame:
    """Build an inverted index from probe to group. Groups known to be connected share a label."""
    label = F.coalesce("label", "group_id").alias("label")
    return groups.select("group_id", label, F.explode("probes").alias("probe"))


def _find_candidate_group_pairs(groups: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair groups that share a probe but not a label, and unlabelled multi-set groups with themselves.

    Labels are joined before groups, so same-label pairs never appear, even as intermediate rows.
    """
    labels = postings.select("probe", F.col("label").alias("other_label")).distinct()
    other_postings = postings.toDF("other_id", "other_label", "probe")
    cross_label = skew_join(postings, labels, "probe").filter("label < other_label")
    pairs = skew_join(cross_label, other_postings, ["probe", "other_label"]).select(
        "group_id", "other_id"
    )
    self_pairs = groups.filter("label IS NULL AND size(set_ids) > 1").select(
        "group_id", "group_id"
    )
    return pairs.distinct().union(self_pairs)
