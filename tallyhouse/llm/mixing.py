"""Mix sources to target weights using hash-based sampling, without sorting any documents.

A source's target is a number of full passes over it plus a remainder. Each document gets a
deterministic hash of its id (the ``draw`` column), and the remainder consists of the documents
whose hash is below the source's threshold. A histogram of sizes by source and hash range locates
the bucket containing the threshold. Only that bucket is split further, until it holds a single
document. A source's sample for a smaller target is always a subset of its sample for a larger one,
so mixes with increasing budgets are nested.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    WORD_PATTERN,
    join_lookup,
    unique_column_name,
    workspace,
)
from tallyhouse.operators.joins import skew_join, union_all
from tallyhouse.operators.windows import with_sequential_ids
from tallyhouse.plans.lineage import materialize

BUCKETS = 1024
MAX_REPEATS = 3

_DRAWS = 1 << 62


def word_count(text: Column | str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sort_order = F.asc_nulls_last("source")
    with workspace(docs.sparkSession) as persist:
        sources = docs.select("source").distinct().orderBy(sort_order)
        indexed_sources = materialize(
            sources.withColumn("place", F.monotonically_increasing_id())
        )
        cycle_index = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
        weight = F.lit([float(weight) for weight in weight_cycle])[cycle_index]
        return persist(
            with_sequential_ids(indexed_sources, "place", "number").select(
                "source", weight.alias("weight")
            )
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Add the sampling plan to each row: size, source_size, target, copies and ``taken``.

    The budget is ``share`` times the total size of all rows, split between sources in proportion to
    ``weights`` (source, weight). Each source's target is capped at ``max_repeats`` times its size,
    and the excess is redistributed. ``size`` defaults to the word count but can be another measure,
    such as tokens. A row appears ``copies`` times in the mix, and ``taken`` is ``copies * size``. A
    source's total is within half a document of its target. The result depends only on the rows and
    the seed.

    A null source is treated as a source of its own, and sources without a positive weight are not
    sampled. A null size counts as 0. Duplicate rows all count, and rows with the same doc_id are
    included or excluded together. Rows with a null doc_id are hashed by size. Documents are never
    truncated, and one is included if the total is equally far from the target with or without it.
    Other columns pass through unless they share a name with an output column, and empty input
    returns an empty DataFrame.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    fallback_key = F.when(F.col("doc_id").isNull(), size)
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "doc_id", fallback_key), F.lit(_DRAWS))
    source_key = F.to_json(F.array("source"))

    with workspace(docs.sparkSession) as persist:
        hashed_docs = materialize(
            docs.select(
                source_key.alias("key"), sample_hash.alias("draw"), size.alias("size")
            )
        )
        source_sizes = hashed_docs.groupBy("key").agg(
            F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(source_key.alias("key")).agg(
            F.max("weight").alias("weight")
        )
        targets = _compute_source_targets(
            materialize(source_sizes.join(source_weights, "key", "left")),
            share,
            max_repeats,
        )
        plan = persist(
            targets.join(
                _compute_sampling_thresholds(hashed_docs, targets), "key", "left"
            )
        )

    def build_output_columns(source_plan: Column) -> dict[str, Column]:
        extra_copy = F.when(sample_hash < source_plan["threshold"], 1).otherwise(0)
        return {
            "size": size,
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "copies": (source_plan["passes"] + extra_copy).cast("int"),
        }

    return join_lookup(docs, source_key, plan, build_output_columns).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def mix_corpus(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    **plan_options: float,
) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated as planned by ``plan_mix``."""
    row_col = unique_column_name(docs, "row")
    plan = plan_mix(
        docs.withColumn(row_col, F.struct("*")), weights, size, **plan_options
    )
    return plan.select(F.inline(F.array_repeat(row_col, F.col("copies"))))


def _compute_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise the size per weight until no more sources are capped."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_repeats
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= cap
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = (share * total_size - capped_size) / uncapped_weight
        prev_n_capped = n_capped
    target = F.least(weight * size_per_weight, cap.cast("double"))
    full_passes = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    return sources.select(
        "key", "source_size", target.alias("target"), full_passes.alias("passes")
    )


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, targets: DataFrame
) -> DataFrame:
    """For each source with a remainder, find the hash threshold whose sample size is closest to it."""
    remainder = F.col("target") - F.col("passes") * F.col("source_size")
    full_range = F.lit(0).cast("long").alias("low"), F.lit(_DRAWS - 1).alias("high")
    pending = targets.select("key", remainder.alias("need"), *full_range).filter(
        "need > 0"
    )
    resolved = []
    while not resolved or not pending.isEmpty():
        boundaries = materialize(_find_boundary_buckets(hashed_docs, pending))
        resolved.append(boundaries.filter("low = high"))
        pending = boundaries.filter("low < high").drop("held")
    include_boundary = (2 * F.col("need") >= F.col("held")).cast("long")
    return union_all(resolved).select(
        "key", (F.col("low") + include_boundary).alias("threshold")
    )


def _find_boundary_buckets(hashed_docs: DataFrame, pending: DataFrame) -> DataFrame:
    """Split each source's hash range and keep the bucket where cumulative size exceeds ``need``."""
    in_range = skew_join(hashed_docs.filter("size > 0"), pending, "key").filter(
        "draw BETWEEN low AND high"
    )
    bucket = F.expr(f"(draw - low) DIV ((high - low) DIV {BUCKETS} + 1)").alias(
        "bucket"
    )
    histogram = in_range.groupBy("key", "need", bucket).agg(
        F.sum("size").alias("held"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    # Each window partition has only one row per bucket, regardless of the source's size.
    preceding_size = F.sum("held").over(
        Window.partitionBy("key").orderBy("bucket")
    ) - F.col("held")
    remaining = histogram.select(
        "key", (F.col("need") - preceding_size).alias("need"), "low", "high", "held"
    )
    return remaining.filter("need >= 0 AND need < held")
