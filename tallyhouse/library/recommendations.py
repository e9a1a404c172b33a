"""Book recommendations based on author affinity and popularity.

Each book belongs to two categories (the ``shelf`` column): its author's and a global one. Books
are ranked by reader count within each category. A book's score is the member's affinity for the
category (``pull``) times the book's share of its readers, taking the maximum over both categories.
Scores never increase down a ranking, so a category's top k unread books are within its first
k + n, where n is the number of its books the member has read. Scoring only these candidates gives
exactly the same result as scoring every member-book pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join, union_all
from tallyhouse.operators.windows import (
    preceding_sum,
    running_sum,
    with_rank,
    with_running_aggregates,
)
from tallyhouse.plans.lineage import materialize

_GLOBAL_CATEGORY = "library"

# Author affinity is the squared count of that author's books the member has read, since one book
# may be noise while several indicate a preference. The global category is weighted as two books.
_GLOBAL_PRIOR_WEIGHT = 4


def recommend(history: DataFrame, books: DataFrame, k: int = 5) -> DataFrame:
    """Return each member's top k unread books, ranked, from the books that appear in ``history``."""
    categories = F.array(F.lit(_GLOBAL_CATEGORY), F.concat(F.lit("by "), "author"))
    book_categories = books.select(
        "book_id", F.explode(F.array_compact(categories)).alias("shelf")
    )
    interactions = materialize(
        history.select("member_id", "book_id")
        .distinct()
        .join(book_categories, "book_id")
    )

    candidates = _generate_candidates(
        interactions, materialize(_rank_books_by_category(interactions)), k
    )
    unread = candidates.join(interactions, ["member_id", "book_id"], "left_anti")
    max_scores = unread.groupBy("member_id", "book_id").agg(
        F.max("score").alias("score")
    )
    score_window = Window.partitionBy("member_id").orderBy(F.desc("score"), "book_id")
    ranked = max_scores.select(
        "member_id", F.row_number().over(score_window).alias("pick_rank"), "book_id"
    )
    return ranked.filter(F.col("pick_rank") <= k)


def _rank_books_by_category(interactions: DataFrame) -> DataFrame:
    """Return each book's rank (``place``) and reader ``share`` per category, breaking ties by ID."""
    reader_counts = materialize(
        interactions.groupBy("shelf", "book_id").agg(F.count("*").alias("readers"))
    )
    ranked = materialize(with_rank(reader_counts, ["shelf"], "readers", "rank"))
    tie_broken = with_running_aggregates(
        ranked, ["shelf", "rank"], "book_id", tied_before=preceding_sum(F.lit(1))
    )
    totals = reader_counts.groupBy("shelf").agg(F.sum("readers").alias("all_readers"))
    return skew_join(tie_broken, totals, "shelf").selectExpr(
        "shelf",
        "rank + nvl(tied_before, 0) AS place",
        "book_id",
        "readers / all_readers AS share",
    )


def _generate_candidates(
    interactions: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Score candidates per member and category: the top k, plus one per book already read in it."""
    group_keys = ["member_id", "shelf"]
    affinity = F.when(
        F.col("shelf") == _GLOBAL_CATEGORY, _GLOBAL_PRIOR_WEIGHT
    ).otherwise(F.count("*") ** 2)
    affinities = interactions.groupBy(group_keys).agg(affinity.alias("pull"))
    top_k = rankings.filter(F.col("place") <= k)
    is_global = F.col("shelf") == _GLOBAL_CATEGORY
    # The global category is a hot key shared by every member, so broadcast its top k rows.
    global_candidates = affinities.filter(is_global).join(
        F.broadcast(materialize(top_k.filter(is_global))), "shelf"
    )
    top_candidates = global_candidates.union(
        affinities.filter(~is_global).join(top_k, "shelf")
    )
    numbered = with_running_aggregates(
        interactions, group_keys, "book_id", number=running_sum(F.lit(1))
    )
    extra_ranks = skew_join(numbered, affinities, group_keys).withColumn(
        "place", F.col("number") + k
    )
    extra_candidates = extra_ranks.drop("book_id").join(rankings, ["shelf", "place"])
    return union_all([top_candidates, extra_candidates]).selectExpr(
        "member_id", "book_id", "pull * share AS score"
    )
