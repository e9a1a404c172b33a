"""Apply delete requests to the raw feeds, with one job per foreign key ON DELETE action.

Each job publishes new snapshots of the affected feeds. Product stock and book copy counts are
not adjusted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import flag_id_exists, skew_join, union_all
from tallyhouse.operators.references import (
    clear_references,
    with_cascade_depth,
    with_referrer_count,
)
from tallyhouse.schema import CASCADE, RESTRICT, SET_NULL, Feed, ForeignKey, OnDelete
from tallyhouse.sources.feeds import (
    BOOKS,
    DELETE_REQUESTS,
    FEEDS,
    LOOKUPS,
    PEOPLE,
    PRODUCTS,
    Feeds,
)
from tallyhouse.sources.store import open_job_store
from tallyhouse.upkeep.databases import FEED_FOREIGN_KEYS


def cascade(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the requested people, books, projects and courses, cascading to dependent rows.

    Returns each deleted row with its ``depth``: 0 for a direct target, 1 for its children, etc.
    """
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "delete_cascade")
    target_kinds = {PEOPLE: (), BOOKS: (), LOOKUPS: ("project", "course")}
    affected_feeds = [
        feed
        for feed in FEEDS.values()
        if feed in target_kinds or _get_foreign_keys(feed, CASCADE)
    ]
    with store.transaction(reset=True) as tx:
        for feed in affected_feeds:
            if foreign_keys := _get_foreign_keys(feed, CASCADE):
                deleted_dfs = {
                    fk.parent: tx[f"deleted_{fk.parent}"] for fk in foreign_keys
                }
                df = with_cascade_depth(feeds.read(feed), foreign_keys, deleted_dfs)
            else:
                df = _flag_delete_targets(feeds, feed, target_kinds[feed])
                df = df.withColumn("depth", F.when(F.col("named"), 0)).drop("named")
            is_deleted = F.col("depth").isNotNull()
            tx.split(feed.name, df, feed.columns, f"deleted_{feed.name}", is_deleted)
    return union_all(
        _format_report_rows(feed, store[f"deleted_{feed.name}"], "depth")
        for feed in affected_feeds
    )


def set_null(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the requested categories, departments and staff; return the nullified foreign keys."""
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "delete_set_null")
    flagged_dfs = {
        PEOPLE: _flag_delete_targets(feeds, PEOPLE, ("employee", "doctor")),
        LOOKUPS: _flag_delete_targets(
            feeds, LOOKUPS, ("category", "hr_department", "clinic_department")
        ),
        PRODUCTS: feeds.read(PRODUCTS).withColumn("named", F.lit(False)),
    }
    deleted_dfs = {feed.name: df.filter("named") for feed, df in flagged_dfs.items()}
    with store.transaction(reset=True) as tx:
        for feed, df in flagged_dfs.items():
            remaining_df = df.filter("NOT named").drop("named")
            tx.replace(
                feed.name,
                clear_references(
                    remaining_df, _get_foreign_keys(feed, SET_NULL), deleted_dfs
                ),
            )
        written_dfs = {feed: tx.narrow(feed.name, feed.columns) for feed in flagged_dfs}
    nullified_df = union_all(
        _format_report_rows(feed, df, "inline(cleared)")
        for feed, df in written_dfs.items()
    )
    return nullified_df.withColumnRenamed("value", "old_value")


def restrict(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the requested products and treatments, blocking any that are still referenced."""
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "delete_restrict")
    targets = {"product": (PRODUCTS, ()), "treatment": (LOOKUPS, ("treatment",))}
    restrict_fks = [fk for fk in FEED_FOREIGN_KEYS if fk.on_delete is RESTRICT]
    outcome_dfs = []
    for target, (feed, kinds) in targets.items():
        foreign_keys = [fk for fk in restrict_fks if fk.parent == feed.name]
        requested_df = _flag_delete_targets(feeds, feed, kinds).filter("named")
        child_dfs = {
            fk.child: _get_referencing_rows(feeds, fk, requested_df)
            for fk in foreign_keys
        }
        requested_df = with_referrer_count(requested_df, foreign_keys, child_dfs)
        outcome_expr = "IF(referring_rows = 0, 'deleted', 'blocked') AS outcome"
        target_exprs = (f"'{target}' AS target", f"{feed.key} AS target_id")
        outcome_dfs.append(
            requested_df.selectExpr(*target_exprs, "referring_rows", outcome_expr)
        )
    with store.transaction(reset=True) as tx:
        tx.replace("verdicts", union_all(outcome_dfs))
        for target, (feed, _) in targets.items():
            deleted_df = tx["verdicts"].filter(
                f"target = '{target}' AND outcome = 'deleted'"
            )
            join_condition = F.col(feed.key) == F.col("target_id")
            tx.replace(
                feed.name,
                feeds.read(feed).join(deleted_df, join_condition, "left_anti"),
            )
    return store["verdicts"]


def _flag_delete_targets(feeds: Feeds, feed: Feed, kinds: tuple[str, ...]) -> DataFrame:
    """Read the feed and flag delete targets in ``named``. Empty ``kinds`` matches any kind."""
    ids_df = feeds.requests(DELETE_REQUESTS[feed]).select(feed.key).distinct()
    df = flag_id_exists(feeds.read(feed), feed.key, ids_df, "named")
    return (
        df.withColumn("named", F.col("named") & F.col("kind").isin(*kinds))
        if kinds
        else df
    )


def _get_referencing_rows(
    feeds: Feeds, fk: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return rows that reference ``parent_df``, filtering before the deduplication shuffle."""
    child_feed = FEEDS[fk.child]
    ids_df = parent_df.selectExpr(f"{fk.parent_key} AS {fk.column}")
    df = skew_join(feeds.as_sent(child_feed), ids_df, fk.column, "left_semi")
    return df.select(child_feed.key, fk.column).distinct() if child_feed.resent else df


def _get_foreign_keys(feed: Feed, action: OnDelete) -> list[ForeignKey]:
    return [
        fk
        for fk in FEED_FOREIGN_KEYS
        if fk.child == feed.name and fk.on_delete is action
    ]


def _format_report_rows(feed: Feed, df: DataFrame, detail_expr: str) -> DataFrame:
    return df.selectExpr(
        f"'{feed.name}' AS table_name", f"{feed.key} AS row_id", detail_expr
    )
