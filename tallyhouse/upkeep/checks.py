"""Data quality checks on the raw feeds, one rule type per check.

Unlike a build, a check applies no other rules first and reports every violation in a row, not
just the first. Each check writes valid rows under the feed's name and quarantines rejected rows,
with their violations, in ``refused_<feed>``. Redelivered rows are counted once.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import conditional_array
from tallyhouse.functions.formats import json_kind
from tallyhouse.functions.text import normalize_choice, is_one_of
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.references import with_dangling_references
from tallyhouse.operators.unique_keys import (
    deduplicate_by_key,
    find_duplicate_rows,
    with_key_holder_id,
)
from tallyhouse.operators.validation import (
    get_violated_constraint,
    is_rejected,
    reject_where,
    require_no_violations,
)
from tallyhouse.plans.lineage import scratch_scope
from tallyhouse.schema import Feed, Field, Table
from tallyhouse.shop.orders import has_invalid_payment_method, normalize_payment_methods
from tallyhouse.shop.tables import PAYMENTS
from tallyhouse.sources.feeds import FEEDS, PEOPLE, PRODUCTS, SHOP_ORDERS, Feeds
from tallyhouse.sources.store import Store, open_job_store
from tallyhouse.upkeep.databases import FEED_FOREIGN_KEYS, TABLES


def row_rules(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return every violation of a not-null, range or length constraint.

    With ``strict``, any violation raises ``BatchRejectedError`` and nothing is written.
    """
    feeds, checked_dfs = Feeds(spark, data_dir), {}
    for feed in FEEDS.values():
        violation_cases = [
            (
                rule.isNotNull(),
                F.struct(F.lit(name).alias("column_name"), rule.alias("rule")),
            )
            for name, rule in _get_constraint_violations(feed).items()
        ]
        if violation_cases:
            checked_dfs[feed] = feeds.read(feed).withColumn(
                "findings", conditional_array(violation_cases)
            )
    if strict:
        findings_df = union_all(
            _explode_findings(feed, df) for feed, df in checked_dfs.items()
        )
        require_no_violations(findings_df, "A value breaks a rule")
    return _publish_and_quarantine(
        open_job_store(spark, store_dir, "check_row_rules"), checked_dfs.items()
    )


def primary_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return duplicate primary keys and publish deduplicated copies of the checked feeds."""
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "check_primary_keys")
    redelivered_feeds = [feed for feed in FEEDS.values() if feed.resent]
    with store.transaction(reset=True) as tx:
        for feed in redelivered_feeds:
            deduplicated_df = (
                feeds.as_sent(feed)
                .groupBy(feed.columns)
                .agg(F.count("*").alias("copies"))
            )
            tx.replace(feed.name, deduplicated_df)
        count_dfs = {
            feed: tx.narrow(feed.name, feed.columns) for feed in redelivered_feeds
        }
    counts_df = union_all(
        df.select(*_source_columns(feed), "copies") for feed, df in count_dfs.items()
    )
    return counts_df.filter("copies > 1")


def unique_emails(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return people who share an email with a lower ID of the same kind, ignoring case and accents."""
    unique_email_kinds = [
        table.kind
        for table in TABLES
        if table.feed is PEOPLE and table.unique == ("email",)
    ]
    people_df = Feeds(spark, data_dir).read(PEOPLE)
    # Match kinds exactly. Kinds without a unique email constraint get a null scope and are exempt.
    scope = F.nullif(
        F.array_position(F.lit(unique_email_kinds), F.col("kind")), F.lit(0)
    )
    checked_df = with_key_holder_id(
        people_df.withColumn("scope", scope), PEOPLE.key, ["scope", "email"]
    )
    checked_df = checked_df.selectExpr(*PEOPLE.columns, "holder_id AS kept_person_id")
    store = open_job_store(spark, store_dir, "check_unique_emails")
    with store.transaction(reset=True) as tx:
        is_duplicate = F.col("kept_person_id").isNotNull()
        tx.split("people", checked_df, PEOPLE.columns, "refused_people", is_duplicate)
    return store["refused_people"].select(
        "person_id", "kind", "email", "kept_person_id"
    )


def unique_pairs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return junction table rows that duplicate the composite key of a row with a lower ID."""
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "check_unique_pairs")
    composite_keys = {
        table.feed: table.unique for table in TABLES if len(table.unique) == 2
    }
    with scratch_scope(), store.transaction(reset=True) as tx:
        for feed, key_columns in composite_keys.items():
            tx.replace(
                feed.name,
                deduplicate_by_key(feeds.as_sent(feed), feed.key, key_columns),
            )
        for feed, key_columns in composite_keys.items():
            deduplicated_df = tx.narrow(feed.name, feed.columns)
            duplicates_df = find_duplicate_rows(
                feeds.as_sent(feed), deduplicated_df, feed.key, key_columns
            )
            tx.replace(f"refused_{feed.name}", duplicates_df)
    rejected_dfs = (
        store[f"refused_{feed.name}"].select(*_source_columns(feed), "holder_id")
        for feed in composite_keys
    )
    return union_all(rejected_dfs).withColumnRenamed("holder_id", "kept_row_id")


def foreign_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every non-null foreign key whose parent row is missing or of the wrong kind."""
    checked_feeds = _with_dangling_findings(Feeds(spark, data_dir))
    findings_df = _publish_and_quarantine(
        open_job_store(spark, store_dir, "check_foreign_keys"), checked_feeds
    )
    return findings_df.withColumnRenamed("value", "missing_id")


def enums(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each raw status, gender and payment method with its count and canonical value.

    Valid rows are published with their enum values normalized to the declared spellings.
    """
    feeds = Feeds(spark, data_dir)
    checked_dfs = {}
    count_dfs = []
    for table, field in _get_feed_backed_fields():
        if not field.choices:
            continue
        df = feeds.read(table.feed)
        value = F.when(_belongs_to_table(table), F.col(field.name))
        count_dfs.append(_count_spellings(table.feed, field, df.select(value)))
        invalid_conditions = {field.name: ~is_one_of(value, *field.choices)}
        normalized_columns = {
            field.name: F.coalesce(normalize_choice(value, field.choices), field.name)
        }
        if table.feed is SHOP_ORDERS:
            methods_df = df.select(F.explode("payments.payment_method"))
            count_dfs.append(
                _count_spellings(
                    SHOP_ORDERS, PAYMENTS.field("payment_method"), methods_df
                )
            )
            invalid_conditions["payment_method"] = has_invalid_payment_method()
            normalized_columns["payments"] = normalize_payment_methods()
        findings = conditional_array(
            (is_invalid, _invalid_enum_finding(name))
            for name, is_invalid in invalid_conditions.items()
        )
        checked_dfs[table.feed] = df.withColumns(
            {"findings": findings, **normalized_columns}
        )
    _publish_and_quarantine(
        open_job_store(spark, store_dir, "check_enums"), checked_dfs.items()
    )
    return union_all(count_dfs)


def product_json(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return whether each product's attributes are null or valid JSON, along with the JSON type."""
    store = open_job_store(spark, store_dir, "check_product_json")
    products_df = Feeds(spark, data_dir).read(PRODUCTS)
    products_df = products_df.withColumn("json_kind", json_kind(F.col("attributes")))
    checked_df = reject_where(
        products_df, "attributes IS NOT NULL AND json_kind IS NULL", "malformed"
    )
    with store.transaction(reset=True) as tx:
        tx.split(
            "products",
            checked_df,
            products_df.columns,
            "refused_products",
            is_rejected(),
        )
    return union_all(
        store[name].select(
            "product_id", F.lit(name == "products").alias("accepted"), "json_kind"
        )
        for name in ("products", "refused_products")
    )


def _with_dangling_findings(feeds: Feeds) -> Iterator[tuple[Feed, DataFrame]]:
    parent_dfs = {
        name: feeds.read(FEEDS[name])
        for name in {fk.parent for fk in FEED_FOREIGN_KEYS}
    }
    for feed in FEEDS.values():
        if feed_fks := [fk for fk in FEED_FOREIGN_KEYS if fk.child == feed.name]:
            df = with_dangling_references(feeds.read(feed), feed_fks, parent_dfs)
            yield feed, df.withColumnRenamed("dangling", "findings")


def _publish_and_quarantine(
    store: Store, checked_feeds: Iterable[tuple[Feed, DataFrame]]
) -> DataFrame:
    """Publish each feed's valid rows, quarantine those with ``findings``, and return the findings.

    Writing one feed overlaps with planning the next.
    """
    quarantine_tables = {}
    with store.transaction(reset=True) as tx:
        for feed, df in checked_feeds:
            quarantine_tables[feed] = f"refused_{feed.name}"
            tx.split(
                feed.name,
                df,
                feed.columns,
                quarantine_tables[feed],
                F.size("findings") > 0,
            )
        return union_all(
            _explode_findings(feed, tx[name])
            for feed, name in quarantine_tables.items()
        )


def _explode_findings(feed: Feed, df: DataFrame) -> DataFrame:
    return df.select(*_source_columns(feed), F.inline("findings"))


def _source_columns(feed: Feed) -> tuple[Column, Column]:
    return F.lit(feed.name).alias("table_name"), F.col(feed.key).alias("row_id")


def _invalid_enum_finding(column: str) -> Column:
    return F.expr(f"struct('{column}' AS column_name, 'unlisted' AS rule)")


def _get_feed_backed_fields() -> list[tuple[Table, Field]]:
    feed_backed_tables = [table for table in TABLES if table.feed]
    return [
        (table, field)
        for table in feed_backed_tables
        for field in table.fields
        if not field.derived
    ]


def _get_constraint_violations(feed: Feed) -> dict[str, Column]:
    """Map each constrained column to the rule it violates, based on the row's target table."""
    constrained_fields = [field for field in feed.fields if field.is_bounded]
    violations = {
        field.name: get_violated_constraint(field, field.name)
        for field in constrained_fields
    }
    for table, field in _get_feed_backed_fields():
        if table.feed is feed and field.is_bounded:
            name = field.feed_column
            table_violation = F.when(
                _belongs_to_table(table), get_violated_constraint(field, name)
            )
            violations[name] = table_violation.otherwise(violations.get(name))
    return violations


def _belongs_to_table(table: Table) -> Column:
    return F.col("kind") == table.kind if table.kind else F.lit(True)


def _count_spellings(feed: Feed, field: Field, values_df: DataFrame) -> DataFrame:
    counts_df = values_df.toDF("raw_value").dropna().groupBy("raw_value").count()
    return counts_df.select(
        F.lit(feed.name).alias("table_name"),
        F.lit(field.name).alias("column_name"),
        "raw_value",
        normalize_choice("raw_value", field.choices).alias("declared_value"),
        F.col("count").alias("occurrences"),
    )
