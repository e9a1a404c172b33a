"""Tests for the query plan properties needed to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.clinic import jobs as clinic
from tallyhouse.hr import jobs as hr
from tallyhouse.library import jobs as library
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.windows import running_sum, with_running_aggregates
from tallyhouse.school import jobs as school
from tallyhouse.shop import jobs as shop
from tests.expected import job_name

ROW_COUNT = 120_000


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and lower the skew thresholds to match."""
    configure("spark.sql.shuffle.partitions", 24)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def get_max_task_share(df) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_max_task_share(skewed.join(counts_df, "key")) > 1 / 3
    assert get_max_task_share(skew_join(skewed, counts_df, "key")) < 0.1


def test_skew_join_splits_hot_key_when_grouped_by_join_key(spark, skewed, plan_of):
    weights_df = spark.range(ROW_COUNT).selectExpr("id AS key", "id AS weight")
    totals_df = skew_join(skewed, weights_df, "key").groupBy("key").sum("id", "weight")
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


def test_nested_skew_join_splits_hot_key(spark, skewed):
    keys_df = spark.range(ROW_COUNT).selectExpr("id AS key")
    assert (
        get_max_task_share(skew_join(skewed, skew_join(keys_df, keys_df, "key"), "key"))
        < 0.1
    )


@pytest.mark.parametrize("by", [[], ["key"]], ids=["whole table", "hot group"])
def test_running_sum_balances_partitions_for_skewed_input(skewed, by):
    totals_df = with_running_aggregates(
        skewed.repartition(24, "key"), by, "id", total=running_sum("id")
    )
    assert get_max_task_share(totals_df) < 0.2


@pytest.mark.parametrize(
    "report",
    [
        shop.customer_rank,
        shop.customers_without_orders,
        shop.payment_reconciliation,
        hr.project_staffing,
        hr.unassigned_employees,
        clinic.patients_without_appointments,
        clinic.running_revenue,
        library.book_recommendations,
        library.overdue_members,
        school.transcripts,
    ],
    ids=job_name,
)
def test_reports_avoid_python_udfs_and_cross_joins(
    spark, awkward, configure, plan_of, report
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(report(spark, awkward.path))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)


def test_null_aware_anti_join_does_not_force_broadcast(
    spark, awkward, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in plan_of(
        clinic.patients_without_appointments(spark, awkward.path)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward, plan_of):
    plan = plan_of(shop.customers_without_orders(spark, awkward.path))
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == [
        "customer_id:bigint",
        "person_id:bigint,kind:string,full_name:string",
    ]
    assert "EqualTo(kind,customer)" in plan
    assert "price" not in plan_of(shop.product_sales(spark, awkward.path))


def test_deduplication_prunes_unused_columns_and_is_skipped_when_redundant(
    spark, awkward, plan_of
):
    assert "due_date" not in plan_of(library.repeat_borrowers(spark, awkward.path))
    assert "Aggregate" not in plan_of(library.latest_loan(spark, awkward.path))


def test_sql_function_argument_is_pushed_down_to_scan(spark, awkward, plan_of):
    library.member_history(spark, awkward.path)
    assert "EqualTo(member_id,7)" in plan_of(
        spark.sql("SELECT * FROM library_member_history(7)")
    )


def test_monthly_revenue_is_sorted_without_range_partitioning(spark, supplied, plan_of):
    revenue_df = shop.monthly_revenue(spark, supplied("sf0.01").path)
    assert "rangepartitioning" not in plan_of(revenue_df)
    months = [row.month or "" for row in revenue_df.collect()]
    assert len(months) > 12 and months == sorted(months)


def test_top_n_limit_is_applied_before_shuffle(spark, awkward, plan_of):
    assert "TakeOrderedAndProject" in plan_of(shop.top_products(spark, awkward.path))
    assert "row_number(), 1, Partial" in plan_of(
        library.latest_loan(spark, awkward.path)
    )
