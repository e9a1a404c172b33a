import random
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.operators.changes import apply_deltas
from tallyhouse.schema import Layout
from tallyhouse.sources import store as store_module
from tallyhouse.sources.landing import ENVELOPE_SCHEMA, land_payloads
from tallyhouse.sources.store import Store
from tests.support import assert_rows, create_df

PAIRS_SCHEMA = "id bigint, value string"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


def test_failed_transaction_commits_no_tables(spark, store):
    with store.transaction() as tx:
        tx.replace("first", create_df(spark, PAIRS_SCHEMA, [(1, "old")]))
    with pytest.raises(PySparkException), store.transaction() as tx:
        tx.replace("first", create_df(spark, PAIRS_SCHEMA, [(1, "new")]))
        tx.replace(
            "second",
            spark.range(1).select(F.raise_error("stop").cast("int").alias("id")),
        )
    reopened_store = Store(spark, store.root)
    assert "second" not in reopened_store
    assert_rows(reopened_store["first"], [(1, "old")])


def test_earlier_versions_remain_readable_after_reset(spark, store):
    for name in ("first", "second"):
        with store.transaction(reset=True) as tx:
            tx.replace(name, create_df(spark, PAIRS_SCHEMA, [(1, name)]))
    assert "first" not in store
    assert_rows(Store(spark, store.root, version=1)["first"], [(1, "first")])


def test_stale_writer_fails_on_commit_conflict(spark, store):
    with Store(spark, store.root).transaction() as tx:
        tx.replace("rows", create_df(spark, PAIRS_SCHEMA, [(1, "quick")]))
    with pytest.raises(FileExistsError), store.transaction() as tx:
        tx.replace("rows", create_df(spark, PAIRS_SCHEMA, [(1, "slow")]))
    assert_rows(Store(spark, store.root)["rows"], [(1, "quick")])


@pytest.mark.parametrize(
    "layout", [None, Layout(split_by="value")], ids=["plain", "laid out"]
)
def test_appends_and_merges_are_preserved_across_compactions(
    spark, store, monkeypatch, layout
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    rng, expected = random.Random(4), [
        (None, "start"),
        *((n, "start") for n in range(8)),
    ]
    with store.transaction() as tx:
        tx.replace("rows", create_df(spark, PAIRS_SCHEMA, expected), layout)
    for step in range(7):
        new_rows = [(n, f"step {step}") for n in rng.choices(range(12), k=3)]
        deleted_rows = [(n, None) for n in (None, *rng.choices(range(12), k=2))]
        with store.transaction() as tx:
            if step % 3 == 1:
                tx.append("rows", create_df(spark, PAIRS_SCHEMA, new_rows))
            else:
                affected_df = create_df(spark, PAIRS_SCHEMA, new_rows + deleted_rows)
                tx.merge(
                    "rows",
                    create_df(spark, PAIRS_SCHEMA, new_rows),
                    ["id"],
                    affected_df,
                )
                affected_keys = {key for key, _ in new_rows + deleted_rows} - {None}
                expected = [row for row in expected if row[0] not in affected_keys]
        expected += new_rows
        assert_rows(Store(spark, store.root)["rows"], expected)
        assert len(store.tables["rows"].patches) <= 3


def test_merge_into_stored_table_writes_only_changed_rows(spark, tmp_path):
    initial_tables = {"rows": spark.range(1000).selectExpr("id", "'start' AS value")}
    store = Store(spark, str(tmp_path), initial_tables)
    for key in (1, 2):
        with store.transaction() as tx:
            tx.merge("rows", create_df(spark, PAIRS_SCHEMA, [(key, "changed")]), ["id"])
    assert_rows(
        store.scan(PAIRS_SCHEMA, store.tables["rows"].patches[-1]), [(2, "changed")]
    )
    assert_rows(
        store["rows"].groupBy("value").count(), [("start", 998), ("changed", 2)]
    )


def test_split_allows_an_empty_output_table(spark, store):
    with store.transaction() as tx:
        tx.split(
            "kept",
            create_df(spark, PAIRS_SCHEMA, [(1, None)]),
            ["id"],
            "aside",
            F.col("value") == "x",
        )
    assert_rows(store["kept"], [(1,)])
    assert_rows(store["aside"], [])


def test_free_text_partition_values_round_trip_and_support_pruning(spark, store):
    values = [None, "", " ", "a", "A", "a ", "007", "none", "é/..=%", "😀" * 400]
    with store.transaction() as tx:
        tx.replace(
            "rows",
            create_df(spark, PAIRS_SCHEMA, enumerate(values)),
            Layout("value", free_text=True),
        )
    assert_rows(store["rows"], enumerate(values))
    for row in enumerate(values):
        assert_rows(store.only("rows", row[1]), [row])
    # Corrupt the other partitions so the read succeeds only if it never opens their files.
    for file in Path(store.root).rglob("*.parquet"):
        if not file.parent.name.startswith("folder=007"):
            file.write_text("damaged")
    assert_rows(store.only("rows", "007"), [(6, "007")])


def test_landed_payloads_round_trip_unchanged(spark, tmp_path):
    payloads = [None, "", " ", "two\nlines\r\n", '"\\', "\x00😀"]
    rows = [
        (n, datetime(2025, 3, 9, 2, 30, 0, 123456), payload)
        for n, payload in enumerate(payloads)
    ]
    assert_rows(
        land_payloads(create_df(spark, ENVELOPE_SCHEMA, rows), str(tmp_path)), rows
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_adjust_writes_full_table_first_then_only_changed_rows(spark, tmp_path):
    def increment_counters(table, events, whole):
        return apply_deltas(table, events, "id", whole, value=F.lit(1))

    ddl = "id bigint, value int"
    counters_df = create_df(spark, ddl, [(1, 10), (2, 20), (3, None)])
    store = Store(spark, str(tmp_path), {"rows": counters_df})
    for ids in ([1, 1, 3, 9, None], [2]):
        with store.transaction() as tx:
            tx.adjust(
                "rows",
                "id",
                increment_counters,
                create_df(spark, "id bigint", zip(ids)),
            )
    assert_rows(Store(spark, str(tmp_path))["rows"], [(1, 12), (2, 21), (3, None)])
    assert_rows(store.scan(ddl, *store.tables["rows"].patches), [(2, 21)])
