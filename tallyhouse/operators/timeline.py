"""Track row lifespans across inserts, updates and deletes that are interleaved in request order.

Requests are not executed one at a time. Inserts determine when each row's lifespan starts, and
deletes when it ends. A request outside that lifespan has the row's id replaced by
``MISSING_ROW_ID``, so the regular batch operators reject it as sequential execution would. Deletes
can then run last and cascade to any rows that earlier requests added.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.deletion import (
    deletes_of,
    resolve_cascade_deletes,
    find_delete_targets,
)
from tallyhouse.operators.joins import semi_join, skew_join, union_all
from tallyhouse.operators.windows import running_sum, with_running_aggregates
from tallyhouse.plans.lineage import materialize
from tallyhouse.schema import Schema, TableProvider

MISSING_ROW_ID = -(2**63)


class Timeline:
    """Tracks the pending ``deletes`` on a set of tables and the inserts interleaved with them."""

    def __init__(self, schema: Schema, tables: TableProvider, deletes: DataFrame):
        self._schema = schema
        self._tables = tables
        self.deletes = materialize(deletes)
        self._births: dict[str, DataFrame] = {}
        self._doomed: dict[str, DataFrame] | None = None

    def deletes_of(self, table_name: str) -> DataFrame:
        return deletes_of(self._schema[table_name], self.deletes)

    def born(self, table_name: str, inserts: DataFrame) -> None:
        """Record the ids that these requests inserted into the table, ignoring null ids."""
        table = self._schema[table_name]
        lifespans = inserts.selectExpr(
            table.key, "request_id AS born", "bigint(NULL) AS gone"
        )
        self._births[table_name], self._doomed = (
            lifespans.dropna(subset=table.key),
            None,
        )
        self.deletes = materialize(
            mask_ids_outside_lifespan(
                self.deletes, table.feed.key, self._births[table_name]
            )
        )

    def while_present(self, requests: DataFrame, *table_names: str) -> DataFrame:
        """Replace ids with ``MISSING_ROW_ID`` where the row is not yet inserted or already deleted."""
        for table_name in table_names:
            key = self._schema[table_name].key
            deletions = self._gone(table_name).selectExpr(
                key, "bigint(NULL) AS born", "turn AS gone"
            )
            requests = mask_ids_outside_lifespan(requests, key, deletions)
            if table_name in self._births:
                requests = mask_ids_outside_lifespan(
                    requests, key, self._births[table_name]
                )
        return materialize(requests)

    def spans(self, inserts: DataFrame, column: str, *parent_tables: str) -> DataFrame:
        """Return ``column``, ``born`` and ``gone`` for new rows that are deleted with any parent."""
        for table_name in parent_tables:
            deletions = self._gone(table_name).withColumnRenamed(
                "turn", f"_{table_name}"
            )
            inserts = skew_join(
                inserts, deletions, self._schema[table_name].key, "left"
            )
        deleted_at = F.least(
            *(f"_{table_name}" for table_name in parent_tables), F.lit(None)
        )
        return inserts.select(
            column, F.col("request_id").alias("born"), deleted_at.alias("gone")
        )

    def threatened(self, requests: DataFrame, table_name: str) -> DataFrame:
        """Return the requests that reference a row of this table targeted by a pending delete."""
        return semi_join(
            requests, self.deletes_of(table_name), [self._schema[table_name].key]
        )

    def held_by(
        self, table_name: str, inserts: DataFrame, parent_table: str
    ) -> "Timeline":
        """Return a timeline without the deletes that new rows block while their parent exists.

        The inserts may be validated as if no row of ``table_name`` were deleted, since that holds
        for each row up to its delete.
        """
        key = self._schema[table_name].key
        lifespans = self.spans(inserts, key, parent_table)
        deltas = lifespans.selectExpr(
            key, "stack(2, born, 1, gone, -1) AS (turn, step)"
        ).dropna()
        events = union_all([deltas, self.deletes_of(table_name)]).groupBy(key, "turn")
        events = materialize(events.agg(F.sum("step").alias("step")))
        reference_counts = with_running_aggregates(
            events, [key], "turn", holders=running_sum("step")
        )
        blocked = reference_counts.filter("step IS NULL AND holders > 0").selectExpr(
            "turn AS request_id"
        )
        remaining = self.deletes.join(blocked, "request_id", "left_anti")
        return Timeline(self._schema, self._tables, remaining)

    def _gone(self, table_name: str) -> DataFrame:
        if self._doomed is None:
            targets = find_delete_targets(self._schema, self._tables, self.deletes)
            self._doomed = resolve_cascade_deletes(self._schema, self._tables, targets)
        return self._doomed[table_name]


def mask_ids_outside_lifespan(
    requests: DataFrame, column: str, lifespans: DataFrame
) -> DataFrame:
    """Replace ids with ``MISSING_ROW_ID`` outside their ``lifespans``, given as (id, born, gone)."""
    joined = skew_join(
        requests, lifespans.toDF(column, "_born", "_gone"), column, "left"
    )
    is_outside_lifespan = F.expr("request_id < _born OR request_id > _gone")
    masked_id = F.when(is_outside_lifespan, MISSING_ROW_ID).otherwise(F.col(column))
    return joined.withColumn(column, masked_id).select(requests.columns)


def iterate_to_fixed_point[Outcome](
    evaluate: Callable[[DataFrame], tuple[Outcome, DataFrame]],
    assumed_events: DataFrame,
) -> Outcome:
    """Compute the outcome of requests that depend on events caused by earlier ones in the batch.

    ``evaluate`` takes the assumed events and returns the outcome and the resulting events. Each
    iteration corrects at least the earliest wrong event, and usually the first one finds none.
    """
    assumed_events = materialize(assumed_events)
    while True:
        outcome, events = evaluate(assumed_events)
        events = materialize(events)
        if (
            assumed_events.union(events)
            .groupBy(events.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return outcome
        assumed_events = events
