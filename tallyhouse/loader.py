"""Load a build's submitted rows, validating each table against its parents' accepted rows."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Executor, Future
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import validation
from tallyhouse.operators.changes import update_where
from tallyhouse.operators.joins import flag_parent_exists
from tallyhouse.operators.validation import accepted, is_rejected, refused
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.store import Transaction

if TYPE_CHECKING:
    from tallyhouse.database import Database


class TableLoader:
    """Loads tables asynchronously, each as soon as its parents are loaded. Submit parents first.

    ``loader[name]`` blocks until the table is loaded and returns its accepted rows. Rejected rows
    are written to ``refused_<name>``.
    """

    def __init__(self, database: Database, tx: Transaction, threads: Executor):
        self._database = database
        self._tx = tx
        self._threads = threads
        self._kept: dict[str, Future[DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._kept[name].result()

    def load(self, name: str) -> None:
        """Write a table's accepted and rejected rows in a single pass."""
        self._kept[name] = self._threads.submit(self._load, name)

    def hold(self, name: str) -> None:
        """Validate a table, leaving the accepted rows for the build to transform and write."""
        self._kept[name] = self._threads.submit(self._hold, name)

    def load_list(self, name: str, firm: Sequence[str] = ()) -> None:
        """Load a lookup table, such as departments, without rejecting rows that are referenced.

        An invalid department name should not cause all of its employees to be rejected. Such a row
        is accepted and recorded in ``flagged_<name>``, unless it fails validation on a column in
        ``firm``. If it references a missing parent, that foreign key is set to null.
        """
        self._kept[name] = self._threads.submit(self._load_list, name, firm)

    def wait(self) -> None:
        for future in self._kept.values():
            future.result()

    def _load(self, name: str) -> DataFrame:
        validated_df = self._database.check(name, self._database.submitted(name), self)
        columns = self._database.schema[name].columns
        if name not in self._tx.layouts:
            self._tx.split(
                name, validated_df, columns, f"refused_{name}", is_rejected()
            )
            return self._tx[name]
        accepted_df = self._set_refused_aside(name, validated_df).select(columns)
        self._tx.replace(name, accepted_df)
        return accepted_df

    def _hold(self, name: str) -> DataFrame:
        return self._set_refused_aside(
            name, self._database.check(name, self._sent(name), self)
        )

    def _set_refused_aside(self, name: str, validated_df: DataFrame) -> DataFrame:
        validated_df = materialize(validated_df)
        self._tx.replace(f"refused_{name}", refused(validated_df))
        return accepted(validated_df)

    def _load_list(self, name: str, firm: Sequence[str]) -> DataFrame:
        table = self._database.schema[name]
        source_df = self._sent(name)
        foreign_keys = [fk for fk in self._database.schema.links if fk.parent == name]
        self_ref_columns = [fk.column for fk in foreign_keys if fk.child == name]

        validated_df = validation.check_values(source_df, table.fields)
        if table.unique:
            validated_df = validation.check_unique(
                validated_df, table.key, table.unique
            )
        for column in self_ref_columns:
            validated_df = flag_parent_exists(
                validated_df, column, source_df, f"_has_{column}", key=table.key
            )
            is_orphan = f"{column} IS NOT NULL AND NOT _has_{column}"
            validated_df = validation.reject_where(
                validated_df, is_orphan, f"{column}: unknown"
            )
        references = [self._sent(fk.child).select(fk.column) for fk in foreign_keys]
        validated_df = validation.accept_referenced_rows(
            validated_df, table.key, references
        )
        if firm:
            validated_df = validation.check_values(
                validated_df, [table.field(column) for column in firm]
            )
        validated_df = materialize(validated_df)

        accepted_df = accepted(validated_df)
        flags = [f"_has_{column}" for column in self_ref_columns]
        self._tx.replace(
            f"refused_{name}", refused(validated_df).drop("warning", *flags)
        )
        self._tx.replace(
            f"flagged_{name}", accepted_df.filter("warning IS NOT NULL").drop(*flags)
        )
        for column, flag in zip(self_ref_columns, flags):
            accepted_df = update_where(accepted_df, ~F.col(flag), {column: F.lit(None)})
        accepted_df = accepted_df.select(table.columns)
        self._tx.replace(name, accepted_df)
        return accepted_df

    def _sent(self, name: str) -> DataFrame:
        return self._database.feeds.rows_for(self._database.schema[name])
