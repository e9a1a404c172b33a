"""Schema definitions for feeds, tables and their constraints.

Parquet does not enforce key, check or foreign key constraints, so they are declared here as plain
data. Loading, data quality checks and deletes all use the same definitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame


class TableProvider(Protocol):
    """A lookup from table name to DataFrame, such as a store, a transaction or a plain dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


class OnDelete(Enum):
    """The referential action applied to a child row when its parent row is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    RESTRICT = "restrict"


class GeneratedDefault(Enum):
    """A default value computed at insert time."""

    NOW = "now"


CASCADE, SET_NULL, RESTRICT = OnDelete
NOW = GeneratedDefault.NOW


@dataclass(frozen=True)
class Field:
    """A typed column and its constraints. Null satisfies every constraint except ``required``.

    ``source`` is the column's name in the feed, if different. A ``derived`` column is computed by
    jobs rather than read from the feed.
    """

    name: str
    type: str
    source: str | None = None
    derived: bool = False
    required: bool = False
    max_length: int | None = None
    above: int | None = None
    minimum: int | None = None
    maximum: int | Decimal | None = None
    choices: tuple[str, ...] = ()
    json: bool = False
    default: int | str | GeneratedDefault | None = None
    references: str | None = None
    on_delete: OnDelete = RESTRICT

    @property
    def feed_column(self) -> str:
        return self.source or self.name

    @property
    def is_bounded(self) -> bool:
        """Whether the column has a not-null, length or range constraint."""
        limits = (self.max_length, self.above, self.minimum, self.maximum)
        return self.required or any(limit is not None for limit in limits)


@dataclass(frozen=True)
class Layout:
    """A table's physical file layout, used for partition pruning and data skipping.

    ``split_by`` is the partition column, ``order_by`` sorts rows to make min/max file statistics
    selective, and ``bloom_filter`` speeds up point lookups on an unsorted column.
    ``free_text`` indicates that ``split_by`` values may be unsafe as directory names.
    """

    split_by: str | None = None
    order_by: tuple[str, ...] = ()
    bloom_filter: str | None = None
    free_text: bool = False


@dataclass(frozen=True)
class Relation:
    """A named set of typed columns. The first column is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


@dataclass(frozen=True)
class Feed(Relation):
    """A raw input table. A ``resent`` feed may contain exact duplicate rows."""

    resent: bool = False


@dataclass(frozen=True)
class Table(Relation):
    """A database table, loaded from the rows of ``feed`` that match ``kind``.

    ``unique`` lists the natural key columns. Text in the key is case- and accent-insensitive.
    """

    feed: Feed | None = None
    kind: str | None = None
    unique: tuple[str, ...] = ()
    layout: Layout | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint. Between feeds, it applies only to rows of the given kinds."""

    child: str
    column: str
    parent: str
    parent_key: str
    on_delete: OnDelete
    child_kind: str | None = None
    parent_kind: str | None = None


@dataclass(frozen=True)
class Schema:
    """The tables of a database in dependency order, parents before children."""

    name: str
    tables: tuple[Table, ...]

    def __getitem__(self, name: str) -> Table:
        return {table.name: table for table in self.tables}[name]

    def __contains__(self, name: str) -> bool:
        return any(table.name == name for table in self.tables)

    @property
    def links(self) -> list[ForeignKey]:
        """The foreign keys between the tables."""
        return [
            ForeignKey(child.name, field.name, parent.name, parent.key, field.on_delete)
            for child, field, parent in self._references()
        ]

    def links_with(self, action: OnDelete) -> list[ForeignKey]:
        return [fk for fk in self.links if fk.on_delete is action]

    @property
    def feed_links(self) -> list[ForeignKey]:
        """The foreign keys between the tables, mapped to their source feeds and columns."""
        return [
            ForeignKey(
                child.feed.name,
                field.feed_column,
                parent.feed.name,
                parent.feed.key,
                field.on_delete,
                child.kind,
                parent.kind,
            )
            for child, field, parent in self._references()
            if child.feed and parent.feed
        ]

    def _references(self) -> Iterator[tuple[Table, Field, Table]]:
        for table in self.tables:
            for field in table.fields:
                if field.references:
                    yield table, field, self[field.references]
