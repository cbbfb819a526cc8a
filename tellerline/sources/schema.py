"""Column and constraint definitions shared by validation, loading and editing."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Sentinel for a column that defaults to the run time of the job inserting the row.
RUN_TIME = object()

# The column that marks a key as deleted in a set of changed rows.
TOMBSTONE_COLUMN = "removed"


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    ``max_bytes`` counts UTF-8 bytes. ``parent`` names the table that a foreign key references.
    ``whole_seconds`` marks a timestamp with second precision. A ``secret`` is hashed on read.
    """

    name: str
    type: str
    required: bool = False
    max_bytes: int | None = None
    unique: bool = False
    parent: str | None = None
    default: object = None
    whole_seconds: bool = False
    secret: bool = False


@dataclass(frozen=True)
class Table:
    """The schema of a table or feed. The first ``key_length`` fields are its primary key.

    A table that ``starts_empty`` needs no export. For a feed, ``outcomes`` is its outcome table.
    """

    name: str
    fields: tuple[Field, ...]
    key_length: int = 1
    starts_empty: bool = False
    outcomes: Table | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key_fields(self) -> tuple[Field, ...]:
        return self.fields[: self.key_length]

    @property
    def value_fields(self) -> tuple[Field, ...]:
        return self.fields[self.key_length :]

    @property
    def key_columns(self) -> list[str]:
        return self.columns[: self.key_length]

    @property
    def value_columns(self) -> list[str]:
        return self.columns[self.key_length :]

    @property
    def key(self) -> str:
        """The name of the primary key column. Raises ``ValueError`` for a composite key."""
        if self.key_length != 1:
            raise ValueError(f"{self.name} has a composite key")
        return self.fields[0].name

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def secrets(self) -> list[str]:
        return [field.name for field in self.fields if field.secret]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def only(self, *columns: str) -> Table:
        """Return a copy with only the primary key and the given columns, keeping constraints."""
        selected = {*self.key_columns, *columns}
        if unknown := selected.difference(self.columns):
            raise ValueError(f"{self.name} has no column {', '.join(sorted(unknown))}")
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in selected)
        )

    def with_type(self, column: str, new_type: str) -> Table:
        """Return a copy with the type of ``column`` changed to ``new_type``."""
        fields = [
            replace(f, type=new_type) if f.name == column else f for f in self.fields
        ]
        return replace(self, fields=tuple(fields))
