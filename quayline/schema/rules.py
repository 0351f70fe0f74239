"""Declarative integrity rules and table definitions.

Parquet does not enforce constraints, so loads and checks evaluate these rules explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.columns import quoted

REQUIRED = "required"
BOUNDS = "bounds"
ALLOWED = "allowed"
DATE_ORDER = "date_order"
REFERENCE = "reference"
UNIQUE = "unique"

AUDIT_COLUMNS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}


@dataclass(frozen=True)
class Rule:
    """A SQL condition that valid rows satisfy, and the column to report violations against.

    ``compared_with`` is the second column of a rule that compares two columns.
    """

    kind: str
    column: str
    condition: str
    compared_with: str | None = None

    @property
    def name(self) -> str:
        """The label attached to violating rows, such as ``bounds:price``."""
        return f"{self.kind}:{self.column}"

    def is_broken(self) -> Column:
        """Return a predicate for violating rows. As in a CHECK constraint, a null result passes."""
        return F.expr(f"({self.condition}) IS FALSE")


def required(*columns: str) -> list[Rule]:
    """Build a NOT NULL rule for each column. Blank strings pass."""
    return [
        Rule(REQUIRED, column, f"{quoted(column)} IS NOT NULL") for column in columns
    ]


def not_negative(*columns: str) -> list[Rule]:
    """Build rules requiring each column to be at least 0."""
    return [Rule(BOUNDS, column, f"{quoted(column)} >= 0") for column in columns]


def positive(column: str) -> Rule:
    """Build a rule requiring the column to be greater than 0."""
    return Rule(BOUNDS, column, f"{quoted(column)} > 0")


def between(column: str, low: float, high: float) -> Rule:
    """Build a rule requiring the column to be between ``low`` and ``high``, inclusive."""
    return Rule(BOUNDS, column, f"{quoted(column)} BETWEEN {low} AND {high}")


def one_of(column: str, *values: str) -> Rule:
    """Build a rule restricting the column to ``values`` (case- and whitespace-sensitive)."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    in_list = ", ".join(f"'{value}'" for value in escaped)
    return Rule(ALLOWED, column, f"{quoted(column)} IN ({in_list})")


def not_before(column: str, start_column: str) -> Rule:
    """Build a rule requiring a date on or after ``start_column``, ignoring the time of day."""
    return Rule(
        DATE_ORDER,
        column,
        f"date({quoted(column)}) >= date({quoted(start_column)})",
        start_column,
    )


@dataclass(frozen=True)
class ForeignKey:
    """A column that references a parent table's key. Deletes cascade from parent to child.

    With ``drop_orphans``, a load counts and drops orphan rows instead of rejecting them.
    Use it for inputs that are known to include rows intended for another system.
    """

    column: str
    parent: str
    parent_key: str
    drop_orphans: bool = False

    @property
    def flag(self) -> str:
        """The name of the temporary column that indicates whether the parent row exists."""
        return f"_known_{self.column}"

    @property
    def rule(self) -> Rule:
        """The referential integrity rule: non-null values must have a parent, per ``flag``."""
        return Rule(
            REFERENCE,
            self.column,
            f"{quoted(self.column)} IS NULL OR {quoted(self.flag)}",
        )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, primary key and integrity rules.

    ``defaults`` apply only to columns missing from the input; they never replace nulls.
    ``filtered_by`` lists the non-key columns that queries commonly filter on.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    filtered_by: tuple[str, ...] = ()

    @property
    def file_order(self) -> tuple[str, ...]:
        """The columns to sort files by, so that Parquet statistics enable data skipping."""
        return self.filtered_by or self.key

    @property
    def stored_columns(self) -> dict[str, str]:
        """The declared columns followed by the audit columns."""
        return {**self.columns, **AUDIT_COLUMNS}

    @property
    def date_columns(self) -> list[str]:
        """The names of the columns of type ``date``."""
        return [name for name, dtype in self.columns.items() if dtype == "date"]

    @property
    def parents(self) -> set[str]:
        """The names of the tables referenced by this table's foreign keys."""
        return {fk.parent for fk in self.foreign_keys}

    def rules_of(self, *kinds: str) -> list[Rule]:
        """Return the row-level rules of the given kinds."""
        return [rule for rule in self.rules if rule.kind in kinds]
