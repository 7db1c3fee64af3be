"""Null-safe comparisons and other column helpers shared by most plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    equal_null,
    explode,
    expr,
    lit,
    nullif,
    sha2,
    substring,
    to_json,
    when,
)

ColumnOrName = Column | str


def as_list(columns: ColumnOrName | Iterable[ColumnOrName]) -> list:
    return [columns] if isinstance(columns, (str, Column)) else list(columns)


def to_column(value: Column | str) -> Column:
    """Convert a SQL expression string to a Column, or return an existing Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test null-safe inequality, equivalent to SQL `IS DISTINCT FROM`. The result is never null."""
    return ~equal_null(left, right)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def differs_nonblank(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Like `differs`, but treat null and the empty string as equal."""
    return differs(null_if_empty(left), null_if_empty(right))


def first_matching_label(conditions: Mapping[str, Column | str]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    return coalesce(
        *[when(to_column(condition), label) for label, condition in conditions.items()]
    )


def all_matching_labels(conditions: Mapping[str, Column | str]) -> Column:
    """Return the labels of all matching conditions, in the order given."""
    labels = [
        when(to_column(condition), label) for label, condition in conditions.items()
    ]
    return array_compact(array(*labels))


def optimizer_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters do not recompute it.

    The optimizer inlines a projected expression into every predicate it pushes down, but it never
    pushes a predicate through the generator that produces its input.
    """
    return explode(array(value))


def deterministic_id(namespace: str, *key_columns: ColumnOrName) -> Column:
    """Hash a business key into a 128-bit ID that is stable across task retries and reruns."""
    return substring(sha2(to_json(array(lit(namespace), *key_columns)), 256), 1, 32)
