"""Helpers for naming and selecting columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str
# Maps column names to SQL data types.
ColumnTypes = Mapping[str, str]


def to_ddl(column_types: ColumnTypes) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def as_column(column: ColumnLike) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def null_if_key_missing(key: str, columns: Mapping[str, Column]) -> dict[str, Column]:
    """Set the columns to null where `key` is null, so that those rows are not treated as a single entity."""
    return {
        name: F.when(F.col(key).isNotNull(), column) for name, column in columns.items()
    }


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as an array sorted in ascending order."""
    return F.array_compact(
        F.array(*[F.when(conditions[name], name) for name in sorted(conditions)])
    )


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Suffix duplicate names (case-insensitive) with _1, _2 and so on, avoiding collisions with existing names."""
    names = list(names)
    used_names = {name.lower() for name in names}
    unique_names: dict[str, str] = {}
    for name in names:
        if name.lower() in unique_names:
            candidates = (f"{name}_{suffix}" for suffix in range(1, len(names) + 1))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(name.lower())
        unique_names[name.lower()] = name
    return list(unique_names.values())
