"""Column name helpers and general-purpose expressions shared by the operators."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.errors import SchemaMismatchError

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote_identifier(name) for name in names]


def reserve_unique_name(name: str, used_names: set[str]) -> str:
    """Return ``name`` or its first unused numbered variant, and add it to the lowercase set ``used_names``."""
    candidates = (name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1))
    unique_name = next(
        candidate
        for candidate in candidates
        if candidate and candidate.lower() not in used_names
    )
    used_names.add(unique_name.lower())
    return unique_name


def resolve_name_collisions(
    names: Iterable[str], beside: Iterable[str] = ()
) -> list[str]:
    """Add numeric suffixes to names that collide with each other or with the existing columns in ``beside``."""
    used_names = {name.lower() for name in beside}
    return [reserve_unique_name(name, used_names) for name in names]


def select_with_positional_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` as ``c0``, ``c1``, etc. to avoid collisions with columns that an operator adds."""
    return df.select(quote_identifiers(columns)).toDF(
        *(f"c{index}" for index in range(len(columns)))
    )


def require_same_columns(expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaMismatchError`` if column names or types differ, ignoring order and nullability."""
    expected_fields, actual_fields = (
        sorted(field.simpleString() for field in schema)
        for schema in (expected, actual)
    )
    if expected_fields != actual_fields:
        raise SchemaMismatchError(
            f"the tables have different columns: {expected_fields} and {actual_fields}"
        )


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def any_null(names: Sequence[str]) -> Column:
    """Return true where any of the named columns is null."""
    return any_of(F.isnull(quote_identifier(name)) for name in names)


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.{name} <=> {right_alias}.{name}"
            for name in quote_identifiers(join_keys)
        )
    )


def count_rows() -> Column:
    """Return a ``count(*)`` aggregate expression."""
    return F.expr("count(*)")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the aggregate sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive integer. Exact over the full 64-bit range."""
    value, divisor = as_column(value), F.lit(divisor)
    return F.call_function("div", value, divisor) - (value % divisor < 0).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it.

    Aggregates an empty array with ``body`` as the finish function. Unlike ``transform``, this doesn't copy the result.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row. Use only as a top-level column in a ``select``.

    Spark inlines a regular column's expression into every filter that references the column. It
    doesn't inline generators, and this one yields exactly one row.
    """
    return F.explode(F.array(value))
