"""Buffer Python records in columnar form until their common type is known.

Arrow arrays are much cheaper to store and convert than the equivalent Python objects. However, a record in
another task may still widen a field to string, so an array is used only when it preserves the string
representation: 3 vs. 3.0, 1.5 vs. 1.50, and each nested record's fields and field order.
All other columns remain lists of the original values.
"""

from __future__ import annotations

import datetime
import sys
from contextlib import suppress
from decimal import Decimal
from itertools import chain
from types import NoneType

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from landfall.sources.record_types import Columns, Shape

# Each column stores an entry for every record, so sparse records are smaller in row form.
MIN_FILL_RATIO = 1 / 2

_ARROW_TYPES = {
    bool: pa.bool_(),
    int: pa.int64(),
    float: pa.float64(),
    str: pa.string(),
    bytes: pa.binary(),
    datetime.date: pa.date32(),
}

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_columnar(records: list) -> tuple[Shape, Columns | list]:
    """Return the records' shape and columns, falling back to the original records if columnar form is unsuitable."""
    names = _column_names(records) if set(map(type, records)) == {dict} else []
    if not names:
        return Shape.of(records), records
    shape, columns = Shape({"record"}), {}
    for name in names:
        values = [record.get(name) for record in records]
        shape.fields[name] = Shape.of(values)
        columns[name] = _to_array_or_list(values)
    return shape, columns


def _column_names(records: list[dict]) -> list[str]:
    """Return the field names, or an empty list if any name isn't a string or the records are too sparse."""
    names = list(dict.fromkeys(chain.from_iterable(records)))
    is_dense = sum(map(len, records)) >= MIN_FILL_RATIO * len(names) * len(records)
    return names if is_dense and set(map(type, names)) == {str} else []


def _to_array_or_list(values: list) -> pa.Array | list:
    # Arrow raises on integers wider than 64 bits and strings with lone surrogates.
    with suppress(OverflowError, UnicodeEncodeError):
        if (array := _to_lossless_array(values)) is not None:
            return array
    return values


def _to_lossless_array(values: list) -> pa.Array | None:
    """Convert values of one built-in type to an Arrow array, with decimals as strings. Return None if lossy."""
    python_types = set(map(type, values)) - {NoneType}
    if len(python_types) != 1:
        return None if python_types else pa.nulls(len(values))
    (python_type,) = python_types
    if python_type in _ARROW_TYPES:
        return pa.array(values, _ARROW_TYPES[python_type])
    if python_type is Decimal:
        return pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
    if python_type is datetime.datetime and all(
        value is None or value.tzinfo is None for value in values
    ):
        return pa.array(values, pa.timestamp("us"))
    if python_type is dict:
        return _to_lossless_struct_array(values)
    return _to_lossless_list_array(values) if python_type is list else None


def _to_lossless_struct_array(values: list[dict | None]) -> pa.Array | None:
    records = [value or {} for value in values]
    names = _column_names(records)
    if not names or any(value is not None and list(value) != names for value in values):
        return None
    field_arrays = [
        _to_lossless_array([record.get(name) for record in records]) for name in names
    ]
    if any(array is None for array in field_arrays):
        return None
    return pa.StructArray.from_arrays(field_arrays, names, mask=_null_mask(values))


def _to_lossless_list_array(values: list[list | None]) -> pa.Array | None:
    lists = [value or () for value in values]
    elements = _to_lossless_array(list(chain.from_iterable(lists)))
    if elements is None:
        return None
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, lists)]), elements, mask=_null_mask(values)
    )


def _null_mask(values: list) -> pa.Array:
    return pa.array([value is None for value in values], pa.bool_())
