"""Lossless type inference for Python records, based on all of their values.

Integers are promoted to floats or decimals when no precision is lost. A field with any other mix of
types, or with only nulls, falls back to string. The same rules apply to nested records and lists.
"""

from __future__ import annotations

import datetime
import json
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from numbers import Integral
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Records in columnar form: one or more equal-length columns. Arrow arrays store decimals as strings.
Columns = dict[str, pa.Array | list]

MAX_DECIMAL_DIGITS = 38

# Order matters: bool is a subclass of int, and datetime is a subclass of date.
_KINDS = {
    "boolean": (bool, np.bool_),
    "integer": Integral,
    "float": (float, np.float32),
    "decimal": Decimal,
    "bytes": (bytes, bytearray),
    "time": datetime.datetime,
    "date": datetime.date,
    "duration": datetime.timedelta,
    "record": Mapping,
    "list": (list, tuple, np.ndarray),
    "text": object,
}
_PRIMITIVE_TYPES = {
    "boolean": pa.bool_(),
    "bytes": pa.binary(),
    "time": pa.timestamp("us"),
    "zoned time": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "duration": pa.duration("us"),
}

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Shape:
    """Type statistics for a record, field or list element. Shapes from different tasks can be merged."""

    kinds: set[str] = field(default_factory=set)
    fields: dict[str, Shape] = field(default_factory=dict)
    element: Shape | None = None
    integer_bits: int = 0
    whole_digits: int = 1
    scale: int = 0

    @classmethod
    def of(cls, values: Sequence[Any]) -> Shape:
        """Infer the shape of the given values."""
        shape = cls()
        for python_type in dict.fromkeys(map(type, values)):
            if python_type is not type(None):
                kind = next(
                    name
                    for name, types in _KINDS.items()
                    if issubclass(python_type, types)
                )
                shape.merge(
                    cls._of_kind(
                        kind, [value for value in values if type(value) is python_type]
                    )
                )
        return shape

    @classmethod
    def _of_kind(cls, kind: str, values: list) -> Shape:
        if kind == "record":
            names = dict.fromkeys(name for record in values for name in record)
            if not all(isinstance(name, str) for name in names):
                return cls({"text"})
            return cls(
                {kind},
                fields={
                    name: cls.of([record.get(name) for record in values])
                    for name in names
                },
            )
        if kind == "list":
            return cls(
                {kind},
                element=cls.of(
                    [element for elements in values for element in elements]
                ),
            )
        if kind == "integer":
            largest = max(int(max(values)), ~int(min(values)))
            return cls(
                {kind},
                integer_bits=largest.bit_length(),
                whole_digits=Decimal(largest + 1).adjusted() + 1,
            )
        if kind == "decimal":
            if not all(value.is_finite() for value in values):
                return cls({"text"})
            scale = -min(value.as_tuple().exponent for value in values)
            return cls(
                {kind},
                whole_digits=max(value.adjusted() for value in values) + 1,
                scale=scale,
            )
        if kind == "time":
            return cls(
                {
                    "time" if value.utcoffset() is None else "zoned time"
                    for value in values
                }
            )
        return cls({kind})

    def merge(self, other: Shape) -> Shape:
        """Merge ``other`` into this shape in place and return ``self``. New fields are appended."""
        self.kinds |= other.kinds
        for name, shape in other.fields.items():
            self.fields.setdefault(name, Shape()).merge(shape)
        if other.element:
            self.element = (self.element or Shape()).merge(other.element)
        self.integer_bits = max(self.integer_bits, other.integer_bits)
        self.whole_digits = max(self.whole_digits, other.whole_digits)
        self.scale = max(self.scale, other.scale)
        return self

    def data_type(self) -> pa.DataType:
        """Return the narrowest Arrow type that can represent every observed value."""
        kinds = self.kinds
        if kinds == {"integer"} and self.integer_bits < 64:
            return pa.int64()
        if (
            kinds - {"integer"} == {"float"}
            and self.integer_bits <= sys.float_info.mant_dig
        ):
            return pa.float64()
        if (
            kinds
            and kinds <= {"integer", "decimal"}
            and self.whole_digits + self.scale <= MAX_DECIMAL_DIGITS
        ):
            return pa.decimal128(self.whole_digits + self.scale, self.scale)
        if kinds == {"record"} and self.fields:
            return pa.struct(
                {name: shape.data_type() for name, shape in self.fields.items()}
            )
        if kinds == {"list"}:
            return pa.list_(self.element.data_type())
        return next(
            (
                data_type
                for kind, data_type in _PRIMITIVE_TYPES.items()
                if kinds == {kind}
            ),
            pa.string(),
        )

    def to_json(self) -> str:
        """Serialize the shape to JSON so a task can report it to the driver."""
        return json.dumps(
            self, default=lambda obj: sorted(obj) if isinstance(obj, set) else vars(obj)
        )

    @classmethod
    def from_json(cls, text: str) -> Shape:
        """Deserialize a shape produced by :meth:`to_json`."""

        def build_shape(attrs: dict) -> Shape:
            fields = {
                name: build_shape(child) for name, child in attrs["fields"].items()
            }
            element = attrs["element"] and build_shape(attrs["element"])
            return cls(
                **{
                    **attrs,
                    "kinds": set(attrs["kinds"]),
                    "fields": fields,
                    "element": element,
                }
            )

        return build_shape(json.loads(text))


def to_typed_array(
    values: Sequence[Any] | pa.Array | Columns, data_type: pa.DataType
) -> pa.Array:
    """Convert values to an Arrow array, given the :meth:`Shape.data_type` of a shape that covers them."""
    if isinstance(values, pa.Array):
        return _widen_array(values, data_type)
    if isinstance(values, dict):
        return _build_struct_array(values, data_type)
    if pa.types.is_string(data_type):
        return pa.array(map(_as_text, values), data_type, size=len(values))
    if not pa.types.is_nested(data_type):
        return pa.array(values, data_type)
    null_mask = pa.array([value is None for value in values], pa.bool_())
    if pa.types.is_struct(data_type):
        arrays = [
            to_typed_array(
                [(record or {}).get(child.name) for record in values], child.type
            )
            for child in data_type
        ]
        return pa.StructArray.from_arrays(
            arrays, fields=list(data_type), mask=null_mask
        )
    lists = [() if elements is None else elements for elements in values]
    elements = to_typed_array(
        [element for elements in lists for element in elements], data_type.value_type
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, lists)]), elements, mask=null_mask
    )


def _widen_array(values: pa.Array, data_type: pa.DataType) -> pa.Array:
    """Cast an array to a wider type. Only casts to string use Python, whose formatting differs from Arrow's."""
    if values.type == data_type:
        return values
    if pa.types.is_null(values.type):
        return pa.nulls(len(values), data_type)
    if pa.types.is_string(data_type):
        return to_typed_array(values.to_pylist(), data_type)
    if pa.types.is_struct(data_type):
        return _build_struct_array(
            dict(zip(values.type.names, values.flatten(), strict=True)),
            data_type,
            values.is_null(),
        )
    if pa.types.is_list(data_type):
        elements = _widen_array(values.values, data_type.value_type)
        return pa.ListArray.from_arrays(values.offsets, elements, mask=values.is_null())
    if pa.types.is_decimal(data_type):
        # Cast via string: Arrow only casts integers directly to decimals that fit the full 64-bit range.
        values = values.cast(pa.string())
    return values.cast(data_type)


def _build_struct_array(
    columns: Columns, data_type: pa.StructType, null_mask: pa.Array | None = None
) -> pa.Array:
    null_column = pa.nulls(len(next(iter(columns.values()))))
    arrays = [
        to_typed_array(columns.get(child.name, null_column), child.type)
        for child in data_type
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(data_type), mask=null_mask)


def _as_text(value: Any) -> str | None:
    """Convert a value to a string, JSON-encoding numbers, booleans, lists and records. Strings are unchanged."""
    if value is None or isinstance(value, str):
        return value
    serializable = (
        value if isinstance(value, int | float | list | tuple) else _json_default(value)
    )
    return (
        serializable
        if isinstance(serializable, str)
        else json.dumps(serializable, default=_json_default)
    )


def _json_default(value: Any) -> Any:
    """Convert an unsupported value to a JSON-serializable one. Bytes are hex-encoded."""
    if isinstance(value, Mapping):
        return dict(value)
    if isinstance(value, np.ndarray | np.generic):
        return value.tolist()
    return value.hex() if isinstance(value, bytes | bytearray) else str(value)
