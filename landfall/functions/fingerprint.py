"""Row hashes and order-independent table fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from landfall.functions.columns import quote_identifier


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of the row's values, their positions and its nulls, at any nesting depth."""
    inputs = [
        col
        for field in schema
        for col in _hash_inputs(F.col(quote_identifier(field.name)), field.dataType)
    ]
    return F.xxhash64(*inputs)


def fingerprint(hash_col: str) -> Column:
    """Aggregate :func:`row_hash` values into their exact sum as a string, or null if there are none.

    The sum identifies a multiset of rows, with a collision probability of about 2**-64. It never
    wraps around, so duplicate rows can't cancel out as they do with XOR.
    """
    # Summing 16-bit chunks is twice as fast as summing decimals, and safe for up to 2**47 rows.
    partial_sums = (
        f"sum(shiftright({quote_identifier(hash_col)}, {shift}) & 65535) * {2**shift}BD"
        for shift in range(0, 64, 16)
    )
    return F.expr(f"string({' + '.join(partial_sums)})")


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Build hash inputs that encode nulls and array boundaries, which Spark's hash functions ignore."""
    if isinstance(data_type, StructType):
        inputs = [
            col
            for field in data_type
            for col in _hash_inputs(value[field.name], field.dataType)
        ]
    elif isinstance(data_type, ArrayType):
        inputs = [F.size(value), _element_hashes(value, data_type.elementType)]
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        inputs = [
            F.size(value),
            F.sort_array(_element_hashes(F.map_entries(value), entry_type)),
        ]
    elif isinstance(data_type, VariantType):
        inputs = [F.to_json(value)]
    else:
        inputs = [value]
    return [F.isnull(value), *inputs]


def _element_hashes(elements: Column, element_type: DataType) -> Column:
    return F.transform(
        elements, lambda element: F.xxhash64(*_hash_inputs(element, element_type))
    )
