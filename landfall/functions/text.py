"""Format values and rows for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from landfall.functions.columns import quote_identifier

CELL_SEPARATOR = "\t"

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def cell_text(field: StructField) -> Column:
    """Format any column as a string: null as empty, booleans as ``True`` or ``False``, and binary as hex."""
    value = F.col(quote_identifier(field.name))
    if isinstance(field.dataType, BooleanType):
        text = F.when(value, "True").when(~value, "False")
    elif isinstance(field.dataType, BinaryType):
        text = F.hex(value)
    else:
        text = value.cast("string")
    return F.ifnull(text, F.lit(""))


def format_header(schema: StructType) -> str:
    """Format the column names as a tab-separated header."""
    return CELL_SEPARATOR.join(schema.names)


def format_row(schema: StructType) -> Column:
    """Format a row as tab-separated values. Nulls become empty fields, and nothing is escaped."""
    return F.concat_ws(CELL_SEPARATOR, *map(cell_text, schema))


def format_json(value: Column) -> Column:
    """Serialize a struct, array or map as JSON, preserving null fields and microsecond timestamp precision."""
    return F.to_json(value, _LOSSLESS_JSON_OPTIONS)
