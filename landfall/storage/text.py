"""Tab-separated text sinks: a plain, human-readable format and a quoted, machine-readable format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.text import CELL_SEPARATOR, format_header, format_row
from landfall.session import create_small_dataframe
from landfall.storage import files

_QUOTED_CSV_OPTIONS = {
    "sep": CELL_SEPARATOR,
    "lineSep": "\n",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # The default is NUL, which causes NUL characters next to a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_delimited_lines(rows: DataFrame) -> DataFrame:
    """Format a DataFrame as ``(is_header, line)``: the header, then one line per row with nulls as empty fields."""
    header_df = create_small_dataframe(
        rows.sparkSession,
        [(True, format_header(rows.schema))],
        "is_header boolean, line string",
    )
    return header_df.union(rows.select(F.lit(False), format_row(rows.schema)))


def write_plain_text(rows: DataFrame, location: str) -> DataFrame:
    """Write the output of :func:`to_delimited_lines` to a new directory as UTF-8 and return it.

    The header is in the first file, so concatenating the files in name order gives the full table. Values
    are not escaped: use :func:`write_quoted_text` for data that needs to be read back.
    """
    files.require_absent(rows.sparkSession, location)
    lines_df = to_delimited_lines(rows)
    lines_df.select("line").write.text(location)
    return lines_df


def write_quoted_text(rows: DataFrame, location: str) -> None:
    """Write a flat DataFrame to a new directory, with every field quoted and a header in each file."""
    files.require_absent(rows.sparkSession, location)
    rows.write.options(**_QUOTED_CSV_OPTIONS, quoteAll=True).csv(location)


def read_quoted_text(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_quoted_text`, with one task per file.

    Empty strings are read as null; all other values round-trip unchanged. A header or row that doesn't
    match the schema raises an error.
    """
    reader = spark.read.options(
        **_QUOTED_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.schema(schema).csv(location)
