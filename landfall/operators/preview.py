"""Human-readable previews of a few rows from each table."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName
from landfall.functions.text import format_header, format_json, format_row
from landfall.session import map_concurrently, create_small_dataframe

PREVIEW_ROWS = 10

# Line templates for the printed report.
BANNER = "=== preview ==="
TITLE = "[{table_name}]"

TableReader = Callable[[str], DataFrame]


def first_rows(
    df: DataFrame, order_by: list[ColumnOrName], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a one-based ``row_no``.

    Each task keeps only its top rows, so there is no global sort and only ``limit`` rows are
    numbered.
    """
    row_no = F.row_number().over(Window.orderBy(order_by)).alias("row_no")
    return df.orderBy(order_by).limit(limit).select(row_no, "*")


def preview_lines(df: DataFrame, limit: int = PREVIEW_ROWS) -> list[str]:
    """Return up to ``limit`` arbitrary rows as tab-separated lines."""
    return _take_text(df, format_row(df.schema), limit)


def preview_tables(
    spark: SparkSession,
    read_table: TableReader,
    table_names: Iterable[str],
    limit: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return up to ``limit`` arbitrary rows per table as JSON objects, with tables numbered in name order."""
    table_names = sorted(set(table_names))
    previews = map_concurrently(
        spark,
        lambda name: _take_text(read_table(name), format_json(F.struct("*")), limit),
        table_names,
    )
    entries = [
        (table_no, name, row_no, row)
        for table_no, (name, preview) in enumerate(
            zip(table_names, previews, strict=True)
        )
        for row_no, row in enumerate(preview, start=1)
    ]
    return create_small_dataframe(
        spark, entries, "table_no int, table_name string, row_no int, row_json string"
    )


def preview_report(
    spark: SparkSession,
    read_table: TableReader,
    table_names: Iterable[str],
    limit: int = PREVIEW_ROWS,
) -> DataFrame:
    """Build a printable report: a banner, then a title, header, rows and blank line per table, in name order."""

    def build_section(name: str) -> list[tuple[str, str, str]]:
        df = read_table(name)
        return [
            (name, "title", TITLE.format(table_name=name)),
            (name, "header", format_header(df.schema)),
            *((name, "row", line) for line in preview_lines(df, limit)),
            (name, "blank", ""),
        ]

    sections = map_concurrently(spark, build_section, sorted(set(table_names)))
    lines = [
        (None, "banner", BANNER),
        *(line for section in sections for line in section),
    ]
    numbered_lines = [(line_no, *line) for line_no, line in enumerate(lines, start=1)]
    return create_small_dataframe(
        spark,
        numbered_lines,
        "line_no int, table_name string, kind string, line string",
    )


def _take_text(df: DataFrame, text_col: Column, limit: int) -> list[str]:
    """Collect up to ``limit`` values of ``text_col``.

    ``take`` stops reading files once it has enough rows, whereas a limit inside a plan opens every file.
    """
    return [row[0] for row in df.select(text_col).take(limit)]
