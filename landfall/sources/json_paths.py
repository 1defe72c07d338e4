"""Traverse nested JSON records to any depth, breadth-first within a single column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import json_cells as cells
from landfall.functions.columns import count_rows, let
from landfall.sources.json_records import (
    FIELDS_COLUMN,
    filter_valid_records,
    deduplicate_deliveries,
)

ColumnTransform = Callable[[Column], Column]

_NODE_TYPE = "struct<path: array<string>, cell: string>"


def traverse_levels(
    roots: Column,
    get_children: ColumnTransform,
    collect_nodes: ColumnTransform,
    levels: Column,
    node_type: str,
) -> Column:
    """Traverse ``levels`` levels below ``roots``, concatenating the output of ``collect_nodes`` for each level.

    ``roots`` is an array of nodes. ``get_children`` returns the array of a node's children, or null.
    """

    def descend(acc: Column, _: Column) -> Column:
        next_level = F.flatten(
            F.transform(
                acc["open"], lambda node: F.coalesce(get_children(node), F.array())
            )
        )
        return F.struct(
            next_level.alias("open"), append_current_level(acc).alias("kept")
        )

    def append_current_level(acc: Column) -> Column:
        return F.concat(acc["kept"], collect_nodes(acc["open"]))

    initial_state = F.struct(roots, F.array()).cast(
        f"struct<open: array<{node_type}>, kept: array<{node_type}>>"
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), levels), initial_state, descend, append_current_level
    )


def flatten_nested_values(cell: Column, max_depth: int | None = None) -> Column:
    """Flatten a value and its descendants, up to ``max_depth`` levels deep, into an array of ``(path, cell)``.

    A path lists the field names leading to the value, with null for each step into an array. Unless
    ``max_depth`` is 0, object and array cells are truncated to the opening bracket, which identifies their kind.
    """

    def get_children(node: Column) -> Column:
        def build_child(segment: Column, child_cell: Column) -> Column:
            return F.struct(
                F.concat(node["path"], F.array(segment)).alias("path"),
                child_cell.alias("cell"),
            )

        fields = F.map_entries(cells.as_object(node["cell"]))
        elements = cells.as_array(node["cell"])
        return F.coalesce(
            F.transform(
                fields,
                lambda field: build_child(
                    cells.field_name(field["key"]), field["value"]
                ),
            ),
            F.transform(
                elements,
                lambda element: build_child(F.lit(None).cast("string"), element),
            ),
        )

    def truncate_container(node: Column) -> Column:
        node_cell = node["cell"]
        return node.withField(
            "cell",
            F.when(
                cells.is_container(node_cell), F.substring(node_cell, 1, 1)
            ).otherwise(node_cell),
        )

    roots = F.array(
        F.struct(F.array().cast("array<string>").alias("path"), cell.alias("cell"))
    )
    if max_depth == 0:
        return roots
    levels = F.least(cells.depth(cell), F.lit(max_depth))
    flattened = traverse_levels(
        roots,
        get_children,
        lambda nodes: F.transform(nodes, truncate_container),
        levels,
        _NODE_TYPE,
    )
    return F.when(cells.is_container(cell), flattened).otherwise(roots)


def describe_paths(deliveries: DataFrame) -> DataFrame:
    """Count values and the records containing them per resource, path (e.g. ``parcels[].weight``) and kind.

    Counts are partially aggregated map-side, so each task shuffles only a few rows.
    """

    def describe_node(field_name: Column, node: Column) -> Column:
        segments = F.transform(
            node["path"],
            lambda segment: F.coalesce(F.concat(F.lit("."), segment), F.lit("[]")),
        )
        kind = F.coalesce(cells.kind(node["cell"]), F.lit("null"))
        refined_kind = (
            F.when(kind != "number", kind)
            .when(cells.is_integer(node["cell"]), "integer")
            .otherwise("float")
        )
        return F.struct(
            F.concat_ws("", field_name, segments).alias("path"),
            refined_kind.alias("kind"),
        )

    def describe_field(field: Column) -> Column:
        return F.transform(
            flatten_nested_values(field["value"]),
            lambda node: describe_node(cells.field_name(field["key"]), node),
        )

    def flag_first_occurrences(entries: Column) -> Column:
        return F.transform(
            entries,
            lambda entry, i: entry.withField(
                "is_first", ~entry.eqNullSafe(F.get(entries, i - 1))
            ),
        )

    non_null_deliveries = deliveries.select("record_id", "resource", "payload").dropna(
        subset=["resource", "payload"]
    )
    sorted_entries = F.sort_array(
        F.flatten(F.transform(F.map_entries(FIELDS_COLUMN), describe_field))
    )
    return (
        filter_valid_records(deduplicate_deliveries(non_null_deliveries))
        .select("resource", F.inline(let(sorted_entries, flag_first_occurrences)))
        .groupBy("resource", "path", "kind")
        .agg(
            count_rows().alias("value_count"),
            F.count_if("is_first").alias("record_count"),
        )
    )
