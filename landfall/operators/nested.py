"""Profile, validate and repair typed tables built from JSON records. Paths are JSON Pointers (RFC 6901)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from landfall.functions import json_cells as cells
from landfall.functions.columns import (
    count_rows,
    evaluate_once,
    let,
    quote_identifier,
    quote_identifiers,
    sum_or_zero,
)
from landfall.session import create_small_dataframe
from landfall.sources.json_paths import traverse_levels, flatten_nested_values
from landfall.sources.json_records import deduplicate_deliveries
from landfall.sources.json_schema import COMMON_TYPE_EXPR
from landfall.sources.json_typing import (
    main_columns,
    overflow_columns,
    overflow_fields,
    source_name,
    with_source_names,
)
from landfall.storage.scratch import stage, stage_for_join

_PROFILE_SCHEMA = "path string, stored_type string, value_count bigint, min_number double, max_number double"
_PAIR_TYPE = "struct<path: string, column_path: string, source: string, landed: string, problem: string>"
_NUMBER_PATTERN = r"\A(-?)(\d+)\.?(\d*)[eE]?(.*)\z"


def profile_paths(df: DataFrame, bookkeeping: Sequence[str] = ()) -> DataFrame:
    """Return the ``stored_type``, value count and numeric range of every field and array element, at any depth.

    ``*`` in a ``path`` matches every array index. The columns are scanned once, without exploding arrays.
    Fields in the overflow map are profiled from their JSON, using the types they would have as columns.
    """
    column_profile = _profile_columns(df, bookkeeping)
    if not overflow_columns(df.schema):
        return column_profile
    overflow_profile = _profile_overflow(df)
    return column_profile.join(overflow_profile, "path", "left_anti").unionByName(
        overflow_profile
    )


def _profile_columns(df: DataFrame, bookkeeping: Sequence[str]) -> DataFrame:
    paths = [
        entry
        for column in _record_columns(df.schema, bookkeeping)
        for entry in _walk_paths(
            _json_pointer("", column),
            column.dataType,
            F.array(quote_identifier(column.name)),
        )
    ]
    if not paths:
        return create_small_dataframe(df.sparkSession, [], _PROFILE_SCHEMA)

    def build_path_stats(path: str, data_type: DataType, values: Column) -> Column:
        numbers = values if isinstance(data_type, NumericType) else F.array(F.lit(None))
        is_nested = isinstance(data_type, StructType | ArrayType)
        return F.struct(
            F.lit(path).alias("path"),
            F.lit(
                data_type.typeName() if is_nested else data_type.simpleString()
            ).alias("stored_type"),
            sum_or_zero(F.size(F.array_compact(values))).alias("value_count"),
            F.min(F.array_min(numbers).cast("double")).alias("min_number"),
            F.max(F.array_max(numbers).cast("double")).alias("max_number"),
        )

    return df.agg(
        F.array([build_path_stats(*path) for path in paths]).alias("paths")
    ).select(F.inline("paths"))


def _profile_overflow(df: DataFrame) -> DataFrame:
    """Profile overflow fields with paths as rows, so any number fit. Tasks pre-aggregate before the shuffle."""
    fields = df.select(F.explode(overflow_fields(df.schema)).alias("key", "value"))
    values = fields.select("key", F.inline(flatten_nested_values(F.col("value"))))
    names = F.array_prepend("path", cells.field_name("key"))
    tokens = F.transform(
        names, lambda name: F.coalesce(_escape_pointer_token(name), F.lit("*"))
    )
    path_stats = stage(
        values.select(
            F.concat_ws("/", F.lit(""), tokens).alias("path"),
            F.size(names).alias("level"),
            cells.infer_cell_type("cell").alias("value_type"),
            cells.as_double("cell").alias("number"),
        )
        .groupBy("path", "level")
        .agg(
            F.expr("array_sort(collect_set(value_type)) AS value_types"),
            F.count("value_type").alias("value_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
        .withColumn("stored_type", F.expr(COMMON_TYPE_EXPR))
    )

    # Paths that mix containers with other types are stored as strings and have no child paths.
    # Only their nesting levels are collected to the driver.
    mixed_paths = path_stats.filter(
        "stored_type = 'string' AND arrays_overlap(value_types, array('struct', 'array'))"
    )
    mixed_levels = F.lit(mixed_paths.agg(F.collect_set("level")).first()[0]).cast(
        "array<int>"
    )
    ancestor_levels = F.filter(mixed_levels, lambda level: level < F.col("level"))
    ancestors = path_stats.select(
        "path", F.explode(ancestor_levels).alias("level")
    ).selectExpr("path", "substring_index(path, '/', level + 1) AS ancestor")
    excluded_paths = ancestors.join(
        mixed_paths.selectExpr("path AS ancestor"), "ancestor", "left_semi"
    )

    parents = path_stats.selectExpr(
        "substring_index(path, '/', level) AS path", "true AS has_members"
    ).distinct()
    included_paths = path_stats.join(excluded_paths, "path", "left_anti").join(
        parents, "path", "left"
    )
    # As in typed columns, always-empty objects and the elements of always-empty arrays are typed as strings.
    empty_arrays = included_paths.filter(
        "stored_type = 'array' AND has_members IS NULL"
    )
    return included_paths.selectExpr(
        "path",
        "IF(stored_type = 'struct' AND has_members IS NULL, 'string', stored_type) AS stored_type",
        "value_count",
        *(
            f"IF(stored_type IN ('bigint', 'double'), {stat}, NULL) AS {stat}"
            for stat in ("min_number", "max_number")
        ),
    ).union(empty_arrays.selectExpr("path || '/*'", "'string'", "0", "NULL", "NULL"))


def compare_with_records(
    deliveries: DataFrame, target_df: DataFrame, join_key: str = "record_id"
) -> DataFrame:
    """Return all differences between JSON records and ``target_df``, matching ``record_id`` to ``join_key``.

    At the root (empty) ``path``, ``problem`` is ``missing`` for a record with no row, ``doubled`` for one with
    duplicate rows, or ``unexpected`` for a row with no record. At other paths a value is ``missing`` or
    ``unexpected`` if it is null on one side, and otherwise ``changed``. Absent fields count as null. Numbers
    are compared exactly, except that a double column need only hold the nearest double. Descendants of a
    mismatched path are not reported.

    Each side is shuffled once, after its duplicates are merged, and each pair is compared within its joined row.
    """
    columns = _record_columns(target_df.schema, [join_key])
    row = F.struct([quote_identifier(column.name) for column in columns]).cast(
        with_source_names(StructType(columns))
    )
    target_rows = target_df.groupBy(
        F.col(quote_identifier(join_key)).alias("landed_id")
    ).agg(count_rows().alias("copies"), F.first(F.to_json(row)).alias("row"))
    records = deduplicate_deliveries(
        deliveries.select("record_id", "payload").filter(cells.is_object("payload"))
    )
    # Rows with a null join key form a single group that matches no record.
    pairs = records.join(
        target_rows, F.col("record_id") == F.col("landed_id"), "full"
    ).select(
        F.coalesce("record_id", "landed_id").alias("record_id"),
        cells.parse_lossless_cell("payload").alias("source"),
        cells.parse_lossless_cell("row").alias("landed"),
        F.when(F.isnull("row"), "missing")
        .when(F.isnull("payload"), "unexpected")
        .when(F.col("copies") > 1, "doubled")
        .alias("problem"),
    )

    double_paths = [
        path
        for column in columns
        for path, data_type, _ in _walk_paths(
            _json_pointer("", column),
            column.dataType,
            F.array(quote_identifier(column.name)),
        )
        if data_type == DoubleType()
    ]
    root = F.array(F.struct(F.lit(""), F.lit(""), "source", "landed", "problem"))
    depth = F.when(F.isnull("problem"), cells.depth("landed")).otherwise(0)
    differences = traverse_levels(
        root,
        lambda pair: _child_pairs(pair, double_paths),
        _filter_mismatches,
        depth,
        _PAIR_TYPE,
    )
    return pairs.select("record_id", F.inline(differences)).select(
        "record_id",
        "path",
        "problem",
        *(
            F.when(F.isnotnull(side), cells.as_json(side)).alias(f"{side}_value")
            for side in ("source", "landed")
        ),
    )


def reload_records(
    deliveries: DataFrame,
    target_df: DataFrame,
    mismatches: DataFrame,
    join_key: str = "record_id",
) -> DataFrame:
    """Return ``target_df`` with every ``record_id`` in ``mismatches`` rebuilt from its record, in the target schema.

    Each such ID gets one row, or none if it has no record. Rows with a null join key are dropped. A value that
    doesn't fit its column type becomes null, or JSON in a string column, without affecting other values.
    Columns with no source field are null in the rebuilt rows. Only mismatched records are parsed, and the
    target isn't shuffled if there are few of them.
    """
    reload_ids = stage_for_join(mismatches.select("record_id").distinct())
    valid_df = target_df.filter(F.isnotnull(quote_identifier(join_key))).join(
        reload_ids.toDF(join_key), join_key, "left_anti"
    )
    source_df = deliveries.select("record_id", "payload").join(
        reload_ids, "record_id", "left_semi"
    )
    row = _cast_to_stored_type(
        cells.parse_lossless_cell("payload"),
        StructType(_record_columns(target_df.schema, [join_key])),
    )
    typed_row = evaluate_once(F.when(cells.is_object("payload"), row))
    reloaded_df = (
        deduplicate_deliveries(source_df)
        .select("record_id", typed_row.alias("row"))
        .filter("row IS NOT NULL")
    )
    repaired_df = valid_df.unionByName(
        reloaded_df.select(F.col("record_id").alias(join_key), "row.*"),
        allowMissingColumns=True,
    )
    return repaired_df.select(quote_identifiers(target_df.columns))


def _cast_to_stored_type(cell: Column, data_type: DataType) -> Column:
    def cast_fields(fields: Column) -> Column:
        values = (
            _cast_to_stored_type(
                cells.get_field(fields, source_name(field)), field.dataType
            )
            for field in data_type
        )
        return F.struct(*values).cast(data_type.toNullable())

    if isinstance(data_type, StructType):
        return F.when(
            cells.kind(cell) == "object", let(cells.as_object(cell), cast_fields)
        )
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            cells.as_array(cell),
            lambda element: _cast_to_stored_type(element, data_type.elementType),
        )
        return F.when(cells.kind(cell) == "array", elements)
    if isinstance(data_type, IntegralType):
        integer = (
            F.when(cells.kind(cell) == "number", cell)
            .try_cast("decimal(38,0)")
            .try_cast(data_type)
        )
        return F.when(
            integer.isNotNull()
            & (_normalize_number(cell) == _normalize_number(integer.cast("string"))),
            integer,
        )
    return (
        cells.as_text(cell)
        if data_type.typeName() == "string"
        else cells.as_type(cell, data_type)
    )


def _record_columns(
    schema: StructType, bookkeeping: Sequence[str]
) -> list[StructField]:
    """Return the columns that map to record fields. An inferred schema identifies these itself."""
    return list(main_columns(schema).values()) or [
        column for column in schema if column.name not in bookkeeping
    ]


def _json_pointer(parent: str, column: StructField) -> str:
    return f"{parent}/{source_name(column).replace('~', '~0').replace('/', '~1')}"


def _escape_pointer_token(name: Column) -> Column:
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def _walk_paths(
    path: str, data_type: DataType, values: Column
) -> Iterator[tuple[str, DataType, Column]]:
    """Yield a path and its descendants, each with its type and an array of the row's values at that path."""
    yield path, data_type, values
    if isinstance(data_type, ArrayType):
        yield from _walk_paths(
            f"{path}/*", data_type.elementType, F.flatten(F.array_compact(values))
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_paths(
                _json_pointer(path, field), field.dataType, values[field.name]
            )


def _filter_mismatches(pairs: Column) -> Column:
    return F.filter(pairs, lambda pair: pair["problem"].isNotNull())


def _child_pairs(pair: Column, double_paths: Sequence[str]) -> Column:
    """Pair the children of two objects or arrays. If array lengths differ, return the pair itself as ``changed``."""

    def pair_by_key(source: Column, target: Column) -> Column:
        def build_entry(key: Column) -> Column:
            token = _escape_pointer_token(cells.field_name(key))
            return F.array(
                token,
                token,
                F.try_element_at(source, key),
                F.try_element_at(target, key),
            )

        return F.transform(
            F.array_union(F.map_keys(source), F.map_keys(target)), build_entry
        )

    def pair_by_index(source: Column, target: Column) -> Column:
        entries = F.transform(
            source,
            lambda cell, i: F.array(i.cast("string"), F.lit("*"), cell, target[i]),
        )
        return F.when(F.size(source) == F.size(target), entries)

    def compare_entry(entry: Column) -> Column:
        token, column_token, source, target = (entry[i] for i in range(4))
        column_path = F.concat_ws("/", pair["column_path"], column_token)
        problem = _classify_mismatch(source, target, column_path.isin(double_paths))
        return F.struct(
            F.concat_ws("/", pair["path"], token), column_path, source, target, problem
        ).cast(_PAIR_TYPE)

    sides = F.array(pair["source"], pair["landed"])
    children = F.when(
        cells.kind(pair["source"]) == "object",
        let(
            F.transform(sides, lambda side: cells.as_object(side)),
            lambda maps: pair_by_key(maps[0], maps[1]),
        ),
    ).otherwise(
        let(
            F.transform(sides, lambda side: cells.as_array(side)),
            lambda arrays: pair_by_index(arrays[0], arrays[1]),
        )
    )
    return F.when(
        pair["problem"].isNull() & cells.is_container(pair["source"]),
        F.coalesce(
            F.transform(children, compare_entry),
            F.array(pair.withField("problem", F.lit("changed"))),
        ),
    )


def _classify_mismatch(source: Column, target: Column, is_double: Column) -> Column:
    """Return ``missing``, ``unexpected`` or ``changed``, or null if the values match.

    NaN and infinite values in a double column are serialized as strings but compared as numbers.
    """
    target_double = F.coalesce(cells.as_string(target), target).try_cast("double")
    is_match = (
        F.when(is_double, cells.as_double(source).eqNullSafe(target_double))
        .when(source == target, True)
        .when(cells.kind(source) != cells.kind(target), False)
        .when(
            cells.kind(source) == "number",
            _normalize_number(source).eqNullSafe(_normalize_number(target)),
        )
        .otherwise(cells.is_container(source))
    )
    return (
        F.when(source.isNull(), F.when(target.isNotNull(), "unexpected"))
        .when(target.isNull(), "missing")
        .when(~is_match, "changed")
    )


def _normalize_number(number: Column) -> Column:
    """Return a number's canonical string form: its sign, significant digits and exponent."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("decimal(30,0)"))
    magnitude = power + F.length(digits) - F.length(fraction)
    return F.when(digits == "", "0").otherwise(
        F.concat(sign, F.rtrim(digits, F.lit("0")), F.lit("e"), magnitude)
    )
