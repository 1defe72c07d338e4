"""Tests for previews, sampling, estimates and key discovery, checked against exact counts of the same rows."""

import datetime
import json
import random
from collections import Counter
from itertools import combinations

import pytest

from landfall.jobs import (
    inspection,
    loading,
    operations,
    publishing,
    get_specification_sql,
)
from landfall.operators.key_discovery import discover_keys
from landfall.operators.preview import preview_lines
from landfall.operators.sampling import sample_per_group
from landfall.operators.sketches import (
    MIN_SHARE,
    approximate_profile,
    find_frequent_values,
)
from landfall.session import create_small_dataframe
from tests.support import (
    assert_same_rows,
    to_multiset,
    comparable,
    query,
    parse_iso_date,
)


def month(date_str):
    return date_str[:7] if parse_iso_date(date_str) else "unknown"


def plain(value):
    return "" if value is None else str(value)


def is_quantile(value, values, quantile, rank_error):
    num_below = sum(other < value for other in values)
    num_above = sum(other > value for other in values)
    return (
        value in values
        and max(
            num_below / len(values) - quantile, num_above / len(values) - 1 + quantile
        )
        <= rank_error
    )


@pytest.mark.parametrize(("size", "shown"), [(0, 0), (9, 9), (10, 10), (11, 10)])
def test_preview_is_limited_to_ten_rows(spark, size, shown):
    assert len(preview_lines(spark.range(size))) == shown


def test_preview_report_has_expected_layout_and_source_rows(spark, folder):
    report = sorted(loading.load_and_preview(spark, folder).collect())
    layout = [(None, "banner", "=== preview ===")]
    for name in ("customers", "purchases"):
        table = query(folder, f"FROM {name}")
        rows = [(name, "row", None)] * min(10, table.num_rows)
        layout += [
            (name, "title", f"[{name}]"),
            (name, "header", "\t".join(table.column_names)),
            *rows,
        ]
        layout.append((name, "blank", ""))
        source_lines = Counter(
            "\t".join(map(plain, row.values())) for row in table.to_pylist()
        )
        assert (
            Counter(e.line for e in report if (e.table_name, e.kind) == (name, "row"))
            <= source_lines
        )

    assert [entry.line_no for entry in report] == list(range(1, len(layout) + 1))
    assert [
        (e.table_name, e.kind, None if e.kind == "row" else e.line) for e in report
    ] == layout


def test_preview_tables_returns_full_rows_as_json(spark, folder):
    previews = inspection.preview_tables(spark, folder).collect()
    for table_no, name in enumerate(["customers", "load_runs", "purchases"]):
        table = query(folder, f"FROM {name}")
        preview_rows = sorted(row for row in previews if row.table_name == name)
        assert [row[:3] for row in preview_rows] == [
            (table_no, name, n + 1) for n in range(min(10, table.num_rows))
        ]
        records = [json.loads(row.row_json) for row in preview_rows]
        assert all(list(record) == table.column_names for record in records)
        for record in records:
            if record.get("finished_at"):
                record["finished_at"] = datetime.datetime.fromisoformat(
                    record["finished_at"]
                )
        assert to_multiset(records) <= to_multiset(table)


def test_cell_text_preserves_values_of_all_types(spark, folder):
    def format_collection(values, brackets):
        return (
            brackets[0]
            + ", ".join("null" if value is None else str(value) for value in values)
            + brackets[1]
        )

    exact_match_columns = ("id", "title", "price", "active", "added_on")
    expected = [
        (
            *(plain(row[name]) for name in exact_match_columns),
            row["weight"],
            row["updated_at"],
            "" if row["tags"] is None else format_collection(row["tags"], "[]"),
            "" if row["box"] is None else format_collection(row["box"].values(), "{}"),
        )
        for row in query(folder, "FROM inventory").to_pylist()
    ]
    actual = [
        (
            *(row[name] for name in exact_match_columns),
            float(row.weight) if row.weight != "" else None,
            (
                datetime.datetime.fromisoformat(row.updated_at)
                if row.updated_at != ""
                else None
            ),
            row.tags,
            row.box,
        )
        for row in publishing.cell_text(spark, folder).collect()
    ]
    assert_same_rows(actual, expected)


def test_sample_preview_returns_up_to_ten_rows_per_month(spark, folder):
    purchases = to_multiset(query(folder, "FROM purchases"))
    month_counts = Counter(month(row[-1]) for row in purchases.elements())
    sample = inspection.sample_preview(spark, folder).collect()

    assert_same_rows(
        [row[:2] for row in sample],
        [(m, n + 1) for m in month_counts for n in range(min(10, month_counts[m]))],
    )
    assert to_multiset(row[2:] for row in sample) <= purchases
    assert all(row.month == month(row.date) for row in sample)


def test_sampling_is_uniform_with_duplicate_rows(spark):
    num_groups, group_size = 300, 60
    df = spark.range(num_groups * group_size).selectExpr(
        f"id DIV {group_size} AS g", f"least(id % {group_size}, 40) AS value"
    )
    sample = sample_per_group(df, "g", 10).collect()
    counts = Counter(row.value for row in sample)

    assert counts[40] == pytest.approx(num_groups * 10 / 3, abs=100)
    assert all(
        counts[value] == pytest.approx(num_groups * 10 / group_size, abs=26)
        for value in range(40)
    )
    assert_same_rows(sample_per_group(df.repartition(5), "g", 10), sample)
    assert to_multiset(sample_per_group(df, "g", 10, seed=1)) != to_multiset(sample)


def test_approx_column_profile_is_within_tolerance(spark, folder):
    profile = inspection.approx_column_profile(spark, folder).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 8
    for row in profile:
        column = query(folder, f"SELECT {row.column_name} FROM {row.table_name}")[0]
        values = column.drop_null().to_pylist()
        assert row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.03)
        if values and isinstance(values[0], int):
            assert is_quantile(row.median_estimate, values, 0.5, 0.01)
        else:
            assert row.median_estimate is None


def test_approx_median_preserves_bigint_precision(spark):
    df = spark.range(0, 3, 1, 8).selectExpr(
        f"{2**62} + id AS huge", "bigint(NULL) AS void"
    )
    assert_same_rows(
        approximate_profile(df), [("huge", 3, 3, 2**62 + 1), ("void", 0, 0, None)]
    )


def test_approx_hot_keys_includes_frequent_and_excludes_rare_keys(spark, folder):
    purchases = query(folder, "SELECT customer_id, inventory_id, date FROM purchases")
    counts = Counter(
        (name, str(value))
        for name in purchases.column_names
        for value in purchases[name].drop_null().to_pylist()
    )
    hot_keys = inspection.approx_hot_keys(spark, folder).collect()
    estimates = {(row.column_name, row.value): row.row_estimate for row in hot_keys}

    assert len(estimates) == len(hot_keys)
    assert all(
        key in estimates
        for key, count in counts.items()
        if count >= 0.01 * purchases.num_rows
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * purchases.num_rows
        assert abs(estimate - counts[key]) <= 0.0025 * purchases.num_rows


def test_finds_value_at_frequency_threshold_among_rare_values(spark):
    df = spark.range(0, 400_000, 1, 5).selectExpr(
        "IF(id % 100 = 0, -1, IF(id % 3 = 0, NULL, id)) AS key"
    )
    assert [row.value for row in find_frequent_values(df, ["key"], 0.01).collect()] == [
        "-1"
    ]


def test_run_time_quantiles_are_within_tolerance(spark, folder):
    times_by_runtime = dict(
        map(
            comparable,
            query(folder, get_specification_sql("times_by_runtime")).to_pylist(),
        )
    )
    result = operations.approx_run_times(spark, folder).collect()

    assert_same_rows(
        [(row.runtime, row.run_count, row.max_seconds) for row in result],
        [
            (runtime, len(times), max(times))
            for runtime, times in times_by_runtime.items()
        ],
    )
    for row in result:
        for percentile in (50, 90, 99):
            assert is_quantile(
                row[f"p{percentile}_seconds"],
                times_by_runtime[row.runtime],
                percentile / 100,
                0.005,
            )


@pytest.mark.parametrize(
    "spreads", [(10**6, 300, 300, 20, 2), (4, 4, 4, 1, 1), (1, 1, 1, 1, 1)]
)
def test_discovered_keys_match_brute_force_search(spark, spreads):
    rng, names = random.Random(5), "abcde"
    rows = [
        tuple(rng.randrange(cardinality) or None for cardinality in spreads)
        for _ in range(500)
    ]
    total, expected = len(set(rows)), {}
    for indices in (
        indices for size in range(1, 6) for indices in combinations(range(5), size)
    ):
        distinct_count = len({tuple(row[i] for i in indices) for row in rows})
        if 100 * distinct_count >= 99 * total and not any(
            set(key) <= set(indices) for key in expected
        ):
            expected[indices] = (
                ",".join(names[i] for i in indices),
                distinct_count,
                total,
            )

    df = create_small_dataframe(
        spark, rows * 2, ", ".join(f"{name} int" for name in names)
    )
    assert_same_rows(discover_keys(df), expected.values())


def test_key_discovery_stops_early_when_only_one_column_is_a_key(spark):
    wide_df = spark.range(500).selectExpr(
        "id", *(f"(id + {i}) % 20 AS c{i}" for i in range(30))
    )
    assert_same_rows(discover_keys(wide_df), [("id", 500, 500)])


def test_rejects_frequency_threshold_below_sketch_minimum(spark):
    assert find_frequent_values(spark.range(3), ["id"], MIN_SHARE).count() == 3
    with pytest.raises(ValueError, match="share must lie"):
        find_frequent_values(spark.range(3), ["id"], MIN_SHARE / 2)
