"""Tests that staging generated records in columnar form during schema inference doesn't change the result."""

import datetime
import pickle
from collections import OrderedDict
from decimal import Decimal

import pyarrow as pa
import pytest

from landfall import records_table, sharded_records
from landfall.sources.record_columns import to_columnar
from tests.support import assert_same_rows

DAY = datetime.date(2025, 3, 9)
NOON = datetime.datetime(2025, 3, 9, 12, 30)

# Maps each field to two shards of two values each. The invalid Unicode string is synthetic test data.
FIELD_CASES = {
    "to_double": ([1, None], [0.5, float("nan")]),
    "to_decimal": ([7, -120], [Decimal("0.125"), Decimal("1E+2")]),
    "beyond_64_bits": ([1, 2], [2**63, None]),
    "decimals_to_text": ([Decimal("1.5"), Decimal("1.50")], ["", None]),
    "numbers_to_text": ([3, 3.0], [True, None]),
    "floats_to_text": ([-0.0, 1e300], [b"\x00\xff", b""]),
    "times_to_text": ([DAY, None], [NOON, None]),
    "zones_to_text": (
        [NOON.replace(tzinfo=datetime.timezone(datetime.timedelta(hours=2))), None],
        [NOON, NOON],
    ),
    "null_at_first": ([None, None], [[{"on": DAY}], []]),
    "always_null": ([None, None], [None, None]),
    "growing_record": (
        [{"w": 1}, None],
        [{"W": DAY, "w": 0.5}, {"W": None, "w": None}],
    ),
    "growing_list": ([[1, None], None], [[Decimal("0.5")], []]),
    "records_to_text": ([{"b": Decimal("1.0"), "a": [DAY]}, None], [1, 2]),
    "reordered_to_text": ([{"a": 1, "b": 2}, {"b": 2, "a": 1}], [1, 2]),
    "ragged_to_text": ([{"a": 1, "b": None}, {"a": 1}], [1, 2]),
    "surrogate_to_text": ([["\ud800"], []], [{}, {}]),
}


def test_columns_are_staged_as_arrow_arrays_unless_types_are_mixed(spark):
    base_record = {
        "id": 1,
        "on": DAY,
        "at": NOON,
        "price": Decimal("1.5"),
        "box": {"w": 2},
        "tags": ["a"],
    }
    df = sharded_records(
        spark,
        lambda _: [
            [{**base_record, "mixed": 1}, {**base_record, "mixed": "a", "note": "b"}]
        ],
        1,
    )
    (staged_row,) = (
        spark.read.parquet(*df.inputFiles()).dropna(subset="records").collect()
    )

    columns = pickle.loads(staged_row.records)
    assert isinstance(columns, dict)
    assert [
        name for name, values in columns.items() if not isinstance(values, pa.Array)
    ] == ["mixed"]


@pytest.mark.parametrize(
    "shards",
    [
        [
            [
                {name: values[shard][n] for name, values in FIELD_CASES.items()}
                for n in range(2)
            ]
            for shard in range(2)
        ],
        [
            [{"id": 1}, {"id": 1}, {"id": None}],
            [],
            [{}],
            [None, {"id": 2}],
            [{"late": DAY}],
            [OrderedDict(note="")],
        ],
    ],
    ids=["changing kinds", "odd records"],
)
def test_generated_records_match_equivalent_literal_records(spark, shards):
    generated_df = sharded_records(
        spark, lambda shard: [shards[shard]], len(shards), tasks=len(shards)
    )
    literal_df = records_table(spark, [record for shard in shards for record in shard])
    assert generated_df.dtypes == literal_df.dtypes
    assert_same_rows(generated_df, literal_df)


def test_sparse_records_are_not_converted_to_columns():
    sparse_records = [{f"sensor_{n}": n} for n in range(100)]
    assert to_columnar(sparse_records)[1] == sparse_records

    sparse_readings = [{f"sensor_{n}": n for n in range(100)}, *[None] * 99]
    assert to_columnar([{"readings": readings} for readings in sparse_readings])[1] == {
        "readings": sparse_readings
    }
