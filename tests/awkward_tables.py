"""A small synthetic retail dataset covering edge cases and data quality problems."""

from __future__ import annotations

import datetime
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.jobs.tables import SCHEMAS

LEAST, GREATEST = -(2**63), 2**63 - 1

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "NULL",
    "\\N",
    'say "hi"',
    "x\ty",
    "x\ny",
    "x\r\ny",
    "\\",
    "😀",
]
TEXTS += [
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
]
DATES = [
    "2025-01-31",
    "2025-02-01",
    "2025-02-02",
    "2024-02-29",
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
]
INVALID_DATES = [
    None,
    "",
    "2025-02-30",
    "2025-2-1",
    " 2025-02-01",
    "2025-02-01\n",
    "2025-02-01T10",
    "0000-01-01",
]
INVALID_DATES += ["01.02.2025", "unknown"]

# The second timestamp falls in a daylight saving gap in the test session's time zone.
TIMES = [
    datetime.datetime(2025, 1, 5, 23, 59, 59, 999999),
    datetime.datetime(2025, 3, 9, 2, 30),
    datetime.datetime(2025, 3, 1),
    datetime.datetime(2025, 5, 1),
    datetime.datetime(2025, 6, 30, 12, 0, 0, 1),
    None,
]

# Synthetic payloads that are deliberately malformed or are not JSON objects.
INVALID_RECORDS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    '[{"id": 1}]',
    '{"id": 1',
    "{'id': 1}",
    '{"id": 01}',
]
INVALID_RECORDS += [
    '{"id": 1}{"id": 1}',
    '{"id": 1},{"id": 1}',
    '{"id": 1}}}',
    '{"id": 1} x',
    '{"id": tru}',
]

OTHER_SCHEMAS = {
    "events": "event_id bigint, user_id bigint, event_type string, props string",
    "landed_shipments": (
        "record_id bigint, id bigint, address struct<city: string>, parcels array<struct<weight: double>>"
    ),
    "lineitem": "l_orderkey bigint, l_linenumber int, l_tax double",
    **dict.fromkeys(
        ("region", "nation", "customer", "supplier", "part", "orders"),
        "key bigint, name string",
    ),
}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a directory of three Parquet files. Tables missing from ``tables`` are written empty."""
    for name, ddl in {**SCHEMAS, **OTHER_SCHEMAS}.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            write_rows(
                folder / f"{name}.parquet" / f"{part}.parquet",
                tables.get(name, [])[part::3],
                ddl,
            )
    return str(folder)


def write_rows(path: str | Path, rows: list[tuple], ddl: str) -> None:
    """Write one Parquet file atomically, so a stream watching its directory never sees a partial file."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    temp_path = Path(path).with_name(".draft")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        temp_path,
    )
    temp_path.rename(path)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of each table, keyed by table name."""
    rng = random.Random(seed)
    purchases = _generate_purchases(rng, 400)
    inventory = _generate_inventory(rng, 60)
    runs = _generate_runs(rng)
    return {
        "purchases": [
            *purchases,
            (900, 1, 1, 1, "2025-04-01"),
            (901, 1, 1, 1, "2025-04-02"),
        ],
        "landed_purchases": [
            *_corrupt_rows(rng, purchases, _generate_purchases(rng, 30)),
            (900, 1, 1, 1, "2025-04-01"),
            (901, None, 1, 1, "2025-04-03"),
        ],
        "customers": _add_duplicates(
            rng,
            [
                (_skewed_id(rng, 25), rng.choice(TEXTS), rng.choice(TEXTS))
                for _ in range(40)
            ],
        ),
        "customer_loads": _generate_customer_loads(rng),
        "inventory": inventory,
        "landed_inventory": _corrupt_rows(rng, inventory, _generate_inventory(rng, 15)),
        "source_resources": [
            ("purchases", 0, ["id"]),
            ("refunds", 1, ["id", None, "purchase_id"]),
            ("shipments", 1, None),
            ("_hollow", 3, []),
            ("silent", 4, ["code"]),
            ("../refunds", 5, [None]),
        ],
        "raw_records": _generate_raw_records(rng),
        "record_batches": _generate_record_batches(rng),
        "load_runs": runs,
        "load_manifests": _generate_manifests(
            rng, [run[0] for run in runs[5:]] + ["unheard-of"]
        ),
        "events": _add_duplicates(
            rng,
            [
                (
                    n % 30,
                    _skewed_id(rng, 5),
                    rng.choice(TEXTS),
                    _generate_payload(rng, ["k", "K", "props"]),
                )
                for n in range(60)
            ],
        ),
        "lineitem": [
            (rng.randrange(20), rng.choice([None, 1, 2]), float("nan"))
            for _ in range(60)
        ],
        "orders": [(1, None), (None, None), (1, "")],
        "shipment_records": _add_duplicates(
            rng,
            [
                (n, _generate_payload(rng, ["id", "ID", "address", "parcels", "a/b~"]))
                for n in range(80)
            ],
        ),
        "landed_shipments": _generate_landed_shipments(rng),
    }


def _skewed_id(rng: random.Random, max_id: int) -> int | None:
    """Return a random id, skewed so that a third of all ids share one hot key."""
    uniform_ids = [rng.randint(1, max_id) for _ in range(5)]
    return rng.choice(
        [1, 1, 1, *uniform_ids, rng.choice([None, None, 0, -1, -101, LEAST, GREATEST])]
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = [*rows, *rng.choices(rows, k=len(rows) // 5), *[rows[0]] * (len(rows) // 2)]
    return rng.sample(rows, len(rows))


def _corrupt_rows(
    rng: random.Random, rows: list[tuple], unexpected_rows: list[tuple]
) -> list[tuple]:
    return [
        *rng.sample(rows, len(rows) * 9 // 10),
        *rng.choices(rows, k=5),
        *unexpected_rows,
    ]


def _generate_purchases(rng: random.Random, num_rows: int) -> list[tuple]:
    quantities = [1, 1, 2, 3, 4, 5, 0, -2, 2**40, None]
    rows = [
        (
            _skewed_id(rng, 600),
            _skewed_id(rng, 40),
            _skewed_id(rng, 30),
            rng.choice(quantities),
            rng.choice(DATES * 3 + INVALID_DATES),
        )
        for _ in range(num_rows)
    ]
    return _add_duplicates(rng, [*rows, (None,) * 5])


def _generate_inventory(rng: random.Random, num_rows: int) -> list[tuple]:
    column_values = [
        TEXTS,
        TEXTS,
        [None, Decimal("0.00"), Decimal("-0.50"), Decimal("9999999999.99")],
        [None, 0.0, -0.0, 0.1, 1e22, float("nan"), float("inf")],
        [None, True, False],
        [None, datetime.date(1, 1, 1), datetime.date(2025, 3, 9)],
        TIMES,
        [None, [], [None], [""], ["a", None], [None, "a"]],
        [None, (None, None, None), (1, None, 2), (1, 2, None)],
    ]
    return _add_duplicates(
        rng,
        [
            (_skewed_id(rng, 20), *map(rng.choice, column_values))
            for _ in range(num_rows)
        ],
    )


def _generate_customer_loads(rng: random.Random) -> list[tuple]:
    rows = [
        (
            f"{run:032x}",
            row_no,
            _skewed_id(rng, 35),
            rng.choice([None, "a", "a", ""]),
            rng.choice([None, "x\ty"]),
        )
        for run in range(40)
        for row_no in range(rng.randint(1, 8))
    ]
    return _add_duplicates(rng, rows)


def _value(rng: random.Random, field: str):
    if field in ("ticket", "reason", "auditor"):
        return rng.choice([7, GREATEST, *TEXTS])
    if field == "address":
        return rng.choice(
            [{"city": rng.choice(TEXTS)}, {"city": 5, "City": "x"}, {}, "nowhere", None]
        )
    if field == "parcels":
        parcels = [
            {"code": rng.choice(TEXTS), "weight": 2},
            {"code": 1, "weight": "heavy"},
            None,
            5,
            [{}],
        ]
        parcels.append(
            {"weight": 0.25, "contents": [{"contents": [{"code": "inner"}]}]}
        )
        return rng.choice(
            [
                *(rng.choices(parcels, k=count) for count in range(4)),
                {"code": "a"},
                None,
            ]
        )
    if field == "date":
        return rng.choice([*DATES, *DATES, *INVALID_DATES, 20250201])
    edge_cases = [
        None,
        "7",
        "",
        "x",
        7.0,
        2.5,
        True,
        GREATEST,
        LEAST,
        GREATEST + 1,
        [7],
        {"id": 7},
    ]
    return rng.choice([7, rng.randint(1, 9), rng.choice(edge_cases)])


def _generate_payload(rng: random.Random, fields: list[str]) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(INVALID_RECORDS)
    record = {
        field: _value(rng, field)
        for field in rng.sample(fields, len(fields))
        if rng.random() < 0.8
    }
    text = json.dumps(
        record, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return rng.choice(["", " \r\n"]) + text + rng.choice(["", "\t"])


def _generate_raw_records(rng: random.Random) -> list[tuple]:
    fields = {
        "purchases": [
            "id",
            "ID",
            "customer_id",
            "quantity",
            "date",
            "till",
            "channel",
            "discount",
            "record_id",
        ],
        "refunds": [
            "id",
            "purchase_id",
            "amount",
            "approved",
            "ticket",
            "reason",
            "a.b",
            "back`tick",
            " pad",
        ],
        "shipments": ["id", "address", "parcels", "address.city"],
        "_hollow": [],
    }
    resources = [*list(fields) * 4, "Purchases", "purchases ", "../refunds", "", None]
    rows = []
    for record_id in rng.sample(range(-50, 1000), 400):
        resource = rng.choice(resources)
        rows.append(
            (
                record_id,
                resource,
                rng.choice(TIMES),
                _generate_payload(rng, fields.get(resource, ["id"])),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_landed_shipments(rng: random.Random) -> list[tuple]:
    parcels = [None, (None,), (2.0,), (0.25,), (float("nan"),)]
    return [
        (
            record_id,
            rng.choice([7, 7, None, GREATEST]),
            rng.choice([None, (None,), (rng.choice(TEXTS),)]),
            rng.choice([None, *(rng.choices(parcels, k=count) for count in range(4))]),
        )
        for record_id in [*range(5, 85), 10, 11, 84, None, None]
    ]


def _generate_record_batches(rng: random.Random) -> list[tuple]:
    def generate_element():
        record = {
            field: _value(rng, field) for field in ("id", "quantity", "date", "Date")
        }
        return rng.choice(
            [record, record, record, rng.choice([None, 5, '{"id": 1}', [record], {}])]
        )

    payloads = [
        json.dumps([generate_element() for _ in range(rng.randrange(6))])
        for _ in range(30)
    ]
    payloads += [None, "", "null", '{"id": 1}', '[{"id": 1}', '[{"id": 1}]]', "[] []"]
    resources = ["purchases", "purchases", "purchases", "customers"]
    return _add_duplicates(
        rng,
        [
            (batch_id, rng.choice(resources), payload)
            for batch_id, payload in enumerate(payloads)
        ],
    )


def _generate_runs(rng: random.Random) -> list[tuple]:
    outputs = [
        '{"tables": ["a", "b"]}\n',
        'starting\r\n  {"sandbox_id": "ns", "tables": ["a", "A", "a"]} \r\n\t\n',
        'starting\r{"tables": [], "sandbox_id": 5}',
        '{"tables": ["a"]}\ndone',
        '{"tables": ["a", 1], "sandbox_id": "ns"}',
        '{"tables": ["a", null]}',
        '{"tables": "a"}',
        '{"Tables": ["a"]}',
        '{"tables": ["a"]} ok',
        " \n",
        None,
    ]
    runs = []
    for run_index in range(240):
        started_at = rng.choice(TIMES[:-1]) - datetime.timedelta(
            minutes=rng.randrange(3) * 20
        )
        epoch_ms = int(
            started_at.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000
        )
        generated_id = f"{epoch_ms:012x}{rng.getrandbits(80):020x}"
        run_id = rng.choice(
            [
                *[generated_id] * 9,
                f"own-{run_index}",
                generated_id.upper(),
                f"{generated_id}\n",
            ]
        )
        finished_at = started_at + datetime.timedelta(
            seconds=rng.choice([-5, 0, 30, 30, rng.random() * 4000])
        )
        runs.append(
            (
                run_id,
                rng.choice(["w", "w", "w", "W", None]),
                rng.choice(["local", "local", "remote", None]),
                rng.choice([finished_at] * 9 + [None]),
                rng.choice([0, 0, 0, 0, 1, -9, None]),
                rng.choice(outputs[:3] * 3 + outputs),
            )
        )
    return runs


def _generate_manifests(rng: random.Random, run_ids: list[str]) -> list[tuple]:
    columns = [
        ("id", "int"),
        ("id", "text"),
        ("ID", "int"),
        ("note", "text"),
        (None, "int"),
        ("id", None),
        None,
    ]
    rows = [
        (
            run_id,
            position,
            rng.choice(["a", "a", "b", "A", 'é"']),
            rng.choice(TEXTS),
            rng.choice(TEXTS),
            rng.choice([None, 0, 5, 10, 10, 11, 20, 21, -4]),
            rng.choice([None, rng.randrange(10**9)]),
            rng.choice(TIMES),
            rng.choice([None, *(rng.choices(columns, k=count) for count in range(4))]),
        )
        for run_id in run_ids
        for position in rng.choice([[0], [0, 1], [0, 1, 2], [1], [0, 2], [-1, 0]])
    ]
    return _add_duplicates(rng, rows)
