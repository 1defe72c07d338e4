"""Tests for sinks and stored tables: written output, atomicity on failure and preservation of existing files."""

import itertools
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from landfall.errors import (
    AlreadyExistsError,
    InvalidNameError,
    LandfallError,
    NotFoundError,
    SchemaMismatchError,
)
from landfall.functions.run_ids import new_run_id
from landfall.plans.incremental import IncrementalTable
from landfall.plans.merge import MergeTarget
from landfall.plans.repair import repair
from landfall.session import create_small_dataframe
from landfall.storage import catalog, files
from landfall.storage.keyed import KeyedTable
from landfall.storage.parquet import write_parquet
from landfall.storage.partitioned import PartitionedTable
from landfall.storage.scratch import scratch_folder
from landfall.storage.text import read_quoted_text, write_plain_text, write_quoted_text
from landfall.storage.versioned import VersionedTable
from tests.awkward_tables import TEXTS
from tests.support import assert_same_rows, get_physical_plan, settings, get_file_mtimes

CHANGES_SCHEMA = "run_id string, row_no bigint, id bigint, name string"


def inject_failure(df):
    return df.filter("assert_true(rand() < 0) IS NULL")


@pytest.mark.parametrize("write", [write_parquet, write_plain_text, write_quoted_text])
def test_sinks_reject_existing_target(spark, tmp_path, write):
    with pytest.raises(AlreadyExistsError):
        write(spark.range(1), str(tmp_path))


def test_write_parquet_splits_only_skewed_partitions_into_multiple_files(spark, root):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "md5(string(id)) AS text", "IF(id = 5, 'small', 'hot') AS part"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        write_result = write_parquet(df, root, partition_by="part")
    assert write_result.row_count == 60_000
    assert len(list(Path(root).glob("part=hot/*.parquet"))) >= 4
    assert len(list(Path(root).glob("part=small/*.parquet"))) == 1


def test_plain_text_writes_header_first_and_nulls_as_empty_fields(spark, root):
    write_plain_text(
        create_small_dataframe(
            spark, [(1, None, "é"), (None, "a\tb", "")], "a int, b string, c string"
        ),
        root,
    )
    header, *lines = "".join(
        path.read_text("utf-8") for path in sorted(Path(root).glob("part-*"))
    ).splitlines()
    assert (header, sorted(lines)) == ("a\tb\tc", ["\ta\tb\t", "1\t\té"])


@pytest.mark.parametrize("columns", [["only"], ["a", "b"]])
def test_quoted_text_round_trips_special_characters(spark, root, columns):
    chars = ["a", " ", "\t", "\n", "\r", '"', "\\", "#", "\0", "\N{BYTE ORDER MARK}"]
    combinations = [
        "".join(combo)
        for length in (1, 2, 3)
        for combo in itertools.product(chars, repeat=length)
    ]
    rows = [
        (text,) * len(columns)
        for text in [*TEXTS, *combinations, *columns, '""""', "long " * 50_000]
    ]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in columns)
    )
    write_quoted_text(df.repartition(3), root)
    assert_same_rows(
        read_quoted_text(spark, root, df.schema),
        [[cell or None for cell in row] for row in rows],
    )


def test_register_dataset_copies_no_data_and_rejects_duplicate_or_invalid_names(
    spark, root
):
    location = write_parquet(spark.range(3), f"{root}/upload").location
    namespace = f"n_{new_run_id()}"
    catalog.create_namespace(spark, namespace, root)
    mtimes_before = get_file_mtimes(root)

    assert (
        catalog.register_dataset(spark, namespace, "t", location, "it's mine").count()
        == 3
    )
    assert catalog.registered_label(spark, namespace, "t") == "it's mine"
    with pytest.raises(AlreadyExistsError):
        catalog.register_dataset(spark, namespace, "t", location, "again")
    with pytest.raises(InvalidNameError):
        catalog.register_dataset(spark, namespace, "T; --", location, "unsafe")
    spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    assert get_file_mtimes(root) == mtimes_before


def test_scratch_folder_requires_shared_storage_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert scratch_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    ).startswith("hdfs:///shared/")
    with pytest.raises(LandfallError):
        scratch_folder(make_cluster_session({}))


def test_versioned_table_finds_latest_version_and_rejects_stale_commit(spark, root):
    table = VersionedTable(spark, root)
    stale_version = table.latest()
    with pytest.raises(NotFoundError):
        table.current()
    for version in range(1, 19):
        table.commit(table.latest(), [], step=version)
        assert (table.latest().number, table.latest().notes) == (
            version,
            {"step": version},
        )
    with pytest.raises(AlreadyExistsError):
        table.commit(stale_version, [])


def test_upserts_match_reference_dict_across_minor_and_major_compaction(spark, root):
    table = KeyedTable(spark, root, ["k.1"], max_patches=2)
    expected = {}
    base_locations = []
    batches = [range(20), [None, 1], [1], [None, 30], range(10, 25), [2]]
    for step, keys in enumerate(batches):
        changes = dict.fromkeys(keys, step if step != 2 else None)
        table.upsert(
            create_small_dataframe(spark, changes.items(), "`k.1` int, step int")
        )
        expected |= changes
        assert_same_rows(table.read(), expected.items())
        base_locations.append(table.versions.latest().segments[0].location)
        assert len(table.versions.latest().segments) <= 3
    assert len(set(base_locations[:5])) == 1 and base_locations[5] != base_locations[0]


def test_merge_is_order_independent_and_idempotent(spark, root):
    newer_df = create_small_dataframe(
        spark,
        [("b", 0, 1, None), ("b", 1, 3, "new"), ("b", 2, None, "lost")],
        CHANGES_SCHEMA,
    )
    older_df = create_small_dataframe(
        spark,
        [("a", 7, 1, "stale"), ("a", 8, 3, "stale"), ("a", 9, 4, "late")],
        CHANGES_SCHEMA,
    )
    initial_rows = [
        (1, "x"),
        (2, None),
        (2, "z"),
        (2, "y"),
        (None, "who"),
        (None, "who"),
    ]
    for name, batches in {
        "in_order": [older_df, newer_df],
        "late": [newer_df, older_df, newer_df],
    }.items():
        target = MergeTarget(spark, f"{root}/{name}", ["id"])
        target.create(
            create_small_dataframe(spark, initial_rows, "id bigint, name string")
        )
        change_counts = [target.merge(changes_df) for changes_df in batches]
        assert_same_rows(
            target.read().drop("row_no"),
            [
                (1, None, "b", "updated"),
                (2, "y", None, "kept"),
                (3, "new", "b", "inserted"),
                (4, "late", "a", "inserted"),
            ],
        )
        assert_same_rows(
            target.quarantine(),
            [(None, "who", None, None, 2), (None, "lost", "b", 2, 1)],
        )
    assert change_counts == [2, 1, 0]


def test_failed_merge_leaves_table_unchanged(spark, root):
    target = MergeTarget(spark, root, ["id"])
    target.create(create_small_dataframe(spark, [(1, "x")], "id bigint, name string"))
    with pytest.raises(SparkRuntimeException):
        target.merge(
            inject_failure(
                create_small_dataframe(spark, [("a", 0, 1, "y")], CHANGES_SCHEMA)
            )
        )
    with pytest.raises(SchemaMismatchError):
        target.merge(
            create_small_dataframe(
                spark, [("a", 0, 1, "y")], CHANGES_SCHEMA
            ).withColumnRenamed("name", "title")
        )
    assert_same_rows(target.read(), [(1, "x", None, None, "kept")])


def test_incremental_load_appends_late_arriving_rows_without_rewriting_files(
    spark, root
):
    def load_ids(*ids):
        return IncrementalTable(spark, root, ["id"]).load(
            create_small_dataframe(spark, zip(ids), "id int")
        )

    assert load_ids(5, 5, 6) == 2
    initial_mtimes = get_file_mtimes(root)
    with pytest.raises(SparkRuntimeException, match="null key"):
        load_ids(7, None)
    with pytest.raises(SchemaMismatchError):
        IncrementalTable(spark, root, ["id"]).load(spark.range(1))
    assert [load_ids(1, 5, 6), load_ids(1, 5, 6)] == [1, 0]
    assert initial_mtimes.items() <= get_file_mtimes(root).items()
    assert_same_rows(
        IncrementalTable(spark, root, ["id"]).read(), [(5, 1), (6, 1), (1, 2)]
    )


def test_incremental_load_with_few_new_keys_filters_existing_rows_before_shuffle(
    spark, root, monkeypatch
):
    table = IncrementalTable(spark, root, ["id"])
    source_df = spark.range(9).selectExpr("id", "uuid() AS payload")
    plans = []
    source_df.write.parquet(f"{root}/source")
    table.load(spark.read.parquet(f"{root}/source"))
    original_write = table.versions.write_segment
    monkeypatch.setattr(
        table.versions,
        "write_segment",
        lambda df: plans.append(get_physical_plan(df)) or original_write(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert table.load(spark.read.parquet(f"{root}/source")) == 0
    assert re.findall("Exchange hash|BroadcastHashJoin", plans[0]) == [
        "Exchange hash",
        "BroadcastHashJoin",
    ]


def test_partition_can_be_repaired_repeatedly(spark, root):
    table = PartitionedTable(spark, root, "day")
    schema = "note string, day string"
    table.create(create_small_dataframe(spark, [("a", "01"), ("b", "02")], schema))
    for rows in ([("x", "01"), ("b", "02")], [("y", "01")], [("y", "01"), ("z", "02")]):
        repair(table, create_small_dataframe(spark, rows, schema))
        assert_same_rows(table.read(), rows)


def test_repair_rewrites_only_mismatched_partitions(spark, root):
    schema = "note string, day string"
    source_df = create_small_dataframe(
        spark, [("a", "01"), ("", "02"), ("c", "03"), ("c", "03")], schema
    )
    table = PartitionedTable(spark, root, "day")
    table.create(
        create_small_dataframe(spark, [("a", "01"), (None, "02"), ("d", "04")], schema)
    )
    mtimes_before = get_file_mtimes(root)

    assert_same_rows(
        repair(table, source_df),
        [
            ("01", "kept", 1, 1),
            ("02", "replaced", 1, 1),
            ("03", "added", 0, 2),
            ("04", "removed", 1, 0),
        ],
    )
    mtimes_after = get_file_mtimes(root)
    assert mtimes_before.items() <= mtimes_after.items()
    assert {
        path.parent.name
        for path in mtimes_after.keys() - mtimes_before
        if "day=" in str(path)
    } == {"day=02", "day=03"}
    assert_same_rows(PartitionedTable(spark, root, "day").read(), source_df)
    assert {row.action for row in repair(table, source_df).collect()} == {"kept"}
    assert get_file_mtimes(root) == mtimes_after


def test_change_suffix_ignores_other_files_and_does_not_overwrite(spark, tmp_path):
    for name in ("a.txt", "b.csv"):
        (tmp_path / name).write_text(name)
    files.change_suffix(spark, str(tmp_path), ".txt", ".log")
    (tmp_path / "a.txt").write_text("later")
    with pytest.raises(OSError, match="a.txt"):
        files.change_suffix(spark, str(tmp_path), ".txt", ".log")
    file_contents = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert file_contents == {"a.log": "a.txt", "a.txt": "later", "b.csv": "b.csv"}
