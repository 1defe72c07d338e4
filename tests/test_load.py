"""Tests for loading, resuming, reopening, querying and verifying runs."""

import json
import re
import time
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from landfall import (
    Resource,
    RunSummary,
    Screened,
    Source,
    demo_source,
    load,
    open_run,
    read_manifests,
    reopen,
    resume,
    verify_run,
)
from landfall.errors import (
    AlreadyExistsError,
    IncompleteRunError,
    InvalidNameError,
    NotFoundError,
    TableLoadError,
)
from landfall.functions.run_ids import new_run_id
from landfall.operators.manifests import run_summaries
from landfall.session import create_small_dataframe
from landfall.storage import catalog
from tests.support import assert_same_rows, get_file_mtimes


def numbers(name, count=3):
    return Resource(name, lambda spark: spark.range(count), ["id"])


def make_unevaluated_resource(name):
    return Resource(name, lambda spark: pytest.fail(f"{name} was evaluated"))


def make_partially_failing_resource(name):
    return Resource(
        name,
        lambda spark: spark.range(0, 4, 1, 4).filter("assert_true(id < 3) IS NULL"),
    )


def test_run_ids_are_unique_and_timestamp_prefixed():
    ids = [new_run_id() for _ in range(100)]
    assert len(set(ids)) == 100
    assert all(re.fullmatch("[0-9a-f]{32}", run_id) for run_id in ids)
    assert abs(int(ids[0][:12], 16) / 1000 - time.time()) < 60


def test_load_publishes_labelled_tables_and_accurate_manifest(spark, root):
    run = load(spark, demo_source(25), root)

    assert json.loads(run.summary()) == {
        "sandbox_id": run.namespace,
        "tables": ["purchases", "customers"],
    }
    entries = run.manifest().orderBy("position").collect()
    assert [(e.position, e.table_name, e.row_count) for e in entries] == [
        (0, "purchases", 25),
        (1, "customers", 3),
    ]
    for entry in entries:
        data_files = Path(entry.location.removeprefix("file:")).glob("*.parquet")
        assert entry.size_bytes == sum(path.stat().st_size for path in data_files)
        assert entry.label == f"agent_{run.run_id}_{entry.table_name}"
        assert (
            catalog.registered_label(spark, run.namespace, entry.table_name)
            == entry.label
        )
        assert [tuple(column) for column in entry.layout] == run.table(
            entry.table_name
        ).dtypes


def test_load_builds_only_published_resources_in_listed_order(spark, root):
    run = load(
        spark,
        Source([numbers("a"), make_unevaluated_resource("b"), numbers("_c", 0)]),
        root,
        publish=["_c", "a"],
    )

    assert RunSummary.parse(run.summary()).tables == ["_c", "a"]
    assert {table.name for table in spark.catalog.listTables(run.namespace)} == {
        "a",
        "_c",
    }
    assert run.table("_c").columns == ["id"]


@pytest.mark.parametrize(
    "publish", [["a", "../x"], ["a", "Big"], ["a", "x\n"], ["a", "missing"], ["a", "a"]]
)
def test_load_rejects_invalid_names_before_writing(spark, root, publish):
    source = Source(
        [make_unevaluated_resource(name) for name in ("a", "../x", "Big", "x\n")]
    )
    with pytest.raises(InvalidNameError):
        load(spark, source, root, publish=publish)
    assert not Path(root).exists()


def test_load_rejects_unsafe_run_id(spark, root):
    with pytest.raises(InvalidNameError):
        load(
            spark,
            Source([make_unevaluated_resource("a")]),
            root,
            run_id="/../elsewhere",
        )


def test_load_rejects_existing_run_id_without_overwriting(spark, root):
    run = load(spark, Source([numbers("a")]), root)
    mtimes_before = get_file_mtimes(root)
    with pytest.raises(AlreadyExistsError):
        load(spark, Source([make_unevaluated_resource("b")]), root, run_id=run.run_id)
    assert get_file_mtimes(root) == mtimes_before


def test_custom_namespace_must_exist_and_have_no_conflicting_tables(spark, root):
    namespace = f"mine_{new_run_id()}"
    with pytest.raises(NotFoundError):
        load(spark, Source([make_unevaluated_resource("a")]), root, namespace=namespace)
    catalog.create_namespace(spark, namespace, root)
    assert (
        load(spark, Source([numbers("a")]), root, namespace=namespace).summary()
        == '{"tables": ["a"]}'
    )
    with pytest.raises(AlreadyExistsError):
        load(spark, Source([make_unevaluated_resource("a")]), root, namespace=namespace)


def test_failed_run_publishes_nothing_until_resumed(spark, root):
    failing_source = Source(
        [
            numbers("a"),
            make_partially_failing_resource("b"),
            make_unevaluated_resource("c"),
        ]
    )
    with pytest.raises(TableLoadError) as exc_info:
        load(spark, failing_source, root, concurrency=1)
    run_id = exc_info.value.run_id
    assert exc_info.value.table_name == "b"
    assert read_manifests(spark, root).isEmpty()
    assert spark.catalog.listTables(f"run_{run_id}") == []
    with pytest.raises(IncompleteRunError):
        open_run(spark, root, run_id)

    # Simulate an attempt that crashed after writing its last data file but before recording completion.
    spark.range(99).write.parquet(f"{root}/run_{run_id}/tables/b/interrupted")
    run = resume(
        spark,
        Source([make_unevaluated_resource("a"), numbers("b", 4), numbers("c", 5)]),
        root,
        run_id,
    )
    assert [run.table(name).count() for name in run.table_names] == [3, 4, 5]

    mtimes_before = get_file_mtimes(root)
    resume(
        spark, Source([make_unevaluated_resource(name) for name in "abc"]), root, run_id
    )
    assert get_file_mtimes(root) == mtimes_before


def test_resume_rejects_unknown_run_id(spark, root):
    with pytest.raises(NotFoundError):
        resume(spark, Source([numbers("a")]), root, new_run_id())


def test_reopen_restores_dropped_namespace_without_copying_data(spark, tmp_path):
    root = str(tmp_path / "a lake")
    run = load(spark, Source([numbers("a")]), root)
    mtimes_before = get_file_mtimes(root)
    spark.sql(f"DROP NAMESPACE {run.namespace} CASCADE")

    for _ in range(2):
        assert (
            reopen(spark, root, f"some chatter\r\n{run.summary()}\n\n")
            .table("a")
            .count()
            == 3
        )
    assert get_file_mtimes(root) == mtimes_before


def test_open_run_rejects_unrelated_table_with_same_name(spark, root):
    run, other_run = (
        load(spark, Source([numbers("a", count)]), root) for count in (1, 2)
    )
    spark.sql(f"DROP TABLE {run.namespace}.a")
    catalog.register_dataset(
        spark, run.namespace, "a", other_run.manifest().first().location, "stray"
    )
    with pytest.raises(AlreadyExistsError):
        open_run(spark, root, run.run_id)


@pytest.mark.parametrize(
    "output", ["", "done", '{"tables": "a"}', '{"tables": [1]}', '{"tables": []}\nbye']
)
def test_parse_rejects_output_without_valid_summary(output):
    with pytest.raises(ValueError):
        RunSummary.parse(output)


def test_sql_is_scoped_to_run_and_does_not_modify_caller_session(spark, root):
    first_run, second_run = (
        load(spark, Source([numbers("shared", count)]), root) for count in (2, 5)
    )
    spark.range(100).createOrReplaceTempView("shared")
    try:
        counts = [
            run.sql("SELECT count(*) FROM shared").first()[0]
            for run in (first_run, second_run)
        ]
    finally:
        spark.catalog.dropTempView("shared")
    assert counts == [2, 5]
    assert spark.catalog.currentDatabase() == "default"
    assert first_run.sql("SELECT current_timezone()").first()[0] == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    with pytest.raises(AnalysisException):
        first_run.sql("SELECT * FROM absent")


def test_sql_result_uses_caller_session_and_preserves_row_order_and_column_names(
    spark, root
):
    run = load(spark, Source([numbers("t", 50)]), root)
    result_df = run.sql("SELECT id, -id AS id FROM t ORDER BY 2")
    assert result_df.sparkSession is spark
    assert result_df.columns == ["id", "id"]
    assert [row[0] for row in result_df.collect()] == list(range(49, -1, -1))
    assert run.sql("REFRESH TABLE t").collect() == []


def test_query_parameters_prevent_sql_injection(spark, root):
    run = load(spark, demo_source(), root)
    sql = "SELECT id FROM customers WHERE name = :name"
    assert run.sql(sql, {"name": "Jonas"}).count() == 1
    assert run.sql(sql, {"name": "' OR 'a' = 'a"}).count() == 0
    for value in ["\\", "\\' OR true --", ":name", "${spark.app.name}"]:
        assert run.sql("SELECT :name", {"name": value}).first()[0] == value


def test_screened_rows_are_either_published_or_quarantined(spark, root):
    df = create_small_dataframe(
        spark, [(1, True), (2, False), (3, None)], "id int, sound boolean"
    )
    source = Source(
        [Resource.of("t", Screened(df, F.col("sound"), ["sound"]))],
        rejects=spark.range(1),
    )
    run = load(spark, source, root)

    assert_same_rows(run.table("t"), [(1,)])
    assert_same_rows(run.quarantine("t"), [(2, False), (3, None)])
    assert_same_rows(run.audit_trail("t"), df)
    assert_same_rows(run.quarantine(), [(0,)])
    assert_same_rows(run.manifest().select("table_name", "row_count"), [("t", 1)])
    assert verify_run(run, source).first().status == "ok"


def test_verify_run_distinguishes_mismatches_from_key_violations(spark, root):
    def make_source(**tables):
        return Source(
            [
                Resource.of(
                    name, create_small_dataframe(spark, zip(ids), "id int"), ["id"]
                )
                for name, ids in tables.items()
            ]
        )

    run = load(spark, make_source(a=[1, 2], b=[1, 1, 1, None], c=[1, 2, 2]), root)
    assert_same_rows(
        verify_run(run, make_source(a=[2, 1], b=[1, 1, 1, None], c=[1, 2, 3, 4])),
        [
            (0, "a", 2, 2, 0, 0, 0, 0, 0, "ok"),
            (1, "b", 4, 4, 0, 0, 1, 1, 2, "key_warning"),
            (2, "c", 4, 3, 2, 1, 0, 1, 1, "mismatch"),
        ],
    )


def test_run_summaries_are_built_from_stored_manifests(spark, root):
    runs = [
        load(spark, Source([numbers(name) for name in names]), root)
        for names in ("ba", "c")
    ]
    assert_same_rows(
        run_summaries(read_manifests(spark, root)).select(
            "run_id", "table_names", "total_rows"
        ),
        [(runs[0].run_id, ["b", "a"], 6), (runs[1].run_id, ["c"], 3)],
    )
