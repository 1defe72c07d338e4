"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from landfall.jobs import all_jobs, get_specification_sql
from landfall.jobs.tables import SCHEMAS, read_table, table_path
from landfall.storage.versioned import VersionedTable
from landfall.streaming.copies import SALT_BUCKETS, deduplicate_by_key
from landfall.streaming.records import QUARANTINE_FOLDER, load_records
from landfall.streaming.runtime import create_checkpointed_writer, read_parquet_stream
from landfall.streaming.tables import monitor_key_violations
from landfall.streaming.verify import reconcile
from tests.awkward_tables import generate_edge_case_tables, write_rows
from tests.support import assert_same_rows, assert_same_table, query, settings

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)

FILE_SINK_JOBS = ("stream_load_records", "stream_run_outcomes")
JOB_INPUTS = {
    "stream_load_records": ["raw_records"],
    "stream_merge_customers": ["customer_loads"],
    "stream_key_check": ["purchases"],
    "stream_record_volume": ["raw_records"],
    "stream_run_outcomes": ["load_runs"],
    "stream_run_progress": ["load_runs", "load_manifests"],
    "stream_verify_load": ["purchases", "landed_purchases"],
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions, since each micro-batch commits every state store regardless of row count."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamingFileSource:
    """Input directories that receive the selected edge-case tables, one third of the rows at a time."""

    def __init__(self, spark, folder: Path, table_names: list[str]):
        self.spark = spark
        self.folder = folder
        self.names = table_names
        self.tables = generate_edge_case_tables()
        for name in table_names:
            Path(table_path(folder, name)).mkdir(parents=True)
        resources_table = "source_resources"
        write_rows(
            table_path(folder, resources_table),
            self.tables[resources_table],
            SCHEMAS[resources_table],
        )

    def deliver(self, part: int, age_in_days: int = 0) -> None:
        for name in self.names:
            file = Path(table_path(self.folder, name), f"{part}.parquet")
            write_rows(file, self.tables[name][part::3], SCHEMAS[name])
            os.utime(file, (time.time() - age_in_days * 86_400,) * 2)

    def streams(self):
        return [
            read_parquet_stream(
                self.spark, table_path(self.folder, name), SCHEMAS[name], 1
            )
            for name in self.names
        ]


@pytest.mark.parametrize(
    "name", [name for name in JOB_INPUTS if name not in FILE_SINK_JOBS]
)
def test_stream_matches_batch_result_after_restart_and_replay(
    spark, tmp_path, root, monkeypatch, name
):
    source = StreamingFileSource(spark, tmp_path / "inbox", JOB_INPUTS[name])

    def run_job():
        return all_jobs()[name](spark, str(source.folder), root)

    assert run_job().isEmpty()
    source.deliver(2)
    assert_same_table(run_job(), query(source.folder, get_specification_sql(name)))

    original_commit = VersionedTable.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise ConnectionError("lost before the batch was marked as done")

    source.deliver(0)
    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(VersionedTable, "commit", commit_and_crash)
        run_job()
    assert_same_table(run_job(), query(source.folder, get_specification_sql(name)))


def test_records_are_written_exactly_once_and_unchanged_across_restarts(
    spark, tmp_path, root
):
    source = StreamingFileSource(spark, tmp_path / "inbox", ["raw_records"])
    resources_df = read_table(spark, source.folder, "source_resources")

    def ingest_parts(*parts):
        for part in parts:
            source.deliver(part)
        return load_records(
            *source.streams(), resources_df, root, files_per_resource=1
        ).catch_up()

    assert ingest_parts().isEmpty()
    ingest_parts(1)
    stored_df = ingest_parts(0, 2)

    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    assert_same_table(
        stored_df.select(
            "record_id", "table_name", "problem", "emitted_at", payload_bytes
        ),
        query(source.folder, get_specification_sql("stream_load_records")),
    )
    assert_same_rows(
        stored_df.select("record_id", "payload"),
        query(source.folder, "SELECT DISTINCT record_id, payload FROM raw_records"),
    )
    folders = {
        path.name.removeprefix("folder=")
        for path in Path(root).glob("records/folder=*")
    }
    assert folders == {
        "purchases",
        "refunds",
        "shipments",
        "_hollow",
        QUARANTINE_FOLDER,
    }
    assert len(list(Path(root).glob("records/folder=refunds/*.parquet"))) == 3


@pytest.mark.parametrize(
    "chosen",
    [{}, {STATE_STORE_PROVIDER_KEY: HDFS_STATE_STORE_PROVIDER}],
    ids=["by default", "chosen"],
)
def test_running_stream_processes_new_files_and_uses_rocksdb_unless_overridden(
    spark, tmp_path, root, chosen
):
    source = StreamingFileSource(spark, tmp_path / "inbox", ["purchases"])
    stream = monitor_key_violations(*source.streams(), ["id"], root)
    with settings(spark, chosen):
        streaming_query = stream.start("100 milliseconds")
    try:
        source.deliver(0)
        streaming_query.processAllAvailable()
        assert_same_table(
            stream.result(),
            query(source.folder, get_specification_sql("stream_key_check")),
        )
    finally:
        streaming_query.stop()
    assert any(Path(root).rglob("*.changelog")) != bool(chosen)
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_local_session_defaults_to_one_state_store_per_core(spark, tmp_path, root):
    source = StreamingFileSource(spark, tmp_path / "inbox", ["purchases"])
    source.deliver(0)
    spark.conf.unset("spark.sql.shuffle.partitions")
    monitor_key_violations(*source.streams(), ["id"], root).catch_up()

    state_store_dirs = [
        path
        for path in Path(root, "checkpoint/state/0").iterdir()
        if path.name.isdigit()
    ]
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism


def test_hot_key_is_partially_deduplicated_before_shuffle_by_key(spark, tmp_path, root):
    skewed_path = tmp_path / "flood [1].parquet"
    write_rows(
        skewed_path, [(1, "a")] * 5000 + [(None, "b")] * 2, "id int, note string"
    )
    deduplicated_df = deduplicate_by_key(
        read_parquet_stream(spark, str(skewed_path), "id int, note string"), ["id"]
    )
    streaming_query = (
        create_checkpointed_writer(deduplicated_df, root)
        .trigger(availableNow=True)
        .start(f"{root}/rows")
    )
    streaming_query.awaitTermination()

    assert_same_rows(spark.read.parquet(f"{root}/rows"), [(1, "a"), (None, "b")])
    assert (
        streaming_query.lastProgress.stateOperators[0].customMetrics[
            "numDroppedDuplicateRows"
        ]
        <= SALT_BUCKETS
    )
    assert "Arrow" not in streaming_query._jsq.explainInternal(False)


def test_small_batch_does_not_rewrite_large_backlog(spark, tmp_path, root):
    schema = "id int, day string"
    input_dirs = [tmp_path / "source", tmp_path / "landed"]

    def write_and_reconcile(side_index, ids):
        write_rows(
            input_dirs[side_index] / f"{ids[0]}.parquet",
            [(key, "d") for key in ids],
            schema,
        )
        result_df = reconcile(
            *(read_parquet_stream(spark, str(path), schema) for path in input_dirs),
            ["day"],
            root,
        ).catch_up()
        return result_df, [
            segment.row_count
            for segment in VersionedTable(spark, f"{root}/ledger").latest().segments
        ]

    for path in input_dirs:
        path.mkdir()
    write_and_reconcile(0, range(1000))
    result_df, segment_row_counts = write_and_reconcile(1, range(10))
    assert_same_rows(result_df, [("d", 10, 990, 0)])
    assert segment_row_counts == [1001, 10]

    result_df, segment_row_counts = write_and_reconcile(1, range(10, 1002))
    assert_same_rows(result_df, [("d", 1000, 0, 2)])
    assert segment_row_counts == [3]
