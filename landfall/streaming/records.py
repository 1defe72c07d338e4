"""Streaming ingestion and volume metrics for deliveries, as defined in :mod:`landfall.sources.json_records`."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import sum_or_zero
from landfall.sources.json_source import route_deliveries
from landfall.streaming.copies import deduplicate_by_key
from landfall.streaming.runtime import (
    Stream,
    create_append_stream,
    create_upsert_stream,
)

# Cannot collide with a resource's folder, since table names never contain a hyphen.
QUARANTINE_FOLDER = "-quarantine"


def load_records(
    deliveries: DataFrame,
    declarations: DataFrame,
    folder: str,
    files_per_resource: int | None = None,
) -> Stream:
    """Deduplicate deliveries and write them unchanged to their resource's partition or to quarantine.

    Seen record ids are kept in streaming state. Each task writes one file per resource in a batch. With small
    batches and many tasks, ``files_per_resource`` caps the file count at the cost of an extra shuffle.
    """
    routed_df = route_deliveries(
        deduplicate_by_key(deliveries, ["record_id"]), declarations
    )
    output_df = routed_df.withColumn(
        "folder", F.ifnull("table_name", F.lit(QUARANTINE_FOLDER))
    )
    if files_per_resource:
        output_df = output_df.repartition(
            "folder", F.pmod("record_id", F.lit(files_per_resource))
        )
    stream = create_append_stream(output_df, folder, "records", partition_by=["folder"])
    return replace(stream, result=lambda: stream.result().drop("folder"))


def track_record_volume(deliveries: DataFrame, folder: str) -> Stream:
    """Track deliveries, distinct records and their payload bytes per resource and hour.

    Every delivery counts toward ``delivered_rows``; a record's first delivery also counts toward the record totals.
    Payload sizes are shuffled instead of payloads. Rows with a null ``emitted_at`` are excluded.
    """
    sizes_df = deliveries.filter("emitted_at IS NOT NULL").select(
        "record_id",
        "resource",
        F.window("emitted_at", "1 hour")["start"].alias("hour_start"),
        F.octet_length("payload").alias("size"),
    )
    all_deliveries_df = sizes_df.selectExpr("*", "false AS is_record")
    distinct_records_df = deduplicate_by_key(sizes_df, ["record_id"]).selectExpr(
        "*", "true AS is_record"
    )
    hourly_df = (
        all_deliveries_df.unionByName(distinct_records_df)
        .groupBy("resource", "hour_start")
        .agg(
            F.expr("count_if(NOT is_record) AS delivered_rows"),
            F.expr("count_if(is_record) AS record_count"),
            sum_or_zero(F.expr("IF(is_record, size, NULL)")).alias("payload_bytes"),
        )
    )
    return create_upsert_stream(hourly_df, folder, ["resource", "hour_start"])
