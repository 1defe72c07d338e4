"""Jobs that reconcile source and landed data, from cheap fingerprint checks to repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import count_rows
from landfall.functions.dates import day_key
from landfall.jobs.tables import PRIMARY_KEY, publish, read_table, resolve_storage_root
from landfall.operators import verify
from landfall.operators.nested import compare_with_records, reload_records
from landfall.plans.repair import repair
from landfall.sources.model import Resource, Source
from landfall.storage.partitioned import PartitionedTable
from landfall.storage.scratch import stage

RANGE_WIDTHS = (1_000_000, 10_000, 100)


def verify_load(spark: SparkSession, folder: str) -> DataFrame:
    """List every purchase that the load dropped, modified, added or duplicated.

    Returns each distinct row whose source and landed counts differ. A modified purchase appears twice:
    the source version as ``missing`` and the landed version as ``unexpected``.
    """
    return verify.diff_rows(*_read_source_and_landed(spark, folder, "purchases"))


def verify_nested_load(spark: SparkSession, folder: str) -> DataFrame:
    """List the inventory items that differ from the source, even by a microsecond or in array order.

    Returns one row per mismatched id, with its missing and unexpected row counts.
    """
    return verify.count_differences_by(
        *_read_source_and_landed(spark, folder, "inventory"), PRIMARY_KEY
    )


def verify_json_load(spark: SparkSession, folder: str) -> DataFrame:
    """List every value, at any depth, that differs between the landed shipments and their source records.

    Returns each difference with its ``record_id``, its ``path`` as a JSON Pointer, and both values. An empty
    path means the entire row is missing, duplicated or unexpected.
    """
    records = read_table(spark, folder, "shipment_records")
    return compare_with_records(records, read_table(spark, folder, "landed_shipments"))


def verify_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Compare fingerprints of the source and landed purchases by date, in a single scan.

    Returns one row per date string, with the row counts and fingerprints of both sides and ``is_match``.
    """
    return verify.compare_fingerprints(
        *_read_source_and_landed(spark, folder, "purchases"), "date"
    )


def diff_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Report the purchase ids that the load added, removed or changed, and the columns that differ.

    An id with multiple distinct rows on either side is ``ambiguous``. Exact duplicates do not count as
    changes.
    """
    return verify.diff_by_key(
        *_read_source_and_landed(spark, folder, "purchases"), PRIMARY_KEY
    )


def locate_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Narrow purchase mismatches down to ranges of 100 ids that need reloading.

    Returns the mismatched ranges of 1,000,000, 10,000 and 100 ids. Each range starts at
    ``range_no * range_width``.
    """
    return verify.locate_mismatches(
        *_read_source_and_landed(spark, folder, "purchases"), "id", RANGE_WIDTHS
    )


def repair_landed_days(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Store the landed purchases partitioned by day, then repair only the partitions that differ from the source.

    Returns one row per day: whether it was kept, added, removed or replaced, and its row counts before and
    after. Purchases without a valid date go into the ``unknown`` partition.
    """
    source, landed = (
        df.withColumn("day", day_key("date"))
        for df in _read_source_and_landed(spark, folder, "purchases")
    )
    table = PartitionedTable(
        spark, resolve_storage_root(spark, root), partition_by="day"
    )
    if not table.exists():
        table.create(landed)
    return repair(table, source)


def repair_json_load(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Reload only the mismatched shipment records, then publish and verify the repaired table.

    Returns one row per mismatched ``record_id``: whether it was ``added``, ``removed`` or ``replaced``, and its
    difference counts before and after. Remaining differences are values the table's types cannot represent.
    """
    records, landed = (
        read_table(spark, folder, name)
        for name in ("shipment_records", "landed_shipments")
    )
    row_problem = F.max(F.when(F.col("path") == "", F.col("problem")))
    action = F.when(row_problem == "missing", "added").when(
        row_problem == "unexpected", "removed"
    )
    agg_exprs = action.otherwise("replaced").alias("action"), count_rows().alias(
        "differences_before"
    )
    mismatches = stage(
        compare_with_records(records, landed).groupBy("record_id").agg(*agg_exprs)
    )
    run = publish(
        spark,
        root,
        Source([Resource.of("shipments", reload_records(records, landed, mismatches))]),
    )
    remaining_diffs = compare_with_records(records, run.table("shipments"))
    counts_after = remaining_diffs.groupBy("record_id").agg(
        count_rows().alias("differences_after")
    )
    return mismatches.join(counts_after, "record_id", "full").fillna(
        0, ["differences_before", "differences_after"]
    )


def _read_source_and_landed(
    spark: SparkSession, folder: str, name: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, name), read_table(spark, folder, f"landed_{name}")
