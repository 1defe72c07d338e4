"""Jobs that load entire sources as runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import count_rows
from landfall.functions.dates import month_key
from landfall.functions.run_ids import new_run_id
from landfall.functions.seeded import DEFAULT_SEED
from landfall.functions.text import format_header
from landfall.jobs.tables import (
    PRIMARY_KEY,
    union_published_table_reports,
    publish,
    read_table,
    build_shop_source,
    resolve_storage_root,
    table_path,
)
from landfall.operators.keys import enforce_key
from landfall.operators.preview import preview_lines
from landfall.operators.profile import table_counts
from landfall.plans.audit import verify_run
from landfall.plans.load import load, reopen
from landfall.plans.run import RunSummary
from landfall.plans.run_store import read_manifests
from landfall.session import union_all
from landfall.sources.model import Resource, Source
from landfall.sources.synthetic import demo_source
from landfall.storage.catalog import create_namespace
from landfall.storage.scratch import scratch_folder

SHOP_RUN_ID = "0195a3c47e00d41f8b26c9e07a53b1f4"

WHOLESALE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)
WHOLESALE_PUBLISH_LIST = (
    "orders",
    "lineitem",
    "order_archive",
    "customer",
    "part",
    "nation",
    "region",
)

DAILY_SALES_SQL = """
    SELECT date, count(*) AS row_count, ifnull(sum(quantity), 0) AS units, count(DISTINCT customer_id) AS buyers
    FROM purchases
    GROUP BY date
"""

MONTHLY_ARTICLE_SALES_SQL = """
    SELECT inventory_id, count(*) AS row_count, ifnull(sum(quantity), 0) AS units
    FROM purchases
    WHERE month = :month
    GROUP BY inventory_id
"""


def demo_run(
    spark: SparkSession, root: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the demo source, publish it as a new run, and query each table in the run summary."""
    run = load(spark, demo_source(size, seed), root)

    def summarize_table(df: DataFrame) -> DataFrame:
        return df.agg(
            count_rows().alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.lit(format_header(df.schema)).alias("header"),
            F.lit(len(preview_lines(df))).alias("preview_rows"),
        )

    return union_published_table_reports(
        run, RunSummary.parse(run.summary()).tables, summarize_table
    )


def generate_load_preview(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Generate, load and preview demo data end to end, sized to match the shop's purchases table.

    Returns one row per published table with its position, row count, ID range, header and preview row
    count.
    """
    return demo_run(
        spark,
        resolve_storage_root(spark, root),
        read_table(spark, folder, "purchases").count(),
    )


def load_source(
    spark: SparkSession, folder: str, root: str | None = None, run_id: str = SHOP_RUN_ID
) -> DataFrame:
    """Load purchases and customers into a new namespace under the given run ID, and return the manifest.

    Rows are published unchanged, including invalid ones. The manifest lists each table's position,
    label, row count and size in bytes.
    """
    root = resolve_storage_root(spark, root)
    namespace = f"shop_{new_run_id()}"
    create_namespace(spark, namespace, root)
    run = load(
        spark,
        build_shop_source(folder, "purchases", "customers"),
        root,
        run_id=run_id,
        namespace=namespace,
    )
    return run.manifest().select(
        "position", "table_name", "label", "row_count", "size_bytes"
    )


def load_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the shop tables and read their column names and row counts from the stored manifests.

    This shows the run metadata available from the storage root alone.
    """
    root = scratch_folder(spark)
    load(spark, build_shop_source(folder, "purchases", "customers", "inventory"), root)
    return read_manifests(spark, root).selectExpr(
        "position",
        "table_name",
        "row_count",
        "array_join(layout.name, ',') AS column_names",
    )


def load_and_preview(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load purchases and customers, and return a human-readable report with ten rows of each.

    Print the ``line`` column in ``line_no`` order to render the report; ``kind`` gives the line type.
    """
    return publish(
        spark, root, build_shop_source(folder, "purchases", "customers")
    ).preview()


def load_then_reopen(spark: SparkSession, folder: str) -> DataFrame:
    """Load a run, reopen it using only the storage root and summary, and compute table counts.

    Returns one row per table in the summary, with its header and its row, distinct ID and null cell
    counts.
    """
    root = scratch_folder(spark)
    run = load(spark, build_shop_source(folder, "purchases", "customers"), root)
    summary = run.summary()
    # Simulate a new application's catalog. The namespace is safe to drop: it was just created and owns no data.
    spark.sql(
        "DROP NAMESPACE IDENTIFIER(:namespace) CASCADE", {"namespace": run.namespace}
    )

    def summarize_table(df: DataFrame) -> DataFrame:
        counts = table_counts(df, F.count_distinct("id").alias("distinct_ids"))
        return counts.select(F.lit(format_header(df.schema)).alias("header"), "*")

    return union_published_table_reports(
        reopen(spark, root, summary), RunSummary.parse(summary).tables, summarize_table
    )


def load_partitioned_source(
    spark: SparkSession, folder: str, root: str | None = None, month: str = "2025-03"
) -> DataFrame:
    """Publish all purchases partitioned by month, then aggregate one month using partition pruning.

    Purchases without a valid date go to the ``unknown`` partition. Returns each item's row count and units.
    """
    root = resolve_storage_root(spark, root)
    with_month = read_table(spark, folder, "purchases").withColumn(
        "month", month_key("date")
    )
    run = load(
        spark,
        Source(
            [
                Resource(
                    "purchases",
                    lambda spark: with_month,
                    PRIMARY_KEY,
                    partition_by="month",
                )
            ]
        ),
        root,
    )
    return reopen(spark, root, run.summary()).sql(
        MONTHLY_ARTICLE_SALES_SQL, {"month": month}
    )


def load_swapped_source(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load wholesale tables through the same pipeline, using an explicit, ordered publish list.

    The list excludes the supplier table and includes an empty order archive.
    """
    resources = [
        Resource.of_parquet(name, table_path(folder, name)) for name in WHOLESALE_TABLES
    ]
    archive = Resource(
        "order_archive",
        lambda spark: read_table(spark, folder, "orders").filter(F.lit(False)),
    )
    run = load(
        spark,
        Source([*resources, archive]),
        resolve_storage_root(spark, root),
        publish=WHOLESALE_PUBLISH_LIST,
    )

    def summarize_table(df: DataFrame) -> DataFrame:
        return table_counts(df).select(
            F.lit(len(df.columns)).alias("column_count"), "*"
        )

    return union_published_table_reports(run, run.table_names, summarize_table)


def run_scoped_tables(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Execute the same daily sales query against two runs, each with its own ``purchases`` table.

    Run ``first`` holds the source purchases and ``second`` the landed ones. Returns the row count,
    units and distinct buyer count for each run and date string.
    """
    root = resolve_storage_root(spark, root)
    runs = {
        run_name: load(
            spark,
            Source([Resource.of_parquet("purchases", table_path(folder, table_name))]),
            root,
        )
        for run_name, table_name in (
            ("first", "purchases"),
            ("second", "landed_purchases"),
        )
    }
    return union_all(
        run.sql(DAILY_SALES_SQL).select(F.lit(run_name).alias("run_name"), "*")
        for run_name, run in runs.items()
    )


def load_and_verify(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the shop tables, reconcile each against its source and check its primary key.

    Returns one row per table. ``status`` is ``mismatch`` for missing or extra rows, and only
    ``key_warning`` for null or duplicate IDs.
    """
    source = build_shop_source(folder, "purchases", "customers", "inventory")
    return verify_run(publish(spark, root, source), source)


def load_unique_keys(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish purchases deduplicated by ID, and return an audit trail of every distinct row.

    ``copies`` is the row's occurrence count. ``outcome`` is ``published`` for accepted rows, and
    ``null_key`` or ``conflict`` for quarantined rows.
    """
    validated = enforce_key(read_table(spark, folder, "purchases"), PRIMARY_KEY)
    return publish(
        spark, root, Source([Resource.of("purchases", validated, PRIMARY_KEY)])
    ).audit_trail("purchases")
