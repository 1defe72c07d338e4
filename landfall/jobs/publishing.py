"""Jobs that write, register, export and query tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import text
from landfall.functions.columns import count_rows, sum_or_zero
from landfall.functions.dates import parse_iso_date_sql, month_key
from landfall.functions.run_ids import new_run_id
from landfall.jobs.tables import (
    union_table_reports,
    publish,
    read_table,
    build_shop_source,
    resolve_storage_root,
    table_path,
)
from landfall.operators.profile import null_counts
from landfall.plans.load import load
from landfall.plans.run_store import dataset_label
from landfall.sources.model import Resource, Source
from landfall.storage import catalog
from landfall.storage.parquet import write_parquet
from landfall.storage.scratch import scratch_folder
from landfall.storage.text import read_quoted_text, write_plain_text, write_quoted_text

UPLOAD_RUN_ID = "0195a3c47e00b7e2905c1d64f83a2e71"

# Pre-aggregate purchases to one row per customer so high-volume customers don't skew the join.
PURCHASES_BY_CITY_SQL = """
    WITH per_customer AS (
        SELECT customer_id, count(*) AS purchase_count, sum(quantity) AS units
        FROM purchases
        WHERE quantity >= :min_quantity
        GROUP BY customer_id
    ),
    homes AS (SELECT id AS customer_id, min(city) AS city FROM customers GROUP BY id)
    SELECT city, sum(purchase_count) AS purchase_count, sum(units) AS units, count(customer_id) AS buyers
    FROM per_customer LEFT JOIN homes USING (customer_id)
    GROUP BY city
"""

CUSTOMER_TOTALS_SQL = f"""
    SELECT customer_id,
           count(*) AS purchase_count,
           ifnull(sum(quantity), 0) AS units,
           count(DISTINCT inventory_id) AS article_count,
           min(day) AS first_date,
           max(day) AS last_date
    FROM (SELECT *, {parse_iso_date_sql("date")} AS day FROM purchases)
    GROUP BY customer_id
"""


def parquet_sink(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write purchases as Parquet, partitioned by month to allow pruning, and report partition statistics.

    Purchases without a valid date go to the ``unknown`` partition. Returns each month's row count, ID
    range, units, file count and size in bytes, as read back from storage.
    """
    with_month = read_table(spark, folder, "purchases").withColumn(
        "month", month_key("date")
    )
    stored_purchases = write_parquet(
        with_month, resolve_storage_root(spark, root), partition_by="month"
    ).read(spark)
    file_stats = stored_purchases.groupBy(
        "month", "_metadata.file_name", "_metadata.file_size"
    ).agg(
        count_rows().alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("quantity").alias("units"),
    )
    return file_stats.groupBy("month").agg(
        F.sum("row_count").alias("row_count"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        sum_or_zero("units").alias("units"),
        count_rows().alias("file_count"),
        F.sum("file_size").alias("size_bytes"),
    )


def scan_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the inventory and read it back by name, preserving decimals, timestamps and arrays."""
    return publish(spark, root, build_shop_source(folder, "inventory")).table(
        "inventory"
    )


def register_dataset(
    spark: SparkSession, folder: str, run_id: str = UPLOAD_RUN_ID
) -> DataFrame:
    """Register the shop's files as labeled external tables and profile them through the catalog.

    No data is copied. Returns one row per table and column, with the table's label and row count and
    the column's null count.
    """
    namespace = f"uploads_{new_run_id()}"
    catalog.create_namespace(spark, namespace, scratch_folder(spark))

    def register_and_profile(name: str) -> DataFrame:
        label = dataset_label(run_id, name)
        df = catalog.register_dataset(
            spark, namespace, name, table_path(folder, name), label
        )
        return null_counts(df).withColumn(
            "label", F.lit(catalog.registered_label(spark, namespace, name))
        )

    profiles = union_table_reports(
        spark, ["purchases", "customers", "inventory"], register_and_profile
    )
    return profiles.select(
        "table_name", "column_no", "column_name", "label", "row_count", "null_count"
    )


def text_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export all customers in the plain-text preview format and return the lines written.

    ``is_header`` marks the header line. Nulls are written as empty strings and nothing is escaped.
    """
    return write_plain_text(
        read_table(spark, folder, "customers"), resolve_storage_root(spark, root)
    )


def text_round_trip(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Export customers as quoted text and read them back, preserving tabs, quotes and line breaks.

    Returns the reloaded table, which matches the original except that empty strings become null.
    """
    customers = read_table(spark, folder, "customers")
    location = resolve_storage_root(spark, root)
    write_quoted_text(customers, location)
    return read_quoted_text(spark, location, customers.schema)


def cell_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format inventory values as preview strings, excluding the long ``note`` column."""
    inventory = read_table(spark, folder, "inventory").drop("note")
    return inventory.select(
        [text.cell_text(field).alias(field.name) for field in inventory.schema]
    )


def run_sql(
    spark: SparkSession, folder: str, root: str | None = None, min_quantity: int = 1
) -> DataFrame:
    """Load purchases and customers, then aggregate purchases by city with a parameterized SQL query.

    A customer with multiple cities is assigned to the first in code-point order. Purchases with no
    matching customer are grouped under a null city.
    """
    run = publish(spark, root, build_shop_source(folder, "purchases", "customers"))
    return run.sql(PURCHASES_BY_CITY_SQL, {"min_quantity": min_quantity})


def publish_query_result(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Aggregate one run's purchases by customer and publish the result as a table in a second run.

    Returns that table: each customer ID's purchase count, units, distinct item count, and first and
    last valid date.
    """
    root = resolve_storage_root(spark, root)
    upstream_run = load(spark, build_shop_source(folder, "purchases"), root)
    totals = Resource(
        "customer_totals",
        lambda spark: upstream_run.sql(CUSTOMER_TOTALS_SQL),
        ["customer_id"],
    )
    return load(spark, Source([totals]), root).table("customer_totals")
