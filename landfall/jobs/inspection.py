"""Jobs that preview, sample and profile tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import month_key
from landfall.jobs.tables import union_table_reports, read_table
from landfall.operators import key_discovery, preview, profile
from landfall.operators.sampling import sample_per_group
from landfall.operators.sketches import approximate_profile, find_frequent_values

PROFILED_TABLES = ("purchases", "customers")
HOT_KEY_SHARE = 0.01


def preview_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten purchases with the highest IDs, breaking ties deterministically."""
    tie_breakers = [
        F.asc_nulls_last(name)
        for name in ("customer_id", "inventory_id", "quantity", "date")
    ]
    return preview.first_rows(
        read_table(spark, folder, "purchases"), [F.desc_nulls_last("id"), *tie_breakers]
    )


def preview_tables(
    spark: SparkSession,
    folder: str,
    table_names: tuple[str, ...] = ("purchases", "customers", "purchases", "load_runs"),
) -> DataFrame:
    """Preview ten rows per table in a single result, even if the schemas differ.

    Table names are deduplicated. Returns each row as a JSON object, with the table's position in name
    order and the row's position in the preview.
    """
    return preview.preview_tables(
        spark, partial(read_table, spark, folder), table_names
    )


def sample_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Sample ten random purchases per month, since a plain preview only covers the start of one file.

    Purchases without a valid date are grouped under the month ``unknown``. The sample is deterministic
    for a given input.
    """
    with_month = read_table(spark, folder, "purchases").withColumn(
        "month", month_key("date")
    )
    return sample_per_group(with_month, "month", preview.PREVIEW_ROWS)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact statistics for every column of purchases and customers.

    Returns one row per column with its row, null and distinct counts, and its minimum, maximum and
    mode as strings.
    """
    return union_table_reports(
        spark,
        PROFILED_TABLES,
        lambda name: profile.profile_columns(read_table(spark, folder, name)),
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's distinct count and median, for tables too large to profile exactly.

    The value count is exact. Distinct counts are accurate to about 1%, and medians are computed only
    for integer columns.
    """
    return union_table_reports(
        spark,
        PROFILED_TABLES,
        lambda name: approximate_profile(read_table(spark, folder, name)),
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that would skew a join: customers, items and dates with at least 1% of purchases.

    Returns each value with its estimated row count. Values between 0.5% and 1% may also be included.
    """
    purchases = read_table(spark, folder, "purchases")
    return find_frequent_values(
        purchases, ["customer_id", "inventory_id", "date"], HOT_KEY_SHARE
    )


def discover_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Infer candidate primary keys for purchases and customers from the data.

    Returns each minimal set of columns that distinguishes at least 99% of a table's distinct rows.
    """
    return union_table_reports(
        spark,
        PROFILED_TABLES,
        lambda name: key_discovery.discover_keys(read_table(spark, folder, name)),
    )
