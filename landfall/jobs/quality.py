"""Data quality jobs that check primary keys, referential integrity and validation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import parse_iso_date
from landfall.jobs.tables import PRIMARY_KEY, union_table_reports, read_table
from landfall.operators import keys
from landfall.operators.profile import check_rules
from landfall.session import union_all

FOREIGN_KEYS = {"customer_id": "customers", "inventory_id": "inventory"}


def key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate IDs in the shop tables, distinguishing exact duplicates from conflicts.

    Returns one row per table and violating ID. ``distinct_rows`` is 1 if all its rows are identical.
    """
    table_names = ["purchases", "customers", "inventory"]
    return union_table_reports(
        spark,
        table_names,
        lambda name: keys.find_key_conflicts(
            read_table(spark, folder, name), PRIMARY_KEY
        ),
    )


def key_check_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Find violations of the composite key (order key, line number) in ``lineitem``.

    Returns one row per key that contains a null or is duplicated, with its row count.
    """
    return keys.find_key_violations(
        read_table(spark, folder, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


def key_check_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each resource's records against its declared primary key before loading.

    Returns one row per declared resource, with counts of records, records with an incomplete key,
    duplicate keys, and records beyond the first for each key.
    """
    return keys.check_declared_keys(
        read_table(spark, folder, "raw_records"),
        read_table(spark, folder, "source_resources"),
    )


def key_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in IDs that should be consecutive, which indicate missing rows or files.

    Returns one row per table and gap, with the first and last missing ID.
    """
    table_names = ["purchases", "landed_purchases", "customers"]
    ids = union_table_reports(
        spark, table_names, lambda name: read_table(spark, folder, name).select("id")
    )
    return keys.key_gaps(ids, "id", within=["table_name"])


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in purchases that have no matching customer or inventory row.

    Returns each orphan key with the number of purchases that reference it and the first purchase ID as
    an example.
    """
    purchases = read_table(spark, folder, "purchases")
    reports = (
        keys.find_orphan_keys(
            purchases, foreign_key, "id", read_table(spark, folder, parent_table), "id"
        ).select(F.lit(foreign_key).alias("column_name"), "*")
        for foreign_key, parent_table in FOREIGN_KEYS.items()
    )
    return union_all(reports).withColumnRenamed("first_child", "first_purchase_id")


def value_rules_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the purchases that fail each validation rule for IDs, quantities and dates.

    Returns one row per rule plus one for ``all_rules``, with the count and proportion of failing rows
    and the first failing ID.
    """
    rules = {
        "id_positive": F.expr("id >= 1"),
        "customer_id_positive": F.expr("customer_id >= 1"),
        "inventory_id_positive": F.expr("inventory_id >= 1"),
        "quantity_1_to_5": F.expr("quantity BETWEEN 1 AND 5"),
        "date_iso": F.isnotnull(parse_iso_date("date")),
    }
    return check_rules(read_table(spark, folder, "purchases"), rules, "id")
