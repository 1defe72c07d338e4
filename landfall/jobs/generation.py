"""Jobs that generate reproducible test data, from scratch or from the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import dates, seeded
from landfall.functions.columns import sum_or_zero
from landfall.jobs.tables import PRIMARY_KEY, publish, read_table
from landfall.operators.numbering import number_rows
from landfall.operators.sampling import sample_by_key
from landfall.sources import records
from landfall.sources.model import Resource, Source
from landfall.sources.synthetic import (
    generate_linked,
    generate_lookalike,
    generate_purchases,
)

MAX_DELAY_DAYS = 13
TRIAL_SAMPLE_ONE_IN = 10

PACKING_LOOKUP = (
    {"quantity": 1, "packing": "envelope"},
    {"quantity": 2, "packing": "box"},
    {"quantity": 3, "packing": "box"},
    {"quantity": 4, "packing": "crate", "surcharge": 2},
    {"quantity": 5, "packing": "crate", "surcharge": 2.5},
)


def generate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Generate uniformly distributed purchases with the same row count as the real table.

    The output is identical on any cluster. IDs are consecutive from 1, and the other columns are
    sampled from the default ``PurchaseRanges``.
    """
    return generate_purchases(spark, read_table(spark, folder, "purchases").count())


def generate_linked_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Generate purchases with valid customer and inventory foreign keys, so joins drop no rows.

    Returns ``id``, ``customer_id`` and ``inventory_id``, with the same row count as the real table.
    """
    parent_keys = {
        "customer_id": read_table(spark, folder, "customers").select("id"),
        "inventory_id": read_table(spark, folder, "inventory").select("id"),
    }
    return generate_linked(
        spark, read_table(spark, folder, "purchases").count(), parent_keys
    )


def generate_like_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Generate purchases that match the skew of valid real ones without revealing who bought what.

    Quantity and date are sampled jointly to preserve the larger basket sizes on weekends.
    """
    valid_purchases = (
        read_table(spark, folder, "purchases")
        .filter(
            "customer_id IS NOT NULL AND inventory_id IS NOT NULL AND quantity BETWEEN 1 AND 5"
        )
        .filter(F.isnotnull(dates.parse_iso_date("date")))
    )
    return generate_lookalike(
        valid_purchases, [["customer_id"], ["inventory_id"], ["quantity", "date"]]
    )


def sequence_key(spark: SparkSession, folder: str) -> DataFrame:
    """Add a consecutive surrogate ``row_key`` in date order, since purchase IDs have duplicates and gaps.

    All rows and existing columns are preserved. Ties on the date string are broken by the other
    columns, with nulls last.
    """
    sort_order = [
        F.asc_nulls_last(name)
        for name in ("date", "id", "customer_id", "inventory_id", "quantity")
    ]
    return number_rows(
        read_table(spark, folder, "purchases"), sort_order, "row_key"
    ).rows


def seeded_date_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a deterministic delivery delay from each purchase ID and compute the delivery date.

    The delivery date is a string. It is null if the purchase has no ID or no valid date, or if the
    result is after the year 9999.
    """
    delay = seeded.seeded_int(
        seeded.DEFAULT_SEED, "delay_days", "id", 0, MAX_DELAY_DAYS
    ).cast("int")
    with_delay = read_table(spark, folder, "purchases").select(
        "id", "date", delay.alias("delay_days")
    )
    delivery_date = dates.date_offset(dates.parse_iso_date("date"), "delay_days")
    return with_delay.withColumn("delivery_date", dates.format_iso_date(delivery_date))


def seeded_int(spark: SparkSession, folder: str, num_groups: int = 10) -> DataFrame:
    """Assign buyers to deterministic trial groups, numbered from 1, and report the group sizes.

    Returns buyer and purchase counts per group. Purchases with a null customer ID form the null group.
    """
    trial_group = seeded.seeded_int(
        seeded.DEFAULT_SEED, "trial_group", "customer_id", 1, num_groups
    )
    counts_by_buyer = (
        read_table(spark, folder, "purchases").groupBy("customer_id").count()
    )
    return counts_by_buyer.groupBy(trial_group.alias("trial_group")).agg(
        F.count("customer_id").alias("buyers"), F.sum("count").alias("purchase_count")
    )


def date_offset(spark: SparkSession, folder: str, weeks: int = 52) -> DataFrame:
    """Shift purchase dates by whole weeks to replay historical data while preserving the day of week.

    Adds a ``replay_date`` string column, which is null if the purchase has no valid date.
    """
    replay_date = dates.date_offset(dates.parse_iso_date("date"), F.lit(7 * weeks))
    return read_table(spark, folder, "purchases").withColumn(
        "replay_date", dates.format_iso_date(replay_date)
    )


def date_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format inventory dates as ISO strings so they can be compared with purchase dates."""
    return read_table(spark, folder, "inventory").select(
        "id",
        dates.format_iso_date("added_on").alias("added_on"),
        dates.format_iso_date(F.expr("date(updated_at)")).alias("updated_on"),
    )


def records_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchases by packing type and surcharge, left joining a static lookup on quantity."""
    counts_by_quantity = (
        read_table(spark, folder, "purchases").groupBy("quantity").count()
    )
    with_packing = counts_by_quantity.join(
        records.records_table(spark, PACKING_LOOKUP), "quantity", "left"
    )
    return with_packing.groupBy("packing", "surcharge").agg(
        F.sum("count").alias("purchase_count")
    )


def sample_linked_tables(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish a 10% sample of customers with all their purchases, and total the rows and units for each.

    Returns one row per sampled customer ID, including IDs found in only one of the two tables.
    """
    customers = sample_by_key(
        read_table(spark, folder, "customers"), "id", TRIAL_SAMPLE_ONE_IN
    )
    purchases = sample_by_key(
        read_table(spark, folder, "purchases"), "customer_id", TRIAL_SAMPLE_ONE_IN
    )
    run = publish(
        spark,
        root,
        Source(
            [
                Resource.of("purchases", purchases, PRIMARY_KEY),
                Resource.of("customers", customers, PRIMARY_KEY),
            ]
        ),
    )
    customer_rows = run.table("customers").selectExpr(
        "id AS customer_id", "false AS is_purchase"
    )
    purchase_rows = run.table("purchases").selectExpr(
        "customer_id", "true AS is_purchase", "quantity"
    )
    return (
        customer_rows.unionByName(purchase_rows, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(NOT is_purchase) AS customer_rows"),
            F.expr("count_if(is_purchase) AS purchase_rows"),
            sum_or_zero("quantity").alias("units"),
        )
    )
