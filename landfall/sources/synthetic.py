"""Deterministic synthetic tables of any size. Each row depends only on the seed and its id."""

from __future__ import annotations

import datetime
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from landfall.functions.columns import count_rows, quote_identifier, quote_identifiers
from landfall.functions.dates import format_iso_date
from landfall.functions.seeded import DEFAULT_SEED, seeded_date, seeded_hash, seeded_int
from landfall.operators.numbering import NumberedRows, number_rows
from landfall.operators.series import OrderedSeries
from landfall.session import map_concurrently
from landfall.sources.model import Resource, Source
from landfall.sources.records import records_table
from landfall.storage.scratch import MAX_BROADCAST_ROWS, broadcast_if_small, stage

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 10_000_000
_BLOCKS_PER_RUN = 4096

DEMO_CUSTOMERS = (
    {"id": 1, "name": "Imani", "city": "Mombasa"},
    {"id": 2, "name": "Jonas", "city": "Tromsø"},
    {"id": 3, "name": "Keiko", "city": "Valparaíso"},
)


@dataclass(frozen=True)
class PurchaseRanges:
    """Inclusive value ranges for generated purchases. The defaults match the demo shop."""

    customer_id: tuple[int, int] = (1, 10)
    inventory_id: tuple[int, int] = (1, 6)
    quantity: tuple[int, int] = (1, 5)
    start_date: datetime.date = datetime.date(2018, 10, 1)
    days: int = 14


def sequence_table(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate an ``id`` column from 1 to ``num_rows``, with bounded partition sizes and no shuffle."""
    parallelism = min(
        num_rows // MIN_ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    return spark.range(
        1,
        num_rows + 1,
        numPartitions=max(parallelism, math.ceil(num_rows / MAX_ROWS_PER_TASK)),
    )


def generate_purchases(
    spark: SparkSession,
    num_rows: int,
    seed: int = DEFAULT_SEED,
    ranges: PurchaseRanges | None = None,
) -> DataFrame:
    """Generate purchases with a sequential id and a uniformly sampled customer, item, quantity and date string."""
    ranges = ranges or PurchaseRanges()
    return sequence_table(spark, num_rows).withColumns(
        {
            "customer_id": seeded_int(seed, "customer_id", "id", *ranges.customer_id),
            "inventory_id": seeded_int(
                seed, "inventory_id", "id", *ranges.inventory_id
            ),
            "quantity": seeded_int(seed, "quantity", "id", *ranges.quantity),
            "date": format_iso_date(
                seeded_date(seed, "date", "id", ranges.start_date, ranges.days)
            ),
        }
    )


def demo_source(num_purchases: int = 10, seed: int = DEFAULT_SEED) -> Source:
    """Create a demo source with ``num_purchases`` generated purchases and three fixed customers."""
    return Source(
        [
            Resource(
                "purchases",
                lambda spark: generate_purchases(spark, num_purchases, seed),
                ["id"],
            ),
            Resource(
                "customers", lambda spark: records_table(spark, DEMO_CUSTOMERS), ["id"]
            ),
        ]
    )


def generate_linked(
    spark: SparkSession,
    num_rows: int,
    parents: Mapping[str, DataFrame],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate rows whose foreign keys reference existing parent keys.

    ``parents`` maps each foreign key column to a single-column DataFrame of parent keys. Distinct non-null
    keys are sampled uniformly; if there are none, the column is null. Keys are indexed and each row joins
    on a sampled index. Small numeric key sets are broadcast; large key sets distribute the join evenly.
    """

    def index_keys(name: str) -> NumberedRows:
        keys_df = (
            parents[name]
            .toDF(name)
            .filter(F.isnotnull(quote_identifier(name)))
            .distinct()
        )
        return number_rows(keys_df, [quote_identifier(name)], "_draw", start=0)

    df = sequence_table(spark, num_rows)
    for name, keys in zip(
        parents, map_concurrently(spark, index_keys, parents), strict=True
    ):
        sampled_df = df.withColumn(
            "_draw", seeded_hash(seed, name, "id") % max(keys.count, 1)
        )
        can_broadcast = keys.count <= MAX_BROADCAST_ROWS and isinstance(
            keys.rows.schema[name].dataType, NumericType
        )
        df = sampled_df.join(
            F.broadcast(keys.rows) if can_broadcast else keys.rows, "_draw", "left"
        ).drop("_draw")
    return df


def generate_lookalike(
    source_df: DataFrame,
    groups: Sequence[Sequence[str]],
    seed: int = DEFAULT_SEED,
    num_rows: int | None = None,
) -> DataFrame:
    """Generate rows with a sequential id and values that follow their frequency distribution in ``source_df``.

    Columns within a group are sampled jointly to preserve their correlation. Groups must be disjoint
    and are sampled independently. ``num_rows`` defaults to the source row count.

    Each distinct value gets a cumulative range as wide as its count, and each row samples an offset.
    Offsets are matched to ranges with an equi-join on fixed-width blocks. Frequent values span many
    blocks, which avoids skew, and each row matches two candidate ranges on average. A low-cardinality group
    has too few blocks to use the whole cluster, but is small enough to broadcast.
    """
    spark = source_df.sparkSession
    ranges_df = stage(_build_cumulative_ranges(source_df, groups))
    max_value_bytes = F.max(
        F.octet_length(F.to_json(F.struct(_quote_group_columns(groups))))
    )
    group_stats = (
        ranges_df.groupBy("_group")
        .agg(count_rows(), F.max("_end"), max_value_bytes)
        .collect()
    )
    if not group_stats:
        if num_rows:
            raise ValueError("there are no rows to learn from")
        return source_df.select(
            F.lit(0).cast("bigint").alias("id"), *_quote_group_columns(groups)
        ).limit(0)

    source_count = group_stats[0][2]
    df = sequence_table(spark, source_count if num_rows is None else num_rows)
    for group_id, cardinality, _, value_bytes in sorted(group_stats):
        width = math.ceil(source_count / cardinality)
        group_df = ranges_df.filter(F.col("_group") == group_id)
        blocks_df = _explode_ranges_by_block(
            group_df.select(*quote_identifiers(groups[group_id]), "_start", "_end"),
            width,
        )
        sample_offset = F.pmod(
            F.xxhash64(F.lit(f"{seed}:{group_id}"), "id"), F.lit(source_count)
        )
        df = (
            df.withColumn("_ticket", sample_offset)
            .withColumn("_block", F.expr(f"_ticket DIV {width}"))
            .join(
                broadcast_if_small(
                    blocks_df, 2 * cardinality, 2 * cardinality * value_bytes
                ),
                "_block",
            )
            .filter("_start <= _ticket AND _ticket < _end")
            .drop("_ticket", "_block", "_start", "_end")
        )
    return df


def _quote_group_columns(groups: Sequence[Sequence[str]]) -> list[str]:
    return [quote_identifier(name) for group in groups for name in group]


def _build_cumulative_ranges(
    source_df: DataFrame, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Count each group's values in a single scan and convert the counts to cumulative ranges, ordered by value."""
    group_id = F.coalesce(
        *(
            F.when(F.grouping(quote_identifier(group[0])) == 0, index)
            for index, group in enumerate(groups)
        )
    )
    counts_df = source_df.groupingSets(
        [quote_identifiers(group) for group in groups], *_quote_group_columns(groups)
    ).agg(group_id.alias("_group"), count_rows().alias("_count"))
    running_totals = OrderedSeries.of_long(
        counts_df, ["_group"], _quote_group_columns(groups)
    ).with_running_total("_end", "_count")
    return running_totals.rows().withColumn("_start", F.expr("_end - _count"))


def _explode_ranges_by_block(ranges_df: DataFrame, width: int) -> DataFrame:
    """Explode each range into one row per overlapping block, in two steps to keep the arrays small."""
    first_block = f"_start DIV {width}"
    last_block = f"(_end - 1) DIV {width}"
    run_starts = F.expr(
        f"explode(sequence({first_block}, {last_block}, {_BLOCKS_PER_RUN}))"
    )
    block_ids = F.expr(
        f"explode(sequence(_run, least({last_block}, _run + {_BLOCKS_PER_RUN - 1})))"
    )
    repartitioned_df = ranges_df.withColumn("_run", run_starts).repartition("_run")
    return repartitioned_df.withColumn("_block", block_ids).drop("_run")
