"""Deterministic sampling: the same input yields the same sample, regardless of row order or cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import (
    count_rows,
    quote_identifier,
    quote_identifiers,
    null_safe_join_condition,
)
from landfall.functions.fingerprint import row_hash
from landfall.functions.seeded import DEFAULT_SEED, seeded_hash
from landfall.storage.scratch import stage_for_join

BUCKETS = 2048


def sample_by_key(
    df: DataFrame, key: str, modulus: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows for roughly one in ``modulus`` key values, excluding null keys.

    Selection depends only on the key value, so tables sampled on their join key keep referential
    integrity without a join, and new rows never change which keys are selected.
    """
    return df.filter(seeded_hash(seed, "sample", quote_identifier(key)) % modulus == 0)


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``sample_size`` rows per group (or all, if fewer) without replacement and add a ``row_no``.

    Every row is equally likely, including each duplicate. Counting duplicates would shuffle the whole
    table, so rows are hashed into buckets and sampled in two stages. The first uses bucket sizes to
    allocate the sample across buckets. The second shuffles and samples only the few selected buckets.
    """
    quoted_group = quote_identifier(group_col)
    hashed_df = df.withColumn("_hash", F.xxhash64(F.lit(seed), row_hash(df.schema)))
    bucketed_df = hashed_df.withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS)))
    bucket_sizes = bucketed_df.groupBy(quoted_group, "_bucket").agg(
        count_rows().alias("_copies")
    )
    allocations = stage_for_join(
        _draw(
            bucket_sizes,
            [quoted_group],
            F.xxhash64(F.lit(seed), quoted_group, "_bucket"),
            sample_size,
        ).selectExpr(quoted_group, "_bucket", "_draw AS row_no", "_copy AS _draw")
    ).alias("place")

    candidates = bucketed_df.alias("row").join(
        allocations,
        null_safe_join_condition("row", "place", [group_col, "_bucket"]),
        "left_semi",
    )
    row_counts = candidates.groupBy(quote_identifiers(candidates.columns)).agg(
        count_rows().alias("_copies")
    )
    sampled_df = _draw(
        row_counts, [quoted_group, "_bucket"], F.col("_hash"), sample_size
    ).alias("row")
    value_cols = [
        f"row.{quote_identifier(column)}"
        for column in df.columns
        if column != group_col
    ]
    numbered_df = sampled_df.join(
        allocations,
        null_safe_join_condition("row", "place", [group_col, "_bucket", "_draw"]),
    )
    return numbered_df.select(f"row.{quoted_group}", "place.row_no", *value_cols)


def _draw(
    weighted_df: DataFrame, group_cols: Sequence[str], row_id: Column, sample_size: int
) -> DataFrame:
    """Sample ``sample_size`` items per group from rows that each represent ``_copies`` items.

    Each item gets a random, exponentially distributed arrival time, and the earliest are selected.
    With ``n`` items remaining, the interarrival time is an exponential variate divided by ``n``, so a
    row's earliest arrivals are computed without enumerating all its items. In the result, ``_draw`` is
    the arrival rank within the group and ``_copy`` is the rank within the input row.
    """

    def take_earliest(df: DataFrame, arrival_expr: str) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy("_arrival", "_identity")
        arrivals = df.withColumn("_arrival", F.expr(arrival_expr))
        return arrivals.withColumn("_draw", F.row_number().over(window)).filter(
            f"_draw <= {sample_size}"
        )

    def build_interarrival_expr(rank: str) -> str:
        uniform = (
            f"(shiftrightunsigned(xxhash64(_identity, {rank}), 11) + 1) / pow(2, 53)"
        )
        return f"-ln({uniform}) / (_copies - {rank} + 1)"

    candidates = take_earliest(
        weighted_df.withColumn("_identity", row_id), build_interarrival_expr("1L")
    )
    items = candidates.withColumn(
        "_copy", F.expr(f"explode(sequence(1L, least(_copies, {sample_size})))")
    )
    return take_earliest(
        items,
        f"aggregate(sequence(1L, _copy), 0D, (_time, _no) -> _time + {build_interarrival_expr('_no')})",
    )
