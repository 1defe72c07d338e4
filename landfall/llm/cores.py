"""Count the links within a large family of near-duplicates without pairwise comparison.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of a common
centre are linked to each other. These sets form the family's *core*, and their link counts follow from a single
sum. The centre consists of the shingles found in a majority of the sets in one block. The choice of centre
affects only performance, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import split_batches, run_bounds
from landfall.llm.frames import skew_join_aggregate, map_groups, checkpoint_dataframe
from landfall.llm.shingles import TEXT_BLOCK_BYTES, shingle_sets, similarity

# Pairs that could be exactly at the threshold are compared explicitly, so rounding errors can't affect the result.
_EPSILON = 1e-9


def find_core_links(families: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return one row per core member: ``set_id``, the core's smallest set ID as ``root``, and its ``links`` in the core.

    ``families`` has one row per set: ``set_id``, ``copies``, ``text``, ``family``, and its ``part`` within that
    family. Each part must fit in a single task. ``links`` is the total ``copies`` of the other sets in the core.
    """
    sample = families.filter("part = 0").select("family", "text")
    centres = checkpoint_dataframe(
        map_groups(
            sample,
            ["family"],
            partial(_compute_centres, width=width),
            "family bigint, centre binary",
        )
    )
    filter_members = partial(
        _filter_near_centre, width=width, least=(1 + threshold) / 2 + _EPSILON
    )
    with_centres = families.select("family", "set_id", "copies", "text").join(
        centres, "family"
    )
    members = checkpoint_dataframe(
        with_centres.mapInArrow(
            filter_members, "family bigint, set_id bigint, copies bigint"
        )
    )
    totals = members.groupBy("family").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("total")
    )
    return skew_join_aggregate(members, totals, "family").selectExpr(
        "set_id", "root", "total - copies AS links"
    )


def _compute_centres(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    sets = shingle_sets(rows["text"], width)
    bounds = run_bounds(rows["family"].to_numpy())
    centres = []
    for start, end in pairwise(bounds):
        shingles, counts = np.unique(
            np.concatenate(sets[start:end]), return_counts=True
        )
        centres.append(shingles[2 * counts > end - start].tobytes())
    return pa.record_batch(
        {"family": rows["family"].take(bounds[:-1]), "centre": centres}
    )


def _filter_near_centre(
    batches: Iterator[pa.RecordBatch], width: int, least: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", TEXT_BLOCK_BYTES):
        centres = (
            np.frombuffer(centre.as_py(), np.uint64) for centre in batch["centre"]
        )
        similarities = np.fromiter(
            map(similarity, shingle_sets(batch["text"], width), centres), float
        )
        yield batch.select(["family", "set_id", "copies"]).filter(similarities >= least)
