"""Deterministic pseudorandom values.

Each value is a hash of the seed, a label and the row's key. Unlike ``rand(seed)``, it doesn't depend
on partitioning, so task retries and other clusters produce the same values. The hash is MD5, so
any SQL database can reproduce them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName, as_column
from landfall.functions.dates import date_offset

DEFAULT_SEED = 42


def seeded_hash(seed: int, label: str, key: ColumnOrName) -> Column:
    """Return the first 60 bits of the MD5 of ``<seed>:<label>:<key>``, or null for a null key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{label}:"), as_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def seeded_int(seed: int, label: str, key: ColumnOrName, low: int, high: int) -> Column:
    """Sample an integer uniformly between ``low`` and ``high``, inclusive."""
    if high < low:
        raise ValueError(f"{label}: there is no integer from {low} to {high}")
    return seeded_hash(seed, label, key) % (high - low + 1) + low


def seeded_date(
    seed: int, label: str, key: ColumnOrName, start: datetime.date, days: int
) -> Column:
    """Sample a date uniformly from the range ``[start, start + days)``."""
    start_date = F.lit(start.isoformat()).cast("date")
    return date_offset(start_date, seeded_int(seed, label, key, 0, days - 1))
