"""Time-sortable run ids: 12 hex digits of epoch milliseconds followed by 20 random hex digits."""

from __future__ import annotations

import secrets
import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName

_TIME_DIGITS = 12
_RANDOM_DIGITS = 20

# Generated ids start with 0 until the year 2527, which distinguishes them from most user-supplied ids.
_GENERATED_ID_PATTERN = r"\A0[0-9a-f]{31}\z"


def new_run_id() -> str:
    """Generate a run id for the current time."""
    epoch_ms = time.time_ns() // 1_000_000
    random_suffix = secrets.randbelow(16**_RANDOM_DIGITS)
    return f"{epoch_ms:0{_TIME_DIGITS}x}{random_suffix:0{_RANDOM_DIGITS}x}"


def started_at(run_id: ColumnOrName) -> Column:
    """Extract the UTC start time from a generated run id as ``TIMESTAMP_NTZ``; return null for other ids."""
    epoch_ms = F.conv(F.substring(run_id, 1, _TIME_DIGITS), 16, 10).cast("bigint")
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    start_time = epoch + F.expr("INTERVAL '0.001' SECOND") * epoch_ms
    return F.when(F.rlike(run_id, F.lit(_GENERATED_ID_PATTERN)), start_time)
