"""A content-addressed web archive that deduplicates payloads by SHA-256.

``payloads`` holds the distinct payloads, and ``headers`` holds each record's exact header bytes and payload
digest. Joining them reconstructs the records byte for byte. Digests are verified on both write and read:
payloads are deduplicated only if their bytes are equal, and each payload is rehashed when it is read.

Payloads are bucketed by digest, so they are shuffled once, on write. After that only headers are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import (
    unique_column_name,
    shuffle_cleanup,
    skew_join_aggregate,
    checkpoint_dataframe,
)
from landfall.llm.warc import RECORD_PARTS, header_field, build_revisit_header
from landfall.operators.skew import hot_key_condition
from landfall.session import shuffle_partitions
from landfall.storage import files
from landfall.storage.scratch import stage_for_join

_HEADERS_SCHEMA = (
    "warc_header binary, http_header binary, digest string, payload_bytes int"
)


@dataclass(frozen=True)
class Archive:
    """An archive stored under ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, buckets: int | None = None
    ) -> Archive:
        """Open or create an archive. ``buckets`` is fixed at creation and defaults to the shuffle partition count."""
        root = files.qualify_path(spark, root)
        if not files.exists(spark, f"{root}/buckets"):
            for table in ("headers", "payloads"):
                files.make_folder(spark, f"{root}/{table}")
            files.create_text(
                spark, f"{root}/buckets", str(buckets or shuffle_partitions(spark))
            )
        return cls(spark, root, int(files.read_text(spark, f"{root}/buckets")))

    def add(self, records: DataFrame) -> None:
        """Append WARC records, including duplicates, writing only new payloads. Null parts are treated as empty.

        Payloads are written first, so a failure never leaves a header without its payload. They are deduplicated
        map-side before the shuffle, so even a payload that makes up a third of the crawl causes no skew.
        """
        normalized = records.select(
            *(F.coalesce(part, F.lit(b"")).alias(part) for part in RECORD_PARTS)
        )
        hashed = normalized.withColumn("digest", F.sha2("payload", 256))
        distinct_payloads = hashed.groupBy("digest").agg(
            F.collect_set("payload").alias("payloads")
        )
        payload = _validate_payload(
            F.col("payloads")[0],
            F.size("payloads") == 1,
            "different payloads have the digest",
        )
        new_payloads = distinct_payloads.join(
            self._payloads(), "digest", "left_anti"
        ).select("digest", payload)
        with self._payload_table() as table, shuffle_cleanup(self.spark):
            new_payloads.write.insertInto(table)
        headers = hashed.withColumn("payload_bytes", F.length("payload")).drop(
            "payload"
        )
        headers.write.parquet(f"{self.root}/headers", mode="append", compression="zstd")

    def records(self) -> DataFrame:
        """Return all records as they were added. Reading a missing or corrupt payload raises an error."""
        return self._with_payloads(self._headers())

    def deduplicated(self, precedence: Column, min_bytes: int = 0) -> DataFrame:
        """Return all records, converting responses with duplicate payloads to WARC revisit records.

        Among responses sharing a payload of at least ``min_bytes``, the one with the highest ``precedence`` (an
        expression over ``warc_header``) is kept. Ties go to the greater header; identical records get the same result.
        """
        headers = self._headers()
        is_response = header_field(F.col("warc_header"), "WARC-Type").eqNullSafe(
            "response"
        )
        is_eligible = is_response & (F.col("payload_bytes") >= min_bytes)
        best = F.max(F.struct(precedence, "warc_header")).alias("best")
        originals = headers.filter(is_eligible).groupBy("digest").agg(best)
        original = F.when(
            is_eligible, F.nullif(F.col("best.warc_header"), F.col("warc_header"))
        ).alias("original")
        resolved = checkpoint_dataframe(
            skew_join_aggregate(headers, originals, "digest", "left").select(
                *headers.columns, original
            )
        )
        revisits = resolved.filter("original IS NOT NULL").select(
            build_revisit_header(
                F.col("warc_header"), F.col("http_header"), F.col("original")
            ),
            "http_header",
            F.lit(b""),
        )
        return self._with_payloads(resolved.filter("original IS NULL")).union(revisits)

    def _with_payloads(self, headers: DataFrame) -> DataFrame:
        """Join headers to the bucketed payloads, joining the few hot digests separately to avoid skew."""
        payloads = self._payloads()
        is_hot = hot_key_condition(headers, ["digest"])
        if is_hot is None:
            joined = headers.join(payloads, "digest", "left")
        else:
            hot_records = headers.filter(is_hot).join(
                stage_for_join(payloads.filter(is_hot)), "digest", "left"
            )
            joined = (
                headers.filter(~is_hot)
                .join(payloads, "digest", "left")
                .union(hot_records)
            )
        digest_matches = F.sha2("payload", 256) == F.col("digest")
        payload = _validate_payload(
            F.col("payload"), digest_matches, "no intact payload has the digest"
        )
        return joined.select("warc_header", "http_header", payload)

    def _headers(self) -> DataFrame:
        return self.spark.read.schema(_HEADERS_SCHEMA).parquet(f"{self.root}/headers")

    def _payloads(self) -> DataFrame:
        with self._payload_table() as table:
            return self.spark.table(table)

    @contextmanager
    def _payload_table(self) -> Iterator[str]:
        """Temporarily register an external table, as bucketing requires the catalog. Dropping it keeps the files."""
        name = f"payloads{unique_column_name()}"
        self.spark.sql(
            f"""CREATE TABLE {name} (digest STRING, payload BINARY) USING parquet OPTIONS (compression 'zstd')
                CLUSTERED BY (digest) INTO {self.buckets} BUCKETS LOCATION :location""",
            {"location": f"{self.root}/payloads"},
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def _validate_payload(payload: Column, is_valid: Column, error_message: str) -> Column:
    error = F.raise_error(F.concat_ws(" ", F.lit(error_message), "digest"))
    return F.when(is_valid, payload).otherwise(error).alias("payload")
