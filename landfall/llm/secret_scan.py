"""Incrementally scan the full history of a corpus for secrets.

Each version of a text is a blob identified by its SHA-256, and each rule has a version derived from its
definition. A ledger stores one row per scanned (blob, rule version) pair, even if it has no findings.
A scan processes only the pairs missing from the ledger, then joins the findings to every location where
a blob occurs. Copies, moves and reverts therefore need no rescan, and changing a rule reruns only that rule.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import quote_identifiers
from landfall.llm.batches import split_batches
from landfall.llm.frames import skew_join_aggregate, checkpoint_dataframe
from landfall.storage import files

LEDGER_SCHEMA = (
    "blob binary, rule_version string, spans array<struct<start: bigint, end: bigint>>"
)

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SCAN_SCHEMA = "blob binary, due array<string>, spans array<array<struct<start: bigint, end: bigint>>>"
_BLOCK_BYTES = 2**22


@dataclass(frozen=True)
class Rule:
    """A regex rule reporting leftmost non-overlapping matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the (start, end) offsets of each full match, in code points, end exclusive."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\sA-Za-z0-9+/=]*+-----END [A-Z ]{1,32}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s/:@]{1,128}:[^\s/@]{3,128}@"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
)


@dataclass(frozen=True)
class ScanResult:
    """The findings for every row, and the number of (blob, rule) pairs scanned in this run."""

    findings: DataFrame
    scanned_pairs: int


def scan(
    versions: DataFrame,
    ledger_path: str,
    location_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> ScanResult:
    """Find secrets in the ``text`` of every row, reading and appending to the ledger in directory ``ledger_path``.

    ``location_columns`` identify where a text occurs, such as a path and a commit. The result has one row
    per input row, including duplicates: ``place`` (a struct of those columns), ``blob``, and ``findings``,
    an array of ``kind``, ``start`` and ``end`` sorted by start and then by position in ``rules``. Null text
    is treated as empty. The ledger stores offsets, never the secrets themselves.

    Ledger rows are independently valid and duplicates are ignored, so an interrupted scan needs no
    cleanup.
    """
    spark = versions.sparkSession
    files.make_folder(spark, ledger_path)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed_df = versions.select(
        F.struct(*quote_identifiers(location_columns)).alias("place"),
        F.unhex(F.sha2(text, 256)).alias("blob"),
        text.alias("text"),
    )
    locations = checkpoint_dataframe(hashed_df.drop("text"))
    pending_blobs = checkpoint_dataframe(
        _find_pending_blobs(
            locations, _read_ledger_entries(spark, ledger_path, rules), rules
        )
    )
    scanned_pairs = pending_blobs.agg(F.sum(F.size("due"))).first()[0] or 0
    if scanned_pairs:
        # Include the location hash in the join key so that heavily duplicated blobs don't cause skew.
        unscanned_df = hashed_df.withColumn("source", F.xxhash64("place")).join(
            pending_blobs, ["blob", "source"]
        )
        scanned_df = unscanned_df.select("blob", "due", "text").mapInArrow(
            partial(_scan_blobs, rules=rules), _SCAN_SCHEMA
        )
        entries = scanned_df.select(
            "blob",
            F.inline(F.arrays_zip("due", "spans")).alias("rule_version", "spans"),
        )
        checkpoint_dataframe(entries).write.parquet(ledger_path, mode="append")
    findings_df = skew_join_aggregate(
        locations,
        _aggregate_findings(_read_ledger_entries(spark, ledger_path, rules), rules),
        "blob",
        "left",
    )
    return ScanResult(
        findings_df.select(
            "place", "blob", F.coalesce("findings", F.array()).alias("findings")
        ),
        scanned_pairs,
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")


def _read_ledger_entries(
    spark: SparkSession, ledger_path: str, rules: Sequence[Rule]
) -> DataFrame:
    entries = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return entries.filter(F.col("rule_version").isin([rule.version for rule in rules]))


def _find_pending_blobs(
    locations: DataFrame, entries: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs with pending rule versions (``due``), each with the hash of one location to read it from."""
    blobs = locations.groupBy("blob").agg(F.min(F.xxhash64("place")).alias("source"))
    completed_df = entries.groupBy("blob").agg(
        F.collect_set("rule_version").alias("done")
    )
    pending_versions = F.array_except(
        _rule_versions(rules), F.coalesce("done", F.array())
    )
    return (
        blobs.join(completed_df, "blob", "left")
        .select("blob", "source", pending_versions.alias("due"))
        .filter(F.size("due") > 0)
    )


def _scan_blobs(
    batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    rules_by_version = {rule.version: rule for rule in rules}
    for batch in split_batches(batches, "text", _BLOCK_BYTES):
        rows = zip(batch["text"].to_pylist(), batch["due"].to_pylist(), strict=True)
        spans = [
            [rules_by_version[version].spans(text) for version in pending_versions]
            for text, pending_versions in rows
        ]
        yield batch.drop_columns("text").append_column(
            "spans", pa.array(spans, pa.list_(_SPANS_TYPE))
        )


def _aggregate_findings(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return a sorted, deduplicated array of findings for each blob that has any."""
    rule_number = (
        F.array_position(_rule_versions(rules), F.col("rule_version"))
        .cast("int")
        .alias("rule")
    )
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    findings = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
        lambda span: F.struct(
            F.element_at(kinds, span.rule).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return (
        entries.select("blob", rule_number, F.inline("spans"))
        .groupBy("blob")
        .agg(findings.alias("findings"))
    )
