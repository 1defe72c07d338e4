"""Document quality rules with calibrated cutoffs that bound the false rejection rate.

Two base rules have fixed cutoffs. All other cutoffs are calibrated on labelled documents by
:mod:`landfall.llm.risk_control`, so that no stratum, such as a language, loses more than a configured fraction
of the good documents that pass the base rules. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import quote_identifiers
from landfall.llm.frames import document_key, unique_column_name, checkpoint_dataframe
from landfall.llm.risk_control import (
    MAX_SCORE,
    RiskLimit,
    exceeds_any_cutoff,
    select_cutoffs,
    with_cutoffs,
)
from landfall.llm.text_measures import compute_text_metrics

BASE_FAILURE_PREDICATE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Each rule is a (numerator, denominator) pair. A higher ratio suggests lower-quality text.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "upper_case": ("n_upper", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "repeated_words": ("n_words - n_distinct_words", "n_words"),
    "echoed_words": ("n_echo_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}

# One in this many labelled documents is used to generate candidate cutoffs. The rest form the holdout set.
PROPOSAL_EVERY = 4


@dataclass(frozen=True)
class QualityEvaluation:
    """Per-document verdicts and per-stratum cutoffs (in ``RULES`` order) with their supporting statistics."""

    verdicts: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    limit: RiskLimit = RiskLimit(),
) -> QualityEvaluation:
    """Evaluate each row of ``documents``, calibrating on ``labels``: ``doc_id`` and ``quality`` (0 is bad).

    Each verdict has ``doc_id``, the :func:`compute_text_metrics` counts, ``base_failed``, ``kept``, ``broken_rules``
    and its stratum's ``risk_bound``. Null and empty texts have no words and fail the base rules. Null is a
    valid stratum. Null labels are ignored, and a document with conflicting labels counts as good. If there
    are too few labels to certify any cutoff, only the base rules apply.
    """
    verdicts, cutoffs = _compute_verdicts_and_cutoffs(documents, labels, strata, limit)
    return QualityEvaluation(
        verdicts.select(F.col("key.id").alias("doc_id"), "*").drop("key", "stratum"),
        cutoffs,
    )


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    verdicts, _ = _compute_verdicts_and_cutoffs(documents, labels, strata, limit)
    join_key = unique_column_name()
    rejected = verdicts.filter("NOT kept").select(
        F.struct("key", "stratum").alias(join_key)
    )
    keyed = documents.withColumn(
        join_key, F.struct(document_key().alias("key"), _stratum_key(strata))
    )
    return keyed.join(rejected, join_key, "left_anti").drop(join_key)


def _compute_verdicts_and_cutoffs(
    documents: DataFrame, labels: DataFrame, strata: Sequence[str], limit: RiskLimit
) -> tuple[DataFrame, DataFrame]:
    counts = compute_text_metrics(F.col("text")).alias("counts")
    document_counts = documents.select(
        document_key().alias("key"), _stratum_key(strata), counts
    )
    metrics = checkpoint_dataframe(document_counts).select("key", "stratum", "counts.*")
    ratios = (
        F.coalesce(F.expr(f"try_divide({numerator}, {denominator})"), F.lit(0))
        for numerator, denominator in RULES.values()
    )
    scores = F.array(*(F.ceil(ratio * MAX_SCORE).cast("int") for ratio in ratios))
    scored = metrics.withColumns(
        {"base_failed": F.expr(BASE_FAILURE_PREDICATE), "scores": scores}
    )

    binary_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(F.col("quality").cast("double")) > 0).alias("is_good"))
        .dropna()
    )
    labelled = scored.filter("NOT base_failed").join(
        binary_labels, F.col("key.id") == F.col("doc_id")
    )
    # Split by text hash so duplicates of documents used for candidate cutoffs don't leak into the holdout set.
    cutoffs = select_cutoffs(
        labelled.withColumn("is_holdout", F.col("key.hash") % PROPOSAL_EVERY != 0),
        limit,
    )

    failed_rules = F.filter(
        F.lit(list(RULES)),
        lambda _, index: F.get("scores", index) > F.get("cutoffs", index),
    )
    passes_rules = ~F.col("base_failed") & ~exceeds_any_cutoff(
        F.col("scores"), F.col("cutoffs")
    )
    verdicts = with_cutoffs(scored, cutoffs).select(
        *metrics.columns,
        "base_failed",
        passes_rules.alias("kept"),
        failed_rules.alias("broken_rules"),
        "risk_bound",
    )
    return verdicts, cutoffs


def _stratum_key(strata: Sequence[str]) -> Column:
    return F.to_json(F.struct(*quote_identifiers(strata))).alias("stratum")
