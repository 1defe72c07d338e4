"""Select cutoffs that bound the false rejection rate in every stratum.

Implements Learn then Test (Angelopoulos et al., 2021). The training split is used to propose sequences of
increasingly strict cutoff sets: one per stratum, and one pooled across all strata. The ``ladder`` column
identifies a sequence and ``rung`` a strictness level within it. The holdout split is used to test each stratum's
two sequences with exact binomial bounds. Alpha is divided among all tested sequences (Bonferroni correction),
and each stops at its first failed test (fixed-sequence testing), so all bounds hold simultaneously.

The guarantee assumes that labelled rows are a random sample of their stratum.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import let
from landfall.llm.frames import checkpoint_dataframe
from landfall.storage.scratch import stage_for_join

# Scores are integers up to this value. A row is rejected if any score exceeds its cutoff.
MAX_SCORE = 200

# A net gain of one row may be label noise. Rules that gain more are proposed, then validated on the holdout.
_MIN_PROFIT = 2
_BISECTION_STEPS = 32
_POOLED_STRATUM = ""


@dataclass(frozen=True)
class RiskLimit:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``.

    ``rungs`` defines the strictness levels of a threshold sequence. Each is a pair: the number of bad rows a cutoff
    must reject to offset one rejected good row, and its minimum margin above the good rows' mean score, in
    standard deviations.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    rungs: tuple[tuple[int, int], ...] = (
        (1000, 8),
        (1000, 5),
        (100, 4),
        (10, 3),
        (1, 0),
    )

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def exceeds_any_cutoff(scores: Column, cutoffs: Column) -> Column:
    """Return whether any score exceeds its cutoff, or false if there are no cutoffs."""
    exceeds_cutoff = F.zip_with(scores, cutoffs, lambda score, cutoff: score > cutoff)
    return F.array_contains(exceeds_cutoff, True).eqNullSafe(True)


def select_cutoffs(labelled: DataFrame, limit: RiskLimit) -> DataFrame:
    """Calibrate cutoffs from rows of ``stratum`` (non-empty string), ``scores``, ``is_good`` and ``is_holdout``.

    Returns ``stratum``, ``cutoffs``, the holdout's ``n_good``, ``n_good_rejected`` and ``n_bad_kept``, and
    ``risk_bound``. Strata with too few good rows to pass any test are pooled and reported with a null ``stratum``.
    Of the levels that pass, the one with the fewest misclassifications is selected. If none passes, ``cutoffs`` is
    empty and no rows are rejected.
    """
    by_sequence = labelled.withColumn(
        "ladder", F.explode(F.array("stratum", F.lit(_POOLED_STRATUM)))
    )
    threshold_sequences = stage_for_join(
        _propose_thresholds(by_sequence.filter("NOT is_holdout"), limit.rungs)
    )
    error_counts = checkpoint_dataframe(
        _count_errors_by_threshold(
            by_sequence.filter("is_holdout"), threshold_sequences
        )
    )

    # Pool strata by sample size only, so the choice of tests does not depend on their outcomes.
    stratum_sizes = error_counts.filter(F.col("ladder") == _POOLED_STRATUM).filter(
        "rung = 0"
    )
    has_enough_samples = F.col("n_good") >= math.log(
        _alpha_per_threshold_sequence(stratum_sizes, limit)
    ) / math.log1p(-limit.false_rejection)
    alpha = _alpha_per_threshold_sequence(
        stratum_sizes.filter(has_enough_samples), limit
    )
    tests = (
        error_counts.filter(has_enough_samples | (F.col("ladder") == _POOLED_STRATUM))
        .groupBy(
            F.when(has_enough_samples, F.col("stratum")).alias("stratum"),
            "ladder",
            "rung",
            "cutoffs",
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_good", "n_good_rejected", "n_bad_kept")
            )
        )
    )

    # Skip computing the bound when the observed rate already reaches the limit, since the test cannot pass.
    n_good_rejected = F.col("n_good_rejected")
    n_good = F.col("n_good")
    risk_bound = (
        F.when(F.col("rung") == 0, 0.0)
        .when(
            n_good_rejected < n_good * limit.false_rejection,
            binomial_upper_bound(n_good_rejected, n_good, alpha),
        )
        .otherwise(1.0)
    )
    sequence_window = Window.partitionBy("stratum", "ladder").orderBy("rung")
    error_rank_window = Window.partitionBy("stratum").orderBy(
        n_good_rejected + F.col("n_bad_kept"), "rung", "ladder"
    )
    return checkpoint_dataframe(
        tests.withColumn("risk_bound", risk_bound)
        .withColumn("worst_so_far", F.max("risk_bound").over(sequence_window))
        .filter(F.col("worst_so_far") <= limit.false_rejection)
        .withColumn("preference", F.row_number().over(error_rank_window))
        .filter("preference = 1")
        .drop("ladder", "rung", "worst_so_far", "preference")
    )


def with_cutoffs(df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add ``cutoffs`` and ``risk_bound`` for each row's ``stratum``, falling back to the pooled values."""
    defaults = cutoffs_df.filter("stratum IS NULL").first() or {
        "cutoffs": [],
        "risk_bound": 0.0,
    }
    joined_df = df.join(
        cutoffs_df.select("stratum", "cutoffs", "risk_bound"), "stratum", "left"
    )
    return joined_df.withColumns(
        {
            name: F.coalesce(name, F.lit(defaults[name]))
            for name in ("cutoffs", "risk_bound")
        }
    )


def binomial_upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the exact (Clopper-Pearson) one-sided upper bound on a binomial rate at confidence ``1 - alpha``."""

    def bisect_interval(interval: Column, _: Column) -> Column:
        midpoint = (interval[0] + interval[1]) / 2
        is_below_bound = let(
            midpoint, lambda rate: _log_binomial_cdf(events, trials, rate)
        ) > math.log(alpha)
        return F.when(is_below_bound, F.array(midpoint, interval[1])).otherwise(
            F.array(interval[0], midpoint)
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), _BISECTION_STEPS),
        F.lit([0.0, 1.0]).cast("array<double>"),
        bisect_interval,
    )[1]


def _log_binomial_cdf(events: Column, trials: Column, rate: Column) -> Column:
    """Compute the log binomial CDF by recurrence. Working in log space avoids underflow for large trial counts."""

    def add_term(acc: Column, count: Column) -> Column:
        log_pmf = acc[0] + F.log((trials - count + 1) / count * rate / (1 - rate))
        return F.array(
            log_pmf,
            F.greatest(acc[1], log_pmf) + F.log1p(F.exp(-F.abs(acc[1] - log_pmf))),
        )

    counts = F.array_remove(F.sequence(F.lit(0).cast("bigint"), events), 0)
    return F.aggregate(counts, F.array_repeat(trials * F.log1p(-rate), 2), add_term)[1]


def _alpha_per_threshold_sequence(strata: DataFrame, limit: RiskLimit) -> float:
    """Return the Bonferroni-corrected alpha for two sequences per stratum plus one for the pooled strata."""
    return (1 - limit.confidence) / (2 * strata.count() + 1)


def _propose_thresholds(
    labelled: DataFrame, levels: tuple[tuple[int, int], ...]
) -> DataFrame:
    """Build candidate threshold sequences, placing each rule's cutoff midway between the scores of its best split."""
    n_good = F.col("good")
    n_bad = F.col("bad")
    score = F.col("score")
    histogram = (
        labelled.select(
            "ladder", "is_good", F.posexplode("scores").alias("rule", "score")
        )
        .groupBy("ladder", "rule", "score")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )
    score_window = Window.partitionBy("ladder", "rule").orderBy("score")
    higher_scores_window = score_window.rowsBetween(1, Window.unboundedFollowing)
    candidates = histogram.withColumns(
        {
            "cutoff": F.coalesce(
                (score + F.lead("score").over(score_window) - 1) / 2, F.lit(MAX_SCORE)
            ),
            "lost": F.coalesce(F.sum(n_good).over(higher_scores_window), F.lit(0)),
            "caught": F.coalesce(F.sum(n_bad).over(higher_scores_window), F.lit(0)),
        }
    )
    mean = F.try_divide(F.sum(n_good * score), F.sum(n_good))
    stddev = F.sqrt(
        F.abs(F.try_divide(F.sum(n_good * score * score), F.sum(n_good)) - mean * mean)
    )

    def compute_cutoff(cost: int, min_stddevs: int) -> Column:
        best = F.max(
            F.struct((F.col("caught") - cost * F.col("lost")).alias("profit"), "cutoff")
        )
        meets_min_profit = best["profit"] >= _MIN_PROFIT
        clamped_cutoff = F.greatest(best["cutoff"], mean + min_stddevs * stddev).cast(
            "int"
        )
        return F.when(meets_min_profit, clamped_cutoff).otherwise(MAX_SCORE)

    by_rule = candidates.groupBy("ladder", "rule").agg(
        F.array([compute_cutoff(*level) for level in levels]).alias("by_rung")
    )
    ordered_cutoffs = F.sort_array(F.collect_list(F.struct("rule", "by_rung")))[
        "by_rung"
    ].alias("by_rule")
    transposed = F.expr(
        "transform(by_rule[0], (first, rung) -> transform(by_rule, by_rung -> by_rung[rung]))"
    )
    return (
        by_rule.groupBy("ladder")
        .agg(ordered_cutoffs)
        .select("ladder", transposed.alias("rungs"))
    )


def _count_errors_by_threshold(
    holdout: DataFrame, threshold_sequences: DataFrame
) -> DataFrame:
    """Count misclassifications per stratum, sequence and level. Level 0 is a baseline that rejects nothing."""
    levels = F.array_prepend(
        F.coalesce("rungs", F.array()), F.array().cast("array<int>")
    )
    is_rejected = exceeds_any_cutoff(F.col("scores"), F.col("cutoffs"))
    is_good = F.col("is_good")
    return (
        holdout.join(threshold_sequences, "ladder", "left")
        .select("*", F.posexplode(levels).alias("rung", "cutoffs"))
        .groupBy("stratum", "ladder", "rung", "cutoffs")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("n_good_rejected"),
            F.count_if(~is_good & ~is_rejected).alias("n_bad_kept"),
        )
    )
