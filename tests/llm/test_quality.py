"""Tests that text metrics are exact and certified cutoffs satisfy their risk bounds on unseen documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.llm import quality
from landfall.llm.risk_control import RiskLimit, binomial_upper_bound, select_cutoffs
from landfall.llm.text_measures import compute_text_metrics
from landfall.session import create_small_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_brute_force_and_determine_verdicts_without_labels(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\r\n"], [9, 5, 2, 1], k=size))
        for size in range(5, 200, 5)
    ]
    boundary_texts = [
        random_text(1, 19),
        random_text(1, 20),
        "x " * 8,
        "x " * 9,
        *(
            f"{random_text(2, 15)} {random_text(3, n)} {random_text(2, 15)}"
            for n in (69, 70)
        ),
    ]
    rows = with_edge_case_rows(
        [
            *repetitive_texts,
            *boundary_texts,
            f"{random_text(4, 100_000)}\n{random_text(4, 500)}",
            " \n \n<a>\n<a>\n<a> ",
        ]
    )
    verdicts_df = quality.evaluate_quality(
        documents(spark, rows),
        create_small_dataframe(spark, [], LABELS_SCHEMA),
        strata=[],
    ).verdicts

    assert_same_rows(
        verdicts_df.select(BASE_COLUMNS),
        [(doc_id, *compute_base_metrics(text)) for doc_id, text in rows],
    )
    assert verdicts_df.filter("kept = base_failed").isEmpty()


def test_drops_low_quality_texts_but_keeps_similar_good_texts_in_another_stratum(spark):
    def generate_sample(doc_id):
        lang = "caps" if doc_id % 20 == 0 else ["en", "fr", None][doc_id % 3]
        text = random_text(doc_id, 40)
        is_bad = doc_id % 7 < 3 and lang != "caps"
        bad_text = text.upper() if doc_id % 7 else text.replace(" ", "### ")
        return (
            bad_text if is_bad else text.upper() if lang == "caps" else text,
            lang,
            int(not is_bad),
        )

    samples = [generate_sample(doc_id) for doc_id in range(8000)]
    docs_df = documents(
        spark,
        [(n, text, lang) for n, (text, lang, _) in enumerate(samples)],
        DOCUMENTS_SCHEMA,
    )
    labels_df = create_small_dataframe(
        spark,
        [(n, samples[n][2]) for n in range(4000)] + [(0, 0), (1, None), (None, 1)],
        LABELS_SCHEMA,
    )
    filtered_df = quality.filter_by_quality(docs_df, labels_df)

    assert filtered_df.columns == ["doc_id", "text", "lang", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(n,) for n, (_, _, is_good) in enumerate(samples) if is_good],
    )


def test_false_rejection_rate_is_within_limit_in_every_stratum(spark):
    """Good documents have uniform scores up to a per-stratum maximum, so the true risk of a cutoff is known."""
    rng = random.Random(1)
    max_scores = {str(n): 100 + n for n in range(0, 60, 2)}
    good_rows = [
        (stratum, [rng.randint(1, max_score)], True, n % 4 > 0)
        for stratum, max_score in max_scores.items()
        for n in range(600)
    ]
    bad_rows = [
        (stratum, [rng.randint(110, 200)], False, n % 4 > 0)
        for stratum in max_scores
        for n in range(300)
    ]
    rare_strata_rows = [
        (f"rare {n}", [rng.randint(1, 100)], True, True) for n in range(200)
    ]
    labelled_df = create_small_dataframe(
        spark,
        good_rows + bad_rows + rare_strata_rows,
        "stratum string, scores array<int>, is_good boolean, is_holdout boolean",
    )
    results = {
        row.stratum: row
        for row in select_cutoffs(
            labelled_df, RiskLimit(false_rejection=0.05)
        ).collect()
    }

    assert results.keys() == {*max_scores, None} and results[None].n_good == 200
    for stratum, max_score in max_scores.items():
        true_risk = (
            max(0, max_score - min(results[stratum].cutoffs, default=max_score))
            / max_score
        )
        assert true_risk <= results[stratum].risk_bound <= 0.05
    assert results["0"].cutoffs < results["40"].cutoffs


@pytest.mark.parametrize("n_rare", [2, 40])
def test_cutoffs_reject_rare_defect_despite_class_imbalance(spark, n_rare):
    samples = (
        [([10, 10], True)] * 300
        + [([150, 10], False)] * 10_000
        + [([10, 150], False)] * n_rare
    )
    rows = [
        ("en", scores, is_good, is_holdout)
        for scores, is_good in samples
        for is_holdout in (False, True)
    ]
    labelled_df = create_small_dataframe(
        spark,
        rows,
        "stratum string, scores array<int>, is_good boolean, is_holdout boolean",
    )
    (result,) = select_cutoffs(labelled_df, RiskLimit()).collect()

    assert (result.n_good_rejected, result.n_bad_kept) == (0, 0)
    assert result.risk_bound <= 0.05


@pytest.mark.parametrize(
    "events, trials", [(0, 59), (1, 10), (7, 300), (4000, 100_000)]
)
def test_binomial_cdf_at_upper_bound_equals_significance_level(spark, events, trials):
    counts_df = create_small_dataframe(
        spark, [(events, trials)], "events bigint, trials bigint"
    )
    rate = counts_df.select(
        binomial_upper_bound(F.col("events"), F.col("trials"), 0.01)
    ).first()[0]
    log_coeffs = (
        math.lgamma(trials + 1) - math.lgamma(n + 1) - math.lgamma(trials - n + 1)
        for n in range(events + 1)
    )
    cdf = sum(
        math.exp(log_coeff + n * math.log(rate) + (trials - n) * math.log1p(-rate))
        for n, log_coeff in enumerate(log_coeffs)
    )
    assert cdf == pytest.approx(0.01, rel=1e-4)


def test_filter_handles_empty_input_and_metrics_avoid_python_udfs_and_shuffles(spark):
    assert quality.filter_by_quality(
        documents(spark, [], DOCUMENTS_SCHEMA),
        create_small_dataframe(spark, [(1, 1)], LABELS_SCHEMA),
    ).isEmpty()
    plan = get_physical_plan(spark.range(1).select(compute_text_metrics(F.col("id"))))
    assert not re.search("Python|Arrow|Exchange|Generate", plan)
