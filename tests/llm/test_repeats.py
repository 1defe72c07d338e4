"""Tests that suffix-array repeat detection and removal match brute-force substring counting."""

import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import repeats
from landfall.llm.suffix_array import NO_BYTE, find_maximal_repeats
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def brute_force_spans(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[n : n + window] for data in texts for n in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(data))
        for n in range(len(data) - window + 1):
            if counts[data[n : n + window]] > 1:
                repeat_mask[n : n + window] = b"x" * window
        remaining = bytes(
            byte
            for byte, is_repeated in zip(data, repeat_mask, strict=True)
            if not is_repeated
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], remaining


def brute_force_repeats(texts, min_length):
    """Return (length, occurrences) for each maximal repeat, treating text boundaries as unique sentinels."""
    occurrences = defaultdict(list)
    for doc_id, data in enumerate(texts):
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                occurrences[data[start:end]].append((doc_id, start))

    def is_maximal(length, positions):
        left_contexts = {
            texts[doc_id][start - 1] if start else (doc_id,)
            for doc_id, start in positions
        }
        right_contexts = {
            texts[doc_id][start + length : start + length + 1] or (doc_id,)
            for doc_id, start in positions
        }
        return len(left_contexts) > 1 and len(right_contexts) > 1

    return sorted(
        (len(repeat), positions)
        for repeat, positions in occurrences.items()
        if is_maximal(len(repeat), positions)
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.text("ab", max_size=12).map(str.encode), min_size=1, max_size=4),
    st.integers(1, 3),
)
def test_maximal_repeats_match_brute_force(texts, min_length):
    positions = [
        (doc_id, start)
        for doc_id, data in enumerate(texts)
        for start in range(len(data))
    ]
    suffixes = [texts[doc_id][start:] for doc_id, start in positions]
    preceding_bytes = [
        texts[doc_id][start - 1] if start else NO_BYTE for doc_id, start in positions
    ]
    maximal_repeats = find_maximal_repeats(
        suffixes, preceding_bytes, [1] * len(positions), min_length
    )
    actual = sorted(
        (length, sorted(positions[n] for n in indices))
        for length, indices in maximal_repeats
    )
    assert actual == brute_force_repeats(texts, min_length)


@pytest.mark.parametrize(
    "bucket_limit",
    [repeats.MAX_BUCKET_SIZE, 2],
    ids=["whole buckets", "buckets cut again"],
)
def test_removed_spans_match_brute_force(spark, bucket_limit):
    passage = random_text(1, 80)
    ascii_text = random_text(2, 99, "abcdefgh")
    texts = [
        *(
            f"{random_text(seed, 30)} {passage[seed % 7 * 9 :]} {random_text(-seed - 500, seed % 30)}"
            for seed in range(10, 50)
        ),
        *(
            f"{delimiter}{ascii_text[:200]}{delimiter}{ascii_text[250:449]}{delimiter}"
            for delimiter in "XY"
        ),
        *[random_text(3, 120)] * 3,
        f"{random_text(4, 60)}|{random_text(5, 9)}|{random_text(4, 60)}",
        *("z" * 201, "y" * 200, "xw" * 3000),
        *(
            random_text(6, 60)[:150],
            random_text(6, 60)[150:],
            random_text(6, 60)[100:330],
        ),
        f"{random_text(7, 25_000)} {passage} {random_text(8, 11_000)} {random_text(7, 25_000)[60_000:70_000]}",
    ]
    rows = with_edge_case_rows(texts)
    assert_same_rows(
        repeats.find_repeated_spans(documents(spark, rows), bucket_limit=bucket_limit),
        brute_force_spans(rows, 200),
    )


@pytest.mark.parametrize("window, bucket_limit", [(1, 9), (11, 5), (14, 2000)])
def test_densely_overlapping_repeats_match_brute_force(spark, window, bucket_limit):
    rng = random.Random(window)
    rows = list(
        enumerate("".join(rng.choices("aé", k=rng.randrange(40))) for _ in range(40))
    )
    assert_same_rows(
        repeats.find_repeated_spans(documents(spark, rows), window, bucket_limit),
        brute_force_spans(rows, window),
    )


@pytest.mark.parametrize("bucket_limit", [20, 2], ids=["scanned", "counted"])
def test_repeat_groups_list_all_occurrences_of_each_maximal_repeat(spark, bucket_limit):
    rng = random.Random(0)
    long_passage = random_text(1, 25)
    texts = ["".join(rng.choices("ab", k=60)) for _ in range(12)]
    texts += [
        long_passage,
        long_passage,
        f"<{long_passage}>",
        long_passage[20:90],
        "c" * 15,
    ]
    groups = defaultdict(list)
    for row in repeats.find_repeat_groups(
        documents(spark, enumerate(texts)), 9, bucket_limit
    ).collect():
        groups[row.repeat_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )

    assert all(count == len(positions) for (_, _, count), positions in groups.items())
    actual = sorted(
        (length, sorted(positions)) for (_, length, _), positions in groups.items()
    )
    assert actual == brute_force_repeats([text.encode() for text in texts], 9)


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = random_text(1, 60)
    # The characters just before the passage share their last UTF-8 byte; those just after share their first three.
    rows = [
        (1, f"aé{passage}😀b", 0),
        (2, f"c©{passage}😁d", None),
        (3, passage, 0),
        (4, None, 0),
        (5, "clean", 0),
    ]
    cleaned_df = repeats.remove_repeats(
        documents(spark, rows, "doc_id bigint, text string, n_chars bigint")
    )
    expected = [
        (1, "a b", 3),
        (2, "c d", 3),
        (3, "", 0),
        (4, None, None),
        (5, "clean", 5),
    ]
    assert_same_rows(
        cleaned_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_removal_leaves_whitespace_only_where_needed_as_separator(spark):
    cases = {
        "a\nfirst passage b": "a\nb",
        "c\nfirst passage  d": "c d",
        "e\t\nfirst passage f": "e\tf",
        "\nfirst passage g": "g",
        "h\nfirst passage ": "h",
        "1<no-white-space>2\nfirst passage 3": "1 2\n3",
        "4<no-white-space>5": "4 5",
        # Two spans split the same multi-byte character, so they overlap once expanded to character boundaries.
        "i[left-part]漢[right-part]j": "i j",
        "k[left-part]日": "k",
        "¢[right-part]l": "l",
    }
    cleaned_df = repeats.remove_repeats(
        documents(spark, enumerate(cases)), min_bytes=10
    )
    assert_same_rows(cleaned_df.select("doc_id", "text"), enumerate(cases.values()))


def test_empty_input_has_no_repeats(spark):
    assert repeats.find_repeated_spans(documents(spark, [])).isEmpty()
    assert repeats.find_repeat_groups(documents(spark, [])).isEmpty()
