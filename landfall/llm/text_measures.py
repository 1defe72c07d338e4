"""Text metrics computed in a single expression of built-in functions, with no explode or shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts over the whole text. Null text is treated as empty.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total length in code points.
    - ``n_symbols``, ``n_upper``: markup symbols, and uppercase letters.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 8-gram that occurs more than once, including its first occurrence.
    - ``n_distinct_words``, ``n_echo_words``: distinct words, and words that equal the previous word.
    """

    def build_metrics(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS,
                let(_sliding_windows(words), _count_repeated_words),
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def tokenize_and_count(text: Column) -> Column:
        all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            all_words,
            lambda words: let(
                non_blank_lines, lambda lines: build_metrics(text, words, lines)
            ),
        )

    return let(F.coalesce(text.cast("string"), F.lit("")), tokenize_and_count)


def _sliding_windows(words: Column) -> Column:
    """Build word n-grams. Words are indexed individually because ``slice`` copies the whole array inside a lambda."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(F.get(words, start + i) for i in range(WINDOW_WORDS))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicates adjacent. Each counts only up to the next repeated window, so overlaps count once.
    """

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_entries, i - 1).window, F.get(sorted_entries, i + 1).window
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    entries = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(entries), find_repeated_starts), count_covered_words)
    )
