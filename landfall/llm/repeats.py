"""Find and remove every substring that occurs more than once in a corpus.

A suffix array of the whole corpus would not fit on one machine, so suffixes are partitioned into buckets by the
anchor of their first bytes (see :mod:`landfall.llm.fragments`), and a suffix array is built for each bucket.

1. Shuffle fragment hashes only. An anchor that occurs once cannot contain a repeat, which filters out most text.
2. Deduplicate and count identical fragments, fetching the bytes of only one copy.
3. Traverse each bucket's LCP interval tree to find its maximal repeats and all their occurrences. To avoid skew,
   oversized buckets are instead split recursively with longer anchors, down to single windows.
4. Join each fragment's matches back to all its copies.

Texts are compared as UTF-8 bytes, null is treated as empty, and matches never cross text boundaries. Each row is
a separate text, so the text of a duplicate row counts as a repeat.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from landfall.functions.columns import let
from landfall.llm import suffix_array
from landfall.llm.fragments import (
    REPEAT_MATCHES_SCHEMA,
    FRAGMENTS_SCHEMA,
    RollingHash,
    cut_fragments,
    search_buckets,
)
from landfall.llm.frames import (
    join_by_document_key,
    document_key,
    skew_join_aggregate,
    map_groups,
    checkpoint_dataframe,
    select_texts,
    with_text,
)
from landfall.llm.suffix_array import NO_BYTE

MIN_REPEAT_BYTES = 200
MAX_BUCKET_SIZE = 2000

_GROUPS_SCHEMA = (
    "suffix_id string, repeat_id string, length bigint, n_occurrences bigint"
)
_WHITE_SPACE = b" \t\n\v\f\r"


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` (the bytes outside those spans) for every row.

    ``spans`` lists the maximal byte ranges (``start``, ``end``) covered by substrings of length ``min_bytes`` that
    also occur at another position, in any text. Occurrences may overlap, and the first occurrence is included.
    """
    joined_df, repeats = join_by_document_key(
        select_texts(documents),
        _find_repeats_by_document(documents, min_bytes, bucket_limit).drop("openings"),
    )
    spans = F.coalesce(repeats.spans, F.array())
    remaining_bytes = let(_text_bytes(), lambda data: _remove_spans(data, spans)).cast(
        "binary"
    )
    n_bytes = F.length(_text_bytes()).cast("bigint")
    return joined_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        remaining_bytes.alias("kept"),
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, preserving all rows and columns.

    Partially covered characters are removed entirely, so texts stay valid UTF-8. A text can become empty; null stays
    null. If a removal would join two characters that aren't ASCII whitespace, the span's first whitespace byte is
    kept, or a space is inserted if it has none. This keeps words and numbers on either side separate and detectable.
    """
    joined_df, repeats = join_by_document_key(
        documents,
        _find_repeats_by_document(documents, min_bytes, bucket_limit).drop("openings"),
    )
    cleaned_text = let(
        _text_bytes(),
        lambda data: _remove_spans_with_separator(
            data, _align_to_utf8_boundaries(data, repeats.spans)
        ),
    )
    return with_text(
        joined_df,
        documents.columns,
        F.when(repeats.isNull(), F.col("text")).otherwise(cleaned_text),
    )


def find_repeat_groups(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each maximal repeat occurrence as ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``.

    A long repeat is split across buckets. To recover its full length, suffixes at which a repeat starts are extended
    to the end of their span, bucketed by prefix and scanned again. Near-duplicates can produce a very large number
    of maximal repeats, so this is best run after near-deduplication. It is not required for removing repeats.
    """
    joined_df, repeats = join_by_document_key(
        select_texts(documents),
        _find_repeats_by_document(documents, min_bytes, bucket_limit),
    )

    def extract_suffix(data: Column, start: Column) -> Column:
        end = F.filter(repeats.spans, lambda span: span.end > start)[0].end
        preceding_byte = F.when(start > 0, _byte_at(data, start - 1)).otherwise(NO_BYTE)
        suffix = F.substring(data, start + 1, end - start)
        return F.struct(
            start.alias("start"), preceding_byte.alias("before"), suffix.alias("data")
        )

    repeat_suffixes = let(
        _text_bytes(),
        lambda data: F.transform(
            repeats.openings, lambda start: extract_suffix(data, start)
        ),
    )
    suffixes = joined_df.select("doc_id", F.inline(repeat_suffixes))
    suffixes = checkpoint_dataframe(
        suffixes.withColumn(
            "suffix_id", F.concat(F.sha2("data", 256), F.col("before").cast("string"))
        )
    )
    distinct_df = suffixes.groupBy("suffix_id", "before", "data").agg(
        F.count("*").alias("copies")
    )
    bucketed_df = distinct_df.withColumn(
        "bucket", F.xxhash64(F.substring("data", 1, min_bytes))
    )
    oversized_flags = bucketed_df.groupBy("bucket").agg(
        (F.count("*") > bucket_limit).alias("is_crowded")
    )
    bucketed_df = checkpoint_dataframe(
        skew_join_aggregate(bucketed_df, oversized_flags, "bucket")
    )
    scan_bucket = partial(_find_groups_local, min_bytes=min_bytes)
    groups = map_groups(
        bucketed_df.filter("NOT is_crowded"), ["bucket"], scan_bucket, _GROUPS_SCHEMA
    )
    groups = groups.unionByName(
        _find_groups_distributed(bucketed_df.filter("is_crowded"), min_bytes)
    )
    return groups.join(
        suffixes.select("suffix_id", "doc_id", "start"), "suffix_id"
    ).drop("suffix_id")


def _find_repeats_by_document(
    documents: DataFrame, window: int, bucket_limit: int
) -> DataFrame:
    if window < 1:
        raise ValueError("min_bytes must be positive")
    texts = documents.select(
        document_key().alias("key"),
        _text_bytes().alias("data"),
        F.lit(NO_BYTE).alias("before"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    return _search_repeats(
        texts,
        window,
        sorted({-(-window // 3), -(-window * 5 // 6), window}),
        bucket_limit,
    )


def _search_repeats(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], bucket_limit: int
) -> DataFrame:
    """Return ``key``, ``spans`` and ``openings`` (repeat start offsets) for each text that contains a repeat."""
    anchor_bytes, *remaining_sizes = anchor_sizes
    split_texts = partial(cut_fragments, window=window, anchor_bytes=anchor_bytes)
    fragments = checkpoint_dataframe(texts.mapInArrow(split_texts, FRAGMENTS_SCHEMA))
    repeated_anchors = (
        fragments.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    candidates = checkpoint_dataframe(
        skew_join_aggregate(fragments, repeated_anchors, "anchor", "left_semi")
    )

    distinct_df = checkpoint_dataframe(_distinct_fragments(candidates, texts))
    is_oversized = (F.col("bucket_size") > bucket_limit) & F.lit(bool(remaining_sizes))
    search = partial(search_buckets, window=window, rolling=RollingHash())
    buckets = distinct_df.filter(~is_oversized).withColumn("anchor", F.col("key.id"))
    matches = map_groups(buckets, ["anchor"], search, REPEAT_MATCHES_SCHEMA)
    if not distinct_df.filter(is_oversized).isEmpty():
        matches = matches.union(
            _search_repeats(
                distinct_df.filter(is_oversized), window, remaining_sizes, bucket_limit
            )
        )

    start = F.col("start")
    by_fragment = matches.selectExpr(
        "key.id AS anchor", "key.hash AS content", "spans", "openings"
    )
    by_text = candidates.join(by_fragment, ["anchor", "content"]).groupBy("key")
    spans = F.collect_set(
        F.transform("spans", lambda span: _span(start + span.start, start + span.end))
    )
    repeat_starts = F.collect_set(
        F.transform("openings", lambda offset: start + offset)
    )
    return checkpoint_dataframe(
        by_text.agg(
            _merge_spans(F.flatten(spans)).alias("spans"),
            F.flatten(repeat_starts).alias("openings"),
        )
    )


def _distinct_fragments(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate fragments by anchor and content, returning each as a separate text with its ``bucket_size``."""
    counts_df = fragments.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "size", "before")).alias("source"),
    )
    counts_df = checkpoint_dataframe(counts_df)
    with_bucket_size = skew_join_aggregate(
        counts_df,
        counts_df.groupBy("anchor").agg(F.count("*").alias("bucket_size")),
        "anchor",
    )
    fragments_by_source = with_bucket_size.groupBy(
        F.col("source.key").alias("key")
    ).agg(F.collect_list(F.struct("*")).alias("wanted"))

    def extract_fragment(data: Column, fragment: Column) -> Column:
        return F.struct(
            F.struct(fragment.anchor.alias("id"), fragment.content.alias("hash")).alias(
                "key"
            ),
            F.substring(data, fragment.source.start + 1, fragment.source.size).alias(
                "data"
            ),
            fragment.source.before.alias("before"),
            fragment.copies.alias("copies"),
            fragment.bucket_size.alias("bucket_size"),
        )

    sources = (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(fragments_by_source, "key")
    )
    fragment_structs = let(
        F.col("data"),
        lambda data: F.transform(
            "wanted", lambda fragment: extract_fragment(data, fragment)
        ),
    )
    return sources.select(F.inline(fragment_structs))


def _find_groups_local(suffixes: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    ids, data, preceding_bytes, counts = (
        suffixes[name].to_pylist() for name in ("suffix_id", "data", "before", "copies")
    )
    rows = []
    for length, members in suffix_array.find_maximal_repeats(
        data, preceding_bytes, counts, min_bytes
    ):
        group = (
            xxh3_128_hexdigest(data[members[0]][:length]),
            length,
            sum(counts[member] for member in members),
        )
        rows += [(ids[member], *group) for member in members]
    types = {
        "suffix_id": pa.string(),
        "repeat_id": pa.string(),
        "length": pa.int64(),
        "n_occurrences": pa.int64(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(types)))


def _find_groups_distributed(suffixes: DataFrame, min_bytes: int) -> DataFrame:
    """Like :func:`_find_groups_local`, for buckets too large for a task. Aggregates by prefix to test maximality."""

    def is_diverse(byte_column: str) -> Column:
        return (F.min(byte_column) != F.max(byte_column)) | (
            F.min(byte_column) == NO_BYTE
        )

    prefix = F.substring("data", 1, F.col("length"))
    prefixes = suffixes.withColumn(
        "length", F.explode(F.sequence(F.lit(min_bytes), F.length("data")))
    ).select(
        "suffix_id",
        "length",
        "before",
        "copies",
        F.format_string(
            "%016x%016x", F.xxhash64(prefix), F.xxhash64("length", prefix)
        ).alias("repeat_id"),
        F.coalesce(_byte_at(F.col("data"), F.col("length")), F.lit(NO_BYTE)).alias(
            "after"
        ),
    )
    prefix_stats = prefixes.groupBy("repeat_id").agg(
        F.sum("copies").alias("n_occurrences"),
        (is_diverse("before") & is_diverse("after")).alias("is_maximal"),
    )
    maximal_repeats = prefix_stats.filter("is_maximal AND n_occurrences > 1")
    return skew_join_aggregate(prefixes, maximal_repeats, "repeat_id").select(
        "suffix_id", "repeat_id", "length", "n_occurrences"
    )


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Spans are never nested, so comparing sorted neighbours is sufficient."""

    def merge(sorted_spans: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == 0) | (span.start > F.get(sorted_spans, i - 1).end),
        )
        last_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == F.size(sorted_spans) - 1)
            | (span.end < F.get(sorted_spans, i + 1).start),
        )
        return F.zip_with(
            first_spans, last_spans, lambda first, last: _span(first.start, last.end)
        )

    return let(F.sort_array(spans), merge)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted spans. The result is a string column but isn't validated as UTF-8."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", parts)


def _remove_spans_with_separator(data: Column, spans: Column) -> Column:
    """Like :func:`_remove_spans`, for character-aligned spans. Ensures whitespace between the remaining parts."""

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(data, start + 1, end - start).cast("string")

    def get_separator(start: Column, end: Column) -> Column:
        has_adjacent_whitespace = _byte_at(data, start - 1).isin(
            *_WHITE_SPACE
        ) | _byte_at(data, end).isin(*_WHITE_SPACE)
        return F.when(
            ~has_adjacent_whitespace,
            F.regexp_extract(F.concat(slice_text(start, end), F.lit(" ")), r"\s", 0),
        )

    def concat_parts(parts: Column) -> Column:
        def with_separator(part: Column, i: Column) -> Column:
            return F.concat_ws(
                "",
                F.when(i > 0, get_separator(parts[i - 1].end, part.start)),
                slice_text(part.start, part.end),
            )

        return F.concat_ws("", F.transform(parts, with_separator))

    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(data))
    return let(
        F.filter(F.zip_with(starts, ends, _span), lambda part: part.start < part.end),
        concat_parts,
    )


def _byte_at(data: Column, offset: Column) -> Column:
    return F.conv(F.hex(F.substring(data, offset + 1, 1)), 16, 10).cast("int")


def _align_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Expand spans so that both ends fall on UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidate_offsets = F.sequence(offset, offset + 3 * step)
        is_continuation = F.transform(
            candidate_offsets,
            lambda pos: _byte_at(data, pos).between(0x80, 0xBF).eqNullSafe(True),
        )
        return offset + step * F.greatest(
            F.array_position(is_continuation, False).cast("int") - 1, F.lit(0)
        )

    return F.transform(
        spans,
        lambda span: _span(find_boundary(span.start, -1), find_boundary(span.end, 1)),
    )
