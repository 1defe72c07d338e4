"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are
interleaved, one bit per language in each slot, so a few lookups and a bitwise AND find every language
that contains an n-gram. A text's hits are counted per language and corrected for that filter's false
positive rate, which would otherwise bias predictions toward the most saturated filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.batches import split_batches, run_bounds, mix_hashes
from landfall.llm.frames import checkpoint_dataframe, select_texts

UNDETERMINED = "und"
MAX_FILTER_BYTES = 2**28

_SPACE = ord(" ")
_BLOCK_BYTES = 2**18
_CHUNK_CHARACTERS = 2**19
_MAX_BUFFERED_COUNTS = 2**20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class BloomFilterConfig:
    """Bloom filter parameters: n-gram lengths, log2 of the slot count, and number of hash functions."""

    gram_lengths: tuple[int, ...] = (1, 3, 5)
    slot_bits: int = 21
    probes: int = 2

    def slots(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the slot indices of the n-gram hashes, one array per hash function."""
        for probe in range(self.probes):
            multiplier = np.uint64(pow(0x9E3779B97F4A7C15, probe, 2**64))
            yield (hashes * multiplier >> np.uint64(64 - self.slot_bits)).view(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, in descending order of training n-gram count.

    Bit ``n % 8`` of ``masks[n // 8, slot]`` belongs to language ``n``.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    shape: BloomFilterConfig


def train(
    labelled: DataFrame,
    shape: BloomFilterConfig = BloomFilterConfig(),
    min_frequency: float = 1e-6,
    max_ratio: float = 4.0,
) -> LanguageFilters:
    """Train filters on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang`` or no letters.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_frequency``, unless
    it is over ``max_ratio`` times as frequent in another language. This stops quotations and label noise from
    adding every n-gram to every filter as the corpus grows, and caps each filter at ``1 / min_frequency`` n-grams.
    """
    texts = (
        labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .toDF("lang", "text")
        .dropna()
    )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, shape=shape), "lang string, gram bigint, uses bigint"
    )
    counts = checkpoint_dataframe(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = checkpoint_dataframe(
        counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    )
    if totals.count() * 2**shape.slot_bits > 8 * MAX_FILTER_BYTES:
        raise ValueError(
            "the filters of so many languages would be too large to share; use fewer slot_bits"
        )
    selected_ngrams = (
        counts.join(F.broadcast(totals), "lang")
        .withColumn("share", F.col("uses") / F.col("total"))
        .filter(F.col("share") >= min_frequency)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") * max_ratio >= F.col("highest"))
    )
    by_language = selected_ngrams.select("lang", "gram").groupBy("lang")
    filters = by_language.applyInArrow(
        lambda ngrams: _build_bloom_filter(ngrams, shape), "lang string, bits binary"
    )
    rows = sorted(
        totals.join(filters, "lang", "left").collect(),
        key=lambda row: (-row.total, row.lang),
    )

    masks = np.zeros((-(-len(rows) // 8), 2**shape.slot_bits), np.uint8)
    fill_ratios = np.zeros(len(rows))
    for lang_index, row in enumerate(rows):
        if row.bits:
            bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
            masks[lang_index // 8] |= bits << lang_index % 8
            fill_ratios[lang_index] = bits.mean()
    return LanguageFilters(
        [row.lang for row in rows], masks, fill_ratios**shape.probes, shape
    )


def predict(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using its full text as the only feature.

    The score, from 0 to 1, estimates the fraction of the text's n-grams found in the predicted language.
    Ties go to the language with more training n-grams. A text that is null or has no letters gets ``und``
    with score 0, as does every text if no languages were trained.
    """
    languages = filters.languages
    fp_rates = filters.false_positive_rates
    shape = filters.shape
    broadcast_masks = documents.sparkSession.sparkContext.broadcast(filters.masks)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_filters = LanguageFilters(
            languages, broadcast_masks.value, fp_rates, shape
        )
        return (
            _predict_block(block, local_filters)
            for block in split_batches(batches, "text", _BLOCK_BYTES)
        )

    return select_texts(documents).mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )


def _predict_block(block: pa.RecordBatch, filters: LanguageFilters) -> pa.RecordBatch:
    ngram_counts = np.zeros(len(block))
    hits = np.zeros((len(block), len(filters.masks), 8))
    for row_indices, hashes in _iter_ngram_hashes(block["text"], filters.shape):
        ngram_counts += np.diff(row_indices.searchsorted(np.arange(len(block) + 1)))
        slots = list(filters.shape.slots(hashes))
        for byte_index, masks in enumerate(filters.masks):
            match_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
            mask_counts = np.bincount(
                row_indices * 256 + match_masks, minlength=256 * len(block)
            )
            hits[:, byte_index] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
    fp_rates = filters.false_positive_rates
    hit_rates = (
        hits.reshape(len(block), -1)[:, : len(fp_rates)]
        / np.maximum(ngram_counts, 1)[:, None]
    )
    corrected = np.divide(
        hit_rates - fp_rates,
        1 - fp_rates,
        out=np.zeros_like(hit_rates),
        where=fp_rates < 1,
    ).clip(0, 1)
    scores = np.column_stack([corrected, np.zeros(len(block))])
    best_indices = np.where(ngram_counts > 0, scores.argmax(axis=1), len(fp_rates))
    labels = pa.array([*filters.languages, UNDETERMINED])
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "lang_pred": labels.take(best_indices),
            "score": scores.max(axis=1),
        }
    )


def _iter_ngram_hashes(
    texts: pa.Array, shape: BloomFilterConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes of all n-grams that contain a letter, in chunks of bounded size.

    Letters are lowercased, other characters become spaces, and each text is padded with a space at both ends.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    ends = np.cumsum([len(text) for text in padded])
    joined = "".join(padded)
    max_length = max(shape.gram_lengths)
    for start in range(0, len(joined), _CHUNK_CHARACTERS):
        size = min(_CHUNK_CHARACTERS, len(joined) - start)
        code_points = _normalize_letters(
            joined[start : start + size + max_length].ljust(size + max_length)
        )
        row_indices = np.repeat(
            np.arange(len(ends)), np.diff((ends - start).clip(0, size), prepend=0)
        )
        remaining_chars = ends[row_indices] - np.arange(start, start + size)
        hashes = np.zeros(size, np.uint64)
        has_letter = np.zeros(size, bool)
        for length in range(1, max_length + 1):
            last_chars = code_points[length - 1 : length - 1 + size]
            hashes *= np.uint64(0x100000001B3)
            hashes += last_chars
            has_letter |= last_chars != _SPACE
            if length in shape.gram_lengths:
                is_valid = has_letter & (remaining_chars >= length)
                yield row_indices[is_valid], mix_hashes(hashes[is_valid])


def _normalize_letters(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct[-1] + 1, np.uint64)
    lookup[distinct] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, distinct.tolist())
    ]
    return lookup[code_points]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], shape: BloomFilterConfig
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts by language within a task, flushing when the buffer grows too large."""
    for batch in batches:
        for language in batch["lang"].unique():
            buffer: list[tuple[np.ndarray, np.ndarray]] = []
            for block in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))], "text", _BLOCK_BYTES
            ):
                for _, hashes in _iter_ngram_hashes(block["text"], shape):
                    buffer.append(np.unique(hashes, return_counts=True))
                    if (
                        sum(len(unique_hashes) for unique_hashes, _ in buffer)
                        > _MAX_BUFFERED_COUNTS
                    ):
                        buffer = [_merge_counts(buffer)]
                    if len(buffer[0][0]) > _MAX_BUFFERED_COUNTS // 2:
                        yield _build_counts_batch(language, *buffer.pop(0))
            if buffer:
                yield _build_counts_batch(language, *_merge_counts(buffer))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = hashes.argsort(kind="stable")
    run_starts = run_bounds(hashes[order])[:-1]
    return hashes[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _build_counts_batch(
    language: pa.Scalar, hashes: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": pa.repeat(language, len(hashes)),
            "gram": hashes.view(np.int64),
            "uses": counts,
        }
    )


def _build_bloom_filter(ngrams: pa.Table, shape: BloomFilterConfig) -> pa.Table:
    bits = np.zeros(2**shape.slot_bits, bool)
    for slots in shape.slots(ngrams["gram"].to_numpy().view(np.uint64)):
        bits[slots] = True
    return pa.table({"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})
