"""Encode a corpus's frequent words once and broadcast the result to all tasks.

Joining a word table back to the texts would shuffle the corpus. Instead, the most frequent words, which cover
nearly all of any text, are broadcast within a fixed byte budget. Tasks encode the remaining words locally, so
the budget affects performance but never the token ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import coalesce_batches
from landfall.llm.frames import checkpoint_dataframe, select_texts
from landfall.llm.wordwise import ID_TYPE, WORD_BLOCK_BYTES, count_words, encode_by_word

MAX_LEXICON_BYTES = 2**25

WordEncoder = Callable[[pa.Array], pa.Array]
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Arrow stores two 32-bit offsets per entry: one for the word and one for its token ids.
_OFFSET_BYTES = 8


def build_corpus_encoder(
    documents: DataFrame,
    encode_words: WordEncoder,
    lexicon_bytes: int = MAX_LEXICON_BYTES,
) -> BatchTransform:
    """Build the lexicon and return a batch transform from ``doc_id`` and ``text`` to ``doc_id`` and packed ``ids``.

    ``encode_words`` must produce at most one token id per byte of each word.
    """

    def encode_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, WORD_BLOCK_BYTES):
            yield block.append_column("ids", encode_words(block["word"]))

    frequent_words = select_frequent_words(
        word_counts(documents), lexicon_bytes
    ).select("word")
    entries = frequent_words.mapInArrow(
        _with_memory_release(encode_entries), "word string, ids binary"
    ).toArrow()
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in entries.columns]
    )

    def lookup_or_encode(words: pa.Array) -> pa.Array:
        known_words, known_ids = broadcast_lexicon.value
        ids = known_ids.take(pc.index_in(words, known_words.cast(words.type))).cast(
            pa.binary()
        )
        if not ids.null_count:
            return ids
        return pc.replace_with_mask(
            ids, ids.is_null(), encode_words(words.filter(ids.is_null()))
        )

    return _with_memory_release(partial(encode_by_word, encode_words=lookup_or_encode))


def word_counts(documents: DataFrame) -> DataFrame:
    """Return each distinct ``word`` and its count, ``uses``. Each batch is pre-aggregated to one row per word."""
    partial_counts = (
        select_texts(documents)
        .select("text")
        .mapInArrow(_with_memory_release(count_words), "word string, uses bigint")
    )
    return checkpoint_dataframe(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )


def select_frequent_words(counts: DataFrame, lexicon_bytes: int) -> DataFrame:
    """Return the most frequent words whose entries are guaranteed to fit in ``lexicon_bytes``.

    Words are bucketed into tiers by log2 of their count. Selecting whole tiers avoids sorting the words.
    """
    tiered = counts.withColumn("tier", F.floor(F.log2("uses")))
    max_entry_bytes = (
        F.octet_length("word").cast("bigint") * (1 + ID_TYPE.itemsize) + _OFFSET_BYTES
    )
    tiers = sorted(
        tiered.groupBy("tier").agg(F.sum(max_entry_bytes).alias("size")).collect(),
        reverse=True,
    )
    cumulative_bytes = accumulate(row.size for row in tiers)
    selected_tiers = [
        row.tier
        for row, total in zip(tiers, cumulative_bytes, strict=True)
        if total <= lexicon_bytes
    ]
    return tiered.filter(F.col("tier").isin(selected_tiers)).drop("tier")


def _with_memory_release(transform: BatchTransform) -> BatchTransform:
    """Wrap a transform to release unused Arrow pool memory, since Python workers are reused across tasks."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in transform(batches):
            pa.default_memory_pool().release_unused()
            yield result
        pa.default_memory_pool().release_unused()

    return wrapper
