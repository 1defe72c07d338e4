"""Pack tokenized documents into as few training sequences as possible, without splitting documents that fit.

:func:`tokenize_into_pieces` tokenizes, :func:`pack_pieces` assigns each piece a sequence and offset, and
:func:`assemble_sequences` builds the sequences. Token ids are stored in binary values as
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import bin_completion
from landfall.llm.batches import (
    binary_array,
    sizes_to_bounds,
    byte_view,
    expand_part_indices,
    slices_by_size,
)
from landfall.llm.frames import unique_column_name, checkpoint_dataframe, select_texts
from landfall.llm.wordwise import ID_TYPE, encode_by_word
from landfall.session import shuffle_partitions

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_PLACEMENTS_SCHEMA = "serial bigint, sequence_id bigint, offset bigint"
_TOKENIZER_CALL_BYTES = 2**13


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. ``piece`` is a zero-based index and ``start``
    is its token offset in the document. A null or empty text yields one piece containing ``eos_id``. Special
    token strings are encoded as ordinary text. ``tokenizer_path`` is a byte-level BPE file for the
    ``tokenizers`` library and is read only on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(tokenizer_json))
    broadcast_json = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_bytes = np.array(
            [
                len(tokenizer.id_to_token(n) or "")
                for n in range(tokenizer.get_vocab_size())
            ]
        )
        for block in encode_by_word(
            batches, partial(_tokenize, tokenizer, token_bytes)
        ):
            yield _split_into_pieces(block, capacity, eos_id)

    return select_texts(documents).mapInArrow(tokenize_batches, PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 50_000,
    max_steps: int = 50_000,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row with a ``length`` from 1 to ``capacity``.

    Rows are hash-partitioned into shards of about ``shard_pieces``, so each shard reflects the corpus's length
    distribution regardless of skew. Each shard is packed by bin completion, trying up to ``max_steps``
    completions, and never needs more sequences than best-fit decreasing. Packing tasks receive lengths, not tokens.

    Duplicate rows are each placed, and sequences have no gaps. Rows with a null or out-of-range length
    get a null placement. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    id_col = unique_column_name()
    indexed = checkpoint_dataframe(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    lengths = indexed.select(F.col(id_col).alias("serial"), "length").filter(
        F.col("length").between(1, capacity)
    )
    partial_pieces = lengths.filter(F.col("length") < capacity)
    num_shards = max(1, math.ceil(partial_pieces.count() / shard_pieces))
    partial_placements = (
        partial_pieces.withColumn(
            "shard", F.pmod(F.xxhash64("serial"), F.lit(num_shards))
        )
        .repartition(shuffle_partitions(pieces.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity, max_steps), _PLACEMENTS_SCHEMA
        )
    )
    full_placements = lengths.filter(F.col("length") == capacity).select(
        "serial", "serial", F.lit(0)
    )
    return indexed.join(
        partial_placements.union(full_placements).withColumnRenamed("serial", id_col),
        id_col,
        "left",
    ).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    assigned_pieces = packed.dropna(subset="sequence_id")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _require_byte_level(config: dict) -> None:
    """Require a plain byte-level tokenizer, since others may encode a word differently depending on context."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_added_words = not all(
        token["special"] for token in config.get("added_tokens", ())
    )
    if (
        not splits_words
        or has_added_words
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError(
            "packing needs a byte-level tokenizer without a normalizer, a prefix space or added words"
        )


def _tokenize(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.Array:
    """Return each word's token ids. Tokens cover the input exactly, so their byte lengths give the word boundaries."""
    batches = (
        [words[word_slice].to_pylist()]
        for word_slice in slices_by_size(words, _TOKENIZER_CALL_BYTES)
    )
    encodings = (
        tokenizer.encode_batch_fast(
            batch, is_pretokenized=True, add_special_tokens=False
        )[0]
        for batch in batches
    )
    ids = np.concatenate([np.array(encoding.ids, ID_TYPE) for encoding in encodings])
    return binary_array(
        ids, sizes_to_bounds(token_bytes[ids]).searchsorted(byte_view(words)[1])
    )


def _split_into_pieces(
    block: pa.RecordBatch, capacity: int, eos_id: int
) -> pa.RecordBatch:
    data, byte_bounds = byte_view(block["ids"])
    token_bounds = byte_bounds // ID_TYPE.itemsize
    ids = np.insert(data.view(ID_TYPE), token_bounds[1:], eos_id)
    token_counts = np.diff(token_bounds) + 1
    row_indices, piece_indices = expand_part_indices(-(-token_counts // capacity))
    ends = (token_counts[row_indices] - 1) % capacity + 1 + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_array(ids, sizes_to_bounds(lengths)),
        }
    )


def _pack_shard(shard: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Bin-pack a shard's lengths and assign each slot to a piece of matching length.

    A sequence's id is the ``serial`` of its first piece.
    """
    shard = shard.sort_by([("length", "ascending"), ("serial", "ascending")])
    bins = bin_completion.pack(shard["length"].to_numpy(), capacity, max_steps).bins
    slot_lengths = np.concatenate(bins)
    row_ids = np.empty(len(slot_lengths), np.int64)
    row_ids[slot_lengths.argsort(kind="stable")] = shard["serial"].to_numpy()
    first_slot = (
        np.arange(len(slot_lengths))
        - expand_part_indices(np.array([len(items) for items in bins]))[1]
    )
    starts = sizes_to_bounds(slot_lengths)[:-1]
    return pa.table(
        {
            "serial": row_ids,
            "sequence_id": row_ids[first_slot],
            "offset": starts - starts[first_slot],
        }
    )
